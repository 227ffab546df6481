"""Where jobs keep the tables they write and the checkpoints that cut lineage.

On a cluster the shared folder is the one the session names in
``spark.checkpoint.dir``; it must be reachable by every executor, so a
machine-local temporary folder is never used.  Only for a local session that
names no folder, as in tests, does this module set one, under the session's
warehouse directory.
"""

from __future__ import annotations

import contextlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

_SUBDIR = "reachlytics"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets it under its warehouse folder."""
    d = _conf(spark, "spark.checkpoint.dir")
    if d:
        return d.rstrip("/")
    ctx = spark.sparkContext
    current = ctx.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not ctx.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors reach")
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or os.path.abspath("spark-warehouse")
    base = warehouse.rstrip("/") + "/_checkpoints"
    ctx.setCheckpointDir(base)
    return base


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for a job's outputs inside the shared folder (reruns overwrite it)."""
    return "/".join([shared_dir(spark), _SUBDIR, *parts])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run of a job inside the shared folder."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable, shared folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame reading it.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str = "steps") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return a DataFrame reading it.

    For steps that several later ones read: columns they don't need are not
    read back, and a lost executor costs only its own tasks.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def staged_copy(df: DataFrame, name: str = "staging"):
    """Write ``df`` once to a fresh folder in the shared folder and yield a DataFrame reading it.

    Used to overwrite a table from data computed out of that same table: the
    copy is complete before the overwrite starts.  The folder was made by this
    call and is removed when the block succeeds; if the overwrite fails, it is the
    only complete copy and stays.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    except BaseException as error:
        error.add_note(f"The complete new content is kept at {path}")
        raise
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
