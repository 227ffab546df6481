"""Building blocks of the streaming jobs: file-stream sources, run-to-completion and
idempotent per-batch table updates.

Every job is a Structured Streaming query whose progress (files seen, state
store) lives in its checkpoint folder, and whose output is changed only inside
``foreachBatch``.  Outputs are written so that replaying a batch after a
failure gives the same tables:

* ``SlotTable``: a small table rewritten every batch, alternating between two
  folders; a commit file per batch names the folder it wrote, so a batch
  already committed is skipped and a half-written one is simply redone;
* ``BucketTable``: a large table laid out by a hash bucket of its key, where
  each bucket alternates between two folders in the same way, so a batch
  rewrites only the buckets it touches and never the version being read.
"""

from __future__ import annotations

import contextlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.sinks import write_partitioned
from ..sources.workspace import staged_copy


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def read_text_file(spark: SparkSession, path: str) -> str | None:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream))
        return reader.readLine()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a one-line file under a temporary name and rename it into place.

    Readers see either no file or the whole line.
    """
    p, fs = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), "." + p.getName() + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    fs.rename(tmp, p)


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of the Parquet files arriving in ``path``, oldest first, a few files per batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", int(max_files_per_trigger))
        .option("latestFirst", False)
        .parquet(path)
    )


# State lives in RocksDB on the executors' disks, within a fixed amount of memory, and a batch
# stores only what it changed: the state holds a row per distinct key and outgrows the heap.
_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
}


@contextlib.contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for the length of a block; a query keeps those it was started with."""
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def kept_batch(body):
    """A ``foreachBatch`` function that computes its batch once and lets ``body`` read a stored copy.

    A body reads the batch several times, and without a copy each of these reads
    would go through the landed files and the state store again.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        with staged_copy(batch, "batches") as rows:
            body(rows, batch_id)

    return run


def run_until_caught_up(spark: SparkSession, writer, checkpoint: str) -> None:
    """Start a query that processes everything available now, batch by batch, then stops.

    A checkpoint made with another state store goes on with that one.
    """
    with _settings(spark, STATE_SETTINGS):
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


class _CommittedTable:
    """A table whose readable version is named by its newest commit file, ``path/_commits/<batch>.json``.

    Nothing is ever deleted before a newer commit, so a failure at any point
    leaves the last committed version readable.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commit(self) -> dict | None:
        p, fs = _fs(self.spark, f"{self.path}/_commits")
        if not fs.exists(p):
            return None
        names = [str(st.getPath().getName()) for st in fs.listStatus(p)]
        done = sorted(n for n in names if n.endswith(".json") and not n.startswith("."))
        return json.loads(read_text_file(self.spark, f"{self.path}/_commits/{done[-1]}")) if done else None

    def _add_commit(self, batch_id: int, **version) -> None:
        # Shifted by one, so that a first load (batch -1) sorts before batch 0.
        write_text_file(self.spark, f"{self.path}/_commits/{int(batch_id) + 1:020d}.json",
                        json.dumps({"batch": int(batch_id), **version}))

    def note(self, name: str) -> str | None:
        """A value that the newest version was written with."""
        return (self._commit() or {}).get(name)

    def last_batch(self) -> int:
        c = self._commit()
        return -1 if c is None else int(c["batch"])


class SlotTable(_CommittedTable):
    """A small table replaced once per batch, safely under replays.

    Versions alternate between ``path/slot=0`` and ``path/slot=1``; the commit
    names the slot.  A batch that failed before its commit simply writes its
    slot again.
    """

    def read(self) -> DataFrame | None:
        c = self._commit()
        if c is None:
            return None
        return self.spark.read.parquet(f"{self.path}/slot={c['slot']}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        c = self._commit()
        slot = 0 if c is None else 1 - c["slot"]
        df.write.mode("overwrite").parquet(f"{self.path}/slot={slot}")
        self._add_commit(batch_id, slot=slot)


class BucketTable(_CommittedTable):
    """A large table of which a batch rewrites only some hash buckets, safely under replays.

    Rows carry their ``bucket`` (see ``bucket_of``).  Every bucket alternates
    between ``path/slot=0`` and ``path/slot=1``; the commit holds one digit per
    bucket, its current slot.  The number of buckets is part of the layout and
    is checked whenever the table is opened.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        super().__init__(spark, path)
        self.buckets = int(buckets)
        self._slots()

    def _slots(self) -> str | None:
        c = self._commit()
        if c is not None and len(c["slots"]) != self.buckets:
            raise ValueError(f"the table at {self.path} has {len(c['slots'])} buckets, not {self.buckets}")
        return None if c is None else c["slots"]

    @staticmethod
    def _slot_in(slots: str) -> Column:
        return F.substring(F.lit(slots), F.col("bucket") + 1, F.lit(1)).cast("int")

    def read(self, only: list[int] | None = None) -> DataFrame | None:
        """The committed rows with their ``bucket``, of all buckets or ``only`` some; None before the first commit.

        Both conditions are on partition columns, so no other folder is read.
        """
        slots = self._slots()
        if slots is None:
            return None
        rows = self.spark.read.parquet(self.path).where(F.col("slot") == self._slot_in(slots)).drop("slot")
        return rows if only is None else rows.where(F.col("bucket").isin(only))

    def write(self, df: DataFrame, batch_id: int, touched: list[int], **notes: str) -> None:
        """Replace the ``touched`` buckets by the rows of ``df``, which must hold at least one row of each
        bucket that is not empty already; other buckets stay.  ``notes`` are kept with the new version."""
        slots = self._slots() or "0" * self.buckets
        flip = set(touched)
        new = "".join(str(1 - int(s)) if i in flip else s for i, s in enumerate(slots))
        write_partitioned(df.withColumn("slot", self._slot_in(new)), self.path, ["slot", "bucket"])
        self._add_commit(batch_id, slots=new, **notes)


def touched_buckets(df: DataFrame) -> list[int]:
    """The buckets that rows of ``df`` fall into (at most the table's number of buckets)."""
    return sorted(r.bucket for r in df.select("bucket").distinct().collect())


def bucket_of(key: Column, buckets: int) -> Column:
    """Hash bucket of a key (NULL keys share bucket of their hash)."""
    return F.pmod(F.xxhash64(key), F.lit(int(buckets))).cast("int")
