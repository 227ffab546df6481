"""Readers for the stored tables: the contact log, its CSV exports and dated partitions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import to_date
from ..schema import deployment_schema, log_schema


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


SPLIT_BYTES = 16 << 20
SHUFFLE_READ_BYTES = 8 << 20

_TASK_INPUT = {
    "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_READ_BYTES,
}


def _work_in_small_tasks(spark: SparkSession) -> None:
    """Let a task scan 16 MB or fetch 8 MB of shuffled rows at most, unless the session has set sizes of its own.

    On both sides of a shuffle a task keeps one entry per distinct key that it has read.  Log rows take
    under 20 bytes in a file or a shuffle but several hundred as entries, so tasks of Spark's usual 128 MB
    and 64 MB would need gigabytes.  Small shuffle partitions are still merged, up to this size.
    """
    known = spark.conf.getAll
    for name, size in _TASK_INPUT.items():
        if name not in known:
            spark.conf.set(name, size)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored Parquet table of a data folder."""
    _work_in_small_tasks(spark)
    return spark.read.parquet(table_path(data_dir, name))


def conform_deployments(df: DataFrame) -> DataFrame:
    """Give a contact log the fixed column names (lower case), order and types.

    Columns are matched case-insensitively; a missing ``loaded_at`` becomes NULL.
    Casting is a no-op when the stored types already match, so the Parquet scan
    keeps its column pruning and filter pushdown.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in deployment_schema().fields:
        src = by_lower.get(field.name)
        c = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_deployments_table(spark: SparkSession, data_dir: str, name: str = "deployments") -> DataFrame:
    """The stored contact log with lower-case names and the fixed types."""
    return conform_deployments(read_table(spark, data_dir, name))


def read_deployments_catalog(spark: SparkSession, table: str) -> DataFrame:
    """A contact log registered in the catalog (table or view)."""
    return conform_deployments(spark.table(table))


def read_deployments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Contact-log CSV files with a header, bound by position to the fixed schema.

    A value that does not fit its type becomes NULL (PERMISSIVE mode).
    """
    return (
        spark.read.schema(log_schema())
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_partition(
    spark: SparkSession,
    root: str,
    value,
    column: str = "effect_date",
    tag: str = "partition_date",
) -> DataFrame:
    """Rows of one dated partition, tagged with the partition value as ``yyyy-MM-dd`` text.

    ``root`` is either a Hive-style partitioned folder (``column=value`` leaves)
    or a single Parquet table holding ``column``; in both cases the equality is
    a partition or row-group filter, so only the requested partition is read.
    """
    day = to_date(value)
    df = spark.read.parquet(root).where(F.col(column) == F.lit(day))
    return df.withColumn(tag, F.lit(day.isoformat()))
