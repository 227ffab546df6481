"""Diagnosis of daily-loaded tables: compare the keys of dated partitions to tell
whether a table is reloaded as full snapshots or appended to, then read it
accordingly.

Comparing two partitions with ``intersect`` and two ``subtract`` calls costs
three joins and four scans.  Here both sides are tagged and unioned, grouped
once by key (partial aggregation collapses a hot key before the shuffle) and
counted in the same pass.  Per-day comparisons over a whole
table use one window per key ordered by day, whose partitions are bounded by the
number of load days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import to_date

DEFAULT_KEYS = ("clnt_id", "offr_id")
OVERLAP_COLUMNS = ("old_rows", "new_rows", "overlap", "only_in_new", "only_in_old")


def verdict(overlap: Column, only_in_new: Column) -> tuple[Column, Column]:
    """Loading pattern and read strategy from a partition comparison.

    Snapshot when the new side shares keys with the old and adds some; append
    when nothing is shared (also when a side is empty); otherwise inconclusive.
    """
    pattern = (
        F.when((overlap > 0) & (only_in_new > 0), F.lit("snapshot"))
        .when(overlap == 0, F.lit("append"))
        .otherwise(F.lit("inconclusive"))
    )
    strategy = (
        F.when((overlap > 0) & (only_in_new > 0), F.lit("latest_partition"))
        .when(overlap == 0, F.lit("date_range"))
        .otherwise(F.lit("investigate"))
    )
    return pattern, strategy


def partition_overlap(old: DataFrame, new: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Row counts of two partitions and their distinct keys in both, only in the new, only in the old.

    NULL key parts equal each other (grouping semantics, as ``intersect`` and
    ``subtract``).  One row, also when a side is empty.
    """
    keys = list(keys)
    tagged = old.select(*keys, F.lit(1).alias("_o"), F.lit(0).alias("_w")).unionByName(
        new.select(*keys, F.lit(0).alias("_o"), F.lit(1).alias("_w"))
    )
    per_key = tagged.groupBy(*keys).agg(F.sum("_o").alias("_or"), F.sum("_w").alias("_wr"))
    o, w = F.col("_or") > 0, F.col("_wr") > 0
    return per_key.agg(
        F.coalesce(F.sum("_or"), F.lit(0)).cast("bigint").alias("old_rows"),
        F.coalesce(F.sum("_wr"), F.lit(0)).cast("bigint").alias("new_rows"),
        F.count_if(o & w).cast("bigint").alias("overlap"),
        F.count_if(w & ~o).cast("bigint").alias("only_in_new"),
        F.count_if(o & ~w).cast("bigint").alias("only_in_old"),
    )


def _key_bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(_key_hash(keys), F.lit(int(buckets))).alias("bucket")


def _key_hash(keys: Sequence[str], *salt: Column) -> Column:
    # The hash passes over NULLs, so their places are hashed as well.
    return F.xxhash64(*salt, *[F.col(k).isNull() for k in keys], *keys)


def key_checksums(partition: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, buckets: int = 4096) -> DataFrame:
    """A partition in short: rows, distinct keys and 128 checksum bits over these for each hash bucket of keys.

    The checksums do not depend on the order of rows or on repeated keys.
    """
    per_key = partition.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hashed = per_key.select(_key_bucket(keys, buckets), "_rows", _key_hash(keys, F.lit(1)).alias("_a"), _key_hash(keys, F.lit(2)).alias("_b"))
    return hashed.groupBy("bucket").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("keys"), F.bit_xor("_a").alias("check_a"), F.bit_xor("_b").alias("check_b")
    )


def overlap_by_checksums(old: DataFrame, new: DataFrame, old_sums: DataFrame, new_sums: DataFrame,
                         keys: Sequence[str] = DEFAULT_KEYS, buckets: int = 4096) -> DataFrame:
    """``partition_overlap`` of two partitions whose ``key_checksums`` are at hand.

    Buckets with equal checksums hold the same keys and are only counted; rows
    of the others are compared key by key.  Partitions with the same keys are
    thus compared without shuffling one of them.
    """
    sides = old_sums.alias("o").join(new_sums.alias("w"), "bucket", "full_outer")
    equal = F.coalesce(
        (F.col("o.keys") == F.col("w.keys")) & (F.col("o.check_a") == F.col("w.check_a")) & (F.col("o.check_b") == F.col("w.check_b")), F.lit(False)
    )
    nothing = F.lit(0).cast("bigint")
    same = sides.where(equal).select(
        F.col("o.rows").alias("old_rows"), F.col("w.rows").alias("new_rows"), F.col("o.keys").alias("overlap"),
        nothing.alias("only_in_new"), nothing.alias("only_in_old"),
    )
    # At most one row per bucket.
    differing = F.broadcast(sides.where(~equal).select("bucket"))

    def changed(side: DataFrame) -> DataFrame:
        return side.select(*keys, _key_bucket(keys, buckets)).join(differing, "bucket", "left_semi")

    both = same.unionByName(partition_overlap(changed(old), changed(new), keys))
    return both.agg(*[F.sum(c).alias(c) for c in OVERLAP_COLUMNS])


def load_pattern(overlap: DataFrame) -> DataFrame:
    """Add ``pattern`` and ``read_strategy`` to a partition comparison."""
    pattern, strategy = verdict(F.col("overlap"), F.col("only_in_new"))
    return overlap.select("*", pattern.alias("pattern"), strategy.alias("read_strategy"))


def _calendar(df: DataFrame, date_col: str, start_offset: int = 0) -> DataFrame:
    """Every calendar day from the table's least date (+ ``start_offset``) to its greatest."""
    bounds = df.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    days = bounds.where(F.date_add("_lo", start_offset) <= F.col("_hi")).select(
        F.explode(F.sequence(F.date_add("_lo", start_offset), F.col("_hi"))).alias(date_col)
    )
    return days


def _presence(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """One row per (key tuple, day) with the rows it has that day."""
    return df.groupBy(*keys, date_col).agg(F.count(F.lit(1)).alias("_rows"))


def partition_row_counts(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, date_col: str = "effect_date") -> DataFrame:
    """Rows, distinct keys and repeated keys per load day; days without rows shown as empty."""
    per_day = _presence(df, keys, date_col).groupBy(date_col).agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
    )
    cal = _calendar(df, date_col)
    j = cal.join(per_day, date_col, "left")
    return j.select(
        date_col,
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
        F.coalesce("repeated_keys", F.lit(0)).cast("bigint").alias("repeated_keys"),
        (F.coalesce("rows", F.lit(0)) == 0).alias("is_empty"),
    )


def daily_load_patterns(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, date_col: str = "effect_date") -> DataFrame:
    """Compare every load day with the calendar day before it and give the verdict per day.

    For each (key, day) presence the previous and next day on which the same
    key is present come from one window per key.  A presence on day e counts
    as overlap of e when the key was also present on e - 1 (else only_in_new
    of e), and as only_in_old of e + 1 when the key is missing on e + 1.
    """
    keys = list(keys)
    pres = _presence(df, keys, date_col)
    w = Window.partitionBy(*keys).orderBy(date_col)
    pres = pres.select(
        date_col,
        "_rows",
        F.lag(date_col).over(w).alias("_prev"),
        F.lead(date_col).over(w).alias("_next"),
    )
    d = F.col(date_col)
    stayed = F.col("_prev") == F.date_sub(d, 1)
    as_new = pres.select(
        d.alias("_day"),
        F.col("_rows").alias("_new_rows"),
        F.lit(0).alias("_old_rows"),
        F.when(stayed, 1).otherwise(0).alias("_overlap"),
        F.when(stayed, 0).otherwise(1).alias("_only_new"),
        F.lit(0).alias("_only_old"),
    )
    gone = F.col("_next").isNull() | (F.col("_next") != F.date_add(d, 1))
    as_old = pres.select(
        F.date_add(d, 1).alias("_day"),
        F.lit(0).cast("bigint").alias("_new_rows"),
        F.col("_rows").alias("_old_rows"),
        F.lit(0).alias("_overlap"),
        F.lit(0).alias("_only_new"),
        F.when(gone, 1).otherwise(0).alias("_only_old"),
    )
    per_day = as_new.unionByName(as_old).groupBy("_day").agg(
        F.sum("_old_rows").alias("old_rows"),
        F.sum("_new_rows").alias("new_rows"),
        F.sum("_overlap").alias("overlap"),
        F.sum("_only_new").alias("only_in_new"),
        F.sum("_only_old").alias("only_in_old"),
    )
    cal = _calendar(df, date_col, start_offset=1).select(F.col(date_col).alias("_day"))
    j = cal.join(per_day, "_day", "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in OVERLAP_COLUMNS]
    j = j.select(F.col("_day").alias("new_date"), F.date_sub("_day", 1).alias("old_date"), *counts)
    pattern, strategy = verdict(F.col("overlap"), F.col("only_in_new"))
    return j.select("*", pattern.alias("pattern"), strategy.alias("read_strategy"))


def snapshot_duplicate_keys(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, date_col: str = "effect_date",
                            status_col: str = "offr_sts") -> DataFrame:
    """Keys present in more than one row of one load day, with how the copies differ."""
    whole = F.struct(*[F.col(c) for c in df.columns])
    g = df.groupBy(date_col, *keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.count_distinct(whole).cast("bigint").alias("distinct_rows"),
        F.count_distinct(status_col).cast("bigint").alias("distinct_statuses"),
    )
    return g.where(F.col("copies") > 1)


def _loaded_days(df: DataFrame, date_col: str) -> DataFrame:
    """Days that hold at least one row, numbered 1, 2, ... in date order.

    The table has one row per loaded day, so its single ordered window is
    bounded by the calendar span of the data.
    """
    days = df.select(date_col).distinct()
    return days.select(date_col, F.row_number().over(Window.orderBy(date_col)).alias("_day_no"))


def _pairs(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond).select(*keys, date_col).distinct()


def offer_history_intervals(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, date_col: str = "effect_date") -> DataFrame:
    """Presence intervals: one row per uninterrupted run of loaded days on which a pair appears.

    Days without rows are skipped (they neither break nor extend a run).  Runs
    are found as islands: loaded-day number minus the pair's own sequence
    number is constant along a run.
    """
    keys = list(keys)
    days = _loaded_days(df, date_col)
    pairs = _pairs(df, keys, date_col).join(F.broadcast(days), date_col, "inner")
    seq = F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    pairs = pairs.withColumn("_island", F.col("_day_no") - seq)
    return pairs.groupBy(*keys, "_island").agg(
        F.min(date_col).alias("valid_from"),
        F.max(date_col).alias("valid_to"),
        F.count(F.lit(1)).cast("bigint").alias("days_present"),
    ).drop("_island")


def offer_daily_churn(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, date_col: str = "effect_date") -> DataFrame:
    """Per loaded day with an earlier loaded day: pairs added, removed and kept against that day."""
    keys = list(keys)
    days = _loaded_days(df, date_col)
    pairs = _pairs(df, keys, date_col).join(F.broadcast(days), date_col, "inner")
    w = Window.partitionBy(*keys).orderBy("_day_no")
    pairs = pairs.select(
        "_day_no", F.lag("_day_no").over(w).alias("_prev"), F.lead("_day_no").over(w).alias("_next")
    )
    stayed = F.col("_prev") == F.col("_day_no") - 1
    gone = F.col("_next").isNull() | (F.col("_next") != F.col("_day_no") + 1)
    as_new = pairs.select(
        F.col("_day_no").alias("_d"),
        F.when(stayed, 0).otherwise(1).alias("added"),
        F.lit(0).alias("removed"),
        F.when(stayed, 1).otherwise(0).alias("kept"),
    )
    as_old = pairs.select(
        (F.col("_day_no") + 1).alias("_d"), F.lit(0).alias("added"), F.when(gone, 1).otherwise(0).alias("removed"), F.lit(0).alias("kept")
    )
    per_day = as_new.unionByName(as_old).groupBy("_d").agg(
        F.sum("added").alias("added"), F.sum("removed").alias("removed"), F.sum("kept").alias("kept")
    )
    cur = days.select(F.col(date_col).alias("effect_date"), F.col("_day_no").alias("_d"))
    prev = days.select(F.col(date_col).alias("previous_date"), (F.col("_day_no") + 1).alias("_d"))
    out = cur.join(prev, "_d", "inner").join(per_day, "_d", "left")
    return out.select(
        "effect_date",
        "previous_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "kept")],
    )


def latest_loaded_date(df: DataFrame, as_of, date_col: str = "effect_date"):
    """Greatest load day on or before ``as_of`` that has rows (``None`` if there is none).

    Only the date column is read; the single value comes back to the driver so
    the following read can prune to one partition with a literal filter.
    """
    row = df.where(F.col(date_col) <= F.lit(to_date(as_of))).agg(F.max(date_col).alias("d")).first()
    return None if row is None else row["d"]


def latest_snapshot(df: DataFrame, as_of, date_col: str = "effect_date") -> DataFrame:
    """A snapshot-loaded table read as its verdict says: the latest partition with rows on or before ``as_of``."""
    day = latest_loaded_date(df, as_of, date_col)
    if day is None:
        return df.where(F.lit(False))
    return df.where(F.col(date_col) == F.lit(day))


def treatment_window_rows(df: DataFrame, start, end, id_col: str = "trtmnt_id", date_col: str = "effect_date") -> DataFrame:
    """An append-loaded table read as its verdict says: rows loaded in ``[start, end]``, each id once.

    A re-sent row keeps only its earliest load day; ``min_by`` is a partial
    aggregate, so heavy ids are reduced before the shuffle.
    """
    cols = df.columns
    win = df.where(F.col(date_col).between(F.lit(to_date(start)), F.lit(to_date(end))))
    g = win.groupBy(id_col).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(date_col)).alias("_row"))
    return g.select(*[F.col(f"_row.{c}").alias(c) for c in cols])
