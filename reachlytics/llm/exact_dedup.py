"""Exact duplicates: rows grouped by a 128-bit content hash and the compared bytes of their texts.

The text is part of the grouping key beside its hash.  Sorting and hashing see the 16 bytes first,
and texts whose hashes collide still form groups of their own.  Copies inside a task merge before
the shuffle, so a text that fills a third of the corpus travels once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _content(text: str) -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def _hash(content: Column) -> Column:
    return F.unhex(F.md5(content.cast("binary")))


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep`` names the id of a group that stays, ``smallest`` or ``largest``.  A null text equals an
    empty one.  Ids name documents: rows that repeat the kept id are all marked as kept.  Null ids
    count in the size and are kept only if the group has no other id.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(doc_id).alias("id"), _content(text).alias("content")).withColumn("hash", _hash(F.col("content")))
    groups = rows.groupBy("hash", "content").agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
    digest = F.sha2(F.col("content").cast("binary"), 256).alias("text_sha256")
    named = groups.select("hash", digest, "keep_id", "group_size")
    return rows.select("id", "hash", digest).join(named, ["hash", "text_sha256"]).select(
        F.col("id").alias(doc_id), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    The row with the smallest (or largest) id stays, rows without an id last; further ties are
    settled by a hash of the other columns, which may be of any type, so repeated rows leave one.
    """
    best, unnamed = {"smallest": (F.min_by, F.col(doc_id).isNull()), "largest": (F.max_by, F.col(doc_id).isNotNull())}[keep]
    others = F.struct(F.col(text).isNull().alias("no text"), *(c for c in docs.columns if c != text))
    content = _content(text)
    groups = docs.groupBy(_hash(content).alias("hash"), content.alias("content")).agg(
        best(others, F.struct(unnamed.alias("rank"), F.col(doc_id).alias("id"), F.xxhash64(F.to_json(others)).alias("tie"))).alias("row")
    )
    row = F.col("row")
    kept_text = F.when(~row["no text"], F.col("content")).alias(text)
    return groups.select(*(kept_text if c == text else row[c].alias(c) for c in docs.columns))
