"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; a bit is set when more than half of the text's word shingles have it set
in their hash.  Documents whose fingerprints differ in at most ``distance`` bits are linked, and
linked documents form groups.

The search runs over distinct fingerprints, so any number of equal texts costs one entry.  The 64
bits are cut into blocks; two linked fingerprints agree in all but ``distance`` of them.  For every
way to leave out ``distance`` blocks there is a shard per value of the other blocks, so linked
fingerprints meet in a shard.  Each shard builds a BK-tree (children keyed by their Hamming distance
to the parent) and follows only edges within the radius.  With ``distance`` 2 a shard's members
differ in 16 bits at most, so it has at most 65,536 entries however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reachlytics.llm.components import connected_components
from reachlytics.sources.workspace import cut_lineage

SHINGLE = 3
DISTANCE = 2
_SEED = 42
_BLOCKS = 8
_CHUNK = 1 << 16


def fingerprint_text(text: str | None, shingle: int = SHINGLE) -> int:
    """Unsigned fingerprint of one text: ASCII letters lower-cased, words split at ASCII white space.

    A text with fewer words than a shingle is one shingle; without words the fingerprint is zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = list(map(len, words))
    ends = [end + i for i, end in enumerate(accumulate(sizes))]
    starts = [end - size for end, size in zip(ends, sizes)]
    spans = list(zip(starts, ends[shingle - 1 :])) or [(0, len(joined))]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(spans), _CHUNK):
        part = spans[at : at + _CHUNK]
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], _SEED) for a, b in part), "<u8", len(part))
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(spans), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """Fingerprint of a text column as a signed long with the same 64 bits."""

    @F.arrow_udf("bigint")
    def made(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((fingerprint_text(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return made(text.cast("string"))


class BKTree:
    """Distinct fingerprints as a tree; a child's key is its Hamming distance to the parent."""

    def __init__(self):
        self.root: tuple[int, dict] | None = None

    def add(self, value: int, radius: int) -> list[int]:
        """Insert a new value; returns the earlier values within the radius."""
        if self.root is None:
            self.root = (value, {})
            return []
        near, todo = [], [self.root]
        while todo:
            other, children = todo.pop()
            away = (value ^ other).bit_count()
            if away <= radius:
                near.append(other)
            todo += [child for key, child in children.items() if -radius <= key - away <= radius]
        other, children = self.root
        while (away := (value ^ other).bit_count()) in children:
            other, children = children[away]
        children[away] = (value, {})
        return near


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect all values of a shard which chains within the radius connect: under one per value."""
    tree, parent = BKTree(), {}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in values:
        parent[value] = value
        for other in tree.add(value, radius):
            a, b = top(value), top(other)
            if a != b:
                parent[a] = b
                yield value, other


def _links(prints: DataFrame, distance: int) -> DataFrame:
    width = 64 // _BLOCKS
    masks = []
    for out in combinations(range(_BLOCKS), distance):
        mask = (1 << 64) - 1 - sum(((1 << width) - 1) << width * block for block in out)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    way = F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(m)) for m in masks))).alias("way", "fixed")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, [c.to_numpy(zero_copy_only=False) for c in batch.columns]], axis=1)
            last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0)).max(initial=-1) + 1
            yield from _shards(rows[:, :last], distance)
            rest = rows[:, last:]
        yield from _shards(rest, distance)

    shards = prints.select("print", way).select(F.col("way").cast("bigint"), "fixed", "print")
    return shards.repartition("way", "fixed").sortWithinPartitions("way", "fixed").mapInArrow(linked, "a bigint, b bigint")


def _shards(rows: np.ndarray, distance: int) -> Iterator[pa.RecordBatch]:
    """Links inside the runs of rows with equal shard columns; a shard of one has none."""
    edge = np.flatnonzero(np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0), True]) if rows.size else np.zeros(1, int)
    many = np.flatnonzero(np.diff(edge) > 1)
    found = [
        link for a, b in zip(edge[many].tolist(), edge[many + 1].tolist())
        for link in shard_links((rows[2, a:b].view(np.uint64)).tolist(), distance)
    ]
    if found:
        a, b = np.array(found, np.uint64).view(np.int64).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (signed long) and ``component_id``.

    ``component_id`` is the smallest id that links reach, the document's own included.  Null and
    wordless texts have fingerprint zero and are linked like others.  Null ids never name a group;
    a group without any id has a null ``component_id``.
    """
    if not 0 <= distance < _BLOCKS:
        raise ValueError(f"distance must be from 0 to {_BLOCKS - 1}")
    prints = cut_lineage(docs.select(F.col(doc_id).alias("id"), fingerprint(F.col(text), shingle).alias("print")))
    distinct = cut_lineage(prints.groupBy("print").agg(F.min("id").alias("least")))
    roots = connected_components(_links(distinct, distance)).withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias(doc_id), F.col("print").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **rule) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Ids name documents, so rows that repeat the kept id all stay; rows without an id stay too.
    """
    kept = near_duplicate_groups(docs, doc_id, text, **rule).where(F.col("component_id") != F.col(doc_id)).select(doc_id)
    return docs.join(kept.distinct(), doc_id, "left_anti")
