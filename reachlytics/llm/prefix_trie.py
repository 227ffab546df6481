"""Trie of conversation prefixes, built from whole sequences.

Conversations that share their first turns (a common system prompt, branches of one chat) can be
trained on or served from one copy of these turns.  The trie has a node for every distinct
sequence of first turns and says what sharing it saves:

1. a conversation is known by 128 bits over the content and position of its turns, so identical
   ones group into one sequence with a weight and a list of the conversations that end there;
2. sequences that are proper prefixes of others drop out in an anti-join; the rest are the leaves;
3. the prefixes of the weighted sequences are aggregated into nodes.

What a node gathers from its subtree comes in one pass as well: every node belongs to the sequence
of its smallest conversation, whose turns carry its share upwards as running sums.  No pairs of
nodes are formed, and no step holds a conversation or a node's conversations in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlytics.functions.ordered import SUM, XOR, join_weighted, numbered, running
from reachlytics.sources.workspace import store

NODE = ("depth", "key_a", "key_b")
WORD = r"[^\x20\x09-\x0D]+"


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: distinct sequence of first turns (``role``, ``text``), from the empty one.

    * ``conv_id``: its smallest conversation; ``depth``: its turns; ``parent_conv_id``: the
      smallest conversation of the node one turn shorter, null for the root;
    * ``n_convs``: conversations that start with it; ``n_children``: nodes one turn longer;
      ``n_leaves``: nodes of its subtree, itself included, without children;
    * ``saved_tokens``: words of last turns over its subtree, each counted once less than
      conversations share it;
    * ``ends_sha256``: SHA-256 of the ids of the conversations that end here, ascending and
      joined by commas.

    Turns are ordered by ``turn`` (null first), then role and text; equal rows are turns of their
    own.  Null roles and texts count as empty; rows without ``conv_id`` drop.  ``conversations``
    may list further ids, which have no turns.  An empty table gives no nodes.  Other columns
    are not read.
    """
    paths = store(_paths(turns, conversations), "trie")
    ends = paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    sequences = ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"))
    size = (F.col("depth") + 1).alias("size")
    kept = store(join_weighted(paths, sequences.select("conv_id", "weight", size), ["conv_id"], "size"), "trie")

    inner = kept.where("depth + 1 < size").select(*NODE).distinct()
    leaves = sequences.join(inner, list(NODE), "left_anti").select(*NODE, F.lit(1).alias("leaf"))
    nodes = kept.groupBy(*NODE).agg(
        F.min("conv_id").alias("first"), F.sum("weight").alias("n_convs"), F.count(F.lit(1)).alias("sequences")
    )
    nodes = store(nodes.join(leaves, list(NODE), "left"), "trie")

    own = F.col("conv_id") == F.col("first")
    steps = store(
        join_weighted(kept, nodes, list(NODE), "sequences").select(
            *NODE, "turn_a", "turn_b", "conv_id", (-F.col("depth")).alias("height"), own.alias("own"),
            F.when(own, (F.col("n_convs") - 1) * F.col("words")).otherwise(0).alias("saved"),
            F.when(own & F.col("leaf").isNotNull(), 1).otherwise(0).cast("bigint").alias("leaf"),
        ),
        "trie",
    )
    upwards = running(steps, ["conv_id"], ["height"], {"saved_tokens": (*SUM, F.col("saved")), "n_leaves": (*SUM, F.col("leaf"))})
    gathered = upwards.groupBy(*NODE).agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))
    parent = ((F.col("depth") - 1).alias("depth"), *(F.col(f"key_{h}").bitwiseXOR(F.col(f"turn_{h}")).alias(f"key_{h}") for h in "ab"))
    below = steps.where("own and depth > 0").select(*parent, F.col("conv_id").alias("child"), F.col("depth").alias("child_depth"))
    children = below.groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.join(children, list(NODE)).select(*NODE, F.col("first").alias("parent_conv_id"), "n_children")
    parent_of = join_weighted(below, parents, list(NODE), "n_children").select(
        F.col("child").alias("first"), F.col("child_depth").alias("depth"), "parent_conv_id"
    )
    return (
        nodes.join(gathered, list(NODE))
        .join(children, list(NODE), "left")
        .join(_digests(ends), list(NODE), "left")
        .join(parent_of, ["first", "depth"], "left")
        .select(
            F.col("first").alias("conv_id"),
            F.col("depth").cast("bigint").alias("depth"),
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every prefix of every conversation: its key, the key's share of its last turn, and that turn's words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", role.alias("role"), text.alias("text"))
    placed = numbered(said, ["conv_id"], ["turn", "role", "text"], "depth")
    content = F.md5(F.concat_ws(":", "depth", F.length("role"), "role", "text").cast("binary"))
    short = store(placed.select(
        "conv_id", "depth", F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("words"),
        _half(content, 1).alias("turn_a"), _half(content, 17).alias("turn_b"),
    ), "trie")
    keyed = running(short, ["conv_id"], ["depth"], {"key_a": (*XOR, F.col("turn_a")), "key_b": (*XOR, F.col("turn_b"))})
    ids = short.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").where(F.col("conv_id").isNotNull()))
    none = F.lit(0).cast("bigint")
    roots = ids.distinct().select("conv_id", *[none.alias(c) for c in ("depth", "words", "turn_a", "turn_b", "key_a", "key_b")])
    return keyed.unionByName(roots)


def _half(digest: Column, start: int) -> Column:
    """Sixteen hexadecimal digits of a digest as a signed number."""
    return F.conv(F.substring(digest, start, 16), 16, -10).cast("bigint")


def _digests(ends: DataFrame) -> DataFrame:
    """Digest of the ascending ids that end at each node, streamed through the task in sorted batches."""
    listed = ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return listed.mapInArrow(_digest_batches, "depth long, key_a long, key_b long, ends_sha256 string")


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    names = [*NODE, "ends_sha256"]
    done = []
    for node, members in groupby(rows, key=lambda row: row[:3]):
        digest = hashlib.sha256(str(next(members)[3]).encode())
        for member in members:
            digest.update(b",%d" % member[3])
        done.append((*node, digest.hexdigest()))
        if len(done) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
            done = []
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
