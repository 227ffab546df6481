"""Running values along ordered groups of any size, without one task holding a whole group.

A window puts all rows of a group into one task.  Here a group with more than
``piece_rows`` rows is first cut into pieces along its order: a sample that
depends on the rows alone names the cuts, windows run inside the pieces, and the
totals of a group's earlier pieces are carried over to the later ones.  There is
at most about one cut per ``piece_rows`` rows of input, so cuts and totals are
broadcast.  Without such a group the extra branches are empty, and adaptive
execution drops them before they read anything.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups with more rows than this are divided.
PIECE_ROWS = 1_000_000
#: A group's cuts travel as one array; groups of over a thousand pieces get larger ones.
_MOST_CUTS = 1_000


def split_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], sizes: DataFrame | None = None, piece_rows: int = PIECE_ROWS
) -> DataFrame:
    """Add ``_piece``: 0 in groups of ordinary size, else 1, 2, ... along ``order`` (ascending, NULL first).

    ``keys`` must not be NULL.  ``sizes`` may give the rows per group as ``_size`` if they are
    known.  Rows that are equal in all ``order`` columns stay in one piece.
    """
    if sizes is None:
        sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    step = F.greatest(F.lit(piece_rows), F.col("_size") / _MOST_CUTS).cast("bigint")
    busy = sizes.where(F.col("_size") > piece_rows).select(*keys, step.alias("_step"))
    place = F.struct(*order)
    sampled = rows.join(F.broadcast(busy), list(keys)).where(F.pmod(F.xxhash64(*order), F.col("_step")) == 0)
    cuts = sampled.groupBy(*keys).agg(F.collect_set(place).alias("_cuts"))
    piece = F.size(F.filter("_cuts", lambda cut: cut <= place)) + 1
    whole = rows.join(F.broadcast(cuts.select(*keys)), list(keys), "left_anti").withColumn("_piece", F.lit(0))
    cut = rows.join(F.broadcast(cuts), list(keys)).select(*rows.columns, piece.alias("_piece"))
    return whole.unionByName(cut)


def carried(rows: DataFrame, keys: Sequence[str], totals: Mapping[str, tuple[Callable[[Column], Column], Column]]) -> DataFrame:
    """What the earlier pieces of a divided group add up to: one row per piece, NULL for a group's first.

    ``totals`` maps a column to ``(aggregate, value)``.  The table is as short as the list of cuts.
    """
    pieces = rows.where(F.col("_piece") > 0).groupBy(*keys, "_piece").agg(
        *[aggregate(value).alias(name) for name, (aggregate, value) in totals.items()]
    )
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.select(*keys, "_piece", *[aggregate(F.col(name)).over(earlier).alias(name) for name, (aggregate, _) in totals.items()])


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, tuple[Callable[[Column], Column], Callable[[Column, Column], Column], Column]],
    piece_rows: int = PIECE_ROWS,
    own: bool = True,
) -> DataFrame:
    """Add running values of each group along ``order`` (ascending, NULL first).

    They cover the rows up to this one, or with ``own=False`` those before it (NULL if there are
    none).  ``values`` maps a new column to ``(aggregate, merge, value)``; ``merge`` joins the
    results of two pieces.  ``SUM``, ``XOR`` and ``MAX`` below hold the first two.  ``keys`` must
    not be NULL.  Rows equal in all ``order`` columns come in any order.
    """
    split = split_groups(rows, keys, order, piece_rows=piece_rows)
    before = carried(split, keys, {f"_before_{name}": (aggregate, value) for name, (aggregate, _, value) in values.items()})
    inside = Window.partitionBy(*keys, "_piece").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    inside = inside.rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    found = split.select("*", *[aggregate(value).over(inside).alias(name) for name, (aggregate, _, value) in values.items()])
    merged = [
        F.coalesce(merge(F.col(f"_before_{name}"), F.col(name)), f"_before_{name}", name).alias(name)
        for name, (_, merge, _) in values.items()
    ]
    return found.join(F.broadcast(before), [*keys, "_piece"], "left").select(*rows.columns, *merged)


SUM = (F.sum, lambda a, b: a + b)
XOR = (F.bit_xor, lambda a, b: a.bitwiseXOR(b))
MAX = (F.max, F.greatest)


def numbered(rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "position", piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Add each row's position in its group, from 1."""
    return running(rows, keys, order, {name: (*SUM, F.lit(1).cast("bigint"))}, piece_rows)


def join_weighted(rows: DataFrame, table: DataFrame, keys: Sequence[str], weight: str, busy: int = PIECE_ROWS) -> DataFrame:
    """Inner join of ``rows`` to ``table``, which has one row per key and, in ``weight``, how many rows match it.

    Keys with more than ``busy`` matches would each fill a task.  There is at most one of them
    per ``busy`` rows, so they are broadcast; the other keys meet in an ordinary join.
    """
    heavy, on = table.where(F.col(weight) > busy), list(keys)
    light = rows.join(F.broadcast(heavy.select(*keys)), on, "left_anti").join(table.where(F.col(weight) <= busy), on)
    return light.unionByName(rows.join(F.broadcast(heavy), on))
