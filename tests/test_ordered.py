"""Running values and joins of busy keys, with groups cut into small pieces, against plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from reachlytics.functions.ordered import MAX, SUM, XOR, join_weighted, numbered, running, split_groups


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(3)
    made = [(draw.choice("aaaaab"), draw.choice([None, *range(40)]), i, draw.randrange(100)) for i in range(400)]
    return made, spark.createDataFrame(made, "k string, t int, id int, v bigint").repartition(5)


@pytest.mark.parametrize("piece_rows", [7, 1000])
def test_running_values_match_a_loop(rows, piece_rows):
    made, table = rows
    values = {"total": (*SUM, F.col("v")), "bits": (*XOR, F.col("v")), "top": (*MAX, F.col("v"))}
    for own in (True, False):
        found = {r.id: (r.total, r.bits, r.top) for r in running(table, ["k"], ["t", "id"], values, piece_rows, own).collect()}
        assert len(found) == len(made)
        for key in "ab":
            total, bits, top = 0, 0, None
            for _, _, i, v in sorted((r for r in made if r[0] == key), key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
                before = (total, bits, top) if top is not None else (None, None, None)
                total, bits, top = total + v, bits ^ v, max(v, top or 0)
                assert found[i] == ((total, bits, top) if own else before)


def test_positions_have_no_gaps_where_rows_repeat(rows):
    made, table = rows
    places = [r.position for r in numbered(table.unionByName(table), ["k"], ["t", "id"], piece_rows=9).where("k = 'a'").collect()]
    assert sorted(places) == list(range(1, 1 + 2 * sum(r[0] == "a" for r in made)))


def test_busy_keys_join_like_others(rows):
    _, table = rows
    sizes = table.groupBy("k").agg(F.count("*").alias("n"))
    for busy in (1, 100, 1000):
        assert join_weighted(table, sizes, ["k"], "n", busy).exceptAll(table.join(sizes, "k")).isEmpty()
        assert join_weighted(table, sizes, ["k"], "n", busy).count() == table.count()


@pytest.mark.parametrize("tactic", ["CAST(NULL AS string)", "repeat('T', 40) || id"])
def test_busy_days_are_split_whatever_their_ids(spark, tactic):
    day = spark.range(5000).select(F.lit("c").alias("client"), F.expr(tactic).alias("tactic"), (F.col("id") * 7 % 5000).alias("revenue"))
    pieces = split_groups(day, ["client"], ["tactic", "revenue"], piece_rows=500).groupBy("_piece").count().collect()
    assert len(pieces) > 4 and max(p["count"] for p in pieces) < 3000
