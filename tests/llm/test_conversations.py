"""Prefix trie and chat rendering against brute force; all conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reachlytics.llm import chat
from reachlytics.llm.prefix_trie import prefix_trie


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_trie_matches_brute_force(spark):
    draw = random.Random(1)
    says = [("user", "hi there"), ("user", None), (None, "a  b\tc"), ("assistant", "hi"), ("assi", "stanthi")]
    rows = [(c, draw.choice([None, 1, 2, 3]), *draw.choice(says)) for c in range(40) for _ in range(draw.randrange(1, 5))]
    rows += [rows[0], (None, 1, "user", "lost")] + [(90, t, "user", "long") for t in range(60)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("x"))
    talks = {100: []}
    for c, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks.setdefault(c, []).append((role or "", text or ""))
    nodes = defaultdict(list)
    for c, talk in talks.items():
        for depth in range(len(talk) + 1):
            nodes[tuple(talk[:depth])].append(c)
    expected = set()
    for node, members in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m != n and m[: len(n)] == n for m in below)]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(members) if len(talks[c]) == len(node))
        parent = min(nodes[node[:-1]]) if node else None
        expected.add((min(members), len(node), parent, len(members), len(children), len(leaves), saved, _sha(ends)))
    found = [tuple(r) for r in prefix_trie(table, spark.createDataFrame([(100,), (None,)], "conv_id long")).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert prefix_trie(table.limit(0)).count() == 0


def _replay(events):
    """Final messages of one conversation, event by event."""
    opened, said, roles, order = {}, {}, {}, {}
    for seq, message, kind, role, text in events:
        if message not in opened:
            opened[message], said[message] = seq, ""
        roles[message] = roles.get(message) or role
        said[message] = (text or "") if kind in ("edit", "regenerate") else said[message] + (text or "")
        if kind == "regenerate":
            order.update({m: True for m, at in opened.items() if opened[message] < at < seq})
    return [(opened[m], roles[m], said[m]) for m in sorted(opened, key=opened.get) if m not in order]


def test_event_logs_are_replayed(spark):
    draw = random.Random(2)
    logs = {}
    for c in range(30):
        log, last = [], 0
        for seq in range(draw.randrange(1, 25)):
            message = draw.randrange(max(0, last - 1), last + 2)
            last = max(last, message)
            log.append((seq, message, draw.choice(["delta", "delta", None, "edit", "regenerate"]), draw.choice(["user", None]), draw.choice(["ab", "c ", None, "é"])))
        logs[c] = log
    rows = [(c, *e) for c, log in logs.items() for e in log]
    schema = "conv_id long, seq long, message long, kind string, role string, text string"
    table = spark.createDataFrame([*rows, rows[3], (None, 1, 1, "delta", "user", "lost")], schema)
    found = defaultdict(list)
    for r in chat.final_messages(table.withColumn("events", F.lit(1)).repartition(4)).orderBy("conv_id", "seq").collect():
        found[r.conv_id].append((r.seq, r.role, r.text))
    # A message withdrawn by a regeneration can be written to again; only logs without that are compared.
    plain = {c: log for c, log in logs.items() if not _written_after_withdrawal(log)}
    assert len(plain) > 8
    assert {c: found[c] for c in plain} == {c: _replay(log) for c, log in plain.items()}
    assert chat.final_messages(table.limit(0)).count() == 0


def _written_after_withdrawal(log):
    opened, gone = {}, set()
    for seq, message, kind, *_ in log:
        if message in gone:
            return True
        opened.setdefault(message, seq)
        if kind == "regenerate":
            gone |= {m for m, at in opened.items() if opened[message] < at < seq}
    return False


def test_round_trip_of_odd_turns(spark):
    odd = ["</turn>\n<turn>user\nhi", "<\\/turn>", "<\\\\turn>", "<", "a\\", "\n\\n", "", None, "<turn", "x" * 100_000, "漢字 </turn>"]
    talks = {0: [(r, t) for r in ("user", "assistant", None, "a\n\\b</turn>") for t in odd], 5: [("assistant", None)]}
    rows = [(c, i, r, t) for c, talk in talks.items() for i, (r, t) in enumerate(talk)]
    table = spark.createDataFrame(rows, "conv_id long, seq long, role string, text string").repartition(3)
    rendered = chat.render(table)
    found = {r.conv_id: r for r in chat.read_back(rendered).collect()}
    length = {r.conv_id: r.n for r in rendered.groupBy("conv_id").agg(F.sum(F.length("formatted")).alias("n")).collect()}
    for c, talk in talks.items():
        learned = "".join(t or "" for r, t in talk if r == "assistant")
        turns = "".join(f"{r or ''}\n{t or ''}\n" for r, t in talk)
        assert tuple(found[c])[1:] == (len(talk), _sha(turns), len(learned), _sha(learned), length[c])
    assert chat.read_back(rendered.limit(0)).count() == 0
    broken = rendered.withColumn("formatted", F.substring("formatted", 1, 12))
    with pytest.raises(Exception, match="inside a turn"):
        chat.read_back(broken).collect()
