"""The operators' own interfaces: what they keep, cut and link, on rows built here."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reachlytics.llm import components, decontamination, exact_dedup, licenses, quality, secret_scan, sharding, simhash, url_filter, warc
from reachlytics.llm.simhash import BKTree


def test_one_document_of_each_near_duplicate_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text), (3, text), (9, text + " w1"), (1, "something else here now"), (None, "without an id at all")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in kept.collect()} == {3, 1, None}


def test_tree_finds_every_value_within_the_radius():
    draw, tree, seen = random.Random(2), BKTree(), []
    for value in draw.sample(range(1 << 11), 700):
        assert sorted(tree.add(value, 2)) == sorted(v for v in seen if (v ^ value).bit_count() <= 2)
        seen.append(value)


def test_components_of_random_graphs(spark):
    draw = random.Random(4)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(90)] + [(7, None)]
    root = {n: n for e in edges[:-1] for n in e if e[0] != e[1]}
    for _ in root:
        for a, b in edges[:-1]:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert Counter(tuple(r) for r in got.collect()) == Counter(root.items())


def test_passages_are_cut_and_leaked_documents_dropped(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 5)  # many small automata
    leak, other = (" ".join(f"{c}{i}" for i in range(12)) for c in "ab")
    clean = " ".join(f"c{i}" for i in range(40))
    docs = spark.createDataFrame([(1, clean), (2, f"{clean} {leak.upper()}, {clean}"), (3, leak), (4, None), (5, f"{clean}\n{other}!")], "doc_id long, text string")
    items = spark.createDataFrame([("x", leak), ("y", other)], "item_id string, text string")
    kept = {r.doc_id: r.text for r in decontamination.remove_overlaps(docs, items).collect()}
    assert kept == {1: clean, 2: f"{clean} , {clean}", 4: None, 5: f"{clean}\n!"}


def test_leaks_do_not_depend_on_how_items_are_split(spark, monkeypatch):
    draw = random.Random(6)

    def text(size):
        return " ".join(draw.choice("abc") for _ in range(size))

    # Made-up texts of three different words, so that runs occur in many items; with a very long, a short, an empty and a repeated item.
    items = [(f"i{k}", text(draw.randrange(2, 40))) for k in range(8)] + [("long", text(400)), ("short", "a b"), ("none", "."), (None, "c c c c"), ("null", None)]
    docs = [text(draw.randrange(0, 80)) for _ in range(60)] + [None]
    want = []
    for doc in docs:
        doc = (doc or "").split()
        hit, names = set(), set()
        for name, item in items:
            item = (item or "").replace(".", "").split()
            size = min(len(item), 6)
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(doc) - size + 1):
                if tuple(doc[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    names.add(name)
        want.append((len(doc), len(hit), sorted(names - {None})))
    documents = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items + items[:3], "item_id string, text string")
    for size in (20, 150, 100_000):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", size)
        found = decontamination.find_overlaps(documents, benchmark, window=6).orderBy("doc_id")
        got = found.select("overlap.n_words", decontamination.leaked_words(F.col("overlap")), "overlap.items").collect()
        assert [tuple(r) for r in got] == want


def test_notices_with_a_changed_word_are_found(spark):
    texts = ["Licensed under the Apache License, Version 2.0", "licensed under the apache software license version 2 0", "the apache license", None]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    labels = {r.doc_id: {(s.label, s.share == 1) for s in r.spans} for r in found}
    assert labels[0] == {("apache-2.0", True)}
    assert labels[1] == {("apache-2.0", False)}
    assert labels[2] == labels[3] == set()


def test_common_wordings_of_notices_are_found(spark):
    wordings = [
        ("Licensed under the MIT License", {"mit"}), ("Released under the terms of the MIT license.", {"mit"}),
        ("Licensed under the Apache Licence, Version 2.0", {"apache-2.0"}), ("available under the Apache License 2.0", {"apache-2.0"}),
        ("Licensed under the terms of the Apache License, Version 2.0", {"apache-2.0"}),
        ("Licensed beneath the Apache Licence version 2.0", {"apache-2.0"}),
        ("released under the BSD license", set()), ("Licensed under the Apache License, Version 1.1", set()),
        ("the license of the house under the hill, released to the mit", set()),
    ]
    texts = [(i, f"{before}{text} {after}") for i, (text, _) in enumerate(wordings) for before, after in [("", ""), ("one two " * 40, "three " * 40)]]
    found = licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [(r.doc_id, {s.label for s in r.spans}) for r in found if {s.label for s in r.spans} != wordings[r.doc_id][1]] == []
    twice = spark.createDataFrame([(1, "Licensed under the MIT License. " * 3)], "doc_id long, text string")
    assert [(s.first, s.end) for s in licenses.find_licenses(twice).first().spans] == [(1, 5), (6, 10), (11, 15)]


#: Made up for the tests; opens nothing.
MADE_UP_KEY = "wQ7rXkUtn2EMh/K7MvENG+bPxRfi3Yzq8KEYx3Lm"


def novel_strings(text):
    return [text[a:b] for a, kind, b in secret_scan.secret_spans(text) if kind == "novel"]


@pytest.mark.parametrize("before", ["export AWS_SECRET_ACCESS_KEY=", "PRIVATE_KEY=", "GET /list?auth=", "the key: SERVICE_CREDENTIALS_FILE_CONTENT="])
@pytest.mark.parametrize("padding", ["", "=", "=="])
def test_secrets_after_a_name_and_an_equals_sign_are_found(before, padding):
    assert novel_strings(f"{before}{MADE_UP_KEY}{padding}\nnext line") == [MADE_UP_KEY + padding]


@pytest.mark.parametrize("between", [0, 300, 340, 380, 500])
def test_every_copy_of_a_secret_is_found(between):
    call = f"curl -H 'Authorization: Bearer {MADE_UP_KEY}' http://a.com/"
    assert novel_strings(f"{call}x\n{'and then ' * (between // 9)}\n{call}y") == [MADE_UP_KEY] * 2


def test_shards_follow_their_weights(spark):
    rows = spark.range(40_000).select(sharding.shard_of(F.col("id"), [1, 3, 0]).alias("shard"))
    assert {r.shard: round(r["count"] / 10_000) for r in rows.groupBy("shard").count().collect()} == {0: 1, 1: 3}
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("id"), [0, 0])


def test_decisions_reach_aliases(spark):
    link = '<html><link rel="canonical" href="{}">'
    move = '<meta http-equiv="refresh" content="0; url={}">'
    pages = [
        (1, "http://bad.com/x", "text"), (2, "http://other.net/y", link.format("http://bad.com/x")), (3, "http://third.net/", move.format("//other.net/y")),
        (4, "http://free.net/a", link.format("/b")), (5, "http://free.net/b", link.format("https://good.org/")), (6, "http://good.org", None),
        (7, "http://free.net/b?utm_source=z", link.format("http://bad.com/q")), (8, "http://alone.net/", ""), (9, None, link.format("http://bad.com/x")),
    ]
    rules = [url_filter.Rule("block", "bad.com", "/"), url_filter.Rule("allow", "good.org", "")]
    got = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    blocked = {r.page_id for r in got.collect() if r.verdict == "block"}
    assert blocked == {1, 2, 3}


def test_archives_in_small_chunks(spark, tmp_path):
    payloads = ["", "é" * 333, "x" + warc.VERSION * 9, "a\r\n\r\nb" * 40, None]
    pages = spark.createDataFrame([(i, "http://a\r\nb", p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/a", chunk=50)
    got = warc.read_records(spark, f"{tmp_path}/a").collect()
    assert all(r.intact for r in got)
    assert {int(r.page_id): r.payload_bytes for r in got} == {i: len((p or "").encode()) for i, p in enumerate(payloads)}
    chunks = warc.read_chunks(spark, f"{tmp_path}/a").orderBy("page_id", "record", "chunk_no").collect()
    parts = {}
    for r in sorted(chunks, key=lambda r: r.chunk_no):
        assert len(r.data) <= 50
        parts[r.record] = parts.get(r.record, b"") + bytes(r.data)
    assert Counter(parts.values()) == Counter((p or "").encode() for p in payloads)


def test_archives_of_texts_that_end_in_the_version(spark, tmp_path):
    version = warc.VERSION.strip()
    payloads = [version, "text " + version, "x" * 42 + version + " and more", version * 20, "x" * 42 + warc.VERSION, "plain"]
    ends = ["", " ", "  ", "/"]
    pages = [(f"{i} {version}{end}", f"http://a.com/{version}{end}", p) for i, p in enumerate(payloads) for end in ends]
    warc.write_archives(spark.createDataFrame(pages, "page_id string, url string, html string"), f"{tmp_path}/a", chunk=50)
    got = warc.read_records(spark, f"{tmp_path}/a").collect()
    assert all(r.intact for r in got)
    size = {page: len(p) for page, _, p in pages}
    assert Counter((r.page_id, r.url, r.payload_bytes) for r in got) == Counter((page, url, size[page]) for page, url, _ in pages)


def test_quality_without_both_labels_keeps_everything(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    model = quality.fit_on_labels(docs, labels)
    assert {r.score for r in quality.score_quality(docs, model).collect()} == {0.5}


def test_license_names_and_tags_are_found(spark):
    wordings = [
        ("// SPDX-License-Identifier: MIT", {"mit"}), ("SPDX-License-Identifier: Apache-2.0", {"apache-2.0"}),
        ("Creative Commons Attribution 4.0 International", {"cc-by"}), ("Creative Commons Attribution-NonCommercial 4.0", {"cc-by-nc"}),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", {"isc"}),
        ("the license identifier of a car", set()),
    ]
    found = licenses.find_licenses(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(wordings)], "doc_id long, text string")).collect()
    assert {r.doc_id: {s.label for s in r.spans} for r in found} == {i: labels for i, (_, labels) in enumerate(wordings)}


@pytest.mark.parametrize("text", [
    "token count by department_of_mathematics_and_statistics", "the key is in /usr/local/share/applications/firefox-browser",
    "secret garden-in-the-morning-sun", "private repositories_of_the_organisation",
])
def test_names_in_short_texts_are_no_secrets(text):
    assert novel_strings(text) == [] and novel_strings(f"the key {MADE_UP_KEY}") == [MADE_UP_KEY]


def test_known_secrets_hide_overlapping_candidates():
    lines = [f"token: {'0123456789abcdef' * 2}", f"auth {MADE_UP_KEY}", "token = abc", f"key {MADE_UP_KEY}"] * 3000
    assert novel_strings("\n".join(lines)) == [MADE_UP_KEY] * 6000


def test_links_with_entities_meet_their_page(spark):
    pages = [(1, "http://bad.com/x?a=1&b=2", ""), (2, "http://other.net/", '<link rel="canonical" href="http://bad.com/x?a=1&amp;b=2">')]
    got = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), [url_filter.Rule("block", "bad.com", "/")])
    assert {r.verdict for r in got.collect()} == {"block"}


def test_duplicates_of_tables_with_any_column_type(spark):
    docs = spark.range(6).selectExpr("id % 2 AS doc_id", "IF(id < 4, 'same', NULL) AS text", "map('k', id) AS meta", "array(NULL, id) AS parts")
    kept = exact_dedup.drop_duplicates(docs).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(0, ""), (0, "same")] and all("k" in r.meta for r in kept)


def test_archive_of_another_writer(spark, tmp_path):
    # A hand-made archive in the older version, with header names in other letters.
    body = "HTTP/1.1 200 OK\r\n\r\nhello"
    record = "WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:uuid:{}>\r\nWARC-Target-URI: http://a.com/\x85x\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    (tmp_path / "old.warc").write_bytes("".join(record.format(i, len(body), body) for i in range(2)).encode())
    got = warc.read_records(spark, str(tmp_path / "old.warc"), version="1.0").collect()
    assert [(r.url, r.record_type, r.payload_bytes) for r in got] == [("http://a.com/\x85x", "response", len(body))] * 2


def test_archive_dates_are_utc_and_revisits_have_a_profile(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        warc.write_archives(spark.createDataFrame([(i, "http://a", "x" * 200) for i in range(2)], "page_id long, url string, html string"), f"{tmp_path}/a")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    lines = [r.value for r in spark.read.text(f"{tmp_path}/a").collect()]
    written = [dt.datetime.fromisoformat(line[11:].strip()) for line in lines if line.startswith("WARC-Date")]
    assert len(written) == 2 and all(abs(w - dt.datetime.now(dt.UTC)) < dt.timedelta(minutes=5) for w in written)
    assert sum(line.startswith("WARC-Profile") for line in lines) == 1
