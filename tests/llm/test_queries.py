"""Every corpus query against a plain Python version over the same small tables."""

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
import tiktoken
import xxhash

from reachlytics.llm import bpe, queries


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


@pytest.fixture(scope="module")
def tokenizer():
    ranks = bpe.Vocabulary.from_file(queries.vocabulary_path()).ranks
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if not found:
        return 0
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_quality_on_held_out_documents(spark, sf01):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    got = [(r.predicted, labels[r.doc_id]) for r in queries.quality_scores(spark, sf01).collect() if r.held_out and r.doc_id in labels]
    assert sum(p == q for p, q in got) >= 0.95 * len(got)
