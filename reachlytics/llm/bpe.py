"""Byte-level BPE encoding and decoding of text columns with a given vocabulary.

A text is split by the vocabulary's pattern and each distinct piece of a block
of texts is encoded once.  Pieces of similar length are rows of one padded
matrix of token ids.  Every round merges, in every row at once, the leftmost
pair of the lowest rank; pair ranks come from a hash table, rows are shifted
left over the gap, and rows without a mergeable pair leave the matrix.

Both directions are maps over rows, so nothing is shuffled.  A null text counts
as an empty one and an empty text has no ids.
"""

from __future__ import annotations

import base64
import heapq
import re
from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Split pattern of the byte-level vocabularies: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: White space with the run of other characters after it.  No piece crosses from one such run into
#: the next, so a repeated run needs to be split and encoded only once.
_RUN = f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+"

_NO_PAIR = np.iinfo(np.int32).max
#: Longer pieces are merged one by one with a heap: a matrix round costs a whole row per merge.
_WIDEST = 128
#: Characters encoded together; bounds a task's memory whatever the size of its batches.
_BLOCK_CHARS = 1 << 23


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of their merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        keys = left.astype(np.int64) << 32 | right
        bits = max(4, int(len(keys) * 3).bit_length())
        self.shift = np.uint64(64 - bits)
        self.mask = (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.merged = np.full(1 << bits, _NO_PAIR, np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slot] == -1)
            _, first = np.unique(slot[free], return_index=True)
            placed = free[first]
            self.keys[slot[placed]] = keys[placed]
            self.merged[slot[placed]] = merged[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, merged, slot = keys[rest], merged[rest], (slot[rest] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids, which are also the pairs' ranks; the largest int32 where no token exists."""
        keys = left.astype(np.int64) << 32 | right
        slot = self._slot(keys)
        seen = self.keys[slot]
        found = np.where(seen == keys, self.merged[slot], _NO_PAIR)
        open_ = np.flatnonzero((seen != keys) & (seen != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self.mask
            seen = self.keys[slot[open_]]
            hit = seen == keys[open_]
            found[open_[hit]] = self.merged[slot[open_[hit]]]
            open_ = open_[~hit & (seen != -1)]
        return found


class Vocabulary:
    """Token byte strings by id; an id is also the rank of the merge that makes the token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        pairs = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.pairs = PairTable(*np.array(pairs, np.int32).reshape(-1, 3).T)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a rank file: one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)})

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def _pair_ids(self) -> dict[int, int]:
        used = self.pairs.keys != -1
        return dict(zip(self.pairs.keys[used].tolist(), self.pairs.merged[used].tolist()))

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces one after the other, and the number of ids of each piece."""
        whole = np.fromiter((self.ranks.get(p, -1) for p in pieces), np.int32, len(pieces))
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        done = [(np.flatnonzero(whole >= 0), whole[whole >= 0][:, None])]
        width, below = 2, 1
        while below < _WIDEST:
            rows = np.flatnonzero((whole < 0) & (size > below) & (size <= width))
            if len(rows):
                flat = self.byte_ids[np.frombuffer(b"".join([pieces[i] for i in rows]), np.uint8)]
                done += self._merge_rows(rows, flat, size[rows], width)
            width, below = width * 2, width
        done += [
            (np.array([i]), self._merge_long(pieces[i])[None, :])
            for i in np.flatnonzero((whole < 0) & (size > below))
        ]
        count = np.zeros(len(pieces), np.int64)
        for rows, ids in done:
            count[rows] = (ids >= 0).sum(axis=1)
        start = np.cumsum(count) - count
        out = np.empty(int(count.sum()), np.int32)
        for rows, ids in done:
            kept = ids >= 0
            out[(start[rows][:, None] + np.arange(ids.shape[1]))[kept]] = ids[kept]
        return out, count

    def _merge_rows(self, rows, flat, size, width) -> list[tuple[np.ndarray, np.ndarray]]:
        ids = np.full((len(rows), width), -1, np.int32)
        ids[np.arange(width) < size[:, None]] = flat
        rank = np.full((len(rows), width), _NO_PAIR, np.int32)
        at = ids[:, 1:] >= 0
        rank[:, :-1][at] = self.pairs.find(ids[:, :-1][at], ids[:, 1:][at])
        done = []
        while len(rows):
            best = rank.argmin(axis=1)
            merged = rank[np.arange(len(rows)), best]
            more = merged != _NO_PAIR
            if not more.all():
                done.append((rows[~more], ids[~more]))
                rows, ids, rank, best, merged = rows[more], ids[more], rank[more], best[more], merged[more]
                if not len(rows):
                    break
            every = np.arange(len(rows))
            source = np.arange(width - 1)
            source = source + (source > best[:, None])
            ids = np.take_along_axis(ids, source, axis=1)
            rank = np.take_along_axis(rank, source, axis=1)
            ids[every, best] = merged
            width -= 1
            for left in (best - 1, best):
                ok = (left >= 0) & (left < width - 1)
                r, c = every[ok], left[ok]
                a, b = ids[r, c], ids[r, c + 1]
                rank[r, c] = np.where(b >= 0, self.pairs.find(a, np.maximum(b, 0)), _NO_PAIR)
            last = best == width - 1
            rank[every[last], best[last]] = _NO_PAIR
        return done

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges in the same order for one long piece, in n log n time."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        find = self._pair_ids.get
        heap = [(m, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (m := find(a << 32 | b)) is not None]
        heapq.heapify(heap)
        while heap:
            merged, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (m := find(ids[left] << 32 | ids[right])) is not None:
                    heapq.heappush(heap, (m, left, ids[left], ids[right]))
        return np.array([x for x in ids if x >= 0], np.int32)

    def encode_texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after the other, and the number of ids of each text."""
        pieces, runs = regex.compile(PATTERN).findall, re.compile(_RUN).findall
        return _assembled(
            (runs(text or "") for text in texts),
            lambda distinct: _assembled(map(pieces, distinct), lambda few: self.encode_pieces([p.encode() for p in few])),
        )


def _assembled(parts, encode) -> tuple[np.ndarray, np.ndarray]:
    """Ids of lists of strings, where ``encode`` gives the ids of each distinct string once."""
    number = _Numbering()
    used, edges = array("i"), [0]
    for part in parts:
        used.extend(map(number.__getitem__, part))
        edges.append(len(used))
    used = np.frombuffer(used, np.int32)
    ids, count = encode(list(number))
    start, length = (np.cumsum(count) - count)[used], count[used]
    end = np.concatenate([[0], np.cumsum(length)])
    taken = np.repeat(start - end[:-1], length) + np.arange(end[-1])
    return ids[taken], np.diff(end[edges])


class _Numbering(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def _blocks(texts: pa.Array):
    """The texts in lists of about ``_BLOCK_CHARS`` characters."""
    block, chars = [], 0
    for text in texts:
        text = text.as_py()
        block.append(text)
        chars += len(text or "")
        if chars >= _BLOCK_CHARS:
            yield block
            block, chars = [], 0
    yield block


def share(spark: SparkSession, vocabulary: Vocabulary) -> Broadcast:
    """Send a vocabulary to the executors once, for :func:`encode` and :func:`decode`.

    A vocabulary has a fixed number of tokens, so its size doesn't grow with the corpus.
    """
    return spark.sparkContext.broadcast(vocabulary)


def encode(df: DataFrame, vocabulary: Broadcast, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add (or replace) the column ``ids`` with the token ids of each whole text."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        parts = [vocabulary.value.encode_texts(block) for block in _blocks(texts)]
        ends = np.cumsum(np.concatenate([[0], *(n for _, n in parts)])).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([x for x, _ in parts])))

    # Spark would run a deterministic function again inside whatever uses its column.
    return df.withColumn(ids, encoded.asNondeterministic()(F.col(text).cast("string")))


def decode(df: DataFrame, vocabulary: Broadcast, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """Add (or replace) the binary column ``data`` with the bytes that the token ids stand for.

    Null ids give no bytes.  An id outside the vocabulary is an error.
    """

    @F.arrow_udf("binary")
    def decoded(rows: pa.Array) -> pa.Array:
        token = vocabulary.value.tokens.__getitem__
        return pa.array([b"".join(map(token, row.values.to_pylist() if row.is_valid else ())) for row in rows], pa.binary())

    return df.withColumn(data, decoded(F.col(ids)))
