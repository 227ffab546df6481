"""Find and remove benchmark passages in documents with a generalised suffix automaton.

The automaton holds every run of words of the benchmark items.  The words of a document stream
through it; after each word it knows the longest run ending there that some item contains.  Runs of
at least ``window`` words are leaked passages.  An item with fewer words counts when all of it occurs.

Documents are mapped row by row, once, without a shuffle.  Items are split into blocks of bounded
size.  Each block becomes one automaton, built in a task and stored in the shared folder; workers hold
one at a time, so benchmarks of any size fit and none passes through the driver.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlytics.llm.words import cut_words, word_array, words
from reachlytics.sources.workspace import run_dir

#: Words in a leaked passage at least.
WINDOW = 10
#: Item words in one automaton, on average: about 0.1 GB in each Python worker.
BLOCK_WORDS = 100_000
#: A document is dropped when leaked passages make up more than this share of its words.
MAX_COVERAGE = 0.5

OVERLAP = "struct<n_words:bigint,spans:array<struct<first:int,end:int>>,items:array<string>>"
_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
        ("items", pa.list_(pa.string())),
    ]
)


class SuffixAutomaton:
    """Every run of words of the given items, and which items hold each run of ``window`` words."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.steps: list[dict] = [{}]
        self.link, self.length = [-1], [0]
        last = 0
        for k, (_, item) in enumerate(items):
            for word in [*item, k]:  # the number k occurs in no text and keeps items apart
                last = self._append(last, word)
        #: The state of the last ``window`` words of a longer run.
        self.cut = list(range(len(self.link)))
        for state in sorted(self.cut, key=self.length.__getitem__):
            if self.length[self.link[state]] >= window and state:
                self.cut[state] = self.cut[self.link[state]]
        self.holders: dict[int, set] = {}
        whole: dict[int, set] = {}
        for name, item in items:
            if 0 < len(item) < window:
                *_, (_, state, _) = self._matches(item)
                whole.setdefault(state, set()).add((len(item), name))
            for _, state, length in self._matches(item):
                if length >= window:
                    self.holders.setdefault(self.cut[state], set()).add(name)
        #: Short items that end where a state's runs end, with their numbers of words.
        self.short: dict[int, set] = {}
        if whole:
            for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
                found = self.short.get(self.link[state], set()) | whole.get(state, set())
                if found:
                    self.short[state] = found

    def _append(self, last: int, word) -> int:
        """Lengthen the run of state ``last`` by a word; returns the state of the longer run."""
        new = self._state({}, self.length[last] + 1)
        at = last
        while at >= 0 and word not in self.steps[at]:
            self.steps[at][word] = new
            at = self.link[at]
        if at < 0:
            self.link[new] = 0
            return new
        old = self.steps[at][word]
        if self.length[old] > self.length[at] + 1:
            twin = self._state(dict(self.steps[old]), self.length[at] + 1)
            self.link[twin], self.link[old] = self.link[old], twin
            while at >= 0 and self.steps[at].get(word) == old:
                self.steps[at][word] = twin
                at = self.link[at]
            old = twin
        self.link[new] = old
        return new

    def _state(self, steps: dict, length: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(0)
        return len(self.steps) - 1

    def _matches(self, text: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Position, state and length of the longest known run ending at each known word."""
        steps, link, lengths = self.steps, self.link, self.length
        state = length = 0
        for i, word in enumerate(text):
            while (to := steps[state].get(word)) is None and state:
                state = link[state]
                length = lengths[state]
            if to is not None:
                state, length = to, length + 1
                yield i, state, length

    def overlap(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged spans of leaked words, and the names of the items that they come from."""
        spans: list[tuple[int, int]] = []
        states, names = set(), set()
        window, short = self.window, self.short
        for i, state, length in self._matches(text):
            if length >= window:
                states.add(self.cut[state])
                spans.append((i + 1 - length, i + 1))
            elif short:
                for size, name in short.get(state, ()):
                    if size <= length:
                        names.add(name)
                        spans.append((i + 1 - size, i + 1))
            if length >= window and short:
                names.update(name for _, name in short.get(state, ()))
        return merged(spans), names.union(*(self.holders[s] for s in states))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ascending spans that neither overlap nor touch."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _stored_automata(benchmark: DataFrame, item_id: str, text: str, window: int) -> list[str]:
    """Build the automata of all items in tasks; returns the names under which workers find their files.

    Long items are cut into pieces that share ``window - 1`` words, so each window lies whole in a piece.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("name"), word_array(F.col(text)).alias("words")).distinct()
    step = max(1, BLOCK_WORDS // 10)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)), F.lit(step))
    cut = F.transform(starts, lambda start: F.slice("words", start, step + window - 1))
    pieces = items.where(F.size("words") > 0).select("name", F.posexplode(cut).alias("place", "piece"))
    total = pieces.agg(F.sum(F.size("piece"))).first()[0]
    if not total:
        return []
    block = F.pmod(F.xxhash64("name", "place", "piece"), F.lit(math.ceil(total / BLOCK_WORDS)))

    def build(rows: pa.Table) -> pa.Table:
        block = [(name, words(piece)) for name, piece in zip(rows["name"].to_pylist(), rows["piece"].to_pylist())]
        return pa.table({"automaton": pa.array([pickle.dumps(SuffixAutomaton(block, window))], pa.binary())})

    path = run_dir(spark, "automata")
    blocks = pieces.select("name", F.array_join("piece", " ").alias("piece"), block.alias("block")).groupBy("block")
    blocks.applyInArrow(build, "automaton binary").write.option("maxRecordsPerFile", 1).parquet(path)
    files = spark.read.schema("automaton binary").parquet(path).inputFiles()
    for file in files:
        spark.sparkContext.addFile(file)
    return [file.rsplit("/", 1)[1] for file in files]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW, overlap: str = "overlap",
) -> DataFrame:
    """Add (or replace) the struct column ``overlap`` with each document's leaked word spans and their items.

    ``n_words`` counts the document's words, ``spans`` are ascending and disjoint (end exclusive) and
    ``items`` are the sorted distinct ids.  Null texts have no words; items without words match
    nothing; items with a null id leak too, but cannot be named.
    """
    files = _stored_automata(benchmark, item_id, item_text, window)
    return docs.withColumn(overlap, _overlap(files, window)(F.col(text).cast("string")))


def _overlap(files: list[str], window: int):
    held: dict[str, list[SuffixAutomaton]] = {}

    def automata() -> Iterator[SuffixAutomaton]:
        if not files:
            yield SuffixAutomaton([], window)
        for file in files:
            if file not in held:
                held.clear()  # one automaton at a time in the worker's memory
                held[file] = [pickle.loads(a.as_py()) for a in pq.read_table(SparkFiles.get(file))["automaton"]]
            yield from held[file]

    @F.arrow_udf(OVERLAP)
    def found(texts: pa.Array) -> pa.Array:
        sizes, spans, names = [0] * len(texts), [[] for _ in texts], [set() for _ in texts]
        for automaton in automata():
            for i, text in enumerate(texts):
                split = words(text.as_py())
                leaked, items = automaton.overlap(split)
                sizes[i] = len(split)
                spans[i] += leaked
                names[i] |= items
        rows = zip(sizes, map(merged, spans), names)
        return pa.array(
            [{"n_words": n, "spans": [{"first": a, "end": b} for a, b in s], "items": sorted(i - {None})} for n, s, i in rows], _ARROW
        )

    return found.asNondeterministic()  # else Spark runs it again inside whatever uses its column


def leaked_words(overlap: Column) -> Column:
    """Number of words inside leaked spans."""
    return F.aggregate(overlap["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["first"])


def remove_overlaps(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", max_coverage: float = MAX_COVERAGE, **names
) -> DataFrame:
    """The documents without their leaked passages.

    A document with a larger leaked share than ``max_coverage`` goes; from others the passages are
    cut out of the text.  Documents without a leak keep their text unchanged, nulls included.
    """
    mark = "overlap"
    while mark in docs.columns:
        mark += "_"

    @F.arrow_udf("string")
    def cut(texts: pa.Array, overlaps: pa.Array) -> pa.Array:
        return pa.array(
            [
                cut_words(t.as_py(), [(s["first"], s["end"]) for s in spans]) if (spans := o.as_py()["spans"]) else t.as_py()
                for t, o in zip(texts, overlaps)
            ],
            pa.string(),
        )

    marked = find_overlaps(docs, benchmark, text=text, overlap=mark, **names)
    kept = marked.where(leaked_words(F.col(mark)) <= F.col(mark)["n_words"] * max_coverage)
    return kept.withColumn(text, cut(F.col(text), F.col(mark))).select(*docs.columns)
