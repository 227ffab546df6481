"""Text quality from n-grams: a linear support vector machine on naive Bayes features.

A text is the set of its n-grams, hashed to a fixed number of indicators: n-grams of its bytes, and
n-grams of its repetition marks, which say for each word whether it was one of the last few words.
Each indicator's value is the log ratio of its smoothed counts in good and bad texts, and a linear
model with hinge loss is fitted to these by dual coordinate descent.

The model is fitted on a bounded sample of labelled rows (``SAMPLE``) and has a fixed size.  Scoring
is a map over whole texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on, at most.
SAMPLE = 10_000
FEATURES = 1 << 16
#: Lengths of the byte n-grams and of the n-grams of repetition marks.
LENGTHS = (1, 3)
MARK_LENGTHS = (3, 6)
#: Words back that a repetition is marked for.
RECENT = 3
_PIECE = 1 << 20


def _hashed(data: np.ndarray, n: int, kind: int) -> np.ndarray:
    """Indicator numbers of the n-grams of a byte sequence."""
    size = max(0, len(data) - n + 1)
    gram = np.full(size, kind, np.uint32)
    for k in range(n):
        gram = (gram ^ data[k : k + size]) * np.uint32(0x01000193)
    return gram * np.uint32(0x9E3779B1) >> np.uint32(16)


def _pieces(data: bytes, n: int) -> Iterator[np.ndarray]:
    """The sequence in pieces of bounded size that together hold every n-gram."""
    for at in range(0, len(data), _PIECE):
        yield np.frombuffer(data[at : at + _PIECE + n - 1], np.uint8).astype(np.uint32)


def _repetition_marks(words: list[bytes]) -> bytes:
    """For each word how many words back it stands already, 0 if not among the last few."""
    marks = np.zeros(len(words), np.uint8)
    for back in range(RECENT, 0, -1):
        marks[back:][np.fromiter(map(eq, words[back:], words), bool, max(0, len(words) - back))] = back
    return marks.tobytes()


def features(text: str | None) -> np.ndarray:
    """Ascending distinct indicator numbers of a whole text; none for null and empty texts."""
    data = (text or "").encode()
    found = np.zeros(FEATURES, bool)
    for sequence, lengths, kind in ((data, LENGTHS, 0), (_repetition_marks(data.split()), MARK_LENGTHS, 100)):
        for n in lengths:
            for piece in _pieces(sequence, n):
                found[_hashed(piece, n, kind + n)] = True
    return np.flatnonzero(found).astype(np.uint16)


def _packed(row: np.ndarray) -> bytes:
    """Indicator numbers in at most 8 KB: listed, or as a bitmap if that is shorter."""
    if len(row) * 2 < FEATURES // 8:
        return row.tobytes()
    bits = np.zeros(FEATURES, bool)
    bits[row] = True
    return np.packbits(bits).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    if len(data) < FEATURES // 8:
        return np.frombuffer(data, np.uint16)
    return np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8)))


@dataclass(frozen=True)
class QualityModel:
    ratio: np.ndarray
    weight: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """From 0 to 1, higher for better texts; 0.5 is the decision border."""
        at = features(text)
        value = self.ratio[at]
        margin = self.bias + float(value @ self.weight[at]) / (float(np.sqrt(value @ value)) or 1.0)
        return 1.0 / (1.0 + float(np.exp(-2.0 * margin)))


def fit(rows: list[bytes], good: np.ndarray, penalty: float = 1.0, tolerance: float = 1e-3, seed: int = 0) -> QualityModel:
    """Fit the model on packed rows until no step of a pass exceeds ``tolerance`` times ``penalty``.

    Without rows of both classes it scores every text 0.5.  Rows stay packed, so a sample of very
    long texts takes no more memory than one of long ones.
    """
    good = np.asarray(good, bool)
    if good.all() or not good.any():
        return QualityModel(*np.zeros((2, FEATURES), np.float32), 0.0)
    counts = np.ones((2, FEATURES))
    for row, label in zip(rows, good):
        counts[int(label)][_unpacked(row)] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    label = np.where(good, 1.0, -1.0)
    alpha, weight, bias = np.zeros(len(rows)), np.zeros(FEATURES), 0.0
    order = np.random.default_rng(seed)
    moved = np.inf
    while moved > tolerance * penalty:
        moved = 0.0
        for i in order.permutation(len(rows)):
            at, y = _unpacked(rows[i]), label[i]
            value = ratio[at]
            value = value / (np.sqrt(value @ value) or 1.0)
            slope = y * (value @ weight[at] + bias) - 1
            size = 2.0 if len(at) else 1.0  # squared length of the unit vector and the bias input
            new = min(max(alpha[i] - slope / size, 0.0), penalty)
            if new != alpha[i]:
                step = (new - alpha[i]) * y
                weight[at] += step * value
                bias += step
                moved = max(moved, abs(step))
                alpha[i] = new
    return QualityModel(ratio.astype(np.float32), weight.astype(np.float32), float(bias))


def fit_on_labels(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", sample: int = SAMPLE
) -> QualityModel:
    """Fit a model on the texts of at most ``sample`` labelled ids (label 1: good, 0: bad).

    Ids are drawn by their hash, so the sample is the same on every run and spread over the corpus.
    Null ids and labels are left out.  Texts and labels never reach Spark's driver beyond the sample.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("good")).dropna().distinct()
    drawn = known.orderBy(F.xxhash64("id"), "id", "good").limit(sample)

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([_packed(features(t.as_py())) for t in texts], pa.binary())

    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    rows = texts.join(F.broadcast(drawn), "id").limit(sample).select("good", packed("text").alias("features")).toArrow()
    return fit(rows["features"].to_pylist(), rows["good"].to_numpy() == 1)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add (or replace) ``score``, from 0 to 1 and higher for better texts.  Null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn(score, scored(F.col(text).cast("string")))
