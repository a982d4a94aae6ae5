"""Document quality from a linear-chain conditional random field over lines.

Each line of a text is good or bad. The model sees a line's own measures (length, capitals, digits,
signs, repeated words ...) and those of the lines beside it, plus how labels follow each other.
Forward-backward gives every line its probability of being good; their mean, weighted by line
length, is the document's raw quality, which a two-parameter logistic curve turns into a score.

Only documents carry labels, so in training each line takes its document's label. The fit uses a
bounded sample of labelled documents that are not held out; scoring covers all documents and lines.
An empty or null text is one empty line and gets the score of such a line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import SEPARATOR, blocks, held_out, small_batches, split_words

TRAINING_DOCUMENTS = 2500
THRESHOLD = 0.7
STEPS, LEARNING_RATE, DECAY = 150, 0.1, 1e-4
GOOD = 1

_code = np.arange(256)
_letter = ((_code | 32) >= 97) & ((_code | 32) <= 122)
CLASSES = [
    (_code >= 65) & (_code <= 90),            # capitals
    (_code >= 48) & (_code <= 57),            # digits
    np.isin(_code, list(b".,;:'\"-()")),      # ordinary punctuation
    np.isin(_code, list(b"!?")),              # calls
    (_code > 32) & (_code < 127) & ~_letter & ~((_code >= 48) & (_code <= 57)) & ~np.isin(_code, list(b".,;:'\"-()!?")),
    SEPARATOR,
]
OWN = len(CLASSES) + 6


def line_measures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(measures of each line, its length in bytes, index of each document's first line).

    Every document has at least one line.
    """
    words = split_words(texts)
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == 10)
    begin = np.concatenate([offsets[:-1], breaks + 1])
    doc = np.concatenate([np.arange(len(texts)), np.searchsorted(offsets, breaks, side="right") - 1])
    order = np.lexsort((begin, doc))
    begin, doc = begin[order], doc[order]
    end = np.append(begin[1:], len(data))
    end = np.minimum(end, offsets[1:][doc])
    length = end - begin

    def between(flags: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[stop] - total[start]

    size = np.maximum(length, 1)
    shares = [between(c[data], begin, end) / size for c in CLASSES]
    first, last = np.searchsorted(words.start, begin), np.searchsorted(words.start, end)
    n = last - first
    hashes = words.hashes
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    near = np.concatenate([[False] * min(len(hashes), 2), hashes[2:] == hashes[:-2]])
    width = words.stop - words.start
    tail = data[np.maximum(words.stop - 1, 0)] if len(width) else data[:0]
    per_word = np.maximum(n, 1)
    shares += [np.log1p(length) / 8, np.log1p(n) / 6, between(same, first, last) / per_word, between(near, first, last) / per_word,
               between(width == 1, first, last) / per_word, between(~_letter[tail] & (tail < 128), first, last) / per_word]
    return np.stack(shares, axis=1), length, np.searchsorted(doc, np.arange(len(texts) + 1))


def with_neighbours(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Own measures, those of the line before and after in the same document, and a constant."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1)


@dataclass
class LineModel:
    weight: np.ndarray      # of the measures, for "good" against "bad"
    follow: np.ndarray      # 2 x 2, for a label and the next line's
    slope: float = 1.0      # of the curve from raw quality to score
    shift: float = 0.0

    def marginals(self, measures: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and expected label pairs, by forward-backward.

        Documents advance together, one line at a time; each step works on those that go on.
        """
        score = np.stack([np.zeros(len(measures)), measures @ self.weight], axis=1)
        count = np.diff(first)
        order = np.argsort(-count, kind="stable")
        begin, count = first[:-1][order], count[order]
        going = [int(np.searchsorted(-count, -t, side="left")) for t in range(int(count[0]) if len(count) else 0)]
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        step = np.exp(self.follow)
        for t, k in enumerate(going):
            at = begin[:k] + t
            x = score[at] - score[at].max(axis=1, keepdims=True)
            f = np.exp(x) if t == 0 else np.exp(x) * (forward[at - 1] @ step)
            forward[at] = f / f.sum(axis=1, keepdims=True)
        backward[first[1:] - 1] = 0.5
        pairs = np.zeros((2, 2))
        for t in range(len(going) - 2, -1, -1):
            at = begin[:going[t + 1]] + t
            x = np.exp(score[at + 1] - score[at + 1].max(axis=1, keepdims=True)) * backward[at + 1]
            joint = forward[at][:, :, None] * step * x[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            b = x @ step.T
            backward[at] = b / b.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, GOOD] / both.sum(axis=1), pairs

    def raw_quality(self, own: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
        good, _ = self.marginals(with_neighbours(own, first), first)
        size = np.maximum(length, 1)
        return np.add.reduceat(good * size, first[:-1]) / np.add.reduceat(size, first[:-1])

    def score(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * (raw - 0.5) + self.shift)))


def fit(own: np.ndarray, length: np.ndarray, first: np.ndarray, label: np.ndarray) -> LineModel:
    """Maximum likelihood, every document weighing the same, then the curve on the documents."""
    if not len(label):
        return LineModel(np.zeros(3 * OWN + 1), np.zeros((2, 2)))
    measures = with_neighbours(own, first)
    line_label = np.repeat(label, np.diff(first))
    importance = 1 / np.repeat(np.diff(first), np.diff(first))
    inner = np.ones(len(line_label), dtype=bool)
    inner[first[:-1]] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (line_label[np.flatnonzero(inner) - 1], line_label[inner]), 1)
    model = LineModel(np.zeros(measures.shape[1]), np.zeros((2, 2)))
    moments = [np.zeros_like(model.weight), np.zeros_like(model.weight), np.zeros((2, 2)), np.zeros((2, 2))]
    for step in range(1, STEPS + 1):
        good, pairs = model.marginals(measures, first)
        slopes = (((line_label - good) * importance) @ measures / len(label) - DECAY * model.weight,
                  (seen - pairs) / max(1, inner.sum()) - DECAY * model.follow)
        for k, (value, slope) in enumerate(zip((model.weight, model.follow), slopes, strict=True)):
            moments[2 * k] = 0.9 * moments[2 * k] + 0.1 * slope
            moments[2 * k + 1] = 0.99 * moments[2 * k + 1] + 0.01 * slope**2
            value += LEARNING_RATE * (moments[2 * k] / (1 - 0.9**step)) / (np.sqrt(moments[2 * k + 1] / (1 - 0.99**step)) + 1e-8)
    raw = model.raw_quality(own, length, first) - 0.5
    design = np.stack([raw, np.ones(len(raw))], axis=1)
    curve = np.zeros(2)
    for _ in range(50):  # Newton steps of a lightly penalised logistic regression
        p = 1 / (1 + np.exp(-design @ curve))
        slope = design.T @ (label - p) - 0.1 * curve
        curve += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), slope)
    model.slope, model.shift = float(curve[0]), float(curve[1])
    return model


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit on at most ``limit`` labelled documents that are not held out, chosen by hash.

    Only the measures of their lines come to the driver.
    """
    chosen = (labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            own, length, first = line_measures(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.ListArray.from_arrays((first * OWN).astype(np.int32), own.astype(np.float32).ravel()),
                 pa.ListArray.from_arrays(first.astype(np.int32), length)], ["doc_id", "quality", "own", "length"])

    rows = (small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(measure, "doc_id long, quality int, own array<float>, length array<long>").toPandas()
            .sort_values("doc_id"))
    if rows.empty:
        return fit(np.zeros((0, OWN)), np.zeros(0), np.zeros(1, dtype=int), np.zeros(0, dtype=int))
    length = np.concatenate(rows["length"].to_list())
    first = np.concatenate([[0], np.cumsum(rows["length"].map(len))])
    return fit(np.concatenate(rows["own"].to_list()).reshape(-1, OWN).astype(float), length, first, rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """One row per document: ``doc_id``, ``n_lines`` and ``score``, the probability of good quality."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            own, length, first = line_measures(batch.column("text"))
            score = model.score(model.raw_quality(own, length, first))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(first)), pa.array(score)], ["doc_id", "n_lines", "score"])

    return small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_lines long, score double")


def keep_good(docs: DataFrame, model: LineModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    @F.arrow_udf("double")
    def quality(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            parts = blocks([pa.RecordBatch.from_arrays([column], ["text"])])
            scores = [model.score(model.raw_quality(*line_measures(part.column("text")))) for part in parts]
            yield pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return small_batches(docs).filter(quality("text") >= threshold)
