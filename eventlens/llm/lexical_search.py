"""Ranked lexical search: the best documents for each query, by whole-number BM25 scores.

Terms are runs of letters, digits and all characters beyond ASCII; only A-Z are lower-cased. One pass
over the texts keeps, for each document, its length and how often it holds the queries' terms. These
postings are stored, and corpus statistics are sums over them.

Each task then ranks its documents term at a time. The rarest term of a query comes first, and a
document gets an accumulator when it first scores. Once the terms that remain could not lift a new
document to the k-th best partial score, no accumulator is added; those that exist are updated to the
end, so the best scores are exact. Of each task's documents only the best k for each query are
shuffled.

Queries are taken in blocks of bounded size, so that neither their terms nor their weights outgrow a
task. Null and empty texts hold no terms and match nothing. Equal query rows count once; several texts
under one ``item_id`` make one query of all their terms. Repeated documents are ranked one by one,
equal scores by ascending ``doc_id``, and documents without an id last.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.text import BYTE_BASE, BYTE_VALUE, blocks, range_hashes, small_batches, stored, text_bytes

TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Every byte in lower case, and 0 for those that separate terms.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b if TERM.match(bytes([b])) else 0 for b in range(256)], dtype=np.uint8)
#: Bytes of query text that one pass over the documents answers.
QUERY_BLOCK_BYTES = 4_000_000
#: Documents that a task ranks together.
RANKED_TOGETHER = 20_000
NO_ID = 2**63 - 1


def terms_of(text: str | None) -> Counter[bytes]:
    return Counter(TERM.findall((text or "").encode().lower()))


class Lookup:
    """Finds the given terms in blocks of text, byte for byte."""

    def __init__(self, terms: list[bytes]):
        self.stop = np.cumsum([len(t) for t in terms])
        self.start = np.concatenate([[0], self.stop[:-1]]).astype(np.int64)
        self.data = np.frombuffer(b"".join(terms), dtype=np.uint8)
        hashes = range_hashes(BYTE_VALUE[self.data], self.start, self.stop, BYTE_BASE)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def find(self, data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the word, index of the term) for each word ``data[start:stop]`` that is one of the terms."""
        hashes = range_hashes(BYTE_VALUE[data], start, stop, BYTE_BASE)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        word = np.flatnonzero(self.hashes[at] == hashes)
        term = self.order[at[word]]
        size = stop[word] - start[word]
        same = size == self.stop[term] - self.start[term]
        word, term, size = word[same], term[same], size[same]
        if not len(word):
            return word, term
        first = np.cumsum(size) - size
        step = np.arange(size.sum()) - np.repeat(first, size)
        equal = data[np.repeat(start[word], size) + step] == self.data[np.repeat(self.start[term], size) + step]
        same = np.logical_and.reduceat(equal, first)
        return word[same], term[same]


def postings(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """``doc_id``, ``n`` (terms in the whole text), and the given terms that it holds (``term``) with their counts (``tf``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(terms)
        for batch in blocks(batches):
            raw, offsets = text_bytes(batch.column("text"))
            data = np.append(LOWER[raw], np.uint8(0))
            fresh = np.zeros(len(data), dtype=bool)
            fresh[offsets] = True  # a term never runs on into the next document
            inside = data > 0
            before = np.concatenate([[False], inside[:-1]])
            start = np.flatnonzero(inside & (~before | fresh))
            stop = np.flatnonzero(before & (~inside | fresh))
            first = np.searchsorted(start, offsets)
            word, term = lookup.find(data[:-1], start, stop)
            doc = np.searchsorted(first, word, side="right") - 1
            held, tf = np.unique(doc * len(terms) + term, return_counts=True)
            ends = np.searchsorted(held // len(terms), np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(ends, (held % len(terms)).astype(np.int32)),
                 pa.ListArray.from_arrays(ends, tf)], ["doc_id", "n", "term", "tf"])

    return small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n long, term array<int>, tf array<long>")


class Ranker:
    """Ranks documents for every query, keeping the best of all blocks that it has seen."""

    def __init__(self, queries: list[list[tuple[int, int]]], n_docs: int, n_terms: int, k: int):
        self.queries = queries  # the terms of each query, rarest first, with their weights times repeats
        self.n_docs, self.n_terms, self.k = n_docs, n_terms, k
        self.best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(queries)

    def add(self, ids: np.ndarray, n: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray) -> None:
        """Rank a block: documents with ``ids`` and lengths ``n``, and postings (place of the document, term, count)."""
        if not len(term):
            return
        longer = 100 - 75 + (75 * n * self.n_docs) // self.n_terms
        order = np.argsort(term, kind="stable")
        doc, term, tf = doc[order], term[order], tf[order]
        share = (1_000_000_000 * tf) // (1000 * tf + 8 * longer[doc])
        at = np.flatnonzero(np.diff(term, prepend=-1))
        lists = dict(zip(term[at].tolist(), zip(at.tolist(), [*at[1:].tolist(), len(term)], np.maximum.reduceat(share, at).tolist(), strict=True), strict=True))
        for q, query in enumerate(self.queries):
            here = [(weight, *lists[t]) for t, weight in query if weight and t in lists]
            if here:
                self.best[q] = self._merge(self.best[q], *self._rank(here, doc, share, len(ids), self.best[q][1]), ids)

    def _rank(self, here: list[tuple[int, int, int, int]], doc: np.ndarray, share: np.ndarray, n: int,
              known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents with an accumulator, and their scores; those left out cannot be among the best ``k``."""
        score = np.zeros(n, dtype=np.int64)
        floor = int(known[-1]) if len(known) == self.k else 0
        rest = sum(weight * most for weight, _, _, most in here)
        open_to_all = True
        for weight, start, stop, most in here:
            docs, gain = doc[start:stop], weight * share[start:stop]
            if open_to_all and rest < max(floor, self._kth(score)):
                open_to_all = False
            if not open_to_all:
                held = score[docs] > 0
                docs, gain = docs[held], gain[held]
            score[docs] += gain
            rest -= weight * most
        held = np.flatnonzero(score)
        return held, score[held]

    def _kth(self, score: np.ndarray) -> int:
        held = score[score > 0]
        return int(np.partition(held, -self.k)[-self.k]) if len(held) >= self.k else 0

    def _merge(self, best: tuple[np.ndarray, np.ndarray], held: np.ndarray, score: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(score) > self.k:
            enough = score >= np.partition(score, -self.k)[-self.k]
            held, score = held[enough], score[enough]
        doc_id, score = np.concatenate([best[0], ids[held]]), np.concatenate([best[1], score])
        order = np.lexsort((doc_id, -score))[:self.k]
        return doc_id[order], score[order]


def _answer(docs: DataFrame, items: list[tuple[int, Counter[bytes]]], k: int) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score``: for each item a few candidates of every task, the best ``k`` among them."""
    terms = sorted(set().union(*[words for _, words in items]))
    index = stored(postings(docs, terms))
    n_docs, n_terms = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held_by = {r.t: r["count"] for r in index.select(F.explode("term").alias("t")).groupBy("t").count().collect()}  # one row a query term
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in held_by.items()}
    place = {term: t for t, term in enumerate(terms)}
    queries = [sorted(((place[w], times * weight[place[w]]) for w, times in words.items() if place[w] in weight),
                      key=lambda x: (held_by[x[0]], x[0])) for _, words in items]
    names = pa.array([item for item, _ in items], pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranker, waiting, rows = Ranker(queries, n_docs, n_terms, k), [], 0

        def rank() -> None:
            table = pa.Table.from_batches(waiting).combine_chunks()
            term, tf = (table.column(c).combine_chunks() for c in ("term", "tf"))
            doc = np.repeat(np.arange(table.num_rows), term.value_lengths().to_numpy())
            ranker.add(table.column("doc_id").to_numpy(), table.column("n").to_numpy(), doc, term.flatten().to_numpy(), tf.flatten().to_numpy())

        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= RANKED_TOGETHER:
                rank()
                waiting, rows = [], 0
        if rows:
            rank()
        for q, (doc_id, score) in enumerate(ranker.best):
            if len(doc_id):
                yield pa.RecordBatch.from_arrays([names.take(pa.array(np.full(len(doc_id), q))), pa.array(doc_id), pa.array(score)], ["item_id", "doc_id", "score"])

    scored = index.filter("size(term) > 0").withColumn("doc_id", F.coalesce(F.col("doc_id"), F.lit(NO_ID)))
    return scored.mapInArrow(run, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score``: the ``k`` best documents for each item's text."""
    spark = docs.sparkSession
    queries: dict[int | None, Counter[bytes]] = {}
    answers, size = [], 0
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null").distinct().orderBy("item_id")
    for row in rows.toLocalIterator():
        if size > QUERY_BLOCK_BYTES and row.item_id not in queries:
            answers.append(_answer(docs, list(queries.items()), k))
            queries, size = {}, 0
        if words := terms_of(row.text):
            queries[row.item_id] = queries.get(row.item_id, Counter()) + words
            size += len(row.text)
    if queries:
        answers.append(_answer(docs, list(queries.items()), k))
    found = reduce(DataFrame.union, answers) if answers else spark.createDataFrame([], "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "item_id", "rank", F.nullif(F.col("doc_id"), F.lit(NO_ID)).alias("doc_id"), "score")
