"""Removal of long passages that occur more than once, found by recompression.

A window is ``size`` consecutive words of a document. Every word covered by a window whose words also
stand in sequence anywhere else, in the same document or another, is removed.

1. Recompression works in rounds. A round first names maximal runs of one symbol, then pairs of
   neighbours that a bit of their names puts on opposite sides. A name is a hash of what it stands
   for, so the whole corpus shares one naming without a dictionary, and equal passages get equal
   symbols inside, whatever stands around them.
2. Each symbol knows the words that fix it. A window is represented by a symbol of the highest round
   that lies inside it with all those words, so equal windows have equal representatives. Windows
   without such a symbol, as in long runs, fall back to earlier rounds and in the end to a word.
3. Spark groups the representatives. Only windows whose representative occurs twice are compared,
   by a hash of all their words.

A null text has no words. Repeated rows, and rows with a null or repeated ``doc_id``, are documents of
their own: each gives a row, and what they share is repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import WORD_BASE, blocks, ids_repeat, mix, numbered, range_hashes, small_batches, split_words, stored

WINDOW_WORDS = 35
ROUNDS = 3


def _neighbours(first: np.ndarray, low: np.ndarray, high: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words begin that fix the symbol before each one, and end for the one after it.

    Beside the edge of a document lies a word that no window has: what follows there is unknown.
    """
    begin, end = np.empty_like(low), np.empty_like(high)
    begin[1:], end[:-1] = low[:-1], high[1:]
    edge = np.flatnonzero(np.diff(doc, prepend=-1, append=-1))
    begin[edge[:-1]] = first[doc[edge[:-1]]] - 1
    end[edge[1:] - 1] = first[doc[edge[1:] - 1] + 1] + 1
    return begin, end


def recompress(hashes: np.ndarray, first: np.ndarray, rounds: int = ROUNDS) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each round (name, low, high) of its symbols, in order; words ``low:high`` fix a symbol."""
    name, doc = hashes, np.repeat(np.arange(len(first) - 1), np.diff(first))
    low = np.arange(len(name))
    high = low + 1
    out = [(name, low, high)]
    for k in range(rounds):
        if not len(name):
            break
        # Runs: a maximal run is fixed by its members and the different symbols on both sides.
        begin, end = _neighbours(first, low, high, doc)
        at = np.flatnonzero((np.diff(name, prepend=~name[:1]) != 0) | (np.diff(doc, prepend=-1) != 0))
        last = np.append(at[1:], len(name)) - 1
        times = (last - at + 1).astype(np.uint64)
        name = np.where(times > 1, mix(name[at] * np.uint64(3) + times), name[at])
        low, high, doc = begin[at], end[last], doc[at]
        # Pairs: a left symbol and the right symbol after it become one.
        begin, end = _neighbours(first, low, high, doc)
        left = mix(name + np.uint64(k)) >> np.uint64(63) == 0
        joins = np.zeros(len(name), dtype=bool)
        joins[:-1] = left[:-1] & ~left[1:] & (doc[1:] == doc[:-1])
        taken = np.concatenate([[False], joins[:-1]])
        pair = mix(name[:-1] * np.uint64(5) + mix(name[1:]))
        name[:-1] = np.where(joins[:-1], pair, name[:-1])
        low, high = np.where(left, low, begin), np.where(left, end, high)
        name, low, high, doc = name[~taken], low[~taken], high[~taken], doc[~taken]
        out.append((name, low, high))
    return out


def representatives(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word of each window, place of its representative symbol, hash of the words that fix it)."""
    count = np.maximum(np.diff(first) - size + 1, 0)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[:-1], count)
    key, place = np.zeros(len(at), dtype=np.uint64), np.zeros(len(at), dtype=np.int64)
    open_ = np.arange(len(at))
    for level, (name, low, high) in reversed(list(enumerate(recompress(hashes, first)))):
        if not len(open_):
            break
        begin = np.searchsorted(low, at[open_])
        many = np.searchsorted(high, at[open_] + size, side="right") - begin
        fits = many > 0
        begin, many = begin[fits], many[fits]
        rank = mix(name + np.uint64(977))
        # Of the symbols in a window the one of least rank: from two overlapping stretches of 2^k.
        best, stretch = np.zeros(len(begin), dtype=np.int64), np.arange(len(name))
        for k in range(int(many.max()).bit_length() if len(many) else 0):
            here = np.flatnonzero(many >> k == 1)
            one, two = stretch[begin[here]], stretch[begin[here] + many[here] - (1 << k)]
            best[here] = np.where(rank[one] <= rank[two], one, two)
            on = stretch[np.minimum(np.arange(len(name)) + (1 << k), len(name) - 1)]
            stretch = np.where(rank[stretch] <= rank[on], stretch, on)
        place[open_[fits]] = low[best] * (ROUNDS + 1) + level
        key[open_[fits]] = range_hashes(hashes, low[best], high[best], WORD_BASE) + np.uint64(level)
        open_ = open_[~fits]
    return at, place, key


def _ranges(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, key, low, high): windows ``low:high`` of a document have the representative ``key``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = split_words(batch.column("text"))
            at, place, key = representatives(words.hashes, words.first, size)
            doc = np.searchsorted(words.first, at, side="right") - 1
            new = np.flatnonzero(np.diff(place, prepend=-1))
            many = np.diff(np.append(new, len(at)))
            low = at[new] - words.first[doc[new]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(doc[new])), pa.array(key[new].view(np.int64)),
                                              pa.array(low.astype(np.int32)), pa.array((low + many).astype(np.int32))], ["doc_id", "key", "low", "high"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, key long, low int, high int")


def _flat(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) of all elements of a list column."""
    lists = batch.column(column)
    counts = np.diff(lists.offsets.to_numpy())
    return np.repeat(np.arange(len(lists)), counts), lists.flatten()


def _windows(suspects: DataFrame, size: int) -> DataFrame:
    """(hash, doc_id, at) of every window in the ``ranges`` of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = split_words(batch.column("text"))
            row, spans = _flat(batch, "ranges")
            low, high = spans.field("low").to_numpy().astype(np.int64), spans.field("high").to_numpy().astype(np.int64)
            many = high - low
            row = np.repeat(row, many)
            at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
            start = at + words.first[row]
            hashed = range_hashes(words.hashes, start, start + size, WORD_BASE).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashed), batch.column("doc_id").take(pa.array(row)), pa.array(at.astype(np.int32))],
                                             ["hash", "doc_id", "at"])

    return suspects.mapInArrow(run, "hash long, doc_id long, at int")


def repeated_windows(suspects: DataFrame, size: int) -> DataFrame:
    """(doc_id, starts): the windows whose words also occur elsewhere."""
    windows = _windows(suspects, size)
    twice = windows.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    return windows.join(twice, "hash").groupBy("doc_id").agg(F.collect_list("at").alias("starts"))


def _suspects(docs: DataFrame, size: int) -> DataFrame:
    """Texts with a window whose representative occurs twice, and those windows."""
    ranges = _ranges(docs, size)
    twice = ranges.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    found = ranges.join(twice, "key").groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    return docs.join(found.hint("merge"), "doc_id")  # both sides grow with the corpus


def _kept(texts: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) after removing what the windows at ``starts`` cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            n_words, n_removed, kept = [], [], []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts"), strict=True):
                words = (text or "").encode().split()
                edge = np.zeros(len(words) + 1, dtype=np.int64)
                if starts.is_valid and len(starts):
                    starts = starts.values.to_numpy()
                    edge[starts] += 1
                    np.subtract.at(edge, starts + size, 1)
                stay = np.cumsum(edge)[:len(words)] == 0
                n_words.append(len(words))
                n_removed.append(len(words) - int(stay.sum()))
                kept.append(b" ".join(words if stay.all() else compress(words, stay.tolist())))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(kept, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])

    return texts.select("doc_id", "text", "starts").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept binary")


def remove_repeats(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Texts that lose words: ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (UTF-8, single spaces).

    Each row needs a ``doc_id`` of its own here; ``kept_digests`` sees to that itself.
    """
    docs = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    suspects = stored(_suspects(docs, size))
    return _kept(suspects.join(repeated_windows(suspects, size), "doc_id"), size)


def kept_digests(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``.

    Texts that keep all their words are digested where they are read; only the others move.
    """
    docs = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if ids_repeat(docs):
        rows = numbered(docs)
        digests = kept_digests(rows.select(F.col("_row").alias("doc_id"), "text"), size)
        return rows.select("doc_id", "_row").join(digests.withColumnRenamed("doc_id", "_row"), "_row").drop("_row")
    changed = remove_repeats(docs, size).select(F.col("doc_id").alias("_id"), "n_removed", F.sha2("kept", 256).alias("_sha"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = [(t or "").encode().split() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(w) for w in words], pa.int64()),
                                              pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in words])], ["doc_id", "n_words", "sha"])

    unchanged = docs.mapInArrow(whole, "doc_id long, n_words long, sha string")
    return (unchanged.join(changed, unchanged["doc_id"] == changed["_id"], "left")
            .select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("_sha", "sha").alias("kept_sha256")))
