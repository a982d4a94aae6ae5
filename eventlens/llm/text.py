"""Shared helpers of the text operators: word hashes over Arrow batches, and cutting lineage.

Words are maximal runs of bytes other than the ASCII white space characters (space, tab, line feed,
vertical tab, form feed, carriage return). Hashing works on whole blocks of documents with numpy, so
no Python object is made per word.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.sources.tables import ensure_checkpoint_dir

#: Bytes of text handled at once inside a task; a longer document is a block of its own.
BLOCK_BYTES = 1 << 19
#: Rows, and bytes, that Spark hands to a Python worker at once; whole texts make wide rows.
BATCH_ROWS = 500
BATCH_BYTES = 4 << 20
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20240229)
BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_BASE = np.uint64(0xD1342543DE82EF95)
WORD_BASE = np.uint64(0xAF251AF3B0F025B5)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again.

    This cuts the lineage: losing an executor later costs a read, not the work before it.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, after telling its session, for good, to pass rows with whole texts in small Arrow batches."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def ids_repeat(docs: DataFrame) -> bool:
    """Whether any ``doc_id`` is null or stands in several rows."""
    return not docs.groupBy("doc_id").count().filter("doc_id is null or count > 1").isEmpty()


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` for each row, written down so that no repeated task changes it."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


_cache: dict[int, tuple[np.ndarray, int]] = {}


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    """Like ``powers``, kept between calls in a task."""
    have = _cache.get(int(base))
    if have is None or len(have[0]) < n:
        have = _cache[int(base)] = (powers(base, max(n, 2 * BLOCK_BYTES)), n)
    return have[0][:n]


def _inverse(base: np.uint64) -> np.uint64:
    return np.uint64(pow(int(base), -1, 2**64))


def range_hashes(values: np.ndarray, start: np.ndarray, stop: np.ndarray, base: np.uint64) -> np.ndarray:
    """Polynomial hash of ``values[start:stop]`` for every pair, equal for equal content."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers_of(base, len(values)), out=total[1:])
    back = _powers_of(_inverse(base), len(values) + 1)
    return mix((total[stop] - total[start]) * back[start] + (stop - start).astype(np.uint64))


@dataclass
class Words:
    """The words of a block of documents, in order, with the block's bytes."""

    data: np.ndarray     # bytes of all texts
    offsets: np.ndarray  # where each document begins in data; one more than there are documents
    start: np.ndarray    # first byte of each word
    stop: np.ndarray     # byte after each word
    first: np.ndarray    # index of each document's first word; one more than there are documents

    @property
    def hashes(self) -> np.ndarray:
        return range_hashes(BYTE_VALUE[self.data], self.start, self.stop, BYTE_BASE)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and document offsets of an Arrow string array; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = ~SEPARATOR[data]
    fresh = np.zeros(len(data) + 1, dtype=bool)
    fresh[offsets] = True  # a word never runs on into the next document
    begins = word[1:] & (~word[:-1] | fresh)
    ends = word[:-1] & (~word[1:] | fresh)
    start, stop = np.flatnonzero(begins[:len(data)]), np.flatnonzero(ends)
    return Words(data, offsets, start, stop, np.searchsorted(start, offsets))


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices that hold about ``limit`` bytes of text or a single document.

    Afterwards the memory of the batches goes back to the system, as workers live on between tasks.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
    pa.default_memory_pool().release_unused()


def grams(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of every run of ``n`` words; a shorter document is one run of all it has."""
    count = np.diff(words.first)
    size = np.minimum(count, n)
    many = np.where(count > 0, count - size + 1, 0)
    doc = np.repeat(np.arange(len(count)), many)
    at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + words.first[:-1][doc]
    return doc, range_hashes(hashes, at, at + size[doc], WORD_BASE)
