"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is cut into pre-tokens by the vocabulary's split pattern. The first tier is a minimal perfect
hash over the vocabulary: it resolves pre-tokens that are whole tokens, for all distinct pre-tokens
of a block at once. The rest go to the second tier, which merges linked byte runs in rank order with
a heap, so a very long pre-token costs n log n.

A null text counts as empty and has no tokens; decoding gives back every text byte for byte.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import BYTE_BASE, BYTE_VALUE, blocks, mix, range_hashes, small_batches

#: Contractions; letters, digits or other signs with a space before them; white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pre-tokens that a task remembers; it then starts afresh.
REMEMBERED = 500_000


def hash_pieces(pieces: list[bytes]) -> np.ndarray:
    stop = np.cumsum([len(p) for p in pieces])
    start = np.concatenate([[0], stop[:-1]])
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    return range_hashes(BYTE_VALUE[data], start, stop, BYTE_BASE)


class PerfectHash:
    """A minimal perfect hash: n keys take the slots 0 .. n-1.

    Keys are dealt over buckets. Large buckets first, each bucket gets the first displacement that
    sends all its keys to free slots; buckets of one key then take what is left.
    """

    def __init__(self, keys: list[bytes]):
        self.n = len(keys)
        hashes = hash_pieces(keys)
        self.shift = np.zeros(max(1, self.n), dtype=np.int64)
        bucket = hashes % np.uint64(len(self.shift))
        order = np.argsort(bucket, kind="stable")
        members = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        self.keys: list[bytes] = [b""] * self.n
        self.key_index = np.zeros(self.n, dtype=np.int64)
        free = np.ones(self.n, dtype=bool)
        members.sort(key=len, reverse=True)
        alone = next((i for i, m in enumerate(members) if len(m) == 1), len(members))
        for group in members[:alone]:
            d = 1
            while True:
                slots = self._slots(hashes[group], np.int64(d))
                if free[slots].all() and len(set(slots.tolist())) == len(slots):
                    break
                d += 1
            self._take(free, group, slots, bucket, d)
        if single := members[alone:]:
            keys_alone = np.concatenate(single)
            self.key_index[keys_alone] = slots = np.flatnonzero(free)
            self.shift[bucket[keys_alone].astype(np.int64)] = -slots

        for key, slot in enumerate(self.key_index.argsort()):
            self.keys[key] = keys[slot]
        self.key_index = self.key_index.argsort()

    def _take(self, free: np.ndarray, group: np.ndarray, slots: np.ndarray, bucket: np.ndarray, d: int) -> None:
        free[slots] = False
        self.key_index[group] = slots
        self.shift[int(bucket[group[0]])] = d

    def _slots(self, hashes: np.ndarray, shift: np.ndarray) -> np.ndarray:
        moved = mix(hashes + np.asarray(shift).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        return np.where(shift > 0, (moved % np.uint64(self.n)).astype(np.int64), -shift)

    def find(self, pieces: list[bytes]) -> np.ndarray:
        """Index of each piece among the keys, or -1."""
        if not pieces or not self.n:
            return np.full(len(pieces), -1)
        hashes = hash_pieces(pieces)
        slots = self._slots(hashes, self.shift[(hashes % np.uint64(len(self.shift))).astype(np.int64)])
        return np.array([self.key_index[s] if self.keys[s] == p else -1 for s, p in zip(slots.tolist(), pieces, strict=True)])


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """A rank file's tokens with their ranks: one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class Decoder:
    """Token ids back to bytes."""

    def __init__(self, lines: Iterable[bytes]):
        self.token = {rank: token for token, rank in read_ranks(lines).items()}

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


class Encoder:
    """Texts to token ids."""

    def __init__(self, lines: Iterable[bytes]):
        self.ranks = read_ranks(lines)
        tokens = list(self.ranks)
        self.whole = PerfectHash(tokens)
        self.ids = [self.ranks[t] for t in tokens]
        self.single = [self.ranks[bytes([b])] for b in range(256)]
        #: The token that two adjacent tokens make, which is also the rank of their merge.
        self.merged = {self.ranks[t[:k]] << 20 | self.ranks[t[k:]]: rank for t, rank in self.ranks.items()
                       for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks}
        self.first = [self.ranks.get(bytes([a, b])) for a in range(256) for b in range(256)]
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}  # packed ids: a third of the memory of tuples

    def merge(self, piece: bytes) -> list[int]:
        """Tokens of a pre-token: the adjacent pair of lowest rank merges first, the leftmost of equals."""
        first, merged = self.first, self.merged.get
        push, pop = heapq.heappush, heapq.heappop
        token = [self.single[b] for b in piece]  # of the run that begins here; -1 inside a run
        n = len(token)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # The merge that is due at each place, as rank << 32 | place; an entry that differs is out of date.
        due = [-1 if r is None else r << 32 | i for i, r in enumerate([first[a << 8 | b] for a, b in zip(piece, piece[1:], strict=False)])]
        heap = [x for x in due if x >= 0]
        heapq.heapify(heap)
        due.append(-1)
        while heap:
            x = pop(heap)
            i = x & 0xFFFFFFFF
            if due[i] != x:
                continue
            rank = token[i] = x >> 32
            j = after[i]
            token[j] = due[j] = due[i] = -1
            j = after[i] = after[j]
            if j < n:
                before[j] = i
                if (r := merged(rank << 20 | token[j])) is not None:
                    due[i] = x = r << 32 | i
                    push(heap, x)
            if (k := before[i]) >= 0:
                if (r := merged(token[k] << 20 | rank)) is not None:
                    due[k] = x = r << 32 | k
                    push(heap, x)
                else:
                    due[k] = -1
        return [t for t in token if t >= 0]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text, four bytes an id."""
        split = [self.split(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = [t for t in set(chain.from_iterable(split)) if t not in self.known]
        pieces = [t.encode() for t in new]
        for text, piece, found in zip(new, pieces, self.whole.find(pieces).tolist(), strict=True):
            ids = (self.ids[found],) if found >= 0 else self.merge(piece)
            self.known[text] = pack(f"<{len(ids)}i", *ids)
        return [b"".join(map(self.known.__getitem__, x)) for x in split]


@cache
def _load(kind: type[Encoder] | type[Decoder], name: str) -> Encoder | Decoder:
    """An encoder or decoder from the files that Spark sent to this executor; a worker makes it once."""
    with open(SparkFiles.get(name), "rb") as lines:
        return kind(lines)


def _send(df: DataFrame, vocabulary: str) -> str:
    """Spark carries the rank file to every executor; its name there."""
    df.sparkSession.sparkContext.addFile(vocabulary)
    return vocabulary.rstrip("/").rpartition("/")[2]


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole text, by the rank file at ``vocabulary``."""
    name = _send(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _load(Encoder, name)
        for batch in blocks(batches):
            ids = bpe.encode([t or "" for t in batch.column("text").to_pylist()])
            offsets = np.cumsum([0, *[len(x) // 4 for x in ids]], dtype=np.int32)
            flat = np.frombuffer(b"".join(ids), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(offsets, flat)], ["doc_id", "ids"])

    return small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with ``decoded``, the UTF-8 bytes that its ``ids`` stand for; null ids give no bytes."""
    name = _send(encoded, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _load(Decoder, name)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [bpe.decode(x or ()) for x in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.binary())],
                                                 ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
