"""Aligning the tokens of two tokenizers by pointer jumping.

Both token sequences cover the same bytes of a text. Every token points to the farthest-right token of
the other sequence that overlaps it; a token of the second sequence that ends together with its partner
points to itself. Doubling the pointers of all tokens at once converges to the last token of each
component, which labels the smallest groups whose tokens cover the same bytes in both sequences.

How often two ids are linked is counted over the whole corpus. The texts are tokenized once. Each task
packs its documents into blocks of bounded size and writes them with the distinct pairs of each block.
The pairs are counted by a shuffle on the pair and return to their block, where the documents read
them off, so a pair that occurs everywhere costs one row for each block and no table of all pairs is
ever held in one place.

Null and empty texts, and texts that a tokenizer does not give back byte for byte, have no tokens.
Repeated rows count once for each time they occur, and rows without an id like any other.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eventlens.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from eventlens.llm.sentence_pieces import Model
from eventlens.llm.text import blocks, small_batches, stored

#: Links that a block of documents holds at most, unless it is a single document.
BLOCK_LINKS = 2_000_000
#: A pair of ids is one number: the first id, and this many bits for the second.
ID_BITS = 20
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def farthest_partners(a_of: np.ndarray, b_of: np.ndarray, a_end: np.ndarray, b_end: np.ndarray) -> np.ndarray:
    """For every token, those of a first, the one that it points to. ``x_of`` names the token at each byte."""
    to_b, to_a = b_of[a_end - 1], a_of[b_end - 1]
    last = a_end[to_a] == b_end
    return np.concatenate([len(a_end) + to_b, np.where(last, len(a_end) + np.arange(len(b_end)), to_a)])


def terminal_tokens(pointer: np.ndarray) -> np.ndarray:
    """The token at which each token's chain of pointers ends."""
    while True:
        further = pointer[pointer]
        if np.array_equal(further, pointer):
            return pointer
        pointer = further


@dataclass
class Aligned:
    """The tokens of some texts, laid end to end, with their groups and links."""

    a: np.ndarray        # ids
    b: np.ndarray
    a_group: np.ndarray  # group of each token, counted over all texts
    b_group: np.ndarray
    a_link: np.ndarray   # places of the two tokens of each link
    b_link: np.ndarray


def align(a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray) -> Aligned:
    """Align ids whose tokens have the given sizes in bytes, both covering the same bytes."""
    a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
    a_of, b_of = np.repeat(np.arange(len(a)), a_size), np.repeat(np.arange(len(b)), b_size)
    terminal = terminal_tokens(farthest_partners(a_of, b_of, a_end, b_end))
    group = np.cumsum(terminal[len(a):] == len(a) + np.arange(len(b))) - 1  # of each terminal token
    group = group[terminal - len(a)]
    begins = np.zeros(len(a_of), dtype=bool)
    begins[a_end - a_size] = begins[b_end - b_size] = True
    return Aligned(a, b, group[:len(a)], group[len(a):], a_of[begins], b_of[begins])


class Tokenizers:
    """Both tokenizers, with the sizes in bytes of their tokens."""

    def __init__(self, ranks_path: str, pieces_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = read_ranks(lines)
        self.ranks = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = Model(pieces_path)
        self.a_size = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.a_size[list(ranks.values())] = [len(token) for token in ranks]
        self.b_size = np.array([len(token) for token in self.pieces.surface])
        self.most = max(len(self.a_size), len(self.b_size))
        self.written = [f"{i}{sign}" for sign in ",|;" for i in range(self.most)]

    def tokenize(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text, led by a space, in both vocabularies; none where the bytes are not given back."""
        a, b, surface = [], [np.frombuffer(x, dtype=np.int32) for x in self.pieces.encode(texts)], self.pieces.surface
        for i, text in enumerate(texts):
            ids = self.ranks.encode_ordinary(f" {text}") if text else []
            whole = f" {text}".encode() if text else b""
            if b"".join(map(surface.__getitem__, b[i].tolist())) != whole or self.ranks.decode_bytes(ids) != whole:
                ids, b[i] = [], b[i][:0]
            a.append(np.array(ids, dtype=np.int64))
        return a, b

    def written_groups(self, x: Aligned) -> list[str]:
        """Ids with the sign that follows each: the first tokens of a group, a bar, its second tokens, a semicolon."""
        a_last, b_last = (np.diff(g, append=-1) != 0 for g in (x.a_group, x.b_group))
        place = np.argsort(np.concatenate([2 * x.a_group, 2 * x.b_group + 1]), kind="stable")
        codes = np.concatenate([x.a + self.most * a_last, x.b + 2 * self.most * b_last])[place]
        return list(map(self.written.__getitem__, codes.tolist()))


@cache
def _load(ranks_name: str, pieces_name: str) -> Tokenizers:
    """The tokenizers from the files that Spark sent to this executor; a worker makes them once."""
    return Tokenizers(SparkFiles.get(ranks_name), SparkFiles.get(pieces_name))


def _flat(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All values, and where each list begins, with the end."""
    return np.concatenate(lists).astype(np.int64), np.cumsum([0, *map(len, lists)])


def _lists(values: np.ndarray, first: np.ndarray | list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(np.asarray(first, dtype=np.int32), values)


def _total(block: str, pairs: list[np.ndarray], times: list[np.ndarray]) -> pa.RecordBatch:
    """The row of a block: its distinct pairs with their times, and nothing else."""
    pair, place = np.unique(np.concatenate(pairs), return_inverse=True)
    n = np.bincount(place, weights=np.concatenate(times), minlength=len(pair)).astype(np.int64)
    values = {"pair": _lists(pair, [0, len(pair)]), "times": _lists(n, [0, len(n)]), "block": pa.array([block])}
    return pa.RecordBatch.from_arrays([values.get(f.name, pa.nulls(1, f.type)) for f in ALIGNED], schema=ALIGNED)


ALIGNED = pa.schema([("doc_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS], ("groups_sha256", pa.string()),
                     ("pair", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())), ("block", pa.string())])


def aligned_documents(docs: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """One row a document with its counts, groups, and distinct linked pairs (``pair``) with their ``times``.

    After the documents of a ``block`` comes a row without counts that holds the pairs of the block.
    """
    for path in (ranks, pieces):
        docs.sparkSession.sparkContext.addFile(path)
    names = [path.rstrip("/").rpartition("/")[2] for path in (ranks, pieces)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _load(*names)
        block, links, pairs, times = uuid.uuid4().hex, 0, [], []
        for batch in blocks(batches):
            a_ids, b_ids = both.tokenize([t or "" for t in batch.column("text").to_pylist()])
            (a, a_first), (b, b_first) = _flat(a_ids), _flat(b_ids)
            x = align(a, b, both.a_size[a], both.b_size[b])
            written = both.written_groups(x)
            texts = ["".join(written[i:j])[:-1] for i, j in pairwise((a_first + b_first).tolist())]
            digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts]
            doc = np.searchsorted(a_first, x.a_link, side="right") - 1
            held, n = np.unique(doc << 2 * ID_BITS | a[x.a_link] << ID_BITS | b[x.b_link], return_counts=True)
            first, held = np.searchsorted(held >> 2 * ID_BITS, np.arange(batch.num_rows + 1)), held & (1 << 2 * ID_BITS) - 1
            groups = np.append(x.b_group, x.b_group[-1:] + 1)[b_first] if len(b) else b_first  # groups before each document
            if links and links + len(x.a_link) > BLOCK_LINKS:
                yield _total(block, pairs, times)
                block, links, pairs, times = uuid.uuid4().hex, 0, [], []
            links += len(x.a_link)
            pairs.append(held)
            times.append(n)
            counts = [np.diff(a_first), np.diff(b_first), np.diff(groups), np.bincount(doc, minlength=batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, counts), pa.array(digests), _lists(held, first), _lists(n, first),
                                              pa.array([block] * batch.num_rows)], schema=ALIGNED)
        if pairs:
            yield _total(block, pairs, times)

    return small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, from_arrow_schema(ALIGNED))


def align_tokenizers(docs: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """How the tokens of each whole text line up in two vocabularies, a rank file and a piece model.

    ``n_a`` and ``n_b`` tokens form ``n_groups`` groups with ``n_links`` overlapping pairs, written as
    ``a1,a2|b1;a3|b2,b3`` under the digest ``groups_sha256``. ``count_sum`` sums over the links how often
    the corpus links the two ids, and ``n_best`` counts the links that no other of their second id exceeds.
    """
    aligned = stored(aligned_documents(docs, ranks, pieces))
    in_blocks = aligned.filter("n_a is null").select("block", F.explode(F.arrays_zip("pair", "times")).alias("x")).select("block", "x.*")
    counts = stored(in_blocks.groupBy("pair").agg(F.sum("times").alias("count")))
    second = F.col("pair").bitwiseAND((1 << ID_BITS) - 1).alias("second")
    highest = counts.groupBy(second).agg(F.max("count").alias("highest"))  # one row an id of the vocabulary
    judged = counts.withColumn("second", second).join(F.broadcast(highest), "second").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    needed = in_blocks.select(F.col("block").alias("needed_by"), "pair").join(judged.hint("merge"), "pair")

    def read_off(part: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        pair, count, best = (known.column(c).to_numpy() for c in ("pair", "count", "best"))
        held, times = (part.column(c).combine_chunks() for c in ("pair", "times"))
        doc = np.repeat(np.arange(part.num_rows), held.value_lengths().to_numpy())
        at, n = np.searchsorted(pair, held.flatten().to_numpy()), times.flatten().to_numpy()
        sums = np.zeros((2, part.num_rows), dtype=np.int64)
        np.add.at(sums[0], doc, n * best[at])
        np.add.at(sums[1], doc, n * count[at])
        return part.select(["doc_id", *COUNTS]).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1])).append_column(
            "groups_sha256", part.column("groups_sha256"))

    return aligned.filter("n_a is not null").groupBy("block").cogroup(needed.groupBy("needed_by")).applyInArrow(
        read_off, f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, n_best long, count_sum long, groups_sha256 string")
