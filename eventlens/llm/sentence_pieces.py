"""SentencePiece encoding and decoding by a table of last tokens.

Merging is deterministic, so every prefix of a text ends in exactly one token. An automaton reports
the pieces that end at each place; the one that fits the last token before it, which means that
merging the two texts together gives back the same two tokens, is the last token there. The ids are
then read off backwards from the end. No piece is ever merged again, so a text of any length without
spaces costs time in proportion to its length.

No piece continues past a space, and few models have one that joins a Latin letter with another sign,
so texts are cut there, and a task remembers the ids of the stretches it has met. Spaces are written as U+2581 and one is put before each text, as such models do;
a model with further rules of normalisation is refused. Null and empty texts have no tokens. Repeated
rows and rows without an id are encoded like any other.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventlens.llm.text import blocks, small_batches

SPACE = "▁"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Characters of stretches, and pairs of tokens, that a task remembers; it then starts afresh.
REMEMBERED_CHARS = 8_000_000
REMEMBERED_PAIRS = 1_000_000

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def packed(ids: Iterable[int]) -> bytes:
    return np.fromiter(ids, dtype=np.int32).tobytes()


class Fits(dict):
    """Whether two tokens side by side stay as they are when their joined text is encoded."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.score = scores.get

    def merged(self, text: str) -> list[str]:
        """The short ``text`` merged step by step: the best pair first, the leftmost of equals."""
        tokens = list(text)
        while True:
            scores = [(s, -i) for i in range(len(tokens) - 1) if (s := self.score(tokens[i] + tokens[i + 1])) is not None]
            if not scores:
                return tokens
            at = -max(scores)[1]
            tokens[at:at + 2] = [tokens[at] + tokens[at + 1]]

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) > REMEMBERED_PAIRS:
            self.clear()
        fits = self[pair] = self.merged(pair[0] + pair[1]) == list(pair)
        return fits


class PackedIds(dict):
    """The packed id of each piece; a character that is no piece has one id for each of its bytes."""

    def __init__(self, pieces: dict[str, int], byte_ids: list[int]):
        super().__init__((piece, packed([i])) for piece, i in pieces.items())
        self.byte_ids = byte_ids

    def __missing__(self, character: str) -> bytes:
        return packed(self.byte_ids[b] for b in character.encode())


class Model:
    """The pieces of a model file, with encoding and decoding."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        if model.normalize("ﬁ  Ａ ") != f"{SPACE}ﬁ{SPACE * 2}Ａ{SPACE}":
            raise ValueError("The model normalises texts by rules of its own, which is not supported")
        every = range(model.vocab_size())
        byte_ids = [i for i in every if model.is_byte(i)]
        special = {i for i in every if model.is_control(i) or model.is_unknown(i)}
        pieces = {model.id_to_piece(i): i for i in every if i not in special and not model.is_byte(i)}
        if len(byte_ids) != 256 or any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("Only models with byte pieces, and with spaces at the start of a piece, are supported")

        self.surface = [model.id_to_piece(i).replace(SPACE, " ").encode() for i in every]
        for value, i in enumerate(byte_ids):
            self.surface[i] = bytes([value])
        for i in special:
            self.surface[i] = b"" if model.is_control(i) else " ⁇ ".encode()
        self.spaced = {i for piece, i in pieces.items() if piece.startswith(SPACE)}
        self.ids = PackedIds(pieces, byte_ids)
        self.fits = Fits({piece: model.get_score(i) for piece, i in pieces.items()})
        self.endings = ahocorasick.Automaton()
        for piece in pieces:
            if len(piece) > 1:
                self.endings.add_word(piece, (len(piece), piece))
        self.endings.make_automaton()
        mixed = re.compile(f"[{LETTERS}][^{LETTERS}]|[^{SPACE}{LETTERS}][{LETTERS}]").search
        words = f"[^{SPACE}]+" if any(map(mixed, pieces)) else f"(?:[{LETTERS}]+|[^{SPACE}{LETTERS}]+)"
        self.stretches = re.compile(f"{SPACE}*{words}|{SPACE}+").findall
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def encode_stretches(self, stretches: list[str]) -> list[bytes]:
        """Packed ids of each stretch. They are laid out with a character between them that joins with none."""
        text = "\0" + "\0".join(stretches)
        last = ["\0", *text]  # the token that ends at each place: a single character unless a piece fits
        fits, found = self.fits, -1
        for end, (length, piece) in self.endings.iter(text):
            if end != found and fits[last[end + 1 - length], piece]:
                last[end + 1], found = piece, end
        ids, out, at = self.ids, [], len(text)
        for stretch in reversed(stretches):
            begin, tokens = at - len(stretch), []
            while at > begin:
                tokens.append(ids[last[at]])
                at -= len(last[at])
            out.append(b"".join(reversed(tokens)))
            at -= 1
        return out[::-1]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        split = [self.stretches((SPACE + t).replace(" ", SPACE)) if t else () for t in texts]
        if self.known_chars > REMEMBERED_CHARS:
            self.known, self.known_chars = {}, 0
        new = list(set(chain.from_iterable(split)).difference(self.known))
        self.known.update(zip(new, self.encode_stretches(new), strict=True))
        self.known_chars += sum(map(len, new))
        return [b"".join(map(self.known.__getitem__, x)) for x in split]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids`` without the space before it; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.surface.__getitem__, ids))
        first = next((i for i in ids if self.surface[i]), None)  # control ids have no text
        return text[first in self.spaced:].decode(errors="each_byte")


@cache
def load(name: str) -> Model:
    """The model from the file that Spark sent to this executor; a worker reads it once."""
    return Model(SparkFiles.get(name))


def send(df: DataFrame, model: str) -> str:
    """Spark carries the model file to every executor; its name there."""
    df.sparkSession.sparkContext.addFile(model)
    return model.rstrip("/").rpartition("/")[2]


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole text, by the model file at ``model``."""
    name = send(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(name)
        for batch in blocks(batches):
            ids = pieces.encode([t or "" for t in batch.column("text").to_pylist()])
            offsets = np.cumsum([0, *[len(x) // 4 for x in ids]], dtype=np.int32)
            flat = np.frombuffer(b"".join(ids), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(offsets, flat)], ["doc_id", "ids"])

    return small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``ids`` stand for; null ids give an empty text."""
    name = send(encoded, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(name)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [pieces.decode(x or []) for x in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
