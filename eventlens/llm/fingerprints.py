"""Document fingerprints by I-Match over randomised lexicon subsets.

The lexicon holds the terms that stand in 0.2 % to 20 % of the documents: rarer ones are noise, and
more common ones tell nothing. Its size is bounded by the terms of a document over the lower share,
for any corpus. A hash deals the lexicon into subsets, at three sizes. For each of SUBSETS subsets of
a size, the fingerprint has a hash of the document's distinct terms in it, in sorted order.

Two documents are alike by the share of subsets on which their hashes agree, at the size where a
subset holds about one term of theirs; so a long text and a short one are judged equally finely.
A text without lexicon terms uses all its terms. A null or empty text has an empty fingerprint, which
is like another empty one only. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import WORD_BASE, blocks, mix, range_hashes, small_batches, split_words

LEAST_SHARE, MOST_SHARE = 0.002, 0.2
SUBSETS = 32
SIZES = [32, 128, 512]


def _document_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(document, term) for the distinct terms of each text."""
    words = split_words(texts)
    doc, term = words.doc, words.hashes
    order = np.lexsort((term, doc))
    doc, term = doc[order], term[order]
    new = (np.diff(doc, prepend=-1) != 0) | (np.diff(term, prepend=np.uint64(0)) != 0)
    return doc[new], term[new]


def lexicon(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the terms within the band, with exact document counts.

    A term that reaches the lower share overall reaches it in some task's rows, so a first pass keeps
    only those and a second pass counts them everywhere.
    """
    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term, count, n = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), 0
        parts: list[np.ndarray] = []
        for batch in blocks(batches):
            parts.append(_document_terms(batch.column("text"))[1])
            n += batch.num_rows
            if len(parts) == 16:
                term, count = _add(term, count, parts)
                parts = []
        term, count = _add(term, count, parts)
        yield pa.RecordBatch.from_pydict({"term": term[count >= LEAST_SHARE * n].view(np.int64)})

    texts = small_batches(docs).select("text")
    likely = np.sort(texts.mapInArrow(frequent, "term long").distinct().toPandas()["term"].to_numpy(dtype=np.int64).view(np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(len(likely), dtype=np.int64), 0
        for batch in blocks(batches):
            n += batch.num_rows
            term = _document_terms(batch.column("text"))[1]
            if len(likely):
                at = np.minimum(np.searchsorted(likely, term), len(likely) - 1)
                seen += np.bincount(at[likely[at] == term], minlength=len(likely))
        met = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"at": np.append(met, -1), "n": np.append(seen[met], n)})

    counts = texts.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas().set_index("at")["n"]
    counts = counts.reindex(range(-1, len(likely)), fill_value=0)
    share = counts.to_numpy()[1:] / max(1, counts.iloc[0])
    return likely[(share >= LEAST_SHARE) & (share <= MOST_SHARE)]


def _add(term: np.ndarray, count: np.ndarray, parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    new, n = np.unique(np.concatenate(parts), return_counts=True) if parts else (term[:0], count[:0])
    both, at = np.unique(np.concatenate([term, new]), return_inverse=True)
    return both, np.bincount(at, np.concatenate([count, n]), len(both)).astype(np.int64)


def fingerprints(texts: pa.Array, known: np.ndarray) -> np.ndarray:
    """For each text a row of hashes by size and subset; 0 where the text has no term of a subset."""
    doc, term = _document_terms(texts)
    inside = np.isin(term, known, assume_unique=False)
    inside |= (np.bincount(doc, inside, len(texts)) == 0)[doc]
    doc, term = doc[inside], term[inside]
    out = np.zeros((len(SIZES), len(texts) * SUBSETS), dtype=np.uint16)
    for k, size in enumerate(SIZES):
        subset = (mix(term + np.uint64(k + 1)) % np.uint64(size)).astype(np.int64)
        used = np.flatnonzero(subset < SUBSETS)
        order = used[np.lexsort((term[used], subset[used], doc[used]))]
        group = doc[order] * SUBSETS + subset[order]
        begin = np.flatnonzero(np.diff(group, prepend=-1))
        hashed = range_hashes(term[order], begin, np.append(begin[1:], len(order)) if len(begin) else begin, WORD_BASE)
        out[k, group[begin]] = (hashed % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
    return out.reshape(len(SIZES), len(texts), SUBSETS).transpose(1, 0, 2).reshape(len(texts), -1)


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Between 0 and 1 for each row of two fingerprint tables."""
    left, right = (x.reshape(len(x), len(SIZES), SUBSETS) for x in (left, right))
    either = ((left > 0) | (right > 0)).sum(axis=2)
    agree = ((left == right) & (left > 0)).sum(axis=2)
    best = np.abs(either - 0.7 * SUBSETS).argmin(axis=1)
    rows = np.arange(len(left))
    alike = agree[rows, best] / np.maximum(either[rows, best], 1)
    return np.where((left.sum(axis=(1, 2)) + right.sum(axis=(1, 2))) == 0, 1.0, alike)


def fingerprint(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of each whole text, in hexadecimal."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            prints = [x.tobytes().hex() for x in fingerprints(batch.column("text"), known)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fingerprint string")


def with_next(docs: DataFrame) -> DataFrame:
    """Documents by ascending id in stretches, each closed by the first document of the next stretch.

    ``closing`` marks that extra row; the last stretch is closed by the very first document. Rows
    without an id are left out.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.25 / parts)))
    stretch = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("doc_id"))) if bounds else F.lit(0)
    docs = docs.withColumn("stretch", stretch)
    heads = docs.groupBy("stretch").agg(F.min("doc_id").alias("doc_id")).orderBy("stretch").collect()  # a row for each stretch
    if not heads:
        return docs.withColumn("closing", F.lit(False))
    before = {row.doc_id: heads[k - 1].stretch for k, row in enumerate(heads)}
    closing = (docs.filter(F.col("doc_id").isin(list(before))).dropDuplicates(["doc_id"])
               .withColumn("stretch", F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("doc_id"))))
    return (docs.withColumn("closing", F.lit(False)).union(closing.withColumn("closing", F.lit(True)))
            .repartition("stretch").sortWithinPartitions("stretch", "closing", "doc_id", "text"))


def edit_report(docs: DataFrame) -> DataFrame:
    """How well fingerprints survive an edit: each text against itself with its last quarter replaced.

    The replacement is as much of the next document's beginning as there is. Columns: ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``, the likeness to the edited text and to the next document.
    """
    known = lexicon(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[tuple] = []
        for batch in blocks(batches):
            rows = last + list(zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "stretch", "closing")), strict=True))
            last = rows[-1:]
            own = np.flatnonzero([a[2] == b[2] and not a[3] for a, b in zip(rows, rows[1:], strict=False)])
            if not len(own):
                continue
            texts = [r[1] or "" for r in rows]
            edited = [texts[k][:len(texts[k]) - len(texts[k]) // 4] + texts[k + 1][:len(texts[k]) // 4] for k in own]
            prints, changed = fingerprints(pa.array(texts, pa.large_string()), known), fingerprints(pa.array(edited, pa.large_string()), known)
            yield pa.RecordBatch.from_pydict({
                "doc_id": [rows[k][0] for k in own], "n_chars": [len(texts[k]) for k in own],
                "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                "fingerprint": [prints[k].tobytes().hex() for k in own], "edited_fingerprint": [x.tobytes().hex() for x in changed],
                "near_edited": likeness(prints[own], changed), "near_next": likeness(prints[own], prints[own + 1])})

    return with_next(docs).mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                           "edited_fingerprint string, near_edited double, near_next double")
