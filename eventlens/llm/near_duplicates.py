"""Near-duplicate classes by consistent weighted sampling over TF-IDF word shingles.

1. Every word gets a smooth inverse document frequency. Document counts are kept in a fixed number
   of hashed cells, so the table that tasks receive has one size for any corpus.
2. A shingle is five consecutive words; its weight is its count times the mean IDF of its words
   (between 1 and 1.5, so a text copied often still weighs almost as much as an edit made once).
3. Improved consistent weighted sampling draws one sample per cell of a signature: shingles are
   dealt over the cells by hash, and cells that stay empty are filled from further dealings.
4. Signatures are cut into bands. Documents that share a band are first compared with the first and
   the last document of that bucket, which joins most of a large group at little cost.
5. Every other pair of a bucket is compared too, unless links found so far already put both in one
   class. Large buckets are dealt over blocks that meet each other in tasks of limited size.
6. A pair is a link when the weighted Jaccard similarity of the whole texts reaches the threshold.
   Classes are the connected components of the links.

Equal texts are one text from step 3 on, whatever their number. A null text counts as empty, texts
without words are near-duplicates only of equal texts, and a null ``doc_id`` has a null class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import blocks, grams, ids_repeat, mix, numbered, small_batches, split_words, stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 28, 5
CELLS = 1 << 16
DEALINGS = 6
#: A text compared with more others than this is sent to several tasks.
PARTNERS_PER_COPY = 64
#: Bytes of text in one block of a bucket; a task holds two blocks at once.
BUCKET_BLOCK_BYTES = 1 << 21


def idf_table(docs: DataFrame) -> np.ndarray:
    """Smooth IDF between 1 and 1.5 per hashed word cell, from all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(CELLS, dtype=np.int64), 0
        for batch in blocks(batches):
            words = split_words(batch.column("text"))
            cell = (words.hashes % np.uint64(CELLS)).astype(np.int64)
            once = np.unique(words.doc * CELLS + cell)
            seen += np.bincount(once % CELLS, minlength=CELLS)
            n += batch.num_rows
        yield pa.RecordBatch.from_pydict({"cell": np.append(np.arange(CELLS), -1), "n": np.append(seen, n)})

    counts = (docs.select("text").mapInArrow(count, "cell long, n long").filter("n > 0")
              .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    total = max(2, int(counts.loc[counts.cell == -1, "n"].sum()))
    df = np.ones(CELLS)
    counts = counts[counts.cell >= 0]
    df[counts.cell] = counts.n
    return (1 + np.log(total / np.minimum(df, total)) / np.log(total) / 2).astype(np.float32)


def weighted_shingles(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, shingle, weight), ordered by document and shingle, each shingle once."""
    words = split_words(texts)
    hashes = words.hashes
    doc, shingle = grams(words, hashes, SHINGLE_WORDS)
    total = np.concatenate([[0], np.cumsum(idf[(hashes % np.uint64(CELLS)).astype(np.int64)], dtype=np.float64)])
    size = np.minimum(np.diff(words.first), SHINGLE_WORDS)[doc]
    begin = np.flatnonzero(np.diff(doc, prepend=-1))
    at = np.arange(len(doc)) - np.repeat(begin, np.diff(np.append(begin, len(doc)))) + words.first[doc]
    weight = (total[at + size] - total[at]) / np.maximum(size, 1)
    order = np.lexsort((shingle, doc))
    doc, shingle, weight = doc[order], shingle[order], weight[order]
    new = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(shingle, prepend=np.uint64(0)) != 0))
    return doc[new], shingle[new], np.add.reduceat(weight, new) if len(new) else weight[:0]


def _uniforms(x: np.ndarray) -> list[np.ndarray]:
    """Three independent values in (0, 1) from each hash."""
    return [(((x >> np.uint64(21 * k)) & np.uint64(0x1FFFFF)).astype(np.float64) + 0.5) / 2**21 for k in range(3)]


def signatures(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_docs: int) -> np.ndarray:
    """A row of BANDS * ROWS consistent weighted samples for each document."""
    width = BANDS * ROWS
    sample = np.zeros(n_docs * width, dtype=np.uint64)
    filled = np.zeros(n_docs * width, dtype=bool)
    log_weight = np.log(weight)
    for dealing in range(DEALINGS):
        wanted = np.flatnonzero(~filled.reshape(n_docs, width).all(axis=1)[doc]) if dealing else slice(None)
        d, s, lw = doc[wanted], shingle[wanted], log_weight[wanted]
        if not len(d):
            break
        key = mix(s + np.uint64((2 * dealing + 1) * 0x9E3779B97F4A7C15 % 2**64))
        cell = d * width + (key % np.uint64(width)).astype(np.int64)
        if dealing:
            wanted = np.flatnonzero(~filled[cell])
            cell, key, s, lw = cell[wanted], key[wanted], s[wanted], lw[wanted]
        u1, u2, u3 = _uniforms(mix(key + np.uint64(1)))
        u4, beta, _ = _uniforms(mix(key + np.uint64(2)))
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        t = np.floor(lw / r + beta)
        rank = np.log(c) - r * (t - beta) - r
        least = np.full(n_docs * width, np.inf)
        np.minimum.at(least, cell, rank)
        best = np.flatnonzero(rank == least[cell])
        sample[cell[best]] = mix(s[best] ^ mix(t[best].astype(np.int64).view(np.uint64) + np.uint64(dealing)))
        filled[cell[best]] = True
    sample, filled = sample.reshape(n_docs, width), filled.reshape(n_docs, width)
    # What is empty even now, in very short texts, takes the next sample to its right.
    reach = np.where(np.concatenate([filled, filled], axis=1), np.arange(2 * width), 4 * width)
    after = np.minimum.accumulate(reach[:, ::-1], axis=1)[:, ::-1][:, :width]
    some = filled.any(axis=1)
    out = np.zeros_like(sample)
    rows = np.flatnonzero(some)
    out[rows] = np.take_along_axis(sample[rows], after[rows] % width, axis=1)
    return mix(out + (after - np.arange(width)).astype(np.uint64) * some[:, None])


def band_keys(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """The hashed bands of each document, as signed integers."""
    samples = signatures(*weighted_shingles(texts, idf), len(texts)).reshape(len(texts), BANDS, ROWS)
    key = np.zeros((len(texts), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        key = mix(key * np.uint64(31) + samples[:, :, k])
    return key.view(np.int64)


def similarity(left: pa.Array, right: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of the texts in each row; 0 where both are without words."""
    doc, shingle, weight = (np.concatenate(x) for x in zip(weighted_shingles(left, idf), weighted_shingles(right, idf), strict=True))
    order = np.lexsort((shingle, doc))
    doc, shingle, weight = doc[order], shingle[order], weight[order]
    both = np.flatnonzero((doc[1:] == doc[:-1]) & (shingle[1:] == shingle[:-1]))
    shared = np.bincount(doc[both], np.minimum(weight[both], weight[both + 1]), len(left))
    return shared / np.maximum(np.bincount(doc, weight, len(left)) - shared, 1e-9)


def candidates(signed: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of each text with the first and last one of every bucket it is in."""
    banded = signed.select("id", F.explode("bands").alias("band"))
    place = F.struct(F.xxhash64("id").alias("h"), "id")
    ends = (banded.groupBy("band").agg(F.min(place).alias("lo"), F.max(place).alias("hi"))
            .filter("lo.id <> hi.id").select("band", F.array("lo.id", "hi.id").alias("ends")))
    return (banded.join(ends, "band").select("id", F.explode("ends").alias("end")).filter("id <> end")
            .select(F.least("id", "end").alias("a"), F.greatest("id", "end").alias("b")).distinct())


def links(docs: DataFrame, signed: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """Pairs of similar texts that connect every two similar texts of a bucket, directly or by others."""
    pairs = stored(candidates(signed))
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    degree = ids.groupBy("id").agg(F.count("*").alias("n"))
    # Both sides grow with the corpus, so neither may be broadcast.
    texts = stored(docs.select(F.col("doc_id").alias("id"), "text").join(degree.hint("merge"), "id"))

    # A text with very many partners would be read by one task; copies of it go to several.
    copies = F.ceil(F.col("n") / PARTNERS_PER_COPY).cast("int")
    def side(name: str) -> DataFrame:
        return texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"),
                            F.explode(F.sequence(F.lit(0), copies - 1)).alias(f"copy_{name}"))
    spread = pairs
    for name in ("a", "b"):
        n = degree.select(F.col("id").alias(name), copies.alias(f"n_{name}"))
        spread = spread.join(n, name)
    spread = spread.select("a", "b", F.expr("pmod(xxhash64(b), n_a)").cast("int").alias("copy_a"),
                           F.expr("pmod(xxhash64(a), n_b)").cast("int").alias("copy_b"))
    joined = spread.join(side("a"), ["a", "copy_a"]).join(side("b"), ["b", "copy_b"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text_a"):
            for part in blocks(iter([batch]), "text_b"):
                near = similarity(part.column("text_a"), part.column("text_b"), idf) >= threshold
                yield part.select(["a", "b"]).filter(pa.array(near))

    first = stored(joined.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long"))
    return first.union(links_between_classes(texts, signed, components(first), idf, threshold))


def linked_in_block(block: pa.Table, idf: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows (a, b) of similar texts in different classes; a link makes one class of two at once.

    Rows have ``text``, ``class_id``, ``part`` and ``bands``. Where there are two parts, only pairs
    across them count. A pair that shares several bands counts in the first one, ``at``.
    """
    doc, shingle, weight = weighted_shingles(block.column("text").combine_chunks(), idf)
    n = block.num_rows
    total = np.bincount(doc, weight, n)
    terms, term = np.unique(shingle, return_inverse=True)
    begin = np.searchsorted(doc, np.arange(n + 1))
    part, at = block.column("part").to_numpy(), block.column("at")[0].as_py()
    bands = block.column("bands").combine_chunks().flatten().to_numpy().reshape(n, BANDS)
    names, group = np.unique(block.column("class_id").to_numpy(), return_inverse=True)
    # Texts of the largest class need no comparison with each other, so the others lead.
    leads = group != np.bincount(group, minlength=len(names)).argmax()
    across = part.min() != part.max()
    own, left, right = np.zeros(len(terms)), [], []
    for a in np.flatnonzero(leads):
        other = (group != group[a]) & ~(leads & (np.arange(n) < a)) & ((part != part[a]) | (not across))
        other[other] = (bands[other] == bands[a]).argmax(axis=1) == at
        if not other.any():
            continue
        mine = slice(begin[a], begin[a + 1])
        own[term[mine]] = weight[mine]
        shared = np.bincount(doc, np.minimum(own[term], weight), n)
        own[term[mine]] = 0
        for b in np.flatnonzero(other & (shared >= threshold * np.maximum(total + total[a] - shared, 1e-9))):
            if group[a] != group[b]:
                group[group == group[b]] = group[a]
                left.append(a)
                right.append(b)
    return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)


def links_between_classes(texts: DataFrame, signed: DataFrame, classes: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """Links between texts that share a bucket but no class yet."""
    known = (signed.join(texts.select("id", F.octet_length("text").alias("size")).hint("merge"), "id").join(classes, "id", "left")
             .select("id", "size", "bands", F.coalesce("class_id", "id").alias("class_id")))
    banded = known.select("*", F.posexplode("bands").alias("at", "band"))
    mixed = (banded.groupBy("band").agg(F.min("class_id").alias("lo"), F.max("class_id").alias("hi"), F.sum("size").alias("size"))
             .filter("lo <> hi").select("band", F.ceil(F.col("size") / BUCKET_BLOCK_BYTES).cast("int").alias("n_parts")))
    dealt = (banded.join(mixed.hint("merge"), "band").withColumn("part", F.expr("cast(pmod(xxhash64(id), n_parts) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, n_parts - 1)")))
             .select("id", "class_id", "bands", "at", "band", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        a, b = (block.column("id").to_numpy()[rows] for rows in linked_in_block(block, idf, threshold))
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return (dealt.join(texts.select("id", "text").hint("merge"), "id").groupBy("band", "low", "high")
            .applyInArrow(compare, "a long, b long").distinct())


def components(edges: DataFrame) -> DataFrame:
    """(id, class_id): the least id each id is connected with, by alternating star contraction.

    Every round hooks ids onto smaller neighbours of their neighbours, which halves path lengths;
    it ends when a round changes no edge.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    mark = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                 .filter("a <> b").distinct())
        edges = stored(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**40)).first()
        if now == mark:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("class_id"))
        mark = now


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (least doc_id of its class) and ``n_links``.

    ``n_links`` is a partial count: the different texts it was compared with and found similar to. Texts
    known to be of one class are not compared again, and equal texts are not counted. Repeated rows, and
    rows with a null or repeated ``doc_id``, each give a row; a class without any id has the class null.
    """
    docs = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if ids_repeat(docs):
        rows = _classed_rows(docs, threshold)
        least = rows.groupBy("_class").agg(F.min("doc_id").alias("class_id"))
        return rows.join(least, "_class").select("doc_id", "class_id", "n_links")
    idf = idf_table(docs)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            keys = band_keys(batch.column("text"), idf)
            bands = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * BANDS, keys.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), batch.column("words"), bands],
                                             ["doc_id", "digest", "words", "bands"])

    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    has_words = F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    signed = stored(docs.filter("doc_id is not null").select("doc_id", "text", digest.alias("digest"), has_words.alias("words"))
                    .mapInArrow(sign, "doc_id long, digest string, words boolean, bands array<long>"))
    texts = stored(signed.groupBy("digest").agg(F.min("doc_id").alias("id")))
    chosen = signed.filter("words").join(texts.withColumnRenamed("id", "doc_id"), ["digest", "doc_id"], "left_semi")
    found = stored(links(docs, chosen.select(F.col("doc_id").alias("id"), "bands"), idf, threshold))
    degree = found.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("n_links"))
    classes = texts.join(components(found), "id", "left").join(degree, "id", "left")
    return (docs.select("doc_id").join(
        signed.select("doc_id", "digest").distinct().join(classes, "digest"), "doc_id", "left")
        .select("doc_id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def _classed_rows(docs: DataFrame, threshold: float) -> DataFrame:
    """``docs`` with a number ``_row`` for each row, its class ``_class`` (the least such number) and ``n_links``."""
    rows = numbered(docs)
    classes = near_duplicate_classes(rows.select(F.col("_row").alias("doc_id"), "text"), threshold)
    return rows.join(stored(classes.select(F.col("doc_id").alias("_row"), F.col("class_id").alias("_class"), "n_links")), "_row")


def keep_one_per_class(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that are near-duplicates of one with a smaller id.

    Rows with a null ``doc_id`` stay. Of a repeated row one stays, and different texts under one
    ``doc_id`` are documents of their own.
    """
    named = docs.filter("doc_id is not null")
    if ids_repeat(named):
        rows = numbered(docs)
        texts = rows.filter("doc_id is not null").select("doc_id", "text", F.col("_row").alias("_at"))
        first = _classed_rows(texts, threshold).groupBy("_class").agg(F.min(F.struct("doc_id", "_at"))["_at"].alias("_at"))
        return rows.filter("doc_id is null").unionByName(rows.join(first, rows["_row"] == first["_at"], "left_semi")).select(docs.columns)
    extra = near_duplicate_classes(named, threshold).filter("class_id < doc_id").select(F.col("doc_id").alias("_extra"))
    return docs.join(extra, docs["doc_id"] == extra["_extra"], "left_anti")
