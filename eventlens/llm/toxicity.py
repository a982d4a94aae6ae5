"""Toxicity by boosted trees over dense features, with isotonic calibration.

Insults differ from language to language and from corpus to corpus, so the lexicon is learned: word
stems that occur far more often in texts labelled toxic. Each stem carries its log odds and the share
of toxic texts that hold it. The features are how dense and how strong the stems are in a text, how
near second-person words stand to them, capitals, punctuation, and letters mixed with other signs.

Everything is fitted on a bounded sample of labelled documents that are not held out: one half gives
the lexicon, the rest the trees and the calibration. A null or empty text has features of zero.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import trees
from eventlens.llm.text import blocks, held_out, small_batches, stored

TRAINING_DOCUMENTS = 12_000
THRESHOLD = 0.3
STEMS = [4, 5, 6, 12]
LEXICON_SIZE = 400
FEATURES = ["density", "different", "odds", "share", "you_near", "capitals", "calls", "punctuation", "mixed", "length"]
#: Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu toi ton ta tes te vous votre vos tú usted ustedes ti tus".split())
WORD = re.compile(r"[^\W\d_]+")
MIXED = re.compile(r"[\d@$*!](?<=[^\W\d_].)(?=[^\W\d_])")

Lexicon = dict[str, tuple[float, float]]


def learn_lexicon(texts: DataFrame) -> Lexicon:
    """Stem -> (log odds of toxic, share of toxic texts holding it), the most telling ones."""
    words = F.array_distinct(F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}]+"), lambda w: F.length(w) >= STEMS[0]))
    stems = F.array_distinct(F.flatten(F.array(*[F.transform(words, _cut(n)) for n in STEMS])))
    totals = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    counted = (texts.select("label", F.explode(stems).alias("stem")).groupBy("stem")
               .agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c")).filter("t >= 3"))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    best = counted.withColumn("odds", odds).filter("odds >= 3").orderBy(F.desc(F.col("odds") * F.col("t")), "stem").limit(LEXICON_SIZE).collect()
    return {r.stem: (r.odds, r.t / max(1, toxic)) for r in best}


def _cut(n: int):
    return lambda w: F.substring(w, 1, n)


def measure(text: str, lexicon: Lexicon, heads: frozenset[str]) -> tuple[float, ...]:
    """The FEATURES of one text. ``heads`` has the first letters of all stems."""
    words = WORD.findall(text.lower())
    if not words:
        return (0.0,) * len(FEATURES)
    found: dict[str, tuple[float, float]] = {}
    for word in set(words):
        if word[:STEMS[0]] in heads:
            known = [lexicon[s] for n in STEMS if (s := word[:n]) in lexicon]
            if known:
                found[word] = max(known, key=lambda x: x[1])
    places = [i for i, word in enumerate(words) if word in found] if found else []
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 5):i + 6]) for i in places)
    size = len(text)
    capitals = len(text) - len(re.sub(r"[A-ZÀ-Þ]+", "", text))
    return (len(places) / len(words), float(len(found)), sum(o for o, _ in found.values()), max((s for _, s in found.values()), default=0.0),
            near / max(1, len(places)), capitals / size, (text.count("!") + text.count("?")) / size,
            sum(map(text.count, ".,;:")) / size, len(MIXED.findall(text)) / len(words), math.log1p(len(words)))


def with_features(docs: DataFrame, lexicon: Lexicon, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the FEATURES of each whole text."""
    heads = frozenset(s[:STEMS[0]] for s in lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            rows = [measure(t or "", lexicon, heads) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *(pa.array(x, pa.float64()) for x in zip(*rows, strict=True))], [*keep, *FEATURES])

    kept = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, "text").mapInArrow(run, f"{kept}, " + ", ".join(f"{f} double" for f in FEATURES))


def score_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is toxic, for every document."""
    docs = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chosen = (labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    sample = stored(docs.join(F.broadcast(chosen), "doc_id").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(10)).cast("int")))
    lexicon = learn_lexicon(sample.filter("part < 5"))
    rows = stored(with_features(sample.filter("part >= 5"), lexicon, ["label", "part"]))
    model = trees.fit(rows.filter("part < 8"), FEATURES, rows.filter("part >= 8"))
    return model.score(with_features(docs, lexicon, ["doc_id"])).select("doc_id", "score")
