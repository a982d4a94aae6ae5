"""The corpus pipeline: from raw documents to token ids, one stage after another.

Each stage takes a session, the documents that the stage before it kept, and the folder of the other
tables. ``run`` writes every stage's result to the shared checkpoint folder, so that losing an
executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import byte_bpe, decontamination, disclosure, line_quality, near_duplicates
from eventlens.llm.queries import table, vocabulary_path
from eventlens.llm.text import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the line model accepts."""
    return line_quality.keep_good(docs, line_quality.train(docs, table(spark, folder, "labels")))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_duplicates.keep_one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.decontaminate(docs, table(spark, folder, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return disclosure.sanitise(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, token ``ids``, ``n_tokens``, and the decoded text's digest as proof of the round trip."""
    decoded = byte_bpe.decode(byte_bpe.encode(docs, vocabulary_path()), vocabulary_path())
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", remove_personal_data),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
