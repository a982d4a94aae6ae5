"""Jobs over the corpus tables. Each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (
    byte_bpe,
    decontamination,
    disclosure,
    fingerprints,
    lexical_search,
    line_quality,
    near_duplicates,
    repeated_passages,
    sentence_pieces,
    token_alignment,
    toxicity,
)
from eventlens.llm.text import held_out

#: Files in the tokenizer folder that the environment variable TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
ENGLISH_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"


def vocabulary_path(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(table(spark, folder, "documents"))


def _digests(decoded: DataFrame) -> DataFrame:
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    encoded = byte_bpe.encode(table(spark, folder, "documents"), vocabulary_path())
    return _digests(byte_bpe.decode(encoded, vocabulary_path()))


def pieces_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The same digests for the ids of a SentencePiece model."""
    encoded = sentence_pieces.encode(table(spark, folder, "documents"), vocabulary_path(PIECES))
    return _digests(sentence_pieces.decode(encoded, vocabulary_path(PIECES)))


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that answer each benchmark item best by their words."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def tokenizers_aligned(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary line up in every document."""
    return token_alignment.align_tokenizers(table(spark, folder, "documents"), vocabulary_path(ENGLISH_VOCABULARY), vocabulary_path(PIECES))


def _scored(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = table(spark, folder, "documents")
    return _scored(line_quality.score_quality(docs, line_quality.train(docs, table(spark, folder, "labels"))), line_quality.THRESHOLD)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic."""
    return _scored(toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels")), toxicity.THRESHOLD)


def fingerprint_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, and how alike they are."""
    return fingerprints.edit_report(table(spark, folder, "documents"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document keeps when passages repeated anywhere in the corpus go."""
    return repeated_passages.kept_digests(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or asked again with other values."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data, and of terms that give it away, in every document."""
    found = disclosure.find_personal_data(table(spark, folder, "documents"))
    return found.select("doc_id", *[f"n_{kind}" for kind in disclosure.KINDS], F.sha2(disclosure.listed(F.col("base")), 256).alias("base_sha256"),
                        disclosure.listed(F.col("spans")).alias("spans"))
