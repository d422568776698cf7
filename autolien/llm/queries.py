"""The corpus operators applied to a data folder's ``documents`` table.

Each function takes the session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolien.llm.class_language_model import score_texts, train_class_model
from autolien.llm.common import tokenizer_file
from autolien.llm.embedding_groups import embedding_groups
from autolien.llm.fingerprints import edited_fingerprints
from autolien.llm.jaccard_join import near_duplicate_groups
from autolien.llm.license_scan import scan_licenses
from autolien.llm.packing import pack_documents
from autolien.llm.quality import judge_quality
from autolien.llm.reversed_search import rank_documents
from autolien.llm.secret_scan import secret_digest
from autolien.llm.token_counts import token_counts
from autolien.llm.toxicity import held_out, score_toxicity, train_toxicity
from autolien.llm.word_encoding import encode_words


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Size and repetition of each document, and whether it is worth keeping."""
    return judge_quality(documents(spark, root))


def fingerprint_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are."""
    return edited_fingerprints(documents(spark, root))


def token_budgets(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document, and how much of it a context of 4096 tokens holds."""
    return token_counts(documents(spark, root), tokenizer_file("piece_bpe_32k.model"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learnt from the labels of four documents in five."""
    docs = documents(spark, root)
    scores = score_toxicity(docs, train_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document's notices name."""
    return scan_licenses(documents(spark, root))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicate_groups(documents(spark, root))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each document by a class model of six documents in seven."""
    docs = documents(spark, root)
    aside = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs, train_class_model(docs.where(~aside))).withColumn("held_out", aside)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds credentials or random strings."""
    return secret_digest(documents(spark, root))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents' tokens in training sequences of 1024."""
    return pack_documents(documents(spark, root), tokenizer_file("byte_bpe_50k.json"))


def word_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    found = encode_words(documents(spark, root), tokenizer_file("word_bpe_49k.json"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents closest to each benchmark item, to find items that leaked."""
    return rank_documents(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicate embeddings that each vector belongs to."""
    return embedding_groups(spark.read.parquet(f"{root}/embeddings.parquet"))
