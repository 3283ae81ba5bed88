"""Corpus jobs: each applies one operator to the tables of a folder.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the corpus tables
``documents``, ``labels``, ``benchmark``, ``pages``, ``conversations`` and
``embeddings`` as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnwise.llm.contamination import benchmark_matches
from turnwise.llm.credentials import credential_spans
from turnwise.llm.disclosure import disclosing_spans
from turnwise.llm.embedding_groups import embedding_groups
from turnwise.llm.near_duplicates import near_duplicates
from turnwise.llm.neighbour_search import nearest_neighbours
from turnwise.llm.piece_bpe import encode_and_decode, read_vocabulary
from turnwise.llm.quality import select_documents
from turnwise.llm.spans import count_of, written
from turnwise.llm.tables import read_table
from turnwise.llm.token_counts import count_tokens
from turnwise.llm.whitening import whiten


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with their group of near copies and whether each is the one to keep."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors with their number of close neighbours, group, and whether each is the one to keep."""
    return embedding_groups(read_table(spark, base_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, base_dir: str, every: int = 50) -> DataFrame:
    """The five nearest vectors of each vector whose id is a multiple of ``every``."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % every == 0)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors on their 32 leading principal components, each of variance one."""
    white = whiten(read_table(spark, base_dir, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    counts = count_tokens(read_table(spark, base_dir, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def encoded_documents(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """Token counts of each document with digests of its ids and of the text they decode to."""
    vocabulary = read_vocabulary(model or tokenizer_file("piece_bpe_32k.model"))
    encoded = encode_and_decode(read_table(spark, base_dir, "documents"), vocabulary)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def selected_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents of good quality, with their expected grade and probability of the top one."""
    docs, labels = (read_table(spark, base_dir, t) for t in ("documents", "labels"))
    return select_documents(docs, labels).select("doc_id", "expected_grade", "top_probability", F.lit(True).alias("kept"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark text: which, where and with how many edits."""
    docs, benchmark = (read_table(spark, base_dir, t) for t in ("documents", "benchmark"))
    return benchmark_matches(docs, benchmark)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data and revealing words of each document: counts, a digest and all places."""
    found = disclosing_spans(read_table(spark, base_dir, "documents"))
    return _span_report(found, "personal", "revealing", ("email", "ip", "card", "phone"))


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets and linked credential parts of each document: counts, a digest and all places."""
    found = credential_spans(read_table(spark, base_dir, "documents"))
    return _span_report(found, "secrets", "linked", ("assign", "access", "hex"))


def _span_report(found: DataFrame, base: str, more: str, kinds: tuple[str, ...]) -> DataFrame:
    return found.select(
        "doc_id",
        *[count_of(F.col(base), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(written(F.col(base)), 256).alias("base_sha256"),
        written(F.concat(base, more)).alias("spans"),
    )


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
