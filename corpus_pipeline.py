"""The corpus pipeline: from raw documents to token ids, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents that it keeps,
with the columns they came with; the last returns their token ids. ``base_dir`` holds
the tables that stages read besides the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnwise.llm.contamination import without_contamination
from turnwise.llm.disclosure import hide_disclosures
from turnwise.llm.jobs import tokenizer_file
from turnwise.llm.near_duplicates import near_duplicates
from turnwise.llm.piece_bpe import encode_and_decode, read_vocabulary
from turnwise.llm.quality import select_documents
from turnwise.llm.tables import keep, read_table


def select_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that rated ones teach to be of poor quality or toxic."""
    return select_documents(docs, read_table(spark, base_dir, "labels")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = keep(near_duplicates(docs).where("not kept").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark text."""
    return without_contamination(docs, read_table(spark, base_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data and what reveals it inside the texts."""
    return hide_disclosures(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document: doc_id, ids."""
    return encode_and_decode(docs, read_vocabulary(tokenizer_file("piece_bpe_32k.model"))).select("doc_id", "ids")


STAGES = [
    ("quality classifier", select_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", hide_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``, each written before the next reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, base_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
