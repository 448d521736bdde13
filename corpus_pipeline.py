"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes the session, the documents that the stage before it kept, and the folder with the other tables.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.contamination import remove_contamination
from marketlens.llm.lines import remove_repeated_lines
from marketlens.llm.near_dedup import drop_near_duplicates
from marketlens.llm.pieces import encode_pieces
from marketlens.llm.quality import keep_good
from marketlens.session import materialize


def _counted(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` as their texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that resemble text labelled good."""
    return keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def single_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that others have too; those left without text go."""
    left = remove_repeated_lines(docs)
    return _counted(left.where("lines_removed = 0 or trim(translate(text, '\n\t\r', '   ')) != ''").select(docs.columns))


def single_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    return drop_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; those that are mostly benchmark go."""
    return _counted(remove_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of every document."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    ids = encode_pieces(docs.select("doc_id", "lang", "source", "text"), model).drop("text")
    return ids.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", good_documents),
    ("lines", single_lines),
    ("near duplicates", single_documents),
    ("benchmark", clean_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
