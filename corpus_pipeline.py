"""Prepare a document table for language-model training, stage by stage.

The stages run in the order of STAGES. Each takes what the one before has kept
and returns the columns of ``documents``; the last returns pieces of training
sequences. ``run`` stores each stage's result as Parquet in the session's
shared folder and reads it back, so that a stage starts from a table and not
from the lineage of all work before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.languages import keep_identified
from shoal.llm.near_duplicates import keep_one_of_each_group
from shoal.llm.packing import pack_documents
from shoal.llm.repeated_passages import remove_repeated_passages
from shoal.llm.tables import read_table
from shoal.llm.tokens import RANK_FILE
from shoal.llm.toxicity import keep_civil
from shoal.session import run_dir


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be identified."""
    return keep_identified(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as the table ``labels`` teaches them."""
    return keep_civil(docs, read_table(spark, sf_dir, "labels", "doc_id", "toxic"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; n_chars follows the new text."""
    cut = remove_repeated_passages(docs).select(docs.columns)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cut


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("language_id", language_id),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed sequences."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
