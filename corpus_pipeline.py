"""From raw documents to token files: clean, deduplicate, decontaminate, mix, tokenize.

``STAGES`` lists the steps; each takes ``(spark, docs, sf_dir)``, where
``sf_dir`` is the folder with the tables, and works on all that the step before
it kept.  ``run`` applies them to the ``documents`` table and writes each
step's result, so a restart after a lost executor never goes back further than
one step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sluice.llm.decontamination import remove_leaks
from sluice.llm.line_quality import clean_documents
from sluice.llm.near_duplicates import drop_near_duplicates
from sluice.llm.source_mix import mixed_documents
from sluice.llm.token_store import tokenize_documents
from sluice.session import fresh_folder, table_path


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop bad lines, and documents that fail the quality rules."""
    return clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(spark, docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the ``benchmark`` table."""
    return remove_leaks(spark, docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source up to its share of the mix, repeating some."""
    return mixed_documents(spark, docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids to files with direct access, and list what the files hold."""
    return tokenize_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", clean),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("source mix", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the last one's result."""
    folder = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
