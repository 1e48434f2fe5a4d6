"""Prepares a training corpus: from raw documents to token files, stage by stage.

Each stage takes (spark, docs, tables folder) and returns the documents it keeps, with the
columns of the documents table; the last one returns what it wrote.  ``run`` stores every
stage's result as Parquet in the shared folder before the next one reads it.

1. quality rules: documents that are short or mostly repeat themselves go.
2. near duplicates: of every group one document stays.
3. benchmark decontamination: documents that hold a benchmark passage go.
4. source mixing: documents are repeated or left out, so that small sources weigh more.
5. token files: texts are encoded, end-marked and written as entropy-coded token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.config import prepare_session, run_folder
from editpulse.llm import contamination, mixing, near_duplicates, queries, repetition, token_files
from editpulse.llm.storage import stored
from editpulse.llm.workers import ship_package


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the rules on length and repetition."""
    return repetition.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a passage of the benchmark table."""
    return contamination.drop_leaked(docs, queries.read(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated at their source's rate, in a new global order."""
    return mixing.mix_sources(docs, stored(mixing.repetition_rates(docs), "mixing-rates"), copy=None)


def write_token_files(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the texts as token files in random order; one row for each document as read back from them."""
    path = run_folder(spark, "corpus") + "/tokens"
    token_files.write_tokens(docs, path, queries.tokenizer_file(), queries.END_ID, order=token_files.shuffled())
    return token_files.document_digests(spark, path)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    ship_package(prepare_session(spark))
    docs = queries.read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
