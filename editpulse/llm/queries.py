"""The operators applied to whole tables; each query takes (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.config import prepare_session, run_folder
from editpulse.llm import (alignment, contamination, labelled, mixing, repetition, resampling, rule_ensemble, substrings,
                           token_counts, token_files, toxicity)
from editpulse.llm.lines import remove_repeated_lines
from editpulse.llm.near_duplicates import near_duplicate_classes
from editpulse.llm.storage import stored
from editpulse.llm.vectors import near_vectors
from editpulse.llm.workers import ship_package

#: Ends each document in token files.
END_ID = 2


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return ship_package(prepare_session(spark)).read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Probability that a text is good, from rules learned on labelled documents."""
    docs = read(spark, tables, "documents")
    sample = labelled.training_rows(docs, read(spark, tables, "labels"), "quality", rule_ensemble.TRAINING_ROWS)
    scored = rule_ensemble.score_quality(docs, rule_ensemble.fit_rules(sample))
    return scored.select("doc_id", labelled.held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_counts_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, and whether it fits a context of 1,024."""
    counted = token_counts.with_token_counts(read(spark, tables, "documents"), tokenizer_file())
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, from a lexicon learned on labelled documents."""
    docs = read(spark, tables, "documents")
    sample = labelled.training_rows(docs, read(spark, tables, "labels"), "toxic", toxicity.TRAINING_ROWS)
    scored = toxicity.score_toxicity(docs, toxicity.learn_lexicon(sample))
    return scored.select("doc_id", labelled.held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in a new global order."""
    docs = read(spark, tables, "documents")
    return mixing.mix_sources(docs, stored(mixing.repetition_rates(docs), "mixing-rates"))


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    judged = repetition.judge(read(spark, tables, "documents"), into="rules")
    return judged.select("doc_id", "rules.*")


def token_file_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token-id files and describe each document as read back from them."""
    path = run_folder(spark, "token-files") + "/tokens"
    token_files.write_tokens(read(spark, tables, "documents"), path, tokenizer_file(), END_ID)
    return token_files.document_digests(spark, path)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages found in documents, with position and number of edits."""
    return contamination.leaked_passages(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def passage_deduplication(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document, how many an earlier document has in the same passage, and a digest of the rest."""
    result = substrings.remove_repeated(read(spark, tables, "documents"), into="cut")
    return result.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2("cut.kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Number of shingles of every document and the group of near duplicates it is in."""
    return near_duplicate_classes(read(spark, tables, "documents"))


def line_deduplication(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that occur earlier, small edits included."""
    result = remove_repeated_lines(read(spark, tables, "documents"))
    return result.select("doc_id", "lines.n_lines", "lines.n_removed", F.col("lines.kept").alias("text"))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links of every embedding to close ones of its label, and the group it is in."""
    return near_vectors(read(spark, tables, "embeddings"))


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Score and rank of every document in a draw of those most like the benchmark's texts."""
    return resampling.resample(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, with a digest of the groups."""
    return alignment.align_tokens(
        read(spark, tables, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"),
        keep=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))).withColumnRenamed("groups", "groups_sha256")
