"""Corpus preparation settings shared by the queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from fleetlake.llm.decontamination import split_question_and_answer
from fleetlake.llm.quality import QualityModel, fit_quality_model
from fleetlake.llm.tables import read_corpus_table
from fleetlake.llm.token_files import read_token_files, write_token_files
from fleetlake.llm.vocabulary import resolve_tokenizer_path
from fleetlake.workspace import generate_workspace_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_TOTAL = 1.5
MAX_EPOCHS = 2
MIN_QUALITY_SCORE = 0.7
NUM_SHARDS = 40
EOS_TOKEN_ID = 0
CONTEXT_LENGTH = 1024
NUM_NEIGHBOURS = 10
# Set well above the required recall of 0.9, so that small query sets still reach it.
NEIGHBOUR_RECALL = 0.97


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set used to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data."""
    return split_question_and_answer(read_corpus_table(spark, data_dir, "benchmark"))


def publish_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum.

    ``output_dir`` must be a new directory and defaults to a path in the workspace.
    """
    output_dir = output_dir or generate_workspace_path(docs.sparkSession, "tokens")
    write_token_files(docs, output_dir, resolve_tokenizer_path(), EOS_TOKEN_ID)
    tokens_df = read_token_files(docs.sparkSession, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
