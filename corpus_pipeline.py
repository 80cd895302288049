"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

    spark-submit corpus_pipeline.py TABLES TARGET

Each stage reads the full output of the previous stage and is materialized before the next one
starts, so losing an executor only reruns that executor's tasks. Every stage except the last returns
rows unmodified, including any extra columns, and all stages return empty output for empty input.
Settings are defined in ``fleetlake.llm.recipe``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from fleetlake.llm import recipe
from fleetlake.llm.decontamination import drop_contaminated
from fleetlake.llm.mixing import assign_cyclic_weights, mix_sources
from fleetlake.llm.quality import filter_by_quality_score
from fleetlake.llm.simhash import drop_near_duplicates
from fleetlake.llm.tables import read_corpus_table
from fleetlake.session import build_session
from fleetlake.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Null or empty text is scored as the mean label."""
    return filter_by_quality_score(
        docs, recipe.train_quality_model(spark, sf_dir), recipe.MIN_QUALITY_SCORE
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first id in each group of near-duplicates.

    Repeated rows and texts with no words also count as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, recipe.read_benchmark_items(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to match the source weights. Null counts as a source."""
    weights = assign_cyclic_weights(docs, recipe.SOURCE_WEIGHTS)
    return mix_sources(docs, weights, recipe.MIX_TOTAL, recipe.MAX_EPOCHS)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return the manifest.

    Null text is encoded as just the end-of-text token.
    """
    return recipe.publish_tokens(docs, target)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the output manifest.

    Token files are written to the new directory ``target``, by default in the shared workspace.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, publish) = STAGES
    for name, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return publish(spark, docs, sf_dir, target)


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "tables", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("target", help="new folder for the token files")
    args = parser.parse_args()
    manifest = run(build_session("corpus-pipeline"), args.tables, args.target)
    manifest.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
