"""Predefined queries that apply each operator to a full table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from fleetlake.llm import recipe
from fleetlake.llm.chat_layouts import with_canonical_turns
from fleetlake.llm.chat_template import (
    parse_turns,
    extract_loss_span_texts,
    unescape,
    with_formatted_chat,
)
from fleetlake.llm.decontamination import with_leaks
from fleetlake.llm.html_text import with_main_text
from fleetlake.llm.mixing import assign_cyclic_weights, plan_mix
from fleetlake.llm.neighbours import NeighbourIndex
from fleetlake.llm.quality import with_quality_score
from fleetlake.llm.sharding import shuffle_into_shards
from fleetlake.llm.simhash import find_near_duplicate_groups
from fleetlake.llm.tables import read_corpus_table
from fleetlake.llm.token_counts import with_token_count
from fleetlake.llm.vocabulary import resolve_tokenizer_path
from fleetlake.workspace import materialize

# Computes source sizes and targets in closed form. The water-filling level is the maximum implied
# by any set of capped sources.
SOURCE_TARGETS_SQL = r"""
WITH sized AS (
  SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
  FROM documents),
sources AS (
  SELECT source, sum(size)::BIGINT AS source_size,
         [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
  FROM sized GROUP BY source),
levels AS (
  SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER filling - source_size))
         / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
  FROM sources WINDOW filling AS (ORDER BY source_size / weight, source))
SELECT doc_id, size, source_size,
       least(weight * (SELECT max(level) FROM levels), 2 * source_size)::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the mix, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    weights = assign_cyclic_weights(docs, recipe.SOURCE_WEIGHTS)
    mix_plan = plan_mix(docs, weights, recipe.MIX_TOTAL, recipe.MAX_EPOCHS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum after a uniform shuffle.

    Shards are balanced by row count, so changing the number of shards requires a reshuffle and
    ``grown_shard`` is always null. The size includes 16 bytes of record framing.
    """
    sharded_df = shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents"), recipe.NUM_SHARDS
    )
    return sharded_df.select(
        "doc_id",
        (_text_bytes() + 16).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def formatted_chat_digests(records: DataFrame) -> DataFrame:
    """Format and materialize JSON chat ``record``s, then hash the stored turns and loss spans."""
    chats = with_formatted_chat(with_canonical_turns(records))
    materialized_df = materialize(
        chats.select("conv_id", "layout", "formatted", "loss_spans"), "chats"
    )
    turn_texts = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return (
        materialized_df.withColumn(
            "masked", extract_loss_span_texts("formatted", "loss_spans")
        )
        .withColumn("trained", array_join(transform("masked", unescape), ""))
        .withColumn("turns", parse_turns("formatted"))
        .select(
            "conv_id",
            array_size("turns").cast("long").alias("n_turns"),
            sha2(array_join(turn_texts, ""), 256).alias("turns_sha256"),
            length("trained").cast("long").alias("loss_chars"),
            sha2("trained", 256).alias("loss_sha256"),
            length("formatted").cast("long").alias("formatted_chars"),
            "layout",
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compressed token files and read back each document's offset and checksum."""
    return recipe.publish_tokens(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, match count, best match and all ``leaks``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    num_leaks = size("leaks")
    best_match = get("leaks", 0)
    return with_leaks(docs, recipe.read_benchmark_items(spark, data_dir)).select(
        "doc_id",
        (num_leaks > 0).alias("contaminated"),
        num_leaks.alias("n_items"),
        *(best_match[name].alias(name) for name in ("item_id", "score")),
        *(
            best_match[name].alias(name)
            for name in ("question_overlap", "answer_overlap")
        ),
        "leaks",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest neighbours of every 100th ``vec_id``, with recall measured on a sample."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = NeighbourIndex.build(vectors)
    probes, recall = index.probes_for(recipe.NEIGHBOUR_RECALL, recipe.NUM_NEIGHBOURS)
    matches = index.search(
        vectors.filter(col("vec_id") % 100 == 0), recipe.NUM_NEIGHBOURS, probes
    )
    return matches.withColumns(
        {
            "probes": lit(probes),
            "parts": lit(len(index.sizes)),
            "trial_recall": lit(recall),
        }
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs = with_token_count(
        read_corpus_table(spark, data_dir, "documents"), resolve_tokenizer_path()
    )
    over_limit = (col("n_tokens") > recipe.CONTEXT_LENGTH).alias("over_limit")
    return docs.select("doc_id", _text_bytes().alias("n_bytes"), "n_tokens", over_limit)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_quality_score(docs, recipe.train_quality_model(spark, data_dir)).select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        (col("score") >= recipe.MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def _text_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")
