"""Mix sources to target weights using balanced sampling of whole documents.

If a source's target is 1.4 times its size, each document is included once, and a second time with
probability 0.4. The cube method samples these so that both the word and document counts match
their expected values, whereas independent sampling would be off by the size of many documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    try_divide,
    when,
    xxhash64,
)

from fleetlake.llm import cube
from fleetlake.llm.rows import (
    document_key,
    number_duplicates,
    pack_rows,
    row_hash,
    unpack_rows,
)
from fleetlake.operators.joins import join_lookup
from fleetlake.operators.ordering import with_row_number
from fleetlake.workspace import materialize


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(r"\S+")).cast("long")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with null last."""
    sources_df = materialize(docs.select("source").distinct(), "sources")
    numbered_df = with_row_number(
        sources_df, [col("source").isNull(), "source"], "number"
    )
    weights = lit([float(weight) for weight in weight_cycle])
    weight_idx = ((col("number") - 1) % len(weight_cycle)).cast("int")
    return numbered_df.select("source", get(weights, weight_idx).alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale_factor: float,
    max_epochs: float,
    seed: int = 0,
    cell_size: int = 256,
) -> DataFrame:
    """Add or replace ``size`` (words), ``source_size``, ``target`` and ``copies`` to sample.

    A budget of ``scale_factor`` times the total word count is split among the sources by
    ``weights`` (``source``, ``weight``; unlisted sources get 0). Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed. Each source ends up
    within half a document (usually a small one) of its target.

    A null source is treated like any other. Null text has no words, and sources without words are
    not sampled. Duplicate rows count separately. The result does not depend on partitioning.
    """
    key = document_key("source")
    units_df = materialize(
        docs.groupBy(key.alias("key"), word_count("text").alias("size"))
        .agg(count("*").alias("repeats"))
        .withColumn("source", col("key.source")),
        "sizes",
    )
    targets_df = _compute_source_targets(units_df, weights, scale_factor, max_epochs)
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    expected_df = join_lookup(units_df, targets_df, ["source"], "inner").withColumns(
        {"expected": sampling_rate * col("repeats"), "lot": xxhash64("key", lit(seed))}
    )
    max_source_units = targets_df.agg(F.max("undecided")).first()[0] or 0
    sampled_df = _draw_balanced_sample(expected_df, max_source_units, cell_size)
    return _distribute_copies(pack_rows(docs, key=key, hash=row_hash(docs)), sampled_df)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale_factor: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Return each row, unchanged, once for every copy that ``plan_mix`` assigns to it."""
    packed_df = pack_rows(
        docs, **{name: col(name) for name in ("doc_id", "source", "text")}
    )
    plan_df = plan_mix(packed_df, weights, scale_factor, max_epochs, seed)
    exploded_copies = explode(array_repeat(lit(True), col("copies").cast("int")))
    return unpack_rows(plan_df.select("row", exploded_copies))


def _compute_source_targets(
    units_df: DataFrame, weights: DataFrame, scale_factor: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` and number of ``undecided`` units."""
    sizes_df = units_df.groupBy("source").agg(
        F.sum(col("size") * col("repeats")).alias("source_size"),
        count("*").alias("undecided"),
    )
    source_weights_df = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources_df = materialize(
        join_lookup(sizes_df, source_weights_df, ["source"], "left").fillna(0),
        "targets",
    )

    # Water-filling: raise the words per unit of weight until uncapped sources use up the budget.
    words_per_weight = 0.0
    cap = col("source_size") * float(max_epochs)
    while True:
        is_capped = words_per_weight * col("weight") >= cap
        remaining_budget = F.sum(
            float(scale_factor) * col("source_size") - when(is_capped, cap).otherwise(0)
        )
        next_estimate = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return sources_df.withColumn(
                "target", least(words_per_weight * col("weight"), cap)
            )
        words_per_weight = next_estimate


def _draw_balanced_sample(
    units_df: DataFrame, max_source_units: int, cell_size: int
) -> DataFrame:
    """Round every ``expected`` count to an integer while preserving each source's totals.

    Each source is hash-partitioned into cells that run the cube method's flight phase in parallel.
    The two units each cell leaves undecided are regrouped into new cells recursively until one
    cell remains. Only that cell runs the landing phase.
    """
    if cell_size < 2 * cube.NUM_CONSTRAINTS:
        raise ValueError(f"a cell needs at least {2 * cube.NUM_CONSTRAINTS} units")
    num_cells = ceil(col("undecided") / cell_size)
    rounded_df = materialize(
        units_df.withColumn("cell", pmod(xxhash64("lot", num_cells), num_cells))
        .withColumn(
            "undecided",
            when(num_cells > 1, num_cells * cube.NUM_CONSTRAINTS).otherwise(0),
        )
        .groupBy("source", "cell")
        .applyInArrow(
            _round_cell_expectations,
            units_df.withColumn("cell", num_cells).schema.toNullable(),
        ),
        "flight",
    )
    if max_source_units <= cell_size:
        return rounded_df
    is_decided = col("expected") % 1 == 0
    max_undecided = -(-max_source_units // cell_size) * cube.NUM_CONSTRAINTS
    return rounded_df.filter(is_decided).unionByName(
        _draw_balanced_sample(rounded_df.filter(~is_decided), max_undecided, cell_size)
    )


def _distribute_copies(packed_df: DataFrame, sampled_df: DataFrame) -> DataFrame:
    """Distribute each unit's sampled ``copies`` evenly across its rows, and unpack them.

    Row numbers are only needed when the copies do not divide evenly. A unit's row numbers are
    consecutive, so each remainder modulo ``repeats`` occurs exactly once.
    """
    expected = col("expected")
    repeats = col("repeats")
    divides_evenly = expected % repeats == 0
    even_df = packed_df.join(sampled_df.filter(divides_evenly), "key").withColumn(
        "number", lit(0)
    )
    uneven_units_df = materialize(sampled_df.filter(~divides_evenly), "uneven")
    uneven_df = number_duplicates(packed_df.join(uneven_units_df, "key"), "key", "hash")
    copies = floor((expected + col("number") % repeats) / repeats)
    # Spark prunes columns through a union, but not the fields of a packed row.
    even_df, uneven_df = (
        unpack_rows(
            df.withColumn("copies", copies), "size", "source_size", "target", "copies"
        )
        for df in (even_df, uneven_df)
    )
    return even_df.union(uneven_df)


def _round_cell_expectations(cell: pa.Table) -> pa.Table:
    cell = cell.sort_by("lot")
    fractions, integer_parts = np.modf(cell["expected"].to_numpy())
    sizes = cell["size"].to_numpy().astype(float)
    max_undecided = cell["undecided"][0].as_py()
    rng = np.random.default_rng([cell["lot"][0].as_py() % 2**64, max_undecided])
    fractions = (cube.fly if max_undecided else cube.fly_and_land)(
        fractions, sizes, rng
    )
    return cell.set_column(
        cell.column_names.index("expected"), "expected", [integer_parts + fractions]
    )
