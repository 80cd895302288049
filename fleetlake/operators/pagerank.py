"""PageRank with a fixed number of iterations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, get, lit

from fleetlake.workspace import materialize

ITERATIONS_PER_CHECKPOINT = 5


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``rank`` of every ``node`` from an edge list of ``source`` and ``target``.

    Duplicate edges each count. Ranks start uniform, and dangling nodes (no outgoing edges)
    distribute their rank evenly to all nodes, so the ranks always sum to 1.

    Each iteration propagates rank along the edges and then adds a uniform teleport term, which
    depends on a global sum. Computing that sum would cost an extra pass per iteration. Because
    propagation is linear, the result is instead a weighted sum of a unit mass per node propagated
    for 0, 1, 2... steps. Those vectors are computed first, and the weights are derived from the
    total mass of each.
    """
    # The joins imply this filter. Making it explicit lets both uses of a step reuse one plan.
    has_endpoints = col("source").isNotNull() & col("target").isNotNull()
    weighted_edges = materialize(_links(edges), "links").filter(has_endpoints)
    nodes = weighted_edges.select(
        explode(array("source", "target")).alias("node")
    ).distinct()
    propagated = _propagate_mass(nodes, weighted_edges, iterations, damping)

    mass_by_step = dict(propagated.groupBy("pushes").agg(F.sum("value")).collect())
    teleport_terms = _compute_teleport_terms(
        [mass_by_step.get(step, 0.0) for step in range(iterations + 1)]
    )
    weight = get(lit(teleport_terms[::-1]), col("pushes"))
    return propagated.groupBy("node").agg(F.sum(col("value") * weight).alias("rank"))


def _links(edges: DataFrame) -> DataFrame:
    """Return the distinct edges with their transition probability as ``share``."""
    edge_counts = materialize(edges.groupBy("source", "target").count(), "edges")
    out_degrees = edge_counts.groupBy("source").agg(F.sum("count").alias("outgoing"))
    weight = col("count") / col("outgoing")
    return edge_counts.join(out_degrees, "source").select(
        "source", "target", weight.alias("share")
    )


def _propagate_mass(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each node's mass (``value``) at each step (``pushes``), starting from 1 per node."""
    mass = nodes.select("node", lit(1.0).alias("value"), lit(0).alias("pushes"))
    checkpoints, pending = [], [mass]
    for step in range(1, iterations + 1):
        mass = (
            edges.join(mass.withColumnRenamed("node", "source"), "source")
            .groupBy(col("target").alias("node"))
            .agg((damping * F.sum(col("value") * col("share"))).alias("value"))
            .withColumn("pushes", lit(step))
        )
        pending.append(mass)
        if step % ITERATIONS_PER_CHECKPOINT == 0 or step == iterations:
            checkpoints.append(
                materialize(reduce(DataFrame.unionByName, pending), "waves")
            )
            mass = checkpoints[-1].filter(col("pushes") == step)
            pending = []
    return reduce(DataFrame.unionByName, checkpoints + pending)


def _compute_teleport_terms(mass_by_step: list[float]) -> list[float]:
    """Compute the per-node term added initially and at each iteration so that ranks sum to 1."""
    num_nodes = mass_by_step[0] or 1.0
    terms: list[float] = []
    for step in range(len(mass_by_step)):
        propagated_mass = sum(
            term * mass_by_step[step - i] for i, term in enumerate(terms)
        )
        terms.append((1.0 - propagated_mass) / num_nodes)
    return terms
