"""Graph algorithms implemented as iterative joins and aggregations, regardless of graph size.

Each pass is materialized to shared storage, so losing an executor recomputes at most one pass.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    stack,
    when,
)

from fleetledger.operators.groups import with_group_aggregates
from fleetledger.operators.joins import lookup
from fleetledger.sources.workspace import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to ``root``, the smallest node in its component.

    Roots themselves are excluded. Uses the alternating large-star/small-star algorithm of
    Kiveris et al. (2014), where the number of passes is logarithmic in the path length.
    """
    pairs = df.filter(col(src_col) != col(dst_col))
    endpoints = [
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("root"),
    ]
    edges = materialize(pairs.select(*endpoints).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    symmetric_edges = edges.select(
        stack(lit(2), "node", "root", "root", "node").alias("hub", "node")
    )
    return (
        with_group_aggregates(symmetric_edges, ["hub"], "node", lowest=F.min("node"))
        .filter(col("node") > col("hub"))
        .select("node", least("hub", "lowest").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    child = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return with_group_aggregates(edges, ["node"], "root", lowest=F.min("root")).select(
        child.alias("node"), col("lowest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = stack(lit(2), "node", lit(True), "root", lit(False)).alias(
        "id", "hangs"
    )
    not_converged = (F.max("hangs") & (count("*") > 1)).alias("unsettled")
    return (
        edges.select(endpoints)
        .groupBy("id")
        .agg(not_converged)
        .filter("unsettled")
        .isEmpty()
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    steps_per_pass: int = 10,
) -> DataFrame:
    """Compute a ``score`` per ``node`` from edges with ``source``, ``target`` and positive ``weight``.

    Scores sum to 1, with an L1 error of at most ``tolerance``. Each pass runs several power
    iteration steps, and the next starts from their linear combination with the smallest residual.
    Dangling nodes distribute their score uniformly to all nodes. This only rescales the solution,
    so the iteration drops that mass and the scores are normalized once at the end.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    nodes = edges.select(explode(array("source", "target")).alias("source")).distinct()
    normalized_edges = with_group_aggregates(
        edges, ["source"], "target", outflow=F.sum("weight")
    ).select(
        "source", "target", (damping * col("weight") / col("outflow")).alias("share")
    )
    # A self-loop with a null share carries a node's previous scores through each step.
    self_loops = nodes.withColumn("target", col("source"))
    transitions = materialize(
        normalized_edges.unionByName(self_loops, allowMissingColumns=True)
    )
    scores = transitions.filter(isnull("share")).select(
        "source", lit(1.0).alias("score")
    )

    total, converged = 1.0, transitions.isEmpty()
    while not converged:
        for _ in range(steps_per_pass):
            scores = _power_iteration_step(transitions, scores, damping)
        iterates = materialize(scores)
        score, total, residual = _extrapolate_scores(iterates)
        scores = iterates.select("source", score.alias("score"))
        converged = 2 * residual * damping / (1 - damping) <= tolerance * total
    return scores.select(
        col("source").alias("node"), (col("score") / total).alias("score")
    )


def _power_iteration_step(
    transitions: DataFrame, scores: DataFrame, damping: float
) -> DataFrame:
    """Run one power iteration step on the last score column and append the result as a column."""
    score_cols = scores.columns[1:]
    incoming_score = coalesce(F.sum(col("share") * col(score_cols[-1])), lit(0.0))
    return (
        lookup(transitions, scores, ["source"], "inner")
        .groupBy(col("target").alias("source"))
        .agg(
            *(
                F.max(when(isnull("share"), col(name))).alias(name)
                for name in score_cols
            ),
            (1 - damping + incoming_score).alias(f"step_{len(score_cols)}"),
        )
    )


def _extrapolate_scores(iterates: DataFrame) -> tuple[Column, float, float]:
    """Apply reduced rank extrapolation. Return the score column, its sum and its L1 residual.

    Uses the last iterate if its residual is smaller, so a pass is never worse than plain iteration.
    """
    scores = [col(name) for name in iterates.columns[1:]]
    deltas = [curr - prev for prev, curr in zip(scores, scores[1:])]
    by_step = iterates.select("*", posexplode(array(*deltas))).groupBy("pos")
    dot_products = by_step.agg(*(F.sum(col("col") * delta) for delta in deltas))
    gram = np.array(sorted(dot_products.collect()))[:, 1:]
    scale = np.sqrt(gram.diagonal()) + 1e-100
    ridge = 1e-14 * np.identity(len(deltas))
    solution = np.linalg.solve(gram / np.outer(scale, scale) + ridge, 1 / scale) / scale
    candidates = [solution / solution.sum(), np.identity(len(deltas))[-1]]

    def weighted_sum(weights: np.ndarray, columns: Sequence[Column]) -> Column:
        return sum(float(weight) * column for weight, column in zip(weights, columns))

    candidate_stats = iterates.agg(
        *(
            array(
                F.sum(F.abs(weighted_sum(w, deltas))),
                F.sum(weighted_sum(w, scores[1:])),
            )
            for w in candidates
        )
    ).first()
    best = 0 if candidate_stats[0][0] < candidate_stats[1][0] else 1
    residual, total = candidate_stats[best]
    return weighted_sum(candidates[best], scores[1:]), total, residual
