"""Exact Jaccard verification of candidate groups without materializing their pairs.

Each group is split into blocks, and each task compares one pair of blocks. A task returns a link
count per set, plus one edge per set to preserve connectivity.

Jaccard distance satisfies the triangle inequality, so all sets within half the maximum distance of
a group's centre are linked to each other. Links within this core are counted without pairwise
comparisons, so a large group of near-duplicates takes linear time. Only the sets outside the core
(the rim) are compared with the whole group.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fleetledger.llm.shingles import label_components, jaccard_similarities
from fleetledger.llm.tasks import map_groups, map_values
from fleetledger.operators.groups import with_group_aggregates
from fleetledger.sources.workspace import materialize

_SHINGLES_PER_SET = 512


def find_exact_links(
    candidates: DataFrame, shingles: DataFrame, threshold: float, block_sets: int
) -> DataFrame:
    """Return ``node``, ``other`` and ``links`` for sets that meet ``threshold`` within a group.

    Each row of ``candidates`` has a unique ``node``, a ``group`` and a ``size``, and represents
    ``copies`` documents. ``shingles`` holds each node's shingle set. A node's ``links`` sum to the
    document count of its similar sets. The edges from ``node`` to ``other`` form the same connected
    components as all similar pairs. A block holds about ``block_sets`` sets, or fewer large ones.
    """
    weight = greatest("size", lit(_SHINGLES_PER_SET))
    in_core = col("in_core")

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, weight).otherwise(0))
            / (block_sets * _SHINGLES_PER_SET)
        )

    with_block_counts = with_group_aggregates(
        candidates, ["group"], "node", blocks=count_blocks(lit(True))
    )
    members = materialize(with_block_counts.join(shingles, "node"))
    block_layout = with_group_aggregates(
        materialize(_mark_core(members, threshold)),
        ["group"],
        "node",
        rim_blocks=count_blocks(~in_core),
        core_blocks=count_blocks(in_core),
        core_copies=F.sum(when(in_core, col("copies"))),
        core_node=F.min(when(in_core, col("node"))),
    )
    core_links = block_layout.filter(in_core).selectExpr(
        "node", "core_node AS other", "core_copies - copies AS links"
    )
    block_pairs = _replicate_to_block_pairs(
        block_layout.filter(col("rim_blocks") > 0)
    ).groupBy("group", "left", "right")
    return map_groups(
        partial(_compare_block_pair, threshold), block_pairs, core_links.schema
    ).union(core_links)


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _mark_core(members: DataFrame, threshold: float) -> DataFrame:
    """Add the ``in_core`` flag, which is always false for single-block groups.

    Any centre gives correct results. The majority shingles of one block are a good heuristic.
    """
    num_blocks = col("blocks")
    large_groups = members.filter(num_blocks > 1).withColumn(
        "block", _block_id(num_blocks)
    )
    centres = (
        large_groups.filter(col("block") == 0)
        .groupBy("group", "blocks")
        .agg(collect_list("shingles").alias("sets"))
        .withColumn("centre", map_values(_majority_shingles, col("sets"), "binary"))
        .select(
            "group", "centre", explode(sequence(lit(0), num_blocks - 1)).alias("block")
        )
    )
    is_close = partial(_is_within_distance, (1 - threshold) / 2)
    in_core = map_values(is_close, array("shingles", "centre"), "boolean").alias(
        "in_core"
    )
    flagged = large_groups.join(centres, ["group", "block"]).select(
        *members.columns, in_core
    )
    return flagged.union(members.filter(num_blocks == 1).select("*", lit(False)))


def _decode_shingle_sets(values: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(value, np.uint64) for value in values]


def _majority_shingles(values: list[bytes]) -> bytes:
    shingles, counts = np.unique(
        np.concatenate(_decode_shingle_sets(values)), return_counts=True
    )
    return shingles[2 * counts > len(values)].tobytes()


def _is_within_distance(max_distance: float, pair: list[bytes]) -> bool:
    left, right = _decode_shingle_sets(pair)
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    return 1 - overlap / (len(left) + len(right) - overlap) < max_distance - 1e-12


def _replicate_to_block_pairs(members: DataFrame) -> DataFrame:
    """Replicate each set to every block pair that includes it. Rim blocks are numbered first."""
    rim_blocks = col("rim_blocks")
    core_blocks = col("core_blocks")
    block = when(col("in_core"), rim_blocks + _block_id(core_blocks)).otherwise(
        _block_id(rim_blocks)
    )
    num_partners = when(col("in_core"), rim_blocks).otherwise(rim_blocks + core_blocks)
    return (
        members.withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumns(
            {"left": least("block", "partner"), "right": greatest("block", "partner")}
        )
        .select("group", "left", "right", "block", "node", "copies", "shingles")
    )


def _compare_block_pair(threshold: float, block_pair: pa.Table) -> pa.Table:
    nodes = block_pair["node"]
    copies = block_pair["copies"].to_numpy()
    blocks = block_pair["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == block_pair[side][0].as_py())
        for side in ("left", "right")
    )
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    sets = _decode_shingle_sets(block_pair["shingles"].to_pylist())
    adjacency[np.ix_(left, right)] = (
        jaccard_similarities(sets, left, right) >= threshold
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    link_counts = adjacency @ copies
    roots = nodes.take(label_components(adjacency))
    return pa.table({"node": nodes, "other": roots, "links": link_counts}).filter(
        link_counts > 0
    )
