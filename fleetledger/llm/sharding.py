"""Shard assignment by hierarchical weighted rendezvous hashing (CRUSH; Weil et al., 2006).

A key is routed from the root to a region, a rack and a shard. At each level, every child is scored
by a hash of the key and its name, scaled by its weight, and the highest score is selected. Scores
are independent, so rows never move between two siblings whose weights are unchanged.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    floor,
    from_json,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from fleetledger.functions import ColumnOrName, as_column
from fleetledger.llm.documents import temp_column_name
from fleetledger.operators.running import over_preceding, add_sliced_running_aggregates


class Shard(NamedTuple):
    """A leaf of the tree. It receives rows in proportion to its weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, per_rack: int = 5, racks_per_region: int = 4
) -> list[Shard]:
    """Build a layout of equally weighted shards, filling racks and regions sequentially."""
    return [
        Shard(
            n, f"region-{n // (per_rack * racks_per_region)}", f"rack-{n // per_rack}"
        )
        for n in range(num_shards)
    ]


def shard_for_key(key: ColumnOrName, layout: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``. Keys are hashed as strings; null is a key of its own.

    When a shard is added, rows move only into its region. If that region is new, they move only
    into the new shard.
    """
    if min((shard.weight for shard in layout), default=0) < 0 or not any(
        s.weight for s in layout
    ):
        raise ValueError("a layout needs a positive weight, and no negative one")
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must differ")
    leaf_weights = {
        (shard.region, shard.rack, shard.number): shard.weight for shard in layout
    }
    key_hash = xxhash64(as_column(key).cast("string"))
    node_idx, nodes = lit(0), [()]
    for depth in (1, 2, 3):
        weights = defaultdict(float)
        for path, weight in sorted(leaf_weights.items()):
            weights[path[:depth]] += weight
        parents, nodes = nodes, [path for path, weight in weights.items() if weight]
        children = {parent: [] for parent in parents}
        for index, path in enumerate(nodes):
            name = "/".join(map(str, path))
            children[path[:-1]].append(
                {"index": index, "name": name, "weight": weights[path]}
            )
        node_idx = _select_child_by_hash(
            key_hash, _level_literal(list(children.values()))[node_idx]
        )
    return lit([number for _, _, number in nodes])[node_idx]


def _level_literal(children: list[list[dict]]) -> Column:
    """Encode the children of all nodes in a level as one literal to keep the query plan small."""
    schema = "array<array<struct<index: int, name: string, weight: double>>>"
    return from_json(lit(json.dumps(children)), schema)


def _select_child_by_hash(key_hash: Column, children: Column) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, child["name"]), 11) + 1
        ) / 2.0**53
        score = log(uniform) / child["weight"]
        return struct(score.alias("draw"), child["index"].alias("of"))

    return array_max(transform(children, score_child))["of"]


def assign_shards(
    df: DataFrame,
    layout: Sequence[Shard],
    key: str = "doc_id",
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of ``key`` and ``ties``, giving a deterministic shuffled read order.
    Rows with the same key, including null, share a shard but get distinct slots. Slots are
    computed in 256 hash ranges, so no task holds a whole shard.
    """
    order_col = temp_column_name()
    slot_col = temp_column_name()
    shard_col = temp_column_name()
    assigned = df.select(
        struct("*").alias("row"),
        shard_for_key(key, layout).alias(shard_col),
        xxhash64(key, *ties).alias(order_col),
    )
    aggs = {slot_col: over_preceding(F.sum, lit(1))}
    return (
        add_sliced_running_aggregates(
            assigned, [shard_col], order_col, shiftright(order_col, 56), **aggs
        )
        .select("row.*", shard_col, slot_col)
        .withColumns({"shard": col(shard_col), "slot": coalesce(slot_col, lit(0))})
        .drop(shard_col, slot_col)
    )


def write_shards(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard."""
    file_index = floor(col("slot") / rows_per_file)
    ordered = df.repartition("shard", file_index).sortWithinPartitions("shard", "slot")
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
