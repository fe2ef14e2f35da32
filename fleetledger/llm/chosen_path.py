"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, 2018).

Each run buckets all sets by a sampled token. Small buckets are compared by brute force. Large ones
are split recursively on newly sampled tokens, ``1 / threshold`` of them on average, so that a
similar pair is expected to share a bucket along one path. Runs are repeated until a pair at the
similarity threshold is found with the target probability.
"""

from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from fleetledger.llm.shingles import (
    ROOT_TOKENS,
    SKETCH_TOKENS,
    count_sketch_matches,
    label_components,
)
from fleetledger.llm.tasks import map_values
from fleetledger.operators.groups import (
    aggregate_salted_groups,
    add_salt,
    salted_join,
    with_group_aggregates,
)
from fleetledger.sources.workspace import materialize

_EXPECTED_DEPTH = 6
_WITNESS_PAIRS = 3


@dataclass(frozen=True)
class ChosenPath:
    """Similarity search that finds a pair at ``threshold`` with probability ``recall``.

    Recall is higher for more similar pairs. Buckets of up to ``bucket_sets`` sets are compared by
    brute force in a single task.
    """

    threshold: float = 0.8
    recall: float = 0.999
    bucket_sets: int = 1024

    def __post_init__(self):
        if not (
            0.2 <= self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_sets > 1
        ):
            raise ValueError(
                "need 0.2 <= threshold <= 1, 0 < recall < 1 and bucket_sets > 1"
            )
        if (1 - self.threshold) ** ROOT_TOKENS > (1 - self.recall) / 2:
            raise ValueError("this recall cannot be reached at so low a threshold")

    def candidates(self, sets: DataFrame) -> DataFrame:
        """Return candidate edges (``node``, ``other``) connecting sets that are likely similar.

        ``sets`` must have a unique ``node`` column, plus ``roots`` and ``sketch``. Each bucket
        emits at most one edge per set rather than all pairs.
        """
        levels, runs_done, depth = [], 0, _EXPECTED_DEPTH
        while (num_runs := self.runs_needed(depth)) > runs_done:
            new_levels = self._descend(sets, range(runs_done, num_runs))
            levels = levels + new_levels
            runs_done = num_runs
            depth = max(depth, len(new_levels))
        buckets = reduce(DataFrame.unionByName, levels)
        hub_edges = buckets.filter(isnotnull("hub")).select(
            "node", col("hub").alias("other")
        )
        return hub_edges.union(
            self._brute_force(buckets.filter(col("sets") <= self.bucket_sets))
        )

    def runs_needed(self, depth: int) -> int:
        """Return the number of runs needed for the target recall with at most ``depth`` splits."""
        similarity = np.arange(SKETCH_TOKENS + 1) / SKETCH_TOKENS
        num_tokens, p_extra = divmod(1 / self.threshold, 1)
        p_survive = np.ones_like(similarity)
        for _ in range(depth - 1):
            p_branch_miss = 1 - similarity * p_survive
            p_survive = 1 - p_branch_miss**num_tokens * (
                1 - p_extra + p_extra * p_branch_miss
            )
        p_survive[: self._min_agreement] = 0
        for num_runs in count(1):
            runs_per_root = np.bincount(np.arange(num_runs) % ROOT_TOKENS)[:, None]
            p_miss = (1 - self.threshold * (1 - (1 - p_survive) ** runs_per_root)).prod(
                axis=0
            )
            if self._agreement_odds @ p_miss <= 1 - self.recall:
                return num_runs

    @cached_property
    def _agreement_odds(self) -> np.ndarray:
        """Binomial distribution of the sketch match count for a pair at the threshold."""
        n, p = SKETCH_TOKENS, self.threshold
        return np.array(
            [comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )

    @cached_property
    def _min_agreement(self) -> int:
        """Minimum sketch match count, set to use at most 10% of the false negative budget."""
        return int(
            np.searchsorted(self._agreement_odds.cumsum(), (1 - self.recall) / 10)
        )

    def _descend(self, sets: DataFrame, runs: range) -> list[DataFrame]:
        """Return each level's buckets of two or more sets, processing all runs together."""
        run_numbers = sequence(lit(runs[0]), lit(runs[-1]))
        paths = transform(
            run_numbers, lambda n: xxhash64(n, col("roots")[n % ROOT_TOKENS])
        )
        root_buckets = sets.select("node", explode(paths).alias("bucket"))
        # Most sets start in singleton buckets, so filter those out before joining the sketches.
        first_level = (
            with_group_aggregates(root_buckets, ["bucket"], "node", sets=F.count("*"))
            .filter(col("sets") > 1)
            .join(sets.select("node", "sketch"), "node")
            .withColumn("hub", lit(None).cast("long"))
        )
        levels = [materialize(first_level)]
        needs_split = (col("sets") > self.bucket_sets) & isnull("hub")
        while not (oversized_buckets := levels[-1].filter(needs_split)).isEmpty():
            levels.append(materialize(self._measure(self._split(oversized_buckets))))
        return levels

    def _split(self, members: DataFrame) -> DataFrame:
        def hash_child_bucket(branch_id: Column) -> Column:
            index = pmod(xxhash64("bucket", branch_id), lit(SKETCH_TOKENS))
            return xxhash64("bucket", branch_id, _token_at(col("sketch"), index))

        rounding_offset = pmod(xxhash64("bucket"), lit(1000)) / 1000
        branch_ids = sequence(lit(1), floor(1 / self.threshold + rounding_offset))
        child_buckets = explode(transform(branch_ids, hash_child_bucket)).alias(
            "bucket"
        )
        return members.select(child_buckets, "node", "sketch")

    def _measure(self, members: DataFrame) -> DataFrame:
        """Add the bucket size as ``sets`` and, for dense buckets, the minimum node as ``hub``.

        Splitting cannot shrink a large bucket of mutually similar sets. These dense buckets are
        detected by sampling random pairs, and all of their sets become candidates immediately.
        """
        salted_df = add_salt(members, "node")
        samples = {
            f"witness_{n}": min_by("sketch", xxhash64("bucket", "sketch", lit(n)))
            for n in range(2 * _WITNESS_PAIRS)
        }
        stats = aggregate_salted_groups(
            salted_df, ["bucket"], sets=F.count("*"), hub=F.min("node"), **samples
        )
        sketches = list(map(col, samples))
        avg_matches = (
            sum(map(_count_matching_tokens, sketches[::2], sketches[1::2]))
            / _WITNESS_PAIRS
        )
        is_dense = (col("sets") > self.bucket_sets) & (
            avg_matches >= self._min_agreement
        )
        buckets = stats.withColumn("hub", when(is_dense, col("hub"))).drop(*samples)
        return salted_join(salted_df, buckets.filter(col("sets") > 1), ["bucket"])

    def _brute_force(self, members: DataFrame) -> DataFrame:
        sorted_members = sort_array(collect_list(struct("node", "sketch"))).alias(
            "members"
        )
        buckets = members.groupBy("bucket").agg(sorted_members)
        schema = "array<struct<node: long, other: long>>"
        return buckets.select(inline(map_values(self._connect, col("members"), schema)))

    def _connect(self, members: list[dict]) -> list[tuple[int, int]]:
        adjacency = (
            count_sketch_matches([m["sketch"] for m in members]) >= self._min_agreement
        )
        np.fill_diagonal(adjacency, False)
        nodes = [m["node"] for m in members]
        return [
            (nodes[i], nodes[root])
            for i, root in enumerate(label_components(adjacency))
            if i != root
        ]


def _token_at(sketch: Column, index: Column) -> Column:
    return substring(sketch, (2 * index + 1).cast("int"), 2)


def _count_matching_tokens(sketch: Column, other: Column) -> Column:
    indices = sequence(lit(0), lit(SKETCH_TOKENS - 1))
    return size(
        F.filter(indices, lambda i: _token_at(sketch, i) == _token_at(other, i))
    )
