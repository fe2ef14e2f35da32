"""A generalised suffix array and its longest common prefixes (LCP), in DataFrame operations.

Each suffix is a row with its ``sequence``, its ``offset`` in that sequence, its first ``symbol``
and its ``length`` to the end of the sequence. Offsets within a sequence are consecutive, and
symbols are binary digests. A single sequence is the largest unit that a task has to hold.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    stack,
    struct,
    substring,
    when,
)

from fleetledger.functions.exact import coalesce_zero
from fleetledger.operators.groups import aggregate_salted_groups, add_salt, salted_join
from fleetledger.operators.projection import select_with_barrier
from fleetledger.operators.running import over_preceding, add_sliced_running_aggregates
from fleetledger.sources.workspace import materialize


def rank_bucket(rank_col: str) -> Column:
    """Bucket suffix ranks into ranges small enough for one task to sort."""
    return shiftright(rank_col, 16)


def sort_suffixes(suffixes: DataFrame) -> DataFrame:
    """Add ``rank``, the number of smaller suffixes, by prefix doubling (Manber and Myers, 1993).

    Each pass sorts suffixes that share their first ``prefix_len`` symbols by the rank of the
    remainder, doubling ``prefix_len``. Fully sorted sequences are excluded from later passes.
    Each pass is materialized, so losing an executor costs at most one pass.

    ``parted_at`` is the ``prefix_len`` of the pass that split a suffix from its predecessor.
    Their common prefix is at least that long, and less than twice as long.
    """
    unsorted = suffixes.withColumns(
        {"rank": lit(0), "parted_at": lit(0), "open": lit(True), "key": col("symbol")}
    )
    prefix_len = 0
    bucket = substring("key", 1, 2)
    finished = []
    while True:
        ranked = materialize(_split_groups(unsorted, prefix_len, bucket))
        finished.append(ranked.filter(~col("busy")))
        unsorted = ranked.filter("busy")
        prefix_len = 2 * prefix_len or 1
        bucket = rank_bucket("key")
        if unsorted.isEmpty():
            return reduce(DataFrame.union, finished).select(
                *suffixes.columns, "rank", "parted_at"
            )


def _split_groups(suffixes: DataFrame, prefix_len: int, bucket: Column) -> DataFrame:
    """Sort each unresolved group of equal ``rank`` by ``key``, and compute the next pass's keys."""
    salted = add_salt(suffixes, "sequence")
    next_len = 2 * prefix_len or 1
    counts = aggregate_salted_groups(
        salted.filter("open"), ["rank", "key"], equal=count("*")
    )
    rank_offsets = add_sliced_running_aggregates(
        select_with_barrier(counts, "*"),
        ["rank"],
        "key",
        bucket,
        smaller=over_preceding(F.sum, "equal"),
    )
    reranked = salted_join(salted, rank_offsets, ["rank", "key"], "left").withColumns(
        {
            "rank": col("rank") + coalesce_zero("smaller"),
            "parted_at": when(col("smaller") > 0, prefix_len).otherwise(
                col("parted_at")
            ),
            "open": ((col("equal") > 1) & (col("length") >= next_len)).eqNullSafe(True),
        }
    )
    window = Window.partitionBy("sequence").orderBy("offset")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return reranked.drop("equal", "smaller").withColumns(
        {
            "key": lead("rank", next_len, -1).over(window),
            "busy": F.max("open").over(full_window),
        }
    )


def compute_common_prefixes(ranked: DataFrame) -> DataFrame:
    """Return one row per distinct suffix from ``sort_suffixes``, with its ``rank`` and ``length``.

    ``copies`` is its occurrence count, and ``first`` is the occurrence with the lowest sequence and
    offset. ``lcp`` and ``next_lcp`` are its LCP lengths with its predecessor and successor.
    """
    entries = materialize(
        ranked.groupBy("rank", "length", "parted_at").agg(
            count("*").alias("copies"),
            F.min(struct("sequence", "offset")).alias("first"),
        )
    )
    next_rank = col("rank") + col("copies")
    predecessors = entries.select(next_rank.alias("rank"), struct("*").alias("smaller"))
    neighbours = entries.filter(col("parted_at") > 0).join(predecessors, "rank")
    pairs = neighbours.select(
        "rank",
        col("smaller.rank").alias("smaller_rank"),
        "first.*",
        col("smaller.first.sequence").alias("other"),
        (col("smaller.first.offset") - col("first.offset")).alias("shift"),
        col("parted_at").alias("at_least"),
        least(2 * col("parted_at") - 1, "length", "smaller.length").alias("at_most"),
    )
    zero = lit(0)
    stacked_lcps = stack(lit(2), "rank", "lcp", zero, "smaller_rank", zero, "lcp")
    lcp_lengths = (
        _add_exact_lcp(materialize(pairs), ranked)
        .select(stacked_lcps.alias("rank", "lcp", "next_lcp"))
        .groupBy("rank")
        .agg(F.max("lcp").alias("lcp"), F.max("next_lcp").alias("next_lcp"))
    )
    with_lcp = entries.drop("parted_at").join(lcp_lengths, "rank", "left")
    return materialize(with_lcp.fillna(0, ["lcp", "next_lcp"]))


def _add_exact_lcp(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the exact ``lcp`` of each suffix pair by comparing the symbols between its bounds.

    Pairs that align the same two sequences at the same shift can have overlapping ranges. Each
    position is compared only once, keeping the work near linear even if a long sequence repeats.
    """
    alignment_keys = ["sequence", "other", "shift"]
    start = col("offset") + col("at_least")
    end = col("offset") + col("at_most")
    start_window = Window.partitionBy(*alignment_keys).orderBy(start)
    preceding_window = start_window.rowsBetween(Window.unboundedPreceding, -1)
    probes = (
        pairs.filter(start < end)
        .withColumn("start", greatest(start, F.max(end).over(preceding_window)))
        .filter(col("start") < end)
        .select(*alignment_keys, explode(sequence("start", end - 1)).alias("offset"))
        .withColumn("other_offset", col("offset") + col("shift"))
    )
    symbols = suffixes.select("sequence", "offset", "symbol")
    mismatches = (
        probes.join(symbols, ["sequence", "offset"])
        .join(
            symbols.toDF("other", "other_offset", "other_symbol"),
            ["other", "other_offset"],
        )
        .filter(col("symbol") != col("other_symbol"))
        .select(*alignment_keys, "offset", col("offset").alias("mismatch"))
    )
    lookahead = Window.partitionBy(*alignment_keys).orderBy(desc("offset"))
    return (
        pairs.unionByName(mismatches, allowMissingColumns=True)
        .withColumn(
            "lcp", least("at_most", F.min("mismatch").over(lookahead) - col("offset"))
        )
        .filter(isnotnull("rank"))
    )
