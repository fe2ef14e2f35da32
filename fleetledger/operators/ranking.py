"""Deterministic rankings that use a total order, so reruns select the same rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    floor,
    log1p,
    row_number,
    signum,
)

from fleetledger.operators.projection import select_with_barrier
from fleetledger.operators.running import (
    over_following,
    over_preceding,
    add_sliced_running_aggregates,
)


def _ranking_order(measure: str, tiebreakers: Sequence[str]) -> list[Column]:
    return [desc_nulls_last(measure), *map(asc_nulls_last, tiebreakers)]


def top_k(df: DataFrame, k: int, measure: str, tiebreakers: Sequence[str]) -> DataFrame:
    """Return the top ``k`` rows by descending ``measure``, then ascending ``tiebreakers``, nulls last."""
    return df.orderBy(*_ranking_order(measure, tiebreakers)).limit(k)


def add_row_number(
    df: DataFrame, keys: Sequence[str], measure: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, ordered as in ``top_k``.

    Groups must be small unless the result is filtered to the top ranks, in which case Spark
    applies the limit before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*_ranking_order(measure, tiebreakers))
    return df.withColumn("place", row_number().over(window))


def _log_bucket(value_col: str) -> Column:
    """Assign log-scale buckets 0.1% wide; fewer than 200,000 cover the whole decimal range."""
    value = col(value_col).cast("double")
    return floor(signum(value) * log1p(F.abs(value)) * 1000)


def compute_rank_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count the rows ``below``, ``equal`` to and ``above`` each distinct non-null value in a group.

    This gives exact ranks and quantiles for groups of any size, without sorting a whole group in
    one task.
    """
    counts = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(count("*").alias("equal"))
    )
    rank_counts = add_sliced_running_aggregates(
        select_with_barrier(counts, "*"),
        keys,
        value_col,
        _log_bucket(value_col),
        below=over_preceding(F.sum, "equal"),
        above=over_following(F.sum, "equal"),
    )
    return rank_counts.fillna(0, ["below", "above"])
