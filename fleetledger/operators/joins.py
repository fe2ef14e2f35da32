"""Skew-aware joins against dimensions of any size. None forces a broadcast of the dimension."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from fleetledger.operators.key_filter import MAY_MATCH, mark_possible_matches
from fleetledger.operators.projection import select_with_barrier
from fleetledger.operators.skew import HotKeys, find_all_hot_keys

_NUM_SALTS = 1024


def _add_salt(df: DataFrame, is_hot: Column, salt_expr: Column) -> DataFrame:
    """Assign each hot-key row a ``_salt``. ``salt_expr`` must be stable across task retries."""
    return df.withColumn(
        "_salt", when(is_hot, pmod(salt_expr, _NUM_SALTS)).otherwise(0)
    )


def _replicate_across_salts(df: DataFrame, is_hot: Column) -> DataFrame:
    """Replicate each hot-key row once per ``_salt`` value."""
    max_salt = when(is_hot, _NUM_SALTS - 1).otherwise(0)
    return df.withColumn("_salt", explode(sequence(lit(0), max_salt)))


def salt_join_inputs(
    df: DataFrame, dimension: DataFrame, hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both join inputs to spread hot and null keys across tasks."""
    # Salt by partition ID, since nothing else distinguishes duplicate rows.
    salted = _add_salt(df, hot.is_hot() | isnull(hot.column), spark_partition_id())
    return salted, _replicate_across_salts(dimension, hot.is_hot())


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a dimension with few rows per key.

    Spark broadcasts a small dimension. For a large one, AQE splits skewed partitions, but only if
    both sides come directly from a shuffle, so a barrier hides the dimension's partitioning.

    AQE detects skew by compressed size, so it misses large numbers of identical rows. If ``df``
    may contain such duplicates, pass its ``hot`` keys to salt the join.
    """
    dimension = select_with_barrier(dimension, "*")
    if hot is None:
        return df.join(dimension, list(join_keys), how)
    salted, replicated = salt_join_inputs(df, dimension, hot)
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def add_membership_flags(df: DataFrame, **lookups: DataFrame) -> DataFrame:
    """Add a flag per lookup table for whether it contains the row's key. Null keys never match.

    Each lookup table has one column, with the same name and type as its key in ``df``. Unmatched
    keys are found from that column alone. Only rows that may have one are then joined, so the rest
    are never shuffled, however large the lookup tables are. Both branches scan ``df``.
    """
    join_keys = {name: lookup_df.columns[0] for name, lookup_df in lookups.items()}
    flagged = df.withColumn("_doubtful", lit(False))
    for name, key in join_keys.items():
        unmatched_keys = (
            df.select(key).distinct().join(lookups[name].distinct(), key, "left_anti")
        )
        flagged = (
            mark_possible_matches(flagged, unmatched_keys)
            .withColumn("_doubtful", col("_doubtful") | col(MAY_MATCH))
            .drop(MAY_MATCH)
        )
    candidates = flagged.filter("_doubtful")
    hot = find_all_hot_keys(df, list(join_keys.values()))
    for name, key in join_keys.items():
        lookup_keys = lookups[name].distinct().withColumn(name, lit(True))
        candidates = lookup(candidates, lookup_keys, [key], hot=hot[key])
    matched = flagged.filter(~col("_doubtful")).withColumns(
        dict.fromkeys(join_keys, lit(True))
    )
    return matched.unionByName(candidates.fillna(False, list(join_keys))).drop(
        "_doubtful"
    )


def salted_left_join(df: DataFrame, dimension: DataFrame, hot: HotKeys) -> DataFrame:
    """Left join on ``hot.column`` to a dimension that is heavily skewed on that key.

    Spark cannot split the right side of a left join, so it is salted. ``hot`` must be computed
    from the dimension, so that every hot key has a match.
    """
    if not hot:
        return df.join(dimension, hot.column, "left")
    salted = _add_salt(
        dimension, hot.is_hot(), F.hash(spark_partition_id(), *dimension.columns)
    )
    return (
        _replicate_across_salts(df, hot.is_hot())
        .join(salted.withColumn("_matched", lit(True)), [hot.column, "_salt"], "left")
        .filter(col("_matched") | ~hot.is_hot().eqNullSafe(True))
        .drop("_salt", "_matched")
    )


def count_occurrences(dimension: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of ``columns`` with their row counts in ``copies``."""
    return dimension.groupBy(*columns).agg(count("*").alias("copies"))
