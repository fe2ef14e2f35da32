"""Skew detection: find hot keys that have too many rows for one task."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, desc, isnotnull, lit, when

from fleetledger.functions.times import SECONDS_PER_HOUR, period_number

_SAMPLE_FRACTION = 0.01
_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a key column, whose rows should be spread across tasks.

    They affect only partitioning: an operator processes every row and returns the same result
    whether or not a key is detected as hot. The same holds for ``table_rows``, the estimated row
    count of the sampled table.
    """

    column: str
    values: tuple = ()
    table_rows: int = field(default=0, compare=False)

    def __bool__(self) -> bool:
        return bool(self.values)

    def is_hot(self) -> Column:
        return col(self.column).isin(*self.values) if self else lit(False)

    def partition(self, df: DataFrame, *columns: str) -> DataFrame:
        """Repartition by ``columns``, scaling the partition count with the table size.

        Spark's own partition count never exceeds the session setting, and AQE coalesces partitions
        by compressed size, which leaves millions of narrow rows in one task's memory.
        """
        if self.table_rows <= _ROWS_PER_TASK:
            return df.repartition(*columns)
        cores = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(
            cores * ceil(self.table_rows / _ROWS_PER_TASK / cores), *columns
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by the key if there are no hot keys, so downstream steps share one shuffle."""
        return df if self else self.partition(df, self.column)

    def hour_slice(self, time_col: str) -> Column:
        """Return the hour bucket of a timestamp or epoch second for hot keys, and null otherwise."""
        return when(
            self.is_hot(), period_number(col(time_col).cast("long"), SECONDS_PER_HOUR)
        )


def find_hot_keys(df: DataFrame, column: str, min_rows: int = 20_000) -> HotKeys:
    """Find non-null keys that have at least ``min_rows`` rows and would fill half a shuffle partition.

    There are at most two per partition. Row counts are estimated by sampling only the key column.
    """
    return find_all_hot_keys(df, [column], min_rows)[column]


def find_all_hot_keys(
    df: DataFrame, columns: Sequence[str], min_rows: int = 20_000
) -> dict[str, HotKeys]:
    """Like ``find_hot_keys``, for several columns in one scan."""
    max_hot_keys = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled = df.select(*columns).sample(_SAMPLE_FRACTION, seed=0)
    counts = (
        sampled.withColumn("_has_key", reduce(or_, map(isnotnull, columns)))
        .groupingSets([[], *([name] for name in columns)], *columns)
        .agg(count_if("_has_key").alias("_keyed"), count("*").alias("_rows"))
    )
    candidates = counts.filter(col("_rows") >= min_rows * _SAMPLE_FRACTION)
    # The first row holds the grand total, from the empty grouping set.
    top_counts = candidates.orderBy(desc("_keyed"), desc("_rows")).take(
        len(columns) * max_hot_keys + 1
    )
    hot_rows = [
        row
        for row in top_counts
        if row["_keyed"] * max_hot_keys >= top_counts[0]["_keyed"]
    ]
    table_rows = round(top_counts[0]["_rows"] / _SAMPLE_FRACTION) if top_counts else 0
    return {
        name: HotKeys(
            name,
            tuple(row[name] for row in hot_rows if row[name] is not None),
            table_rows,
        )
        for name in columns
    }
