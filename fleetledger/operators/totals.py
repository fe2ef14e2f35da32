"""Mergeable rental aggregates and the published metrics derived from them.

Marts pre-aggregate rentals by join key. A hot key then reaches the join as a few rows, a duplicate
dimension row scales the totals instead of fanning out rows, and incremental jobs can merge a new
upload's totals into the stored ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from fleetledger.functions.exact import TOTAL_TYPE, rounded_ratio, round_total
from fleetledger.functions.parsing import AMOUNT_TYPE
from fleetledger.functions.times import SECONDS_PER_HOUR

TOTALS_SCHEMA = (
    f"rentals bigint, amounts bigint, durations bigint, revenue {TOTAL_TYPE}, rented_s {TOTAL_TYPE}, "
    f"max_amount {AMOUNT_TYPE}, min_amount {AMOUNT_TYPE}"
)

_COUNT_COLUMNS = ("rentals", "amounts", "durations")
_SUM_COLUMNS = ("revenue", "rented_s")


def aggregate_rentals(
    rentals: DataFrame, keys: Sequence[str], *extra_aggs: Column, counted: str = "*"
) -> DataFrame:
    """Aggregate typed rentals by ``keys``.

    The ``rentals`` column counts rows, or the non-null values of ``counted`` if given.
    """
    return rentals.groupBy(*keys).agg(
        count(counted).alias("rentals"),
        count("amount").alias("amounts"),
        count("duration_s").alias("durations"),
        F.sum("amount").alias("revenue"),
        F.sum("duration_s").cast(TOTAL_TYPE).alias("rented_s"),
        F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"),
        *extra_aggs,
    )


def merge_totals(
    totals: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial totals into one row per ``keys``."""
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS + _SUM_COLUMNS),
        F.max("max_amount").alias("max_amount"),
        F.min("min_amount").alias("min_amount"),
        *extra_aggs,
    )


def scale_totals(totals: DataFrame) -> DataFrame:
    """Multiply counts and sums by ``copies``, treating a null multiplier as 1."""
    multiplier = coalesce("copies", lit(1))
    scaled = {name: col(name) * multiplier for name in _COUNT_COLUMNS + _SUM_COLUMNS}
    return totals.withColumns(scaled).drop("copies")


def total_amount() -> Column:
    return round_total("revenue")


def mean_amount() -> Column:
    return rounded_ratio("revenue", "amounts")


def amount_range() -> list[Column]:
    return [
        col("max_amount").cast("double").alias("max_transaction"),
        col("min_amount").cast("double").alias("min_transaction"),
    ]


def total_hours() -> Column:
    return rounded_ratio("rented_s", lit(SECONDS_PER_HOUR))


def mean_hours() -> Column:
    return rounded_ratio("rented_s", col("durations") * SECONDS_PER_HOUR)
