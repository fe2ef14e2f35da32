"""Approximate metrics from fixed-size sketches that merge across tasks, days and locations."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    unix_date,
)

from fleetledger.functions.times import hours, month_start
from fleetledger.plans.facts import select_non_null_rentals

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_HLL_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 4000
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Top-k sketches are merged in this many groups first, so no task merges one per input split.
_MERGE_GROUPS = 256


def _distinct_sketch(column: str) -> Column:
    return hll_sketch_agg(column, _HLL_BITS).alias("sketch")


def vehicle_sketches(rentals: DataFrame) -> DataFrame:
    """Compute the rental count and a HyperLogLog sketch of vehicles per location and month."""
    return (
        select_non_null_rentals(rentals, "pickup_location", "rental_date", "vehicle_id")
        .groupBy("pickup_location", month_start("rental_date").alias("month_start"))
        .agg(count("*").alias("rentals"), _distinct_sketch("vehicle_id"))
    )


def approx_unique_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per location and month; null keys mark subtotals and the total."""
    return sketches.cube("pickup_location", "month_start").agg(
        F.sum("rentals").alias("rentals"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_vehicles"),
    )


def approx_active_users(rentals: DataFrame) -> DataFrame:
    """Estimate trailing 30-day distinct renters per location, for each day with pickups."""
    daily_sketches = (
        select_non_null_rentals(rentals, "pickup_location", "rental_date", "user_id")
        .groupBy("pickup_location", col("rental_date").alias("activity_date"))
        .agg(count("*").alias("rentals"), _distinct_sketch("user_id"))
    )
    window = Window.partitionBy("pickup_location").orderBy(unix_date("activity_date"))
    trailing_sketch = hll_union_agg("sketch").over(window.rangeBetween(-29, 0))
    return daily_sketches.withColumn(
        "approx_users_30d", hll_sketch_estimate(trailing_sketch)
    ).drop("sketch")


def approx_rental_percentiles(rentals: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of rental amounts and hours per pickup location."""
    measures = {"amount": col("amount").cast("double"), "hours": hours("duration_s")}

    def build_summary(measure: str) -> Column:
        estimates = percentile_approx(
            measure, list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
        )
        percentile_cols = (
            estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)
        )
        return struct(count(measure).alias("value_count"), *percentile_cols).alias(
            measure
        )

    return (
        rentals.withColumns(measures)
        .groupBy("pickup_location")
        .agg(*map(build_summary, measures))
        .unpivot("pickup_location", list(measures), "measure_name", "summary")
        .select("pickup_location", "measure_name", "summary.*")
        .filter(col("value_count") > 0)
    )


def approx_frequent_renters(rentals: DataFrame, min_share: float = 0.0002) -> DataFrame:
    """Return all renters with at least ``min_share`` of rentals, and none with under half of that.

    Each task keeps a Misra-Gries sketch, so user rows are never shuffled. With ``k`` counters it
    never underestimates, and overestimates by at most ``2.7 / k`` of all rentals.
    """
    num_counters = lit(math.ceil(6 / min_share))
    partial_sketches = (
        rentals.select(
            "user_id", pmod(spark_partition_id(), _MERGE_GROUPS).alias("group")
        )
        .dropna()
        .groupBy("group")
        .agg(
            count("*").alias("rows"),
            _top_k("accumulate", "user_id", num_counters).alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("rows").alias("total_rentals"),
        _top_k("combine", "sketch", num_counters).alias("sketch"),
    )
    renters = inline(_top_k("estimate", "sketch", num_counters)).alias(
        "user_id", "approx_rentals"
    )
    is_frequent = col("approx_rentals") / col("total_rentals") >= min_share
    return merged.select(renters, "total_rentals").filter(is_frequent)


def _top_k(operation: str, column: str, size: Column) -> Column:
    return call_function(f"approx_top_k_{operation}", column, size)
