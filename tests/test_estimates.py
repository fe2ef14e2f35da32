"""Test approximate aggregations against exact reference results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, rand

from fleetledger.plans import estimates
from fleetledger.queries import analyses, tables
from tests.by_hand import group_by, read_rentals
from tests.compare import assert_rows, collect_rows
from tests.tables import EDGE_CASE_TABLES

ROWS = read_rentals(EDGE_CASE_TABLES["rental_transactions"])
ROWS_WITH_PICKUP_AND_START = [
    row for row in ROWS if row.pickup is not None and row.start
]


def _assert_distinct_counts(result, expected: dict[tuple, tuple[int, set]]) -> None:
    estimated = {row[:2]: row[2:] for row in collect_rows(result)}
    assert estimated.keys() == expected.keys()
    for key, (rental_count, values) in expected.items():
        assert estimated[key] == (rental_count, pytest.approx(len(values), rel=0.05))


def test_unique_vehicles_at_every_grain(spark, odd_dir):
    groups = {}
    for row in filter(lambda row: row.vehicle_id, ROWS_WITH_PICKUP_AND_START):
        for key in product([row.pickup, None], [row.date.replace(day=1), None]):
            groups.setdefault(key, []).append(row.vehicle_id)
    expected = {key: (len(vehicles), set(vehicles)) for key, vehicles in groups.items()}
    _assert_distinct_counts(tables.approx_unique_vehicles(spark, odd_dir), expected)


def test_active_users_over_trailing_30_days(spark, odd_dir):
    rows_with_user = [row for row in ROWS_WITH_PICKUP_AND_START if row.user_id]
    expected = {}
    for (location, day), rows in group_by(
        rows_with_user, lambda row: (row.pickup, row.date)
    ).items():
        recent = [
            row for row in rows_with_user if day - timedelta(days=30) < row.date <= day
        ]
        expected[location, day] = len(rows), {
            row.user_id for row in recent if row.pickup == location
        }
    _assert_distinct_counts(analyses.approx_active_users(spark, odd_dir), expected)


def test_merged_high_cardinality_sketches_are_within_tolerance(spark):
    rentals = spark.range(300_000).selectExpr(
        "int(id % 3) AS pickup_location",
        "date'2024-01-01' AS rental_date",
        "concat('V', id div 2) AS vehicle_id",
    )
    merged = estimates.approx_unique_vehicles(estimates.vehicle_sketches(rentals))
    for location, _, _, vehicle_count in collect_rows(merged):
        assert vehicle_count == pytest.approx(
            150_000 if location is None else 100_000, rel=0.05
        )


def test_percentiles_are_within_rank_error_bound(spark, odd_dir):
    groups = {}
    for row, measure in product(ROWS, ["amount", "hours"]):
        if (value := getattr(row, measure)) is not None:
            groups.setdefault((row.pickup, measure), []).append(float(value))

    result = collect_rows(analyses.approx_rental_percentiles(spark, odd_dir))
    assert {row[:2] for row in result} == groups.keys()
    for location, measure, count, *percentiles in result:
        values = sorted(groups[location, measure])
        assert count == len(values)
        for quantile, value in zip([0.5, 0.9, 0.99], percentiles, strict=True):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_frequent_renter_counts_are_exact_at_low_cardinality(spark, odd_dir):
    counts = Counter(row.user_id for row in ROWS if row.user_id)
    expected = [(user, count, counts.total()) for user, count in counts.items()]
    assert_rows(analyses.approx_frequent_renters(spark, odd_dir), expected)


def test_frequent_renters_with_more_users_than_counters(spark):
    total, min_share = 200_000, 0.002
    user = floor(F.pow(100_000, rand(7))).cast("string")
    rentals = spark.range(total, numPartitions=5).select(user.alias("user_id"))
    exact = dict(collect_rows(rentals.groupBy("user_id").count()))
    assert len(exact) > 6 / min_share

    estimated = {
        row[0]: row[1]
        for row in collect_rows(estimates.approx_frequent_renters(rentals, min_share))
    }
    assert {
        user for user, count in exact.items() if count >= min_share * total
    } <= estimated.keys()
    for user, estimate in estimated.items():
        assert exact[user] >= min_share * total / 2
        assert abs(estimate - exact[user]) <= min_share * total / 2


@pytest.mark.parametrize(
    "query",
    [
        tables.approx_unique_vehicles,
        analyses.approx_active_users,
        analyses.approx_rental_percentiles,
        analyses.approx_frequent_renters,
    ],
)
def test_empty_input_produces_no_estimates(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []
