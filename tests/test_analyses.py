"""Test each analysis on a few synthetic rentals against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from fleetledger.queries import analyses
from tests.compare import assert_rows
from tests.tables import write_archives


def _make_rental(
    ids: str, start: str, hours: int, amount: str, uploaded_at: str
) -> tuple:
    start_time = datetime.fromisoformat(f"2024-{start}")
    times = str(start_time), str(start_time + timedelta(hours=hours))
    return *ids.split(), *times, amount, datetime.fromisoformat(f"2024-{uploaded_at}")


DIMENSION_UPLOAD_TIME = datetime(2023, 12, 1)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (
    date(2024, 1, 29) + timedelta(days) for days in range(4)
)
TABLES = {
    "rental_transactions": [
        _make_rental("T1 U1 V1 1 2", "01-29 12:00", 24, "100", "01-31"),
        # T2 overlaps T1, and is corrected a week later.
        _make_rental("T2 U2 V1 1 1", "01-30 06:00", 12, "60", "01-31"),
        _make_rental("T2 U2 V1 1 1", "01-30 06:00", 12, "300", "02-07"),
        _make_rental("T3 U1 V1 2 2", "02-01 06:00", 6, "-10", "02-02"),
        _make_rental("T4 U9 V9 1 2", "02-01 12:00", 6, "0", "02-02"),
    ],
    "vehicles": [
        ("V1", "Van", "Acme", "One", "2020", "50", DIMENSION_UPLOAD_TIME),
        ("V2", "Van", "Acme", "Two", "2020", "soon", DIMENSION_UPLOAD_TIME),
    ],
    "users": [
        (
            "U1",
            "Ada",
            "Reed",
            "a@example.test",
            "2024-01-05",
            "Alton",
            DIMENSION_UPLOAD_TIME,
        ),
        (
            "U2",
            "Bo",
            "Reed",
            " A@example.test",
            "2024-01-06",
            "Alton",
            DIMENSION_UPLOAD_TIME,
        ),
        (
            "U3",
            "Cy",
            "Vale",
            "c@example.test",
            "2024-01-07",
            "Alton",
            DIMENSION_UPLOAD_TIME,
        ),
    ],
    "locations": [
        (key, "Depot", "Alton", "AA", "X", "00501", DIMENSION_UPLOAD_TIME)
        for key in ("1", "2")
    ],
}

# Maps each query to (selected columns with an optional WHERE clause, expected rows).
CASES = {
    analyses.vehicle_metrics: (
        "vehicle_id, total_transactions, unique_users, total_revenue, revenue_rank",
        [("V1", 4, 2, 450.0, 1), ("V2", 0, 0, None, None)],
    ),
    analyses.fleet_on_hand: (
        "location_id, vehicles, never_rented",
        [(2, 1, 0), (None, 1, 1)],
    ),
    analyses.fleet_utilization: (
        "month_start, utilization WHERE vehicle_id = 'V1'",
        [(JANUARY, 30 / 744), (FEBRUARY, 6 / 696)],
    ),
    analyses.double_bookings: (
        "vehicle_id, start_time, overlapping_bookings",
        [("V1", datetime(2024, 1, 29, 12), 1), ("V1", datetime(2024, 1, 30, 6), 1)],
    ),
    analyses.route_flows: (
        "*",
        [
            (1, 2, 2, 100.0, 15.0, 0.5),
            (1, 1, 2, 360.0, 12.0, 0.5),
            (2, 2, 1, -10.0, 6.0, 1.0),
        ],
    ),
    analyses.location_vehicle_balance: (
        "balance_date, net_vehicles WHERE location_id = 1",
        [(MONDAY, -1), (TUESDAY, -1), (THURSDAY, -2)],
    ),
    analyses.rebalancing_plan: ("*", [("X", "AA", 2, 1, 2)]),
    analyses.location_fleet_pools: ("*", [(1, 1, 2), (2, 1, 2)]),
    analyses.demand_by_weekday_hour: (
        "start_hour, monday, tuesday, thursday WHERE pickup_location = 1 AND start_hour % 6 = 0",
        [(0, 0, 0, 0), (6, 0, 2, 0), (12, 1, 0, 1), (18, 0, 0, 0)],
    ),
    analyses.earned_revenue_by_day: (
        "*",
        [
            (MONDAY, 1, 12.0, 50.0),
            (TUESDAY, 3, 36.0, 410.0),
            (THURSDAY, 2, 12.0, -10.0),
        ],
    ),
    analyses.rate_realization: (
        "*",
        [
            ("Van", JANUARY, 3, 460.0, 150.0, 460 / 150),
            ("Van", FEBRUARY, 1, -10.0, 50.0, -0.2),
        ],
    ),
    analyses.suspect_charges: (
        "transaction_id, list_price, reason",
        [("T2", 50.0, "overcharge"), ("T3", 50.0, "refund"), ("T4", None, "free")],
    ),
    analyses.linked_user_accounts: (
        "*",
        [
            ("U1", "U1", 2, 4, 450.0),
            ("U2", "U1", 2, 4, 450.0),
            ("U3", "U3", 1, 0, None),
        ],
    ),
    analyses.rental_corrections: (
        "transaction_id, changed_columns, amount_change",
        [("T2", "total_amount", 240.0)],
    ),
    analyses.net_daily_metrics: (
        "*",
        [
            (MONDAY, 1, 100.0, 1, 100.0),
            (TUESDAY, 2, 360.0, 1, 300.0),
            (THURSDAY, 2, -10.0, 2, -10.0),
        ],
    ),
    analyses.net_location_metrics: (
        "pickup_location, vehicle_type, total_revenue, total_transactions",
        [(1, "Van", 400.0, 2), (1, None, 0.0, 1), (2, "Van", -10.0, 1)],
    ),
    analyses.revenue_restatements: (
        "*",
        [
            (JANUARY, JANUARY, 2, 160.0, 2, 160.0),
            (FEBRUARY, JANUARY, 2, 400.0, 0, 240.0),
            (FEBRUARY, FEBRUARY, 2, -10.0, 2, -10.0),
        ],
    ),
    analyses.late_upload_report: (
        "* WHERE late_rows > 0",
        [(date(2024, 2, 7), 1, 1, 300.0, 1, 1, TUESDAY)],
    ),
    analyses.peak_concurrent_rentals: (
        "*",
        [(1, 4, 3, datetime(2024, 1, 30, 6)), (2, 1, 1, datetime(2024, 2, 1, 6))],
    ),
    analyses.vehicle_turnaround: ("*", [("V1", 2, 18.0, 36.0, 2)]),
    analyses.revenue_rollup: (
        "pickup_location, total_revenue, unique_users WHERE rollup_level IN ('total', 'location')",
        [(None, 450.0, 3), (1, 460.0, 3), (2, -10.0, 1)],
    ),
    analyses.location_rolling_revenue: (
        "rental_date, rentals, revenue_7d WHERE pickup_location = 1",
        [
            (MONDAY, 1, 100.0),
            (TUESDAY, 2, 460.0),
            (WEDNESDAY, 0, 460.0),
            (THURSDAY, 1, 460.0),
        ],
    ),
    analyses.monthly_location_growth: (
        "pickup_location, month_start, month_growth, revenue_rank",
        [(1, JANUARY, None, 1), (1, FEBRUARY, -1.0, 1), (2, FEBRUARY, None, 2)],
    ),
    analyses.user_rental_frequency: (
        "user_id, rentals, active_days, max_gap_days, usual_location",
        [("U1", 2, 2, 3, 1), ("U2", 2, 1, None, 1), ("U9", 1, 1, None, 1)],
    ),
    analyses.user_rfm_scores: (
        "*",
        [
            ("U1", 0, 2, 90.0, 2, 2, 2),
            ("U2", 2, 2, 360.0, 1, 2, 4),
            ("U9", 0, 1, 0.0, 2, 1, 1),
        ],
    ),
    analyses.spend_concentration: (
        "spend_percentile, revenue, cumulative_share",
        [(34, 360.0, 0.8), (67, 90.0, 1.0), (100, 0.0, 1.0)],
    ),
    analyses.signup_cohort_retention: (
        "*",
        [(JANUARY, 0, 2, 3, 2 / 3), (JANUARY, 1, 1, 3, 1 / 3)],
    ),
    analyses.monthly_renter_flow: (
        "*",
        [(JANUARY, 2, 0, 0, 0), (FEBRUARY, 1, 1, 0, 1)],
    ),
    analyses.dormant_users: ("*", [("U3", "c@example.test", "Alton", 0, None, None)]),
    analyses.rolling_active_users: (
        "activity_date, new_users, daily_users, weekly_users",
        [
            (MONDAY, 1, 1, 1),
            (TUESDAY, 1, 1, 2),
            (WEDNESDAY, 0, 0, 2),
            (THURSDAY, 1, 2, 3),
        ],
    ),
    analyses.column_profile: (
        "* WHERE unreadable_count > 0",
        [("vehicles", "daily_rate", 2, 0, 2, 1, 4)],
    ),
    analyses.dimension_key_audit: (
        "*",
        [("users", "U9", 0, 1, 0.0), ("vehicles", "V9", 0, 1, 0.0)],
    ),
    analyses.mart_reconciliation: (
        "transactions, revenue, excess_transactions",
        [(5, 450.0, 0)] * 4,
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_archives(tmp_path_factory.mktemp("by_hand"), TABLES)


@pytest.mark.parametrize("query", CASES)
def test_analysis_returns_expected_rows(spark, data_dir, query):
    selection, expected = CASES[query]
    columns, _, condition = selection.partition(" WHERE ")
    result_df = query(spark, data_dir).filter(condition or "true")
    assert_rows(result_df.select(*columns.split(", ")), expected)


def test_permanent_location_closure_is_flagged_as_anomaly(spark, tmp_path):
    days = [datetime(2024, 1, 1) + timedelta(offset) for offset in range(70)]
    pickups = [("1", day) for day in days] + [("2", day) for day in days[:63]] * 15
    rows = [
        (None, None, None, location, None, str(day), None, None, day)
        for location, day in pickups
    ]
    folder = write_archives(tmp_path, {"rental_transactions": rows})
    anomalies = analyses.demand_anomalies(spark, folder)
    assert_rows(anomalies, [(2, day.date(), 0, 15.0, -3.75) for day in days[63:]])
