"""Test that incremental merges match a full rebuild despite out-of-order or replayed batches."""

import pytest

from fleetledger.datasets import RENTALS
from fleetledger.jobs.incremental import DailyMetrics, LatestRentals, UserMetrics
from fleetledger.plans.definitions import load_plan_sql
from fleetledger.sources.uploads import read_uploads
from tests.by_hand import group_by, read_rentals
from tests.compare import assert_matches_sql, assert_rows
from tests.tables import EDGE_CASE_TABLES, write_archives

ROWS = EDGE_CASE_TABLES[RENTALS.name]


@pytest.fixture
def feed(spark, tmp_path, odd_dir):
    """Return a function that applies three interleaved batches out of order, replaying one."""
    batch_dirs = [
        write_archives(tmp_path / str(n), {RENTALS.name: ROWS[n::3]}) for n in range(3)
    ]

    def apply_batches(job_type, **options):
        dimensions = [
            read_uploads(spark, odd_dir, dataset) for dataset in job_type.dimensions
        ]
        for i in (2, 0, 2, 1):
            job = job_type(spark, str(tmp_path / "output"), **options)
            job.apply(
                f"batch-{i}", read_uploads(spark, batch_dirs[i], RENTALS), *dimensions
            )
        return job

    return apply_batches


def test_latest_rentals(feed):
    def recency_key(rental):
        return rental.uploaded_at, [field or "" for field in rental.text]

    versions_by_id = group_by(read_rentals(ROWS), lambda rental: rental.transaction_id)
    without_id = versions_by_id.pop(None)
    latest = [max(versions, key=recency_key) for versions in versions_by_id.values()]

    job = feed(LatestRentals)
    assert_rows(job.result(), [(*row.text, row.uploaded_at) for row in latest])
    assert_rows(
        job.without_id.read(), [(*row.text, row.uploaded_at) for row in without_id]
    )


def test_daily_metrics(odd_dir, feed):
    daily_df = feed(DailyMetrics).result()
    assert_matches_sql(
        daily_df.drop("last_uploaded_at"), load_plan_sql("daily_metrics"), odd_dir
    )
    rentals_by_date = group_by(read_rentals(ROWS), lambda rental: rental.date)
    last_uploads = [
        (day, max(row.uploaded_at for row in rows))
        for day, rows in rentals_by_date.items()
    ]
    assert_rows(daily_df.select("rental_date", "last_uploaded_at"), last_uploads)


@pytest.mark.parametrize("max_layers", [1, 8])
def test_user_metrics(odd_dir, feed, max_layers):
    job = feed(UserMetrics, max_layers=max_layers)
    assert_matches_sql(job.result(), load_plan_sql("user_metrics"), odd_dir)
