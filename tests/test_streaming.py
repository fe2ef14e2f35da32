"""Check streaming jobs against brute-force results, including recovery from mid-batch failures."""

from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from fleetledger.datasets import RENTALS, USERS, VEHICLES
from fleetledger.jobs.marts import LOCATION_MART
from fleetledger.queries import compute_mart
from fleetledger.sources.storage import Folder
from fleetledger.sources.uploads import rejected_uploads
from fleetledger.streaming import alerts, ingest, metrics, renters
from tests.by_hand import group_by, read_rentals, read_time, sum_revenue
from tests.compare import assert_rows
from tests.tables import EDGE_CASE_TABLES, write_archives, write_csv

ROWS = read_rentals(EDGE_CASE_TABLES[RENTALS.name])
UPLOAD_BOUNDARIES = (
    datetime.min,
    datetime(2024, 3, 5),
    datetime(2024, 11, 30),
    datetime.max,
)


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Replay the edge-case tables in three uploads, failing the second after its first commit."""
    input_dir = tmp_path / "inbox"
    original_move = Folder.move

    def commit_and_fail(*args):
        original_move(*args)
        raise OSError("the job was stopped")

    def run_job(job_type):
        write_archives(input_dir, {VEHICLES.name: EDGE_CASE_TABLES[VEHICLES.name]})
        for upload_index, (since, until) in enumerate(pairwise(UPLOAD_BOUNDARIES)):
            for name in (RENTALS.name, USERS.name):
                write_archives(
                    input_dir,
                    {
                        name: [
                            r for r in EDGE_CASE_TABLES[name] if since <= r[-1] < until
                        ]
                    },
                )
            job = job_type(spark, str(input_dir), str(tmp_path / "output"))
            if upload_index == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(Folder, "move", commit_and_fail)
                    with pytest.raises(StreamingQueryException, match="was stopped"):
                        job.start().awaitTermination()
            job.start().awaitTermination()
        return job

    return run_job


def test_ingest_processes_each_csv_file_exactly_once(spark, tmp_path):
    job = ingest.RentalIngest(spark, str(tmp_path / "inbox"), str(tmp_path / "output"))
    for part in range(2):
        write_csv(
            tmp_path / "inbox", RENTALS.name, EDGE_CASE_TABLES[RENTALS.name][part::2]
        )
        job.start().awaitTermination()
    job.start().awaitTermination()
    expected = [
        (
            *row[:7],
            None if row.amount is None else float(row.amount),
            row.hours,
            row.date,
        )
        for row in ROWS
    ]
    assert_rows(job.result(), expected)


def test_csv_stream_resolves_columns_by_name_and_skips_malformed_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    header = ",".join(RENTALS.columns)
    rental = ("T1", 'two\n"lines"', "V1", "1", "1", None, None, "5")
    write_csv(
        input_dir,
        RENTALS.name,
        [("x", *rental[::-1])],
        ("note", *RENTALS.columns[::-1]),
    )
    # Two deliberately malformed files and one valid file.
    (input_dir / RENTALS.name / "short.csv").write_text(
        header.removesuffix(",total_amount") + "\nT2"
    )
    (input_dir / RENTALS.name / "torn.csv").write_text(f'{header}\nT3,"U1\nT4,U1\n')
    (input_dir / RENTALS.name / "later.csv").write_text(
        f"\ufeff{header}\n\nT5,U1,V1,1,1,,,5"
    )

    job = ingest.RentalIngest(
        spark, str(input_dir), str(tmp_path / "output"), max_batch_bytes=1
    )
    query = job.start()
    query.awaitTermination()
    assert_rows(
        job.result().select("transaction_id", "user_id"), [rental[:2], ("T5", "U1")]
    )
    assert len(query.recentProgress) == 4
    assert "torn.csv: open quote" in str(
        [batch.observedMetrics for batch in query.recentProgress]
    )
    errors_df = rejected_uploads(spark, str(input_dir)).select("fault")
    assert_rows(errors_df, [("missing columns: total_amount",), ("open quote",)])


def test_resend_filter(replay):
    rows_by_payload = group_by(ROWS, lambda row: row.text)
    expected = [
        (*payload, min(row.uploaded_at for row in rows))
        for payload, rows in rows_by_payload.items()
    ]
    assert_rows(replay(ingest.ResendFilter).result(), expected)


def test_daily_metrics(replay):
    rows_by_day = group_by(ROWS, lambda row: row.date)
    expected = [
        (day, len(rows), sum_revenue(rows)) for day, rows in rows_by_day.items()
    ]
    assert_rows(replay(metrics.LiveDailyMetrics).result(), expected)


def test_running_stream_processes_new_files(spark, tmp_path):
    rows = EDGE_CASE_TABLES[RENTALS.name]
    job = metrics.LiveDailyMetrics(
        spark, write_csv(tmp_path, RENTALS.name, []), str(tmp_path)
    )
    query = job.start(every="1 second")
    try:
        for num_uploads in (1, 2):
            write_csv(tmp_path / "uploading", RENTALS.name, rows)
            for file in (tmp_path / "uploading" / RENTALS.name).iterdir():
                file.rename(tmp_path / RENTALS.name / file.name)
            query.processAllAvailable()
            assert sum(row[1] for row in job.result().collect()) == num_uploads * len(
                rows
            )
    finally:
        query.stop()


def test_location_metrics(spark, odd_dir, replay):
    actual_df = replay(metrics.LiveLocationMetrics).result()
    assert_rows(
        actual_df,
        compute_mart(spark, odd_dir, LOCATION_MART)
        .select(*actual_df.columns)
        .distinct(),
    )


def test_location_demand(replay):
    valid_rows = [row for row in ROWS if row.pickup is not None and row.start]
    rows_by_is_late = group_by(
        valid_rows, lambda row: row.uploaded_at - row.start > timedelta(days=14)
    )
    windows = {}
    for row in rows_by_is_late[False]:
        latest_window_start = row.start.replace(
            hour=row.start.hour // 6 * 6, minute=0, second=0
        )
        for step in range(4):
            windows.setdefault(
                (row.pickup, latest_window_start - timedelta(hours=6 * step)), []
            ).append(row)

    job = replay(metrics.LocationDemand)
    assert_rows(
        job.result(),
        [(*key, len(rows), sum_revenue(rows)) for key, rows in windows.items()],
    )
    assert_rows(
        job.too_late.read(),
        [(*row.text, row.uploaded_at) for row in rows_by_is_late[True]],
    )


def test_user_sessions(replay):
    valid_rows = [row for row in ROWS if row.user_id and row.start]
    sessions = []
    for row in sorted(valid_rows, key=lambda row: (row.user_id, row.start)):
        prev = sessions[-1][-1] if sessions else None
        if (
            not prev
            or prev.user_id != row.user_id
            or row.start - prev.start > timedelta(hours=72)
        ):
            sessions.append([])
        sessions[-1].append(row)
    expected = [
        (rows[0].user_id, rows[0].start, rows[-1].start, len(rows), sum_revenue(rows))
        for rows in sessions
    ]
    assert_rows(replay(renters.UserSessions).result(), expected)


def test_signup_conversion(replay):
    signups = {
        (user[0], read_time(f"{user[4]} 00:00:00"))
        for user in EDGE_CASE_TABLES[USERS.name]
    }
    expected = []
    for user_id, signup_at in filter(all, signups):
        user_rentals = [row for row in ROWS if row.user_id == user_id and row.start]
        if rows := [
            row
            for row in user_rentals
            if signup_at <= row.start < signup_at + timedelta(days=30)
        ]:
            first_rental_at = min(row.start for row in rows)
            expected.append(
                (
                    user_id,
                    signup_at.date(),
                    first_rental_at,
                    len(rows),
                    sum_revenue(rows),
                )
            )
    assert_rows(replay(renters.SignupConversion).result(), expected)


@pytest.mark.parametrize("job_type", [renters.UserSessions, renters.SignupConversion])
def test_batch_does_not_rewrite_unaffected_periods(spark, tmp_path, job_type):
    job = job_type(spark, str(tmp_path), str(tmp_path / "output"))
    stored_files = []
    for day in (datetime(2024, 1, 5), datetime(2024, 11, 5)):
        rental = ("T1", "U1", "V1", "1", "1", str(day), None, "20", day)
        profile = ("U1", None, None, None, "2024-01-01", None, day)
        write_archives(tmp_path, {RENTALS.name: [rental], USERS.name: [profile]})
        job.start().awaitTermination()
        stored_files.append(set(job.result().inputFiles()))
    assert stored_files[0]
    assert stored_files[0] <= stored_files[1]


def test_double_booking_alerts(replay):
    valid_rows = [row for row in ROWS if row.vehicle_id and row.is_timed]
    rows_by_booking = group_by(
        valid_rows, lambda row: (row.vehicle_id, row.start, row.end)
    )
    first_seen = {
        booking: min(row.uploaded_at for row in rows)
        for booking, rows in rows_by_booking.items()
    }
    expected = []
    for (vehicle_id, start, end), seen_at in first_seen.items():
        overlap_count = sum(
            other_id == vehicle_id
            and other_start < end
            and start < other_end
            and other_seen_at <= seen_at
            for (other_id, other_start, other_end), other_seen_at in first_seen.items()
        )
        if overlap_count > 1:
            expected.append((vehicle_id, start, end, seen_at, overlap_count - 1))
    assert_rows(replay(alerts.DoubleBookingAlerts).result(), expected)
