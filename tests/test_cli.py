"""End-to-end CLI tests, from arguments to output files."""

import pytest

from fleetledger.cli import main
from tests.example import FILES, read_result_lines, write_example
from tests.tables import EDGE_CASE_TABLES


@pytest.fixture(autouse=True)
def session(catalog, configure):
    """Scope the time zone to each test, since commands set it on the active session."""
    configure({"spark.sql.session.timeZone": "UTC"})


@pytest.fixture
def folders(tmp_path) -> list[str]:
    return [write_example(tmp_path / "input"), str(tmp_path)]


def test_refresh_then_report_and_query(spark, tmp_path, folders):
    main(["--database", "nightly", "job", "refresh_marts", *folders])
    assert spark.table("nightly.user_user_metrics").count() == 5

    main(["report", "peak_revenue_day", str(tmp_path)])
    assert read_result_lines(tmp_path, "peak_revenue_day") == ["2024-01-02,420.0"]

    sql_file = tmp_path / "renters.sql"
    sql_file.write_text("SELECT count(user_id) FROM user_user_metrics;\n")
    main(["sql", str(tmp_path), "--file", str(sql_file), "--save-as", "renters"])
    assert read_result_lines(tmp_path, "renters") == ["4"]


def test_missing_column_exits_with_column_name(tmp_path):
    folder = write_example(
        tmp_path / "input", users=FILES["users"].replace("email", "mail")
    )
    with pytest.raises(SystemExit, match="users lacks required columns: email"):
        main(["job", "user_metrics", folder, str(tmp_path)])


def test_missing_mart_exits_with_required_job_name(tmp_path):
    with pytest.raises(SystemExit, match="run the job city_vehicle_metrics"):
        main(["report", "top_revenue_cities", str(tmp_path)])


def test_merged_and_streamed_tables_can_be_queried(tmp_path, folders, odd_dir):
    main(["merge", "incremental_user_metrics", *folders, "--batch", "first-night"])
    main(["stream", "stream_rentals", odd_dir, str(tmp_path)])
    expected_counts = {
        "incremental_user_metrics": 5,
        "stream_rentals": len(EDGE_CASE_TABLES["rental_transactions"]),
    }
    for table, row_count in expected_counts.items():
        main(["sql", str(tmp_path), "--query", f"SELECT count(*) FROM {table}"])
        assert read_result_lines(tmp_path, "ad_hoc") == [str(row_count)]


def test_analyze_and_predict(tmp_path, folders):
    main(["analyze", "vehicle_type_duration", *folders])
    assert "SUV,12.5,50.01" in read_result_lines(tmp_path, "vehicle_type_duration")

    main(["predict", "daily_revenue_forecast", *folders, "--cutoff", "2024-01-04"])
    assert len(read_result_lines(tmp_path, "daily_revenue_forecast")) == 28
