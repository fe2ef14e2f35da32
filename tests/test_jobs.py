"""Tests for batch job outputs, reruns and failure handling."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException, ParseException

from fleetledger.datasets import DATASETS, MissingColumnsError
from fleetledger.jobs import crawl, marts, publish, refresh, reports
from fleetledger.plans.definitions import load_plan_sql
from fleetledger.queries.tables import unread_daily_metrics
from fleetledger.sources.tables import StoredTable
from fleetledger.sources.uploads import read_uploads
from tests.by_hand import read_rentals
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.example import FILES, EXPECTED_SUMMARY, read_result_lines, write_example
from tests.tables import EDGE_CASE_TABLES, write_archives, write_csv

CORE_TABLES = {
    "vlm_vehicle_location_metrics",
    "user_user_metrics",
    "user_transaction_metrics",
    "daily_daily_metrics",
}


@pytest.fixture
def example(tmp_path) -> str:
    return write_example(tmp_path / "input")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def failing_user_mart(monkeypatch):
    """Return a function that fails the first N user mart writes and counts attempts per table."""
    write_counts = Counter()
    original_write = StoredTable.write

    def inject_failures(num_failures: int) -> Counter:
        def flaky_write(table, *args):
            write_counts[table.folder] += 1
            if (
                table.folder == "user_metrics"
                and write_counts[table.folder] <= num_failures
            ):
                raise OSError("storage is unavailable")
            original_write(table, *args)

        monkeypatch.setattr(StoredTable, "write", flaky_write)
        return write_counts

    return inject_failures


def _table_names(catalog) -> set[str]:
    return {table.name for table in catalog.listTables()}


def test_refresh_replaces_tables_and_summary(spark, catalog, tmp_path, example, output):
    header = FILES["rental_transactions"].splitlines()[0]
    no_rentals_dir = write_example(tmp_path / "empty", rental_transactions=header)
    assert refresh.refresh_marts(spark, no_rentals_dir, str(output)).isEmpty()

    for _ in range(2):
        assert (
            collect_rows(refresh.refresh_marts(spark, example, str(output)))
            == EXPECTED_SUMMARY
        )
        assert _table_names(catalog) == CORE_TABLES
        assert spark.table("daily_daily_metrics").count() == 5
        assert read_result_lines(output, "revenue_summary")[:2] == [
            "1,570.5",
            "99,60.0",
        ]


def test_only_the_failed_mart_is_retried(
    spark, catalog, example, output, failing_user_mart
):
    write_counts = failing_user_mart(3)
    refresh.publish_marts(
        spark, example, str(output), marts.CORE_MARTS, retry_waits_s=(0, 0, 0)
    )
    assert write_counts == {
        "user_metrics": 4,
        "daily_metrics": 1,
        "vehicle_location_metrics": 1,
    }
    assert _table_names(catalog) == CORE_TABLES


def test_exhausted_retries_skip_registration_and_reports(
    spark, catalog, example, output, failing_user_mart, monkeypatch
):
    write_counts = failing_user_mart(4)
    monkeypatch.setattr(refresh, "sleep", lambda seconds: None)
    with pytest.raises(OSError, match="unavailable"):
        refresh.refresh_marts(spark, example, str(output))
    assert write_counts["user_metrics"] == 4
    assert not _table_names(catalog)
    assert not (output / "results").exists()


@pytest.mark.parametrize(
    ("job", "dataset", "column"),
    [
        (refresh.refresh_marts, "locations", "location_name"),
        (marts.location_job, "vehicles", "vehicle_type"),
        (marts.user_job, "users", "email"),
        (publish.normalize_rentals, "rental_transactions", "total_amount"),
    ],
)
def test_missing_column_raises_before_any_write(
    spark, tmp_path, output, job, dataset, column
):
    renamed = FILES[dataset].replace(column, column.upper())
    with pytest.raises(
        MissingColumnsError, match=f"{dataset} lacks required columns: {column}"
    ):
        job(spark, write_example(tmp_path / "input", **{dataset: renamed}), str(output))
    assert not output.exists()


def test_user_job_does_not_require_vehicle_or_location_columns(spark, tmp_path, output):
    rentals_csv = FILES["rental_transactions"].replace(
        "vehicle_id,pickup_location", "note,other"
    )
    input_dir = write_example(tmp_path / "input", rental_transactions=rentals_csv)
    assert marts.user_job(spark, input_dir, str(output)).count() == 5
    assert marts.DAILY_MART.table.read(spark, str(output)).count() == 5


@pytest.mark.parametrize("job", [marts.daily_job, publish.normalize_rentals])
def test_missing_column_in_one_file_preserves_existing_table(
    spark, tmp_path, example, output, job
):
    stored_df = job(spark, example, str(output))
    original_rows = collect_rows(stored_df)
    invalid_csv = FILES["rental_transactions"].replace(",total_amount", "")
    (tmp_path / "input/rental_transactions/without.csv").write_text(invalid_csv)
    with pytest.raises(MissingColumnsError, match="total_amount .*without.csv"):
        job(spark, example, str(output))
    assert_rows(stored_df, original_rows)


def test_table_is_replaced_only_after_successful_write(spark, output):
    table = StoredTable("numbers", "id bigint")
    table.write(spark.range(2), str(output))
    with pytest.raises(Exception, match="halfway"):
        table.write(
            spark.range(9).filter("assert_true(id < 8, 'halfway') IS NULL"), str(output)
        )
    assert table.read(spark, str(output)).count() == 2

    table.write(spark.range(3), str(output))
    [backup_dir] = (output / "_replaced/numbers").iterdir()
    assert table.read(spark, str(output)).count() == 3
    assert spark.read.parquet(str(backup_dir)).count() == 2
    assert {path.name for path in output.iterdir()} == {"numbers", "_replaced"}


def test_edge_case_city_names_round_trip_in_separate_partitions(
    spark, catalog, tmp_path, output
):
    cities = [
        "x" * 300,
        "x" * 301,
        "a\x00b",
        "__HIVE_DEFAULT_PARTITION__",
        "..",
        "007",
        "7",
        None,
    ]
    ts = datetime(2024, 1, 1)
    uploads = {
        "rental_transactions": [
            ("T1", "U1", "V1", "1", "1", str(ts), str(ts), "5", ts)
        ],
        "vehicles": [("V1", "Van", None, None, None, None, ts)],
        "locations": [("1", "Depot", city, "AA", None, None, ts) for city in cities],
    }
    stored_df = marts.city_job(
        spark, write_archives(tmp_path / "input", uploads), str(output)
    )
    marts.CITY_MART.table.register(spark, str(output))
    for df in (stored_df, spark.table("vehicle_location_metrics")):
        assert_rows(df.select("city"), [(city,) for city in cities])
    assert len(list((output / "city_vehicle_metrics").glob("city_folder=*"))) == len(
        cities
    )


def test_city_job_fails_if_output_exists(spark, example, output):
    marts.city_job(spark, example, str(output))
    partitions = {
        path.name for path in (output / "city_vehicle_metrics").glob("city_folder=*")
    }
    assert partitions == {"city_folder=Springfield", "city_folder=Portland"}
    with pytest.raises(AnalysisException, match="already exists"):
        marts.city_job(spark, example, str(output))


def test_all_city_partitions_are_registered_in_catalog(spark, catalog, odd_dir, output):
    report_df = refresh.refresh_revenue_by_city(spark, odd_dir, str(output))
    stored_df = marts.CITY_MART.table.read(spark, str(output))
    assert_rows(
        spark.table("vehicle_location_metrics").select(*stored_df.columns), stored_df
    )
    assert_rows(report_df.select("city"), stored_df.select("city").distinct())
    assert catalog.tableExists("user_transaction_metrics")


def test_register_does_not_replace_managed_table(spark, catalog, output):
    spark.range(3).write.saveAsTable("daily_daily_metrics")
    with pytest.raises(ValueError, match="not an external table"):
        marts.DAILY_MART.table.register(spark, str(output))
    assert spark.table("daily_daily_metrics").count() == 3


def test_run_sql_allows_only_queries_and_valid_result_names(spark, catalog, output):
    spark.range(3).write.saveAsTable("figures")
    reports.run_sql(
        spark, "SELECT max(id) FROM figures -- the largest\n;", str(output), "largest"
    )
    assert read_result_lines(output, "largest") == ["2"]
    with pytest.raises(ParseException):
        reports.run_sql(spark, "DROP TABLE figures", str(output), "gone")
    with pytest.raises(ValueError, match="plain folder name"):
        reports.run_sql(spark, "SELECT 1", str(output), "..")


def test_split_statements_ignores_semicolons_in_comments_and_quotes():
    first = "SELECT ';', 'it\\'s;', r'\\' AS `a;b` /* ; /* ; */ ; */"
    second = 'SELECT "--;" -- x;'
    script = f"-- it's a title; really\n\n{first};;\n/* none; */;{second}"
    assert reports.split_statements(script) == [first, second]
    assert reports.split_statements("SELECT 1; -- note") == ["SELECT 1"]


def test_run_sql_file_saves_each_result_and_reports_failed_statement(
    spark, tmp_path, output
):
    script = tmp_path / "saved.sql"
    script.write_text(
        "-- Nested values.\nSELECT array(1, 2) a, named_struct('b', 1) a, x'ff', NULL;\n"
        "-- In order.\nSELECT id FROM range(3) ORDER BY id DESC;\nSELECT missing FROM range(1)"
    )
    with pytest.raises(
        reports.StatementError, match="statement 3 failed: SELECT missing"
    ):
        reports.run_sql_file(spark, str(script), str(output), "saved")
    assert read_result_lines(output, "saved-1") == ['"[1,2]","{""b"":1}",FF,']
    assert read_result_lines(output, "saved-2") == ["2", "1", "0"]


def test_recrawl_discovers_new_tables_partitions_and_columns(spark, catalog, output):
    table_paths = {"events": str(output / "events"), "later": str(output / "later")}
    initial_df = spark.sql("SELECT 'a' AS `the name`, 2023 AS year")
    initial_df.write.partitionBy("year").parquet(table_paths["events"])
    assert crawl.crawl(spark, table_paths) == ["events"]

    appended_df = spark.sql("SELECT 'b' AS `the name`, 1.5D AS size, 2024 AS year")
    appended_df.write.partitionBy("year").parquet(table_paths["events"], "append")
    spark.range(3).write.parquet(table_paths["later"])
    files = set(output.rglob("*"))
    expected = [
        ("events", "the name", "string", False, 2, 0),
        ("events", "size", "double", False, 2, 1),
        ("events", "year", "int", True, 2, 0),
        ("later", "id", "bigint", False, 3, 0),
    ]
    for _ in range(2):
        assert_rows(
            crawl.describe_tables(spark, crawl.crawl(spark, table_paths)), expected
        )
    assert set(output.rglob("*")) == files


def test_repair_is_idempotent_and_produces_valid_mart_input(spark, tmp_path, output):
    # Synthetic errors: all are repairable in the first row, and none in the second.
    rentals_csv = FILES["rental_transactions"].splitlines()[0] + (
        '\nT1, u1 ,v1,LOC-1,2024-03-01T09:30:00Z,03/01/2024 11:00,"$5,20"'
        '\nT2,ab,V9,loc-1,02/30/2024 09:30, 03/01/2024 11:00,"1,234,56"'
    )
    users_csv = FILES["users"] + "AB,,,\nAb,,,\nU1,,,\n"
    input_dir = write_example(
        tmp_path / "input", rental_transactions=rentals_csv, users=users_csv
    )
    repaired = (
        "T1",
        "U1",
        "V1",
        "1",
        None,
        "2024-03-01 09:30:00",
        "2024-03-01 11:00:00",
        "5.20",
    )
    changed = "user_id,vehicle_id,pickup_location,rental_start_time,rental_end_time,total_amount"
    invalid = (
        "T2",
        "ab",
        "V9",
        "loc-1",
        None,
        "02/30/2024 09:30",
        " 03/01/2024 11:00",
        "1,234,56",
    )

    repaired_df = publish.repair_rentals(spark, input_dir, str(output))
    assert_rows(repaired_df, [(*repaired, changed), (*invalid, None)])
    rerun_df = publish.repair_rentals(spark, str(output), str(tmp_path / "again"))
    assert_rows(rerun_df, [(*repaired, None), (*invalid, None)])
    assert marts.location_job(spark, str(output), str(tmp_path / "marts")).count() == 2
    with pytest.raises(ValueError, match="another folder"):
        publish.repair_rentals(spark, input_dir, f"{input_dir}/")


def test_union_of_quarantined_and_accepted_rows_equals_input(spark, odd_dir, output):
    quarantined = publish.quarantine_rentals(spark, odd_dir, str(output)).drop(
        "reasons"
    )
    accepted = spark.read.parquet(
        str(output / "validated_rentals/status=accepted")
    ).drop("reasons")
    uploaded = [
        rental.text for rental in read_rentals(EDGE_CASE_TABLES["rental_transactions"])
    ]
    assert_rows(quarantined.union(accepted), uploaded)


def test_enriched_rentals_are_registered_and_partitioned_by_month(
    spark, catalog, example, output
):
    publish.enrich_rentals(spark, example, str(output))
    counts_df = spark.sql(
        "SELECT string(start_month), count(*) FROM enriched_rentals GROUP BY 1"
    )
    assert_rows(counts_df, [("2024-01-01", 10), (None, 1)])
    assert len(list((output / "enriched_rentals").glob("start_month=*"))) == 2


def test_ingest_accepts_valid_headers_and_records_rejected_files(
    spark, tmp_path, example, output
):
    rentals_dir = tmp_path / "input/rental_transactions"
    header = "total_amount,end_time,start_time,pickup_location_id,vehicle_id,user_id"
    (rentals_dir / "reordered.csv").write_text(f'{header}\r\n"5,20",b,a,7,V1,U1\r\n')
    (rentals_dir / "short.csv").write_text(
        "user_id,vehicle_id,start_time,end_time\nU1,V1,a,b\n"
    )

    rows = collect_rows(
        publish.ingest_rental_files(spark, example, str(output)).drop("file_path")
    )
    assert len(rows) == 12
    assert (1, None, "U1", "V1", "7", None, "a", "b", "5,20") in rows
    [(path, missing_columns)] = collect_rows(
        publish.REJECTED_FILES.read(spark, str(output))
    )
    assert path.endswith("short.csv")
    assert missing_columns == "pickup_location,total_amount"


def test_archiving_mixed_column_orders_produces_valid_mart_input(
    spark, tmp_path, odd_dir, output
):
    for dataset in DATASETS:
        rows = [row[:-1] for row in EDGE_CASE_TABLES[dataset.name]]
        write_csv(tmp_path / "input", dataset.name, rows[::2])
        reordered = [row[::-1] for row in rows[1::2]]
        input_dir = write_csv(
            tmp_path / "input", dataset.name, reordered, dataset.columns[::-1]
        )

    publish.archive_uploads(spark, input_dir, str(output))
    for dataset in DATASETS:
        archived, uploaded = (
            read_uploads(spark, path, dataset) for path in (str(output), odd_dir)
        )
        assert_rows(archived.drop("uploaded_at"), uploaded.drop("uploaded_at"))
    with pytest.raises(AnalysisException, match="already exists"):
        publish.archive_uploads(spark, input_dir, str(output))
    assert_matches_sql(
        unread_daily_metrics(spark, input_dir), load_plan_sql("daily_metrics"), odd_dir
    )
