"""Tests for upload readers, staging directories and idempotent table merges."""

from pathlib import Path
from threading import Event
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fleetledger.datasets import RENTALS, USERS, VEHICLES
from fleetledger.sources import workspace
from fleetledger.sources.csv_files import UnbalancedQuotesError
from fleetledger.sources.merge_table import (
    PERIOD_S,
    Batch,
    MergeTable,
    partition_by_span,
)
from fleetledger.sources.storage import Folder
from fleetledger.sources.tables import export_result, read_result
from fleetledger.sources.uploads import AmbiguousInputError, read_uploads
from tests.compare import assert_rows, collect_rows
from tests.tables import EDGE_CASE_TABLES, write_csv

# Synthetic values that a naive CSV reader or writer would corrupt.
QUOTES = ['"', '""', 'say "hi"', '"a","b"', '\\"', '\x00"']
CSV_EDGE_CASES = [
    *QUOTES,
    " padded ",
    " ",
    "a,b",
    "back\\slash\\",
    "#1",
    "null",
    "\x00",
    "é\t\U0001f697",
]
LINE_BREAKS = ["two\nlines", "two\r\nlines", "return\r", "\n"]


def _sum_by_key(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


@pytest.fixture
def counts(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key int, n bigint")


def test_archive_preserves_utc_upload_times_with_microsecond_precision(spark, odd_dir):
    expected = [
        tuple(value or None for value in row) for row in EDGE_CASE_TABLES["users"]
    ]
    assert_rows(read_uploads(spark, odd_dir, USERS), expected)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("texts", [CSV_EDGE_CASES, CSV_EDGE_CASES + LINE_BREAKS])
def test_csv_read_preserves_text_except_file_line_endings(spark, tmp_path, texts, end):
    def make_rows(values):
        return [(text, None, text, text, None, text) for text in values]

    input_dir = write_csv(tmp_path, "users", make_rows(texts), end=end)
    uploads_df = read_uploads(spark, input_dir, USERS)
    assert_rows(
        uploads_df.drop("uploaded_at"),
        make_rows(text.replace(end, "\n") for text in texts),
    )


def test_export_round_trips_text(spark, tmp_path):
    df = spark.createDataFrame(
        [(text, text) for text in CSV_EDGE_CASES + LINE_BREAKS], ["a", "b"]
    )
    path = export_result(df, str(tmp_path), "texts")
    assert_rows(read_result(spark, path, df.schema), df)


def test_export_round_trips_nulls_and_microseconds(spark, tmp_path):
    df = spark.sql(
        "SELECT explode(array(timestamp'2024-03-10 07:30:00.000001Z', NULL))"
    )
    path = export_result(df, str(tmp_path), "times")
    assert_rows(read_result(spark, path, df.schema), df)


def test_read_accepts_directory_and_column_aliases_and_missing_optional_columns(
    spark, tmp_path
):
    header = (
        "end_time start_time pickup_location_id total_amount vehicle_id user_id".split()
    )
    input_dir = write_csv(
        tmp_path, "transactions", [("b", "a", "7", "", "V1", "U1")], header
    )
    uploads_df = read_uploads(spark, input_dir, RENTALS).drop("uploaded_at")
    assert collect_rows(uploads_df) == [(None, "U1", "V1", "7", None, "a", "b", None)]


def test_reads_all_rows_from_csv_files_with_different_headers(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "plain.csv": "vehicle_id,vehicle_type\n" + 'V1,17" rims\n' * 1000,
        "extra [1] 5%.csv": "\ufeffnote,vehicle_type,vehicle_id,vehicle_id\nx,Van,V2,y",
        "nested/broken.csv": '\nvehicle_id,vehicle_type\nV3,"two\n""quoted""\nlines"\nV4,SUV\n',
        "empty.csv": "",
    }
    (tmp_path / "vehicles/nested").mkdir(parents=True)
    for name, text in files.items():
        (tmp_path / "vehicles" / name).write_text(text)
    other_rows = [("V2", "Van"), ("V3", 'two\n"quoted"\nlines'), ("V4", "SUV")]
    uploads_df = read_uploads(spark, str(tmp_path), VEHICLES).select(*VEHICLES.required)
    assert_rows(uploads_df, [("V1", '17" rims')] * 1000 + other_rows)


# Rows with intentionally malformed quoting.
@pytest.mark.parametrize("rows", ['V1,"Van\nV2,SUV\n', 'V1,"Van\nV2,SUV\nV3,"Van\n'])
def test_unclosed_quote_raises_with_file_name(spark, tmp_path, rows):
    input_dir = write_csv(tmp_path, "vehicles", EDGE_CASE_TABLES["vehicles"])
    (tmp_path / "vehicles/torn.csv").write_text(f"vehicle_id,vehicle_type\n{rows}")
    with pytest.raises(UnbalancedQuotesError, match="torn.csv"):
        read_uploads(spark, input_dir, VEHICLES)


@pytest.mark.parametrize("other", ["transactions", RENTALS.archive])
def test_ambiguous_input_raises_with_source_name(spark, tmp_path, other):
    input_dir = write_csv(tmp_path, RENTALS.name, [])
    (tmp_path / other).mkdir()
    with pytest.raises(AmbiguousInputError, match=other):
        read_uploads(spark, input_dir, RENTALS)


def test_conform_casts_keys_to_string(spark):
    vehicles_df = spark.createDataFrame(
        [(7, "Van")], "vehicle_id int, vehicle_type string"
    )
    assert VEHICLES.conform(vehicles_df).first()["vehicle_id"] == "7"


def test_staged_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with workspace.staged(spark.range(3)) as staged_df:
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert staged_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert staged_df.count() == 3
    assert not staged_file.exists()
    assert Path(spark.conf.get("spark.checkpoint.dir")).exists()


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(conf={}, sparkContext=cluster_context)
        )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    failed, finished = Event(), Event()

    def fail():
        failed.set()
        raise KeyError("first")

    with pytest.raises(KeyError):
        workspace.run_concurrently(
            spark, fail, lambda: failed.wait(30) and finished.set()
        )
    assert finished.is_set()


@pytest.mark.parametrize("max_layers", [1, 2, 8])
def test_merge_is_idempotent_per_batch(spark, tmp_path, counts, max_layers):
    table_args = "key div 10", _sum_by_key, ["key"], max_layers
    table = MergeTable(spark, str(tmp_path), "key int, n bigint", *table_args)
    assert table.read().isEmpty()
    for batch_id in (0, 0, 1, 2, 1):
        table.merge(
            Batch("nightly", batch_id), counts((1, 1), (None, 2), (20 + batch_id, 3))
        )
    assert_rows(table.read(), [(1, 3), (None, 6), (20, 3), (21, 3), (22, 3)])


def test_merge_does_not_rewrite_unaffected_partitions(spark, tmp_path, counts):
    table = MergeTable(
        spark, str(tmp_path), "key int, n bigint", "key div 10", _sum_by_key, (), 1
    )
    table.merge(Batch("first"), counts((1, 1), (11, 1)))
    unaffected_files, [replaced_file] = (
        table.read({0}).inputFiles(),
        table.read({1}).inputFiles(),
    )
    table.merge(Batch("second"), counts((11, 1)))

    assert table.read({0}).inputFiles() == unaffected_files
    [superseded_dir] = table.superseded_folders()
    assert Path(superseded_dir).parts[-2:] == Path(replaced_file).parts[-3:-1]


def test_uncommitted_batch_is_not_visible_to_readers(
    spark, tmp_path, counts, monkeypatch
):
    table = MergeTable(
        spark, str(tmp_path), "key int, n bigint", combine=_sum_by_key, max_layers=1
    )
    table.merge(Batch("first"), counts((1, 1)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "move", lambda *_: 1 / 0)
        table.merge(Batch("second"), counts((1, 10)))
    assert collect_rows(table.read()) == [(1, 1)]

    table.merge(Batch("second"), counts((1, 10)))
    assert collect_rows(table.read()) == [(1, 11)]


def test_partition_pruning_keeps_nearby_and_long_spans(spark, tmp_path):
    def make_spans(*periods):
        rows = [(int(start * PERIOD_S), int(end * PERIOD_S)) for start, end in periods]
        return spark.createDataFrame(rows, "a bigint, b bigint")

    table = MergeTable(
        spark, str(tmp_path), "a bigint, b bigint", partition_by_span("a", "b")
    )
    table.merge(
        Batch("all"),
        make_spans((1, 40), (5, 5.5), (19.5, 20.5), (20.2, 20.3), (30, 30.1)),
    )
    partitions = table.partitions_meeting(make_spans((20.1, 20.4)), "a", "b")
    assert_rows(table.read(partitions), make_spans((1, 40), (19.5, 20.5), (20.2, 20.3)))
