"""Check shuffle volume, rows written and task skew using Spark task metrics."""

import re
from collections.abc import Callable
from datetime import datetime, timedelta
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fleetledger.datasets import LOCATIONS, RENTALS, USERS, VEHICLES
from fleetledger.jobs import publish
from fleetledger.jobs.incremental import LatestRentals, UserMetrics
from fleetledger.operators.intervals import count_known_overlaps
from fleetledger.operators.skew import HotKeys
from fleetledger.plans import accounts, fleet, marts, quality
from fleetledger.plans.facts import parse_rentals
from fleetledger.sources.merge_table import Batch, MergeTable
from fleetledger.sources.uploads import read_uploads
from fleetledger.streaming import alerts, ingest, metrics, renters
from fleetledger.streaming.base import StreamJob
from tests.tables import write_archives

NUM_ROWS = 90_000
NUM_ROWS_LARGE = 1_200_000


class WorkloadMetrics(NamedTuple):
    shuffled: int
    written: int
    largest_task: int


def _measure(spark: SparkSession, action: Callable[[], object]) -> WorkloadMetrics:
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    counts = [(0, 0, 0)]
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        tasks = context.statusStore().taskList(stage_id, 0, 10_000)
        for task_metrics in (
            tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
        ):
            shuffled = task_metrics.shuffleWriteMetrics()
            written = task_metrics.outputMetrics()
            records_read = task_metrics.shuffleReadMetrics().recordsRead()
            counts.append(
                (shuffled.recordsWritten(), written.recordsWritten(), records_read)
            )
    shuffled, written, records_read = zip(*counts)
    return WorkloadMetrics(sum(shuffled), sum(written), max(records_read))


def _force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("overwrite").save()


def _make_nightly_batch(ids: range, day_offset: int) -> dict[str, list[tuple]]:
    """Build a batch with one rental per ID, each with a distinct user and vehicle ID."""
    ts = datetime(2024, 3, 1) + timedelta(day_offset)
    interval = str(ts), str(ts + timedelta(2))
    return {
        RENTALS.name: [
            (f"T{n}", f"U{n}", f"V{n}", "1", "1", *interval, "5", ts) for n in ids
        ],
        USERS.name: [(f"U{n}", None, None, None, "2024-02-28", None, ts) for n in ids],
        VEHICLES.name: [],
    }


def _measure_second_batch(spark, base_dir, job_type, num_stored_keys: int):
    """Load ``num_stored_keys`` keys, then return the job and its metrics for updating 20 of them."""
    output_dir = str(base_dir / "output")

    def run_batch(ids: range, day_offset: int):
        if issubclass(job_type, StreamJob):
            job = job_type(
                spark,
                write_archives(base_dir, _make_nightly_batch(ids, day_offset)),
                output_dir,
            )
            job.start().awaitTermination()
            return job
        job = job_type(spark, output_dir)
        input_dir = write_archives(
            base_dir / str(day_offset), _make_nightly_batch(ids, day_offset)
        )
        tables = (
            read_uploads(spark, input_dir, dataset)
            for dataset in (RENTALS, *job.dimensions)
        )
        job.apply(str(day_offset), *tables)
        return job

    job = run_batch(range(num_stored_keys), 0)
    return job, _measure(spark, lambda: run_batch(range(20), 1))


@pytest.mark.parametrize(
    "job_type",
    [
        LatestRentals,
        ingest.ResendFilter,
        metrics.LiveLocationMetrics,
        renters.UserSessions,
        renters.SignupConversion,
        alerts.DoubleBookingAlerts,
    ],
)
def test_incremental_batch_cost_does_not_grow_with_state_size(
    spark, tmp_path, job_type
):
    baseline, scaled = (
        _measure_second_batch(spark, tmp_path / str(n), job_type, n)[1]
        for n in (500, 5000)
    )
    assert 0 < scaled.shuffled <= baseline.shuffled + 10
    assert 0 < scaled.written <= baseline.written + 10


def test_user_mart_read_reaggregates_only_updated_users(spark, tmp_path):
    job, _ = _measure_second_batch(spark, tmp_path, UserMetrics, 5000)
    assert _measure(spark, lambda: _force_evaluation(job.result())).shuffled < 200
    assert job.result().count() == 5000


@pytest.fixture
def table(spark, configure):
    """Build datasets from SQL expressions over ``id``, with AQE and auto-broadcast disabled."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    configure({"spark.sql.shuffle.partitions": "16"})

    def make_table(dataset, num_rows: int = NUM_ROWS, **column_exprs: str) -> DataFrame:
        columns = {name: F.expr(expr) for name, expr in column_exprs.items()}
        uploads = dataset.conform(
            spark.range(num_rows, numPartitions=8).withColumns(columns), ()
        )
        return parse_rentals(uploads) if dataset is RENTALS else uploads

    return make_table


def test_daily_mart_shuffles_only_rentals_of_duplicate_users(spark, table):
    rentals = table(RENTALS, user_id="id", rental_start_time="'2024-01-01 08:00:00'")
    daily_df = marts.daily_metrics(rentals, table(USERS, 100, user_id="id div 2"))
    assert _measure(spark, lambda: _force_evaluation(daily_df)).shuffled < 500
    assert daily_df.first().daily_transaction_count == NUM_ROWS + 50


def test_validation_shuffles_only_rentals_with_unmatched_foreign_keys(spark, table):
    rentals = table(RENTALS, transaction_id="id").selectExpr(
        "bigint(transaction_id) % 101 AS user_id",
        "0 AS vehicle_id",
        "0 AS pickup_location",
    )
    validated_df = quality.validate_rentals(
        RENTALS.conform(rentals, ()),
        table(VEHICLES, 1, vehicle_id="id"),
        table(USERS, 100, user_id="id"),
        table(LOCATIONS, 1, location_id="id"),
    )
    assert (
        _measure(spark, lambda: _force_evaluation(validated_df)).shuffled
        < NUM_ROWS / 10
    )
    assert (
        validated_df.filter(col("reasons").endswith("user")).count() == NUM_ROWS // 101
    )


def test_quarantine_writes_partitions_without_sorting_by_status(
    spark, odd_dir, tmp_path
):
    publish.quarantine_rentals(spark, odd_dir, str(tmp_path))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "WriteFiles" in plan
    assert not re.search(r"status#\d+ ASC", plan)


def test_merge_distributes_skewed_partition_across_write_tasks(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "64"})
    target = MergeTable(spark, str(tmp_path), "key bigint", "key")
    duplicates_df = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "bigint(NULL) AS key"
    )
    workload = _measure(spark, lambda: target.merge(Batch("night"), duplicates_df))
    assert workload.written == NUM_ROWS
    assert 0 < workload.largest_task < NUM_ROWS / 4


def _placeholder_email(table) -> DataFrame:
    users = table(USERS, user_id="id", email="if(id % 3 = 0, 0, id)")
    return accounts.linked_user_accounts(table(RENTALS, 1), users)


def _idle_vehicles(table) -> DataFrame:
    vehicles = table(VEHICLES, vehicle_id="id", vehicle_type="'Van'")
    return fleet.vehicle_metrics(
        table(RENTALS, 9, vehicle_id="id", total_amount="id"), vehicles
    )


def _duplicate_vehicle(table) -> DataFrame:
    vehicles = table(VEHICLES, vehicle_id="if(id % 3 = 0, 0, id)", vehicle_type="id")
    return marts.vehicle_type_duration(table(RENTALS, 9, vehicle_id="id"), vehicles)


def _duplicate_location(table) -> DataFrame:
    locations = table(LOCATIONS, location_id="if(id % 3 = 0, 0, id)")
    return marts.with_location_labels(
        table(RENTALS, 9, pickup_location="id"), locations
    )


def _duplicate_transaction(table) -> DataFrame:
    return quality.late_upload_report(
        table(RENTALS, transaction_id="if(id % 3 = 0, 0, id)")
    )


def _null_transaction_ids(table) -> DataFrame:
    return quality.late_upload_report(
        table(RENTALS, transaction_id="if(id % 3 = 0, NULL, id)")
    )


def _duplicate_trip(table) -> DataFrame:
    interval_columns = {"start_s": lit(0), "end_s": lit(60)}
    rentals = table(RENTALS, vehicle_id="if(id % 3 = 0, 0, id)").withColumns(
        interval_columns
    )
    return fleet.fleet_utilization(rentals)


def _placeholder_vehicle(table) -> DataFrame:
    id_expr = "bigint(vehicle_id)"
    bookings = table(VEHICLES, NUM_ROWS // 3, vehicle_id="id").selectExpr(
        f"{id_expr} div {NUM_ROWS} AS key",
        f"{id_expr} * 60 AS start_s",
        f"{id_expr} * 60 + 90 AS end_s",
        f"timestamp_seconds({id_expr} div {NUM_ROWS}) AS known_at",
    )
    return count_known_overlaps(bookings, ["key"], "known_at", HotKeys("key", (0,)))


@pytest.mark.parametrize(
    "plan",
    [
        _placeholder_email,
        _idle_vehicles,
        _duplicate_vehicle,
        _duplicate_location,
        _duplicate_transaction,
        _null_transaction_ids,
        _duplicate_trip,
        _placeholder_vehicle,
    ],
)
def test_no_task_reads_all_rows_of_a_hot_key(spark, table, plan):
    assert (
        0
        < _measure(spark, lambda: _force_evaluation(plan(table))).largest_task
        < NUM_ROWS / 4
    )


def test_late_upload_report_parallelism_scales_with_input_size(spark, table, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    rentals = table(
        RENTALS,
        NUM_ROWS_LARGE,
        transaction_id="id div 2",
        uploaded_at="timestamp_seconds(id % 2)",
    )
    report_df = quality.late_upload_report(rentals)
    rows = []
    assert (
        0
        < _measure(spark, lambda: rows.extend(report_df.collect())).largest_task
        < NUM_ROWS_LARGE / 2
    )
    assert [(row.rows_uploaded, row.resent_rows) for row in rows] == [
        (NUM_ROWS_LARGE, NUM_ROWS_LARGE / 2)
    ]


@pytest.mark.parametrize(
    "plan", [fleet.fleet_utilization, fleet.double_bookings, fleet.vehicle_turnaround]
)
def test_vehicle_timeline_parallelism_scales_with_input_size(
    spark, table, configure, plan
):
    configure({"spark.sql.shuffle.partitions": "1"})
    start = col("transaction_id").cast("long")
    rentals = table(
        RENTALS, NUM_ROWS_LARGE, transaction_id="id", vehicle_id="id % 1000"
    )
    intervals_df = rentals.withColumns({"start_s": start, "end_s": start + 60})
    assert (
        0
        < _measure(spark, lambda: _force_evaluation(plan(intervals_df))).largest_task
        < NUM_ROWS_LARGE / 2
    )
