"""Tests for the physical plan properties that keep queries fast on large, skewed tables."""

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from fleetledger.jobs.marts import ALL_MARTS, DAILY_MART, LOCATION_MART, read_inputs
from fleetledger.operators.joins import count_occurrences, lookup
from fleetledger.operators.skew import find_hot_keys
from fleetledger.plans import reports
from fleetledger.queries import analyses, compute_mart
from tests.compare import assert_rows


@pytest.fixture
def explain(capsys, configure):
    """Disable automatic broadcast joins and return a function that captures physical plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("mart", ALL_MARTS, ids=lambda mart: mart.table.folder)
def test_marts_scan_rentals_once_without_python_udfs(spark, odd_dir, explain, mart):
    rentals_df, dimensions = read_inputs(spark, odd_dir, [mart])
    # Fail if building the plan triggers a Spark job that reads the rentals.
    fail_on_read_df = rentals_df.where("assert_true(amount > 1e13) IS NULL")
    plan = explain(mart.compute(fail_on_read_df, dimensions))
    assert plan.count("rental_transactions.parquet") == 1
    assert not re.search("Python|Pandas|Cartesian|SinglePartition", plan)
    assert plan.count("BroadcastExchange") == len(
        re.findall(r"BroadcastHashJoin .*\[_word#", plan)
    )


@pytest.mark.parametrize(
    "query",
    [
        analyses.double_bookings,
        analyses.fleet_utilization,
        analyses.late_upload_report,
        analyses.net_daily_metrics,
        analyses.peak_concurrent_rentals,
        analyses.rate_realization,
        analyses.revenue_restatements,
        analyses.revenue_rollup,
        analyses.user_rental_frequency,
        analyses.vehicle_turnaround,
    ],
)
def test_analyses_scan_rentals_once_without_unscalable_operators(
    spark, odd_dir, explain, query
):
    plan = explain(query(spark, odd_dir))
    assert plan.count("rental_transactions.parquet") == 1
    assert not re.search("Python|Pandas|Broadcast|Cartesian|SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [analyses.double_bookings, analyses.fleet_utilization, analyses.vehicle_turnaround],
)
def test_analyses_shuffle_once_without_hot_keys(spark, odd_dir, explain, query):
    assert explain(query(spark, odd_dir)).count("Exchange") == 1


def test_scans_prune_unused_columns(spark, odd_dir, explain):
    plan = explain(compute_mart(spark, odd_dir, DAILY_MART))
    rental_schema, *user_schemas = re.findall("ReadSchema: struct<(.*)>", plan)
    assert (
        rental_schema == "user_id:string,rental_start_time:string,total_amount:string"
    )
    assert set(user_schemas) == {"user_id:string"}


def test_filters_do_not_duplicate_parsing_expressions(spark, odd_dir, explain):
    assert explain(analyses.fleet_utilization(spark, odd_dir)).count("RLIKE") == 2


def test_rankings_apply_limit_before_shuffle(spark, odd_dir, explain):
    mart_df = compute_mart(spark, odd_dir, LOCATION_MART)
    assert "TakeOrderedAndProject" in explain(reports.top_revenue_locations(mart_df))
    assert "1, Partial" in explain(
        reports.top_vehicle_type_per_location(mart_df.repartition(3))
    )


def test_lookup_supports_aqe_skew_join(spark, configure, explain):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    joined_df = lookup(
        df, count_occurrences(spark.range(1000).toDF("key"), "key"), ["key"]
    )
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in explain(joined_df)


@pytest.mark.parametrize("copied_key", ["0", "NULL"])
def test_lookup_distributes_duplicate_rows_across_partitions(
    spark, configure, copied_key
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    configure({"spark.sql.shuffle.partitions": "32"})
    df = spark.range(90_000, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {copied_key}, id) key"
    )
    dimension_df = count_occurrences(spark.range(1000).toDF("key"), "key")

    joined_df = lookup(df, dimension_df, ["key"], hot=find_hot_keys(df, "key"))
    partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 10_000
    expected_df = df.join(dimension_df, "key", "left")
    assert_rows(
        joined_df.groupBy("copies").count(), expected_df.groupBy("copies").count()
    )
