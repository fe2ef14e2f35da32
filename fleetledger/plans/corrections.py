"""Metrics after deduplicating each transaction to its latest version.

The marts count resent rows and corrections as separate rentals. These plans quantify the impact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    grouping,
    isnotnull,
    isnull,
    lag,
    lit,
    stack,
    struct,
    unix_seconds,
    when,
)

from fleetledger.datasets import RENTALS
from fleetledger.functions.exact import coalesce_zero
from fleetledger.functions.parsing import parse_amount, parse_epoch_seconds
from fleetledger.functions.times import hours, month_start, utc_date
from fleetledger.operators.versions import get_latest_records, get_max_row_per_key
from fleetledger.plans.facts import get_current_locations, parse_rentals
from fleetledger.plans.marts import vehicle_location_metrics

_ATTRIBUTE_COLUMNS = RENTALS.columns[1:]


def get_latest_reports(uploads: DataFrame) -> DataFrame:
    """Return the latest record per transaction.

    Records without a transaction ID cannot be matched, so all of them are kept.
    """
    unmatched = uploads.filter(isnull("transaction_id"))
    return get_latest_records(uploads, "transaction_id").unionByName(unmatched)


def net_daily_metrics(uploads: DataFrame) -> DataFrame:
    """Compute gross (all records) and net (latest records) rentals and revenue per start date."""
    rentals = parse_rentals(
        uploads, struct("uploaded_at", *_ATTRIBUTE_COLUMNS).alias("report")
    )
    has_id = isnotnull("transaction_id")
    amount = col("amount")
    # Grouping sets give daily totals and each transaction's latest record in one scan and shuffle.
    keys = ("rental_date", "transaction_id")
    grouped = rentals.groupingSets([[key] for key in keys], *keys)
    aggregated = grouped.agg(
        (grouping("transaction_id") == 1).alias("is_date"),
        count("*").alias("rows"),
        F.sum(amount).alias("revenue"),
        count_if(~has_id).alias("unmatched_rows"),
        F.sum(when(~has_id, amount)).alias("unmatched_revenue"),
        F.max(struct("report", "rental_date", "amount")).alias("latest"),
    )

    def select_by_grain(daily_col: str, transaction_value: Column | int) -> Column:
        return when(col("is_date"), col(daily_col)).otherwise(transaction_value)

    net_revenue = F.sum(select_by_grain("unmatched_revenue", col("latest.amount")))
    return (
        aggregated.filter(col("is_date") | has_id)
        .groupBy(
            select_by_grain("rental_date", col("latest.rental_date")).alias(
                "rental_date"
            )
        )
        .agg(
            F.sum(select_by_grain("rows", 0)).alias("gross_rentals"),
            coalesce_zero(F.sum(select_by_grain("revenue", 0)))
            .cast("double")
            .alias("gross_revenue"),
            F.sum(select_by_grain("unmatched_rows", 1)).alias("net_rentals"),
            coalesce_zero(net_revenue).cast("double").alias("net_revenue"),
        )
    )


def net_location_metrics(
    uploads: DataFrame, vehicles: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the location mart from the latest record of each transaction, vehicle and location."""
    return vehicle_location_metrics(
        parse_rentals(get_latest_reports(uploads)),
        get_latest_records(vehicles, "vehicle_id"),
        get_current_locations(locations).withColumn(
            "location_id", col("location_id").cast("string")
        ),
    )


def rental_corrections(uploads: DataFrame) -> DataFrame:
    """Return transactions whose latest record differs from their first, with the differences.

    Records within one upload are ordered by their raw string values, as in ``get_latest_records``.
    """
    record = struct("uploaded_at", *_ATTRIBUTE_COLUMNS)
    changed_columns = (
        when(~col(f"first.{name}").eqNullSafe(col(f"latest.{name}")), name)
        for name in _ATTRIBUTE_COLUMNS
    )
    amount_change = parse_amount("latest.total_amount") - parse_amount(
        "first.total_amount"
    )
    first_end, latest_end = (
        parse_epoch_seconds(f"{version}.rental_end_time")
        for version in ("first", "latest")
    )
    return (
        uploads.dropna(subset=["transaction_id"])
        .groupBy("transaction_id")
        .agg(
            count("*").alias("reports"),
            F.min(record).alias("first"),
            F.max(record).alias("latest"),
        )
        .select(
            "transaction_id",
            "reports",
            col("first.uploaded_at").alias("first_uploaded_at"),
            col("latest.uploaded_at").alias("last_uploaded_at"),
            concat_ws(",", *changed_columns).alias("changed_columns"),
            amount_change.cast("double").alias("amount_change"),
            hours(latest_end - first_end).alias("end_change_hours"),
        )
        .filter(col("changed_columns") != "")
    )


def revenue_restatements(uploads: DataFrame) -> DataFrame:
    """Compute how each month-end close restates the rentals and revenue of every rental month.

    A close includes uploads through the end of its month and counts each transaction at its latest
    version; records without an ID are deduplicated by their raw values. Closes are computed from
    deltas: each version is posted in the month it was uploaded and reverses the previous version.
    """
    fallback_key = when(isnull("transaction_id"), struct(*_ATTRIBUTE_COLUMNS))
    records = uploads.withColumns(
        {
            "unnamed": fallback_key,
            "close_month": month_start(utc_date(unix_seconds("uploaded_at"))),
        }
    )
    rental_keys = ["transaction_id", "unnamed"]
    versions = get_max_row_per_key(
        records, [*rental_keys, "close_month"], ["uploaded_at", *_ATTRIBUTE_COLUMNS]
    )
    entry = struct(
        month_start(utc_date(parse_epoch_seconds("rental_start_time"))).alias(
            "rental_month"
        ),
        coalesce_zero(parse_amount("total_amount")).alias("amount"),
    )
    postings = stack(lit(2), "booked", lit(1), "reversed", lit(-1)).alias(
        "entry", "sign"
    )
    version_window = Window.partitionBy(*rental_keys).orderBy("close_month")
    changes = (
        versions.select(*rental_keys, "close_month", entry.alias("booked"))
        .withColumn("reversed", lag("booked").over(version_window))
        .select("close_month", postings)
        .filter(isnotnull("entry"))
        .groupBy("close_month", "entry.rental_month")
        .agg(
            F.sum("sign").alias("added"),
            F.sum(col("sign") * col("entry.amount")).alias("earned"),
        )
        .filter((col("added") != 0) | (col("earned") != 0))
    )
    cumulative_window = Window.partitionBy("rental_month").orderBy("close_month")
    return changes.select(
        "close_month",
        "rental_month",
        F.sum("added").over(cumulative_window).alias("rentals"),
        F.sum("earned").over(cumulative_window).cast("double").alias("revenue"),
        col("added").alias("rentals_change"),
        col("earned").cast("double").alias("revenue_change"),
    )
