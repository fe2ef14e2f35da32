"""Data quality checks that report how problems in uploads affect the marts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
    nullif,
    posexplode,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from fleetledger.datasets import RENTALS, Dataset
from fleetledger.functions.exact import coalesce_zero, sum_as_decimal
from fleetledger.functions.parsing import (
    parse_amount,
    parse_date,
    parse_epoch_seconds,
    parse_location_key,
)
from fleetledger.functions.times import SECONDS_PER_HOUR, utc_date
from fleetledger.operators.groups import with_earliest
from fleetledger.operators.joins import add_membership_flags
from fleetledger.operators.projection import select_with_barrier
from fleetledger.operators.skew import find_all_hot_keys, find_hot_keys
from fleetledger.plans.facts import parse_locations, parse_rentals

_PARSERS = {
    "total_amount": parse_amount,
    "daily_rate": parse_amount,
    "pickup_location": parse_location_key,
    "dropoff_location_id": parse_location_key,
    "location_id": parse_location_key,
    "rental_start_time": parse_epoch_seconds,
    "rental_end_time": parse_epoch_seconds,
    "signup_date": parse_date,
}


def validate_rentals(
    uploads: DataFrame, vehicles: DataFrame, users: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return raw rentals with comma-separated failed checks in ``reasons`` (null if valid)."""
    flagged = add_membership_flags(
        uploads.withColumn("location_id", parse_location_key("pickup_location")),
        has_user=users.select("user_id"),
        has_vehicle=vehicles.select("vehicle_id"),
        has_location=parse_locations(locations).select("location_id"),
    )
    match_flags = {
        reason: col(f"has_{reason}") for reason in ("user", "vehicle", "location")
    }
    parsed = parse_rentals(
        flagged, struct(*RENTALS.columns).alias("text"), *match_flags.values()
    )
    violations = {
        "amount": isnull("amount"),
        "start": isnull("start_s"),
        "end": isnull("end_s"),
        "order": col("duration_s") < 0,
        **{reason: ~has_match for reason, has_match in match_flags.items()},
    }
    reasons = concat_ws(
        ",", *(when(failed, reason) for reason, failed in violations.items())
    )
    return parsed.select("text.*", nullif(reasons, lit("")).alias("reasons"))


def column_profile(tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Profile each string column: null, distinct and unparseable counts, and maximum length.

    Rows are grouped by value first, so each distinct string is parsed only once.
    """
    profiles = (_profile_table(dataset, table) for dataset, table in tables.items())
    return reduce(DataFrame.union, profiles)


def _profile_table(dataset: Dataset, table: DataFrame) -> DataFrame:
    position = col("position")
    value = col("value")
    row_count = col("rows")
    # A zero-weight placeholder row ensures an empty table's columns still appear in the profile.
    placeholder_row = table.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("rows")
    )
    is_unparseable = lit(False)
    for index, name in enumerate(dataset.columns):
        if name in _PARSERS:
            is_unparseable |= (position == index) & isnull(_PARSERS[name]("value"))
    return (
        table.withColumn("rows", lit(1))
        .unionByName(placeholder_row, allowMissingColumns=True)
        .select(
            row_count, posexplode(array(*dataset.columns)).alias("position", "value")
        )
        .groupBy(position, value)
        .agg(F.sum(row_count).alias("rows"))
        .groupBy(
            lit(dataset.name).alias("table_name"),
            lit(list(dataset.columns))[position].alias("column_name"),
        )
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(value.isNull(), row_count)).alias("null_count"),
            count(value).alias("distinct_count"),
            coalesce_zero(
                F.sum(when(value.isNotNull() & is_unparseable, row_count))
            ).alias("unreadable_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def dimension_key_audit(
    rentals: DataFrame, vehicles: DataFrame, users: DataFrame, locations: DataFrame
) -> DataFrame:
    """Report missing and duplicate dimension keys, with the affected rental count and revenue."""
    dimensions = {
        "users": ("user_id", users.select("user_id")),
        "vehicles": ("vehicle_id", vehicles.select("vehicle_id")),
        "locations": (
            "pickup_location",
            parse_locations(locations).select("location_id"),
        ),
    }
    foreign_keys = (
        col(key).cast("string").alias(name) for name, (key, _) in dimensions.items()
    )
    key_occurrences = (
        select_with_barrier(rentals, "amount", *foreign_keys)
        .unpivot("amount", list(dimensions), "dimension", "key_value")
        .withColumn("listed", lit(False))
    )
    for name, (_, dim_keys) in dimensions.items():
        key_occurrences = key_occurrences.union(
            dim_keys.select(lit(None), lit(name), dim_keys[0].cast("string"), lit(True))
        )
    return (
        key_occurrences.dropna(subset=["key_value"])
        .groupBy("dimension", "key_value")
        .agg(
            count_if("listed").alias("dimension_rows"),
            count_if(~col("listed")).alias("rentals"),
            F.sum("amount").cast("double").alias("revenue"),
        )
        .filter(col("dimension_rows") != 1)
    )


def mart_reconciliation(
    rentals: DataFrame,
    location_mart: DataFrame,
    user_mart: DataFrame,
    daily_mart: DataFrame,
) -> DataFrame:
    """Reconcile each mart's totals against the source rentals and report excess transactions."""
    sources = {
        "rental_transactions": (rentals, lit(1), "amount"),
        "vehicle_location_metrics": (
            location_mart,
            "total_transactions",
            "total_revenue",
        ),
        "user_metrics": (user_mart, "total_transactions", "total_spent"),
        "daily_metrics": (daily_mart, "daily_transaction_count", "daily_revenue"),
    }
    totals = reduce(
        DataFrame.union,
        (
            df.select(
                lit(name).alias("source_name"),
                coalesce_zero(F.sum(count_column)).alias("transactions"),
                sum_as_decimal(revenue_column).alias("revenue"),
            )
            for name, (df, count_column, revenue_column) in sources.items()
        ),
    )
    # An unpartitioned window is safe here because there are only four rows.
    rental_count = F.max(
        when(col("source_name") == "rental_transactions", col("transactions"))
    ).over(Window.partitionBy())
    return totals.withColumn("excess_transactions", col("transactions") - rental_count)


def late_upload_report(rentals: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Report late-arriving and resent rentals per upload date, and the rental dates affected."""
    upload_date = utc_date(unix_seconds("uploaded_at")).alias("upload_date")
    is_late = col("uploaded_at") > timestamp_seconds(
        col("end_s") + late_after_hours * SECONDS_PER_HOUR
    )
    flagged = select_with_barrier(
        rentals,
        "transaction_id",
        "uploaded_at",
        "rental_date",
        is_late.alias("is_late"),
        "amount",
    ).withColumn("amount", when(col("is_late"), col("amount")))
    return (
        with_earliest(flagged, "uploaded_at", find_hot_keys(rentals, "transaction_id"))
        .groupBy(upload_date)
        .agg(
            count("*").alias("rows_uploaded"),
            count_if("is_late").alias("late_rows"),
            coalesce_zero(F.sum("amount")).cast("double").alias("late_revenue"),
            count_if(col("uploaded_at") > col("earliest")).alias("resent_rows"),
            count_distinct("rental_date").alias("dates_touched"),
            F.min("rental_date").alias("oldest_rental_date"),
        )
    )
