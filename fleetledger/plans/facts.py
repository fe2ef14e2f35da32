"""The typed rental fact table and the wide tables published from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fleetledger.functions.parsing import (
    parse_amount,
    parse_epoch_seconds,
    parse_location_key,
)
from fleetledger.functions.times import hours, utc_date
from fleetledger.operators.joins import lookup
from fleetledger.operators.projection import select_with_barrier
from fleetledger.operators.skew import find_all_hot_keys
from fleetledger.operators.versions import get_latest_records

ID_COLUMNS = ("transaction_id", "user_id", "vehicle_id")


def parse_rentals(uploads: DataFrame, *extra_cols: Column) -> DataFrame:
    """Parse uploaded rentals into typed rows; unparseable values become null and no row is dropped.

    Columns ending in ``_s`` are in seconds, and ``amount`` is an exact decimal.
    """
    parsed = uploads.select(
        *ID_COLUMNS,
        parse_location_key("pickup_location").alias("pickup_location"),
        parse_location_key("dropoff_location_id").alias("dropoff_location_id"),
        parse_epoch_seconds("rental_start_time").alias("start_s"),
        parse_epoch_seconds("rental_end_time").alias("end_s"),
        parse_amount("total_amount").alias("amount"),
        "uploaded_at",
        *extra_cols,
    )
    return parsed.withColumns(
        {
            "duration_s": col("end_s") - col("start_s"),
            "rental_date": utc_date("start_s"),
        }
    )


def parse_locations(locations: DataFrame) -> DataFrame:
    """Parse ``location_id`` as an integer."""
    return locations.withColumn("location_id", parse_location_key("location_id"))


def get_current_locations(locations: DataFrame) -> DataFrame:
    """Return the latest record for each location with a parseable key."""
    return get_latest_records(parse_locations(locations), "location_id")


def select_non_null_rentals(
    rentals: DataFrame, *required_cols: str, also: tuple[str, ...] = ()
) -> DataFrame:
    """Select ``required_cols`` and ``also``, dropping rows with a null in any required column."""
    return select_with_barrier(rentals, *required_cols, *also).dropna(
        subset=list(required_cols)
    )


def select_positive_duration_rentals(
    rentals: DataFrame, *required_cols: str, also: tuple[str, ...] = ()
) -> DataFrame:
    """Like ``select_non_null_rentals``, but also select both times and require ``end_s > start_s``."""
    non_null_rentals = select_non_null_rentals(
        rentals, *required_cols, "start_s", "end_s", also=also
    )
    return non_null_rentals.filter(col("end_s") > col("start_s"))


def normalized_rentals(uploads: DataFrame) -> DataFrame:
    """Build the published fact table, with times in epoch seconds, duration and start date."""
    return parse_rentals(
        uploads, col("dropoff_location_id").alias("dropoff_text")
    ).select(
        *ID_COLUMNS,
        "pickup_location",
        col("dropoff_text").alias("dropoff_location_id"),
        col("start_s").alias("rental_start_time"),
        col("end_s").alias("rental_end_time"),
        col("amount").cast("double").alias("total_amount"),
        hours("duration_s").alias("rental_duration_hours"),
        "rental_date",
    )


def enriched_rentals(
    rentals: DataFrame, vehicles: DataFrame, users: DataFrame, locations: DataFrame
) -> DataFrame:
    """Enrich rentals with current vehicle, user and location attributes, preserving row count."""
    facts = rentals.select(
        *ID_COLUMNS,
        "pickup_location",
        "dropoff_location_id",
        "rental_date",
        hours("duration_s").alias("rental_duration_hours"),
        col("amount").cast("double").alias("total_amount"),
    )
    current_locations = get_current_locations(locations)
    dimensions = [
        get_latest_records(vehicles, "vehicle_id").select(
            "vehicle_id", "vehicle_type", "make", "model"
        ),
        get_latest_records(users, "user_id").selectExpr("user_id", "city AS user_city"),
        current_locations.selectExpr(
            "location_id AS pickup_location",
            "city AS pickup_city",
            "state AS pickup_state",
        ),
        current_locations.selectExpr(
            "location_id AS dropoff_location_id", "city AS dropoff_city"
        ),
    ]
    enriched = facts
    hot = find_all_hot_keys(rentals, [dimension.columns[0] for dimension in dimensions])
    for dimension in dimensions:
        join_key, *attributes = dimension.columns
        enriched = lookup(enriched, dimension, [join_key], hot=hot[join_key]).select(
            *enriched.columns, *attributes
        )
    return enriched
