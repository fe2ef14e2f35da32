"""Revenue analyses by geography, time and list price. Rentals are not deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    grouping,
    lag,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    when,
    year,
)

from fleetledger.functions.exact import coalesce_zero, safe_divide
from fleetledger.functions.parsing import parse_amount
from fleetledger.functions.times import (
    SECONDS_PER_DAY,
    billed_days,
    hours,
    date_to_epoch_seconds,
    month_number,
    month_start,
    utc_date,
)
from fleetledger.operators.calendar import fill_missing_dates
from fleetledger.operators.joins import lookup
from fleetledger.operators.projection import select_with_barrier
from fleetledger.operators.skew import HotKeys, find_hot_keys
from fleetledger.operators.versions import as_of_join, deduplicate_per_upload
from fleetledger.plans.facts import (
    get_current_locations,
    select_non_null_rentals,
    select_positive_duration_rentals,
)

_GEO_COLUMNS = ("country", "state", "city", "pickup_location")
_ROLLUP_LEVELS = ("total", "country", "state", "city", "location")


def revenue_rollup(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up revenue, rentals, users and vehicles by location, city, state, country and overall.

    A rollup with two distinct counts would shuffle each rental fifteen times. Instead, aggregate
    each user and vehicle to one row per location, and count only its first location within a
    city, state or country. This reduces the distinct counts to plain sums.
    """
    is_user = grouping("user_id") == 0
    entity_totals = (
        select_with_barrier(
            rentals, "pickup_location", "user_id", "vehicle_id", "amount"
        )
        .groupingSets(
            [["pickup_location", "user_id"], ["pickup_location", "vehicle_id"]],
            "pickup_location",
            "user_id",
            "vehicle_id",
        )
        .agg(
            is_user.alias("is_user"),
            count("*").alias("rows"),
            F.sum("amount").alias("amount"),
        )
    )
    geo_dim = get_current_locations(locations).withColumnRenamed(
        "location_id", "pickup_location"
    )

    # Number of rollup levels, from the grand total down, at which the previous row has already
    # counted this user or vehicle.
    window = Window.partitionBy("user_id", "vehicle_id").orderBy(*_GEO_COLUMNS)
    shared_levels = when(row_number().over(window) == 1, 0)
    for depth, name in enumerate(_GEO_COLUMNS, start=1):
        shared_levels = shared_levels.when(
            ~lag(name).over(window).eqNullSafe(col(name)), depth
        )
    partial_totals = (
        lookup(entity_totals, geo_dim.select(*_GEO_COLUMNS), ["pickup_location"])
        .withColumn("shared_levels", shared_levels)
        .groupBy(*_GEO_COLUMNS, "shared_levels")
        .agg(
            F.sum(when(col("is_user"), col("rows"))).alias("rows"),
            F.sum(when(col("is_user"), col("amount"))).alias("amount"),
            count("user_id").alias("users"),
            count("vehicle_id").alias("vehicles"),
        )
    )

    level = col("level")
    is_first = level >= col("shared_levels")
    return (
        partial_totals.select(
            "*", posexplode(lit(list(_ROLLUP_LEVELS))).alias("level", "rollup_level")
        )
        .groupBy(
            "rollup_level",
            *(
                when(level > i, col(name)).alias(name)
                for i, name in enumerate(_GEO_COLUMNS)
            ),
        )
        .agg(
            F.sum("rows").alias("total_transactions"),
            F.sum("amount").cast("double").alias("total_revenue"),
            coalesce_zero(F.sum(when(is_first, col("users")))).alias("unique_users"),
            coalesce_zero(F.sum(when(is_first, col("vehicles")))).alias(
                "unique_vehicles"
            ),
        )
    )


def _location_revenue(rentals: DataFrame, period: Column) -> DataFrame:
    valid = select_non_null_rentals(
        rentals, "pickup_location", "rental_date", also=("amount",)
    )
    return valid.groupBy("pickup_location", period).agg(
        count("*").alias("rentals"),
        coalesce_zero(F.sum("amount")).alias("exact_revenue"),
    )


def location_rolling_revenue(rentals: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per location with 7-day, 28-day and year-to-date revenue."""
    daily = _location_revenue(rentals, col("rental_date"))
    filled = fill_missing_dates(daily, ["pickup_location"], "rental_date")
    location_window = Window.partitionBy("pickup_location").orderBy("rental_date")
    ytd_window = Window.partitionBy("pickup_location", year("rental_date")).orderBy(
        "rental_date"
    )
    metrics = {
        "revenue": col("exact_revenue"),
        "revenue_7d": col("so_far") - lag("so_far", 7, 0).over(location_window),
        "revenue_28d": col("so_far") - lag("so_far", 28, 0).over(location_window),
        "revenue_ytd": F.sum("exact_revenue").over(ytd_window),
    }
    return filled.withColumn(
        "so_far", F.sum("exact_revenue").over(location_window)
    ).select(
        "pickup_location",
        "rental_date",
        "rentals",
        *(metric.cast("double").alias(name) for name, metric in metrics.items()),
    )


def monthly_location_growth(rentals: DataFrame) -> DataFrame:
    """Compute monthly revenue, month-over-month and year-over-year growth and rank per location."""
    monthly = _location_revenue(
        rentals, month_start("rental_date").alias("month_start")
    )
    location_window = Window.partitionBy("pickup_location").orderBy("month")
    revenue = col("exact_revenue")

    def compute_growth(months_back: int) -> Column:
        baseline = F.max(revenue).over(
            location_window.rangeBetween(-months_back, -months_back)
        )
        return when(baseline > 0, safe_divide(revenue - baseline, baseline))

    rank = F.rank().over(Window.partitionBy("month_start").orderBy(revenue.desc()))
    return monthly.withColumn("month", month_number("month_start")).select(
        "pickup_location",
        "month_start",
        "rentals",
        revenue.cast("double").alias("revenue"),
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
        rank.cast("long").alias("revenue_rank"),
    )


def earned_revenue_by_day(rentals: DataFrame) -> DataFrame:
    """Compute daily revenue, prorating each rental's amount over its duration.

    Rentals are aggregated by first and last day before the date range is exploded, so long
    rentals cost no more to process than short ones.
    """
    start, end = col("start_s"), col("end_s")
    intervals = select_positive_duration_rentals(rentals, "amount").withColumns(
        {"first_day": utc_date(start), "last_day": utc_date(end - 1)}
    )
    seconds_by_position = {
        "first": least(end, date_to_epoch_seconds("first_day") + SECONDS_PER_DAY)
        - start,
        "between": lit(SECONDS_PER_DAY),
        "last": end - date_to_epoch_seconds("last_day"),
    }
    rate_per_second = col("amount").cast("double") / (end - start)
    interval_totals = intervals.groupBy("first_day", "last_day").agg(
        count("*").alias("rentals"),
        *(
            struct(
                F.sum(s).alias("seconds"), F.sum(s * rate_per_second).alias("earned")
            ).alias(position)
            for position, s in seconds_by_position.items()
        ),
    )
    last_offset = datediff("last_day", "first_day")
    offset = col("offset")
    daily_share = (
        when(offset == 0, col("first"))
        .when(offset == last_offset, col("last"))
        .otherwise(col("between"))
    )
    return (
        interval_totals.withColumn("offset", explode(sequence(lit(0), last_offset)))
        .groupBy(date_add("first_day", offset).alias("earned_date"))
        .agg(
            F.sum("rentals").alias("active_rentals"),
            hours(F.sum(daily_share["seconds"])).alias("rented_hours"),
            F.sum(daily_share["earned"]).alias("earned_revenue"),
        )
    )


def _with_list_prices(
    charges: DataFrame, vehicles: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add ``vehicle_type`` and ``list_price`` (null unless positive) as of each rental's start."""
    charges = charges.withColumn("start_time", timestamp_seconds("start_s"))
    rate_history = deduplicate_per_upload(vehicles, "vehicle_id").select(
        "vehicle_id",
        col("uploaded_at").alias("start_time"),
        "vehicle_type",
        parse_amount("daily_rate").alias("rate"),
    )
    days = billed_days(col("end_s") - col("start_s")).cast("int")
    price = when((col("rate") > 0) & (days > 0), col("rate") * days)
    return as_of_join(charges, rate_history, "start_time", hot_keys).withColumn(
        "list_price", price
    )


def rate_realization(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compare charged revenue with list prices as of rental start, by vehicle type and month."""
    charged_revenue = F.sum("amount")
    list_revenue = F.sum("list_price")
    charges = select_positive_duration_rentals(rentals, "vehicle_id", "amount")
    return (
        _with_list_prices(charges, vehicles, find_hot_keys(rentals, "vehicle_id"))
        .dropna(subset=["list_price"])
        .groupBy("vehicle_type", month_start(utc_date("start_s")).alias("month_start"))
        .agg(
            count("*").alias("rentals"),
            charged_revenue.cast("double").alias("charged_revenue"),
            list_revenue.cast("double").alias("list_revenue"),
            safe_divide(charged_revenue, list_revenue).alias("realization"),
        )
    )


def suspect_charges(
    rentals: DataFrame, vehicles: DataFrame, max_markup: int = 4
) -> DataFrame:
    """Flag refunds, free rentals and charges above ``max_markup`` times list price for review.

    Refunds and free rentals are included even if their vehicle, times or list price are unknown.
    """
    amount = col("amount")
    reason = (
        when(amount < 0, "refund")
        .when(amount == 0, "free")
        .when(amount > col("list_price") * max_markup, "overcharge")
    )
    detail_columns = ("transaction_id", "vehicle_id", "start_s", "end_s")
    charges = select_non_null_rentals(rentals, "amount", also=detail_columns)
    classified = _with_list_prices(
        charges, vehicles, find_hot_keys(rentals, "vehicle_id")
    ).select(
        "transaction_id",
        "vehicle_id",
        "vehicle_type",
        "start_time",
        amount.cast("double").alias("total_amount"),
        col("list_price").cast("double"),
        reason.alias("reason"),
    )
    return classified.dropna(subset=["reason"])
