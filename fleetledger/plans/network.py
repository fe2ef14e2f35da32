"""Demand by location and vehicle flows between locations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    desc,
    explode,
    last,
    lead,
    least,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    sqrt,
    stack,
    struct,
    try_element_at,
    weekday,
    when,
)

from fleetledger.functions.exact import coalesce_zero, safe_divide
from fleetledger.functions.times import SECONDS_PER_HOUR, hours, period_number, utc_date
from fleetledger.operators.calendar import fill_missing_dates
from fleetledger.operators.graph import connected_components, page_rank
from fleetledger.operators.joins import lookup
from fleetledger.operators.totals import aggregate_rentals
from fleetledger.plans.facts import (
    get_current_locations,
    select_non_null_rentals,
    select_positive_duration_rentals,
)
from fleetledger.sources.workspace import materialize

ROUTE_KEYS = ("pickup_location", "dropoff_location_id")
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def demand_by_weekday_hour(rentals: DataFrame) -> DataFrame:
    """Count pickups by location, UTC hour and weekday, with all 24 hours for every location."""
    pickups = select_non_null_rentals(rentals, "pickup_location", "start_s").select(
        "pickup_location",
        pmod(period_number("start_s", SECONDS_PER_HOUR), 24)
        .cast("int")
        .alias("start_hour"),
        weekday(utc_date("start_s")).alias("weekday"),
    )
    counts = pickups.groupBy("pickup_location", "start_hour").agg(
        array(*(count_if(col("weekday") == day) for day in range(7))).alias("week")
    )
    counts_by_hour = map_from_entries(collect_list(struct("start_hour", "week")))
    weekday_counts = try_element_at("by_hour", "start_hour")
    return (
        counts.groupBy("pickup_location")
        .agg(counts_by_hour.alias("by_hour"))
        .withColumn("start_hour", explode(sequence(lit(0), lit(23))))
        .select(
            "pickup_location",
            "start_hour",
            *(
                coalesce_zero(weekday_counts[day]).alias(name)
                for day, name in enumerate(WEEKDAYS)
            ),
        )
    )


def demand_anomalies(
    rentals: DataFrame, weeks: int = 8, min_deviation: float = 3
) -> DataFrame:
    """Find days when a location's pickups deviate from its trailing mean for that weekday.

    Missing dates are zero-filled up to the latest date across all locations, so closures and
    missing uploads are detected as well as spikes. ``deviation`` is measured in standard
    deviations, approximated by the square root of the expected count. Adding one under the root
    prevents a single pickup at a low-volume location from being flagged.
    """
    pickups = select_non_null_rentals(rentals, "pickup_location", "rental_date")
    daily_counts = pickups.groupBy("pickup_location", "rental_date").agg(
        count("*").alias("rentals")
    )
    weekday_window = Window.partitionBy(
        "pickup_location", weekday("rental_date")
    ).orderBy("rental_date")
    trailing_mean = avg("rentals").over(weekday_window.rowsBetween(-weeks, -1))
    expected = col("expected_rentals")
    # After ``weeks`` weeks without pickups the baseline is zero, so later empty days are normal.
    end_date = least(
        daily_counts.agg(F.max("rental_date")).scalar(),
        date_add("rental_date", 7 * weeks),
    )
    return (
        fill_missing_dates(daily_counts, ["pickup_location"], "rental_date", end_date)
        .withColumn(
            "expected_rentals",
            when(row_number().over(weekday_window) > weeks, trailing_mean),
        )
        .withColumn("deviation", (col("rentals") - expected) / sqrt(expected + 1))
        .filter(F.abs("deviation") >= min_deviation)
    )


def route_flows(rentals: DataFrame) -> DataFrame:
    """Compute rental count, revenue and duration per pickup and drop-off location pair."""
    routes = aggregate_rentals(
        select_non_null_rentals(rentals, *ROUTE_KEYS, also=("amount", "duration_s")),
        ROUTE_KEYS,
    )
    total_pickups = F.sum("rentals").over(Window.partitionBy("pickup_location"))
    return routes.select(
        *ROUTE_KEYS,
        "rentals",
        col("revenue").cast("double"),
        safe_divide(hours("rented_s"), "durations").alias("avg_hours"),
        (col("rentals") / total_pickups).alias("share_of_pickups"),
    )


def location_vehicle_balance(rentals: DataFrame) -> DataFrame:
    """Compute each location's cumulative net vehicle inflow on days with a pickup or return."""
    pickup = ["pickup_location", utc_date("start_s"), lit(False)]
    drop_off = ["dropoff_location_id", utc_date("end_s"), lit(True)]
    events = stack(lit(2), *pickup, *drop_off).alias(
        "location_id", "balance_date", "returned"
    )
    daily_counts = (
        select_positive_duration_rentals(rentals, *ROUTE_KEYS)
        .select(events)
        .groupBy("location_id", "balance_date")
        .agg(
            count_if(~col("returned")).alias("pickup_count"),
            count_if("returned").alias("return_count"),
        )
    )
    cumulative_window = Window.partitionBy("location_id").orderBy("balance_date")
    net_inflow = col("return_count") - col("pickup_count")
    return daily_counts.withColumn(
        "net_vehicles", F.sum(net_inflow).over(cumulative_window)
    )


def rebalancing_plan(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Plan transfers within each state to offset one-way rental imbalances where possible.

    Surpluses and deficits have separate cumulative sums per state, largest imbalance first. Each
    interval between consecutive boundaries from either sum is one transfer. This yields fewer
    transfers than locations and avoids a pairwise join of locations.
    """
    pickup, drop_off = map(col, ROUTE_KEYS)
    events = stack(lit(2), pickup, lit(-1), drop_off, lit(1)).alias(
        "location_id", "gain"
    )
    location_regions = get_current_locations(locations).select(
        "location_id", "country", "state"
    )
    balances = (
        select_positive_duration_rentals(rentals, *ROUTE_KEYS)
        .filter(pickup != drop_off)
        .select(events)
        .groupBy("location_id")
        .agg(F.sum("gain").alias("gain"))
        .filter(col("gain") != 0)
        .join(location_regions.dropna(subset=["state"]), "location_id")
    )
    region_keys = ["country", "state"]
    has_surplus = col("gain") > 0
    imbalance = F.abs("gain")
    cumulative_window = Window.partitionBy(*region_keys, has_surplus).orderBy(
        imbalance.desc(), "location_id"
    )
    descending_window = Window.partitionBy(*region_keys).orderBy(desc("reach"))

    def get_interval_location(condition: Column) -> Column:
        return last(when(condition, col("location_id")), ignorenulls=True).over(
            descending_window
        )

    transfers = balances.withColumn(
        "reach", F.sum(imbalance).over(cumulative_window)
    ).select(
        *region_keys,
        get_interval_location(has_surplus).alias("from_location"),
        get_interval_location(~has_surplus).alias("to_location"),
        (col("reach") - lead("reach", default=0).over(descending_window)).alias(
            "vehicles"
        ),
    )
    return transfers.dropna(subset=["from_location", "to_location"]).filter(
        col("vehicles") > 0
    )


def _one_way_routes(rentals: DataFrame) -> DataFrame:
    """Build the location graph's edge list, weighted by one-way trip count."""
    trips = select_non_null_rentals(rentals, *ROUTE_KEYS).toDF("source", "target")
    one_way_trips = trips.filter(col("source") != col("target"))
    return materialize(
        one_way_trips.groupBy("source", "target").agg(count("*").alias("weight"))
    )


def _weighted_degrees(routes: DataFrame) -> DataFrame:
    """Compute weighted out-degree (``trips_out``) and in-degree (``trips_in``) per ``node``."""
    zero = lit(0).cast("long")
    endpoints = stack(lit(2), "source", "weight", zero, "target", zero, "weight")
    return (
        routes.select(endpoints.alias("node", "trips_out", "trips_in"))
        .groupBy("node")
        .agg(F.sum("trips_out").alias("trips_out"), F.sum("trips_in").alias("trips_in"))
    )


def location_flow_rank(rentals: DataFrame, damping: float = 0.85) -> DataFrame:
    """Estimate the fleet's long-run distribution using weighted PageRank on one-way routes."""
    routes = _one_way_routes(rentals)
    ranked = _weighted_degrees(routes).join(page_rank(routes, damping), "node")
    return ranked.withColumnRenamed("node", "location_id")


def location_fleet_pools(rentals: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Group locations into fleet planning pools using connected components.

    Two locations are linked if at least ``min_share`` of one-way trips from one end at the other.
    """
    routes = _one_way_routes(rentals)
    degrees = _weighted_degrees(routes)
    out_degrees = degrees.select(col("node").alias("source"), "trips_out")
    edges = lookup(routes, out_degrees, ["source"]).filter(
        col("weight") >= col("trips_out") * min_share
    )
    members = degrees.join(
        connected_components(edges, "source", "target"), "node", "left"
    ).select(
        col("node").alias("location_id"), coalesce("root", "node").alias("pool_id")
    )
    pool_sizes = members.groupBy("pool_id").agg(count("*").alias("pool_size"))
    return lookup(members, pool_sizes, ["pool_id"]).select(
        "location_id", "pool_id", "pool_size"
    )
