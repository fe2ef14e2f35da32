"""Renter metrics: frequency, value, retention and activity.

Rentals are first aggregated to one row per user, or per user and day. This limits skew: even a
corporate account with a large share of all rentals is reduced to at most one row per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from fleetledger.functions.exact import (
    TOTAL_TYPE,
    coalesce_zero,
    integer_divide,
    safe_divide,
)
from fleetledger.functions.parsing import parse_date
from fleetledger.functions.times import (
    month_number,
    month_start,
    month_start_from_number,
)
from fleetledger.operators.projection import select_with_barrier
from fleetledger.operators.ranking import compute_rank_counts
from fleetledger.operators.versions import get_latest_records
from fleetledger.plans.facts import select_non_null_rentals


def user_rental_frequency(rentals: DataFrame) -> DataFrame:
    """Summarize each user's active days, gaps between them and most frequent pickup location."""
    # Grouping sets give per-day and per-location counts in one scan. Location rows have null dates.
    counts = (
        select_non_null_rentals(
            rentals, "user_id", "rental_date", also=("pickup_location",)
        )
        .groupingSets(
            [["user_id", "rental_date"], ["user_id", "pickup_location"]],
            "user_id",
            "rental_date",
            "pickup_location",
        )
        .agg(count("*").alias("rows"))
    )
    date = col("rental_date")
    location = col("pickup_location")
    row_count = col("rows")
    gap = datediff(date, lag(date).over(Window.partitionBy("user_id").orderBy(date)))
    location_sort_key = when(
        location.isNotNull(), struct((-row_count).alias("rarity"), location)
    )
    # Sorting each user's small gap array is several times faster than a per-user median aggregate.
    gaps = sort_array(collect_list("gap"))
    lower, upper = (
        get(gaps, ((count("gap") - offset) / 2).cast("int")) for offset in (1, 0)
    )
    return (
        counts.withColumn("gap", gap)
        .groupBy("user_id")
        .agg(
            F.sum(when(date.isNotNull(), row_count)).alias("rentals"),
            count(date).alias("active_days"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
            avg("gap").alias("avg_gap_days"),
            ((lower + upper) / 2).alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.min(location_sort_key)["pickup_location"].alias("usual_location"),
        )
    )


def user_rfm_scores(rentals: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score recency, frequency and monetary value (RFM) by the share of renters ranked lower.

    Scoring needs only each bucket's lower bound. These few thresholds are computed exactly and
    applied to every user, which avoids sorting or joining the user rows.
    """
    renters = select_with_barrier(
        select_non_null_rentals(rentals, "user_id", "rental_date", also=("amount",))
        .groupBy("user_id")
        .agg(
            unix_date(F.max("rental_date")).alias("recency"),
            count("*").alias("frequency"),
            coalesce_zero(F.sum("amount")).alias("monetary"),
        ),
        "*",
    )
    measures = ["recency", "frequency", "monetary"]
    values = renters.select(*(col(name).cast(TOTAL_TYPE) for name in measures))
    rank_counts = compute_rank_counts(
        values.unpivot([], measures, "measure", "value"), ["measure"], "value"
    )
    total_users = col("below") + col("equal") + col("above")
    bucket = integer_divide(col("below") * num_buckets, total_users) + 1
    measure_values = {
        name: when(col("measure") == name, col("value")) for name in measures
    }
    threshold_exprs = [
        array(
            *(F.min(when(bucket >= n, value)) for n in range(1, num_buckets + 1))
        ).alias(name)
        for name, value in measure_values.items()
    ]
    thresholds = rank_counts.agg(
        struct(F.max(measure_values["recency"]).alias("latest_day"), *threshold_exprs)
    )

    def compute_score(name: str) -> Column:
        lower_bounds = col(f"scale.{name}")
        candidates = (
            when(col(name) >= lower_bounds[n - 1], n) for n in range(num_buckets, 0, -1)
        )
        return coalesce(*candidates).alias(f"{name}_score")

    return renters.withColumn("scale", thresholds.scalar()).select(
        "user_id",
        (col("scale.latest_day").cast("int") - col("recency")).alias("recency_days"),
        "frequency",
        col("monetary").cast("double"),
        *map(compute_score, measures),
    )


def spend_concentration(rentals: DataFrame) -> DataFrame:
    """Compute revenue by renter spend percentile, where percentile 1 holds the top spenders."""
    by_user = select_non_null_rentals(rentals, "user_id", "amount").groupBy("user_id")
    rank_counts = compute_rank_counts(
        by_user.agg(F.sum("amount").alias("spend")), [], "spend"
    )

    # Users tied on spend occupy ranks ``users_above + 1`` through ``last_rank``, which may span
    # several percentiles.
    users_above = col("above")
    percentile = col("spend_percentile")
    last_rank = users_above + col("equal")
    total_users = last_rank + col("below")
    first_percentile, last_percentile = (
        (integer_divide(rank * 100 - 1, total_users) + 1).cast("int")
        for rank in (users_above + 1, last_rank)
    )
    lower_bound, upper_bound = (
        integer_divide(boundary * total_users, lit(100))
        for boundary in (percentile - 1, percentile)
    )
    user_count = least(last_rank, upper_bound) - greatest(users_above, lower_bound)
    spanned_percentiles = explode(sequence(first_percentile, last_percentile))
    percentiles = (
        rank_counts.withColumn("spend_percentile", spanned_percentiles)
        .filter(user_count > 0)
        .groupBy("spend_percentile")
        .agg(
            F.sum(user_count).alias("user_count"),
            F.min("spend").cast("double").alias("min_spend"),
            F.sum(user_count * col("spend")).alias("total"),
        )
    )
    # Unpartitioned windows are safe here because there are at most 100 rows.
    cumulative_window = Window.orderBy("spend_percentile")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return percentiles.select(
        "spend_percentile",
        "user_count",
        "min_spend",
        col("total").cast("double").alias("revenue"),
        safe_divide(
            F.sum("total").over(cumulative_window), F.sum("total").over(total_window)
        ).alias("cumulative_share"),
    )


def _active_months(rentals: DataFrame) -> DataFrame:
    """Collect each user's active month numbers in ``months``, a set bounded by the date range."""
    activity = select_non_null_rentals(rentals, "user_id", "rental_date")
    return activity.groupBy("user_id").agg(
        collect_set(month_number("rental_date")).alias("months")
    )


def monthly_renter_flow(rentals: DataFrame) -> DataFrame:
    """Count monthly renters as new, retained from the previous month or returning after a gap.

    Lapsed users rented in the previous month but not the current one, so the month-over-month
    change in renters is new + returning - lapsed.
    """
    month, months = col("month"), col("months")
    status = (
        when(~array_contains(months, month), "lapsed")
        .when(array_contains(months, month - 1), "retained")
        .when(month == array_min(months), "new")
        .otherwise("returning")
    )
    count_exprs = (
        count_if(col("flow") == name).alias(f"{name}_users")
        for name in ("new", "retained", "returning", "lapsed")
    )
    next_months = transform(months, lambda active_month: active_month + 1)
    counts = select_with_barrier(
        _active_months(rentals)
        .withColumn("month", explode(array_union(months, next_months)))
        .withColumn("flow", status)
        .groupBy(month_start_from_number(month).alias("month_start"))
        .agg(*count_exprs),
        "*",
    )
    # Drop the final month: it is past the end of the data, so every user would appear lapsed.
    return counts.filter(col("month_start") < counts.agg(F.max("month_start")).scalar())


def signup_cohort_retention(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the share of each monthly signup cohort renting in each month from signup onward."""
    cohort = month_start(parse_date("signup_date")).alias("cohort_month")
    members = select_with_barrier(
        get_latest_records(users, "user_id"), "user_id", cohort
    ).dropna()
    months_since_signup = col("month") - month_number("cohort_month")
    active_counts = (
        members.join(_active_months(rentals), "user_id")
        .withColumn("month", explode("months"))
        .filter(months_since_signup >= 0)
        .groupBy("cohort_month", months_since_signup.alias("months_since_signup"))
        .agg(count("*").alias("active_users"))
    )
    cohort_sizes = members.groupBy("cohort_month").agg(count("*").alias("cohort_users"))
    retention = col("active_users") / col("cohort_users")
    return active_counts.join(cohort_sizes, "cohort_month").withColumn(
        "retention", retention
    )


def dormant_users(
    rentals: DataFrame, users: DataFrame, idle_days: int = 180
) -> DataFrame:
    """Find registered users who never rented or have been inactive for at least ``idle_days``.

    Inactivity is measured as of the latest rental date in the data.
    """
    history = select_with_barrier(
        select_non_null_rentals(rentals, "rental_date", also=("user_id",))
        .groupBy("user_id")
        .agg(
            count("*").alias("past_rentals"),
            F.max("rental_date").alias("last_rental_date"),
        ),
        "*",
    )
    as_of_date = history.agg(F.max("last_rental_date")).scalar()
    user_activity = select_with_barrier(
        get_latest_records(users, "user_id").join(history, "user_id", "left"),
        "user_id",
        "email",
        "city",
        coalesce_zero("past_rentals").alias("past_rentals"),
        "last_rental_date",
        datediff(as_of_date, "last_rental_date").alias("idle_days"),
    )
    return user_activity.filter(
        col("idle_days").isNull() | (col("idle_days") >= idle_days)
    )


def rolling_active_users(rentals: DataFrame) -> DataFrame:
    """Compute exact new, daily, 7-day and 30-day active user counts for every calendar day.

    Each user is counted once per date, based on their most recent active day. Active days are
    aggregated by date and days until the next activity (capped at 30), so only the aggregated
    counts, rather than per-user rows, are exploded over the following dates.
    """
    active_days = select_non_null_rentals(rentals, "user_id", "rental_date").distinct()
    user_window = Window.partitionBy("user_id").orderBy("rental_date")
    days_until_next = datediff(lead("rental_date").over(user_window), "rental_date")
    intervals = select_with_barrier(
        active_days.select(
            "rental_date",
            least(days_until_next, lit(30)).alias("days"),
            lag("rental_date").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("rental_date", "days")
        .agg(count("*").alias("users"), count_if("is_first").alias("newcomers")),
        "*",
    )

    def sum_within_days(days: int, column: str) -> Column:
        return F.sum(when(col("age") < days, col(column)))

    counts = (
        intervals.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("rental_date", "age").alias("activity_date"))
        .agg(
            sum_within_days(1, "newcomers").alias("new_users"),
            sum_within_days(1, "users").alias("daily_users"),
            sum_within_days(7, "users").alias("weekly_users"),
            sum_within_days(30, "users").alias("monthly_users"),
        )
    )
    day = unix_date("rental_date")
    date_spine = intervals.agg(
        explode(sequence(F.min(day), F.max(day))).alias("day")
    ).select(date_from_unix_date("day").alias("activity_date"))
    return date_spine.join(counts, "activity_date", "left").fillna(0)
