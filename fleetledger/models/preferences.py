"""Vehicle type recommendations for each user's next rental."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    isnotnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from fleetledger.operators.joins import lookup
from fleetledger.operators.skew import find_hot_keys
from fleetledger.operators.versions import get_latest_records
from fleetledger.plans.facts import select_non_null_rentals
from fleetledger.sources.workspace import materialize

_MIN_LOYALTY = 0.01


def vehicle_type_recommendations(
    rentals: DataFrame, vehicles: DataFrame, cutoff: date
) -> DataFrame:
    """Return the predicted and actual next vehicle type of each user who rented before ``cutoff``.

    Uses a Dirichlet-multinomial model. Each user's rental counts are smoothed with pseudo-counts
    proportional to overall popularity; the more often users repeat a type, the weaker the prior. A
    rental's type comes from its vehicle's latest record, and ties go to the type that sorts first.
    """
    choices = materialize(_aggregate_user_choices(rentals, vehicles, cutoff))
    past_count = col("past")
    type_counts = (
        choices.filter(past_count > 0)
        .groupBy("vehicle_type")
        .agg(F.sum(past_count).alias("past"))
    )
    type_shares = type_counts.select(
        "vehicle_type",
        (past_count / type_counts.agg(F.sum(past_count)).scalar()).alias("share"),
    )
    most_popular = F.min(struct((-col("share")).alias("rank"), "vehicle_type"))
    baseline, chance_rate = type_shares.agg(
        most_popular, F.sum(col("share") ** 2)
    ).first()
    baseline_rank, baseline_type = baseline or (0.0, "")
    prior_strength = _estimate_prior_strength(choices, chance_rate or 0.0)

    user_candidate = F.min(
        struct(
            (-past_count - prior_strength * col("share")).alias("rank"), "vehicle_type"
        )
    )
    # Among the types a user has never rented, only the most popular overall can rank first.
    baseline_candidate = struct(
        lit(prior_strength * baseline_rank).alias("rank"),
        lit(baseline_type).alias("vehicle_type"),
    )
    next_rental = when(isnotnull("next_s"), struct("next_s", "vehicle_type"))
    return (
        lookup(choices, type_shares, ["vehicle_type"])
        .fillna({"share": 0.0})
        .groupBy("user_id")
        .agg(
            F.sum(past_count).alias("past_rentals"),
            F.min(next_rental)["vehicle_type"].alias("next_type"),
            lit(baseline_type).alias("baseline_type"),
            least(user_candidate, baseline_candidate)["vehicle_type"].alias(
                "recommended_type"
            ),
        )
        .filter(col("past_rentals") > 0)
    )


def _aggregate_user_choices(
    rentals: DataFrame, vehicles: DataFrame, cutoff: date
) -> DataFrame:
    """Per user and type, count rentals before the cutoff and find the first start on or after it."""
    valid_rentals = select_non_null_rentals(
        rentals, "user_id", "vehicle_id", "start_s", "rental_date"
    )
    fleet = (
        get_latest_records(vehicles, "vehicle_id")
        .select("vehicle_id", "vehicle_type")
        .dropna()
    )
    is_past = col("rental_date") < cutoff
    return (
        lookup(
            valid_rentals,
            fleet,
            ["vehicle_id"],
            "inner",
            find_hot_keys(rentals, "vehicle_id"),
        )
        .groupBy("user_id", "vehicle_type")
        .agg(
            count_if(is_past).alias("past"),
            F.min(when(~is_past, col("start_s"))).alias("next_s"),
        )
    )


def _estimate_prior_strength(choices: DataFrame, chance_rate: float) -> float:
    """Estimate the prior strength from how often two rentals by one user have the same type."""
    count = col("past").cast("double")
    same_type_rate = try_divide(
        F.sum(count * (count - 1)), F.sum(count) * (F.sum(count) - 1)
    )
    [observed_rate] = (
        choices.groupBy("user_id")
        .agg(same_type_rate.alias("same"))
        .agg(avg("same"))
        .first()
    )
    loyalty = (
        ((observed_rate or 0.0) - chance_rate) / (1 - chance_rate)
        if chance_rate < 1
        else 1.0
    )
    return 1 / max(loyalty, _MIN_LOYALTY) - 1
