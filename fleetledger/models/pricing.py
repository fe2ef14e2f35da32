"""Rental amount prediction, for pricing new rentals and detecting incorrect charges."""

import math
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    cos,
    dayofyear,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    sin,
    timestamp_seconds,
)

from fleetledger.functions.exact import coalesce_zero
from fleetledger.functions.parsing import parse_amount
from fleetledger.functions.times import billed_days, hours
from fleetledger.operators.joins import lookup
from fleetledger.operators.skew import HotKeys, find_hot_keys
from fleetledger.operators.versions import get_latest_records
from fleetledger.plans.facts import select_positive_duration_rentals

_CATEGORICAL_COLUMNS = ["vehicle_type", "pickup_location"]
# Durations at which the price per hour or per day may change.
_HOUR_BREAKPOINTS = (1, 3, 6, 10, 24)
_DAY_BREAKPOINTS = (1, 3, 6, 7, 14, 28)
_MAX_AMOUNT = 1e12


def _filter_charged_rentals(rentals: DataFrame) -> DataFrame:
    extra_cols = (
        "transaction_id",
        "vehicle_id",
        "pickup_location",
        "dropoff_location_id",
    )
    valid_rentals = select_positive_duration_rentals(
        rentals, "amount", "duration_s", "rental_date", also=extra_cols
    )
    return valid_rentals.filter(col("amount") > 0)


def _add_pricing_attributes(
    rentals: DataFrame, fleet: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join vehicle attributes and derive the columns used by the pricing features."""
    return lookup(rentals, fleet, ["vehicle_id"], hot=hot_keys).withColumns(
        {
            "log_hours": log1p(hours("duration_s")),
            "log_days": log(billed_days("duration_s")),
            "log_rate": log("rate"),
            "one_way": (col("pickup_location") != col("dropoff_location_id")).cast(
                "double"
            ),
            "season": dayofyear("rental_date") * (2 * math.pi / 365.25),
        }
    )


def _feature_columns() -> dict[str, Column]:
    log_rate = col("log_rate")
    one_way = col("one_way")
    features = [
        *(least("log_hours", lit(math.log1p(knot))) for knot in _HOUR_BREAKPOINTS),
        *(greatest("log_days", lit(math.log(knot))) for knot in _DAY_BREAKPOINTS),
        coalesce_zero(log_rate),
        log_rate.isNull(),
        coalesce_zero(one_way),
        # Interaction terms: a flat one-way fee is a smaller share of a more expensive rental.
        coalesce_zero(one_way * col("log_hours")),
        coalesce_zero(one_way * log_rate),
        sin("season"),
        cos("season"),
    ]
    return {f"x{i}": feature for i, feature in enumerate(features)}


def rental_amount_model(
    rentals: DataFrame, vehicles: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the amount of each charged rental on or after ``cutoff``.

    Rate, duration, location and season have multiplicative effects, so the model is log-linear.
    This also keeps order-of-magnitude typos from dominating, and trains in a single pass.
    Falls back to the list price when there is no training data.
    """
    fleet = get_latest_records(vehicles, "vehicle_id").select(
        "vehicle_id",
        "vehicle_type",
        parse_amount("daily_rate").cast("double").alias("rate"),
    )
    is_past = col("rental_date") < cutoff
    past_rentals = _filter_charged_rentals(rentals).filter(is_past)
    hot_keys = find_hot_keys(rentals, "vehicle_id")
    holdout = _add_pricing_attributes(
        _filter_charged_rentals(rentals.filter(~is_past)), fleet, hot_keys
    )

    if past_rentals.isEmpty():
        predicted = greatest(col("rate") * billed_days("duration_s"), lit(0.0))
    else:
        features = _feature_columns()
        hasher = FeatureHasher(
            inputCols=_CATEGORICAL_COLUMNS, outputCol="kinds", numFeatures=512
        )
        stages = [
            hasher.setCategoricalCols(_CATEGORICAL_COLUMNS),
            VectorAssembler(inputCols=[*features, "kinds"], outputCol="features"),
            GeneralizedLinearRegression(regParam=1e-3),
        ]
        training = _add_pricing_attributes(past_rentals, fleet, hot_keys).withColumn(
            "label", log("amount")
        )
        model = Pipeline(stages=stages).fit(training.withColumns(features))
        holdout = model.transform(holdout.withColumns(features))
        predicted = least(exp("prediction"), lit(_MAX_AMOUNT))
    return holdout.select(
        "transaction_id",
        "vehicle_id",
        timestamp_seconds("start_s").alias("start_time"),
        col("amount").cast("double").alias("actual_amount"),
        predicted.alias("predicted_amount"),
    )
