"""User retention prediction."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    struct,
    when,
)

from fleetledger.plans.facts import select_non_null_rentals
from fleetledger.sources.workspace import cached, materialize

_LOOKBACK_DAYS = (30, 90, 180, 365)


def _activity_before(as_of: int) -> Column:
    """Aggregate a user's activity before day ``as_of``, or return null if there is none."""
    age = when(col("day") < as_of, as_of - col("day"))
    summary = struct(
        count(age).alias("rentals"),
        F.min(age).alias("recency"),
        F.max(age).alias("tenure"),
        *(count_if(age <= days).alias(f"last_{days}") for days in _LOOKBACK_DAYS),
    )
    return when(count(age) > 0, summary)


def _with_features(users: DataFrame, history: Column) -> DataFrame:
    rentals = history["rentals"]
    recency = history["recency"]
    tenure = history["tenure"]
    # Rentals expected since the last one, at the user's historical rental frequency.
    expected_rentals = recency * rentals / (tenure - recency + _LOOKBACK_DAYS[0])
    values = [
        rentals,
        recency,
        tenure,
        expected_rentals,
        *(history[f"last_{n}"] for n in _LOOKBACK_DAYS),
    ]
    features = {f"x{i}": log1p(value) for i, value in enumerate(values)}
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(users.withColumns(features))


def user_return_model(
    rentals: DataFrame, cutoff: date, horizon_days: int = 92
) -> DataFrame:
    """Predict each past renter's probability of renting within ``horizon_days`` from ``cutoff``.

    Trains a logistic regression on features as of one horizon earlier, where the labels are known.
    Without both classes in the training data, every user gets the smoothed base rate instead.
    """
    day = col("day")
    users = materialize(
        select_non_null_rentals(rentals, "user_id", "rental_date")
        .withColumn("day", datediff("rental_date", lit(cutoff)))
        .groupBy("user_id")
        .agg(
            _activity_before(0).alias("now"),
            _activity_before(-horizon_days).alias("earlier"),
            bool_or(day.between(0, horizon_days - 1)).alias("rented_again"),
        )
        .dropna(subset=["now"])
    )
    label = (col("now.recency") <= horizon_days).cast("double").alias("label")
    examples = _with_features(users.dropna(subset=["earlier"]), col("earlier"))
    with cached(examples.select("features", label)) as training:
        num_examples, num_positive = training.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if 0 < num_positive < num_examples:
            regression = GeneralizedLinearRegression(
                family="binomial", regParam=1e-3, tol=1e-4
            )
            scored = regression.fit(training).transform(
                _with_features(users, col("now"))
            )
        else:
            scored = users.withColumn(
                "prediction", lit((num_positive + 1) / (num_examples + 2))
            )
    return scored.select(
        "user_id",
        col("now.rentals").alias("past_rentals"),
        col("now.recency").alias("recency_days"),
        "rented_again",
        col("prediction").alias("return_probability"),
    )
