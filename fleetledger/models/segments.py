"""User segmentation by rental behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, log, stddev_pop

from fleetledger.functions.exact import safe_divide
from fleetledger.functions.times import hours
from fleetledger.operators.totals import aggregate_rentals
from fleetledger.plans.facts import select_positive_duration_rentals
from fleetledger.sources.workspace import materialize

_FEATURE_COLUMNS = ("rentals", "avg_amount", "avg_hours")
# A smaller standard deviation is rounding noise, which scaling must not amplify.
_MIN_STDDEV = 1e-12


def user_segments(rentals: DataFrame, segments: int = 5, seed: int = 1) -> DataFrame:
    """Cluster users by rental count, average amount and average duration.

    All three are heavy-tailed, so they are log-transformed and standardised before k-means.
    """
    charged_rentals = select_positive_duration_rentals(
        rentals, "user_id", "amount", "duration_s"
    ).filter(F.col("amount") > 0)
    user_metrics = materialize(
        aggregate_rentals(charged_rentals, ["user_id"]).select(
            "user_id",
            "rentals",
            safe_divide("revenue", "rentals").alias("avg_amount"),
            safe_divide(hours("rented_s"), "rentals").alias("avg_hours"),
        )
    )
    log_features = [log(name) for name in _FEATURE_COLUMNS]
    moments = user_metrics.agg(
        *(array(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    scaled_features = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_features, moments, strict=True)
        if stddev is not None and stddev > _MIN_STDDEV
    ]
    if not scaled_features:
        return user_metrics.withColumn("segment", lit(0))
    user_features = user_metrics.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    k_means = KMeans(
        k=segments, seed=seed, maxIter=100, tol=5e-3, predictionCol="segment"
    )
    return k_means.fit(user_features).transform(user_features).drop("features")
