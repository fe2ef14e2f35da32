"""Daily forecasts of revenue and of demand per location."""

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    date_add,
    datediff,
    exp,
    explode,
    expr,
    least,
    lit,
    median,
    nullif,
    pmod,
    posexplode,
    sequence,
    shiftright,
    signum,
    sin,
    sqrt,
    struct,
    tanh,
    when,
)

from fleetledger.functions.exact import coalesce_zero
from fleetledger.operators.running import over_following, add_sliced_running_aggregates
from fleetledger.plans.facts import select_non_null_rentals
from fleetledger.sources.workspace import materialize, staged

BASELINE_DAYS = 28

_DAYS_PER_YEAR = 365.25
_RECENT_DAYS = 56
# The loss is quadratic up to this multiple of the error scale, and linear beyond it.
_HUBER_THRESHOLD = 4
_MIN_ERROR_SCALE = 0.05
_FIT_ITERATIONS = 8
# Days in a gap of this length get half weight. Longer gaps indicate a closure or a mistyped date.
_INACTIVITY_DAYS = 28
# Prior strength: a location's own pattern outweighs the network's after this many rentals.
_PRIOR_RENTALS = 40


def _daily_totals(rentals: DataFrame, cutoff: date, *keys: str) -> DataFrame:
    """Aggregate rental count and revenue by ``day``, which is negative before the cutoff."""
    return materialize(
        select_non_null_rentals(rentals, *keys, "rental_date", also=("amount",))
        .groupBy(*keys, datediff("rental_date", lit(cutoff)).alias("day"))
        .agg(
            count("*").alias("rentals"), coalesce_zero(F.sum("amount")).alias("revenue")
        )
    )


def _calendar_features() -> list[tuple[Column, float]]:
    """Return intercept, weekday, recent level, trend and seasonal features with their prior scales."""
    day = col("day")
    angle = day * (2 * math.pi / _DAYS_PER_YEAR)
    features = [
        (lit(1), 10.0),
        *((pmod(day, 7) == weekday, 0.3) for weekday in range(7)),
        (day >= -_RECENT_DAYS, 0.1),
        (5 * tanh(day / (5 * _DAYS_PER_YEAR)), 0.3),
        *(
            (fn(angle * harmonic), 0.3 / harmonic**2)
            for harmonic in (1, 2)
            for fn in (sin, cos)
        ),
    ]
    return [(feature.cast("double"), prior_scale) for feature, prior_scale in features]


def _build_daily_history(totals: DataFrame, measure: str) -> DataFrame:
    """Return a ``value`` and sample ``weight`` for every ``day`` from the first rental to the cutoff."""
    past_totals = totals.filter(col("day") < 0)
    active_days = past_totals.groupBy("day").agg(
        F.sum(measure).cast("double").alias("value")
    )
    with_next_day = add_sliced_running_aggregates(
        active_days, [], "day", shiftright("day", 10), next=over_following(F.min, "day")
    )
    gap_days = coalesce_zero("next") - col("day") - 1
    is_active = col("offset") == 0
    day = col("day") + col("offset")
    gap_weight = when(is_active, 1).otherwise(
        1 / (1 + (gap_days / _INACTIVITY_DAYS) ** 2)
    )
    return with_next_day.withColumn(
        "offset", explode(sequence(lit(0), gap_days))
    ).select(
        day.alias("day"),
        when(is_active, col("value")).otherwise(0).alias("value"),
        (gap_weight * F.pow(0.5, -day / _DAYS_PER_YEAR)).alias("weight"),
    )


def _network_forecast(totals: DataFrame, measure: str, horizon_days: int) -> DataFrame:
    """Return the ``forecast`` of a measure across all locations for each ``day`` of the horizon.

    Fits one quasi-Poisson regression with multiplicative weekday, seasonal and trend effects. Sample
    weights have a one-year half-life. A ridge penalty shrinks effects that a short history cannot
    identify, and Huber loss limits the influence of outliers such as mistyped amounts or bulk resends.
    """
    features, prior_scales = zip(*_calendar_features())
    with staged(
        _build_daily_history(totals, measure).withColumn("x", array(*features))
    ) as history:
        [scale] = history.agg(median(nullif(F.abs("value"), lit(0)))).first()
        coefs = (
            _fit_quasi_poisson(history, scale, np.array(prior_scales))
            if scale
            else np.zeros(len(features))
        )
    days = totals.sparkSession.range(horizon_days, numPartitions=1).selectExpr(
        "int(id) AS day"
    )
    forecast = (scale or 0.0) * _expected_value(coefs)
    return days.withColumn("x", array(*features)).select(
        "day", forecast.alias("forecast")
    )


def _expected_value(coefs: np.ndarray) -> Column:
    literals = ", ".join(f"{coef:.17e}" for coef in coefs)
    terms = f"zip_with(x, array({literals}), (feature, effect) -> feature * effect)"
    return exp(expr(f"aggregate({terms}, 0D, (total, term) -> total + term)"))


def _fit_quasi_poisson(
    history: DataFrame, scale: float, prior_scales: np.ndarray
) -> np.ndarray:
    """Fit values divided by ``scale`` using Fisher scoring. Spark aggregates the normal equations."""
    coefs = np.zeros(len(prior_scales))
    error_scale = 0.5
    weight, mean, feature, clipped_residual = map(
        col, ["weight", "mean", "feature", "pull"]
    )
    residual = (col("value") / scale - mean) / sqrt(mean)
    agg_exprs = [
        F.sum(weight * F.abs(clipped_residual)) / (F.sum(weight) + 1e-9),
        F.sum(weight * sqrt(mean) * clipped_residual * feature),
        *(
            F.sum(weight * mean * feature * col("x")[i])
            for i in range(len(prior_scales))
        ),
    ]
    for _ in range(_FIT_ITERATIONS):
        threshold = lit(_HUBER_THRESHOLD * error_scale)
        huber_gradient = signum(residual) * least(F.abs(residual), threshold)
        fitted = history.withColumn("mean", _expected_value(coefs)).withColumn(
            "pull", huber_gradient
        )
        by_feature = fitted.select("*", posexplode("x").alias("n", "feature")).groupBy(
            "n"
        )
        rows = np.array(sorted(by_feature.agg(*agg_exprs).collect()))
        error_scale = max(float(rows[0, 1]), _MIN_ERROR_SCALE)
        penalty = (error_scale / prior_scales) ** 2
        step = np.linalg.solve(
            rows[:, 3:] + np.diag(penalty), rows[:, 2] - penalty * coefs
        )
        coefs += step / max(1, np.abs(step).max())
    return coefs


def _sum_trailing_days(measure: str, days: int) -> Column:
    """Sum ``measure`` over the last ``days`` days before the cutoff."""
    return coalesce_zero(F.sum(when(col("day").between(-days, -1), col(measure)))).cast(
        "double"
    )


def daily_revenue_forecast(
    rentals: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily revenue starting at ``cutoff``, alongside actuals and a flat baseline."""
    totals = _daily_totals(rentals, cutoff)
    baseline = totals.agg(
        _sum_trailing_days("revenue", BASELINE_DAYS) / BASELINE_DAYS
    ).scalar()
    return (
        _network_forecast(totals, "revenue", horizon_days)
        .join(totals, "day", "left")
        .select(
            date_add(lit(cutoff), "day").alias("forecast_date"),
            coalesce_zero("revenue").cast("double").alias("actual_revenue"),
            baseline.alias("baseline_revenue"),
            col("forecast").alias("forecast_revenue"),
        )
    )


def location_demand_forecast(
    rentals: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily pickups per location, alongside actuals and a flat baseline.

    Most locations have too little data for their own model, so the network forecast is allocated
    top-down by each location's historical share, adjusted for recent level and weekly seasonality.
    """
    totals = _daily_totals(rentals, cutoff, "pickup_location")
    history = totals.filter(col("day") < 0)
    weekday = pmod("day", 7)
    weekday_totals = (
        coalesce_zero(F.sum(when(weekday == i, col("rentals")))) for i in range(7)
    )
    profile = struct(
        F.sum("rentals").alias("rentals"),
        _sum_trailing_days("rentals", _RECENT_DAYS).alias("recent"),
        array(*weekday_totals).alias("week"),
    )
    location, network = col("own"), col("network")
    share = location["rentals"] / network["rentals"]

    def smoothed_ratio(
        location_count: Column, network_count: Column, prior: float
    ) -> Column:
        return (location_count + prior) / (network_count * share + prior)

    forecast = (
        col("forecast")
        * share
        * smoothed_ratio(location["recent"], network["recent"], _PRIOR_RENTALS)
        * smoothed_ratio(
            location["week"][weekday], network["week"][weekday], _PRIOR_RENTALS / 7
        )
    )
    return (
        history.groupBy("pickup_location")
        .agg(
            profile.alias("own"),
            _sum_trailing_days("rentals", BASELINE_DAYS).alias("baseline"),
        )
        .withColumn("network", history.agg(profile).scalar())
        .withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .join(_network_forecast(totals, "rentals", horizon_days), "day")
        .join(totals, ["pickup_location", "day"], "left")
        .select(
            "pickup_location",
            date_add(lit(cutoff), "day").alias("forecast_date"),
            coalesce_zero("rentals").alias("actual_rentals"),
            (col("baseline") / BASELINE_DAYS).alias("baseline_rentals"),
            forecast.alias("forecast_rentals"),
        )
    )
