"""Model predictions, backtested by default on the last four weeks or last quarter of 2024."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetledger.datasets import VEHICLES
from fleetledger.models import forecast, preferences, pricing, retention
from fleetledger.queries import read_rentals
from fleetledger.sources.uploads import read_uploads

LAST_FOUR_WEEKS = date(2024, 12, 4)
LAST_QUARTER = date(2024, 10, 1)


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_FOUR_WEEKS
) -> DataFrame:
    """Return a four-week revenue forecast alongside actuals."""
    return forecast.daily_revenue_forecast(read_rentals(spark, data_dir), cutoff)


def location_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_FOUR_WEEKS
) -> DataFrame:
    """Return a four-week pickup forecast per location alongside actuals."""
    return forecast.location_demand_forecast(read_rentals(spark, data_dir), cutoff)


def rental_amount_model(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Return the predicted and actual amount for each rental."""
    vehicles = read_uploads(spark, data_dir, VEHICLES)
    return pricing.rental_amount_model(read_rentals(spark, data_dir), vehicles, cutoff)


def user_return_model(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Predict each renter's probability of renting again in the next quarter."""
    return retention.user_return_model(read_rentals(spark, data_dir), cutoff)


def vehicle_type_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Return each renter's recommended vehicle type and the type they actually rented next."""
    vehicles = read_uploads(spark, data_dir, VEHICLES)
    return preferences.vehicle_type_recommendations(
        read_rentals(spark, data_dir), vehicles, cutoff
    )
