"""Standard reports. Each runs against a newly staged mart and saves its result alongside it."""

from functools import partial, reduce
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetledger.jobs.marts import CORE_MARTS
from fleetledger.jobs.reports import REPORTS, run_report, run_sql, run_sql_script
from fleetledger.queries import stage_marts

MART_OVERVIEW_SQL = """
WITH figures AS (
    SELECT 'state' AS breakdown, state AS label, total_transactions AS rentals,
           total_revenue AS revenue
    FROM vlm_vehicle_location_metrics
    UNION ALL
    SELECT 'renters', if(total_transactions > 1, 'returning', 'one-time'), total_transactions,
           total_spent
    FROM user_user_metrics
    UNION ALL
    SELECT 'year', CAST(year(rental_date) AS STRING), daily_transaction_count, daily_revenue
    FROM daily_daily_metrics
)
SELECT breakdown, label, CAST(sum(rentals) AS BIGINT) AS rentals,
       CAST(sum(CAST(revenue AS DECIMAL(38, 6))) AS DOUBLE) AS revenue
FROM figures
GROUP BY breakdown, label
"""

_STANDARD_COLUMNS = """
    statement_number pickup_location location_name city state vehicle_type user_id first_name
    last_name rental_date total_revenue total_transactions total_rental_hours total_spent
    daily_transaction_count daily_revenue
""".split()


def _stage_and_run_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return run_report(spark, name, stage_marts(spark, data_dir, REPORTS[name].mart))


def top_revenue_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pickup locations by revenue, with their labels."""
    return _stage_and_run_report(spark, data_dir, "top_revenue_locations")


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pickup locations by revenue, grouped by location key only."""
    return _stage_and_run_report(spark, data_dir, "revenue_summary")


def top_vehicle_type_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most rented vehicle type at each pickup location."""
    return _stage_and_run_report(spark, data_dir, "top_vehicle_type_per_location")


def top_rental_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five (location, vehicle type) pairs by rental hours."""
    return _stage_and_run_report(spark, data_dir, "top_rental_hours")


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five user profiles by rental count."""
    return _stage_and_run_report(spark, data_dir, "most_active_users")


def top_spending_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five user profiles by total spend."""
    return _stage_and_run_report(spark, data_dir, "top_spending_users")


def top_spenders_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten user IDs by total spend."""
    return _stage_and_run_report(spark, data_dir, "top_spenders_by_id")


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rental counts and revenue."""
    return _stage_and_run_report(spark, data_dir, "daily_trend")


def peak_revenue_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day with the highest revenue."""
    return _stage_and_run_report(spark, data_dir, "peak_revenue_day")


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue per city."""
    return _stage_and_run_report(spark, data_dir, "revenue_by_city")


def top_revenue_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by revenue."""
    return _stage_and_run_report(spark, data_dir, "top_revenue_cities")


def most_rented_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle type rented at the most locations."""
    return _stage_and_run_report(spark, data_dir, "most_rented_vehicle_type")


def sql_over_marts(
    spark: SparkSession, data_dir: str, statement: str = MART_OVERVIEW_SQL
) -> DataFrame:
    """Run ad hoc SQL against the three core marts. Defaults to an overview of their totals."""
    return run_sql(
        spark, statement, stage_marts(spark, data_dir, *CORE_MARTS), "ad_hoc"
    )


def standard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``standard_reports.sql`` and union its saved results into one DataFrame.

    Each row is tagged with its ``statement_number``. Columns missing from a result are null.
    """
    script = files("fleetledger.queries").joinpath("standard_reports.sql").read_text()
    results = run_sql_script(
        spark, script, stage_marts(spark, data_dir, *CORE_MARTS), "standard"
    )
    numbered = (
        df.withColumn("statement_number", lit(n)) for n, df in enumerate(results, 1)
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), numbered
    )
    return combined.select(*_STANDARD_COLUMNS)
