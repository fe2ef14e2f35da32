"""Jobs that rebuild the stored marts from the uploads."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetledger.datasets import LOCATIONS, RENTALS, USERS, VEHICLES, Dataset
from fleetledger.plans import marts as plans
from fleetledger.plans.facts import parse_rentals
from fleetledger.sources.tables import StoredTable, file_per_folder
from fleetledger.sources.uploads import read_uploads
from fleetledger.sources.workspace import run_concurrently, staged

log = logging.getLogger(__name__)

MEASURED_COLUMNS = ("rental_start_time", "rental_end_time", "total_amount")


@dataclass(frozen=True)
class Mart:
    """An output table and the transformation that builds it from rentals and ``dimensions``.

    ``rental_keys`` lists the rental columns required in addition to the timestamps and amount.
    ``measures`` lists the parsed columns that the transformation reads.
    """

    table: StoredTable
    plan: Callable[..., DataFrame]
    rental_keys: tuple[str, ...]
    measures: tuple[str, ...]
    dimensions: tuple[Dataset, ...] = ()

    def compute(
        self, rentals: DataFrame, dimensions: Mapping[Dataset, DataFrame]
    ) -> DataFrame:
        return self.plan(rentals, *(dimensions[dataset] for dataset in self.dimensions))


# Analysts' saved queries depend on these directory, table and column names.
LOCATION_MART = Mart(
    StoredTable(
        "vehicle_location_metrics",
        "pickup_location int, location_name string, city string, state string, "
        "vehicle_type string, total_revenue double, total_transactions bigint, "
        "avg_transaction double, max_transaction double, min_transaction double, "
        "unique_vehicles_used bigint, avg_rental_duration_hours double, total_rental_hours double",
        names=("vlm_vehicle_location_metrics",),
    ),
    plans.vehicle_location_metrics,
    rental_keys=("vehicle_id", "pickup_location"),
    measures=("amount", "duration_s"),
    dimensions=(VEHICLES, LOCATIONS),
)
USER_MART = Mart(
    StoredTable(
        "user_metrics",
        "user_id string, first_name string, last_name string, email string, "
        "total_transactions bigint, total_spent double, avg_transaction_value double, "
        "max_transaction double, min_transaction double, total_rental_hours double",
        names=("user_user_metrics", "user_transaction_metrics"),
    ),
    plans.user_metrics,
    rental_keys=("user_id",),
    measures=("amount", "duration_s"),
    dimensions=(USERS,),
)
DAILY_MART = Mart(
    StoredTable(
        "daily_metrics",
        "rental_date date, daily_transaction_count bigint, daily_revenue double",
        names=("daily_daily_metrics",),
    ),
    plans.daily_metrics,
    rental_keys=("user_id",),
    measures=("amount", "rental_date"),
    dimensions=(USERS,),
)
CITY_MART = Mart(
    StoredTable(
        "city_vehicle_metrics",
        "pickup_location_id int, city string, vehicle_type string, total_revenue double, "
        "total_transactions bigint, avg_transaction double, max_transaction double, "
        "min_transaction double",
        names=("vehicle_location_metrics",),
        partition_by="city",
        layout=file_per_folder,
        free_text=True,
    ),
    plans.city_vehicle_metrics,
    rental_keys=("transaction_id", "vehicle_id", "pickup_location"),
    measures=("amount", "duration_s"),
    dimensions=(VEHICLES, LOCATIONS),
)
SITE_MART = Mart(
    StoredTable(
        "location_metrics",
        "pickup_location int, total_revenue double, total_transactions bigint, "
        "avg_transaction double, max_transaction double, min_transaction double, "
        "unique_vehicles_used bigint, avg_rental_days double, total_rental_days bigint",
    ),
    plans.location_metrics,
    rental_keys=("vehicle_id", "pickup_location"),
    measures=("amount", "duration_s", "start_s", "end_s"),
)
DURATION_MART = Mart(
    StoredTable(
        "vehicle_type_duration",
        "vehicle_type string, avg_rental_duration_hours double, total_rental_hours double",
    ),
    plans.vehicle_type_duration,
    rental_keys=("vehicle_id",),
    measures=("amount", "duration_s"),
    dimensions=(VEHICLES,),
)
CORE_MARTS = (LOCATION_MART, USER_MART, DAILY_MART)
ALL_MARTS = (*CORE_MARTS, CITY_MART, SITE_MART, DURATION_MART)


def read_inputs(
    spark: SparkSession, input_dir: str, marts: Sequence[Mart]
) -> tuple[DataFrame, dict[Dataset, DataFrame]]:
    """Return the parsed rentals and dimension tables for ``marts``, validating required columns."""
    keys = sorted({key for mart in marts for key in mart.rental_keys})
    dimension_datasets = dict.fromkeys(
        dataset for mart in marts for dataset in mart.dimensions
    )
    read = partial(read_uploads, spark, input_dir)
    uploads, *dimensions = run_concurrently(
        spark,
        partial(read, RENTALS, [*keys, *MEASURED_COLUMNS]),
        *(partial(read, dataset) for dataset in dimension_datasets),
    )
    measures = sorted({"amount"}.union(*(mart.measures for mart in marts)))
    rentals = parse_rentals(uploads).select(*keys, *measures)
    return rentals, dict(zip(dimension_datasets, dimensions, strict=True))


def build_marts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    marts: Sequence[Mart],
    replace: bool = True,
    on_stored: Callable[[Mart], None] | None = None,
) -> None:
    """Build ``marts`` concurrently, calling ``on_stored`` with each one after it is written.

    All inputs are validated before the first write. When building multiple marts, rentals are
    parsed once and the required columns are staged as Parquet in the shared directory.
    """
    rentals, dimensions = read_inputs(spark, input_dir, marts)

    def write_mart(mart: Mart, rentals: DataFrame) -> None:
        mart.table.write(mart.compute(rentals, dimensions), output_dir, replace)
        log.info("stored %s in %s", mart.table.folder, output_dir)
        if on_stored:
            on_stored(mart)

    with staged(rentals) if len(marts) > 1 else nullcontext(rentals) as shared_rentals:
        run_concurrently(
            spark, *(partial(write_mart, mart, shared_rentals) for mart in marts)
        )


def location_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Rebuild the mart of metrics by pickup location and vehicle type."""
    build_marts(spark, input_dir, output_dir, [LOCATION_MART])
    return LOCATION_MART.table.read(spark, output_dir)


def user_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Rebuild the daily and user marts, and return the user mart."""
    build_marts(spark, input_dir, output_dir, [DAILY_MART, USER_MART])
    return USER_MART.table.read(spark, output_dir)


def daily_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Rebuild only the daily mart."""
    build_marts(spark, input_dir, output_dir, [DAILY_MART])
    return DAILY_MART.table.read(spark, output_dir)


def city_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the city mart partitioned by city; fail if its directory already exists."""
    build_marts(spark, input_dir, output_dir, [CITY_MART], replace=False)
    return CITY_MART.table.read(spark, output_dir)


def site_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Rebuild the vehicle type duration and location metrics marts, and return the latter."""
    build_marts(spark, input_dir, output_dir, [DURATION_MART, SITE_MART])
    return SITE_MART.table.read(spark, output_dir)
