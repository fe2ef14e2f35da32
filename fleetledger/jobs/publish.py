"""Jobs that publish row-level tables and summaries alongside the marts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from fleetledger.datasets import DATASETS, LOCATIONS, RENTALS, USERS, VEHICLES, Dataset
from fleetledger.functions.times import month_start
from fleetledger.jobs.marts import MEASURED_COLUMNS
from fleetledger.plans import accounts, estimates, facts, files, quality, repairs
from fleetledger.sources.storage import Folder
from fleetledger.sources.tables import StoredTable, even_files
from fleetledger.sources.uploads import find_source, read_uploads, read_whole_files
from fleetledger.sources.workspace import session_setting, run_concurrently

_IDS = "transaction_id string, user_id string, vehicle_id string"

NORMALIZED_RENTALS = StoredTable(
    "normalized_rentals",
    f"{_IDS}, pickup_location int, dropoff_location_id string, rental_start_time bigint, "
    "rental_end_time bigint, total_amount double, rental_duration_hours double, rental_date date",
)
ENRICHED_RENTALS = StoredTable(
    "enriched_rentals",
    f"{_IDS}, pickup_location int, dropoff_location_id int, rental_date date, "
    "rental_duration_hours double, total_amount double, vehicle_type string, make string, "
    "model string, user_city string, pickup_city string, pickup_state string, "
    "dropoff_city string, start_month date",
    partition_by="start_month",
    layout=even_files,
)
INGESTED_RENTALS = StoredTable(
    "ingested_rentals", f"file_path string, record_number bigint, {RENTALS.text_schema}"
)
REJECTED_FILES = StoredTable(
    "rejected_files", "file_path string, missing_columns string"
)
VALIDATED_RENTALS = StoredTable(
    "validated_rentals",
    f"{RENTALS.text_schema}, reasons string, status string",
    partition_by="status",
)
PROFILE_HISTORY = StoredTable(
    "user_profile_history",
    "user_id string, version_number int, first_name string, last_name string, email string, "
    "signup_date string, city string, valid_from timestamp, valid_to timestamp",
)
VEHICLE_SKETCHES = StoredTable(
    "vehicle_sketches",
    "pickup_location int, month_start date, rentals bigint, sketch binary",
)
REPAIRED_RENTALS = StoredTable(
    RENTALS.archive, f"{RENTALS.upload_schema}, repaired_columns string"
)
PUBLISHED_TABLES = (
    NORMALIZED_RENTALS,
    ENRICHED_RENTALS,
    INGESTED_RENTALS,
    REJECTED_FILES,
    VALIDATED_RENTALS,
    PROFILE_HISTORY,
    VEHICLE_SKETCHES,
)


def _read_dimensions(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    datasets = (VEHICLES, USERS, LOCATIONS)
    return [read_uploads(spark, input_dir, dataset) for dataset in datasets]


def normalize_rentals(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite the typed fact table. Only the amount, start time and end time are required."""
    uploads = read_uploads(spark, input_dir, RENTALS, MEASURED_COLUMNS)
    NORMALIZED_RENTALS.write(facts.normalized_rentals(uploads), output_dir)
    return NORMALIZED_RENTALS.read(spark, output_dir)


def enrich_rentals(
    spark: SparkSession, input_dir: str, output_dir: str, in_catalog: bool = True
) -> DataFrame:
    """Overwrite and register the denormalized rentals table, partitioned by start month.

    If ``in_catalog`` is false, ``enriched_rentals`` is registered as a session-scoped view.
    """
    rentals = facts.parse_rentals(read_uploads(spark, input_dir, RENTALS))
    wide_df = facts.enriched_rentals(rentals, *_read_dimensions(spark, input_dir))
    ENRICHED_RENTALS.write(
        wide_df.withColumn("start_month", month_start("rental_date")), output_dir
    )
    if in_catalog:
        ENRICHED_RENTALS.register(spark, output_dir)
    else:
        ENRICHED_RENTALS.register_view(spark, output_dir)
    return ENRICHED_RENTALS.read(spark, output_dir).drop("start_month")


def _write_rejected_files(raw_files: DataFrame, output_dir: str) -> None:
    rejected_files = files.check_headers(raw_files).filter(~col("accepted"))
    REJECTED_FILES.write(
        rejected_files.select("file_path", "missing_columns"), output_dir
    )


def ingest_rental_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Ingest the rental files that have a valid header, and record the rejected files."""
    raw_files = read_whole_files(spark, input_dir).filter(
        col("dataset") == RENTALS.name
    )
    records = files.parse_file_records(raw_files, RENTALS).drop("uploaded_at")
    run_concurrently(
        spark,
        partial(INGESTED_RENTALS.write, records, output_dir),
        partial(_write_rejected_files, raw_files, output_dir),
    )
    return INGESTED_RENTALS.read(spark, output_dir)


def archive_uploads(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Archive every dataset's files, in any header layout, as an input directory for other jobs.

    An existing archive may be the only copy of its uploads, so the job fails rather than overwrite
    it. Files missing required columns are recorded in ``rejected_files``.
    """
    raw_files = read_whole_files(spark, input_dir)

    def archive_dataset(dataset: Dataset) -> None:
        df = files.parse_file_records(raw_files, dataset).select(
            *dataset.columns, "uploaded_at"
        )
        StoredTable(dataset.archive, dataset.upload_schema).write(
            df, output_dir, replace=False
        )

    run_concurrently(
        spark, *(partial(archive_dataset, dataset) for dataset in DATASETS)
    )
    _write_rejected_files(raw_files, output_dir)


def quarantine_rentals(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Validate the rentals, write them partitioned by status, and return the quarantined rows.

    A single write produces both ``status=accepted`` and ``status=quarantined``, so together the
    partitions always contain exactly the input rows.
    """
    uploads = read_uploads(spark, input_dir, RENTALS)
    validated_df = quality.validate_rentals(
        uploads, *_read_dimensions(spark, input_dir)
    )
    status = when(isnull("reasons"), "accepted").otherwise("quarantined")
    # Allow more concurrent writers than partition values, or Spark sorts all rows by status.
    with session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "3"):
        VALIDATED_RENTALS.write(validated_df.withColumn("status", status), output_dir)
    stored_df = VALIDATED_RENTALS.read(spark, output_dir)
    return stored_df.filter(col("status") == "quarantined").drop("status")


def repair_rentals(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write all rentals to ``output_dir``, repaired where possible, and return them.

    The dimension tables are copied too, so any other job can use ``output_dir`` as its input. The
    raw input is not modified.
    """
    if Folder(spark, input_dir).path == Folder(spark, output_dir).path:
        raise ValueError("repaired rentals need another folder than the raw ones")
    dims = [
        VEHICLES,
        USERS,
        *([LOCATIONS] if find_source(spark, input_dir, LOCATIONS) else []),
    ]
    uploads = {
        dataset: read_uploads(spark, input_dir, dataset) for dataset in (RENTALS, *dims)
    }
    repaired_df = repairs.repaired_rentals(
        uploads[RENTALS], uploads[VEHICLES], uploads[USERS]
    )

    def copy_dataset(dataset: Dataset) -> None:
        StoredTable(dataset.archive, dataset.upload_schema).write(
            uploads[dataset], output_dir
        )

    run_concurrently(
        spark,
        partial(REPAIRED_RENTALS.write, repaired_df, output_dir),
        *(partial(copy_dataset, dataset) for dataset in dims),
    )
    return REPAIRED_RENTALS.read(spark, output_dir).drop("uploaded_at")


def store_profile_history(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite the user profile history table."""
    users = read_uploads(spark, input_dir, USERS)
    PROFILE_HISTORY.write(accounts.user_profile_history(users), output_dir)
    return PROFILE_HISTORY.read(spark, output_dir)


def store_vehicle_sketches(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite the sketches that estimate distinct vehicle counts for any locations and months."""
    rentals = facts.parse_rentals(read_uploads(spark, input_dir, RENTALS))
    VEHICLE_SKETCHES.write(estimates.vehicle_sketches(rentals), output_dir)
    return VEHICLE_SKETCHES.read(spark, output_dir)
