"""Tables updated incrementally from new uploads.

``apply`` takes a batch name, the batch's rentals from ``read_uploads``, and a full snapshot of
each dataset in the job's ``dimensions``. Batches may arrive in any order. ``apply`` is idempotent:
reapplying a batch name is a no-op, even if the run that applied it was interrupted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from fleetledger.datasets import RENTALS, USERS
from fleetledger.functions.exact import TOTAL_TYPE
from fleetledger.operators.totals import TOTALS_SCHEMA, merge_totals
from fleetledger.operators.versions import get_latest_records
from fleetledger.plans import marts
from fleetledger.plans.facts import parse_rentals
from fleetledger.sources.merge_table import (
    NUM_BUCKETS,
    Batch,
    MergeTable,
    partition_by_hash,
    partition_by_period,
)
from fleetledger.sources.storage import join
from fleetledger.sources.workspace import run_concurrently

_ID_RANGES = 10_000


def quarantine_table(spark: SparkSession, path: str) -> MergeTable:
    """Return a table that stores quarantined rentals exactly as uploaded."""
    return MergeTable(
        spark,
        path,
        RENTALS.upload_schema,
        partition_by_period("unix_seconds(uploaded_at)"),
    )


class LatestRentals:
    """Upsert the latest version of each transaction, handling corrections and duplicates.

    Each batch writes only its own transactions, which supersede older versions on read. IDs are
    sequential, so the table is range-partitioned by ID and only recent partitions need compaction.
    Set ``ids_per_partition`` to roughly one day's volume. Partition numbers wrap around after
    10,000 ranges, and IDs without a numeric suffix are hash-partitioned.
    """

    name = "latest_rentals"
    dimensions = ()

    def __init__(
        self, spark: SparkSession, output_dir: str, ids_per_partition: int = 100_000
    ):
        numeric_id = r"try_cast(regexp_extract(transaction_id, '([0-9]+)$') AS bigint)"
        id_range = f"pmod({numeric_id} div {ids_per_partition}, {_ID_RANGES})"
        self.table = MergeTable(
            spark,
            join(output_dir, self.name),
            RENTALS.upload_schema,
            f"coalesce({id_range}, {partition_by_hash('transaction_id', NUM_BUCKETS)})",
            self._latest,
            ["transaction_id"],
        )
        self.without_id = quarantine_table(
            spark, join(output_dir, "rentals_without_id")
        )

    @staticmethod
    def _latest(uploads: DataFrame) -> DataFrame:
        return get_latest_records(uploads, "transaction_id")

    def apply(self, batch: str, uploads: DataFrame) -> None:
        run_concurrently(
            uploads.sparkSession,
            lambda: self.table.merge(Batch(batch), self._latest(uploads)),
            lambda: self.without_id.merge(
                Batch(batch), uploads.filter(isnull("transaction_id"))
            ),
        )

    def result(self) -> DataFrame:
        return self.table.read()


class DailyMetrics:
    """Incremental daily mart that also tracks the latest upload time for each date.

    Late-arriving rentals are attributed to their start date.
    """

    name = "incremental_daily_metrics"
    dimensions = (USERS,)

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = MergeTable(
            spark,
            join(output_dir, self.name),
            f"rental_date date, daily_transaction_count bigint, daily_revenue {TOTAL_TYPE}, "
            "last_uploaded_at timestamp",
            combine=self._add_up,
            max_layers=1,
        )

    @staticmethod
    def _add_up(daily_totals: DataFrame) -> DataFrame:
        return daily_totals.groupBy("rental_date").agg(
            F.sum("daily_transaction_count").alias("daily_transaction_count"),
            F.sum("daily_revenue").alias("daily_revenue"),
            F.max("last_uploaded_at").alias("last_uploaded_at"),
        )

    def apply(self, batch: str, uploads: DataFrame, users: DataFrame) -> None:
        totals = marts.daily_totals(parse_rentals(uploads), users, "uploaded_at")
        self.table.merge(
            Batch(batch), totals.withColumnRenamed("uploaded_at", "last_uploaded_at")
        )

    def result(self) -> DataFrame:
        return marts.select_daily_metrics(self.table.read())


class UserMetrics:
    """Incremental user mart, stored as exact totals so averages and rounding match a full rebuild.

    A nightly batch touches few users, but they are spread across all partitions. Their totals are
    therefore written as a delta layer and merged on read for those users only. The mart is
    compacted once every ``max_layers`` batches rather than rewritten every night.
    """

    name = "incremental_user_metrics"
    dimensions = (USERS,)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        max_layers: int = 32,
        buckets: int = NUM_BUCKETS,
    ):
        self.table = MergeTable(
            spark,
            join(output_dir, self.name),
            ", ".join(
                [*(f"{name} string" for name in marts.PROFILE_COLUMNS), TOTALS_SCHEMA]
            ),
            partition_by_hash("user_id", buckets),
            lambda totals: merge_totals(totals, marts.PROFILE_COLUMNS),
            ["user_id"],
            max_layers,
        )

    def apply(self, batch: str, uploads: DataFrame, users: DataFrame) -> None:
        self.table.merge(Batch(batch), marts.user_totals(parse_rentals(uploads), users))

    def result(self) -> DataFrame:
        return marts.select_user_metrics(self.table.read())
