"""Query entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write data use a new directory under ``spark.checkpoint.dir`` and register their
tables as session-scoped views, so published tables are never modified.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.datasets import RENTALS
from fleetledger.jobs.marts import Mart, build_marts, read_inputs
from fleetledger.plans.facts import parse_rentals
from fleetledger.sources.uploads import read_uploads
from fleetledger.sources.workspace import create_output_folder


def read_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rentals in ``data_dir`` and parse them into typed columns."""
    return parse_rentals(read_uploads(spark, data_dir, RENTALS))


def compute_mart(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    """Compute a mart without writing it to storage."""
    return mart.compute(*read_inputs(spark, data_dir, [mart]))


def stage_marts(spark: SparkSession, data_dir: str, *marts: Mart) -> str:
    """Write marts to a new directory, register them as temporary views and return the path."""
    output_dir = create_output_folder(spark)
    build_marts(spark, data_dir, output_dir, marts)
    for mart in marts:
        mart.table.register_view(spark, output_dir)
    return output_dir
