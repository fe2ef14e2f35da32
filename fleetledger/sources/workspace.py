"""Runtime helpers for intermediate data that survives executor loss, and for concurrent actions."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fleetledger.sources.storage import ScratchFolder, join

_COMPRESS_CACHE = "spark.sql.inMemoryColumnarStorage.compressed"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="fleetledger-"))
    return context.getCheckpointDir()


def create_output_folder(spark: SparkSession) -> str:
    """Create an output folder for a run that specifies none. It is deleted on application exit."""
    return ScratchFolder(spark, get_checkpoint_dir(spark)).path


def _write_and_reload(df: DataFrame, scratch: ScratchFolder) -> DataFrame:
    path = join(scratch.path, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` eagerly and truncate its lineage. The data is kept until application exit.

    A Parquet table is used rather than ``checkpoint()`` because downstream plans can then prune
    its columns and choose join strategies based on its actual size.
    """
    return _write_and_reload(
        df, ScratchFolder(df.sparkSession, get_checkpoint_dir(df.sparkSession))
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[ScratchFolder]:
    """Yield a temporary folder under the checkpoint directory, deleted when the block exits."""
    scratch = ScratchFolder(spark, get_checkpoint_dir(spark))
    try:
        yield scratch
    finally:
        scratch.discard()


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up after the block so streams leave no per-batch files."""
    with scratch_folder(df.sparkSession) as scratch:
        yield _write_and_reload(df, scratch)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse across actions. Lineage is kept, so lost blocks are recomputed."""
    # IDs rarely repeat within a cached batch, so compressing them only adds overhead.
    with session_setting(df.sparkSession, _COMPRESS_CACHE, "false"):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. A stream started in the block keeps the override."""
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Wait for all of them to finish, then return their results or raise the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
