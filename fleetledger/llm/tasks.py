"""Helpers for running Python on executors: size-limited Arrow batches and file distribution."""

import ctypes
import hashlib
import io
import os
import platform
import threading
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

import fleetledger
from fleetledger.sources.storage import ScratchFolder, join
from fleetledger.sources.workspace import get_checkpoint_dir

MEGABYTE = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * MEGABYTE
_DISTRIBUTION_LOCK = threading.Lock()


def distribute_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute a small file to every executor and return its name for ``SparkFiles.get``.

    The name is content-addressed, so each file is sent once and tasks can cache it by name.
    A ``.zip`` file is also added to the executors' import path.
    """
    sc = spark.sparkContext
    name = f"fleetledger-{hashlib.sha256(content).hexdigest()[:24]}{suffix}"
    with _DISTRIBUTION_LOCK:
        if not any(path.endswith(name) for path in sc.listFiles):
            folder = ScratchFolder(spark, get_checkpoint_dir(spark))
            folder.write_bytes(name, content)
            add_file = sc.addPyFile if suffix == ".zip" else sc.addFile
            add_file(join(folder.path, name))
    return name


@cache
def _build_library_archive() -> bytes:
    package_dir = Path(fleetledger.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in sorted(package_dir.rglob("*.py")):
            entry = zipfile.ZipInfo(path.relative_to(package_dir.parent).as_posix())
            archive.writestr(entry, path.read_bytes())
    return buffer.getvalue()


def _prepare_executors(spark: SparkSession) -> None:
    """Distribute this library unless it was submitted as an archive, and cap the Arrow batch size.

    An executor holds several off-heap copies of each running task's batch, and Spark's default
    allows batches of up to 64 MB. A limit already set on the session is preserved.
    """
    if os.path.isfile(fleetledger.__file__):
        distribute_file(spark, _build_library_archive(), ".zip")
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _release_memory() -> None:
    """Return freed memory to the OS, so reused workers do not retain each stage's peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _iter_slices(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    if len(values) > 1 and values.nbytes > max_bytes:
        mid = len(values) // 2
        yield from _iter_slices(values[:mid], max_bytes)
        yield from _iter_slices(values[mid:], max_bytes)
    else:
        yield values


def map_batches(
    func: Callable[[pa.Array], pa.Array],
    col: Column,
    return_type: str,
    max_bytes: int = MEGABYTE,
) -> Column:
    """Apply ``func`` to ``col`` in Arrow slices of at most ``max_bytes``, or of a single value."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _iter_slices(batch, max_bytes))
        _release_memory()

    _prepare_executors(SparkSession.active())
    return arrow_udf(apply, return_type)(col)


def map_values(func: Callable[[Any], Any], col: Column, return_type: str) -> Column:
    """Apply ``func`` to each value in ``col``. ``return_type`` is the SQL type of its result."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batch: pa.Array) -> pa.Array:
        return pa.array([func(value) for value in batch.to_pylist()], arrow_type)

    return map_batches(apply, col, return_type)


def map_groups(
    func: Callable[[pa.Table], pa.Table], groups: GroupedData, schema: StructType
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding group size."""

    def apply(group: pa.Table) -> pa.Table:
        result = func(group).select(schema.names)
        if group.nbytes > MEGABYTE:
            _release_memory()
        return result

    _prepare_executors(SparkSession.active())
    return groups.applyInArrow(apply, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_binary_groups(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate consecutive binary values into groups sized by ``counts``, without copying."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        values.offset + lengths_to_offsets(counts)
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(bounds), data]
    )
