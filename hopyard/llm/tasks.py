"""Helpers for running NumPy and Arrow code in Spark tasks, in batches of bounded byte size."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from hopyard.session import new_scratch_path
from hopyard.sources.folders import qualify_path, write_bytes

BATCH_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = qualify_path(spark, f"{new_scratch_path(spark, package_dir.name)}.zip")
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def sanitise_text(text_col: str) -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[str], Column]:
    """Create a UDF that passes whole, non-null texts to ``func``, batched by byte size."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, stop in balanced_ranges(byte_lengths(texts), batch_bytes):
                yield func(texts[start:stop])

    udf = make_arrow_udf(spark, process_batches, return_type)
    return lambda text_col: udf(sanitise_text(text_col))


def make_arrow_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function type-hinted to map iterators of Arrow arrays."""
    ship_package(spark)
    return arrow_udf(func, return_type)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text."""
    return pc.binary_length(texts).to_numpy()


def balanced_ranges(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ranges totalling at most ``max_size``; an oversized item gets its own."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        limit = cumulative_sizes[start] - sizes[start] + max_size
        stop = max(int(np.searchsorted(cumulative_sizes, limit, "right")), start + 1)
        yield start, stop
        start = stop


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end of the last run."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key_col: str) -> Batches:
    """Yield one batch per key. The input batches must be sorted by ``key_col``."""
    pending_slices: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        keys = batch[key_col].to_numpy(zero_copy_only=False)
        bounds = run_bounds(keys)
        for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
            if pending_slices and keys[start] != current_key:
                yield pa.concat_batches(pending_slices)
                pending_slices = []
            current_key = keys[start]
            pending_slices.append(batch.slice(start, stop - start))
    if pending_slices:
        yield pa.concat_batches(pending_slices)
