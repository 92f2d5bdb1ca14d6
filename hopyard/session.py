"""The Spark session, and the shared scratch space in which jobs cut their lineage."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

_COALESCE_CACHE_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python line behind every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The folder of each scratch table that this process wrote. No other folder is ever discarded.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_job_scratch_tables: ContextVar[list[DataFrame]] = ContextVar("tables_of_job")


def build_session(
    app_name: str = "hopyard",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """A session in UTC without the web UI. Sizing is left to ``spark-submit`` and ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings for the length of a block, except those that the session's owner has set."""
    unset = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset:
            spark.conf.unset(key)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Keep a DataFrame in the executors' cache for the length of a block."""
    # Otherwise even a tiny DataFrame is cached in as many parts as the session has shuffle tasks.
    with session_defaults(df.sparkSession, {_COALESCE_CACHE_CONF: "true"}):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """The number of tasks for a shuffle that adaptive execution will not resize.

    That is the session's setting, except that Spark's default of 200 is too many for one machine.
    """
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_CONF, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to occupy every core. A large one is not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """A few literal rows as a relation whose size Spark knows; no Python worker is involved."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system and path objects for ``path``; PySpark has no wrapper for them."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path in the folder that the cluster shares, as named by ``spark.checkpoint.dir``."""
    return f"{_scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def _scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    if configured:
        return configured
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    folder = tempfile.TemporaryDirectory(prefix="hopyard-", ignore_cleanup_errors=True)
    atexit.register(folder.cleanup)
    context.setCheckpointDir(folder.name)
    return context.getCheckpointDir()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into a scratch table, which outlives any executor, and read it back."""
    path = new_scratch_path(df.sparkSession, label)
    # Otherwise the shuffle files behind the table stay until some later garbage collection.
    with session_defaults(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    _job_scratch_tables.get([]).append(table)
    return table


def materialize_with_metrics(
    df: DataFrame, label: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """As :func:`materialize`, and return the named aggregates, taken during the same pass."""
    observation = Observation()
    measured = df.observe(
        observation, *(value.alias(name) for name, value in measures.items())
    )
    return materialize(measured, label), observation.get


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Remove scratch tables that :func:`materialize` returned. Any other DataFrame is ignored."""
    for table in tables:
        if table in _folders:
            file_system, location = get_hadoop_path(
                table.sparkSession, _folders.pop(table)
            )
            file_system.delete(location, True)


def frees_scratch[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Store the result of a job with several passes, and remove its other scratch tables."""

    @wraps(job)
    def run(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        made: list[DataFrame] = []
        outer = _job_scratch_tables.set(made)
        try:
            result = job(*args, **kwargs)
            if result not in made:
                result = materialize(result, job.__name__.strip("_"))
            made.remove(result)
        finally:
            _job_scratch_tables.reset(outer)
            drop_scratch_tables(*made)
        _job_scratch_tables.get([]).append(result)
        return result

    return run
