"""Helpers for Spark sessions, configuration and plan size estimation."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

SMALL_BYTES_SETTING = "spark.catchment.smallTableBytes"
DEFAULT_SMALL_BYTES = 4 * 1024 * 1024

# Cached data is short-lived and mostly text, which the cache codecs cannot compress. Nothing downstream
# relies on its partitioning, so adaptive query execution (AQE) is allowed to change it.
_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Spark's minimum file split size, and the minimum input size that justifies a task for expensive per-row work.
_SPLIT_BYTES = 4 * 1024 * 1024
_HEAVY_TASK_BYTES = 256 * 1024

# Prevents concurrent jobs from mistaking each other's temporary overrides for user settings.
_SETTINGS_LOCK = RLock()


def build_session(
    app_name: str = "catchment",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str], override: bool = True
) -> Iterator[None]:
    """Temporarily apply SQL settings. If `override` is false, values set by the user are preserved.

    A lock is held until the block exits, so keep it short.
    """
    with _SETTINGS_LOCK:
        previous = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                if override or previous[key] is None:
                    spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the block exits. Lineage is preserved, so losing an executor only causes recomputation."""
    with session_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def in_parallel(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, waiting for all of them before raising the first failure."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(
        min(len(actions), max(16, spark.sparkContext.defaultParallelism // 8))
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def alongside(spark: SparkSession, *actions: Callable[[], object]) -> Iterator[None]:
    """Run Spark actions in background threads and wait for them when the block exits."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield
    for future in futures:
        future.result()


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Convert rows of Python values to an Arrow table using a Spark DDL schema."""
    struct = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as settings, planned as a local relation of known size."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the files, caches and local relations that `rows` reads.

    Returns a very large value if the size of any input is unknown.
    """
    leaves = (
        rows.toDF(*rows.columns)._jdf.queryExecution().withCachedData().collectLeaves()
    )
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the inputs of `rows` are known to fit in a broadcast or a single task. Triggers no Spark job."""
    max_bytes = int(
        rows.sparkSession.conf.get(SMALL_BYTES_SETTING, str(DEFAULT_SMALL_BYTES))
    )
    return estimate_input_bytes(rows) <= max_bytes


def ensure_parallelism(rows: DataFrame, known_partitions: int = 1) -> DataFrame:
    """Repartition `rows` across the available cores before expensive per-row work.

    Skips the shuffle if the input size or `known_partitions` already implies enough parallelism.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(rows)
    num_tasks = min(num_cores, input_bytes // _HEAVY_TASK_BYTES)
    if num_tasks < 2 * max(known_partitions, input_bytes // _SPLIT_BYTES + 1):
        return rows
    # Hash partitioning on IDs and timestamps is as even as round-robin, and avoids the sort round-robin requires.
    hash_cols = [
        rows[index]
        for index, (_, dtype) in enumerate(rows.dtypes)
        if dtype in ("bigint", "timestamp")
    ]
    return rows.repartition(num_tasks, *hash_cols)
