"""DataFrame execution helpers for materialization, caching, partition sizing and concurrent actions."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayline.session import (
    broadcast_threshold,
    file_system,
    hadoop_path,
    scratch_path,
    shuffle_partitions,
)

# An input below this size has so few Parquet row groups that its scan leaves most cores idle.
SMALL_INPUT_BYTES = 32 * 2**20

# Minimum compressed input size that justifies a separate parsing or encoding task.
MIN_TASK_BYTES = 128 * 2**10

# The optimizer reports an estimate above this threshold when the size is unknown.
UNKNOWN_BYTES = 2**50
MAX_TASKS = 20_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without running a job. Tends to overestimate."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark would automatically broadcast ``rows`` in a join."""
    return estimate_size_bytes(rows) <= broadcast_threshold(rows.sparkSession)


def is_small(rows: DataFrame) -> bool:
    """Return whether the input is small enough that Spark would process it in only a few tasks."""
    return estimate_size_bytes(rows) < SMALL_INPUT_BYTES


def estimate_task_count(rows: DataFrame, task_bytes: int) -> int:
    """Estimate the task count needed to process at most ``task_bytes`` per task and use every core."""
    spark = rows.sparkSession
    size_bytes = estimate_size_bytes(rows)
    if size_bytes >= UNKNOWN_BYTES:
        return shuffle_partitions(spark)
    return max(
        min(size_bytes // task_bytes + 1, MAX_TASKS),
        spark.sparkContext.defaultParallelism,
    )


def repartition_if_small(
    rows: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work. Large inputs are returned unchanged.

    A streaming DataFrame has no size estimate, so it is repartitioned only if ``sized_like`` provides one.
    """
    reference_df = rows if sized_like is None else sized_like
    if reference_df.isStreaming:
        return rows
    size_bytes = estimate_size_bytes(reference_df)
    num_partitions = min(
        size_bytes // MIN_TASK_BYTES, rows.sparkSession.sparkContext.defaultParallelism
    )
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < SMALL_INPUT_BYTES
        else rows
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared scratch directory and read them back, so they are computed only once.

    This truncates lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    return _write_and_read(rows, scratch_path(rows.sparkSession, "rows"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the staging directory when the context exits."""
    spark = rows.sparkSession
    staging_dir = scratch_path(spark, "staged")
    try:
        yield _write_and_read(rows, staging_dir)
    finally:
        file_system(spark, staging_dir).delete(hadoop_path(spark, staging_dir), True)


@contextmanager
def staging_area() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that keeps any number of DataFrames :func:`staged` until the context exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(staged(rows))


@contextmanager
def successive_states() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages each iteration's state and then deletes the previous one."""

    def stage_next_state(state: DataFrame) -> DataFrame:
        with stack.pop_all():
            return stack.enter_context(staged(state))

    with ExitStack() as stack:
        yield stage_next_state


def write_and_count(rows: DataFrame, path: str) -> int:
    """Write ``rows`` as Parquet to a new directory and return the row count observed during the write."""
    observation = Observation()
    rows.observe(observation, F.expr("count(*) AS rows")).write.parquet(path)
    return observation.get["rows"]


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Cached blocks are recomputed after executor loss."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job run log, via Arrow so that reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first error is raised, so no write is left running.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
