"""Utilities for running numpy code on the Arrow batches of a DataFrame."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import quayline
from quayline.llm.support.arrays import lengths_to_bounds, run_bounds
from quayline.session import file_system, hadoop_path, scratch_path

# Text is processed in chunks of this size so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 2**19

# Task output: an Arrow array, numpy array or list for each column in the output schema.
Columns = Mapping[str, Any]
Batches = Iterable[pa.RecordBatch]

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    build_batch = _prepare_batch_builder(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to small batches of complete texts. Columns that it does not return are passed through."""
    return map_batches(
        df,
        lambda batches: (
            {**columns_of(chunk), **func(chunk)} for chunk in split_batches(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that each group fits in memory."""
    build_batch = _prepare_batch_builder(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(build_batch(func(group))), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup by ``key`` and apply ``func`` to each cogroup. The caller must ensure that both sides fit in memory."""
    build_batch = _prepare_batch_builder(left_df.sparkSession, schema)
    cogrouped = left_df.groupBy(key).cogroup(right_df.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left, right: pa.table(build_batch(func(left, right))), schema
    )


def split_batches(
    batches: Batches, column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``size`` bytes of ``column``."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(run_bounds(cumulative_bytes // size)):
            yield batch.slice(start, stop - start)


def columns_of(table: pa.RecordBatch | pa.Table) -> dict[str, Any]:
    """Return the columns as a dict keyed by name."""
    return dict(zip(table.column_names, table.columns, strict=True))


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_list_array(values: Any, bounds: np.ndarray) -> pa.ListArray:
    """Build a list array whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the parent row index of each value."""
    column = to_contiguous_array(column)
    return column.flatten().to_numpy(), pc.list_parent_indices(column).to_numpy()


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Like :func:`to_list_array`, but encode each row as raw bytes to avoid per-element processing in Spark."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by :func:`pack` into its values and bounds."""
    values = np.frombuffer(b"".join(column.to_numpy()), dtype)
    return (
        values,
        lengths_to_bounds(pc.binary_length(column).to_numpy()) // values.itemsize,
    )


def _prepare_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    _distribute_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_typed_array(values: Any, dtype: pa.DataType) -> pa.Array:
        is_arrow = isinstance(values, pa.Array | pa.ChunkedArray)
        return (
            to_contiguous_array(values).cast(dtype)
            if is_arrow
            else pa.array(values, dtype)
        )

    return lambda columns: pa.record_batch(
        [to_typed_array(columns[field.name], field.type) for field in arrow_schema],
        arrow_schema,
    )


def _distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so that it does not need to be installed on them."""
    package_dir = Path(quayline.__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = f"{scratch_path(spark, 'library')}.zip"
    stream = file_system(spark, path).create(hadoop_path(spark, path), False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)
