"""Read and write binary files on shared storage from Spark tasks.

Each task attempt writes to unique file names and reports them in its output rows. Only rows from the committed
attempt are indexed, so readers that use the index never see orphaned files from a lost executor.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from quayline.llm.support.arrays import lengths_to_bounds, run_bounds
from quayline.llm.support.tasks import Batches
from quayline.session import file_system, hadoop_path

# Reads of adjacent records are coalesced up to about this many bytes.
READ_BYTES = 2**21
WRITE_BUFFER_BYTES = 2**20


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified URI for use on executors. Raise if the path already exists."""
    filesystem = file_system(spark, path)
    folder = hadoop_path(spark, path)
    if filesystem.exists(folder):
        raise FileExistsError(path)
    filesystem.mkdirs(folder)
    return full_uri(spark, path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, as resolved by Spark."""
    return file_system(spark, path).makeQualified(hadoop_path(spark, path)).toString()


def create_file(folder: str, file_index: int, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named part file for the current task and return its name and output stream."""
    file_name = f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}-{uuid.uuid4().hex[:12]}{suffix}"
    filesystem, path = _resolve_filesystem(folder)
    return file_name, filesystem.open_output_stream(
        f"{path}/{file_name}", compression=None, buffer_size=WRITE_BUFFER_BYTES
    )


def fetch_records(
    folder: str, entries: Batches
) -> Iterator[tuple[pa.RecordBatch, list[memoryview]]]:
    """Yield chunks of index ``entries`` in order, with the bytes at each one's ``file``, ``offset`` and ``length``."""
    filesystem, path = _resolve_filesystem(folder)
    for batch in entries:
        for start, stop in pairwise(
            run_bounds(np.cumsum(batch["length"].to_numpy()) // READ_BYTES)
        ):
            chunk = batch.slice(start, stop - start)
            yield chunk, list(_read_ranges(filesystem, path, chunk))


def _read_ranges(
    filesystem: fs.FileSystem, path: str, entries: pa.RecordBatch
) -> Iterator[memoryview]:
    file_names = entries["file"].to_numpy(zero_copy_only=False)
    offsets = entries["offset"].to_numpy()
    bounds = lengths_to_bounds(entries["length"].to_numpy())
    for run_start, run_stop in pairwise(run_bounds(file_names, offsets - bounds[:-1])):
        record_bounds = (bounds[run_start : run_stop + 1] - bounds[run_start]).tolist()
        with filesystem.open_input_file(f"{path}/{file_names[run_start]}") as source:
            content = memoryview(source.read_at(record_bounds[-1], offsets[run_start]))
        if len(content) < record_bounds[-1]:
            raise ValueError(f"{file_names[run_start]} is shorter than its index says")
        yield from (content[start:end] for start, end in pairwise(record_bounds))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))
