"""Store token ids as length-delimited binary records, with a separate index for random access.

A folder contains ``records/*.rec`` and two Parquet tables: ``index``, with each record's file, offset and length, and
``files``, which is written last and stores each file's global token offset. The record layout is little-endian::

    uint64 length of the data | uint32 masked CRC-32 of those 8 bytes | data | uint32 masked CRC-32 of the data

The data is ``int64 doc_id | uint8 bytes per id | ids``. Ids use two bytes if the vocabulary fits, otherwise four.
"""

import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, count
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.functions.columns import alias_columns
from quayline.llm.support.arrays import lengths_to_bounds
from quayline.llm.support.documents import texts
from quayline.llm.support.files import (
    create_file,
    fetch_records,
    full_uri,
    create_folder,
)
from quayline.llm.support.tasks import (
    Batches,
    Columns,
    to_list_array,
    map_batches,
    pack,
    split_batches,
)
from quayline.llm.token_encoder import load_encoder

LENGTH = struct.Struct("<Q")
CHECKSUM = struct.Struct("<I")
SEQUENCE_HEAD = struct.Struct("<qB")

# Added to the rotated CRC so that checksums embedded in the data do not weaken error detection.
MASK_DELTA = 0xA282EAD8

# Words are deduplicated per batch, so larger batches reduce repeated encoding.
ENCODING_BYTES = 2**24
MAX_FILE_RECORDS = 2**18

INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, length bigint, n_tokens bigint, start_in_file bigint"


def write_token_records(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    order_by: Sequence[Column] = (),
    file_bytes: int = 2**28,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write one record per document to a new ``folder``.

    Null texts are treated as empty and produce only ``end_id``. Rows with a null id are dropped. Duplicate rows each
    get a record, with ties broken by id and text. Other columns are ignored, and empty input produces an empty index.

    Args:
        tokenizer_file: Path to the tokenizer's JSON file on the driver.
        order_by: Sort keys that order the records globally across files, applied before ``doc_id``.
        file_bytes: The size at which the writer rolls over to a new file.
    """
    spark = documents.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    folder = create_folder(spark, folder)
    records_folder = create_folder(spark, f"{folder}/records")
    sort_keys = {f"key_{i}": key for i, key in enumerate(order_by)}
    sorted_documents = (
        texts(documents, *alias_columns(**sort_keys))
        .filter("doc_id IS NOT NULL")
        .repartitionByRange(*sort_keys, "doc_id")
        .sortWithinPartitions(*sort_keys, "doc_id", "text")
        .select("doc_id", "text")
    )
    write_partition = partial(
        _write_files,
        folder=records_folder,
        definition=tokenizer_broadcast,
        end_id=end_id,
        file_bytes=file_bytes,
    )
    map_batches(sorted_documents, write_partition, INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )

    files = (
        spark.read.schema(INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .groupBy("file")
        .agg(*alias_columns(tokens="sum(n_tokens)"))
    )
    tokens_before = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    files.withColumn("tokens_before", tokens_before).write.parquet(f"{folder}/files")


def read_record_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's ``doc_id``, ``file``, ``offset``, ``length``, ``n_tokens`` and token offset ``start``."""
    files = spark.read.parquet(f"{folder}/files")
    index = (
        spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index").join(files, "file")
    )
    return index.select(
        "doc_id",
        "file",
        "offset",
        "length",
        "n_tokens",
        *alias_columns(start="tokens_before + start_in_file"),
    )


def read_token_records(
    spark: SparkSession,
    folder: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read records as ``doc_id``, ``start``, ``n_tokens`` and ``ids``. A checksum mismatch fails the job.

    Args:
        shuffle_seed: If set, return the records in pseudo-random order. Only the index is shuffled.
        packed: Return ``ids`` as packed little-endian 32-bit integers instead of an array.
    """
    index = read_record_index(spark, folder)
    if shuffle_seed is None:
        index = index.sortWithinPartitions("start")
    else:
        index = index.orderBy(F.xxhash64("start", F.lit(shuffle_seed)))
    read_partition = partial(
        _read_records, folder=full_uri(spark, f"{folder}/records"), packed=packed
    )
    ids_type = "binary" if packed else "array<int>"
    return map_batches(
        index,
        read_partition,
        f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
    )


def frame_record(data: bytes) -> bytes:
    """Frame ``data`` as a record with a length prefix and checksums."""
    length = LENGTH.pack(len(data))
    return b"".join([length, _masked_checksum(length), data, _masked_checksum(data)])


def unframe(content: bytes | memoryview) -> Iterator[memoryview]:
    """Verify checksums and yield the data of each record in ``content``, which may be an entire file."""
    content = memoryview(content)
    header_size = LENGTH.size + CHECKSUM.size
    while content:
        if content[LENGTH.size : header_size] != _masked_checksum(
            content[: LENGTH.size]
        ):
            raise ValueError("the length of a token record is damaged")
        data_end = header_size + LENGTH.unpack_from(content)[0]
        if content[data_end : data_end + CHECKSUM.size] != _masked_checksum(
            content[header_size:data_end]
        ):
            raise ValueError("the data of a token record is damaged")
        yield content[header_size:data_end]
        content = content[data_end + CHECKSUM.size :]


def _masked_checksum(data: bytes | memoryview) -> bytes:
    checksum = zlib.crc32(data)
    return CHECKSUM.pack(((checksum >> 15 | checksum << 17) + MASK_DELTA) % 2**32)


def _records(
    batches: Batches, definition: str, end_id: int
) -> Iterator[tuple[int, int, bytes]]:
    encoder = load_encoder(definition)
    bytes_per_id = 2 if max(encoder.vocabulary_size - 1, end_id) < 2**16 else 4
    end_token = end_id.to_bytes(bytes_per_id, "little")
    for batch in split_batches(batches, size=ENCODING_BYTES):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(),
            encoder.encode(batch, f"<u{bytes_per_id}"),
            strict=True,
        ):
            yield doc_id, len(ids) // bytes_per_id + 1, frame_record(
                SEQUENCE_HEAD.pack(doc_id, bytes_per_id) + ids + end_token
            )


def _write_files(
    batches: Batches, folder: str, definition: Broadcast, end_id: int, file_bytes: int
) -> Iterator[Columns]:
    records = _records(batches, definition.value, end_id)
    for file_number, first_record in zip(count(), records):
        entries, bytes_written = [], 0
        file_name, stream = create_file(folder, file_number, ".rec")
        with stream:
            for doc_id, n_tokens, record in chain([first_record], records):
                bytes_written += stream.write(record)
                entries.append((doc_id, n_tokens, len(record)))
                if bytes_written >= file_bytes or len(entries) == MAX_FILE_RECORDS:
                    break
        doc_ids, n_tokens, lengths = np.array(entries).T
        yield {
            "doc_id": doc_ids,
            "file": [file_name] * len(doc_ids),
            "offset": lengths_to_bounds(lengths)[:-1],
            "length": lengths,
            "n_tokens": n_tokens,
            "start_in_file": lengths_to_bounds(n_tokens)[:-1],
        }


def _read_records(batches: Batches, folder: str, packed: bool) -> Iterator[Columns]:
    for entries, records in fetch_records(folder, batches):
        doc_ids, sequences = [], []
        for (data,) in map(unframe, records):
            doc_id, bytes_per_id = SEQUENCE_HEAD.unpack_from(data)
            doc_ids.append(doc_id)
            sequences.append(
                np.frombuffer(data, f"<u{bytes_per_id}", offset=SEQUENCE_HEAD.size)
            )
        ids = np.concatenate(sequences, dtype="<u4")
        bounds = lengths_to_bounds([len(sequence) for sequence in sequences])
        yield {
            "doc_id": doc_ids,
            "start": entries["start"],
            "n_tokens": np.diff(bounds),
            "ids": pack(ids, bounds) if packed else to_list_array(ids, bounds),
        }
