"""Store web pages in WARC archives with deduplicated payloads and a sorted index of all captures.

A folder contains ``archives/*.warc.gz`` and two Parquet tables: ``runs``, with one sorted run of captures per
archive, and ``index``, which is merged from those runs and written last.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.execution import staged
from quayline.functions.columns import alias_columns
from quayline.llm.capture_index import CAPTURE_SCHEMA, SORT_KEY, merge_runs
from quayline.llm.support.documents import text_or_empty
from quayline.llm.support.files import (
    create_file,
    fetch_records,
    full_uri,
    create_folder,
)
from quayline.llm.support.tasks import Batches, Columns, map_batches, split_batches
from quayline.llm.warc_format import (
    Capture,
    Record,
    build_capture_record,
    build_warcinfo_record,
    parse_record,
    url_key,
)
from quayline.operators.joins import lookup_join
from quayline.session import shuffle_partitions

# Limit the captures per archive because their index entries are sorted in memory.
MAX_ARCHIVE_CAPTURES = 100_000

UNKNOWN_DATE = "1970-01-01T00:00:00Z"

RECORD_SCHEMA = (
    "page_id bigint, url string, date string, record_type string, payload_bytes bigint, payload_digest string, "
    "refers_to bigint, payload binary, url_key string, position bigint"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 10**9,
) -> None:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a new ``folder`` and build the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a
    response record and the others become revisit records referring to it. Null ``html`` becomes an empty payload, a
    null or empty ``url`` becomes ``about:blank``, and payloads are never truncated. Rows with a null id are dropped;
    duplicate rows each get a record. Other columns are ignored, and empty input produces an empty index.

    Args:
        fetched_at: The capture time as a timezone-naive UTC timestamp. Missing values default to the Unix epoch.
        archive_bytes: The size at which the writer rolls over to a new archive.
    """
    spark = pages.sparkSession
    folder = create_folder(spark, folder)
    write_partition = partial(
        _write_archives,
        folder=create_folder(spark, f"{folder}/archives"),
        archive_bytes=archive_bytes,
    )
    captures = _prepare_captures(pages, fetched_at)
    with staged(
        captures.filter(F.length("payload") >= min_revisit_bytes).drop("payload")
    ) as digests:
        with staged(_find_revisits(digests)) as revisits:
            records = captures.join(revisits, ["page_id", "digest"], "left")
            map_batches(records, write_partition, CAPTURE_SCHEMA).write.parquet(
                f"{folder}/runs"
            )
    merge_runs(
        spark.read.schema(CAPTURE_SCHEMA).parquet(f"{folder}/runs")
    ).write.parquet(f"{folder}/index")


def read_capture_index(
    spark: SparkSession, folder: str, url: str | None = None
) -> DataFrame:
    """Read the capture index, sorted by URL key and timestamp and optionally filtered to one ``url``."""
    index = spark.read.parquet(f"{folder}/index")
    if url is not None:
        index = index.filter(F.col("url_key") == url_key(url))
    return index.orderBy("key_range", "rank")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records with their ``position`` in the index. A payload digest mismatch fails the job."""
    index = spark.read.parquet(f"{folder}/index")
    range_offset = F.sum("count").over(Window.orderBy("key_range")) - F.col("count")
    ranges = index.groupBy("key_range").count().withColumn("earlier", range_offset)
    sorted_entries = (
        index.join(ranges, "key_range")
        .select(
            "file",
            "offset",
            "length",
            "url_key",
            *alias_columns(position="earlier + rank"),
        )
        .repartition(shuffle_partitions(spark), "file")
        .sortWithinPartitions("file", "offset")
    )
    return map_batches(
        sorted_entries,
        partial(_read_records, folder=full_uri(spark, f"{folder}/archives")),
        RECORD_SCHEMA,
    )


def _prepare_captures(pages: DataFrame, fetched_at: Column | None) -> DataFrame:
    timestamp = F.lit(fetched_at).cast("timestamp_ntz").cast("string")
    date = F.coalesce(
        F.concat(
            timestamp.substr(1, 10), F.lit("T"), timestamp.substr(12, 8), F.lit("Z")
        ),
        F.lit(UNKNOWN_DATE),
    )
    columns = alias_columns(
        page_id="bigint(page_id)",
        url=text_or_empty("url"),
        date=date,
        payload="binary(nvl(html, ''))",
    )
    return (
        pages.select(*columns)
        .filter("page_id IS NOT NULL")
        .withColumn("digest", F.sha2("payload", 256))
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    originals = (
        digests.groupBy("digest")
        .agg(
            *alias_columns(
                original="min(struct(page_id, url, date))", last_page="max(page_id)"
            )
        )
        .filter("last_page > original.page_id")
    )
    matched_pages = lookup_join(
        digests.select("page_id", "digest"),
        originals,
        ["digest"],
        "inner",
        key_source=digests,
    )
    return (
        matched_pages.filter("page_id > original.page_id")
        .select("page_id", "digest", "original")
        .distinct()
    )


def _write_archives(
    batches: Batches, folder: str, archive_bytes: int
) -> Iterator[Columns]:
    pages = (
        page
        for chunk in split_batches(batches, "payload")
        for page in chunk.to_pylist()
    )
    for file_number, first_page in zip(count(), pages):
        file_name, stream = create_file(folder, file_number, ".warc.gz")
        with stream:
            entries, offset = [], stream.write(
                build_warcinfo_record(file_name, first_page["date"])
            )
            for page in chain([first_page], pages):
                capture = Capture(*(page[field] for field in Capture._fields))
                original = page["original"] and Capture(
                    **page["original"], digest=capture.digest
                )
                length = stream.write(
                    build_capture_record(capture, page["payload"], original)
                )
                sort_key = (
                    url_key(capture.url),
                    re.sub(r"\D", "", capture.date),
                    capture.page_id,
                    file_name,
                    offset,
                )
                entries.append(
                    (
                        *sort_key,
                        length,
                        "revisit" if original else "response",
                        capture.digest,
                    )
                )
                offset += length
                if offset >= archive_bytes or len(entries) == MAX_ARCHIVE_CAPTURES:
                    break
        column_names = [*SORT_KEY, "length", "record_type", "payload_digest"]
        yield dict(zip(column_names, zip(*sorted(entries), strict=True), strict=True))


def _read_records(batches: Batches, folder: str) -> Iterator[Columns]:
    for entries, gzip_members in fetch_records(folder, batches):
        columns = dict(
            zip(
                Record._fields,
                zip(*map(parse_record, gzip_members), strict=True),
                strict=True,
            )
        )
        yield {**columns, **{name: entries[name] for name in ("url_key", "position")}}
