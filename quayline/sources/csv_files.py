"""Read and write orders and telemetry as UTF-8 CSV files with a header (RFC 4180).

Each file is parsed using its own header, so exports from different tools can share a directory. String columns
preserve surrounding whitespace, quotes and line breaks, and only an empty field is null. Other columns also
accept common null markers, and timestamps may use any ISO 8601 format.

Multiline CSV files are not splittable across tasks, so the writers cap the rows per file. Prefer
``multi_line=False`` when reading large files without multiline fields.
"""

import csv
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline import schemas
from quayline.execution import repartition_if_small
from quayline.functions.columns import alias_columns
from quayline.functions.numbers import nan_to_null
from quayline.functions.times import parse_iso_time, to_extended_format
from quayline.operators.joins import union_all

# Lowercased null markers used by spreadsheets, statistics packages and databases.
NULL_MARKERS = (
    "",
    "na",
    "n/a",
    "#n/a",
    "<na>",
    "nan",
    "-nan",
    "nat",
    "null",
    "none",
    "\\n",
)

ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default is NUL, which the parser would drop before a quote. Use the Unicode noncharacter U+FFFF instead.
    "charToEscapeQuoteEscaping": "\uffff",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TELEMETRY_COLUMNS = {
    ("timestamp" if name == "reading_timestamp" else name): data_type
    for name, data_type in schemas.READING.items()
}


def read_orders_csv(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read a CSV file or directory and cast it to the order schema."""
    return _read(spark, path, schemas.ORDER, multi_line)


def write_orders_csv(orders: DataFrame, path: str) -> None:
    """Write orders to a new directory, with dates formatted as ``yyyy-MM-dd``."""
    write_csv(orders.select(*schemas.ORDER), path)


def read_telemetry_csv(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read typed sensor readings from CSV, treating a ``timestamp`` without a time zone as UTC and NaN as null."""
    readings = _read(spark, path, _TELEMETRY_COLUMNS, multi_line).withColumnRenamed(
        "timestamp", "reading_timestamp"
    )
    return readings.withColumns({name: nan_to_null(name) for name in schemas.MEASURES})


def write_telemetry_csv(readings: DataFrame, path: str) -> None:
    """Write readings to a new directory, with timestamps as ``yyyy-MM-dd HH:mm:ss`` plus any fractional seconds."""
    timestamp_cols = alias_columns(timestamp="string(reading_timestamp)")
    write_csv(
        readings.select("device_id", "shipment_id", *timestamp_cols, *schemas.MEASURES),
        path,
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory in the CSV dialect that this module's readers expect."""
    repartition_if_small(df).write.options(
        **_CSV_OPTIONS, emptyValue="", lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def _read(
    spark: SparkSession, path: str, columns: schemas.Columns, multi_line: bool
) -> DataFrame:
    """Read the declared ``columns`` by name, failing on a missing column or a value that cannot be cast."""
    dfs = []
    for header_line, files in _group_files_by_header(
        spark, path, next(iter(columns))
    ).items():
        header = next(csv.reader([header_line]))
        if missing := [name for name in columns if name not in header]:
            raise ValueError(f"CSV files such as {files[0]} lack the columns {missing}")
        raw_schema = ", ".join(
            f"`{name.replace('`', '``') or f'_c{i}'}` string"
            for i, name in enumerate(header)
        )
        line_sep = "\r\n" if header_line.endswith("\r") else "\n"
        reader = spark.read.schema(raw_schema).options(
            **_CSV_OPTIONS, mode="FAILFAST", multiLine=multi_line, lineSep=line_sep
        )
        dfs.append(reader.csv(files).select(*columns))
    datetime_cols = [
        name
        for name, data_type in columns.items()
        if data_type in ("date", "timestamp_ntz")
    ]
    df = union_all(dfs).withColumns(
        {name: to_extended_format(F.trim(name)) for name in datetime_cols}
    )
    return df.select(
        *[
            _cast_or_raise(name, data_type).alias(name)
            for name, data_type in columns.items()
        ]
    )


def _group_files_by_header(
    spark: SparkSession, path: str, column: str
) -> dict[str, list[str]]:
    """Group files under ``path`` by header: the first line containing ``column``, or an empty string if none does."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    position_cols = alias_columns(
        file="input_file_name()",
        place="struct(input_file_block_start(), monotonically_increasing_id())",
    )
    header_candidates = (
        lines.filter(F.col("value").contains(column))
        .select("value", *position_cols)
        .groupBy("file")
    )
    header_by_file = dict(header_candidates.agg(F.min_by("value", "place")).collect())
    files_by_header = defaultdict(list)
    for file in lines.inputFiles() or [path]:
        files_by_header[header_by_file.get(file, "").removeprefix("\ufeff")].append(
            unquote(file)
        )
    if (
        header_by_file
        and "" in files_by_header
        and spark.read.text(files_by_header[""]).isEmpty()
    ):
        del files_by_header[""]
    return files_by_header


def _cast_or_raise(name: str, data_type: str) -> Column:
    raw = F.col(name)
    if data_type == "string":
        return raw
    if data_type == "timestamp_ntz":
        parsed = parse_iso_time(raw)
    elif data_type == "bigint":
        # Tools that store numbers as floats write integers with a decimal suffix, such as 10.0.
        parsed = F.coalesce(
            raw.try_cast(data_type),
            F.regexp_replace(raw, r"\.0*$", "").try_cast(data_type),
        )
    else:
        parsed = raw.try_cast(data_type)
    cast_error = F.raise_error(
        F.concat(F.lit(f"malformed CSV value: {name} must be a {data_type}, not "), raw)
    )
    return F.coalesce(
        parsed, F.when(~F.lower(F.trim(raw)).isin(*NULL_MARKERS), cast_error)
    )
