"""Read Parquet source tables from the landing zone, where ``<data_dir>/<name>.parquet`` is a file or directory."""

from pyspark.sql import DataFrame, SparkSession

from quayline.operators.facts import Dimensions
from quayline.schemas import SOURCE_TABLES, Columns, to_ddl

# By default, a file stream ignores new files whose modification time is over a week older than the latest file's.
_MAX_FILE_AGE = "36500d"


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Columns | None = None
) -> DataFrame:
    """Read a source table with its declared schema. Tables not in ``SOURCE_TABLES`` require ``columns``."""
    return spark.read.schema(to_ddl(columns or SOURCE_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Columns | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a source table's existing and newly arriving files, oldest first."""
    reader = spark.readStream.schema(to_ddl(columns or SOURCE_TABLES[name])).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts only directories and globs; the braces make a glob that also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    """Read the landing zone copies of the four dimensions that the fact tables reference."""
    table_names = ("dim_supplier", "dim_warehouse", "dim_product", "dim_carrier")
    return Dimensions(*(read_table(spark, data_dir, name) for name in table_names))
