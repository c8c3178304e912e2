"""File pruning for incremental reads of landed tables.

Parquet predicate pushdown does not work on ``timestamp_ntz``, so a filter alone would scan the full history on every
run. Each reader therefore keeps a manifest of seen files. A file is treated as new if its size or mtime has changed.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame

from quayline.execution import staged
from quayline.functions.columns import alias_columns
from quayline.jobs.zones import PersistedExtract, land_increment
from quayline.schemas import Columns
from quayline.sources.incremental import rows_before, rows_since
from quayline.sources.landing import read_table
from quayline.storage.warehouse import Warehouse

_FILE_COLUMNS = ["file_path", "file_size", "file_modification_time"]
_LEDGER_SCHEMA = "file_path string, file_size bigint, file_modification_time timestamp"


class LandedFiles:
    """Tracks which files of ``table`` in ``data_dir`` the reader identified by ``reader_name`` has seen."""

    def __init__(
        self,
        warehouse: Warehouse,
        data_dir: str,
        table: str,
        reader_name: str,
        columns: Columns | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._reader = reader_name
        self._path = f"{data_dir}/{table}.parquet"
        self._all_rows = read_table(warehouse.spark, data_dir, table, columns)
        self._ledger = warehouse.table(reader_name, zone="files")

    def land_increment(
        self,
        bookmark_column: str,
        lookback: timedelta = timedelta(),
        before: date | datetime | None = None,
    ) -> PersistedExtract:
        """Run :func:`~quayline.jobs.zones.land_increment`, pruning files by the reader's bookmark."""
        bookmark = self._warehouse.bookmark(self._reader).get()
        df = self.between(bookmark_column, bookmark and bookmark - lookback, before)
        return land_increment(
            self._warehouse, self._reader, df, bookmark_column, lookback
        )

    def between(
        self, column: str, since: date | datetime | None, before: date | datetime | None
    ) -> DataFrame:
        """Return rows with ``column`` in a time range. The column is scanned once per new file to record its min/max."""
        df = self._all_rows
        if len(df.inputFiles()) > 1:
            self._ledger.create(
                f"{_LEDGER_SCHEMA}, least timestamp_ntz, greatest timestamp_ntz"
            )
            listing_df = self._listing()
            with staged(
                listing_df.join(self._ledger.read(), _FILE_COLUMNS, "left_anti")
            ) as new_files_df:
                if not new_files_df.isEmpty():
                    timestamp_expr = f"CAST({column} AS TIMESTAMP_NTZ)"
                    by_file = self._read(new_files_df).groupBy(
                        *alias_columns(
                            **{name: f"_metadata.{name}" for name in _FILE_COLUMNS}
                        )
                    )
                    new_stats_df = by_file.agg(
                        *alias_columns(
                            least=f"min({timestamp_expr})",
                            greatest=f"max({timestamp_expr})",
                        )
                    )
                    self._ledger.append(
                        new_files_df.join(new_stats_df, _FILE_COLUMNS, "left")
                    )
            file_stats_df = self._ledger.read().join(
                listing_df, _FILE_COLUMNS, "left_semi"
            )
            df = self._read(
                rows_before(
                    rows_since(file_stats_df, "greatest", since), "least", before
                )
            )
        return rows_before(rows_since(df, column, since), column, before)

    @contextmanager
    def unread(self) -> Iterator[DataFrame]:
        """Yield the rows of unprocessed files. The files are marked as processed only if the block succeeds."""
        with staged(
            self._listing().join(
                self._ledger.create(_LEDGER_SCHEMA).read(), _FILE_COLUMNS, "left_anti"
            )
        ) as new_files_df:
            yield self._read(new_files_df)
            if not new_files_df.isEmpty():
                self._ledger.append(new_files_df)

    def _listing(self) -> DataFrame:
        return (
            self._warehouse.spark.read.format("binaryFile")
            .load(self._path)
            .select("_metadata.*")
            .select(*_FILE_COLUMNS)
        )

    def _read(self, files_df: DataFrame) -> DataFrame:
        paths = [unquote(path) for (path,) in files_df.select("file_path").collect()]
        reader = self._warehouse.spark.read.schema(self._all_rows.schema)
        return reader.parquet(*paths) if paths else self._all_rows.filter("false")
