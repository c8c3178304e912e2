"""Refresh the star schema from a list of sources. Any scheduler can call this for one source or all of them."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline import schemas
from quayline.execution import run_concurrently
from quayline.functions.columns import any_of, alias_columns
from quayline.functions.numbers import COLD_CHAIN, TemperatureRange
from quayline.functions.times import utc_now
from quayline.jobs import dimension_loads, fact_loads, zones
from quayline.jobs.landed_files import LandedFiles
from quayline.jobs.source_list import Source
from quayline.operators.joins import union_all
from quayline.sources.landing import read_table, stream_table
from quayline.storage.table import BatchId
from quayline.storage.warehouse import STAR_SCHEMA, Warehouse
from quayline.streaming.ingest import ingest_available_messages
from quayline.streaming.runner import for_each_batch


@dataclass(frozen=True)
class Refresh:
    """A single refresh of ``warehouse`` from the tables landed in ``data_dir``.

    Attributes:
        run_time: Effective start of new dimension versions, and the load timestamp of facts.
    """

    warehouse: Warehouse
    data_dir: str
    run_time: datetime = field(default_factory=utc_now)
    allowed: TemperatureRange = COLD_CHAIN

    def run(self, sources: Sequence[Source], source_name: str | None = None) -> None:
        """Load all ``sources``, or only ``source_name`` if given. Dimensions are loaded before facts.

        Different tables are loaded concurrently; sources with the same target are loaded sequentially.
        """
        selected_sources = [
            source for source in sources if source_name in (None, source.name)
        ]
        if not selected_sources:
            raise ValueError(
                f"no source is named {source_name!r}; choose from {[source.name for source in sources]}"
            )
        self.warehouse.create_star_schema()
        for prefix in ("dim_", "fact_"):
            targets = dict.fromkeys(
                source.target
                for source in selected_sources
                if source.target.startswith(prefix)
            )
            run_concurrently(
                self.warehouse.spark,
                *[
                    partial(self._load_target, target, selected_sources)
                    for target in targets
                ],
            )

    def _load_target(self, target: str, sources: Sequence[Source]) -> None:
        load = self._load_dimension if target.startswith("dim_") else self._load_facts
        for source in sources:
            if source.target == target:
                load(source)

    def _load_dimension(self, source: Source) -> None:
        warehouse = self.warehouse
        feed_df = self._read(source)
        if source.history:
            history_df = read_table(
                warehouse.spark,
                self.data_dir,
                source.history,
                STAR_SCHEMA[source.target].columns,
            )
            dimension_loads.seed_dimension(warehouse, source.target, history_df)
        if source.target == "dim_time":
            dimension_loads.load_calendar(warehouse, feed_df)
        else:
            master = dimension_loads.MASTER_DATA[source.target]
            dimension_loads.load_master_data(warehouse, master, feed_df, self.run_time)

    def _load_facts(self, source: Source) -> None:
        """Load the source incrementally by file stream or bookmark, falling back to a full load."""
        warehouse = self.warehouse
        if source.kind == "tracker_messages":
            ingest_available_messages(
                self._stream(source),
                warehouse,
                source.name,
                source.topics,
                self.allowed,
            )
        elif source.new_files_only:
            self._load_new_files(source)
        elif source.bookmark:
            self._load_extract(source, self._land_increment(source))
        else:
            run_id = f"on-{self.run_time:%Y%m%d}"
            self._load_extract(
                source,
                zones.land_batch(warehouse, source.name, self._read(source), run_id),
            )

    def _land_increment(self, source: Source) -> zones.PersistedExtract:
        warehouse = self.warehouse
        lookback = timedelta(days=source.lookback_days)
        if source.jdbc is None:
            files = LandedFiles(
                warehouse, self.data_dir, source.table, source.name, source.columns
            )
            return files.land_increment(source.bookmark, lookback)
        bookmark = warehouse.bookmark(source.name).get()
        df = self._read(source, bookmark and bookmark - lookback)
        return zones.land_increment(
            warehouse, source.name, df, source.bookmark, lookback
        )

    def _load_new_files(self, source: Source) -> None:
        """Discover new files with a checkpointed stream, then batch-read them so each step gets column pruning."""

        def load_batch(paths_df: DataFrame, batch_id: BatchId) -> None:
            paths = [unquote(path) for (path,) in paths_df.distinct().collect()]
            df = self.warehouse.spark.read.schema(
                schemas.to_ddl(source.columns)
            ).parquet(*paths)
            self._load_extract(source, zones.Extract(source.name, str(batch_id), df))

        path_stream_df = self._stream(source).select("_metadata.file_path")
        for_each_batch(
            path_stream_df, self.warehouse, source.name, load_batch
        ).awaitTermination()

    def _load_extract(self, source: Source, extract: zones.Extract) -> None:
        warehouse = self.warehouse
        match source.kind:
            case "order_exports":
                fact_loads.load_order_records(
                    warehouse, extract, warehouse.dimensions(), self.run_time
                )
            case "erp_orders":
                fact_loads.load_erp_orders(
                    warehouse, extract, warehouse.dimensions(), self.run_time
                )
            case "shipment_updates":
                order_records_df = read_table(
                    warehouse.spark, self.data_dir, source.orders, schemas.ORDER_RECORD
                )
                fact_loads.load_shipments(
                    warehouse, extract, order_records_df, warehouse.dimensions()
                )
            case "logger_readings":
                fact_loads.load_logger_readings(warehouse, extract, self.allowed)
            case "weather_responses":
                fact_loads.load_weather(warehouse, extract)

    def _read(self, source: Source, since: datetime | None = None) -> DataFrame:
        if source.jdbc is None:
            return read_table(
                self.warehouse.spark, self.data_dir, source.table, source.columns
            )
        df = source.jdbc.read(self.warehouse.spark, source.bookmark, since)
        return df.select(
            *[F.col(name).cast(data_type) for name, data_type in source.columns.items()]
        )

    def _stream(self, source: Source) -> DataFrame:
        return stream_table(
            self.warehouse.spark, self.data_dir, source.table, source.columns
        )


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Count the total rows and the rows with an unresolved surrogate key in each star schema table."""
    count_dfs = []
    for name, table_spec in STAR_SCHEMA.items():
        unresolved_count = F.count_if(any_of(map(F.isnull, table_spec.surrogate_keys)))
        count_dfs.append(
            warehouse.read(name).agg(
                *alias_columns(
                    table_name=F.lit(name),
                    row_count="count(*)",
                    unresolved_rows=unresolved_count,
                )
            )
        )
    return union_all(count_dfs)
