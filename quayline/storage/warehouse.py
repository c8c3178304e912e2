"""The warehouse directory, containing the star schema, landing zones, bookmarks and stream checkpoints."""

import re
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from quayline import schemas
from quayline.operators.facts import WARMEST_READING_PRECEDENCE, Dimensions
from quayline.operators.precedence import prefer_greatest, prefer_least
from quayline.session import scratch_path
from quayline.storage.files import Bookmark
from quayline.storage.table import TableLayout, StoredTable


@dataclass(frozen=True)
class StarTable:
    """The definition of a star schema table.

    Attributes:
        columns: The columns exposed to analysts.
        layout: The primary key, merge rule and clustering.
        lineage: Additional stored columns that identify a fact's source row. They let a merge distinguish
            a late-arriving older record from a newer one, and allow failed key lookups to be retried.
    """

    columns: schemas.Columns
    layout: TableLayout
    lineage: schemas.Columns = field(default_factory=dict)

    @property
    def surrogate_keys(self) -> list[str]:
        """The names of the surrogate key columns."""
        return [column for column in self.columns if column.endswith("_sk")]

    @property
    def stored_columns(self) -> schemas.Columns:
        """The columns stored in the data files, including lineage columns."""
        return {**self.columns, **self.lineage}


_CURRENT_VERSION_DEFAULTS = {"effective_to": None, "is_current": True}

STAR_SCHEMA = {
    "dim_supplier": StarTable(
        schemas.DIM_SUPPLIER,
        TableLayout(("supplier_sk",), defaults=_CURRENT_VERSION_DEFAULTS),
    ),
    "dim_warehouse": StarTable(
        schemas.DIM_WAREHOUSE,
        TableLayout(("warehouse_sk",), defaults=_CURRENT_VERSION_DEFAULTS),
    ),
    "dim_product": StarTable(
        schemas.DIM_PRODUCT,
        TableLayout(
            ("product_sk",),
            defaults={**_CURRENT_VERSION_DEFAULTS, "is_cold_chain": False},
        ),
    ),
    "dim_carrier": StarTable(schemas.DIM_CARRIER, TableLayout(("carrier_sk",))),
    "dim_time": StarTable(schemas.DIM_TIME, TableLayout(("date_key",))),
    # Order exports include delivery data and the ERP table does not, so exports take precedence.
    "fact_order": StarTable(
        schemas.FACT_ORDER,
        TableLayout(
            ("order_id",),
            prefer_greatest("is_export", "extracted_at") + prefer_least("source_id"),
            time="order_date_key",
        ),
        {
            "is_export": "boolean",
            "extracted_at": "timestamp_ntz",
            **dict.fromkeys(
                ("source_id", "supplier_id", "warehouse_id", "product_id"), "string"
            ),
        },
    ),
    "fact_shipment": StarTable(
        schemas.FACT_SHIPMENT,
        TableLayout(
            ("shipment_id",),
            prefer_greatest("last_updated") + prefer_least("source_id"),
            time="shipped_at",
        ),
        {"last_updated": "timestamp_ntz", "source_id": "string"},
    ),
    # Logger downloads have a null message id, which gives them precedence over every live message.
    "fact_telemetry": StarTable(
        schemas.FACT_TELEMETRY,
        TableLayout(
            ("reading_id",),
            prefer_least("message_id")
            + WARMEST_READING_PRECEDENCE
            + prefer_greatest("is_cold_chain_breach"),
            time="reading_timestamp",
            key_fixes_time=True,
            series="device_id",
        ),
        {"message_id": "bigint"},
    ),
    "fact_weather": StarTable(
        schemas.FACT_WEATHER,
        TableLayout(
            ("weather_id",),
            time="snapshot_timestamp",
            key_fixes_time=True,
            slot="1 day",
            series="location_id",
        ),
    ),
}


@dataclass(frozen=True)
class Warehouse:
    """A catalog of the tables under ``root``. Names are case-insensitive.

    Attributes:
        daily_folders: Partition tables by day rather than by month. This can be enabled
            at any time; reads support both partitioning schemes.
    """

    spark: SparkSession
    root: str
    daily_folders: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in the cluster's shared scratch directory, for trial runs."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def table(
        self, name: str, layout: TableLayout | None = None, zone: str = "tables"
    ) -> StoredTable:
        """Return the table ``name`` in a zone. Star schema tables use their own layout and are created if missing."""
        star_table = STAR_SCHEMA.get(name.lower()) if zone == "tables" else None
        layout = star_table.layout if star_table else layout or TableLayout()
        layout = replace(layout, daily=layout.daily or self.daily_folders)
        table = StoredTable(self.spark, self._path(zone, name), layout)
        return (
            table.create(schemas.to_ddl(star_table.stored_columns))
            if star_table
            else table
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, excluding the lineage columns of star schema tables."""
        star_table = STAR_SCHEMA.get(name.lower())
        df = self.table(name).read()
        return df.select(*star_table.columns) if star_table else df

    def create_star_schema(self) -> None:
        """Create any missing dimension and fact tables."""
        for name in STAR_SCHEMA:
            self.table(name)

    def register_views(self) -> None:
        """Register the current snapshot of each star schema table as a temporary view with the same name."""
        for name in STAR_SCHEMA:
            self.read(name).createOrReplaceTempView(name)

    def dimensions(self) -> Dimensions:
        """Read the dimension tables used to resolve the surrogate keys of facts."""
        return Dimensions(
            *(
                self.read(f"dim_{entity}")
                for entity in ("supplier", "warehouse", "product", "carrier")
            )
        )

    def bookmark(self, source: str) -> Bookmark:
        """Return the bookmark that tracks incremental extraction from ``source`` into this warehouse."""
        return Bookmark(self.spark, self._path("bookmarks", source))

    def log(self, name: str) -> str:
        """Return the directory of an append-only log written by a stream."""
        return self._path("logs", name)

    def checkpoint(self, stream: str) -> str:
        """Return the checkpoint location of a stream that writes to this warehouse."""
        return self._path("checkpoints", stream)

    def _path(self, zone: str, name: str) -> str:
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(
                f"{name!r} is not a valid name: use letters, digits and underscores"
            )
        return f"{self.root.rstrip('/')}/{zone}/{name.lower()}"
