"""Shipment and order lookups for micro-batches that avoid a full scan of the source tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quayline.jobs.landed_files import LandedFiles
from quayline.operators.precedence import prefer_greatest
from quayline.storage.merge import read_matching_rows, upsert
from quayline.storage.table import TableLayout
from quayline.storage.warehouse import Warehouse

# Takes a DataFrame with an ID column and returns the current records for those IDs, possibly along with others.
RecordLookup = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ContactSource:
    """A landing table used to enrich alerts with the latest record per ``key``, ordered by ``version``."""

    table: str
    key: str
    version: str
    columns: tuple[str, ...]

    def lookup(
        self, warehouse: Warehouse, data_dir: str, job_name: str
    ) -> RecordLookup:
        """Return a lookup backed by a per-job copy sorted by key. Each call first upserts any newly landed files."""
        table_name = f"{job_name}_{self.table}"
        lookup_table = warehouse.table(
            table_name,
            TableLayout((self.key,), prefer_greatest(self.version), by_key=True),
        )

        def lookup_records(keys_df: DataFrame) -> DataFrame:
            with LandedFiles(
                warehouse, data_dir, self.table, table_name
            ).unread() as landed_df:
                updates_df = landed_df.select(self.key, self.version, *self.columns)
                if not updates_df.isEmpty():
                    upsert(lookup_table, updates_df)
            return read_matching_rows(lookup_table.create(updates_df.schema), keys_df)

        return lookup_records


SHIPMENT_CONTACTS = ContactSource(
    "wms_shipments",
    "shipment_id",
    "last_updated",
    ("order_id", "carrier_id", "actual_delivery"),
)
ORDER_CONTACTS = ContactSource(
    "order_records", "order_id", "extracted_at", ("customer_id",)
)
