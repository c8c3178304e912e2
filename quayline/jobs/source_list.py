"""The list of sources that feed the star schema. ``sources.toml`` is the standard one and explains the fields."""

import tomllib
from dataclasses import dataclass
from importlib import resources
from pathlib import Path
from typing import NamedTuple

from quayline import schemas
from quayline.sources.jdbc import JdbcTable
from quayline.sources.messages import TELEMETRY_TOPICS


class SourceType(NamedTuple):
    """The schema and allowed target tables of a source type."""

    columns: schemas.Columns
    targets: tuple[str, ...]


SOURCE_TYPES = {
    "supplier_changes": SourceType(schemas.SUPPLIER_CHANGE, ("dim_supplier",)),
    "master_changes": SourceType(
        schemas.MASTER_CHANGE, ("dim_warehouse", "dim_product", "dim_carrier")
    ),
    "order_exports": SourceType(schemas.ORDER_RECORD, ("fact_order", "dim_time")),
    "erp_orders": SourceType(schemas.ERP_ORDER, ("fact_order",)),
    "shipment_updates": SourceType(schemas.SHIPMENT_RECORD, ("fact_shipment",)),
    "logger_readings": SourceType(schemas.READING, ("fact_telemetry",)),
    "tracker_messages": SourceType(schemas.MESSAGE, ("fact_telemetry",)),
    "weather_responses": SourceType(schemas.WEATHER_RESPONSE, ("fact_weather",)),
}


@dataclass(frozen=True)
class Source:
    """Configuration for a single source."""

    name: str
    kind: str
    table: str
    target: str
    bookmark: str | None = None
    lookback_days: int = 0
    new_files_only: bool = False
    history: str | None = None
    orders: str = "order_records"
    topics: str = TELEMETRY_TOPICS
    jdbc: JdbcTable | None = None

    def __post_init__(self) -> None:
        if self.kind not in SOURCE_TYPES:
            raise ValueError(
                f"source {self.name}: the kind must be one of {sorted(SOURCE_TYPES)}"
            )
        if self.target not in SOURCE_TYPES[self.kind].targets:
            raise ValueError(
                f"source {self.name}: {self.kind} cannot feed {self.target}"
            )
        if self.new_files_only and (self.bookmark or self.jdbc):
            raise ValueError(
                f"source {self.name}: new_files_only goes with neither a bookmark nor a database"
            )

    @property
    def columns(self) -> schemas.Columns:
        """The source's schema."""
        return SOURCE_TYPES[self.kind].columns


def read_source_list(path: str | None = None) -> list[Source]:
    """Read source definitions from a TOML file, defaulting to the bundled ``sources.toml``."""
    config_file = Path(path) if path else resources.files(__package__) / "sources.toml"
    entries = tomllib.loads(config_file.read_text(encoding="utf-8"))["source"]
    return [
        Source(
            **{**entry, "jdbc": JdbcTable(**entry["jdbc"]) if "jdbc" in entry else None}
        )
        for entry in entries
    ]
