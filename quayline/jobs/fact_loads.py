"""Load jobs for the four fact tables.

Every load runs an :class:`~quayline.jobs.zones.Extract` through the same steps: quarantine invalid rows,
build facts from the valid ones, upsert them by key, record the quality gates, and only then advance the
source's bookmark. Each step is idempotent, so a retry is always safe.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.execution import cached, run_concurrently
from quayline.functions.numbers import COLD_CHAIN, TemperatureRange
from quayline.functions.times import utc_literal, utc_now
from quayline.jobs.gates import ConditionCounter, quarantine_and_measure, record_gates
from quayline.jobs.zones import (
    Extract,
    PersistedExtract,
    commit_bookmark,
    write_to_zone,
)
from quayline.operators import facts, quality
from quayline.operators.joins import prefilter_by_keys
from quayline.operators.precedence import deduplicate_by_key, get_latest_orders
from quayline.operators.validation import (
    ORDER_RULES,
    READING_RULES,
    SHIPMENT_RULES,
    filter_valid_records,
    validate_records,
)
from quayline.sources import erp
from quayline.sources.weather_responses import (
    REQUIRED_VALUES,
    decode_responses,
    to_snapshots,
    clear_valid_response_bodies,
)
from quayline.storage.merge import merge
from quayline.storage.warehouse import STAR_SCHEMA, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load. ``rows_written`` counts the facts inserted or updated, so a replay reports 0."""

    source: str
    run_id: str
    rows_extracted: int
    rows_rejected: int
    rows_written: int
    failed_gates: list[str]


def load_erp_orders(
    warehouse: Warehouse,
    extract: Extract,
    dimensions: facts.Dimensions,
    run_time: datetime | None = None,
) -> LoadReport:
    """Load rows of the ERP order table into ``fact_order`` as pending orders."""
    run_time = run_time or utc_now()
    source_metadata = {
        "source_system": F.lit("erp"),
        "extracted_at": utc_literal(run_time),
        "is_export": F.lit(False),
    }
    return _load_orders(
        warehouse,
        extract,
        erp.to_orders(extract.rows).withColumns(source_metadata),
        dimensions,
        run_time,
    )


def load_order_records(
    warehouse: Warehouse,
    extract: Extract,
    dimensions: facts.Dimensions,
    run_time: datetime | None = None,
) -> LoadReport:
    """Load order exports into ``fact_order``, keeping each order's latest valid state regardless of arrival time."""
    records_df = extract.rows.withColumn("is_export", F.lit(True))
    return _load_orders(
        warehouse, extract, records_df, dimensions, run_time or utc_now()
    )


def load_shipments(
    warehouse: Warehouse,
    extract: Extract,
    order_records_df: DataFrame,
    dimensions: facts.Dimensions,
) -> LoadReport:
    """Load shipment updates into ``fact_shipment``, deriving ``is_in_full`` from each order's latest record."""

    def build_facts(valid_df: DataFrame) -> DataFrame:
        orders_df = get_latest_orders(
            prefilter_by_keys(order_records_df, valid_df, ["order_id"])
        )
        return facts.build_shipment_facts(
            _get_latest_records(valid_df, "fact_shipment"),
            orders_df,
            dimensions,
            key_source=extract.rows,
        )

    validated_df = validate_records(
        extract.rows.withColumn("source_id", F.col("shipment_id")), SHIPMENT_RULES
    )
    return _load_facts(
        warehouse,
        extract,
        "fact_shipment",
        validated_df,
        quality.CRITICAL_SHIPMENT_COLUMNS,
        build_facts,
    )


def load_logger_readings(
    warehouse: Warehouse, extract: Extract, allowed_range: TemperatureRange = COLD_CHAIN
) -> LoadReport:
    """Load logger downloads into ``fact_telemetry``."""

    def build_facts(valid_df: DataFrame) -> DataFrame:
        readings_df = facts.deduplicate_logger_readings(valid_df)
        return facts.telemetry_facts(readings_df, allowed_range).withColumn(
            "message_id", F.lit(None)
        )

    validated_df = validate_records(extract.rows, READING_RULES)
    return _load_facts(
        warehouse,
        extract,
        "fact_telemetry",
        validated_df,
        quality.CRITICAL_READING_COLUMNS,
        build_facts,
    )


def load_weather(warehouse: Warehouse, extract: Extract) -> LoadReport:
    """Load weather-service responses into ``fact_weather``."""
    decoded_df = clear_valid_response_bodies(decode_responses(extract.rows))
    return _load_facts(
        warehouse,
        extract,
        "fact_weather",
        decoded_df,
        REQUIRED_VALUES,
        facts.weather_facts,
        to_snapshots,
    )


def _load_orders(
    warehouse: Warehouse,
    extract: Extract,
    records_df: DataFrame,
    dimensions: facts.Dimensions,
    run_time: datetime,
) -> LoadReport:
    def build_facts(valid_df: DataFrame) -> DataFrame:
        return facts.build_order_facts(
            _get_latest_records(valid_df, "fact_order"),
            dimensions,
            run_time,
            key_source=records_df,
        )

    validated_df = validate_records(
        records_df.withColumn("source_id", F.col("order_id")), ORDER_RULES
    )
    return _load_facts(
        warehouse,
        extract,
        "fact_order",
        validated_df,
        quality.CRITICAL_ORDER_COLUMNS,
        build_facts,
    )


def _get_latest_records(df: DataFrame, target: str) -> DataFrame:
    """Deduplicate by the keys and merge rule of ``target``, before any dimension joins."""
    layout = STAR_SCHEMA[target].layout
    return deduplicate_by_key(df, layout.keys, layout.rule)


def _load_facts(
    warehouse: Warehouse,
    extract: Extract,
    target: str,
    validated_df: DataFrame,
    critical_columns: Sequence[str],
    build_facts: Callable[[DataFrame], DataFrame],
    curate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LoadReport:
    """Run the shared load steps, caching ``validated_df`` for both the quarantine and fact writes."""
    source = extract.source
    run_id = extract.run_id
    is_persisted = isinstance(extract, PersistedExtract)

    def write_valid_rows() -> tuple[int, DataFrame]:
        curated_df = curate(filter_valid_records(validated_df))
        curated_df = (
            write_to_zone(warehouse, "curated", source, run_id, curated_df)
            if is_persisted
            else curated_df
        )
        return _merge_facts(warehouse, target, build_facts(curated_df))

    with cached(validated_df):
        metrics, (rows_written, key_gate_df) = run_concurrently(
            warehouse.spark,
            lambda: quarantine_and_measure(
                warehouse, source, run_id, validated_df, critical_columns
            ),
            write_valid_rows,
        )
    failed_gates = record_gates(
        warehouse, source, run_id, [*metrics.gates, key_gate_df]
    )
    if is_persisted:
        commit_bookmark(warehouse, extract)
    report = LoadReport(
        source, run_id, metrics.received, metrics.rejected, rows_written, failed_gates
    )
    log.info("%s: %s", target, report)
    return report


def _merge_facts(
    warehouse: Warehouse, target: str, facts_df: DataFrame
) -> tuple[int, DataFrame]:
    """Merge facts into ``target``. Return the written row count and the key-resolution gate for the whole batch."""
    table_spec = STAR_SCHEMA[target]
    table = warehouse.table(target)
    facts_df = facts_df.select(*table_spec.stored_columns)
    orphan_conditions = quality.unresolved_key_conditions(table_spec.surrogate_keys)
    if table.is_empty():
        # The initial load needs no staging. The table then holds only this batch, so count from the table.
        rows_written = merge(table, facts_df)
        counter = ConditionCounter(
            table.read().select(*table_spec.surrogate_keys), orphan_conditions
        )
        counter.rows.count()
    else:
        counter = ConditionCounter(facts_df, orphan_conditions)
        rows_written = merge(table, counter.rows)
    return rows_written, quality.evaluate_key_resolution(counter.counts("orphan_rows"))
