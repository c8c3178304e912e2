"""Streaming ingestion of tracker messages into a raw log, a fact table and a table of deduplicated readings."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayline.execution import cached, materialize, run_concurrently, staged
from quayline.functions.columns import alias_columns
from quayline.functions.numbers import COLD_CHAIN, TemperatureRange
from quayline.jobs.gates import quarantine_and_measure, record_gates
from quayline.operators.facts import telemetry_facts
from quayline.operators.merge import ConflictPolicy
from quayline.operators.precedence import deduplicate_by_key, prefer_least
from quayline.operators.quality import CRITICAL_READING_COLUMNS
from quayline.operators.validation import filter_valid_records, rejected
from quayline.schemas import MESSAGE, READING_KEY
from quayline.sources.messages import TELEMETRY_TOPICS, decode_messages, filter_by_topic
from quayline.storage.merge import merge, read_matching_rows
from quayline.storage.table import BatchId, TableLayout
from quayline.storage.warehouse import STAR_SCHEMA, Warehouse
from quayline.streaming.runner import append_to_log, for_each_batch

log = logging.getLogger(__name__)

MESSAGES = "tracker_messages"
MESSAGE_LOG = "received_messages"
UNIQUE_READINGS = "unique_readings"


class IngestCounts(NamedTuple):
    """Counts of decoded messages, rejected messages and upserted fact rows."""

    readings: int = 0
    rejected: int = 0
    written: int = 0


def start_message_log(
    messages: DataFrame,
    warehouse: Warehouse,
    topics: str = TELEMETRY_TOPICS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append raw messages on the subscribed topics to a log from which other streams can be replayed."""
    return append_to_log(
        filter_by_topic(messages, topics), warehouse, MESSAGE_LOG, interval
    )


def start_ingest(
    messages: DataFrame,
    warehouse: Warehouse,
    source: str = MESSAGES,
    topics: str = TELEMETRY_TOPICS,
    allowed: TemperatureRange = COLD_CHAIN,
    interval: str | None = None,
    on_batch: Callable[[IngestCounts], object] | None = None,
) -> StreamingQuery:
    """Load messages into ``fact_telemetry``, deduplicating readings and quarantining invalid messages."""

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        counts = _ingest_batch(
            warehouse, source, decode_messages(batch_df), str(batch_id), allowed
        )
        log.info("%s, batch %d: %s", source, batch_id.number, counts)
        if on_batch:
            on_batch(counts)

    return for_each_batch(
        filter_by_topic(messages, topics), warehouse, source, process_batch, interval
    )


def ingest_available_messages(
    messages: DataFrame,
    warehouse: Warehouse,
    source: str = MESSAGES,
    topics: str = TELEMETRY_TOPICS,
    allowed: TemperatureRange = COLD_CHAIN,
) -> IngestCounts:
    """Ingest the messages that have arrived since the last run, stop, and return this run's counts."""
    batch_counts: list[IngestCounts] = []
    start_ingest(
        messages, warehouse, source, topics, allowed, on_batch=batch_counts.append
    ).awaitTermination()
    counts = IngestCounts(*map(sum, zip(*batch_counts, strict=True)))
    log.info("%s drained: %s", source, counts)
    return counts


def replay_quarantine(
    warehouse: Warehouse, source: str = MESSAGES, allowed: TemperatureRange = COLD_CHAIN
) -> DataFrame:
    """Reprocess quarantined messages, typically after a decoder update.

    Recovered readings are merged into ``fact_telemetry`` before leaving quarantine, so an interruption loses no data.
    Returns each message's ``outcome``: ``stored``, ``duplicate`` of a higher-precedence reading, or still ``rejected``.
    """
    quarantine_table = warehouse.table(source, zone="quarantine")
    fact_table = warehouse.table("fact_telemetry")
    manifest = quarantine_table.manifest()
    with staged(
        decode_messages(quarantine_table.scan(manifest).select(*MESSAGE))
    ) as decoded_df:
        recovered_df = filter_valid_records(decoded_df)
        if not recovered_df.isEmpty():
            merge(fact_table, to_telemetry_facts(recovered_df, allowed))
            quarantine_table.replace(manifest, manifest.paths, rejected(decoded_df))
        stored_df = read_matching_rows(
            fact_table, telemetry_facts(recovered_df)
        ).filter("message_id IS NOT NULL")
        outcome_expr = "CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN is_stored THEN 'stored' ELSE 'duplicate' END"
        key_exprs = {name: f"IF(reason IS NULL, {name}, NULL)" for name in READING_KEY}
        joined_df = decoded_df.join(
            stored_df.select("message_id", *alias_columns(is_stored="true")),
            "message_id",
            "left",
        )
        return materialize(
            joined_df.select(
                "message_id",
                *alias_columns(outcome=outcome_expr, reason="reason", **key_exprs),
            )
        )


def to_telemetry_facts(
    readings: DataFrame, allowed: TemperatureRange = COLD_CHAIN
) -> DataFrame:
    """Convert decoded readings to ``fact_telemetry`` rows, keeping the first delivery of each reading."""
    return telemetry_facts(_deduplicate_readings(readings), allowed).select(
        *STAR_SCHEMA["fact_telemetry"].stored_columns
    )


def deduplication_layout(keys: tuple[str, ...] = READING_KEY) -> TableLayout:
    """Return a table layout that deduplicates readings by keeping the first row stored for each key."""
    return TableLayout(
        keys, ConflictPolicy.STORED, time="reading_timestamp", key_fixes_time=True
    )


def start_deduplication(
    readings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Insert new readings into ``unique_readings``, dropping duplicates no matter how late they arrive."""
    table = warehouse.table(UNIQUE_READINGS, deduplication_layout())

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        merge(table, _deduplicate_readings(batch_df))

    return for_each_batch(readings, warehouse, UNIQUE_READINGS, process_batch, interval)


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    return deduplicate_by_key(readings, READING_KEY, prefer_least("message_id"))


def _ingest_batch(
    warehouse: Warehouse,
    source: str,
    decoded_df: DataFrame,
    run_id: str,
    allowed: TemperatureRange,
) -> IngestCounts:
    with cached(
        decoded_df.withColumn("payload", F.expr("IF(reason IS NULL, NULL, payload)"))
    ) as validated_df:
        facts_df = to_telemetry_facts(filter_valid_records(validated_df), allowed)
        metrics, written_count = run_concurrently(
            warehouse.spark,
            lambda: quarantine_and_measure(
                warehouse, source, run_id, validated_df, CRITICAL_READING_COLUMNS
            ),
            lambda: merge(warehouse.table("fact_telemetry"), facts_df),
        )
    record_gates(warehouse, source, run_id, metrics.gates)
    return IngestCounts(
        metrics.received - metrics.rejected, metrics.rejected, written_count
    )
