"""Collect load metrics, record quality gate results and alert on failures.

Metrics are observed during existing writes, so the gates need no extra pass over the data. A failed gate
never stops a load.
"""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quayline.execution import create_small_dataframe
from quayline.operators import quality
from quayline.operators.joins import union_all
from quayline.operators.validation import rejected
from quayline.storage.warehouse import Warehouse

# Attach a handler to this logger to send failed gates to a pager or a chat channel.
alerts = logging.getLogger("quayline.alerts")


class ConditionCounter:
    """Counts the rows of ``df`` that match each subject's condition during the first action on ``self.rows``."""

    def __init__(self, rows: DataFrame, conditions: Mapping[str, Column]) -> None:
        self._subjects = list(conditions)
        self._observation = Observation()
        count_columns = [
            F.count_if(condition).alias(subject)
            for subject, condition in conditions.items()
        ]
        self.rows = rows.observe(
            self._observation, F.count("*").alias("total_rows"), *count_columns
        )

    def total(self) -> int:
        """Return the total row count."""
        return self._observation.get["total_rows"]

    def counts(self, count_column: str) -> DataFrame:
        """Return one row per ``subject``, with ``total_rows`` and the subject's count in ``count_column``."""
        metrics = self._observation.get
        rows = [
            (subject, metrics["total_rows"], metrics[subject])
            for subject in self._subjects
        ]
        return create_small_dataframe(
            self.rows.sparkSession,
            rows,
            f"subject string, total_rows bigint, {count_column} bigint",
        )


class IngestionMetrics(NamedTuple):
    """A run's received and rejected row counts, with its row-count and null-rate gate results."""

    received: int
    rejected: int
    gates: list[DataFrame]


def quarantine_and_measure(
    warehouse: Warehouse,
    source: str,
    run_id: str,
    validated_df: DataFrame,
    critical_columns: Sequence[str],
) -> IngestionMetrics:
    """Quarantine rows with a rejection ``reason`` and collect metrics on all rows in the same pass."""
    counter = ConditionCounter(
        validated_df,
        quality.missing_value_conditions(source, validated_df, critical_columns),
    )
    rejected_count = warehouse.table(source, zone="quarantine").append(
        rejected(counter.rows), run_id
    )
    received_count = counter.total()
    row_counts_df = create_small_dataframe(
        warehouse.spark,
        [(source, received_count, received_count - rejected_count)],
        "subject string, rows_in bigint, rows_out bigint",
    )
    gate_dfs = [
        quality.evaluate_row_counts(row_counts_df),
        quality.evaluate_null_rates(counter.counts("null_rows")),
    ]
    return IngestionMetrics(received_count, rejected_count, gate_dfs)


def quarantine_orphans(
    warehouse: Warehouse,
    source: str,
    facts_df: DataFrame,
    id_column: str,
    time_column: str,
    natural_keys: Mapping[str, str],
) -> DataFrame:
    """Quarantine unresolved natural keys and return the key-resolution gate computed in the same pass."""
    keys_df = facts_df.select(
        id_column, time_column, *natural_keys, *natural_keys.values()
    )
    counter = ConditionCounter(keys_df, quality.unresolved_key_conditions(natural_keys))
    orphans_df = quality.find_orphans(
        counter.rows, id_column, time_column, natural_keys
    )
    warehouse.table(f"orphaned_{source}", zone="quarantine").append(
        orphans_df, "latest"
    )
    return quality.evaluate_key_resolution(counter.counts("orphan_rows"))


def record_gates(
    warehouse: Warehouse, source: str, run_id: str, gate_dfs: Sequence[DataFrame]
) -> list[str]:
    """Write a run's gate results, log an alert for each failure and return the failed subjects."""
    results_df = union_all(
        df.select("gate", "subject", "observed", "passed") for df in gate_dfs
    )
    table = warehouse.table(source, zone="gates")
    table.append(
        results_df.withColumns({"source": F.lit(source), "run_id": F.lit(run_id)}).hint(
            "rebalance"
        ),
        run_id,
    )
    return alert_on_failures(table.read_run(run_id), source)


def alert_on_failures(results_df: DataFrame, source: str) -> list[str]:
    """Log an alert for each gate failure and return the failed subjects. A gate has one row per subject."""
    failures = (
        results_df.filter("NOT passed").select("gate", "subject", "observed").collect()
    )
    for gate, subject, observed in failures:
        alerts.warning(
            "%s: gate %s failed for %s, observed %s", source, gate, subject, observed
        )
    return sorted(failure.subject for failure in failures)
