"""Reference SQL and result checks for every plan."""

from collections.abc import Callable
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc

from quayline.functions.times import utc_now
from quayline.plans import (
    demand,
    demand_sql,
    dimensions,
    dimensions_sql,
    ingest,
    ingest_sql,
    loads,
    loads_sql,
    orders,
    orders_sql,
    quality,
    quality_sql,
    shipments,
    shipments_sql,
    streams,
    streams_sql,
    telemetry,
    telemetry_sql,
)
from tests.support import model_checks
from tests.support.comparison import assert_same_table, run_sql

Check = Callable[[pa.Table, str], None]


def matches_sql(sql: str) -> Check:
    """Build a check that the result matches the output of ``sql``."""
    return lambda result, data_dir: assert_same_table(result, run_sql(data_dir, sql))


def matches_sql_with_recent_load(sql: str) -> Check:
    """Build a check that ``loaded_at`` is within the last hour and the other columns match the output of ``sql``."""

    def check(result: pa.Table, data_dir: str) -> None:
        assert all(
            timedelta() < utc_now() - ts < timedelta(hours=1)
            for ts in set(result["loaded_at"].to_pylist())
        )
        matches_sql(sql)(result.drop_columns("loaded_at"), data_dir)

    return check


def matches_sql_with_new_keys(sql: str, entity: str, first_load: bool = False) -> Check:
    """Build a check against ``sql`` that expects a unique surrogate key above the stored maximum where it has null."""
    natural_key = f"{entity}_id"
    surrogate_key = f"{entity}_sk"

    def check(result: pa.Table, data_dir: str) -> None:
        existing_keys = (
            []
            if first_load
            else run_sql(data_dir, f"FROM dim_{entity}")[surrogate_key].to_pylist()
        )
        is_new_key = pc.greater(result[surrogate_key], max(existing_keys, default=0))
        new_rows = result.filter(is_new_key)
        assert result[surrogate_key].null_count == 0
        assert (
            len(new_rows[natural_key].unique())
            == len(new_rows[surrogate_key].unique())
            == new_rows.num_rows
        )
        masked_keys = pc.if_else(is_new_key, None, result[surrogate_key])
        matches_sql(sql)(
            result.drop_columns(surrogate_key).append_column(
                surrogate_key, masked_keys
            ),
            data_dir,
        )

    return check


def repaired_orphans(result: pa.Table, data_dir: str) -> None:
    """Assert that exactly the repaired orders have a surrogate key, and that it is new and unique to their product."""
    matches_sql(dimensions_sql.FORMER_ORPHANS)(
        result.drop_columns("product_sk"), data_dir
    )
    assert result["repaired"].to_pylist() == result["product_sk"].is_valid().to_pylist()
    keys = (
        result.filter(result["repaired"])
        .to_pandas()[["product_id", "product_sk"]]
        .drop_duplicates()
    )
    assert keys.product_id.is_unique and keys.product_sk.is_unique
    assert (
        keys.product_sk
        > max(
            run_sql(data_dir, "FROM dim_product")["product_sk"].to_pylist(), default=0
        )
    ).all()


SQL = {
    orders.kpi_summary: orders_sql.KPI_SUMMARY,
    orders.kpi_otif: orders_sql.KPI_OTIF,
    orders.kpi_fill_rate: orders_sql.KPI_FILL_RATE,
    orders.kpi_avg_lead_time: orders_sql.KPI_AVG_LEAD_TIME,
    orders.kpi_backorder_rate: orders_sql.KPI_BACKORDER_RATE,
    orders.kpi_by_dimension: orders_sql.KPI_BY_DIMENSION,
    orders.kpi_rolling_trend: orders_sql.KPI_ROLLING_TREND,
    orders.kpi_snapshot_backfill: orders_sql.KPI_SNAPSHOT_BACKFILL,
    orders.publish_kpis: orders_sql.PUBLISH_KPIS,
    orders.supplier_scorecard: orders_sql.SUPPLIER_SCORECARD,
    orders.otif_miss_reasons: orders_sql.OTIF_MISS_REASONS,
    orders.open_order_backlog: orders_sql.OPEN_ORDER_BACKLOG,
    orders.approx_lead_time_percentiles: orders_sql.LEAD_TIME_PERCENTILES,
    orders.perfect_order_rate: orders_sql.PERFECT_ORDER_RATE,
    shipments.shipment_flags: shipments_sql.SHIPMENT_FLAGS,
    shipments.shipment_legs: shipments_sql.SHIPMENT_LEGS,
    shipments.lane_performance: shipments_sql.LANE_PERFORMANCE,
    shipments.carrier_scorecard: shipments_sql.CARRIER_SCORECARD,
    shipments.weather_with_warehouse: shipments_sql.WEATHER_WITH_WAREHOUSE,
    shipments.shipment_weather_at_dispatch: shipments_sql.SHIPMENT_WEATHER_AT_DISPATCH,
    shipments.weather_delay_impact: shipments_sql.WEATHER_DELAY_IMPACT,
    telemetry.telemetry_windows: telemetry_sql.TELEMETRY_WINDOWS,
    telemetry.telemetry_windows_dense: telemetry_sql.TELEMETRY_WINDOWS_DENSE,
    telemetry.telemetry_with_shipment: telemetry_sql.TELEMETRY_WITH_SHIPMENT,
    telemetry.cold_chain_alerts: telemetry_sql.COLD_CHAIN_ALERTS,
    telemetry.cold_chain_breach_count: telemetry_sql.COLD_CHAIN_BREACH_COUNT,
    telemetry.cold_chain_excursions: telemetry_sql.COLD_CHAIN_EXCURSIONS,
    telemetry.shipment_cold_chain_report: telemetry_sql.SHIPMENT_COLD_CHAIN_REPORT,
    telemetry.shipment_kinetic_temperature: telemetry_sql.SHIPMENT_KINETIC_TEMPERATURE,
    telemetry.stuck_temperature_probes: telemetry_sql.STUCK_TEMPERATURE_PROBES,
    telemetry.shipment_routes: telemetry_sql.SHIPMENT_ROUTES,
    telemetry.cold_chain_by_carrier: telemetry_sql.COLD_CHAIN_BY_CARRIER,
    telemetry.device_reporting_gaps: telemetry_sql.DEVICE_REPORTING_GAPS,
    telemetry.alert_latency_sla: telemetry_sql.ALERT_LATENCY_SLA,
    telemetry.zscore_anomalies: telemetry_sql.ZSCORE_ANOMALIES,
    telemetry.zscore_anomalies_by_device: telemetry_sql.ZSCORE_ANOMALIES_BY_DEVICE,
    telemetry.approx_top_breach_devices: telemetry_sql.TOP_BREACH_DEVICES,
    demand.daily_demand: demand_sql.DAILY_DEMAND,
    demand.demand_features: demand_sql.DEMAND_FEATURES,
    demand.demand_lags: demand_sql.DEMAND_LAGS,
    demand.demand_rolling_mean: demand_sql.DEMAND_ROLLING_MEAN,
    demand.demand_rolling_std: demand_sql.DEMAND_ROLLING_STD,
    demand.calendar_features: demand_sql.CALENDAR_FEATURES,
    demand.holiday_flag: demand_sql.HOLIDAY_FLAG,
    demand.demand_features_calendar: demand_sql.DEMAND_FEATURES_CALENDAR,
    demand.demand_features_refresh: demand_sql.DEMAND_FEATURES_REFRESH,
    demand.weather_enrich: demand_sql.WEATHER_ENRICH,
    demand.warehouse_demand_features: demand_sql.WAREHOUSE_DEMAND_FEATURES,
    demand.demand_patterns: demand_sql.DEMAND_PATTERNS,
    demand.demand_baseline_backtest: demand_sql.DEMAND_BASELINE_BACKTEST,
    demand.demand_exponential_smoothing: demand_sql.DEMAND_EXPONENTIAL_SMOOTHING,
    dimensions.load_dim_time: dimensions_sql.CALENDAR,
    dimensions.dim_time: dimensions_sql.CALENDAR,
    dimensions.scd2_current: dimensions_sql.SCD2_CURRENT,
    dimensions.scd2_classify: dimensions_sql.SCD2_CLASSIFY,
    dimensions.scd2_diff: dimensions_sql.SCD2_DIFF,
    dimensions.scd2_new_records: dimensions_sql.SCD2_NEW_RECORDS,
    dimensions.scd2_expiring_records: dimensions_sql.SCD2_EXPIRING_RECORDS,
    dimensions.scd2_unchanged_records: dimensions_sql.SCD2_UNCHANGED_RECORDS,
    dimensions.scd2_change_counts: dimensions_sql.SCD2_CHANGE_COUNTS,
    dimensions.scd2_history_backfill: dimensions_sql.SUPPLIER_HISTORY,
    dimensions.scd2_integrity_audit: dimensions_sql.SCD2_INTEGRITY_AUDIT,
    ingest.scan_orders_csv: ingest_sql.SCAN_ORDERS_CSV,
    ingest.scan_telemetry_csv: ingest_sql.SCAN_TELEMETRY_CSV,
    ingest.run_csv_report: ingest_sql.CSV_REPORT,
    ingest.normalize_erp_orders: ingest_sql.NORMALIZE_ERP_ORDERS,
    ingest.extract_orders_since: ingest_sql.EXTRACT_ORDERS_SINCE,
    ingest.extract_incremental: ingest_sql.EXTRACT_INCREMENTAL,
    ingest.filter_topic: ingest_sql.FILTER_TOPIC,
    ingest.decode_telemetry: ingest_sql.DECODE_TELEMETRY,
    ingest.telemetry_rejects: ingest_sql.TELEMETRY_REJECTS,
    ingest.flatten_weather: ingest_sql.FLATTEN_WEATHER,
    ingest.weather_snapshots: ingest_sql.CURRENT_WAREHOUSE_WEATHER,
    quality.validate_orders: quality_sql.VALIDATE_ORDERS,
    quality.validate_shipments: quality_sql.VALIDATE_SHIPMENTS,
    quality.validate_telemetry: quality_sql.VALIDATE_TELEMETRY,
    quality.validate_suppliers: quality_sql.VALIDATE_SUPPLIERS,
    quality.validate_weather: quality_sql.VALIDATE_WEATHER,
    quality.dq_row_count_ratio: quality_sql.DQ_ROW_COUNT_RATIO,
    quality.dq_null_rate: quality_sql.DQ_NULL_RATE,
    quality.dq_key_resolution: quality_sql.DQ_KEY_RESOLUTION,
    quality.dq_gates_by_batch: quality_sql.DQ_GATES_BY_BATCH,
    quality.order_shipment_reconciliation: quality_sql.ORDER_SHIPMENT_RECONCILIATION,
    loads.load_wms_shipments: loads_sql.LOAD_WMS_SHIPMENTS,
    loads.load_sensor_readings: loads_sql.FACT_TELEMETRY,
    loads.load_weather: loads_sql.FACT_WEATHER,
    loads.load_carrier_tracking: loads_sql.TRACKED_SHIPMENTS,
    loads.load_order_fulfillment: loads_sql.ORDER_FULFILLMENT,
    loads.refresh_star_schema: loads_sql.REFRESH_STAR_SCHEMA,
    loads.create_star_schema: loads_sql.CREATE_STAR_SCHEMA,
    loads.raw_to_curated: loads_sql.RAW_TO_CURATED,
    loads.write_fact: loads_sql.WRITE_FACT,
    loads.write_fact_append: loads_sql.WRITE_FACT_APPEND,
    loads.clustered_fact_write: loads_sql.CLUSTERED_FACT_WRITE,
    loads.upsert_fact: loads_sql.UPSERT_FACT,
    loads.fact_order: loads_sql.FACT_ORDER,
    loads.fact_shipment: loads_sql.FACT_SHIPMENT,
    loads.fact_telemetry: loads_sql.FACT_TELEMETRY,
    loads.fact_weather: loads_sql.FACT_WEATHER,
    streams.stream_telemetry_source: ingest_sql.FILTER_TOPIC,
    streams.stream_telemetry_ingest: streams_sql.STREAM_TELEMETRY_INGEST,
    streams.stream_dedup_readings: streams_sql.STREAM_DEDUP_READINGS,
    streams.stream_telemetry_windows: streams_sql.STREAM_TELEMETRY_WINDOWS,
    streams.stream_windows_with_cutoff: streams_sql.STREAM_WINDOWS_WITH_CUTOFF,
    streams.stream_cold_chain_alerts: streams_sql.STREAM_COLD_CHAIN_ALERTS,
    streams.stream_shipment_alerts: streams_sql.STREAM_SHIPMENT_ALERTS,
    streams.stream_breach_incidents: streams_sql.STREAM_BREACH_INCIDENTS,
    streams.stream_device_status: streams_sql.STREAM_DEVICE_STATUS,
    streams.stream_zscore_anomalies: streams_sql.STREAM_ZSCORE_ANOMALIES,
    streams.stream_kpi_refresh: streams_sql.STREAM_KPI_REFRESH,
    streams.stream_supplier_history: dimensions_sql.SUPPLIER_HISTORY,
    streams.stream_silent_device_alerts: streams_sql.SILENT_DEVICE_ALERTS,
}

CHECKS: dict[Callable, Check] = {
    loads.load_erp_orders: matches_sql_with_recent_load(loads_sql.ERP_ORDER_FACTS),
    loads.load_order_records: matches_sql_with_recent_load(
        loads_sql.EXPORTED_ORDER_FACTS
    ),
    dimensions.load_dim_supplier: matches_sql_with_new_keys(
        dimensions_sql.SUPPLIER_VERSIONS, "supplier"
    ),
    dimensions.load_dim_warehouse: matches_sql_with_new_keys(
        dimensions_sql.WAREHOUSE_VERSIONS, "warehouse"
    ),
    dimensions.load_dim_product: matches_sql_with_new_keys(
        dimensions_sql.PRODUCT_VERSIONS, "product"
    ),
    dimensions.load_dim_carrier: matches_sql_with_new_keys(
        dimensions_sql.CARRIERS, "carrier"
    ),
    dimensions.dim_carrier: matches_sql_with_new_keys(
        dimensions_sql.CARRIERS, "carrier"
    ),
    dimensions.scd2_apply: matches_sql_with_new_keys(
        dimensions_sql.SUPPLIER_VERSIONS, "supplier"
    ),
    dimensions.scd2_initial_load: matches_sql_with_new_keys(
        dimensions_sql.FIRST_SUPPLIER_VERSIONS, "supplier", first_load=True
    ),
    dimensions.surrogate_keys: matches_sql_with_new_keys(
        dimensions_sql.SUPPLIERS_NEEDING_KEYS, "supplier"
    ),
    dimensions.rekey_late_dimensions: repaired_orphans,
    orders.supplier_segments: model_checks.supplier_segments,
    shipments.carrier_adjusted_transit: model_checks.adjusted_transit,
    shipments.late_delivery_risk: model_checks.late_delivery_risk,
    telemetry.zscore_iterative_clipping: model_checks.clipped_baselines,
    telemetry.telemetry_multivariate_anomalies: model_checks.joint_anomalies,
    telemetry.approx_temperature_percentiles: model_checks.temperature_percentiles,
    telemetry.approx_active_devices: model_checks.active_devices,
    demand.demand_forecast_model: model_checks.one_step_forecast,
    demand.demand_forecast_horizon: model_checks.horizon_forecast,
    **{plan: matches_sql(sql) for plan, sql in SQL.items()},
}
