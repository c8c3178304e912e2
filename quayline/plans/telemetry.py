"""Query plans for sensor telemetry: window aggregates, cold-chain compliance and anomaly detection."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayline.functions.numbers import COLD_CHAIN, TemperatureRange, is_finite
from quayline.functions.times import Duration
from quayline.models import clipping, mahalanobis
from quayline.operators import anomalies, cold_chain, routes, shipments, telemetry
from quayline.operators.anomalies import MIN_VALUES, SCORE_TOLERANCE, Z_THRESHOLD
from quayline.plans import inputs
from quayline.schemas import READING_KEY
from quayline.sources.incremental import rows_before, rows_since
from quayline.sources.landing import read_table
from quayline.sources.messages import extract_valid_readings

CONDITION_MEASURES = ("temperature_c", "humidity_pct", "shock_g")


def telemetry_windows(
    spark: SparkSession, data_dir: str, widths_minutes: Sequence[int] = (1, 5, 60)
) -> DataFrame:
    """Aggregate temperature, humidity and shock per device for each window size."""
    return telemetry.windows(
        read_table(spark, data_dir, "sensor_readings"), widths_minutes
    )


def telemetry_windows_dense(
    spark: SparkSession, data_dir: str, width: Duration = "5 minutes"
) -> DataFrame:
    """Resample each device to a regular time series from its first to its last reading, including empty windows."""
    return telemetry.build_dense_windows(
        read_table(spark, data_dir, "sensor_readings"), width
    )


def telemetry_with_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its shipment's order, carrier and lane."""
    readings = inputs.readings(spark, data_dir).select(
        "device_id", "shipment_id", "reading_timestamp", "temperature_c"
    )
    return shipments.with_shipment(
        telemetry.prepare_readings(readings), inputs.shipments(spark, data_dir)
    )


def cold_chain_alerts(
    spark: SparkSession, data_dir: str, allowed: TemperatureRange = COLD_CHAIN
) -> DataFrame:
    """Return a critical alert for each reading outside the allowed temperature range."""
    return cold_chain.alerts(inputs.load_clean_readings(spark, data_dir), allowed)


def cold_chain_breach_count(
    spark: SparkSession, data_dir: str, allowed: TemperatureRange = COLD_CHAIN
) -> DataFrame:
    """Count the readings outside the allowed temperature range."""
    return cold_chain.breach_count(inputs.readings(spark, data_dir), allowed)


def cold_chain_excursions(
    spark: SparkSession, data_dir: str, allowed: TemperatureRange = COLD_CHAIN
) -> DataFrame:
    """Group each device's consecutive breaches into excursions with start, end and min/max temperature."""
    return cold_chain.detect_excursions(
        read_table(spark, data_dir, "sensor_readings"), allowed
    )


def shipment_cold_chain_report(
    spark: SparkSession, data_dir: str, allowed: TemperatureRange = COLD_CHAIN
) -> DataFrame:
    """Summarize temperature compliance per shipment to support product release decisions."""
    return cold_chain.build_shipment_report(
        read_table(spark, data_dir, "sensor_readings"), allowed
    )


def shipment_kinetic_temperature(
    spark: SparkSession, data_dir: str, allowed: TemperatureRange = COLD_CHAIN
) -> DataFrame:
    """Compute mean kinetic temperature per shipment, which can justify releasing goods after an excursion."""
    return cold_chain.compute_mean_kinetic_temperature(
        read_table(spark, data_dir, "sensor_readings"), allowed
    )


def stuck_temperature_probes(
    spark: SparkSession, data_dir: str, min_hours: float = 3.0
) -> DataFrame:
    """Find periods of at least ``min_hours`` with a constant temperature, which indicate an unreliable probe."""
    return cold_chain.detect_stuck_probes(
        read_table(spark, data_dir, "sensor_readings"), min_hours
    )


def shipment_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance travelled, direct distance and stationary time per shipment and device."""
    return routes.summarize_trips(read_table(spark, data_dir, "sensor_readings"))


def cold_chain_by_carrier(
    spark: SparkSession, data_dir: str, allowed: TemperatureRange = COLD_CHAIN
) -> DataFrame:
    """Count monitored and breached cold-chain shipments per carrier."""
    tables = ("wms_shipments", "order_records", "dim_product", "sensor_readings")
    return cold_chain.count_breaches_by_carrier(
        *[read_table(spark, data_dir, name) for name in tables], allowed
    )


def device_reporting_gaps(
    spark: SparkSession, data_dir: str, max_gap: Duration = cold_chain.MAX_GAP
) -> DataFrame:
    """Find reporting gaps per device and shipment, during which cold-chain compliance cannot be verified."""
    return cold_chain.find_reporting_gaps(
        read_table(spark, data_dir, "sensor_readings"), max_gap
    )


def alert_latency_sla(
    spark: SparkSession, data_dir: str, target: Duration = cold_chain.ALERT_TARGET
) -> DataFrame:
    """Count the live readings and breaches per day that arrived too late to meet the alert latency target."""
    return cold_chain.compute_alert_latency(
        extract_valid_readings(read_table(spark, data_dir, "sensor_messages")), target
    )


def zscore_anomalies(
    spark: SparkSession,
    data_dir: str,
    metric: str = "temperature_c",
    threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Detect z-score anomalies in ``metric`` against the global mean across all devices."""
    return anomalies.zscore_anomalies(
        inputs.load_clean_readings(spark, data_dir), [metric], threshold
    )


def zscore_anomalies_by_device(
    spark: SparkSession, data_dir: str, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Detect z-score anomalies in temperature, humidity and shock against each device's own baseline."""
    readings = inputs.load_clean_readings(spark, data_dir)
    return anomalies.zscore_anomalies(
        readings, CONDITION_MEASURES, threshold - SCORE_TOLERANCE, by=["device_id"]
    )


def zscore_iterative_clipping(
    spark: SparkSession, data_dir: str, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Compute each device's baseline temperature, removing outliers by iterative sigma clipping."""
    return clipping.compute_sigma_clipped_baselines(
        inputs.readings(spark, data_dir), threshold=threshold
    )


def telemetry_multivariate_anomalies(
    spark: SparkSession,
    data_dir: str,
    score_from: date = inputs.LAST_TWO_MONTHS_START,
    threshold: float = 3.0,
) -> DataFrame:
    """Detect recent temperature, humidity and shock anomalies with a Mahalanobis model fitted on earlier readings."""
    readings = inputs.readings(spark, data_dir).select(
        *READING_KEY, *CONDITION_MEASURES
    )
    for measure in CONDITION_MEASURES:
        readings = readings.filter(is_finite(measure))
    training_df = rows_before(readings, "reading_timestamp", score_from)
    model = mahalanobis.fit_mahalanobis_model(
        training_df, CONDITION_MEASURES, MIN_VALUES
    )
    return mahalanobis.detect_multivariate_anomalies(
        rows_since(readings, "reading_timestamp", score_from), model, threshold
    )


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly temperature percentiles per carrier to show how close each is to the allowed limits."""
    enriched_df = shipments.with_shipment(
        read_table(spark, data_dir, "sensor_readings"),
        inputs.shipments(spark, data_dir),
    )
    return telemetry.estimate_monthly_temperature_percentiles(
        enriched_df, ["carrier_id"]
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily active devices and rolling 30-day distinct counts of devices and monitored shipments."""
    return telemetry.estimate_active_devices(
        read_table(spark, data_dir, "sensor_readings")
    )


def approx_top_breach_devices(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the devices that each account for at least ``min_share`` of all cold-chain alerts."""
    devices = cold_chain.find_top_breach_devices(
        inputs.readings(spark, data_dir), min_share
    )
    return devices.withColumnRenamed("breaches", "breaches_estimate")
