"""Cold-chain monitoring: alerts, excursions, shipment reports and reporting gaps.

The data is skewed: one device or shipment can produce a third of all readings, so no function sorts a whole series.
Readings are processed in time buckets (``slot``) as wide as the maximum allowed gap, so no longer gap can occur
within a bucket, and the results are then merged across buckets.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.columns import all_of, alias_columns, all_not_null
from quayline.functions.numbers import (
    COLD_CHAIN,
    TemperatureRange,
    is_finite,
    percentage,
)
from quayline.functions.times import (
    Duration,
    day_of,
    duration_seconds,
    interval,
    seconds_between,
    time_bucket_index,
)
from quayline.operators.joins import lookup_join
from quayline.operators.precedence import (
    deduplicate_by_key,
    get_latest_orders,
    get_latest_shipments,
    prefer_least,
)
from quayline.operators.series import aggregate_columns
from quayline.operators.versions import with_version
from quayline.schemas import READING_KEY

# The temperature is considered unknown once a device has not reported for longer than this.
MAX_GAP = timedelta(minutes=30)

ALERT_TARGET = timedelta(minutes=5)

# When a reading is delivered more than once, latency is measured on the first delivery.
FIRST_RECEIVED = prefer_least("received_at", "message_id")

ZERO_CELSIUS_IN_KELVIN = 273.15

# The standard pharmacopoeial activation energy, 83.144 kJ/mol, divided by the gas constant.
ACTIVATION_KELVIN = 10_000.0

_EXCURSION_AGGREGATIONS = {
    "started_at": F.min,
    "ended_at": F.max,
    "moments": F.sum,
    "min_temperature_c": F.min,
    "max_temperature_c": F.max,
}


def alerts(readings: DataFrame, allowed: TemperatureRange = COLD_CHAIN) -> DataFrame:
    """Return a critical alert for each out-of-range reading. Stateless, so it also works on streaming DataFrames."""
    lineage_cols = ["message_id"] if "message_id" in readings.columns else []
    return readings.filter(allowed.breached()).select(
        *lineage_cols,
        "device_id",
        "shipment_id",
        "reading_timestamp",
        *alias_columns(
            metric=F.lit("temperature_c"),
            value="temperature_c",
            min_allowed=F.lit(float(allowed.low)),
            max_allowed=F.lit(float(allowed.high)),
            severity=F.lit("CRITICAL"),
        ),
    )


def breach_count(
    readings: DataFrame, allowed: TemperatureRange = COLD_CHAIN
) -> DataFrame:
    """Return one row with the number of out-of-range readings (not excursions)."""
    return alerts(readings, allowed).agg(*alias_columns(breach_count="count(*)"))


def find_top_breach_devices(
    readings: DataFrame, min_share: float, allowed: TemperatureRange = COLD_CHAIN
) -> DataFrame:
    """Return the devices that raise at least ``min_share`` of all alerts, with their exact number of ``breaches``."""
    counts = (
        alerts(readings, allowed)
        .groupBy("device_id")
        .agg(*alias_columns(breaches="count(*)"))
    )
    return counts.filter(
        F.col("breaches") / counts.agg(F.sum("breaches")).scalar() >= min_share
    )


def flag_breached_shipments(
    readings: DataFrame, allowed: TemperatureRange = COLD_CHAIN
) -> DataFrame:
    """For each shipment with temperature readings, flag whether any was out of range."""
    return (
        readings.filter(
            all_not_null("shipment_id", "temperature_c") & ~F.isnan("temperature_c")
        )
        .groupBy("shipment_id")
        .agg(F.bool_or(allowed.breached()).alias("breached"))
    )


def detect_excursions(
    readings: DataFrame,
    allowed: TemperatureRange = COLD_CHAIN,
    max_gap: Duration = MAX_GAP,
) -> DataFrame:
    """Merge each device's consecutive breaches into excursions.

    ``moments`` counts distinct timestamps; a timestamp is in breach if any of its readings is out of range.
    An excursion ends at an in-range timestamp or at a reporting gap longer than ``max_gap``.
    """
    # A run enclosed by in-range timestamps is complete. Only runs at a bucket boundary can merge with other runs.
    runs = _find_breach_runs(readings, allowed, max_gap).withColumn(
        "enclosed_at", F.expr("IF(opens_slot OR ends_slot, NULL, started_at)")
    )
    run_window = Window.partitionBy("device_id", "enclosed_at").orderBy("started_at")
    gap = F.col("started_at") - F.lag("ended_at").over(run_window)
    is_continuation = all_of(
        ["opens_slot", F.lag("ends_slot").over(run_window), gap <= interval(max_gap)]
    )
    return (
        runs.withColumn("continues", is_continuation)
        .withColumn(
            "excursion", F.count_if(F.expr("continues IS NOT TRUE")).over(run_window)
        )
        .groupBy("device_id", "enclosed_at", "excursion")
        .agg(*aggregate_columns(_EXCURSION_AGGREGATIONS))
        .select("device_id", *_EXCURSION_AGGREGATIONS)
    )


def _find_breach_runs(
    readings: DataFrame, allowed: TemperatureRange, bucket_width: Duration
) -> DataFrame:
    """Find runs of consecutive breaches within each time bucket, and flag those that touch a bucket boundary."""
    breach_temperature = F.when(allowed.breached(), F.col("temperature_c"))
    bucket_window = Window.partitionBy("device_id", "slot").orderBy("reading_timestamp")
    return (
        _filter_valid_readings(readings, "device_id")
        .groupBy(*READING_KEY)
        .agg(
            *alias_columns(
                lowest=F.min(breach_temperature), highest=F.max(breach_temperature)
            )
        )
        .withColumn("slot", time_bucket_index("reading_timestamp", bucket_width))
        .withColumns(
            {
                "good_before": F.count_if(F.isnull("lowest")).over(bucket_window),
                "ends_slot": F.isnull(F.lead("reading_timestamp").over(bucket_window)),
            }
        )
        .filter("lowest IS NOT NULL")
        .groupBy("device_id", "slot", "good_before")
        .agg(
            *alias_columns(
                started_at="min(reading_timestamp)",
                ended_at="max(reading_timestamp)",
                moments="count(*)",
                min_temperature_c="min(lowest)",
                max_temperature_c="max(highest)",
                opens_slot="good_before = 0",
                ends_slot="bool_or(ends_slot)",
            )
        )
    )


def build_shipment_report(
    readings: DataFrame,
    allowed: TemperatureRange = COLD_CHAIN,
    max_gap: Duration = MAX_GAP,
) -> DataFrame:
    """Report each shipment's min and max temperature, monitored time and time out of range, for release decisions.

    Each timestamp's state is carried forward until the shipment's next timestamp, for at most ``max_gap``.
    """
    next_bucket_at = F.lead("first_at").over(
        Window.partitionBy("shipment_id").orderBy("slot")
    )
    gap_seconds = seconds_between("last_at", F.coalesce(next_bucket_at, "last_at"))
    return (
        _aggregate_shipment_slots(readings, allowed, max_gap)
        .withColumn(
            "tail_seconds", F.least(gap_seconds, F.lit(duration_seconds(max_gap)))
        )
        .groupBy("shipment_id")
        .agg(
            *alias_columns(
                moments="sum(moments)",
                breach_moments="sum(breach_moments)",
                monitored_seconds="double(sum(monitored_seconds + tail_seconds))",
                breach_seconds="double(sum(breach_seconds + IF(ends_in_breach, tail_seconds, 0)))",
                min_temperature_c="min(lowest)",
                max_temperature_c="max(highest)",
            )
        )
        .withColumn("compliant", F.expr("breach_moments = 0"))
    )


def _aggregate_shipment_slots(
    readings: DataFrame, allowed: TemperatureRange, bucket_width: Duration
) -> DataFrame:
    """Aggregate readings by shipment and time bucket. Durations exclude the time after a bucket's last reading."""
    next_reading_at = F.lead("reading_timestamp").over(
        Window.partitionBy("shipment_id", "slot").orderBy("reading_timestamp")
    )
    return (
        _filter_valid_readings(readings, "shipment_id")
        .groupBy("shipment_id", "reading_timestamp")
        .agg(
            *alias_columns(
                lowest="min(temperature_c)",
                highest="max(temperature_c)",
                breach=F.bool_or(allowed.breached()),
            )
        )
        .withColumn("slot", time_bucket_index("reading_timestamp", bucket_width))
        .withColumn(
            "seconds",
            F.zeroifnull(seconds_between("reading_timestamp", next_reading_at)),
        )
        .groupBy("shipment_id", "slot")
        .agg(
            *alias_columns(
                first_at="min(reading_timestamp)",
                last_at="max(reading_timestamp)",
                ends_in_breach="max_by(breach, reading_timestamp)",
                moments="count(*)",
                breach_moments="count_if(breach)",
                monitored_seconds="sum(seconds)",
                breach_seconds="sum(IF(breach, seconds, 0))",
                lowest="min(lowest)",
                highest="max(highest)",
            )
        )
    )


def compute_mean_kinetic_temperature(
    readings: DataFrame, allowed: TemperatureRange = COLD_CHAIN
) -> DataFrame:
    """Compute each shipment's mean kinetic temperature (MKT).

    MKT is the constant temperature that causes the same degradation as the recorded temperatures, so warm periods
    weigh more than in the arithmetic mean. Each monitored five-minute bucket has equal weight, so a device that
    reports more often does not outweigh the others. Values at or below absolute zero are ignored.
    """
    kelvin = F.col("temperature_c") + ZERO_CELSIUS_IN_KELVIN
    mkt_celsius = (
        F.try_divide(F.lit(-ACTIVATION_KELVIN), F.ln(F.avg("ageing_rate")))
        - ZERO_CELSIUS_IN_KELVIN
    )
    return (
        _filter_valid_readings(readings, "shipment_id")
        .filter(kelvin > 0)
        .groupBy("shipment_id", time_bucket_index("reading_timestamp", "5 minutes"))
        .agg(
            *alias_columns(
                temperature_c="avg(temperature_c)",
                ageing_rate=F.avg(F.exp(-ACTIVATION_KELVIN / kelvin)),
            )
        )
        .groupBy("shipment_id")
        .agg(
            *alias_columns(
                windows="count(*)",
                mean_temperature_c="avg(temperature_c)",
                kinetic_temperature_c=mkt_celsius,
            )
        )
        .withColumn("too_warm", F.round("kinetic_temperature_c", 2) > allowed.high)
    )


def detect_stuck_probes(
    readings: DataFrame, min_hours: float, max_gap: Duration = MAX_GAP
) -> DataFrame:
    """Find periods of at least ``min_hours``, from first to last reading, in which a device's temperature was constant.

    A stuck probe may raise no alert, but its readings are no evidence of cold-chain compliance. A period ends at
    a different value or at a reporting gap longer than ``max_gap``.
    """
    hours = (seconds_between("started_at", "ended_at").cast("double") / 3600).alias(
        "hours"
    )
    # A run enclosed by other values within its bucket is complete and nearly always too short, so filter early.
    runs = _find_constant_runs(readings, max_gap).filter(
        F.expr("opens_slot OR ends_slot") | (hours >= min_hours)
    )
    run_window = Window.partitionBy("device_id").orderBy("started_at")
    prev_run = F.lag(F.struct("ends_slot", "temperature_c", "ended_at")).over(
        run_window
    )
    within_gap = F.col("started_at") - prev_run["ended_at"] <= interval(max_gap)
    is_continuation = all_of(
        [
            "opens_slot",
            prev_run["ends_slot"],
            prev_run["temperature_c"] == F.col("temperature_c"),
            within_gap,
        ]
    )
    return (
        runs.withColumn("continues", is_continuation)
        .withColumn(
            "spell", F.count_if(F.expr("continues IS NOT TRUE")).over(run_window)
        )
        .groupBy("device_id", "spell", "temperature_c")
        .agg(*alias_columns(started_at="min(started_at)", ended_at="max(ended_at)"))
        .select("device_id", "started_at", "ended_at", hours, "temperature_c")
        .filter(F.col("hours") >= min_hours)
        .filter("temperature_c IS NOT NULL")
    )


def _find_constant_runs(readings: DataFrame, bucket_width: Duration) -> DataFrame:
    """Find runs of constant temperature within each time bucket.

    A timestamp with conflicting values forms its own run, with a null temperature.
    """
    bucket_window = Window.partitionBy("device_id", "slot").orderBy("reading_timestamp")
    return (
        _filter_valid_readings(readings, "device_id")
        .groupBy(*READING_KEY)
        .agg(
            *alias_columns(
                temperature_c="IF(min(temperature_c) = max(temperature_c), min(temperature_c), NULL)"
            )
        )
        .withColumn("slot", time_bucket_index("reading_timestamp", bucket_width))
        .withColumns(
            {
                "repeats": F.lag("temperature_c").over(bucket_window)
                == F.col("temperature_c"),
                "ends_slot": F.isnull(F.lead("reading_timestamp").over(bucket_window)),
            }
        )
        .withColumn(
            "run", F.count_if(F.expr("repeats IS NOT TRUE")).over(bucket_window)
        )
        .groupBy("device_id", "slot", "run", "temperature_c")
        .agg(
            *alias_columns(
                started_at="min(reading_timestamp)",
                ended_at="max(reading_timestamp)",
                opens_slot="run = 1",
                ends_slot="bool_or(ends_slot)",
            )
        )
    )


def find_reporting_gaps(readings: DataFrame, max_gap: Duration = MAX_GAP) -> DataFrame:
    """Find gaps longer than ``max_gap`` between consecutive readings for each device and shipment."""
    key_cols = ["device_id", "shipment_id"]
    prev_reading_at = F.lag("last_at").over(
        Window.partitionBy(*key_cols).orderBy("slot")
    )
    return (
        readings.filter(all_not_null(*key_cols, "reading_timestamp"))
        .groupBy(
            *key_cols, time_bucket_index("reading_timestamp", max_gap).alias("slot")
        )
        .agg(
            *alias_columns(
                first_at="min(reading_timestamp)", last_at="max(reading_timestamp)"
            )
        )
        .select(
            *key_cols, *alias_columns(gap_start=prev_reading_at, gap_end="first_at")
        )
        .filter(F.expr("gap_end - gap_start") > interval(max_gap))
        .withColumn(
            "gap_seconds", seconds_between("gap_start", "gap_end").cast("double")
        )
    )


def count_breaches_by_carrier(
    shipment_records: DataFrame,
    order_records: DataFrame,
    dim_product: DataFrame,
    readings: DataFrame,
    allowed: TemperatureRange = COLD_CHAIN,
) -> DataFrame:
    """Count each carrier's total, monitored and breached cold-chain shipments.

    Uses the latest record of each shipment and order, and the product's ``is_cold_chain`` flag as of ``shipped_at``.
    """
    breach_flags = flag_breached_shipments(
        readings.filter(is_finite("temperature_c")), allowed
    )
    shipments = get_latest_shipments(shipment_records).join(
        breach_flags, "shipment_id", "left"
    )
    order_products = get_latest_orders(order_records).select("order_id", "product_id")
    shipment_products = lookup_join(
        shipments, order_products, ["order_id"], "inner", key_source=shipment_records
    )
    return (
        with_version(
            shipment_products,
            dim_product,
            "product",
            "shipped_at",
            ["is_cold_chain"],
            key_source=order_records,
        )
        .filter("is_cold_chain")
        .groupBy("carrier_id")
        .agg(
            *alias_columns(
                cold_shipments="count(*)",
                monitored="count(breached)",
                breached="count_if(breached)",
            )
        )
        .withColumn("breach_pct", percentage("breached", "monitored"))
    )


def compute_alert_latency(
    readings: DataFrame,
    latency_target: Duration = ALERT_TARGET,
    allowed: TemperatureRange = COLD_CHAIN,
) -> DataFrame:
    """Per received date, count the live readings and breaches whose first delivery missed ``latency_target``."""
    delay = seconds_between("reading_timestamp", "received_at")
    return (
        deduplicate_by_key(readings, READING_KEY, FIRST_RECEIVED)
        .withColumns(
            {
                "delay": delay,
                "late": delay >= duration_seconds(latency_target),
                "breach": allowed.breached(),
            }
        )
        .groupBy(day_of("received_at").alias("received_date"))
        .agg(
            *alias_columns(
                readings="count(*)",
                late_readings="count_if(late)",
                future_readings="count_if(delay < 0)",
                breaches="count_if(breach)",
                late_breaches="count_if(breach AND late)",
                max_delay_seconds="double(max(delay))",
            )
        )
    )


def _filter_valid_readings(readings: DataFrame, key_col: str) -> DataFrame:
    return readings.filter(
        all_not_null(key_col, "reading_timestamp") & is_finite("temperature_c")
    )
