"""Input loaders and default dates shared across plans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayline.functions.columns import all_not_null
from quayline.functions.text import strip
from quayline.operators import demand
from quayline.operators.precedence import get_latest_orders, get_latest_shipments
from quayline.schemas import READING_KEY
from quayline.sources.landing import read_table
from quayline.sources.weather_responses import extract_weather_snapshots

# By default, plans report on the fiscal year ending 30 June 2022 and treat its last month as new data.
AS_OF = date(2022, 7, 1)
LAST_DAY = date(2022, 6, 30)
LAST_MONTH_START = date(2022, 6, 1)
LAST_TWO_MONTHS_START = date(2022, 5, 1)
SECOND_HALF_START = date(2022, 1, 1)


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each order, without validation."""
    return get_latest_orders(read_table(spark, data_dir, "order_records"))


def shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each shipment, without validation."""
    return get_latest_shipments(read_table(spark, data_dir, "wms_shipments"))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw logger readings with a non-null device ID and timestamp."""
    return read_table(spark, data_dir, "sensor_readings").filter(
        all_not_null(*READING_KEY)
    )


def load_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``readings`` with whitespace stripped from the device and shipment IDs."""
    return readings(spark, data_dir).withColumns(
        {name: strip(name) for name in ("device_id", "shipment_id")}
    )


def load_weather_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid weather responses as snapshots."""
    return extract_weather_snapshots(read_table(spark, data_dir, "weather_responses"))


def load_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total quantity ordered per product and day."""
    return demand.aggregate_daily_demand(orders(spark, data_dir))
