"""Map the ERP system's order table to the order schema."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline import schemas
from quayline.sources.incremental import rows_since

# Maps each order column to its ERP source column.
ERP_COLUMNS = {
    "order_id": "vbeln",
    "customer_id": "kunnr",
    "supplier_id": "lifnr",
    "warehouse_id": "werks",
    "product_id": "matnr",
    "quantity_ordered": "kwmeng",
    "quantity_shipped": "lmeng",
    "unit_price": "netpr",
    "currency": "waers",
    "order_date": "erdat",
    "requested_delivery": "edatu",
}


def to_orders(erp_df: DataFrame) -> DataFrame:
    """Cast ERP rows to the order schema. Quantities are truncated to integers; a null shipped quantity becomes 0."""
    order_cols = [
        F.col(source).try_cast(schemas.ORDER[name]).alias(name)
        for name, source in ERP_COLUMNS.items()
    ]
    return erp_df.select(*order_cols).fillna({"quantity_shipped": 0})


def orders_created_since(erp_df: DataFrame, since: date | datetime) -> DataFrame:
    """Return orders created on or after ``since``. Updates to older orders are not captured."""
    return to_orders(rows_since(erp_df, ERP_COLUMNS["order_date"], since))
