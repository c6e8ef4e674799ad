"""Declared schemas of the landing tables, in source column order."""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# One row per line of the order export.
ORDER_LINE_FIELDS: list[tuple[str, T.DataType]] = [
    ("source_line", _L), ("type", _S), ("days_for_shipping_real", _L),
    ("days_for_shipment_scheduled", _L), ("benefit_per_order", _D), ("sales_per_customer", _D),
    ("delivery_status", _S), ("late_delivery_risk", _L), ("category_id", _L), ("category_name", _S),
    ("customer_city", _S), ("customer_country", _S), ("customer_email", _S), ("customer_fname", _S),
    ("order_customer_id", _L), ("customer_lname", _S), ("customer_segment", _S),
    ("customer_state", _S), ("customer_street", _S), ("customer_zipcode", _S),
    ("department_id", _L), ("department_name", _S), ("latitude", _D), ("longitude", _D),
    ("market", _S), ("order_city", _S), ("order_country", _S), ("order_date_dateorders", _S),
    ("order_id", _L), ("order_item_cardprod_id", _L), ("order_item_discount", _D),
    ("order_item_discount_rate", _D), ("order_item_id", _L), ("order_item_product_price", _D),
    ("order_item_profit_ratio", _D), ("order_item_quantity", _L), ("sales", _D),
    ("order_item_total", _D), ("order_profit_per_order", _D), ("order_region", _S),
    ("order_state", _S), ("order_status", _S), ("product_card_id", _L),
    ("product_description", _S), ("product_image", _S), ("product_name", _S),
    ("product_price", _D), ("product_status", _L), ("shipping_date_dateorders", _S),
    ("shipping_mode", _S),
]
ORDER_LINES = _struct(ORDER_LINE_FIELDS)

# Fields of one order message: every order line column except the position and
# the long description, plus the producer's ingestion stamp.
ORDER_MESSAGE = _struct(
    [f for f in ORDER_LINE_FIELDS if f[0] not in ("source_line", "product_description")]
    + [("kafka_ingested_at", _S)]
)

ORDER_RETURNS = _struct([
    ("source_line", _L), ("return_id", _S), ("order_id", _S), ("return_date", T.DateType()),
    ("return_reason", _S), ("refund_amount", T.DecimalType(10, 2)),
])

CUSTOMER_COMPLAINTS = _struct([
    ("source_line", _L), ("complaint_id", _S), ("customer_id", _S),
    ("complaint_date", T.DateType()), ("complaint_type", _S), ("resolved", _S),
])

STORE_REGIONS = _struct([
    ("source_line", _L), ("store_id", _S), ("store_name", _S), ("city", _S), ("country", _S),
    ("region", _S), ("manager_name", _S), ("open_date", _S),
])

FX_RATE_DOCS = _struct([("file_name", _S), ("run_date", T.DateType()), ("payload", _S)])

# Shape of one daily exchange-rate document.
RATE_DOCUMENT = T.StructType([
    T.StructField("base", _S, True),
    T.StructField("date", _S, True),
    T.StructField("rates", T.MapType(_S, _D, True), True),
])

# Messages as a broker hands them over.
BROKER_MESSAGE = T.StructType([
    T.StructField("offset", _L, True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("topic", _S, True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", _S, True),
])

LANDING_SCHEMAS = {
    "order_lines": ORDER_LINES,
    "order_returns": ORDER_RETURNS,
    "customer_complaints": CUSTOMER_COMPLAINTS,
    "store_regions": STORE_REGIONS,
    "fx_rate_docs": FX_RATE_DOCS,
}
