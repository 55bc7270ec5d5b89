"""Declared schemas of the store's raw exports and of the cleaned tables.

The exports truncate two column names (``acquisition_chan`` and
``attributed_reven``); the cleaned tables and every analysis use the full
names.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("acquisition_chan", T.StringType()),
        T.StructField("signup_date", T.DateType()),
    ]),
    "store_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("order_year", T.IntegerType()),
        T.StructField("order_month", T.IntegerType()),
        T.StructField("net_amount", T.DecimalType(18, 2)),
        T.StructField("discount_pct", T.DecimalType(9, 4)),
        T.StructField("is_returned", T.IntegerType()),
        T.StructField("ab_variant", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]),
    "order_items": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("line_total", T.DecimalType(18, 2)),
        T.StructField("quantity", T.IntegerType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("margin_pct", T.DecimalType(9, 4)),
        T.StructField("product_name", T.StringType()),
        T.StructField("list_price", T.DecimalType(18, 2)),
    ]),
    "campaigns": T.StructType([
        T.StructField("campaign_id", T.LongType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("budget", T.DecimalType(18, 2)),
        T.StructField("attributed_reven", T.DecimalType(18, 2)),
    ]),
    "order_changes": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("is_returned", T.IntegerType()),
        T.StructField("net_amount", T.DecimalType(18, 2)),
        T.StructField("reason", T.StringType()),
        T.StructField("note", T.StringType()),
    ]),
    "campaign_touches": T.StructType([
        T.StructField("touch_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("touched_at", T.TimestampNTZType()),
        T.StructField("signed_up", T.IntegerType()),
    ]),
}

# Truncated export names and the names the analyses use.
RESTORED_NAMES = {
    "acquisition_chan": "acquisition_channel",
    "attributed_reven": "attributed_revenue",
}

# The six store tables; the log of campaign visits is read only by the reports that need it.
TABLE_NAMES = tuple(name for name in RAW_SCHEMAS if name != "campaign_touches")
