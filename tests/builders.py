"""Small input tables built inside tests, with the raw export schemas."""

from __future__ import annotations

import datetime
import decimal

from storelens.sources.schemas import RAW_SCHEMAS
from storelens.sources.tables import normalize_columns


def _convert(value, dtype):
    name = dtype.typeName()
    if value is None:
        return None
    if name == "decimal":
        return decimal.Decimal(str(value))
    if name == "date" and isinstance(value, str):
        return datetime.date.fromisoformat(value)
    if name.startswith("timestamp") and isinstance(value, str):
        return datetime.datetime.fromisoformat(value)
    return value


def raw_table(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table``'s raw schema; missing fields are NULL."""
    schema = RAW_SCHEMAS[table]
    data = [tuple(_convert(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def table(spark, name: str, rows: list[dict]):
    """Like :func:`raw_table` but with the restored column names."""
    return normalize_columns(raw_table(spark, name, rows))


def order(order_id, customer_id=1, net_amount=10, order_date="2024-01-15", **kw) -> dict:
    row = {"order_id": order_id, "customer_id": customer_id, "net_amount": net_amount,
           "order_date": order_date, "order_year": kw.pop("order_year", 2024),
           "order_month": kw.pop("order_month", 1), "ingested_at": kw.pop("ingested_at", "2024-01-15 10:00:00")}
    row.update(kw)
    return row
