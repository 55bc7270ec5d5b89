"""Reading the store's tables with declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storelens.sources.csv_text import read_export, typed_value
from storelens.sources.schemas import RAW_SCHEMAS, RESTORED_NAMES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw export with its declared schema.

    Columns are bound by name, so a reordered export still lands in the right ones.
    In CSV a malformed value becomes NULL and its row stays; ``plans.csv_import`` also
    reports such values.
    """
    schema = RAW_SCHEMAS[name]
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    elif fmt == "csv":
        raw = read_export(spark, os.path.join(data_dir, f"{name}.csv"))
        df = raw.select(*[typed_value(f).alias(f.name) for f in schema.fields])
    else:
        raise ValueError(f"unsupported format: {fmt}")
    return df.select(*[f.name for f in schema.fields])


def normalize_columns(df: DataFrame) -> DataFrame:
    """Restore the full names of the two truncated export columns."""
    present = {k: v for k, v in RESTORED_NAMES.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def load_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A raw export with declared types and restored column names."""
    return normalize_columns(read_raw(spark, data_dir, name, fmt))


@dataclass(frozen=True)
class StoreTables:
    """The six store tables, lazily read; column names restored."""

    customers: DataFrame
    orders: DataFrame
    order_items: DataFrame
    products: DataFrame
    campaigns: DataFrame
    order_changes: DataFrame


def load_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> StoreTables:
    """All six tables under ``data_dir``; nothing is read until an action runs."""
    return StoreTables(
        customers=load_table(spark, data_dir, "customers", fmt),
        orders=load_table(spark, data_dir, "store_orders", fmt),
        order_items=load_table(spark, data_dir, "order_items", fmt),
        products=load_table(spark, data_dir, "products", fmt),
        campaigns=load_table(spark, data_dir, "campaigns", fmt),
        order_changes=load_table(spark, data_dir, "order_changes", fmt),
    )
