"""Importing CSV exports of the store's tables, with a report of malformed values."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.columns import order_daytime
from storelens.sources.csv_text import read_export, typed_value
from storelens.sources.schemas import RAW_SCHEMAS

CSV_TABLES = ("customers", "store_orders", "order_items", "products", "campaigns")


def _typed(field: T.StructField) -> Column:
    """The field's text as its declared type; an order date as the day-time it names."""
    return order_daytime(F.col(f"`{field.name}`")) if field.name == "order_date" else typed_value(field)


def import_csv_tables(spark: SparkSession, source_dir: str, output_dir: str,
                      tables: tuple[str, ...] = CSV_TABLES) -> DataFrame:
    """Import ``<source_dir>/<table>.csv`` into typed tables under ``output_dir``.

    Writes ``typed/<table>`` with every row, malformed values as NULL, and
    ``invalid/<table>`` with the raw text of each malformed value, its column and the
    row's key as given. Returns rows read, NULLs and malformed values per table and column.
    """
    reports = []
    for name in tables:
        fields = RAW_SCHEMAS[name].fields
        raw = read_export(spark, os.path.join(source_dir, f"{name}.csv"))
        raw.select(*[_typed(f).alias(f.name) for f in fields]).write.mode("errorifexists").parquet(
            os.path.join(output_dir, "typed", name))

        values = raw.select(F.col(fields[0].name).alias("row_key"), F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").alias("raw_value"),
                     (F.col(f"`{f.name}`").isNotNull() & _typed(f).isNull()).alias("invalid"))
            for f in fields])).alias("v")).select("row_key", "v.*")
        values.where("invalid").select(F.lit(name).alias("table_name"), "column_name", "row_key", "raw_value").write.mode(
            "errorifexists").parquet(os.path.join(output_dir, "invalid", name))
        counted = values.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("raw_value").isNull()).alias("null_values"),
            F.count_if("invalid").alias("invalid_values"))
        # An export without rows still has a line for each column.
        columns = spark.createDataFrame([(name, f.name) for f in fields], "table_name string, column_name string")
        reports.append(columns.join(counted, "column_name", "left").select(
            "table_name", "column_name",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_read", "null_values", "invalid_values")]))
    return reduce(DataFrame.unionByName, reports).orderBy("table_name", "column_name")
