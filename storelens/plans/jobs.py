"""Jobs that run several analyses and write their results: the five core
reports as tables, and the seven dashboard extracts as CSV after the monthly
control check."""

from __future__ import annotations

import logging
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators.storage import publish_file
from storelens.plans import customers as cust
from storelens.plans import experiments as exp
from storelens.plans import marketing as mkt
from storelens.plans import products as prod
from storelens.plans import revenue as rev
from storelens.sources.tables import StoreTables

log = logging.getLogger(__name__)

# Result sizes of these reports are bounded by regions x years, categories,
# channels or n, so each is written as one ordered file.
SMALL_RESULT_PARTITIONS = 1


def _count_written(spark: SparkSession, name_col: str, name: str, path: str, fmt: str) -> DataFrame:
    reader = spark.read.option("header", True) if fmt == "csv" else spark.read
    written = reader.format(fmt).load(path)
    return written.agg(F.lit(name).alias(name_col), F.count(F.lit(1)).alias("row_count"))


def core_task_reports(spark: SparkSession, tables: StoreTables, output_dir: str,
                      top_n: int = 10) -> DataFrame:
    """Compute and write the five core reports, each in its stated row order,
    as Parquet tables under ``output_dir/<report_name>``. Returns one row per
    report with the number of rows written."""
    t = tables
    reports = {
        "revenue_by_region_year": rev.revenue_by_region_year(t.orders, t.customers),
        "top_customers": cust.top_customers(t.orders, t.customers, top_n),
        "category_performance": prod.category_performance(t.order_items, t.products, t.orders),
        "above_average_customers": cust.above_average_customers(t.orders),
        "marketing_roi": mkt.marketing_roi(t.campaigns),
    }
    counts = []
    for name, df in reports.items():
        path = os.path.join(output_dir, name)
        df.coalesce(SMALL_RESULT_PARTITIONS).write.mode("errorifexists").parquet(path)
        counts.append(_count_written(spark, "report_name", name, path, "parquet"))
    return reduce(DataFrame.unionByName, counts).orderBy("report_name")


EXTRACT_FILES = {
    "tableau_a1_monthly_revenue.csv": "monthly_revenue",
    "tableau_a3_customer_pareto.csv": "customer_spend",
    "tableau_a4_discount_segments.csv": "discount_segments",
    "tableau_a5_ab_overall.csv": "ab_overall",
    "tableau_a6_ab_segments.csv": "ab_by_customer_type",
    "tableau_a7_customer_value_by_channel.csv": "customer_value_by_channel",
    "tableau_a8_category_interactive.csv": "order_line_detail",
}


def extract_frames(tables: StoreTables) -> dict[str, DataFrame]:
    """The seven dashboard extracts keyed by their fixed file names."""
    t = tables
    frames = {
        "monthly_revenue": rev.monthly_revenue(t.orders),
        "customer_spend": cust.customer_spend(t.orders, t.customers),
        "discount_segments": cust.discount_segments(t.orders),
        "ab_overall": exp.ab_overall(t.orders),
        "ab_by_customer_type": exp.ab_by_customer_type(t.orders, t.customers),
        "customer_value_by_channel": cust.customer_value_by_channel(t.customers, t.orders),
        "order_line_detail": prod.order_line_detail(t.order_items, t.products, t.orders, t.customers),
    }
    return {fname: frames[name] for fname, name in EXTRACT_FILES.items()}


# These have a row for each customer or order line, so one task can't write them.
GROWING_EXTRACTS = ("tableau_a3_customer_pareto.csv", "tableau_a8_category_interactive.csv")


def for_csv(df: DataFrame) -> DataFrame:
    """Money and percentages as ``decimal(38,2)`` so they print with two
    decimals and never in exponent form."""
    cols = [F.col(f.name).cast("decimal(38,2)").alias(f.name) if isinstance(f.dataType, T.DoubleType)
            else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool) -> None:
    """Header row, double-quote quoting and escaping, values written as they
    are (no trimming). A bounded result is one file at ``path``; others are a
    dataset in a folder of that name, with part files in sort order."""
    out = for_csv(df)
    target = path
    if single_file:
        path = os.path.join(os.path.dirname(path), "_parts", os.path.basename(path))
        out = out.coalesce(1)
    # Spark trims values when writing CSV unless told not to; text such as
    # 'North America ' must keep its spaces.
    (out.write.mode("errorifexists").option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    if single_file:
        publish_file(df.sparkSession, path, target)


def dashboard_extract_export(spark: SparkSession, tables: StoreTables, output_dir: str,
                             expected_totals: dict | None = None) -> DataFrame:
    """Run the monthly control check, then write the seven extracts.

    The check's totals are logged and written to ``output_dir/_control_check``
    (not an extract). With ``expected_totals`` (check column -> value), a
    mismatch raises before anything is exported. Each extract is written to
    ``output_dir/<file name>`` as a CSV dataset; reading it back with a header
    gives the extract's rows. Returns one row per file with its data rows.
    """
    check = rev.monthly_revenue_check(tables.orders)
    check.write.mode("errorifexists").parquet(os.path.join(output_dir, "_control_check"))
    row = spark.read.parquet(os.path.join(output_dir, "_control_check")).first()
    log.info("monthly control totals: %s", row.asDict())
    if expected_totals:
        problems = rev.control_total_mismatches(row, expected_totals)
        if problems:
            raise ValueError("monthly control check failed: " + "; ".join(problems))
    counts = []
    for fname, df in extract_frames(tables).items():
        path = os.path.join(output_dir, fname)
        write_csv(df, path, single_file=fname not in GROWING_EXTRACTS)
        counts.append(_count_written(spark, "file_name", fname, path, "csv"))
    return reduce(DataFrame.unionByName, counts).orderBy("file_name")
