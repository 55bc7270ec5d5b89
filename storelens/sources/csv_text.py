"""CSV exports as text, and text as typed values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands for an empty unquoted field while reading, so that it differs from empty text.
_NULL_MARK = "\u0000"


def typed_value(field: T.StructField) -> Column:
    """The field's text as its declared type, NULL if it isn't written like one or doesn't fit."""
    text, dtype = F.col(f"`{field.name}`"), field.dataType
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DecimalType):
        shape = rf"^[+-]?\d+(\.\d{{1,{dtype.scale}}})?\z"
    elif isinstance(dtype, T.DateType):
        shape = r"^\d{4}-\d{2}-\d{2}\z"
    elif isinstance(dtype, T.TimestampNTZType):
        shape = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
    else:
        shape = r"^[+-]?\d+\z"
    return F.when(text.rlike(shape), text.try_cast(dtype))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a CSV export as text, columns named by its header.

    Quoted values may hold line breaks, so each file is read by one task; large
    exports should come as several files in the folder ``path``.
    """
    return spark.read.csv(path, header=True, multiLine=True, escape='"', nullValue=_NULL_MARK, emptyValue="")
