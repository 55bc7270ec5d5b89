"""Column expressions used across the analyses.

Money and percentages are kept as decimals until the very end so that sums do
not depend on partition order, and are rounded half away from zero to two
places exactly once, in the output projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order dates arrive as text: a bare day or a day with a time of day.
ORDER_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?\z"

MICROS_PER_DAY = 86_400_000_000


def money(col: Column | str, places: int = 2) -> Column:
    """Round half away from zero to ``places`` and return a double.

    Spark's ``round`` on a decimal rounds half up on the exact value, which for
    negative numbers is also away from zero.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, places).cast("double")


def _as_decimal(col: Column, precision: int, scale: int) -> Column:
    return col.cast(f"decimal({precision},{scale})")


def exact_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a decimal with at least 12 fractional digits.

    NULL when the divisor is zero or NULL, as SQLite gives. Both sides are
    narrowed to ``decimal(24, 4)`` / ``decimal(24, 4)`` first so that Spark's
    decimal division keeps enough scale for exact rounding afterwards.
    """
    return F.try_divide(_as_decimal(num, 24, 4), _as_decimal(den, 24, 4))


def percent(num: Column, den: Column) -> Column:
    """``100 * num / den`` as an exact decimal, NULL on a zero divisor."""
    hundred = F.lit(100).cast("decimal(3,0)")
    return F.try_divide(_as_decimal(num, 24, 4) * hundred, _as_decimal(den, 24, 4))


def exact_mean(col: Column | str) -> Column:
    """Mean of the non-null values as ``sum / count`` in decimal arithmetic.

    ``avg`` on a decimal keeps only four extra digits, which can move a value
    across a rounding boundary (0.0049995 would print as 0.01).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(_as_decimal(F.sum(c), 30, 6), F.count(c))


def mean_of_sums(total: str, count: str) -> Column:
    """:func:`exact_mean` from partial sums and counts of the non-null values."""
    return F.try_divide(_as_decimal(F.sum(total), 30, 6), F.sum(count))


def order_daytime(col: Column | str) -> Column:
    """Parse exported order-date text into a ``timestamp_ntz``.

    Accepts exactly ``YYYY-MM-DD`` (midnight) or ``YYYY-MM-DD HH:MM:SS`` naming a
    real calendar day and time of day; any other text, including empty text,
    gives NULL. Date and timestamp columns pass through unchanged, so cleaned
    tables with a parsed ``order_date`` work as well.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _parse_order_text(c)


def _parse_order_text(c: Column) -> Column:
    # One regular expression validates the shape; the parts then sit at fixed
    # positions, so plain substrings are enough to take them apart.
    def part(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).cast("int")

    has_time = F.length(c) == 19
    hour = F.when(has_time, part(12, 2)).otherwise(F.lit(0))
    minute = F.when(has_time, part(15, 2)).otherwise(F.lit(0))
    second = F.when(has_time, part(18, 2)).otherwise(F.lit(0))
    parsed = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), hour, minute, second)
    return F.when(c.rlike(ORDER_DATE_PATTERN) & (second < 60), parsed)


def order_time_of(df, name: str = "order_date") -> Column:
    """The order day-time of ``df[name]`` whatever its stored type."""
    dtype = df.schema[name].dataType.typeName()
    c = F.col(name)
    if dtype == "string":
        return _parse_order_text(c)
    if dtype == "date":
        return c.cast("timestamp_ntz")
    if dtype == "timestamp":
        return c.cast("timestamp_ntz")
    return c


def year_month(ts: Column) -> Column:
    """``YYYY-MM`` text of a day or day-time, NULL for NULL."""
    return F.date_format(ts, "yyyy-MM")


def days_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in days with fractions, for ``timestamp_ntz`` values."""
    micros = F.timestamp_diff("MICROSECOND", earlier.cast("timestamp_ntz"), later.cast("timestamp_ntz"))
    return micros.cast("decimal(20,0)") / F.lit(MICROS_PER_DAY).cast("decimal(20,0)")
