"""Column expressions shared by the jobs: dates, clock times, missing values, hashing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StringType


def null_if_nan(c: Column) -> Column:
    """NaN becomes NULL (in Spark ``NaN > 0`` is true, which would mark a flight delayed)."""
    return F.nanvl(c, F.lit(None).cast("double"))


def finite_or_zero(c: Column) -> Column:
    """NULL, NaN and +/-infinity become 0; other values are truncated to an integer (NULL if too large)."""
    bad = c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return F.when(bad, F.lit(0)).otherwise(c.cast("double")).try_cast("bigint")


def assemble_date(year: Column, month: Column, day: Column) -> Column:
    """Date from split parts: missing or infinite parts read as 0, month and day
    zero-padded; a date that does not exist (30 February, month 0 or 123) gives NULL."""
    def two_digits(part: Column) -> Column:
        text = finite_or_zero(part).cast("string")
        return F.when(F.length(text) < 2, F.concat(F.lit("0"), text)).otherwise(text)

    text = F.concat(finite_or_zero(year).cast("string"), F.lit("-"), two_digits(month), F.lit("-"), two_digits(day))
    return text.try_cast("date")


def parse_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date; anything else gives NULL."""
    return F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))


def safe_cast(c: Column, source: DataType, target: DataType) -> Column:
    """Cast that never raises: unconvertible text and NaN become NULL.

    Text bound for an integer goes through double first, so ``'1530.0'`` works.
    """
    if isinstance(source, (DoubleType, FloatType)):
        c = null_if_nan(c)
        return c if source == target else c.try_cast(target)
    if isinstance(source, StringType) and isinstance(target, IntegralType):
        return null_if_nan(c.try_cast("double")).try_cast(target)
    out = c if source == target else c.try_cast(target)
    if isinstance(target, (DoubleType, FloatType)):
        out = null_if_nan(out)
    return out


def departure_hour(hhmm: Column) -> Column:
    """Scheduled clock time HHMM rounded to the hour: 929 -> 9, 930 -> 10, 2330 -> 24."""
    h = F.floor(hhmm / 100)
    return (h + F.when(F.pmod(hhmm, F.lit(100)) >= 30, 1).otherwise(0)).cast("int")


def uniform_hash(seed: int, *cols: Column) -> Column:
    """A repeatable number in [0, 1) from ``seed`` and key columns.

    It depends only on the values, never on partitioning or task order.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row however often ``use`` reads it.

    Spark puts a column's expression in place of its name, also inside a function over
    array elements, where it would be computed again for every element.
    """
    return F.transform(F.array(value), use)[0]
