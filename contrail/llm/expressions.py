"""Small helpers for text work in column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of ASCII, as a class of a regular expression.
SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it.

    Inside higher-order functions, a plain expression would be computed again for
    every element.
    """
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text as an array; none for NULL and for white space only."""
    parts = F.split(F.coalesce(text, F.lit("")), SPACE + "+")
    return F.filter(parts, lambda w: w != "")
