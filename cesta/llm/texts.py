"""Column expressions on document texts, shared by the operators that run without Python tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order; null gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` reads it.

    Inside a lambda an outer expression is computed again for every element; a bound name is not.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def unit_interval(key: Column) -> Column:
    """A 64-bit hash as a number from 0 (included) to 1 (excluded)."""
    return F.shiftrightunsigned(key, 11).cast("double") / float(1 << 53)
