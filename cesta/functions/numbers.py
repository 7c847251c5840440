"""Numbers typed as text: decimal-comma amounts, incomes and ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cesta.functions.cells import col_of, present, strip_space


def locale_number_text(
    c: Column | str, thousands: str = ".", decimal: str = ","
) -> Column:
    """Canonical number text: every thousands mark deleted, the decimal mark turned into '.'.

    With the defaults '1.234,5' becomes '1234.5' and '900.0' becomes '9000', exactly as the
    survey's loader reads them.  Missing cells give null.
    """
    text = present(c)
    if decimal == ".":
        cleaned = F.translate(text, thousands, "")
    else:
        cleaned = F.translate(text, decimal + thousands, ".")
    return strip_space(cleaned)


def locale_decimal(
    c: Column | str,
    precision: int,
    scale: int = 2,
    strict: bool = True,
    thousands: str = ".",
    decimal: str = ",",
) -> Column:
    """Read a decimal-comma number as decimal(precision, scale), rounding half away from zero.

    ``strict`` casts under ANSI rules, so text that is not a number or does not fit the type
    fails the job; otherwise such text gives null.
    """
    text = locale_number_text(c, thousands, decimal)
    target = f"decimal({precision},{scale})"
    return text.cast(target) if strict else text.try_cast(target)


def whole_years(c: Column | str) -> Column:
    """Age text read as a decimal number and truncated toward zero; null if not a number."""
    text = strip_space(present(c))
    return text.try_cast("decimal(38,18)").try_cast("int")


def flexible_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Read an amount whose decimal mark may be '.' or ','.

    A '.' or ',' followed by exactly one or two digits at the end is the decimal mark; every
    other '.' or ',' is a thousands separator.  Used to spot incomes written differently.
    """
    text = strip_space(present(c))
    whole = F.regexp_extract(text, r"^(.*?)(?:[.,](\d{1,2}))?$", 1)
    frac = F.regexp_extract(text, r"^(.*?)(?:[.,](\d{1,2}))?$", 2)
    whole_digits = F.translate(whole, ".,", "")
    joined = F.when(frac == "", whole_digits).otherwise(F.concat(whole_digits, F.lit("."), frac))
    return F.when(text.isNotNull(), joined.try_cast(f"decimal({precision},{scale})"))


def decimal_text(c: Column | str) -> Column:
    """A number written as plain decimal text (no sign padding or leading zeros)."""
    return col_of(c).cast("string")
