"""Cell-level column expressions shared by every cleaning job: missing cells and white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that a delivered file uses for an empty cell; a cell equal to one of them (exactly,
# no padding) counts as missing, like a null.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Java regular expressions with UNICODE_CHARACTER_CLASS, so \s also covers the no-break space.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_name(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """A string literal for a SQL expression (raw, so backslashes stay as written)."""
    if "'" in value:
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "r'" + value + "'"


_TOKEN_LIST = ", ".join(sql_text(t) for t in MISSING_TOKENS)


def missing_sql(name: str) -> str:
    """SQL condition: the named cell is null or a missing token."""
    return f"({sql_name(name)} IS NULL OR {sql_name(name)} IN ({_TOKEN_LIST}))"


def is_missing(c: Column | str) -> Column:
    """True when the cell is null or one of the missing tokens."""
    if isinstance(c, str):
        return F.expr(missing_sql(c))
    return c.isNull() | c.isin(*MISSING_TOKENS)


def present(c: Column | str) -> Column:
    """The cell text, or null when the cell is missing."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN {missing_sql(c)} THEN NULL ELSE {sql_name(c)} END")
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_space(c: Column | str) -> Column:
    """Remove outer white space of any kind (Unicode white space, no-break space included)."""
    return F.regexp_replace(col_of(c), _OUTER_SPACE, "")


def squeeze_space(c: Column | str) -> Column:
    """Trim outer white space and collapse inner runs of it into one plain space."""
    return F.regexp_replace(strip_space(c), _INNER_SPACE, " ")
