"""Categorical recoding and keyword flags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cesta.functions.cells import col_of

# Sex answers with a code of their own; any other text, or a missing cell, is coded "O".
SEX_CODES = {"Masculino": "M", "Feminino": "F"}
OTHER_SEX = "O"

# Words in the usual place of care that mark private care.
PRIVATE_CARE_KEYWORDS = ("particular", "privada")


def recode(c: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """Exact-text recoding; unmatched text and nulls get ``default``."""
    c = col_of(c)
    out = None
    for raw, code in mapping.items():
        out = F.when(c == raw, F.lit(code)) if out is None else out.when(c == raw, F.lit(code))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def sex_code(c: Column | str) -> Column:
    return recode(c, SEX_CODES, OTHER_SEX)


def contains_any(c: Column | str, keywords: Sequence[str] = PRIVATE_CARE_KEYWORDS) -> Column:
    """True when the text contains any keyword, case ignored; false for null text."""
    c = col_of(c)
    hit = F.lit(False)
    for kw in keywords:
        hit = hit | F.coalesce(c.ilike(f"%{kw}%"), F.lit(False))
    return hit
