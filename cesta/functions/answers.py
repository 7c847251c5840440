"""Yes/no and frequency answers turned into three-valued booleans."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cesta.functions.cells import col_of, is_missing, missing_sql, sql_name, sql_text

# Answers the loader reads as true: yes-words and every frequency above "never", except the
# accented "às vezes" (only the unaccented spelling counts).  Words may be separated by any run
# of white space; case and outer white space are ignored.
TRUE_ANSWERS = ("s", "sim", "true", "sempre", "quase sempre", "raramente", "as vezes")

# The sixteen answer columns that become booleans in the model.
DIET_ANSWERS = ("consome_frutas_frequentemente", "consome_alimentos_ultraprocessados")
SCHOOL_ANSWERS = ("refeicao_escola_creche", "matriculado")
FOOD_SECURITY_FLAGS = (
    "menor_18_sentiu_fome",
    "menor_18_sem_comer",
    "morador_alim_acabassem",
    "morador_alim_acabaram",
    "morador_saudavel",
    "morador_insuficiente",
    "adulto_saltou_refeicao",
    "adulto_comeu_menos",
    "adulto_sentiu_fome",
    "adulto_sem_comer",
    "menor18_saudavel",
    "menor18_insuficiente",
)
ANSWER_COLUMNS = DIET_ANSWERS + SCHOOL_ANSWERS + FOOD_SECURITY_FLAGS


def truth_pattern(vocabulary: Sequence[str] = TRUE_ANSWERS) -> str:
    """Anchored, case-insensitive Java regex matching exactly the vocabulary's answers."""
    words = []
    for answer in vocabulary:
        parts = [re.escape(p) for p in answer.split()]
        words.append(r"\s+".join(parts))
    return r"(?iU)^\s*(?:" + "|".join(words) + r")\s*$"


def answer_truth(c: Column | str, vocabulary: Sequence[str] = TRUE_ANSWERS) -> Column:
    """True for an answer in the vocabulary, null for a missing cell, false for anything else."""
    if isinstance(c, str):
        return F.expr(
            f"CASE WHEN {missing_sql(c)} THEN CAST(NULL AS BOOLEAN) "
            f"ELSE {sql_name(c)} RLIKE {sql_text(truth_pattern(vocabulary))} END"
        )
    c = col_of(c)
    return F.when(is_missing(c), F.lit(None).cast("boolean")).otherwise(
        c.rlike(truth_pattern(vocabulary))
    )


def pack_truths(columns: Sequence[str]) -> Column:
    """Many true, false or null answers as one whole number of two bits each, so that rows stay small on the move."""
    codes = [F.shiftleft(F.coalesce(F.col(c).cast("long") + 1, F.lit(0).cast("long")), 2 * i)
             for i, c in enumerate(columns)]
    return reduce(lambda a, b: a.bitwiseOR(b), codes)


def unpack_truths(packed: str, columns: Sequence[str]) -> dict[str, Column]:
    """The answers in ``packed`` by name; ``columns`` are the first or all of those it was made from."""
    codes = {c: F.shiftright(packed, 2 * i).bitwiseAND(F.lit(3)) for i, c in enumerate(columns)}
    return {c: F.when(code > 0, code == 2) for c, code in codes.items()}
