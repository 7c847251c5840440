"""Missing household answers, completed from similar households."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cesta.functions.answers import FOOD_SECURITY_FLAGS
from cesta.operators.carrying import carry_known
from cesta.plans.model import Model
from cesta.plans.reports import household_income_quartiles
from cesta.session import materialize

COMPLETED = ("renda_familiar", *FOOD_SECURITY_FLAGS)

# What a donor has in common with the household, closest first.
LIKENESS = (("id_regiao", "situacao", "tipo_moradia"), ("id_regiao",), ())


def complete_households(model: Model) -> DataFrame:
    """Every household with its income and food-security answers, missing ones taken from a donor.

    Each value has its own donor: the household before it, by id, among those of equal region, situation
    and dwelling that gave this answer, or else the first of them.  Without any, households of the region
    serve, then all.  Only given answers are passed on.  ``preenchidos`` counts the values taken over, and
    ``quartil`` is the income quartile among the completed incomes.
    """
    homes = model["familia"].select("id_familia", *LIKENESS[0], "renda_familiar").join(
        model["seguranca_alimentar"], "id_familia")
    filled = {f"filled_{c}": F.col(c) for c in COMPLETED}
    rows = materialize(homes.withColumns(filled), "households-given")
    for alike in LIKENESS:
        if rows.where(F.greatest(*[F.col(c).isNull() for c in filled])).isEmpty():
            break
        near = carry_known(rows, alike, "id_familia", COMPLETED)
        rows = materialize(near.withColumns({
            f"filled_{c}": F.coalesce(f"filled_{c}", f"before_{c}", f"first_{c}") for c in COMPLETED
        }).select(rows.columns), "households-completed")
    taken = sum((F.col(c).isNull() & F.col(f"filled_{c}").isNotNull()).cast("int") for c in COMPLETED)
    done = rows.select("id_familia", *[F.col(f"filled_{c}").alias(c) for c in COMPLETED], taken.alias("preenchidos"))
    quartiles = household_income_quartiles(done).select("id_familia", "quartil")
    return done.join(quartiles, "id_familia")
