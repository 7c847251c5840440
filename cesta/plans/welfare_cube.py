"""People, households and welfare counts for every combination of five traits, with all subtotals."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cesta.functions.cells import strip_space
from cesta.plans.model import Model
from cesta.plans.reports import household_income_quartiles, measured_people

OF_HOUSEHOLD = ("id_regiao", "situacao", "quartil")
OF_PERSON = ("sexo", "faixa_inicio")
COUNTS = ("pessoas", "criancas", "criancas_com_fome", "sem_alimento")


def with_subtotals(rows: DataFrame, traits: Sequence[str], name: str) -> DataFrame:
    """Each row once per subset of ``traits``: the others become null, and ``name`` lists the subset."""
    types = dict(rows.dtypes)
    subsets = [[t for t, used in zip(traits, chosen) if used] for chosen in product([True, False], repeat=len(traits))]
    copies = F.array(*[F.struct(
        F.array(*[F.lit(t) for t in subset]).cast("array<string>").alias(name),
        *[(F.col(t) if t in subset else F.lit(None).cast(types[t])).alias(t) for t in traits],
    ) for subset in subsets])
    return rows.withColumn("copy", F.explode(copies)).select(
        *[c for c in rows.columns if c not in traits], "copy.*")


def welfare_cube(model: Model, band: int = 5) -> DataFrame:
    """One row per subset of the traits and combination of their values that some person has.

    A household counts once in each row, although its members differ in sex and age.  So members are first
    counted within their household for each subset of these two traits; from there on every count adds up,
    and the traits of the household are only added to rows that are counts already.
    """
    child, hungry = measured_people()["proporcao_criancas_com_fome"]
    people = model.profile().groupBy(
        "id_familia", "id_regiao", F.lower(strip_space("situacao")).alias("situacao"), "sexo",
        (F.floor(F.col("idade") / band) * band).cast("int").alias("faixa_inicio"),
    ).agg(
        F.count(F.lit(1)).alias("pessoas"), F.count_if(child).alias("criancas"),
        F.count_if(child & hungry).alias("criancas_com_fome"),
        F.count_if("morador_insuficiente").alias("sem_alimento"))
    quartiles = household_income_quartiles(model["familia"]).select("id_familia", "quartil")
    totals = [F.sum(c).alias(c) for c in COUNTS]
    members = with_subtotals(people.join(quartiles, "id_familia"), OF_PERSON, "person").groupBy(
        "id_familia", *OF_HOUSEHOLD, "person", *OF_PERSON).agg(*totals)
    counted = members.groupBy(*OF_HOUSEHOLD, "person", *OF_PERSON).agg(*totals, F.count(F.lit(1)).alias("familias"))
    return with_subtotals(counted, OF_HOUSEHOLD, "household").groupBy(
        F.array_join(F.concat("household", "person"), ",").alias("agrupamento"), *OF_HOUSEHOLD, *OF_PERSON,
    ).agg(*totals, F.sum("familias").alias("familias")).select(
        "agrupamento", *OF_HOUSEHOLD, *OF_PERSON, "pessoas", "familias", *COUNTS[1:])
