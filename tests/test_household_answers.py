"""Carried values, completed answers and runs of interviewed families against plain Python."""

from __future__ import annotations

import random

import pytest

from cesta.functions.answers import FOOD_SECURITY_FLAGS
from cesta.plans.completion import COMPLETED, complete_households
from cesta.plans.model import Model
from cesta.session import materialize

from fixtures import  survey_frame


def test_missing_answers_come_from_similar_households(spark):
    source, homes = random.Random(5), []
    for i in range(300):
        region = source.choice([1, 1, 1, 2, 3])
        known = source.choice([0.9, 0.02]) if region < 3 else 0
        give = lambda value: value if source.random() < known else None
        homes.append((i, region, source.choice(["u", "r", None]), source.choice(["casa", "outro", None]),
                      give(i), *[give(source.random() < 0.5) if c != "adulto_sem_comer" else None for c in FOOD_SECURITY_FLAGS]))
    frame = spark.createDataFrame(homes, "id_familia long, id_regiao long, situacao string, tipo_moradia string, "
                                  "renda_familiar long, " + ", ".join(f"{c} boolean" for c in FOOD_SECURITY_FLAGS))
    frame = frame.withColumn("renda_familiar", frame.renda_familiar.cast("decimal(10,2)"))
    traits = ["id_regiao", "situacao", "tipo_moradia", "renda_familiar"]
    got = {r.id_familia: r for r in complete_households(
        Model({"familia": frame.drop(*FOOD_SECURITY_FLAGS), "seguranca_alimentar": frame.drop(*traits)})).collect()}
    assert len(got) == len(homes)
    incomes = []
    for home in homes:
        want = list(home[4:])
        for place, value in enumerate(want):
            for depth in (4, 2, 1):  # columns of the id and the traits that a donor shares
                donors = [h for h in homes if h[1:depth] == home[1:depth] and h[4 + place] is not None]
                if want[place] is None and donors:
                    smaller = [h for h in donors if h[0] < home[0]]
                    want[place] = (smaller[-1] if smaller else donors[0])[4 + place]
        row = got[home[0]]
        assert [row[c] for c in COMPLETED] == want
        assert row.preenchidos == sum(a != b for a, b in zip(want, home[4:]))
        incomes.append((want[0], home[0]))
    for rank, (_, home) in enumerate(sorted(incomes)):
        assert got[home].quartil == rank // 75 + 1


def test_people_get_their_households_first_answers_without_another_join(spark):
    from cesta.plans.model import PROFILE_FLAGS, key_survey, profile_from_keyed

    # Invented lines of one household, then one of another; only first lines count.
    home, other = "Sul;Urbano;1,00;Casa;Feminino;{};Sim;;Não;Sim;Posto;", "Sul;Rural;1,00;Casa;Feminino;9;;Sim;Sim;;Posto;"
    lines = [home.format(40) + "Não;;Sim", home.format(3) + "Sim;Sim;Não", other + ";Sim;Não"]
    keyed = key_survey(survey_frame(spark, lines).repartition(3))
    assert [tuple(r) for r in keyed.orderBy("linha").select(
        *PROFILE_FLAGS, "morador_saudavel", "consome_frutas_frequentemente", "consome_alimentos_ultraprocessados",
        "frequenta_escola_creche", "matriculado").collect()] == [
        (False, None, True, False, True, None, False, True), (True, True, False, False, True, None, False, True),
        (None, True, False, False, None, True, True, None)]
    regions = spark.createDataFrame([(1, "Sul")], "id_regiao long, nome_regiao string")
    people = profile_from_keyed(keyed, regions)
    assert [tuple(r) for r in people.orderBy("id_pessoa").select("id_familia", *PROFILE_FLAGS).collect()] == [
        (1, False, None, True), (1, False, None, True), (2, None, True, False)]
    plan = people._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1  # only the one with the regions
