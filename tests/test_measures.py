"""Regional measures and releases on hand-worked and random small surveys."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cesta.functions.answers import FOOD_SECURITY_FLAGS
from cesta.plans.model import Model, build_model
from cesta.plans.reports import food_insecurity_severity_by_region, regional_measure_intervals

from fixtures import WORKED_ECONOMY, WORKED_SURVEY, economy_frame, survey_frame

DELIVERY = "entrega_id long, arquivo string, recebido_em timestamp"


def test_intervals_of_the_worked_survey(spark):
    model = build_model(survey_frame(spark, WORKED_SURVEY), economy_frame(spark, WORKED_ECONOMY))
    got = {(r.id_regiao, r.medida): tuple(r)[2:] for r in regional_measure_intervals(model).collect()}
    assert {region for region, _ in got} == {2, 3, 4}  # no people in the country's row, no accounts for the island
    # Sul: of a household of two one seeks private care, of a household of one nobody does
    assert got[4, "pct_particular"] == pytest.approx((2, 100 / 3, 200 / 9, 100 / 3 - 1.96 * 200 / 9, 100 / 3 + 1.96 * 200 / 9))
    assert got[4, "proporcao_criancas_com_fome"] == (1, 100.0, None, None, None)
    # Norte: one household lacks food, one does not
    assert got[2, "pct_dificuldade_acesso"] == pytest.approx((2, 50, 50, -48, 148))
    # Nordeste: the first answers all but one hunger question, so it is not hungry
    assert got[3, "proporcao_criancas_com_fome"] == (1, 0.0, None, None, None)


def test_severity_classes(spark):
    source, homes, people, want = random.Random(4), [], [], Counter()
    for home in range(400):
        flags = [source.choice([True, True, False, None]) if home % 9 else None for _ in FOOD_SECURITY_FLAGS]
        ages = [source.choice([3, 17, 18, 40, None]) for _ in range(source.randrange(1, 4))]
        minors = any(age is not None and age < 18 for age in ages)
        counted = [f for c, f in zip(FOOD_SECURITY_FLAGS, flags) if minors or not c.startswith("menor")]
        score = sum(f is True for f in counted)
        cuts = (1, 6, 10) if minors else (1, 4, 6)
        want[home % 3, None if set(counted) == {None} else sum(score >= cut for cut in cuts)] += 1
        homes.append((home, home % 3, *flags))
        people += [(home, age) for age in ages]
    homes = spark.createDataFrame(homes, "id_familia long, id_regiao long, " + ", ".join(f"{c} boolean" for c in FOOD_SECURITY_FLAGS))
    model = Model({"familia": homes.select("id_familia", "id_regiao"), "seguranca_alimentar": homes.drop("id_regiao"),
                   "pessoa": spark.createDataFrame(people, "id_familia long, idade int"),
                   "regiao": spark.createDataFrame([(i, f"r{i}") for i in range(4)], "id_regiao long, nome_regiao string")})
    got = food_insecurity_severity_by_region(model).collect()
    assert {r.id_regiao: tuple(r)[1:] for r in got} == {
        i: (f"r{i}", *[want[i, level] for level in (0, 1, 2, 3, None)]) for i in range(3)}
