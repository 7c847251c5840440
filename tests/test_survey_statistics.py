"""The severity scale, the welfare cube, unusual deliveries and the monthly cycle."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from datetime import  timezone
from itertools import combinations
from math import sqrt

import numpy as np
import pytest

from cesta.functions.answers import ANSWER_COLUMNS, FOOD_SECURITY_FLAGS
from cesta.plans import unusual
from cesta.plans.model import Model, build_model
from cesta.plans.severity_scale import fit_severities, food_security_scale
from cesta.plans.unusual import unusual_deliveries
from cesta.plans.welfare_cube import welfare_cube

from fixtures import SURVEY_COLUMNS, WORKED_ECONOMY, economy_frame, survey_frame


def test_severities_of_households_with_one_yes(spark):
    # with one yes each, a question's chance is its share, so its severity is minus the share's logarithm
    homes, people = [], []
    for i, _ in enumerate(FOOD_SECURITY_FLAGS):
        for _ in range(i + 1):
            people.append((len(homes), 10))
            homes.append((len(homes), *[i == k for k in range(12)]))
    # not counted: nobody under 18, an answer missing, all answers alike
    people += [(100, 30), (101, 5), (102, 5)]
    homes += [(100, *[k > 5 for k in range(12)]), (101, None, *[k > 5 for k in range(11)]), (102, *[True] * 12)]
    model = Model({"pessoa": spark.createDataFrame(people, "id_familia long, idade int"),
                   "seguranca_alimentar": spark.createDataFrame(homes, "id_familia long, " + ", ".join(f"{c} boolean" for c in FOOD_SECURITY_FLAGS))})
    got = food_security_scale(model).collect()
    assert [(r.pergunta, r.familias, r.sim) for r in got] == [(c, 78, i + 1) for i, c in enumerate(FOOD_SECURITY_FLAGS)]
    logs = -np.log(np.arange(1, 13))
    assert [r.severidade for r in got] == pytest.approx(list(logs - logs.mean()))
    assert [r.ajuste for r in got] == pytest.approx([1] * 12)


def test_severities_explain_the_answers():
    source = random.Random(2)
    sets = [s for r in (1, 2, 3) for s in combinations(range(4), r)]
    answers = np.array([[i in s for i in range(4)] for s in sets], dtype=float)
    counts = np.array([source.randrange(1, 50) for _ in sets], dtype=float)
    severity, fit = fit_severities(answers, counts)
    assert severity.sum() == pytest.approx(0)
    chance = {}
    for r in (1, 2, 3):
        weights = {s: np.exp(-sum(severity[i] for i in s)) for s in sets if len(s) == r}
        for i in range(4):
            chance[r, i] = sum(w for s, w in weights.items() if i in s) / sum(weights.values())
    for i in range(4):
        p = np.array([chance[len(s), i] for s in sets])
        assert counts @ p == pytest.approx(counts @ answers[:, i])  # the most likely severities reproduce the counts
        assert fit[i] == pytest.approx(counts @ (answers[:, i] - p) ** 2 / (counts @ (p * (1 - p))))
    # nobody said yes to the last question and no to another one
    assert fit_severities(np.array([[1.0, 0, 0], [0, 1, 0], [1, 1, 0]]), np.ones(3)) is None
    assert fit_severities(np.zeros((0, 3)), np.zeros(0)) is None


def test_cube_counts_households_once(spark):
    source, lines = random.Random(6), []
    for _ in range(200):
        lines.append(";".join([source.choice(["Sul", "Norte", "Ilha"]), source.choice(["Urbano", " urbano", "Rural", ""]),
                               source.choice(["1", "2", "3", ""]), "Casa", source.choice(["Masculino", "Feminino", ""]),
                               str(source.randrange(30)), "Sim", "Não", "Sim", "Sim", "Posto",
                               source.choice(["Sim", "Não", ""]), source.choice(["Sim", "Não"]), source.choice(["Sim", "Não", ""])]))
    model = build_model(survey_frame(spark, lines), economy_frame(spark, WORKED_ECONOMY))
    homes = sorted(model["familia"].collect(), key=lambda r: (r.renda_familiar is None, r.renda_familiar or 0, r.id_familia))
    big, size = len(homes) % 4, len(homes) // 4
    tiles = [tile for tile in range(1, 5) for _ in range(size + (tile <= big))]
    quartile = {home.id_familia: tile for home, tile in zip(homes, tiles)}
    names, want = ("id_regiao", "situacao", "quartil", "sexo", "faixa_inicio"), defaultdict(lambda: [0, set(), 0, 0, 0])
    for p in model.profile().collect():
        values = (p.id_regiao, p.situacao and p.situacao.strip().lower(), quartile[p.id_familia], p.sexo, p.idade // 5 * 5)
        child = p.idade <= 14
        hungry = None not in (p.menor_18_sentiu_fome, p.menor_18_sem_comer) and (p.menor_18_sentiu_fome or p.menor_18_sem_comer)
        for size in range(6):
            for chosen in combinations(range(5), size):
                cell = want[(",".join(names[i] for i in chosen), *[values[i] if i in chosen else None for i in range(5)])]
                cell[0] += 1
                cell[1].add(p.id_familia)
                cell[2] += child
                cell[3] += child and hungry
                cell[4] += p.morador_insuficiente is True
    got = {tuple(r)[:6]: tuple(r)[6:] for r in welfare_cube(model).collect()}
    assert got == {key: (n, len(homes), *rest) for key, (n, homes, *rest) in want.items()}


def test_deliveries_that_stray(spark):
    source, rows = random.Random(9), []
    for delivery in range(1, 13):
        for line in range(source.randrange(20, 60)):
            sure = 0.9 if delivery == 12 else 0.3
            answers = {c: source.choices(["Sim", "Não", None], [sure, 0.9 - sure, 0.1])[0] for c in ANSWER_COLUMNS}
            answers["matriculado"] = "Sim"
            rows.append((delivery, line, *[answers.get(c, source.choice("ab") if c == "nome_regiao" else "x") for c in SURVEY_COLUMNS]))
    frame = spark.createDataFrame(rows, "entrega_id long, linha int, " + ", ".join(f"{c} string" for c in SURVEY_COLUMNS))
    got = {tuple(r)[:3]: r for r in unusual_deliveries(frame.union(frame.limit(50))).collect()}
    assert len(got) == 12 * 16 * 2
    place = {c: i + 2 for i, c in enumerate(SURVEY_COLUMNS)}
    share = lambda some, c, v: sum(r[place[c]] == v for r in some) / len(some)
    for c in ("matriculado", "morador_insuficiente"):
        for name, v in (("sim", "Sim"), ("vazio", None)):
            usual = {g: share([r for r in rows if r[2] == g], c, v) for g in "ab"}
            gaps = {}
            for d in range(1, 13):
                some = [r for r in rows if r[0] == d]
                expected = sum(usual[r[2]] for r in some) / len(some)
                row = got[d, c, name]
                assert (row.linhas, row.observado, row.esperado) == pytest.approx((len(some), share(some, c, v), expected))
                gaps[d] = (share(some, c, v) - expected) * sqrt(len(some))
            typical = sqrt(sum(g * g for g in gaps.values()) / 12)
            for d, gap in gaps.items():
                score = None if c == "matriculado" else pytest.approx(gap / typical)
                assert got[d, c, name].escore == score
                assert got[d, c, name].incomum == (c != "matriculado" and abs(gap / typical) > 3)
    assert got[12, "morador_insuficiente", "sim"].incomum
    assert {(r.escore, r.incomum) for r in unusual_deliveries(frame.where("entrega_id > 10")).collect()} == {(None, False)}


def test_copies_of_lines_meet_as_small_rows(spark, monkeypatch):
    plans, write = [], unusual.materialize

    def noted(df, purpose):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, purpose)

    monkeypatch.setattr(unusual, "materialize", noted)
    rows = [(d, line, *["Sim"] * len(SURVEY_COLUMNS)) for d in (1, 2, 3) for line in (2, 2, 3)]
    frame = spark.createDataFrame(rows, "entrega_id long, linha int, " + ", ".join(f"{c} string" for c in SURVEY_COLUMNS))
    assert {r.linhas for r in unusual_deliveries(frame).collect()} == {2}
    kept = set(re.findall(r"first\((\w+)#", plans[0]))
    assert kept == {"nome_regiao", "answers"}
