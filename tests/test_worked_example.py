"""The eleven tables and five reports on a small hand-worked example (invented data)."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from cesta.plans import reports as r
from cesta.plans.model import build_model
from fixtures import WORKED_ECONOMY, WORKED_SURVEY, economy_frame, survey_frame


@pytest.fixture(scope="module")
def model(spark):
    return build_model(
        survey_frame(spark, WORKED_SURVEY), economy_frame(spark, WORKED_ECONOMY), strict=True
    )


def test_regions_economic_names_first(model):
    rows = model["regiao"].orderBy("id_regiao").collect()
    assert [(x.id_regiao, x.nome_regiao) for x in rows] == [
        (1, "Total"), (2, "Norte"), (3, "Nordeste"), (4, "Sul"), (5, "Ilha")
    ]


def test_first_economic_line_wins(model):
    assert model["indicador_economico"].count() == 4
    sul = model["pib"].join(model["regiao"], "id_regiao").filter("nome_regiao = 'Sul'").collect()
    assert [x.pib_total for x in sul] == [D("999.88")]
    total = model["pib"].filter("id_regiao = 1").collect()[0]
    assert total.pib_total == D("2000.01")


def test_people_and_households_in_file_order(model):
    people = model["pessoa"].orderBy("id_pessoa").collect()
    assert [p.id_familia for p in people] == [1, 1, 2, 3, 4, 5, 6, 7]
    assert [p.sexo for p in people] == ["M", "F", "F", "O", "O", "M", "F", "F"]
    assert [p.idade for p in people] == [3, 14, 15, 0, 17, 14, 18, 2]
    fam = {f.id_familia: f for f in model["familia"].collect()}
    assert fam[1].renda_familiar == D("1000.00")
    assert fam[4].renda_familiar is None
    assert fam[2].renda_familiar == D("25.00")


def test_quartiles_split_ties_by_id(model):
    q = r.household_income_quartiles(model["familia"]).collect()
    tiles = {}
    for row in q:
        tiles.setdefault(row.quartil, set()).add(row.id_familia)
    assert tiles == {1: {2, 3}, 2: {5, 1}, 3: {7, 6}, 4: {4}}


def test_agriculture_child_hunger(model):
    rows = r.agriculture_child_hunger(model).collect()
    assert [(x.id_regiao, x.nome_regiao, x.participacao_agro, x.proporcao_criancas_com_fome)
            for x in rows] == [
        (2, "Norte", D("9.00"), 100.0),
        (4, "Sul", D("7.85"), 100.0),
        (3, "Nordeste", D("6.50"), 0.0),
    ]


def test_services_food_access(model):
    rows = r.services_food_access(model).collect()
    assert [(x.nome_regiao, x.participacao_servicos, x.pct_dificuldade_acesso) for x in rows] == [
        ("Nordeste", D("40.01"), None),
        ("Sul", D("53.00"), D("66.67")),
    ]


def test_private_care_economy(model):
    rows = r.private_care_economy(model).collect()
    got = [(x.id_regiao, x.nome_regiao, x.qtde_particular, x.total_pessoas, x.pct_particular,
            x.participacao_servicos, x.participacao_industria, x.pib_total, x.impostos_total)
           for x in rows]
    assert got == [
        (3, "Nordeste", 1, 2, D("50.00"), D("40.01"), D("18.00"), D("600.00"), D("60.00")),
        (4, "Sul", 1, 3, D("33.33"), D("53.00"), D("24.00"), D("999.88"), D("100.00")),
        (2, "Norte", 0, 2, D("0.00"), D("40.00"), D("27.00"), D("400.13"), D("40.00")),
    ]


def test_income_quartile_diet(model):
    rows = r.income_quartile_diet(model, income_divisor=10).collect()
    got = [(x.quartil, x.min_renda, x.max_renda, x.total_criancas, x.qtd_criancas_frutas,
            x.qtd_criancas_ultra, x.pct_frutas, x.pct_ultraprocessados) for x in rows]
    assert got == [
        (1, D("3"), D("50"), 2, 1, 1, D("50.0"), D("50.0")),
        (2, D("50"), D("100"), 3, 2, 2, D("66.7"), D("66.7")),
        (3, D("200"), D("200"), 1, 1, 0, D("100.0"), D("0.0")),
        (4, None, None, 1, None, 0, None, D("0.0")),
    ]


def test_industry_enrollment(model):
    rows = r.industry_enrollment(model).collect()
    got = [(x.id_regiao, x.nome_regiao, x.participacao_industria, x.total_criancas,
            x.criancas_matriculadas, x.pct_matriculadas) for x in rows]
    assert got == [
        (2, "Norte", D("27.00"), 1, None, None),
        (4, "Sul", D("24.00"), 3, 1, D("33.33")),
        (3, "Nordeste", D("18.00"), 2, 1, D("50.00")),
    ]
