"""Audits find injected violations and nothing on a correct model (invented data)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cesta.operators import integrity
from cesta.plans.load import LoadRejected, audit_model, unloadable_lines, validate
from cesta.plans.model import build_model
from fixtures import WORKED_ECONOMY, WORKED_SURVEY, economy_frame, survey_frame


@pytest.fixture(scope="module")
def model(spark):
    return build_model(survey_frame(spark, WORKED_SURVEY), economy_frame(spark, WORKED_ECONOMY),
                       strict=False)


def test_correct_model_passes(spark, model):
    for name, df in audit_model(model, model.keyed, economy_frame(spark, WORKED_ECONOMY)).items():
        if name == "not_null":
            continue
        assert df.count() == 0, name
    nulls = integrity.not_null_counts(model.tables).collect()
    assert {r.nulls for r in nulls} == {0}
    assert len(nulls) == 18


def test_injected_key_and_reference_violations(spark, model):
    tables = dict(model.tables)
    tables["pessoa"] = tables["pessoa"].unionByName(
        tables["pessoa"].filter("id_pessoa = 1")
    ).unionByName(tables["pessoa"].filter("id_pessoa = 2").withColumn("id_familia", F.lit(99)))
    tables["pib"] = tables["pib"].unionByName(
        tables["pib"].limit(1).withColumn("id_regiao", F.lit(None).cast("long"))
    )
    pk = {(r.table, r.key_value): r.occurrences
          for r in integrity.primary_key_violations(tables).collect()}
    assert pk[("pessoa", "1")] == 2 and pk[("pessoa", "2")] == 2
    assert any(t == "pib" and k.startswith("NULL|") for t, k in pk)
    fk = {(r.child_table, r.column, r.value): r.rows
          for r in integrity.foreign_key_violations(tables).collect()}
    assert fk == {("pessoa", "id_familia", 99): 1}
    nn = {(r.table, r.column): r.nulls for r in integrity.not_null_counts(tables).collect()}
    assert nn[("pib", "id_regiao")] == 1


def test_domains_and_bounds(spark, model):
    pessoa = model["pessoa"].withColumn(
        "sexo", F.when(F.col("id_pessoa") == 3, "X").otherwise(F.col("sexo"))
    ).withColumn("idade", F.when(F.col("id_pessoa") == 4, -2).otherwise(F.col("idade")))
    got = {(r.id_pessoa, r.rule, r.value) for r in integrity.domain_violations(pessoa).collect()}
    assert got == {(3, "sexo", "X"), (4, "idade", "-2")}
    # invented bad cells: an over-long place, an income too large, a share that cannot fit
    lines = list(WORKED_SURVEY)
    lines[1] = lines[1].replace("Posto", "P" * 101).replace("1.000,00", "123.456.789,00")
    econ = list(WORKED_ECONOMY)
    econ[1] = econ[1].replace(";9;27;40", ";1000;27;40")
    raw = {"survey_answers": survey_frame(spark, lines), "economic_accounts": economy_frame(spark, econ)}
    bad = {(r.table, r.column, r.raw): r.lines
           for r in integrity.type_bound_violations(raw).collect()}
    assert bad == {
        ("survey_answers", "local_mais_frequente", "P" * 101): 1,
        ("survey_answers", "renda_familiar", "123.456.789,00"): 1,
        ("economic_accounts", "participacao_agro", "1000"): 1,
    }


def test_unloadable_lines_and_rejected_load(spark):
    lines = list(WORKED_SURVEY)
    lines[0] = lines[0].replace(";3;", ";abc;")  # invented unreadable age
    lines[2] = lines[2].replace("25,00", "vinte")  # invented unreadable income
    survey = survey_frame(spark, lines)
    got = {(r.linha, r.reason, r.raw) for r in unloadable_lines(survey).collect()}
    assert got == {(2, "idade", "abc"), (4, "renda_familiar", "vinte")}
    model = build_model(survey, economy_frame(spark, WORKED_ECONOMY), strict=False)
    with pytest.raises(LoadRejected):
        validate(model, survey, economy_frame(spark, WORKED_ECONOMY))
