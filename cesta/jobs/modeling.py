"""Jobs that build, load and expose the eleven-table model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cesta import schema
from cesta.jobs.context import (fresh_output, inputs_fingerprint, load_and_count, model_store, stored_model,
                                write_and_read)
from cesta.plans import model as m
from cesta.plans.interviews import load_interviews
from cesta.plans.publication import publish_months
from cesta.plans.redelivery import people_with_lines, replace_deliveries
from cesta.plans.reports import economy_profile
from cesta.session import materialize
from cesta.sources.store import read_parts
from cesta.sources.tables import read_deliveries, read_economy, read_survey


def load_survey_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load: build all eleven tables, audit them, publish them; (table, row_count)."""
    _, counts = load_and_count(spark, tables_dir)
    return counts


def load_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region dimension, written as table regiao: accounts names first, then survey names."""
    regiao = m.region_dimension(read_economy(spark, tables_dir), read_survey(spark, tables_dir))
    return write_and_read(schema.conform(regiao, "regiao"), spark, "regiao")


def load_economic_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed accounts keyed to regions and indicators, writing the four economic tables."""
    economy = read_economy(spark, tables_dir)
    regiao = materialize(m.region_dimension(economy, read_survey(spark, tables_dir)), "regiao")
    econ = write_and_read(m.economic_tables(economy, regiao), spark, "economic_accounts_typed")
    for name, df in m.economic_model_tables(econ).items():
        write_and_read(df, spark, name)
    return econ


def _model_table(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return stored_model(spark, tables_dir)[name]

    job.__name__ = f"model_table_{name}"
    job.__doc__ = f"Table {name} of the loaded model (written by the full load)."
    return job


build_indicators = _model_table("indicador_economico")
build_gdp_facts = _model_table("pib")
build_tax_facts = _model_table("impostos")
build_value_added_facts = _model_table("valor_adicionado_bruto")
build_households = _model_table("familia")
build_people = _model_table("pessoa")
build_diet = _model_table("alimentacao")
build_schooling = _model_table("escolaridade")
build_health_access = _model_table("acesso_saude")
build_food_security = _model_table("seguranca_alimentar")


def region_economic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each economic region's typed profile through its indicator."""
    return economy_profile(stored_model(spark, tables_dir))


def person_profile_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person profile, which the full load writes for the reports."""
    return stored_model(spark, tables_dir).profile()


def survey_file_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every survey line numbered 1..n in file order (delivery, then line)."""
    survey = read_survey(spark, tables_dir).select("entrega_id", "linha")
    return m.number_lines(survey).select("entrega_id", "linha", "row_ord")


def household_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each survey line's household id and whether it is the household's first line."""
    survey = read_survey(spark, tables_dir).select("entrega_id", "linha", *m.HOUSEHOLD_KEY)
    keyed = m.assign_households(m.number_lines(m.household_key_columns(survey)))
    return keyed.select("entrega_id", "linha", "id_familia", "primeira")


def replace_redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take corrected people out of the loaded model, so that each file counts once; the people left.

    The version with every delivery stays published under its own name.
    """
    stored_model(spark, tables_dir)
    store, loaded = model_store(spark), inputs_fingerprint(spark, tables_dir)
    paths = replace_deliveries(spark, store, store.published(loaded), read_survey(spark, tables_dir),
                               read_deliveries(spark, tables_dir), f"{loaded}-latest")
    return people_with_lines({name: read_parts(spark, parts) for name, parts in paths.items()})


def load_interviewed_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the model with one household per family really interviewed; the households.

    It is published beside the usual model, under its own name.
    """
    return load_interviews(spark, read_survey(spark, tables_dir), read_deliveries(spark, tables_dir),
                           read_economy(spark, tables_dir), model_store(spark).root,
                           f"{inputs_fingerprint(spark, tables_dir)}-interviews")


def monthly_survey_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the monthly cycle over all months of deliveries; every published measure with its revision."""
    return publish_months(spark, read_survey(spark, tables_dir), read_deliveries(spark, tables_dir),
                          read_economy(spark, tables_dir), model_store(spark).root,
                          f"{inputs_fingerprint(spark, tables_dir)}-monthly", fresh_output(spark, "publications"))
