"""Parsing views, profiles and delivery checks over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cesta.jobs.context import stored_model, write_and_read
from cesta.plans import load as L
from cesta.plans import mending
from cesta.plans import quality as q
from cesta.plans import unusual
from cesta.sources.tables import read_deliveries, read_economy, read_survey


def parse_locale_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every economic value cell and survey income with the decimal the loader reads."""
    return q.locale_numbers(read_survey(spark, tables_dir), read_economy(spark, tables_dir))


def parse_answer_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.answer_flags(read_survey(spark, tables_dir))


def recode_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.sex_codes(read_survey(spark, tables_dir))


def parse_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.ages(read_survey(spark, tables_dir))


def quarantine_unloadable_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey lines that would fail the load, with the reason, written to their own table."""
    return write_and_read(L.unloadable_lines(read_survey(spark, tables_dir)), spark, "quarantine")


def answer_vocabulary_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.answer_vocabulary(read_survey(spark, tables_dir))


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, nulls, missing cells, distinct values and longest text of every raw column."""
    survey = q.column_profile("survey_answers", read_survey(spark, tables_dir))
    deliveries = q.column_profile("survey_deliveries", read_deliveries(spark, tables_dir))
    economy = q.column_profile("economic_accounts", read_economy(spark, tables_dir))
    return survey.unionByName(deliveries).unionByName(economy)


def delivery_line_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.line_counts(read_deliveries(spark, tables_dir), read_survey(spark, tables_dir))


def repeated_survey_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.repeated_lines(read_survey(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.redeliveries(read_deliveries(spark, tables_dir), read_survey(spark, tables_dir))


def unmatched_survey_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.unmatched_regions(read_survey(spark, tables_dir), read_economy(spark, tables_dir))


def households_split_by_income_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.income_spelling_splits(read_survey(spark, tables_dir))


def audit_type_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw values that would not fit the model's stored text lengths and decimals."""
    from cesta.operators.integrity import type_bound_violations

    return type_bound_violations(
        {
            "survey_answers": read_survey(spark, tables_dir),
            "economic_accounts": read_economy(spark, tables_dir),
        }
    )


def data_fault_effect_on_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far repeats, replaced files and spellings move each region's welfare measures."""
    return mending.fault_effect(stored_model(spark, tables_dir), read_survey(spark, tables_dir),
                                read_deliveries(spark, tables_dir), read_economy(spark, tables_dir))


def publish_anonymous_microdata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the person records that can be released: every profile is shared by at least five."""
    people = mending.anonymous_people(read_survey(spark, tables_dir), read_deliveries(spark, tables_dir))
    return write_and_read(people, spark, "microdata")


def unusual_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries whose answers stray further from their regions' usual answers than others do."""
    return unusual.unusual_deliveries(read_survey(spark, tables_dir))
