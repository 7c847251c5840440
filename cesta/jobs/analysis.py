"""Statistical models, sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cesta.jobs.context import stored_model, write_and_read
from cesta.plans import analysis as a
from cesta.plans.completion import complete_households
from cesta.plans.reports import regional_welfare_summary
from cesta.plans.severity_scale import food_security_scale
from cesta.sources.tables import read_survey


def child_hunger_logistic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the child-hunger model and store its weights."""
    return write_and_read(a.child_hunger_logistic(stored_model(spark, tables_dir)), spark,
                          "child_hunger_model")


def region_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.profile_clusters(regional_welfare_summary(stored_model(spark, tables_dir)))


def approx_distinct_households_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.approx_households_by_region(read_survey(spark, tables_dir))


def approx_income_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.approx_income_quartiles(stored_model(spark, tables_dir)["familia"])


def approx_top_care_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.top_care_places(read_survey(spark, tables_dir))


def stratified_person_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.line_sample(read_survey(spark, tables_dir))


def food_security_scale_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How severe a lack each food-security question marks, and whether it belongs to one scale."""
    return food_security_scale(stored_model(spark, tables_dir))


def fill_missing_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every household with its missing income and answers taken from similar households."""
    return write_and_read(complete_households(stored_model(spark, tables_dir)), spark, "completed_households")
