"""The five published reports and the measures built on the same model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cesta.jobs.context import model_for_audit, stored_model, write_and_read
from cesta.plans import reports as r
from cesta.plans import welfare_cube as cube


def agriculture_child_hunger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.agriculture_child_hunger(stored_model(spark, tables_dir))


def services_food_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.services_food_access(stored_model(spark, tables_dir))


def private_care_economy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.private_care_economy(stored_model(spark, tables_dir))


def income_quartile_diet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.income_quartile_diet(stored_model(spark, tables_dir), income_divisor=10)


def industry_enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.industry_enrollment(stored_model(spark, tables_dir))


def household_child_hunger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.household_child_hunger(stored_model(spark, tables_dir))


def household_income_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.household_income_quartiles(stored_model(spark, tables_dir)["familia"])


def child_hunger_by_income_quartile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.child_hunger_by_income_quartile(stored_model(spark, tables_dir))


def private_care_by_income_quartile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.private_care_by_income_quartile(stored_model(spark, tables_dir))


def diet_by_income_quartile_and_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.income_quartile_diet(stored_model(spark, tables_dir), income_divisor=10,
                                  by_region=True)


def regional_welfare_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.regional_welfare_summary(stored_model(spark, tables_dir))


def sector_outcome_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.sector_outcome_correlation(r.regional_welfare_summary(stored_model(spark, tables_dir)))


def school_meal_vs_enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.school_meal_vs_enrollment(stored_model(spark, tables_dir))


def household_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.household_size_distribution(stored_model(spark, tables_dir))


def age_sex_structure_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.age_sex_structure(stored_model(spark, tables_dir))


def food_insecurity_flags_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.food_insecurity_flags_by_region(stored_model(spark, tables_dir))


def audit_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cesta.operators.integrity import primary_key_violations

    return primary_key_violations(model_for_audit(spark, tables_dir).tables)


def audit_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cesta.operators.integrity import foreign_key_violations

    return foreign_key_violations(model_for_audit(spark, tables_dir).tables)


def audit_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cesta.operators.integrity import not_null_counts

    return not_null_counts(model_for_audit(spark, tables_dir).tables)


def audit_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cesta.operators.integrity import domain_violations

    return domain_violations(model_for_audit(spark, tables_dir)["pessoa"])


def run_report_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the five report definitions over the loaded model, each to its own output folder."""
    from cesta.jobs.context import fresh_output
    from cesta.plans.report_set import run_reports

    return run_reports(spark, stored_model(spark, tables_dir), fresh_output(spark, "reports"))


def reports_region_prefix_filter(
    spark: SparkSession, tables_dir: str, prefix: str = "43"
) -> DataFrame:
    """The report set keeping only rows whose region id starts with ``prefix``."""
    from cesta.plans.report_set import run_reports

    return run_reports(spark, stored_model(spark, tables_dir), prefix=prefix)


def food_insecurity_levels_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households per region by number of yes answers to the twelve food-security questions."""
    return r.food_insecurity_levels_by_region(stored_model(spark, tables_dir))


def food_insecurity_severity_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.food_insecurity_severity_by_region(stored_model(spark, tables_dir))


def regional_measure_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.regional_measure_intervals(stored_model(spark, tables_dir))


def welfare_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write people, households and welfare counts for every combination of traits, for dashboards."""
    return write_and_read(cube.welfare_cube(stored_model(spark, tables_dir)), spark, "welfare_cube")
