"""Raw input tables and model storage as Parquet."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SURVEY = "survey_answers"
DELIVERIES = "survey_deliveries"
ECONOMY = "economic_accounts"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SURVEY)


def read_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DELIVERIES)


def read_economy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ECONOMY)


def write_tables(tables: Mapping[str, DataFrame], folder: str, mode: str = "overwrite") -> None:
    """Write each frame as Parquet to ``<folder>/<name>``."""
    for name, df in tables.items():
        df.write.mode(mode).parquet(f"{folder.rstrip('/')}/{name}")


def read_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(f"{folder.rstrip('/')}/{n}") for n in names}
