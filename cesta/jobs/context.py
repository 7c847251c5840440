"""Where jobs keep their outputs, and the model loaded once per input version."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cesta import schema
from cesta.plans.load import load_model
from cesta.plans.model import PROFILE, PROFILE_COLUMNS, Model
from cesta.session import checkpoint_dir
from cesta.sources.store import ModelStore, input_fingerprint, read_parts
from cesta.sources.tables import ECONOMY, SURVEY, read_economy, read_survey, table_path

OUTPUT_SETTING = "cesta.output.dir"


def output_root(spark: SparkSession) -> str:
    """The folder for job outputs: the ``cesta.output.dir`` setting, else below the checkpoints."""
    configured = spark.conf.get(OUTPUT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/cesta-output"


def fresh_output(spark: SparkSession, name: str) -> str:
    """A new folder path for one job run's output."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, f"{output_root(spark)}/model")


def inputs_fingerprint(spark: SparkSession, tables_dir: str) -> str:
    return input_fingerprint(
        spark, [table_path(tables_dir, SURVEY), table_path(tables_dir, ECONOMY)], "model-v2"
    )


def load_and_count(spark: SparkSession, tables_dir: str, on_table_written=None):
    """Run the full load of ``tables_dir`` into the model store; returns (paths, row counts).

    Every call builds, audits and writes the model; the new version replaces an earlier one.
    """
    return load_model(
        spark,
        read_survey(spark, tables_dir),
        read_economy(spark, tables_dir),
        model_store(spark).root,
        inputs_fingerprint(spark, tables_dir),
        on_table_written,
    )


def stored_model(spark: SparkSession, tables_dir: str) -> Model:
    """The published model of these inputs, loading it first when there is none yet."""
    store = model_store(spark)
    fp = inputs_fingerprint(spark, tables_dir)
    paths = store.published(fp)
    if paths is None:
        paths, _ = load_and_count(spark, tables_dir)
    tables = {name: read_parts(spark, paths[name]) for name in schema.TABLES}
    extras = {}
    if PROFILE in paths:
        extras[PROFILE] = read_parts(spark, paths[PROFILE]).select(*PROFILE_COLUMNS)
    return Model(tables=tables, extras=extras)


def model_for_audit(spark: SparkSession, tables_dir: str) -> Model:
    """The model as built before its audits: the published one when the load already ran
    (it passed them), otherwise a fresh build that is not validated and not published."""
    from cesta.plans.model import build_model

    paths = model_store(spark).published(inputs_fingerprint(spark, tables_dir))
    if paths is not None:
        return Model(tables={name: read_parts(spark, paths[name]) for name in schema.TABLES})
    return build_model(read_survey(spark, tables_dir), read_economy(spark, tables_dir),
                       strict=False)


def write_and_read(df: DataFrame, spark: SparkSession, name: str, partition_by=None) -> DataFrame:
    """Write a job's result as Parquet to a fresh folder and return it read back."""
    path = fresh_output(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
