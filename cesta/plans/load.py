"""The full load: validate the model built from both raw inputs, then publish it as one version.

The load refuses to write anything when an audit finds a violation or when a survey line
cannot be loaded (age not a number or negative, income not a number or too large, text too
long); ``unloadable_lines`` lists those lines with the reason so they can be set aside.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cesta import schema
from cesta.functions.cells import is_missing
from cesta.functions.numbers import locale_decimal, whole_years
from cesta.operators import integrity
from cesta.plans.model import SURVEY_TEXT, Model, build_model
from cesta.sources.delimited import read_economic_file, read_ordered_files
from cesta.sources.store import ModelStore, read_parts

SURVEY_TEXT_COLUMNS = integrity.TEXT_BOUNDS["survey_answers"]

# Bookkeeping table of the deliveries a stored model holds.
LOADED = "entregas_carregadas"
# Bookkeeping table of the lines for which deliveries were turned away, with the reasons.
REJECTED = "linhas_recusadas"
# Bookkeeping table tracing each person to the delivery and line it came from.
ORIGIN = "pessoa_origem"


def line_faults(survey: DataFrame, text_limit: int = schema.TEXT_LIMIT) -> Column:
    """Why a survey line cannot be loaded, as an array of (reason, raw); empty for a sound line.

    Reasons: 'idade' (missing, not a number, or negative once truncated), 'renda_familiar'
    (present but not a number or too large for decimal(10,2)), 'length' (a stored text column
    longer than ``text_limit`` characters).
    """
    age = F.col("idade_anos") if "idade_anos" in survey.columns else whole_years("idade")
    fault = lambda reason, column: F.struct(F.lit(reason).alias("reason"), F.col(column).alias("raw"))
    income = locale_decimal("renda_familiar", 10, 2, strict=False)
    checks = [
        F.when(age.isNull() | (age < 0), fault("idade", "idade")),
        F.when(~is_missing("renda_familiar") & income.isNull(), fault("renda_familiar", "renda_familiar")),
        *[F.when(~is_missing(c) & (F.length(c) > text_limit), fault("length", c)) for c in SURVEY_TEXT_COLUMNS],
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def unloadable_lines(survey: DataFrame, text_limit: int = schema.TEXT_LIMIT) -> DataFrame:
    """Survey lines that would make the load fail, one row per line and reason: entrega_id, linha,
    reason, raw."""
    return survey.select(
        "entrega_id", "linha", F.explode(line_faults(survey, text_limit)).alias("q")
    ).select("entrega_id", "linha", "q.reason", "q.raw")


def audit_model(model: Model, survey: DataFrame, economy: DataFrame) -> dict[str, DataFrame]:
    """Every audit of the model and its raw inputs, by name (each lists violations).

    Raw survey values are read from the model's keyed lines when present: they hold every raw
    column (missing cells of the household key already null) in parallel partitions.
    """
    if model.keyed is not None:
        survey = model.keyed
    return {
        "keys": integrity.key_violations(model.tables),
        "composite_keys": integrity.composite_key_violations(model.tables),
        "not_null": integrity.not_null_counts(model.tables).filter(F.col("nulls") > 0),
        "domains": integrity.domain_violations(model["pessoa"]),
        "type_bounds": integrity.type_bound_violations(
            {"survey_answers": survey, "economic_accounts": economy}
        ),
        "unloadable_lines": unloadable_lines(survey),
    }


class LoadRejected(RuntimeError):
    """Raised when validation finds violations; nothing was written."""


def validate(model: Model, survey: DataFrame, economy: DataFrame) -> None:
    """Raise when any audit finds a violation; all audits run as one Spark job."""
    audits = audit_model(model, survey, economy)
    hits = [df.limit(1).select(F.lit(name).alias("audit")) for name, df in audits.items()]
    found = hits[0]
    for h in hits[1:]:
        found = found.unionByName(h)
    failed = sorted({r.audit for r in found.collect()})
    if failed:
        raise LoadRejected("load rejected, violations in: " + ", ".join(failed))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, row_count) for each table, computed lazily in one Spark job."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_model(
    spark: SparkSession,
    survey: DataFrame,
    economy: DataFrame,
    store_root: str,
    fingerprint: str,
    on_table_written: Callable[[str, str], None] | None = None,
) -> tuple[dict[str, list[str]], DataFrame]:
    """Build, validate and publish the model; returns table folders and (table, row_count).

    A rerun with the same ``fingerprint`` after a stop completes the unfinished attempt: tables
    that finished writing are reused, the rest are written, and only then is the version
    published.  Ids are a pure function of the inputs, so the result equals one
    uninterrupted load.
    """
    paths = publish_model(spark, build_model(survey, economy, strict=False), economy, store_root, fingerprint,
                          on_table_written)
    return paths, stored_row_counts(spark, paths)


def publish_model(
    spark: SparkSession,
    model: Model,
    economy: DataFrame,
    store_root: str,
    fingerprint: str,
    on_table_written: Callable[[str, str], None] | None = None,
) -> dict[str, list[str]]:
    """Run every audit, then write and publish a model built from keyed lines; returns its table folders."""
    validate(model, model.keyed, economy)
    store = ModelStore(spark, store_root)
    tables = dict(model.tables)
    tables[LOADED] = model.keyed.select("entrega_id").distinct()
    tables[ORIGIN] = model.keyed.select("id_pessoa", "entrega_id", "linha")
    tables |= model.extras
    return store.write(tables, fingerprint, on_table_written)


def load_model_from_files(
    spark: SparkSession, survey_path: str, economy_path: str, store_root: str, fingerprint: str
) -> tuple[dict[str, list[str]], DataFrame]:
    """``load_model`` from the delivered files, which hold nothing but the answers and the accounts.

    The survey may come as several files, taken in name order, with their columns in any order.
    A line's place in the files stands for the delivery and line numbers that they lack.
    """
    survey = read_ordered_files(spark, survey_path, SURVEY_TEXT).withColumnRenamed("arquivo_ordem", "entrega_id")
    return load_model(spark, survey, read_economic_file(spark, economy_path), store_root, fingerprint)


def stored_row_counts(spark: SparkSession, paths: dict[str, list[str]]) -> DataFrame:
    """(table, row_count) of the eleven model tables of a stored version."""
    return row_counts({name: read_parts(spark, paths[name]) for name in schema.TABLES})
