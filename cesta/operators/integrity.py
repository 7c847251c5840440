"""Integrity audits of the model, returning offending rows rather than raising.

Parquet tables enforce no primary key, foreign key or check constraint, so the constraints of
the model are audits: each returns the rows that break a rule, and a load refuses to write
when any audit returns a row.  All tables that hold an id are stacked and counted by it
together, so each id is shuffled once, whatever the number of tables and rules it is in.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cesta import schema
from cesta.functions.cells import is_missing
from cesta.functions.numbers import locale_decimal


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Breaches of primary and foreign keys of one column: rule, table, column, value, rows.

    ``rule`` is 'primary' for a value that repeats or is null, and 'foreign' for a reference
    without a parent row; null references are allowed.
    """
    frames = []
    for column in schema.NUMBERED.values():
        holders = [t for t in schema.TABLES if column in dict(schema.COLUMNS[t])]
        stacked = _union_all([
            tables[t].select(F.lit(t).alias("holder"), F.col(column).cast("long").alias("value")) for t in holders])
        counts = stacked.groupBy("value").agg(*[F.count_if(F.col("holder") == t).alias(t) for t in holders])
        breach = lambda rule, t, condition: F.when(condition, F.struct(
            F.lit(rule).alias("rule"), F.lit(t).alias("table"), F.lit(column).alias("column"), F.col(t).alias("rows")))
        missing = F.col("value").isNull()
        checks = [breach("primary", t, (F.col(t) > 1) | (missing & (F.col(t) > 0)))
                  for t, key in schema.PRIMARY_KEYS.items() if key == (column,)]
        checks += [breach("foreign", child, ~missing & (F.col(child) > 0) & (F.col(parent) == 0))
                   for child, c, parent, _ in schema.FOREIGN_KEYS if c == column]
        found = F.filter(F.array(*checks), lambda x: x.isNotNull())
        frames.append(counts.select("value", F.explode(found).alias("b")).select(
            "b.rule", "b.table", "b.column", "value", "b.rows"))
    return _union_all(frames)


def composite_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Primary keys of several columns that repeat or have a null part: table, key_value, occurrences."""
    frames = []
    for table, key in schema.PRIMARY_KEYS.items():
        if len(key) > 1:
            counted = tables[table].groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
            parts = [F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in key]
            any_null = F.greatest(*[F.col(k).isNull() for k in key])
            frames.append(counted.filter((F.col("occurrences") > 1) | any_null).select(
                F.lit(table).alias("table"), F.concat_ws("|", *parts).alias("key_value"), "occurrences"))
    return _union_all(frames)


def primary_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key values that repeat or have a null part: table, key_value ('a|b', nulls 'NULL'), occurrences."""
    single = key_violations(tables).filter("rule = 'primary'").select(
        "table", F.coalesce(F.col("value").cast("string"), F.lit("NULL")).alias("key_value"),
        F.col("rows").alias("occurrences"))
    return single.unionByName(composite_key_violations(tables))


def foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null references with no parent row: child_table, column, value, rows."""
    return key_violations(tables).filter("rule = 'foreign'").select(
        F.col("table").alias("child_table"), "column", "value", "rows")


def not_null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Nulls in every required column (primary-key parts and NOT NULL columns): table, column, nulls."""
    by_table: dict[str, list[str]] = {}
    for table, column in schema.required_columns():
        by_table.setdefault(table, []).append(column)
    frames = []
    for table, columns in by_table.items():
        sums = tables[table].agg(
            *[
                F.coalesce(F.sum(F.col(c).isNull().cast("long")), F.lit(0)).alias(c)
                for c in columns
            ]
        )
        stacked = sums.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls"))
                        for c in columns
                    ]
                )
            ).alias("s")
        )
        frames.append(stacked.select(F.lit(table).alias("table"), "s.column", "s.nulls"))
    return _union_all(frames)


def domain_violations(pessoa: DataFrame) -> DataFrame:
    """People whose sex code is outside M/F/O or whose age is negative: id_pessoa, rule, value."""
    sexo = pessoa.filter(
        F.col("sexo").isNotNull() & ~F.col("sexo").isin(*schema.SEX_DOMAIN)
    ).select("id_pessoa", F.lit("sexo").alias("rule"), F.col("sexo").alias("value"))
    idade = pessoa.filter(F.col("idade").isNotNull() & (F.col("idade") < 0)).select(
        "id_pessoa", F.lit("idade").alias("rule"), F.col("idade").cast("string").alias("value")
    )
    return sexo.unionByName(idade)


# Raw columns checked against the model's stored types: (table, column, precision or None).
TEXT_BOUNDS = {
    "survey_answers": (
        "nome_regiao",
        "situacao",
        "tipo_morada",
        "local_mais_frequente",
        "refeicao_escola_creche",
    ),
    "economic_accounts": ("nome_regiao",),
}
DECIMAL_BOUNDS = {
    "survey_answers": (("renda_familiar", 10),),
    "economic_accounts": (
        ("valor_pib", 15),
        ("impostos_totais", 15),
        ("total_vab", 15),
        ("participacao_regiao_brasil", 5),
        ("participacao_regiao_impostos", 5),
        ("participacao_agro", 5),
        ("participacao_industria", 5),
        ("participacao_servicos", 5),
    ),
}


def type_bound_violations(raw: Mapping[str, DataFrame], text_limit: int = schema.TEXT_LIMIT) -> DataFrame:
    """Raw values that would not fit the stored text lengths or decimals: table, column, raw, lines.

    Lengths are in Unicode code points; numbers are read by the locale rule.  Missing cells
    never break a bound.  Each table is scanned once: every checked cell becomes a
    (column, raw) pair only when it breaks its bound, and pairs are then counted.
    """
    frames = []
    for table, df in raw.items():
        texts = TEXT_BOUNDS.get(table, ())
        numbers = DECIMAL_BOUNDS.get(table, ())
        checked = [c for c in texts] + [c for c, _ in numbers]
        if not checked:
            continue
        # Count each distinct (column, value) first: checking a few distinct values is far
        # cheaper than checking every line, and the count is combined on the map side.
        values = (
            df.select(
                F.explode(
                    F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("raw"))
                              for c in checked])
                ).alias("v")
            )
            .select("v.*")
            .filter(~is_missing(F.col("raw")))
            .groupBy("column", "raw")
            .agg(F.count(F.lit(1)).alias("lines"))
        )
        bad = F.lit(False)
        for c in texts:
            bad = bad | ((F.col("column") == c) & (F.length("raw") > text_limit))
        for c, precision in numbers:
            parsed = locale_decimal(F.col("raw"), precision, 2, strict=False)
            bad = bad | ((F.col("column") == c) & parsed.isNull())
        frames.append(
            values.filter(bad).select(F.lit(table).alias("table"), "column", "raw", "lines")
        )
    return _union_all(frames)
