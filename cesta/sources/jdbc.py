"""The model in a relational database: batched appends that skip stored keys, and report reads.

Writers append 500 rows per statement.  Before a table is appended, the keys already stored
are read back and the new rows anti-joined against them, so rows whose key exists are
skipped (a rerun adds nothing).  The database must be reachable from every executor; a
database that only one process can see cannot serve a cluster.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cesta import schema

BATCH_ROWS = 500


def _table(namespace: str | None, name: str) -> str:
    return f"{namespace}.{name}" if namespace else name


def export_model(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str],
    namespace: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Append every model table (parents first) to same-named database tables; returns
    (table, row_count) read back from the database."""
    spark = next(iter(tables.values())).sparkSession
    for name in schema.TABLES:
        df = tables[name]
        key = list(schema.PRIMARY_KEYS[name])
        target = _table(namespace, name)
        stored = read_query(spark, url, properties, f"SELECT {', '.join(key)} FROM {target}")
        new_rows = df.join(stored, key, "left_anti")
        (
            new_rows.write.option("batchsize", batch_rows)
            .mode("append")
            .jdbc(url, target, properties=dict(properties))
        )
    counts = [
        read_query(spark, url, properties,
                   f"SELECT '{name}' AS table_name, COUNT(*) AS row_count "
                   f"FROM {_table(namespace, name)}")
        for name in schema.TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select(F.col("table_name").alias("table"), F.col("row_count").cast("long"))


def read_query(
    spark: SparkSession, url: str, properties: Mapping[str, str], query: str
) -> DataFrame:
    """The result of a query run by the database, as a DataFrame."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in properties.items():
        reader = reader.option(k, v)
    return reader.load()


def read_report(
    spark: SparkSession, url: str, properties: Mapping[str, str], report_sql: str
) -> DataFrame:
    """A report computed by the database holding the model (its SQL in the database's dialect)."""
    return read_query(spark, url, properties, report_sql)
