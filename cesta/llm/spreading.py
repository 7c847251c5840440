"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(rows: DataFrame, totals: DataFrame, keys: Sequence[str], by: Sequence[str], most: int) -> DataFrame:
    """Inner join of ``rows`` with ``totals``, where no task gets all rows of a frequent key.

    ``totals`` has one row per key and, in ``n_rows``, how many rows have it (dropped from the result).
    The first of ``keys`` is a long.  Keys of more than ``most`` rows are looked up in a broadcast table,
    and a hash of the columns ``by`` deals their rows out.  ``most`` must be a fixed share of all rows:
    with a thousandth there are under a thousand such keys.  Rows with a null key are left out.
    ``totals`` is read twice and should be a written table.
    """
    first, *others = keys
    values = [c for c in totals.columns if c not in keys and c != "n_rows"]
    found = F.struct("n_rows", *values)
    frequent = F.broadcast(totals.where(F.col("n_rows") > int(most)).select(*keys, found.alias("_frequent")))
    dealt = rows.join(frequent, list(keys), "left").withColumn(
        "_deal", F.when(F.col("_frequent").isNull(), F.col(first)).otherwise(F.xxhash64(*by)))
    usual = totals.select(F.col(first).alias("_deal"), *others, found.alias("_usual"))
    return (dealt.join(usual, ["_deal", *others], "left")
            .withColumn("_found", F.coalesce("_frequent", "_usual")).where("_found is not null")
            .select(*rows.columns, *[F.col("_found")[c].alias(c) for c in values]))
