"""Distributed numbering and tiling agree with single-partition window functions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from cesta.operators.numbering import ntile, sequence


def test_sequence_is_consecutive_and_ordered(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 37).alias("a"), (F.col("id") * 7919 % 5000).alias("b")
    )
    for parts in (1, 7):
        out = sequence(df.repartition(parts), ["a", "b"], "n", start=10).toPandas()
        out = out.sort_values("n")
        assert list(out.n) == list(range(11, 5011))
        keys = list(zip(out.a, out.b))
        assert keys == sorted(keys)


def test_sequence_with_ties_and_nulls(spark):
    rows = [(None,), (1,), (1,), (None,), (0,)]
    df = spark.createDataFrame(rows, "k int")
    out = sequence(df, [F.col("k").asc_nulls_last()], "n", total_name="t").orderBy("n").collect()
    assert [r.k for r in out] == [0, 1, 1, None, None]
    assert [r.n for r in out] == [1, 2, 3, 4, 5]
    assert {r.t for r in out} == {5}


def test_ntile_matches_builtin(spark):
    for n in (1, 3, 4, 5, 10, 401):
        df = spark.range(0, n).select("id", (F.col("id") % 3).alias("v"))
        ours = ntile(df.repartition(4), ["v", "id"], "t", 4).toPandas().sort_values("id")
        ref = df.withColumn("t", F.ntile(4).over(Window.orderBy("v", "id"))).toPandas()
        ref = ref.sort_values("id")
        assert list(ours.t) == list(ref.t)


def test_ntile_empty(spark):
    df = spark.range(0).select("id")
    assert ntile(df, ["id"], "t", 4).count() == 0


def test_sequence_with_a_hot_leading_key(spark):
    """A third of the rows share the leading sort value; later columns still order them."""
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50).alias("a"),
        (F.col("id") * 7 % 3000).alias("b"),
    )
    out = sequence(df.repartition(5), ["a", "b"], "n").toPandas().sort_values("n")
    assert list(out.n) == list(range(1, 3001))
    keys = list(zip(out.a, out.b))
    assert keys == sorted(keys)


def test_household_ids_with_a_hot_household(spark):
    """One household key holds a third of all lines, missing cells included (invented rows)."""
    from cesta.plans.model import assign_households, number_lines

    rows = []
    for i in range(900):
        if i % 3 == 0:
            rows.append((1, i + 2, "Sul", None, None, "Casa"))
        else:
            rows.append((1, i + 2, "Norte", "Urbano", str(i % 40), "Casa"))
    df = spark.createDataFrame(
        rows, "entrega_id long, linha int, nome_regiao string, situacao string, "
        "renda_familiar string, tipo_morada string",
    )
    keyed = assign_households(number_lines(df.repartition(4))).toPandas().sort_values("row_ord")
    first_seen = {}
    expected = []
    for r in keyed.itertuples():
        key = (r.nome_regiao, r.situacao, r.renda_familiar, r.tipo_morada)
        first_seen.setdefault(key, len(first_seen) + 1)
        expected.append(first_seen[key])
    assert list(keyed.id_familia) == expected
    assert keyed.primeira.sum() == len(first_seen)
