from __future__ import annotations

from pyspark.sql import functions as F

from cesta.llm.spreading import spread_join


def test_rows_of_a_frequent_key_are_dealt_to_many_tasks(spark):
    rows = spark.range(9000).select(
        F.when(F.col("id") < 6000, F.lit(-1)).when(F.col("id") < 8990, F.col("id")).alias("word"), "id")
    totals = rows.where("word is not null").groupBy("word").agg(F.min("id").alias("first"), F.count("*").alias("n_rows"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spread_join(rows, totals, ["word"], ["id"], 100)
        assert joined.columns == ["word", "id", "first"]
        found = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted((r.id, r.word, r["first"]) for r in found) == [
        (i, -1, 0) if i < 6000 else (i, i, i) for i in range(8990)]
    sizes = [sum(r.task == t for r in found) for t in {r.task for r in found}]
    assert len(sizes) == 8 and max(sizes) < 9000 / 3
