"""Deliveries whose answers stray from what their regions usually answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cesta.functions.answers import ANSWER_COLUMNS, answer_truth, pack_truths, unpack_truths
from cesta.session import materialize


def unusual_deliveries(survey: DataFrame, limit: float = 3.0) -> DataFrame:
    """For each delivery, question and answer ('sim', or 'vazio' for none): its share, the share to expect
    from the regions of its lines, and how far apart they are.

    The distance grows with the root of the delivery's lines, as chance differences shrink with it;
    ``escore`` divides it by the root mean square over all deliveries.  Beyond ``limit`` a delivery is
    unusual.  With fewer than three deliveries, or no difference at all, there is no score.
    """
    # answers are packed first, so that lines are small when their copies are brought together
    typed = survey.select("entrega_id", "linha", "nome_regiao", *[answer_truth(c).alias(c) for c in ANSWER_COLUMNS])
    packed = typed.select("entrega_id", "linha", "nome_regiao", pack_truths(ANSWER_COLUMNS).alias("answers"))
    lines = packed.dropDuplicates(["entrega_id", "linha"]).withColumns(unpack_truths("answers", ANSWER_COLUMNS))
    answers = [(c, name, count) for c in ANSWER_COLUMNS
               for name, count in (("sim", F.count_if(F.col(c))), ("vazio", F.count_if(F.col(c).isNull())))]
    counted = lines.groupBy("entrega_id", "nome_regiao").agg(
        F.count(F.lit(1)).alias("lines"), *[count.alias(f"{name}_{c}") for c, name, count in answers])
    cells = materialize(counted.select("entrega_id", "nome_regiao", "lines", F.explode(F.array(*[
        F.struct(F.lit(c).alias("pergunta"), F.lit(name).alias("resposta"), F.col(f"{name}_{c}").alias("given"))
        for c, name, _ in answers])).alias("a")).select("entrega_id", "nome_regiao", "lines", "a.*"), "answer-counts")

    usual = cells.groupBy("nome_regiao", "pergunta", "resposta").agg(
        F.sum("lines").alias("all_lines"), F.sum("given").alias("all_given"))
    expected = F.sum(F.col("lines") * F.col("all_given") / F.col("all_lines"))
    compared = cells.join(usual, ["nome_regiao", "pergunta", "resposta"]).groupBy("entrega_id", "pergunta", "resposta").agg(
        F.sum("lines").alias("linhas"), F.sum("given").alias("given"), expected.alias("expected"))
    gap = F.col("given") - F.col("expected")
    # what is left of equal shares after rounding is no difference
    gap = F.when(F.abs(gap) > 1e-12 * F.col("linhas"), gap).otherwise(0.0)
    compared = materialize(compared.withColumn("distance", gap / F.sqrt("linhas")), "answer-distances")

    # one row per question and answer
    spread = F.broadcast(compared.groupBy("pergunta", "resposta").agg(
        F.sqrt(F.avg(F.col("distance") ** 2)).alias("usual_distance"), F.count(F.lit(1)).alias("deliveries")))
    score = F.when((F.col("deliveries") >= 3) & (F.col("usual_distance") > 0), F.col("distance") / F.col("usual_distance"))
    return compared.join(spread, ["pergunta", "resposta"]).withColumn("escore", score).select(
        "entrega_id", "pergunta", "resposta", "linhas", (F.col("given") / F.col("linhas")).alias("observado"),
        F.least(F.col("expected") / F.col("linhas"), F.lit(1.0)).alias("esperado"), "escore",
        F.coalesce(F.abs("escore") > limit, F.lit(False)).alias("incomum"))
