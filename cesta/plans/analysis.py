"""Statistical and approximate analyses over the model and the raw survey.

* a regularised logistic model of child hunger per household (Spark ML, distributed fit);
* clustering of economic regions by economic and welfare profile (iterated nearest centre,
  with the few centres kept as literals between passes);
* sketches: distinct households per region (HyperLogLog++), income quartile cut points per
  region (Greenwald-Khanna), and the most frequent places of care;
* a reproducible, line-keyed Bernoulli sample for quick previews.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cesta.functions.cells import present, strip_space
from cesta.plans.model import HOUSEHOLD_KEY, Model
from cesta.plans.quality import normalized_places
from cesta.plans.reports import household_child_hunger

HUNGER_FEATURES = (
    "renda_familiar",
    "rural",
    "participacao_agro",
    "participacao_industria",
    "participacao_servicos",
)


def child_hunger_training_rows(model: Model) -> DataFrame:
    """Households with children, an economic region, known income and both hunger answers."""
    hh = household_child_hunger(model).filter(F.col("inseguranca_infantil_flag").isNotNull())
    shares = (
        model["indicador_economico"]
        .join(model["valor_adicionado_bruto"], "id_indicador")
        .select("id_regiao", "participacao_agro", "participacao_industria",
                "participacao_servicos")
    )
    fam = model["familia"].filter(F.col("renda_familiar").isNotNull()).select(
        "id_familia", "renda_familiar", "situacao", "tipo_moradia"
    )
    return hh.join(fam, "id_familia").join(shares, "id_regiao").select(
        (F.col("inseguranca_infantil_flag") > 0).cast("double").alias("label"),
        F.log1p(F.col("renda_familiar").cast("double")).alias("renda_familiar"),
        F.when(F.lower(strip_space("situacao")) == "rural", 1.0).otherwise(0.0).alias("rural"),
        *[
            F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
            for c in ("participacao_agro", "participacao_industria", "participacao_servicos")
        ],
        F.lower(strip_space("tipo_moradia")).alias("moradia"),
    )


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale columns to mean 0 and (population) variance 1; a constant column becomes 0."""
    stats = df.agg(
        *[F.avg(c).alias(f"m_{c}") for c in columns],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in columns],
    ).first()
    out = df
    for c in columns:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or not sd:
            out = out.withColumn(c, F.lit(0.0))
        else:
            out = out.withColumn(c, (F.col(c) - F.lit(mean)) / F.lit(sd))
    return out


def child_hunger_logistic(model: Model, reg: float = 0.01) -> DataFrame:
    """Weights of an L2-regularised logistic model on standardised features.

    Minimises mean logistic loss + reg/2 * |w|^2 (intercept not penalised); the objective is
    strictly convex, so the weights are unique.  One row per term: termo, peso, linhas.
    """
    rows = child_hunger_training_rows(model).cache()
    try:
        n = rows.count()
        spark = rows.sparkSession
        # a survey knows a handful of dwelling types; every type is a term
        dwellings = sorted(r.moradia for r in rows.select("moradia").distinct().collect() if r.moradia is not None)
        indicators = {f"d{i}": F.coalesce(F.col("moradia") == d, F.lit(False)).cast("double") for i, d in enumerate(dwellings)}
        names = [*HUNGER_FEATURES, *[f"moradia={d}" for d in dwellings]]
        columns = [*HUNGER_FEATURES, *indicators]
        if n == 0:
            return spark.range(0).select(
                F.lit("").alias("termo"), F.lit(0.0).alias("peso"), F.lit(0).cast("long")
                .alias("linhas")
            )
        scaled = standardize(rows.withColumns(indicators), columns)
        data = VectorAssembler(inputCols=columns, outputCol="features").transform(scaled)
        fit = LogisticRegression(
            featuresCol="features",
            labelCol="label",
            regParam=reg,
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=1000,
            tol=1e-12,
        ).fit(data)
        terms = [("intercepto", float(fit.intercept))] + [
            (name, float(w)) for name, w in zip(names, fit.coefficients.toArray())
        ]
    finally:
        rows.unpersist()
    return spark.range(1).select(
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("termo"), F.lit(w).alias("peso")) for t, w in terms])
        ).alias("t")
    ).select("t.termo", "t.peso", F.lit(n).cast("long").alias("linhas"))


CLUSTER_AXES = ("participacao_agro", "participacao_industria", "participacao_servicos",
                "pct_matriculadas")


def profile_clusters(summary: DataFrame, k: int = 4, max_passes: int = 10_000) -> DataFrame:
    """Iterated nearest-centre clustering of regions on standardised profile coordinates.

    Start centres are the points of the k smallest id_regiao; each pass assigns every point to
    its nearest centre (Euclidean, ties to the lower cluster number) and moves each centre to
    its points' mean (an empty cluster keeps its centre), until no assignment changes.  Only
    the k centres travel to the driver between passes; the assignment change is counted by a
    join of consecutive passes.
    """
    points = summary.select("id_regiao", *[F.col(c).cast("double").alias(c) for c in CLUSTER_AXES])
    for c in CLUSTER_AXES:
        points = points.filter(F.col(c).isNotNull())
    points = standardize(points, CLUSTER_AXES).cache()
    centres = [
        [float(r[c]) for c in CLUSTER_AXES]
        for r in points.orderBy("id_regiao").limit(k).collect()
    ]
    if not centres:
        return points.select(
            "id_regiao", F.lit(1).alias("cluster"), F.lit(0.0).alias("distancia")
        )

    def assign(cs):
        dist = [
            F.sqrt(sum((F.col(c) - F.lit(v)) ** 2 for c, v in zip(CLUSTER_AXES, centre)))
            for centre in cs
        ]
        best = F.least(*dist) if len(dist) > 1 else dist[0]
        cluster = F.lit(len(dist))
        for i in reversed(range(len(dist) - 1)):
            cluster = F.when(dist[i] == best, F.lit(i + 1)).otherwise(cluster)
        return points.select(
            "id_regiao", *CLUSTER_AXES, cluster.cast("int").alias("cluster"),
            best.cast("double").alias("distancia"),
        )

    previous = None
    for _ in range(max_passes):
        assigned = assign(centres).cache()
        if previous is not None:
            changed = (
                assigned.alias("a")
                .join(previous.alias("b"), "id_regiao")
                .filter(F.col("a.cluster") != F.col("b.cluster"))
                .count()
            )
            previous.unpersist()
            if changed == 0:
                return assigned.select("id_regiao", "cluster", "distancia")
        means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in CLUSTER_AXES])
        moved = {r.cluster: [float(r[c]) for c in CLUSTER_AXES] for r in means.collect()}
        centres = [moved.get(i + 1, centres[i]) for i in range(len(centres))]
        previous = assigned
    raise RuntimeError("clustering did not settle")


def approx_households_by_region(survey: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct household keys per survey region, by HyperLogLog++ (relative error ~ rsd)."""
    key = F.struct(*[present(c).alias(c) for c in HOUSEHOLD_KEY])
    return survey.groupBy("nome_regiao").agg(
        F.approx_count_distinct(key, rsd=rsd).cast("long").alias("familias_aprox")
    )


def approx_income_quartiles(familia: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per region, income cut points at 25, 50 and 75 percent with rank error 1/accuracy."""
    cuts = F.percentile_approx("renda_familiar", [0.25, 0.5, 0.75], accuracy)
    return (
        familia.filter(F.col("renda_familiar").isNotNull())
        .groupBy("id_regiao")
        .agg(cuts.alias("q"))
        .select(
            "id_regiao",
            F.col("q")[0].cast("decimal(10,2)").alias("p25"),
            F.col("q")[1].cast("decimal(10,2)").alias("p50"),
            F.col("q")[2].cast("decimal(10,2)").alias("p75"),
        )
    )


def top_care_places(survey: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent normalised places of care with their line counts."""
    places = normalized_places(survey).groupBy("lugar").agg(
        F.sum("linhas").cast("long").alias("linhas_aprox")
    )
    return places.orderBy(F.col("linhas_aprox").desc(), "lugar").limit(k)


def line_sample(survey: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each (delivery, line) with probability ``fraction``, decided by a seeded hash.

    Repeats of a line are kept or dropped together and reruns return the same rows; each
    region's kept count is binomial around fraction * lines.
    """
    h = F.xxhash64(F.lit(seed), F.col("entrega_id"), F.col("linha"))
    u = F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)
    return survey.filter(u < F.lit(fraction))
