"""Statistics, sketches and samples against brute-force versions on the smallest tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cesta.jobs import analysis
from cesta.jobs.context import stored_model
from cesta.plans import analysis as a
from cesta.plans.reports import regional_welfare_summary


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_logistic_weights_match_newton(spark, tables):
    model = stored_model(spark, tables)
    rows = a.child_hunger_training_rows(model).toPandas()
    dwellings = sorted(rows["moradia"].dropna().unique())
    assert len(dwellings) > 1
    terms = [*a.HUNGER_FEATURES, *[f"moradia={d}" for d in dwellings]]
    x = np.column_stack([rows[list(a.HUNGER_FEATURES)].to_numpy(float), *[(rows["moradia"] == d) * 1.0 for d in dwellings]])
    sd = x.std(axis=0)
    x = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    y = rows["label"].to_numpy(float)
    n, reg = len(y), 0.01
    xb = np.hstack([np.ones((n, 1)), x])
    w = np.zeros(xb.shape[1])
    penalty = np.diag([0.0] + [reg] * x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) / n + penalty @ w
        hess = (xb.T * (p * (1 - p))) @ xb / n + penalty
        w -= np.linalg.solve(hess, grad)
    got = {r.termo: r.peso for r in analysis.child_hunger_logistic_model(spark, tables).collect()}
    want = dict(zip(["intercepto", *terms], w))
    assert got.keys() == want.keys()
    for term, value in want.items():
        assert got[term] == pytest.approx(value, abs=1e-4), term


def test_clusters_match_plain_lloyd(spark, tables):
    summary = regional_welfare_summary(stored_model(spark, tables)).toPandas()
    pts = summary.dropna(subset=list(a.CLUSTER_AXES)).sort_values("id_regiao")
    x = pts[list(a.CLUSTER_AXES)].to_numpy(float)
    sd = x.std(axis=0)
    x = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    centres = x[:4].copy()
    assign = None
    while True:
        d = np.sqrt(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for k in range(len(centres)):
            if (assign == k).any():
                centres[k] = x[assign == k].mean(axis=0)
    got = {r.id_regiao: (r.cluster, r.distancia)
           for r in analysis.region_profile_clusters(spark, tables).collect()}
    for rid, k, dist in zip(pts.id_regiao, assign, d[np.arange(len(x)), assign]):
        assert got[rid][0] == k + 1
        assert got[rid][1] == pytest.approx(dist, abs=1e-9)


def test_approx_distinct_households_within_five_percent(spark, tables):
    from cesta.jobs.modeling import household_ids

    ids = household_ids(spark, tables).filter("primeira")
    lines = spark.read.parquet(f"{tables}/survey_answers.parquet").select(
        "entrega_id", "linha", "nome_regiao").dropDuplicates(["entrega_id", "linha"])
    exact = {r.nome_regiao: r.n for r in ids.join(lines, ["entrega_id", "linha"])
             .groupBy("nome_regiao").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.nome_regiao: r.familias_aprox
           for r in analysis.approx_distinct_households_by_region(spark, tables).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.05 * n, name


def test_approx_income_percentiles_rank_error(spark, tables):
    fam = stored_model(spark, tables)["familia"].filter("renda_familiar IS NOT NULL").toPandas()
    got = {r.id_regiao: r for r in analysis.approx_income_percentiles(spark, tables).collect()}
    for rid, g in fam.groupby("id_regiao"):
        values = sorted(g.renda_familiar)
        n = len(values)
        for p, v in ((0.25, got[rid].p25), (0.5, got[rid].p50), (0.75, got[rid].p75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_top_care_places_exact_counts(spark, tables):
    import unicodedata

    raw = spark.read.parquet(f"{tables}/survey_answers.parquet").select(
        "local_mais_frequente").toPandas().local_mais_frequente
    from cesta.functions.cells import MISSING_TOKENS

    counts = {}
    for v in raw:
        if v is None or v in MISSING_TOKENS:
            continue
        key = unicodedata.normalize("NFKC", " ".join(v.split()).casefold())
        counts[key] = counts.get(key, 0) + 1
    got = [(r.lugar, r.linhas_aprox) for r in analysis.approx_top_care_places(spark, tables).collect()]
    assert len(got) <= 20
    for place, n in got:
        assert counts[place] == n
    total = sum(counts.values())
    assert {p for p, n in counts.items() if n > 0.01 * total} <= {p for p, _ in got}


def test_sample_is_reproducible_and_within_bounds(spark, tables):
    first = analysis.stratified_person_sample(spark, tables)
    second = analysis.stratified_person_sample(spark, tables)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    survey = spark.read.parquet(f"{tables}/survey_answers.parquet")
    lines = {r.nome_regiao: r.n for r in survey.groupBy("nome_regiao").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    kept = {r.nome_regiao: r.n for r in first.groupBy("nome_regiao").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    for name, n in lines.items():
        k, f = kept.get(name, 0), 0.01
        assert abs(k - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 1, name
