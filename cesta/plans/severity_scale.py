"""Do the food-security questions form one scale, and how severe a lack does each of them mark?

Among households with equally many yes answers, the model gives a set of answers a chance in proportion to
exp(-sum of the severities in it).  Comparing only such households leaves their own hardship out of the
estimate.  Spark counts how often each set of answers occurs; there are at most 2^12 sets, so the fit itself
runs on these counts, whatever the number of households.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cesta.functions.answers import FOOD_SECURITY_FLAGS
from cesta.plans.model import Model


def answer_sets(model: Model) -> DataFrame:
    """How many households gave each set of answers (column ``familias``).

    Counted are households with someone under 18 that answered every question, not all alike.
    """
    minors = model["pessoa"].where("idade < 18").select("id_familia")
    yes = sum(F.col(c).cast("int") for c in FOOD_SECURITY_FLAGS)
    return (model["seguranca_alimentar"].where(yes.between(1, len(FOOD_SECURITY_FLAGS) - 1))
            .join(minors, "id_familia", "left_semi")
            .groupBy(*FOOD_SECURITY_FLAGS).agg(F.count(F.lit(1)).alias("familias")))


def has_finite_fit(answers: np.ndarray) -> bool:
    """Whether finite severities fit best.

    They do unless the questions fall into two parts so that no household said yes in the first and no in the
    second: then moving the parts further apart would always fit better.
    """
    size = answers.shape[1]
    linked = (answers.T @ (1 - answers) > 0) | np.eye(size, dtype=bool)
    for _ in range(size):
        linked = linked.astype(int) @ linked.astype(int) > 0
    return bool(linked.all())


def fit_severities(answers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Severities (sum 0) and fit of each question from distinct 0/1 answer rows and their counts.

    The likelihood is maximised by Newton steps, halved where they overshoot.  None without a finite solution.
    """
    if not len(answers) or not has_finite_fit(answers):
        return None
    size = answers.shape[1]
    every = (np.arange(2 ** size)[:, None] >> np.arange(size)) & 1
    scores = answers.sum(axis=1)
    levels = [(r, counts[scores == r].sum(), every[every.sum(axis=1) == r]) for r in np.unique(scores)]
    said_yes = counts @ answers

    def evaluate(severity: np.ndarray):
        likelihood, expected, spread, chances = -said_yes @ severity, np.zeros(size), np.zeros((size, size)), {}
        for r, households, sets in levels:
            weight = -sets @ severity
            top = weight.max()
            chance = np.exp(weight - top)
            likelihood -= households * (top + np.log(chance.sum()))
            chance /= chance.sum()
            chances[r] = chance @ sets
            expected += households * chances[r]
            spread += households * (sets.T @ (chance[:, None] * sets) - np.outer(chances[r], chances[r]))
        return likelihood, expected - said_yes, spread, chances

    severity = np.zeros(size)
    likelihood, slope, spread, chances = evaluate(severity)
    for _ in range(500):
        step = np.linalg.lstsq(spread, slope, rcond=None)[0]
        while np.abs(step).max() > 1e-12:
            tried = evaluate(severity + step)
            if tried[0] >= likelihood - 1e-12 * abs(likelihood):
                break
            step = step / 2
        else:
            break
        severity = severity + step
        likelihood, slope, spread, chances = tried
    chance = np.array([chances[r] for r in scores])
    fit = counts @ (answers - chance) ** 2 / (counts @ (chance * (1 - chance)))
    return severity - severity.mean(), fit


def food_security_scale(model: Model) -> DataFrame:
    """Per question: households used, yes answers, severity, and fit (about 1 where it belongs to the scale).

    Severity and fit are null if no single finite solution exists.
    """
    found = answer_sets(model).collect()
    table = np.array([tuple(r) for r in found], dtype=float).reshape(len(found), len(FOOD_SECURITY_FLAGS) + 1)
    answers, counts = table[:, :-1], table[:, -1]
    fitted = fit_severities(answers, counts)
    rows = [(c, int(counts.sum()), int(counts @ answers[:, i]), *([None, None] if fitted is None else [float(x[i]) for x in fitted]))
            for i, c in enumerate(FOOD_SECURITY_FLAGS)]
    return model["pessoa"].sparkSession.createDataFrame(
        rows, "pergunta string, familias long, sim long, severidade double, ajuste double")
