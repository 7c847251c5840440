"""Sampling documents so that their tokens match target shares of sources, languages and topics.

Token counts are summed per cell (source, language, topic).  Iterative proportional fitting rakes
the cells to the target shares of one dimension after the other until all hold; the ratio of
fitted to present tokens is the probability with which a cell's documents are kept.  Where a value
has too few tokens for its share, fewer tokens are kept in all, so that the shares hold.  Values
that the targets do not name are counted together, so the number of cells depends on the targets
alone, and the fit is a small calculation however large the corpus is.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cesta.llm.texts import SPACE, unit_interval

OTHER = ""  # all values of a dimension that its targets do not name
# Share of tokens by value; what the shares leave goes to all other values together.
TARGETS = {
    "source": {"src0": 0.3} | {f"src{i}": 0.036 for i in range(1, 20)},
    "lang": {"en": 0.58, "de": 0.14, "fr": 0.14, "es": 0.12},
    "topic": {"contact": 0.05, "table": 0.05},
}
TOLERANCE = 0.001  # by which a share may fall short of its target
LEAST_KEPT = 0.001  # part of the wanted tokens below which a target is given up instead
TOPICS = {  # the first pattern found in a text names its topic
    "contact": r"[\w.]@[\w-]+\.\w|\+\d[\d ()-]{7}",
    "table": r" \| .* \| ",
}


def topic_of(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    return F.coalesce(*[F.when(text.rlike(pattern), name) for name, pattern in topics.items()], F.lit("prose"))


def _wanted(values: set[str], shares: Mapping[str, float]) -> dict[str, float]:
    """Target share of every value that has tokens; together they make 1."""
    want = {v: shares.get(v, max(0.0, 1 - sum(shares.values()))) for v in sorted(values)}
    total = sum(want.values()) or 1.0
    return {v: share / total for v, share in want.items()}


def fit(cells: dict[tuple, float], targets: list[Mapping[str, float]], keep: float,
        rounds: int = 200) -> dict[tuple, float]:
    """Keep-probability per cell so that kept tokens match the target shares of every dimension.

    ``cells`` maps a value per dimension to its tokens.  Shares of values without any tokens are
    spread over the others.  No cell can give more than it has: where a target would need more,
    less than ``keep`` of all tokens is kept, as much as the targets allow.  Targets that cannot
    be met even so do not lower it; ``unmet`` names them.
    """
    if not cells:
        return {}
    tokens = np.array(list(cells.values()), float)
    axes = []
    for axis, shares in enumerate(targets):
        want = _wanted({cell[axis] for cell in cells}, shares)
        place = {v: i for i, v in enumerate(want)}
        axes.append((np.array([place[cell[axis]] for cell in cells]), np.array(list(want.values()))))

    def rake(part: float) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities if ``part`` of all tokens is kept, and which values fall short."""
        chance = np.full(len(tokens), part)
        for _ in range(rounds):
            before = chance
            for value, want in axes:
                have = np.bincount(value, tokens * chance, len(want))
                scale = want * part * tokens.sum() / np.where(have > 0, have, 1.0)
                chance = np.minimum(1.0, chance * scale[value])
            if np.abs(chance - before).max() < 1e-7 * part:
                break
        kept = tokens * chance
        return chance, np.concatenate([
            want - np.bincount(value, kept, len(want)) / (kept.sum() or 1.0) > TOLERANCE for value, want in axes])

    low, high = keep * LEAST_KEPT, keep
    best, hopeless = rake(low)
    chance, short = rake(high)
    if not (short & ~hopeless).any():
        return dict(zip(cells, chance.tolist()))
    for _ in range(20):
        middle = (low + high) / 2
        chance, short = rake(middle)
        if (short & ~hopeless).any():
            high = middle
        else:
            low, best = middle, chance
    return dict(zip(cells, best.tolist()))


def unmet(cells: dict[tuple, float], chance: dict[tuple, float],
          targets: Mapping[str, Mapping[str, float]]) -> dict[tuple[str, str], float]:
    """Shares reached by the named values, by dimension and value, that fall short of their targets."""
    total = sum(tokens * chance[cell] for cell, tokens in cells.items()) or 1.0
    missed = {}
    for axis, (name, shares) in enumerate(targets.items()):
        for value, share in shares.items():
            got = sum(tokens * chance[cell] for cell, tokens in cells.items() if cell[axis] == value) / total
            if share - got > 2 * TOLERANCE:
                missed[name, value] = got
    return missed


def mix_to_targets(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] = TARGETS,
                   keep: float = 0.8, seed: int = 0) -> DataFrame:
    """Add ``n_tokens``, ``probability`` and ``sampled`` to every document.

    ``docs`` has ``doc_id``, ``text`` and a column per dimension of ``targets``.  About ``keep``
    of all tokens are sampled, or fewer if the targets need it; a warning names targets not met.  The draw hashes ``doc_id`` and text, so a rerun samples the
    same documents, and repeated rows share their fate.

    A null dimension value counts as unnamed.  Documents without words weigh nothing and are kept
    with their cell's probability (``keep`` if the cell has no tokens).  An empty input stays empty.
    """
    names = list(targets)
    value = {n: F.when(F.col(n).isin(list(targets[n])), F.col(n)).otherwise(OTHER) for n in names}
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumn("n_tokens", F.size(F.array_remove(F.split(text, SPACE), "")).cast("long"))
    # bounded: one row per combination of values that the targets name
    rows = docs.groupBy(*[value[n].alias(f"_{i}") for i, n in enumerate(names)]).agg(F.sum("n_tokens")).collect()
    cells = {tuple(r[:-1]): float(r[-1]) for r in rows if r[-1]}
    chance = fit(cells, [targets[n] for n in names], keep)
    for (name, of), share in unmet(cells, chance, targets).items():
        warnings.warn(f"{name} {of!r} reaches {share:.3f} of all tokens, not {targets[name][of]}", stacklevel=2)
    cell = F.concat_ws("\0", *[value[n] for n in names])
    table = F.create_map(*[F.lit(x) for key, p in chance.items() for x in ("\0".join(key), p)]) if chance else None
    probability = F.coalesce(table[cell], F.lit(keep)) if chance else F.lit(keep)
    return docs.withColumn("probability", probability).withColumn(
        "sampled", unit_interval(F.xxhash64("doc_id", "text", F.lit(seed))) < F.col("probability"))


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents a training mix takes, with the cell and probability that decided it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumn("topic", topic_of(F.col("text")))
    return mix_to_targets(docs).select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")
