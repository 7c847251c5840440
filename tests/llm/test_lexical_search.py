"""Ranked search against a plain version that scores every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from cesta.llm import lexical_search
from cesta.llm.lexical_search import Best, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, items, top):
    terms = lambda text: TERM.findall((text or "").translate(FOLD))
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    counted = [(doc, count) for doc, count in counted if count]
    n, total = len(counted), sum(sum(count.values()) for _, count in counted)
    holding = Counter(term for _, count in counted for term in count)
    out = []
    for item in sorted({item for item, _ in items}, key=str):
        asked = {term for other, text in items if other == item for term in terms(text)}
        scored = []
        for doc, count in counted:
            norm = 10 + 90 * sum(count.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (10**9 * count[t] // (1000 * count[t] + 8 * norm)) for t in asked)
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)]
    return out


def check(spark, docs, items, top=10):
    found = search(spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(3),
                   spark.createDataFrame(items, "item_id long, text string"), top)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    got = sorted(map(tuple, found.collect()), key=lambda row: (str(row[0]), row[1]))
    assert got == plain_search([d[:2] for d in docs], items, top)
    return got


def test_equals_plain_search(spark, prose, monkeypatch):
    monkeypatch.setattr(lexical_search, "TERM_TILE", 7)
    monkeypatch.setattr(lexical_search, "DOC_TILE", 16)
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 4)
    docs = [(i, prose(5 + i % 40), "other") for i in range(150)]
    docs += [(200 + i, docs[3][1], None) for i in range(30)]  # equal scores, more of them than ranks
    docs += [(500, None, ""), (501, "", ""), (502, " .,;", ""), (None, docs[3][1], ""), (7, docs[3][1], ""),
             (503, "Straße ÜBER 東京 naïve", ""), (504, "word " * 30_000, "")]
    items = [(i, prose(12)) for i in range(9)]
    items += [(20, docs[3][1]), (21, "straße über 東京"), (22, None), (23, "absent"), (None, "word"), (9, "WORD word"), (9, prose(2))]
    got = check(spark, docs, items)
    assert [row[2] for row in got if row[0] == 20] == [3, 7, *range(200, 208)]


def test_empty_tables(spark):
    assert check(spark, [], [(1, "a")]) == []
    assert check(spark, [(1, "a", "")], []) == []
    assert len(check(spark, [(1, "a", "")], [(1, "a")])) == 1


def test_ties_across_tiles_go_by_id():
    best = Best(1, 2)
    for docs in ([9, 8, 7], [3, 2], [5]):
        best.add(np.full((len(docs), 1), 4, np.int64), np.array(docs))
    best.add(np.array([[5], [3]]), np.array([99, 1]))
    assert list(zip(best.score, best.doc)) == [(5, 99), (4, 2)]
