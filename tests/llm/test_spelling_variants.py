"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cesta.llm.spelling_variants import count_words, gram_places, meeting_parts, spelling_variants


def edits(word, letters):
    """Every word one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def plain_variants(uses, ratio=10):
    letters, out, forms = sorted(set("".join(uses))), {}, {}
    for word, n in uses.items():
        near = edits(word, letters) & uses.keys()
        best = min(near, key=lambda w: (-uses[w], w), default=None)
        forms[word] = best if near and uses[best] >= ratio * n else None
        out[word] = len(near)
    rows = set()
    for word, n in uses.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, out[word], uses.get(forms[word])))
    return rows


@pytest.mark.parametrize("letters", ["ab", "abcdeéü"])
def test_equals_plain_comparison(spark, letters):
    source = random.Random(5)
    words = {"".join(source.choice(letters) for _ in range(source.randrange(4, 11))) for _ in range(300)}
    words |= {w for word in sorted(words)[:60] for w in source.sample(sorted(edits(word, letters)), 4) if len(w) > 3}
    words |= {"a" * k for k in range(4, 12)}
    uses = {word: 2 * 10 ** source.randrange(5) + source.randrange(3) for word in sorted(words)}
    rows = [(w, n - 1, "x") for w, n in uses.items()] + [(w, 1, "y") for w in uses] + [(None, 5, ""), ("ab", 9, "")]
    found = spelling_variants(spark.createDataFrame(rows, "word string, n long, near string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = [tuple(row) for row in found.collect()]
    assert len(got) == len(uses)
    assert set(got) == plain_variants(uses)


def test_pivots_are_the_rarest_separate_pair():
    source = random.Random(1)
    for _ in range(500):
        weights = [source.randrange(6) for _ in range(source.randrange(3, 12))]
        prefix, (a, b) = gram_places(weights)
        assert {a, b} <= set(prefix) and b - a >= 2
        assert weights[a] + weights[b] == min(weights[x] + weights[y] for x in prefix for y in prefix if y - x >= 2)


def test_parts_meet_whatever_letter_changes():
    word = "abcdefghi"
    for other in edits(word, "xc"):
        shared = [place for place in range(8) for there in (place - 1, place, place + 1)
                  if 0 <= there < len(other) - 1 and word[place:place + 2] == other[there:there + 2]
                  and meeting_parts(word, place, True) & meeting_parts(other, there, False)]
        assert len(shared) >= 6


def test_counts_latin_words(spark):
    texts = ["Straßen straßen, STRASSEN-Übergang überGANG", None, "", "kurz 東京Straßen", "übergang einmalig", "straßen " * 5000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n long, text string").repartition(3)
    assert {tuple(r) for r in count_words(docs).collect()} == {("straßen", 5003), ("übergang", 2)}
    assert Counter(count_words(docs.limit(0)).collect()) == {}


def test_empty_input_and_circles(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling_variants(none).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(none, ratio=1)
