from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "si", "to") for b in ("dan", "fer", "gol", "hin", "jum", "kes")]


@pytest.fixture()
def prose():
    """Random sentences from a small vocabulary, the same for every run."""
    source = random.Random(7)
    return lambda n: " ".join(source.choice(WORDS) + str(source.randrange(40)).translate(
        str.maketrans("0123456789", "abcdefghij")) for _ in range(n))
