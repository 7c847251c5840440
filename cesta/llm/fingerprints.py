"""Document fingerprints that can be updated paragraph by paragraph.

A fingerprint is a vector of sums over a text's paragraphs, each taken modulo a power of two.  Sums
do not depend on order, and paragraphs are added or taken away without the rest of the text.
The first lanes sum hashes of whole paragraphs and decide equality.  The others count hash bits
of the phrases within the paragraphs; how far the counts of two texts agree estimates the share
of phrases they have in common.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cesta.llm.texts import let

EXACT = 4  # lanes of paragraph hashes
FIELDS, WIDTH, SEEDS = 3, 20, 2  # counters in a lane, bits of a counter, hashes of a phrase
MASK = (1 << FIELDS * WIDTH) - 1
ONES = sum(1 << WIDTH * i for i in range(FIELDS))
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"[{UNSPACED}]{{1,2}}|[^\s{UNSPACED}]{{1,16}}"  # scripts without spaces are read in pairs of characters
SHARE, EVERY = 4, 8  # one word in SHARE starts a phrase, by its hash; so do the first EVERY and each EVERYth


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: (total + x).bitwiseAND(F.lit(MASK)))


def _phrases(paragraph: Column) -> Column:
    """Hashes of phrases of two words; which words start one depends on the paragraph alone."""
    hashes = F.transform(F.regexp_extract_all(paragraph, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    return let(hashes, lambda h: F.filter(F.transform(h, lambda x, i: F.when(
        (i < EVERY) | (i % EVERY == 0) | (F.pmod(x, F.lit(SHARE)) == 0), F.xxhash64(x, F.get(h, i + 1)))),
        lambda x: x.isNotNull()))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text as an array of longs; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    exact = let(F.split(text, "\n"), lambda p: F.array(*[
        _total(F.transform(p, lambda x: F.xxhash64(x, F.lit(seed)).bitwiseAND(F.lit(MASK)))) for seed in range(EXACT)]))
    phrases = F.flatten(F.transform(F.split(text, "\n"), _phrases))
    counted = let(phrases, lambda found: F.concat(*[let(F.transform(found, lambda x: F.xxhash64(x, F.lit(EXACT + seed))), lambda h: F.transform(
        F.sequence(F.lit(0), F.lit(WIDTH - 1)), lambda bit: F.aggregate(
            h, F.lit(0).cast("long"), lambda total, x: (total + F.call_function(
                "shiftrightunsigned", x, bit).bitwiseAND(F.lit(ONES))).bitwiseAND(F.lit(MASK)))))
        for seed in range(SEEDS)], F.array(F.size(found).cast("long"))))
    return F.concat(exact, counted)


def combine(left: Column, right: Column) -> Column:
    """Fingerprint of the paragraphs of both texts together."""
    return F.zip_with(left, right, lambda a, b: (a + b).bitwiseAND(F.lit(MASK)))


def remove(whole: Column, part: Column) -> Column:
    """Fingerprint of what is left of ``whole`` without the paragraphs of ``part``."""
    return F.zip_with(whole, part, lambda a, b: (a - b).bitwiseAND(F.lit(MASK)))


def as_text(lanes: Column) -> Column:
    return F.array_join(F.transform(lanes, F.hex), ".")


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of phrases that two fingerprinted texts have in common, from 0 to 1.

    Equal fingerprints give 1.  A counter of a text with n phrases holds how many have a certain
    hash bit; twice that less n is a sum of random signs, and the mean product of two texts' sums
    estimates how many phrases they share.  The standard error is about 0.06.
    """
    size = lambda lanes: F.element_at(lanes, -1)
    bits = F.slice(F.zip_with(left, right, lambda a, b: F.struct(a.alias("a"), b.alias("b"))), EXACT + 1, SEEDS * WIDTH)
    field = lambda lane, i: F.shiftrightunsigned(lane, WIDTH * i).bitwiseAND(F.lit((1 << WIDTH) - 1)).cast("double")
    product = F.aggregate(bits, F.lit(0.0), lambda total, x: total + sum(
        (2 * field(x["a"], i) - size(left)) * (2 * field(x["b"], i) - size(right)) for i in range(FIELDS)))
    common = F.greatest(product / (FIELDS * WIDTH * SEEDS), F.lit(0.0))
    union = F.greatest(size(left) + size(right) - common, common, F.lit(1.0))
    return F.when(left == right, 1.0).otherwise(F.least(common / union, F.lit(1.0)))
