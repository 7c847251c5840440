"""Spelling variants: words that are one letter apart, and the form that a rare spelling stands for.

Near words are found through pivotal grams.  A word's prefix holds its three rarest bigrams (and any that
are as rare), and two of these that do not overlap are its pivots.  One changed letter touches only one of
two separate bigrams, so of two near words at least one has a pivot that is unchanged in the other and in
the other's prefix.  The change then lies on one side of that bigram: the other side is equal, and so is
one half of the changed side.  Words meet only where these parts are equal and stand at places that one
inserted or deleted letter allows; the pairs are then compared in full.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cesta.session import materialize

MOST_GRAMS = 20_000  # bigrams whose frequency travels with the tasks, the commonest; others count as rarest
WORDS_AT_ONCE = 200_000  # distinct words that a task counts before it passes them on

# In Latin-1 a letter is one byte: ASCII letters and all from U+00C0 on.  A-Z are lower-cased.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def latin_words(text: str | None) -> list[bytes]:
    """Runs of Latin letters, A to Z in lower case, as Latin-1 bytes in order; none for null."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """Words of all texts with at least ``shortest`` letters and ``least`` uses: ``word``, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            words = pa.array([word.decode("latin-1") for word in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update([word for word in latin_words(text.as_py()) if len(word) >= shortest])
                if len(counts) > WORDS_AT_ONCE:
                    yield flush()
                    counts.clear()
        yield flush()

    counted = docs.select("text").mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def gram_places(weights: list[int]) -> tuple[list[int], tuple[int, int]]:
    """Places of a word's prefix bigrams and of its two pivots, by the frequency at each place.

    The pivots are the rarest pair of prefix bigrams that do not overlap: going from left to right, each
    is tried with the rarest that ends before it.
    """
    third = sorted(weights)[2]
    prefix = [place for place, weight in enumerate(weights) if weight <= third]
    rarest, pair, least = None, None, None
    before = iter(prefix)
    candidate = next(before)
    for place in prefix:
        while candidate <= place - 2:
            if rarest is None or weights[candidate] < weights[rarest]:
                rarest = candidate
            candidate = next(before)
        if rarest is not None and (least is None or weights[rarest] + weights[place] < least):
            pair, least = (rarest, place), weights[rarest] + weights[place]
    return prefix, pair


def meeting_parts(word: str, place: int, pivot: bool) -> set[str]:
    """Parts of a word, around its bigram at ``place``, that a near word shares if the bigram is unchanged.

    Either all before the bigram is unchanged or all behind it; of the other side, one half is.  The word
    whose pivot it is cuts that side in the middle; the other word allows for a side one letter longer or
    shorter than its own.
    """
    parts = set()
    for kept, changed, ahead in ((word[:place + 2], word[place + 2:], True), (word[place:], word[:place], False)):
        size = len(changed)
        for other in ((size,) if pivot else (size - 1, size, size + 1)):
            first = other // 2
            last = other - first
            for half in ([changed[:first]] if 0 <= first <= size else []) + (
                    [changed[size - last:]] if 0 <= last <= size else []):
                parts.add(f"{kept}|{half}" if ahead else f"{half}|{kept}")
    return parts


def near_words(words: DataFrame) -> DataFrame:
    """For every word of ``words`` (``word``, ``n``, each word once) the set ``near`` of words one letter apart.

    ``near`` holds the words with their ``n``; a word of l letters has at most some 90 (2 l + 1) of them.
    Words without any are absent.
    """
    grams = words.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, 2))).alias("gram"))
    frequency = dict(grams.groupBy("gram").count().orderBy(F.desc("count"), "gram").limit(MOST_GRAMS).collect())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivots, prefixes = [], []
            for word in batch.column("word").to_pylist():
                prefix, pair = gram_places([frequency.get(word[i:i + 2], 0) for i in range(len(word) - 1)])
                pivots.append(list(set().union(*(meeting_parts(word, place, True) for place in pair))))
                prefixes.append(list(set().union(*(meeting_parts(word, place, False) for place in prefix))))
            kind = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivots, kind), pa.array(prefixes, kind)],
                                             ["word", "n", "pivots", "prefixes"])

    parts = materialize(words.mapInArrow(run, "word string, n long, pivots array<string>, prefixes array<string>"),
                        "word-parts")
    side = lambda name, column: parts.select(F.struct("n", "word").alias(name), F.explode(column).alias("part")).select(
        name, F.xxhash64("part").alias("part"))
    pairs = side("a", "pivots").join(side("b", "prefixes"), "part").where(
        (F.col("a.word") != F.col("b.word")) & (F.levenshtein("a.word", "b.word", 1) == 1))
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    return both.groupBy(F.col("col.a.word").alias("word")).agg(F.collect_set("col.b").alias("near"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from ``word`` to ``word`` to the last one, ``root``.  No word may lead back to itself.

    Every step doubles the length of the way behind it, so a way of 19 forms takes five.
    """
    steps = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            return steps
        steps = materialize(steps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Group spellings: words near each other, and for rare ones the common form they stand for.

    ``words`` has ``word`` and ``n``, its number of uses.  Two words are near if one inserted, deleted or
    replaced letter turns one into the other.  A word's ``form`` is its near word with the most uses (of
    equal ones the smallest) if that has at least ``ratio`` times the word's own; ``root`` follows forms to
    the last.  Returns ``word``, ``form``, ``root`` (the word itself without a form), ``n``, ``n_near`` and
    ``form_n``; ``form`` and ``form_n`` are null without a form.

    Uses of repeated words add up.  Null words, and words of fewer than four letters, which have no two
    separate bigrams, are left out.  An empty input gives an empty result; other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in circles")
    words = materialize(words.where(F.char_length("word") >= 4).groupBy("word").agg(
        F.sum("n").cast("long").alias("n")), "words")
    most = F.array_max("near.n")
    first = F.array_min(F.filter("near", lambda x: x["n"] == F.col("most"))["word"])
    near = near_words(words).withColumn("most", most).select(
        "word", F.size("near").cast("long").alias("n_near"), "most", first.alias("best"))
    found = materialize(words.join(near, "word", "left").withColumn("has_form", F.col("most") >= ratio * F.col("n")).select(
        "word", F.expr("if(has_form, best, null)").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.expr("if(has_form, most, null)").alias("form_n")), "forms")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
