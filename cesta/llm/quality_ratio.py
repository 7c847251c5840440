"""Quality filtering by how much more likely a text is in trusted than in raw documents.

Words and word pairs are hashed into buckets, of which larger corpora get more.  Two multinomials over the buckets,
one of trusted documents and one of the whole corpus, give every bucket a log-likelihood ratio;
a document's score is the mean over its words and pairs, so long and short texts compare.
Plain counts of symbols, repeated lines and repeated word runs come with it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cesta.llm.texts import let, words

LEAST_BUCKETS = 10_000
RUN = 5  # words in a window that counts as repeated


def buckets_for(text_bytes: int) -> int:
    """How many buckets suit a corpus of this size.

    More text has more different words and pairs, which would share ever fewer buckets and pull all ratios
    towards 0.  The cube root keeps the table small enough for every task: 3.7 million buckets for 100 TB.
    """
    return max(LEAST_BUCKETS, round(80 * text_bytes ** (1 / 3)))


def buckets_of(hashes: Column, buckets: int) -> Column:
    """Buckets of all single words and neighbouring pairs, from the words' hashes."""
    single = F.transform(hashes, lambda h: F.pmod(h, F.lit(buckets)).cast("int"))
    pairs = F.transform(hashes, lambda h, i: F.when(
        i > 0, F.pmod(F.xxhash64(h, F.get(hashes, i - 1)), F.lit(buckets)).cast("int")))
    return F.concat(single, F.slice(pairs, F.lit(2), F.greatest(F.size(pairs) - 1, F.lit(0))))


def repeated_words(hashes: Column) -> Column:
    """How many words lie in windows of RUN words that occur twice or more in the text."""
    def covered(windows: Column) -> Column:
        ranked = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        starts = let(ranked, lambda s: F.array_sort(F.transform(F.filter(s, lambda x, k: (
            F.coalesce(F.get(s, k + 1)["w"] == x["w"], F.lit(False))
            | F.coalesce((k > 0) & (F.get(s, F.greatest(k - 1, F.lit(0)))["w"] == x["w"]), F.lit(False)))),
            lambda x: x["i"])))
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(RUN), F.coalesce(F.get(p, k + 1) - x, F.lit(RUN)))),
            F.lit(0), lambda total, x: total + x))

    last = F.size(hashes) - RUN
    windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(RUN)]))
    return F.when(last < 1, 0).otherwise(let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))).cast("long")


def bucket_counts(docs: DataFrame, buckets: int) -> DataFrame:
    hashes = F.transform(words(F.col("text")), lambda w: F.xxhash64(w))
    return (docs.select(F.explode(let(hashes, lambda h: buckets_of(h, buckets))).alias("bucket"))
            .groupBy("bucket").count())


def ratios(corpus: DataFrame, trusted: DataFrame, buckets: int) -> Column:
    """Log-likelihood ratio of every bucket, as a constant array.

    Counts get one added each.  Only ``buckets`` counts per side reach the driver.
    """
    counts = [dict(bucket_counts(docs, buckets).collect()) for docs in (trusted, corpus)]
    total = [sum(c.values()) + buckets for c in counts]
    logs = [math.log((counts[0].get(b, 0) + 1) / total[0]) - math.log((counts[1].get(b, 0) + 1) / total[1])
            for b in range(buckets)]
    # a cast of split text is folded into one constant, which a lambda then reads without work
    return F.split(F.lit(",".join(f"{x:.9g}" for x in logs)), ",").cast("array<double>")


def score_documents(docs: DataFrame, trusted: DataFrame, least_score: float = -0.1,
                    buckets: int | None = None) -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``docs`` and ``trusted`` have a ``text`` column; other columns of ``docs`` are kept unless
    they bear the name of a result.  Adds ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``score``, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than 10 words or with over 20 per cent of them in
    repeated windows.  A null or blank text has no words, score 0 and fails.  Without any
    trusted text all ratios are about equal and only the base rules decide.  The number of ``buckets``
    follows the size of all texts unless it is given.
    """
    if buckets is None:
        buckets = buckets_for(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    weight = ratios(docs, trusted, buckets)
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.withColumn("_words", words(F.col("text")))
    rows = rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
    })
    measured = rows.withColumns({
        "n_symbols": (F.octet_length(text) - F.octet_length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": let(F.col("_hashes"), repeated_words),
        "score": let(F.col("_hashes"), lambda h: let(buckets_of(h, buckets), lambda found: F.when(
            F.size(found) == 0, 0.0).otherwise(F.aggregate(
                found, F.lit(0.0), lambda total, b: total + F.get(weight, b)) / F.size(found)))),
    }).drop("_words", "_hashes")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= least_score))


def document_quality(spark: SparkSession, tables: str, most_trusted: int = 20_000) -> DataFrame:
    """Quality figures and verdict of every document.

    Up to ``most_trusted`` documents labelled as good, chosen by a hash of their id, are trusted.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    good = (spark.read.parquet(f"{tables}/labels.parquet").where("quality = 1 and doc_id is not null")
            .select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_trusted))
    trusted = docs.join(F.broadcast(good), "doc_id", "left_semi")
    return score_documents(docs, trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
