"""Removal of boilerplate lines that recur, with changing fields, across documents.

Lines are sorted into a tree of fixed depth: by number of words, by the leading words, and in the
leaves by the remaining words.  Digits never count.  Other changing fields are generalised by
reading the rest of a line in three interleaved parts: lines that differ in one or two fields
still agree in a part, and with it in a template.  Short lines are read once without each word, or
each two words, that could be fields.  A template that occurs in many unrelated documents is
boilerplate.  Near copies of one document repeat most of its lines; a group of them counts as one
document, so copies neither make a line boilerplate nor keep it from being so.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cesta.llm.near_dedup import near_duplicates
from cesta.llm.texts import let
from cesta.llm.wordhash import GOLDEN, chunks, hash_words, mix
from cesta.session import materialize

LEADING = 3  # words that choose the branch
PARTS = 3  # interleaved parts of the rest of a line
LEAST_REST = 6  # lines with shorter rests are read without single words instead
DIGITS = b"0123456789"
OTHER_LETTER = re.compile(r"[^\W\d_\x00-\x7F]")  # letters beyond ASCII


def with_letters(text: str) -> np.ndarray:
    """Whether each word has a letter; words of digits alone are left out."""
    data = np.frombuffer(b" " + OTHER_LETTER.sub("a", text).encode().translate(None, DIGITS), np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    start = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    return np.logical_or.reduceat(letter, start) if len(start) else np.empty(0, bool)


def templates(words: np.ndarray, offsets: np.ndarray, lettered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines and the names of their templates, sorted by line.

    A template needs a word with letters, and more of them than it has fields in a short line.
    """
    count = np.diff(offsets)
    place = np.arange(len(words)) - np.repeat(offsets[:-1], count)
    named = mix(words + place.astype(np.uint64) * GOLDEN)
    lines, names = [], []
    long = np.flatnonzero(count >= LEADING + LEAST_REST)
    for part in range(PARTS):
        fixed = (place < LEADING) | (place % PARTS == part)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(np.where(fixed, named, np.uint64(0)))))
        letters = np.concatenate(([0], np.cumsum(fixed & lettered)))
        held = long[letters[offsets[long + 1]] > letters[offsets[long]]]
        lines.append(held)
        names.append(total[offsets[held + 1]] - total[offsets[held]] + np.uint64(part + 1))
    for size in range(1, LEADING + LEAST_REST):
        short = np.flatnonzero(count == size)
        at = offsets[short][:, None] + np.arange(size)
        fields = (size - 1) // 2 if size < 5 else 2
        for left_out in [(), *(combinations(range(size), fields) if fields else ())]:
            fixed = np.delete(at, left_out, axis=1)
            held = lettered[fixed].sum(axis=1) > len(left_out)
            lines.append(short[held])
            names.append(named[fixed[held]].sum(axis=1, dtype=np.uint64))
    lines, names = np.concatenate(lines), np.concatenate(names)
    order = np.argsort(lines, kind="stable")
    lines = lines[order]
    return lines, mix(names[order] + count[lines].astype(np.uint64) * GOLDEN)


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in chunks(batch.column("text")):
            whole = texts.to_pylist()
            split = [t.encode().translate(None, DIGITS).split(b"\n") for t in whole]
            sizes = np.array([len(s) for s in split])
            words, offsets = hash_words(pa.array([line for s in split for line in s], pa.large_binary()))
            lines, names = templates(words, offsets, with_letters("\n".join(whole)))
            held, counts = np.unique(lines, return_counts=True)
            row = np.repeat(np.arange(len(texts)), sizes)[held]
            number = held - np.repeat(np.cumsum(sizes) - sizes, sizes)[held]
            yield from pa.table({
                "row_key": batch.column("row_key").slice(at, len(texts)).take(pa.array(row)),
                "line": pa.array(number.astype(np.int32)),
                "templates": pa.ListArray.from_arrays(
                    np.concatenate(([0], np.cumsum(counts))).astype(np.int32), pa.array(names.view(np.int64))),
            }).to_batches()


def drop_boilerplate(docs: DataFrame, least_documents: int = 10, least_share: float = 0.0005) -> DataFrame:
    """Remove the lines whose template occurs in many unrelated documents.

    Many are ``least_documents``, and in a large corpus ``least_share`` of all documents: the more there
    are, the more often any short line recurs by chance.

    ``docs`` has ``doc_id`` and ``text``.  All columns are kept, with the remaining lines as
    ``text``, and ``n_lines`` and ``n_dropped`` are added (replacing columns of these names).
    Near copies, by ``near_duplicates``, count as one document.

    Lines without letters, such as rows of numbers, stay.  Null texts stay null with no lines.  Equal
    rows lose the same lines.  An empty input stays empty.
    """
    docs = docs.drop("n_lines", "n_dropped")
    least_documents = max(least_documents, math.ceil(least_share * docs.count()))
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    lines = materialize(
        keyed.where("text is not null").select(F.col("_row_key").alias("row_key"), "text")
        .mapInArrow(_line_rows, "row_key long, line int, templates array<long>"), "lines")
    entries = lines.select("row_key", "line", F.explode("templates").alias("template"))
    often = entries.groupBy("template").count().where(F.col("count") >= least_documents).select("template")
    recurring = materialize(entries.join(often, "template"), "recurring")
    groups = near_duplicates(keyed.select(F.col("_row_key").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row_key"), F.col("component_id").alias("group")).distinct()
    # two steps of partial counts, so one very common template is no burden to a single task
    boilerplate = (recurring.select("row_key", "template").distinct().join(groups, "row_key")
                   .select("template", "group").distinct()
                   .groupBy("template").count().where(F.col("count") >= least_documents))
    dropped = (recurring.join(boilerplate.select("template"), "template")
               .groupBy(F.col("row_key").alias("_row_key")).agg(F.collect_set("line").alias("_dropped")))
    split = F.split("text", "\n")
    kept = let(split, lambda x: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("_dropped")), lambda i: F.get(x, i)), "\n"))
    return keyed.join(dropped, "_row_key", "left").withColumns({
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(split)).cast("long"),
        "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
        "text": F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(kept),
    }).drop("_row_key", "_dropped")


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without their boilerplate lines, and how many lines each had and lost."""
    kept = drop_boilerplate(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", "text")
