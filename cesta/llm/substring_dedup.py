"""Removal of long passages that also occur in an earlier document.

The search names text by recompression.  Runs and pairs of neighbouring symbols get the hash of
their content as a name, so all tasks name equal runs and pairs alike without exchanging a
dictionary, and equal passages get the same symbols except near their ends.  From these symbols
each stretch of words picks an anchor, named by the words that start there.  Two equal windows
of ``window`` words always hold an equally named anchor at the same place, so only windows around
anchors that several documents share can repeat; those windows are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cesta.llm.spreading import spread_join
from cesta.llm.wordhash import chunks, hash_words, mix, rolling
from cesta.session import materialize

# Symbol lengths after each naming step, in words.  Near the end of a repeat a step can lose at
# most one symbol of the length reached so far: RUN + RUN + PAIR words on either side.
RUN, PAIR, HIGH = 2, 3, 5
EDGE = RUN + RUN + PAIR
CONTEXT = 8  # words that name an anchor
SHARE = 1000  # names held by more than one in so many rows are dealt to several tasks
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def name_runs(names, sizes, rows, cap):
    """Replace each maximal run of one symbol, at most ``cap`` words long, by a single symbol."""
    opens = np.ones(len(names), bool)
    opens[1:] = (names[1:] != names[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(opens)
    count = np.diff(np.append(first, len(names)))
    total = count * sizes[first]
    keep = opens | np.repeat(total > cap, count)
    fused = np.repeat((count > 1) & (total <= cap), count)
    names = np.where(fused, mix(names + np.repeat(count, count).astype(np.uint64)), names)
    sizes = np.where(fused, np.repeat(total, count), sizes)
    return names[keep], sizes[keep], rows[keep]


def name_pairs(names, sizes, rows, cap, level):
    """Join each left symbol with a right symbol that follows it; a bit of the name tells the side."""
    right = (mix(names + np.uint64(level)) & np.uint64(1)).astype(bool)
    joins = np.zeros(len(names), bool)
    joins[:-1] = ~right[:-1] & right[1:] & (rows[:-1] == rows[1:]) & (sizes[:-1] + sizes[1:] <= cap)
    at = np.flatnonzero(joins)
    names, sizes = names.copy(), sizes.copy()
    names[at] = mix(names[at] * np.uint64(3) + names[at + 1])
    sizes[at] += sizes[at + 1]
    keep = np.ones(len(names), bool)
    keep[at + 1] = False
    return names[keep], sizes[keep], rows[keep]


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """Minimum or maximum (``pick``) of each ``width`` consecutive values, by doubling."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:-rest], values[rest:]) if rest else values


def anchors(words: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (word numbers in the batch) and names of the anchors of all rows."""
    stretch = window - 2 * EDGE - CONTEXT
    if stretch < HIGH:
        raise ValueError(f"window must be at least {2 * EDGE + CONTEXT + HIGH} words")
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    symbols = name_runs(words, np.ones(len(words), np.int64), rows, RUN)
    symbols = name_pairs(*symbols, PAIR, 1)
    names, sizes, _ = name_pairs(*symbols, HIGH, 2)
    rank = np.full(len(words), NONE)
    # the first bit puts single words last, as common ones would link unrelated texts
    rank[np.cumsum(sizes) - sizes] = (mix(names) >> np.uint64(2)) | ((sizes == 1).astype(np.uint64) << np.uint64(62))
    padded = np.concatenate((np.full(stretch - 1, NONE), rank, np.full(stretch - 1, NONE)))
    lowest = _slide(padded, stretch, np.minimum)
    picked = (rank != NONE) & (_slide(lowest, stretch, np.maximum) == rank)
    # a stretch cut short by the batch's end must pick its lowest symbol too
    context = rolling(words, CONTEXT)
    place = np.flatnonzero(picked)
    place = place[place + CONTEXT <= offsets[1:][rows[place]]]
    return place, context[place]


def _anchor_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column("text")):
                words, offsets = hash_words(texts)
                place, name = anchors(words, offsets, window)
                row = np.searchsorted(offsets, place, side="right") - 1
                table = pa.table({
                    "text_key": batch.column("text_key").slice(at, len(texts)).take(pa.array(row)),
                    "place": (place - offsets[row]).astype(np.int32),
                    "name": name.view(np.int64),
                })
                yield from table.to_batches()
    return run


def _window_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column("text")):
                words, offsets = hash_words(texts)
                if len(words) < window:
                    continue
                places = batch.column("places").slice(at, len(texts))
                row = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(places)))
                anchor = np.asarray(places.flatten()) + offsets[row]
                low = np.maximum(anchor + CONTEXT - window, offsets[row])
                high = np.minimum(anchor, offsets[row + 1] - window)
                fits = low <= high  # a text shorter than a window has anchors but no window
                low, high = low[fits], high[fits]
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, low, 1)
                np.add.at(edge, high + 1, -1)
                start = np.flatnonzero(np.cumsum(edge[:-1]))
                row = np.searchsorted(offsets, start, side="right") - 1
                table = pa.table({
                    "doc_id": batch.column("doc_id").slice(at, len(texts)).take(pa.array(row)),
                    "text_key": batch.column("text_key").slice(at, len(texts)).take(pa.array(row)),
                    "start": (start - offsets[row]).astype(np.int32),
                    "name": rolling(words, window)[start].view(np.int64),
                    "check": (rolling(mix(words), window)[start] >> np.uint64(32)).astype(np.uint32).view(np.int32),
                })
                yield from table.to_batches()
    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, starts, copy in zip(*(batch.column(c) for c in ("text", "starts", "copy"))):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                left = [] if copy.as_py() and len(words) >= window else words
                if starts.is_valid:
                    cover = np.zeros(len(words) + 1, np.int64)
                    at = np.asarray(starts.values)
                    np.add.at(cover, at, 1)
                    np.add.at(cover, at + window, -1)
                    left = [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])
    return run


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by a ``window``-word passage that also starts in an earlier document.

    ``docs`` needs ``doc_id`` (long; orders the documents) and ``text``; other columns are ignored.
    Passages are judged on the input texts, so a passage is kept once: where its smallest
    ``doc_id`` has it.  Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_text`` (the remaining words joined by single spaces).

    A null or blank text has no words and gives an empty text.  Rows without a ``doc_id`` have no
    place in the order: they lose nothing and remove nothing.  Rows with the same ``doc_id``
    do not remove each other's words.  An empty input gives an empty result.
    """
    # plain columns: a renamed copy of one would keep Spark from sharing the shuffle of the texts
    docs = docs.select("doc_id", "text").withColumn("text_key", F.xxhash64("text"))
    ordered = docs.where("doc_id is not null and text is not null")
    none = F.lit(None).cast("array<int>")
    # all of a copy's passages are in the document it copies, so only first copies are searched
    texts = ordered.select("doc_id", "text_key", F.struct(
        "text_key", F.crc32("text").alias("crc"), F.octet_length("text").alias("size")).alias("same"))
    firsts = texts.groupBy("same").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = (texts.join(firsts.where("first < last"), "same").where("first < doc_id")
              .select("doc_id", "text_key", F.lit(True).alias("copy"), none.alias("starts")))
    found = materialize(ordered.mapInArrow(_anchor_rows(window), "text_key long, place int, name long"), "anchors")
    shared = materialize(found.groupBy("name").agg(
        F.expr("min(text_key) < max(text_key)").alias("several"), F.count("*").alias("n_rows"))
        .where("several").drop("several"), "names")
    places = (spread_join(found, shared, ["name"], ["text_key", "place"], found.count() // SHARE)
              .groupBy("text_key").agg(F.collect_set("place").alias("places"))
              .join(firsts.select("same.text_key", F.col("first").alias("doc_id")), "text_key")
              .select("doc_id", "text_key", "places"))
    # not written: within one plan, this join and the last one share a single shuffle of the texts
    windows = (ordered.join(places, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "places")
               .mapInArrow(_window_rows(window), "doc_id long, text_key long, start int, name long, check int"))
    first = windows.groupBy("name", "check").agg(F.min("doc_id").alias("first"))
    starts = (windows.join(first, ["name", "check"]).where("first < doc_id")
              .groupBy("doc_id", "text_key").agg(F.collect_set("start").alias("starts"))
              .select("doc_id", "text_key", F.lit(False).alias("copy"), "starts").union(copies.distinct()))
    placed = ordered.join(starts, ["doc_id", "text_key"], "left").select(
        "doc_id", "text", "starts", F.coalesce("copy", F.lit(False)).alias("copy")).union(
        docs.where("doc_id is null or text is null").select("doc_id", "text", none, F.lit(False)))
    return placed.mapInArrow(_cut(window), "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, how many a repeated 50-word passage covers, and a digest of the rest."""
    kept = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
