"""Ranked lexical search of many queries at once, by dense matrix products.

A first pass turns every text into the counts of the query terms it holds.  Documents then become
tiles of term impacts, queries tiles of term weights, and their product scores every document of the
tile for every query.  Impacts and weights are whole numbers.  They are multiplied in double precision,
a few thousand terms at a time, so that every partial sum stays below 2^53 and is exact; the partial
sums are added as 64-bit integers.  Each task keeps the best documents of each query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cesta.operators.numbering import sequence
from cesta.session import materialize

ITEMS_AT_ONCE = 1024  # queries per pass over the documents; their terms travel with the tasks
DOC_TILE, TERM_TILE = 512, 2048
IMPACT = 1_000_000  # no document gives a term more than this
EXACT = 1 << 53  # whole numbers up to here are exact in double precision

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.  In UTF-8 every byte
# of the latter is 128 or more, so bytes can be told apart one by one; A-Z are lower-cased.
_TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; none for null."""
    return (text or b"").translate(_TERM_BYTES).split()


def weight(documents: int, holding: np.ndarray) -> np.ndarray:
    """Weight of terms that ``holding`` of so many documents hold: rare terms weigh more."""
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)


def impact(count: np.ndarray, length: np.ndarray, documents: int, total_terms: int) -> np.ndarray:
    """What ``count`` uses of a term add to a document of ``length`` terms; long documents gain less."""
    norm = 10 + 90 * length * documents // max(total_terms, 1)
    return 1_000_000_000 * count // (1000 * count + 8 * norm)


@dataclass
class Queries:
    """Up to ITEMS_AT_ONCE queries: their ids, and for every term the queries that use it."""

    ids: list
    terms: list[bytes]
    first: np.ndarray  # queries of term t: users[first[t]:first[t + 1]]
    users: np.ndarray

    @classmethod
    def of(cls, texts: dict) -> Queries:
        """``texts`` has the text or texts of every query by its id."""
        ids = list(texts)
        users: dict[bytes, list[int]] = {}
        for i, key in enumerate(ids):
            for term in sorted({t for text in texts[key] for t in terms(text)}):
                users.setdefault(term, []).append(i)
        known = sorted(users)
        first = np.cumsum([0, *(len(users[t]) for t in known)])
        return cls(ids, known, first, np.array([i for t in known for i in users[t]], np.int64))

    def weights(self, chosen: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """The dense tile of term weights, one row per chosen term and one column per query."""
        tile = np.zeros((len(chosen), len(self.ids)))
        size = self.first[chosen + 1] - self.first[chosen]
        row = np.repeat(np.arange(len(chosen)), size)
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(self.first[chosen], size)
        tile[row, self.users[place]] = weight[chosen][row]
        return tile


def query_term_counts(docs: DataFrame, queries: Queries) -> DataFrame:
    """For every text with a term: its id, number of terms, and the query terms in it with their counts."""
    known = queries.terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {term: i for i, term in enumerate(known)}
        for batch in batches:
            for at in range(0, batch.num_rows, DOC_TILE):
                part = batch.slice(at, DOC_TILE)
                length, held, counts, offsets = [], [], [], [0]
                for text in part.column("text").cast(pa.binary()).to_pylist():
                    found = terms(text)
                    ids = np.fromiter(map(place.get, found, _misses()), np.int64, len(found))
                    ids, count = np.unique(ids[ids >= 0], return_counts=True)
                    length.append(len(found))
                    held.append(ids)
                    counts.append(count)
                    offsets.append(offsets[-1] + len(ids))
                lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(x), kind))
                         for x, kind in ((held, pa.int32()), (counts, pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(length, pa.int64()), *lists],
                                                 ["doc_id", "length", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, length long, terms array<int>, counts array<long>").where("length > 0")


def _misses() -> Iterator[int]:
    while True:
        yield -1


class Best:
    """The best documents of every query so far: highest score first, equal scores by smallest id."""

    def __init__(self, queries: int, top: int):
        self.top, self.floor = top, np.ones(queries, np.int64)
        self.query, self.score, self.doc = (np.empty(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """Take in a tile of scores, one row per document.  All ties at the limit are compared by id."""
        limit = self.floor
        if len(docs) > self.top:
            limit = np.maximum(limit, np.partition(scores, -self.top, axis=0)[-self.top])
        row, query = np.nonzero(scores >= limit)
        if not len(row):
            return
        query = np.concatenate([self.query, query])
        score = np.concatenate([self.score, scores[row, query[len(self.query):]]])
        doc = np.concatenate([self.doc, docs[row]])
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.top
        self.query, self.score, self.doc = query[kept], score[kept], doc[kept]
        last = rank == self.top - 1
        self.floor[query[last]] = score[last]


def best_documents(counted: DataFrame, queries: Queries, documents: int, total_terms: int,
                   weights: np.ndarray, top: int) -> DataFrame:
    """Each task's ``top`` documents per query: ``item_id``, ``doc_id``, ``score``."""
    term_tile = max(1, min(TERM_TILE, EXACT // (IMPACT * max(int(weights.max(initial=1)), 1))))

    def tile_scores(part: pa.RecordBatch) -> np.ndarray:
        lists = part.column("terms")
        row = np.repeat(np.arange(len(lists)), np.diff(np.asarray(lists.offsets)))
        term, count = np.asarray(lists.flatten()), np.asarray(part.column("counts").flatten())
        value = impact(count, np.asarray(part.column("length"))[row], documents, total_terms)
        present, column = np.unique(term, return_inverse=True)
        total = np.zeros((len(lists), len(queries.ids)), np.int64)
        order = np.argsort(column, kind="stable")
        row, column, value = row[order], column[order], value[order]
        for start in range(0, len(present), term_tile):
            chosen = present[start:start + term_tile]
            low, high = np.searchsorted(column, [start, start + len(chosen)])
            impacts = np.zeros((len(lists), len(chosen)))
            impacts[row[low:high], column[low:high] - start] = value[low:high]
            total += (impacts @ queries.weights(chosen, weights)).astype(np.int64)
        return total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries.ids), top)
        for batch in batches:
            for at in range(0, batch.num_rows, DOC_TILE):
                part = batch.slice(at, DOC_TILE)
                best.add(tile_scores(part), np.asarray(part.column("doc_id")))
        ids = pa.array(queries.ids, pa.int64()).take(pa.array(best.query))
        yield pa.RecordBatch.from_arrays([ids, pa.array(best.doc), pa.array(best.score)], ["item_id", "doc_id", "score"])

    return counted.where("doc_id is not null and size(terms) > 0").mapInArrow(
        run, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of ``docs`` (``doc_id``, ``text``) for every item (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; only scores above 0 count, and
    equal scores are ranked by ascending ``doc_id``.  A term counts once per item, however often the
    item uses it.

    Null and empty texts hold no terms.  Items with one id are one item with the terms of all.
    Repeated documents are ranked one by one.  Documents without an id count in the statistics but are
    not ranked.  Without documents or items the result is empty.  Other columns are ignored.

    Items are taken in blocks of 1024, each with its own pass over the documents.
    """
    keys = sequence(items.select(F.col("item_id").cast("long").alias("item_id")).distinct(),
                    [F.col("item_id").asc_nulls_first()], "place")
    blocks = -(-keys.count() // ITEMS_AT_ONCE)
    texts = items.select(F.col("item_id").cast("long").alias("id"), "text")
    found = []
    for block in range(max(blocks, 1)):
        part = keys.where(F.floor((F.col("place") - 1) / ITEMS_AT_ONCE) == block)
        grouped: dict = {}
        for item, text in part.join(texts, F.col("item_id").eqNullSafe(F.col("id"))).select("item_id", "text").collect():
            grouped.setdefault(item, []).append((text or "").encode())
        found.append(_search_block(docs, Queries.of(grouped), top))
    return reduce(DataFrame.union, found)


def _search_block(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    counted = materialize(query_term_counts(docs, queries), "query-terms")
    documents, total_terms = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(queries.terms), np.int64)
    # at most one row per term of the queries
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    best = best_documents(counted, queries, documents, total_terms, weight(documents, holding), top)
    # tasks first compete in groups, so that an item's candidates from all tasks never meet at once
    best = best.withColumn("group", F.spark_partition_id() % 64)
    for keys in (["item_id", "group"], ["item_id"]):
        ranked = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
        best = best.withColumn("rank", ranked).where(F.col("rank") <= top)
    return best.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
