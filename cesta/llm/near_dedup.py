"""Near-duplicate documents: MinHash bands find candidates, odd sketches and full sets confirm them.

A document is the set of its word shingles.  Documents with equal sets form one class.  MinHash
bands put similar classes into common buckets; classes connected by buckets form a neighbourhood,
which holds every link of its members.  Neighbourhoods, or the buckets of very large ones, are compared
inside tasks in blocks of bounded size: an odd sketch (the parity bitmap of the MinHash samples) rules out dissimilar pairs
by a population count, and full shingle sets decide the rest.  Only links that join two
components leave a task, so a group of n near copies yields at most n links, not n squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cesta.llm.components import components
from cesta.llm.wordhash import GOLDEN, chunks, hash_words, mix, rolling
from cesta.session import materialize

BANDS, ROWS = 32, 7  # a pair at similarity 0.85 misses all bands with probability 4e-6
SKETCH_BITS = 512
BLOCK = 2_000_000  # shingles that a task compares at once


@lru_cache(maxsize=1)
def _factors() -> np.ndarray:
    return (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * GOLDEN) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of every text, and row offsets into them.

    A text with fewer words than ``width`` has its whole word sequence as its only shingle.
    """
    words, offsets = hash_words(texts, fold_case=True)
    count = np.diff(offsets)
    rows = np.repeat(np.arange(len(texts)), count)
    grams = rolling(words, width)
    inside = np.arange(len(grams)) + width <= offsets[1:][rows[:len(grams)]]
    short = np.flatnonzero((count > 0) & (count < width))
    bounds = np.concatenate(([0], np.cumsum(np.where(count < width, count > 0, count - width + 1))))
    gram = np.empty(bounds[-1], np.uint64)
    long = np.ones(len(gram), bool)
    long[bounds[short]] = False
    gram[long] = grams[inside]
    for i in short:
        gram[bounds[i]] = mix(rolling(words[offsets[i]:offsets[i + 1]], count[i]) + np.uint64(count[i]))[0]
    # one text at a time: many times faster than sorting all pairs of row and shingle
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        gram[start:end].sort()
    new = np.ones(len(gram), bool)
    new[1:] = gram[1:] != gram[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return gram[new], np.concatenate(([0], np.cumsum(new)))[bounds]


def minhashes(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of MinHash samples for every non-empty set."""
    first = offsets[:-1][np.diff(offsets) > 0]
    if not len(first):
        return np.empty((0, BANDS * ROWS), np.uint32)
    base, salt = (grams >> np.uint64(32)).astype(np.uint32), grams.astype(np.uint32)
    out = np.empty((len(first), BANDS * ROWS), np.uint32)
    for j, factor in enumerate(_factors()):
        out[:, j] = np.minimum.reduceat((base * factor) ^ salt, first)
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Fold the samples of each row into a bitmap: a bit tells whether an odd number fell on it."""
    place = mix(samples.astype(np.uint64) + (np.arange(samples.shape[1], dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    cell = np.arange(len(samples))[:, None] * SKETCH_BITS + place.astype(np.int64)
    odd = np.bincount(cell.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(len(samples), SKETCH_BITS), axis=1).view(np.uint64)


def most_differing_bits(similarity: float) -> float:
    """Differing sketch bits that a pair of this similarity exceeds with a chance of about 1e-6."""
    k = BANDS * ROWS
    low = similarity - 5 * (similarity * (1 - similarity) / k) ** 0.5
    expected = SKETCH_BITS / 2 * (1 - np.exp(-4 * k * (1 - low) / SKETCH_BITS))
    return expected + 3 * expected ** 0.5


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column("text")):
                grams, offsets = shingle_sets(texts, width)
                size = np.diff(offsets)
                full = np.flatnonzero(size)
                samples = minhashes(grams, offsets)
                seed = np.arange(BANDS, dtype=np.uint64)
                bands = np.zeros((len(full), BANDS), np.uint64) + seed
                for j in range(ROWS):
                    bands = mix(bands * np.uint64(3) + samples[:, j::ROWS])
                key = np.zeros((len(texts), 2), np.uint64)
                if len(full):
                    key[full, 0] = np.add.reduceat(mix(grams), offsets[full])
                    key[full, 1] = np.add.reduceat(mix(grams ^ GOLDEN), offsets[full])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(at, len(texts)),
                    batch.column("text_key").slice(at, len(texts)),
                    pa.array(size.astype(np.int64)),
                    pa.array([k.tobytes() if n else None for k, n in zip(key, size)], pa.binary()),
                    pa.ListArray.from_arrays(
                        np.concatenate(([0], np.cumsum(np.where(size > 0, BANDS, 0)))).astype(np.int32),
                        bands.ravel().view(np.int64)),
                ], ["doc_id", "text_key", "n_shingles", "set_key", "bands"])
    return run


def _links(width: int, percent: int):
    """Compare the probes of a block with all its members and report links between components."""
    bits = most_differing_bits(percent / 100)

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        texts = table.column("text").combine_chunks()
        texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
        parts = [(shingle_sets(part, width)) for _, part in chunks(texts)]
        sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
        grams = np.concatenate([grams for grams, _ in parts])
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        sketch = odd_sketches(minhashes(grams, offsets))
        keys = table.column("class")
        probe = np.asarray(table.column("probe"))
        _, label = np.unique(np.asarray(table.column("component").to_pylist(), dtype=object), return_inverse=True)
        found = []
        for a in np.flatnonzero(probe):
            others = np.flatnonzero(label != label[a])
            if not len(others):
                break
            near = others[np.bitwise_count(sketch[others] ^ sketch[a]).sum(axis=1) <= bits]
            near = near[np.minimum(sizes[near], sizes[a]) * 100 >= percent * np.maximum(sizes[near], sizes[a])]
            if not len(near):
                continue
            own = grams[offsets[a]:offsets[a + 1]]
            theirs = np.concatenate([grams[offsets[b]:offsets[b + 1]] for b in near])
            at = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
            common = np.add.reduceat((own[at] == theirs).astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
            linked = near[100 * common >= percent * (sizes[near] + sizes[a] - common)]
            merged, first = np.unique(label[linked], return_index=True)
            found += [(a, b) for b in linked[first]]
            label[np.isin(label, merged)] = label[a]
        a, b = (pa.array([x[i] for x in found], pa.int64()) for i in (0, 1))
        return pa.table({"a": keys.take(a), "b": keys.take(b)})
    return run


def _compare(members: DataFrame, width: int, percent: int) -> DataFrame:
    return (members.groupBy("neighbourhood", "block", "against")
            .applyInArrow(_links(width, percent), "a binary, b binary"))


def _with_component(members: DataFrame, links: DataFrame) -> DataFrame:
    found = components(links).withColumnsRenamed({"node": "class", "component": "joined"})
    return (members.drop("component").join(found, "class", "left")
            .withColumn("component", F.coalesce("joined", "class")).drop("joined"))


def confirmed_links(members: DataFrame, entries: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between classes that connect every component of every neighbourhood.

    ``members`` has ``class``, ``neighbourhood``, ``n_shingles`` and ``text``; ``entries`` has each
    ``class`` once for every ``bucket`` it is in.  A neighbourhood of up to BLOCK shingles is compared
    at once.  A larger one, which may be a long chain of unlike texts, is first compared within two
    random divisions into blocks, which connects nearly all of a dense group.  Then only classes that
    share a bucket and are not connected yet are compared, so the work grows with the buckets' sizes
    and not with the square of the neighbourhood's.
    """
    size = members.groupBy("neighbourhood").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("blocks"))
    members = materialize(members.join(size, "neighbourhood"), "neighbours")
    cut = lambda seed, n: F.pmod(F.xxhash64("class", F.lit(seed)), F.col(n))
    alone = members.withColumns({"component": F.col("class"), "probe": F.lit(True), "against": F.lit(0).cast("long")})
    links = materialize(_compare(alone.withColumn("block", cut(1, "blocks")), width, percent), "links")
    large = alone.where("blocks > 1")
    if large.isEmpty():
        return links
    again = _compare(_with_component(large, links).withColumn("block", cut(2, "blocks")), width, percent)
    links = materialize(links.union(again), "links")
    large = materialize(_with_component(large, links).select("class", "component", "n_shingles", "text"), "neighbours")
    placed = materialize(entries.join(large.drop("text"), "class")
                         .withColumnRenamed("bucket", "neighbourhood"), "buckets")
    weight = placed.groupBy("neighbourhood", "component").agg(F.sum("n_shingles").alias("weight"))
    hub = weight.groupBy("neighbourhood").agg(
        F.max_by("component", F.struct("weight", "component")).alias("hub"),
        F.ceil(F.sum("weight") / BLOCK).alias("blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / BLOCK).alias("rests"))
    placed = placed.join(hub.where("rests > 0"), "neighbourhood")
    rest = placed.where("component <> hub").withColumns({
        "probe": F.lit(True), "against": cut(3, "rests"), "block": F.explode(F.expr("sequence(0L, blocks - 1)"))})
    whole = placed.withColumns({
        "probe": F.lit(False), "block": cut(2, "blocks"), "against": F.explode(F.expr("sequence(0L, rests - 1)"))})
    return links.union(_compare(rest.unionByName(whole).join(large.select("class", "text"), "class"), width, percent))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` per cent or more.

    Words are runs of non-white-space with A-Z lower-cased; a set holds the distinct runs of
    ``width`` words, or the whole text where it has fewer.  Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable over links) and
    ``kept`` (whether the row is that document).

    A null or blank text has no shingles and no links.  Repeated ``doc_id`` values share the fate
    of their own texts; a null ``doc_id`` counts as unknown, and its component is the smallest known
    one, or null.  Extra columns are ignored, and an empty input gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    signed = materialize(docs.mapInArrow(
        _signatures(width), "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>"), "signatures")
    sets = signed.where("set_key is not null").withColumnRenamed("set_key", "class")
    classes = sets.groupBy("class").agg(F.first("bands").alias("bands"))
    # Neighbourhoods only gather what is compared later, so their classes go by short names, which are
    # cheaper to group: two classes of one name would merely be compared with more others.
    short_name = F.xxhash64("class")
    named = materialize(classes.select(F.explode("bands").alias("bucket"), short_name.alias("name")), "buckets")
    lowest = named.groupBy("bucket").agg(F.min("name").alias("b"), F.max("name").alias("top")).where("b < top")
    near = components(named.join(lowest, "bucket").select(F.col("name").alias("a"), "b"))
    entries = classes.select(F.explode("bands").alias("bucket"), "class")
    # grouped before the join, so that copies by the thousand arrive there as one row
    source = (sets.groupBy("class", "n_shingles")
              .agg(F.min(F.struct(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))).alias("first"))
              .withColumn("name", short_name)
              .join(near.withColumnsRenamed({"node": "name", "component": "neighbourhood"}), "name")
              .select("class", "neighbourhood", "n_shingles", "first.*"))
    members = (docs.join(source, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
               .select("class", "neighbourhood", "n_shingles", "text").dropDuplicates(["class"]))
    joined = components(confirmed_links(members, entries, width, percent))
    lowest_id = (sets.groupBy(F.col("class").alias("node")).agg(F.min("doc_id").alias("id"))
                 .join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = lowest_id.groupBy("component").agg(F.min("id").alias("component_id"))
    named = lowest_id.join(smallest, "component").select(F.col("node").alias("set_key"), "component_id")
    return (signed.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .withColumn("component_id", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its set of three-word shingles, and the group that 85 per cent similarity links it to."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), width=3, percent=85)
