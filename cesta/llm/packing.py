"""Packing tokenised documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths, at most one count per length up to the capacity, decides the
packing.  Large pieces follow a configuration linear program: its columns are ways to fill a
sequence, its rows size classes to be covered.  Multiplicative weights solve it, pricing columns by
a knapsack dynamic program, and the solution is rounded down.  What is left, all small pieces
among it, goes best fit into the gaps.  The plan says for every length which ranks go to which
sequences, so each piece looks its place up by its rank among pieces of its length.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cesta.operators.numbering import sequence
from cesta.session import materialize

CLASSES = 128  # size classes of the linear program per sequence length
SMALL = 3  # pieces of up to a third of a sequence are left to best fit
MOST_WORDS = 1_500_000  # words that a Python worker remembers the tokens of, from task to task


class WordTokenizer:
    """A word-wise BPE tokenizer that encodes each distinct word once.

    The tokenizer lower-cases text and encodes its words one by one, so a document's ids are those
    of its words.  Texts with other characters than those of Western European languages are given
    to the tokenizer whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # words known before; those still in use move on to ``known``
        plain = [chr(c) for c in (*range(32, 127), *range(161, 256)) if c != 173]
        of = lambda kind: "".join(re.escape(c) for c in plain if unicodedata.category(c)[0] == kind)
        self.plain = re.compile(r"[\t\n\r" + "".join(map(re.escape, plain)) + "]*")
        self.words = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{of('L')}]+|[{of('N')}]|[^\s{of('L')}{of('N')}]+")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers."""
        split = [self.words.findall(t.lower()) if self.plain.fullmatch(t) and "<|" not in t else None for t in texts]
        used = set().union(*[s for s in split if s])
        new = used.difference(self.known)
        if len(self.known) + len(new) > MOST_WORDS // 2:
            self.known, self.older, new = {}, self.known, used
        self.known.update((word, self.older[word]) for word in new if word in self.older)
        new = [word for word in new if word not in self.known]
        if new:
            found = self.tokenizer.encode(" ".join(new), add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            ends = np.cumsum(np.bincount(np.array(found.word_ids), minlength=len(new))) * 4
            data, start = ids.tobytes(), 0
            for word, end in zip(new, ends.tolist()):
                self.known[word] = data[start:end]
                start = end
        whole = iter(self.tokenizer.encode_batch(
            [t for t, s in zip(texts, split) if s is None], add_special_tokens=False))
        ids_of = self.known.__getitem__
        return [np.array(next(whole).ids, "<u4").tobytes() if s is None else b"".join(map(ids_of, s)) for s in split]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker: later tasks find the words of earlier ones."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise documents, close each with ``end_id`` and cut those longer than ``capacity``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                texts = [t or "" for t in part.column("text").to_pylist()]
                for doc, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
                    ids += end
                    for k, i in enumerate(range(0, len(ids), step)):
                        piece = ids[i:i + step]
                        rows.append((doc, k, i // 4, len(piece) // 4, zlib.crc32(piece)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_column(prices: np.ndarray, room: int) -> np.ndarray:
    """Knapsack: the counts per class that fit into ``room`` and have the highest total price.

    ``prices[c]`` is the price of a piece of size c; class 0 stands for nothing.
    """
    value, choice = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for size in range(1, room + 1):
        options = prices[1:size + 1] + value[size - 1::-1]
        best = int(np.argmax(options))
        if options[best] > value[size - 1]:
            value[size], choice[size] = options[best], best + 1
        else:
            value[size] = value[size - 1]
    column, left = np.zeros(room + 1, np.int64), room
    while left > 0:
        if choice[left]:
            column[choice[left]] += 1
            left -= choice[left]
        else:
            left -= 1
    return column


def cover(counts: np.ndarray, step: float = 0.1) -> list[tuple[np.ndarray, float]]:
    """Columns and how often to use each so that every class is covered, by multiplicative weights.

    A class's price falls exponentially with how far it is covered, so each new column goes where
    most is missing.  The result is scaled down until no class is covered beyond its count.
    """
    classes = np.flatnonzero(counts)
    if not len(classes):
        return []
    use: dict[bytes, float] = defaultdict(float)
    done, rate = np.zeros(len(counts)), np.log(len(classes) + 1) / step
    goal = 1.0
    for _ in range(40 * len(classes)):
        prices = np.zeros(len(counts))
        level = done[classes] / counts[classes]
        if level.min() >= goal:
            break
        prices[classes] = np.exp(-rate * (level - level.min())) / counts[classes]
        column = best_column(prices, len(counts) - 1)
        held = np.flatnonzero(column)
        times = step * (counts[held] / column[held]).min()
        use[column.tobytes()] += times
        done[held] += times * column[held]
    most = max(1.0, (done[classes] / counts[classes]).max())
    return [(np.frombuffer(key, np.int64), times / most) for key, times in use.items()]


def plan(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Places for all pieces as rows (length, first rank, first sequence, offset).

    Pieces of a length with ranks from ``first rank`` on go to sequences from ``first sequence`` on,
    one each, all at ``offset``, up to the first rank of the length's next row.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    rank = np.zeros(capacity + 1, np.int64)
    rows: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room: groups of sequences

    def put(length: int, count: int, first: int, offset: int) -> None:
        rows.append((length, int(rank[length]), first, offset))
        rank[length] += count
        left[length] -= count

    grain = max(1, capacity // CLASSES)
    size_class = -(-np.arange(capacity + 1) // grain)
    large = np.arange(capacity + 1) > capacity // SMALL
    counts = np.bincount(size_class[large], left[large], minlength=capacity // grain + 1)[:capacity // grain + 1]
    used = 0
    for column, times in cover(counts):
        groups = [(used, int(times), 0)]  # sequences filled alike: first, number, filled
        used += int(times)
        for kind in np.repeat(np.arange(len(column)), column)[::-1]:
            lengths = [n for n in range(min(kind * grain, capacity), (kind - 1) * grain, -1) if large[n]]
            filled = []
            for first, number, full in groups:
                for length in lengths:
                    count = min(number, int(left[length]))
                    if count:
                        put(length, count, first, full)
                        filled.append((first, count, full + length))
                        first, number = first + count, number - count
                if number:
                    filled.append((first, number, full))
            groups = filled
        for first, number, full in groups:
            if number:
                gaps[capacity - full].append((first, number))
    for length in range(capacity, 0, -1):
        room = length
        while left[length]:
            while room <= capacity and not gaps.get(room):
                room += 1
            if room > capacity:
                fresh = -(-int(left[length]) // (capacity // length))
                gaps[capacity].append((used, fresh))
                used, room = used + fresh, length
                continue
            first, number = gaps[room].pop()
            count = min(number, int(left[length]))
            put(length, count, first, capacity - room)
            if number > count:
                gaps[room].append((first + count, number - count))
            if room > length:
                gaps[room - length].append((first, count))
                room = min(room, max(length, room - length))
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Assign every document's tokens a place in a sequence of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is the file of a word-wise BPE tokenizer.
    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit integers), ``sequence_id`` and
    ``offset``.  Documents are cut only if they are longer than a sequence.

    A null or empty text is a document of its end token alone.  Repeated rows are packed one by one.
    An empty input gives an empty result.
    """
    # written first, for numbering reads its input twice
    pieces = materialize(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces")
    ranked = sequence(pieces, ["length", "ids_crc32", "doc_id", "piece"], "place")
    # at most one count per length
    histogram = dict(ranked.groupBy("length").count().collect())
    before = np.zeros(capacity + 2, np.int64)
    for length, count in histogram.items():
        before[length + 1] = count
    before = np.cumsum(before)
    rows = plan(histogram, capacity)
    first_place = before[rows[:, 0]] + rows[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.asarray(batch.column("place")) - 1
            row = np.searchsorted(first_place, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(rows[row, 2] + at - first_place[row]), pa.array(rows[row, 3])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in sequences of 4096 tokens, by the tokenizer files that TOKENIZER_DIR names."""
    return pack(spark.read.parquet(f"{tables}/documents.parquet"),
                os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
