"""Toxicity classification by compression distance.

Two dictionaries are used, one of ordinary text, which zstandard trains, and one of toxic wording:
words and short phrases that are much more frequent in toxic than in ordinary training texts.  The
toxic one holds the ordinary one too, so a window of text compresses about alike with both unless it
uses such wording; the bytes saved then measure how toxic it is.  A logistic function of a document's
savings, calibrated on labelled documents that the dictionaries have not seen, gives its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cesta.session import materialize

TRAINING_BYTES = 8 << 20  # most bytes of ordinary text that the dictionary is trained on
WINDOW, STEP = 64, 48  # bytes; neighbouring windows overlap by the length of a long word
ORDINARY_BYTES, TOXIC_BYTES = 8192, 4096
# wording must follow so many different words in toxic texts, and per text, to be typical of them
LEAST_PLACES, LEAST_SHARE = 6, 0.01
LEAST_RATIO = 10  # and be, beyond chance, so many times as frequent there as in ordinary texts
PHRASE = 3  # words in the longest phrase
FEATURES = 5


def _bare(word: bytes) -> bytes:
    return word.strip(b".,;:!?\"'()")


def _places(text: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Every word and phrase of a text with the word before it."""
    words = [b"", *map(_bare, text.split())]
    for length in range(1, PHRASE + 1):
        for i in range(1, len(words) - length + 1):
            yield words[i - 1], b" ".join(words[i:i + length])


def _uses(texts: DataFrame, wanted: frozenset[bytes] | None = None) -> DataFrame:
    """Words and phrases (``run``) of lower-cased texts and their ``uses``, all or the wanted ones.

    Uses are counted by the word before them: what only copies of one text repeat counts once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found = {place for place in _places((text or "").encode().lower()) if wanted is None or place[1] in wanted}
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*found)] or
                                                 [pa.array([], pa.binary())] * 2, ["before", "run"])

    places = texts.select("text").mapInArrow(run, "before binary, run binary").where("length(run) > 0")
    return places.distinct().groupBy("run").agg(F.count("*").alias("uses"))


def typical_wording(texts: DataFrame) -> list[bytes]:
    """Words and phrases that are typical of toxic texts, the most typical first.

    ``texts`` has ``text`` and ``toxic``.  Rates in both classes are compared, so wording that a few
    ordinary (or mislabelled) texts use too stays typical.  Only wording that is frequent in toxic texts
    leaves the executors.
    """
    size = dict(texts.groupBy("toxic").count().collect())
    toxic, ordinary = size.get(1, 0), size.get(0, 0)
    least = max(LEAST_PLACES, LEAST_SHARE * toxic)
    uses = {bytes(run): n for run, n in _uses(texts.where("toxic = 1")).where(F.col("uses") >= least).collect()}
    if not uses:
        return []
    usual = {bytes(run): n for run, n in _uses(texts.where("toxic = 0"), frozenset(uses)).collect()}
    weight = {}
    for run, n in uses.items():
        common = usual.get(run, 0)
        ratio = np.log(n / toxic) - np.log((common + 0.5) / (ordinary + 1))
        if ratio - 2 * np.sqrt(1 / n + 1 / (common + 1)) >= np.log(LEAST_RATIO):
            weight[run] = n * ratio * (run.count(b" ") + 1)
    taken: list[bytes] = []
    for run in sorted(weight, key=lambda run: (-weight[run], run)):
        # of a phrase and its parts only the most typical is needed
        if not any(b" %b " % run in b" %b " % other or b" %b " % other in b" %b " % run for other in taken):
            taken.append(run)
    return taken


def _train(size: int, samples: list[bytes], segment: int) -> bytes:
    """The text part of a trained dictionary; of the samples themselves if they are too few to train on."""
    try:
        trained = zstandard.train_dictionary(size, samples, k=segment, d=6).as_bytes()
        return trained[len(trained) - size + size // 8:]  # behind the entropy tables
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


@dataclass
class ToxicityModel:
    """Dictionaries and calibration; small enough to travel with the tasks."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray | None = None

    def _compressor(self, content: bytes) -> zstandard.ZstdCompressor:
        options = zstandard.ZstdCompressionParameters.from_level(
            6, source_size=WINDOW, dict_size=len(content), min_match=4, strategy=zstandard.STRATEGY_LAZY2,
            write_content_size=False, write_checksum=False, write_dict_id=False)
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=options)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=options)

    def measure(self, texts: list[str | None]) -> np.ndarray:
        """Features per text from the bytes that the toxic dictionary saves in each of its windows."""
        data = [(t or "").encode().lower() for t in texts]
        windows = [d[i:i + WINDOW] for d in data for i in range(0, max(1, len(d) - WINDOW + STEP), STEP)]
        count = np.array([len(range(0, max(1, len(d) - WINDOW + STEP), STEP)) for d in data])
        sizes = []
        for content in (self.ordinary, self.ordinary + self.toxic):
            packed = self._compressor(content).multi_compress_to_buffer([w or b" " for w in windows])
            sizes.append(np.fromiter((len(packed[i]) for i in range(len(windows))), np.int64, len(windows)))
        saved = np.maximum(sizes[0] - sizes[1], 0)
        first = np.cumsum(count) - count
        at_least = lambda n: np.add.reduceat((saved >= n).astype(np.int64), first)
        return np.column_stack([np.maximum.reduceat(saved, first), *[np.log1p(at_least(n)) for n in (3, 5, 7)],
                                np.log1p(count)]).astype(float)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        x = np.column_stack([np.ones(len(texts)), self.measure(texts)])
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def _calibrate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small penalty that keeps separable data finite."""
    x = np.column_stack([np.ones(len(x)), x])
    weights, penalty = np.zeros(x.shape[1]), np.diag([1e-6] + [0.05] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(hessian, x.T @ (y - p) - penalty @ weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _train_model(texts: DataFrame, share: float | None) -> ToxicityModel:
    """Two thirds of the texts (``text``, ``toxic``, ``third``) make the dictionaries, the rest calibrate."""
    build, held = texts.where("third > 0"), texts.where("third = 0")
    wording = typical_wording(build)
    room = np.cumsum([len(run) + 1 for run in wording]) <= TOXIC_BYTES
    # the most typical wording comes last, where the compressor reaches it with the shortest offsets
    toxic_part = b" ".join(run for run, fits in reversed(list(zip(wording, room))) if fits)
    # whole texts in order of their hash, as many as fit
    so_far = F.sum(F.octet_length("text")).over(Window.orderBy("place", "text"))
    good = build.where("toxic = 0 and text <> ''").withColumn("bytes", so_far).where(F.col("bytes") <= TRAINING_BYTES)
    ordinary = _train(ORDINARY_BYTES, [r["text"].encode().lower() for r in good.orderBy("bytes").select("text").collect()], 64)
    model = ToxicityModel(ordinary or b" " * 8, b" " + toxic_part + b" ")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                features = model.measure(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), pa.array(list(features), pa.list_(pa.float64()))], ["toxic", "features"])

    measured = held.select("toxic", "text").mapInArrow(measure, "toxic int, features array<double>").collect()
    odds = lambda rate: np.log(rate / (1 - rate))
    known = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rate = (known[1] + 0.5) / (known[0] + 1)
    model.weights = np.array([odds(rate), *[0.0] * FEATURES])
    if len({r["toxic"] for r in measured}) == 2:
        measured.sort(key=tuple)
        model.weights = _calibrate(np.array([r["features"] for r in measured]), np.array([r["toxic"] for r in measured], float))
    if share is not None and 0 < share < 1:
        model.weights[0] += odds(share) - odds(rate)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_texts: int = 4000) -> ToxicityModel:
    """Train on up to ``most_texts`` labelled documents of each label, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with nulls are left out.  Without texts of both
    labels every document gets the share of toxic labels as its score.  Wording is counted and texts are
    measured in tasks; of the texts themselves at most 8 MB come to the driver.
    """
    known = labels.where("doc_id is not null and toxic is not null").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = known.where("toxic = 1").orderBy(*order).limit(most_texts).union(
        known.where("toxic = 0").orderBy(*order).limit(most_texts))
    place = F.xxhash64("doc_id", F.lit("place"))
    # bounded by most_texts, so the ids are sent to the documents and not the reverse
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        F.coalesce("text", F.lit("")).alias("text"), "toxic", place.alias("place"), F.pmod(place, F.lit(3)).alias("third")),
        "labelled-texts")
    return _train_model(texts, known.agg(F.avg("toxic")).first()[0])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every document by its whole ``text``.

    Null and empty texts get the score of a text without typical wording.  All columns are kept;
    an existing ``toxicity`` is replaced.  An empty input stays empty.
    """
    docs = docs.drop("toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                score = model.scores(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], [*part.schema.names, "toxicity"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))


def _training_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Labels to learn from; the fifth of the ids that a checksum sets apart measures accuracy."""
    return spark.read.parquet(f"{tables}/labels.parquet").where("crc32(cast(doc_id as string)) % 5 <> 0")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was set apart from training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit_toxicity(docs, _training_labels(spark, tables))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", F.coalesce(F.expr("crc32(cast(doc_id as string)) % 5 = 0"), F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
