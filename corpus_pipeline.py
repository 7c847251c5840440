"""From raw documents to packed training sequences.

Every stage takes (spark, docs, tables), where ``docs`` is what the stage before kept, and
returns the documents it keeps with the columns of ``docs``; the last returns the packing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cesta.llm.line_templates import drop_boilerplate
from cesta.llm.mixing import mix_to_targets, topic_of
from cesta.llm.near_dedup import near_duplicates
from cesta.llm.packing import pack
from cesta.llm.toxicity import fit_toxicity, score_toxicity
from cesta.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return score_toxicity(docs, fit_toxicity(docs, labels)).where("toxicity < 0.5").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove boilerplate lines, and documents that consist of nothing else."""
    kept = drop_boilerplate(docs).where(r"n_dropped = 0 or text rlike '[^\\x20\\x09-\\x0D]'")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    groups = near_duplicates(docs, width=5, percent=80)
    extra = groups.where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target shares."""
    mixed = mix_to_targets(docs.withColumn("topic", topic_of(F.col("text"))))
    return mixed.where("sampled").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place the documents' tokens in sequences of 4096."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
