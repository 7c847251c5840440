"""Finding credentials, also those whose parts lie apart.

Assigned passwords and tokens, access keys and long hexadecimal strings are reported wherever they
stand.  Account names, opaque strings and service addresses are weak signs: plain text is full of
them.  An identifier is reported only with a secret in a scope around it, a secret only with an
identifier, and an address only with both; a join on intervals of text positions finds them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cesta.session import materialize


@dataclass(frozen=True)
class Kind:
    name: str
    part: str  # what it contributes to a credential
    pattern: str
    value: int = 0  # group that must have the least length
    least: int = 0
    weak: bool = False


KINDS = (
    Kind("assign", "secret", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    # runs are matched whole, so the least length can stand in the pattern
    Kind("access", "identifier", "AKIA[A-Z0-9]{16,}"),
    Kind("hex", "secret", "[0-9a-f]{24,}"),
    Kind("account", "identifier", r"(?i:user|login|account|client_id)\x20*[:=]\x20*[A-Za-z0-9@._-]{3,}", weak=True),
    Kind("opaque", "secret", r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}", weak=True),
    Kind("endpoint", "endpoint", r"(?:https?|jdbc:[a-z]+|s3|redis|mongodb)://[A-Za-z0-9._:/@-]+", weak=True),
)
PAIR = ("identifier", "secret")  # what must be near a weak span, itself included


def _matches(kind: Kind):
    """Per match: code points since the last match, length, and length of the tested group."""
    text, pattern = F.col("text"), F.lit(kind.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    tested = F.regexp_extract_all(text, pattern, F.lit(kind.value)) if kind.value else found
    gaps = F.split(text, kind.pattern, -1)
    return F.when(text.rlike(kind.pattern), F.zip_with(
        F.zip_with(found, tested, lambda f, t: F.struct(F.char_length(f).alias("f"), F.char_length(t).alias("t"))),
        F.slice(gaps, F.lit(1), F.size(gaps) - 1),
        lambda m, g: F.struct(F.char_length(g).alias("gap"), m["f"].alias("length"), m["t"].alias("tested"))))


def find_spans(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, scope: int = 400) -> DataFrame:
    """Credential spans of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input
    row: ``doc_id`` and ``spans``, an array of (``start``, ``order``, ``end``, ``kind``, ``weak``)
    sorted by start and then by the order of ``kinds``.  Positions count code points from 0, ends
    are exclusive.  Matches of a kind do not overlap.  A weak span is listed only if an
    identifier and a secret, of which it may be one, start within ``scope`` code points of its start.

    Null and blank texts have no spans; equal rows give equal results; an empty input stays empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    scanned = docs.select("doc_id", text.alias("text")).select(
        "doc_id", *[_matches(kind).alias(f"m{i}") for i, kind in enumerate(kinds)])
    # written before rows are numbered by place, so that a task run again gives the same numbers
    rows = materialize(materialize(scanned, "matches").withColumn("row", F.monotonically_increasing_id()), "matches")
    one = [rows.where(f"m{i} is not null").select("row", F.lit(i).alias("order"), F.posexplode(f"m{i}").alias("k", "m"))
           for i in range(len(kinds))]
    found = one[0]
    for more in one[1:]:
        found = found.union(more)
    before = Window.partitionBy("row", "order").orderBy("k")
    column = lambda read: F.element_at(F.array(*[F.lit(read(kind)) for kind in kinds]), F.col("order") + 1)
    found = materialize(
        found.withColumn("end", F.sum(F.col("m.gap") + F.col("m.length")).over(before).cast("long"))
        .where(F.col("m.tested") >= column(lambda k: k.least))
        .select("row", "order", (F.col("end") - F.col("m.length")).alias("start"), "end",
                column(lambda k: k.name).alias("kind"), column(lambda k: k.part).alias("part"),
                column(lambda k: k.weak).alias("weak"), F.floor((F.col("end") - F.col("m.length")) / scope).alias("zone")),
        "spans")
    # the outermost spans of a part decide for a zone, so a zone adds one row however full it is
    zones = found.groupBy("row", "zone").agg(*[
        f(F.when(F.col("part") == part, F.col("start"))).alias(f"{name}_{part}")
        for part in PAIR for name, f in (("low", F.min), ("high", F.max))])
    near = (found.where("weak").withColumn("at", F.col("zone")).withColumn(
        "zone", F.explode(F.array(F.col("at") - 1, F.col("at"), F.col("at") + 1))).join(zones, ["row", "zone"]))
    close = lambda part: F.coalesce(F.max(
        (F.col(f"high_{part}") >= F.col("start") - scope) & (F.col(f"low_{part}") <= F.col("start") + scope)), F.lit(False))
    linked = near.groupBy("row", "order", "start", "end", "kind", "part", "weak").agg(
        *[close(part).alias(part) for part in PAIR]).where(" and ".join(PAIR))
    fields = ["start", "order", "end", "kind", "weak"]
    spans = found.where("not weak").select("row", *fields).union(linked.select("row", *fields))
    spans = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string,weak:boolean>>")
    return rows.select("row", "doc_id").join(spans, "row", "left").select(
        "doc_id", F.coalesce("spans", none).alias("spans"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials per document: counts of the plain kinds and the places of all spans."""
    found = find_spans(spark.read.parquet(f"{tables}/documents.parquet"))
    plain = F.filter("spans", lambda s: ~s["weak"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
