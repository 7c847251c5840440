"""URL filtering by host reputation learned from labelled pages.

The share of good pages is estimated for every host by a beta-binomial model.  A host's prior is
centred on its registered domain, the domain's on its suffix and the suffix's on the whole crawl,
so a host with few labelled pages is judged mostly by the hosts around it.  The weight of each
prior comes from how much the rates of a level differ.  A page is blocked if even the upper
posterior bound of its host's good share is below a limit, or if a fixed rule says so.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cesta.session import materialize

# Public suffixes of two labels, below which sites are registered; all others count as one label.
LONG_SUFFIXES = tuple(f"{second}.{country}" for country, seconds in {
    "uk": "co org ac gov net ltd plc me nhs sch", "au": "com net org edu gov id asn", "br": "com net org gov edu",
    "nz": "co net org ac govt", "za": "co org net ac gov", "jp": "co ne or ac go", "kr": "co or ne ac go",
    "in": "co net org ac gov", "il": "co org ac gov", "id": "co or ac go", "th": "co or ac go", "cn": "com net org edu gov",
    "tw": "com org edu gov", "hk": "com org edu gov", "sg": "com org edu gov", "my": "com org edu gov",
    "tr": "com org edu gov", "mx": "com org edu gob", "ar": "com org edu gob", "co": "com org edu gov",
    "ua": "com org edu gov", "pl": "com org edu gov",
}.items() for second in seconds.split())
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A host (with its subdomains) and path prefix, written ``host/path``, with a fixed verdict."""

    place: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        own_host, slash, own_path = self.place.partition("/")
        return ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + own_path)


RULES = (Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/en/1", "block"),
         Rule("com/fr/", "allow"), Rule("com/de/", "block"))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _prior_weight(level: DataFrame) -> float:
    """Pages that a level's prior counts for: few if the rates of its members differ much.

    Method of moments: what the rates vary beyond binomial noise is variance of the level.
    """
    rate = F.col("good") / F.col("n")
    row = level.where("n >= 2").agg(
        F.sum("good").alias("good"), F.sum("n").alias("n"), F.count("*").alias("members"),
        F.sum(F.col("n") * rate * rate).alias("squares")).first()
    if not row["n"] or row["members"] < 2:
        return 10.0
    mean = row["good"] / row["n"]
    noise = mean * (1 - mean)
    between = max(row["squares"] / row["n"] - mean * mean - noise * row["members"] / row["n"], 0.0)
    return min(max(noise / between - 1, 1.0), 1000.0) if between else 1000.0


def host_reputation(hosts: DataFrame, confidence: float = 1.645) -> DataFrame:
    """Posterior of the good share per host.

    ``hosts`` has ``host``, ``good`` and ``n`` (labelled pages).  Returns ``host``, ``expected``
    and ``upper``, the bound that the share stays below with the given confidence (in standard
    deviations).  A host's registered domain is the label before its public suffix, and that.
    """
    labels = F.split(F.regexp_replace("host", r":\d*$", ""), r"\.")
    ending = lambda k: F.array_join(F.slice(labels, F.greatest(F.size(labels) - k + 1, F.lit(1)), k), ".")
    suffix_labels = F.when(ending(F.lit(2)).isin(*LONG_SUFFIXES), 2).otherwise(1)
    hosts = materialize(hosts.select("host", ending(suffix_labels + 1).alias("domain"),
                                     ending(suffix_labels).alias("suffix"), "good", "n"), "hosts")
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    suffixes = domains.groupBy("suffix").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = suffixes.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    centre = F.lit((total["good"] + 1) / (total["n"] + 2) if total["n"] else 0.5)
    weights = [_prior_weight(level) for level in (suffixes, domains, hosts)]
    shrunk = lambda prior, weight: (F.col("good") + weight * prior) / (F.col("n") + weight)
    suffixes = suffixes.select("suffix", shrunk(centre, weights[0]).alias("prior"))
    domains = domains.join(suffixes, "suffix").select("domain", shrunk(F.col("prior"), weights[1]).alias("prior"))
    mean = F.col("expected")
    return (hosts.join(domains, "domain")
            .select("host", "n", shrunk(F.col("prior"), weights[2]).alias("expected"))
            .select("host", "expected", F.least(F.lit(1.0), mean + confidence * F.sqrt(
                mean * (1 - mean) / (F.col("n") + weights[2] + 1))).alias("upper")))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = RULES,
               least_good: float = 0.5) -> DataFrame:
    """Allow or block every page by the longest fitting rule, else by its host's reputation.

    ``pages`` has ``page_id`` and ``url``; ``outcomes`` has ``page_id`` and ``good`` (0 or 1).
    Returns one row per page: ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict``, and the host's ``expected`` and ``upper`` good share.

    A null URL or one without ``://`` has an empty host and path; such pages share a reputation.
    Outcomes with a null id or value are ignored, and several outcomes of a page all count.
    Hosts without any outcome are judged by their domain, suffix or the whole crawl.
    """
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labelled = outcomes.where("good is not null").groupBy("page_id").agg(
        F.sum(F.col("good").cast("long")).alias("good"), F.count("*").alias("n"))
    hosts = pages.join(labelled, "page_id", "left").groupBy("host").agg(
        F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    ranked = sorted(rules, key=lambda rule: -len(rule.place))
    first = lambda value: F.coalesce(*[F.when(r.fits(F.col("host"), F.col("path")), value(r)) for r in ranked],
                                     F.lit(None).cast("string"))
    reputation = F.when(F.col("upper") < least_good, "block").otherwise("allow")
    return pages.join(host_reputation(hosts), "host", "left").select(
        "page_id", "host", "path", first(lambda r: F.lit(r.place)).alias("rule"),
        F.coalesce(first(lambda r: F.lit(r.verdict)), reputation).alias("verdict"), "expected", "upper")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """A verdict for every crawled URL; a page's outcome is the quality label under its id."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"),
                      labels.select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good")))
