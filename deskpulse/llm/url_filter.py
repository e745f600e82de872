"""Decide from a page's address whether to keep the page.

Rules for domains and paths come first.  Addresses that no rule fits are judged by
logistic regression on the character n-grams of host and path, hashed to a fixed
number of weights and learned from a small table of labelled addresses.  All of it
runs in Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.url_examples import ALLOWED, BLOCKED
from deskpulse.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
# Domain with a path prefix, and its verdict.  A rule also holds for subdomains; the longest one wins.
RULES = (
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
)
# Characters per n-gram, and weights they share; one more weight belongs to all addresses.
GRAM = 3
WEIGHTS = 8192
# Passes over the labelled addresses.
STEPS = 12
# Learned probability that blocks a page.  In doubt the page stays.
BLOCK_FROM = 0.7
# Labelled addresses to learn from at most; more are thinned out by a hash of the address.
MAX_EXAMPLES = 20_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A to Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, _, prefix = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{domain}")) & F.startswith(path, F.lit(f"/{prefix}"))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def gram_numbers(host: Column, path: Column) -> Column:
    """The weights that belong to the n-grams of ``host`` and ``path``, each once, and that of all addresses."""
    text = F.concat(F.lit("^"), host, F.lit("$"), path)
    grams = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{GRAM}}}))"), F.lit(1))
    numbers = F.array_distinct(F.transform(grams, lambda g: F.pmod(F.xxhash64(g), F.lit(WEIGHTS)).cast("int")))
    return F.array_append(numbers, F.lit(WEIGHTS))


def blocked_share(numbers: Column, weights: Sequence[float]) -> Column:
    """Probability that an address with these n-grams is to be blocked."""
    # Text is one literal to the planner; a list would be thousands.
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    total = F.aggregate(numbers, F.lit(0.0), lambda a, i: a + F.get(table, i))
    return 1 / (1 + F.exp(-total / F.sqrt(F.size(numbers))))


def train(labelled: DataFrame) -> list[float]:
    """Weights learned from ``url`` and ``blocked`` (boolean); rows with a null are left out.

    Every step is one pass over at most about :data:`MAX_EXAMPLES` addresses and
    brings back one number per weight.  Each weight moves as far as its number
    of addresses allows without overshooting, so rare n-grams learn as fast as
    common ones.  Without any rows all weights are 0.
    """
    rows = labelled.dropna(subset=["url", "blocked"])
    kept = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) * max(rows.count(), 1) < 1_000_000 * MAX_EXAMPLES
    url = F.col("url")
    examples = rows.filter(kept).select(gram_numbers(host_of(url), path_of(url)).alias("numbers"),
                                        F.col("blocked").cast("double").alias("wanted")).persist()
    weights = [0.0] * (WEIGHTS + 1)
    for _ in range(STEPS):
        error = (F.col("wanted") - blocked_share(F.col("numbers"), weights)) / F.sqrt(F.size("numbers"))
        slopes = (examples.select(F.explode("numbers").alias("number"), error.alias("error"))
                  .groupBy("number").agg(F.avg("error").alias("slope")).collect())
        for number, slope in slopes:
            weights[number] += 4 * slope
    examples.unpersist()
    return weights


def labelled_examples(spark: SparkSession) -> DataFrame:
    """The built-in table of labelled addresses."""
    def listed(urls: Sequence[str], blocked: bool) -> DataFrame:
        return spark.range(1).select(F.explode(F.split(F.lit(" ".join(urls)), " ")).alias("url"),
                                     F.lit(blocked).alias("blocked"))

    return listed(BLOCKED, True).unionByName(listed(ALLOWED, False)).coalesce(1)


def judge_urls(pages: DataFrame, weights: Sequence[float], key: str = "page_id", url: str = "url",
               rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every row of ``pages``.

    The verdict is that of the longest fitting rule, else ``block`` if the learned
    probability ``score`` is :data:`BLOCK_FROM` or more; where a rule decides,
    ``score`` is null.  An address that is null or has no ``://`` has neither host nor path.
    Repeated rows and null keys come out as they are, and other columns are not read.
    """
    parts = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    ruled = parts.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    share = F.when(F.col("found").isNull(), blocked_share(gram_numbers(F.col("host"), F.col("path")), weights))
    learned = F.when(F.col("score") >= BLOCK_FROM, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return ruled.withColumn("score", share).select(
        key, "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), learned).alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to keep each of ``pages``, by its address."""
    return judge_urls(read_table(spark, sf_dir, "pages"), train(labelled_examples(spark)))
