"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.session import shared_dir


def _state(pairs: DataFrame) -> tuple:
    """Number and digest of a set of pairs."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node in ``links`` (``a``, ``b``).

    Each round points the neighbours of a node at the smallest of them, first
    the larger ones, then the smaller ones, until nothing changes.  That takes
    a number of rounds in the order of the squared logarithm of the longest
    chain.  Minima combine before the shuffle and the joins are ordinary
    equi-joins, so a node with very many links is split like any hot key.
    Each round is checkpointed to the shared folder.
    """
    shared_dir(links.sparkSession)
    pairs = (links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    state = _state(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        larger = (both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .filter("u != v").distinct())
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        pairs = (larger.join(lowest, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
        ).alias("p")).select("p.*").filter("u != v").distinct().checkpoint())
        # The pairs are settled once a round leaves the same set of them.
        now = _state(pairs)
        if now == state:
            break
        state = now
    members = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return members.unionByName(roots)
