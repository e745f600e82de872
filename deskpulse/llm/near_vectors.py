"""Find near-duplicate vectors by sorted projection passes.

Each pass gives every vector a few random hashes, each the number of the random
direction that the vector points along most, and sorts all vectors by these
hashes one after the other.  Similar vectors often get equal ones, so they soon
stand within a bounded window of each other, where they are compared.  The
links of all passes together form components.  Within a component, every
vector's links are then counted in full, block against block.

Equal vectors count once, with their number of copies.  Pairs that no window
holds in any pass are missed; larger tables take more passes, so that the share
of links found stays about the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.components import connected_components
from deskpulse.llm.pieces import forget_kept
from deskpulse.session import new_run_dir, ship_packages
from deskpulse.sources.tables import read_table

SIMILARITY = 0.9
# Passes over a table of up to PASSES_FOR distinct vectors; their number grows with this power beyond.
PASSES = 16
PASSES_FOR = 200_000
PASS_GROWTH = 0.3
# Passes sorted by one job, which bounds the copies of the table on disk.
PASSES_AT_ONCE = 4
# Hashes per pass, and random directions that one chooses from.
HASHES = 6
DIRECTIONS = 128
# Vectors before and after each one that it is compared with.
WINDOW = 1024
# Vectors in a block when links are counted.
BLOCK_VECTORS = 2000


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Rows of a list column of one length, scaled to length 1 in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def widths(vectors: pa.Array) -> np.ndarray:
    """Length of each list."""
    return pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: it isn't null, empty or all zero, and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_pairs(one: np.ndarray, other: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``one`` and ``other``, all of length 1, have a cosine of at least ``least``."""
    # Single precision decides all but the cosines within its rounding error.
    slack = (one.shape[1] + 4) * 2.0 ** -23
    cosines = one.astype(np.float32) @ other.astype(np.float32).T
    near = cosines >= least
    unsure = np.abs(cosines - np.float32(least)) <= slack
    for row in np.flatnonzero(unsure.any(axis=1)).tolist():
        places = np.flatnonzero(unsure[row])
        near[row, places] = other[places] @ one[row] >= least
    return near


def hashed(vectors: DataFrame, passes: range) -> DataFrame:
    """Every vector once per pass, with its hashes in this pass as one number."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_kept()
        directions: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            sizes = widths(batch.column("vector"))
            for width in np.unique(sizes).tolist():
                own = batch.filter(pa.array(sizes == width))
                rows = unit_rows(own.column("vector")).astype(np.float32)
                for number in passes:
                    if (number, width) not in directions:
                        directions[number, width] = np.random.default_rng((number, width)).standard_normal(
                            (width, HASHES * DIRECTIONS), np.float32)
                    chosen = (rows @ directions[number, width]).reshape(-1, HASHES, DIRECTIONS).argmax(axis=2)
                    order = chosen @ DIRECTIONS ** np.arange(HASHES, dtype=np.int64)[::-1]
                    yield pa.record_batch({
                        "pass": pa.array(np.full(len(rows), number, np.int32)),
                        "width": pa.array(np.full(len(rows), width, np.int32)), "hashes": pa.array(order),
                        "key": own.column("key"), "vector": own.column("vector")})

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("key", "vector").mapInArrow(
        project, f"pass int, width int, hashes bigint, key bigint, vector {kind}")


def window_links(least: float):
    """Function for ``mapInArrow`` over sorted rows: links within each window, enough to connect all that link there."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_keys, held_run = np.empty((0, 0)), np.empty(0, np.int64), None
        for batch in batches:
            # Vectors of one pass and length follow each other.
            runs = batch.column("pass").to_numpy().astype(np.int64) << 32 | batch.column("width").to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), len(runs)]
            for first, last in zip(bounds[:-1], bounds[1:], strict=True):
                if first == last:
                    continue
                rows = unit_rows(batch.column("vector").slice(first, last - first))
                keys = batch.column("key").to_numpy()[first:last]
                before = 0
                if runs[first] == held_run:
                    before = len(held)
                    rows, keys = np.concatenate([held, rows]), np.concatenate([held_keys, keys])
                parent = np.arange(len(rows))
                ones, others = [], []
                for start in range(before, len(rows), WINDOW):
                    low = max(0, start - WINDOW)
                    near = np.tril(near_pairs(rows[start:start + WINDOW], rows[low:start + WINDOW], least), start - low - 1)
                    for row in np.flatnonzero(near.any(axis=1)).tolist():
                        places = np.flatnonzero(near[row]) + low
                        # One link to each group that the row isn't in yet.
                        groups, at = np.unique(_roots(parent, places), return_index=True)
                        own = _roots(parent, np.array([start + row]))[0]
                        new = groups != own
                        ones += [keys[start + row]] * int(new.sum())
                        others += keys[places[at[new]]].tolist()
                        parent[groups] = own
                yield pa.record_batch({"a": pa.array(ones, pa.int64()), "b": pa.array(others, pa.int64())})
                held, held_keys, held_run = rows[-WINDOW:], keys[-WINDOW:], runs[first]

    return link


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The root of each node, which is also made its parent."""
    found = parent[nodes]
    while (parent[found] != found).any():
        found = parent[found]
    parent[nodes] = found
    return found


def block_counts(least: float):
    """Function for ``applyInArrow``: ``copies`` of all vectors near each one, between two blocks or within one."""

    def count(table: pa.Table) -> pa.Table:
        rows = unit_rows(table.column("vector").combine_chunks())
        keys, copies, block = (table.column(name).to_numpy() for name in ("key", "copies", "block"))
        i, j = (table.column(name)[0].as_py() for name in ("i", "j"))
        one, other = np.flatnonzero(block == i), np.flatnonzero(block == j)
        near = near_pairs(rows[one], rows[other], least) & (one[:, None] != other)
        links = np.zeros(len(keys), np.int64)
        links[one] = near @ copies[other]
        if i != j:
            links[other] = copies[one] @ near
        return pa.table({"key": pa.array(keys, pa.int64()), "links": pa.array(links)})

    return count


def counted_links(vectors: DataFrame, similarity: float) -> DataFrame:
    """``key`` and ``links`` of ``vectors`` (``component``, ``key``, ``copies``, ``vector``) within each component."""
    blocks = vectors.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    placed = (vectors.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("component", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"),
                      "block", "key", "copies", "vector"))
    return (placed.groupBy("component", "i", "j").applyInArrow(block_counts(similarity), "key bigint, links bigint")
            .groupBy("key").agg(F.sum("links").alias("links")))


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY, passes: int | None = None, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Two vectors of the same length link if their cosine is at least
    ``similarity``; a component is named after its smallest key, which is the
    one kept.  Vectors that are null, empty, zero or not finite, and rows with a
    null key, link with nothing.  Keys should be unique: rows that repeat a key
    each keep their own vector's links.  Other columns are not read.
    """
    spark = vectors.sparkSession
    ship_packages(spark)
    kind = "array<float>" if vectors.schema[vector].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast(kind).alias("vector"))
    # Equal vectors go by one hash.
    rows = rows.withColumn("key", F.when(F.col("id").isNotNull() & usable(F.col("vector")), F.xxhash64("vector")))
    path = new_run_dir(spark, "near_vectors")
    (rows.filter("key is not null").groupBy("key", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
     .write.parquet(f"{path}/distinct"))
    distinct = spark.read.parquet(f"{path}/distinct")
    passes = passes or math.ceil(PASSES * max(1.0, distinct.count() / PASSES_FOR) ** PASS_GROWTH)
    for start in range(0, passes, PASSES_AT_ONCE):
        order = ["pass", "width", "hashes", "key"]
        (hashed(distinct, range(start, min(start + PASSES_AT_ONCE, passes)))
         .repartitionByRange(*order).sortWithinPartitions(*order)
         .mapInArrow(window_links(similarity), "a bigint, b bigint").write.mode("append").parquet(f"{path}/links"))
    near = connected_components(spark.read.parquet(f"{path}/links")).withColumnRenamed("node", "key")
    links = counted_links(distinct.join(near, "key"), similarity)
    groups = (distinct.select("key", "first", "copies").join(near, "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    found = groups.join(smallest, "component").join(links, "key", "left").select(
        "key", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    component = F.coalesce("component_id", "id")
    return rows.select("id", "key").join(found, "key", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"))
