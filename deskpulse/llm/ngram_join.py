"""Group documents with similar word n-gram sets by a prefix-tree join, and count each one's links.

1. Every document becomes a set of hashed n-grams; equal sets count once.
2. A set that could have a partner has few n-grams of its own.  Counting owners
   over a fixed share of all n-grams drops the sets that have too many, which no
   similar pair can lose.
3. The remaining sets are ordered by one global order, rare n-grams first.  Two
   similar sets share an n-gram among the first few, which splits the sets into
   neighbourhoods, and large neighbourhoods into blocks.
4. In a block the sets are stored in a prefix tree.  Each set walks it once,
   sharing the partial overlap of common beginnings, and leaves a subtree when
   the lengths left can't reach the similarity, or when it is already connected
   to every set below.
5. Large neighbourhoods are dealt to blocks twice, which connects most near
   copies at a cost in proportion to their number.  After that only blocks that
   aren't connected yet meet each other.
6. All links of a set lie within its component.  If asked for, they are counted
   there, block against block, without listing them.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.components import connected_components
from deskpulse.llm.pieces import forget_kept, slices, sum_per_text
from deskpulse.llm.words import mixed, run_hashes, split_words, word_hashes
from deskpulse.session import new_run_dir, ship_packages
from deskpulse.sources.tables import read_table

# Similarity from which two sets link, in percent, and the words of an n-gram.
PERCENT = 85
WORDS = 4
# Share of all n-grams whose owners are counted, as a fraction of 2**64.
COUNTED = 0.3
# Sets and n-grams that one side of a tree join holds (about), and n-grams per tree node.
BLOCK_SETS = 200
BLOCK_GRAMS = 1_000_000
NODE_GRAMS = 32
# Distinct n-grams by which two blocks are compared at a time, when links are counted.
COMPARED_GRAMS = 16_384


def gram_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text in ascending order, and how many each has.

    ASCII letters are lowered first.  A text with fewer words than ``words``
    has its whole word sequence as its only n-gram, and none without words.
    """
    counts, distinct, index = split_words(pc.ascii_lower(texts))
    hashes = word_hashes(distinct)[0][index]
    starts = np.cumsum(counts) - counts
    short = (counts > 0) & (counts < words)
    runs = run_hashes(hashes, words)
    owner = np.repeat(np.arange(len(counts)), counts)
    inside = owner[:len(runs)] == owner[words - 1:words - 1 + len(runs)]
    grams, owners = runs[inside], owner[:len(runs)][inside]
    if short.any():
        whole = [run_hashes(hashes[a:a + n], int(n))[0] + np.uint64(n)
                 for a, n in zip(starts[short], counts[short], strict=True)]
        grams = np.concatenate([grams, mixed(np.array(whole, np.uint64))])
        owners = np.concatenate([owners, np.flatnonzero(short)])
    order = np.lexsort((grams, owners))
    grams, owners = grams[order], owners[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
    return grams[new], np.bincount(owners[new], minlength=len(counts)).astype(np.int64)


def digest(grams: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit digest of each set: sums of well-mixed values don't depend on the order."""
    return sum_per_text(mixed(grams ^ np.uint64(seed)).view(np.int64), sizes)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))


def set_sketches(docs: DataFrame, words: int) -> DataFrame:
    """``key``, set size ``n``, the set's two 64-bit digests, and its n-grams within the counted share."""
    ship_packages(docs.sparkSession)
    limit = np.uint64(int(COUNTED * 2**64))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_kept()
        for batch in batches:
            for rows, texts in slices(batch):
                grams, sizes = gram_sets(texts, words)
                counted = grams < limit
                yield pa.record_batch({
                    "key": rows.column("key"), "n": pa.array(sizes),
                    "digest": pa.array(digest(grams, sizes, 1)), "digest2": pa.array(digest(grams, sizes, 2)),
                    "counted": _lists(grams[counted], sum_per_text(counted.astype(np.int64), sizes))})

    return docs.select("key", "text").mapInArrow(
        sketch, "key bigint, n bigint, digest bigint, digest2 bigint, counted array<bigint>")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """All n-grams ``grams`` of each text, with the set's first digest as ``key``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch):
                grams, sizes = gram_sets(texts, words)
                yield pa.record_batch({"key": pa.array(digest(grams, sizes, 1)), "grams": _lists(grams, sizes)})

    return docs.select("key", "text").mapInArrow(build, "key bigint, grams array<bigint>")


@dataclass
class Node:
    """A stretch of n-grams that the sets below share, where those sets stand, and the range of their sizes."""

    start: int
    stop: int
    grams: frozenset = frozenset()
    smallest: int = 0
    largest: int = 0
    ends: list[int] = field(default_factory=list)
    below: list["Node"] = field(default_factory=list)


def build_tree(sets: list[list[int]]) -> Node:
    """Prefix tree of n-gram lists in the global order, sorted so that equal beginnings are adjacent."""
    root = Node(0, len(sets), smallest=min(map(len, sets)), largest=max(map(len, sets)))
    stack = [(root, 0)]
    while stack:
        node, at = stack.pop()
        start = node.start
        while start < node.stop:
            grams = sets[start]
            if len(grams) == at:
                node.ends.append(start)
                start += 1
                continue
            stop = start + 1
            while stop < node.stop and sets[stop][at] == grams[at]:
                stop += 1
            last = sets[stop - 1]
            # Sorted sets share what the first and the last one share.
            end, most = at + 1, min(len(grams), len(last), at + NODE_GRAMS)
            while end < most and grams[end] == last[end]:
                end += 1
            sizes = [len(g) for g in sets[start:stop]]
            child = Node(start, stop, frozenset(grams[at:end]), min(sizes), max(sizes))
            node.below.append(child)
            stack.append((child, end))
            start = stop
    return root


def similar_sets(tree: Node, grams: frozenset, percent: int, labels: np.ndarray, own: int) -> Iterator[int]:
    """Places of the sets in ``tree`` whose overlap with ``grams`` is at least ``percent`` of the union.

    Subtrees in which all ``labels`` equal ``own`` are left out; the caller may
    change labels between two results.
    """
    size = len(grams)
    stack = [(tree, 0, 0)]
    while stack:
        node, depth, overlap = stack.pop()
        if (labels[node.start:node.stop] == own).all():
            continue
        for place in node.ends:
            if labels[place] != own and 100 * overlap >= percent * (size + depth - overlap):
                yield place
        for child in node.below:
            if 100 * child.largest < percent * size or 100 * size < percent * child.smallest:
                continue
            shared = overlap + len(child.grams & grams)
            reached = depth + len(child.grams)
            # Even if all that is left were shared, the union has what either side missed so far.
            most = min(size, shared + child.largest - reached)
            if 100 * most >= percent * (size + reached - shared):
                stack.append((child, reached, shared))


def block_links(percent: int):
    """Function for ``applyInArrow`` that joins the sets of a block, or those of two blocks (``side`` 0 and 1).

    Sets with the same ``label`` count as connected.  Gives the links that
    connect further ones, enough to find every component.
    """

    def join(table: pa.Table) -> pa.Table:
        keys, names, sides, grams = (table.column(c).to_pylist() for c in ("key", "label", "side", "grams"))
        order = sorted(range(len(keys)), key=lambda r: (sides[r], grams[r]))
        stored = len(order) - sum(sides)
        number = {name: i for i, name in enumerate(dict.fromkeys(names))}
        labels = np.array([number[names[r]] for r in order])
        links = []
        # Two blocks meet in full; within one, every set is stored and asks.
        asking = range(stored, len(order)) if stored < len(order) else range(stored)
        if stored:
            tree = build_tree([grams[r] for r in order[:stored]])
            for i in asking:
                own = labels[i]
                for place in similar_sets(tree, frozenset(grams[order[i]]), percent, labels, own):
                    links.append((keys[order[i]], keys[order[place]]))
                    labels[labels == labels[place]] = own
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    return join


def _parts() -> Column:
    """Number of blocks that the sets of a group need."""
    return F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum(F.size("grams")) / BLOCK_GRAMS)).cast("int")


def _part(parts: str, *seed: str | Column) -> Column:
    return F.pmod(F.xxhash64("key", *seed), F.col(parts)).cast("int")


def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all sets that link, from ``key``, ``area`` and ``grams`` in the global order.

    Only sets of one area are compared.
    """
    join, links = block_links(percent), "a bigint, b bigint"
    areas = sets.groupBy("area").agg(_parts().alias("blocks"))
    dealt = (sets.join(areas, "area")
             .withColumn("deal", F.explode(F.when(F.col("blocks") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
             .select("area", "deal", _part("blocks", "deal").alias("block"), "key", F.col("key").alias("label"),
                     F.lit(0).alias("side"), "grams"))
    near = dealt.groupBy("area", "deal", "block").applyInArrow(join, links).checkpoint()
    known = connected_components(near)

    # Connected sets that fill a block stay among themselves, others share blocks; a unit is either.
    labelled = (sets.join(areas.filter("blocks > 1"), "area").join(known, F.col("key") == F.col("node"), "left")
                .select("area", "key", "grams", F.coalesce("component", "key").alias("label")))
    groups = labelled.groupBy("area", "label").agg(_parts().alias("parts"), F.count("*").alias("n"),
                                                   F.sum(F.size("grams")).alias("size"))
    shared = groups.filter("parts = 1").groupBy("area").agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_SETS, F.sum("size") / BLOCK_GRAMS)).alias("bundles"))
    groups = (groups.join(shared, "area", "left").withColumn("large", F.col("parts") > 1)
              .withColumn("unit", F.when(F.col("large"), F.col("label"))
                          .otherwise(F.pmod(F.xxhash64("label"), F.col("bundles")))))
    units = groups.select("area", "large", "unit", "parts").distinct()
    one, other = (units.select("area", F.struct("large", "unit").alias(name), F.col("parts").alias(f"{name}_parts"))
                  for name in ("one", "other"))
    meetings = (one.join(other, "area").filter("one < other or (one = other and not one.large)")
                .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("one_parts") - 1)))
                .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1))))
    meeting = ["area", "one", "i", "other", "j"]
    sides = meetings.select(*meeting, F.explode(F.when(F.col("one") == F.col("other"), F.array(
        F.struct(F.lit(0).alias("side"), F.col("one").alias("unit"), F.col("i").alias("part")))).otherwise(F.array(
            F.struct(F.lit(0).alias("side"), F.col("one").alias("unit"), F.col("i").alias("part")),
            F.struct(F.lit(1).alias("side"), F.col("other").alias("unit"), F.col("j").alias("part"))))).alias("s"))
    placed = (labelled.join(groups.select("area", "label", "parts", F.struct("large", "unit").alias("unit")),
                            ["area", "label"]).withColumn("part", _part("parts")))
    far = (placed.join(sides.select(*meeting, "s.*"), ["area", "unit", "part"])
           .select(*meeting, "key", "label", "side", "grams").groupBy(*meeting).applyInArrow(join, links).checkpoint())
    return connected_components(near.unionByName(far)) if far.count() else known


def block_counts(percent: int):
    """Function for ``applyInArrow``: ``copies`` of all sets similar to each one, between two blocks or within one."""

    def count(table: pa.Table) -> pa.Table:
        keys, copies, block = (table.column(c).to_numpy() for c in ("key", "copies", "block"))
        i, j = (table.column(c)[0].as_py() for c in ("i", "j"))
        lists = table.column("grams").combine_chunks()
        sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
        _, grams, owners = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = owners[grams] > 1
        grams, owner = grams[shared], np.repeat(np.arange(len(keys)), sizes)[shared]
        order = np.argsort(grams, kind="stable")
        grams, owner = grams[order], owner[order]
        one, other = np.flatnonzero(block == i), np.flatnonzero(block == j)
        overlap = np.zeros((len(one), len(other)))
        start = 0
        while start < len(grams):
            stop = np.searchsorted(grams, grams[start] + COMPARED_GRAMS)
            holds = np.zeros((len(keys), COMPARED_GRAMS), np.float32)
            holds[owner[start:stop], grams[start:stop] - grams[start]] = 1
            overlap += holds[one] @ holds[other].T
            start = stop
        similar = 100 * overlap >= percent * (sizes[one][:, None] + sizes[other] - overlap)
        similar &= one[:, None] != other
        links = np.zeros(len(keys), np.int64)
        links[one] = similar @ copies[other]
        if i != j:
            links[other] = copies[one] @ similar
        return pa.table({"key": pa.array(keys, pa.int64()), "links": pa.array(links)})

    return count


def counted_links(sets: DataFrame, percent: int) -> DataFrame:
    """``key`` and ``links``, the documents with a similar set, from ``component``, ``key``, ``copies`` and ``grams``."""
    blocks = sets.groupBy("component").agg(_parts().alias("blocks"))
    placed = (sets.join(blocks, "component").withColumn("block", _part("blocks"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("component", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"),
                      "block", "key", "copies", "grams"))
    return (placed.groupBy("component", "i", "j").applyInArrow(block_counts(percent), "key bigint, links bigint")
            .groupBy("key").agg(F.sum("links").alias("links")))


def _free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps, which it does once the driver collects its garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def similar_documents(docs: DataFrame, percent: int = PERCENT, words: int = WORDS, key: str = "doc_id",
                      text: str = "text", count_links: bool = False) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row of ``docs``, and ``n_links`` with ``count_links``.

    Two documents link if the intersection of their n-gram sets is at least
    ``percent`` of the union; a component is named after its smallest key.
    Equal sets link, empty ones (null text or no words) link with nothing.
    Keys should be unique; rows with a null key link with nothing, and rows
    that repeat a key share its component.
    """
    spark = docs.sparkSession
    ship_packages(spark)
    texts = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    path = new_run_dir(spark, "ngram_join")
    set_sketches(texts, words).write.parquet(f"{path}/sketches")
    sketches = spark.read.parquet(f"{path}/sketches")
    filled = sketches.filter("n > 0 and key is not null")

    # One document stands for all with an equal set.
    classes = filled.groupBy("digest", "digest2", "n").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
    owners = (filled.select("digest", F.explode("counted").alias("gram")).groupBy("gram")
              .agg(F.min("digest").alias("digest"), F.max("digest").alias("other")))
    alone = owners.filter("digest = other").groupBy("digest").agg(F.count("*").alias("alone"))
    spare = 100 - percent
    chosen = (classes.join(alone, "digest", "left")
              .filter(100 * F.coalesce("alone", F.lit(0)) <= spare * F.col("n")).select(F.col("first").alias("key")))
    # From here on a set goes by its digest, since rows may repeat a document's key.
    (full_sets(texts.join(chosen, "key", "left_semi"), words).filter(F.size("grams") > 0)
     .dropDuplicates(["key"]).write.parquet(f"{path}/sets"))
    _free_shuffles(spark)
    sets = spark.read.parquet(f"{path}/sets")

    grams = sets.select("key", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    counts = grams.groupBy("gram").agg(F.count("*").alias("owners"))
    (grams.join(counts, "gram").groupBy("key").agg(
        F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("owners", "gram"))).alias("grams"))
     .write.parquet(f"{path}/ordered"))
    _free_shuffles(spark)
    ordered = spark.read.parquet(f"{path}/ordered")
    heads = (ordered.select("key", F.explode(F.slice("grams", F.lit(1), (F.floor(F.col("n") * spare / 100) + 1)
                                                     .cast("int"))).alias("g"))
             .filter("g.owners > 1").select("key", "g.gram"))
    meeting = heads.groupBy("gram").agg(F.min("key").alias("least"))
    near = connected_components(heads.join(meeting, "gram").select(F.col("key").alias("a"), F.col("least").alias("b")))
    (ordered.join(near, ordered.key == near.node)
     .select("key", F.col("component").alias("area"), F.transform("grams", lambda g: g["gram"]).alias("grams"))
     .write.parquet(f"{path}/areas"))
    _free_shuffles(spark)
    linked = linked_sets(spark.read.parquet(f"{path}/areas"), percent).withColumnRenamed("node", "digest")

    grouped = classes.join(linked, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "component").select("digest", "digest2", "n", "component_id", "copies")
    links = []
    if count_links:
        members = (spark.read.parquet(f"{path}/areas").join(linked.withColumnRenamed("digest", "key"), "key")
                   .join(classes.select(F.col("digest").alias("key"), "copies"), "key"))
        named = named.join(counted_links(members, percent).withColumnRenamed("key", "digest"), "digest", "left")
        links = [F.when((F.col("n") > 0) & F.col("key").isNotNull(), F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
                 .otherwise(0).alias("n_links")]
    return (sketches.select("key", "n", "digest", "digest2").join(named, ["digest", "digest2", "n"], "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                    F.when((F.col("n") > 0) & F.col("key").isNotNull(), F.col("component_id"))
                    .otherwise(F.col("key")).alias("component_id"), *links))


def document_ngram_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups and links of documents whose sets of four-word n-grams overlap by 85 percent or more."""
    return similar_documents(read_table(spark, sf_dir, "documents"), count_links=True)
