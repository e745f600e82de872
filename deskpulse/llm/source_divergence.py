"""How the sources of each language differ in their words.

Within a language, every source gets a smoothed share for each common term.  Two
sources are as far apart as the sum of their shares' differences, and a source's
own terms are those it uses more than its language does.

A share depends only on how often a term occurs in a source.  So the terms of a
source are stored as one bitmap per number of occurrences, and two sources are
compared bitmap by bitmap: the bits common to both say how many terms have these
two counts, and that number times the difference of the two shares is their part
of the distance.  Terms that a source lacks are the complement of its bitmaps.
Terms are numbered by frequency, which keeps the counts within 64 neighbours alike,
so a block of 64 terms needs few bitmaps, each one whole number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.pieces import forget_kept, slices
from deskpulse.llm.terms import split_terms, terms_per_text
from deskpulse.operators.ordering import number_rows, top_k_per_group
from deskpulse.session import new_run_dir, ship_packages
from deskpulse.sources.tables import read_table

# Documents of a language that a term must stand in to be compared.
MIN_DOCUMENTS = 30
# Added to every count, so that a missing term has a share too.
SMOOTHING = 5
# Shares are whole numbers: parts of this many.
SCALE = 1_000_000_000
# Characteristic terms listed per source.
TOP_TERMS = 50
# Terms in a bitmap, and bitmap blocks compared in one task at a time.
BLOCK = 64
BLOCKS_PER_TASK = 64

_COUNTS_SCHEMA = "lang string, source string, term string, n bigint, docs bigint"
_FOUND_SCHEMA = "lang string, source string, other string, position int, value bigint"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source, for each slice of texts."""
    forget_kept()
    for batch in batches:
        for rows, texts in slices(batch):
            counts, terms, index = split_terms(texts, digits=False)
            text, term, times = terms_per_text(counts, index, len(terms))
            lang, source = (rows.column(c).dictionary_encode() for c in ("lang", "source"))
            group = (lang.indices.to_numpy().astype(np.int64) * len(source.dictionary)
                     + source.indices.to_numpy())
            group = np.unique(group, return_inverse=True)[1]
            cells, cell = np.unique(group[text] * max(len(terms), 1) + term, return_inverse=True)
            first = pa.array(np.unique(group, return_index=True)[1][cells // max(len(terms), 1)])
            yield pa.record_batch({
                "lang": rows.column("lang").take(first), "source": rows.column("source").take(first),
                "term": terms.take(pa.array(cells % max(len(terms), 1))).cast(pa.string()),
                "n": pa.array(np.bincount(cell, times, len(cells)).astype(np.int64)),
                "docs": pa.array(np.bincount(cell, minlength=len(cells)).astype(np.int64))})


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` occurrences in ``docs`` documents per ``lang``, ``source`` and ``term`` (nulls: empty)."""
    ship_packages(docs.sparkSession)
    partial = docs.select("lang", "source", "text").mapInArrow(_count_terms, _COUNTS_SCHEMA)
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: Column) -> Column:
    """Smoothed share of a term with ``count`` occurrences, from the columns ``total`` and ``terms``."""
    wide = "decimal(20,0)"
    above = F.lit(SCALE).cast("decimal(10,0)") * (count + SMOOTHING).cast(wide)
    below = (F.col("total") + SMOOTHING * F.col("terms")).cast(wide)
    return (1 + F.call_function("div", above, below)).cast("bigint")


def _bitmaps(counts: DataFrame, shares: DataFrame) -> DataFrame:
    """One row per group, block of terms and number of occurrences, with the bits of its terms."""
    block = F.floor((F.col("position") - 1) / BLOCK)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), ((F.col("position") - 1) % BLOCK).cast("int"))
    levels = (counts.withColumn("block", block)
              .groupBy("lang", "source", "block", "n").agg(F.bit_or(bit).alias("bits")))
    joined = levels.join(shares, levels.lang.eqNullSafe(shares.lang) & levels.source.eqNullSafe(shares.source))
    return joined.select(levels.lang, levels.source, "block", "bits", _share(F.col("n")).alias("share"))


def _compare_blocks(table: pa.Table, top_terms: int) -> pa.Table:
    """Distances between all sources of a language over some blocks, and each one's own terms.

    Rows without bits list all groups with the share of a missing term; the
    group without a source name is the whole language.
    """
    lang = table.column("lang")[0].as_py()
    bits = table.column("bits").to_numpy()
    blocks = table.column("block").to_numpy()
    shares = table.column("share").to_numpy()
    listed = table.filter(pc.equal(table.column("bits"), 0)).sort_by([("source", "ascending")])
    names = listed.column("source").combine_chunks()
    missing = listed.column("share").to_numpy()
    # Nulls sort last: the language itself.
    groups = pc.index_in(table.column("source"), names).to_numpy()
    whole = len(names) - 1
    order = np.lexsort((groups, blocks))
    order = order[bits[order] != 0]
    starts = np.flatnonzero(np.r_[True, np.diff(blocks[order]) != 0]) if len(order) else []
    distance = np.zeros((whole, whole), np.int64)
    own: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for rows in np.split(order, starts[1:]) if len(order) else []:
        group, level, share = groups[rows], bits[rows].view(np.uint64), shares[rows]
        terms = np.bitwise_or.reduce(level[group == whole])
        held = np.zeros(whole + 1, np.uint64)
        np.bitwise_or.at(held, group, level)
        # A last bitmap per group holds the terms that it lacks.
        group = np.r_[group, np.arange(whole + 1)]
        sort = np.argsort(group, kind="stable")
        level, share, group = (np.r_[level, ~held & terms][sort], np.r_[share, missing][sort], group[sort])
        first = np.searchsorted(group, np.arange(whole + 2))
        sources = slice(0, first[whole])
        everywhere = slice(first[whole], first[whole + 1] - 1)
        for i in range(whole):
            mine = slice(first[i], first[i + 1])
            common = np.bitwise_count(level[mine, None] & level[None, sources]).astype(np.int64)
            apart = np.abs(share[mine, None] - share[None, sources])
            distance[i] += np.add.reduceat((common * apart).sum(axis=0), first[:whole])
            mine = slice(first[i], first[i + 1] - 1)
            cells = level[mine, None] & level[None, everywhere]
            more = share[mine, None] - share[None, everywhere]
            at = np.nonzero((cells != 0) & (more > 0))
            if len(at[0]):
                cell, bit = np.nonzero((cells[at][:, None] >> np.arange(BLOCK, dtype=np.uint64)) & np.uint64(1))
                own.append((np.full(len(cell), i), blocks[rows[0]] * BLOCK + bit + 1, more[at][cell]))
    a, b = np.nonzero(~np.eye(whole, dtype=bool))
    source, position, value = map(np.concatenate, zip(*own)) if own else (np.empty(0, np.int64),) * 3
    best = _largest(source, value, top_terms)
    source, position, value = source[best], position[best], value[best]
    return pa.table({
        "lang": pa.array([lang] * (len(a) + len(source)), pa.string()),
        "source": names.take(pa.array(np.r_[a, source].astype(np.int64))),
        "other": pa.chunked_array([names.take(pa.array(b)), pa.nulls(len(source), pa.string())]),
        "position": pa.chunked_array([pa.nulls(len(a), pa.int32()), pa.array(position.astype(np.int32))]),
        "value": np.r_[distance[a, b], value].astype(np.int64)})


def _largest(group: np.ndarray, value: np.ndarray, k: int) -> np.ndarray:
    """Rows of the ``k`` largest values of each group, and all that equal the last of them."""
    order = np.lexsort((-value, group))
    group, value = group[order], value[order]
    first = np.searchsorted(group, group)
    last = np.minimum(first + k, np.searchsorted(group, group, side="right")) - 1
    return order[value >= value[last]] if len(order) else order


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    ``docs`` has ``text``, ``lang`` and ``source``; a null in any counts as
    empty text.  Repeated rows count as often as they occur, other columns are
    not read, and an empty table gives no rows.  Terms in at least
    ``min_documents`` documents of a language are compared.

    Gives ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part
    ``pair`` the item is another source of the language and the value their
    distance (0 if the language has no common term).  In part ``term`` the item is a
    term that the source uses more than its language, and the value by how much;
    the ``top_terms`` highest are listed.  Ranks go by value, then by item.
    """
    spark = docs.sparkSession
    filled = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    path = f"{new_run_dir(spark, 'source_divergence')}/term_counts"
    term_counts(filled).write.parquet(path)
    counts = spark.read.parquet(path)
    common = (counts.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
              .filter(F.col("docs") >= min_documents))
    terms = number_rows(common.select("lang", "term", "n"), [F.col("lang"), F.col("n").desc(), F.col("term")])
    kept = counts.join(terms.select("lang", "term", "position"), ["lang", "term"]).select(
        "lang", "source", "position", "n")
    every = kept.unionByName(terms.select("lang", F.lit(None).cast("string").alias("source"), "position", "n"))

    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("total"))
    groups = filled.select("lang", "source").distinct()
    sums = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    shares = (groups.join(sums, ["lang", "source"], "left").join(languages.select("lang", "terms"), "lang", "left")
              .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"),
                      F.coalesce("terms", F.lit(0)).alias("terms"))
              .unionByName(languages.select("lang", F.lit(None).cast("string").alias("source"), "total", "terms"))
              .checkpoint())

    bitmaps = _bitmaps(every, shares.filter("terms > 0")).withColumn("task", F.floor(F.col("block") / BLOCKS_PER_TASK))
    tasks = bitmaps.filter("source IS NULL").select("lang", "task").distinct()
    listed = shares.filter("terms > 0").join(tasks, "lang").select(
        "lang", "source", F.lit(-1).cast("bigint").alias("block"), F.lit(0).cast("bigint").alias("bits"),
        _share(F.lit(0)).alias("share"), "task")

    def compare(table: pa.Table) -> pa.Table:
        return _compare_blocks(table, top_terms)

    found = bitmaps.unionByName(listed).groupBy("lang", "task").applyInArrow(compare, _FOUND_SCHEMA).checkpoint()

    plain = shares.filter("terms = 0 AND source IS NOT NULL").select("lang", "source")
    alike = plain.join(plain.withColumnRenamed("source", "other"), "lang").filter("source != other")
    pairs = (found.filter("other IS NOT NULL").select("lang", "source", "other", "value")
             .unionByName(alike.withColumn("value", F.lit(0).cast("bigint")))
             .groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value")))
    order = [F.col("value").desc(), F.col("item")]
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))
    own = (found.filter("other IS NULL").join(terms.select("position", F.col("term").alias("item")), "position")
           .select("lang", "source", "item", "value"))
    marked = top_k_per_group(own, ["lang", "source"], order, top_terms, salt_buckets=16)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (ranked.withColumn("part", F.lit("pair")).select(columns)
            .unionByName(marked.withColumn("part", F.lit("term")).select(columns)))


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far apart the sources of ``documents`` are within each language, and what marks them."""
    return source_divergence(read_table(spark, sf_dir, "documents"))
