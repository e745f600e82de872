"""Document fingerprints from closed syncmers, in DataFrame functions only.

A text is read as windows of four consecutive units.  A window is an anchor if
its smallest unit hash is at either edge, which depends on the window alone:
equal passages have equal anchors wherever they stand, so two texts match at
the anchors they share, and an edit moves none beyond its own surroundings.
Units are words; short texts and those with few spaces, as in Chinese or Thai,
also have anchors over three-letter units.  All anchors are given with their
places, which shows where texts match; the fingerprint keeps the smallest hashes
of each kind, to estimate how much they match.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.sources.tables import read_table

# Anchors kept per kind, and the bits of each (written as hexadecimal digits).
SKETCH_ANCHORS = 64
ANCHOR_BITS = 40
# Up to this length, or with more characters per word, a text also has anchors over letters.
SHORT_CHARS = 600
WORD_CHARS = 12
# Rows per range when each document is set beside the next one.
RANGE_ROWS = 2000
MAX_RANGES = 4096


def _anchors(units: Column) -> Column:
    """For each window of a materialized array of unit hashes, its hash if it is an anchor, else null."""
    mask = F.lit((1 << ANCHOR_BITS) - 1)

    def anchor(i: Column) -> Column:
        a, b, c, d = (F.get(units, i + F.lit(step)) for step in range(4))
        return F.when(F.least(a, d) <= F.least(b, c), F.xxhash64(a, b, c, d).bitwiseAND(mask))

    return F.when(F.size(units) >= 4, F.transform(F.sequence(F.lit(0), F.size(units) - 4), anchor)).when(
        units.isNotNull(), F.array().cast("array<bigint>"))


def _sketch(anchors: Column, text: Column) -> Column:
    """Smallest anchor hashes; the text's own hash if it has none."""
    found = F.array_distinct(F.array_compact(anchors))
    found = F.when(F.size(found) > 0, found).otherwise(F.array(F.xxhash64(text).bitwiseAND(F.lit((1 << ANCHOR_BITS) - 1))))
    smallest = F.slice(F.sort_array(found), 1, SKETCH_ANCHORS)
    return F.array_join(F.transform(smallest, lambda h: F.lpad(F.lower(F.hex(h)), ANCHOR_BITS // 4, "0")), ".")


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as column ``name``, and all its anchors.

    The fingerprint's form is the word anchors, a bar, and the letter anchors
    (none for a long text of words).  A null text counts as empty; equal texts
    have equal fingerprints.  The columns ``{name}_words`` and ``{name}_letters``
    (null for a long text of words) hold an entry for every place: the hash of
    the anchor that starts at this word or letter, or null.  Words are what
    stands between two white-space characters, so some may be empty.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    words, chars, letters = (f"{name}_{kind}" for kind in ("words", "chars", "letters"))
    spaced = F.translate(value, "\t\n\v\f\r", "     ")
    n_words = F.size(F.array_remove(F.col(words), F.xxhash64(F.lit(""))))
    lettered = (F.char_length(value) <= SHORT_CHARS) | (F.char_length(value) > WORD_CHARS * n_words)
    starts = F.sequence(F.lit(0), F.greatest(F.size(chars) - 3, F.lit(0)))
    return (docs.withColumn(words, F.transform(F.split(spaced, " "), lambda w: F.xxhash64(w)))
            .withColumn(chars, F.when(lettered, F.split(value, "")))
            .withColumn(letters, F.when(F.col(chars).isNotNull(), F.transform(
                starts, lambda i: F.xxhash64(*(F.get(F.col(chars), i + F.lit(step)) for step in range(3))))))
            .drop(chars).withColumns({words: _anchors(F.col(words)), letters: _anchors(F.col(letters))})
            .withColumn(name, F.concat(_sketch(F.col(words), value), F.lit("|"), F.when(F.col(letters).isNull(), "")
                                       .otherwise(_sketch(F.col(letters), value)))))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of anchors that two fingerprints have in common, from 0 to 1 (equal ones: 1)."""

    def common(part: int) -> Column:
        a, b = (F.split(F.split_part(x, F.lit("|"), F.lit(part)), "\\.") for x in (one, other))
        smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH_ANCHORS)
        both = F.size(F.array_intersect(smallest, F.array_intersect(a, b))) / F.size(smallest)
        return 2 * both / (1 + both)

    lettered = ~one.endswith("|") & ~other.endswith("|")
    return F.greatest(common(1), F.when(lettered, common(2)).otherwise(0.0))


def _range_of(key: Column, bounds: list[int]) -> Column:
    """Number of ``bounds`` below ``key``, by a two-level search through literals."""
    width = max(1, math.isqrt(len(bounds)))
    groups = [bounds[i:i + width] for i in range(0, len(bounds), width)]
    if not groups:
        return F.lit(0)

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda x: x < key))

    group = below(F.array(*(F.lit(g[-1]) for g in groups)))
    inside = F.get(F.array(*(F.array(*map(F.lit, g)) for g in groups)), group)
    return group * width + F.coalesce(below(inside), F.lit(0))


def beside_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``text``, ``fingerprint`` with all anchors, and the next row's text and fingerprint by descending key.

    After the last row comes the first.  Rows with an equal key follow each
    other by text, null keys come last, and the only row of a table is its own
    next one.  Rows are dealt into key ranges; each range also gets the first
    row of the following one, so no task sorts more than its range.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    total = rows.count()
    parts = min(MAX_RANGES, math.ceil(total / RANGE_ROWS))
    bounds = sorted(set(rows.approxQuantile("key", [i / parts for i in range(1, parts)], 1 / (4 * parts)))) \
        if parts > 1 else []
    rows = rows.withColumn("range", F.when(F.col("key").isNull(), 0)
                           .otherwise(_range_of(F.col("key"), [int(b) for b in bounds])))
    # One number per range, at most MAX_RANGES.
    tops = sorted((r.range, r.top) for r in rows.groupBy("range").agg(F.max("key").alias("top")).collect())
    moves = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    heads = docs.sparkSession.createDataFrame(moves, "top bigint, target int")
    first = Window.partitionBy("target").orderBy(F.desc("text"))
    guests = (rows.join(F.broadcast(heads), F.col("key").eqNullSafe(F.col("top")))
              .withColumn("place", F.row_number().over(first)).filter("place = 1")
              .select("key", "text", F.col("target").alias("range"), F.lit(True).alias("guest")))
    dealt = rows.withColumn("guest", F.lit(False)).unionByName(guests).repartition("range")
    ahead = Window.partitionBy("range").orderBy("guest", F.desc_nulls_last("key"), F.desc("text"))
    return (with_fingerprint(dealt, "text", "fingerprint")
            .withColumns({"next_text": F.lead("text").over(ahead), "next_fingerprint": F.lead("fingerprint").over(ahead)})
            .filter(~F.col("guest")).drop("guest", "range").withColumnRenamed("key", key))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints and anchors of every document and its edited text, whose last third is the next document's beginning."""
    pairs = beside_next(read_table(spark, sf_dir, "documents"))
    n_chars = F.char_length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = (pairs.withColumn("n_chars", n_chars.cast("bigint"))
              .withColumn("edited", F.concat(F.substring("text", F.lit(1), n_chars - third),
                                             F.substring("next_text", F.lit(1), third))))
    marked = with_fingerprint(edited, "edited", "edited_fingerprint")
    return marked.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "fingerprint_words", "fingerprint_letters", "edited_fingerprint_words",
        "edited_fingerprint_letters",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
