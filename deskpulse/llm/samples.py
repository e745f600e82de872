"""Bounded samples of labelled rows for fitting classifiers, and the held-out rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.joins import bounded_broadcast

# One document in four is held out: its crc32, taken of the id as text, leaves this remainder.
FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(key: str | Column = "doc_id") -> Column:
    """Whether a document is kept out of training (false for a null key)."""
    fold = F.crc32(F.col(key).cast("string")) if isinstance(key, str) else F.crc32(key.cast("string"))
    return F.coalesce(fold % FOLDS == HELD_OUT_FOLD, F.lit(False))


def bounded_sample(rows: DataFrame, limit: int, by: str | None = None, key: str = "doc_id") -> DataFrame:
    """About ``limit`` rows (of each value of ``by``), chosen by a hash of ``key``; all if there are fewer.

    Costs one grouped count over ``by``.  The counts are broadcast where their
    number allows it, so rows are filtered where they are and a hot value doesn't
    gather in one task.
    """
    share = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) / 1_000_000
    if by is None:
        return rows.filter(share * max(rows.count(), 1) < limit)
    counts = rows.groupBy(F.col(by).alias("sample_group")).agg(F.count("*").alias("sample_count"))
    return (rows.join(bounded_broadcast(counts), F.col(by) == F.col("sample_group"))
            .filter(share * F.col("sample_count") < limit).drop("sample_group", "sample_count"))
