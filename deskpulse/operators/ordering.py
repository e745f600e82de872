"""Row numbering and top-k selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.session import shared_dir


_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above these bits


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column following ``order`` (a total order) over the whole DataFrame.

    The rows are sorted with Spark's range-partitioned sort, so no task holds
    more than its range.  ``monotonically_increasing_id`` then tags each row
    with its partition and its place in the partition; the rows per
    partition (one number per partition) give each partition's offset, and
    the position is that offset plus the row's place.  The tagged rows are
    checkpointed to the shared folder, so both passes see the same partitions
    whatever happens to caches and executors.
    """
    shared_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()).checkpoint()
    partition = F.shiftright(F.col("_row_id"), _ROW_BITS)
    counts = sorted((r["p"], r["n"]) for r in tagged.groupBy(partition.alias("p")).agg(
        F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for part, rows in counts:
        offsets += [F.lit(part), F.lit(running)]
        running += rows
    offset = F.element_at(F.create_map(*offsets), partition) if offsets else F.lit(0)
    place = F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return tagged.withColumn(name, (offset + place + 1).cast("int")).drop("_row_id")


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank", salt_buckets: int = 256, salt_of: Column | None = None) -> DataFrame:
    """Best ``k`` rows of every group by ``order``, numbered 1..k in ``name``.

    Selection runs in two rounds so that a group holding a large share of the
    rows is not ranked in one task: first each group is split into
    ``salt_buckets`` slices (by a hash of ``salt_of``, default all columns) and
    only each slice's best ``k`` survive; then the survivors, at most
    ``k * salt_buckets`` per group, are ranked per group.  The result is exact
    because a group's best ``k`` rows are among its slices' best ``k``.
    ``order`` must be a total order for the numbering to be unique.
    """
    salt_src = salt_of if salt_of is not None else F.hash(*df.columns)
    salted = df.withColumn("_slice", F.pmod(salt_src, F.lit(salt_buckets)))
    first = Window.partitionBy(*group, "_slice").orderBy(*order)
    survivors = (
        salted.withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_r", "_slice")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        survivors.withColumn(name, F.row_number().over(final).cast("int"))
        .where(F.col(name) <= k)
    )
