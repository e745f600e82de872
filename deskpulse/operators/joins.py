"""Join helpers that keep dimension joins map-side when, and only when, that is safe."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows and estimated bytes a dimension may have to be broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
BROADCAST_ROWS_CONF = "deskpulse.broadcast.maxRows"
BROADCAST_BYTES_CONF = "deskpulse.broadcast.maxBytes"

# What tells the rows of decoded reports apart.
ROW_KEY = ("path", "sheet", "row_idx")

# Bytes per value when estimating a row's width from its schema (variable-size
# types are assumed).
_WIDTHS = {
    "boolean": 1, "byte": 1, "short": 2, "integer": 4, "date": 4, "float": 4,
    "long": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8, "decimal": 16,
    "string": 48, "binary": 64, "array": 128, "map": 128, "struct": 64,
}


# DataFrames this library persisted for reuse within a job, released by release_persisted().
_PERSISTED: list[DataFrame] = []


def keep(df: DataFrame) -> DataFrame:
    """Persist ``df`` for reuse within the current job and remember it for release."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    _PERSISTED.append(df)
    return df


def release_persisted(kept_before: int = 0) -> None:
    """Unpersist what :func:`keep` persisted, but for the ``kept_before`` oldest of them."""
    while len(_PERSISTED) > kept_before:
        _PERSISTED.pop().unpersist(blocking=False)


@contextmanager
def persisted_scope():
    """Release what jobs persisted inside the ``with`` block when it ends.

    Jobs that return lazy DataFrames keep their small shared intermediates
    (sheet index, file status, size-checked dimensions) in memory so that
    using the result does not recompute them; a long-running application
    wraps each use in this scope, which leaves what was kept before it::

        with persisted_scope():
            rows = reports.file_load_summary(spark, tables).collect()
    """
    kept_before = len(_PERSISTED)
    try:
        yield
    finally:
        release_persisted(kept_before)


def estimated_row_bytes(df: DataFrame) -> int:
    """Rough width of one row from its schema (fixed-size types exact, others assumed)."""
    width = 16
    for field in df.schema.fields:
        name = field.dataType.typeName()
        width += _WIDTHS.get(name, 8)
    return width


def broadcast_limit(df: DataFrame) -> int:
    """Most rows of ``df`` to broadcast: the row cap, lowered so the estimated bytes fit too."""
    conf = df.sparkSession.conf
    rows = int(conf.get(BROADCAST_ROWS_CONF, None) or DEFAULT_BROADCAST_ROWS)
    max_bytes = int(conf.get(BROADCAST_BYTES_CONF, None) or DEFAULT_BROADCAST_BYTES)
    return max(1, min(rows, max_bytes // estimated_row_bytes(df)))


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` as it is.

    The count runs on a persisted copy, so the rows are computed once for both
    the check and the join; each task counts its own rows.  Above the limit the
    copy is given up and the join stays a shuffle join, where adaptive
    execution splits skewed partitions.
    """
    limit = broadcast_limit(df) if max_rows is None else max_rows
    copy = keep(df)
    if copy.count() <= limit:
        return F.broadcast(copy)
    _PERSISTED.remove(copy)
    copy.unpersist()
    return df


def broadcast_kept(kept: DataFrame, *columns: str) -> DataFrame:
    """The ``columns`` of rows that :func:`keep` holds, broadcast within the limits of :func:`bounded_broadcast`.

    No second copy is stored to count them.
    """
    wanted = kept.select(*columns)
    return F.broadcast(wanted) if kept.count() <= broadcast_limit(wanted) else wanted


def spread_if_undersplit(df: DataFrame, source: DataFrame, key: tuple[str, ...] = ROW_KEY) -> DataFrame:
    """Spread ``df`` over the cluster's cores when its input ``source`` is read in fewer splits.

    A table stored as one or two large row groups is scanned by as many
    tasks, and the per-row parsing that follows would run in them alone.  In
    that case the rows are rebalanced on their unique ``key``, which spreads
    even a single large file evenly over the cores and is deterministic on
    retry without a pre-sort.  Adaptive execution sizes the partitions, so more
    rows make more tasks, not larger ones.  A table already read in at least
    that many splits (the usual case for large inputs) is left as it is, with
    no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if source.rdd.getNumPartitions() >= cores:
        return df
    return df.hint("rebalance", *key)
