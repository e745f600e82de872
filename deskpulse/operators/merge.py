"""Keyed upserts of report updates into the stored incident and daily tables.

A newer report replaces every non-key column of the stored row (even with
nulls, and even turning a closed incident back to backlog); keys absent from
the updates stay as stored and nothing is deleted.

Among several updates for one key the newest report wins, ties going to the
smallest path; inside one report a closed row beats a backlog row, then the
larger ``row_idx`` wins.  The winner is picked with ``min_by`` over that
ordering, an aggregate Spark combines map-side, so a code repeated across many
rows is reduced before the shuffle instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.config import CLOSED, DAILY_KEY, DAILY_TABLE_COLUMNS, INCIDENT_TABLE_COLUMNS
from deskpulse.functions import newest_report_key
from deskpulse.operators.joins import bounded_broadcast, broadcast_kept, keep
from deskpulse.sources.month_table import MonthTable

INCIDENT_VALUE_COLUMNS = tuple(c for c in INCIDENT_TABLE_COLUMNS if c != "incident_code")
DAILY_VALUE_COLUMNS = tuple(c for c in DAILY_TABLE_COLUMNS if c not in DAILY_KEY)


def incident_update_order() -> F.Column:
    """Ordering of fact rows for one code: newest report, smallest path, closed first, last row."""
    closed_first = F.when(F.col("backlog_indicator") == CLOSED, F.lit(0)).otherwise(F.lit(1))
    return newest_report_key(F.col("modified"), F.col("path"), closed_first, -F.col("row_idx"))


def winning_incident_updates(facts: DataFrame) -> DataFrame:
    """One update per ``incident_code`` from facts carrying ``path`` and ``modified``.

    Output: the incident table columns plus ``source_path``, ``source_modified`` and
    ``source_row``.
    """
    payload = F.struct(*INCIDENT_VALUE_COLUMNS, F.col("path").alias("source_path"),
                       F.col("modified").alias("source_modified"), F.col("row_idx").alias("source_row"))
    return (
        facts.groupBy("incident_code")
        .agg(F.min_by(payload, incident_update_order()).alias("w"))
        .select("incident_code", "w.*")
    )


def upsert_incident_table(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored incidents with each updated code replaced by its update and new codes added.

    A load usually touches far fewer codes than the table holds, so the
    updated codes are broadcast (after a size check) and the stored rows are
    filtered map-side; the table is shuffled only when the updates are too
    many to broadcast.  The updates are kept, since both the filter and the
    result need them.
    """
    new_rows = keep(updates.select(*INCIDENT_TABLE_COLUMNS))
    kept = store.select(*INCIDENT_TABLE_COLUMNS).join(
        bounded_broadcast(new_rows.select("incident_code")), "incident_code", "left_anti")
    return kept.unionByName(new_rows).select(*INCIDENT_TABLE_COLUMNS)


def incident_merge_actions(store: DataFrame, updates: DataFrame) -> DataFrame:
    """What the upsert does to each updated code: insert or update, and whether anything changed.

    Only the stored rows of updated codes are needed; they are picked map-side
    with a size-checked broadcast of the updated codes before the join.
    """
    touched = store.join(bounded_broadcast(updates.select("incident_code")), "incident_code",
                         "left_semi")
    old = touched.select(*[F.col(c).alias(f"old_{c}") if c != "incident_code" else F.col(c)
                           for c in INCIDENT_TABLE_COLUMNS])
    joined = updates.join(old, "incident_code", "left")
    exists = F.col("old_backlog_indicator").isNotNull()
    differs = [~F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in INCIDENT_VALUE_COLUMNS]
    any_difference = differs[0]
    for d in differs[1:]:
        any_difference = any_difference | d
    return joined.select(
        "incident_code",
        F.when(exists, F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        F.col("old_backlog_indicator").alias("old_indicator"),
        F.col("backlog_indicator").alias("new_indicator"),
        "source_path", "source_modified",
        (~exists | any_difference).alias("changed"),
    )


def winning_daily_updates(daily: DataFrame) -> DataFrame:
    """One row of counts per ``(clean_date, customer_company_group)``, from the newest report.

    Counts are never added across reports: a newer report's count replaces an
    older one.  Output: the daily table columns plus ``source_path`` and
    ``source_modified``.
    """
    payload = F.struct(*DAILY_VALUE_COLUMNS, F.col("path").alias("source_path"),
                       F.col("modified").alias("source_modified"))
    order = newest_report_key(F.col("modified"), F.col("path"))
    return (
        daily.groupBy(*DAILY_KEY)
        .agg(F.min_by(payload, order).alias("w"))
        .select(*DAILY_KEY, "w.*")
    )


def upsert_daily_table(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored daily counts with updated keys replaced and new keys added (keys compare exactly)."""
    new_rows = keep(updates.select(*DAILY_TABLE_COLUMNS))
    kept = store.select(*DAILY_TABLE_COLUMNS).join(
        bounded_broadcast(new_rows.select(*DAILY_KEY)), list(DAILY_KEY), "left_anti")
    return kept.unionByName(new_rows).select(*DAILY_TABLE_COLUMNS)


def keep_larger_daily(store: DataFrame, recounted: DataFrame) -> DataFrame:
    """Daily counts of both tables; a recounted day and group replaces the stored row only if its total is larger."""
    rows = (store.select(*DAILY_TABLE_COLUMNS, F.lit(0).alias("_recounted"))
            .unionByName(recounted.select(*DAILY_TABLE_COLUMNS, F.lit(1).alias("_recounted"))))
    order = F.struct(-F.col("total_raised"), F.col("_recounted"))
    return (rows.groupBy(*DAILY_KEY).agg(F.min_by(F.struct(*DAILY_VALUE_COLUMNS), order).alias("w"))
            .select(*DAILY_KEY, "w.*").select(*DAILY_TABLE_COLUMNS))


# --------------------------------------------------------------------------
# Upserts that write only the months they touch
# --------------------------------------------------------------------------

def stored_incident_rank() -> F.Column:
    """Place of a stored or new incident row among rows of its code; rows from before any report come last."""
    closed_first = F.when(F.col("backlog_indicator") == CLOSED, F.lit(0)).otherwise(F.lit(1))
    return F.struct(_newest_first(), F.col("source_path"), closed_first, -F.col("source_row"))


def stored_daily_rank() -> F.Column:
    """Place of a stored or new daily count among those of its day and group."""
    return F.struct(_newest_first(), F.col("source_path"))


def _newest_first() -> F.Column:
    return F.coalesce(-F.unix_micros("source_modified"), F.lit(2**63 - 1))


def upsert_newest(table: MonthTable, updates: DataFrame, key: tuple[str, ...], rank: F.Column,
                  key_has_month: bool = False) -> None:
    """Put each of ``updates`` (one per ``key``) into ``table``, unless the stored row ranks before it.

    ``rank`` orders the rows of one key, the best first.  An update wins a tie, so
    a load can be repeated, also after more of its report has arrived.  Only the
    months that an update enters or leaves are written.  To find the stored rows,
    the key columns are read in all months, or only in the updates' months if the
    key settles the month (``key_has_month``).  The touched months reach the
    driver, at most as many as the table has.
    """
    new = keep(updates.select(*table.columns))
    months = [r[0] for r in new.select(table.month).distinct().collect()] if key_has_month else None
    stored = (table.read(months).join(broadcast_kept(new, *key), list(key), "left_semi")
              .groupBy(*key).agg(F.min(rank).alias("_old_rank"), F.collect_set(table.month).alias("_old_months")))
    better = keep(new.withColumn("_rank", rank).join(stored, list(key), "left")
                  .where(F.col("_old_rank").isNull() | (F.col("_rank") <= F.col("_old_rank"))))
    entered = F.array_append(F.coalesce("_old_months", F.array()), F.col(table.month))
    touched = sorted(r[0] for r in better.select(F.explode(entered)).distinct().collect())
    rest = table.read(touched).join(broadcast_kept(better, *key), list(key), "left_anti")
    table.replace(rest.unionByName(better.select(*table.columns)), touched)
