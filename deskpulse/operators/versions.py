"""Every state an incident has had, load by load.

The upsert keeps only the newest state of an incident.  Here each report's state
becomes a version with the time it held, so that a figure shown in the past can be
worked out again, and its later changes traced to the reports that caused them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.config import CLOSED, INCIDENT_TABLE_COLUMNS
from deskpulse.operators.merge import INCIDENT_VALUE_COLUMNS

VERSION_COLUMNS = ("incident_code", "version", "valid_from", "valid_to", *INCIDENT_VALUE_COLUMNS)


def report_states(facts: DataFrame) -> DataFrame:
    """One state per incident and report, from facts with ``modified``: closed rows win, then the last one."""
    closed_first = F.when(F.col("backlog_indicator") == CLOSED, F.lit(0)).otherwise(F.lit(1))
    return (facts.groupBy("incident_code", "path", "modified")
            .agg(F.min_by(F.struct(*INCIDENT_VALUE_COLUMNS), F.struct(closed_first, -F.col("row_idx"))).alias("state")))


def incident_versions(store: DataFrame, facts: DataFrame) -> DataFrame:
    """Numbered versions of every incident, with the ``path`` of the report that brought each.

    The stored row comes first, without a start.  Reports follow by time, ties by
    path descending, since the smallest path wins a tie.  A state equal to the
    one before it starts no version.  An incident has at most one state per
    report, so its chain is short however many rows name it.
    """
    first = store.select("incident_code", F.lit(None).cast("string").alias("path"),
                         F.lit(None).cast("timestamp").alias("modified"),
                         F.struct(*INCIDENT_VALUE_COLUMNS).alias("state"))
    states = first.unionByName(report_states(facts))
    chain = Window.partitionBy("incident_code").orderBy(F.col("modified").asc_nulls_first(), F.col("path").desc())
    changed = states.withColumns({
        "place": F.row_number().over(chain),
        "before": F.lag("state").over(chain),
    }).where((F.col("place") == 1) | ~F.col("state").eqNullSafe(F.col("before")))
    order = Window.partitionBy("incident_code").orderBy("place")
    return changed.select(
        "incident_code", F.row_number().over(order).cast("int").alias("version"),
        F.col("modified").alias("valid_from"), F.lead("modified").over(order).alias("valid_to"), "state.*", "path")


def incidents_as_of(versions: DataFrame, time: dt.datetime) -> DataFrame:
    """The incident table as it stood at ``time``, after the loads of that moment."""
    at = F.lit(time)
    held = ((F.col("valid_from").isNull() | (F.col("valid_from") <= at))
            & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    # Of reports with the same time only the last version holds.
    return versions.where(held).select(*INCIDENT_TABLE_COLUMNS)


def sla_restatements(versions: DataFrame) -> DataFrame:
    """Every report that changed a month's closed or met incidents, with the counts before and after it.

    A version takes its incident out of the month and priority where the one
    before counted it and puts it where it counts now.  The differences are
    summed per report first, so only totals are put in order.
    """
    chain = Window.partitionBy("incident_code").orderBy("version")
    place = F.when((F.col("backlog_indicator") == CLOSED) & F.col("month_year_closed").isNotNull(),
                   F.struct("month_year_closed", "priority", F.coalesce("sla_met", F.lit(False)).cast("int").alias("met")))
    moved = versions.select("path", F.col("valid_from").alias("modified"), place.alias("now"),
                            F.lag(place).over(chain).alias("was"))
    steps = moved.select("path", "modified", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("now").alias("at")),
        F.struct(F.lit(-1).alias("sign"), F.col("was").alias("at")))).alias("s")).where("s.at IS NOT NULL")
    sums = steps.groupBy("path", "modified", "s.at.month_year_closed", "s.at.priority").agg(
        F.sum("s.sign").alias("closed"), F.sum(F.col("s.sign") * F.col("s.at.met")).alias("met"))
    loads = Window.partitionBy("month_year_closed", "priority").orderBy(
        F.col("modified").asc_nulls_first(), F.col("path").desc())
    after = {f"{c}_after": F.sum(c).over(loads) for c in ("closed", "met")}
    return (sums.withColumns(after)
            .where(F.col("path").isNotNull() & ((F.col("closed") != 0) | (F.col("met") != 0)))
            .select("path", "modified", "month_year_closed", "priority",
                    (F.col("closed_after") - F.col("closed")).alias("closed_before"), "closed_after",
                    (F.col("met_after") - F.col("met")).alias("met_before"), "met_after"))
