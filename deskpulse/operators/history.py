"""Analytics over the whole stored history of incidents and daily counts.

These are plain grouped aggregations (partial aggregation before the shuffle);
windows only run over already-aggregated results, partitioned by a dimension.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.config import (
    BACKLOG,
    CANDIDATE_SLA_POLICY_HOURS,
    CLOSED,
    NO_DEPARTMENT,
)
from deskpulse.functions.timestamps import wallclock
from deskpulse.functions import (
    floored_days_between,
    floored_hours_between,
    month_start,
    priority_label,
    rounded_mean,
    rounded_percent,
    sla_threshold,
    top_unit,
)
from deskpulse.operators.dashboard import department_name_or_default
from deskpulse.operators.ordering import top_k_per_group


def _closed(incidents: DataFrame) -> DataFrame:
    return incidents.where(F.col("backlog_indicator") == CLOSED)


def monthly_sla_by_group(incidents: DataFrame) -> DataFrame:
    """SLA compliance per closing month, customer group and priority (English label)."""
    rows = _closed(incidents).where(F.col("month_year_closed").isNotNull())
    grouped = rows.groupBy(
        "month_year_closed", "customer_company_group",
        priority_label(F.col("priority")).alias("priority"),
    ).agg(
        F.count_distinct("incident_code").alias("closed_incidents"),
        F.count_if(F.col("sla_met")).alias("met"),
        F.count_if(~F.col("sla_met")).alias("missed"),
    )
    return grouped.withColumn(
        "met_pct", rounded_percent(F.col("met"), F.col("closed_incidents"), 4))


def backlog_at_month_end(incidents: DataFrame) -> DataFrame:
    """Open incidents at each month end by priority, from creation and resolution times.

    An incident is open at the end of month M when it was created before the
    next month starts and is still in backlog or was resolved on or after
    that instant.  Each incident is expanded into the months it stays open (at
    most the span of the table), then counted with a grouped aggregate.
    """
    bounds = incidents.agg(F.min("month_year_opened").alias("lo"),
                           F.max("month_year_opened").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return incidents.sparkSession.createDataFrame(
            [], "month date, priority string, open_incidents bigint, oldest_open timestamp_ntz")
    lo, hi = F.lit(bounds["lo"]), F.lit(bounds["hi"])
    first_open = month_start(F.col("creation_tstamp"))
    is_backlog = F.col("backlog_indicator") == BACKLOG
    # Last month whose end comes at or before the resolution instant.
    last_open = F.when(is_backlog, hi).otherwise(
        F.add_months(month_start(F.col("resolution_tstamp")), -1))
    first = F.greatest(first_open, lo)
    last = F.least(last_open, hi)
    open_rows = (
        incidents.where(is_backlog | F.col("resolution_tstamp").isNotNull())
        .select("incident_code", "priority", "creation_tstamp",
                first.alias("_first"), last.alias("_last"))
        .where(F.col("_first") <= F.col("_last"))
        .select("incident_code", "priority", "creation_tstamp",
                F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    )
    return open_rows.groupBy("month", "priority").agg(
        F.count_distinct("incident_code").alias("open_incidents"),
        F.min("creation_tstamp").alias("oldest_open"),
    )


AGE_BANDS = (("0-7", 7), ("8-30", 30), ("31-90", 90), ("91-365", 365))


def backlog_aging(incidents: DataFrame, as_of: _dt.datetime = _dt.datetime(2021, 1, 1)) -> DataFrame:
    """Backlog rows by priority and age band (whole days before ``as_of``)."""
    age = floored_days_between(F.col("creation_tstamp"), wallclock(as_of))
    band = None
    for label, upper in AGE_BANDS:
        band = (F.when if band is None else band.when)(age <= upper, F.lit(label))
    band = band.otherwise(F.lit("366+"))
    counts = (
        incidents.where(F.col("backlog_indicator") == BACKLOG)
        .groupBy("priority", band.alias("band"))
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    per_priority = F.sum("incidents").over(Window.partitionBy("priority"))
    return counts.withColumn("pct_of_priority", rounded_percent(F.col("incidents"), per_priority, 2))


def sla_breaches(incidents: DataFrame) -> DataFrame:
    """Closed incidents that missed their SLA, with the hours over the threshold."""
    return _closed(incidents).where(F.col("sla_met") == F.lit(False)).select(
        "incident_code", "customer_company_group", "priority", "department_name",
        "time_to_resolution", "sla_threshold",
        (F.col("time_to_resolution") - F.col("sla_threshold")).cast("bigint").alias("hours_over"),
        "month_year_closed",
    )


def worst_breaches(breaches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest breaches per priority by hours over, ties by code."""
    top = top_k_per_group(
        breaches.select("priority", "incident_code", "hours_over", "customer_company_group"),
        ["priority"], [F.col("hours_over").desc(), F.col("incident_code").asc()], k,
        salt_of=F.xxhash64("incident_code"))
    return top.select("priority", "rank", "incident_code", "hours_over", "customer_company_group")


def raised_closed_flow(incidents: DataFrame) -> DataFrame:
    """Incidents opened and closed per month and customer group, and the net change."""
    opened = incidents.select(
        F.col("month_year_opened").alias("month"), "customer_company_group",
        F.lit(1).alias("o"), F.lit(0).alias("c"))
    # Any row's closing month is a month of the flow; only closed rows count as closed.
    is_closed = (F.col("backlog_indicator") == CLOSED).cast("int")
    closed = incidents.where(F.col("month_year_closed").isNotNull()).select(
        F.col("month_year_closed").alias("month"), "customer_company_group",
        F.lit(0).alias("o"), is_closed.alias("c"))
    flow = opened.unionByName(closed).groupBy("month", "customer_company_group").agg(
        F.sum("o").cast("bigint").alias("opened"), F.sum("c").cast("bigint").alias("closed"))
    return flow.withColumn("net", F.col("opened") - F.col("closed"))


def mttr_trend(incidents: DataFrame) -> DataFrame:
    """Monthly mean and largest hours to resolve per priority."""
    rows = _closed(incidents).where(F.col("time_to_resolution").isNotNull())
    grouped = rows.groupBy("month_year_closed", "priority").agg(
        F.count(F.lit(1)).alias("closed_incidents"),
        F.sum("time_to_resolution").alias("_hours"),
        F.max("time_to_resolution").alias("max_hours"),
    )
    return grouped.select(
        "month_year_closed", "priority", "closed_incidents",
        rounded_mean(F.col("_hours"), F.col("closed_incidents"), 2).alias("mttr"), "max_hours")


def _share_within(df: DataFrame, keys: list[str], within: list[str], count_name: str,
                  pct_name: str) -> DataFrame:
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    whole = F.sum(count_name).over(Window.partitionBy(*within))
    return counts.withColumn(pct_name, rounded_percent(F.col(count_name), whole, 2))


def priority_mix_by_group(incidents: DataFrame) -> DataFrame:
    """Share of each priority within each customer group's stored incidents."""
    return _share_within(incidents, ["customer_company_group", "priority"],
                         ["customer_company_group"], "incidents", "pct")


def department_rollup(incidents: DataFrame) -> DataFrame:
    """Incidents opened and SLA breaches per month and top-level department unit."""
    return incidents.groupBy(
        "month_year_opened", top_unit(F.col("department_name"), NO_DEPARTMENT).alias("top_unit"),
    ).agg(F.count(F.lit(1)).alias("incidents"),
          F.count_if(F.col("sla_met") == F.lit(False)).alias("breached"))


def sla_by_department(incidents: DataFrame) -> DataFrame:
    """SLA compliance per department and priority over closed incidents with an outcome."""
    rows = _closed(incidents).where(F.col("sla_met").isNotNull())
    grouped = rows.groupBy(department_name_or_default().alias("name"), "priority").agg(
        F.count(F.lit(1)).alias("closed_incidents"), F.count_if(F.col("sla_met")).alias("met"))
    return grouped.withColumn("met_pct", rounded_percent(F.col("met"), F.col("closed_incidents"), 4))


def raised_heatmap(incidents: DataFrame) -> DataFrame:
    """Incidents by weekday (1 = Monday) and hour of creation, per priority."""
    return incidents.groupBy(
        (F.weekday("creation_tstamp") + 1).cast("int").alias("weekday"),
        F.hour("creation_tstamp").cast("int").alias("hour"),
        "priority",
    ).agg(F.count(F.lit(1)).alias("incidents"))


def cause_by_department(incidents: DataFrame) -> DataFrame:
    """Share of each cause within each department's stored incidents."""
    rows = incidents.select(department_name_or_default().alias("name"),
                            F.col("inc_type").alias("cause"))
    return _share_within(rows, ["name", "cause"], ["name"], "incidents", "pct_of_department")


def group_name_variants(incidents: DataFrame, daily: DataFrame) -> DataFrame:
    """Group names stored under several spellings differing only in case or outer spaces."""
    values = (
        incidents.select(F.col("customer_company_group").alias("variant"),
                         F.lit(1).alias("s"), F.lit(0).alias("d"))
        .unionByName(daily.select(F.col("customer_company_group").alias("variant"),
                                  F.lit(0).alias("s"), F.lit(1).alias("d")))
        .where(F.col("variant").isNotNull())
        .groupBy("variant")
        .agg(F.sum("s").cast("bigint").alias("store_rows"),
             F.sum("d").cast("bigint").alias("daily_rows"))
    )
    normalized = F.lower(F.regexp_replace("variant", r"(?U)^\s+|\s+$", ""))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return (
        values.withColumn("normalized", normalized)
        .withColumn("_n", spellings)
        .where(F.col("_n") >= 2)
        .select("normalized", "variant", "store_rows", "daily_rows")
    )


def store_reconciliation(incidents: DataFrame, daily: DataFrame) -> DataFrame:
    """Raised counts of the daily table against incidents opened, per month and group."""
    raised = daily.select(F.col("month_year").alias("month"), "customer_company_group",
                          F.col("total_raised").alias("r"), F.lit(0).alias("o"))
    opened = incidents.select(F.col("month_year_opened").alias("month"), "customer_company_group",
                              F.lit(0).cast("bigint").alias("r"), F.lit(1).alias("o"))
    both = (
        raised.unionByName(opened)
        .where(F.col("customer_company_group").isNotNull())
        .groupBy("month", "customer_company_group")
        .agg(F.sum("r").cast("bigint").alias("daily_raised"),
             F.sum("o").cast("bigint").alias("store_opened"))
    )
    return both.withColumn("diff", F.col("daily_raised") - F.col("store_opened"))


def sla_policy_whatif(incidents: DataFrame,
                      candidate: Mapping[str, int] = CANDIDATE_SLA_POLICY_HOURS) -> DataFrame:
    """Compliance per closing month and priority under the current and a candidate policy."""
    rows = _closed(incidents).where(F.col("time_to_resolution").isNotNull())
    hours = F.col("time_to_resolution")
    grouped = rows.groupBy("month_year_closed", "priority").agg(
        F.count(F.lit(1)).alias("closed_incidents"),
        F.count_if(hours <= F.col("sla_threshold")).alias("met_now"),
        F.count_if(hours <= sla_threshold(F.col("priority"), candidate)).alias("met_candidate"),
    )
    return grouped.withColumns({
        "pct_now": rounded_percent(F.col("met_now"), F.col("closed_incidents"), 4),
        "pct_candidate": rounded_percent(F.col("met_candidate"), F.col("closed_incidents"), 4),
    })


def current_backlog(incidents: DataFrame, as_of: _dt.datetime = _dt.datetime(2024, 1, 1)) -> DataFrame:
    """Incidents still in backlog, hours open at ``as_of`` and whether they exceed the SLA."""
    hours_open = floored_hours_between(F.col("creation_tstamp"), wallclock(as_of))
    return incidents.where(F.col("backlog_indicator") == BACKLOG).select(
        "incident_code", "customer_company_group", "priority", "department_name",
        "creation_tstamp", hours_open.alias("hours_open"), "sla_threshold",
        (hours_open > F.col("sla_threshold")).alias("over_sla"),
    )


def resolution_curve(incidents: DataFrame, as_of: _dt.datetime = _dt.datetime(2024, 1, 1)) -> DataFrame:
    """Estimated share of each priority's incidents still open after so many hours (Kaplan-Meier).

    One row per priority and hours at which incidents were resolved.  Incidents
    in backlog count as open for their hours until ``as_of``, so slow ones are
    not left out as they are from a mean over closed incidents.  Closed
    incidents without a resolution time don't count; negative hours count as 0.
    The windows run over one row per priority and distinct hours.
    """
    resolved = _closed(incidents).where(F.col("time_to_resolution").isNotNull()).select(
        "priority", F.col("time_to_resolution").alias("hours"), F.lit(1).alias("resolved"))
    still_open = current_backlog(incidents, as_of).select(
        "priority", F.col("hours_open").alias("hours"), F.lit(0).alias("resolved"))
    per_hours = (resolved.unionByName(still_open)
                 .groupBy("priority", F.greatest("hours", F.lit(0)).cast("bigint").alias("hours"))
                 .agg(F.sum("resolved").alias("resolved"), F.count(F.lit(1)).alias("incidents")))
    by_hours = Window.partitionBy("priority").orderBy("hours")
    later = by_hours.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    until = by_hours.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_hours.withColumn("at_risk", F.sum("incidents").over(later))
            .withColumn("share_open", F.product(1 - F.col("resolved") / F.col("at_risk")).over(until))
            .where(F.col("resolved") > 0)
            .select("priority", "hours", "resolved", "at_risk", "share_open"))


def resolution_hours_quantiles(incidents: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hours to resolve per priority.

    ``percentile_approx`` keeps a mergeable sketch per priority, so a dominant
    priority is summarised map-side; rank error is at most ``1/accuracy`` of n.
    """
    rows = _closed(incidents).where(F.col("time_to_resolution").isNotNull())
    q = F.percentile_approx("time_to_resolution", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("priority").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "priority", "n", F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"), F.col("_q")[2].cast("bigint").alias("p99"))


def export_incident_table(incidents: DataFrame) -> DataFrame:
    """Incident table with dates as ``yyyy-MM-dd`` and times as ``yyyy-MM-dd HH:mm:ss`` text."""
    from deskpulse.config import INCIDENT_TABLE_COLUMNS
    from deskpulse.functions.timestamps import iso_date_text, iso_timestamp_text

    dates = {"clean_date", "month_year_opened", "month_year_closed"}
    times = {"creation_tstamp", "resolution_tstamp"}
    return incidents.select(*[
        iso_date_text(F.col(c)).alias(c) if c in dates
        else iso_timestamp_text(F.col(c)).alias(c) if c in times
        else F.col(c)
        for c in INCIDENT_TABLE_COLUMNS
    ])


def department_mttr(incidents: DataFrame) -> DataFrame:
    """Mean and largest hours to resolve per department and priority over closed incidents.

    Shows which departments wait longest for a fix; a missing department is
    ``No Department Specified``.  Means are rounded to 2 decimals half away
    from zero.
    """
    rows = _closed(incidents).where(F.col("time_to_resolution").isNotNull())
    grouped = rows.groupBy(department_name_or_default().alias("name"), "priority").agg(
        F.count(F.lit(1)).alias("closed_incidents"),
        F.sum("time_to_resolution").alias("_hours"),
        F.max("time_to_resolution").alias("max_hours"),
    )
    return grouped.select("name", "priority", "closed_incidents",
                          rounded_mean(F.col("_hours"), F.col("closed_incidents"), 2).alias("mttr"),
                          "max_hours")
