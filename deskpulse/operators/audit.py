"""Audits of the uploaded reports: how incidents move between reports and sheets,
duplicates, late rows, count revisions and unknown department codes.

Inputs are the report data rows (non-blank rows under the header of valid
reports, with the report's ``modified``), the typed facts and the per-report
daily counts.  Per-key questions are answered with grouped aggregates; where a
result needs a per-key value first (e.g. when an incident was last closed), the
rows are reduced to one per key and report before any window is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.config import BACKLOG, BACKLOG_SHEET, CLOSED, CLOSED_SHEET, RAISED_SHEET
from deskpulse.functions import cleaned_cell, month_start, newest_report_key, parse_day_first_timestamp
from deskpulse.operators.joins import bounded_broadcast


def incident_lifecycle(data_rows: DataFrame) -> DataFrame:
    """Per code: rows on each sheet, reports listing it, first and last report time."""
    rows = data_rows.select("path", "modified", "sheet",
                            cleaned_cell("cells", 1).alias("incident_code")).where(
        F.col("incident_code").isNotNull())
    return rows.groupBy("incident_code").agg(
        F.count_if(F.col("sheet") == RAISED_SHEET).alias("raised_rows"),
        F.count_if(F.col("sheet") == BACKLOG_SHEET).alias("backlog_rows"),
        F.count_if(F.col("sheet") == CLOSED_SHEET).alias("closed_rows"),
        F.count_distinct("path").alias("reports"),
        F.min("modified").alias("first_seen"),
        F.max("modified").alias("last_seen"),
    )


def reopened_incidents(facts: DataFrame) -> DataFrame:
    """Codes a newer report shows in backlog after the latest report that closed them.

    ``facts`` carries ``path`` and ``modified``.  Rows are first reduced to one
    per code and report, so the per-code window sees at most one row per report.
    """
    per_report = facts.groupBy("incident_code", "path", "modified").agg(
        F.max((F.col("backlog_indicator") == CLOSED).cast("int")).alias("has_closed"),
        F.max((F.col("backlog_indicator") == BACKLOG).cast("int")).alias("has_backlog"),
    )
    # The latest closing report per code (newest first, then smallest path).
    with_close = per_report.withColumn(
        "_c", F.min(F.when(F.col("has_closed") == 1, F.struct(
            (-F.unix_micros("modified")).alias("k"), F.col("path").alias("p"),
            F.col("modified").alias("m")))).over(Window.partitionBy("incident_code")))
    later_backlog = with_close.where(
        (F.col("has_backlog") == 1) & F.col("_c").isNotNull() & (F.col("modified") > F.col("_c.m")))
    return later_backlog.groupBy("incident_code").agg(
        F.first("_c.p").alias("closed_path"),
        F.first("_c.m").alias("closed_at"),
        F.min_by(F.struct(F.col("path").alias("p"), F.col("modified").alias("m")),
                 newest_report_key(F.col("modified"), F.col("path"))).alias("_b"),
    ).select("incident_code", "closed_path", "closed_at",
             F.col("_b.p").alias("backlog_path"), F.col("_b.m").alias("backlog_modified"))


def sheet_conflicts(data_rows: DataFrame) -> DataFrame:
    """Codes listed on both the closed and the backlog sheet of one report."""
    rows = data_rows.where(F.col("sheet").isin(CLOSED_SHEET, BACKLOG_SHEET)).select(
        "path", "sheet", cleaned_cell("cells", 1).alias("incident_code")).where(
        F.col("incident_code").isNotNull())
    return (
        rows.groupBy("path", "incident_code")
        .agg(F.count_if(F.col("sheet") == CLOSED_SHEET).alias("closed_rows"),
             F.count_if(F.col("sheet") == BACKLOG_SHEET).alias("backlog_rows"))
        .where((F.col("closed_rows") > 0) & (F.col("backlog_rows") > 0))
    )


def repeated_rows(data_rows: DataFrame) -> DataFrame:
    """Groups of identical data rows (same cells, as stored) within one sheet of a report.

    Rows are first counted by a 64-bit hash of their cells, which shuffles only
    small keys; the full cell lists are compared, exactly, only for rows whose
    hash repeats, so the long texts of unique rows never cross the network.
    """
    hashed = data_rows.withColumn("_h", F.xxhash64("cells"))
    repeated_hashes = (
        hashed.groupBy("path", "sheet", "_h").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2).select("path", "sheet", "_h")
    )
    candidates = hashed.join(bounded_broadcast(repeated_hashes), ["path", "sheet", "_h"], "left_semi")
    return (
        candidates.groupBy("path", "sheet", "cells")
        .agg(F.min("row_idx").alias("first_row_idx"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("path", "sheet", "first_row_idx", "copies",
                cleaned_cell("cells", 1).alias("incident_code"))
    )


def late_raised_rows(data_rows: DataFrame) -> DataFrame:
    """Raised rows created in a month before their report's month.

    A report's month is the latest creation month among its raised rows; the
    per-report months are a small table joined back by a size-checked broadcast.
    """
    raised = data_rows.where(F.col("sheet") == RAISED_SHEET).select(
        "path", "row_idx", cleaned_cell("cells", 1).alias("incident_code"),
        parse_day_first_timestamp(cleaned_cell("cells", 4)).alias("creation_tstamp"),
    ).where(F.col("creation_tstamp").isNotNull()).withColumn(
        "_month", month_start(F.col("creation_tstamp")))
    report_month = raised.groupBy("path").agg(F.max("_month").alias("report_month"))
    return (
        raised.join(bounded_broadcast(report_month), "path")
        .where(F.col("_month") < F.col("report_month"))
        .select("path", "row_idx", "incident_code", "creation_tstamp", "report_month",
                F.months_between("report_month", "_month").cast("int").alias("months_late"))
    )


def daily_count_revisions(daily: DataFrame) -> DataFrame:
    """Daily keys whose raised totals differ between reports, with the total the upsert keeps.

    ``daily`` is the per-report daily summary carrying ``path`` and ``modified``.
    """
    return (
        daily.groupBy("clean_date", "customer_company_group")
        .agg(F.count_distinct("path").alias("reports"),
             F.min("total_raised").alias("min_total"),
             F.max("total_raised").alias("max_total"),
             F.min_by("total_raised", newest_report_key(F.col("modified"), F.col("path")))
             .alias("kept_total"))
        .where((F.col("reports") >= 2) & (F.col("min_total") != F.col("max_total")))
    )


def unmapped_departments(facts: DataFrame, org_map: DataFrame) -> DataFrame:
    """Department codes of report facts that the department map does not list exactly."""
    codes = bounded_broadcast(org_map.select("department_code"))
    return (
        facts.where(F.col("department_code").isNotNull())
        .join(codes, "department_code", "left_anti")
        .groupBy("department_code")
        .agg(F.count(F.lit(1)).alias("fact_rows"),
             F.count_distinct("incident_code").alias("incidents"),
             F.min("department_desc").alias("example_desc"))
    )


def approx_distinct_incidents_by_month(data_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct raised codes per creation month (HyperLogLog++, ``rsd`` relative error).

    Sketches merge map-side, so only one small sketch per month and partition
    is shuffled however many rows a month has.
    """
    raised = data_rows.where(F.col("sheet") == RAISED_SHEET).select(
        cleaned_cell("cells", 1).alias("incident_code"),
        parse_day_first_timestamp(cleaned_cell("cells", 4)).alias("creation_tstamp"),
    ).where(F.col("incident_code").isNotNull() & F.col("creation_tstamp").isNotNull())
    return raised.groupBy(month_start(F.col("creation_tstamp")).alias("month")).agg(
        F.approx_count_distinct("incident_code", rsd).cast("bigint").alias("distinct_incidents"))


def heaviest_department_codes(facts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` department codes with the most fact rows, with their row counts.

    Counting per code is a grouped count combined map-side: the shuffle carries
    one partial count per code and partition, so a code holding a large share
    of the rows costs no more than any other.  The counts are exact, which is
    within any error bound an estimate would need.
    """
    counts = (
        facts.where(F.col("department_code").isNotNull())
        .groupBy("department_code").agg(F.count(F.lit(1)).alias("est_rows"))
    )
    return counts.orderBy(F.col("est_rows").desc(), F.col("department_code").asc()).limit(k)
