"""Cleaning of uploaded monthly reports, from decoded worksheet rows to typed facts.

Input tables:

* ``report_files``: one row per uploaded object (``path, modified, size_bytes``).
* ``sheet_rows``: one row per worksheet row (``path, sheet, row_idx, cells``).

A sheet opens with banner rows; its header is the first row with a fourth
cell, and data rows follow.  Only files that validate as reports are loaded.

All per-sheet facts (header position, sheets per file) are small aggregates;
they reach the row-level data through size-checked broadcast joins, so a
workbook holding a large share of all rows never funnels into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.config import (
    BACKLOG,
    BACKLOG_SHEET,
    CLOSED,
    CLOSED_SHEET,
    INCIDENT_COLUMNS,
    PRIORITIES,
    PRIORITY_COUNT_COLUMNS,
    RAISED_COLUMNS,
    RAISED_SHEET,
    REPORT_SHEETS,
)
from deskpulse.functions import (
    cleaned_cell,
    department_code,
    department_desc,
    floored_hours_between,
    is_blank_row,
    month_start,
    newest_report_key,
    parse_day_first_date,
    parse_day_first_timestamp,
    priority_counts,
    sla_met,
    sla_threshold,
)
from deskpulse.operators.joins import ROW_KEY, bounded_broadcast, spread_if_undersplit

INCIDENT_WIDTH = len(INCIDENT_COLUMNS)
RAISED_WIDTH = len(RAISED_COLUMNS)

# Load status of a listed file, in the order the checks apply.
STATUS_EMPTY = "empty"
STATUS_WRONG_FORMAT = "wrong_format"
STATUS_DAMAGED = "damaged"
STATUS_MISSING_SHEETS = "missing_sheets"
STATUS_OK = "ok"


# --------------------------------------------------------------------------
# Sheets and files
# --------------------------------------------------------------------------

def sheet_index(sheet_rows: DataFrame) -> DataFrame:
    """One row per ``(path, sheet)``: ``header_row_idx`` and ``header_width`` (null without header).

    The header is the row with the smallest ``row_idx`` whose fourth cell is not null.
    """
    candidate = F.when(F.get(F.col("cells"), 3).isNotNull(), F.col("row_idx"))
    return (
        sheet_rows.select("path", "sheet", candidate.alias("candidate"),
                          F.size("cells").alias("width"))
        .groupBy("path", "sheet")
        .agg(F.min("candidate").alias("header_row_idx"),
             F.min_by("width", "candidate").cast("int").alias("header_width"))
    )


def promote_header(sheet_rows: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Header position of every sheet and the number of data and blank rows under it."""
    index = sheet_index(sheet_rows) if index is None else index
    rows = sheet_rows.select("path", "sheet", "row_idx", "cells").join(
        bounded_broadcast(index), ["path", "sheet"])
    below = F.col("row_idx") > F.col("header_row_idx")
    blank = is_blank_row("cells")
    return (
        rows.groupBy("path", "sheet", "header_row_idx", "header_width")
        .agg(F.count_if(below & ~blank).alias("data_rows"),
             F.count_if(below & blank).alias("blank_rows"))
        .select("path", "sheet", "header_row_idx", "header_width", "data_rows", "blank_rows")
    )


def file_status(report_files: DataFrame, index: DataFrame) -> DataFrame:
    """Load status of every listed file: ``empty``, ``wrong_format``, ``missing_sheets`` or ``ok``.

    ``sheets_found`` counts the distinct sheet names decoded from the file.
    """
    per_path = index.groupBy("path").agg(
        F.count(F.lit(1)).cast("int").alias("sheets_found"),
        F.count_if(F.col("sheet").isin(*REPORT_SHEETS)).alias("report_sheets"),
    )
    listed = report_files.select("path", "modified", "size_bytes").join(per_path, "path", "left")
    status = (
        F.when(F.col("size_bytes") == 0, F.lit(STATUS_EMPTY))
        .when(~F.col("path").endswith(".xlsx"), F.lit(STATUS_WRONG_FORMAT))
        .when(F.coalesce(F.col("report_sheets"), F.lit(0)) < len(REPORT_SHEETS),
              F.lit(STATUS_MISSING_SHEETS))
        .otherwise(F.lit(STATUS_OK))
    )
    return listed.select(
        "path", "modified", "size_bytes", status.alias("status"),
        F.coalesce(F.col("sheets_found"), F.lit(0)).alias("sheets_found"),
    )


def upload_status(uploads: DataFrame, rows: DataFrame) -> DataFrame:
    """Load status of every upload (``path, modified, content``) from its decoded ``rows``.

    As :func:`file_status`, but a file that names a workbook and can't be read to
    its end is ``damaged``, and sheets count by name, also those without rows.
    """
    sheets = rows.where(F.col("sheet").isNull()).select("path", F.col("cells").alias("names"))
    size = F.coalesce(F.length("content"), F.lit(0)).cast("bigint")
    listed = uploads.select("path", "modified", size.alias("size_bytes")).join(sheets, "path", "left")
    wanted = F.size(F.array_intersect("names", F.array(*map(F.lit, REPORT_SHEETS))))
    status = (
        F.when(F.col("size_bytes") == 0, F.lit(STATUS_EMPTY))
        .when(~F.col("path").endswith(".xlsx"), F.lit(STATUS_WRONG_FORMAT))
        .when(F.col("names").isNull(), F.lit(STATUS_DAMAGED))
        .when(wanted < len(REPORT_SHEETS), F.lit(STATUS_MISSING_SHEETS))
        .otherwise(F.lit(STATUS_OK))
    )
    found = F.coalesce(F.size(F.array_distinct("names")), F.lit(0))
    return listed.select("path", "modified", "size_bytes", status.alias("status"),
                         F.greatest(found, F.lit(0)).alias("sheets_found"))


def valid_reports(status: DataFrame) -> DataFrame:
    """``path, modified`` of the files whose status is ``ok``."""
    return status.where(F.col("status") == STATUS_OK).select("path", "modified")


def latest_report(status: DataFrame) -> DataFrame:
    """The valid report with the latest ``modified``; ties go to the smallest path."""
    return valid_reports(status).orderBy(F.col("modified").desc(), F.col("path").asc()).limit(1)


# --------------------------------------------------------------------------
# Data rows
# --------------------------------------------------------------------------

def report_data_rows(sheet_rows: DataFrame, index: DataFrame, reports: DataFrame, spread: bool = False) -> DataFrame:
    """Non-blank rows under the header of the three report sheets of ``reports``.

    ``reports`` holds ``path, modified`` of the files to load.  Output:
    ``path, modified, sheet, row_idx, cells`` (cells as stored, repeats kept).
    ``spread`` deals the rows evenly over the cluster: those of a few reports lie
    in few splits of a large table, whose tasks would otherwise do all the work.
    """
    sheets = (
        index.where(F.col("sheet").isin(*REPORT_SHEETS) & F.col("header_row_idx").isNotNull())
        .select("path", "sheet", "header_row_idx")
        .join(reports.select("path", "modified"), "path")
    )
    rows = (
        sheet_rows.select("path", "sheet", "row_idx", "cells")
        .join(bounded_broadcast(sheets), ["path", "sheet"])
        .where((F.col("row_idx") > F.col("header_row_idx")) & ~is_blank_row("cells"))
        .select("path", "modified", "sheet", "row_idx", "cells")
    )
    return rows.hint("rebalance", *ROW_KEY) if spread else spread_if_undersplit(rows, sheet_rows)


def _named_cells(columns: tuple[str, ...]) -> list:
    return [cleaned_cell("cells", i).alias(name) for i, name in enumerate(columns, start=1)]


def _indicator() -> F.Column:
    return F.when(F.col("sheet") == CLOSED_SHEET, F.lit(CLOSED)).otherwise(F.lit(BACKLOG))


def landing_incident_rows(data_rows: DataFrame) -> DataFrame:
    """Closed and backlog rows of exactly 20 cells, named by position, markers as null."""
    return (
        data_rows.where(F.col("sheet").isin(CLOSED_SHEET, BACKLOG_SHEET)
                        & (F.size("cells") == INCIDENT_WIDTH))
        .select("path", _indicator().alias("backlog_indicator"), "row_idx",
                *_named_cells(INCIDENT_COLUMNS))
    )


def landing_raised_rows(data_rows: DataFrame) -> DataFrame:
    """Raised rows of exactly 21 cells, named by position, markers as null."""
    return (
        data_rows.where((F.col("sheet") == RAISED_SHEET) & (F.size("cells") == RAISED_WIDTH))
        .select("path", "row_idx", *_named_cells(RAISED_COLUMNS))
    )


def rejected_rows(data_rows: DataFrame) -> DataFrame:
    """Data rows the load cannot use, each with the first reason that applies."""
    is_raised = F.col("sheet") == RAISED_SHEET
    code = cleaned_cell("cells", 1)
    group = cleaned_cell("cells", 2)
    created = parse_day_first_timestamp(cleaned_cell("cells", 4))
    priority = cleaned_cell("cells", 11)
    width = F.size("cells")
    incident_reason = (
        F.when(width != INCIDENT_WIDTH, F.lit("width"))
        .when(code.isNull(), F.lit("no_code"))
        .when(created.isNull(), F.lit("bad_creation"))
        .when(~F.coalesce(priority.isin(*PRIORITIES), F.lit(False)), F.lit("bad_priority"))
    )
    raised_reason = (
        F.when(width != RAISED_WIDTH, F.lit("width"))
        .when(created.isNull(), F.lit("bad_creation"))
        .when(group.isNull(), F.lit("no_group"))
    )
    reason = F.when(is_raised, raised_reason).otherwise(incident_reason)
    return (
        data_rows.select("path", "sheet", "row_idx", reason.alias("reason"), "cells")
        .where(F.col("reason").isNotNull())
    )


def parse_last_modified(data_rows: DataFrame) -> DataFrame:
    """Day-first last-modified date of every data row (15th cell, 16th on the raised sheet)."""
    text = F.when(F.col("sheet") == RAISED_SHEET, cleaned_cell("cells", 16)).otherwise(
        cleaned_cell("cells", 15))
    return data_rows.select(
        "path", "sheet", "row_idx", text.alias("last_mod_text"),
        parse_day_first_date(text).alias("last_mod_date"),
    )


# --------------------------------------------------------------------------
# Typed facts
# --------------------------------------------------------------------------

FACT_COLUMNS = (
    "path", "row_idx", "incident_code", "clean_date", "month_year_opened",
    "month_year_closed", "customer_company_group", "department_name", "department_code",
    "department_desc", "creation_tstamp", "resolution_tstamp", "priority", "inc_type",
    "time_to_resolution", "sla_threshold", "sla_met", "backlog_indicator",
)


def incident_facts(data_rows: DataFrame, org_map: DataFrame, keep_modified: bool = False) -> DataFrame:
    """Typed incident facts of every usable closed and backlog row.

    A row is usable with 20 cells, a code, a creation time that parses and a
    known priority.  Hours to resolve are floored; the SLA is met when they do
    not exceed the priority's threshold (null while unresolved).  The
    department code is looked up in ``org_map`` (``department_code,
    department_name``) through a broadcast join: a few codes carry a large
    share of the rows, and the map is a fixed-size dimension.
    """
    created = parse_day_first_timestamp(cleaned_cell("cells", 4))
    resolved = parse_day_first_timestamp(cleaned_cell("cells", 5))
    priority = cleaned_cell("cells", 11)
    client_dept = cleaned_cell("cells", 20)
    typed = (
        data_rows
        .where(F.col("sheet").isin(CLOSED_SHEET, BACKLOG_SHEET)
               & (F.size("cells") == INCIDENT_WIDTH))
        .select(
            "path", "modified", "row_idx",
            cleaned_cell("cells", 1).alias("incident_code"),
            cleaned_cell("cells", 2).alias("customer_company_group"),
            created.alias("creation_tstamp"),
            resolved.alias("resolution_tstamp"),
            priority.alias("priority"),
            cleaned_cell("cells", 16).alias("inc_type"),
            department_desc(client_dept).alias("department_desc"),
            department_code(client_dept).alias("department_code"),
            _indicator().alias("backlog_indicator"),
        )
        .where(F.col("incident_code").isNotNull() & F.col("creation_tstamp").isNotNull()
               & F.col("priority").isin(*PRIORITIES))
    )
    hours = floored_hours_between(F.col("creation_tstamp"), F.col("resolution_tstamp"))
    threshold = sla_threshold(F.col("priority"))
    enriched = (
        typed.join(bounded_broadcast(org_map.select("department_code", "department_name")),
                   "department_code", "left")
        .withColumns({
            "clean_date": F.to_date("creation_tstamp"),
            "month_year_opened": month_start(F.col("creation_tstamp")),
            "month_year_closed": month_start(F.col("resolution_tstamp")),
            "time_to_resolution": hours,
            "sla_threshold": threshold,
        })
        .withColumn("sla_met", sla_met(F.col("time_to_resolution"), F.col("sla_threshold")))
    )
    columns = list(FACT_COLUMNS)
    if keep_modified:
        columns.insert(1, "modified")
    return enriched.select(*columns)


def raised_rows(data_rows: DataFrame) -> DataFrame:
    """Code, group, creation day and priority of each raised row of 21 cells that has a group and a day."""
    created = parse_day_first_timestamp(cleaned_cell("cells", 4))
    return (
        data_rows
        .where((F.col("sheet") == RAISED_SHEET) & (F.size("cells") == RAISED_WIDTH))
        .select(
            "path", "modified", "row_idx",
            cleaned_cell("cells", 1).alias("incident_code"),
            cleaned_cell("cells", 2).alias("customer_company_group"),
            F.to_date(created).alias("clean_date"),
            cleaned_cell("cells", 11).alias("priority"),
        )
        .where(F.col("clean_date").isNotNull() & F.col("customer_company_group").isNotNull())
    )


def recounted_daily(data_rows: DataFrame) -> DataFrame:
    """Raised incidents per creation day and customer group, each code counted once over all reports.

    A code counts as its newest report lists it, ties going to the smallest path
    and then to the last row.  A code that many reports repeat is reduced in
    every task before the shuffle.
    """
    listed = F.struct("clean_date", "customer_company_group", "priority")
    order = newest_report_key(F.col("modified"), F.col("path"), -F.col("row_idx"))
    codes = (raised_rows(data_rows).where(F.col("incident_code").isNotNull())
             .groupBy("incident_code").agg(F.min_by(listed, order).alias("w")).select("w.*"))
    return codes.groupBy("clean_date", "customer_company_group").agg(
        F.count(F.lit(1)).alias("total_raised"), *priority_counts(F.col("priority"))).select(
            month_start(F.col("clean_date")).alias("month_year"), "clean_date", "customer_company_group",
            "total_raised", *PRIORITY_COUNT_COLUMNS)


def daily_raised_summary(data_rows: DataFrame, keep_modified: bool = False) -> DataFrame:
    """Per report, raised rows per creation day and customer group, in total and per priority.

    Rows of 21 cells whose creation time parses and whose group is present
    count; ``total_raised`` counts rows with a code, the priority counts count
    rows with exactly that priority.
    """
    rows = raised_rows(data_rows)
    keys = ["path", "modified", "clean_date", "customer_company_group"]
    summary = rows.groupBy(*keys).agg(
        F.count("incident_code").alias("total_raised"), *priority_counts(F.col("priority")))
    columns = ["path", month_start(F.col("clean_date")).alias("month_year"), "clean_date",
               "customer_company_group", "total_raised", *PRIORITY_COUNT_COLUMNS]
    if keep_modified:
        columns.insert(1, "modified")
    return summary.select(*columns)


__all__ = [
    "daily_raised_summary", "file_status", "incident_facts", "landing_incident_rows",
    "landing_raised_rows", "latest_report", "parse_last_modified", "promote_header",
    "raised_rows", "recounted_daily", "rejected_rows", "report_data_rows", "sheet_index", "valid_reports",
]
