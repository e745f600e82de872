"""Ingest straight from a folder of uploaded files.

Builds the three report inputs from the files themselves: the listing from
file metadata (content is not read for it), the sheet rows by decoding the
workbooks on executors, and the department map from its own workbook.  The
result feeds the same jobs as tables that were decoded before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.config import REPORT_SHEETS
from deskpulse.plans.report_tables import ReportTables
from deskpulse.plans.reports import run_ingest
from deskpulse.sources.tables import ReportInputs, read_table
from deskpulse.sources.workbooks import list_uploads, read_workbook_files, workbook_scan


def report_inputs_from_files(spark: SparkSession, reports_location: str,
                             org_map_path: str) -> ReportInputs:
    """Listing, decoded report sheets and decoded department map from uploaded files.

    The listing covers every file under ``reports_location``, empty files
    included; only ``.xlsx`` files are decoded, and only their three report
    sheets.
    """
    listing = list_uploads(spark, reports_location)
    workbooks = read_workbook_files(spark, reports_location, glob="*.xlsx")
    sheet_rows = workbook_scan(workbooks, REPORT_SHEETS, even=True)
    org_map_rows = workbook_scan(
        read_workbook_files(spark, org_map_path, glob="*.xlsx", recursive=False),
        first_only=True).select("row_idx", "cells")
    return ReportInputs(listing, sheet_rows, org_map_rows)


def ingest_files(spark: SparkSession, reports_location: str, org_map_path: str,
                 incident_store: DataFrame, daily_store: DataFrame, out_dir: str,
                 only_latest: bool = False) -> ReportTables:
    """Decode uploaded workbooks and load them into the incident and daily tables."""
    inputs = report_inputs_from_files(spark, reports_location, org_map_path)
    return run_ingest(spark, inputs, incident_store, daily_store, out_dir, only_latest)


def uploaded_workbook_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet rows of all workbooks stored as bytes in ``workbook_uploads``; damaged ones give none."""
    return workbook_scan(read_table(spark, tables_dir, "workbook_uploads"))
