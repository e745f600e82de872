"""Ingest runs: replaying a load over its own output changes nothing, and a run
without any valid report fails with a clear error instead of loading nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from deskpulse.config import CLOSED_SHEET
from deskpulse.plans.reports import NoValidReportError, run_ingest
from deskpulse.session import new_run_dir
from deskpulse.sources.tables import ReportInputs, read_table
from tests.conftest import data_root


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_replay_over_own_output_is_unchanged(spark):
    folder = os.path.join(data_root(), "sf0.001")
    inputs = ReportInputs.load(spark, folder)
    first = run_ingest(spark, inputs, read_table(spark, folder, "incident_store"),
                       read_table(spark, folder, "daily_store"), new_run_dir(spark, "replay"))
    incidents = first.incident_table()
    daily = first.daily_table()
    second = run_ingest(spark, ReportInputs.load(spark, folder), incidents, daily,
                        new_run_dir(spark, "replay"))
    assert _rows(second.incident_table()) == _rows(incidents)
    assert _rows(second.daily_table()) == _rows(daily)
    status = second.file_status()
    assert status.count() == inputs.report_files.count()


def test_latest_report_run_fails_cleanly_without_valid_report(spark):
    folder = os.path.join(data_root(), "sf0.001")
    # Only a backup copy and an empty upload are listed (made up for the test).
    files = spark.createDataFrame(
        [("/up/report.xlsx.bak", dt.datetime(2021, 4, 1), 100), ("/up/empty.xlsx", dt.datetime(2021, 4, 2), 0)],
        "path string, modified timestamp, size_bytes bigint")
    rows = spark.createDataFrame([("/up/report.xlsx.bak", CLOSED_SHEET, 0, ["a", "b", "c", "d"])],
                                 "path string, sheet string, row_idx bigint, cells array<string>")
    inputs = ReportInputs(files, rows, read_table(spark, folder, "org_map_rows"))
    with pytest.raises(NoValidReportError):
        run_ingest(spark, inputs, read_table(spark, folder, "incident_store"),
                   read_table(spark, folder, "daily_store"), new_run_dir(spark, "none"), only_latest=True)
