"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from deskpulse.config import DashboardRequest
from deskpulse.operators import dashboard, merge
from deskpulse.plans import dashboard as dashboard_jobs
from deskpulse.plans.reports import prepare_reports
from deskpulse.plans.tables import read_incident_table, write_incident_table
from deskpulse.session import shared_dir
from deskpulse.sources.tables import ReportInputs, read_table
from tests.conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_facts_broadcast_the_department_map_and_run_no_python(spark):
    prepared = prepare_reports(ReportInputs.load(spark, os.path.join(data_root(), "sf0.01")))
    text = plan(prepared.facts())
    assert "BroadcastHashJoin" in text
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_winner_choice_is_a_partial_aggregate_not_a_window(spark):
    prepared = prepare_reports(ReportInputs.load(spark, os.path.join(data_root(), "sf0.01")))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(merge.winning_incident_updates(prepared.facts()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Window" not in text
    assert "partial_min_by" in text


def test_scans_read_only_needed_columns(spark):
    df = dashboard_jobs.kpi_summary(spark, os.path.join(data_root(), "sf0.01"))
    scan = [line for line in df._jdf.queryExecution().toString().splitlines() if "ReadSchema" in line]
    assert scan and all("clean_date" not in line for line in scan)
    assert any("PushedFilters" in line and "month_year" in line for line in scan)


def test_month_filter_prunes_partitions_of_written_table(spark):
    store = read_table(spark, os.path.join(data_root(), "sf0.01"), "incident_store")
    path = f"{shared_dir(spark)}/tests/incident_table-{uuid.uuid4().hex}"
    write_incident_table(store, path)
    table = read_incident_table(spark, path)
    request = DashboardRequest(dt.date(2019, 7, 1), dt.date(2020, 6, 15), None, "week")
    lines = dashboard.opened_trend(table, request, "department", numbered=False)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(month_year_opened" in lines
    assert "month_year_opened#" in lines and ">= 2019-07-01" in lines


def test_persisted_scope_releases_what_jobs_persisted(spark):
    from deskpulse.operators.joins import _PERSISTED, persisted_scope
    from deskpulse.plans import reports as report_jobs

    before = len(_PERSISTED)
    with persisted_scope():
        report_jobs.validate_workbooks(spark, os.path.join(data_root(), "sf0.01")).collect()
        assert len(_PERSISTED) > before
    assert len(_PERSISTED) == before
