"""Jobs without a fixed answer, checked against brute-force Python versions:
estimates within their stated error, pivots equal to their long form, and the
packed dashboard equal to its panels."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from deskpulse.config import RAISED_SHEET
from deskpulse.functions import cleaned_cell, month_start, parse_day_first_timestamp
from deskpulse.operators import dashboard
from deskpulse.plans import dashboard as dashboard_jobs
from deskpulse.plans import history as history_jobs
from deskpulse.plans import reports as report_jobs
from deskpulse.plans.reports import prepare_reports
from deskpulse.sources.tables import ReportInputs, read_table
from tests.conftest import data_root

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), FOLDER)


def test_distinct_incident_estimates_within_five_percent(spark, folder):
    prepared = prepare_reports(ReportInputs.load(spark, folder))
    raised = prepared.data_rows.where(F.col("sheet") == RAISED_SHEET).select(
        cleaned_cell("cells", 1).alias("code"),
        month_start(parse_day_first_timestamp(cleaned_cell("cells", 4))).alias("month"))
    exact = defaultdict(set)
    for r in raised.collect():
        if r["code"] is not None and r["month"] is not None:
            exact[r["month"]].add(r["code"])
    got = {r["month"]: r["distinct_incidents"]
           for r in report_jobs.approx_distinct_incidents_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, codes in exact.items():
        assert abs(got[month] - len(codes)) <= 0.05 * len(codes), month


def test_resolution_quantiles_within_rank_tolerance(spark, folder):
    store = read_table(spark, folder, "incident_store")
    values = defaultdict(list)
    for r in store.where((F.col("backlog_indicator") == "closed")
                         & F.col("time_to_resolution").isNotNull()).select(
            "priority", "time_to_resolution").collect():
        values[r["priority"]].append(r["time_to_resolution"])
    got = {r["priority"]: r for r in history_jobs.resolution_hours_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for priority, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[priority]["n"] == n
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[priority][column]]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n, (priority, column)


def test_heaviest_department_codes_meet_the_bounds(spark, folder):
    facts = prepare_reports(ReportInputs.load(spark, folder)).facts()
    exact = Counter(r["department_code"] for r in facts.select("department_code").collect()
                    if r["department_code"] is not None)
    n = sum(exact.values())
    got = {r["department_code"]: r["est_rows"] for r in report_jobs.approx_top_departments(spark, folder).collect()}
    assert len(got) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.001 * n
        assert exact[code] >= twentieth - 0.002 * n
    for code, count in exact.items():
        if count > twentieth + 0.002 * n:
            assert code in got


@pytest.mark.parametrize("by", ["department", "cause"])
def test_pivots_equal_their_long_form(spark, folder, by):
    job = dashboard_jobs.department_pivot if by == "department" else dashboard_jobs.cause_pivot
    trend_job = dashboard_jobs.department_trend if by == "department" else dashboard_jobs.cause_trend
    long_form = {(r["bucket"], r["name"] if r["name"] is not None else dashboard.NO_CAUSE): r["total_incidents"]
                 for r in trend_job(spark, folder).collect()}
    pivot = job(spark, folder).collect()
    names = {name for _, name in long_form}
    assert {r["bucket"] for r in pivot} == {b for b, _ in long_form}
    for row in pivot:
        values = row.asDict()
        assert set(values) - {"bucket", "clean_date"} == names
        for name in names:
            assert values[name] == long_form.get((row["bucket"], name), 0)


def test_dashboard_payload_equals_its_panels(spark, folder):
    incidents = read_table(spark, folder, "incident_store")
    daily = read_table(spark, folder, "daily_store")
    request = dashboard_jobs.STANDARD_REQUEST
    panels = dashboard.dashboard_panels(incidents, daily, request)
    keyed = dashboard.dashboard_panels(incidents, daily, request, numbered=False)
    payload = {r["panel"]: (r["rows"], json.loads(r["payload"]))
               for r in dashboard.dashboard_payload(keyed).collect()}
    numbered_payload = {r["panel"]: json.loads(r["payload"])
                        for r in dashboard.dashboard_payload(panels).collect()}
    assert {k: v[1] for k, v in payload.items()} == numbered_payload
    assert set(payload) == set(dashboard.PANEL_NAMES)
    for name, df in panels.items():
        rows = df.collect()
        count, records = payload[name]
        assert count == len(rows) == len(records), name
        if "position" in df.columns:
            rows = sorted(rows, key=lambda r: r["position"])
            assert [rec["position"] for rec in records] == [r["position"] for r in rows], name

        def plain(value):
            return value.isoformat() if isinstance(value, (dt.date, dt.datetime)) else value

        assert sorted(json.dumps({k: plain(v) for k, v in r.asDict().items()}, sort_keys=True) for r in rows) == \
            sorted(json.dumps(rec, sort_keys=True) for rec in records), name
