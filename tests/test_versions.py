"""Versions of incidents, restated figures, whole runs and forecasts, against hand-worked rows and laws.

Rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from deskpulse.operators import forecast, versions
from deskpulse.plans import reports
from deskpulse.plans.tables import INCIDENT_TABLE_SCHEMA
from deskpulse.sources.tables import read_table
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


def state(code, priority="Alta", indicator="backlog", month_closed=None, met=None):
    return (code, dt.date(2021, 1, 5), dt.date(2021, 1, 1), month_closed, "G", None, None, None,
            dt.datetime(2021, 1, 5, 8), None, priority, None, None, 8, met, indicator)


def day(n, month=3):
    return dt.datetime(2021, month, n)


def made_versions(spark):
    jan = dt.date(2021, 1, 1)
    store = spark.createDataFrame([state("A"), state("S", "Baja")], INCIDENT_TABLE_SCHEMA)
    loads = [
        # The same state again, then closed, open, and closed once more.
        ("/1.xlsx", day(1), 0, state("A")), ("/2.xlsx", day(2), 0, state("A", "Alta", "closed", jan, True)),
        ("/3.xlsx", day(3), 0, state("A")), ("/4.xlsx", day(4), 0, state("A", "Alta", "closed", jan, False)),
        # Within a report the closed row wins, then the last; of equal times the smallest path is the newest.
        ("/2.xlsx", day(2), 5, state("N", "Baja")), ("/2.xlsx", day(2), 1, state("N", "Media", "closed", jan, True)),
        ("/2.xlsx", day(2), 2, state("N", "Alta", "closed", jan, True)), ("/1b.xlsx", day(2), 0, state("N", "Baja")),
    ]
    facts = spark.createDataFrame([(p, m, r, *s) for p, m, r, s in loads],
                                  f"path string, modified timestamp, row_idx bigint, {INCIDENT_TABLE_SCHEMA}")
    return versions.incident_versions(store, facts)


def test_versions_merge_equal_neighbours_and_follow_report_order(spark):
    found = {}
    for v in made_versions(spark).orderBy("incident_code", "version").collect():
        found.setdefault(v.incident_code, []).append(
            (v.version, v.valid_from and v.valid_from.day, v.valid_to and v.valid_to.day, v.priority, v.backlog_indicator))
    assert found == {
        "A": [(1, None, 2, "Alta", "backlog"), (2, 2, 3, "Alta", "closed"), (3, 3, 4, "Alta", "backlog"),
              (4, 4, None, "Alta", "closed")],
        "N": [(1, 2, 2, "Alta", "closed"), (2, 2, None, "Baja", "backlog")],
        "S": [(1, None, None, "Baja", "backlog")]}


def test_table_as_it_stood(spark):
    chains = made_versions(spark)
    at = lambda time: {r.incident_code: r.backlog_indicator for r in versions.incidents_as_of(chains, time).collect()}
    assert at(day(1, 1)) == {"A": "backlog", "S": "backlog"}
    assert at(day(2)) == {"A": "closed", "S": "backlog", "N": "backlog"}
    assert at(day(3)) == {"A": "backlog", "S": "backlog", "N": "backlog"}


def test_restated_months_name_their_reports(spark):
    rows = versions.sla_restatements(made_versions(spark)).orderBy("modified", "path").collect()
    assert [(r.path, r.closed_before, r.closed_after, r.met_before, r.met_after) for r in rows] == [
        ("/1b.xlsx", 2, 1, 2, 1), ("/2.xlsx", 0, 2, 0, 2), ("/3.xlsx", 1, 0, 1, 0), ("/4.xlsx", 0, 1, 0, 0)]


def test_last_versions_are_the_loaded_table(spark):
    folder = os.path.join(data_root(), "odd")
    history = reports.incident_history(spark, folder)
    last = history.where("valid_to IS NULL")
    table = reports.ingest_all_reports(spark, folder)
    assert_same_rows(spark_rows(last, table.columns), spark_rows(table, table.columns))


def counts(spark, rows):
    return spark.createDataFrame(rows, "customer_company_group string, clean_date date, total_raised bigint")


def test_forecast_of_a_steady_week_is_exact(spark):
    start = dt.date(2021, 1, 4)
    rows = [("steady", start + dt.timedelta(n), 10 + n % 7) for n in range(140)]
    found = forecast.raised_forecast(counts(spark, rows + rows[-3:] + [("gone", start, 5)])).collect()
    assert len(found) == 2 * 56
    for row in found:
        n = (row.clean_date - start).days
        steady = row.customer_company_group == "steady"
        assert row.forecast == (10 + n % 7 if steady else 0)
        assert row.phase == ("trial" if n < 140 else "future") and 112 <= n < 168
        assert row.raised == (None if n >= 140 else row.forecast)


def test_forecast_beats_the_last_week_repeated(spark):
    for folder in ("sf0.001", "sf0.01", "odd"):
        daily = read_table(spark, os.path.join(data_root(), folder), "daily_store")
        stored = {(r.customer_company_group, r.clean_date): r.total_raised for r in daily.collect()}
        last = max(d for _, d in stored)
        ours = repeat = 0
        for row in forecast.raised_forecast(daily).where("phase = 'trial'").collect():
            same = last - dt.timedelta(28 + (last - row.clean_date).days % 7)
            ours += (row.forecast - row.raised) ** 2
            repeat += (stored.get((row.customer_company_group, same), 0) - row.raised) ** 2
        assert ours <= repeat


def test_forecast_of_little_or_nothing(spark):
    assert forecast.raised_forecast(counts(spark, [])).count() == 0
    one = forecast.raised_forecast(counts(spark, [("g", dt.date(2021, 1, 4), 6)])).collect()
    assert len(one) == 56 and sum(r.raised or 0 for r in one) == 6
    assert sum(r.forecast for r in one if r.phase == "trial") == 0
