"""Hand-worked results of the history operators over a few incidents made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from deskpulse.operators import history

SCHEMA = ("incident_code string, customer_company_group string, priority string, department_name string, "
          "creation_tstamp timestamp_ntz, resolution_tstamp timestamp_ntz, time_to_resolution bigint, "
          "sla_threshold int, sla_met boolean, backlog_indicator string, month_year_opened date, month_year_closed date")
JAN, FEB, MAR = (dt.date(2020, m, 1) for m in (1, 2, 3))


@pytest.fixture(scope="module")
def incidents(spark):
    def row(code, group, priority, opened, closed, hours, limit):
        return (code, group, priority, None, opened, closed, hours, limit, None if closed is None else hours <= limit,
                "backlog" if closed is None else "closed", opened.date().replace(day=1),
                closed and closed.date().replace(day=1))

    return spark.createDataFrame([
        row("A", "G1", "Alta", dt.datetime(2020, 1, 30, 10), dt.datetime(2020, 2, 1, 10), 48, 8),
        row("B", "G1", "Alta", dt.datetime(2020, 2, 3, 9), dt.datetime(2020, 2, 3, 14), 5, 8),
        row("C", "G2", "Alta", dt.datetime(2020, 2, 20, 0), None, None, 8),
        row("D", "G1", "Baja", dt.datetime(2020, 3, 1, 0), dt.datetime(2020, 3, 2, 0), 24, 360),
    ], SCHEMA)


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_backlog_at_month_end_counts_what_was_open(incidents):
    assert rows(history.backlog_at_month_end(incidents), "month", "priority", "open_incidents", "oldest_open") == [
        (JAN, "Alta", 1, dt.datetime(2020, 1, 30, 10)),
        (FEB, "Alta", 1, dt.datetime(2020, 2, 20)),
        (MAR, "Alta", 1, dt.datetime(2020, 2, 20))]


def test_backlog_age_is_in_whole_days(incidents):
    aged = history.backlog_aging(incidents, dt.datetime(2020, 2, 28, 23))
    assert [(r.priority, r.band, r.incidents, float(r.pct_of_priority)) for r in aged.collect()] == [
        ("Alta", "8-30", 1, 100.0)]


def test_only_closed_incidents_over_their_hours_are_breaches(incidents):
    assert rows(history.sla_breaches(incidents), "incident_code", "hours_over", "month_year_closed") == [("A", 40, FEB)]


def test_flow_counts_opening_and_closing_months_apart(incidents):
    assert rows(history.raised_closed_flow(incidents), "month", "customer_company_group", "opened", "closed", "net") == [
        (JAN, "G1", 1, 0, 1), (FEB, "G1", 1, 2, -1), (FEB, "G2", 1, 0, 1), (MAR, "G1", 1, 1, 0)]


def test_mean_hours_follow_the_closing_month(incidents):
    found = history.mttr_trend(incidents).collect()
    assert sorted((r.month_year_closed, r.priority, r.closed_incidents, float(r.mttr), r.max_hours) for r in found) == [
        (FEB, "Alta", 2, 26.5, 48), (MAR, "Baja", 1, 24.0, 24)]


def test_priority_shares_add_up_within_a_group(incidents):
    found = history.priority_mix_by_group(incidents).collect()
    assert sorted((r.customer_company_group, r.priority, r.incidents, float(r.pct)) for r in found) == [
        ("G1", "Alta", 2, 66.67), ("G1", "Baja", 1, 33.33), ("G2", "Alta", 1, 100.0)]


def test_resolution_curve_counts_open_incidents_as_unresolved(incidents):
    curve = history.resolution_curve(incidents, dt.datetime(2020, 2, 21, 0)).collect()
    # Alta: resolved after 5 and 48 hours, and one still open after 24.
    assert sorted((r.priority, r.hours, r.resolved, r.at_risk, round(r.share_open, 9)) for r in curve) == [
        ("Alta", 5, 1, 3, round(2 / 3, 9)), ("Alta", 48, 1, 1, 0.0), ("Baja", 24, 1, 1, 0.0)]
