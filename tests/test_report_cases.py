"""Hand-worked results of report operators over a few sheet rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from deskpulse.config import BACKLOG_SHEET, CLOSED_SHEET, RAISED_SHEET
from deskpulse.operators import audit, merge, reports

MARCH, APRIL, MAY = (dt.datetime(2021, month, 2) for month in (4, 5, 6))
DAILY = ("month_year date, clean_date date, customer_company_group string, total_raised bigint, P1_raised bigint, "
         "P2_raised bigint, P3_raised bigint, P4_raised bigint")


def cells(code, group, created, priority, width, resolved=None):
    row = [code, group, "company", created, resolved] + [None] * (width - 5)
    row[10] = priority
    return row


@pytest.fixture(scope="module")
def data_rows(spark):
    def raised(path, modified, row, code, group, created, priority):
        return path, modified, RAISED_SHEET, row, cells(code, group, created, priority, 21)

    def listed(path, modified, sheet, row, code, resolved=None):
        return path, modified, sheet, row, cells(code, "G1", "01/03/2021 08:00", "Alta", 20, resolved)

    return spark.createDataFrame([
        raised("a.xlsx", MARCH, 1, "I1", "G1", "05/03/2021 10:00", "Alta"),
        raised("a.xlsx", MARCH, 2, "I2", "G1", "05/03/2021 11:00", "Baja"),
        raised("a.xlsx", MARCH, 3, "I3", "G1", "05/03/2021 12:00", "Urgente"),
        raised("a.xlsx", MARCH, 4, None, "G1", "05/03/2021 12:30", "Alta"),
        raised("b.xlsx", APRIL, 1, "I1", "G1", "05/03/2021 10:00", "Media"),
        raised("b.xlsx", APRIL, 2, "I4", "G2", "06/04/2021 10:00", "Alta"),
        raised("b.xlsx", APRIL, 3, "I4", "G2", "07/04/2021 10:00", "Alta"),
        listed("a.xlsx", MARCH, BACKLOG_SHEET, 1, "I5"),
        listed("b.xlsx", APRIL, CLOSED_SHEET, 1, "I5", "02/04/2021 08:00"),
        listed("b.xlsx", APRIL, BACKLOG_SHEET, 9, "I5"),
        listed("c.xlsx", MAY, BACKLOG_SHEET, 1, "I5"),
    ], "path string, modified timestamp, sheet string, row_idx bigint, cells array<string>")


def days(df):
    return sorted((r.clean_date.isoformat(), r.customer_company_group, r.total_raised,
                   r.P1_raised, r.P2_raised, r.P3_raised, r.P4_raised) for r in df.collect())


def test_each_raised_incident_counts_once_over_all_reports(data_rows):
    assert days(reports.recounted_daily(data_rows)) == [
        ("2021-03-05", "G1", 3, 0, 0, 1, 1), ("2021-04-07", "G2", 1, 0, 1, 0, 0)]


def test_newest_report_replaces_daily_counts(data_rows):
    winners = merge.winning_daily_updates(reports.daily_raised_summary(data_rows, keep_modified=True))
    assert days(winners) == [("2021-03-05", "G1", 1, 0, 0, 1, 0), ("2021-04-06", "G2", 1, 0, 1, 0, 0),
                             ("2021-04-07", "G2", 1, 0, 1, 0, 0)]


def test_recounted_day_replaces_only_a_smaller_total(spark, data_rows):
    march, april = dt.date(2021, 3, 1), dt.date(2021, 4, 1)
    store = spark.createDataFrame([
        (march, dt.date(2021, 3, 5), "G1", 3, 9, 9, 9, 9), (april, dt.date(2021, 4, 7), "G2", 0, 0, 0, 0, 0),
        (april, dt.date(2021, 4, 8), "G2", 2, 2, 0, 0, 0), (april, dt.date(2021, 4, 8), "G2", 2, 2, 0, 0, 0)], DAILY)
    rebuilt = merge.keep_larger_daily(store, reports.recounted_daily(data_rows))
    want = [("2021-03-05", "G1", 3, 9, 9, 9, 9), ("2021-04-07", "G2", 1, 0, 1, 0, 0), ("2021-04-08", "G2", 2, 2, 0, 0, 0)]
    assert days(rebuilt) == want
    assert days(merge.keep_larger_daily(rebuilt, reports.recounted_daily(data_rows))) == want


def test_lists_that_disagree_about_one_incident(spark, data_rows):
    org_map = spark.createDataFrame([], "department_code string, department_name string")
    facts = reports.incident_facts(data_rows, org_map, keep_modified=True)
    assert [r.incident_code for r in audit.sheet_conflicts(data_rows).collect()] == ["I5"]
    assert [r.incident_code for r in audit.reopened_incidents(facts).collect()] == ["I5"]
    won = merge.winning_incident_updates(facts).collect()
    assert [(r.incident_code, r.backlog_indicator, r.source_path) for r in won] == [("I5", "backlog", "c.xlsx")]
    until_april = merge.winning_incident_updates(facts.where("path != 'c.xlsx'")).collect()
    assert [(r.backlog_indicator, r.time_to_resolution, r.sla_met) for r in until_april] == [("closed", 768, False)]
    revised = audit.daily_count_revisions(reports.daily_raised_summary(data_rows, keep_modified=True)).collect()
    assert [(r.clean_date.isoformat(), r.customer_company_group) for r in revised] == [("2021-03-05", "G1")]
