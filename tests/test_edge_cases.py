"""Hand-worked edge cases: header search, time parsing, hours and SLA, department text,
rejects, winners within a report, and request panels over the resulting table.

The incident rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskpulse.config import (
    BACKLOG_SHEET,
    CLOSED_SHEET,
    INCIDENT_TABLE_COLUMNS,
    RAISED_SHEET,
    DashboardRequest,
)
from deskpulse.operators import dashboard, merge, reports
from deskpulse.sources.org_map import org_map_conflicts, org_map_scan
from deskpulse.sources.tables import ReportInputs

REPORT = "/up/Monthly Report 2021-03.xlsx"
T0 = dt.datetime(2021, 4, 2, 10, 0)


def incident(code, created, resolved, priority, dept, group="G1"):
    cells = [None] * 20
    cells[0], cells[1], cells[3], cells[4] = code, group, created, resolved
    cells[10], cells[19] = priority, dept
    cells[2] = "Empresa"
    return cells


def raised(code, created, priority, group="G1"):
    cells = [None] * 21
    cells[0], cells[1], cells[3], cells[10] = code, group, created, priority
    return cells


HEADER20 = [f"h{i}" for i in range(20)]
CLOSED_ROWS = [
    ["INFORME MENSUAL"], ["Periodo: 03/2021", None], HEADER20,
    incident("INC01", "01/03/2021 08:00", "01/03/2021 12:59", "Crítica", "Sistemas (D01)"),
    incident("INC02", "01/03/2021 08:00", "01/03/2021 13:00", "Crítica", "Ventas (Norte) (D02)"),
    incident("INC03", "1/3/2021 8:5", "1/3/2021 16:5", "Alta", "Ops(D01)"),
    incident("INC04", "31/03/2021 23:00", "06/04/2021 00:00", "Media", None),
    incident("INC05", "07/03/2021 08:30", "07/03/2021 08:00", "Baja", "Compras (D99)"),
    incident("INC07", "08/03/2021 09:00", "2021-03-09 09:00:00", "Alta", "Sistemas (D01)"),
    incident("INC08", "02/03/2021 10:00", "02/03/2021 11:00", "Urgente", "Sistemas (D01)"),
    incident("INC09", "31/02/2021 10:00", "02/03/2021 11:00", "Alta", "Sistemas (D01)"),
    incident("INC10", "03/03/2021 10:00", "03/03/2021 11:00", "Baja", "Sistemas"),
    incident("N/A", "03/03/2021 10:00", "03/03/2021 11:00", "Baja", "Sistemas (D01)"),
    ["only", "three", "cells"],
    [None, None, ""],
]
BACKLOG_ROWS = [
    HEADER20,  # header in the first row: the first incident is kept
    incident("INC06", "08/03/2021 09:00", None, "Baja", "Ventas (D02)"),
    incident("INC01", "01/03/2021 08:00", None, "Crítica", "Sistemas (D01)"),
]
RAISED_ROWS = [
    ["banner"], [f"h{i}" for i in range(21)],
    raised("INC01", "01/03/2021 08:00", "Crítica"),
    raised("INC02", "01/03/2021 08:00", "Crítica"),
    raised(None, "01/03/2021 09:00", "Alta"),
    raised("INC11", "01/03/2021 10:00", "rara"),
    raised("INC12", "02/03/2021 10:00", "Baja", group=None),
    raised("INC13", "2/3/2021 10:00 ", "Baja"),
]


@pytest.fixture(scope="module")
def inputs(spark):
    rows = []
    for sheet, body in ((CLOSED_SHEET, CLOSED_ROWS), (BACKLOG_SHEET, BACKLOG_ROWS),
                        (RAISED_SHEET, RAISED_ROWS)):
        rows += [(REPORT, sheet, i, cells) for i, cells in enumerate(body)]
    rows += [("/up/draft.xlsx", CLOSED_SHEET, 0, HEADER20), ("/up/draft.xlsx", BACKLOG_SHEET, 0, HEADER20)]
    sheet_rows = spark.createDataFrame(rows, "path string, sheet string, row_idx bigint, cells array<string>")
    files = spark.createDataFrame([
        (REPORT, T0, 1000), ("/up/empty.xlsx", T0, 0), ("/up/copy.xlsx.bak", T0, 10),
        ("/up/draft.xlsx", T0, 10), ("/up/never decoded.xlsx", T0, 10),
    ], "path string, modified timestamp, size_bytes bigint")
    org = spark.createDataFrame([
        (0, ["Departamento Desc.", "Departamento Código", "Centro", "Ruta Departamentos - Desc.2"]),
        (1, ["Sistemas", "D01", "C1", "Tecnología"]),
        (2, ["Ventas", "D02", "C2", "Comercial"]),
        (3, ["Ventas", "D03", "C3", "Vieja"]),
        (4, ["Ventas", "D03", "C3", None]),
        (5, [None, None, None, None]),
    ], "row_idx bigint, cells array<string>")
    return ReportInputs(files, sheet_rows, org)


@pytest.fixture(scope="module")
def prepared(inputs):
    index = reports.sheet_index(inputs.sheet_rows)
    status = reports.file_status(inputs.report_files, index)
    rows = reports.report_data_rows(inputs.sheet_rows, index, reports.valid_reports(status))
    return index, status, rows, org_map_scan(inputs.org_map_rows)


def test_file_status(prepared):
    _, status, _, _ = prepared
    got = {r["path"]: (r["status"], r["sheets_found"]) for r in status.collect()}
    assert got == {
        REPORT: ("ok", 3), "/up/empty.xlsx": ("empty", 0), "/up/copy.xlsx.bak": ("wrong_format", 0),
        "/up/draft.xlsx": ("missing_sheets", 2), "/up/never decoded.xlsx": ("missing_sheets", 0),
    }


def test_header_found_in_first_row_and_after_banners(inputs, prepared):
    index = {(r["path"], r["sheet"]): (r["header_row_idx"], r["header_width"])
             for r in prepared[0].collect()}
    assert index[(REPORT, CLOSED_SHEET)] == (2, 20)
    assert index[(REPORT, BACKLOG_SHEET)] == (0, 20)
    counts = {(r["sheet"]): (r["data_rows"], r["blank_rows"])
              for r in reports.promote_header(inputs.sheet_rows).where(F.col("path") == REPORT).collect()}
    assert counts[CLOSED_SHEET] == (11, 1)
    assert counts[BACKLOG_SHEET] == (2, 0)


def test_org_map_last_listing_wins_even_null(inputs):
    got = {r["department_code"]: r["department_name"] for r in org_map_scan(inputs.org_map_rows).collect()}
    assert got == {"D01": "Tecnología", "D02": "Comercial", "D03": None}
    conflicts = org_map_conflicts(inputs.org_map_rows).collect()
    assert [(r["department_code"], r["listings"], r["distinct_paths"], r["first_path"], r["kept_path"])
            for r in conflicts] == [("D03", 2, 1, "Vieja", None)]


def test_facts_hours_sla_and_departments(prepared):
    _, _, rows, org = prepared
    facts = {(r["incident_code"], r["backlog_indicator"]): r
             for r in reports.incident_facts(rows, org).collect()}
    expect = {
        "INC01": (4, True, "Sistemas", "D01", "Tecnología"),
        "INC02": (5, False, "Ventas", "Norte", None),
        "INC03": (8, True, "Ops(D01", "", None),
        "INC04": (121, False, None, None, None),
        "INC05": (-1, True, "Compras", "D99", None),
        "INC07": (None, None, "Sistemas", "D01", "Tecnología"),
        "INC10": (1, True, "Sistemas", None, None),
    }
    for code, (hours, met, desc, dept, name) in expect.items():
        r = facts[(code, "closed")]
        assert (r["time_to_resolution"], r["sla_met"], r["department_desc"],
                r["department_code"], r["department_name"]) == (hours, met, desc, dept, name), code
    assert facts[("INC03", "closed")]["creation_tstamp"] == dt.datetime(2021, 3, 1, 8, 5)
    assert facts[("INC06", "backlog")]["sla_met"] is None
    assert ("INC08", "closed") not in facts and ("INC09", "closed") not in facts


def test_rejects_have_one_reason_each(prepared):
    got = {(r["sheet"], r["row_idx"]): r["reason"] for r in reports.rejected_rows(prepared[2]).collect()}
    assert got == {
        (CLOSED_SHEET, 9): "bad_priority", (CLOSED_SHEET, 10): "bad_creation",
        (CLOSED_SHEET, 12): "no_code", (CLOSED_SHEET, 13): "width",
        (RAISED_SHEET, 6): "no_group", (RAISED_SHEET, 7): "bad_creation",
    }


def test_daily_counts(prepared):
    got = {(r["clean_date"], r["customer_company_group"]): r for r in reports.daily_raised_summary(prepared[2]).collect()}
    day = got[(dt.date(2021, 3, 1), "G1")]
    # Four rows that day: a row without code counts only by priority; 'rara' only in the total.
    assert (day["total_raised"], day["P1_raised"], day["P2_raised"], day["P3_raised"], day["P4_raised"]) == (3, 2, 1, 0, 0)
    assert len(got) == 1


def _table(spark, prepared):
    _, _, rows, org = prepared
    facts = reports.incident_facts(rows, org, keep_modified=True)
    empty = spark.createDataFrame([], facts.select(*INCIDENT_TABLE_COLUMNS).schema)
    return merge.upsert_incident_table(empty, merge.winning_incident_updates(facts))


def test_closed_row_beats_backlog_row_of_same_report(spark, prepared):
    table = {r["incident_code"]: r for r in _table(spark, prepared).collect()}
    assert table["INC01"]["backlog_indicator"] == "closed"
    assert table["INC06"]["backlog_indicator"] == "backlog"


def _request(start, end, grain="week"):
    return DashboardRequest(start, end, ("G1",), grain)


def test_sla_shares(spark, prepared):
    table = _table(spark, prepared)
    march = {r["priority"]: (r["SLA_met_vals"], r["SLA_not_met_vals"]) for r in
             dashboard.sla_compliance(table, _request(dt.date(2021, 3, 1), dt.date(2021, 3, 1))).collect()}
    assert march == {"Critical": (50.0, 50.0), "High": (100.0, 0.0), "Low": (100.0, 0.0)}
    april = {r["priority"]: (r["SLA_met_vals"], r["SLA_not_met_vals"]) for r in
             dashboard.sla_compliance(table, _request(dt.date(2021, 4, 1), dt.date(2021, 4, 1))).collect()}
    assert april == {"Medium": (None, 100.0)}


def test_mttr_panel(spark, prepared):
    table = _table(spark, prepared)
    mttr = dashboard.mttr_by_priority(table, _request(dt.date(2021, 3, 1), dt.date(2021, 3, 1)))
    got = [(r["labels"], r["SLA_met_vals"], r["SLA_not_met_vals"])
           for r in dashboard.mttr_panel(mttr).orderBy("position").collect()]
    # Low met: INC05 (-1 h) and INC10 (1 h) average to 0.
    assert got == [("Critical", 4.0, 5.0), ("High", 8.0, None), ("Medium", None, None), ("Low", 0.0, None)]


def test_weekly_department_trend(spark, prepared):
    table = _table(spark, prepared)
    trend = dashboard.opened_trend(table, _request(dt.date(2021, 3, 1), dt.date(2021, 3, 1)), "department")
    got = {r["clean_date"]: r["n"] for r in trend.groupBy("clean_date").agg(F.sum("total_incidents").alias("n")).collect()}
    assert got == {"01-03-2021": 5, "08-03-2021": 2, "29-03-2021": 1}


def test_mid_month_bounds_match_nothing(spark, prepared):
    table = _table(spark, prepared)
    request = _request(dt.date(2021, 3, 15), dt.date(2021, 3, 31))
    assert dashboard.sla_compliance(table, request).count() == 0
    daily = reports.daily_raised_summary(prepared[2])
    kpis = [(r["key"], r["value"]) for r in dashboard.kpi_summary(daily, request).orderBy("position").collect()]
    assert kpis == [("total_raised", None), ("P1_raised", None), ("P2_raised", None),
                    ("P3_raised", None), ("P4_raised", None)]
