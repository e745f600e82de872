"""Properties checked against brute-force Python versions on generated input."""

from __future__ import annotations

import datetime as dt
import os
import re
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskpulse.config import DashboardRequest
from deskpulse.functions import parse_day_first_timestamp, rounded_mean, rounded_percent
from deskpulse.operators import dashboard, merge
from deskpulse.operators.ordering import top_k_per_group
from deskpulse.sources.tables import read_table
from tests.conftest import data_root

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def half_away(value: Fraction, digits: int) -> float:
    scaled = value * 10 ** digits
    magnitude = (abs(scaled) * 2 + 1) // 2
    return float((magnitude if scaled >= 0 else -magnitude) / 10 ** digits)


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**7, 10**7), st.integers(1, 10**5)), min_size=1, max_size=60))
def test_rounded_mean_is_exact_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r[0] for r in df.select(rounded_mean(F.col("s"), F.col("n"), 2)).collect()]
    assert got == [half_away(Fraction(s, n), 2) for s, n in pairs]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=60))
def test_rounded_percent_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "p long, w long")
    got = [r[0] for r in df.select(rounded_percent(F.col("p"), F.col("w"), 4)).collect()]
    assert got == [half_away(Fraction(100 * p, w), 4) for p, w in pairs]


def brute_parse(text):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) +(\d{1,2}):(\d{1,2})", text) if text is not None else None
    if not m:
        return None
    d, mo, y, h, mi = map(int, m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi)
    except ValueError:
        return None


time_texts = st.one_of(
    st.builds(lambda d, m, y, sp, h, mi, pad: (f"{d:0{pad}d}/{m:0{pad}d}/{y}{' ' * sp}{h:0{pad}d}:{mi:0{pad}d}"),
              st.integers(0, 35), st.integers(0, 14), st.integers(1900, 2100), st.integers(0, 3),
              st.integers(0, 26), st.integers(0, 61), st.sampled_from([1, 2])),
    st.text(alphabet="0123456789/: -T", max_size=18),
)


@SETTINGS
@given(st.lists(time_texts, min_size=1, max_size=80))
def test_timestamp_parser_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day_first_timestamp(F.col("t"))).collect()]
    assert got == [brute_parse(t) for t in texts]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 20), st.text("xyz", min_size=1, max_size=3)),
                min_size=1, max_size=80), st.integers(1, 5))
def test_top_k_per_group_matches_sorting(spark, rows, k):
    rows = list({(g, v, c) for g, v, c in rows})
    df = spark.createDataFrame(rows, "g string, v int, c string")
    got = sorted((r["g"], r["rank"], r["v"], r["c"]) for r in top_k_per_group(
        df, ["g"], [F.col("v").desc(), F.col("c").asc()], k, salt_buckets=4).collect())
    want = []
    for g in sorted({r[0] for r in rows}):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:k]
        want += [(g, i, v, c) for i, (_, v, c) in enumerate(ordered, start=1)]
    assert got == sorted(want)


def test_upsert_is_idempotent(spark):
    folder = os.path.join(data_root(), "sf0.001")
    from deskpulse.plans.reports import prepare_reports
    from deskpulse.sources.tables import ReportInputs

    prepared = prepare_reports(ReportInputs.load(spark, folder))
    updates = merge.winning_incident_updates(prepared.facts())
    store = read_table(spark, folder, "incident_store")
    once = merge.upsert_incident_table(store, updates)
    twice = merge.upsert_incident_table(once, updates)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == once.select("incident_code").distinct().count()


def test_trend_sums_to_kpis_at_every_grain(spark):
    daily = read_table(spark, os.path.join(data_root(), "sf0.01"), "daily_store")
    for grain in ("day", "week", "month", "quarter"):
        request = DashboardRequest(dt.date(2019, 3, 1), dt.date(2020, 2, 15), None, grain)
        kpi = {r["key"]: r["value"] for r in dashboard.kpi_summary(daily, request).collect()}
        sums = dashboard.priority_trend(daily, request).agg(
            *[F.sum(c).alias(c) for c in ("P1_raised", "P2_raised", "P3_raised", "P4_raised")]).first()
        assert all(sums[c] == kpi[c] for c in ("P1_raised", "P2_raised", "P3_raised", "P4_raised")), grain


def test_pivot_columns_sum_to_totals(spark):
    incidents = read_table(spark, os.path.join(data_root(), "sf0.01"), "incident_store")
    request = DashboardRequest(dt.date(2019, 7, 1), dt.date(2020, 6, 15), None, "week")
    trend = dashboard.opened_trend(incidents, request, "department")
    totals = {r["name"]: r["total_incidents"] for r in dashboard.opened_totals(trend).collect()}
    pivot = dashboard.opened_pivot(trend)
    sums = pivot.agg(*[F.sum(F.col(f"`{c}`")).alias(c) for c in pivot.columns
                       if c not in ("bucket", "clean_date")]).first().asDict()
    assert sums == totals


def test_met_and_missed_shares_add_to_100(spark):
    incidents = read_table(spark, os.path.join(data_root(), "sf0.01"), "incident_store")
    request = DashboardRequest(dt.date(2019, 1, 1), dt.date(2020, 12, 1), None, "month")
    known = incidents.where(F.col("sla_met").isNotNull())
    for r in dashboard.sla_compliance(known, request).collect():
        assert abs((r["SLA_met_vals"] or 0) + r["SLA_not_met_vals"] - 100) < 1e-3


def test_calendar_join_gives_computed_buckets(spark):
    from deskpulse.operators.calendar import calendar_for

    folder = os.path.join(data_root(), "sf0.01")
    incidents = read_table(spark, folder, "incident_store")
    daily = read_table(spark, folder, "daily_store")
    calendar = calendar_for(incidents, "clean_date")
    for grain in ("day", "week", "month"):
        request = DashboardRequest(dt.date(2019, 7, 1), dt.date(2020, 6, 15), None, grain)
        for computed, joined in (
            (dashboard.opened_trend(incidents, request, "department"),
             dashboard.opened_trend(incidents, request, "department", calendar)),
            (dashboard.priority_trend(daily, request),
             dashboard.priority_trend(daily, request, calendar)),
        ):
            assert sorted(map(tuple, computed.collect())) == sorted(map(tuple, joined.collect())), grain


def test_hours_do_not_depend_on_session_time_zone(spark):
    from deskpulse.functions import floored_hours_between

    # Both spans cross a daylight-saving change in Europe/Madrid (made-up times).
    rows = [(dt.datetime(2021, 3, 28, 1, 30), dt.datetime(2021, 3, 28, 3, 30)),
            (dt.datetime(2021, 10, 31, 1, 30), dt.datetime(2021, 10, 31, 3, 29))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
        got = [r[0] for r in df.select(floored_hours_between(F.col("a"), F.col("b"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [2, 1]


def brute_date(text):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", text) if text is not None else None
    if not m:
        return None
    d, mo, y = map(int, m.groups())
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


date_texts = st.one_of(
    st.builds(lambda d, m, y, pad, tail: f"{d:0{pad}d}/{m:0{pad}d}/{y}{tail}",
              st.integers(0, 35), st.integers(0, 14), st.integers(1000, 2100), st.sampled_from([1, 2]),
              st.sampled_from(["", " ", " 10:00", "x"])),
    st.text(alphabet="0123456789/ ", max_size=12),
)


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=80))
def test_date_parser_matches_brute_force(spark, texts):
    from deskpulse.functions import parse_day_first_date

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day_first_date(F.col("t"))).collect()]
    assert got == [brute_date(t) for t in texts]


def test_winners_with_one_code_holding_a_third_of_all_rows(spark):
    # Made-up facts: code HOT appears in a third of the rows across many reports.
    from deskpulse.config import INCIDENT_TABLE_COLUMNS

    base = dt.datetime(2021, 1, 1)
    rows = []
    for i in range(3000):
        code = "HOT" if i % 3 == 0 else f"C{i % 97}"
        rows.append((f"/r/{i % 40:02d}.xlsx", base + dt.timedelta(days=i % 40, seconds=i % 7), i,
                     code, "closed" if i % 5 else "backlog", f"g{i}"))
    facts = spark.createDataFrame(
        rows, "path string, modified timestamp, row_idx bigint, incident_code string, "
              "backlog_indicator string, customer_company_group string")
    for column in INCIDENT_TABLE_COLUMNS:
        if column not in facts.columns:
            facts = facts.withColumn(column, F.lit(None).cast("string"))
    got = {r["incident_code"]: (r["source_path"], r["customer_company_group"])
           for r in merge.winning_incident_updates(facts).collect()}

    def rank(r):
        return (-r[1].timestamp(), r[0], 0 if r[4] == "closed" else 1, -r[2])

    want = {}
    for r in sorted(rows, key=rank):
        want.setdefault(r[3], (r[0], r[5]))
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(-50, 50), st.text("pqr", max_size=3)), max_size=300, unique=True))
def test_number_rows_matches_sorting(spark, rows):
    from deskpulse.operators.ordering import number_rows

    df = spark.createDataFrame(rows, "a int, b string").repartition(5)
    got = sorted((r["a"], r["b"], r["position"]) for r in number_rows(
        df, [F.col("a").desc(), F.col("b").asc()]).collect())
    ordered = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert got == sorted((a, b, i) for i, (a, b) in enumerate(ordered, start=1))
