"""Dashboard panels for one request over the stored tables.

A request selects rows by a first-of-month column between ``start`` and
``end`` (inclusive) and by customer group, then buckets them by day, week
(Monday) or month.  The daily table feeds the KPI tiles and the priority
trend; the incident table feeds MTTR, SLA shares and the department and cause
breakdowns.  The month filter always comes first, so edge weeks are partial.

All panels are aggregations Catalyst plans with partial (map-side)
aggregation; only the finished, small panel results are numbered or packed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.config import (
    CLOSED,
    ENGLISH_PRIORITIES,
    NO_DEPARTMENT,
    PRIORITY_COUNT_COLUMNS,
    SLA_MET_LABEL,
    SLA_NOT_MET_LABEL,
    DashboardRequest,
)
from deskpulse.functions import (
    bucket_label,
    grain_bucket,
    priority_counts,
    priority_label,
    priority_rank,
    rounded_mean,
    rounded_percent,
    sla_label,
)
from deskpulse.operators.joins import bounded_broadcast
from deskpulse.operators.ordering import number_rows

def numbered_or_keyed(df: DataFrame, order: list[Column], key: list[Column],
                      numbered: bool) -> DataFrame:
    """Number the panel rows by ``order``, or leave ``position`` null and keep the sort key.

    ``key`` encodes ``order`` as an ascending struct (descending fields
    negated); :func:`dashboard_payload` sorts by it and numbers the rows while
    packing, which saves the numbering jobs when only the packed panels are
    wanted.
    """
    if numbered:
        return number_rows(df, order)
    return df.withColumn("position", F.lit(None).cast("int")).withColumn(
        "_order", F.struct(*[k.alias(f"k{i}") for i, k in enumerate(key)]))


# Calendar column holding each grain's bucket.
CALENDAR_COLUMNS = {"day": "date", "week": "week_date", "month": "month_date"}


def with_bucket(df: DataFrame, day_column: str, grain: str,
                calendar: DataFrame | None = None) -> DataFrame:
    """Add the time ``bucket`` of ``day_column`` for a grain.

    Without a calendar the bucket is computed (the day, its Monday, its first
    of month).  With a calendar (``date, week_date, month_date``) the rows are
    left-joined to it, so days it lacks fall into a null bucket; the calendar
    has one row per day of its span and is broadcast after a size check.
    """
    if calendar is None:
        return df.withColumn("bucket", grain_bucket(F.col(day_column), grain))
    days = calendar.select(F.col("date").alias("_day"),
                           F.col(CALENDAR_COLUMNS[grain]).alias("bucket"))
    return df.join(bounded_broadcast(days), F.col(day_column) == F.col("_day"), "left").drop("_day")


# --------------------------------------------------------------------------
# Request predicates
# --------------------------------------------------------------------------

def month_predicate(month: Column, request: DashboardRequest) -> Column:
    """First-of-month column within the request's bounds; reversed bounds match nothing."""
    return month.between(F.lit(request.start), F.lit(request.end))


def group_predicate(group: Column, request: DashboardRequest) -> Column:
    """Customer group in the request's list (every non-null group when the list is None)."""
    if request.groups is None:
        return group.isNotNull()
    if len(request.groups) == 0:
        return F.lit(False)
    return group.isin(*request.groups)


def select_request(df: DataFrame, month_column: str, request: DashboardRequest) -> DataFrame:
    return df.where(month_predicate(F.col(month_column), request)
                    & group_predicate(F.col("customer_company_group"), request))


def closed_for_request(incidents: DataFrame, request: DashboardRequest) -> DataFrame:
    """Closed incidents whose closing month and group match the request."""
    return select_request(incidents, "month_year_closed", request).where(
        F.col("backlog_indicator") == CLOSED)


# --------------------------------------------------------------------------
# Daily-table panels
# --------------------------------------------------------------------------

KPI_KEYS = ("total_raised", *PRIORITY_COUNT_COLUMNS)


def kpi_summary(daily: DataFrame, request: DashboardRequest) -> DataFrame:
    """Five ``key, value, position`` rows: raised incidents in total and per priority.

    Values are null when no row matches (the sums run over nothing).
    """
    totals = select_request(daily, "month_year", request).agg(
        *[F.sum(k).cast("bigint").alias(k) for k in KPI_KEYS])
    pairs = F.array(*[
        F.struct(F.lit(k).alias("key"), F.col(k).alias("value"), F.lit(i).alias("position"))
        for i, k in enumerate(KPI_KEYS, start=1)
    ])
    return totals.select(F.inline(pairs)).select(
        "key", "value", F.col("position").cast("int"))


def priority_trend(daily: DataFrame, request: DashboardRequest,
                   calendar: DataFrame | None = None, numbered: bool = True) -> DataFrame:
    """Raised incidents per priority and time bucket, numbered by bucket."""
    rows = with_bucket(select_request(daily, "month_year", request), "clean_date",
                       request.resolved_grain, calendar)
    trend = rows.groupBy("bucket").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in PRIORITY_COUNT_COLUMNS])
    trend = numbered_or_keyed(trend, [F.col("bucket")], [F.col("bucket")], numbered)
    return trend.select("bucket", bucket_label(F.col("bucket")).alias("clean_date"), "position",
                        *PRIORITY_COUNT_COLUMNS, *([] if numbered else ["_order"]))


def pack_series(rows: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """One row holding each of ``columns`` as an array in ``order`` (nulls keep their place).

    The input is a finished panel, so the packing gathers a bounded number of rows.
    """
    collected = rows.agg(F.sort_array(F.collect_list(F.struct(
        F.col(order).alias("_o"), *[F.col(c) for c in columns]))).alias("_rows"))
    def field(name: str):
        return lambda r: r[name]

    return collected.select(*[F.transform("_rows", field(c)).alias(c) for c in columns])


def priority_trend_series(trend: DataFrame) -> DataFrame:
    """The priority trend as one row of ordered arrays (labels and the four counts)."""
    return pack_series(trend, "position", ["clean_date", *PRIORITY_COUNT_COLUMNS])


# --------------------------------------------------------------------------
# Incident-table panels
# --------------------------------------------------------------------------

def mttr_by_priority(incidents: DataFrame, request: DashboardRequest) -> DataFrame:
    """Mean hours to resolve per priority and SLA outcome, 2 decimals, 0 when unknown."""
    rows = closed_for_request(incidents, request)
    grouped = rows.groupBy(
        priority_label(F.col("priority")).alias("priority"),
        priority_rank(F.col("priority")).alias("priority_rank"),
        sla_label(F.col("sla_met")).alias("sla_indicator"),
    ).agg(F.sum("time_to_resolution").alias("_hours"),
          F.count("time_to_resolution").alias("_n"),
          F.count(F.lit(1)).alias("incidents"))
    mttr = F.coalesce(rounded_mean(F.col("_hours"), F.col("_n"), 2), F.lit(0.0))
    return grouped.select("priority", "priority_rank", "sla_indicator",
                          mttr.alias("mttr"), "incidents")


def mttr_panel(mttr: DataFrame) -> DataFrame:
    """Always four rows, Critical to Low: met and missed MTTR side by side.

    A missing outcome gives null, except Critical's missed value, which is 0.
    """
    def value(label: str, outcome: str) -> Column:
        return F.max(F.when((F.col("priority") == label) & (F.col("sla_indicator") == outcome),
                            F.col("mttr")))

    aggregated = mttr.agg(*[
        value(label, outcome).alias(f"{label}|{outcome}")
        for label in ENGLISH_PRIORITIES for outcome in (SLA_MET_LABEL, SLA_NOT_MET_LABEL)
    ])
    rows = []
    for position, label in enumerate(ENGLISH_PRIORITIES, start=1):
        missed = F.col(f"`{label}|{SLA_NOT_MET_LABEL}`")
        if label == "Critical":
            missed = F.coalesce(missed, F.lit(0.0))
        rows.append(F.struct(
            F.lit(label).alias("labels"), F.lit(position).alias("position"),
            F.col(f"`{label}|{SLA_MET_LABEL}`").alias("SLA_met_vals"),
            missed.alias("SLA_not_met_vals"),
        ))
    return aggregated.select(F.inline(F.array(*rows))).select(
        "labels", F.col("position").cast("int"), "SLA_met_vals", "SLA_not_met_vals")


def sla_shares(closed: DataFrame, keys: list[Column]) -> DataFrame:
    """Per ``keys``: distinct closed codes and the percentages that met and missed the SLA.

    The met share is null when none met; the missed share is 0 when none missed.
    """
    grouped = closed.groupBy(*keys).agg(
        F.count_distinct("incident_code").alias("total_incidents"),
        F.count_if(F.col("sla_met")).alias("_met"),
        F.count_if(~F.col("sla_met")).alias("_missed"),
    )
    met = F.when(F.col("_met") > 0, rounded_percent(F.col("_met"), F.col("total_incidents"), 4))
    missed = F.coalesce(
        F.when(F.col("_missed") > 0,
               rounded_percent(F.col("_missed"), F.col("total_incidents"), 4)),
        F.lit(0.0))
    return grouped.withColumns({"SLA_met_vals": met, "SLA_not_met_vals": missed}).drop(
        "_met", "_missed")


def sla_compliance(incidents: DataFrame, request: DashboardRequest,
                   numbered: bool = True) -> DataFrame:
    """SLA met and missed shares per priority, numbered by volume then priority."""
    shares = sla_shares(closed_for_request(incidents, request), [
        priority_label(F.col("priority")).alias("priority"),
        priority_rank(F.col("priority")).alias("priority_rank"),
    ])
    order = [F.col("total_incidents"), F.col("priority_rank")]
    shares = numbered_or_keyed(shares, order, order, numbered)
    return shares.select("priority", "total_incidents", "SLA_met_vals", "SLA_not_met_vals",
                         "position", *([] if numbered else ["_order"]))


def sla_trend(incidents: DataFrame, request: DashboardRequest,
              calendar: DataFrame | None = None) -> DataFrame:
    """SLA met share per closing-time bucket for the request's closed incidents.

    Buckets follow the request's grain over the resolution day; the share is
    100 * met / distinct codes, 4 decimals half away from zero (null when none
    met), numbered by bucket.
    """
    closed = closed_for_request(incidents, request).withColumn(
        "_closed_day", F.to_date("resolution_tstamp"))
    rows = with_bucket(closed, "_closed_day", request.resolved_grain, calendar)
    grouped = rows.groupBy("bucket").agg(
        F.count_distinct("incident_code").alias("closed_incidents"),
        F.count_if(F.col("sla_met")).alias("met"),
        F.count_if(~F.col("sla_met")).alias("missed"),
    )
    share = F.when(F.col("met") > 0, rounded_percent(F.col("met"), F.col("closed_incidents"), 4))
    trend = number_rows(grouped.withColumn("met_pct", share), [F.col("bucket").asc_nulls_first()])
    return trend.select("bucket", bucket_label(F.col("bucket")).alias("label"), "position",
                        "closed_incidents", "met", "missed", "met_pct")


def department_name_or_default(column: str = "department_name") -> Column:
    return F.coalesce(F.col(column), F.lit(NO_DEPARTMENT))


def opened_trend(incidents: DataFrame, request: DashboardRequest, by: str,
                 calendar: DataFrame | None = None, numbered: bool = True) -> DataFrame:
    """Incidents opened per time bucket and department (``by='department'``) or cause.

    ``total_incidents`` counts distinct codes; the priority counts count rows.
    A missing department is named ``No Department Specified``; a missing cause
    stays a null name.
    """
    name = department_name_or_default() if by == "department" else F.col("inc_type")
    rows = with_bucket(select_request(incidents, "month_year_opened", request), "clean_date",
                       request.resolved_grain, calendar)
    trend = rows.groupBy("bucket", name.alias("name")).agg(F.count_distinct("incident_code").alias("total_incidents"),
          *priority_counts(F.col("priority")))
    trend = numbered_or_keyed(trend, [F.col("bucket"), F.col("name").asc_nulls_first()],
                              [F.col("bucket"), F.col("name")], numbered)
    return trend.select("bucket", bucket_label(F.col("bucket")).alias("clean_date"), "name",
                        "total_incidents", "position", *PRIORITY_COUNT_COLUMNS,
                        *([] if numbered else ["_order"]))


def opened_totals(trend: DataFrame, drop_null_name: bool = False,
                  numbered: bool = True) -> DataFrame:
    """Trend rows summed over buckets per name, numbered largest first then by name."""
    rows = trend.where(F.col("name").isNotNull()) if drop_null_name else trend
    totals = rows.groupBy("name").agg(
        F.sum("total_incidents").cast("bigint").alias("total_incidents"),
        *[F.sum(c).cast("bigint").alias(c) for c in PRIORITY_COUNT_COLUMNS])
    totals = numbered_or_keyed(totals, [F.col("total_incidents").desc(), F.col("name").asc()],
                               [-F.col("total_incidents"), F.col("name")], numbered)
    return totals.select("name", "total_incidents", "position", *PRIORITY_COUNT_COLUMNS,
                         *([] if numbered else ["_order"]))


NO_CAUSE = "No Cause Specified"


def distinct_labels(names: list[str], taken: tuple[str, ...]) -> list[str]:
    """``names`` as column names: one that differs from an earlier one by case at most gets a number."""
    used = {t.lower() for t in taken}
    labels = []
    for name in names:
        label, number = name, 2
        while label.lower() in used:
            label, number = f"{name} ({number})", number + 1
        used.add(label.lower())
        labels.append(label)
    return labels


def opened_pivot(trend: DataFrame, names: list[str] | None = None, null_name: str = NO_CAUSE) -> DataFrame:
    """Wide trend: one row per bucket, one column per name, incidents opened (0 for gaps).

    ``names`` fixes the columns; without it the distinct names are found first,
    in order.  A null name becomes ``null_name``.  Any text may be a name: see
    :func:`distinct_labels` for names that can't be told apart as columns.
    """
    rows = trend.select("bucket", "clean_date",
                        F.coalesce(F.col("name"), F.lit(null_name)).alias("name"),
                        "total_incidents")
    if names is None:
        names = sorted(r["name"] for r in rows.select("name").distinct().collect())
    keys = ("bucket", "clean_date")
    places = [f"c{i}" for i in range(len(names))]
    pivoted = rows.groupBy(*keys).pivot("name", names).agg(F.sum("total_incidents")).toDF(*keys, *places)
    filled = pivoted.fillna(0, subset=places) if places else pivoted
    return filled.orderBy("bucket").toDF(*keys, *distinct_labels(names, keys))


PANEL_NAMES = (
    "summary_data", "raised_TS_prio", "mttr_data", "mttr_perc", "department_raised_TS",
    "department_raised_total", "cause_raised_TS", "cause_raised_total",
)


def dashboard_panels(incidents: DataFrame, daily: DataFrame, request: DashboardRequest,
                     numbered: bool = True) -> dict:
    """All eight panels of one request, as DataFrames keyed by panel name.

    With ``numbered=False`` the ordered panels carry their sort key instead
    of a position, for :func:`dashboard_payload` to number while packing.
    """
    department = opened_trend(incidents, request, "department", numbered=numbered)
    cause = opened_trend(incidents, request, "cause", numbered=numbered)
    return {
        "summary_data": kpi_summary(daily, request),
        "raised_TS_prio": priority_trend(daily, request, numbered=numbered),
        "mttr_data": mttr_panel(mttr_by_priority(incidents, request)),
        "mttr_perc": sla_compliance(incidents, request, numbered=numbered),
        "department_raised_TS": department,
        "department_raised_total": opened_totals(department.drop("_order") if not numbered else department,
                                                 numbered=numbered),
        "cause_raised_TS": cause,
        "cause_raised_total": opened_totals(cause.drop("_order") if not numbered else cause,
                                            drop_null_name=True, numbered=numbered),
    }


def _unpacker(columns: list[str], keyed: bool):
    """Element function for ``transform``: the packed record, numbered by index when keyed."""
    if not keyed:
        return lambda x: x["r"]
    return lambda x, i: F.struct(*[
        (i + 1).cast("int").alias(c) if c == "position" else x["r"][c].alias(c) for c in columns])


def dashboard_payload(panels: dict) -> DataFrame:
    """One row per panel: ``panel, position, rows, payload`` with the panel's rows as JSON.

    Each panel is packed into a JSON array of its records in panel order.
    """
    packed = []
    for position, name in enumerate(PANEL_NAMES, start=1):
        df = panels[name]
        columns = [c for c in df.columns if c != "_order"]
        if "_order" in df.columns:
            sort_key = F.col("_order")
        elif "position" in df.columns:
            sort_key = F.col("position")
        else:
            sort_key = F.lit(0)
        record = F.struct(*[F.col(c) for c in columns])
        rows = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.sort_array(F.collect_list(F.struct(sort_key.alias("_o"), record.alias("r")))).alias("_l"),
        )

        packed.append(rows.select(
            F.lit(name).alias("panel"), F.lit(position).alias("position"), "rows",
            F.to_json(F.transform("_l", _unpacker(columns, "_order" in df.columns)),
                      {"ignoreNullFields": "false"}).alias("payload")))
    result = packed[0]
    for df in packed[1:]:
        result = result.unionByName(df)
    return result
