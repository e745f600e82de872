"""Dashboard jobs over the stored tables for one request (the standard request by default)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.config import STANDARD_REQUEST, DashboardRequest
from deskpulse.operators import dashboard as panels
from deskpulse.sources.tables import read_table


def _incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_store")


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_store")


def kpi_summary(spark: SparkSession, tables_dir: str,
                request: DashboardRequest = STANDARD_REQUEST) -> DataFrame:
    """KPI tiles: raised incidents in total and per priority."""
    return panels.kpi_summary(_daily(spark, tables_dir), request)


def priority_trend(spark: SparkSession, tables_dir: str,
                   request: DashboardRequest = STANDARD_REQUEST) -> DataFrame:
    """Raised incidents per priority and bucket at the request's grain."""
    return panels.priority_trend(_daily(spark, tables_dir), request)


def priority_trend_monthly(spark: SparkSession, tables_dir: str,
                           request: DashboardRequest = STANDARD_REQUEST) -> DataFrame:
    """The priority trend with monthly buckets."""
    monthly = DashboardRequest(request.start, request.end, request.groups, "month")
    return panels.priority_trend(_daily(spark, tables_dir), monthly)


def priority_trend_series(spark: SparkSession, tables_dir: str,
                          request: DashboardRequest = STANDARD_REQUEST) -> DataFrame:
    """The priority trend packed as one row of ordered arrays."""
    return panels.priority_trend_series(priority_trend(spark, tables_dir, request))


def mttr_by_priority(spark: SparkSession, tables_dir: str,
                     request: DashboardRequest = STANDARD_REQUEST) -> DataFrame:
    """Mean hours to resolve per priority and SLA outcome."""
    return panels.mttr_by_priority(_incidents(spark, tables_dir), request).drop("incidents")


def mttr_panel(spark: SparkSession, tables_dir: str,
               request: DashboardRequest = STANDARD_REQUEST) -> DataFrame:
    """MTTR chart rows for the four priorities."""
    return panels.mttr_panel(panels.mttr_by_priority(_incidents(spark, tables_dir), request))


def sla_compliance(spark: SparkSession, tables_dir: str,
                   request: DashboardRequest = STANDARD_REQUEST) -> DataFrame:
    """SLA met and missed shares per priority."""
    return panels.sla_compliance(_incidents(spark, tables_dir), request)


def sla_trend(spark: SparkSession, tables_dir: str,
              request: DashboardRequest = STANDARD_REQUEST) -> DataFrame:
    """SLA met share per closing week (the request's grain) for the request."""
    return panels.sla_trend(_incidents(spark, tables_dir), request)


def department_trend(spark: SparkSession, tables_dir: str,
                     request: DashboardRequest = STANDARD_REQUEST) -> DataFrame:
    """Incidents opened per bucket and department."""
    return panels.opened_trend(_incidents(spark, tables_dir), request, "department")


def cause_trend(spark: SparkSession, tables_dir: str,
                request: DashboardRequest = STANDARD_REQUEST) -> DataFrame:
    """Incidents opened per bucket and cause."""
    return panels.opened_trend(_incidents(spark, tables_dir), request, "cause")


def department_totals(spark: SparkSession, tables_dir: str,
                      request: DashboardRequest = STANDARD_REQUEST) -> DataFrame:
    """Departments ranked by incidents opened."""
    return panels.opened_totals(
        panels.opened_trend(_incidents(spark, tables_dir), request, "department", numbered=False).drop("_order"))


def cause_totals(spark: SparkSession, tables_dir: str,
                 request: DashboardRequest = STANDARD_REQUEST) -> DataFrame:
    """Causes ranked by incidents opened (the missing cause left out)."""
    return panels.opened_totals(
        panels.opened_trend(_incidents(spark, tables_dir), request, "cause", numbered=False).drop("_order"),
        drop_null_name=True)


def department_pivot(spark: SparkSession, tables_dir: str,
                     request: DashboardRequest = STANDARD_REQUEST) -> DataFrame:
    """Wide department trend: a column per department."""
    return panels.opened_pivot(
        panels.opened_trend(_incidents(spark, tables_dir), request, "department", numbered=False))


def cause_pivot(spark: SparkSession, tables_dir: str,
                request: DashboardRequest = STANDARD_REQUEST) -> DataFrame:
    """Wide cause trend: a column per cause."""
    return panels.opened_pivot(
        panels.opened_trend(_incidents(spark, tables_dir), request, "cause", numbered=False))


def dashboard(spark: SparkSession, tables_dir: str,
              request: DashboardRequest = STANDARD_REQUEST) -> DataFrame:
    """All eight panels of a request, one row per panel with its rows as JSON."""
    return panels.dashboard_payload(panels.dashboard_panels(
        _incidents(spark, tables_dir), _daily(spark, tables_dir), request, numbered=False))
