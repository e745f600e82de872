"""Jobs over the whole stored history (``incident_store`` and ``daily_store``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.operators import forecast, history
from deskpulse.operators.calendar import calendar_for
from deskpulse.plans.tables import write_table
from deskpulse.session import new_run_dir
from deskpulse.sources.tables import read_table


def _incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_store")


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_store")


def monthly_sla_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SLA compliance per closing month, customer group and priority over the whole store."""
    return history.monthly_sla_by_group(_incidents(spark, tables_dir))


def backlog_at_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open incidents at each month end by priority, rebuilt from creation and resolution times."""
    return history.backlog_at_month_end(_incidents(spark, tables_dir))


def backlog_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age bands of the stored backlog per priority at the store's cut-off."""
    return history.backlog_aging(_incidents(spark, tables_dir))


def sla_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every closed incident that missed its SLA, with the hours over the threshold."""
    return history.sla_breaches(_incidents(spark, tables_dir))


def worst_breaches_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest SLA breaches per priority."""
    return history.worst_breaches(history.sla_breaches(_incidents(spark, tables_dir)), 10)


def raised_closed_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents opened and closed per month and group, and the net change of the backlog."""
    return history.raised_closed_flow(_incidents(spark, tables_dir))


def mttr_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean and largest hours to resolve per priority."""
    return history.mttr_trend(_incidents(spark, tables_dir))


def priority_mix_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each priority within each customer group."""
    return history.priority_mix_by_group(_incidents(spark, tables_dir))


def department_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents opened and breached per month and top-level department unit."""
    return history.department_rollup(_incidents(spark, tables_dir))


def sla_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SLA compliance per department and priority."""
    return history.sla_by_department(_incidents(spark, tables_dir))


def raised_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents by weekday and hour of creation, per priority."""
    return history.raised_heatmap(_incidents(spark, tables_dir))


def cause_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each cause within each department."""
    return history.cause_by_department(_incidents(spark, tables_dir))


def group_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer group names stored under case or surrounding-space variants."""
    return history.group_name_variants(_incidents(spark, tables_dir), _daily(spark, tables_dir))


def store_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily raised counts against incidents opened, per month and group."""
    return history.store_reconciliation(_incidents(spark, tables_dir), _daily(spark, tables_dir))


def sla_policy_whatif(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compliance under the current SLA hours and a stricter candidate policy."""
    return history.sla_policy_whatif(_incidents(spark, tables_dir))


def resolution_hours_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile hours to resolve per priority."""
    return history.resolution_hours_quantiles(_incidents(spark, tables_dir))


def department_mttr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and largest hours to resolve per department and priority."""
    return history.department_mttr(_incidents(spark, tables_dir))


def calendar_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day, week and month calendar spanning the stored incidents' creation days."""
    return calendar_for(_incidents(spark, tables_dir), "clean_date")


def export_incident_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Incident table with ISO date and time text, written as Parquet and read back."""
    exported = history.export_incident_table(_incidents(spark, tables_dir))
    path = out_dir or new_run_dir(spark, "export_incident_table")
    write_table(exported, path)
    return spark.read.parquet(path)


def raised_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's daily raised incidents for the next four weeks, and a trial over the last four."""
    return forecast.raised_forecast(_daily(spark, tables_dir))
