"""Jobs over the uploaded reports: validation, landing, facts, audits and ingest.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``report_files``, ``sheet_rows`` and ``org_map_rows`` (and, for the ingest
jobs, the stored ``incident_store`` and ``daily_store``) as Parquet.  Jobs
that must persist tables write them to a fresh folder under the session's
shared folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import BACKLOG_SHEET, CLOSED_SHEET, RAISED_SHEET
from deskpulse.operators import audit, history, merge, reports, versions
from deskpulse.operators.joins import bounded_broadcast, keep, persisted_scope
from deskpulse.plans.report_tables import ReportTables
from deskpulse.plans.tables import read_daily_table, write_daily_table, write_table
from deskpulse.session import new_run_dir
from deskpulse.sources.org_map import org_map_conflicts as _org_map_conflicts
from deskpulse.sources.org_map import org_map_scan as _org_map_scan
from deskpulse.sources.tables import ReportInputs, read_table, table_path


class NoValidReportError(RuntimeError):
    """Raised when an ingest run finds no file that validates as a report."""


class PreparedReports:
    """Shared intermediate results of one run over the uploaded reports.

    The sheet index and file status are small (one row per sheet and per
    file) and kept in memory for the run; the data rows and the department
    lookup are built on first use, so a job that only needs file statuses
    never touches the row-level data.  ``few_reports`` says that the inputs
    hold a few reports of a larger table, whose rows are then dealt out evenly.
    """

    def __init__(self, inputs: ReportInputs, only_latest: bool = False, persist_rows: bool = False,
                 status: DataFrame | None = None, few_reports: bool = False):
        self.inputs = inputs
        self.only_latest = only_latest
        self.persist_rows = persist_rows
        self.few_reports = few_reports or only_latest
        self.index = keep(reports.sheet_index(inputs.sheet_rows))
        self.status = keep(reports.file_status(inputs.report_files, self.index) if status is None else status)
        self._data_rows = None
        self._org_map = None

    @property
    def data_rows(self) -> DataFrame:
        """Non-blank rows under the header of the valid reports (or of the newest one)."""
        if self._data_rows is None:
            chosen = (reports.latest_report(self.status) if self.only_latest
                      else reports.valid_reports(self.status))
            rows = reports.report_data_rows(self.inputs.sheet_rows, self.index, chosen,
                                            spread=self.few_reports)
            if self.persist_rows:
                rows = keep(rows)
            self._data_rows = rows
        return self._data_rows

    @property
    def org_map(self) -> DataFrame:
        if self._org_map is None:
            self._org_map = _org_map_scan(self.inputs.org_map_rows)
        return self._org_map

    def facts(self, keep_modified: bool = True) -> DataFrame:
        return reports.incident_facts(self.data_rows, self.org_map, keep_modified=keep_modified)

    def daily(self, keep_modified: bool = True) -> DataFrame:
        return reports.daily_raised_summary(self.data_rows, keep_modified=keep_modified)


def prepare_reports(inputs: ReportInputs, only_latest: bool = False,
                    persist_rows: bool = False) -> PreparedReports:
    """Sheet index, file status and (on demand) the data rows of valid reports or the newest one."""
    return PreparedReports(inputs, only_latest=only_latest, persist_rows=persist_rows)


def _prepared(spark: SparkSession, tables_dir: str, **kwargs) -> PreparedReports:
    return prepare_reports(ReportInputs.load(spark, tables_dir), **kwargs)


# --------------------------------------------------------------------------
# Files, sheets and the department map
# --------------------------------------------------------------------------

def validate_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load status of every listed file."""
    return _prepared(spark, tables_dir).status


def latest_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest valid report (one row)."""
    return reports.latest_report(_prepared(spark, tables_dir).status)


def promote_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header row, width and data/blank row counts of every decoded sheet."""
    sheet_rows = read_table(spark, tables_dir, "sheet_rows")
    return reports.promote_header(sheet_rows)


def org_map_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department code to department path lookup."""
    return _org_map_scan(read_table(spark, tables_dir, "org_map_rows"))


def org_map_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department codes listed more than once in the map."""
    return _org_map_conflicts(read_table(spark, tables_dir, "org_map_rows"))


# --------------------------------------------------------------------------
# Row-level outputs
# --------------------------------------------------------------------------

def landing_incident_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Closed and backlog rows of valid reports as a named all-text table, written and read back."""
    rows = reports.landing_incident_rows(_prepared(spark, tables_dir).data_rows)
    path = out_dir or new_run_dir(spark, "landing_incident_rows")
    write_table(rows, path)
    return spark.read.parquet(path)


def landing_raised_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raised rows of valid reports as a named all-text table, written and read back."""
    rows = reports.landing_raised_rows(_prepared(spark, tables_dir).data_rows)
    path = out_dir or new_run_dir(spark, "landing_raised_rows")
    write_table(rows, path)
    return spark.read.parquet(path)


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report data rows the load cannot use, with a reason each."""
    return reports.rejected_rows(_prepared(spark, tables_dir).data_rows)


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-modified dates of every report data row."""
    return reports.parse_last_modified(_prepared(spark, tables_dir).data_rows)


def incident_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed incident facts of all valid reports, before any upsert."""
    return _prepared(spark, tables_dir).facts(keep_modified=False)


def daily_raised_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-report daily raised counts per customer group."""
    return _prepared(spark, tables_dir).daily(keep_modified=False)


# --------------------------------------------------------------------------
# Audits
# --------------------------------------------------------------------------

def incident_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per incident code: rows on each sheet and the first and last report listing it."""
    return audit.incident_lifecycle(_prepared(spark, tables_dir).data_rows)


def reopened_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents a newer report shows in backlog after the latest report that closed them."""
    return audit.reopened_incidents(_prepared(spark, tables_dir).facts())


def sheet_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents listed on both the closed and the backlog sheet of one report."""
    return audit.sheet_conflicts(_prepared(spark, tables_dir).data_rows)


def repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical data rows within one sheet of a report."""
    return audit.repeated_rows(_prepared(spark, tables_dir).data_rows)


def late_raised_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raised rows created in a month before their report's month."""
    return audit.late_raised_rows(_prepared(spark, tables_dir).data_rows)


def daily_count_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily keys whose raised totals differ between reports, and the total kept."""
    return audit.daily_count_revisions(_prepared(spark, tables_dir).daily())


def unmapped_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department codes in the reports that the department map does not list."""
    prepared = _prepared(spark, tables_dir)
    return audit.unmapped_departments(prepared.facts(), prepared.org_map)


def approx_distinct_incidents_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raised incidents per creation month."""
    return audit.approx_distinct_incidents_by_month(_prepared(spark, tables_dir).data_rows)


def approx_top_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department codes with the most fact rows, for skew monitoring."""
    return audit.heaviest_department_codes(_prepared(spark, tables_dir).facts())


# --------------------------------------------------------------------------
# Upserts and ingest
# --------------------------------------------------------------------------

def upsert_daily(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily table after upserting every valid report's daily counts; written and read back."""
    prepared = _prepared(spark, tables_dir)
    store = read_table(spark, tables_dir, "daily_store")
    table = merge.upsert_daily_table(store, merge.winning_daily_updates(prepared.daily()))
    path = out_dir or new_run_dir(spark, "upsert_daily")
    write_daily_table(table, path)
    return read_daily_table(spark, path)


def rebuild_daily_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily table with every raised incident counted once over all reports; written and read back.

    Unlike the upsert, a later report that repeats only a few of a day's
    incidents doesn't replace the full count of that day.
    """
    recounted = reports.recounted_daily(_prepared(spark, tables_dir).data_rows)
    path = out_dir or new_run_dir(spark, "rebuild_daily_table")
    write_daily_table(merge.keep_larger_daily(read_table(spark, tables_dir, "daily_store"), recounted), path)
    return read_daily_table(spark, path)


def upsert_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the backfill merge does to each updated incident code."""
    prepared = _prepared(spark, tables_dir)
    store = read_table(spark, tables_dir, "incident_store")
    return merge.incident_merge_actions(store, merge.winning_incident_updates(prepared.facts()))


def run_ingest(spark: SparkSession, inputs: ReportInputs, incident_store: DataFrame | str,
               daily_store: DataFrame | str, out_dir: str, only_latest: bool = False) -> ReportTables:
    """Load valid reports (all, or only the newest) into the incident and daily tables under ``out_dir``.

    The stores are rows, or paths of Parquet tables that stay in place; they
    count only if ``out_dir`` has no tables yet.  Writes, in order: every listed
    file's status, the rejected rows with their reasons, the daily table and the
    incident table.  Only touched months are written.  The result depends on the
    inputs, not on file order, and loading the same reports again changes nothing.
    """
    tables = ReportTables(spark, out_dir)
    with persisted_scope():
        prepared = prepare_reports(inputs, only_latest=only_latest, persist_rows=True)
        if only_latest and reports.latest_report(prepared.status).limit(1).count() == 0:
            raise NoValidReportError("no listed file validates as a report")
        tables.start(incident_store, daily_store)
        tables.load(prepared)
    return tables


def ingest_stored(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  only_latest: bool = False) -> ReportTables:
    """Load the listed reports into tables that begin with ``incident_store`` and ``daily_store``."""
    return run_ingest(
        spark, ReportInputs.load(spark, tables_dir), table_path(tables_dir, "incident_store"),
        table_path(tables_dir, "daily_store"), out_dir or new_run_dir(spark, "ingest"), only_latest=only_latest)


def ingest_all_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill every valid report into the stored tables; returns the incident table."""
    return ingest_stored(spark, tables_dir, out_dir).incident_table()


def ingest_latest_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the newest valid report into the stored tables; returns the incident table."""
    return ingest_stored(spark, tables_dir, out_dir, only_latest=True).incident_table()


def incident_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every state each incident has had across loads, with the time it held; written and read back."""
    chains = versions.incident_versions(read_table(spark, tables_dir, "incident_store"),
                                        _prepared(spark, tables_dir).facts())
    path = out_dir or new_run_dir(spark, "incident_history")
    write_table(chains.select(*versions.VERSION_COLUMNS), path)
    return spark.read.parquet(path)


def sla_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which report changed past months' closed and met incidents, and by how much."""
    chains = versions.incident_versions(read_table(spark, tables_dir, "incident_store"),
                                        _prepared(spark, tables_dir).facts())
    return versions.sla_restatements(chains)


def current_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open incidents after a full backfill, with hours open and SLA overrun."""
    return history.current_backlog(ingest_all_reports(spark, tables_dir))


def resolution_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each priority's incidents still open after so many hours, after a full backfill."""
    return history.resolution_curve(ingest_all_reports(spark, tables_dir))


def post_load_sla_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill, then monthly SLA compliance per group and priority on the refreshed table."""
    return history.monthly_sla_by_group(ingest_all_reports(spark, tables_dir))


def file_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid report's rows read, rejected, kept and winning in a backfill."""
    prepared = _prepared(spark, tables_dir, persist_rows=True)
    rows = prepared.data_rows
    facts = prepared.facts()
    daily = prepared.daily()
    metrics = ("closed_rows", "backlog_rows", "raised_rows", "rejected_rows", "kept_rows",
               "winning_codes", "daily_keys", "winning_daily_keys")

    def tally(df: DataFrame, path_col: str, **flags) -> DataFrame:
        return df.select(F.col(path_col).alias("path"), *[
            (flags[m] if m in flags else F.lit(0)).cast("bigint").alias(m) for m in metrics])

    sheet = F.col("sheet")
    parts = [
        tally(rows, "path", closed_rows=(sheet == CLOSED_SHEET).cast("int"),
              backlog_rows=(sheet == BACKLOG_SHEET).cast("int"),
              raised_rows=(sheet == RAISED_SHEET).cast("int")),
        tally(reports.rejected_rows(rows), "path", rejected_rows=F.lit(1)),
        tally(facts, "path", kept_rows=F.lit(1)),
        tally(merge.winning_incident_updates(facts), "source_path", winning_codes=F.lit(1)),
        tally(daily, "path", daily_keys=F.lit(1)),
        tally(merge.winning_daily_updates(daily), "source_path", winning_daily_keys=F.lit(1)),
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    sums = union.groupBy("path").agg(*[F.sum(m).cast("bigint").alias(m) for m in metrics])
    valid = reports.valid_reports(prepared.status)
    return (
        valid.join(bounded_broadcast(sums), "path", "left")
        .select("path", "modified", *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in metrics])
    )
