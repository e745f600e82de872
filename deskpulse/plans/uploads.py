"""Jobs over uploaded workbooks that are stored or land as bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.plans.report_tables import ReportTables
from deskpulse.session import new_run_dir
from deskpulse.sources.tables import read_table, stream_of, table_path
from deskpulse.streaming.arrivals import UPLOADS_SCHEMA, start_upload_stream


def load_upload_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> ReportTables:
    """Load all workbooks in ``workbook_uploads`` that an earlier run with the same ``out_dir`` hasn't loaded.

    A new ``out_dir`` begins with ``incident_store`` and ``daily_store``.
    """
    tables = ReportTables(spark, out_dir or new_run_dir(spark, "uploads"))
    tables.start(table_path(tables_dir, "incident_store"), table_path(tables_dir, "daily_store"))
    uploads = stream_of(spark, table_path(tables_dir, "workbook_uploads"), UPLOADS_SCHEMA, files_per_batch=100)
    start_upload_stream(uploads, read_table(spark, tables_dir, "org_map_rows"), tables).awaitTermination()
    return tables


def stream_workbook_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incident table after all uploaded workbooks have been loaded from their bytes."""
    return load_upload_stream(spark, tables_dir).incident_table()
