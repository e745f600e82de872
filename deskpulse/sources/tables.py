"""Readers for the Parquet tables the jobs consume.

Each reader returns a lazy DataFrame; operators select the columns they need so
the scan reads only those (see ``ReadSchema`` in ``explain``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "report_files", "sheet_rows", "org_map_rows", "incident_store", "daily_store",
    "panel_requests",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass
class ReportInputs:
    """The uploaded report files, their decoded rows and the decoded department map."""

    report_files: DataFrame
    sheet_rows: DataFrame
    org_map_rows: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "ReportInputs":
        return cls(
            report_files=read_table(spark, tables_dir, "report_files"),
            sheet_rows=read_table(spark, tables_dir, "sheet_rows"),
            org_map_rows=read_table(spark, tables_dir, "org_map_rows"),
        )


def stream_of(spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None,
              bytes_per_batch: int | None = None) -> DataFrame:
    """Rows of a Parquet table as a stream, new files included; the table is a folder or a single file.

    A batch takes so many files, or files of so many bytes, at most.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # A stream takes a single file only where the path is a pattern.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
