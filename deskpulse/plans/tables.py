"""Writing and reading the tables the jobs produce.

Each run writes into a fresh folder (see :func:`deskpulse.session.new_run_dir`),
so a job never overwrites or deletes an existing path; a replay writes a new
folder with the same content.  The incident table is partitioned by opening
month and the daily table by month, so dashboard filters on those months prune
whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.config import DAILY_TABLE_COLUMNS, INCIDENT_TABLE_COLUMNS

INCIDENT_TABLE_SCHEMA = (
    "incident_code string, clean_date date, month_year_opened date, month_year_closed date, "
    "customer_company_group string, department_name string, department_code string, "
    "department_desc string, creation_tstamp timestamp_ntz, resolution_tstamp timestamp_ntz, "
    "priority string, inc_type string, time_to_resolution bigint, sla_threshold int, "
    "sla_met boolean, backlog_indicator string"
)
DAILY_TABLE_SCHEMA = (
    "month_year date, clean_date date, customer_company_group string, total_raised bigint, "
    "P1_raised bigint, P2_raised bigint, P3_raised bigint, P4_raised bigint"
)

# What the stored tables keep about the report that a row came from, to rank it against later ones.
INCIDENT_SOURCE_SCHEMA = "source_path string, source_modified timestamp, source_row bigint"
DAILY_SOURCE_SCHEMA = "source_path string, source_modified timestamp"


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` as Parquet to a new ``path`` (fails if it exists)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_incident_table(df: DataFrame, path: str) -> None:
    # Range partitioning on (month, code) keeps each task to few month folders
    # while splitting a month that holds many rows across several tasks.
    write_table(df.select(*INCIDENT_TABLE_COLUMNS)
                .repartitionByRange("month_year_opened", "incident_code")
                .sortWithinPartitions("month_year_opened", "incident_code"),
                path, "month_year_opened")


def read_incident_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INCIDENT_TABLE_SCHEMA).parquet(path).select(*INCIDENT_TABLE_COLUMNS)


def write_daily_table(df: DataFrame, path: str) -> None:
    write_table(df.select(*DAILY_TABLE_COLUMNS)
                .repartitionByRange("month_year", "clean_date", "customer_company_group")
                .sortWithinPartitions("month_year", "clean_date"), path, "month_year")


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAILY_TABLE_SCHEMA).parquet(path).select(*DAILY_TABLE_COLUMNS)
