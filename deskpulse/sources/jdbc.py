"""Relational database delivery of the stored tables over JDBC.

Reads split a table into parallel range queries on a numeric or date column
(``partitionColumn``), and filters applied to the returned DataFrame are pushed
into each query's ``WHERE``.  Writes upsert by key: the rows go in parallel
into a staging table this run creates, then one ``MERGE`` (or MySQL's
``INSERT ... ON DUPLICATE KEY UPDATE``) moves them into the target inside the
database, and the staging table is dropped.  The target is created from the
staging table's columns when absent.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int = 8, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table``; with a partition column, as ``num_partitions`` parallel range queries."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)).option("pushDownPredicate", "true"))
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def read_incident_table_jdbc(spark: SparkSession, url: str, properties: dict,
                             first_month, last_month, table: str = "summary_all_incidents",
                             num_partitions: int = 8) -> DataFrame:
    """The stored incident table, split by opening month into parallel reads."""
    return read_table_jdbc(spark, url, table, properties, "month_year_opened",
                           first_month, last_month, num_partitions)


def read_daily_table_jdbc(spark: SparkSession, url: str, properties: dict, first_month,
                          last_month, table: str = "summary_raised",
                          num_partitions: int = 8) -> DataFrame:
    """The stored daily table, split by month into parallel reads."""
    return read_table_jdbc(spark, url, table, properties, "month_year", first_month,
                           last_month, num_partitions)


def merge_statement(target: str, staging: str, columns: Sequence[str], keys: Sequence[str],
                    dialect: str = "ansi") -> str:
    """SQL that upserts every staging row into ``target`` by ``keys``."""
    cols = ", ".join(columns)
    values = [c for c in columns if c not in keys]
    if dialect == "mysql":
        updates = ", ".join(f"{c} = VALUES({c})" for c in values)
        return (f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
                f"ON DUPLICATE KEY UPDATE {updates}")
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in values)
    inserted = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON ({on}) "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({inserted})")


def _execute(spark: SparkSession, url: str, properties: dict, statements: Sequence[str]) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        if key not in ("driver",):
            props.setProperty(key, str(value))
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        statement = connection.createStatement()
        for sql in statements:
            statement.execute(sql)
        statement.close()
    finally:
        connection.close()


def upsert_jdbc(df: DataFrame, url: str, target: str, keys: Sequence[str], properties: dict,
                dialect: str = "ansi", create_target: str | None = None,
                num_partitions: int = 8) -> None:
    """Upsert ``df`` into ``target`` by ``keys`` through a staging table created for this call.

    ``create_target`` is the DDL to run when the target does not exist yet
    (with its primary key on ``keys``); without it the target must exist.
    """
    spark = df.sparkSession
    staging = f"{target}_staging_{uuid.uuid4().hex[:12]}"
    (df.coalesce(num_partitions).write.format("jdbc").mode("errorifexists")
     .option("url", url).option("dbtable", staging).options(**properties).save())
    statements = []
    if create_target:
        statements.append(create_target)
    statements.append(merge_statement(target, staging, df.columns, keys, dialect))
    statements.append(f"DROP TABLE {staging}")
    try:
        _execute(spark, url, properties, statements)
    except Exception:
        _execute(spark, url, properties, [f"DROP TABLE {staging}"])
        raise
