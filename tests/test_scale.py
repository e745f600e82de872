"""Work that grows with the tables is moved once, in tasks and batches of bounded size."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.sql import functions as F

from deskpulse.config import CLOSED_SHEET
from deskpulse.operators.joins import persisted_scope, spread_if_undersplit
from deskpulse.plans.reports import PreparedReports
from deskpulse.sources.tables import ReportInputs, stream_of


def test_more_rows_are_spread_over_more_tasks(spark):
    rows = spark.range(0, 200_000, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("path"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "256KB")
    try:
        tasks = spread_if_undersplit(rows, rows, ("path",)).rdd.getNumPartitions()
    finally:
        spark.conf.set(size, before)
    assert tasks > spark.sparkContext.defaultParallelism


def test_rows_of_one_report_in_a_large_table_are_dealt_out_evenly(spark):
    # Made-up rows: 16 reports, each in a split of its own.
    rows = spark.range(0, 320_000, 1, 16).select(
        F.floor(F.col("id") / 20_000).cast("string").alias("path"), F.lit(CLOSED_SHEET).alias("sheet"),
        F.col("id").alias("row_idx"),
        F.array(F.lit("a"), F.lit("b"), F.lit("c"), F.sha2(F.col("id").cast("string"), 256)).alias("cells"))
    index = spark.createDataFrame([("3", CLOSED_SHEET, 60_000)], "path string, sheet string, header_row_idx bigint")
    chosen = spark.sql("SELECT '3' path, timestamp'2021-03-01' modified")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "256KB")
    try:
        with persisted_scope():
            prepared = PreparedReports(ReportInputs(chosen, rows, None), persist_rows=True, few_reports=True,
                                       status=chosen.selectExpr("*", "'ok' status"))
            prepared.index = index
            counts = [r["count"] for r in prepared.data_rows.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(size, before)
    assert sum(counts) == 19_999 and len(counts) >= 4 and max(counts) < 10_000


def test_small_files_share_a_batch(spark, tmp_path):
    spark.range(0, 60, 1, 12).select(F.col("id").cast("string").alias("path")).write.parquet(f"{tmp_path}/rows")
    sizes = []
    (stream_of(spark, f"{tmp_path}/rows", "path string", bytes_per_batch=2**20).writeStream
     .foreachBatch(lambda batch, _: sizes.append(batch.count())).option("checkpointLocation", f"{tmp_path}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    assert sizes == [60]
