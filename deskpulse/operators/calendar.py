"""Calendar dimension: each day with its week (Monday) and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions import month_start, week_start


def calendar_between(spark, first, last) -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive: ``date, week_date, month_date``.

    Days are generated from a distributed range, so a long span is spread over tasks.
    """
    days = (last - first).days + 1
    if days <= 0:
        return spark.createDataFrame([], "date date, week_date date, month_date date")
    dates = spark.range(0, days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    return dates.select("date", week_start(F.col("date")).alias("week_date"),
                        month_start(F.col("date")).alias("month_date"))


def calendar_for(df: DataFrame, column: str) -> DataFrame:
    """Calendar spanning the smallest to the largest date of ``column`` in ``df``."""
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    spark = df.sparkSession
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "date date, week_date date, month_date date")
    return calendar_between(spark, bounds["lo"], bounds["hi"])
