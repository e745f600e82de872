"""Forecast of the incidents raised per day and customer group, to staff the service desks.

Service desks follow the week, so a day is forecast by the mean of its weekday over
the last weeks.  How many weeks to look back differs by group: few where the load
moves, many where it is small and scattered.  Each group therefore takes the span
that would have forecast its latest four weeks best.  The same is done once more as
if those weeks were still to come, which shows how far the forecast can be trusted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weeks forecast at once, and the spans of past weeks that a group may be averaged over.
AHEAD = 4
SPANS = (2, 4, 8, 13, 26)
# Weeks of history that count: trial, test of the spans, and the longest span before it.
WEEKS = 2 * AHEAD + max(SPANS)


def _mean(counts: Column, start: int, span: int) -> Column:
    """Mean of ``span`` weeks that end ``start`` weeks before the last day."""
    return F.aggregate(F.slice(counts, start + 1, span), F.lit(0.0), lambda a, v: a + v) / span


def _error(counts: Column, start: int, span: int) -> Column:
    """Squared error over the weeks from ``start`` on, forecast by the ``span`` weeks before them."""
    mean = _mean(counts, start + AHEAD, span)
    return F.aggregate(F.slice(counts, start + 1, AHEAD), F.lit(0.0), lambda a, v: a + (v - mean) * (v - mean))


def _best_span(weekdays: Column, start: int, known: int) -> Column:
    """The span whose forecast of the ``AHEAD`` weeks from ``start`` on was best, the longest of equal ones.

    Spans that reach back before the table's first week aren't tried.
    """
    def total_error(span: int) -> Column:
        return F.aggregate(weekdays, F.lit(0.0), lambda a, counts: a + _error(counts, start, span))

    usable = [s for s in SPANS if start + AHEAD + s <= known] or SPANS[:1]
    errors = [F.struct(total_error(s).alias("error"), F.lit(-s).alias("span")) for s in usable]
    return -F.array_min(F.array(*errors))["span"]


def raised_forecast(daily: DataFrame) -> DataFrame:
    """Daily forecasts per ``customer_company_group``: 28 trial days up to the last day, and 28 days after it.

    Trial days show the count ``raised`` beside a ``forecast`` made only from earlier
    days.  A day without a row counts 0.  Copies of a row count once.  An empty table
    gives no rows.  One aggregation brings at most a year of a group's daily
    counts together; everything else happens within that row.
    """
    first, last = daily.agg(F.min("clean_date"), F.max("clean_date")).first()
    if last is None:
        last = first = F.current_date()
        known = 0
    else:
        known = ((last - first).days + 1) // 7
    age = F.datediff(F.lit(last), F.col("clean_date"))
    recent = F.when(age < 7 * WEEKS, F.struct(age.alias("age"), F.col("total_raised").alias("n")))
    groups = daily.groupBy("customer_company_group").agg(F.collect_set(recent).alias("days"))

    # Weekday 0 is that of the last day; each has its counts by week, the latest first.
    def by_week(weekday: Column) -> Column:
        own = F.filter("days", lambda d: d["age"] % 7 == weekday)
        return F.transform(F.sequence(F.lit(0), F.lit(WEEKS - 1)), lambda week: F.aggregate(
            own, F.lit(0).cast("bigint"), lambda a, d: a + F.when(d["age"] == week * 7 + weekday, d["n"]).otherwise(0)))

    weekdays = groups.select("customer_company_group", F.transform(F.sequence(F.lit(0), F.lit(6)), by_week).alias("weekdays"))
    spans = weekdays.select("*", _best_span(F.col("weekdays"), AHEAD, known).alias("trial"),
                            _best_span(F.col("weekdays"), 0, known).alias("future"))

    def mean_over(span: Column, counts: Column, start: int) -> Column:
        found = _mean(counts, start, SPANS[0])
        for s in SPANS[1:]:
            found = F.when(span == s, _mean(counts, start, s)).otherwise(found)
        return found

    day = F.explode(F.sequence(F.lit(1 - 7 * AHEAD), F.lit(7 * AHEAD))).alias("day")
    rows = spans.select("*", day).withColumn("counts", F.get("weekdays", F.pmod(-F.col("day"), F.lit(7))))
    past = F.col("day") <= 0
    week = F.floor(-F.col("day") / 7).cast("int")
    return rows.select(
        "customer_company_group", F.date_add(F.lit(last), F.col("day")).alias("clean_date"),
        F.when(past, F.lit("trial")).otherwise(F.lit("future")).alias("phase"),
        F.when(past, F.get("counts", week)).alias("raised"),
        F.when(past, mean_over(F.col("trial"), F.col("counts"), AHEAD))
        .otherwise(mean_over(F.col("future"), F.col("counts"), 0)).alias("forecast"))
