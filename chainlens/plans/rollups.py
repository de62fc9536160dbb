"""Metric values condensed into minutes, hours and days, for charts over long ranges.

The levels are one table, partitioned by level and day.  An update works out
only the days that new values touch, and the next day with values of the same
series, whose first rise starts from the value before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.sequence import previous_value
from ..session import run_folder, shared_root
from .metrics import metric_store, select_series

LEVEL_SECONDS = {"minute": 60, "hour": 3_600, "day": 86_400}
SERIES = ("job", "instance", "metric")
LEVEL_COLUMNS = ("level", *SERIES, "ts", "n", "last_value", "min_value", "max_value", "mean_value", "increase")
LEVEL_SCHEMA = (
    "job string, instance string, metric string, ts timestamp, n bigint, last_value double, min_value double, "
    "max_value double, mean_value double, increase double, level string, day date"
)


def is_counter(metric: Column) -> Column:
    """Counters only rise, but for restarts from 0; their names tell them from gauges."""
    return metric.rlike("_(total|count|sum)$")


def add_rises(values: DataFrame) -> DataFrame:
    """Add `rise` to counter values: how far each lies above the series' previous value.

    A value below the previous one means a restart from 0, so it has risen by
    itself, as has a series' first value.  Values of one instant are taken in rising order.
    """
    known = previous_value(values, keys=SERIES, order=["ts", "value"], bucket=F.to_date("ts"), value="value", out="_before")
    restarted = F.col("_before").isNull() | (F.col("value") < F.col("_before"))
    rise = F.when(restarted, F.col("value")).otherwise(F.col("value") - F.col("_before"))
    return known.withColumn("rise", F.when(is_counter(F.col("metric")), rise)).drop("_before")


def condense(values: DataFrame) -> DataFrame:
    """All levels of values with their rises; each level is condensed from the finer one."""
    finer = values.select(
        *SERIES, "ts", F.lit(1).cast("long").alias("n"), F.struct("ts", "value").alias("last"),
        F.col("value").alias("low"), F.col("value").alias("high"), F.col("value").alias("total"), "rise",
    )
    levels = []
    for level in LEVEL_SECONDS:
        finer = finer.groupBy(*SERIES, F.date_trunc(level, "ts").alias("ts")).agg(
            F.sum("n").alias("n"), F.max("last").alias("last"), F.min("low").alias("low"), F.max("high").alias("high"),
            F.sum("total").alias("total"), F.sum("rise").alias("rise"),
        )
        levels.append(finer.withColumn("level", F.lit(level)))
    minutes, hours, days = levels
    return minutes.unionByName(hours).unionByName(days).select(
        "level", *SERIES, "ts", "n", F.col("last.value").alias("last_value"), F.col("low").alias("min_value"),
        F.col("high").alias("max_value"), (F.col("total") / F.col("n")).alias("mean_value"), F.col("rise").alias("increase"),
        F.to_date("ts").alias("day"),
    )


def days_to_renew(touched: DataFrame, days: DataFrame) -> list[dt.date]:
    """The touched days and, for each series touched, its next day with values.

    Both inputs hold a row per series and day, and the result is a list of calendar days.
    """
    marked = touched.select(*SERIES, "day", F.lit(True).alias("new")).unionByName(days.select(*SERIES, "day", F.lit(False).alias("new")))
    marked = marked.groupBy(*SERIES, "day").agg(F.max("new").alias("new"))
    after = F.lag("new", 1, False).over(Window.partitionBy(*SERIES).orderBy("day"))
    return [r.day for r in marked.withColumn("after", after).filter("new or after").select("day").distinct().collect()]


def update_rollups(store: DataFrame, path: str, new: DataFrame | None = None) -> None:
    """Bring the levels under `path` up to date with the metric store.

    `new` holds the values (with `day`) that the store gained since the last
    update, in any order of time; without it every level is built anew.  NULL
    values count as absent.
    """
    spark = store.sparkSession
    shared_root(spark)  # makes sure a checkpoint folder exists
    values = store.filter("value is not null and ts is not null").select(*SERIES, "ts", "value", "day")
    earlier = None
    if new is not None:
        known = read_rollups(spark, path, "day")
        days = days_to_renew(new.filter("value is not null and ts is not null").select(*SERIES, "day").distinct(), known)
        if not days:
            return
        values = values.filter(F.col("day").isin(days))
        # The last values of the other days are what the first rises start from.  They are
        # checkpointed, since they come from the table that is written below.
        earlier = known.filter(~F.col("day").isin(days)).select(*SERIES, "ts", F.col("last_value").alias("value"), "day").checkpoint()
    told = values.withColumn("old", F.lit(False))
    if earlier is not None:
        told = told.unionByName(earlier.withColumn("old", F.lit(True)))
    levels = condense(add_rises(told).filter("not old"))
    writer = levels.write.mode("overwrite")
    if new is not None:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("level", "day").parquet(path)


def read_rollups(spark: SparkSession, path: str, level: str | None = None) -> DataFrame:
    """The levels under `path`, or one of them."""
    levels = spark.read.schema(LEVEL_SCHEMA).parquet(path)
    return levels.filter(F.col("level") == level) if level else levels


def metric_rollups(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Condense the metric store into minute, hour and day levels."""
    path = folder or run_folder(spark, "metric_rollups")
    update_rollups(metric_store(spark, tables_dir), path)
    return read_rollups(spark, path).select(*LEVEL_COLUMNS)


def chart_series(levels: DataFrame, names: Sequence[str], end: dt.datetime, span_seconds: int, points: int = 1500, **labels) -> DataFrame:
    """Chosen series over (end - span, end] from the finest level that has at most `points` intervals in it.

    Only the partitions of that level and of the days in range are read.  An
    interval belongs to the range if its start does.
    """
    fits = [level for level, seconds in LEVEL_SECONDS.items() if span_seconds <= points * seconds]
    return select_series(levels.filter(F.col("level") == (fits or ["day"])[0]), names, end, span_seconds, **labels)
