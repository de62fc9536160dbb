"""One clean price history, merged from overlapping price-range responses.

Responses land as points by day.  A load merges only the days that its points
belong to, from all landed points of those days, so responses may arrive in any
order, in parts or twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..session import load_table, run_folder, spread

SERIES = {"price": "prices", "market_cap": "market_caps", "volume": "total_volumes"}  # column: array in the body
POINTS = (
    "response_id bigint, coin string, currency string, ts timestamp, price double, market_cap double, volume double, "
    "day date, load string"
)
HISTORY = "coin string, currency string, ts timestamp, price double, market_cap double, volume double, n_responses bigint, day date"


def response_points(responses: DataFrame) -> DataFrame:
    """One row per response and time with a point in any of its three arrays; the earliest in a list counts.

    Elements without an integer time or a numeric value are left out.
    """

    def points(name: str, array: str):
        return F.transform(
            J.as_array(J.field(F.col("_v"), f"$.{array}")),
            lambda e, i: F.struct(
                F.lit(name).alias("name"), i.alias("seq"), J.integer(J.field(e, "$[0]")).alias("ms"), J.number(J.field(e, "$[1]")).alias("value")
            ),
        )

    usable = spread(responses.filter("status_code = 200"), "response_id").withColumn("_v", J.parse("body"))
    lists = F.array_compact(F.array(*[points(name, array) for name, array in SERIES.items()]))
    each = usable.select("response_id", "coin", "currency", F.inline(F.flatten(lists))).filter("ms is not null and value is not null")
    return each.groupBy("response_id", "coin", "currency", F.timestamp_millis("ms").alias("ts")).agg(
        *[F.min_by("value", F.when(F.col("name") == name, F.col("seq"))).alias(name) for name in SERIES]
    )


def merged(points: DataFrame) -> DataFrame:
    """One row per coin, currency and time; each value from the lowest response_id that has one."""
    # A response that was loaded twice has its points twice.
    once = points.dropDuplicates(["response_id", "coin", "currency", "ts"])
    return once.groupBy("coin", "currency", "ts", "day").agg(
        *[F.min_by(name, F.when(F.col(name).isNotNull(), F.col("response_id"))).alias(name) for name in SERIES],
        F.count("*").alias("n_responses"),
    )


def merge_responses(responses: DataFrame, folder: str, load: str) -> None:
    """Merge responses into the history under `folder`; the same `load` again replaces its own points."""
    spark = responses.sparkSession
    writer = response_points(responses).withColumn("day", F.to_date("ts")).withColumn("load", F.lit(load)).write
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "load").parquet(f"{folder}/points")
    landed = spark.read.schema(POINTS).parquet(f"{folder}/points")
    days = [r.day for r in landed.filter(F.col("load") == load).select("day").distinct().collect()]  # calendar days
    history = merged(landed.filter(F.col("day").isin(days)))
    history.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{folder}/history")


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(HISTORY).parquet(f"{folder}/history")


def market_history(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Price, market capitalization and volume per coin, currency and time, from all landed responses."""
    root = folder or run_folder(spark, "market_history")
    merge_responses(load_table(spark, tables_dir, "history_responses"), root, "all")
    return read_history(spark, root).select("coin", "currency", "ts", "day", *SERIES, "n_responses")
