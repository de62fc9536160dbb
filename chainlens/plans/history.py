"""What the price history lacks, and the market shares that it holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..operators.sequence import previous_value, running_total
from ..session import load_table, shared_root, spread
from .prices import DAY_S, HOUR_S, quote_baselines

DAY_MS = DAY_S * 1000


def needed_ranges(quotes: DataFrame) -> DataFrame:
    """Ranges of epoch seconds that would give each quote a baseline, merged where they overlap or touch.

    All ranges are one hour long, so a new merged range begins wherever a
    start lies more than an hour after the one before.
    """
    series, day = ["coin", "currency"], F.floor(F.col("start") / DAY_S)
    starts = quotes.groupBy(*series, (F.unix_seconds("ts") - DAY_S).alias("start")).agg(F.count("*").alias("n"))
    starts = previous_value(starts, keys=series, order=["start"], bucket=day, value="start", out="before")
    starts = starts.withColumn("opens", F.when(F.col("start") - F.col("before") <= HOUR_S, 0).otherwise(1))
    starts = running_total(starts, keys=series, order=["start"], bucket=day, value="opens", out="range")
    return starts.groupBy(*series, "range").agg(
        F.min("start").alias("range_from"), (F.max("start") + HOUR_S).alias("range_to"), F.sum("n").alias("n_quotes")
    ).drop("range")


def count_requests(ranges: DataFrame, requests: DataFrame) -> DataFrame:
    """Add `n_tried`: the requested ranges that share a second with each range.

    These are the requests that begin by the range's end, less those that end
    before its start.  Both counts come from one ordered pass over the ends of
    ranges and requests, without pairing them.
    """
    series = ["coin", "currency"]

    def ends(df: DataFrame, *ends_: tuple[str, int, int, int]) -> DataFrame:
        """An event per (time, order at equal times, requests begun, requests ended)."""
        events = [F.struct(F.col(t).alias("t"), F.lit(k).alias("k"), F.lit(b).alias("begun"), F.lit(e).alias("ended")) for t, k, b, e in ends_]
        return df.select(*series, *(["id"] if "id" in df.columns else []), F.inline(F.array(*events)))

    asked = ends(ranges.withColumn("id", F.col("range_from")), ("range_from", 0, 0, 0), ("range_to", 2, 0, 0))
    events = asked.unionByName(
        ends(requests.filter("range_from <= range_to"), ("range_from", 1, 1, 0), ("range_to", 1, 0, 1)), allowMissingColumns=True
    )
    day = F.floor(F.col("t") / DAY_S)
    for change in ("begun", "ended"):
        events = running_total(events, keys=series, order=["t", "k"], bucket=day, value=change, out=f"n_{change}")
    tried = events.filter("id is not null").groupBy(*series, F.col("id").alias("range_from")).agg(
        (F.max(F.when(F.col("k") == 2, F.col("n_begun"))) - F.max(F.when(F.col("k") == 0, F.col("n_ended")))).alias("n_tried")
    )
    return ranges.join(tried, [*series, "range_from"])


def history_refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History ranges to request again, so that every quote can get its day-earlier price."""
    ranges = needed_ranges(quote_baselines(spark, tables_dir).filter("baseline is null"))
    requests = load_table(spark, tables_dir, "history_responses").select(
        "response_id", "coin", "currency", "range_from", "range_to"
    )
    planned = count_requests(ranges, requests.dropDuplicates(["response_id"]))
    return planned.select("coin", "currency", "range_from", "range_to", "n_quotes", "n_tried")


def daily_caps(responses: DataFrame) -> DataFrame:
    """The last US-dollar market capitalization of each coin and day with points: coin, day, market_cap."""
    usable = spread(responses.filter("status_code = 200 and currency = 'usd'"), "response_id")
    listed = J.as_array(J.field(J.parse("body"), "$.market_caps"))
    points = usable.select("coin", "response_id", F.posexplode(listed).alias("seq", "_e")).select(
        "coin", "response_id", "seq",
        J.integer(J.field(F.col("_e"), "$[0]")).alias("ms"), J.number(J.field(F.col("_e"), "$[1]")).alias("cap"),
    )
    day = F.date_from_unix_date(F.floor(F.col("ms") / DAY_MS).cast("int")).alias("day")
    latest = F.max_by("cap", F.struct("ms", -F.col("response_id"), -F.col("seq")))
    return points.filter("ms is not null and cap is not null").groupBy("coin", day).agg(latest.alias("market_cap"))


def market_dominance_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coin's share of all tracked coins' market capitalization per day, with its rank.

    A coin without a point on a day keeps its last known capitalization.
    """
    shared_root(spark)  # makes sure a checkpoint folder exists
    caps = daily_caps(load_table(spark, tables_dir, "history_responses")).checkpoint()
    last = caps.agg(F.max(F.unix_date("day"))).first()[0]
    following = F.lead("day").over(Window.partitionBy("coin").orderBy("day"))  # a row per day
    until = F.coalesce(F.date_sub(following, 1), F.date_from_unix_date(F.lit(last).cast("int")))
    days = caps.withColumn("_until", until).select("coin", "market_cap", F.explode(F.sequence("day", "_until")).alias("day"))
    in_day = Window.partitionBy("day")  # a row per coin
    return days.select(
        "day", "coin", "market_cap",
        F.try_divide("market_cap", F.sum("market_cap").over(in_day)).alias("share"),
        F.row_number().over(in_day.orderBy(F.desc("market_cap"), "coin")).alias("rank"),
    )
