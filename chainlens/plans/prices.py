"""Spot quotes, price history, 24-hour baselines and the indicators on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import indicators as I
from ..functions import json as J
from ..functions.timeutil import micros
from ..operators.asof import asof_forward_within
from ..operators.latest import latest_by
from ..session import load_table
from ..sources import prices as P

DAY_S = 86_400
HOUR_S = 3_600


def distinct_points(ticks: DataFrame) -> DataFrame:
    """One point per (coin, currency, ts): the price from the lowest response_id, there the first in its list.

    Overlapping responses repeat points (with the same price); reducing them
    first bounds the number of points per coin and hour by the source's time
    resolution.  The reduction is a hash aggregate with map-side combining.
    """
    # One number orders the copies, since a struct would turn the hash aggregate into a sort.
    place = F.col("response_id").cast("decimal(20,0)") * F.lit(2**31).cast("decimal(10,0)") + F.col("seq")
    return ticks.groupBy("coin", "currency", "ts").agg(F.min_by("price", place).alias("price"))


def attach_baseline(
    quotes: DataFrame,
    ticks: DataFrame,
    *,
    time_col: str = "ts",
    offset_s: int = DAY_S,
    tolerance_s: int = HOUR_S,
) -> DataFrame:
    """Forward as-of join: the first price in [t - offset, t - offset + tolerance].

    `ticks` may hold copies of points (overlapping or repeated responses).
    t is the quote time floored to the second; the point time keeps its
    millisecond precision; both ends are inclusive.  Adds `baseline` and
    `baseline_ts` (NULL when no point qualifies).
    """
    pts = distinct_points(ticks).withColumn("_ms", F.unix_millis("ts"))
    left_ms = (F.unix_seconds(F.col(time_col)) - F.lit(offset_s)) * F.lit(1000)
    out = asof_forward_within(
        quotes,
        pts.withColumnRenamed("price", "baseline"),
        by=["coin", "currency"],
        left_time=left_ms,
        right_time=F.col("_ms"),
        tolerance=tolerance_s * 1000,
        right_order=["_ms"],
        right_values=["baseline", "_ms"],
    )
    return out.withColumn("baseline_ts", F.timestamp_millis("_ms")).drop("_ms")


def spot_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quote per poll, coin and currency from the spot-price responses."""
    return P.spot_quotes(load_table(spark, tables_dir, "spot_responses"))


def history_ticks(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Tick table (response_id, seq, coin, currency, ts, price) of price-range responses."""
    return P.history_ticks(load_table(spark, tables_dir, "history_responses"), start, end)


def quote_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spot quote with the coin's first price from 24 to 23 hours earlier."""
    quotes = spot_quotes(spark, tables_dir).select("poll_id", "coin", "currency", "ts", "price")
    # Copies of a response repeat its points; the per-time reduction in
    # attach_baseline removes them, so no separate de-duplication is needed.
    points = P.history_points(load_table(spark, tables_dir, "history_responses"))
    return attach_baseline(quotes, points)


def change_columns(df: DataFrame, now: str = "price", base: str = "baseline") -> DataFrame:
    return df.withColumns(
        {
            "diff": I.diff(now, base),
            "performance": I.performance(now, base),
            "growth": I.growth(now, base),
        }
    )


def coin_change_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24-hour diff, performance and compound hourly growth of every quote, in doubles."""
    qb = quote_baselines(spark, tables_dir)
    return change_columns(qb).select(
        "poll_id", "coin", "currency", "ts", "price", "baseline", "diff", "performance", "growth"
    )


def baseline_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin, currency and UTC day: quotes, quotes with a baseline, and their share."""
    qb = quote_baselines(spark, tables_dir)
    agg = qb.groupBy("coin", "currency", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_quotes"), F.count("baseline").alias("n_with_baseline")
    )
    return agg.withColumn("coverage", F.col("n_with_baseline") / F.col("n_quotes"))


def daily_quote_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily open, high, low, close and count of every coin and currency."""
    q = spot_quotes(spark, tables_dir)
    return q.groupBy("coin", "currency", F.to_date("ts").alias("day")).agg(
        F.min_by("price", F.struct("ts", "poll_id")).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", F.struct("ts", "poll_id")).alias("close"),
        F.count(F.lit(1)).alias("n"),
    ).select("coin", "currency", "day", "open", "high", "low", "close", "n")


def daily_top_movers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per day, the k coins with the best and the k with the worst 24-hour performance in USD."""
    ch = coin_change_24h(spark, tables_dir).filter(
        (F.col("currency") == "usd") & F.col("performance").isNotNull() & ~F.isnan("performance")
    )
    last = ch.groupBy("coin", F.to_date("ts").alias("day")).agg(
        F.max_by(F.struct("performance", "price"), F.struct("ts", "poll_id")).alias("_r")
    )
    last = last.select("day", "coin", "_r.performance", "_r.price")
    # Coins per day are few (bounded by the coin list), so a per-day window is small.
    up = last.withColumn(
        "rank", F.row_number().over(Window.partitionBy("day").orderBy(F.desc("performance"), "coin"))
    ).withColumn("direction", F.lit("up"))
    down = last.withColumn(
        "rank", F.row_number().over(Window.partitionBy("day").orderBy(F.asc("performance"), "coin"))
    ).withColumn("direction", F.lit("down"))
    both = up.unionByName(down).filter(F.col("rank") <= k)
    return both.select("day", "direction", F.col("rank").cast("int"), "coin", "performance", "price")


def spot_missing_coins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested coins for which a successful spot response held no usable price."""
    r = P.spot_objects(load_table(spark, tables_dir, "spot_responses")).dropDuplicates(["poll_id"])
    r = r.select(
        "poll_id",
        "fetched_at",
        "body_map",
        F.explode(P.split_list("requested_ids")).alias("coin"),
        P.split_list("requested_currencies").alias("_cur"),
    )
    cm = J.as_map(F.try_element_at("body_map", F.col("coin")))
    has_price = F.exists("_cur", lambda c: J.is_number(F.try_element_at(cm, c)))
    reason = F.when(cm.isNull(), "absent").when(~F.coalesce(has_price, F.lit(False)), "no_price")
    return r.select("poll_id", "coin", "fetched_at", reason.alias("reason")).filter(F.col("reason").isNotNull())


def history_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin, currency and day: history responses that held prices, held none, or failed."""
    c = P.classify_history(load_table(spark, tables_dir, "history_responses"))
    return c.groupBy("coin", "currency", F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(F.col("outcome") == "ok").alias("n_ok"),
        F.count_if(F.col("outcome") == "empty").alias("n_empty"),
        F.count_if(F.col("outcome") == "error").alias("n_error"),
        F.sum("n_points").cast("long").alias("n_points"),
    )


def coin_volatility_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily standard deviation of log returns between consecutive history points."""
    t = history_ticks(spark, tables_dir)
    pts = t.groupBy("coin", "currency", "ts").agg(F.first("price").alias("price"))
    pts = pts.withColumn("day", F.to_date("ts"))
    # Points per coin and day are bounded by the history resolution.
    w = Window.partitionBy("coin", "currency", "day").orderBy("ts")
    prev = F.lag("price").over(w)
    ret = F.when((prev > 0) & (F.col("price") > 0), F.log(F.col("price") / prev))
    r = pts.withColumn("ret", ret)
    agg = r.groupBy("coin", "currency", "day").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count("ret").alias("n_returns"),
        F.stddev_samp("ret").alias("_sd"),
    )
    return agg.select(
        "coin", "currency", "day", "n_points", "n_returns",
        F.when(F.col("n_returns") >= 2, F.col("_sd")).alias("volatility"),
    )


def price_trend_fit(spark: SparkSession, tables_dir: str, min_quotes: int = 3) -> DataFrame:
    """Per coin and day, the least-squares line of log USD price against hours since midnight."""
    q = spot_quotes(spark, tables_dir).filter((F.col("currency") == "usd") & (F.col("price") > 0))
    day = F.to_date("ts")
    x = (micros("ts") - micros(F.to_timestamp(day))).cast("double") / F.lit(3_600_000_000.0)
    q = q.select("coin", day.alias("day"), "ts", x.alias("x"), F.log("price").alias("y"))
    agg = q.groupBy("coin", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("ts").alias("_nts"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("_r2"),
        F.min("y").alias("_ymin"),
        F.max("y").alias("_ymax"),
    )
    agg = agg.filter((F.col("n") >= min_quotes) & (F.col("_nts") >= 2))
    return agg.select(
        "coin", "day", "n", "slope", "intercept",
        F.when(F.col("_ymin") != F.col("_ymax"), F.col("_r2")).alias("r2"),
    )


def hourly_closes(quotes: DataFrame) -> DataFrame:
    """Latest USD quote per coin and hour (ties to higher poll_id)."""
    q = quotes.filter((F.col("currency") == "usd") & (F.col("price") > 0))
    q = q.withColumn("hour", F.date_trunc("hour", "ts"))
    return q.groupBy("coin", "hour").agg(F.max_by("price", F.struct("ts", "poll_id")).alias("price"))


def hourly_returns(quotes: DataFrame) -> DataFrame:
    """Log return between adjacent hours both present, per coin."""
    h = hourly_closes(quotes)
    prev = h.select("coin", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), F.col("price").alias("prev"))
    j = h.join(prev, on=["coin", "hour"])
    return j.select("coin", "hour", F.log(F.col("price") / F.col("prev")).alias("ret"))


PAIR_STATS_SCHEMA = "i int, j int, n long, sa double, sb double, saa double, sbb double, sab double"


def _pair_sums(n_cols: int):
    """Per task: pairwise sufficient statistics of the rows it holds (NaN = missing)."""

    def run(frames):
        import numpy as np
        import pandas as pd

        N = np.zeros((n_cols, n_cols))
        SA = np.zeros((n_cols, n_cols))
        SAA = np.zeros((n_cols, n_cols))
        SAB = np.zeros((n_cols, n_cols))
        for pdf in frames:
            X = pdf.to_numpy(dtype="float64", na_value=np.nan)
            M = (~np.isnan(X)).astype("float64")
            Z = np.where(M > 0, X, 0.0)
            N += M.T @ M  # hours where both are present
            SA += Z.T @ M  # SA[a, b]: sum of a over hours where b is present
            SAA += (Z * Z).T @ M
            SAB += Z.T @ Z
        iu, ju = np.triu_indices(n_cols, k=1)
        yield pd.DataFrame(
            {
                "i": iu.astype("int32"), "j": ju.astype("int32"), "n": N[iu, ju].astype("int64"),
                "sa": SA[iu, ju], "sb": SA[ju, iu], "saa": SAA[iu, ju], "sbb": SAA[ju, iu], "sab": SAB[iu, ju],
            }
        )

    return run


def coin_return_correlation(spark: SparkSession, tables_dir: str, min_n: int = 24) -> DataFrame:
    """Pearson correlation of hourly USD returns for every pair of coins.

    Returns are pivoted to one row per hour and one column per coin (the
    coin list is small and does not grow with the data).  Each task reduces
    its hours to pairwise sums with numpy matrix products (a partial Gram
    matrix); Spark then adds the partial sums per pair.  No per-hour pair
    rows are produced.
    """
    rets = hourly_returns(spot_quotes(spark, tables_dir))
    coins = sorted(r[0] for r in rets.select("coin").distinct().collect())
    schema = "coin_a string, coin_b string, n bigint, correlation double"
    if len(coins) < 2:
        return spark.createDataFrame([], schema)
    wide = rets.groupBy("hour").pivot("coin", coins).agg(F.first("ret"))
    wide = wide.select(*[F.col(f"`{c}`").cast("double").alias(f"c{k}") for k, c in enumerate(coins)])
    partial = wide.mapInPandas(_pair_sums(len(coins)), PAIR_STATS_SCHEMA)
    st = partial.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    name = F.array(*[F.lit(c) for c in coins])
    n = F.col("n").cast("double")
    cov = F.col("sab") - F.try_divide(F.col("sa") * F.col("sb"), n)
    va = F.col("saa") - F.try_divide(F.col("sa") * F.col("sa"), n)
    vb = F.col("sbb") - F.try_divide(F.col("sb") * F.col("sb"), n)
    corr = F.when((va > 0) & (vb > 0), F.try_divide(cov, F.sqrt(va * vb)))
    return st.filter(F.col("n") >= min_n).select(
        F.element_at(name, F.col("i") + 1).alias("coin_a"),
        F.element_at(name, F.col("j") + 1).alias("coin_b"),
        F.col("n").cast("long").alias("n"),
        corr.alias("correlation"),
    )
