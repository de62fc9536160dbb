"""Price snapshots: each poll's current prices with their 24-hour baselines,
as the producer sends them to the price topic, and the indicators computed
from those messages after the round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import indicators as I
from ..functions import json as J
from ..session import load_table, run_folder
from ..sources import prices as P
from ..sources.topics import decode_snapshots, encode_snapshots, headers
from .prices import DAY_S, HOUR_S, attach_baseline

SNAPSHOT_COINS = ("bitcoin", "ethereum")


def build_snapshots(
    spot_responses: DataFrame,
    history_responses: DataFrame,
    coins: Sequence[str] = SNAPSHOT_COINS,
    currency: str = "usd",
) -> DataFrame:
    """One snapshot per distinct successful poll: `<coin>_<currency>` and its baseline.

    The current price is the body's number (NULL when missing or not a
    number); the baseline is the first history point from 24 to 23 hours
    before the poll, whether or not the poll holds a price.
    """
    polls = P.spot_objects(spot_responses).dropDuplicates(["poll_id"])
    targets = polls.select(
        "poll_id",
        "fetched_at",
        F.explode(F.array(*[F.lit(c) for c in coins])).alias("coin"),
        F.lit(currency).alias("currency"),
        "body_map",
    )
    cm = J.as_map(F.try_element_at("body_map", F.col("coin")))
    targets = targets.select(
        "poll_id", "fetched_at", "coin", "currency",
        J.number(F.try_element_at(cm, F.lit(currency))).alias("price"),
    )
    ticks = P.history_points(history_responses.filter(F.col("coin").isin(*coins) & (F.col("currency") == currency)))
    based = attach_baseline(targets, ticks, time_col="fetched_at")
    aggs = []
    for c in coins:
        aggs.append(F.max(F.when(F.col("coin") == c, F.col("price"))).alias(f"{c}_{currency}"))
        aggs.append(F.max(F.when(F.col("coin") == c, F.col("baseline"))).alias(f"{c}_{currency}_yesterday"))
    return based.groupBy("poll_id", "fetched_at").agg(*aggs)


def stream_snapshots_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots of every poll in the landed spot responses (batch form of the stream job)."""
    return build_snapshots(
        load_table(spark, tables_dir, "spot_responses"), load_table(spark, tables_dir, "history_responses")
    ).select(
        "poll_id", "fetched_at", "bitcoin_usd", "bitcoin_usd_yesterday", "ethereum_usd", "ethereum_usd_yesterday"
    )


def poll_prices(spot_responses: DataFrame, coins: Sequence[str] = SNAPSHOT_COINS, currency: str = "usd") -> DataFrame:
    """The current prices of each successful poll: poll_id, fetched_at and `<coin>_<currency>`."""
    found = [J.number(F.try_element_at(J.as_map(F.try_element_at("body_map", F.lit(c))), F.lit(currency))).alias(f"{c}_{currency}") for c in coins]
    return P.spot_objects(spot_responses).select("poll_id", "fetched_at", *found)


def snapshot_versions(polls: DataFrame, points: DataFrame, coins: Sequence[str] = SNAPSHOT_COINS, currency: str = "usd") -> DataFrame:
    """What was known of each poll's snapshot, and from when to when.

    `polls` holds each poll once (see `poll_prices`), `points` history points with the
    time `fetched_at` of their response.  A version begins at the poll, and whenever
    a response changes one of its day-earlier prices.  The result depends on these
    times alone, not on the order in which rows landed.

    Copies of a point are left out first, unless one takes the place of those known
    before it; then a poll meets the points of the hour that its baseline lies in.
    """
    names = [f"{c}_{currency}" for c in coins]
    copies = Window.partitionBy("coin", "ts").orderBy("fetched_at")
    best = points.groupBy("coin", "ts", "fetched_at").agg(F.min(F.struct("response_id", "seq", "price")).alias("point"))
    leading = best.filter(F.col("point").isNotNull()).withColumn("least", F.min("point").over(copies)).filter("point = least")
    hour, ms = HOUR_S * 1000, F.unix_millis("ts")
    known = leading.select("coin", F.floor(ms / hour).alias("hour"), ms.alias("ms"), F.col("fetched_at").alias("known_at"), "point")
    start = (F.unix_seconds("fetched_at") - DAY_S) * 1000
    asked = polls.select("*", start.alias("start"), F.explode(F.array(*map(F.lit, coins))).alias("coin"))
    asked = asked.select("*", F.explode(F.sequence(F.floor(start / hour), F.floor(start / hour) + 1)).alias("hour"))
    found = asked.join(known, ["coin", "hour"]).filter(F.col("ms").between(F.col("start"), F.col("start") + hour))
    found = found.select(*polls.columns, "coin", F.greatest("known_at", "fetched_at").alias("valid_from"), F.struct("ms", "point").alias("point"))
    each = found.unionByName(polls.withColumn("valid_from", F.col("fetched_at")), allowMissingColumns=True)
    earliest = [F.min(F.when(F.col("coin") == c, F.col("point"))).alias(f"{n}_yesterday") for c, n in zip(coins, names)]
    moments = each.groupBy(*polls.columns, "valid_from").agg(*earliest)
    along = Window.partitionBy("poll_id").orderBy("valid_from")
    for n in names:
        moments = moments.withColumn(f"{n}_yesterday", F.min(f"{n}_yesterday").over(along).getField("point").getField("price"))
    same = F.lag("valid_from").over(along).isNotNull()
    for n in names:
        same = same & F.col(f"{n}_yesterday").eqNullSafe(F.lag(f"{n}_yesterday").over(along))
    kept = moments.withColumn("same", same).filter("not same")
    return kept.select(
        "poll_id", "fetched_at", F.row_number().over(along).alias("version"), "valid_from", F.lead("valid_from").over(along).alias("valid_to"),
        *[c for n in names for c in (n, f"{n}_yesterday")],
    )


VERSIONS = 4096  # more than a snapshot can have


def record_place(topic: str) -> list:
    """Topic columns of a record that is made from `poll_id`, `fetched_at` and, if it may be corrected, `revision`.

    A broker gives records their places and times itself; the headers carry what
    has to survive there.  Of the records of a poll, the highest revision holds.
    """
    return [
        headers(time=F.unix_micros("fetched_at"), revision=F.col("revision")).alias("headers"),
        F.lit(topic).alias("topic"),
        F.floor(F.col("revision") / VERSIONS).cast("int").alias("partition"),
        (F.col("poll_id") * VERSIONS + F.col("revision") % VERSIONS).alias("offset"),
        F.col("fetched_at").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ]


def snapshot_records(snapshots: DataFrame, topic: str = "crypto_prices") -> DataFrame:
    """Snapshots as price-topic records: JSON value keyed by poll_id, stamped with the poll time."""
    if "revision" not in snapshots.columns:
        snapshots = snapshots.withColumn("revision", F.lit(0).cast("long"))
    return encode_snapshots(snapshots, key="poll_id", keep=("poll_id", "fetched_at", "revision")).select("key", "value", *record_place(topic))


def poll_indicator_rows(records: DataFrame) -> DataFrame:
    """Indicators of snapshot messages read back from the topic as 32-bit floats.

    The poll id travels as the message key, the poll time as its timestamp.
    """
    with_id = records.withColumn("poll_id", F.col("key").cast("string").cast("long"))
    wide = decode_snapshots(with_id)
    ind = wide.select(
        "poll_id",
        *[c for c in ("revision",) if c in wide.columns],
        F.col("timestamp").alias("fetched_at"),
        *[v.alias(k) for k, v in I.indicator_columns().items()],
    )
    return I.drop_empty(ind)


def poll_indicators(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """End-to-end chain from landed responses to indicators.

    Snapshots are written as price-topic messages to `<folder>/prices`, read
    back with the topic's 32-bit float schema, and their indicator messages
    are written to `<folder>/indicators`; the indicator rows are returned.
    """
    root = folder or run_folder(spark, "poll_indicators")
    snaps = stream_snapshots_batch(spark, tables_dir)
    snapshot_records(snaps).write.mode("overwrite").parquet(f"{root}/prices")
    rows = poll_indicator_rows(spark.read.parquet(f"{root}/prices"))
    rows.select("poll_id", "fetched_at", *I.INDICATOR_FIELDS, I.encode_indicators().alias("value")).write.mode(
        "overwrite"
    ).parquet(f"{root}/indicators")
    return spark.read.parquet(f"{root}/indicators").select("poll_id", "fetched_at", *I.INDICATOR_FIELDS)
