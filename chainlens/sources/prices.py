"""Price-API responses: spot quotes and price-range history.

Spot bodies are `{coin: {currency: price, "last_updated_at"?: epoch_s}}`;
history bodies are `{"prices": [[epoch_ms, price], ...], ...}`.  Bodies are
parsed once into VARIANT values; a value counts as a price only when it is a
JSON number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..session import spread


def split_list(text: Column | str) -> Column:
    """Comma-separated names to a distinct list, surrounding white space removed."""
    t = F.col(text) if isinstance(text, str) else text
    parts = F.transform(F.split(t, ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.array_distinct(parts)


def _names(values: Sequence[str] | None, default: Column) -> Column:
    return default if values is None else F.array(*[F.lit(v) for v in values])


def spot_objects(responses: DataFrame) -> DataFrame:
    """Successful spot responses whose body is a JSON object, with `body_map`."""
    v = J.parse("body")
    ok = responses.filter(F.col("status_code") == 200).withColumn("_v", v)
    return ok.filter(J.is_object(F.col("_v"))).withColumn("body_map", J.as_map(F.col("_v"))).drop("_v")


def spot_quotes(
    responses: DataFrame,
    coins: Sequence[str] | None = None,
    currencies: Sequence[str] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """One quote per (poll_id, coin, currency) with a numeric price.

    By default each poll's own requested ids and currencies are used.
    Columns: poll_id, coin, currency, ts, price, last_updated_at.
    """
    r = spot_objects(responses)
    r = r.select(
        "poll_id",
        F.col("fetched_at").alias("ts"),
        "body_map",
        F.explode(_names(coins, split_list("requested_ids"))).alias("coin"),
        _names(currencies, split_list("requested_currencies")).alias("_cur"),
    )
    r = r.withColumn("_cm", J.as_map(F.try_element_at("body_map", F.col("coin"))))
    r = r.select(
        "poll_id",
        "coin",
        "ts",
        F.explode("_cur").alias("currency"),
        "_cm",
    )
    r = r.select(
        "poll_id",
        "coin",
        "currency",
        "ts",
        J.number(F.try_element_at("_cm", F.col("currency"))).alias("price"),
        F.timestamp_seconds(J.number(F.try_element_at("_cm", F.lit("last_updated_at")))).alias("last_updated_at"),
    ).filter(F.col("price").isNotNull())
    return r.dropDuplicates(["poll_id", "coin", "currency"]) if dedupe else r


def history_points(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """All well-formed points of successful history responses (copies included).

    A point is an element [ms, price] with integer ms and numeric price.
    Columns: response_id, seq, coin, currency, ts, price and those of the
    response that `keep` names.
    """
    ok = spread(responses.filter(F.col("status_code") == 200), "response_id")
    arr = J.as_array(J.field(J.parse("body"), "$.prices"))
    pts = ok.select("response_id", "coin", "currency", *keep, F.posexplode(arr).alias("seq", "_e"))
    ms = J.integer(J.field(F.col("_e"), "$[0]"))
    price = J.number(J.field(F.col("_e"), "$[1]"))
    pts = pts.select(
        "response_id",
        F.col("seq").cast("int").alias("seq"),
        "coin",
        "currency",
        F.timestamp_millis(ms).alias("ts"),
        price.alias("price"),
        *keep,
    )
    return pts.filter(F.col("ts").isNotNull() & F.col("price").isNotNull())


def history_ticks(responses: DataFrame, start=None, end=None) -> DataFrame:
    """Tick table of history points, optionally within inclusive [start, end]."""
    pts = history_points(responses)
    if start is not None:
        pts = pts.filter(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        pts = pts.filter(F.col("ts") <= F.lit(end).cast("timestamp"))
    return pts.dropDuplicates(["response_id", "seq"])


def classify_history(responses: DataFrame) -> DataFrame:
    """Per distinct response: outcome ok / empty / error and its number of points."""
    r = responses.dropDuplicates(["response_id"])
    arr = J.as_array(J.field(J.parse("body"), "$.prices"))
    good = F.filter(
        arr,
        lambda e: J.is_integer(J.field(e, "$[0]")) & J.is_number(J.field(e, "$[1]")),
    )
    n = F.size(good)
    is200 = F.col("status_code") == 200
    outcome = (
        F.when(is200 & arr.isNotNull() & (n > 0), "ok")
        .when(is200 & arr.isNotNull(), "empty")
        .otherwise("error")
    )
    return r.select(
        "response_id",
        "coin",
        "currency",
        "fetched_at",
        outcome.alias("outcome"),
        F.when(outcome == "ok", n).otherwise(0).cast("long").alias("n_points"),
    )
