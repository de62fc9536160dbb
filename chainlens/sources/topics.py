"""The price topic: reading, decoding, encoding and writing records.

Records have Kafka's columns (key, value, topic, partition, offset,
timestamp, timestampType).  The source and sink format is a parameter:
`kafka` on a cluster with the connector, or Parquet folders of the same
schema, which is what the tests and the batch replays use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ..functions import json as J
from ..functions.indicators import basket_total

RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

RECORD_ID = ("topic", "partition", "offset")
HEADERS = StructField("headers", ArrayType(StructType([StructField("key", StringType()), StructField("value", BinaryType())])))


def headers(**values: Column) -> Column:
    """Record headers as Kafka takes them, each value as text."""
    return F.array(*[F.struct(F.lit(k).alias("key"), F.encode(v.cast("string"), "UTF-8").alias("value")) for k, v in values.items()])


def header(name: str) -> Column:
    """A whole number from the record's headers, NULL without such a header."""
    found = F.get(F.filter("headers", lambda h: h.getField("key") == name), F.lit(0))
    return found.getField("value").cast("string").try_cast("bigint")


def at_own_time(records: DataFrame) -> DataFrame:
    """Stamp records with the `time` header (microseconds), since a broker stamps them with the time of sending."""
    return records.withColumn("timestamp", F.coalesce(F.timestamp_micros(header("time")), F.col("timestamp")))


def read_topic(spark: SparkSession, source: dict, stream: bool = False) -> DataFrame:
    """Read records from a topic.

    `source` is {"format": "kafka", "options": {...}} for a Kafka topic, or
    {"format": "parquet", "path": folder, "glob": optional file pattern} for
    landed records.  With `"headers": True`, records keep their headers, and
    those with a `time` header are stamped with it.
    """
    if source.get("headers"):
        return at_own_time(_read(spark, source, stream))
    return _read(spark, source, stream)


def _read(spark: SparkSession, source: dict, stream: bool) -> DataFrame:
    fmt = source.get("format", "parquet")
    reader = spark.readStream if stream else spark.read
    if fmt == "kafka":
        r = reader.format("kafka")
        for k, v in source.get("options", {}).items():
            r = r.option(k, v)
        return r.option("includeHeaders", bool(source.get("headers"))).load()
    r = reader.format(fmt)
    if stream or source.get("headers"):
        r = r.schema(StructType([*RECORD_SCHEMA, HEADERS]) if source.get("headers") else RECORD_SCHEMA)
    if stream:
        if source.get("max_files"):
            r = r.option("maxFilesPerTrigger", source["max_files"])
    if source.get("glob"):
        r = r.option("pathGlobFilter", source["glob"])
    return r.load(source["path"])


BARE_NAN = "\0NaN"  # stands for a NaN without quotes while a message is parsed


def parse_message(records: DataFrame, coins: Sequence[str], currency: str, price_type: str) -> DataFrame:
    """Add `_json`, the message as a variant (NULL if malformed), and `_data`, its prices.

    Producers write NaN without quotes, which JSON has no word for; it counts as
    a number.  Text in place of a number does not, even if it reads "NaN".
    """
    text = F.regexp_replace(F.col("value").cast("string"), r"(:\s*)NaN(?=\s*[,}])", '$1"\\\\u0000NaN"')

    names = (currency, f"{currency}_yesterday")
    found = F.array(*[J.field(F.col("_json"), f"$['{c}']['{n}']") for c in coins for n in names])

    def price(value: Column) -> Column:
        bare = F.try_variant_get(value, "$", "string") == BARE_NAN
        return F.when(bare, float("nan")).otherwise(J.number(value)).cast(price_type)

    read = records.withColumn("_text", text).withColumn("_json", J.parse("_text")).withColumn("_data", F.transform(found, price)).drop("_text")
    each = [F.struct(*[F.col("_data")[i * len(names) + k].alias(n) for k, n in enumerate(names)]).alias(c) for i, c in enumerate(coins)]
    return read.withColumn("_data", F.struct(*each))


def decode_snapshots(
    records: DataFrame,
    coins: Sequence[str] = ("bitcoin", "ethereum"),
    currency: str = "usd",
    price_type: str = "float",
) -> DataFrame:
    """Parse `value` into wide price columns `<coin>_<currency>[_yesterday]`.

    A missing key, a JSON null, text where a number is expected, or a malformed
    message gives NULL; a bare NaN stays NaN.
    Record columns other than key and value are kept.
    """
    keep = [c for c in records.columns if c not in ("key", "value")]
    parsed = parse_message(records, coins, currency, price_type)
    cols = []
    for c in coins:
        cols.append(F.col("_data").getField(c).getField(currency).alias(f"{c}_{currency}"))
        cols.append(F.col("_data").getField(c).getField(f"{currency}_yesterday").alias(f"{c}_{currency}_yesterday"))
    return parsed.select(*keep, *cols)


def flatten_long(wide: DataFrame, coins: Sequence[str] = ("bitcoin", "ethereum"), currency: str = "usd") -> DataFrame:
    """Wide snapshot columns to one row per coin: (coin, price, price_yesterday)."""
    keep = [c for c in wide.columns if not any(c.startswith(f"{x}_{currency}") for x in coins)]
    arr = F.array(
        *[
            F.struct(
                F.lit(c).alias("coin"),
                F.col(f"{c}_{currency}").alias("price"),
                F.col(f"{c}_{currency}_yesterday").alias("price_yesterday"),
            )
            for c in coins
        ]
    )
    return wide.select(*keep, F.inline(arr))


def current_total(coins: Sequence[str] = ("bitcoin", "ethereum"), currency: str = "usd", price_type: str = "float") -> Column:
    """Sum of the current prices of a snapshot, NULL as 0, in the price type."""
    return basket_total(*[f"{c}_{currency}" for c in coins], dtype=price_type)


def encode_snapshots(
    wide: DataFrame,
    coins: Sequence[str] = ("bitcoin", "ethereum"),
    currency: str = "usd",
    key: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Wide snapshot columns to topic records: UTF-8 JSON `value`, optional `key`.

    The body is {coin: {currency, currency_yesterday}}; NULL prices are left
    out of the JSON.  Columns named in `keep` are carried beside the record.
    """
    body = F.struct(
        *[
            F.struct(
                F.col(f"{c}_{currency}").alias(currency),
                F.col(f"{c}_{currency}_yesterday").alias(f"{currency}_yesterday"),
            ).alias(c)
            for c in coins
        ]
    )
    value = F.encode(F.to_json(body), "UTF-8")
    k = F.encode(F.col(key).cast("string"), "UTF-8") if key else F.lit(None).cast("binary")
    return wide.select(k.alias("key"), value.alias("value"), *keep)


def write_topic(records: DataFrame, sink: dict, batch_id: int | None = None) -> None:
    """Append records to a topic, or write them to a Parquet folder.

    For folders, a `batch_id` makes the write idempotent: the batch's own
    partition is overwritten, so a replayed micro-batch replaces its rows.
    """
    fmt = sink.get("format", "parquet")
    if fmt == "kafka":
        w = records.select("key", "value", *[c for c in ("headers",) if c in records.columns]).write.format("kafka")
        for k, v in sink.get("options", {}).items():
            w = w.option(k, v)
        w.mode("append").save()
        return
    if batch_id is None:
        records.write.mode("append").format(fmt).save(sink["path"])
    else:
        path = f"{sink['path'].rstrip('/')}/batch_id={batch_id}"
        records.write.mode("overwrite").format(fmt).save(path)
