"""Mempool WebSocket feed frames.

A frame body is JSON, usually an object whose top-level keys are channels
(`mempoolInfo`, `fees`, `block`, ...).  Frames landed twice share their
frame_id and count once.  Malformed text and JSON that is not an object are
rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J


def parse_frames(frames: DataFrame, dedupe: bool = True) -> DataFrame:
    """Add `msg` (the body as a VARIANT object, NULL when rejected) and `rejected`."""
    f = frames.dropDuplicates(["frame_id"]) if dedupe else frames
    v = J.parse("body")
    f = f.withColumn("_v", v)
    return f.withColumn("msg", F.when(J.is_object(F.col("_v")), F.col("_v"))).withColumn(
        "rejected", F.col("msg").isNull()
    ).drop("_v")


def frame_keys(parsed: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One row per top-level key of each object frame: frame_id, received_at, key, payload (JSON text)."""
    ok = parsed.filter(~F.col("rejected"))
    e = ok.select("frame_id", "received_at", F.explode(J.as_map(F.col("msg"))).alias("key", "_p"))
    if keys is not None:
        e = e.filter(F.col("key").isin(*keys))
    return e.select("frame_id", "received_at", "key", F.to_json("_p").alias("payload"))


def channel(parsed: DataFrame, key: str) -> DataFrame:
    """Object frames whose top-level `key` is itself an object, with `obj` = that value."""
    ok = parsed.filter(~F.col("rejected"))
    obj = J.field(F.col("msg"), f"$['{key}']")
    return ok.withColumn("obj", obj).filter(J.is_object(F.col("obj")))
