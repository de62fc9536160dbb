"""As-of joins and regular-grid sampling.

Spark has no native as-of join.  Both directions are composed from equi-joins
and windows over time buckets, so that no task ever holds a whole series:

* `asof_forward_within` finds, for each left row, the earliest right row in
  [t, t + tolerance].  Right rows are copied into their own bucket and the one
  before it; both sides are then scanned together per (keys, bucket), from late
  to early, carrying the last right row along.  The cost is linear in the rows
  of both sides, without pairs.

* `asof_backward` finds, for each left row, the latest right row at or before
  it, optionally within a lookback.  Left and right rows are unioned and
  scanned in (keys, bucket) windows; a left row with no right row earlier in
  its bucket takes the last right row of the nearest earlier bucket, from a
  per-bucket summary whose size is bounded by keys x buckets.

* `sample_on_grid` evaluates series at regular steps (a range query with a
  lookback), reducing samples to the last one per step before expanding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeutil import MICROS, micros

# Time bucket for as-of joins without a key: every row of a bucket is scanned
# in one task, so keep it short; gaps between buckets are bridged by the carry.
KEYLESS_BUCKET_SECONDS = 600


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def asof_forward_within(
    left: DataFrame,
    right: DataFrame,
    *,
    by: Sequence[str],
    left_time: Column,
    right_time: Column,
    tolerance: int,
    right_order: Sequence[str | Column],
    right_values: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    """For each left row, the first right row (by `right_order`) whose time is in
    [left_time, left_time + tolerance], matching on `by`.

    Times are integers in a common unit (for example epoch milliseconds) and
    `tolerance` is in that unit.  Right rows at the same time are taken in
    `right_order`.
    Left rows without a match get NULL right values.
    """
    width = max(int(tolerance), 1)
    order = [F.col(c) if isinstance(c, str) else c for c in right_order]
    payload = F.struct(right_time.alias("_rt"), *[F.col(c).alias(f"_r_{c}") for c in right_values])
    whole = F.struct(*left.columns)
    points = right.select(*by, right_time.alias("_t"), F.struct(*order).alias("_o"), payload.alias("_p"))
    bucket = F.floor(F.col("_t") / F.lit(width))
    # A right row can serve left rows of its own bucket and of the bucket before.
    points = points.withColumn("_bk", F.explode(F.array(bucket, bucket - 1)))
    rows = left.select(*by, left_time.alias("_t"), whole.alias("_l")).withColumn("_bk", bucket)
    both = rows.unionByName(points, allowMissingColumns=True)
    # From late to early, the last right row seen is the next one in time; at equal times right rows come first.
    back = Window.partitionBy(*by, "_bk").orderBy(F.desc("_t"), F.desc_nulls_last("_o")).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_n", F.last("_p", ignorenulls=True).over(back)).filter(F.col("_l").isNotNull())
    near = F.col("_n._rt") <= F.col("_t") + F.lit(width)
    return found.select("_l.*", *[F.when(near, F.col("_n").getField(f"_r_{c}")).alias(prefix + c) for c in right_values])


def asof_backward(
    left: DataFrame,
    right: DataFrame,
    *,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    right_order: Sequence[str] = (),
    right_values: Sequence[str],
    bucket_seconds: int = 3600,
    lookback_seconds: float | None = None,
    prefix: str = "",
) -> DataFrame:
    """For each left row, the latest right row with right_time <= left_time.

    Ties at the same right time go to the greatest `right_order`.  With a
    lookback, the match must also satisfy left_time - right_time < lookback.
    Right values of unmatched left rows are NULL.  Timestamps are compared at
    microsecond precision.
    """
    bucket = bucket_seconds * MICROS
    rv = list(right_values)
    lcols = left.columns
    payload_cols = [right_time, *right_order, *rv]
    r_payload = F.struct(*[F.col(c).alias(f"_v{i}") for i, c in enumerate(payload_cols)])
    ptype = right.select(r_payload.alias("p")).schema["p"].dataType
    ltype = left.select(F.struct(*[F.col(c) for c in lcols]).alias("l")).schema["l"].dataType

    L = left.select(
        *by,
        micros(left_time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.struct(*[F.col(c) for c in lcols]).alias("_l"),
        F.lit(None).cast(ptype).alias("_p"),
    )
    R = right.select(
        *by,
        micros(right_time).alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast(ltype).alias("_l"),
        r_payload.alias("_p"),
    )
    U = L.unionByName(R).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket)))
    order_cols = [F.col("_t"), F.col("_kind")] + [F.col("_p").getField(f"_v{i + 1}") for i in range(len(right_order))]
    w = Window.partitionBy(*by, "_b").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = U.withColumn("_m", F.last("_p", ignorenulls=True).over(w)).filter(F.col("_kind") == 1)

    # Last right row of every bucket, carried into later buckets.
    rorder = F.struct(F.col("_t"), *[F.col("_p").getField(f"_v{i + 1}") for i in range(len(right_order))])
    rlast = (
        R.withColumn("_b", F.floor(F.col("_t") / F.lit(bucket)))
        .groupBy(*by, "_b")
        .agg(F.max_by("_p", rorder).alias("_p"))
    )
    lbuckets = scanned.select(*by, "_b").distinct().withColumn("_p", F.lit(None).cast(ptype))
    keys = lbuckets.unionByName(rlast).groupBy(*by, "_b").agg(F.first("_p", ignorenulls=True).alias("_p"))
    wb = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = keys.withColumn("_prior", F.last("_p", ignorenulls=True).over(wb)).select(*by, "_b", "_prior")

    out = scanned.join(carry, on=[*by, "_b"], how="left").withColumn("_m", F.coalesce("_m", "_prior"))
    if lookback_seconds is not None:
        age = F.col("_t") - micros(F.col("_m").getField("_v0"))
        out = out.withColumn("_m", F.when(age < F.lit(int(lookback_seconds * MICROS)), F.col("_m")))
    return out.select(
        *[F.col("_l").getField(c).alias(c) for c in lcols],
        *[F.col("_m").getField(f"_v{i + 1 + len(right_order)}").alias(prefix + c) for i, c in enumerate(rv)],
    )


def sample_on_grid(
    samples: DataFrame,
    *,
    series: Sequence[str],
    time_col: str,
    value_col: str,
    start,
    end,
    step_seconds: int = 60,
    lookback_seconds: float | None = 300,
    out_time: str = "ts",
) -> DataFrame:
    """Value of every series at each grid step start, start + step, ..., end.

    A series has at step s the value of its latest sample with time <= s (and
    s - time < lookback when a lookback is given); ties in sample time go to the
    greater value.  Steps without such a sample give no row.  `start` and `end`
    are Python datetimes on the step grid.
    """
    step = step_seconds * MICROS
    s_us = int(start.timestamp() * MICROS)
    e_us = int(end.timestamp() * MICROS)
    t = micros(time_col)
    df = samples.select(*series, t.alias("_t"), F.col(value_col).cast("double").alias("_v"))
    df = df.filter(F.col("_t") <= F.lit(e_us))
    if lookback_seconds is not None:
        df = df.filter(F.col("_t") > F.lit(s_us - int(lookback_seconds * MICROS)))
    # First grid step at or after the sample (samples before start feed step 0).
    k = F.greatest(F.ceil((F.col("_t") - F.lit(s_us)) / F.lit(step)), F.lit(0)).cast("long")
    df = df.withColumn("_k", k)
    red = df.groupBy(*series, "_k").agg(F.max_by(F.struct("_t", "_v"), F.struct("_t", "_v")).alias("_s"))
    w = Window.partitionBy(*series).orderBy("_k")
    last_k = (e_us - s_us) // step
    hi = F.coalesce(F.lead("_k").over(w) - 1, F.lit(last_k))
    if lookback_seconds is not None:
        # Largest step strictly less than t + lookback.
        lim = F.floor((F.col("_s._t") + F.lit(int(lookback_seconds * MICROS)) - F.lit(1) - F.lit(s_us)) / F.lit(step))
        hi = F.least(hi, lim.cast("long"))
    red = red.withColumn("_hi", F.least(hi, F.lit(last_k)))
    red = red.filter(F.col("_hi") >= F.col("_k"))
    out = red.select(*series, F.explode(F.sequence("_k", "_hi")).alias("_g"), F.col("_s._v").alias(value_col))
    return out.select(
        *series,
        F.timestamp_micros(F.lit(s_us) + F.col("_g") * F.lit(step)).alias(out_time),
        value_col,
    )


def last_known(
    left: DataFrame,
    right: DataFrame,
    *,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    columns: Sequence[str],
    right_order: Sequence[str] = (),
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """For each left row, every column's latest non-NULL right value at or before left_time.

    Unlike `asof_backward`, each column is carried on its own, so right rows
    that update only some columns (feed frames with different channels) are
    merged in one pass.  Ties at the same time go to the greatest `right_order`.
    """
    bucket = bucket_seconds * MICROS
    lcols = left.columns
    ltype = left.select(F.struct(*[F.col(c) for c in lcols]).alias("l")).schema["l"].dataType
    rtypes = {c: right.schema[c].dataType for c in columns}
    L = left.select(
        *by, micros(left_time).alias("_t"), F.lit(1).alias("_kind"),
        F.struct(*[F.col(c) for c in lcols]).alias("_l"),
        *[F.lit(None).cast(rtypes[c]).alias(c) for c in columns],
        *[F.lit(None).cast(right.schema[o].dataType).alias(f"_o_{o}") for o in right_order],
    )
    R = right.select(
        *by, micros(right_time).alias("_t"), F.lit(0).alias("_kind"), F.lit(None).cast(ltype).alias("_l"),
        *[F.col(c) for c in columns], *[F.col(o).alias(f"_o_{o}") for o in right_order],
    )
    U = L.unionByName(R).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket)))
    order = [F.col("_t"), F.col("_kind"), *[F.col(f"_o_{o}") for o in right_order]]
    w = Window.partitionBy(*by, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = U.select(*by, "_b", "_kind", "_l", *[F.last(c, ignorenulls=True).over(w).alias(c) for c in columns])
    scanned = scanned.filter(F.col("_kind") == 1)
    # Last non-NULL value of every column in each bucket, carried into later buckets.
    ordering = F.struct(F.col("_t"), *[F.col(f"_o_{o}") for o in right_order])
    rb = R.withColumn("_b", F.floor(F.col("_t") / F.lit(bucket))).groupBy(*by, "_b").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), ordering)).alias(c) for c in columns]
    )
    lb = scanned.select(*by, "_b").distinct()
    for c in columns:
        lb = lb.withColumn(c, F.lit(None).cast(rtypes[c]))
    keys = lb.unionByName(rb).groupBy(*by, "_b").agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])
    wb = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = keys.select(*by, "_b", *[F.last(c, ignorenulls=True).over(wb).alias(f"_p_{c}") for c in columns])
    out = scanned.join(carry, on=[*by, "_b"], how="left")
    return out.select(
        *[F.col("_l").getField(c).alias(c) for c in lcols],
        *[F.coalesce(F.col(c), F.col(f"_p_{c}")).alias(c) for c in columns],
    )
