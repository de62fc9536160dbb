"""Producer health and scrape queries: send outcomes, timings, runs and targets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timeutil import MICROS, floor_to, latest_step, micros, seconds_between, time_range, utc
from ..operators.asof import asof_backward, sample_on_grid
from ..operators.sequence import previous_value
from ..session import load_table

PRODUCER_JOB = "crypto_producer"


def send_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send attempts; a row landed twice (same run_id and seq) counts once."""
    return load_table(spark, tables_dir, "send_log").dropDuplicates(["run_id", "seq"])


def delivery_counts(sends: DataFrame, by=("instance", "run_id")) -> DataFrame:
    """Acknowledged and failed sends; synchronous failures count in neither."""
    return sends.groupBy(*by).agg(
        F.count_if(F.col("outcome") == "ok").alias("messages_sent_total"),
        F.count_if(F.col("outcome") == "async_error").alias("errors_sending_total"),
    )


def duration_summaries(timings: DataFrame, by=("instance", "run_id", "metric")) -> DataFrame:
    """Count and sum of elapsed seconds per summary (no quantiles, like a summary metric)."""
    return timings.groupBy(*by).agg(F.count(F.lit(1)).alias("count"), F.sum("seconds").alias("sum"))


def delivery_error_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily send outcomes per producer instance and the failure share."""
    s = send_log(spark, tables_dir)
    agg = s.groupBy("instance", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == "ok").alias("n_ok"),
        F.count_if(F.col("outcome") == "async_error").alias("n_async_error"),
        F.count_if(F.col("outcome") == "sync_error").alias("n_sync_error"),
    )
    return agg.withColumn("error_rate", (F.col("n_async_error") + F.col("n_sync_error")) / F.col("attempts"))


def run_uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer run: first and last send, attempts, and reported uptime if it ended cleanly.

    Both sources are reduced per run and merged with one union and one
    aggregation instead of a full outer join.
    """
    s = send_log(spark, tables_dir).select(
        "instance", "run_id", F.col("ts").alias("_ts"), F.lit(None).cast("double").alias("_up"), F.lit(1).alias("_n")
    )
    up = (
        load_table(spark, tables_dir, "op_timings")
        .filter(F.col("metric") == "up_time_seconds")
        .dropDuplicates()
        .select("instance", "run_id", F.lit(None).cast("timestamp").alias("_ts"), F.col("seconds").alias("_up"), F.lit(0).alias("_n"))
    )
    runs = load_table(spark, tables_dir, "op_timings").select("instance", "run_id").distinct().select(
        "instance", "run_id", F.lit(None).cast("timestamp").alias("_ts"), F.lit(None).cast("double").alias("_up"), F.lit(0).alias("_n")
    )
    u = s.unionByName(up).unionByName(runs)
    agg = u.groupBy("instance", "run_id").agg(
        F.min("_ts").alias("first_send"),
        F.max("_ts").alias("last_send"),
        F.sum("_n").cast("long").alias("attempts"),
        F.sum("_up").alias("up_seconds"),
        F.count("_up").alias("_nu"),
    )
    return agg.select(
        "instance", "run_id", "first_send", "last_send", "attempts", "up_seconds", (F.col("_nu") > 0).alias("ended_cleanly")
    )


def send_latency_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily p50/p90/p99 of fetch and send times per producer instance."""
    t = (
        load_table(spark, tables_dir, "op_timings")
        .filter(F.col("metric").isin("scrap_time_seconds", "send_time_seconds"))
        .filter(F.col("seconds").isNotNull() & ~F.isnan("seconds"))
        .dropDuplicates()
    )
    q = t.groupBy("instance", "metric", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("seconds").alias("max"),
        F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "instance", "metric", "day", "n", "max",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def counter_steps(sends: DataFrame, step_seconds: int = 60) -> DataFrame:
    """Running sent and failed totals per run at every step from its first to its last send.

    Sends are first counted per (run, step); the running sum then scans
    at most one row per step of each run, not every send.
    """
    step = floor_to("ts", step_seconds)
    per = sends.groupBy("instance", "run_id", step.alias("ts")).agg(
        F.count_if(F.col("outcome") == "ok").alias("ok"),
        F.count_if(F.col("outcome") == "async_error").alias("err"),
    )
    span = per.groupBy("instance", "run_id").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    grid = span.select(
        "instance",
        "run_id",
        F.explode(F.sequence("lo", "hi", F.make_dt_interval(secs=F.lit(step_seconds)))).alias("ts"),
    )
    g = grid.join(per, on=["instance", "run_id", "ts"], how="left")
    w = Window.partitionBy("instance", "run_id").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return g.select(
        "instance",
        "run_id",
        "ts",
        F.sum(F.coalesce("ok", F.lit(0))).over(w).cast("long").alias("messages_sent_total"),
        F.sum(F.coalesce("err", F.lit(0))).over(w).cast("long").alias("errors_sending_total"),
    )


def counter_series(spark: SparkSession, tables_dir: str, step_seconds: int = 60) -> DataFrame:
    """Running totals of sent and failed messages per producer run, one point per minute."""
    return counter_steps(send_log(spark, tables_dir), step_seconds)


def scrape_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "scrape_samples").dropDuplicates()


def scrape_target_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of scrapes that found each target up, and its mean scrape duration."""
    s = scrape_samples(spark, tables_dir).filter(F.col("metric").isin("up", "scrape_duration_seconds"))
    agg = s.groupBy("job", "instance", F.to_date("ts").alias("day")).agg(
        F.count_if(F.col("metric") == "up").alias("n_scrapes"),
        F.count_if((F.col("metric") == "up") & (F.col("value") == 1)).alias("n_up"),
        F.avg(F.when(F.col("metric") == "scrape_duration_seconds", F.col("value"))).alias("mean_duration"),
    )
    agg = agg.filter(F.col("n_scrapes") > 0)
    return agg.select(
        "job", "instance", "day", "n_scrapes", "n_up",
        (F.col("n_up") / F.col("n_scrapes")).alias("availability"), "mean_duration",
    )


def up_instants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scrape_samples(spark, tables_dir).filter(F.col("metric") == "up")


def scrape_gaps(spark: SparkSession, tables_dir: str, gap_seconds: int = 300) -> DataFrame:
    """Periods longer than `gap_seconds` in which a target went unscraped."""
    u = up_instants(spark, tables_dir).select("job", "instance", "ts").distinct()
    p = previous_value(u, keys=["job", "instance"], order=["ts"], bucket=F.to_date("ts"), value="ts", out="prev")
    g = p.filter(F.col("prev").isNotNull()).select(
        "job", "instance", F.col("prev").alias("gap_start"), F.col("ts").alias("gap_end"),
        seconds_between("ts", "prev").alias("gap_seconds"),
    )
    return g.filter(F.col("gap_seconds") > gap_seconds)


def _last_up_before(samples: DataFrame) -> DataFrame:
    """Add `_last_up`: ts of the latest up sample strictly before each sample (NULL if none)."""
    ups = samples.filter(F.col("value") == 1).select("job", "instance", F.col("ts").alias("up_ts"))
    left = samples.withColumn("_probe", F.col("ts") - F.expr("INTERVAL 1 MICROSECOND"))
    j = asof_backward(
        left,
        ups,
        by=["job", "instance"],
        left_time="_probe",
        right_time="up_ts",
        right_values=["up_ts"],
        bucket_seconds=86_400,
        prefix="_last_",
    )
    return j.withColumnRenamed("_last_up_ts", "_last_up").drop("_probe")


def target_down_runs(up_samples: DataFrame, min_samples: int = 2) -> DataFrame:
    """Stretches of at least `min_samples` consecutive down scrapes per target."""
    s = up_samples.select("job", "instance", "ts", "value").distinct()
    lab = _last_up_before(s)
    down = lab.filter(F.col("value") == 0)
    runs = down.groupBy("job", "instance", "_last_up").agg(
        F.min("ts").alias("down_from"), F.max("ts").alias("down_to"), F.count(F.lit(1)).alias("n_samples")
    ).filter(F.col("n_samples") >= min_samples)
    rec = lab.filter(F.col("value") == 1).select(
        "job", "instance", F.col("_last_up").alias("_rk"), F.col("ts").alias("recovered_at")
    )
    # Runs before the first up sample have no label; the recovery is then the first up sample.
    j = runs.join(
        rec,
        (runs.job == rec.job) & (runs.instance == rec.instance) & runs["_last_up"].eqNullSafe(rec["_rk"]),
        "left",
    ).select(runs.job, runs.instance, "down_from", "down_to", "n_samples", "recovered_at")
    return j


def target_down_alerts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return target_down_runs(up_instants(spark, tables_dir))


def metric_step_series(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    step_seconds: int = 60,
    lookback_seconds: int = 300,
) -> DataFrame:
    """Scraped series sampled on a regular grid, as a range query with lookback returns them."""
    s = scrape_samples(spark, tables_dir)
    if start is None or end is None:
        first, last = time_range(s, "ts", step_seconds)
        start, end = start or first, end or last
    return sample_on_grid(
        s,
        series=["job", "instance", "metric"],
        time_col="ts",
        value_col="value",
        start=utc(start),
        end=utc(end),
        step_seconds=step_seconds,
        lookback_seconds=lookback_seconds,
    ).select("job", "instance", "metric", "ts", "value")


def health_report(
    spark: SparkSession,
    tables_dir: str,
    end: dt.datetime | None = None,
    span_seconds: int = 1800,
    step_seconds: int = 60,
    lookback_seconds: int = 300,
) -> DataFrame:
    """Health dashboard series each minute over the 30 minutes up to `end`.

    (a) sent and failed counters of each producer instance's current run
    (the run started most recently at or before the step), counting sends at
    or before the step; (b) scrape duration of every scraped target with a
    5-minute lookback.  `end` defaults to the latest scrape, floored to the minute.
    """
    samples = scrape_samples(spark, tables_dir)
    end = utc(end) if end else latest_step(samples, "ts", step_seconds)
    n = span_seconds // step_seconds
    step = step_seconds * MICROS
    e_us = int(end.timestamp() * MICROS)
    s_us = e_us - n * step
    start = dt.datetime.fromtimestamp(s_us / MICROS, tz=dt.timezone.utc)

    dur = sample_on_grid(
        samples.filter(F.col("metric") == "scrape_duration_seconds"),
        series=["job", "instance", "metric"],
        time_col="ts",
        value_col="value",
        start=utc(start),
        end=utc(end),
        step_seconds=step_seconds,
        lookback_seconds=lookback_seconds,
    )

    sends = send_log(spark, tables_dir).filter(micros("ts") <= F.lit(e_us))
    k = F.greatest(F.ceil((micros("ts") - F.lit(s_us)) / F.lit(step)), F.lit(0)).cast("int")
    # Run starts: each run becomes current at the step of its first send.
    starts = sends.groupBy("instance", "run_id").agg(F.min("ts").alias("start"))
    starts = starts.withColumn("_k", F.greatest(F.ceil((micros("start") - F.lit(s_us)) / F.lit(step)), F.lit(0)).cast("int"))
    cur_k = starts.groupBy("instance", "_k").agg(F.max_by("run_id", F.struct("start", "run_id")).alias("run_id"), F.max(F.struct("start", "run_id")).alias("_o"))
    spread = cur_k.select("instance", F.explode(F.sequence("_k", F.lit(n))).alias("_s"), "run_id", "_o")
    current = spread.groupBy("instance", "_s").agg(F.max_by("run_id", "_o").alias("run_id"))
    # Sends of the current runs counted per step, then cumulated over later steps.
    per = sends.join(current.select("instance", "run_id").distinct(), on=["instance", "run_id"]).groupBy(
        "instance", "run_id", k.alias("_k")
    ).agg(
        F.count_if(F.col("outcome") == "ok").alias("ok"),
        F.count_if(F.col("outcome") == "async_error").alias("err"),
    )
    cum = per.select("instance", "run_id", F.explode(F.sequence("_k", F.lit(n))).alias("_s"), "ok", "err").groupBy(
        "instance", "run_id", "_s"
    ).agg(F.sum("ok").alias("ok"), F.sum("err").alias("err"))
    cnt = current.join(cum, on=["instance", "run_id", "_s"], how="left")
    ts = F.timestamp_micros(F.lit(s_us) + F.col("_s").cast("long") * F.lit(step))
    metrics = F.array(
        F.struct(F.lit("messages_sent_total").alias("metric"), F.coalesce("ok", F.lit(0)).cast("double").alias("value")),
        F.struct(F.lit("errors_sending_total").alias("metric"), F.coalesce("err", F.lit(0)).cast("double").alias("value")),
    )
    counters = cnt.select(ts.alias("ts"), F.lit(PRODUCER_JOB).alias("job"), "instance", F.inline(metrics))
    return counters.unionByName(dur.select("ts", "job", "instance", "metric", "value"))


def delivery_counts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acknowledged and failed sends of every producer run."""
    return delivery_counts(send_log(spark, tables_dir))


def duration_summaries_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and sum of every elapsed-time summary per producer run."""
    return duration_summaries(load_table(spark, tables_dir, "op_timings").dropDuplicates())
