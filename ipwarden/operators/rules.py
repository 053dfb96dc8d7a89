"""Detection rules as DataFrame -> DataFrame functions.

Every rule works on a batch DataFrame and, unless noted, on a streaming one,
so the historical job and the live job share one definition.  Rules emit the
alert columns ``ip_source, last_seen, threat_score, attack_type``; windowed
rules also return the window and its metric, which identify re-emissions of
one window.

Defaults are the detection job's own parameters:

* brute force: at least 5 rows with action exactly 'blocked' per source IP in
  an epoch-aligned tumbling minute, score 80;
* volume: at least 10 MiB per source IP in an aligned tumbling 10 seconds,
  score 70 (blocked rows count; NULL bytes are skipped);
* signatures: a literal attack string in the user agent or request path,
  score 95, one alert per matching row.

Windowed alerts carry ``last_seen`` = the latest event time in the window so
that replays repeat exactly; ``clock="processing"`` stamps the micro-batch's
wall-clock time instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipwarden.functions.signatures import (
    SIGNATURE_ATTACK_TYPE,
    SIGNATURE_SCORE,
    all_columns_predicate,
    signature_predicate,
)
from ipwarden.functions.timeparse import MICROS_PER_SECOND, floor_micros

BRUTE_FORCE_WINDOW = "1 minute"
BRUTE_FORCE_LIMIT = 5
BRUTE_FORCE_SCORE = 80
BRUTE_FORCE_TYPE = "brute-force"

VOLUME_WINDOW = "10 seconds"
VOLUME_WINDOW_SECONDS = 10
VOLUME_LIMIT = 10 * 1024 * 1024
VOLUME_SCORE = 70
VOLUME_TYPE = "data-exfiltration"

BLOCKED_ACTION = "blocked"


def blocked_events(events: DataFrame, action: str = BLOCKED_ACTION) -> DataFrame:
    """Rows whose action equals ``action`` exactly (case-sensitive, untrimmed)."""
    return events.where(F.col("action") == F.lit(action))


def windowed_totals(events: DataFrame, size: str, metric_name: str,
                    value: str | None = None, slide: str | None = None,
                    key: str = "source_ip", time_col: str = "timestamp") -> DataFrame:
    """Count (``value`` None) or sum of ``value`` per key and time window.

    Windows are epoch-aligned ``[start, start + size)``.  Rows without a time
    join no window; a NULL or empty key is a group of its own.
    """
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    metric = F.count(F.lit(1)) if value is None else F.sum(value)
    return (
        events.where(F.col(time_col).isNotNull())
        .groupBy(F.col(key), win.alias("window"))
        .agg(metric.alias(metric_name), F.max(time_col).alias("last_seen"))
        .select(
            F.col(key),
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.col(metric_name),
            F.col("last_seen"),
        )
    )


def threshold_alerts(totals: DataFrame, metric_name: str, limit: int, score: int,
                     attack_type: str, key: str = "source_ip",
                     clock: str = "event") -> DataFrame:
    """Windows whose metric reaches ``limit`` (inclusive), as alerts."""
    last_seen = F.col("last_seen") if clock == "event" else F.current_timestamp()
    return totals.where(F.col(metric_name) >= F.lit(limit)).select(
        F.col(key).alias("ip_source"),
        "window_start",
        "window_end",
        metric_name,
        last_seen.alias("last_seen"),
        F.lit(score).cast("int").alias("threat_score"),
        F.lit(attack_type).alias("attack_type"),
    )


def blocked_per_minute(events: DataFrame, size: str = BRUTE_FORCE_WINDOW) -> DataFrame:
    """Blocked rows per source IP and tumbling window."""
    return windowed_totals(blocked_events(events), size, "blocked_count").drop("last_seen")


def brute_force(events: DataFrame, limit: int = BRUTE_FORCE_LIMIT,
                size: str = BRUTE_FORCE_WINDOW, score: int = BRUTE_FORCE_SCORE,
                clock: str = "event") -> DataFrame:
    totals = windowed_totals(blocked_events(events), size, "blocked_count")
    return threshold_alerts(totals, "blocked_count", limit, score, BRUTE_FORCE_TYPE, clock=clock)


def bytes_per_window(events: DataFrame, size: str = VOLUME_WINDOW) -> DataFrame:
    return windowed_totals(events, size, "total_bytes", value="bytes_transferred").drop("last_seen")


def volume_anomaly(events: DataFrame, limit: int = VOLUME_LIMIT, size: str = VOLUME_WINDOW,
                   score: int = VOLUME_SCORE, clock: str = "event") -> DataFrame:
    totals = windowed_totals(events, size, "total_bytes", value="bytes_transferred")
    return threshold_alerts(totals, "total_bytes", limit, score, VOLUME_TYPE, clock=clock)


def signature_alerts(events: DataFrame, predicate: Column | None = None,
                     score: int = SIGNATURE_SCORE,
                     attack_type: str = SIGNATURE_ATTACK_TYPE) -> DataFrame:
    """One alert per matching row; ``last_seen`` is the row's own event time."""
    predicate = signature_predicate() if predicate is None else predicate
    return events.where(predicate).select(
        F.col("source_ip").alias("ip_source"),
        F.col("timestamp").alias("last_seen"),
        F.lit(score).cast("int").alias("threat_score"),
        F.lit(attack_type).alias("attack_type"),
    )


def attack_signatures(events: DataFrame) -> DataFrame:
    return signature_alerts(events)


def signatures_all_columns(events: DataFrame) -> DataFrame:
    return signature_alerts(events, all_columns_predicate())


def signatures_ignore_case(events: DataFrame) -> DataFrame:
    return signature_alerts(events, all_columns_predicate(ignore_case=True))


def sliding_volume(events: DataFrame, size_seconds: int = VOLUME_WINDOW_SECONDS,
                   slide_seconds: int = 1, limit: int = VOLUME_LIMIT,
                   score: int = VOLUME_SCORE) -> DataFrame:
    """Volume rule on windows of ``size_seconds`` sliding by ``slide_seconds`` (batch).

    Equal to aggregating over ``window(ts, size, slide)``, but without fanning
    every row out to ``size/slide`` windows:

    1. a window starting in aligned bucket ``b`` (of ``size``) lies inside
       ``[b, b + 2 size)``, so its total is at most the positive bytes of
       buckets ``b`` and ``b + size``; only start buckets where that bound
       reaches the limit are candidates (one small aggregate per IP and
       bucket, broadcast back when small);
    2. only rows of candidate buckets and the bucket after each are kept,
       summed per source IP and slide step, fanned out to the windows covering
       each step and summed again.

    A window outside the candidates cannot reach the limit even from the
    steps that are kept (their sum is below the same bound), so the final
    threshold alone yields the exact result.  Quiet traffic is pruned before
    the fan-out, which then grows with the bursts, not with the log.
    """
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a multiple of the slide")
    steps = size_seconds // slide_seconds
    slide_us = slide_seconds * MICROS_PER_SECOND
    size_us = size_seconds * MICROS_PER_SECOND
    timed = events.where(F.col("timestamp").isNotNull()).select(
        "source_ip", "timestamp", "bytes_transferred",
        floor_micros(F.col("timestamp"), size_us).alias("bucket_us"))
    per_bucket = timed.groupBy("source_ip", "bucket_us").agg(
        F.sum(F.greatest(F.col("bytes_transferred"), F.lit(0))).alias("pos"))
    as_start = per_bucket.select("source_ip", F.col("bucket_us").alias("start_bucket"), "pos")
    as_tail = per_bucket.select(
        "source_ip", (F.col("bucket_us") - F.lit(size_us)).alias("start_bucket"), "pos")
    candidates = (
        as_start.unionByName(as_tail).groupBy("source_ip", "start_bucket")
        .agg(F.sum("pos").alias("bound")).where(F.col("bound") >= F.lit(limit))
    )
    # buckets whose rows are needed: each candidate start bucket and the next
    needed = candidates.select(
        F.col("source_ip").alias("need_ip"),
        F.explode(F.array(F.col("start_bucket"), F.col("start_bucket") + F.lit(size_us)))
        .alias("need_bucket"))
    kept = timed.join(
        needed,
        timed.source_ip.eqNullSafe(needed.need_ip) & (timed.bucket_us == needed.need_bucket),
        "left_semi")
    per_step = kept.groupBy(
        "source_ip", floor_micros(F.col("timestamp"), slide_us).alias("step_us"),
    ).agg(F.sum("bytes_transferred").alias("step_bytes"), F.max("timestamp").alias("step_last"))
    offsets = F.array(*[F.lit(k * slide_us) for k in range(steps)])
    fanned = per_step.select(
        "source_ip", "step_bytes", "step_last", "step_us", F.explode(offsets).alias("back_us"),
    ).withColumn("start_us", F.col("step_us") - F.col("back_us"))
    totals = fanned.groupBy("source_ip", "start_us").agg(
        F.sum("step_bytes").alias("total_bytes"), F.max("step_last").alias("last_seen"),
    )
    return totals.where(F.col("total_bytes") >= F.lit(limit)).select(
        F.col("source_ip").alias("ip_source"),
        F.timestamp_micros("start_us").alias("window_start"),
        F.timestamp_micros(F.col("start_us") + size_us).alias("window_end"),
        "total_bytes",
        "last_seen",
        F.lit(score).cast("int").alias("threat_score"),
        F.lit(VOLUME_TYPE).alias("attack_type"),
    )


def trailing_totals(events: DataFrame, span_seconds: int, value: str | None,
                    metric_name: str, bucket_seconds: int = 300) -> DataFrame:
    """Each timed row with the count (``value`` None) or sum of ``value`` over
    its source IP's rows in the trailing ``span``: ``[t - span + 1 us, t]``,
    equal times and repeated rows included.

    To keep one busy source IP from landing in a single task, the frame is
    evaluated per (IP, time bucket); the rows in the last ``span`` of a bucket
    are also copied into the next bucket as context rows, which feed the
    totals there but are not returned.  The result is exact; the copies add at
    most ``span / bucket`` extra rows.
    """
    span_us = span_seconds * MICROS_PER_SECOND
    bucket_us = bucket_seconds * MICROS_PER_SECOND
    if bucket_us < span_us:
        raise ValueError("bucket must be at least as long as the span")
    micros = F.unix_micros("timestamp")
    bucket_start = floor_micros(F.col("timestamp"), bucket_us)
    bucket = (bucket_start / F.lit(bucket_us)).cast("long")
    in_tail = (micros - bucket_start) >= F.lit(bucket_us - (span_us - 1))
    timed = events.where(F.col("timestamp").isNotNull())
    base = timed.select(
        *timed.columns,
        micros.alias("_t_us"),
        bucket.alias("_home"),
        F.explode(F.when(in_tail, F.array(bucket, bucket + 1)).otherwise(F.array(bucket)))
        .alias("_bucket"),
    )
    # a running total up to now less the one up to a span ago: both frames only
    # grow, so the cost stays linear in a busy IP's rows
    ordered = Window.partitionBy("source_ip", "_bucket").orderBy("_t_us")
    metric = F.count(F.lit(1)) if value is None else F.sum(value)
    upto_now = metric.over(ordered.rangeBetween(Window.unboundedPreceding, 0))
    upto_then = metric.over(ordered.rangeBetween(Window.unboundedPreceding, -span_us))
    totals = base.withColumn(metric_name, upto_now - F.coalesce(upto_then, F.lit(0)))
    return totals.where(F.col("_bucket") == F.col("_home")).drop("_t_us", "_home", "_bucket")


def rolling_volume(events: DataFrame, span_seconds: int = VOLUME_WINDOW_SECONDS,
                   limit: int = VOLUME_LIMIT, score: int = VOLUME_SCORE,
                   bucket_seconds: int = 300) -> DataFrame:
    """Flag each event whose source IP's trailing ``span`` byte total reaches ``limit``."""
    totals = trailing_totals(
        events.select("source_ip", "timestamp", "bytes_transferred"),
        span_seconds, "bytes_transferred", "rolling_bytes", bucket_seconds)
    return totals.where(F.col("rolling_bytes") >= F.lit(limit)).select(
        F.col("source_ip").alias("ip_source"),
        F.col("timestamp").alias("last_seen"),
        "rolling_bytes",
        F.lit(score).cast("int").alias("threat_score"),
        F.lit(VOLUME_TYPE).alias("attack_type"),
    )


def rolling_brute_force(events: DataFrame, span_seconds: int = 60,
                        limit: int = BRUTE_FORCE_LIMIT, score: int = BRUTE_FORCE_SCORE,
                        bucket_seconds: int = 900) -> DataFrame:
    """Flag each blocked event whose source IP had at least ``limit`` blocked
    rows in the trailing minute, so bursts across a minute edge are caught."""
    totals = trailing_totals(
        blocked_events(events).select("source_ip", "timestamp"),
        span_seconds, None, "rolling_blocked", bucket_seconds)
    return totals.where(F.col("rolling_blocked") >= F.lit(limit)).select(
        F.col("source_ip").alias("ip_source"),
        F.col("timestamp").alias("last_seen"),
        "rolling_blocked",
        F.lit(score).cast("int").alias("threat_score"),
        F.lit(BRUTE_FORCE_TYPE).alias("attack_type"),
    )


def combine_alerts(*alert_frames: DataFrame) -> DataFrame:
    """UNION ALL of rule outputs reduced to the combined feed's columns."""
    cols = ["ip_source", "window_start", "last_seen", "threat_score", "attack_type"]
    shaped = []
    for df in alert_frames:
        if "window_start" not in df.columns:
            df = df.withColumn("window_start", F.lit(None).cast("timestamp"))
        shaped.append(df.select(*cols))
    out = shaped[0]
    for df in shaped[1:]:
        out = out.unionByName(df)
    return out


def all_alerts(events: DataFrame) -> DataFrame:
    """Brute-force, signature and volume alerts of one event set, all rows kept."""
    return combine_alerts(brute_force(events), attack_signatures(events), volume_anomaly(events))
