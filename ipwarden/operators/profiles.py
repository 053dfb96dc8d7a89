"""Traffic and rule profiles of the event table for tuning and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ipwarden.functions.signatures import builtin_signature_flag
from ipwarden.functions.timeparse import floor_time, utc_date, utc_hour
from ipwarden.operators import rules
from ipwarden.schemas import EVENT_FIELDS


def data_quality_summary(events: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, empty strings (string columns) and distinct values.

    One pass computes every figure; the nine result rows are produced with
    ``stack`` from that single aggregate row.
    """
    types = dict(events.dtypes)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in EVENT_FIELDS:
        aggs.append(F.sum(F.col(c).isNull().cast("long")).alias(f"{c}__null"))
        empty = (F.col(c) == "").cast("long") if types[c] == "string" else F.lit(0).cast("long")
        aggs.append(F.coalesce(F.sum(empty), F.lit(0).cast("long")).alias(f"{c}__empty"))
        aggs.append(F.countDistinct(F.col(c)).alias(f"{c}__distinct"))
    one = events.agg(*aggs)
    stack_args = ", ".join(
        f"'{c}', `{c}__null`, `{c}__empty`, `{c}__distinct`" for c in EVENT_FIELDS)
    return one.selectExpr(
        "rows",
        f"stack({len(EVENT_FIELDS)}, {stack_args}) AS (column_name, null_count, empty_count, distinct_count)",
    ).select("column_name", "rows", "null_count", "empty_count", "distinct_count")


def hourly_traffic_profile(events: DataFrame) -> DataFrame:
    """Per UTC hour: rows, blocked rows, bytes, distinct sources, signature hits."""
    return (
        events.where(F.col("timestamp").isNotNull())
        .groupBy(utc_hour(F.col("timestamp")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum((F.col("action") == "blocked").cast("long")).alias("blocked_raw"),
            F.sum("bytes_transferred").alias("total_bytes"),
            F.countDistinct("source_ip").alias("sources"),
            F.sum(builtin_signature_flag().cast("long")).alias("signature_rows"),
        )
        .select("hour_start", "rows",
                F.coalesce("blocked_raw", F.lit(0).cast("long")).alias("blocked"),
                "total_bytes", "sources", "signature_rows")
    )


def blocked_ratio_per_ip(events: DataFrame) -> DataFrame:
    blocked = F.coalesce((F.col("action") == "blocked").cast("long"), F.lit(0).cast("long"))
    return events.groupBy("source_ip").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(blocked).alias("blocked"),
    ).withColumn("ratio", F.col("blocked").cast("double") / F.col("rows").cast("double"))


def label_vs_rule_crosstab(events: DataFrame) -> DataFrame:
    """Rows per (threat label, signature hit, in a brute-force window, in a volume window).

    Both windowed rules' alerts are folded into one small table keyed by
    (source IP, minute): a brute-force flag and the (at most six) alerting
    ten-second window starts inside that minute.  The events join it once on
    that key (NULL-safe), so the event rows are shuffled at most once;
    adaptive execution broadcasts the table when it is small.
    """
    minute = floor_time(F.col("timestamp"), 60)
    ten = floor_time(F.col("timestamp"), 10)
    rows = events.select(
        "threat_label", "source_ip", "action",
        builtin_signature_flag().alias("sig"),
        minute.alias("minute_start"), ten.alias("ten_start"),
    )
    brute = rules.brute_force(events).select(
        F.col("ip_source").alias("f_ip"), F.col("window_start").alias("f_minute"),
        F.lit(True).alias("b_hit"), F.lit(None).cast("timestamp").alias("v_start"))
    volume = rules.volume_anomaly(events).select(
        F.col("ip_source").alias("f_ip"),
        floor_time(F.col("window_start"), 60).alias("f_minute"),
        F.lit(False).alias("b_hit"), F.col("window_start").alias("v_start"))
    flags = brute.unionByName(volume).groupBy("f_ip", "f_minute").agg(
        F.max("b_hit").alias("b_hit"), F.collect_set("v_start").alias("v_starts"))
    joined = rows.join(
        flags,
        rows.source_ip.eqNullSafe(flags.f_ip) & (rows.minute_start == flags.f_minute),
        "left")
    flagged = joined.select(
        "threat_label", "sig",
        (F.coalesce(F.col("action") == "blocked", F.lit(False))
         & F.coalesce("b_hit", F.lit(False))).alias("brute"),
        F.coalesce(F.array_contains("v_starts", F.col("ten_start")), F.lit(False)).alias("volume"),
    )
    return flagged.groupBy("threat_label", "sig", "brute", "volume").agg(
        F.count(F.lit(1)).alias("rows"))


def brute_force_threshold_sweep(events: DataFrame, low: int = 2, high: int = 10) -> DataFrame:
    """Windows and IPs the brute-force rule flags at each threshold in [low, high].

    One aggregate over the per-window counts (and one over each IP's busiest
    window) yields a column per threshold; ``stack`` turns them into rows, so
    the events are scanned once however many thresholds are swept.
    """
    per_window = rules.blocked_per_minute(events)
    levels = list(range(low, high + 1))
    windows = per_window.agg(*[
        F.sum((F.col("blocked_count") >= t).cast("long")).alias(f"w{t}") for t in levels])
    peaks = per_window.groupBy("source_ip").agg(F.max("blocked_count").alias("peak"))
    ips = peaks.agg(*[F.sum((F.col("peak") >= t).cast("long")).alias(f"i{t}") for t in levels])
    w_rows = windows.selectExpr("stack({}, {}) AS (threshold, windows)".format(
        len(levels), ", ".join(f"{t}, coalesce(w{t}, 0L)" for t in levels)))
    i_rows = ips.selectExpr("stack({}, {}) AS (threshold, ips)".format(
        len(levels), ", ".join(f"{t}, coalesce(i{t}, 0L)" for t in levels)))
    return w_rows.join(i_rows, "threshold").select(
        F.col("threshold").cast("int"), "windows", "ips")


def volume_rule_crosscheck(events: DataFrame) -> DataFrame:
    """Per source IP: tumbling volume alerts, rolling-volume rows, and aligned
    windows holding a rolling row that the tumbling rule missed."""
    tumbling = rules.volume_anomaly(events).select(
        F.col("ip_source").alias("source_ip"), "window_start")
    rolling = rules.rolling_volume(events).select(
        F.col("ip_source").alias("source_ip"),
        floor_time(F.col("last_seen"), rules.VOLUME_WINDOW_SECONDS).alias("window_start"))
    seen = rolling.select("source_ip", "window_start").distinct()
    alerted = tumbling.select(F.col("source_ip").alias("t_ip"), F.col("window_start").alias("t_start"))
    missed = seen.join(
        alerted,
        seen.source_ip.eqNullSafe(alerted.t_ip) & (seen.window_start == alerted.t_start),
        "left_anti")
    parts = (
        tumbling.select("source_ip", F.lit(1).alias("t"), F.lit(0).alias("r"), F.lit(0).alias("m"))
        .unionByName(rolling.select("source_ip", F.lit(0).alias("t"), F.lit(1).alias("r"),
                                    F.lit(0).alias("m")))
        .unionByName(missed.select("source_ip", F.lit(0).alias("t"), F.lit(0).alias("r"),
                                             F.lit(1).alias("m")))
    )
    return parts.groupBy("source_ip").agg(
        F.sum("t").cast("long").alias("tumbling_alerts"),
        F.sum("r").cast("long").alias("rolling_rows"),
        F.sum("m").cast("long").alias("missed_windows"),
    )


def top_talkers_by_bytes(events: DataFrame, n: int = 10) -> DataFrame:
    """Per UTC day, the ``n`` source IPs with the most bytes (a partial per-day
    limit runs before the shuffle)."""
    per_ip = (
        events.where(F.col("timestamp").isNotNull() & F.col("source_ip").isNotNull()
                     & (F.col("source_ip") != ""))
        .groupBy(utc_date(F.col("timestamp")).alias("day"), "source_ip")
        .agg(F.sum("bytes_transferred").alias("total_bytes"))
        .where(F.col("total_bytes").isNotNull())
    )
    w = Window.partitionBy("day").orderBy(F.col("total_bytes").desc(), F.col("source_ip").asc())
    return (
        per_ip.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("day", "rank", "source_ip", "total_bytes")
    )


def volume_baseline_outliers(events: DataFrame, min_windows: int = 30,
                             sigmas: float = 3.0) -> DataFrame:
    """Ten-second windows far above their source IP's own mean volume."""
    windows = rules.bytes_per_window(events).where(F.col("total_bytes").isNotNull())
    stats = windows.groupBy("source_ip").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("total_bytes").cast("double")).alias("mean_bytes"),
        F.stddev_pop(F.col("total_bytes").cast("double")).alias("stddev_bytes"),
    ).where(F.col("n") >= min_windows)
    joined = windows.join(
        stats.withColumnRenamed("source_ip", "s_ip"),
        windows.source_ip.eqNullSafe(F.col("s_ip")))
    return joined.where(
        F.col("total_bytes") > F.col("mean_bytes") + F.lit(sigmas) * F.col("stddev_bytes")
    ).select(
        "source_ip", "window_start", "total_bytes", "mean_bytes", "stddev_bytes",
        ((F.col("total_bytes") - F.col("mean_bytes")) / F.col("stddev_bytes")).alias("z"),
    )


def approx_distinct_sources_per_minute(events: DataFrame, lg_nom_entries: int = 15) -> DataFrame:
    """Rows and estimated distinct source IPs per minute.

    Uses a mergeable theta sketch per minute: exact while a minute has fewer
    than 2^lg_nom_entries distinct sources, about 1/sqrt(k) relative error
    beyond, and bounded memory per group whatever the traffic.
    """
    return (
        events.where(F.col("timestamp").isNotNull())
        .groupBy(floor_time(F.col("timestamp"), 60).alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            # the sketch skips empty strings, so every value gets a one-character
            # prefix: '' stays a distinct value and no two values collide
            F.theta_sketch_agg(F.concat(F.lit("v"), F.col("source_ip")), lg_nom_entries)
            .alias("sketch"),
        )
        .select("window_start", "rows", F.theta_sketch_estimate("sketch").alias("sources"))
    )


def approx_bytes_quantiles_per_ip(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate p50/p90/p99 of bytes per request per source IP
    (mergeable quantile summaries, rank error at most n/accuracy)."""
    q = F.percentile_approx("bytes_transferred", [0.5, 0.9, 0.99], accuracy)
    return (
        events.where(F.col("bytes_transferred").isNotNull())
        .groupBy("source_ip")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("source_ip", "n",
                F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def heavy_hitter_sources(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Per UTC day, source IPs with at least ``share`` of the day's rows.

    Counted in one pass with map-side combining, so the shuffle carries one
    partial count per (day, IP) and task; the day totals (one row per day) are
    joined back.  Counts are exact, well inside the allowed estimation error.
    """
    dated = events.where(F.col("timestamp").isNotNull()).select(
        utc_date(F.col("timestamp")).alias("day"), "source_ip")
    per_ip = dated.where(F.col("source_ip").isNotNull()).groupBy("day", "source_ip").agg(
        F.count(F.lit(1)).alias("est_rows"))
    per_day = dated.groupBy("day").agg(F.count(F.lit(1)).alias("day_rows"))
    return (
        per_ip.join(per_day, "day")
        .where(F.col("est_rows") >= F.lit(share) * F.col("day_rows"))
        .select("day", "source_ip", "est_rows")
    )

