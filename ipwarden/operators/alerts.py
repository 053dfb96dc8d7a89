"""The alert table: keyed upsert, rejects, per-IP summary and read paths.

The alert table holds one row per (ip_source, last_seen cut to the
millisecond).  When several alerts share a key -- retried batches, repeated
rows, or two rules firing for one IP in the same millisecond -- the row with
the highest threat score wins, then the alphabetically smallest attack type.
Because the winner depends only on the rows, not on their order, re-applying a
batch leaves the table unchanged.

Alerts the key cannot hold (NULL or empty IP, NULL time) are diverted to a
rejects table instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipwarden.functions.timeparse import (
    MICROS_PER_SECOND,
    floor_micros,
    truncate_to_millis,
    utc_date,
    utc_hour,
)
from ipwarden.schemas import ALERT_FIELDS

KEY = ("ip_source", "last_seen")
EPISODE_GAP_SECONDS = 600


def reject_reason(ip: str = "ip_source", ts: str = "last_seen") -> Column:
    """First reason the alert table cannot hold a row, NULL when it can."""
    return (
        F.when(F.col(ip).isNull(), F.lit("null_ip"))
        .when(F.col(ip) == F.lit(""), F.lit("empty_ip"))
        .when(F.col(ts).isNull(), F.lit("null_time"))
    )


def rejected_alerts(alerts: DataFrame) -> DataFrame:
    """Rows without a usable key, every column kept plus ``reason``."""
    return alerts.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())


def accepted_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.where(reject_reason().isNull())


def upsert_alerts(alerts: DataFrame) -> DataFrame:
    """Apply the keyed upsert to a set of alerts: one row per key.

    An aggregate on the key with partial aggregation before the shuffle, so a
    busy IP is spread over its many keys.  (The winner is a struct holding a
    string, so Spark runs it as a sort-based aggregate.)
    """
    keyed = accepted_alerts(alerts).select(
        F.col("ip_source"),
        truncate_to_millis(F.col("last_seen")).alias("last_seen"),
        F.struct(
            (-F.col("threat_score")).alias("neg_score"),
            F.col("attack_type").alias("attack_type"),
        ).alias("rank"),
    )
    best = keyed.groupBy(*KEY).agg(F.min("rank").alias("best"))
    return best.select(
        "ip_source",
        "last_seen",
        (-F.col("best.neg_score")).cast("int").alias("threat_score"),
        F.col("best.attack_type").alias("attack_type"),
    )


def claim_keys(claims: DataFrame) -> DataFrame:
    """``claims`` with ``stored``: whether the row holds the alert table's key.

    Claims are alerts with the ``query_name`` and ``window_start`` of the live
    window that raised them.  A later result of a window can replace or withdraw
    its claim, so claims that lose their key stay on hand while others are dropped.
    """
    best = Window.partitionBy(*KEY).orderBy(
        F.desc("threat_score"), "attack_type", "window_start", "query_name")
    return claims.withColumn("stored", F.row_number().over(best) == 1).where(
        F.col("stored") | F.col("window_start").isNotNull())


def store_order(df: DataFrame) -> DataFrame:
    """Rows of one IP together, newest first (range-partitioned global sort,
    so one busy IP spreads over several ordered files)."""
    return df.orderBy(F.col("ip_source").asc(), F.col("last_seen").desc())


def ip_summary(stored: DataFrame) -> DataFrame:
    """Per-IP latest time, highest score, sorted distinct types and alert count."""
    return stored.groupBy("ip_source").agg(
        F.max("last_seen").alias("last_seen"),
        F.max("threat_score").alias("threat_score"),
        F.sort_array(F.collect_set("attack_type")).alias("attack_types"),
        F.count(F.lit(1)).cast("int").alias("total_alerts"),
    )


def merge_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert a summary of new alerts into an existing per-IP summary.

    Later time and higher score win (NULLs ignored), type lists are unioned,
    deduplicated and sorted (a NULL list counts as empty), totals add up (a
    NULL total counts as 0).
    """
    o = old.select(
        "ip_source",
        F.col("last_seen").alias("o_last"), F.col("threat_score").alias("o_score"),
        F.col("attack_types").alias("o_types"), F.col("total_alerts").alias("o_total"),
    )
    n = new.select(
        "ip_source",
        F.col("last_seen").alias("n_last"), F.col("threat_score").alias("n_score"),
        F.col("attack_types").alias("n_types"), F.col("total_alerts").alias("n_total"),
    )
    empty = F.array().cast("array<string>")
    return o.join(n, "ip_source", "full").select(
        "ip_source",
        F.greatest("o_last", "n_last").alias("last_seen"),
        F.greatest("o_score", "n_score").alias("threat_score"),
        F.sort_array(F.array_distinct(F.concat(
            F.coalesce("o_types", empty), F.coalesce("n_types", empty)))).alias("attack_types"),
        (F.coalesce("o_total", F.lit(0)) + F.coalesce("n_total", F.lit(0))).cast("int")
        .alias("total_alerts"),
    )


def with_rank(df: DataFrame, *order: Column) -> DataFrame:
    """1-based position in ``order``; for small, already-limited frames."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def alert_preview(stored: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest stored alerts (top-k, no full sort)."""
    order = (F.col("last_seen").desc(), F.col("ip_source").asc())
    top = stored.orderBy(*order).limit(n)
    return with_rank(top, *order).select("rank", *ALERT_FIELDS)


def rank_newest_first(df: DataFrame, time_col: str = "last_seen",
                      bucket_seconds: int = 3600) -> DataFrame:
    """Add ``rank``, the 1-based position by ``time_col`` descending (unique times).

    Ranked in parallel: rows are numbered within time buckets, and each
    bucket's offset is the number of rows in newer buckets, taken from a
    prefix sum over the per-bucket counts (one small row per bucket).
    """
    bucket_us = bucket_seconds * MICROS_PER_SECOND
    with_bucket = df.withColumn("_bucket", floor_micros(F.col(time_col), bucket_us))
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(
            Window.orderBy(F.col("_bucket").desc())
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    local = with_bucket.withColumn(
        "_r", F.row_number().over(Window.partitionBy("_bucket").orderBy(F.col(time_col).desc())))
    return local.join(offsets, "_bucket").withColumn(
        "rank", (F.col("_offset") + F.col("_r")).cast("int")).drop("_bucket", "_n", "_offset", "_r")


def ip_alert_history(stored: DataFrame, ip: str) -> DataFrame:
    """All stored alerts of one IP, newest first (ranked without one big task)."""
    one = stored.where(F.col("ip_source") == F.lit(ip))
    return rank_newest_first(one).select("rank", *ALERT_FIELDS)


def latest_alerts_per_ip(stored: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` newest alerts of every IP.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before
    the shuffle, so a busy IP contributes at most k rows per input partition.
    """
    w = Window.partitionBy("ip_source").orderBy(F.col("last_seen").desc())
    return (
        stored.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(*ALERT_FIELDS, "rank")
    )


def alert_counts(stored: DataFrame) -> DataFrame:
    return stored.groupBy("attack_type").agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("ip_source").alias("ips"),
    )


def alert_timeline_hourly(stored: DataFrame) -> DataFrame:
    return stored.groupBy(utc_hour(F.col("last_seen")).alias("hour_start"), "attack_type").agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("ip_source").alias("ips"),
    )


def top_alerting_ips(summary: DataFrame, n: int = 10) -> DataFrame:
    order = (F.col("total_alerts").desc(), F.col("threat_score").desc(), F.col("ip_source").asc())
    top = summary.orderBy(*order).limit(n)
    return with_rank(top, *order).select(
        "rank", "ip_source", "total_alerts", "threat_score", "last_seen", "attack_types",
    )


def alert_counts_per_batch(landed: DataFrame) -> DataFrame:
    """Rows, distinct rows and unusable keys per (query, run, batch).

    Distinct rows are counted by grouping on all seven columns first (NULL
    equals NULL there), which also pre-aggregates repeated batches.
    """
    cols = landed.columns
    per_row = landed.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy("query_name", "run_id", "batch_id").agg(
        F.sum("copies").alias("landed_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(reject_reason().isNotNull(), F.col("copies")).otherwise(0)).alias("null_keys"),
    )


def attack_episodes(stored: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS,
                    bucket_seconds: int = 86_400) -> DataFrame:
    """Per-IP episodes of alerts separated by more than ``gap`` (exactly
    ``gap`` apart stays one episode).

    Done in two levels so a busy IP is never one task:

    1. ``session_window`` per (IP, day bucket) finds the episodes inside each
       bucket in parallel;
    2. only episodes within ``gap`` of a bucket edge can continue into a
       neighbouring bucket -- at most two per IP and bucket -- so just those
       are stitched per IP (gaps-and-islands over the few edge rows).

    Episodes away from both edges are final after step 1.
    """
    gap_us = gap_seconds * MICROS_PER_SECOND
    bucket_us = bucket_seconds * MICROS_PER_SECOND
    if bucket_us <= 2 * gap_us:
        raise ValueError("buckets must be longer than two gaps")
    bucketed = stored.withColumn("bucket_us", floor_micros(F.col("last_seen"), bucket_us))
    local = bucketed.groupBy(
        "ip_source", "bucket_us", F.session_window("last_seen", f"{gap_seconds} seconds").alias("s"),
    ).agg(
        F.min("last_seen").alias("episode_start"),
        F.max("last_seen").alias("episode_end"),
        F.count(F.lit(1)).alias("alerts"),
        F.max("threat_score").alias("max_score"),
        F.collect_set("attack_type").alias("types"),
    ).drop("s")
    near_edge = (
        (F.unix_micros("episode_start") - F.col("bucket_us") <= F.lit(gap_us))
        | (F.col("bucket_us") + F.lit(bucket_us) - F.unix_micros("episode_end") <= F.lit(gap_us))
    )
    final_cols = ["ip_source", "episode_start", "episode_end", "alerts", "max_score",
                  F.sort_array(F.col("types")).alias("attack_types")]
    inner = local.where(~near_edge).select(*final_cols)
    edges = local.where(near_edge)
    w = Window.partitionBy("ip_source").orderBy("episode_start")
    starts_new = F.coalesce(
        F.unix_micros("episode_start") - F.unix_micros(F.lag("episode_end").over(w)) > F.lit(gap_us),
        F.lit(True))
    islands = edges.withColumn("new", starts_new.cast("int")).withColumn(
        "island", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    stitched = islands.groupBy("ip_source", "island").agg(
        F.min("episode_start").alias("episode_start"),
        F.max("episode_end").alias("episode_end"),
        F.sum("alerts").alias("alerts"),
        F.max("max_score").alias("max_score"),
        F.array_distinct(F.flatten(F.collect_list("types"))).alias("types"),
    ).select(*final_cols)
    return inner.unionByName(stitched)


def with_alert_date(stored: DataFrame) -> DataFrame:
    return stored.withColumn("alert_date", utc_date(F.col("last_seen")))
