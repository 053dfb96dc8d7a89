"""Acting on alerts: whom to notify, and what blocking their sources would stop."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ipwarden.functions.timeparse import MICROS_PER_SECOND, floor_micros
from ipwarden.operators.alerts import accepted_alerts, attack_episodes
from ipwarden.sources.tables import land

DAY_SECONDS = 86_400
#: Alerts that are looked at together, about; one IP's alerts of a day stay together.
SLOT_ALERTS = 100_000


def _with_followers(alerts: DataFrame, quiet_seconds: int) -> DataFrame:
    """``alerts`` with what comes after each of them, if it is notified.

    ``follower`` is the time of the next notified alert and ``suppressed`` how many lie
    between.  ``starts`` marks alerts after a gap of ``quiet_seconds``, which are notified
    whatever came before; they are nobody's follower.

    A busy source is split over buckets of time.  The alerts around a bucket that can
    matter to its own are copied into it.  A task takes many buckets at once, set apart
    on one time line.
    """
    quiet = quiet_seconds * MICROS_PER_SECOND
    length = max(DAY_SECONDS * MICROS_PER_SECOND, 4 * quiet)
    at = F.unix_micros("last_seen")
    home = floor_micros(F.col("last_seen"), length)
    rows = alerts.withColumns({"at": at, "home": home, "bucket": F.explode(F.array_compact(F.array(
        home, F.when(at - home >= length - quiet, home + length), F.when(at - home < 2 * quiet, home - length))))})
    n_slots = 1 + alerts.count() // SLOT_ALERTS

    def followed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["ip_source", "bucket", "at"], ignore_index=True)
        at, scores, n = rows["at"].to_numpy(), rows["threat_score"].to_numpy(), len(rows)
        group = rows.groupby(["ip_source", "bucket"], sort=False).ngroup().to_numpy()
        line = at - rows["bucket"].to_numpy() + group * 4 * length
        starts = np.append(True, np.diff(line) >= quiet)
        higher, waiting = np.full(n, n), []
        for i, score in enumerate(scores):
            while waiting and scores[waiting[-1]] < score:
                higher[waiting.pop()] = i
            waiting.append(i)
        # at the latest, this is the start of the next bucket
        after = np.minimum(np.searchsorted(line, line + quiet), higher)
        ends = np.append(starts, True)[after]
        rows["starts"], rows["suppressed"] = starts, after - np.arange(n) - 1
        rows["follower"] = pd.Series(np.append(at, 0)[after], dtype="Int64").mask(ends)
        return rows.loc[rows["home"] == rows["bucket"], kept]

    kept = ["ip_source", "at", "threat_score", "attack_type", "starts", "suppressed", "follower"]
    return rows.groupBy(F.pmod(F.xxhash64("ip_source", "bucket"), F.lit(n_slots))).applyInPandas(
        followed, "ip_source string, at long, threat_score int, attack_type string, starts boolean, "
        "suppressed long, follower long")


def notifications(stored: DataFrame, quiet_seconds: int = 3600) -> DataFrame:
    """The stored alerts that people are told about, with the reason.

    An IP's first alert is notified, and each later one that comes at least
    ``quiet_seconds`` after the latest notified alert or has a higher score.
    ``suppressed`` counts the alerts between a notification and the next.

    Which alert follows a notified one does not depend on earlier ones, so the
    notified alerts are those reached from the starts.  Each round doubles the
    distance covered, so their number grows with the logarithm of the longest chain.
    """
    alerts = land(_with_followers(land(stored, "alerts-stored"), quiet_seconds), "alert-followers")
    reached = alerts.where("starts").select("ip_source", "at")
    jumps = alerts.where("follower IS NOT NULL").select("ip_source", "at", F.col("follower").alias("to"))
    while not jumps.isEmpty():
        reached = land(reached.unionByName(reached.join(jumps, ["ip_source", "at"]).select(
            "ip_source", F.col("to").alias("at"))), "alerts-notified")
        onward = jumps.select("ip_source", F.col("at").alias("to"), F.col("to").alias("next"))
        jumps = land(jumps.join(onward, ["ip_source", "to"]).select(
            "ip_source", "at", F.col("next").alias("to")), "alert-jumps")
    # at most one row for each score an hour, so an IP's rows stay few
    since = F.col("at") - F.lag("at").over(Window.partitionBy("ip_source").orderBy("at"))
    return alerts.join(reached, ["ip_source", "at"]).select(
        "ip_source", F.timestamp_micros("at").alias("last_seen"), "threat_score", "attack_type",
        F.when(since.isNull(), "first").when(since >= quiet_seconds * MICROS_PER_SECOND, "renewed")
        .otherwise("escalated").alias("reason"), "suppressed")


def block_impact(alerts: DataFrame, events: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """Per alerting IP: how long it would be blocked, and which allowed requests that stops.

    Each alert blocks its IP from just after ``last_seen`` for ``block_seconds``;
    blocks that overlap or touch are one period.  Events meet the periods by IP and
    hour, so a busy IP is spread over its hours.
    """
    hour = 3600 * MICROS_PER_SECOND
    periods = land(attack_episodes(accepted_alerts(alerts), block_seconds, max(DAY_SECONDS, 3 * block_seconds)).select(
        "ip_source", F.unix_micros("episode_start").alias("begin"),
        (F.unix_micros("episode_end") + block_seconds * MICROS_PER_SECOND).alias("end")), "block-periods")
    blocked = periods.groupBy("ip_source").agg(
        F.count(F.lit(1)).alias("periods"), F.sum(F.col("end") - F.col("begin")).alias("blocked_us"))

    hours = F.sequence(F.floor(F.col("begin") / hour), F.floor(F.col("end") / hour))
    at = F.unix_micros("timestamp")
    allowed = events.where((F.col("action") == "allowed") & F.col("timestamp").isNotNull()).select(
        F.col("source_ip").alias("ip_source"), at.alias("at"), F.floor(at / hour).alias("hour"),
        "threat_label", "bytes_transferred")
    stopped = allowed.join(periods.withColumn("hour", F.explode(hours)), ["ip_source", "hour"]).where(
        (F.col("at") > F.col("begin")) & (F.col("at") <= F.col("end")))
    figures = {
        "stopped_rows": F.count(F.lit(1)),
        "stopped_benign": F.count_if(F.col("threat_label") == "benign"),
        "stopped_malicious": F.count_if(F.col("threat_label") == "malicious"),
        "stopped_bytes": F.sum("bytes_transferred"),
    }
    stopped = stopped.groupBy("ip_source").agg(*[f.alias(name) for name, f in figures.items()])
    return blocked.join(stopped, "ip_source", "left").select(
        "ip_source", "periods", "blocked_us", *[F.coalesce(name, F.lit(0)).alias(name) for name in figures])
