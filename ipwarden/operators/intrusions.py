"""Likely break-ins: guessing at a destination that ends in access to it.

A chain starts with a brute-force alert and one of the destinations it was aimed
at, goes on with the first allowed request of the same source to it, and perhaps
ends with the source moving large volumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ipwarden.operators import asof, rules


def guessed_destinations(events: DataFrame) -> DataFrame:
    """Destinations of each brute-force alert, with the blocked rows that each got."""
    minute = F.window("timestamp", rules.BRUTE_FORCE_WINDOW)
    per_destination = (
        rules.blocked_events(events).where("timestamp is not null and source_ip <> ''")
        .groupBy("source_ip", minute.alias("window"), "dest_ip")
        .agg(F.count(F.lit(1)).alias("blocked_rows"), F.max("timestamp").alias("latest")))
    whole = Window.partitionBy("source_ip", "window")
    return per_destination.select(
        "source_ip", F.col("window.start").alias("window_start"), "dest_ip", "blocked_rows",
        F.sum("blocked_rows").over(whole).alias("of_window"), F.max("latest").over(whole).alias("last_seen"),
    ).where((F.col("of_window") >= rules.BRUTE_FORCE_LIMIT) & F.col("dest_ip").isNotNull()).drop("of_window")


def intrusion_chains(events: DataFrame, bucket_seconds: int = asof.BUCKET_SECONDS) -> DataFrame:
    """One row per brute-force alert and destination that later let the source through."""
    source = ["source_ip"]
    allowed = events.where("action = 'allowed'").select("source_ip", "dest_ip", "timestamp")
    chains = asof.next_event(guessed_destinations(events), allowed, ["source_ip", "dest_ip"],
                             "last_seen", "timestamp", "allowed_at", bucket_seconds).where("allowed_at is not null")
    probes = rules.attack_signatures(events).select(F.col("ip_source").alias("source_ip"), "last_seen")
    chains = asof.events_before(chains, probes.withColumnRenamed("last_seen", "seen"), source,
                                "window_start", "seen", "probes_before", bucket_seconds)
    transfers = rules.volume_anomaly(events).select(F.col("ip_source").alias("source_ip"), "window_end")
    chains = asof.next_event(chains, transfers, source, "allowed_at", "window_end", "exfil_end", bucket_seconds)
    return chains.select(
        F.col("source_ip").alias("ip_source"), "window_start", "dest_ip", "blocked_rows", "allowed_at", "probes_before",
        (F.col("exfil_end") - F.expr(f"INTERVAL {rules.VOLUME_WINDOW}")).alias("exfil_start"))
