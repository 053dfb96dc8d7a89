"""Thresholds, window edges, letter case, NULLs and key collisions of the rules.

Each case is one source IP with one made-up row per listed time (seconds after
2024-01-01 00:00:00 UTC); unlisted fields are 'allowed', 1 byte,
'Mozilla/5.0' and '/'.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ipwarden.operators import alerts, rules

T0 = dt.datetime(2024, 1, 1)
MIB10 = 10 * 1024 * 1024
SCHEMA = ("timestamp timestamp, source_ip string, dest_ip string, protocol string, "
          "action string, threat_label string, bytes_transferred bigint, user_agent string, "
          "request_path string")

# name: (times, action, bytes, agent, path, brute, signature, volume, stored)
CASES = {
    "exactly five": ([0, 1, 2, 3, 59.999999], "blocked", 1, None, None, 1, 0, 0, 1),
    "one short": ([0, 1, 2, 3], "blocked", 1, None, None, 0, 0, 0, 0),
    "across a minute edge": ([56, 57, 58, 59, 60], "blocked", 1, None, None, 0, 0, 0, 0),
    "duplicates count": ([1, 1, 1, 1, 1], "blocked", 1, None, None, 1, 0, 0, 1),
    "action case": ([0, 1, 2, 3, 4], "BLOCKED", 1, None, None, 0, 0, 0, 0),
    "exactly 10 MiB": ([0, 9.999999], "allowed", 5242880, None, None, 0, 0, 1, 1),
    "one byte short": ([0], "allowed", 10485759, None, None, 0, 0, 0, 0),
    "across a 10 s edge": ([9, 11], "allowed", 6291456, None, None, 0, 0, 0, 0),
    "blocked bytes count": ([0], "blocked", MIB10, None, None, 0, 0, 1, 1),
    "null bytes": ([0, 1], "allowed", "null", None, None, 0, 0, 0, 0),
    "tool in the agent": ([0], "allowed", 1, "sqlmap/1.8", None, 0, 1, 0, 1),
    "same tool in the path": ([0], "allowed", 1, None, "/sqlmap", 0, 0, 0, 0),
    "pattern case": ([0], "allowed", 1, "Nikto", "/union select", 0, 0, 0, 0),
    "url encoded": ([0], "allowed", 1, None, "/UNION%20SELECT", 0, 0, 0, 0),
    "null agent": ([0], "allowed", 1, "null", "/<script>", 0, 1, 0, 1),
    "two patterns in one row": ([0], "allowed", 1, "nikto", "/1 OR 1=1", 0, 1, 0, 1),
    "same millisecond": ([1.0001, 1.0009], "allowed", 1, "nikto", None, 0, 2, 0, 1),
    "two rules one key": ([0], "allowed", MIB10, "nikto", None, 0, 1, 1, 1),
    "null time": ([None], "allowed", MIB10, "nikto", None, 0, 1, 0, 0),
}


def _rows(times, action, nbytes, agent, path):
    out = []
    for t in times:
        ts = None if t is None else T0 + dt.timedelta(microseconds=round(t * 1_000_000))
        out.append((ts, "10.9.9.9", "192.0.2.1", "TCP", action, "benign",
                    None if nbytes == "null" else nbytes,
                    None if agent == "null" else (agent or "Mozilla/5.0"), path or "/"))
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_boundary_case(spark, name):
    times, action, nbytes, agent, path, r1, r2, r3, stored = CASES[name]
    events = spark.createDataFrame(_rows(times, action, nbytes, agent, path), SCHEMA)
    assert rules.brute_force(events).count() == r1
    assert rules.attack_signatures(events).count() == r2
    assert rules.volume_anomaly(events).count() == r3
    assert alerts.upsert_alerts(rules.all_alerts(events).drop("window_start")).count() == stored


def test_highest_score_wins_a_shared_key(spark):
    events = spark.createDataFrame(_rows([0], "allowed", MIB10, "nikto", None), SCHEMA)
    stored = alerts.upsert_alerts(rules.all_alerts(events).drop("window_start")).collect()
    assert [(r.threat_score, r.attack_type) for r in stored] == [(95, "attack-signature")]


def test_rolling_volume_catches_the_straddling_burst(spark):
    events = spark.createDataFrame(_rows([9, 11], "allowed", 6291456, None, None), SCHEMA)
    flagged = rules.rolling_volume(events).collect()
    assert len(flagged) == 1 and flagged[0].rolling_bytes == 2 * 6291456
    assert rules.sliding_volume(events).count() >= 1


def test_rolling_volume_bucketing_is_exact(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/net_events.parquet")
    coarse = rules.rolling_volume(events, bucket_seconds=86_400 * 400)
    fine = rules.rolling_volume(events, bucket_seconds=10)
    assert coarse.exceptAll(fine).count() == 0 and fine.exceptAll(coarse).count() == 0


def test_sliding_volume_equals_spark_sliding_windows(spark, small_dir):
    from pyspark.sql import functions as F
    events = spark.read.parquet(f"{small_dir}/net_events.parquet")
    totals = rules.windowed_totals(events, "10 seconds", "total_bytes",
                                   value="bytes_transferred", slide="1 second")
    direct = rules.threshold_alerts(totals, "total_bytes", rules.VOLUME_LIMIT, 70,
                                    rules.VOLUME_TYPE)
    ours = rules.sliding_volume(events)
    assert ours.exceptAll(direct).count() == 0 and direct.exceptAll(ours).count() == 0
    assert ours.where(F.col("total_bytes") < rules.VOLUME_LIMIT).count() == 0


def test_results_ignore_row_order_and_partitioning(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/net_events.parquet")
    shuffled = events.repartition(13).sortWithinPartitions("user_agent")
    for rule in (rules.brute_force, rules.volume_anomaly, rules.rolling_volume,
                 rules.attack_signatures):
        a, b = rule(events), rule(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_processing_clock_stamps_wall_time(spark):
    events = spark.createDataFrame(_rows([0, 1, 2, 3, 4], "blocked", 1, None, None), SCHEMA)
    row = rules.brute_force(events, clock="processing").collect()[0]
    assert row.last_seen.year >= 2025


def test_rolling_brute_force_catches_the_minute_edge(spark):
    edge = spark.createDataFrame(_rows([56, 57, 58, 59, 60], "blocked", 1, None, None), SCHEMA)
    assert rules.brute_force(edge).count() == 0
    flagged = rules.rolling_brute_force(edge).collect()
    assert [r.rolling_blocked for r in flagged] == [5]
    short = spark.createDataFrame(_rows([0, 1, 2, 3], "blocked", 1, None, None), SCHEMA)
    assert rules.rolling_brute_force(short).count() == 0
    spread = spark.createDataFrame(_rows([0, 15, 30, 45, 60], "blocked", 1, None, None), SCHEMA)
    assert rules.rolling_brute_force(spread).count() == 0


def test_rolling_brute_force_bucketing_is_exact(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/net_events.parquet")
    coarse = rules.rolling_brute_force(events, bucket_seconds=86_400 * 400)
    fine = rules.rolling_brute_force(events, bucket_seconds=60)
    assert coarse.exceptAll(fine).count() == 0 and fine.exceptAll(coarse).count() == 0
