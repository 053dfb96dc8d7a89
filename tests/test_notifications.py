"""Notifications, automatic blocks and the event history on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ipwarden.operators import history, investigation, response
from ipwarden.plans import ingest
from ipwarden.schemas import EVENT_FIELDS, EVENT_SCHEMA

T0 = dt.datetime(2024, 1, 1)
ALERT = "ip_source string, last_seen timestamp, threat_score int, attack_type string"


def notified(alerts, quiet):
    """One pass over each IP's alerts in order of time."""
    found = []
    for ip in {a[0] for a in alerts}:
        last = None
        for _, at, score, kind in sorted(a for a in alerts if a[0] == ip):
            if last is None:
                reason = "first"
            elif at - last[1] >= quiet:
                reason = "renewed"
            elif score > last[2]:
                reason = "escalated"
            else:
                last[5] += 1
                continue
            last = [ip, at, score, kind, reason, 0]
            found.append(last)
    return sorted(map(tuple, found))


@pytest.mark.parametrize("minutes", [7, 60, 3000])
def test_notifications_equal_one_pass(spark, minutes):
    rng = random.Random(minutes)
    # one busy IP over days, one with alerts exactly an hour apart, and quiet ones
    times = {"busy": rng.sample(range(6 * 1440), 2500), "hourly": range(0, 6000, 60), " hourly": range(30, 4000, 61),
             "quiet": [5, 1439, 1440, 5000], "one": [7]}
    alerts = [(ip, T0 + dt.timedelta(minutes=m), rng.choice([70, 70, 70, 80, 95]), "x") for ip, ms in times.items() for m in ms]
    got = response.notifications(spark.createDataFrame(alerts, ALERT), minutes * 60).collect()
    assert sorted(map(tuple, got)) == notified(alerts, dt.timedelta(minutes=minutes))


def test_no_alerts(spark):
    none = spark.createDataFrame([], ALERT)
    assert response.notifications(none).count() == 0
    assert response.block_impact(none, spark.createDataFrame([], EVENT_SCHEMA)).count() == 0


def event(seconds, ip="a", label="benign", size=1, action="allowed", agent=None, path=None):
    at = None if seconds is None else T0 + dt.timedelta(seconds=seconds)
    return (at, ip, None, "TCP", action, label, size, agent, path)


def test_blocks_that_touch_are_one_period(spark):
    alerts = [(ip, T0 + dt.timedelta(seconds=s), 80, "x") for ip, s in
              [("a", 0), ("a", 0), ("a", 3600), ("a", 7201), ("b", 5), ("", 5)]] + [("a", None, 80, "x")]
    events = [event(0), event(1, label="malicious"), event(3600, size=None), event(3600), event(7200), event(7201),
              event(7202, "a "), event(7202, action="Allowed"), event(10801, label=None), event(10802), event(None), event(6, None)]
    rows = response.block_impact(spark.createDataFrame(alerts, ALERT), spark.createDataFrame(events, EVENT_SCHEMA))
    assert sorted(map(tuple, rows.collect())) == [
        ("a", 2, 10_800_000_000, 5, 3, 1, 4), ("b", 1, 3_600_000_000, 0, 0, 0, 0)]


def test_learned_words_are_found_inside_others(spark):
    day = 86_400
    events = [event(0, label="malicious", agent="Dropper dropper tiny", path="/dropperkit"),
              event(day, agent="xDROPPERkit9"), event(day, label="malicious", path="/a/dropper"), event(day, label=None, path="dropper"),
              event(day, agent="sqlmap dropper"), event(day, agent="dropper", path="dropper")]
    rows = investigation.signature_backtest(spark.createDataFrame(events, EVENT_SCHEMA), T0 + dt.timedelta(days=1)).collect()
    assert sorted(map(tuple, rows)) == [("dropper", 1, 3, 1, 1 / 3), ("dropperkit", 1, 1, 0, 0.0)]


def test_history_counts_each_stage(spark):
    one, other = event(0, size=None), (*event(0, size=0)[:2], "", *event(0, size=0)[3:7], "", "")
    frame = lambda *rows: spark.createDataFrame(rows, EVENT_SCHEMA)
    merged = history.merged_events({"csv": frame(other), "landed": frame(one, one, event(None), event(None))})
    got = {r.event_date: (r.csv_copies, r.landed_copies) for r in merged.collect()}
    assert got == {T0.date(): (1, 2), None: (0, 2)}


def test_history_again_is_the_same(spark, odd_dir, tmp_path):
    first = ingest.consolidate_event_history(spark, odd_dir, str(tmp_path))
    again = ingest.consolidate_event_history(spark, odd_dir, str(tmp_path))
    assert first.exceptAll(again).count() == 0 and first.count() == again.count()
    assert first.select(*EVENT_FIELDS).distinct().count() == first.count()
    assert first.agg(F.sum("landed_copies")).first()[0] == spark.read.parquet(f"{odd_dir}/net_events.parquet").count()
