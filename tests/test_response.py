"""Block lists, campaign history, published topics, break-ins and late corrections on made-up rows."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random

import pytest
from ipwarden.operators import asof, campaigns, lateness
from ipwarden.plans import alerts, analysis, ingest
from ipwarden.schemas import EVENT_FIELDS, EVENT_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def parsed(text):
    """The address that Python reads, None for anything but a plain address."""
    try:
        return None if "%" in text or "/" in text else ipaddress.ip_address(text)
    except ValueError:
        return None


def collapsed(addresses):
    both = [[ipaddress.ip_network(a) for a in addresses if a.version == v] for v in (4, 6)]
    return {f"{b.network_address.exploded}/{b.prefixlen}": b.num_addresses for n in both for b in ipaddress.collapse_addresses(n)}


def test_blocklist_of_stored_alerts(spark, odd_dir):
    found = {parsed(r.ip_source.strip(" ")) for r in alerts.store_alerts(spark, odd_dir).collect()} - {None}
    assert {r.cidr: r.addresses for r in alerts.firewall_blocklist(spark, odd_dir).collect()} == collapsed(found)


def event(day=0, ip="a", agent=None, path=None, action="allowed", seconds=0.0, dest=None, size=1):
    return (T0 + dt.timedelta(days=day, seconds=seconds), ip, dest, "TCP", action, "benign", size, agent, path)


def test_campaigns_grow_and_merge(spark):
    rows = [event(0, "b", "nikto 1"), event(0, "c", "nikto 1"), event(0, "d", "sqlmap"), event(0, "d", "sqlmap"),
            event(1, "a", "nikto 2"), event(1, "", "nikto 1"), event(2, "d", "nikto 2"), event(2, "c", path="/<script>"),
            event(2, "a", path="/<script>"), event(3, "e", path="/sqlmap"), event(4, "a", "nikto 1")]
    rows.append((None, *event(0, "z", "nikto 1")[1:]))
    history = campaigns.membership_history(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    got = sorted(((r.day - T0.date()).days, r.source_ip, r.campaign_id, r.previous_campaign_id or "", r.campaign_size) for r in history)
    assert got == [(0, "b", "b", "", 2), (0, "c", "b", "", 2), (0, "d", "d", "", 1), (1, "a", "a", "", 1),
                   (2, "b", "a", "b", 4), (2, "c", "a", "b", 4), (2, "d", "a", "d", 4)]


def test_last_day_equals_all_campaigns(spark, tiny_dir):
    history = analysis.campaign_membership_history(spark, tiny_dir).collect()
    last = {r.source_ip: r.campaign_id for r in sorted(history, key=lambda r: r.day)}
    timed = spark.read.parquet(f"{tiny_dir}/net_events.parquet").where("timestamp is not null")
    assert last == {r.source_ip: r.campaign_id for r in campaigns.attack_campaigns(timed).collect()} and last


@pytest.mark.parametrize("dataset", ["tiny_dir", "odd_dir"])
def test_topic_holds_every_record_in_order(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    records = ingest.ingest_csv_logs(spark, data_dir)
    topic = ingest.publish_to_topic(spark, data_dir).cache()
    fields = topic.select(*EVENT_FIELDS)
    assert fields.exceptAll(records.select(*EVENT_FIELDS)).count() == 0 and fields.count() == records.count()
    rows = topic.orderBy("partition", "offset").collect()
    for p in {r.partition for r in rows}:
        assert [r.offset for r in rows if r.partition == p] == list(range(sum(r.partition == p for r in rows)))
    assert len({(r.partition, r.source_ip) for r in rows}) == len({r.source_ip for r in rows})
    # line order is kept for each key and file
    sent = {}
    for r in records.orderBy("file_name", "line_no").collect():
        sent.setdefault(r.source_ip, []).append(tuple(r[f] for f in EVENT_FIELDS))
    for ip, want in sent.items():
        assert [tuple(r[f] for f in EVENT_FIELDS) for r in rows if r.source_ip == ip] == want


def test_time_joins_equal_nested_loops(spark):
    rng = random.Random(2)
    # few distinct times, so that many are equal to the microsecond
    times = lambda n: [(rng.choice("ab"), T0 + dt.timedelta(seconds=rng.randrange(0, 40000, 50))) for _ in range(n)]
    probes, events = times(60), times(80)
    p, e = spark.createDataFrame(probes, "k string, at timestamp"), spark.createDataFrame(events, "k string, t timestamp")
    after = asof.next_event(p, e, ["k"], "at", "t", "next", bucket_seconds=600).collect()
    before = asof.events_before(p, e, ["k"], "at", "t", "n", bucket_seconds=600).collect()
    want = [(k, at, min((t for j, t in events if j == k and t > at), default=None)) for k, at in probes]
    assert sorted(map(str, map(tuple, after))) == sorted(map(str, want))
    assert sorted(map(tuple, before)) == sorted((k, at, sum(j == k and t < at for j, t in events)) for k, at in probes)


def test_late_events_correct_alerts(spark):
    # made-up runs: (run, batch, seconds); the second run takes everything in order
    taken = [("r1", b, s) for b, s in [(0, 1), (0, 2), (0, 3), (0, 4), (1, 500), (2, 501), (3, 5)]]
    taken += [("r2", b, s) for b, s in [(0, 1), (0, 2), (0, 3), (1, 4), (1, 5), (2, 500)]]
    reads = spark.createDataFrame([("bf", r, b, "a", "blocked", T0 + dt.timedelta(seconds=s), 1) for r, b, s in taken],
                                  "query_name string, run_id string, batch_id long, source_ip string, action string, "
                                  "timestamp timestamp, bytes_transferred long")
    rows = lateness.corrected_alerts(lateness.taken_events(reads, "bf", "vol"), "bf", "vol").collect()
    got = {r.run_id: (r.streamed_value, r.full_value, r.missed, r.window_start) for r in rows}
    assert got == {"r1": (4, 5, True, T0), "r2": (5, 5, False, T0)}


def test_watermarks_go_to_the_events(spark):
    rows = [("q", "r", b, dt.datetime(2024, 1, 1, 0, b), dt.datetime(2024, 1, 1)) for b in range(3)]
    taken = spark.createDataFrame(
        rows, "query_name string, run_id string, batch_id long, timestamp timestamp, window_end timestamp")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if the tables were large
    try:
        dropped = lateness.dropped_events(taken, delay_seconds=0)
        assert [r.batch_id for r in dropped.collect()] == [2]
        assert "SortMergeJoin" not in dropped._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
