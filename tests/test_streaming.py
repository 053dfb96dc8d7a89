"""Streaming behaviour: micro-batch re-emission, late rows, restarts and sinks."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from ipwarden.operators import rules
from ipwarden.plans import ingest, live
from ipwarden.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from ipwarden.streaming import runner

T0 = dt.datetime(2024, 1, 1)


def _write_batches(spark, folder, batches):
    """One file per micro-batch, each with made-up rows of one IP at the given seconds."""
    for i, times in enumerate(batches):
        rows = [(T0 + dt.timedelta(seconds=t), "10.1.1.1", "192.0.2.1", "TCP", "blocked",
                 "benign", 1, "Mozilla/5.0", "/") for t in times]
        path = f"{folder}/b{i:02d}"
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + i, 1_000_000 + i))


def test_restart_from_checkpoint_does_not_duplicate(spark, tiny_dir):
    work = tempfile.mkdtemp(prefix="run-")
    first = live.stream_signatures(spark, tiny_dir, work_dir=work).count()
    again = live.stream_signatures(spark, tiny_dir, work_dir=work).count()
    assert first == again == rules.attack_signatures(
        spark.read.parquet(f"{tiny_dir}/net_events.parquet")).count()


def test_stream_decode_equals_batch_decode(spark, small_dir):
    a = live.stream_decode_messages(spark, small_dir)
    b = ingest.decode_messages(spark, small_dir)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_dedup_keeps_first_copies(spark, small_dir):
    got = live.stream_dedup_messages(spark, small_dir)
    firsts = ingest.dedup_resent_messages(spark, small_dir).select("topic", "partition", "offset")
    msgs = spark.read.parquet(f"{small_dir}/log_messages.parquet")
    empty = msgs.where(F.col("value").isNull() | (F.length("value") == 0)).select(
        "topic", "partition", "offset")
    want = ingest.decode_messages(spark, small_dir).join(
        firsts.unionByName(empty), ["topic", "partition", "offset"], "left_semi")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_detect_threats_stream_equals_backfill(spark, small_dir):
    streamed = live.detect_threats_stream(spark, small_dir)
    backfill = ingest.replay_topic_backfill(spark, small_dir)
    assert streamed.exceptAll(backfill).count() == 0
    assert backfill.exceptAll(streamed).count() == 0


def test_brute_force_watermark_follows_blocked_rows(spark):
    import glob
    import shutil
    from ipwarden.schemas import EVENT_SCHEMA as SCHEMA
    # made-up rows: five blocked requests, then one much later allowed request
    rows = [(T0 + dt.timedelta(seconds=s), "10.1.1.1", "192.0.2.1", "TCP", "blocked", "benign",
             1, "Mozilla/5.0", "/") for s in (1, 2, 3, 4, 5)]
    rows.append((T0 + dt.timedelta(seconds=500), "10.2.2.2", "192.0.2.1", "TCP", "allowed",
                 "benign", 1, "Mozilla/5.0", "/"))
    folder = tempfile.mkdtemp(prefix="events-")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/part")
    shutil.copy(glob.glob(f"{folder}/part/*.parquet")[0], f"{folder}/net_events.parquet")
    # the allowed row does not advance the rule's watermark, so append mode
    # has not closed the window yet; update mode reports it at once
    assert live.stream_brute_force_append(spark, folder).count() == 0
    assert live.stream_brute_force(spark, folder).count() == 1


def test_first_copy_stays_whichever_batch_brings_it(spark):
    folder, work = tempfile.mkdtemp(prefix="messages-"), tempfile.mkdtemp(prefix="dedup-")
    value = bytearray(b'{"source_ip": "10.0.0.1"}')
    # made-up messages: two topics at equal positions, and a smaller copy in the second batch
    batches = [[("a", 1, 5), ("a", 1, 6), ("b", 1, 6), ("b", 1, 5)], [("a", 0, 9), ("b", 1, 7)]]
    for i, positions in enumerate(batches):
        rows = [(bytearray(b"k"), value, t, p, o, T0, 0) for t, p, o in positions]
        path = f"{folder}/log_messages.parquet-{i}"
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(path)
        landing = live.DigestLanding(work, "run")
        landing(spark.read.parquet(path), i)
    kept = live.first_copies(spark.read.parquet(f"{work}/events"))
    assert sorted((r.topic, r.partition, r.offset) for r in kept.collect()) == [("a", 0, 9), ("b", 1, 5)]


def _messages(spark, folder, number, rows):
    """One file of made-up messages: (source IP, seconds after T0, action, bytes)."""
    values = [(None, bytearray(json.dumps({
        "source_ip": ip, "timestamp": (T0 + dt.timedelta(seconds=s)).isoformat(), "action": action,
        "bytes_transferred": n, "user_agent": agent}).encode()), "t", 0, i, T0, 0)
        for i, (ip, s, action, n, agent) in enumerate(rows)]
    spark.createDataFrame(values, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{number}")


def test_one_rule_that_stops_ends_a_job_without_end(spark, tiny_dir):
    work = tempfile.mkdtemp(prefix="run-")
    events = live.event_stream(spark, tiny_dir).select("source_ip")
    queries = [runner.start_query(events, f"endless-{i}", f"{work}/cp{i}", lambda batch, number: None,
                                  "append", {"processingTime": "1 second"}) for i in range(2)]
    queries[0].stop()
    runner.await_all(queries, bounded=False)
    assert not queries[1].isActive


def _write_topic_folder(spark, folder):
    """A topic of two files: six made-up messages of one IP, of which the last repeats the first."""
    seconds = [0, 1, 2, 3, 4, 0]
    rows = [(b"10.0.0.1", json.dumps({
        "timestamp": f"2024-01-01T00:00:0{s}Z", "source_ip": "10.0.0.1", "action": "blocked", "bytes_transferred": 1,
    }).encode(), "logs", 0, i, T0, 0) for i, s in enumerate(seconds)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(2).write.parquet(f"{folder}/log_messages.parquet")


def test_detection_reads_a_topic_of_several_files(spark):
    folder = tempfile.mkdtemp(prefix="topic-")
    _write_topic_folder(spark, folder)
    alert, = live.detect_threats_stream(spark, folder).collect()
    assert (alert.ip_source, alert.last_seen, alert.attack_type) == (
        "10.0.0.1", T0 + dt.timedelta(seconds=4), rules.BRUTE_FORCE_TYPE)


def test_decoding_reads_a_topic_of_several_files(spark):
    folder = tempfile.mkdtemp(prefix="topic-")
    _write_topic_folder(spark, folder)
    rows = live.stream_decode_messages(spark, folder).collect()
    assert sorted((r.offset, r.source_ip, r.malformed) for r in rows) == [(i, "10.0.0.1", False) for i in range(6)]


def test_first_copies_of_a_topic_of_several_files(spark):
    folder = tempfile.mkdtemp(prefix="topic-")
    _write_topic_folder(spark, folder)
    assert sorted(r.offset for r in live.stream_dedup_messages(spark, folder).collect()) == [0, 1, 2, 3, 4]


def test_decoding_lands_a_batch_without_holding_it_in_memory(spark, monkeypatch):
    # made-up messages, the second one cut off on purpose
    values = [b'{"source_ip": "10.0.0.1"}', b'{"source_ip": "10.0', None]
    batch = spark.createDataFrame([(b"k", v, "logs", 0, i, T0, 0) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    held, root = [], tempfile.mkdtemp(prefix="decoded-")
    monkeypatch.setattr(type(batch), "persist", lambda df, *level: held.append(df) or df)
    live.DecodedLanding(root, "run")(batch, 0)
    assert not held
    events = spark.read.parquet(f"{root}/events").collect()
    assert sorted((r.offset, r.source_ip, r.malformed) for r in events) == [
        (0, "10.0.0.1", False), (1, None, True), (2, None, False)]
    bad = spark.read.parquet(f"{root}/quarantine").collect()
    assert sorted((r.offset, r.reason, r.raw) for r in bad) == [
        (1, "not_json_object", '{"source_ip": "10.0'), (2, "null_value", None)]
