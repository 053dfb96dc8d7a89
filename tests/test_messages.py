"""Message decoding, encoding, quarantine and arrival checks against plain
Python implementations written from the decoding rules."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_compare import data_root
from ipwarden.functions.timeparse import ISO_TIME_PATTERN
from ipwarden.plans import ingest
from ipwarden.schemas import EVENT_FIELDS
from ipwarden.sources import messages

UTC = dt.timezone.utc
ISO = re.compile(ISO_TIME_PATTERN)
TEXT = [f for f in EVENT_FIELDS if f not in ("timestamp", "bytes_transferred")]


def py_time(v):
    """(value, ok) for one JSON timestamp field."""
    if v is None:
        return None, True
    if isinstance(v, bool):
        return None, False
    if isinstance(v, int):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=v), True
    if not isinstance(v, str):
        return None, False
    m = ISO.match(v)
    if not m:
        return None, False
    y, mo, d, h, mi, s, frac, zone = m.groups()
    micros = int((frac or "0")[:6].ljust(6, "0"))
    t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micros)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t, True


def py_decode(value):
    """The nine fields and the malformed flag of one message value."""
    nulls = {f: None for f in EVENT_FIELDS}
    if value is None or len(value) == 0:
        return nulls, False
    try:
        obj = json.loads(value.decode("utf-8"))
    except ValueError:
        return nulls, True
    if not isinstance(obj, dict):
        return nulls, True
    out, bad = dict(nulls), False
    out["timestamp"], ok = py_time(obj.get("timestamp"))
    bad |= not ok
    b = obj.get("bytes_transferred")
    if b is None or (isinstance(b, int) and not isinstance(b, bool)):
        out["bytes_transferred"] = b
    else:
        bad = True
    for f in TEXT:
        v = obj.get(f)
        out[f] = v if (v is None or isinstance(v, str)) else json.dumps(v)
    return out, bad


def expected_decode(data_dir):
    table = pq.read_table(f"{data_dir}/log_messages.parquet").to_pylist()
    rows = []
    for r in table:
        fields, bad = py_decode(r["value"])
        rows.append((r["topic"], r["partition"], r["offset"],
                     *[fields[f] for f in EVENT_FIELDS], bad))
    return rows


def _key(r):
    return tuple("" if v is None else str(v) for v in r)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_decode_matches_python(spark, dataset):
    data_dir = f"{data_root()}/{dataset}"
    got = [tuple(r) for r in ingest.decode_messages(spark, data_dir).collect()]
    got = [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r)
           for r in got]
    want = expected_decode(data_dir)
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_quarantine_reasons(spark, small_dir):
    got = {(r.partition, r.offset): r.reason
           for r in ingest.malformed_message_quarantine(spark, small_dir).collect()}
    want = {}
    for r in pq.read_table(f"{small_dir}/log_messages.parquet").to_pylist():
        v = r["value"]
        if v is None:
            want[(r["partition"], r["offset"])] = "null_value"
        elif len(v) == 0:
            want[(r["partition"], r["offset"])] = "empty_value"
        else:
            try:
                obj = json.loads(v.decode("utf-8"))
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                want[(r["partition"], r["offset"])] = "not_json_object"
            elif py_decode(v)[1]:
                want[(r["partition"], r["offset"])] = "bad_field"
    assert got == want
    assert set(got.values()) >= {"null_value", "not_json_object", "bad_field"}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_encode_then_decode_returns_the_rows(spark, dataset):
    data_dir = f"{data_root()}/{dataset}"
    events = spark.read.parquet(f"{data_dir}/net_events.parquet")
    encoded = messages.encode_events(events)
    decoded = messages.decode_messages(encoded, keep=())
    assert decoded.where("malformed").count() == 0
    back = decoded.select(*EVENT_FIELDS)
    assert back.exceptAll(events).count() == 0
    assert events.exceptAll(back).count() == 0
    nulls = encoded.where(F.col("key").isNull()).count()
    assert nulls == events.where(F.col("source_ip").isNull()).count()


def test_encoded_value_has_every_field(spark):
    # made-up row for the test, with NULLs and non-ASCII text
    row = [(dt.datetime(2024, 3, 4, 1, 2, 3, 450), None, "192.0.2.1", "TCP", "blocked", None,
            None, "Mozilla/5.0 (Ärger) ブラウザ", "/q?x=\"1\"")]
    df = spark.createDataFrame(row, "timestamp timestamp, source_ip string, dest_ip string, "
                                    "protocol string, action string, threat_label string, "
                                    "bytes_transferred bigint, user_agent string, "
                                    "request_path string")
    value = messages.encode_events(df).collect()[0].value
    obj = json.loads(bytes(value).decode("utf-8"))
    assert sorted(obj) == sorted(EVENT_FIELDS)
    assert obj["timestamp"] == "2024-03-04T01:02:03.000450Z"
    assert obj["source_ip"] is None and obj["bytes_transferred"] is None
    assert obj["user_agent"] == "Mozilla/5.0 (Ärger) ブラウザ"


def test_late_messages_match_running_max(spark, small_dir):
    got = {(r.partition, r.offset): r.lag_us for r in ingest.late_messages(spark, small_dir).collect()}
    decoded = sorted(expected_decode(small_dir), key=lambda r: (r[0], r[1], r[2]))
    want, running = {}, {}
    for r in decoded:
        part, off, ts = (r[0], r[1]), r[2], r[3]
        best = running.get(part)
        if ts is not None and best is not None and ts < best - dt.timedelta(seconds=30):
            want[(r[1], off)] = (best - ts) // dt.timedelta(microseconds=1)
        if ts is not None and (best is None or ts > best):
            running[part] = ts
    assert got == want and want


def test_late_messages_blocks_do_not_change_the_answer(spark, small_dir):
    from ipwarden.operators import arrival
    decoded = ingest.decode_messages(spark, small_dir)
    a = arrival.late_messages(decoded, block_size=7)
    b = arrival.late_messages(decoded, block_size=1_000_000)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_event_time_outliers(spark, small_dir):
    got = {(r.partition, r.offset): (r.kind, r.gap_us)
           for r in ingest.event_time_outliers(spark, small_dir).collect()}
    raw = {(r["partition"], r["offset"]): r["timestamp"]
           for r in pq.read_table(f"{small_dir}/log_messages.parquet").to_pylist()}
    want = {}
    for r in expected_decode(small_dir):
        t = r[3]
        a = raw[(r[1], r[2])]
        if t is None or a is None:
            continue
        gap = (t - a.astimezone(UTC).replace(tzinfo=None)) // dt.timedelta(microseconds=1)
        if abs(gap) > 86_400_000_000:
            want[(r[1], r[2])] = ("ahead" if gap > 0 else "behind", gap)
    assert got == want


def test_resent_groups_cover_every_message(spark, small_dir):
    groups = ingest.dedup_resent_messages(spark, small_dir)
    total = groups.agg(F.sum("copies")).collect()[0][0]
    msgs = spark.read.parquet(f"{small_dir}/log_messages.parquet")
    assert total == msgs.where(F.col("value").isNotNull() & (F.length("value") > 0)).count()
    assert groups.where(F.col("copies") > 1).count() > 0


def test_restart_reads_only_its_own_topic(spark):
    from ipwarden.operators.arrival import resume_reads
    t = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    # made-up offset log: one committed batch, then one planned but uncommitted
    offsets = spark.createDataFrame(
        [("q1", "r1", 0, "a", 0, 0, 3, t, t), ("q1", "r1", 1, "a", 0, 3, 5, t, None)],
        "query_name string, run_id string, batch_id bigint, topic string, partition int, "
        "start_offset bigint, end_offset bigint, planned_at timestamp, committed_at timestamp")
    msgs = spark.createDataFrame(
        [("a", 0, o) for o in range(7)] + [("a", 1, o) for o in range(2)]
        + [("b", 0, o) for o in range(3)],
        "topic string, partition int, offset bigint")
    got = sorted(tuple(r) for r in resume_reads(offsets, msgs).collect())
    assert got == [("q1", 0, 3, "replayed", 1), ("q1", 0, 4, "replayed", 1),
                   ("q1", 0, 5, "new", None), ("q1", 0, 6, "new", None),
                   ("q1", 1, 0, "new", None), ("q1", 1, 1, "new", None)]


def test_only_the_stated_times_and_single_objects_decode(spark):
    # made-up message values
    noon = 1709553600
    good = {"1709553600": noon, "-5": -5, "null": None, '"2024-03-04 12:00"': noon, '"2024-03-04T12:00Z"': noon,
            '"2024-03-04T13:00+01:00"': noon, '"2024-03-04T12:00:00.000000123Z"': noon,
            '"2024-03-04Z"': noon - 43200, '"2024-03-04"': noon - 43200}
    bad = ['"2024"', '"2024-3-4"', '"T10:00"', '"2024-03-04T00:00:00 Europe/Paris"', '"1709553600"', '"2024-02-30"',
           "1709553600000000", "1709553600.5", "true", "[1]", '""', '"03/04/2024 12:00:00"']
    one = '{"action": "a"}'
    broken = [f"{one}{one}", "{'action': 'a'}", f"{one} x", f"{one},{one}", f"{one}]", f"{one}],[1", f"{one},1],[1",
              f'{one},{{"end of message":"1"}}],[1', f"[{one}]", "5", "null", '"a"', '{"action": "a"', "{action: 1}", "x", " "]
    values = [f'{{"timestamp": {t}, "action": "a"}}' for t in [*good, *bad]] + broken
    sent = spark.createDataFrame([("t", 0, i, bytearray(v.encode())) for i, v in enumerate(values)],
                                 "topic string, partition int, offset long, value binary")
    decoded = messages.decode_messages(sent).selectExpr("offset", "unix_seconds(timestamp) t", "action", "malformed")
    found = {values[r.offset]: (r.t, r.action, r.malformed) for r in decoded.collect()}
    want = [(t, "a", False) for t in good.values()] + [(None, "a", True)] * len(bad) + [(None, None, True)] * len(broken)
    assert found == dict(zip(values, want))
    reasons = {values[r.offset]: r.reason for r in messages.malformed_messages(sent).collect()}
    after = len(good) + len(bad)
    assert reasons == {**dict.fromkeys(values[len(good):after], "bad_field"),
                       **dict.fromkeys(values[after:], "not_json_object")}


def test_byte_counts_are_whole_numbers_and_texts_stay(spark):
    # made-up message values
    cases = {"12": (12, False), "-1": (-1, False), "null": (None, False), '"12"': (None, True), "1.5": (None, True),
             "1.0": (None, True), "1e3": (None, True), "true": (None, True), "99999999999999999999": (None, True)}
    rows = [(i, f'{{"bytes_transferred":{v},"user_agent":"{{\\"x\\":1}}]","Action":"b","action":7}}'.encode()) for i, v in enumerate(cases)]
    got = messages.decode_messages(spark.createDataFrame(rows, "id int, value binary"), keep=("id",)).orderBy("id").collect()
    assert [(r.bytes_transferred, r.malformed) for r in got] == list(cases.values())
    assert {(r.user_agent, r.action) for r in got} == {('{"x":1}]', "7")}
