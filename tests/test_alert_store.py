"""The alert store's tables: idempotent appends, rejects, summary merges, snapshots."""

from __future__ import annotations

import datetime as dt
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ipwarden.operators import alerts as ops
from ipwarden.plans.alert_store import AlertStore
from ipwarden.sources.partitions import KEPT_VERSIONS
from ipwarden.sources.tables import current_snapshot, publish_snapshot, read_snapshot


def _landed(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/alert_landing.parquet")


def test_append_twice_changes_nothing(spark, small_dir):
    store = AlertStore(spark, tempfile.mkdtemp(prefix="store-"))
    landed = _landed(spark, small_dir)
    first = store.append(landed).collect()
    second = store.append(landed).collect()
    assert sorted(first) == sorted(second)
    assert store.rejects().count() == ops.rejected_alerts(landed).count()


def test_rows_of_one_ip_are_stored_together_newest_first(spark, small_dir):
    import glob
    store = AlertStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.append(_landed(spark, small_dir))
    for date, folder in store.table.version()["folders"].items():
        seen_in = {}
        for i, path in enumerate(sorted(glob.glob(f"{folder.removeprefix('file:')}/*.parquet"))):
            rows = pq.ParquetFile(path).read(columns=["ip_source", "last_seen"]).to_pylist()
            keys = [(r["ip_source"], -r["last_seen"].timestamp()) for r in rows]
            assert keys == sorted(keys) and all(str(r["last_seen"].date()) == date for r in rows)
            for r in rows:
                seen_in.setdefault(r["ip_source"], set()).add(i)
        # a busy IP may span several files, but they are neighbours in file order
        for files in seen_in.values():
            assert max(files) - min(files) + 1 == len(files)


def test_merging_the_same_batches_twice_does_not_double(spark, small_dir):
    store = AlertStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.seed_summary(spark.read.parquet(f"{small_dir}/ip_threat_summary.parquet"))
    once = store.merge_into_summary(_landed(spark, small_dir)).collect()
    twice = store.merge_into_summary(_landed(spark, small_dir)).collect()
    assert sorted(once) == sorted(twice)


def test_summary_laws(spark, small_dir):
    stored = ops.upsert_alerts(_landed(spark, small_dir))
    summary = ops.ip_summary(stored)
    assert summary.where((F.col("total_alerts") < 1)
                         | (F.col("total_alerts") < F.size("attack_types"))).count() == 0
    assert summary.agg(F.sum("total_alerts")).collect()[0][0] == stored.count()


def test_readers_see_whole_snapshots(spark):
    table = tempfile.mkdtemp(prefix="table-")
    a = spark.range(5).withColumn("v", F.lit("a"))
    b = spark.range(7).withColumn("v", F.lit("b"))
    first = publish_snapshot(a, table)
    assert read_snapshot(spark, table).count() == 5
    second = publish_snapshot(b, table)
    assert current_snapshot(spark, table) == second != first
    assert read_snapshot(spark, table).select("v").distinct().collect()[0].v == "b"


def test_episode_gap_of_exactly_ten_minutes_continues(spark):
    t0 = dt.datetime(2024, 1, 1)
    # made-up alerts of one IP: 0, +10 min (continues), +20 min 1 s (new episode)
    rows = [("10.0.0.1", t0, 80, "brute-force"),
            ("10.0.0.1", t0 + dt.timedelta(minutes=10), 95, "attack-signature"),
            ("10.0.0.1", t0 + dt.timedelta(minutes=20, seconds=1), 70, "data-exfiltration")]
    df = spark.createDataFrame(rows, "ip_source string, last_seen timestamp, threat_score int, "
                                     "attack_type string")
    got = sorted((r.alerts, r.max_score, list(r.attack_types))
                 for r in ops.attack_episodes(df).collect())
    assert got == [(1, 70, ["data-exfiltration"]), (2, 95, ["attack-signature", "brute-force"])]


def test_episode_stitching_across_buckets_is_exact(spark, small_dir):
    stored = ops.upsert_alerts(_landed(spark, small_dir))
    one_bucket = ops.attack_episodes(stored, bucket_seconds=86_400 * 3650)
    small_buckets = ops.attack_episodes(stored, bucket_seconds=1_300)
    assert one_bucket.exceptAll(small_buckets).count() == 0
    assert small_buckets.exceptAll(one_bucket).count() == 0


def test_parallel_rank_equals_a_single_window(spark, small_dir):
    from pyspark.sql import Window
    stored = ops.upsert_alerts(_landed(spark, small_dir)).where("ip_source = '172.20.14.9'")
    ours = ops.rank_newest_first(stored, bucket_seconds=600)
    direct = stored.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("last_seen").desc())).cast("int"))
    assert ours.exceptAll(direct).count() == 0 and direct.exceptAll(ours).count() == 0


def test_parts_and_repeats_equal_one_delivery(spark):
    t0 = dt.datetime(2024, 1, 1)
    # made-up alerts of one batch, two of them without a usable key
    rows = [("q", "run", 0, "10.0.0.1", t0, 80, "brute-force"),
            ("q", "run", 0, None, t0, 95, "attack-signature"),
            ("q", "run", 0, "10.0.0.2", t0, 70, "data-exfiltration"),
            ("q", "run", 0, "", t0, 95, "attack-signature")]
    schema = ("query_name string, run_id string, batch_id bigint, ip_source string, "
              "last_seen timestamp, threat_score int, attack_type string")
    whole = spark.createDataFrame(rows, schema)
    parts = [spark.createDataFrame(rows[:2], schema), spark.createDataFrame(rows[2:], schema)]
    again = whole.where("ip_source <> ''").withColumn("run_id", F.lit("restarted"))

    def result(deliveries):
        store = AlertStore(spark, tempfile.mkdtemp(prefix="store-"))
        for rows in deliveries:
            store.append(rows)
            store.merge_into_summary(rows)
        return [sorted(map(str, x.collect())) for x in (store.alerts(), store.rejects(), store.summary())]

    once = result([whole])
    assert result([*parts, whole, parts[1], again]) == once
    assert [len(x) for x in once] == [2, 2, 2]


T0 = dt.datetime(2024, 1, 1, 12)
ALERTS = "ip_source string, last_seen timestamp, threat_score int, attack_type string"


def test_only_delivered_dates_are_rewritten_in_any_order(spark):
    # made-up alerts on three dates; the second delivery has better and worse ones for stored keys
    days = [T0 + dt.timedelta(days=d) for d in range(3)]
    first = spark.createDataFrame([("a", t, 80, "x") for t in days] + [("a ", days[0], 1, "x")], ALERTS)
    second = spark.createDataFrame([("a", days[1], 95, "z"), ("a", days[1], 95, "y"), ("b", days[1], 70, "x")], ALERTS)
    third = spark.createDataFrame([("a", days[2] + dt.timedelta(microseconds=999), 70, "x")], ALERTS)
    stores = [AlertStore(spark, tempfile.mkdtemp(prefix="store-")) for _ in range(3)]
    stores[0].append(first)
    before = stores[0].table.version()["folders"]
    stores[0].append(second)
    after = stores[0].table.version()["folders"]
    assert {d for d in after if after[d] != before[d]} == {str(days[1].date())}
    stores[0].append(third)
    for rows in (third, second, first, second):
        stores[1].append(rows)
    stores[2].append(first.union(second).union(third))
    tables = [sorted(s.alerts().collect()) for s in stores]
    assert tables[0] == tables[1] == tables[2] and len(tables[0]) == 5


def test_old_partitions_go_when_no_reader_needs_them(spark):
    store = AlertStore(spark, tempfile.mkdtemp(prefix="store-"))
    for score in range(8):
        store.append(spark.createDataFrame([("a", T0, score, "x")], ALERTS))
    with_rows = [n for n in store.table._names(f"{store.table.root}/data")
                 if store.table._names(f"{store.table.root}/data/{n}") != ["_SUCCESS"]]
    assert len(with_rows) == KEPT_VERSIONS and store.alerts().first().threat_score == 7


def test_live_windows_replace_and_withdraw_their_alerts(spark):
    store = AlertStore(spark, tempfile.mkdtemp(prefix="store-"))
    schema = f"{ALERTS}, window_start timestamp, alerting boolean"
    later = T0 + dt.timedelta(seconds=3)

    def batch(query, number, *rows):
        store.apply_batch(spark.createDataFrame(rows, schema), query, "run", number)
        return sorted((r.ip_source, r.last_seen, r.threat_score) for r in store.alerts().collect())

    assert batch("volume", 0, ("a", T0, 70, "v", T0, True), ("b", T0, 70, "v", T0, False)) == [("a", T0, 70)]
    assert batch("brute", 0, ("a", T0, 80, "f", T0, True), (None, T0, 80, "f", T0, True)) == [("a", T0, 80)]
    # a window's newer result moves its alert, which frees the key for the other rule
    assert batch("brute", 1, ("a", later, 80, "f", T0, True)) == [("a", T0, 70), ("a", later, 80)]
    assert batch("volume", 1, ("a", later, 70, "v", T0, False)) == [("a", later, 80)]
    # repeated deliveries, also out of order, change nothing
    assert batch("volume", 0, ("a", T0, 70, "v", T0, True)) == [("a", later, 80)]
    version = store.table.version()["number"]
    assert batch("volume", 2) == [("a", later, 80)] and store.table.version()["number"] == version
    assert store.rejects().count() == 1


def test_a_better_alert_for_a_counted_key_raises_the_summary_once(spark):
    store = AlertStore(spark, tempfile.mkdtemp(prefix="store-"))
    for score, kind in ((70, "v"), (95, "s"), (80, "f"), (95, "s")):
        store.merge_into_summary(spark.createDataFrame([("a", T0, score, kind)], ALERTS))
    r = store.summary().first()
    assert (r.threat_score, list(r.attack_types), r.total_alerts) == (95, ["s", "v"], 1)
