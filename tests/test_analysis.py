"""Approximate reports within their error bounds, near misses, and the label model."""

from __future__ import annotations

import math
import re
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from table_compare import data_root
from ipwarden.functions.signatures import ATTACK_STRINGS
from ipwarden.operators import catalog, classifier
from ipwarden.plans import analysis


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quantiles_are_values_near_their_target_rank(spark, dataset):
    data_dir = f"{data_root()}/{dataset}"
    got = {r.source_ip: r for r in analysis.approx_bytes_quantiles_per_ip(spark, data_dir).collect()}
    values = {}
    for r in pq.read_table(f"{data_dir}/net_events.parquet",
                           columns=["source_ip", "bytes_transferred"]).to_pylist():
        if r["bytes_transferred"] is not None:
            values.setdefault(r["source_ip"], []).append(r["bytes_transferred"])
    assert got.keys() == values.keys()
    for ip, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[ip].n == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, got[ip].p50), (0.9, got[ip].p90), (0.99, got[ip].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(rk - target) <= slack for rk in ranks), (ip, q)


def test_distinct_sources_within_bounds(spark, small_dir):
    got = {r.window_start: r.sources
           for r in analysis.approx_distinct_sources_per_minute(spark, small_dir).collect()}
    events = spark.read.parquet(f"{small_dir}/net_events.parquet").where("timestamp IS NOT NULL")
    exact = {r.w: r.n for r in events.groupBy(
        F.window("timestamp", "1 minute").start.alias("w")).agg(
        F.countDistinct("source_ip").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for w, n in exact.items():
        assert got[w] == n if n < 100 else abs(got[w] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, small_dir):
    got = {(r.day, r.source_ip): r.est_rows
           for r in analysis.heavy_hitter_sources(spark, small_dir).collect()}
    events = spark.read.parquet(f"{small_dir}/net_events.parquet").where("timestamp IS NOT NULL")
    per = events.groupBy(F.to_date("timestamp").alias("d"), "source_ip").count().collect()
    days = {}
    for r in per:
        days[r.d] = days.get(r.d, 0) + r["count"]
    for r in per:
        if r.source_ip is None:
            continue
        share = r["count"] / days[r.d]
        if share >= 0.01:
            assert abs(got[(r.d, r.source_ip)] - r["count"]) <= 0.001 * days[r.d]
        if share < 0.009:
            assert (r.d, r.source_ip) not in got


def test_percent_encoded_signatures():
    def found(path):
        return any(re.search(catalog.percent_encoded(s), path) for s in ATTACK_STRINGS)
    # made-up request paths
    assert found("/q?x=UNION%20SELECT") and found("%3cscript%3E") and found("%C3%73qlmap")
    assert not found("/q?x=UNION%2520SELECT") and not found("%3cscript%3") and not found("SQLMAP")


def test_near_misses_match_python(spark, small_dir):
    got = {(r.kind, r.source_ip): r.rows for r in analysis.signature_near_misses(spark, small_dir).collect()}
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = {}
    for r in pq.read_table(f"{small_dir}/net_events.parquet").to_pylist():
        ua, path = r["user_agent"], r["request_path"]
        texts = [t for t in (ua, path) if t is not None]
        if any(s in t for s in ATTACK_STRINGS for t in texts):
            continue
        if any(s.translate(fold) in t.translate(fold) for s in ATTACK_STRINGS for t in texts):
            want[("case", r["source_ip"])] = want.get(("case", r["source_ip"]), 0) + 1
        if path is not None and "%" in path:
            decoded = unquote(path, errors="replace")
            if any(s in decoded for s in ATTACK_STRINGS):
                want[("encoded", r["source_ip"])] = want.get(("encoded", r["source_ip"]), 0) + 1
    assert got == want and want


def test_label_model_beats_the_majority_label(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/net_events.parquet")
    labelled = classifier.labelled(events)
    train, held_out = labelled.randomSplit([0.8, 0.2], seed=7)
    model = classifier.train(train, max_iter=30)
    scored = model.predict(held_out)
    total = scored.count()
    accuracy = scored.where(F.col("predicted_label") == F.col("threat_label")).count() / total
    majority = held_out.groupBy("threat_label").count().agg(F.max("count")).collect()[0][0] / total
    assert accuracy > majority


def test_label_model_learns_from_stored_vectors(spark, small_dir, monkeypatch):
    # vectors that are not stored are built from the texts again for every use
    seen, fit = [], LogisticRegression.fit
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, rows: (
        seen.append((rows.columns, rows.storageLevel.useDisk)), fit(self, rows))[1])
    classifier.train(spark.read.parquet(f"{small_dir}/net_events.parquet"), max_iter=1)
    assert seen == [(["features", "label"], True)]


def test_label_model_fills_every_missing_label(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/net_events.parquet")
    filled = classifier.fill_missing_labels(events, max_iter=10)
    assert filled.count() == classifier.unlabelled(events).count()
    assert filled.where(F.col("predicted_label").isNull()).count() == 0


def test_large_catalog(spark):
    rows = [(i, f"P{i}-", "both", i % 2 == 0, 10, "x", True) for i in range(10_000)]
    cat = spark.createDataFrame(rows, "sig_id long, pattern string, target string, "
                                      "case_sensitive boolean, threat_score int, "
                                      "attack_type string, enabled boolean")
    events = spark.createDataFrame(
        [("10.0.0.1", None, "p7- p8-", "/P9998-"), ("10.0.0.2", None, None, None)],
        "source_ip string, timestamp timestamp, user_agent string, request_path string")
    assert {(r.source_ip, r.sig_id) for r in catalog.catalog_hits(events, cat).collect()} == {
        ("10.0.0.1", 7), ("10.0.0.1", 9998)}


def test_components_of_a_long_chain(spark):
    from ipwarden.operators.campaigns import connected_components
    # made-up chain a0 - t0 - a1 - t1 - ... - a39, plus a separate pair
    n = 40
    edges = [(f"10.0.0.{i:03d}", f"t{i}") for i in range(n)]
    edges += [(f"10.0.0.{i + 1:03d}", f"t{i}") for i in range(n - 1)]
    edges += [("192.0.2.1", "x"), ("192.0.2.2", "x")]
    df = spark.createDataFrame(edges, "source_ip string, token string")
    got = {r.source_ip: r.label for r in connected_components(df).collect()}
    assert all(got[f"10.0.0.{i:03d}"] == "10.0.0.000" for i in range(n))
    assert got["192.0.2.1"] == got["192.0.2.2"] == "192.0.2.1"
