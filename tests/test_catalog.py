"""Signature catalogs of any size; all events and patterns are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ipwarden.operators import catalog as matching

EVENTS = "source_ip string, timestamp timestamp, user_agent string, request_path string"
CATALOG = ("sig_id long, pattern string, target string, case_sensitive boolean, enabled boolean, "
           "threat_score int, attack_type string")


def fold(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plain_hits(events, signatures) -> list[tuple]:
    found = []
    for ip, _, agent, path in events:
        for sig_id, pattern, target, exact, enabled, *_ in signatures:
            texts = [t for name, t in (("user_agent", agent), ("request_path", path)) if target in (name, "both")]
            if enabled and pattern is not None and any(
                    t is not None and (pattern in t if exact else fold(pattern) in fold(t)) for t in texts):
                found.append((ip, sig_id))
    return sorted(found)


def test_index_and_scan_find_the_same_hits(spark, monkeypatch):
    rng = random.Random(3)

    def text(most: int) -> str | None:
        return None if rng.random() < 0.05 else "".join(rng.choice("aAbB/.\n é漢😀") for _ in range(rng.randrange(most)))

    events = [(f"10.0.0.{i}", None, text(30), text(60)) for i in range(120)]
    signatures = [(i, text(7), rng.choice(["user_agent", "request_path", "both"]), rng.random() < 0.5,
                   rng.random() < 0.9, 50, "test") for i in range(200)]
    signatures += [(900, "", "both", True, True, 50, "test"), signatures[5], signatures[5]]
    rows, listed = spark.createDataFrame(events, EVENTS), spark.createDataFrame(signatures, CATALOG)
    want = plain_hits(events, signatures)
    for most in (1000, 0):
        monkeypatch.setattr(matching, "MAX_SCANNED", most)
        got = matching.catalog_hits(rows, listed).select("source_ip", "sig_id").collect()
        assert sorted(map(tuple, got)) == want
        assert matching.catalog_hits(rows, listed.limit(0)).count() == 0


def test_hundred_thousand_signatures(spark):
    listed = spark.range(100_000).select(
        F.col("id").alias("sig_id"), F.concat(F.lit("/tool-"), F.sha2(F.col("id").cast("string"), 256).substr(1, 12)).alias("pattern"),
        F.lit("request_path").alias("target"), F.lit(True).alias("case_sensitive"), F.lit(True).alias("enabled"),
        F.lit(60).alias("threat_score"), F.lit("test").alias("attack_type"))
    events = listed.where("sig_id % 20 = 0").select(
        F.col("sig_id").cast("string").alias("source_ip"), F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit("agent").alias("user_agent"), F.concat(F.lit("/a/b"), "pattern", F.lit("/run?x=1")).alias("request_path"))
    hits = matching.catalog_hits(events, listed)
    assert hits.where("source_ip = sig_id").count() == hits.count() == 5000
    index = matching.signature_index(matching.enabled_signatures(listed))
    fullest = index.groupBy("run").count().agg(F.max("count")).first()[0]
    assert fullest < 100, "an event would meet a large share of the catalog"
