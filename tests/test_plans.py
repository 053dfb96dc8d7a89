"""Physical plans: no Python in the rules, pushed filters, pruned scans,
one shuffle per windowed rule, per-group limits before the shuffle."""

from __future__ import annotations

from ipwarden.plans import alerts, analysis, detection, ingest


def plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_rules_run_without_python(spark, tiny_dir):
    for q in (detection.brute_force, detection.attack_signatures, detection.volume_anomaly,
              detection.rolling_volume, detection.sliding_volume, ingest.decode_messages,
              ingest.ingest_csv_logs, analysis.signature_catalog_hits):
        text = plan(q(spark, tiny_dir))
        assert "EvalPython" not in text and "PythonUDF" not in text, q.__name__


def test_brute_force_pushes_the_action_filter_and_prunes_columns(spark, tiny_dir):
    df = detection.brute_force(spark, tiny_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(action,blocked)" in text
    assert "user_agent" not in text.split("ReadSchema")[1].split("\n")[0]


def test_windowed_rules_shuffle_once_and_signatures_never(spark, tiny_dir):
    assert plan(detection.brute_force(spark, tiny_dir)).count("Exchange hashpartitioning") == 1
    assert plan(detection.volume_anomaly(spark, tiny_dir)).count("Exchange hashpartitioning") == 1
    assert "Exchange" not in plan(detection.attack_signatures(spark, tiny_dir))


def test_partial_aggregation_before_the_shuffle(spark, tiny_dir):
    text = plan(detection.bytes_per_window(spark, tiny_dir))
    assert "partial_sum" in text


def test_top_k_per_group_limits_before_the_shuffle(spark, tiny_dir):
    for df in (alerts.latest_alerts_per_ip(spark, tiny_dir),
               analysis.top_talkers_by_bytes(spark, tiny_dir)):
        df.write.format("noop").mode("overwrite").save()
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "WindowGroupLimit" in text


def test_messages_are_parsed_once(spark, tiny_dir):
    df = ingest.decode_messages(spark, tiny_dir)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json") == 1
