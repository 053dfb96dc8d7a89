"""Connector option builders and table creation."""

from __future__ import annotations

import tempfile

from ipwarden.plans.alert_store import AlertStore


def test_store_tables_are_created_once(spark):
    store = AlertStore(spark, tempfile.mkdtemp(prefix="store-")).create_if_absent()
    assert store.alerts().count() == 0 and store.summary().count() == 0
    import datetime as dt
    store.append(spark.createDataFrame([("10.0.0.1", dt.datetime(2024, 1, 1), 95, "attack-signature")],
                                       "ip_source string, last_seen timestamp, "
                                       "threat_score int, attack_type string"))
    store.create_if_absent()
    assert store.alerts().count() == 1


def test_command_line_lists_and_runs_jobs(spark, tiny_dir, capsys):
    import pyarrow.parquet as pq

    from ipwarden.__main__ import jobs, main
    available = jobs()
    assert {"brute_force", "detect_threats_stream", "ingest_csv_logs"} <= set(available)
    assert main(["list"]) == 0 and "brute_force" in capsys.readouterr().out
    out = tempfile.mkdtemp(prefix="cli-") + "/bf"
    assert main(["run", "brute_force", tiny_dir, out]) == 0
    assert pq.read_table(out).num_rows == available["brute_force"](spark, tiny_dir).count()
