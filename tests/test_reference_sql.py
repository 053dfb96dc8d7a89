"""Every query with reference SQL returns exactly the rows DuckDB computes.

Runs on sf0.01 and on the odd copy (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from table_compare import assert_same_rows, duck
from ipwarden.plans import alerts, analysis, detection, ingest, live

CASES = {
    "blocked_events": (detection.blocked_events, detection.BLOCKED_EVENTS_SQL),
    "blocked_per_minute": (detection.blocked_per_minute, detection.BLOCKED_PER_MINUTE_SQL),
    "brute_force": (detection.brute_force, detection.BRUTE_FORCE_SQL),
    "attack_signatures": (detection.attack_signatures, detection.ATTACK_SIGNATURES_SQL),
    "signatures_all_columns": (detection.signatures_all_columns,
                               detection.SIGNATURES_ALL_COLUMNS_SQL),
    "signatures_ignore_case": (detection.signatures_ignore_case,
                               detection.SIGNATURES_IGNORE_CASE_SQL),
    "bytes_per_window": (detection.bytes_per_window, detection.BYTES_PER_WINDOW_SQL),
    "volume_anomaly": (detection.volume_anomaly, detection.VOLUME_ANOMALY_SQL),
    "rolling_volume": (detection.rolling_volume, detection.ROLLING_VOLUME_SQL),
    "sliding_volume": (detection.sliding_volume, detection.SLIDING_VOLUME_SQL),
    "rolling_brute_force": (detection.rolling_brute_force, detection.ROLLING_BRUTE_FORCE_SQL),
    "all_alerts": (detection.all_alerts, detection.ALL_ALERTS_SQL),
    "detect_threats_history": (detection.detect_threats_history,
                               detection.DETECT_THREATS_HISTORY_SQL),
    "store_alerts": (alerts.store_alerts, alerts.STORED_ALERTS_SQL),
    "alert_rejects": (alerts.alert_rejects, alerts.ALERT_REJECTS_SQL),
    "alert_counts": (alerts.alert_counts, alerts.ALERT_COUNTS_SQL),
    "alert_counts_per_batch": (alerts.alert_counts_per_batch, alerts.ALERT_COUNTS_PER_BATCH_SQL),
    "alert_preview": (alerts.alert_preview, alerts.ALERT_PREVIEW_SQL),
    "ip_alert_history": (alerts.ip_alert_history, alerts.IP_ALERT_HISTORY_SQL),
    "latest_alerts_per_ip": (alerts.latest_alerts_per_ip, alerts.LATEST_ALERTS_PER_IP_SQL),
    "alert_timeline_hourly": (alerts.alert_timeline_hourly, alerts.ALERT_TIMELINE_HOURLY_SQL),
    "ip_summary": (alerts.ip_summary, alerts.IP_SUMMARY_SQL),
    "top_alerting_ips": (alerts.top_alerting_ips, alerts.TOP_ALERTING_IPS_SQL),
    "merge_ip_summary": (alerts.merge_ip_summary, alerts.MERGE_IP_SUMMARY_SQL),
    "attack_episodes": (alerts.attack_episodes, alerts.ATTACK_EPISODES_SQL),
    "alert_notifications": (alerts.alert_notifications, alerts.ALERT_NOTIFICATIONS_SQL),
    "compact_alert_folders": (alerts.compact_alert_folders, alerts.COMPACT_ALERT_FOLDERS_SQL),
    "dedup_events": (ingest.dedup_events, ingest.DEDUP_EVENTS_SQL),
    "dedup_resent_messages": (ingest.dedup_resent_messages, ingest.DEDUP_RESENT_MESSAGES_SQL),
    "land_events_by_date": (ingest.land_events_by_date, ingest.LAND_EVENTS_BY_DATE_SQL),
    "consolidate_event_history": (ingest.consolidate_event_history, ingest.CONSOLIDATE_EVENT_HISTORY_SQL),
    "resume_after_stop": (ingest.resume_after_stop, ingest.RESUME_AFTER_STOP_SQL),
    "decode_messages": (ingest.decode_messages, ingest.DECODE_MESSAGES_SQL),
    "malformed_message_quarantine": (ingest.malformed_message_quarantine,
                                     ingest.MALFORMED_MESSAGE_QUARANTINE_SQL),
    "late_messages": (ingest.late_messages, ingest.LATE_MESSAGES_SQL),
    "event_time_outliers": (ingest.event_time_outliers, ingest.EVENT_TIME_OUTLIERS_SQL),
    "replay_topic_backfill": (ingest.replay_topic_backfill, ingest.REPLAY_TOPIC_BACKFILL_SQL),
    "stream_decode_messages": (live.stream_decode_messages, ingest.DECODE_MESSAGES_SQL),
    "stream_dedup_messages": (live.stream_dedup_messages, ingest.STREAM_DEDUP_MESSAGES_SQL),
    "alert_table_incremental_upsert": (alerts.alert_table_incremental_upsert, alerts.ALERT_TABLE_SQL),
    "late_alert_correction": (ingest.late_alert_correction, ingest.LATE_ALERT_CORRECTION_SQL),
    "intrusion_chains": (analysis.intrusion_chains, analysis.INTRUSION_CHAINS_SQL),
    "alert_evidence": (analysis.alert_evidence, analysis.ALERT_EVIDENCE_SQL),
    "signature_candidates": (analysis.signature_candidates, analysis.SIGNATURE_CANDIDATES_SQL),
    "signature_backtest": (analysis.signature_backtest, analysis.SIGNATURE_BACKTEST_SQL),
    "automatic_block_impact": (analysis.automatic_block_impact, analysis.AUTOMATIC_BLOCK_IMPACT_SQL),
    "stream_late_rows_detail": (ingest.stream_late_rows_detail,
                                ingest.STREAM_LATE_ROWS_DETAIL_SQL),
    "detect_threats_stream": (live.detect_threats_stream, ingest.REPLAY_TOPIC_BACKFILL_SQL),
    "ingest_csv_logs": (ingest.ingest_csv_logs, ingest.INGEST_CSV_LOGS_SQL),
    "csv_bad_rows": (ingest.csv_bad_rows, ingest.CSV_BAD_ROWS_SQL),
    "csv_header_profile": (ingest.csv_header_profile, ingest.CSV_HEADER_PROFILE_SQL),
    "data_quality_summary": (analysis.data_quality_summary, analysis.DATA_QUALITY_SUMMARY_SQL),
    "hourly_traffic_profile": (analysis.hourly_traffic_profile,
                               analysis.HOURLY_TRAFFIC_PROFILE_SQL),
    "blocked_ratio_per_ip": (analysis.blocked_ratio_per_ip, analysis.BLOCKED_RATIO_PER_IP_SQL),
    "label_vs_rule_crosstab": (analysis.label_vs_rule_crosstab,
                               analysis.LABEL_VS_RULE_CROSSTAB_SQL),
    "brute_force_threshold_sweep": (analysis.brute_force_threshold_sweep,
                                    analysis.BRUTE_FORCE_THRESHOLD_SWEEP_SQL),
    "volume_rule_crosscheck": (analysis.volume_rule_crosscheck,
                               analysis.VOLUME_RULE_CROSSCHECK_SQL),
    "top_talkers_by_bytes": (analysis.top_talkers_by_bytes, analysis.TOP_TALKERS_BY_BYTES_SQL),
    "volume_baseline_outliers": (analysis.volume_baseline_outliers,
                                 analysis.VOLUME_BASELINE_OUTLIERS_SQL),
    "approx_distinct_sources_per_minute": (analysis.approx_distinct_sources_per_minute,
                                           analysis.APPROX_DISTINCT_SOURCES_PER_MINUTE_SQL),
    "heavy_hitter_sources": (analysis.heavy_hitter_sources, analysis.HEAVY_HITTER_SOURCES_SQL),
    "signature_catalog_hits": (analysis.signature_catalog_hits,
                               analysis.SIGNATURE_CATALOG_HITS_SQL),
    "signature_hits_daily": (analysis.signature_hits_daily, analysis.SIGNATURE_HITS_DAILY_SQL),
    "attack_campaigns": (analysis.attack_campaigns, analysis.ATTACK_CAMPAIGNS_SQL),
    "signature_near_misses": (analysis.signature_near_misses, analysis.SIGNATURE_NEAR_MISSES_SQL),
    "stream_brute_force": (live.stream_brute_force, detection.BRUTE_FORCE_SQL),
    "stream_signatures": (live.stream_signatures, detection.ATTACK_SIGNATURES_SQL),
    "stream_volume": (live.stream_volume, detection.VOLUME_ANOMALY_SQL),
    "stream_all_alerts": (live.stream_all_alerts, detection.ALL_ALERTS_SQL),
    "stream_sliding_volume": (live.stream_sliding_volume, detection.SLIDING_VOLUME_SQL),
    "stream_rolling_volume": (live.stream_rolling_volume, live.LIVE_ROLLING_VOLUME_SQL),
    "stream_brute_force_append": (live.stream_brute_force_append,
                                  detection.BRUTE_FORCE_APPEND_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, dataset):
    from table_compare import data_root
    data_dir = f"{data_root()}/{dataset}"
    query, sql = CASES[name]
    got = query(spark, data_dir).toPandas()
    want = duck(data_dir).execute(sql).fetchdf()
    assert_same_rows(got, want)
