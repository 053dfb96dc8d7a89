"""Jobs and reports over the landed alert batches (``alert_landing``).

The landed rows are what the streaming rules wrote, one folder per (query,
run, batch), with retried batches and unusable keys included.  Reports read
"the stored alerts": the keyed upsert of all landed rows, rejects removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipwarden.operators import alerts as ops
from ipwarden.operators import blocklist, response
from ipwarden.plans.alert_store import AlertStore, alert_date_partitions, stored_alerts
from ipwarden.session import new_work_dir
from ipwarden.sources.tables import land, publish_snapshot, read_snapshot, read_table

LANDING = "alert_landing"
SUMMARY = "ip_threat_summary"
DEFAULT_IP = "172.20.14.9"


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING)


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_alerts(landed(spark, data_dir))


def store_alerts(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Upsert every landed batch into the alert table; unusable rows go to rejects."""
    store = AlertStore(spark, store_root or new_work_dir(spark, "alert-store"))
    return store.append(landed(spark, data_dir))


def alert_table_incremental_upsert(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Upsert the landed alerts rule by rule; each delivery rewrites only the dates it touches."""
    store = AlertStore(spark, store_root or new_work_dir(spark, "alert-upserts")).create_if_absent()
    delivered = landed(spark, data_dir)
    for r in delivered.select("query_name").distinct().collect():
        store.append(delivered.where(F.col("query_name").eqNullSafe(F.lit(r["query_name"]))))
    return alert_date_partitions(store.alerts())


def firewall_blocklist(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The fewest address blocks that cover every alerting address and no other.

    Stored alerts whose source is no address are written to a rejects table.
    """
    root = table_dir or new_work_dir(spark, "blocklist")
    alerts = land(blocklist.with_address(stored(spark, data_dir)), "blocklist-addresses")
    alerts.where("digits is null").drop("digits").write.mode("overwrite").parquet(f"{root}/rejects")
    blocklist.covering_blocks(alerts.where("digits is not null")).write.mode("overwrite").parquet(f"{root}/blocks")
    return spark.read.parquet(f"{root}/blocks")


def alert_rejects(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Landed rows without an IP or a time, with the reason, written to the rejects table."""
    store = AlertStore(spark, store_root or new_work_dir(spark, "alert-rejects"))
    store.write_rejects(landed(spark, data_dir))
    return store.rejects().select(
        "query_name", "run_id", "batch_id", "ip_source", "last_seen",
        "threat_score", "attack_type", "reason")


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts and distinct IPs per attack type."""
    return ops.alert_counts(stored(spark, data_dir))


def alert_counts_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed, distinct and unusable rows per rule query, run and batch."""
    return ops.alert_counts_per_batch(landed(spark, data_dir))


def alert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty newest stored alerts."""
    return ops.alert_preview(stored(spark, data_dir))


def ip_alert_history(spark: SparkSession, data_dir: str, ip: str = DEFAULT_IP) -> DataFrame:
    """Newest-first stored alerts of one source IP."""
    return ops.ip_alert_history(stored(spark, data_dir), ip)


def latest_alerts_per_ip(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three newest stored alerts of every IP."""
    return ops.latest_alerts_per_ip(stored(spark, data_dir), k)


def alert_timeline_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts and distinct IPs per UTC hour and attack type."""
    return ops.alert_timeline_hourly(stored(spark, data_dir))


def ip_summary(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Per-IP summary of the stored alerts, written as the summary table."""
    store = AlertStore(spark, store_root or new_work_dir(spark, "ip-summary"))
    store.append(landed(spark, data_dir))
    return store.rebuild_summary()


def top_alerting_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten IPs with the most stored alerts."""
    return ops.top_alerting_ips(ops.ip_summary(stored(spark, data_dir)))


def merge_ip_summary(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Upsert the landed alerts into the existing per-IP summary table."""
    store = AlertStore(spark, store_root or new_work_dir(spark, "merge-summary"))
    store.seed_summary(read_table(spark, data_dir, SUMMARY))
    return store.merge_into_summary(landed(spark, data_dir))


def attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-IP alert episodes separated by more than ten quiet minutes."""
    return ops.attack_episodes(stored(spark, data_dir))


def alert_notifications(spark: SparkSession, data_dir: str, quiet_seconds: int = 3600) -> DataFrame:
    """Whom to call about: one stored alert per IP and hour, unless the threat becomes more severe."""
    return response.notifications(stored(spark, data_dir), quiet_seconds)


def compact_alert_folders(spark: SparkSession, data_dir: str,
                          table_dir: str | None = None) -> DataFrame:
    """Rewrite the per-batch alert folders as one deduplicated table by date.

    The table is replaced as a whole by publishing a new snapshot, so running
    the job again gives the same table and readers never see a partial one.
    """
    table_dir = table_dir or new_work_dir(spark, "alerts-by-date")
    compacted = alert_date_partitions(stored(spark, data_dir)).orderBy(
        "alert_date", "ip_source", F.col("last_seen").desc())
    publish_snapshot(compacted, table_dir, partition_by=["alert_date"])
    return read_snapshot(spark, table_dir).select(
        "ip_source", "last_seen", "threat_score", "attack_type", "alert_date")


# Reference SQL (DuckDB dialect) stating what the reports above return, over
# the input tables registered as views under their own names.

STORED_ALERTS_SQL = """
SELECT ip_source, last_seen, threat_score, attack_type FROM (
  SELECT ip_source, date_trunc('millisecond', last_seen) AS last_seen, threat_score, attack_type,
         row_number() OVER (PARTITION BY ip_source, date_trunc('millisecond', last_seen)
                            ORDER BY threat_score DESC, attack_type) AS rn
  FROM alert_landing
  WHERE ip_source IS NOT NULL AND ip_source <> '' AND last_seen IS NOT NULL)
WHERE rn = 1
"""

ALERT_TABLE_SQL = f"SELECT *, CAST(last_seen AT TIME ZONE 'UTC' AS DATE) AS alert_date FROM ({STORED_ALERTS_SQL})"

ALERT_REJECTS_SQL = """
SELECT query_name, run_id, batch_id, ip_source, last_seen, threat_score, attack_type,
       CASE WHEN ip_source IS NULL THEN 'null_ip' WHEN ip_source = '' THEN 'empty_ip'
            ELSE 'null_time' END AS reason
FROM alert_landing
WHERE ip_source IS NULL OR ip_source = '' OR last_seen IS NULL
"""

ALERT_COUNTS_SQL = f"""
SELECT attack_type, count(*) AS alerts, count(DISTINCT ip_source) AS ips
FROM ({STORED_ALERTS_SQL}) GROUP BY attack_type
"""

ALERT_COUNTS_PER_BATCH_SQL = """
SELECT query_name, run_id, batch_id, count(*) AS landed_rows,
       count(DISTINCT (query_name, run_id, batch_id, ip_source, last_seen, threat_score,
                       attack_type)) AS distinct_rows,
       count(*) FILTER (WHERE ip_source IS NULL OR ip_source = '' OR last_seen IS NULL)
         AS null_keys
FROM alert_landing GROUP BY 1, 2, 3
"""

ALERT_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY last_seen DESC, ip_source) AS INTEGER) AS rank,
       ip_source, last_seen, threat_score, attack_type
FROM ({STORED_ALERTS_SQL}) ORDER BY last_seen DESC, ip_source LIMIT 20
"""

IP_ALERT_HISTORY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY last_seen DESC) AS INTEGER) AS rank,
       ip_source, last_seen, threat_score, attack_type
FROM ({STORED_ALERTS_SQL}) WHERE ip_source = '172.20.14.9'
"""

LATEST_ALERTS_PER_IP_SQL = f"""
SELECT ip_source, last_seen, threat_score, attack_type, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ip_source ORDER BY last_seen DESC)
                 AS INTEGER) AS rank
  FROM ({STORED_ALERTS_SQL}))
WHERE rank <= 3
"""

ALERT_TIMELINE_HOURLY_SQL = f"""
SELECT date_trunc('hour', last_seen) AS hour_start, attack_type, count(*) AS alerts,
       count(DISTINCT ip_source) AS ips
FROM ({STORED_ALERTS_SQL}) GROUP BY 1, 2
"""

IP_SUMMARY_SQL = f"""
SELECT ip_source, max(last_seen) AS last_seen, max(threat_score) AS threat_score,
       list_sort(list_distinct(list(attack_type))) AS attack_types,
       CAST(count(*) AS INTEGER) AS total_alerts
FROM ({STORED_ALERTS_SQL}) GROUP BY ip_source
"""

TOP_ALERTING_IPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_alerts DESC, threat_score DESC, ip_source)
            AS INTEGER) AS rank,
       ip_source, total_alerts, threat_score, last_seen, attack_types
FROM ({IP_SUMMARY_SQL})
ORDER BY total_alerts DESC, threat_score DESC, ip_source LIMIT 10
"""

MERGE_IP_SUMMARY_SQL = f"""
SELECT coalesce(o.ip_source, n.ip_source) AS ip_source,
       greatest(o.last_seen, n.last_seen) AS last_seen,
       greatest(o.threat_score, n.threat_score) AS threat_score,
       list_sort(list_distinct(list_concat(coalesce(o.attack_types, []),
                                           coalesce(n.attack_types, [])))) AS attack_types,
       CAST(coalesce(o.total_alerts, 0) + coalesce(n.total_alerts, 0) AS INTEGER) AS total_alerts
FROM ip_threat_summary o FULL OUTER JOIN ({IP_SUMMARY_SQL}) n ON o.ip_source = n.ip_source
"""

ATTACK_EPISODES_SQL = f"""
WITH s AS ({STORED_ALERTS_SQL}),
g AS (
  SELECT *, CASE WHEN last_seen - lag(last_seen) OVER w > INTERVAL 10 MINUTE
                   OR lag(last_seen) OVER w IS NULL THEN 1 ELSE 0 END AS starts
  FROM s WINDOW w AS (PARTITION BY ip_source ORDER BY last_seen)),
e AS (
  SELECT *, sum(starts) OVER (PARTITION BY ip_source ORDER BY last_seen) AS episode FROM g)
SELECT ip_source, min(last_seen) AS episode_start, max(last_seen) AS episode_end,
       count(*) AS alerts, max(threat_score) AS max_score,
       list_sort(list_distinct(list(attack_type))) AS attack_types
FROM e GROUP BY ip_source, episode
"""

COMPACT_ALERT_FOLDERS_SQL = f"""
SELECT ip_source, last_seen, threat_score, attack_type,
       CAST(last_seen AT TIME ZONE 'UTC' AS DATE) AS alert_date
FROM ({STORED_ALERTS_SQL})
"""

ALERT_NOTIFICATIONS_SQL = f"""
WITH RECURSIVE s AS ({STORED_ALERTS_SQL}),
n AS (
  SELECT ip_source, min(last_seen) AS last_seen, arg_min(threat_score, last_seen) AS threat_score, 'first' AS reason
  FROM s GROUP BY ip_source
  UNION ALL
  SELECT s.ip_source, min(s.last_seen), arg_min(s.threat_score, s.last_seen),
         CASE WHEN min(s.last_seen) >= n.last_seen + INTERVAL 1 HOUR THEN 'renewed' ELSE 'escalated' END
  FROM n JOIN s ON s.ip_source = n.ip_source AND s.last_seen > n.last_seen
   AND (s.last_seen >= n.last_seen + INTERVAL 1 HOUR OR s.threat_score > n.threat_score)
  GROUP BY s.ip_source, n.last_seen),
latest AS (
  SELECT s.ip_source, max(n.last_seen) AS last_seen, count(*) OVER (PARTITION BY s.ip_source, max(n.last_seen)) AS alerts
  FROM s JOIN n ON n.ip_source = s.ip_source AND n.last_seen <= s.last_seen GROUP BY s.ip_source, s.last_seen)
SELECT DISTINCT ip_source, last_seen, s.threat_score, s.attack_type, n.reason, alerts - 1 AS suppressed
FROM n JOIN s USING (ip_source, last_seen) JOIN latest USING (ip_source, last_seen)
"""
