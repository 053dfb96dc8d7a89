"""Detection jobs over the historical event table (``net_events``).

Each function takes a session and the folder holding the tables and returns
the result as a DataFrame.  Jobs that keep state (the history run) also write
their tables under a fresh folder of the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ipwarden.operators import rules
from ipwarden.plans.alert_store import AlertStore
from ipwarden.session import new_work_dir
from ipwarden.sources.tables import read_table

EVENTS = "net_events"


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EVENTS)


def blocked_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows whose action is exactly 'blocked', the brute-force rule's input."""
    return rules.blocked_events(events(spark, data_dir))


def blocked_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocked rows per source IP and epoch-aligned minute."""
    return rules.blocked_per_minute(events(spark, data_dir))


def brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brute-force alerts: >= 5 blocked rows per source IP in one tumbling minute."""
    return rules.brute_force(events(spark, data_dir))


def attack_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per row whose user agent or path holds a known attack string."""
    return rules.attack_signatures(events(spark, data_dir))


def signatures_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signature rule with every attack string sought in both columns."""
    return rules.signatures_all_columns(events(spark, data_dir))


def signatures_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signature rule over both columns, ASCII letters compared without case."""
    return rules.signatures_ignore_case(events(spark, data_dir))


def bytes_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes per source IP and epoch-aligned ten seconds."""
    return rules.bytes_per_window(events(spark, data_dir))


def volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume alerts: >= 10 MiB per source IP in one tumbling ten seconds."""
    return rules.volume_anomaly(events(spark, data_dir))


def rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose source IP's trailing ten-second byte total reaches 10 MiB."""
    return rules.rolling_volume(events(spark, data_dir))


def rolling_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocked events whose source IP had >= 5 blocked rows in the trailing minute."""
    return rules.rolling_brute_force(events(spark, data_dir))


def sliding_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume rule on ten-second windows sliding by one second."""
    return rules.sliding_volume(events(spark, data_dir))


def all_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined alert feed of the three rules, before deduplication."""
    return rules.all_alerts(events(spark, data_dir))


def detect_threats_history(spark: SparkSession, data_dir: str,
                           store_root: str | None = None) -> DataFrame:
    """Run the three rules over the whole event table and store the alerts.

    Writes the deduplicated alert table, the rejects table and the per-IP
    summary under ``store_root`` (a fresh folder by default) and returns the
    stored alert table.
    """
    store = AlertStore(spark, store_root or new_work_dir(spark, "detect-history"))
    feed = rules.all_alerts(events(spark, data_dir)).drop("window_start")
    landed = feed.selectExpr(
        "'history' AS query_name", "'history' AS run_id", "CAST(0 AS BIGINT) AS batch_id", "*")
    stored = store.append(landed)
    store.rebuild_summary()
    return stored


# Reference SQL (DuckDB dialect) stating what the queries above return, over
# the input tables registered as views under their own names.  The tests run
# both and compare the rows.

_SIG_UA = " OR ".join(
    f"contains(user_agent, '{p}')" for p in
    ["sqlmap", "nikto", "OR 1=1", "UNION SELECT", "<script>", "'' OR ''1''=''1"])
_SIG_PATH = " OR ".join(
    f"contains(request_path, '{p}')" for p in
    ["nikto", "OR 1=1", "UNION SELECT", "<script>", "'' OR ''1''=''1"])
_SIG_PATH_ALL = " OR ".join(
    f"contains(request_path, '{p}')" for p in
    ["sqlmap", "nikto", "OR 1=1", "UNION SELECT", "<script>", "'' OR ''1''=''1"])
_FOLD = "translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SIG_FOLDED = " OR ".join(
    f"contains({_FOLD.format(c=c)}, '{p}')" for c in ("user_agent", "request_path") for p in
    ["sqlmap", "nikto", "or 1=1", "union select", "<script>", "'' or ''1''=''1"])

SIGNATURE_MATCH_SQL = f"(({_SIG_UA}) OR ({_SIG_PATH}))"
ALL_COLUMNS_MATCH_SQL = f"(({_SIG_UA}) OR ({_SIG_PATH_ALL}))"
IGNORE_CASE_MATCH_SQL = f"({_SIG_FOLDED})"

BLOCKED_EVENTS_SQL = "SELECT * FROM net_events WHERE action = 'blocked'"

BLOCKED_PER_MINUTE_SQL = """
SELECT source_ip,
       time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS window_end,
       count(*) AS blocked_count
FROM net_events
WHERE action = 'blocked' AND "timestamp" IS NOT NULL
GROUP BY 1, 2, 3
"""

BRUTE_FORCE_SQL = """
SELECT source_ip AS ip_source, window_start, window_end, blocked_count, last_seen,
       80 AS threat_score, 'brute-force' AS attack_type
FROM (
  SELECT source_ip,
         time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start,
         time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS window_end,
         count(*) AS blocked_count, max("timestamp") AS last_seen
  FROM net_events
  WHERE action = 'blocked' AND "timestamp" IS NOT NULL
  GROUP BY 1, 2, 3)
WHERE blocked_count >= 5
"""

ATTACK_SIGNATURES_SQL = f"""
SELECT source_ip AS ip_source, "timestamp" AS last_seen, 95 AS threat_score,
       'attack-signature' AS attack_type
FROM net_events WHERE {SIGNATURE_MATCH_SQL}
"""

SIGNATURES_ALL_COLUMNS_SQL = f"""
SELECT source_ip AS ip_source, "timestamp" AS last_seen, 95 AS threat_score,
       'attack-signature' AS attack_type
FROM net_events WHERE {ALL_COLUMNS_MATCH_SQL}
"""

SIGNATURES_IGNORE_CASE_SQL = f"""
SELECT source_ip AS ip_source, "timestamp" AS last_seen, 95 AS threat_score,
       'attack-signature' AS attack_type
FROM net_events WHERE {IGNORE_CASE_MATCH_SQL}
"""

BYTES_PER_WINDOW_SQL = """
SELECT source_ip,
       time_bucket(INTERVAL 10 SECOND, "timestamp") AS window_start,
       time_bucket(INTERVAL 10 SECOND, "timestamp") + INTERVAL 10 SECOND AS window_end,
       CAST(sum(bytes_transferred) AS BIGINT) AS total_bytes
FROM net_events WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2, 3
"""

VOLUME_ANOMALY_SQL = """
SELECT source_ip AS ip_source, window_start, window_end, total_bytes, last_seen,
       70 AS threat_score, 'data-exfiltration' AS attack_type
FROM (
  SELECT source_ip,
         time_bucket(INTERVAL 10 SECOND, "timestamp") AS window_start,
         time_bucket(INTERVAL 10 SECOND, "timestamp") + INTERVAL 10 SECOND AS window_end,
         CAST(sum(bytes_transferred) AS BIGINT) AS total_bytes, max("timestamp") AS last_seen
  FROM net_events WHERE "timestamp" IS NOT NULL
  GROUP BY 1, 2, 3)
WHERE total_bytes >= 10485760
"""

ROLLING_VOLUME_SQL = """
SELECT ip_source, last_seen, rolling_bytes, 70 AS threat_score,
       'data-exfiltration' AS attack_type
FROM (
  SELECT source_ip AS ip_source, "timestamp" AS last_seen,
         CAST(sum(bytes_transferred) OVER (
           PARTITION BY source_ip ORDER BY epoch_us("timestamp")
           RANGE BETWEEN 9999999 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_bytes
  FROM net_events WHERE "timestamp" IS NOT NULL)
WHERE rolling_bytes >= 10485760
"""

SLIDING_VOLUME_SQL = """
SELECT source_ip AS ip_source, window_start, window_start + INTERVAL 10 SECOND AS window_end,
       CAST(sum(bytes_transferred) AS BIGINT) AS total_bytes, max(ts) AS last_seen,
       70 AS threat_score, 'data-exfiltration' AS attack_type
FROM (
  SELECT source_ip, "timestamp" AS ts, bytes_transferred,
         time_bucket(INTERVAL 1 SECOND, "timestamp") - to_seconds(k) AS window_start
  FROM net_events, range(10) AS steps(k)
  WHERE "timestamp" IS NOT NULL)
GROUP BY source_ip, window_start
HAVING sum(bytes_transferred) >= 10485760
"""

ALL_ALERTS_SQL = f"""
SELECT ip_source, window_start, last_seen, threat_score, attack_type FROM ({BRUTE_FORCE_SQL})
UNION ALL
SELECT ip_source, CAST(NULL AS TIMESTAMPTZ), last_seen, threat_score, attack_type
FROM ({ATTACK_SIGNATURES_SQL})
UNION ALL
SELECT ip_source, window_start, last_seen, threat_score, attack_type FROM ({VOLUME_ANOMALY_SQL})
"""

DETECT_THREATS_HISTORY_SQL = f"""
SELECT ip_source, last_seen, threat_score, attack_type FROM (
  SELECT ip_source, date_trunc('millisecond', last_seen) AS last_seen, threat_score, attack_type,
         row_number() OVER (PARTITION BY ip_source, date_trunc('millisecond', last_seen)
                            ORDER BY threat_score DESC, attack_type) AS rn
  FROM ({ALL_ALERTS_SQL})
  WHERE ip_source IS NOT NULL AND ip_source <> '' AND last_seen IS NOT NULL)
WHERE rn = 1
"""

# Append mode emits a window once the watermark (latest blocked event time
# minus 30 seconds) has passed its end; on one bounded run that is every
# window ending at or before the final watermark.
BRUTE_FORCE_APPEND_SQL = f"""
WITH b AS ({BRUTE_FORCE_SQL}),
wm AS (SELECT max("timestamp") - INTERVAL 30 SECOND AS watermark FROM net_events
       WHERE action = 'blocked' AND "timestamp" IS NOT NULL)
SELECT b.* FROM b JOIN wm ON b.window_end <= wm.watermark
"""

ROLLING_BRUTE_FORCE_SQL = """
SELECT ip_source, last_seen, rolling_blocked, 80 AS threat_score, 'brute-force' AS attack_type
FROM (
  SELECT source_ip AS ip_source, "timestamp" AS last_seen,
         count(*) OVER (PARTITION BY source_ip ORDER BY epoch_us("timestamp")
                        RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS rolling_blocked
  FROM net_events WHERE action = 'blocked' AND "timestamp" IS NOT NULL)
WHERE rolling_blocked >= 5
"""
