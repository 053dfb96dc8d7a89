"""Analysis jobs over the event table: profiles, sketches, catalog matching,
campaigns and label learning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ipwarden.functions.signatures import ATTACK_STRINGS, REQUEST_PATH_STRINGS
from ipwarden.operators import campaigns, catalog, classifier, intrusions, investigation, profiles, response, rules
from ipwarden.plans.detection import ALL_ALERTS_SQL, BRUTE_FORCE_SQL, SIGNATURE_MATCH_SQL, VOLUME_ANOMALY_SQL
from ipwarden.sources.tables import read_table

EVENTS = "net_events"
CATALOG = "signature_catalog"
#: Proposed signatures are learned from events before this time and tried on the others.
BACKTEST_START = dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EVENTS)


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, empty strings and distinct values of each event column."""
    return profiles.data_quality_summary(_events(spark, data_dir))


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, blocked rows, bytes, sources and signature hits per UTC hour."""
    return profiles.hourly_traffic_profile(_events(spark, data_dir))


def blocked_ratio_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each source IP's requests that were blocked."""
    return profiles.blocked_ratio_per_ip(_events(spark, data_dir))


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log rows behind every alert of the three rules."""
    return investigation.alert_evidence(_events(spark, data_dir))


def signature_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words typical of malicious requests that the built-in signatures miss."""
    return investigation.signature_candidates(_events(spark, data_dir))


def signature_backtest(spark: SparkSession, data_dir: str, learned_before: dt.datetime = BACKTEST_START) -> DataFrame:
    """Words of earlier malicious requests, tried as signatures on later traffic."""
    return investigation.signature_backtest(_events(spark, data_dir), learned_before)


def automatic_block_impact(spark: SparkSession, data_dir: str, block_seconds: int = 3600) -> DataFrame:
    """The allowed requests that blocking every alerting IP for an hour would have stopped."""
    events = _events(spark, data_dir)
    return response.block_impact(rules.all_alerts(events), events, block_seconds)


def label_vs_rule_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor labels against the three rules' verdicts, row by row."""
    return profiles.label_vs_rule_crosstab(_events(spark, data_dir))


def brute_force_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows and IPs the brute-force rule flags at thresholds 2 to 10."""
    return profiles.brute_force_threshold_sweep(_events(spark, data_dir))


def volume_rule_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumbling-window volume alerts against any-ten-seconds detection per IP."""
    return profiles.volume_rule_crosscheck(_events(spark, data_dir))


def top_talkers_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten source IPs with the most bytes on each UTC day."""
    return profiles.top_talkers_by_bytes(_events(spark, data_dir))


def volume_baseline_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-second windows far above their source IP's usual volume."""
    return profiles.volume_baseline_outliers(_events(spark, data_dir))


def approx_distinct_sources_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and sketched distinct source IPs per minute."""
    return profiles.approx_distinct_sources_per_minute(_events(spark, data_dir))


def approx_bytes_quantiles_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of bytes per request per source IP."""
    return profiles.approx_bytes_quantiles_per_ip(_events(spark, data_dir))


def heavy_hitter_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source IPs with at least one percent of a day's rows."""
    return profiles.heavy_hitter_sources(_events(spark, data_dir))


def signature_catalog_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per enabled catalog signature and source IP."""
    return catalog.signature_catalog_hits(_events(spark, data_dir),
                                          read_table(spark, data_dir, CATALOG))


def signature_hits_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hits and distinct IPs per enabled catalog signature."""
    return catalog.signature_hits_daily(_events(spark, data_dir),
                                        read_table(spark, data_dir, CATALOG))


def signature_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows escaping the signatures only by letter case or percent encoding."""
    return catalog.signature_near_misses(_events(spark, data_dir))


def campaign_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How attack campaigns grow and merge from day to day."""
    return campaigns.membership_history(_events(spark, data_dir))


def intrusion_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources that were let through to a destination after brute-forcing it."""
    return intrusions.intrusion_chains(_events(spark, data_dir))


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attacking IPs grouped into campaigns by shared attack agents or paths."""
    return campaigns.attack_campaigns(_events(spark, data_dir))


def threat_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without a sensor label, with the label a trained model predicts."""
    return classifier.fill_missing_labels(_events(spark, data_dir))


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# input tables registered as views under their own names.

_SIG = (
    "((" + " OR ".join(f"contains(user_agent, '{p}')" for p in
                       ["sqlmap", "nikto", "OR 1=1", "UNION SELECT", "<script>", "'' OR ''1''=''1"])
    + ") OR (" + " OR ".join(f"contains(request_path, '{p}')" for p in
                             ["nikto", "OR 1=1", "UNION SELECT", "<script>", "'' OR ''1''=''1"])
    + "))"
)

DATA_QUALITY_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE \"{c}\" = '')" if c not in ("timestamp", "bytes_transferred")
       else "CAST(0 AS BIGINT)")
    + f" AS empty_count, count(DISTINCT \"{c}\") AS distinct_count FROM net_events"
    for c in ["timestamp", "source_ip", "dest_ip", "protocol", "action", "threat_label",
              "bytes_transferred", "user_agent", "request_path"])

HOURLY_TRAFFIC_PROFILE_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS hour_start, count(*) AS rows,
       count(*) FILTER (WHERE action = 'blocked') AS blocked,
       CAST(sum(bytes_transferred) AS BIGINT) AS total_bytes,
       count(DISTINCT source_ip) AS sources,
       count(*) FILTER (WHERE coalesce({_SIG}, false)) AS signature_rows
FROM net_events WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

BLOCKED_RATIO_PER_IP_SQL = """
SELECT source_ip, count(*) AS rows, count(*) FILTER (WHERE action = 'blocked') AS blocked,
       CAST(count(*) FILTER (WHERE action = 'blocked') AS DOUBLE) / count(*) AS ratio
FROM net_events GROUP BY source_ip
"""

_BRUTE_WINDOWS = """
SELECT source_ip AS b_ip, time_bucket(INTERVAL 1 MINUTE, "timestamp") AS b_start
FROM net_events WHERE action = 'blocked' AND "timestamp" IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 5
"""
_VOLUME_WINDOWS = """
SELECT source_ip AS v_ip, time_bucket(INTERVAL 10 SECOND, "timestamp") AS v_start
FROM net_events WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2 HAVING sum(bytes_transferred) >= 10485760
"""

LABEL_VS_RULE_CROSSTAB_SQL = f"""
SELECT threat_label, sig, brute, volume, count(*) AS rows FROM (
  SELECT e.threat_label, coalesce({_SIG}, false) AS sig,
         (coalesce(e.action = 'blocked', false) AND b.b_ip IS NOT DISTINCT FROM e.source_ip
          AND b.b_start IS NOT NULL) AS brute,
         v.v_start IS NOT NULL AS volume
  FROM net_events e
  LEFT JOIN ({_BRUTE_WINDOWS}) b
    ON b.b_ip IS NOT DISTINCT FROM e.source_ip
   AND b.b_start = time_bucket(INTERVAL 1 MINUTE, e."timestamp")
  LEFT JOIN ({_VOLUME_WINDOWS}) v
    ON v.v_ip IS NOT DISTINCT FROM e.source_ip
   AND v.v_start = time_bucket(INTERVAL 10 SECOND, e."timestamp"))
GROUP BY 1, 2, 3, 4
"""

_PER_MINUTE = """
SELECT source_ip, time_bucket(INTERVAL 1 MINUTE, "timestamp") AS ws, count(*) AS c
FROM net_events WHERE action = 'blocked' AND "timestamp" IS NOT NULL GROUP BY 1, 2
"""

BRUTE_FORCE_THRESHOLD_SWEEP_SQL = f"""
SELECT CAST(t AS INTEGER) AS threshold,
       count(*) FILTER (WHERE c >= t) AS windows,
       count(DISTINCT coalesce(source_ip, '<null>')) FILTER (WHERE c >= t)
         + CASE WHEN count(*) FILTER (WHERE c >= t AND source_ip IS NULL) > 0
                 AND count(*) FILTER (WHERE c >= t AND source_ip = '<null>') > 0 THEN 1 ELSE 0 END
         AS ips
FROM ({_PER_MINUTE}) w, range(2, 11) AS th(t)
GROUP BY t
"""

VOLUME_RULE_CROSSCHECK_SQL = """
WITH tumbling AS (
  SELECT source_ip, time_bucket(INTERVAL 10 SECOND, "timestamp") AS ws
  FROM net_events WHERE "timestamp" IS NOT NULL
  GROUP BY 1, 2 HAVING sum(bytes_transferred) >= 10485760),
rolling AS (
  SELECT source_ip, time_bucket(INTERVAL 10 SECOND, ts) AS ws FROM (
    SELECT source_ip, "timestamp" AS ts,
           sum(bytes_transferred) OVER (PARTITION BY source_ip ORDER BY epoch_us("timestamp")
             RANGE BETWEEN 9999999 PRECEDING AND CURRENT ROW) AS rb
    FROM net_events WHERE "timestamp" IS NOT NULL)
  WHERE rb >= 10485760),
missed AS (
  SELECT DISTINCT r.source_ip, r.ws FROM rolling r
  WHERE NOT EXISTS (SELECT 1 FROM tumbling t
                    WHERE t.source_ip IS NOT DISTINCT FROM r.source_ip AND t.ws = r.ws)),
parts AS (
  SELECT source_ip, 1 AS t, 0 AS r, 0 AS m FROM tumbling
  UNION ALL SELECT source_ip, 0, 1, 0 FROM rolling
  UNION ALL SELECT source_ip, 0, 0, 1 FROM missed)
SELECT source_ip, CAST(sum(t) AS BIGINT) AS tumbling_alerts, CAST(sum(r) AS BIGINT) AS rolling_rows,
       CAST(sum(m) AS BIGINT) AS missed_windows
FROM parts GROUP BY source_ip
"""

TOP_TALKERS_BY_BYTES_SQL = """
SELECT day, CAST(rank AS INTEGER) AS rank, source_ip, total_bytes FROM (
  SELECT day, source_ip, total_bytes,
         row_number() OVER (PARTITION BY day ORDER BY total_bytes DESC, source_ip) AS rank
  FROM (SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, source_ip,
               CAST(sum(bytes_transferred) AS BIGINT) AS total_bytes
        FROM net_events
        WHERE "timestamp" IS NOT NULL AND source_ip IS NOT NULL AND source_ip <> ''
        GROUP BY 1, 2)
  WHERE total_bytes IS NOT NULL)
WHERE rank <= 10
"""

VOLUME_BASELINE_OUTLIERS_SQL = """
WITH w AS (
  SELECT source_ip, time_bucket(INTERVAL 10 SECOND, "timestamp") AS window_start,
         CAST(sum(bytes_transferred) AS BIGINT) AS total_bytes
  FROM net_events WHERE "timestamp" IS NOT NULL GROUP BY 1, 2),
s AS (
  SELECT source_ip, count(*) AS n, avg(CAST(total_bytes AS DOUBLE)) AS mean_bytes,
         stddev_pop(CAST(total_bytes AS DOUBLE)) AS stddev_bytes
  FROM w WHERE total_bytes IS NOT NULL GROUP BY source_ip)
SELECT w.source_ip, w.window_start, w.total_bytes, s.mean_bytes, s.stddev_bytes,
       (w.total_bytes - s.mean_bytes) / s.stddev_bytes AS z
FROM w JOIN s ON w.source_ip IS NOT DISTINCT FROM s.source_ip
WHERE s.n >= 30 AND w.total_bytes IS NOT NULL AND w.total_bytes > s.mean_bytes + 3 * s.stddev_bytes
"""

APPROX_DISTINCT_SOURCES_PER_MINUTE_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start, count(*) AS rows,
       count(DISTINCT source_ip) AS sources
FROM net_events WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

HEAVY_HITTER_SOURCES_SQL = """
WITH d AS (SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, source_ip
           FROM net_events WHERE "timestamp" IS NOT NULL),
n AS (SELECT day, count(*) AS day_rows FROM d GROUP BY day)
SELECT d.day, d.source_ip, count(*) AS est_rows
FROM d JOIN n USING (day) WHERE d.source_ip IS NOT NULL
GROUP BY d.day, d.source_ip, n.day_rows HAVING count(*) >= 0.01 * n.day_rows
"""

_FOLD = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_CATALOG_HIT = f"""
  c.enabled AND (
    (c.target IN ('user_agent', 'both') AND CASE WHEN c.case_sensitive
        THEN contains(e.user_agent, c.pattern)
        ELSE contains({_FOLD.format('e.user_agent')}, {_FOLD.format('c.pattern')}) END)
    OR
    (c.target IN ('request_path', 'both') AND CASE WHEN c.case_sensitive
        THEN contains(e.request_path, c.pattern)
        ELSE contains({_FOLD.format('e.request_path')}, {_FOLD.format('c.pattern')}) END))
"""

SIGNATURE_CATALOG_HITS_SQL = f"""
SELECT c.sig_id, e.source_ip, count(*) AS hits, min(e."timestamp") AS first_seen,
       max(e."timestamp") AS last_seen
FROM net_events e JOIN signature_catalog c ON {_CATALOG_HIT}
GROUP BY 1, 2
"""

SIGNATURE_HITS_DAILY_SQL = f"""
SELECT CAST(e."timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, c.sig_id, c.attack_type,
       c.threat_score, count(*) AS hits, count(DISTINCT e.source_ip) AS ips
FROM net_events e JOIN signature_catalog c ON {_CATALOG_HIT}
WHERE e."timestamp" IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

_UA_SIG = " OR ".join(f"contains(user_agent, '{p}')" for p in
                      ["sqlmap", "nikto", "OR 1=1", "UNION SELECT", "<script>", "'' OR ''1''=''1"])
_PATH_SIG = " OR ".join(f"contains(request_path, '{p}')" for p in
                        ["nikto", "OR 1=1", "UNION SELECT", "<script>", "'' OR ''1''=''1"])

ATTACK_CAMPAIGNS_SQL = f"""
WITH RECURSIVE m AS (
  SELECT source_ip, user_agent, request_path FROM net_events
  WHERE ({_UA_SIG} OR {_PATH_SIG}) AND source_ip IS NOT NULL AND source_ip <> ''),
edges AS (
  SELECT DISTINCT source_ip, 'u:' || user_agent AS token FROM m WHERE coalesce({_UA_SIG}, false)
  UNION
  SELECT DISTINCT source_ip, 'p:' || request_path FROM m WHERE coalesce({_PATH_SIG}, false)),
pairs AS (SELECT DISTINCT a.source_ip AS a, b.source_ip AS b FROM edges a JOIN edges b USING (token)),
reach(a, b) AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a)
SELECT a AS source_ip, min(b) AS campaign_id, count(DISTINCT b) AS campaign_size
FROM reach GROUP BY a
"""

_SIX = ["sqlmap", "nikto", "OR 1=1", "UNION SELECT", "<script>", "'' OR ''1''=''1"]
_ALL_COLUMNS_SQL = "(" + " OR ".join(
    f"contains({c}, '{p}')" for c in ("user_agent", "request_path") for p in _SIX) + ")"
_FOLDED_SQL = "(" + " OR ".join(
    f"contains({_FOLD.format(c)}, {_FOLD.format(repr_p)})"
    for c in ("user_agent", "request_path") for repr_p in [f"'{p}'" for p in _SIX]) + ")"
_DECODED_PATH_SQL = "(" + " OR ".join(
    f"contains(TRY(url_decode(request_path)), '{p}')" for p in _SIX) + ")"

SIGNATURE_NEAR_MISSES_SQL = f"""
WITH missed AS (SELECT * FROM net_events WHERE NOT coalesce({_ALL_COLUMNS_SQL}, false)),
k AS (
  SELECT 'case' AS kind, source_ip FROM missed WHERE coalesce({_FOLDED_SQL}, false)
  UNION ALL
  SELECT 'encoded' AS kind, source_ip FROM missed
  WHERE contains(request_path, '%') AND coalesce({_DECODED_PATH_SQL}, false))
SELECT kind, source_ip, count(*) AS rows FROM k GROUP BY 1, 2
"""


def _found_sql(text: str) -> str:
    quoted = "'" + text.replace("'", "''") + "'"
    path = f" OR contains(request_path, {quoted})" if text in REQUEST_PATH_STRINGS else ""
    return f"CASE WHEN contains(user_agent, {quoted}){path} THEN {quoted} END"


ALERT_EVIDENCE_SQL = f"""
WITH windowed AS (
  SELECT attack_type, ip_source, window_start, window_end FROM ({BRUTE_FORCE_SQL})
  UNION ALL
  SELECT attack_type, ip_source, window_start, window_end FROM ({VOLUME_ANOMALY_SQL}))
SELECT w.attack_type, w.window_start, CAST(NULL AS VARCHAR[]) AS patterns, e.*
FROM net_events e JOIN windowed w
  ON e.source_ip IS NOT DISTINCT FROM w.ip_source
 AND e."timestamp" >= w.window_start AND e."timestamp" < w.window_end
WHERE w.attack_type = 'data-exfiltration' OR e.action = 'blocked'
UNION ALL
SELECT 'attack-signature', NULL,
       list_filter([{", ".join(map(_found_sql, sorted(ATTACK_STRINGS)))}], lambda x: x IS NOT NULL), *
FROM net_events WHERE {SIGNATURE_MATCH_SQL}
"""

SIGNATURE_CANDIDATES_SQL = f"""
WITH rows AS (
  SELECT row_number() OVER () AS id, threat_label = 'malicious' AS bad,
         translate(concat_ws(' ', user_agent, request_path),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM net_events WHERE threat_label IS NOT NULL AND NOT coalesce({SIGNATURE_MATCH_SQL}, false)),
words AS (SELECT DISTINCT id, bad, unnest(regexp_extract_all(text, '[a-z0-9]+')) AS word FROM rows),
counts AS (SELECT word, count(*) FILTER (bad) AS malicious_rows, count(*) AS all_rows
           FROM words GROUP BY word)
SELECT word, malicious_rows, all_rows, malicious_rows / all_rows AS malicious_share,
       malicious_rows / all_rows / (SELECT count(*) FILTER (bad) / count(*) FROM rows) AS lift
FROM counts WHERE malicious_rows > 0
"""

INTRUSION_CHAINS_SQL = f"""
WITH guessed AS (
  SELECT b.ip_source, b.window_start, b.last_seen, e.dest_ip, count(*) AS blocked_rows
  FROM ({BRUTE_FORCE_SQL}) b JOIN net_events e
    ON e.source_ip = b.ip_source AND e.action = 'blocked' AND e.dest_ip IS NOT NULL
   AND e."timestamp" >= b.window_start AND e."timestamp" < b.window_end
  WHERE b.ip_source <> '' GROUP BY ALL),
c AS (
  SELECT g.*, (SELECT min(e."timestamp") FROM net_events e
               WHERE e.source_ip = g.ip_source AND e.dest_ip = g.dest_ip AND e.action = 'allowed'
                 AND e."timestamp" > g.last_seen) AS allowed_at
  FROM guessed g)
SELECT ip_source, window_start, dest_ip, blocked_rows, allowed_at,
       (SELECT count(*) FROM net_events e
        WHERE e.source_ip = c.ip_source AND e."timestamp" < c.window_start AND ({SIGNATURE_MATCH_SQL})) AS probes_before,
       (SELECT min(v.window_start) FROM ({VOLUME_ANOMALY_SQL}) v
        WHERE v.ip_source = c.ip_source AND v.window_end > c.allowed_at) AS exfil_start
FROM c WHERE allowed_at IS NOT NULL
"""

SIGNATURE_BACKTEST_SQL = f"""
WITH rows AS (
  SELECT row_number() OVER () AS id, threat_label = 'malicious' AS bad, "timestamp" < TIMESTAMPTZ '2024-03-06 00:00:00+00' AS early,
         translate(concat_ws(' ', user_agent, request_path),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM net_events
  WHERE "timestamp" IS NOT NULL AND threat_label IS NOT NULL AND NOT coalesce({SIGNATURE_MATCH_SQL}, false)),
words AS (SELECT DISTINCT id, unnest(regexp_extract_all(text, '[a-z0-9]+')) AS word FROM rows WHERE early AND bad),
learned AS (SELECT word, count(*) AS learned_rows FROM words WHERE length(word) >= 5 GROUP BY word),
later AS (SELECT text, count(*) AS n, count(*) FILTER (bad) AS n_bad FROM rows WHERE NOT early GROUP BY text)
SELECT word, learned_rows, CAST(coalesce(sum(n), 0) AS BIGINT) AS hits,
       CAST(coalesce(sum(n_bad), 0) AS BIGINT) AS malicious_hits, sum(n_bad) / sum(n) AS precision
FROM learned LEFT JOIN later ON contains(text, word) GROUP BY word, learned_rows
"""

AUTOMATIC_BLOCK_IMPACT_SQL = f"""
WITH a AS (
  SELECT DISTINCT ip_source, epoch_us(last_seen) AS t FROM ({ALL_ALERTS_SQL})
  WHERE ip_source <> '' AND last_seen IS NOT NULL),
b AS (SELECT *, lead(t) OVER (PARTITION BY ip_source ORDER BY t) - t AS gap FROM a),
blocked AS (
  SELECT ip_source, count(*) FILTER (gap IS NULL OR gap > 3600000000) AS periods,
         CAST(sum(least(coalesce(gap, 3600000000), 3600000000)) AS BIGINT) AS blocked_us
  FROM b GROUP BY ip_source),
stopped AS (
  SELECT source_ip, threat_label, bytes_transferred FROM net_events e
  WHERE action = 'allowed' AND EXISTS (
    SELECT 1 FROM a WHERE a.ip_source = e.source_ip AND t < epoch_us(e."timestamp")
                      AND epoch_us(e."timestamp") <= t + 3600000000))
SELECT ip_source, periods, blocked_us, count(source_ip) AS stopped_rows,
       count(*) FILTER (threat_label = 'benign') AS stopped_benign,
       count(*) FILTER (threat_label = 'malicious') AS stopped_malicious,
       CAST(coalesce(sum(bytes_transferred), 0) AS BIGINT) AS stopped_bytes
FROM blocked LEFT JOIN stopped ON source_ip = ip_source GROUP BY ALL
"""
