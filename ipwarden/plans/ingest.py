"""Ingestion jobs: broker messages, CSV exports and the landed event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipwarden.operators import arrival, history, lateness, rules
from ipwarden.plans.alert_store import AlertStore
from ipwarden.plans.detection import ALL_ALERTS_SQL
from ipwarden.schemas import EVENT_FIELDS
from ipwarden.session import new_work_dir
from ipwarden.sources import csv_logs, messages
from ipwarden.sources.connectors import publish_to_kafka
from ipwarden.sources.tables import land, publish_snapshot, read_snapshot, read_table, where_made
from ipwarden.sources.topics import read_topic, write_topic
from ipwarden.streaming import runner
from ipwarden.streaming.sources import kafka_batch
from ipwarden.functions.timeparse import utc_date

MESSAGES = "log_messages"
CSV_LINES = "csv_lines"
EVENTS = "net_events"
OFFSETS = "stream_offsets"


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each broker record's JSON value as nine typed event fields, position kept."""
    return messages.decode_messages(read_table(spark, data_dir, MESSAGES))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event row as a keyed message: key = source IP, value = JSON object."""
    return messages.encode_events(read_table(spark, data_dir, EVENTS))


def malformed_message_quarantine(spark: SparkSession, data_dir: str,
                                 table_dir: str | None = None) -> DataFrame:
    """Records that cannot be decoded cleanly, written to a quarantine table."""
    table_dir = table_dir or new_work_dir(spark, "message-quarantine")
    bad = messages.malformed_messages(read_table(spark, data_dir, MESSAGES))
    bad.write.mode("overwrite").parquet(table_dir)
    return spark.read.parquet(table_dir)


def dedup_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of re-sent messages (same topic, key and value), first copy kept."""
    return messages.resent_message_groups(read_table(spark, data_dir, MESSAGES))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event rows with their number of copies."""
    return read_table(spark, data_dir, EVENTS).groupBy(*EVENT_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages more than 30 s behind the latest event time seen in their partition."""
    return arrival.late_messages(decode_messages(spark, data_dir))


def event_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose event time is more than a day from the broker's append time."""
    raw = read_table(spark, data_dir, MESSAGES).withColumnRenamed("timestamp", "append_time")
    decoded = messages.decode_messages(raw, keep=("topic", "partition", "offset", "append_time"))
    return arrival.event_time_outliers(decoded)


def ingest_csv_logs(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Parse CSV exports by header into the typed event table; bad rows quarantined.

    The two tables are written by two scans of the lines rather than from a
    cached parse: a cache of every parsed row (raw line included) is about as
    large as the input and would spill, while the second scan keeps only the
    few bad rows.
    """
    root = table_dir or new_work_dir(spark, "csv-ingest")
    lines = read_table(spark, data_dir, CSV_LINES)
    csv_logs.ingest(lines).write.mode("overwrite").parquet(f"{root}/events")
    csv_logs.bad_rows(lines).write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/events")


def csv_header_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV export: BOM, CRLF, header columns, missing and extra fields, short rows."""
    return csv_logs.header_profile(read_table(spark, data_dir, CSV_LINES))


def csv_bad_rows(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """CSV data lines whose byte count or time cannot be parsed, raw line kept.

    Runs the ingestion, so the quarantine table lands next to the event table.
    """
    root = table_dir or new_work_dir(spark, "csv-quarantine")
    ingest_csv_logs(spark, data_dir, root)
    return spark.read.parquet(f"{root}/quarantine")


def publish_log_messages(spark: SparkSession, data_dir: str, landing_dir: str | None = None,
                         partitions: int | None = None) -> DataFrame:
    """CSV records as keyed messages, hash-partitioned by key into a landing folder.

    Records with one key land in one output partition (and file), as a
    broker's key partitioner would place them.
    """
    landing_dir = landing_dir or new_work_dir(spark, "published-messages")
    records = csv_logs.ingest(read_table(spark, data_dir, CSV_LINES))
    keyed = messages.encode_events(records, extra=("file_name", "line_no"))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed.repartition(n, "key").write.mode("overwrite").parquet(landing_dir)
    return spark.read.parquet(landing_dir).select("file_name", "line_no", "key", "value")


def publish_to_topic(spark: SparkSession, data_dir: str, topic: str | None = None,
                     bootstrap_servers: str | None = None) -> DataFrame:
    """Publish every CSV record as a keyed message and read the whole topic back.

    With ``bootstrap_servers``, ``topic`` is a topic of that broker, which assigns
    partitions and offsets; otherwise it is a folder that stands in for one.
    """
    records = csv_logs.ingest(read_table(spark, data_dir, CSV_LINES))
    order = ["file_name", "line_no"]
    keyed = messages.encode_events(records, extra=order)
    if bootstrap_servers:
        publish_to_kafka(keyed, bootstrap_servers, topic)
        published = kafka_batch(spark, bootstrap_servers, topic)
    else:
        topic = topic or new_work_dir(spark, "topic")
        write_topic(keyed, topic, order)
        published = read_topic(spark, topic)
    return messages.decode_messages(published, keep=("partition", "offset", "key")).drop("malformed")


def late_alert_correction(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Windowed alerts of the recorded runs with the events that the streams dropped.

    Alerts that the live rules missed go to the alert table, those without an IP
    to its rejects.
    """
    work = new_work_dir(spark, "late-correction")
    names = (runner.BRUTE_FORCE_QUERY, runner.VOLUME_QUERY)
    corrected = land(lateness.corrected_alerts(_taken_events(spark, data_dir, *names), *names), "corrected-alerts")
    missed = corrected.where("missed").withColumn("batch_id", F.lit(None).cast("long"))
    AlertStore(spark, store_root or work).create_if_absent().append(missed)
    return corrected.drop("query_name")


def land_events_by_date(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The event table rewritten as a table partitioned by UTC event date."""
    table_dir = table_dir or new_work_dir(spark, "events-by-date")
    dated = read_table(spark, data_dir, EVENTS).withColumn("event_date", utc_date(F.col("timestamp")))
    (dated.sortWithinPartitions("event_date")
     .write.mode("overwrite").partitionBy("event_date").parquet(table_dir))
    return spark.read.parquet(table_dir).select(*EVENT_FIELDS, "event_date")


def consolidate_event_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """One history of the events in CSV exports, the topic and the landed table, by UTC date.

    Records that could not be read go to a quarantine table beside it.  Both tables are
    replaced as a whole, so running the job again gives the same ones.
    """
    root = table_dir or new_work_dir(spark, "event-history")
    lines, sent = read_table(spark, data_dir, CSV_LINES), read_table(spark, data_dir, MESSAGES)
    publish_snapshot(history.unreadable_records(lines, sent), f"{root}/quarantine")
    merged = history.merged_events({
        "csv": where_made(csv_logs.ingest(lines), ~F.col("bad_row")),
        "topic": messages.clean_events(sent),
        "landed": read_table(spark, data_dir, EVENTS)})
    # a date's rows meet before they are written, in as many tasks as their size asks for
    publish_snapshot(merged.hint("rebalance", F.col("event_date")), f"{root}/events", partition_by=["event_date"])
    return read_snapshot(spark, f"{root}/events", merged.schema)


def replay_topic_backfill(spark: SparkSession, data_dir: str,
                          work_dir: str | None = None) -> DataFrame:
    """Re-read every retained message as a bounded batch and recompute all alerts.

    The messages are decoded once into an event table under ``work_dir`` and
    the three rules read that table (only the columns each needs), instead of
    each rule parsing the JSON again.
    """
    work = work_dir or new_work_dir(spark, "replay-backfill")
    decoded = messages.decoded_events(read_table(spark, data_dir, MESSAGES))
    decoded.write.mode("overwrite").parquet(f"{work}/events")
    return rules.all_alerts(spark.read.parquet(f"{work}/events"))


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets each stopped detection query reads when restarted from its checkpoint."""
    return arrival.resume_reads(read_table(spark, data_dir, OFFSETS),
                                read_table(spark, data_dir, MESSAGES))


def _taken_events(spark: SparkSession, data_dir: str, brute_force: str, volume: str) -> DataFrame:
    """The events that the recorded runs of the two windowed rules took, once per batch."""
    offsets = read_table(spark, data_dir, OFFSETS).where(F.col("query_name").isin(brute_force, volume))
    reads = lateness.batch_reads(offsets, decode_messages(spark, data_dir))
    return lateness.taken_events(reads, brute_force, volume)


def stream_late_rows_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that the recorded runs of the windowed rules dropped as late."""
    taken = _taken_events(spark, data_dir, runner.BRUTE_FORCE_QUERY, runner.VOLUME_QUERY)
    return lateness.dropped_events(taken).select(
        *lateness.BATCH, *messages.POSITION, "window_end", "watermark", *EVENT_FIELDS)


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# input tables registered as views under their own names.

DEDUP_EVENTS_SQL = """
SELECT "timestamp", source_ip, dest_ip, protocol, action, threat_label, bytes_transferred,
       user_agent, request_path, count(*) AS copies
FROM net_events GROUP BY ALL
"""

DEDUP_RESENT_MESSAGES_SQL = """
WITH base AS (
  SELECT topic, "key" AS k, "value" AS v, "partition" AS p, "offset" AS o FROM log_messages
  WHERE "value" IS NOT NULL AND octet_length("value") > 0),
g AS (SELECT topic, k, v, min(p) AS fp, count(*) AS copies FROM base GROUP BY topic, k, v)
SELECT g.topic, g.fp AS "partition", min(b.o) AS "offset", g.copies, max(b.o) AS last_offset
FROM g JOIN base b
  ON b.topic = g.topic AND b.k IS NOT DISTINCT FROM g.k AND b.v = g.v AND b.p = g.fp
GROUP BY g.topic, g.k, g.v, g.fp, g.copies
"""

LAND_EVENTS_BY_DATE_SQL = """
SELECT *, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS event_date FROM net_events
"""

RESUME_AFTER_STOP_SQL = """
WITH latest AS (
  SELECT query_name, arg_max(run_id, planned_at) AS run_id FROM stream_offsets GROUP BY query_name),
run AS (SELECT o.* FROM stream_offsets o JOIN latest USING (query_name, run_id)),
top AS (SELECT query_name, max(batch_id) AS top_batch FROM run GROUP BY query_name),
per_part AS (
  SELECT r.query_name, r.topic, r."partition",
         max(r.end_offset) FILTER (WHERE r.committed_at IS NOT NULL) AS committed_end,
         max(r.start_offset) FILTER (WHERE r.batch_id = t.top_batch AND r.committed_at IS NULL)
           AS replay_start,
         max(r.end_offset) FILTER (WHERE r.batch_id = t.top_batch AND r.committed_at IS NULL)
           AS replay_end,
         max(r.batch_id) FILTER (WHERE r.batch_id = t.top_batch AND r.committed_at IS NULL)
           AS replay_batch
  FROM run r JOIN top t USING (query_name) GROUP BY 1, 2, 3),
targets AS (
  SELECT q.query_name, p.topic, p."partition"
  FROM (SELECT DISTINCT query_name, topic FROM stream_offsets) q
  JOIN (SELECT DISTINCT topic, "partition" FROM log_messages) p USING (topic)),
plan AS (
  SELECT t.*, pp.committed_end, pp.replay_start, pp.replay_end, pp.replay_batch
  FROM targets t LEFT JOIN per_part pp USING (query_name, topic, "partition")),
reads AS (
  SELECT p.query_name, m."partition", m."offset",
         (p.replay_start IS NOT NULL AND m."offset" >= p.replay_start
          AND m."offset" < p.replay_end) AS replayed,
         coalesce(p.replay_end, p.committed_end, 0) AS new_from, p.replay_batch
  FROM log_messages m JOIN plan p ON m.topic = p.topic AND m."partition" = p."partition")
SELECT query_name, "partition", "offset",
       CASE WHEN replayed THEN 'replayed' ELSE 'new' END AS kind,
       CASE WHEN replayed THEN replay_batch END AS batch_id
FROM reads WHERE replayed OR "offset" >= new_from
"""

# Decoding rules in DuckDB SQL: `decoded` holds every broker record with its
# nine event fields, the malformed flag and the flags the quarantine needs.
_ISO_SQL = (r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?)?"
            r"(Z|[+-]\d{2}:\d{2})?$")


def _iso_part(i: int) -> str:
    return f"regexp_extract(ts_text, '{_ISO_SQL}', {i})"


_ISO_MICROS_SQL = f"""(
  epoch_us(CAST(TRY_CAST({_iso_part(1)} || '-' || {_iso_part(2)} || '-' || {_iso_part(3)} AS DATE)
                AS TIMESTAMP))
  + coalesce(TRY_CAST(NULLIF({_iso_part(4)}, '') AS BIGINT), 0) * 3600000000
  + coalesce(TRY_CAST(NULLIF({_iso_part(5)}, '') AS BIGINT), 0) * 60000000
  + coalesce(TRY_CAST(NULLIF({_iso_part(6)}, '') AS BIGINT), 0) * 1000000
  + CAST(rpad(left({_iso_part(7)}, 6), 6, '0') AS BIGINT)
  - CASE WHEN {_iso_part(8)} IN ('', 'Z') THEN 0
         ELSE (CASE WHEN left({_iso_part(8)}, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr({_iso_part(8)}, 2, 2) AS BIGINT) * 3600
                 + CAST(substr({_iso_part(8)}, 5, 2) AS BIGINT) * 60) * 1000000 END)"""

_ISO_VALID_SQL = f"""(regexp_full_match(ts_text, '{_ISO_SQL}')
  AND coalesce(TRY_CAST(NULLIF({_iso_part(4)}, '') AS INTEGER), 0) <= 23
  AND coalesce(TRY_CAST(NULLIF({_iso_part(5)}, '') AS INTEGER), 0) <= 59
  AND coalesce(TRY_CAST(NULLIF({_iso_part(6)}, '') AS INTEGER), 0) <= 59
  AND TRY_CAST({_iso_part(1)} || '-' || {_iso_part(2)} || '-' || {_iso_part(3)} AS DATE) IS NOT NULL)"""

_TEXT_FIELDS_SQL = ", ".join(
    f"json_extract_string(otxt, '$.{f}') AS {f}"
    for f in ["source_ip", "dest_ip", "protocol", "action", "threat_label", "user_agent",
              "request_path"])

DECODED_CTES_SQL = f"""
m AS (
  SELECT topic, "partition", "offset", "key", "value", "timestamp" AS append_time,
         "value" IS NULL AS value_null, coalesce(octet_length("value") = 0, false) AS value_empty,
         CASE WHEN "value" IS NOT NULL AND octet_length("value") > 0 THEN decode("value") END AS txt
  FROM log_messages),
v AS (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS vtxt FROM m),
j AS (
  SELECT *, coalesce(json_type(vtxt) = 'OBJECT', false) AS obj,
         CASE WHEN json_type(vtxt) = 'OBJECT' THEN vtxt END AS otxt
  FROM v),
f AS (
  SELECT *,
         json_type(otxt, '$.timestamp') AS ts_type,
         json_extract_string(otxt, '$.timestamp') AS ts_text,
         json_type(otxt, '$.bytes_transferred') AS b_type,
         json_extract_string(otxt, '$.bytes_transferred') AS b_text,
         {_TEXT_FIELDS_SQL}
  FROM j),
p AS (
  SELECT *,
         CASE WHEN ts_type IN ('BIGINT', 'UBIGINT')
                THEN CAST(make_timestamp(TRY_CAST(ts_text AS BIGINT) * 1000000) AS TIMESTAMPTZ)
              WHEN ts_type = 'VARCHAR' AND {_ISO_VALID_SQL}
                THEN CAST(make_timestamp({_ISO_MICROS_SQL}) AS TIMESTAMPTZ) END AS event_time,
         CASE WHEN b_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(b_text AS BIGINT) END AS nbytes
  FROM f),
decoded AS (
  SELECT topic, "partition", "offset", "key", "value", append_time, value_null, value_empty, obj,
         event_time AS "timestamp", source_ip, dest_ip, protocol, action, threat_label,
         nbytes AS bytes_transferred, user_agent, request_path,
         (coalesce(ts_type <> 'NULL', false) AND event_time IS NULL)
           OR (coalesce(b_type <> 'NULL', false) AND nbytes IS NULL) AS bad_field,
         txt IS NOT NULL AND (NOT obj
           OR (coalesce(ts_type <> 'NULL', false) AND event_time IS NULL)
           OR (coalesce(b_type <> 'NULL', false) AND nbytes IS NULL)) AS malformed
  FROM p)
"""

_DECODED_COLUMNS_SQL = ('topic, "partition", "offset", "timestamp", source_ip, dest_ip, protocol, '
                        'action, threat_label, bytes_transferred, user_agent, request_path, malformed')

DECODE_MESSAGES_SQL = f"WITH {DECODED_CTES_SQL} SELECT {_DECODED_COLUMNS_SQL} FROM decoded"

MALFORMED_MESSAGE_QUARANTINE_SQL = f"""
WITH {DECODED_CTES_SQL}
SELECT topic, "partition", "offset",
       CASE WHEN value_null THEN 'null_value' WHEN value_empty THEN 'empty_value'
            WHEN NOT obj THEN 'not_json_object' ELSE 'bad_field' END AS reason,
       CASE WHEN value_null THEN NULL ELSE decode("value") END AS raw
FROM decoded WHERE value_null OR value_empty OR NOT obj OR bad_field
"""

LATE_MESSAGES_SQL = f"""
WITH {DECODED_CTES_SQL},
r AS (
  SELECT topic, "partition", "offset", "timestamp" AS event_time,
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM decoded)
SELECT topic, "partition", "offset", event_time, max_before,
       epoch_us(max_before) - epoch_us(event_time) AS lag_us
FROM r
WHERE event_time IS NOT NULL AND max_before IS NOT NULL
  AND event_time < max_before - INTERVAL 30 SECOND
"""

EVENT_TIME_OUTLIERS_SQL = f"""
WITH {DECODED_CTES_SQL}
SELECT topic, "partition", "offset", "timestamp" AS event_time, append_time,
       CASE WHEN "timestamp" > append_time THEN 'ahead' ELSE 'behind' END AS kind,
       epoch_us("timestamp") - epoch_us(append_time) AS gap_us
FROM decoded
WHERE "timestamp" IS NOT NULL AND append_time IS NOT NULL
  AND abs(epoch_us("timestamp") - epoch_us(append_time)) > 86400000000
"""


def _over_decoded(sql: str) -> str:
    """A net_events query rewritten to read the decoded messages instead."""
    return (f"WITH {DECODED_CTES_SQL}, decoded_events AS (SELECT * FROM decoded) "
            f"SELECT * FROM ({sql.replace('FROM net_events', 'FROM decoded_events')})")


STREAM_DEDUP_MESSAGES_SQL = f"""
WITH {DECODED_CTES_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "key", "value"
                               ORDER BY "partition", "offset") AS copy_no
  FROM decoded)
SELECT {_DECODED_COLUMNS_SQL} FROM ranked WHERE value_null OR value_empty OR copy_no = 1
"""

REPLAY_TOPIC_BACKFILL_SQL = _over_decoded(ALL_ALERTS_SQL)

# CSV rules in DuckDB SQL: `records` holds every non-empty data line parsed by
# its file's header.
_SPLIT_SQL = ("list_transform(regexp_extract_all(',' || {s}, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
              "lambda c: CASE WHEN regexp_full_match(c, '\"(?:[^\"]|\"\")*\"') "
              "THEN replace(regexp_replace(c, '^\"|\"$', '', 'g'), '\"\"', '\"') ELSE c END)")
_EVENT_NAMES_SQL = ("['timestamp', 'source_ip', 'dest_ip', 'protocol', 'action', 'threat_label', "
                    "'bytes_transferred', 'user_agent', 'request_path']")


def _cell_sql(field: str) -> str:
    return f"cells[coalesce(list_position(cols, '{field}'), 0)]"


CSV_RECORDS_CTES_SQL = f"""
l AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM csv_lines),
h AS (
  SELECT file_name, starts_with(line, chr(65279)) AS has_bom,
         {_SPLIT_SQL.format(s="regexp_replace(text, '^' || chr(65279), '')")} AS cols
  FROM l WHERE line_no = 1),
d AS (
  SELECT l.file_name, l.line_no, l.line, {_SPLIT_SQL.format(s="l.text")} AS cells, h.cols
  FROM l JOIN h USING (file_name) WHERE l.line_no > 1 AND l.text <> ''),
c AS (
  SELECT file_name, line_no, line, cells, cols,
         CASE WHEN list_position(cols, 'timestamp') IS NOT NULL THEN {_cell_sql('timestamp')} END
           AS ts_text,
         CASE WHEN list_position(cols, 'bytes_transferred') IS NOT NULL
              THEN {_cell_sql('bytes_transferred')} END AS b_text,
         {", ".join(f"coalesce(CASE WHEN list_position(cols, '{f}') IS NOT NULL THEN {_cell_sql(f)} END, '') AS {f}"
                    for f in ["source_ip", "dest_ip", "protocol", "action", "threat_label",
                              "user_agent", "request_path"])}
  FROM d),
t AS (
  SELECT *,
         CASE WHEN ts_text IS NULL OR ts_text = '' THEN NULL
              WHEN regexp_full_match(ts_text, '[0-9]+')
                THEN CAST(make_timestamp(TRY_CAST(ts_text AS BIGINT) * 1000000) AS TIMESTAMPTZ)
              WHEN {_ISO_VALID_SQL} THEN CAST(make_timestamp({_ISO_MICROS_SQL}) AS TIMESTAMPTZ)
         END AS ts,
         CASE WHEN b_text IS NULL OR b_text = '' THEN CAST(0 AS BIGINT)
              WHEN regexp_full_match(trim(b_text), '-?[0-9]+') THEN TRY_CAST(trim(b_text) AS BIGINT)
         END AS nbytes
  FROM c),
records AS (
  SELECT file_name, line_no, line, ts AS "timestamp", source_ip, dest_ip, protocol, action,
         threat_label, nbytes AS bytes_transferred, user_agent, request_path,
         (b_text IS NOT NULL AND b_text <> '' AND nbytes IS NULL) AS bad_bytes,
         (ts_text IS NOT NULL AND ts_text <> '' AND ts IS NULL) AS bad_timestamp
  FROM t)
"""

INGEST_CSV_LOGS_SQL = f"""
WITH {CSV_RECORDS_CTES_SQL}
SELECT file_name, line_no, "timestamp", source_ip, dest_ip, protocol, action, threat_label,
       bytes_transferred, user_agent, request_path, bad_bytes OR bad_timestamp AS bad_row
FROM records
"""

CSV_BAD_ROWS_SQL = f"""
WITH {CSV_RECORDS_CTES_SQL}
SELECT file_name, line_no, bad_bytes, bad_timestamp, line FROM records
WHERE bad_bytes OR bad_timestamp
"""

CSV_HEADER_PROFILE_SQL = f"""
WITH {CSV_RECORDS_CTES_SQL},
crlf AS (SELECT file_name, bool_or(ends_with(line, chr(13))) AS crlf FROM csv_lines GROUP BY 1),
counts AS (
  SELECT file_name, count(*) AS data_rows, count(*) FILTER (WHERE len(cells) < len(cols))
         AS short_rows
  FROM d GROUP BY 1)
SELECT h.file_name, h.has_bom, crlf.crlf, h.cols AS columns,
       list_sort(list_filter({_EVENT_NAMES_SQL}, lambda x: NOT list_contains(h.cols, x))) AS missing,
       list_filter(h.cols, lambda x: NOT list_contains({_EVENT_NAMES_SQL}, x)) AS extra,
       coalesce(counts.data_rows, 0) AS data_rows, coalesce(counts.short_rows, 0) AS short_rows
FROM h JOIN crlf USING (file_name) LEFT JOIN counts USING (file_name)
"""

# Events taken by the recorded runs of the windowed rules (t), and the watermark of each batch (w).
TAKEN_EVENTS_CTES_SQL = f"""
o AS (SELECT * FROM stream_offsets WHERE query_name IN ('brute-force-stream', 'volume-stream')),
top AS (SELECT query_name, run_id, max(batch_id) + 1 AS batch_id FROM o GROUP BY ALL),
r AS (
  SELECT query_name, run_id, batch_id, topic, "partition", start_offset, end_offset FROM o
  UNION ALL
  SELECT o.query_name, o.run_id, top.batch_id, topic, "partition", max(end_offset), 1000000000000
  FROM o JOIN top USING (query_name, run_id) GROUP BY ALL),
t AS (
  SELECT r.query_name, r.run_id, r.batch_id, d.* EXCLUDE (malformed),
         CASE r.query_name WHEN 'volume-stream' THEN 10 ELSE 60 END AS step
  FROM r JOIN ({DECODE_MESSAGES_SQL}) d
    ON d.topic = r.topic AND d."partition" = r."partition"
   AND d."offset" >= r.start_offset AND d."offset" < r.end_offset
  WHERE r.query_name = 'volume-stream' OR d.action = 'blocked'),
w AS (
  SELECT b.query_name, b.run_id, b.batch_id,
         date_trunc('millisecond', max(e."timestamp") - INTERVAL 30 SECOND) AS watermark
  FROM (SELECT DISTINCT query_name, run_id, batch_id FROM t) b
  JOIN (SELECT query_name, run_id, batch_id, max("timestamp") AS "timestamp" FROM t GROUP BY ALL) e
    ON e.query_name = b.query_name AND e.run_id = b.run_id AND e.batch_id <= b.batch_id - 2
  GROUP BY ALL)
"""

STREAM_LATE_ROWS_DETAIL_SQL = f"""
WITH {TAKEN_EVENTS_CTES_SQL}
SELECT * FROM (
  SELECT query_name, run_id, batch_id, topic, "partition", "offset",
         "timestamp" - to_microseconds(epoch_us("timestamp") % (step * 1000000))
           + to_seconds(step) AS window_end, watermark,
         "timestamp", source_ip, dest_ip, protocol, action, threat_label, bytes_transferred,
         user_agent, request_path
  FROM t JOIN w USING (query_name, run_id, batch_id))
WHERE window_end <= watermark
"""

LATE_ALERT_CORRECTION_SQL = f"""
WITH {TAKEN_EVENTS_CTES_SQL},
e AS (
  SELECT t.run_id, t.step, source_ip AS ip_source, "timestamp",
         "timestamp" - to_microseconds(epoch_us("timestamp") % (step * 1000000)) AS window_start,
         CASE step WHEN 10 THEN bytes_transferred ELSE 1 END AS figure,
         coalesce(window_start + to_seconds(step) <= watermark, false) AS late
  FROM t LEFT JOIN w USING (query_name, run_id, batch_id) WHERE "timestamp" IS NOT NULL),
g AS (
  SELECT run_id, step, ip_source, window_start, max("timestamp") AS last_seen,
         CAST(coalesce(sum(figure) FILTER (WHERE NOT late), 0) AS BIGINT) AS streamed_value,
         CAST(coalesce(sum(figure), 0) AS BIGINT) AS full_value,
         CASE step WHEN 10 THEN 10485760 ELSE 5 END AS threshold
  FROM e GROUP BY ALL)
SELECT run_id, ip_source, window_start, last_seen,
       CASE step WHEN 10 THEN 70 ELSE 80 END AS threat_score,
       CASE step WHEN 10 THEN 'data-exfiltration' ELSE 'brute-force' END AS attack_type,
       streamed_value, full_value, streamed_value < threshold AS missed
FROM g WHERE full_value >= threshold
"""

CONSOLIDATE_EVENT_HISTORY_SQL = f"""
WITH {CSV_RECORDS_CTES_SQL}, topic AS ({DECODE_MESSAGES_SQL}),
filled AS (SELECT "topic", "partition", "offset" FROM log_messages WHERE octet_length("value") > 0),
stages AS (
  SELECT 1 AS c, 0 AS t, 0 AS l, "timestamp", source_ip, dest_ip, protocol, action, threat_label, bytes_transferred,
         user_agent, request_path
  FROM records WHERE NOT (bad_bytes OR bad_timestamp)
  UNION ALL
  SELECT 0, 1, 0, "timestamp", source_ip, dest_ip, protocol, action, threat_label, bytes_transferred,
         user_agent, request_path
  FROM topic SEMI JOIN filled USING (topic, "partition", "offset") WHERE NOT malformed
  UNION ALL
  SELECT 0, 0, 1, "timestamp", source_ip, dest_ip, protocol, action, threat_label, bytes_transferred,
         user_agent, request_path
  FROM net_events)
SELECT "timestamp", coalesce(source_ip, '') AS source_ip, coalesce(dest_ip, '') AS dest_ip,
       coalesce(protocol, '') AS protocol, coalesce(action, '') AS action, coalesce(threat_label, '') AS threat_label,
       coalesce(bytes_transferred, 0) AS bytes_transferred, coalesce(user_agent, '') AS user_agent,
       coalesce(request_path, '') AS request_path, CAST(sum(c) AS BIGINT) AS csv_copies,
       CAST(sum(t) AS BIGINT) AS topic_copies, CAST(sum(l) AS BIGINT) AS landed_copies,
       CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM stages GROUP BY ALL
"""
