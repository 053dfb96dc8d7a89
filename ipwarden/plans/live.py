"""Streaming jobs: the detection queries on event and message streams.

``detect_threats`` is the job that stays up: its source, alert table and trigger
are arguments.  The others read a data folder as a stream, run to the end of the
available input and return what their sink holds.  Checkpoints let a restart
resume exactly where the last committed micro-batch ended.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipwarden.operators import alerts as alert_ops
from ipwarden.operators import lateness
from ipwarden.plans.alert_store import AlertStore, BucketedAlertLog
from ipwarden.plans.detection import ROLLING_VOLUME_SQL
from ipwarden.schemas import EVENT_FIELDS, EVENT_SCHEMA
from ipwarden.session import new_work_dir
from ipwarden.sources import csv_logs, messages
from ipwarden.streaming import runner
from ipwarden.streaming.rolling import live_rolling_volume
from ipwarden.streaming.sinks import LandingSink, checkpoint_run_id, read_landing
from ipwarden.streaming.sources import (
    event_folder_stream,
    event_stream,
    landed_alert_stream,
    message_file_stream,
)

LOG = logging.getLogger(__name__)
WINDOWED_COLUMNS = ["ip_source", "window_start", "window_end"]
FEED_COLUMNS = ["ip_source", "window_start", "last_seen", "threat_score", "attack_type"]


class AlertTableSink:
    """``foreachBatch`` writer that brings the alert table up to date with each micro-batch."""

    def __init__(self, store: AlertStore, query_name: str, run_id: str):
        self.store = store
        self.query_name = query_name
        self.run_id = run_id

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        alerts, rejected = self.store.apply_batch(batch, self.query_name, self.run_id, batch_id)
        LOG.info("[%s] %s alerts, %s of them rejected (batch %s)", self.query_name, alerts, rejected, batch_id)


def detect_threats(messages_: DataFrame, store: AlertStore, checkpoints: str, trigger: dict | None = None,
                   delay: str = runner.WATERMARK_DELAY) -> dict:
    """Run the three rules on a message stream until one of them stops.

    ``messages_`` is the topic (``kafka_stream``) or any stream with its ``value``
    column; ``trigger`` holds the arguments of Spark's ``trigger``, such as
    ``{"processingTime": "10 seconds"}``; without it the job ends with the input.
    Each rule is a named query with a checkpoint of its own, and its alerts are in
    the keyed table as each micro-batch ends.  Restarts lose and double nothing.
    Returns the progress of every micro-batch.
    """
    store.create_if_absent()
    spark = messages_.sparkSession
    results = runner.rule_results(messages.decoded_events(messages_), delay)
    queries = []
    for name, rows in results.items():
        checkpoint = f"{checkpoints.rstrip('/')}/{name}"
        sink = AlertTableSink(store, name, checkpoint_run_id(spark, checkpoint))
        queries.append(runner.start_query(rows, name, checkpoint, sink, trigger=trigger))
    ends = not trigger or bool(trigger.keys() & {"availableNow", "once"})
    return runner.await_all(queries, bounded=ends)


class FeedAndTableSink:
    """``foreachBatch`` writer: a rule's alerts to the landing folder and the alert table."""

    def __init__(self, landing: LandingSink, table: AlertTableSink):
        self.landing = landing
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.landing(batch, batch_id)
            self.table(batch.withColumn("alerting", F.lit(True)), batch_id)
        finally:
            batch.unpersist()


def _run_rules(spark: SparkSession, events: DataFrame, names: list[str], work: str,
               clock: str = "event", output_mode: str = "update"):
    feeds = runner.rule_feeds(events, clock=clock,
                              sliding=runner.SLIDING_VOLUME_QUERY in names)
    store = AlertStore(spark, f"{work}/store").create_if_absent()
    queries = []
    for name in names:
        checkpoint = f"{work}/checkpoints/{name}"
        run_id = checkpoint_run_id(spark, checkpoint)
        sink = FeedAndTableSink(LandingSink(f"{work}/alert_feed", name, run_id), AlertTableSink(store, name, run_id))
        queries.append(runner.start_query(feeds[name], name, checkpoint, sink, output_mode))
    progress = runner.await_all(queries)
    # per query and micro-batch: input rows and rows the watermark dropped as late
    runner.progress_rows(spark, progress).write.mode("overwrite").parquet(f"{work}/progress")
    return runner.read_feed(spark, f"{work}/alert_feed"), queries


def _windowed_result(final: DataFrame, metric: str) -> DataFrame:
    return final.select(
        *WINDOWED_COLUMNS, F.col("metric").alias(metric), "last_seen", "threat_score",
        "attack_type")


def stream_brute_force(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Brute-force rule as a watermarked, update-mode streaming query (last emission per window)."""
    work = work_dir or new_work_dir(spark, "stream-brute-force")
    feed, _ = _run_rules(spark, event_stream(spark, data_dir), [runner.BRUTE_FORCE_QUERY], work)
    return _windowed_result(runner.last_emissions(feed), "blocked_count")


def stream_volume(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Volume rule as a watermarked, update-mode streaming query (last emission per window)."""
    work = work_dir or new_work_dir(spark, "stream-volume")
    feed, _ = _run_rules(spark, event_stream(spark, data_dir), [runner.VOLUME_QUERY], work)
    return _windowed_result(runner.last_emissions(feed), "total_bytes")


def stream_sliding_volume(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Volume rule on ten-second windows sliding by one second, as a stream."""
    work = work_dir or new_work_dir(spark, "stream-sliding-volume")
    feed, _ = _run_rules(spark, event_stream(spark, data_dir), [runner.SLIDING_VOLUME_QUERY], work)
    return _windowed_result(runner.last_emissions(feed), "total_bytes")


#: The stored-events rule, up to the last watermark: 30 seconds before the newest event.
LIVE_ROLLING_VOLUME_SQL = f"""
SELECT * FROM ({ROLLING_VOLUME_SQL})
WHERE epoch_us(last_seen) <= (SELECT (epoch_us(max("timestamp")) // 1000 - 30000) * 1000 FROM net_events)
"""


def stream_rolling_volume(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Volume in any ten seconds as a stream: each event is judged when the watermark passes it."""
    work = work_dir or new_work_dir(spark, "stream-rolling-volume")
    alerts = live_rolling_volume(event_stream(spark, data_dir), runner.WATERMARK_DELAY)
    query = alerts.writeStream.queryName("rolling-volume-stream").outputMode("append").trigger(
        availableNow=True).option("checkpointLocation", f"{work}/checkpoint").format("parquet").start(f"{work}/alerts")
    runner.await_all([query])
    return spark.read.schema(alerts.schema).parquet(f"{work}/alerts")


def stream_signatures(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Signature rule as a stateless streaming query; nothing is ever dropped as late."""
    work = work_dir or new_work_dir(spark, "stream-signatures")
    feed, _ = _run_rules(spark, event_stream(spark, data_dir), [runner.SIGNATURE_QUERY], work)
    return feed.select(*alert_ops.ALERT_FIELDS)


def stream_all_alerts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The three rules as three concurrent queries on one event stream, one alert feed."""
    work = work_dir or new_work_dir(spark, "stream-all-alerts")
    names = [runner.BRUTE_FORCE_QUERY, runner.SIGNATURE_QUERY, runner.VOLUME_QUERY]
    feed, _ = _run_rules(spark, event_stream(spark, data_dir), names, work)
    return runner.last_emissions(feed).select(*FEED_COLUMNS)


def stream_brute_force_append(spark: SparkSession, data_dir: str,
                              work_dir: str | None = None) -> DataFrame:
    """Brute-force rule in append mode: each window alerts once, after the watermark closes it."""
    work = work_dir or new_work_dir(spark, "stream-brute-force-append")
    feed, _ = _run_rules(spark, event_stream(spark, data_dir), [runner.BRUTE_FORCE_QUERY], work,
                         output_mode="append")
    return _windowed_result(feed, "blocked_count")


def late_rows_report(spark: SparkSession, events: DataFrame, work: str) -> DataFrame:
    """Every event of a stream that a windowed rule drops as late, with the watermark in force.

    The stream's micro-batches are landed with their ids, and each event's
    window is compared with the watermark that the earlier batches had set.
    """
    checkpoint = f"{work}/checkpoints/events"
    query = (events.writeStream.queryName("late-events-stream")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(LandingSink(f"{work}/events", "events", checkpoint_run_id(spark, checkpoint)))
             .trigger(availableNow=True).start())
    runner.await_all([query])
    rules = F.array(F.lit(runner.BRUTE_FORCE_QUERY), F.lit(runner.VOLUME_QUERY))
    reads = read_landing(spark, f"{work}/events", EVENT_SCHEMA).withColumn("query_name", F.explode(rules))
    return lateness.dropped_events(
        lateness.taken_events(reads, runner.BRUTE_FORCE_QUERY, runner.VOLUME_QUERY)
    ).select("query_name", "batch_id", "window_end", "watermark", *EVENT_FIELDS)


def _decoded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decoded_events(message_file_stream(spark, data_dir))


def detect_threats_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The detection job on the message topic.

    The topic is decoded once, with a fixed nine-field schema, into a landed
    event table (see ``stream_decode_messages``); the three rules then run as
    named, checkpointed, update-mode queries over that table, so JSON is
    parsed once however many rules read it.  Each micro-batch's alerts go to
    the keyed alert table (created if absent); the rows each rule dropped as
    late are recorded per micro-batch in the ``progress`` table.
    """
    work = work_dir or new_work_dir(spark, "detect-threats-stream")
    decoded_root = _land_decoded(spark, data_dir, f"{work}/decoded")
    events = event_folder_stream(spark, f"{decoded_root}/events")
    names = [runner.BRUTE_FORCE_QUERY, runner.SIGNATURE_QUERY, runner.VOLUME_QUERY]
    feed, queries = _run_rules(spark, events, names, work)
    return runner.last_emissions(feed).select(*FEED_COLUMNS)


def stream_processing_time_alerts(spark: SparkSession, data_dir: str,
                                  work_dir: str | None = None) -> DataFrame:
    """The rules stamped the original way: windowed alerts carry the wall-clock
    time of the micro-batch that emitted them (signatures keep event time)."""
    work = work_dir or new_work_dir(spark, "stream-processing-time")
    names = [runner.BRUTE_FORCE_QUERY, runner.SIGNATURE_QUERY, runner.VOLUME_QUERY]
    feed, _ = _run_rules(spark, _decoded_stream(spark, data_dir), names, work, clock="processing")
    return feed.select("query_name", "batch_id", *FEED_COLUMNS)


class DecodedLanding:
    """``foreachBatch`` writer: decoded events of a batch to the landed event
    table and its malformed records to the quarantine table, each batch in
    its own folder so a replayed batch replaces its output.

    A first run takes the whole topic as one batch, so no batch is held in memory:
    the reason and raw text of malformed records land with the events, and the
    quarantine table is filled from there.
    """

    def __init__(self, root: str, run_id: str):
        self.root = root
        self.run_id = run_id

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        folder = f"run_id={self.run_id}/batch_id={batch_id}"
        reason = messages.quarantine_reason()
        landed = messages.parse_values(batch, keep=messages.POSITION).select(
            *messages.POSITION, *[F.col(f"_event.{f}").alias(f) for f in EVENT_FIELDS],
            messages.malformed_flag().alias("malformed"), reason.alias("reason"),
            F.when(reason.isNotNull(), F.col("value").cast("string")).alias("raw"))
        landed.write.mode("overwrite").parquet(f"{self.root}/events/{folder}")
        bad = batch.sparkSession.read.schema(landed.schema).parquet(f"{self.root}/events/{folder}").where(
            F.col("reason").isNotNull())
        bad.select(*messages.POSITION, "reason", "raw").write.mode("overwrite").parquet(
            f"{self.root}/quarantine/{folder}")


def _land_decoded(spark: SparkSession, data_dir: str, work: str) -> str:
    checkpoint = f"{work}/checkpoints/decode"
    q = (message_file_stream(spark, data_dir).writeStream.queryName("decode-stream")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(DecodedLanding(work, checkpoint_run_id(spark, checkpoint)))
         .trigger(availableNow=True).start())
    runner.await_all([q])
    return work


def stream_decode_messages(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Continuously decode the topic into a landed event table (one parse shared by all rules)."""
    work = _land_decoded(spark, data_dir, work_dir or new_work_dir(spark, "stream-decode"))
    return spark.read.parquet(f"{work}/events").select(
        *messages.POSITION, *EVENT_FIELDS, "malformed")


class DigestLanding:
    """``foreachBatch`` writer: decoded messages with a digest that all copies of one share.

    NULL and empty values are never copies and get no digest.  Each batch
    writes its own folder, so a replayed batch replaces its rows.
    """

    def __init__(self, root: str, run_id: str):
        self.root = root
        self.run_id = run_id

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        digest = F.when(F.length("value") > 0, F.sha2(F.concat_ws(
            "\u0000", F.col("topic"), F.coalesce(F.hex("key"), F.lit("<null>")), F.hex("value")), 256))
        messages.decode_messages(
            batch.withColumn("digest", digest), keep=(*messages.POSITION, "digest")
        ).write.mode("overwrite").parquet(f"{self.root}/events/run_id={self.run_id}/batch_id={batch_id}")


def first_copies(landed: DataFrame) -> DataFrame:
    """Landed messages without re-sent copies.

    The copy with the smallest (partition, offset) stays, whichever batch brought it.
    """
    copies = landed.where(F.col("digest").isNotNull())
    first = copies.groupBy("digest").agg(F.min(F.struct("partition", "offset")).alias("first"))
    kept = copies.join(first.select("digest", "first.*"), ["digest", "partition", "offset"], "left_semi")
    return kept.unionByName(landed.where(F.col("digest").isNull()))


def stream_dedup_messages(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Decode the topic as a stream, dropping re-sent copies of a message."""
    work = work_dir or new_work_dir(spark, "stream-dedup")
    checkpoint = f"{work}/checkpoints/dedup"
    q = (message_file_stream(spark, data_dir).writeStream.queryName("dedup-stream")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(DigestLanding(work, checkpoint_run_id(spark, checkpoint)))
         .trigger(availableNow=True).start())
    runner.await_all([q])
    return first_copies(spark.read.parquet(f"{work}/events")).select(
        *messages.POSITION, *EVENT_FIELDS, "malformed")


class CsvFileLanding:
    """``foreachBatch`` writer: parse the CSV files of a batch into the typed
    event table, bad rows to the quarantine table."""

    def __init__(self, root: str, run_id: str):
        self.root = root
        self.run_id = run_id

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines = csv_logs.number_lines(batch).persist()
        parsed = csv_logs.records(lines, keep_line=True).persist()
        try:
            folder = f"run_id={self.run_id}/batch_id={batch_id}"
            parsed.select("file_name", "line_no", *EVENT_FIELDS, "bad_row").write.mode(
                "overwrite").parquet(f"{self.root}/events/{folder}")
            parsed.where(F.col("bad_row")).select(
                "file_name", "line_no", "bad_bytes", "bad_timestamp", "line").write.mode(
                "overwrite").parquet(f"{self.root}/quarantine/{folder}")
        finally:
            parsed.unpersist()
            lines.unpersist()


def ingest_csv_folder(spark: SparkSession, landing_dir: str, work_dir: str,
                      max_files_per_batch: int | None = None) -> DataFrame:
    """Ingest CSV exports as they land in ``landing_dir`` (each file once).

    The file source's checkpoint records every file taken, so a restart never
    ingests a file twice; ``file_name`` is the path below the landing folder.
    Files are read line by line (only ``\\n`` ends a line, as in the line
    table), so a large export is split over many tasks; lines are numbered
    per file from their split and position (``csv_logs.number_lines``).
    ``max_files_per_batch`` bounds the files of one micro-batch.
    """
    checkpoint = f"{work_dir}/checkpoints/csv"
    root = landing_dir.rstrip("/")
    reader = spark.readStream.format("text").option("lineSep", "\n").option(
        "recursiveFileLookup", "true")
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    stream = (
        reader.load(root)
        .select(F.regexp_extract(F.col("_metadata.file_path"), r"^.*?" + root.replace(".", r"\.")
                                 + r"/(.*)$", 1).alias("file_name"),
                F.col("_metadata.file_block_start").alias("split_start"), "value")
    )
    q = (stream.writeStream.queryName("csv-ingest-stream")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(CsvFileLanding(work_dir, checkpoint_run_id(spark, checkpoint)))
         .trigger(availableNow=True).start())
    runner.await_all([q])
    return spark.read.parquet(f"{work_dir}/events").select("file_name", "line_no", *EVENT_FIELDS, "bad_row")


class SummaryRefresh:
    """``foreachBatch`` writer: divert unusable alerts to the rejects table, log
    the rest bucketed by IP, and refresh the summary rows of the IPs the batch
    touched from those IPs' stored alerts only."""

    def __init__(self, store: AlertStore, log: BucketedAlertLog, run_id: str):
        self.store = store
        self.log = log
        self.run_id = run_id

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.store.write_rejects(batch)
            self.log.write_batch(batch, f"{self.run_id}-{batch_id}")
            touched = alert_ops.accepted_alerts(batch).select("ip_source").distinct()
            fresh = alert_ops.ip_summary(self.log.rows_for(touched))
            kept = self.store.summary().join(touched, "ip_source", "left_anti")
            self.store.publish_summary(kept.unionByName(fresh))
        finally:
            batch.unpersist()


def summarise_alert_stream(spark: SparkSession, landing_dir: str, work_dir: str) -> DataFrame:
    """Keep the per-IP summary current as alert batch folders land."""
    store = AlertStore(spark, f"{work_dir}/store")
    log = BucketedAlertLog(spark, f"{work_dir}/store/alert_log")
    checkpoint = f"{work_dir}/checkpoints/summary"
    q = (landed_alert_stream(spark, landing_dir).writeStream.queryName("summary-stream")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(SummaryRefresh(store, log, checkpoint_run_id(spark, checkpoint)))
         .trigger(availableNow=True).start())
    runner.await_all([q])
    return store.summary()

