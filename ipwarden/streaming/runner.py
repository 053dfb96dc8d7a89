"""Starting, supervising and reading back the detection streams.

Each rule runs as its own named streaming query with its own checkpoint, so
each keeps its own offsets, watermark and state, and a restart from the
checkpoint resumes without loss.  Rules share one alert feed folder (see
``ipwarden.streaming.sinks``).  ``await_all`` ends the job and surfaces the
error as soon as any query fails.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ipwarden.operators import rules
from ipwarden.streaming.sinks import read_landing

WATERMARK_DELAY = "30 seconds"
BRUTE_FORCE_QUERY = "brute-force-stream"
SIGNATURE_QUERY = "signature-stream"
VOLUME_QUERY = "volume-stream"
SLIDING_VOLUME_QUERY = "sliding-volume-stream"

# One alert feed for every rule: windowed rules fill the window and metric.
FEED_SCHEMA = T.StructType([
    T.StructField("ip_source", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("metric", T.LongType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("threat_score", T.IntegerType()),
    T.StructField("attack_type", T.StringType()),
])


def to_feed(alerts: DataFrame, metric: str | None = None) -> DataFrame:
    """Shape a rule's output as alert feed rows."""
    def col_or_null(name, dtype):
        return F.col(name) if name and name in alerts.columns else F.lit(None).cast(dtype)
    return alerts.select(
        "ip_source",
        col_or_null("window_start", "timestamp").alias("window_start"),
        col_or_null("window_end", "timestamp").alias("window_end"),
        col_or_null(metric, "bigint").cast("bigint").alias("metric"),
        "last_seen", "threat_score", "attack_type",
    )


def rule_feeds(events: DataFrame, delay: str = WATERMARK_DELAY, clock: str = "event",
               sliding: bool = False) -> dict[str, DataFrame]:
    """The detection rules on an event stream, keyed by query name."""
    timed = events.withWatermark("timestamp", delay)
    feeds = {
        BRUTE_FORCE_QUERY: to_feed(rules.brute_force(timed, clock=clock), "blocked_count"),
        SIGNATURE_QUERY: to_feed(rules.attack_signatures(events)),
        VOLUME_QUERY: to_feed(rules.volume_anomaly(timed, clock=clock), "total_bytes"),
    }
    if sliding:
        totals = rules.windowed_totals(timed, rules.VOLUME_WINDOW, "total_bytes",
                                       value="bytes_transferred", slide="1 second")
        feeds[SLIDING_VOLUME_QUERY] = to_feed(
            rules.threshold_alerts(totals, "total_bytes", rules.VOLUME_LIMIT, rules.VOLUME_SCORE,
                                   rules.VOLUME_TYPE, clock=clock), "total_bytes")
    return feeds


def rule_results(events: DataFrame, delay: str = WATERMARK_DELAY) -> dict[str, DataFrame]:
    """What the rules say of an event stream, keyed by query name.

    Besides alerts, these are the changed windows below the volume limit
    (``alerting`` is false): negative byte counts can pull a window that alerted
    back under it.  Counts of blocked rows never fall.
    """
    timed = events.withWatermark("timestamp", delay)
    totals = rules.windowed_totals(timed, rules.VOLUME_WINDOW, "total_bytes", value="bytes_transferred")
    columns = ["ip_source", "window_start", "last_seen", "threat_score", "attack_type"]
    return {
        BRUTE_FORCE_QUERY: rules.brute_force(timed).select(*columns, F.lit(True).alias("alerting")),
        SIGNATURE_QUERY: rules.combine_alerts(rules.attack_signatures(events)).withColumn("alerting", F.lit(True)),
        VOLUME_QUERY: totals.select(
            F.col("source_ip").alias("ip_source"), "window_start", "last_seen",
            F.lit(rules.VOLUME_SCORE).cast("int").alias("threat_score"), F.lit(rules.VOLUME_TYPE).alias("attack_type"),
            F.coalesce(F.col("total_bytes") >= rules.VOLUME_LIMIT, F.lit(False)).alias("alerting")),
    }


def start_query(df: DataFrame, name: str, checkpoint: str, sink: Callable[[DataFrame, int], None],
                output_mode: str = "update", trigger: dict | None = None) -> StreamingQuery:
    """Start one named, checkpointed query that hands its micro-batches to ``sink``.

    ``trigger`` holds the arguments of Spark's ``trigger``; by default the query
    ends with the input that is there.
    """
    return (
        df.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def await_all(queries: list[StreamingQuery], poll_seconds: int = 2, bounded: bool = True) -> dict:
    """Block until every query has stopped; stop the rest and raise on the first failure.

    With ``bounded`` input each query ends by itself.  Else all belong together,
    and one that stops, with or without an error, stops the others.

    Returns the progress of each micro-batch by (query name, batch id).  A query
    itself only remembers its latest batches, so they are noted while waiting.

    Waits on these queries only: the session-wide ``awaitAnyTermination``
    would also re-raise the failure of an unrelated earlier query.
    """
    progress: dict = {}
    try:
        while True:
            failed = [q for q in queries if q.exception() is not None]
            if failed:
                raise failed[0].exception()
            active = [q for q in queries if q.isActive]
            progress.update({(q.name, int(p["batchId"])): p for q in queries for p in q.recentProgress})
            if not active:
                return progress
            if not bounded and len(active) < len(queries):
                for q in active:
                    q.stop()
                continue
            active[0].awaitTermination(poll_seconds)
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def last_emissions(landed: DataFrame) -> DataFrame:
    """Keep the final emission of each windowed alert; stateless rows stay as they are.

    A window may alert in several micro-batches; its last one carries the
    final count.  Picked with ``max_by`` in a hash aggregate per
    (query, run, IP, window), so no sort is needed.
    """
    windowed = landed.where(F.col("window_start").isNotNull())
    rows = landed.where(F.col("window_start").isNull())
    cols = [c for c in FEED_SCHEMA.fieldNames() if c not in ("ip_source", "window_start")]
    latest = windowed.groupBy("query_name", "run_id", "ip_source", "window_start").agg(
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("last"))
    latest = latest.select("query_name", "run_id", "ip_source", "window_start", "last.*")
    return latest.unionByName(rows.drop("batch_id"))


def progress_rows(spark: SparkSession, progress: dict) -> DataFrame:
    """Per query and micro-batch: input rows, partial window counts dropped as late, watermark.

    ``progress`` is what ``await_all`` returned.
    """
    out = []
    for (name, batch_id), p in progress.items():
        dropped = sum(int(op.get("numRowsDroppedByWatermark", 0) or 0)
                      for op in (p.get("stateOperators") or []))
        out.append((name, batch_id, int(p.get("numInputRows", 0) or 0), dropped,
                    (p.get("eventTime") or {}).get("watermark")))
    return spark.createDataFrame(
        out, "query_name string, batch_id bigint, input_rows bigint, "
             "rows_dropped_by_watermark bigint, watermark string")


def read_feed(spark: SparkSession, landing_root: str) -> DataFrame:
    return read_landing(spark, landing_root, FEED_SCHEMA)
