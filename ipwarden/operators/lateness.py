"""Events that the windowed streaming rules drop because they arrive too late.

A rule drops an event when its window had ended by the watermark in force: the
greatest event time taken up to two micro-batches earlier, less the delay.
Events without a time, and events of a run's first two batches, are never late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipwarden.functions.timeparse import floor_time, truncate_to_millis
from ipwarden.operators import rules

BATCH = ("query_name", "run_id", "batch_id")
#: Offsets per block: batches and messages meet in blocks, then by exact range.
OFFSET_BLOCK = 4096


def batch_reads(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Each message once per micro-batch that reads it, after the offset log.

    What lies beyond a partition's logged offsets forms one more batch of the run.
    """
    run = ["query_name", "run_id"]
    tail = (
        offsets.groupBy(*run, "topic", "partition").agg(F.max("end_offset").alias("start_offset"))
        .join(offsets.groupBy(*run).agg((F.max("batch_id") + 1).alias("batch_id")), run)
        .join(messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset")),
              ["topic", "partition"])
    )
    columns = [*BATCH, "topic", "partition", "start_offset", "end_offset"]
    ranges = offsets.select(*columns).unionByName(tail.select(*columns)).where(
        F.col("start_offset") < F.col("end_offset"))

    def block(offset: Column) -> Column:
        return F.floor(offset / OFFSET_BLOCK)

    ranges = ranges.withColumn(
        "block", F.explode(F.sequence(block(F.col("start_offset")), block(F.col("end_offset") - 1))))
    return (
        messages.withColumn("block", block(F.col("offset")))
        .join(ranges, ["topic", "partition", "block"])
        .where((F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset")))
        .drop("block", "start_offset", "end_offset")
    )


def taken_events(reads: DataFrame, brute_force: str, volume: str) -> DataFrame:
    """The events that the two windowed rules take, with the end of their window.

    ``brute_force`` and ``volume`` are the names of the rules' queries.
    """
    def window_end(seconds: int) -> Column:
        return floor_time(F.col("timestamp"), seconds) + F.expr(f"INTERVAL {seconds} SECONDS")

    blocked = (F.col("query_name") == brute_force) & (F.col("action") == "blocked")
    any_event = F.col("query_name") == volume
    return reads.where(blocked | any_event).withColumn(
        "window_end", F.when(any_event, window_end(10)).otherwise(window_end(60)))


def judged_events(taken: DataFrame, delay_seconds: int = 30) -> DataFrame:
    """The taken events with the ``watermark`` in force and whether they came too ``late``.

    Watermarks are one small row per micro-batch, made by a partial aggregate, so they
    go to the events, which stay where they are.
    """
    earlier = Window.partitionBy("query_name", "run_id").orderBy("batch_id").rangeBetween(
        Window.unboundedPreceding, -2)
    watermarks = taken.groupBy(*BATCH).agg(F.max("timestamp").alias("latest")).select(
        *BATCH, truncate_to_millis(F.max("latest").over(earlier)
                                   - F.expr(f"INTERVAL {delay_seconds} SECONDS")).alias("watermark"))
    late = F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False))
    return taken.join(F.broadcast(watermarks), list(BATCH)).withColumn("late", late)


def dropped_events(taken: DataFrame, delay_seconds: int = 30) -> DataFrame:
    """The taken events that came too late, with the ``watermark`` in force."""
    return judged_events(taken, delay_seconds).where("late").drop("late")


def corrected_alerts(taken: DataFrame, brute_force: str, volume: str, delay_seconds: int = 30) -> DataFrame:
    """Windowed alerts of each run with late events counted in.

    ``streamed_value`` is the figure without the late events, on which the live
    rule decided; ``missed`` says that it stayed below the limit.
    """
    is_volume = F.col("query_name") == volume
    figure = F.when(is_volume, F.col("bytes_transferred")).otherwise(F.lit(1).cast("long"))
    windows = judged_events(taken.where("timestamp is not null"), delay_seconds).groupBy(
        "query_name", "run_id", F.col("source_ip").alias("ip_source"), "window_end").agg(
        F.max("timestamp").alias("last_seen"),
        F.coalesce(F.sum(F.when(~F.col("late"), figure)), F.lit(0)).alias("streamed_value"),
        F.coalesce(F.sum(figure), F.lit(0)).alias("full_value"))

    def by_rule(of_volume, of_brute_force) -> Column:
        return F.when(is_volume, F.lit(of_volume)).otherwise(F.lit(of_brute_force))

    limit = by_rule(rules.VOLUME_LIMIT, rules.BRUTE_FORCE_LIMIT)
    return windows.where(F.col("full_value") >= limit).select(
        "query_name", "run_id", "ip_source",
        (F.col("window_end") - F.make_dt_interval(secs=by_rule(10, 60))).alias("window_start"), "last_seen",
        by_rule(rules.VOLUME_SCORE, rules.BRUTE_FORCE_SCORE).cast("int").alias("threat_score"),
        by_rule(rules.VOLUME_TYPE, rules.BRUTE_FORCE_TYPE).alias("attack_type"),
        "streamed_value", "full_value", (F.col("streamed_value") < limit).alias("missed"))
