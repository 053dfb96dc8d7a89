"""Arrival-order checks on the message log: lateness, clock skew, restart plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LATENESS_SECONDS = 30
CLOCK_SKEW_SECONDS = 86_400


def late_messages(decoded: DataFrame, lateness_seconds: int = LATENESS_SECONDS,
                  block_size: int = 20_000) -> DataFrame:
    """Messages more than ``lateness`` behind the latest event time seen earlier
    in their partition.

    ``max_before`` is the greatest non-NULL event time at lower offsets of the
    same (topic, partition).  A single broker partition can be very large, so
    the running maximum is computed in two levels: offsets are cut into blocks
    of ``block_size``; each block's maximum is aggregated, a prefix maximum
    over the (few) block rows gives the maximum before each block, and a
    window within each block finishes the job.  Tasks therefore hold one block,
    never a whole partition.
    """
    rows = decoded.select(
        "topic", "partition", "offset", F.col("timestamp").alias("event_time"),
        F.floor(F.col("offset") / F.lit(block_size)).cast("long").alias("block"),
    )
    part = ["topic", "partition"]
    block_max = rows.groupBy(*part, "block").agg(F.max("event_time").alias("block_max"))
    before_block = block_max.select(
        *part, "block",
        F.max("block_max").over(
            Window.partitionBy(*part).orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)).alias("prior_max"),
    )
    within = rows.withColumn(
        "in_block_max",
        F.max("event_time").over(
            Window.partitionBy(*part, "block").orderBy("offset")
            .rowsBetween(Window.unboundedPreceding, -1)),
    )
    joined = within.join(before_block, [*part, "block"])
    max_before = F.greatest("prior_max", "in_block_max")
    late = joined.select(
        *part, "offset", "event_time", max_before.alias("max_before"),
    ).where(
        F.col("event_time").isNotNull() & F.col("max_before").isNotNull()
        & (F.col("event_time") < F.col("max_before") - F.expr(f"INTERVAL {lateness_seconds} SECONDS"))
    )
    return late.withColumn(
        "lag_us", F.unix_micros("max_before") - F.unix_micros("event_time"))


def event_time_outliers(decoded: DataFrame, skew_seconds: int = CLOCK_SKEW_SECONDS) -> DataFrame:
    """Messages whose event time is more than ``skew`` away from the append time."""
    gap = F.unix_micros("event_time") - F.unix_micros("append_time")
    limit = skew_seconds * 1_000_000
    return (
        decoded.select("topic", "partition", "offset",
                       F.col("timestamp").alias("event_time"), "append_time")
        .where(F.col("event_time").isNotNull() & F.col("append_time").isNotNull())
        .withColumn("gap_us", gap)
        .where(F.abs(F.col("gap_us")) > F.lit(limit))
        .select("topic", "partition", "offset", "event_time", "append_time",
                F.when(F.col("gap_us") > 0, F.lit("ahead")).otherwise(F.lit("behind")).alias("kind"),
                "gap_us")
    )


def restart_plan(offsets: DataFrame) -> DataFrame:
    """Where each stopped query resumes, per (query, topic, partition) it has seen.

    Uses the query's latest run.  ``committed_end`` is the end of its committed
    batches; when the run's highest batch was planned but never committed, its
    planned range ``[replay_start, replay_end)`` is read again exactly, under
    the same batch id.
    """
    latest_run = offsets.groupBy("query_name").agg(
        F.max_by("run_id", "planned_at").alias("run_id"))
    run = offsets.join(latest_run, ["query_name", "run_id"])
    top = run.groupBy("query_name").agg(F.max("batch_id").alias("top_batch"))
    run = run.join(top, "query_name")
    per_part = run.groupBy("query_name", "topic", "partition").agg(
        F.max(F.when(F.col("committed_at").isNotNull(), F.col("end_offset"))).alias("committed_end"),
        F.max(F.when((F.col("batch_id") == F.col("top_batch")) & F.col("committed_at").isNull(),
                     F.struct("start_offset", "end_offset", "batch_id"))).alias("pending"),
    )
    return per_part.select(
        "query_name", "topic", "partition",
        F.coalesce("committed_end", F.col("pending.start_offset"), F.lit(0).cast("long"))
        .alias("committed_end"),
        F.col("pending.start_offset").alias("replay_start"),
        F.col("pending.end_offset").alias("replay_end"),
        F.col("pending.batch_id").alias("replay_batch"),
    )


def resume_reads(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Every (query, partition, offset) a restarted query reads, and why.

    'replayed' rows re-run the uncommitted batch with its id; 'new' rows
    continue from the end of the committed (or replayed) range to the end of
    the partition.  Every partition of a query's topic is read; one the run
    never saw starts at offset 0.
    """
    plan = restart_plan(offsets)
    query_topics = offsets.select("query_name", "topic").distinct()
    partitions = messages.select("topic", "partition").distinct()
    targets = query_topics.join(partitions, "topic")
    full_plan = targets.join(plan, ["query_name", "topic", "partition"], "left")
    reads = messages.select("topic", "partition", "offset").join(full_plan, ["topic", "partition"])
    start = F.coalesce("replay_end", "committed_end", F.lit(0).cast("long"))
    replayed = (F.col("replay_start").isNotNull() & (F.col("offset") >= F.col("replay_start"))
                & (F.col("offset") < F.col("replay_end")))
    return (
        reads.withColumn(
            "kind",
            F.when(replayed, F.lit("replayed")).when(F.col("offset") >= start, F.lit("new")))
        .where(F.col("kind").isNotNull())
        .select("query_name", "partition", "offset", "kind",
                F.when(F.col("kind") == "replayed", F.col("replay_batch")).alias("batch_id"))
    )
