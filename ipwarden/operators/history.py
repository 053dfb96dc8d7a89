"""One event history from several stages of ingestion, and what could not be read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipwarden.functions.timeparse import utc_date
from ipwarden.schemas import EVENT_FIELDS, TEXT_FIELDS
from ipwarden.sources import csv_logs, messages


def merged_events(stages: dict[str, DataFrame]) -> DataFrame:
    """Each event once, with its number of records at every stage and its UTC date.

    Records are one event when all nine fields are equal.  NULL text counts as empty
    and a NULL byte count as 0, the values that the producer fills in.
    """
    filled = {f: F.coalesce(f, F.lit("")) for f in TEXT_FIELDS}
    filled["bytes_transferred"] = F.coalesce("bytes_transferred", F.lit(0))
    rows = [events.select(*[filled.get(f, F.col(f)).alias(f) for f in EVENT_FIELDS], F.lit(stage).alias("stage"))
            for stage, events in stages.items()]
    return reduce(DataFrame.unionByName, rows).groupBy(*EVENT_FIELDS).agg(
        *[F.count_if(F.col("stage") == stage).alias(f"{stage}_copies") for stage in stages]).withColumn(
        "event_date", utc_date(F.col("timestamp")))


def unreadable_records(lines: DataFrame, sent: DataFrame) -> DataFrame:
    """CSV lines and messages without a clean event: where they stand, why, and their text."""
    bad_lines = csv_logs.bad_rows(lines).select(
        F.lit("csv").alias("stage"), F.col("file_name").alias("origin"), F.lit(None).cast("int").alias("partition"),
        F.col("line_no").alias("position"), F.lit("bad_field").alias("reason"), F.col("line").alias("raw"))
    return bad_lines.unionByName(messages.malformed_messages(sent).select(
        F.lit("topic").alias("stage"), F.col("topic").alias("origin"), "partition",
        F.col("offset").alias("position"), "reason", "raw"))
