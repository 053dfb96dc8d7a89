"""Joins by time: what happened next, or how often before, per key.

A busy key is split over time buckets.  Within a bucket a running aggregate over
time answers each probe; what lies in other buckets comes from one small row per
key and bucket.  Only events of the probes' own keys are looked at.  Events at
exactly a probe's time count neither as before nor as after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def _running(probes: DataFrame, events: DataFrame, keys: list[str], at: str, time: str,
             bucket_seconds: int, value: Column, total, direction: int) -> DataFrame:
    """Each probe with ``_near`` and ``_far``: ``total`` of ``value`` over the events on one
    side of it (``direction`` 1: before, -1: after), in its own bucket and in others."""
    bucket_us = bucket_seconds * 1_000_000

    def placed(rows: DataFrame, t: str) -> DataFrame:
        us = F.unix_micros(F.col(t))
        return rows.withColumns({"_t": us * direction, "_bucket": F.floor(us / bucket_us) * direction})

    mine = placed(events.join(probes.select(*keys).distinct(), keys, "left_semi").where(F.col(time).isNotNull()), time)
    mine = mine.select(*keys, "_t", "_bucket", value.alias("_value"))
    asked = placed(probes, at).withColumn("_value", F.lit(None).cast("long"))
    upto = (Window.unboundedPreceding, -1)
    near = total("_value").over(Window.partitionBy(*keys, "_bucket").orderBy("_t").rangeBetween(*upto))
    answered = asked.withColumn("_probe", F.lit(True)).unionByName(mine, allowMissingColumns=True).withColumn(
        "_near", near).where("_probe")
    # buckets with a probe but no event of their own also need what lies beyond them
    buckets = mine.unionByName(asked.select(*mine.columns)).groupBy(*keys, "_bucket").agg(total("_value").alias("_sum"))
    far = total("_sum").over(Window.partitionBy(*keys).orderBy("_bucket").rangeBetween(*upto))
    return answered.join(buckets.select(*keys, "_bucket", far.alias("_far")), [*keys, "_bucket"])


def next_event(probes: DataFrame, events: DataFrame, keys: list[str], at: str, time: str, name: str,
               bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``probes`` with ``name``: the earliest ``time`` of an event with equal keys after ``at``, or NULL.

    Keys and ``at`` must not be NULL.
    """
    rows = _running(probes, events, keys, at, time, bucket_seconds, F.unix_micros(F.col(time)), F.min, -1)
    return rows.select(*probes.columns, F.timestamp_micros(F.coalesce("_near", "_far")).alias(name))


def events_before(probes: DataFrame, events: DataFrame, keys: list[str], at: str, time: str, name: str,
                  bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``probes`` with ``name``: how many events with equal keys lie before ``at``.

    Keys and ``at`` must not be NULL.
    """
    rows = _running(probes, events, keys, at, time, bucket_seconds, F.lit(1).cast("long"), F.sum, 1)
    return rows.select(*probes.columns, (F.coalesce("_near", F.lit(0)) + F.coalesce("_far", F.lit(0))).alias(name))
