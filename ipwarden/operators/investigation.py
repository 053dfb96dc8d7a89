"""What an analyst asks after an alert: the rows behind it, and what the rules miss."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipwarden.functions.signatures import (
    ATTACK_STRINGS,
    REQUEST_PATH_STRINGS,
    USER_AGENT_STRINGS,
    ascii_lower,
    builtin_signature_flag,
    signature_predicate,
)
from ipwarden.functions.timeparse import floor_time
from ipwarden.operators import rules
from ipwarden.operators.catalog import SIGNATURE, indexed_hits, signature_index
from ipwarden.schemas import EVENT_FIELDS
from ipwarden.sources.tables import land

#: Shorter words are not proposed as signatures: the shortest built-in one has five characters.
LEAST_WORD = 5


def _found_signatures() -> Column:
    """The attack strings that the signature rule finds in a row, in byte order."""
    def found(text: str) -> Column:
        return F.when(signature_predicate(
            [text] if text in USER_AGENT_STRINGS else [],
            [text] if text in REQUEST_PATH_STRINGS else []), F.lit(text))

    return F.array_compact(F.array(*[found(s) for s in sorted(ATTACK_STRINGS)]))


def alert_evidence(events: DataFrame) -> DataFrame:
    """Every alert of the three rules with each log row behind it.

    Rows meet the windowed alerts by (source IP, window), so a busy IP is
    spread over its windows.
    """
    def behind(alerts: DataFrame, rows: DataFrame, seconds: int) -> DataFrame:
        alerts = alerts.select("attack_type", "window_start", "ip_source")
        rows = rows.where(F.col("timestamp").isNotNull()).withColumn(
            "row_window", floor_time(F.col("timestamp"), seconds))
        return rows.join(alerts, F.col("source_ip").eqNullSafe(F.col("ip_source"))
                         & (F.col("row_window") == F.col("window_start"))).select(
            "attack_type", "window_start", F.lit(None).cast("array<string>").alias("patterns"),
            *EVENT_FIELDS)

    matching = events.where(builtin_signature_flag()).select(
        F.lit(rules.SIGNATURE_ATTACK_TYPE).alias("attack_type"),
        F.lit(None).cast("timestamp").alias("window_start"),
        _found_signatures().alias("patterns"), *EVENT_FIELDS)
    return (
        behind(rules.brute_force(events), rules.blocked_events(events), 60)
        .unionByName(behind(rules.volume_anomaly(events), events, 10))
        .unionByName(matching)
    )


def _request_words() -> Column:
    """The distinct words of a request: runs of ASCII letters and digits, in lower case."""
    def words(column: str) -> Column:
        found = F.regexp_extract_all(ascii_lower(F.col(column)), F.lit("[a-z0-9]+"), F.lit(0))
        return F.coalesce(found, F.array().cast("array<string>"))

    return F.array_distinct(F.concat(words("user_agent"), words("request_path")))


def _missed_events(events: DataFrame) -> DataFrame:
    """Labelled events that no signature matches; ``malicious`` is 1 or 0."""
    return events.where(F.col("threat_label").isNotNull() & ~builtin_signature_flag()).select(
        (F.col("threat_label") == "malicious").cast("long").alias("malicious"),
        "timestamp", "user_agent", "request_path")


def signature_candidates(events: DataFrame) -> DataFrame:
    """Words of requests labelled malicious that no signature matches.

    ``lift`` tells how much more often a row with the word is malicious than
    any row; a word counts once per row.
    """
    missed = _missed_events(events)
    overall = missed.agg((F.sum("malicious") / F.count(F.lit(1))).alias("share"))
    share = F.col("malicious_rows") / F.col("all_rows")
    return (
        missed.select("malicious", F.explode(_request_words()).alias("word"))
        .groupBy("word")
        .agg(F.sum("malicious").alias("malicious_rows"), F.count(F.lit(1)).alias("all_rows"))
        .where(F.col("malicious_rows") > 0)
        .select("word", "malicious_rows", "all_rows", share.alias("malicious_share"),
                (share / overall.scalar()).alias("lift"))
    )


def signature_backtest(events: DataFrame, learned_before: dt.datetime) -> DataFrame:
    """How words of earlier malicious requests would do as signatures on later traffic.

    Every word of at least ``LEAST_WORD`` characters is sought anywhere in the later
    requests, whatever their label.  Equal requests are counted first and searched
    once, through the index for large signature catalogs.
    """
    missed = _missed_events(events)
    learned = land(
        missed.where((F.col("timestamp") < F.lit(learned_before)) & (F.col("malicious") == 1))
        .select(F.explode(_request_words()).alias("word")).where(F.length("word") >= LEAST_WORD)
        .groupBy("word").agg(F.count(F.lit(1)).alias("learned_rows")), "learned-words")
    none = F.lit(None)
    signatures = learned.select(F.struct(
        none, "word", F.lit("both"), F.lit(False), none, none).cast(SIGNATURE).alias("sig"))

    texts = ("user_agent", "request_path")
    later = missed.where(F.col("timestamp") >= F.lit(learned_before)).groupBy(
        *[ascii_lower(F.col(c)).alias(c) for c in texts]).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("malicious").alias("malicious"))
    found = indexed_hits(later.withColumns({f"folded_{c}": F.col(c) for c in texts}), signature_index(signatures))
    hits = found.groupBy(F.col("sig.pattern").alias("word")).agg(
        F.sum("rows").alias("hits"), F.sum("malicious").alias("malicious_hits"))
    return learned.join(hits, "word", "left").select(
        "word", "learned_rows", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("hits", "malicious_hits")],
        (F.col("malicious_hits") / F.col("hits")).alias("precision"))
