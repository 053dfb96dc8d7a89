"""Attack campaigns: source IPs linked by shared attack user agents or paths.

Source IPs with signature hits are nodes.  Each attack user agent and attack
request path (the exact text) links every IP that used it to the first one that
did, so a text shared by many IPs gives one link for each of them.  Campaigns are
the connected components, named by their smallest IP.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipwarden.functions.signatures import (
    REQUEST_PATH_STRINGS,
    USER_AGENT_STRINGS,
    contains_any,
    signature_predicate,
)
from ipwarden.functions.timeparse import utc_date
from ipwarden.operators.components import components
from ipwarden.sources.tables import land


def attack_links(events: DataFrame, day: Column | None = None) -> DataFrame:
    """(day, a, b): IP ``a`` used an attack text of IP ``b`` on that day for the first time.

    An IP is linked to itself where it was the first.  Without ``day``, all happens on one.
    """
    matches = events.where(signature_predicate() & (F.col("source_ip") != "")).withColumn(
        "day", F.lit(0) if day is None else day)
    by_agent = matches.where(contains_any(F.col("user_agent"), USER_AGENT_STRINGS)).select(
        "day", "source_ip", F.concat(F.lit("u:"), F.col("user_agent")).alias("token"))
    by_path = matches.where(contains_any(F.col("request_path"), REQUEST_PATH_STRINGS)).select(
        "day", "source_ip", F.concat(F.lit("p:"), F.col("request_path")).alias("token"))
    uses = by_agent.unionByName(by_path).groupBy("source_ip", "token").agg(F.min("day").alias("day"))
    first = uses.groupBy("token").agg(F.min(F.struct("day", "source_ip")).alias("first"))
    return uses.join(first, "token").select(
        "day", F.col("source_ip").alias("a"), F.col("first.source_ip").alias("b")).distinct()


def _labelled(links: DataFrame) -> DataFrame:
    """(source_ip, label): each linked IP with the smallest one that it can reach."""
    links = land(links, "attack-links")
    return links.select(F.col("a").alias("source_ip")).distinct().join(
        components(links.select("a", "b")), F.col("source_ip") == F.col("node"), "left").select(
        "source_ip", F.coalesce("component", "source_ip").alias("label"))


def connected_components(uses: DataFrame) -> DataFrame:
    """(source_ip, label): IPs that shared tokens link, named by their smallest IP.

    ``uses`` has columns ``source_ip`` and ``token``.
    """
    first = uses.groupBy("token").agg(F.min("source_ip").alias("b"))
    return _labelled(uses.join(first, "token").select(F.col("source_ip").alias("a"), "b").distinct())


def attack_campaigns(events: DataFrame) -> DataFrame:
    labels = _labelled(attack_links(events)).withColumnRenamed("label", "campaign_id")
    sizes = labels.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("campaign_size"))
    return labels.join(sizes, "campaign_id").select("source_ip", "campaign_id", "campaign_size")


MEMBERSHIP_SCHEMA = ("day date, source_ip string, campaign_id string, previous_campaign_id string, "
                     "campaign_size bigint")


def membership_history(events: DataFrame) -> DataFrame:
    """Each day's new attacking IPs, and those whose campaign merged into another.

    Only a day's new links are followed, between whole campaigns of the day before,
    so a day costs what is new on it and one pass over the attacking IPs.
    """
    timed = events.where("timestamp is not null")
    links = land(attack_links(timed, utc_date(F.col("timestamp"))), "attack-links")
    members = events.sparkSession.createDataFrame([], "source_ip string, campaign_id string")
    history = []
    for day in sorted(r["day"] for r in links.select("day").distinct().collect()):
        today = links.where(F.col("day") == F.lit(day))
        for end in ("a", "b"):
            campaign = members.select(F.col("source_ip").alias(end), F.col("campaign_id").alias(f"of_{end}"))
            today = today.join(campaign, end, "left")
        merging = today.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")).where("a <> b")
        new = today.where("of_a is null").select(F.col("a").alias("source_ip")).distinct()
        members = members.select("source_ip", F.col("campaign_id").alias("previous")).unionByName(
            new.withColumn("previous", F.lit(None).cast("string")))
        before = F.coalesce("previous", "source_ip")
        if merging.isEmpty():
            members = members.withColumn("campaign_id", before)
        else:
            members = members.join(components(merging), before == F.col("node"), "left").select(
                "source_ip", "previous", F.coalesce(F.col("component"), before).alias("campaign_id"))
        members = land(members, "campaign-members")
        changed = members.where(~F.col("previous").eqNullSafe(F.col("campaign_id")))
        sizes = members.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("campaign_size"))
        history.append(changed.join(sizes, "campaign_id").select(
            F.lit(day).alias("day"), "source_ip", "campaign_id",
            F.col("previous").alias("previous_campaign_id"), "campaign_size"))
    if not history:
        return events.sparkSession.createDataFrame([], MEMBERSHIP_SCHEMA)
    return reduce(DataFrame.unionByName, history)
