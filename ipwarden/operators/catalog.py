"""Matching events against a signature catalog table, and evasion checks.

A catalog row names a literal pattern, the column(s) it applies to
(``user_agent``, ``request_path`` or ``both``), whether letter case matters
(ASCII letters only), a score and an attack type.

A small catalog becomes one constant array that a single expression filters for
each event, without a join.  A larger one is matched through an index: each
signature is filed under one short run of its characters, the one that the fewest
signatures share.  An event meets only the signatures filed under runs that its
own texts hold, and each of those is then compared in full.  Both ways find the
same hits.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipwarden.functions.signatures import (
    ATTACK_STRINGS,
    all_columns_predicate,
    ascii_lower,
)
from ipwarden.functions.timeparse import utc_date
from ipwarden.sources.tables import land

SIGNATURE = ("struct<sig_id:bigint,pattern:string,target:string,case_sensitive:boolean,"
             "threat_score:int,attack_type:string>")


#: Catalogs of up to this many signatures are compared one by one with each event.
MAX_SCANNED = 256
#: Characters of the runs that larger catalogs are filed under.
RUN_LENGTH = 4


def enabled_signatures(catalog: DataFrame) -> DataFrame:
    """The enabled catalog rows as structs ``sig``, patterns folded where case does not matter."""
    return catalog.where(F.col("enabled")).select(F.struct(
        "sig_id", F.when(F.col("case_sensitive"), F.col("pattern")).otherwise(
            ascii_lower(F.col("pattern"))).alias("pattern"),
        "target", "case_sensitive", "threat_score", "attack_type").cast(SIGNATURE).alias("sig"))


def _runs(text: Column, length: int) -> Column:
    """All runs of ``length`` characters of a text, overlapping ones included."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1)),
                      F.array().cast("array<string>"))


def signature_index(signatures: DataFrame) -> DataFrame:
    """Each signature under one ``run`` of its (folded) pattern, with the run's ``length``.

    Patterns shorter than ``RUN_LENGTH`` are filed whole; NULL patterns hit nothing
    and are left out.
    """
    folded = ascii_lower(F.col("sig.pattern"))
    rows = land(signatures.where(F.col("sig.pattern").isNotNull()).select(
        "sig", F.monotonically_increasing_id().alias("row_no"), folded.alias("folded"),
        F.least(F.length(folded), F.lit(RUN_LENGTH)).alias("length")), "signatures")
    runs = F.when(F.col("length") < RUN_LENGTH, F.array("folded")).otherwise(
        F.array_distinct(_runs(F.col("folded"), RUN_LENGTH)))
    filed = rows.select("row_no", F.explode(runs).alias("run"))
    shared = filed.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    rarest = filed.join(shared, "run").groupBy("row_no").agg(F.min(F.struct("n", "run")).alias("best"))
    return land(rows.join(rarest, "row_no").select(F.col("best.run").alias("run"), "length", "sig"),
                "signature-index")


def indexed_hits(folded: DataFrame, index: DataFrame) -> DataFrame:
    """Hits through the index: each row of ``folded`` once for every ``sig`` that it holds.  Spark sends an index below its broadcast limit to every
    task and shuffles a larger one."""
    lengths = sorted(r.length for r in index.select("length").distinct().collect())
    runs = [_runs(F.col(name), n) for n in lengths
            for name in ("folded_user_agent", "folded_request_path")]
    found = F.array_distinct(F.flatten(F.array(*runs))) if runs else F.array().cast("array<string>")
    # every signature has one run, so an event meets it at most once
    return folded.withColumn("run", F.explode(found)).join(
        index.select("run", "sig"), "run").where(_hit(F.col("sig")))


def _hit(sig: Column) -> Column:
    def holds(name: str) -> Column:
        text = F.when(sig["case_sensitive"], F.col(name)).otherwise(F.col("folded_" + name))
        return sig["target"].isin(name, "both") & F.coalesce(text.contains(sig["pattern"]), F.lit(False))

    return holds("user_agent") | holds("request_path")


def catalog_hits(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (event row, hit signature) with the signature's attributes."""
    # fold each text column once per row, not once per case-insensitive signature
    folded = events.select(
        "source_ip", "timestamp", "user_agent", "request_path",
        ascii_lower(F.col("user_agent")).alias("folded_user_agent"),
        ascii_lower(F.col("request_path")).alias("folded_request_path"),
    )
    signatures = enabled_signatures(catalog)
    first = signatures.select(F.to_json("sig").alias("sig")).limit(MAX_SCANNED + 1).collect()
    if len(first) > MAX_SCANNED:
        hits = indexed_hits(folded, signature_index(signatures))
    else:
        # the array travels to the tasks with the plan, so the code made for a query
        # does not grow with the catalog
        listed = F.from_json(F.lit("[" + ",".join(r["sig"] for r in first) + "]"), f"array<{SIGNATURE}>")
        hits = folded.withColumn("sig", F.explode(F.filter(listed, _hit)))
    return hits.select("source_ip", "timestamp", "sig.sig_id", "sig.threat_score", "sig.attack_type")


def signature_catalog_hits(events: DataFrame, catalog: DataFrame) -> DataFrame:
    return catalog_hits(events, catalog).groupBy("sig_id", "source_ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def signature_hits_daily(events: DataFrame, catalog: DataFrame) -> DataFrame:
    hits = catalog_hits(events.where(F.col("timestamp").isNotNull()), catalog)
    return hits.groupBy(
        utc_date(F.col("timestamp")).alias("day"), "sig_id", "attack_type", "threat_score",
    ).agg(
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct("source_ip").alias("ips"),
    ).select("day", "sig_id", "attack_type", "threat_score", "hits", "ips")


def percent_encoded(text: str) -> str:
    """Pattern of ``text`` with any of its characters written as %XX.

    For ASCII text that does not begin with a hexadecimal digit (whose first
    character could otherwise be found inside an escape).
    """
    return "".join(f"(?:{re.escape(c)}|%(?i:{ord(c):02x}))" for c in text)


def signature_near_misses(events: DataFrame) -> DataFrame:
    """Rows escaping the signatures only by letter case ('case') or by percent
    encoding of the request path ('encoded'), per source IP."""
    missed = events.where(~F.coalesce(all_columns_predicate(), F.lit(False)))
    by_case = missed.where(all_columns_predicate(ignore_case=True)).select(
        F.lit("case").alias("kind"), "source_ip")
    by_encoding = missed.where(
        F.col("request_path").contains("%")
        & F.col("request_path").rlike("|".join(map(percent_encoded, ATTACK_STRINGS)))
    ).select(F.lit("encoded").alias("kind"), "source_ip")
    return by_case.unionByName(by_encoding).groupBy("kind", "source_ip").agg(
        F.count(F.lit(1)).alias("rows"))
