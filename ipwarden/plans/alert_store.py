"""The alert store as files: alert table, rejects table and per-IP summary.

Layout under one root folder::

    alerts/    the keyed alert table in date partitions, rows of one IP
               together, newest first; a delivery rewrites only the dates it
               touches
    rejects/   alerts the key cannot hold, added by every delivery; equal rows
               are stored once with their number, so a repeated delivery adds
               nothing when the table is read
    summary/   published snapshots of the per-IP summary, with the alerts
               already counted in it

Readers never see a half-written table (see ``ipwarden.sources.partitions`` and
``ipwarden.sources.tables``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipwarden.functions.timeparse import truncate_to_millis, utc_date
from ipwarden.operators import alerts as ops
from ipwarden.schemas import ALERT_SCHEMA, SUMMARY_SCHEMA
from ipwarden.sources.partitions import PartitionedTable
from ipwarden.sources.tables import current_snapshot, path_exists, publish_snapshot

REJECT_SCHEMA = ("query_name string, run_id string, batch_id bigint, ip_source string, "
                 "last_seen timestamp, threat_score int, attack_type string, reason string")
#: Stored alerts, and alerts of live windows that another one keeps off their key.
CLAIM_SCHEMA = ("ip_source string, last_seen timestamp, threat_score int, attack_type string, "
                "query_name string, window_start timestamp, stored boolean")
CLAIM_COLUMNS = (*ALERT_SCHEMA.fieldNames(), "query_name", "window_start")


class AlertStore:
    """Alert, rejects and summary tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = PartitionedTable(spark, f"{self.root}/alerts", CLAIM_SCHEMA, "alert_date")
        self.rejects_dir = f"{self.root}/rejects"
        self.summary_dir = f"{self.root}/summary"

    def create_if_absent(self) -> "AlertStore":
        """Create empty alert and summary tables unless they already exist."""
        if not self.table.exists():
            self.table.replace(self.table.read(), [])
        if current_snapshot(self.spark, self.summary_dir) is None:
            self.seed_summary(self.spark.createDataFrame([], SUMMARY_SCHEMA))
        return self

    # -- alert table -----------------------------------------------------
    def alerts(self) -> DataFrame:
        """Current alert table; an empty table if none was written yet."""
        return self.table.read().where("stored").select(*ALERT_SCHEMA.fieldNames())

    def rejects(self) -> DataFrame:
        """Rejected rows; a row that one delivery held twice appears twice."""
        if not path_exists(self.spark, self.rejects_dir):
            return self.spark.createDataFrame([], REJECT_SCHEMA)
        stored = self.spark.read.schema(f"{REJECT_SCHEMA}, copies bigint").parquet(self.rejects_dir)
        columns = [c for c in stored.columns if c != "copies"]
        return stored.groupBy(*columns).agg(F.max("copies").alias("copies")).select(
            *columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy")
        ).drop("copy")

    def write_rejects(self, landed: DataFrame) -> None:
        """Add the unusable rows of a delivery, which may be a part or a repeat of another."""
        for name in ("query_name", "run_id", "batch_id"):
            if name not in landed.columns:
                landed = landed.withColumn(name, F.lit(None))
        wanted = self.spark.createDataFrame([], REJECT_SCHEMA).schema
        rejected = ops.rejected_alerts(landed).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in wanted])
        (rejected.groupBy(*rejected.columns).agg(F.count(F.lit(1)).alias("copies"))
         .write.mode("append").parquet(self.rejects_dir))

    def append(self, landed: DataFrame) -> DataFrame:
        """Upsert landed alert rows (with or without batch columns) into the table.

        Stored and new rows of the delivered dates compete for their keys, so
        neither the order of deliveries nor a repeated one changes the table.
        """
        self.write_rejects(landed)
        new = ops.upsert_alerts(landed).withColumns(
            {"query_name": F.lit(None).cast("string"), "window_start": F.lit(None).cast("timestamp")})
        self._rewrite(new, self._dates(new))
        return self.alerts()

    def apply_batch(self, results: DataFrame, query_name: str, run_id: str, batch_id: int) -> tuple[int, int]:
        """Bring the table up to date with one micro-batch of a live rule.

        ``results`` has the alert columns, ``window_start`` (NULL for rules on single
        events) and ``alerting``.  A window's newer result replaces its older alert,
        or withdraws it if it no longer alerts.  A batch of the same or an earlier
        number changes nothing.  Returns the numbers of alerts and of rejected ones.
        """
        query = f"{query_name}/{run_id}"
        results = results.withColumn("query_name", F.lit(query_name)).persist()
        try:
            with self.table.lock:
                if self.table.version()["deliveries"].get(query, -1) >= batch_id:
                    return 0, 0
                alerts = results.where("alerting")
                n, rejected = alerts.agg(
                    F.count(F.lit(1)), F.count_if(ops.reject_reason().isNotNull())).first()
                if rejected:
                    self.write_rejects(alerts.withColumns(
                        {"run_id": F.lit(run_id), "batch_id": F.lit(batch_id).cast("long")}))
                window = ["query_name", "ip_source", "window_start"]
                windows = results.where("window_start is not null").select(*window)
                # a window lies within one date, so its older alert does too
                older = self.table.read(self._dates(windows, "window_start")).join(windows, window, "left_semi")
                new = ops.accepted_alerts(alerts).withColumn(
                    "last_seen", truncate_to_millis(F.col("last_seen"))).select(*CLAIM_COLUMNS)
                dates = self._dates(new.select("last_seen").unionByName(older.select("last_seen")))
                if dates:
                    self._rewrite(new, dates, windows, (query, batch_id))
                return n, rejected
        finally:
            results.unpersist()

    def _dates(self, rows: DataFrame, time: str = "last_seen") -> list[str]:
        """The UTC dates of some rows, as ISO text."""
        return [str(r["date"]) for r in rows.select(utc_date(F.col(time)).alias("date")).distinct().collect()]

    def _rewrite(self, new: DataFrame, dates: list[str], replaced: DataFrame | None = None,
                 delivery: tuple[str, int] | None = None) -> None:
        """Rewrite the partitions of ``dates`` with the claims ``new``, less those of ``replaced`` windows."""
        with self.table.lock:
            claims = self.table.read(dates).select(*CLAIM_COLUMNS)
            if replaced is not None:
                claims = claims.join(replaced, replaced.columns, "left_anti")
            rows = ops.with_alert_date(ops.claim_keys(claims.unionByName(new)))
            self.table.replace(rows.orderBy("alert_date", "ip_source", F.desc("last_seen")), dates, delivery)

    # -- per-IP summary --------------------------------------------------
    def _summary_parts(self):
        snap = current_snapshot(self.spark, self.summary_dir)
        if snap is None:
            return (self.spark.createDataFrame([], SUMMARY_SCHEMA),
                    self.spark.createDataFrame([], ALERT_SCHEMA))
        return (self.spark.read.schema(SUMMARY_SCHEMA).parquet(f"{snap}/rows"),
                self.spark.read.schema(ALERT_SCHEMA).parquet(f"{snap}/counted"))

    def publish_summary(self, rows: DataFrame, counted: DataFrame | None = None) -> DataFrame:
        """Replace the summary and the alerts counted in it, together."""
        if counted is None:
            counted = self.spark.createDataFrame([], ALERT_SCHEMA)
        publish_snapshot({"rows": rows.select(*SUMMARY_SCHEMA.fieldNames()), "counted": counted},
                         self.summary_dir)
        return self.summary()

    def summary(self) -> DataFrame:
        """Current per-IP summary; empty if none was written yet."""
        return self._summary_parts()[0]

    def rebuild_summary(self) -> DataFrame:
        """Replace the summary with the summary of the whole alert table."""
        return self.publish_summary(ops.ip_summary(self.alerts()), self.alerts())

    def seed_summary(self, summary: DataFrame) -> DataFrame:
        """Start the summary table from an existing per-IP summary."""
        return self.publish_summary(summary)

    def merge_into_summary(self, landed: DataFrame) -> DataFrame:
        """Upsert landed alerts into the summary, one row per IP.

        An alert counts once, however often its key is delivered.  A better alert
        for a counted key raises the score and adds its type, but not the total.
        """
        current, counted = self._summary_parts()
        before = counted.withColumn("counted", F.lit(True))
        better = ops.upsert_alerts(counted.unionByName(landed.select(*ALERT_SCHEMA.fieldNames()))).join(
            counted, ALERT_SCHEMA.fieldNames(), "left_anti").persist()
        try:
            again = better.join(before.select(*ops.KEY, "counted"), list(ops.KEY)).groupBy("ip_source").agg(
                F.count(F.lit(1)).alias("again"))
            new = ops.ip_summary(better).join(again, "ip_source", "left").withColumn(
                "total_alerts", (F.col("total_alerts") - F.coalesce("again", F.lit(0))).cast("int"))
            return self.publish_summary(ops.merge_summaries(current, new),
                                        ops.upsert_alerts(counted.unionByName(better)))
        finally:
            better.unpersist()


def stored_alerts(landed: DataFrame) -> DataFrame:
    """What the alert table holds after upserting ``landed`` into an empty table."""
    return ops.upsert_alerts(landed.select(*ALERT_SCHEMA.fieldNames()))


def alert_date_partitions(stored: DataFrame) -> DataFrame:
    return ops.with_alert_date(stored).select(*ALERT_SCHEMA.fieldNames(), F.col("alert_date"))


class BucketedAlertLog:
    """Accepted alert rows of every landed micro-batch, bucketed by source IP.

    Rows go to ``batch=<id>/ip_bucket=<n>`` with overwrite, so re-running a
    micro-batch replaces its own rows.  Reading the rows of some IPs prunes
    to their buckets, so refreshing a few IPs reads a few buckets, not the
    whole log; the keyed upsert is applied on read.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def bucket_of(self, ip: str = "ip_source"):
        return F.pmod(F.xxhash64(F.col(ip)), F.lit(self.buckets)).cast("int")

    def write_batch(self, rows: DataFrame, batch_key: str) -> None:
        (ops.accepted_alerts(rows).select(*ALERT_SCHEMA.fieldNames())
         .withColumn("ip_bucket", self.bucket_of())
         .sortWithinPartitions("ip_bucket", "ip_source", F.col("last_seen").desc())
         .write.mode("overwrite").partitionBy("ip_bucket")
         .parquet(f"{self.root}/batch={batch_key}"))

    def rows_for(self, ips: DataFrame) -> DataFrame:
        """Stored (upserted) alerts of the IPs in ``ips`` (column ip_source)."""
        wanted = [r.b for r in ips.select(self.bucket_of().alias("b")).distinct().collect()]
        if not wanted or not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], ALERT_SCHEMA)
        rows = (self.spark.read.parquet(self.root)
                .where(F.col("ip_bucket").isin(wanted))
                .join(ips.select("ip_source").distinct(), "ip_source", "left_semi"))
        return ops.upsert_alerts(rows.select(*ALERT_SCHEMA.fieldNames()))
