"""Column layouts shared by the jobs."""

from pyspark.sql import types as T

# The nine fields of a decoded log event, in their canonical order.
EVENT_FIELDS = (
    "timestamp", "source_ip", "dest_ip", "protocol", "action",
    "threat_label", "bytes_transferred", "user_agent", "request_path",
)
TEXT_FIELDS = tuple(f for f in EVENT_FIELDS if f not in ("timestamp", "bytes_transferred"))

EVENT_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("source_ip", T.StringType(), True),
    T.StructField("dest_ip", T.StringType(), True),
    T.StructField("protocol", T.StringType(), True),
    T.StructField("action", T.StringType(), True),
    T.StructField("threat_label", T.StringType(), True),
    T.StructField("bytes_transferred", T.LongType(), True),
    T.StructField("user_agent", T.StringType(), True),
    T.StructField("request_path", T.StringType(), True),
])

# Broker records as a message source returns them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# Columns every rule emits; the alert table's key is (ip_source, last_seen).
ALERT_FIELDS = ("ip_source", "last_seen", "threat_score", "attack_type")

ALERT_SCHEMA = T.StructType([
    T.StructField("ip_source", T.StringType(), True),
    T.StructField("last_seen", T.TimestampType(), True),
    T.StructField("threat_score", T.IntegerType(), True),
    T.StructField("attack_type", T.StringType(), True),
])

# Alert rows as the streaming rules land them, one folder per query run and batch.
LANDED_ALERT_SCHEMA = T.StructType([
    T.StructField("query_name", T.StringType(), True),
    T.StructField("run_id", T.StringType(), True),
    T.StructField("batch_id", T.LongType(), True),
    *ALERT_SCHEMA.fields,
])

SUMMARY_SCHEMA = T.StructType([
    T.StructField("ip_source", T.StringType(), True),
    T.StructField("last_seen", T.TimestampType(), True),
    T.StructField("threat_score", T.IntegerType(), True),
    T.StructField("attack_types", T.ArrayType(T.StringType(), True), True),
    T.StructField("total_alerts", T.IntegerType(), True),
])

CSV_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])
