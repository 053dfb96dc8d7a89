"""Broker messages: decoding JSON values into events and encoding events back.

A message carries the source IP as its key and one event as a UTF-8 JSON
object in its value.  Decoding matches the nine field names exactly
(case-sensitive), ignores other names and gives NULL for a missing one.  Event
time may be ISO-8601 text (``T`` or a space, optional fraction, ``Z`` or an
offset; no zone means UTC) or a JSON integer of epoch seconds.  The byte count
must be a JSON integer.  A value that is NULL, empty or not one JSON object
decodes to nine NULLs.

A row is *malformed* when its value is non-empty but not one JSON object, or a
present field could not be converted; such rows keep every field that did
convert.  Each value is parsed once, inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ipwarden.functions.timeparse import MAX_EPOCH_SECONDS, parse_iso_time
from ipwarden.schemas import EVENT_FIELDS, TEXT_FIELDS
from ipwarden.sources.tables import where_made

END = "end of message"
# Time and byte count are typed by the JSON itself; every other value is read as text.
DECODE_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("timestamp", T.VariantType()),
    T.StructField("bytes_transferred", T.VariantType()),
    *[T.StructField(f, T.StringType()) for f in (*TEXT_FIELDS, END)],
]))
DECODE_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
ENCODE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}
POSITION = ("topic", "partition", "offset")


def _value_text(value: str = "value") -> Column:
    return F.col(value).cast("string")


def _non_empty(value: str = "value") -> Column:
    return F.col(value).isNotNull() & (F.length(F.col(value)) > 0)


def parse_values(messages: DataFrame, keep=POSITION, value: str = "value") -> DataFrame:
    """Messages with the parsed struct ``_event`` next to the kept columns.

    ``_event`` is NULL unless the value is exactly one JSON object; its field
    ``bad_field`` says whether a present time or byte count could not be converted.

    The value is parsed as the first item of a list whose second item repeats the
    value's hash: text that ends the list early, or adds items, moves that hash.
    """
    text = _value_text(value)
    mark = F.xxhash64(text).cast("string")
    listed = F.concat(F.lit("["), text, F.lit(f',{{"{END}":"'), mark, F.lit('"}]'))
    whole = (F.size("_items") == 2) & (F.get("_items", F.lit(1))[END] == mark)
    rows = messages.select(*keep, F.col(value), F.from_json(listed, DECODE_SCHEMA, DECODE_OPTIONS).alias("_items"))
    rows = rows.select(*keep, F.col(value), F.when(whole, F.get("_items", F.lit(0))).alias("_item"))

    def json_type(field: str) -> Column:
        return F.coalesce(F.schema_of_variant(F.col(f"_item.{field}")), F.lit("VOID"))

    def whole_number(field: str) -> Column:
        return F.when(json_type(field) == "BIGINT", F.try_variant_get(f"_item.{field}", "$", "bigint"))

    seconds = whole_number("timestamp")
    time = F.when(F.abs(seconds) <= MAX_EPOCH_SECONDS, F.timestamp_seconds(seconds)).when(
        json_type("timestamp") == "STRING", parse_iso_time(F.try_variant_get("_item.timestamp", "$", "string")))
    rows = rows.select(*keep, F.col(value), "_item", time.alias("_time"), whole_number("bytes_transferred").alias("_bytes"))
    event = F.struct(
        F.col("_time").alias("timestamp"), F.col("_bytes").alias("bytes_transferred"),
        *[F.col(f"_item.{f}").alias(f) for f in TEXT_FIELDS],
        (((json_type("timestamp") != "VOID") & F.col("_time").isNull())
         | ((json_type("bytes_transferred") != "VOID") & F.col("_bytes").isNull())).alias("bad_field"))
    return rows.select(*keep, F.col(value), F.when(F.col("_item").isNotNull(), event).alias("_event"))


def malformed_flag(value: str = "value") -> Column:
    return _non_empty(value) & (F.col("_event").isNull() | F.col("_event.bad_field"))


def decode_messages(messages: DataFrame, keep=POSITION, value: str = "value") -> DataFrame:
    """Kept columns (names), the nine typed event fields and ``malformed``."""
    parsed = parse_values(messages, keep, value)
    return parsed.select(
        *keep,
        *[F.col(f"_event.{f}").alias(f) for f in EVENT_FIELDS],
        malformed_flag(value).alias("malformed"),
    )


def decoded_events(messages: DataFrame) -> DataFrame:
    """Only the nine event fields of each message (re-sent copies included)."""
    return decode_messages(messages, keep=()).select(*EVENT_FIELDS)


def clean_events(messages: DataFrame) -> DataFrame:
    """The nine event fields of each message that decodes cleanly."""
    good = where_made(parse_values(messages), quarantine_reason().isNull())
    return good.select(*[F.col(f"_event.{f}").alias(f) for f in EVENT_FIELDS])


def quarantine_reason(value: str = "value") -> Column:
    """Why a record cannot be decoded cleanly, NULL for a good record."""
    return (
        F.when(F.col(value).isNull(), F.lit("null_value"))
        .when(F.length(F.col(value)) == 0, F.lit("empty_value"))
        .when(F.col("_event").isNull(), F.lit("not_json_object"))
        .when(F.col("_event.bad_field"), F.lit("bad_field"))
    )


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Records that do not decode cleanly, with the first reason and the raw text."""
    rows = parse_values(messages).select(
        *POSITION, quarantine_reason().alias("reason"), _value_text().alias("raw"))
    return where_made(rows, F.col("reason").isNotNull())


def event_json(fields=EVENT_FIELDS) -> Column:
    """The event as one JSON object: every field present, NULLs as JSON null,
    times as ISO-8601 with microseconds and a zone."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), ENCODE_OPTIONS)


def encode_events(events: DataFrame, key: str = "source_ip", extra=()) -> DataFrame:
    """Keyed messages: key = UTF-8 source IP, value = UTF-8 JSON of the event."""
    return events.select(
        *extra,
        F.encode(F.col(key), "UTF-8").alias("key"),
        F.encode(event_json(), "UTF-8").alias("value"),
    )


def resent_message_groups(messages: DataFrame) -> DataFrame:
    """One row per group of byte-identical (topic, key, value) messages.

    The first copy (smallest partition, then offset) identifies the group;
    ``copies`` is the group size and ``last_offset`` the largest offset of the
    group within the first copy's partition.  Counts are pre-aggregated per
    partition before the groups are merged.
    """
    base = messages.where(_non_empty())
    per_partition = base.groupBy("topic", "key", "value", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("n"),
    )
    grouped = per_partition.groupBy("topic", "key", "value").agg(
        F.min(F.struct("partition", "first_offset", "last_offset")).alias("first"),
        F.sum("n").alias("copies"),
    )
    return grouped.select(
        "topic",
        F.col("first.partition").alias("partition"),
        F.col("first.first_offset").alias("offset"),
        "copies",
        F.col("first.last_offset").alias("last_offset"),
    )
