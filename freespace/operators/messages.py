"""Decoding topic messages into readings, and checks on the topic itself.

Input frames carry a topic's columns (``value``, ``timestamp``,
``partition``, ``offset``, ...), whether they come from a Kafka source, a
message folder or a stream.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freespace.functions.clock import (
    floor_minute,
    is_fresh,
    micros_between,
    parse_observed,
    floor_second,
    utc_day_of_month,
    utc_hour,
)
from freespace.functions.decode import as_variants, decode_reading, parse_whole, payload_text, reading_fields, whole_reading, wire_schema
from freespace.functions.json_types import bad_field_names, field_types
from freespace.functions.measures import available_pct
from freespace.schemas import ARCHIVE_COLUMNS, READING_COLUMNS


def decode_messages(messages: DataFrame, columns: Sequence[str] = READING_COLUMNS) -> DataFrame:
    """One flat reading row per message, with its message metadata.

    No message is dropped: a payload that is null or not a JSON object gives
    null reading columns. ``columns`` picks the reading columns to decode
    (all by default); fewer columns parse faster. Each payload is parsed
    once. The parse runs inside a one-row ``inline``: filters on decoded
    fields then stay above it, whereas through a plain projection Spark would
    push them below, parse the payload again for the filter, and do so
    before any repartition.
    """
    schema = wire_schema(columns)
    parsed = messages.select(
        F.col("timestamp").alias("ingest_ts"),
        F.col("partition").alias("ingest_partition"),
        F.col("offset").alias("ingest_seq"),
        floor_minute("timestamp").alias("ingest_minute"),
        F.inline(F.array(F.struct(decode_reading(payload_text("value"), schema).alias("_reading")))),
    )
    return parsed.select(
        "ingest_ts", "ingest_partition", "ingest_seq", "ingest_minute",
        *reading_fields("_reading", columns),
    )


def slot_columns(minute) -> list[Column]:
    """hour_of_day and day_of_month of an ingest minute, in UTC."""
    return [utc_hour(minute).alias("hour_of_day"), utc_day_of_month(minute).alias("day_of_month")]


def with_slot(decoded: DataFrame) -> DataFrame:
    """Add the slot (hour of day, day of month) of each row's ingest minute."""
    return decoded.select(*decoded.columns, *slot_columns(F.col("ingest_minute")))


def archive_rows(messages: DataFrame) -> DataFrame:
    """Messages as archive rows: decoded, floored to the minute, with a slot.

    Nothing is filtered: inactive, stale, malformed and repeated readings are
    all archived.
    """
    return with_slot(decode_messages(messages)).select(*ARCHIVE_COLUMNS)


def minute_and_slot(messages: DataFrame) -> DataFrame:
    """Ingest minute and slot of every message; the payload is not read."""
    minute = floor_minute("timestamp")
    return messages.select(
        F.col("partition").alias("ingest_partition"),
        F.col("offset").alias("ingest_seq"),
        minute.alias("ingest_minute"),
        *slot_columns(minute),
    )


def active_only(readings: DataFrame) -> DataFrame:
    """Readings whose status is greater than 0 (this also drops null status)."""
    return readings.where(F.col("status") > 0)


def with_observed(readings: DataFrame) -> DataFrame:
    """Add ``observed_at``, the parsed source time."""
    return readings.withColumn("observed_at", parse_observed("observed_at_text"))


def parse_observed_time(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "ingest_partition", "ingest_seq", "observed_at_text",
        parse_observed("observed_at_text").alias("observed_at"),
    )


def percent_available(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "ingest_partition", "ingest_seq", "available", "capacity",
        available_pct("available", "capacity").alias("available_pct"),
    )


def freshness_flags(decoded: DataFrame) -> DataFrame:
    """Freshness in replay mode: checked at each message's time, to the second."""
    observed = parse_observed("observed_at_text")
    as_of = floor_second("ingest_ts")
    return decoded.select(
        "ingest_partition", "ingest_seq",
        observed.alias("observed_at"),
        as_of.alias("as_of"),
        is_fresh(observed, as_of).alias("is_fresh"),
    )


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is unreadable or has fields of the wrong type.

    ``problem`` is 'unreadable' for a null, empty, non-UTF-8 or non-JSON
    payload, or text that is not one JSON object (``fields`` is then null), and
    otherwise 'bad_field' with the offending wire names in ``fields``. Payloads
    are read as the decoder reads them.
    """
    text = payload_text("value")
    parsed = messages.select(
        "partition", "offset", "timestamp", text.alias("_text"),
        F.inline(F.array(F.struct(parse_whole(text, as_variants(wire_schema())).alias("_parsed")))),
    ).select("partition", "offset", "timestamp", F.inline(F.array(F.struct(whole_reading(F.col("_parsed"), F.col("_text")).alias("_reading")))))
    typed = parsed.select("partition", "offset", "timestamp", *field_types(F.col("_reading")))
    # Each message yields zero or one quarantine record. Selecting with a
    # generator rather than a filter keeps the type checks in one projection:
    # a filter would be pushed below it with every check inlined.
    fields = bad_field_names()
    record = F.struct(
        F.when(~F.col("_is_object"), F.lit("unreadable")).otherwise(F.lit("bad_field")).alias("problem"),
        F.when(F.col("_is_object"), fields).alias("fields"),
    )
    bad = ~F.col("_is_object") | fields.isNotNull()
    return typed.select(
        "partition", "offset", "timestamp", F.inline(F.when(bad, F.array(record)))
    )


# Offsets are dense within a partition, so a fixed range of offsets bounds the
# rows one window task sorts, however many messages a partition holds.
OFFSET_CHUNK = 1 << 20


def late_arrivals(messages: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Messages created earlier than some message before them on their partition.

    For each message, m is the greatest timestamp among messages of the same
    partition with a smaller offset; the message is late when its timestamp
    is below m, by ``lateness_us``. A topic partition can hold a large share
    of all messages, so the running maximum is computed in two levels: within
    ranges of ``chunk`` offsets, then across the per-range maxima.
    """
    rows = messages.select(
        "partition", "offset", "timestamp",
        F.floor(F.col("offset") / chunk).alias("_chunk"),
    )
    within = Window.partitionBy("partition", "_chunk").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = rows.withColumn("_prev_max", F.max("timestamp").over(within))
    across = Window.partitionBy("partition").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunks = (
        local.groupBy("partition", "_chunk")
        .agg(F.max("timestamp").alias("_chunk_max"))
        .withColumn("_before_max", F.max("_chunk_max").over(across))
        .select("partition", "_chunk", "_before_max")
    )
    m = F.greatest(F.col("_prev_max"), F.col("_before_max"))
    return (
        local.join(chunks, ["partition", "_chunk"], "left")
        .where(F.col("timestamp") < m)
        .select("partition", "offset", "timestamp", micros_between(m, F.col("timestamp")).alias("lateness_us"))
    )


def repeated_payloads(messages: DataFrame) -> DataFrame:
    """Payloads published two or more times, compared byte for byte.

    Most payloads are unique, so grouping every payload by its bytes would
    shuffle them all. Candidates are found first from a 64-bit hash and the
    length (a shuffle of a few bytes per distinct payload and task); only
    messages whose hash and length recur are then grouped by their exact
    bytes, so hash collisions cost time, never correctness.
    """
    present = messages.where(F.col("value").isNotNull()).select(
        "value", "timestamp", "partition", "offset",
        F.xxhash64("value").alias("_hash"), F.length("value").alias("_length"),
    )
    recurring = (
        present.groupBy("_hash", "_length")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select("_hash", "_length")
    )
    first = F.struct("timestamp", "partition", "offset")
    return (
        present.join(recurring, ["_hash", "_length"], "left_semi")
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.min(first)["offset"].alias("first_offset"),
        )
        .where(F.col("copies") >= 2)
    )


def partition_offsets(messages: DataFrame) -> DataFrame:
    """Offset and time range held per topic partition, to plan or check a restart."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )
