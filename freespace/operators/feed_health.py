"""Daily health of the feed: polls made, missed and failed, and what reached the topic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freespace.functions.clock import MICROS_PER_MINUTE, utc_date
from freespace.functions.decode import decode_reading, payload_text, wire_schema
from freespace.functions.measures import spelled_number
from freespace.operators.snapshots import poll_record_counts

POLL_MINUTES = 5
SLOTS_PER_DAY = 24 * 60 // POLL_MINUTES


def _poll_days(polls: DataFrame) -> DataFrame:
    """Polls by the UTC date of their fetch time. A slot is five minutes, from midnight on."""
    slot = F.floor(F.unix_micros("fetched_at") / F.lit(POLL_MINUTES * MICROS_PER_MINUTE))
    return poll_record_counts(polls).groupBy(utc_date("fetched_at").alias("report_date")).agg(
        F.count(F.lit(1)).alias("polls"), (SLOTS_PER_DAY - F.count_distinct(slot)).alias("missed_slots"),
        F.count_if(F.col("record_count").isNull()).alias("failed_polls"), F.count_if(F.col("record_count") == 0).alias("empty_polls"),
        F.coalesce(F.sum("record_count"), F.lit(0)).alias("polled_readings"),
    )


def _message_days(messages: DataFrame) -> DataFrame:
    """Messages by the UTC date of their own time; a payload that isn't a JSON object is unreadable."""
    reading = decode_reading(payload_text("value"), wire_schema(["facility_id"]))
    read = messages.select(utc_date("timestamp").alias("report_date"), F.inline(F.array(F.struct(reading.alias("reading")))))
    return read.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reading").isNull()).alias("unreadable_messages"),
        F.count_distinct("reading.grp_identifiant").alias("facilities"),
    )


def daily_feed_report(polls: DataFrame, messages: DataFrame) -> DataFrame:
    """One row for each UTC date from the first to the last poll or message, days without any included.

    ``missed_slots`` counts the day's five-minute slots in which no poll was made.
    """
    days = _poll_days(polls).join(_message_days(messages), "report_date", "full")
    calendar = days.agg(F.min("report_date").alias("a"), F.max("report_date").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("report_date"))
    return calendar.join(days, "report_date", "left").fillna(SLOTS_PER_DAY, ["missed_slots"]).fillna(0)


def facility_id_spellings(decoded: DataFrame) -> DataFrame:
    """Every spelling of a facility id with the number it stands for, and how many spellings share that number."""
    spellings = decoded.where(F.col("facility_id").isNotNull()).groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("message_count"), F.min("ingest_ts").alias("first_seen"), F.max("ingest_ts").alias("last_seen"),
    ).withColumn("facility_number", spelled_number("facility_id"))
    # Spellings without a number stay apart, so that no task gets them all.
    alike = Window.partitionBy("facility_number", F.when(F.col("facility_number").isNull(), F.col("facility_id")))
    count = F.when(F.col("facility_number").isNotNull(), F.count(F.lit(1)).over(alike)).alias("spelling_count")
    return spellings.select("facility_number", "facility_id", count, "message_count", "first_seen", "last_seen")
