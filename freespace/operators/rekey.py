"""A topic published anew with the facility id as message key, so that each car park's readings keep their order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freespace.functions.decode import decode_reading, payload_text, reading_fields, wire_schema

MESSAGE_ID = ["source_topic", "source_partition", "source_offset"]
# Keys are counted up in so many parts side by side.
_PARTS = 1024
# Messages are numbered in runs of five minutes of message time.
_RUN_US = 300_000_000


def message_keys(messages: DataFrame) -> DataFrame:
    """Each message's place on its topic, time and key: the facility id's UTF-8 bytes, or null without one."""
    reading = decode_reading(payload_text("value"), wire_schema(["facility_id"]))
    parsed = messages.select(
        *(F.col(name.removeprefix("source_")).alias(name) for name in MESSAGE_ID), "timestamp",
        F.inline(F.array(F.struct(reading.alias("_reading")))),
    )
    return parsed.select(*MESSAGE_ID, "timestamp", *(c.cast("binary").alias("key") for c in reading_fields("_reading", ["facility_id"])))


def _before(order: list[str | Column], *within: str) -> Window:
    return Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def assign_partitions(keyed: DataFrame, partition_count: int) -> DataFrame:
    """(key, source ids, n, partition) of every key, and of every message without one, whose source ids are set.

    All are lined up in the order of a hash, and the line is cut into equal parts. A key belongs
    where it begins, so no partition exceeds the mean by more than the most frequent key. The line's
    length is added up in parts: no task sees all keys.
    """
    no_id = [F.lit(None).cast(keyed.schema[name].dataType).alias(name) for name in MESSAGE_ID]
    units = keyed.where("key is not null").groupBy("key").agg(F.count(F.lit(1)).alias("n")).select("key", *no_id, "n").unionByName(
        keyed.where("key is null").select("key", *MESSAGE_ID, F.lit(1).cast("long").alias("n"))
    ).withColumn("_part", F.pmod(F.xxhash64("key", *MESSAGE_ID), F.lit(_PARTS)))
    parts = units.groupBy("_part").agg(F.sum("n").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(_before(["_part"])), F.lit(0)).alias("_begin"), F.sum("_n").over(Window.partitionBy()).alias("_all"),
    )
    start = F.col("_begin") + F.coalesce(F.sum("n").over(_before(["key", *MESSAGE_ID], "_part")), F.lit(0))
    return units.join(parts, "_part").select("key", *MESSAGE_ID, "n", F.floor(start * partition_count / F.col("_all")).cast("int").alias("partition"))


def number_messages(placed: DataFrame) -> DataFrame:
    """Add ``offset``: each partition's messages from 0 without gaps, by time and then by their old places.

    A partition may hold any share of the topic, so messages are numbered in short runs of time,
    and the runs' lengths added up.
    """
    runs = placed.withColumn("_run", F.floor(F.unix_micros("timestamp") / F.lit(_RUN_US)))
    lengths = runs.groupBy("partition", "_run").agg(F.count(F.lit(1)).alias("_n"))
    begins = lengths.select("partition", "_run", F.coalesce(F.sum("_n").over(_before(["_run"], "partition")), F.lit(0)).alias("_begin"))
    nth = F.row_number().over(Window.partitionBy("partition", "_run").orderBy("timestamp", *MESSAGE_ID)) - 1
    return runs.withColumn("_nth", nth).join(begins, ["partition", "_run"]).withColumn("offset", F.col("_begin") + F.col("_nth")).drop("_run", "_nth", "_begin")


def rekeyed(messages: DataFrame, keyed: DataFrame, assigned: DataFrame) -> DataFrame:
    """The messages under their new keys, partitions and offsets; times and values stay as they are.

    ``keyed`` comes from :func:`message_keys` and ``assigned`` from :func:`assign_partitions`. Only message
    ids, times and keys are numbered; the values move once, when they are joined on.
    """
    with_key = keyed.where("key is not null").join(assigned.where("key is not null").select("key", "partition"), "key")
    without = assigned.where("key is null").select(*MESSAGE_ID, "partition").join(keyed.where("key is null").drop("key"), MESSAGE_ID)
    placed = with_key.unionByName(without.withColumn("key", F.lit(None).cast("binary")))
    values = messages.select(*(F.col(name.removeprefix("source_")).alias(name) for name in MESSAGE_ID), "value")
    return number_messages(placed).join(values, MESSAGE_ID).select(*MESSAGE_ID, "timestamp", "key", "value", "partition", "offset")
