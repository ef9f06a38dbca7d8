"""The archive and the live table, as one Parquet file, plain folders, or batches that streams and jobs add."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freespace.operators.keyed import latest_per_key
from freespace.operators.messages import archive_rows
from freespace.schemas import ARCHIVE_SCHEMA, LIVE_COLUMNS, LIVE_KEY, LIVE_SCHEMA, SLOT_COLUMNS
from freespace.sources import batches


def _read(spark: SparkSession, path: str, schema: T.StructType, names: Sequence[str] | None) -> DataFrame:
    if names is not None or batches.holds_batches(spark, path):
        return batches.read_batches(spark, path, schema, names).select(*schema.names)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_archive(spark: SparkSession, path: str, names: Sequence[str] | None = None) -> DataFrame:
    """The reading archive: a flat file, folders ``hour_of_day=H/day_of_month=D``, or batches of such folders.

    With folders, the slot comes from their names, typed as int, and filters on it prune them.
    ``names`` picks some batches only.
    """
    return _read(spark, path, ARCHIVE_SCHEMA, names)


def append_archive(rows: DataFrame, path: str, writer: str | None = None, number: int = 0) -> str:
    """Append archive rows as one batch, in folders by hour, then day; return the batch's name.

    Streams and jobs can append to one archive. Without ``writer`` the batch is a job's own. Rows are
    rebalanced on the folder columns, so that each folder gets few files and a crowded one is
    still shared by several tasks.
    """
    return batches.write_batch(rows.hint("rebalance", *SLOT_COLUMNS), path, writer or batches.new_writer(), number, SLOT_COLUMNS)


def read_live_rows(spark: SparkSession, path: str, names: Sequence[str] | None = None) -> DataFrame:
    """Live rows as stored: one Parquet file, or all batches (``names`` picks some)."""
    return _read(spark, path, LIVE_SCHEMA, names)


def read_live(spark: SparkSession, path: str) -> DataFrame:
    """The keyed live table: the latest write per (facility_id, ingest_minute).

    Upserts land as batches; reading merges them, as a log-structured store does.
    """
    return latest_per_key(read_live_rows(spark, path), LIVE_KEY)


def upsert_live(rows: DataFrame, path: str, writer: str | None = None, number: int = 0) -> str:
    """Upsert live rows into the keyed live table at ``path`` as one batch; return the batch's name."""
    return batches.write_batch(rows.select(*LIVE_COLUMNS), path, writer or batches.new_writer(), number)


def compact_archive(spark: SparkSession, path: str) -> None:
    """Merge the archive's small batches in place; it stays partitioned by hour, then day."""
    batches.compact(spark, path, ARCHIVE_SCHEMA, partition_by=SLOT_COLUMNS)


def compact_live(spark: SparkSession, path: str) -> None:
    """Merge the live table's small batches in place, keeping the latest write per key."""
    batches.compact(spark, path, LIVE_SCHEMA, lambda rows: latest_per_key(rows, LIVE_KEY))


def write_rejects(rows: DataFrame, path: str) -> DataFrame:
    """Add rows that a keyed table can't take to the rejects at ``path``; return them, read back."""
    name = batches.write_batch(rows, path, batches.new_writer())
    return batches.read_batches(rows.sparkSession, path, rows.schema, [name]).select(*rows.columns)


def append_missing(messages: DataFrame, path: str) -> str | None:
    """Archive the messages whose (partition, offset) the archive at ``path`` lacks; return the batch's name, if any.

    Only the archive's rows within the messages' offsets are compared, before anything is decoded.
    """
    spark = messages.sparkSession
    ranges = messages.agg(F.min("offset").alias("first"), F.max("offset").alias("last")).first()
    held = read_archive(spark, path).where(F.col("ingest_seq").between(ranges["first"], ranges["last"]))
    keys = held.select(F.col("ingest_partition").alias("partition"), F.col("ingest_seq").alias("offset"))
    missing = messages.join(keys, ["partition", "offset"], "left_anti")
    return None if missing.isEmpty() else append_archive(archive_rows(missing), path)
