"""Retention: readings older than a date leave the archive, and hourly summaries of them stay."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freespace.operators.rollup import merge_summaries, summarise_readings
from freespace.schemas import ARCHIVE_SCHEMA, SLOT_COLUMNS
from freespace.sources import batches


def retire_readings(spark: SparkSession, archive: str, summaries: str, keep_from: dt.date) -> None:
    """Replace readings from before ``keep_from`` (00:00 UTC) in the archive by rows of the table ``summaries``.

    Both are folders of batches. Summaries are stored first, and count from the moment their readings
    leave; so an interrupted run changes nothing, and may be repeated. The files that held the
    readings are among ``batches.superseded_folders`` from then on.
    """
    start = dt.datetime.combine(keep_from, dt.time(), dt.timezone.utc)
    batches.take_out(
        spark, archive, ARCHIVE_SCHEMA, F.col("ingest_minute") < F.timestamp_seconds(F.lit(int(start.timestamp()))),
        lambda old: batches.write_batch(summarise_readings(old), summaries, batches.new_writer()), SLOT_COLUMNS,
    )


def read_summaries(spark: SparkSession, archive: str, summaries: str) -> DataFrame:
    """The summaries of all readings that have left the archive, one row per date, hour and facility."""
    schema = summarise_readings(spark.createDataFrame([], ARCHIVE_SCHEMA)).schema
    return merge_summaries(batches.read_batches(spark, summaries, schema, batches.notes(spark, archive)).drop(batches.BATCH))
