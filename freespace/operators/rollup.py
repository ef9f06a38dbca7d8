"""Hourly means per slot and facility, and the serving table built from them.

A slot is an (hour of day, day of month) pair; it has no month or year, so
equal days of different months merge. The serving table keys a mean by slot
and *integer* facility id, which several hourly-mean groups can share
(renames, moved positions, id spellings such as '001' and '1').
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freespace.functions.clock import utc_date
from freespace.functions.measures import integer_id
from freespace.operators.keyed import latest_per_key
from freespace.schemas import (
    CALENDAR_GROUP,
    HOURLY_GROUP,
    HOURLY_MEAN_COLUMNS,
    ROLLUP_COLUMNS,
    ROLLUP_KEY,
    WRITE_ORDER,
)


def _mean():
    return F.avg("availability").alias("avg_availability")


def hourly_mean(archive: DataFrame) -> DataFrame:
    """Mean availability per slot and (name, id, latitude, longitude).

    Null keys form their own groups and text compares exactly. Null
    availability values are skipped; a group with none has a null mean.
    Nothing is filtered. One aggregate with a map-side partial step, so one
    shuffle of partial sums however the rows are spread.
    """
    return archive.groupBy(*HOURLY_GROUP).agg(_mean()).select(*HOURLY_MEAN_COLUMNS)


def rollup_summary(means: DataFrame) -> DataFrame:
    """Row count and distinct hours of the hourly means, in one pass."""
    return means.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("hour_of_day").alias("distinct_hours"),
    )


def rollup_key_rejects(means: DataFrame) -> DataFrame:
    """Hourly-mean groups whose facility id does not read as an integer."""
    return means.where(integer_id("facility_id").isNull())


def rollup_key_collisions(means: DataFrame) -> DataFrame:
    """Serving-table keys reached by two or more hourly-mean groups."""
    return (
        means.withColumn("_id", integer_id("facility_id"))
        .where(F.col("_id").isNotNull())
        .groupBy("hour_of_day", "day_of_month", F.col("_id").alias("facility_id"))
        .agg(
            F.count(F.lit(1)).alias("group_count"),
            F.count_distinct("facility_name").alias("name_count"),
        )
        .where(F.col("group_count") >= 2)
    )


def hourly_groups(archive: DataFrame) -> DataFrame:
    """Hourly-mean groups, each with the write order of its latest archive row.

    The order is tracked inside the same aggregate as the mean, so the
    archive is read and shuffled once for the means, their rejects, their
    summary and the serving rollup.
    """
    return archive.groupBy(*HOURLY_GROUP).agg(_mean(), F.max(F.struct(*WRITE_ORDER)).alias("_last_write"))


def rollup_from_groups(groups: DataFrame) -> DataFrame:
    """One mean per slot and integer facility id from :func:`hourly_groups`.

    When several groups share a key, the group holding the archive row with
    the greatest write order wins, with its name, position and mean.
    """
    keyed = groups.withColumn("_id", integer_id("facility_id")).where(F.col("_id").isNotNull())
    winners = latest_per_key(
        keyed.select(*[c for c in keyed.columns if c != "facility_id"], F.col("_last_write.*")),
        ["hour_of_day", "day_of_month", "_id"],
        WRITE_ORDER,
    )
    return winners.withColumn("facility_id", F.col("_id")).select(*ROLLUP_COLUMNS)


def build_rollup(archive: DataFrame) -> DataFrame:
    """One mean per slot and integer facility id, ready to upsert."""
    return rollup_from_groups(hourly_groups(archive))


def merge_rollup(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh rows replace stored rows with the same key; other stored rows stay.

    Running it again with the same fresh rows gives the same table.
    """
    kept = existing.select(*ROLLUP_COLUMNS).join(fresh.select(*ROLLUP_KEY), ROLLUP_KEY, "left_anti")
    return fresh.select(*ROLLUP_COLUMNS).unionByName(kept)


def union_slot_means(parts: Iterable[DataFrame]) -> DataFrame:
    """Concatenate separately computed hourly means by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), (p.select(*HOURLY_MEAN_COLUMNS) for p in parts))


def calendar_hourly_mean(archive: DataFrame) -> DataFrame:
    """Hourly means per calendar date (UTC) instead of day of month.

    Months no longer merge, and a rebuild can be limited to recent dates.
    """
    return (
        archive.withColumn("ingest_date", utc_date("ingest_minute"))
        .groupBy(*CALENDAR_GROUP)
        .agg(_mean())
    )


def archive_dedup(archive: DataFrame) -> DataFrame:
    """One row per message (ingest_partition, ingest_seq): retried appends collapse.

    Rows sharing a message key are exact copies, so any of them may be kept;
    distinct messages with equal payloads stay apart.
    """
    return archive.dropDuplicates(["ingest_partition", "ingest_seq"])


def summarise_readings(archive: DataFrame) -> DataFrame:
    """What is kept of readings that leave the archive: counts, sum and extremes of availability by date, hour and facility.

    Groups are those of :func:`calendar_hourly_mean`, so means can still be worked out; see
    :func:`means_with_summaries`. Repeated, inactive and malformed readings count like any other.
    """
    return archive.withColumn("ingest_date", utc_date("ingest_minute")).groupBy(*CALENDAR_GROUP).agg(
        F.count(F.lit(1)).alias("reading_count"), F.count("availability").alias("value_count"), F.sum("availability").alias("availability_sum"),
        F.min("availability").alias("least"), F.max("availability").alias("greatest"),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One row per group, from summaries made at different times."""
    totals = [F.sum(c).alias(c) for c in ("reading_count", "value_count", "availability_sum")]
    return summaries.groupBy(*CALENDAR_GROUP).agg(*totals, F.min("least").alias("least"), F.max("greatest").alias("greatest"))


def means_with_summaries(archive: DataFrame, summaries: DataFrame, group: Sequence[str] = HOURLY_GROUP) -> DataFrame:
    """The hourly means of an archive some of whose readings are only left as summaries.

    They equal :func:`hourly_mean` of the whole archive, or with ``CALENDAR_GROUP`` as ``group``
    :func:`calendar_hourly_mean`.
    """
    parts = summarise_readings(archive).unionByName(summaries).withColumn("day_of_month", F.dayofmonth("ingest_date"))
    return parts.groupBy(*group).agg(F.try_divide(F.sum("availability_sum"), F.sum("value_count")).alias("avg_availability"))
