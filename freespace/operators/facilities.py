"""Per-facility views of the decoded feed: directory, names, closures, latency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freespace.functions.clock import MICROS_PER_MINUTE, micros_between, parse_observed
from freespace.schemas import WRITE_ORDER


def _identified(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("facility_id").isNotNull())


def facility_directory(decoded: DataFrame) -> DataFrame:
    """Facilities seen on the feed, with the attributes of their latest message."""
    latest = F.max_by(
        F.struct("facility_name", "object_id", "longitude", "latitude", "capacity"),
        F.struct(*WRITE_ORDER),
    )
    return (
        _identified(decoded)
        .groupBy("facility_id")
        .agg(
            latest.alias("_latest"),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
            F.count(F.lit(1)).alias("message_count"),
        )
        .select("facility_id", "_latest.*", "first_seen", "last_seen", "message_count")
    )


def facility_name_history(decoded: DataFrame) -> DataFrame:
    """Every (id, name) pair published, exact text, with when it was seen."""
    return (
        _identified(decoded)
        .where(F.col("facility_name").isNotNull())
        .groupBy("facility_id", "facility_name")
        .agg(
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
            F.count(F.lit(1)).alias("message_count"),
        )
    )


def source_lag_by_facility(decoded: DataFrame) -> DataFrame:
    """How far the source time runs behind the message time, per facility."""
    lag = micros_between(F.col("ingest_ts"), F.col("_observed"))
    return (
        _identified(decoded)
        .withColumn("_observed", parse_observed("observed_at_text"))
        .where(F.col("_observed").isNotNull())
        .withColumn("_lag", lag)
        .groupBy("facility_id")
        .agg(
            F.count(F.lit(1)).alias("reading_count"),
            F.min("_lag").alias("min_lag_us"),
            F.max("_lag").alias("max_lag_us"),
            (F.avg("_lag") / F.lit(1_000_000.0)).alias("mean_lag_s"),
        )
    )


# Ordering buckets of five minutes, the feed's poll interval. A facility that
# holds a third of a year of 100 TB still puts only a few hundred MB into one
# bucket, while its per-bucket summary stays near 105,000 rows a year.
ORDER_BUCKET_US = 5 * MICROS_PER_MINUTE


def inactive_periods(decoded: DataFrame, bucket_us: int = ORDER_BUCKET_US) -> DataFrame:
    """Maximal runs of consecutive inactive readings per facility.

    Readings are ordered per facility by (ingest_ts, ingest_partition,
    ingest_seq); a reading is inactive unless its status is above 0. A single
    facility may hold a large share of the feed, so its history is never
    ordered in one task: rows are numbered within time buckets of
    ``bucket_us``, bucket totals are accumulated per facility (one small row
    per bucket), and a run is identified by the gap between a row's overall
    number and its number among inactive rows, which stays constant along a
    run. Runs are then plain aggregates.
    """
    rows = _identified(decoded).select(
        "facility_id", "ingest_ts", "ingest_partition", "ingest_seq",
        F.when(F.col("status") > 0, F.lit(0)).otherwise(F.lit(1)).alias("_inactive"),
        F.floor(F.unix_micros("ingest_ts") / F.lit(bucket_us)).alias("_bucket"),
    )
    in_bucket = Window.partitionBy("facility_id", "_bucket").orderBy(*WRITE_ORDER)
    numbered = rows.select(
        "*",
        F.row_number().over(in_bucket).alias("_n_local"),
        F.sum("_inactive").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)).alias("_i_local"),
        F.lead("ingest_ts").over(in_bucket).alias("_next_local"),
    )
    before = Window.partitionBy("facility_id").orderBy("_bucket")
    prior = before.rowsBetween(Window.unboundedPreceding, -1)
    # Summarised from the numbered rows, which are already partitioned by
    # (facility, bucket): no second scan or decode, no extra shuffle.
    buckets = (
        numbered.groupBy("facility_id", "_bucket")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("_inactive").alias("_i"),
            F.min("ingest_ts").alias("_first_ts"),
        )
        .select(
            "facility_id", "_bucket",
            F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_n_before"),
            F.coalesce(F.sum("_i").over(prior), F.lit(0)).alias("_i_before"),
            F.lead("_first_ts").over(before).alias("_next_bucket_ts"),
        )
    )
    placed = numbered.join(buckets, ["facility_id", "_bucket"]).select(
        "facility_id", "ingest_ts", "_inactive",
        (F.col("_n_before") + F.col("_n_local")).alias("_n"),
        (F.col("_n_before") + F.col("_n_local") - F.col("_i_before") - F.col("_i_local")).alias("_run"),
        F.coalesce(F.col("_next_local"), F.col("_next_bucket_ts")).alias("_next_ts"),
    )
    return (
        placed.where(F.col("_inactive") == 1)
        .groupBy("facility_id", "_run")
        .agg(
            F.min("ingest_ts").alias("started_at"),
            F.max("ingest_ts").alias("ended_at"),
            F.count(F.lit(1)).alias("reading_count"),
            F.max_by("_next_ts", "_n").alias("next_active_at"),
        )
        .select("facility_id", "started_at", "ended_at", "reading_count", "next_active_at")
    )


def capacity_changes(decoded: DataFrame, bucket_us: int = ORDER_BUCKET_US) -> DataFrame:
    """Readings whose capacity differs from the facility's previous known capacity.

    Over readings with a facility id and a capacity, ordered per facility by
    (ingest_ts, ingest_partition, ingest_seq); the first such reading of a
    facility is not a change. The previous value is found within time
    buckets of ``bucket_us``, and for a bucket's first reading from the last
    reading of the facility's previous non-empty bucket, so no task orders a
    whole facility's history.
    """
    rows = _identified(decoded).where(F.col("capacity").isNotNull()).select(
        "facility_id", "ingest_ts", "ingest_partition", "ingest_seq", "capacity",
        F.floor(F.unix_micros("ingest_ts") / F.lit(bucket_us)).alias("_bucket"),
    )
    in_bucket = Window.partitionBy("facility_id", "_bucket").orderBy(*WRITE_ORDER)
    local = rows.withColumn("_prev_local", F.lag("capacity").over(in_bucket))
    before = Window.partitionBy("facility_id").orderBy("_bucket")
    buckets = (
        local.groupBy("facility_id", "_bucket")
        .agg(F.max_by("capacity", F.struct(*WRITE_ORDER)).alias("_last"))
        .select("facility_id", "_bucket", F.lag("_last").over(before).alias("_prev_bucket"))
    )
    first_in_bucket = F.col("_prev_local").isNull()
    previous = F.when(first_in_bucket, F.col("_prev_bucket")).otherwise(F.col("_prev_local"))
    return (
        local.join(buckets, ["facility_id", "_bucket"])
        .withColumn("previous_capacity", previous)
        .where(F.col("previous_capacity").isNotNull() & (F.col("previous_capacity") != F.col("capacity")))
        .select(
            "facility_id",
            F.col("ingest_ts").alias("changed_at"),
            "ingest_partition",
            "ingest_seq",
            "previous_capacity",
            "capacity",
        )
    )
