"""The keyed live table: active readings with percentage free and freshness.

The live table has one row per (facility_id, ingest_minute); an upsert
replaces the whole row, and the latest write wins. Here that becomes
"filter first, then keep the greatest write order per key".
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freespace.functions.clock import floor_second, is_fresh, parse_observed, utc_date, utc_hour
from freespace.functions.measures import available_pct
from freespace.operators.keyed import latest_by_aggregate, latest_per_key
from freespace.schemas import DECODED_COLUMNS, LIVE_COLUMNS, LIVE_KEY, WRITE_ORDER


def live_candidates(readings: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Active readings with a facility id, as live-table rows, before keying.

    ``as_of`` is the time freshness is checked at. By default it is each
    message's time truncated to the second, which makes replays and backfills
    deterministic; a live run may pass ``F.current_timestamp()``.
    """
    observed = parse_observed("observed_at_text")
    check = floor_second("ingest_ts") if as_of is None else as_of
    return (
        readings.where((F.col("status") > 0) & F.col("facility_id").isNotNull())
        .withColumn("observed_at", observed)
        .withColumn("available_pct", available_pct("available", "capacity"))
        .withColumn("is_fresh", is_fresh(F.col("observed_at"), check))
        .select(*LIVE_COLUMNS)
    )


def live_rows(readings: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The keyed live table built from decoded readings (or archive rows)."""
    return latest_per_key(live_candidates(readings, as_of), LIVE_KEY)


def live_key_rejects(readings: DataFrame) -> DataFrame:
    """Active readings the live table cannot take: their facility id is null."""
    return readings.where((F.col("status") > 0) & F.col("facility_id").isNull()).select(*DECODED_COLUMNS)


def merge_live(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert ``fresh`` live rows into ``existing`` ones: latest write per key.

    Keys found only in ``existing`` are unchanged.
    """
    return latest_per_key(upserted_candidates(existing, fresh), LIVE_KEY)


def latest_per_facility(live: DataFrame) -> DataFrame:
    """Each facility's most recent live row: greatest minute, then write order.

    ``live`` may be the keyed table or its candidates before keying: the row
    that is greatest over all candidates also wins its own (facility, minute)
    key, so keying first would only add a shuffle.
    """
    return latest_by_aggregate(live.select(*LIVE_COLUMNS), ["facility_id"], ["ingest_minute", *WRITE_ORDER])


def upserted_candidates(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored live rows together with new candidate rows, before keying."""
    return existing.select(*LIVE_COLUMNS).unionByName(fresh.select(*LIVE_COLUMNS))


def stale_facilities(latest: DataFrame) -> DataFrame:
    """Facilities whose most recent live row is not known to be fresh."""
    return latest.where(~F.coalesce(F.col("is_fresh"), F.lit(False))).select(
        "facility_id", "facility_name", "ingest_minute", "observed_at", "is_fresh"
    )


def freshness_summary(readings: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Per facility, active readings that arrived fresh, stale or unknown.

    Over the readings the live table takes (status above 0, a facility id),
    counted before one row is kept per key, so repeated payloads count each
    time. Needs only facility_id, status, observed_at_text and ingest_ts,
    so callers may decode just those. ``as_of`` as in :func:`live_candidates`.
    """
    check = floor_second("ingest_ts") if as_of is None else as_of
    fresh = is_fresh(parse_observed("observed_at_text"), check)
    return (
        readings.where((F.col("status") > 0) & F.col("facility_id").isNotNull())
        .select("facility_id", "ingest_ts", fresh.alias("_fresh"))
        .groupBy("facility_id")
        .agg(
            F.count(F.lit(1)).alias("active_count"),
            F.count_if(F.col("_fresh")).alias("fresh_count"),
            F.count_if(~F.col("_fresh")).alias("stale_count"),
            F.count_if(F.col("_fresh").isNull()).alias("unknown_count"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
    )


def cluster_by_key(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Lay rows out as a keyed store does: each group together, ascending by ``order``.

    Range partitioning on the group *and* the order columns lets a very large
    group span several output files while keeping the global order.
    """
    cols = [*group, *order]
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)


def weekday_hour_availability(live: DataFrame) -> DataFrame:
    """Percentage free per facility, ISO day of week (1 = Monday) and hour, in UTC.

    Over live rows (active readings); null percentages are skipped in the
    mean and the extremes. One aggregate, combined map-side.
    """
    minute = F.col("ingest_minute")
    return (
        live.select(
            "facility_id",
            (F.weekday(utc_date(minute)) + F.lit(1)).alias("day_of_week"),
            utc_hour(minute).alias("hour_of_day"),
            "available_pct",
        )
        .groupBy("facility_id", "day_of_week", "hour_of_day")
        .agg(
            F.count(F.lit(1)).alias("reading_count"),
            F.avg("available_pct").alias("mean_pct"),
            F.min("available_pct").alias("min_pct"),
            F.max("available_pct").alias("max_pct"),
        )
    )
