"""Jobs over a folder of tables, one function per report or pipeline step.

Each function takes a session and ``tables_dir``, a folder holding the feed's
tables as ``<name>.parquet`` (``feed_messages``, ``feed_polls``,
``reading_archive``, ``live_state``, ``rollup_state``), and returns a
DataFrame. Jobs that write (archives, keyed tables, streams) write into a new
folder under the session's checkpoint folder and return what they wrote, read
back from storage.
"""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freespace.functions.clock import MICROS_PER_DAY
from freespace.functions.decode import encode_reading
from freespace.operators import curves, facilities, feed_health, live, messages, overflow, places, rekey, reports, rollup, snapshots, stats
from freespace.plans.workspace import checkpoint_root, work_dir
from freespace.schemas import ARCHIVE_COLUMNS, CALENDAR_GROUP, HOURLY_GROUP, HOURLY_MEAN_COLUMNS, LIVE_COLUMNS, LIVE_KEY, READING_COLUMNS, SLOT_COLUMNS, WRITE_ORDER
from freespace.sources import batches, files, retention, sinks, tables
from freespace.streaming import full_periods, upkeep
from freespace.streaming import jobs as streams

# Parameters of the report jobs: the facility, day and hour they show.
PROFILE_FACILITY = "Parkhaus Ivelton Cathedral"
PROFILE_DAY = 2
MAP_DAY = 2
MAP_HOUR = 0
PREVIEW_ROWS = 5
WALKING_DISTANCE_M = 1000.0
# In how many micro-batches the upkeep job's streams read the topic.
MICRO_BATCHES = 4
# First date refreshed by the incremental calendar rollup.
REFRESH_FROM = "2026-02-20"
# First date whose readings the retention job keeps one by one.
KEEP_FROM = dt.date(2026, 2, 1)
# How many partitions the rekeyed topic has.
REKEYED_PARTITIONS = 2


def table(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_messages(spark, table(tables_dir, "feed_messages"))


def _decoded(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Decoded topic messages; only ``columns`` of the reading when given."""
    if columns:
        return messages.decode_messages(_messages(spark, tables_dir), columns)
    return messages.decode_messages(_messages(spark, tables_dir))


def _history(spark: SparkSession, tables_dir: str, columns: list[str], since=None) -> DataFrame:
    """Archive rows together with the topic's messages archived the same way.

    Only ``columns`` are kept, so the messages decode just the reading fields
    needed. ``since`` (a timestamp column) bounds both scans by message time
    before anything is decoded.
    """
    archived = _archive(spark, tables_dir)
    fresh = _messages(spark, tables_dir)
    if since is not None:
        archived = archived.where(F.col("ingest_ts") >= since)
        fresh = fresh.where(F.col("timestamp") >= since)
    reading = [c for c in columns if c in READING_COLUMNS]
    decoded = messages.with_slot(messages.decode_messages(fresh, reading))
    return archived.select(*columns).unionByName(decoded.select(*columns))


def _stored(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write a narrow table that a job reads more than once, and read it back."""
    out = work_dir(df.sparkSession, name)
    if partition_by:
        sinks.write_archive(df, out, partition_by)
    else:
        df.write.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_polls(spark, table(tables_dir, "feed_polls"))


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_archive(spark, table(tables_dir, "reading_archive"))


def _live_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_live_rows(spark, table(tables_dir, "live_state"))


def _rollup_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_rollup(spark, table(tables_dir, "rollup_state"))


# ---- landed responses ------------------------------------------------------


def publish_poll_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one message per reading of each landed response to a message folder."""
    out = work_dir(spark, "poll_messages")
    sinks.publish_messages(snapshots.poll_messages(_polls(spark, tables_dir)), path=out)
    return spark.read.parquet(out)


def poll_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every landed poll, how many readings its response carried (null when unreadable)."""
    return snapshots.poll_record_counts(_polls(spark, tables_dir))


def archive_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill an archive of its own straight from landed responses."""
    out = work_dir(spark, "poll_archive")
    rows = snapshots.poll_archive_rows(_polls(spark, tables_dir))
    sinks.write_archive(rows, out)
    return spark.read.schema(rows.schema).parquet(out).select(*rows.columns)


def _reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The facilities each readable poll reports, stored so that response bodies are parsed once."""
    return _stored(snapshots.poll_facilities(_polls(spark, tables_dir)), "poll_facilities")


def facility_uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per facility and day, the share of readable polls in which it reported an active status."""
    return snapshots.facility_uptime(_reported(spark, tables_dir))


def facility_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of consecutive readable polls that each facility was missing from."""
    return snapshots.facility_gaps(_reported(spark, tables_dir))


# ---- topic messages ----------------------------------------------------------


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message as flat reading columns with its message metadata."""
    return _decoded(spark, tables_dir)


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Add unreadable or mistyped messages to the quarantine at ``target``, or to a new one; return the quarantine.

    Messages that the quarantine holds already aren't added again.
    """
    out = target or work_dir(spark, "quarantine")
    bad = messages.quarantine_messages(_messages(spark, tables_dir))
    if batches.holds_batches(spark, out):
        held = batches.read_batches(spark, out, bad.schema)
        bad = bad.join(held.select("partition", "offset", "timestamp"), ["partition", "offset", "timestamp"], "left_anti").select(*bad.columns)
    batches.write_batch(bad, out, batches.new_writer())
    return batches.read_batches(spark, out, bad.schema).drop(batches.BATCH)


def encode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-publish archived readings as keyless JSON messages; return what was published."""
    out = work_dir(spark, "republished")
    messages_out = _archive(spark, tables_dir).select(
        "ingest_partition", "ingest_seq", F.col("ingest_ts").alias("timestamp"), encode_reading().alias("value")
    )
    sinks.publish_messages(messages_out, path=out)
    return spark.read.parquet(out).select("ingest_partition", "ingest_seq", "timestamp", "value")


def minute_and_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's ingest minute and slot (hour of day, day of month, UTC)."""
    return messages.minute_and_slot(_messages(spark, tables_dir))


def archive_messages(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Decode every message and append it to the archive at ``target``, or to a new one; return the rows appended."""
    out = target or work_dir(spark, "archive")
    feed = _messages(spark, tables_dir)
    if feed.isEmpty():
        return tables.read_archive(spark, out, [])
    return tables.read_archive(spark, out, [tables.append_archive(messages.archive_rows(feed), out)])


def rekey_topic(
    spark: SparkSession, tables_dir: str, target: str | None = None, topic: str = "readings_by_facility", partition_count: int = REKEYED_PARTITIONS,
) -> DataFrame:
    """Publish the topic anew with the facility id as message key; return the new messages and where each came from.

    Writes a message folder ``messages`` below ``target`` (or a new folder), and each key's partition as
    ``keys``, for messages published later. The old topic stays as it is.
    """
    out = target or work_dir(spark, "rekeyed_topic")
    feed = _messages(spark, tables_dir)
    keyed = _stored(rekey.message_keys(feed), "message_keys")
    assigned = _stored(rekey.assign_partitions(keyed, partition_count), "assigned_partitions")
    assigned.where("key is not null").select("key", "partition").write.parquet(f"{out}/keys")
    published = rekey.rekeyed(feed, keyed, assigned)
    published.withColumns({"topic": F.lit(topic), "timestampType": F.lit(0)}).write.parquet(f"{out}/messages")
    return spark.read.schema(published.schema).parquet(f"{out}/messages")


def active_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages whose status is above 0."""
    return messages.active_only(_decoded(spark, tables_dir))


def parse_observed_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's source time text and the instant it parses to (or null)."""
    return messages.parse_observed_time(_decoded(spark, tables_dir, "observed_at_text"))


def percent_available(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's percentage of free spaces, dividing first; null without capacity."""
    return messages.percent_available(_decoded(spark, tables_dir, "available", "capacity"))


def freshness_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's freshness, checked at its own time truncated to the second."""
    return messages.freshness_flags(_decoded(spark, tables_dir, "observed_at_text"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages created earlier than a message before them on their partition, and by how much."""
    return messages.late_arrivals(_messages(spark, tables_dir))


def repeated_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads published two or more times, with how often and when."""
    return messages.repeated_payloads(_messages(spark, tables_dir))


def partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition, the offsets and times held, and how many payloads are null."""
    return messages.partition_offsets(_messages(spark, tables_dir))


# ---- live table --------------------------------------------------------------


def live_rows(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the topic's active readings into the live table at ``target``, or a new one; quarantine rows without an id.

    The table lies in ``table`` and the rejected rows in ``rejects`` below the target. Returns the rows written.
    """
    out = target or work_dir(spark, "live")
    # Stored, so that the topic is decoded once for the table and its rejects.
    active = _stored(messages.active_only(_decoded(spark, tables_dir)), "active_readings")
    tables.write_rejects(live.live_key_rejects(active), f"{out}/rejects")
    # A batch holds one row per key, so the rows returned need no merging.
    return tables.read_live_rows(spark, f"{out}/table", [tables.upsert_live(live.live_rows(active), f"{out}/table")])


def live_key_rejects(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Active readings the live table cannot take because their facility id is null, written to ``target`` or a new folder."""
    rejects = live.live_key_rejects(_decoded(spark, tables_dir))
    return tables.write_rejects(rejects, target or work_dir(spark, "live_rejects"))


def live_clustered_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the live table with each facility's rows together, by minute."""
    out = work_dir(spark, "live_export")
    sinks.write_clustered(live.live_rows(_decoded(spark, tables_dir)), out, ["facility_id"], ["ingest_minute"])
    return tables.read_live_rows(spark, out).orderBy(*LIVE_KEY)


def freshness_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per facility, active readings that arrived fresh, stale or with an unknown source time."""
    return live.freshness_summary(_decoded(spark, tables_dir, "facility_id", "status", "observed_at_text"))


def _upserted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.upserted_candidates(_live_state(spark, tables_dir), live.live_candidates(_decoded(spark, tables_dir)))


def latest_status_per_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each facility's current row after merging the topic into the live table."""
    return live.latest_per_facility(_upserted(spark, tables_dir))


def stale_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facilities whose current live row is not known to be fresh."""
    return live.stale_facilities(live.latest_per_facility(_upserted(spark, tables_dir)))


def compact_live_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the topic into a copy of the live table, then compact it in place."""
    out = work_dir(spark, "live_compaction")
    path = _seeded_live(spark, tables_dir, out)
    tables.upsert_live(live.live_rows(_decoded(spark, tables_dir)), path)
    tables.compact_live(spark, path)
    return tables.read_live(spark, path)


def weekday_hour_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage free by facility, weekday and hour over the merged live table."""
    merged = live.merge_live(_live_state(spark, tables_dir), live.live_candidates(_decoded(spark, tables_dir)))
    return live.weekday_hour_availability(merged)


def rebuild_live_from_archive(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild the keyed live table from archived history, at ``target`` or anew; return the rows written."""
    out = target or work_dir(spark, "live_rebuild")
    return tables.read_live_rows(spark, out, [tables.upsert_live(live.live_rows(_archive(spark, tables_dir)), out)])


def repair_after_outage(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Add polled readings that never reached the topic to the archive and the live table; return them.

    ``archive`` and ``live`` lie below ``target``, or below a new folder, and last between runs; the first run
    starts them from the topic and the table ``live_state``. ``in_live`` tells whether the live table
    holds the reading now. The archive is written last and decides what is missing, so an interrupted run can be repeated.
    """
    out = target or work_dir(spark, "repair")
    archive, path = f"{out}/archive", f"{out}/live"
    if not batches.holds_batches(spark, path):
        tables.upsert_live(_live_state(spark, tables_dir), path)
    if not batches.holds_batches(spark, archive):
        tables.upsert_live(live.live_rows(_decoded(spark, tables_dir)), path)
        tables.append_archive(messages.archive_rows(_messages(spark, tables_dir)), archive)
    missing = _stored(snapshots.readings_missing(_polls(spark, tables_dir), tables.read_archive(spark, archive)), "missing_readings")
    if not missing.isEmpty():
        tables.upsert_live(live.live_rows(missing), path)
        tables.append_archive(missing.select(*ARCHIVE_COLUMNS), archive)
    key = ["ingest_partition", "ingest_seq"]
    held = tables.read_live(spark, path).select(*key, F.lit(True).alias("in_live"))
    columns = [c for c in missing.columns if c not in (*key, *SLOT_COLUMNS)]
    return missing.join(held, key, "left").select(*columns, F.coalesce("in_live", F.lit(False)).alias("in_live"))


# ---- facilities ----------------------------------------------------------------


def facility_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facilities seen on the topic with the attributes of their latest message."""
    return facilities.facility_directory(
        _decoded(spark, tables_dir, "facility_id", "facility_name", "object_id", "longitude", "latitude", "capacity")
    )


def facility_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name each facility id was published under, with when it was seen."""
    return facilities.facility_name_history(_decoded(spark, tables_dir, "facility_id", "facility_name"))


def inactive_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per facility, the unbroken runs of inactive readings and the reading that ended each."""
    return facilities.inactive_periods(_stored(_decoded(spark, tables_dir, "facility_id", "status"), "statuses"))


def facility_capacity_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose capacity differs from the facility's previous known capacity."""
    return facilities.capacity_changes(_stored(_decoded(spark, tables_dir, "facility_id", "capacity"), "capacities"))


def source_lag_by_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per facility, how far the source time runs behind the message time."""
    return facilities.source_lag_by_facility(_decoded(spark, tables_dir, "facility_id", "observed_at_text"))


def facility_id_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of a facility id published, with the number it stands for, to plan a cleanup of the key."""
    return feed_health.facility_id_spellings(_decoded(spark, tables_dir, "facility_id"))


def nearby_alternatives(spark: SparkSession, tables_dir: str, max_distance_m: float = WALKING_DISTANCE_M) -> DataFrame:
    """For every car park, the open ones within walking distance that have spaces free now, nearest first."""
    return places.nearby_alternatives(_decoded(spark, tables_dir), max_distance_m)


def overflow_to_neighbours(spark: SparkSession, tables_dir: str, max_distance_m: float = WALKING_DISTANCE_M) -> DataFrame:
    """How free the neighbours of each car park are while it is full, and at other times, by hour of day."""
    readings = _stored(overflow.numbered_readings(_decoded(spark, tables_dir, *overflow.OVERFLOW_READING_COLUMNS)), "overflow_readings")
    return overflow.overflow_to_neighbours(readings, max_distance_m)


def free_spaces_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free spaces of all car parks together, hour by hour, each by its last known reading."""
    return places.free_spaces_by_hour(_decoded(spark, tables_dir, "facility_id", "status", "available", "capacity"))


def daily_feed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls made, missed and failed, and messages on the topic, for every day of the feed."""
    return feed_health.daily_feed_report(_polls(spark, tables_dir), _messages(spark, tables_dir))


# ---- archive and rollups ---------------------------------------------------------


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the archive's schema and a few rows; return those rows."""
    return sinks.preview(_archive(spark, tables_dir), PREVIEW_ROWS)


def hourly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean availability per slot and (name, id, position) over the whole archive."""
    return rollup.hourly_mean(_archive(spark, tables_dir))


def rollup_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and distinct hours of the hourly means."""
    return rollup.rollup_summary(rollup.hourly_mean(_archive(spark, tables_dir)))


def rollup_key_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly-mean groups whose facility id is not an integer."""
    return rollup.rollup_key_rejects(rollup.hourly_mean(_archive(spark, tables_dir)))


def rollup_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving-table keys that two or more hourly-mean groups map to."""
    return rollup.rollup_key_collisions(rollup.hourly_mean(_archive(spark, tables_dir)))


def build_rollup(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Reduce the archive to the serving table; write rejects apart; report size.

    ``target`` is a folder to keep: a later run upserts the table in it by key and adds its
    rejects in a folder of their own. Without one, each run builds a new table.
    """
    return refresh_rollup(spark, _archive(spark, tables_dir), target or work_dir(spark, "rollup"))


def refresh_rollup(spark: SparkSession, archive: DataFrame, out: str) -> DataFrame:
    """Upsert the archive's hourly means into the serving table ``table`` below ``out``; return that table.

    Groups without an integer id go to ``rejects``; the size of the means is printed. The hourly groups
    are computed once and kept for the three outputs; they hold one row per slot and facility variant, far
    fewer than the archive.
    """
    groups = rollup.hourly_groups(archive).persist()
    try:
        means = groups.select(*HOURLY_MEAN_COLUMNS)
        rollup.rollup_key_rejects(means).write.parquet(f"{out}/rejects/run={uuid.uuid4().hex}")
        summary = rollup.rollup_summary(means).first()
        print(f"hourly means: {summary.row_count} rows over {summary.distinct_hours} distinct hours")
        sinks.upsert_rollup(rollup.rollup_from_groups(groups), f"{out}/table")
    finally:
        groups.unpersist()
    return files.read_rollup(spark, f"{out}/table")


def rollup_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rerun the rollup against a copy of the stored serving table."""
    out = work_dir(spark, "rollup_merge")
    sinks.upsert_rollup(_rollup_state(spark, tables_dir), f"{out}/table")
    sinks.upsert_rollup(rollup.build_rollup(_archive(spark, tables_dir)), f"{out}/table")
    return files.read_rollup(spark, f"{out}/table")


def union_slot_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means computed separately for each hour of day, then concatenated.

    The columns needed are laid out in hour folders first, so that each part
    reads only its own.
    """
    archive = _stored(_archive(spark, tables_dir).select(*HOURLY_GROUP, "availability"), "hours", "hour_of_day")
    parts = [rollup.hourly_mean(archive.where(F.col("hour_of_day") == h)) for h in range(24)]
    return rollup.union_slot_means(parts)


def archive_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the archive as hour/day folders and read it back."""
    out = work_dir(spark, "archive_copy")
    sinks.write_archive(_archive(spark, tables_dir), out)
    return tables.read_archive(spark, out)


def calendar_hourly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means per calendar date instead of day of month."""
    return rollup.calendar_hourly_mean(_archive(spark, tables_dir))


def _recent_history(spark: SparkSession, tables_dir: str, start_date: str) -> DataFrame:
    """Archive rows and newly archived messages from ``start_date`` (UTC) on."""
    start = F.timestamp_micros(F.unix_date(F.lit(start_date).cast("date")).cast("long") * F.lit(MICROS_PER_DAY))
    columns = ["ingest_ts", "ingest_minute", *[c for c in CALENDAR_GROUP if c != "ingest_date"], "availability"]
    return _history(spark, tables_dir, columns, since=start)


def incremental_calendar_rollup(
    spark: SparkSession, tables_dir: str, start_date: str = REFRESH_FROM, target: str | None = None,
) -> DataFrame:
    """Refresh calendar-grain means for dates from ``start_date`` on.

    Whole dates at or after ``start_date`` are overwritten in the calendar
    rollup (partitioned by date) at ``target``; earlier dates are left as stored there.
    Without a target the refreshed dates make a new table.
    """
    out = target or work_dir(spark, "calendar_rollup")
    means = rollup.calendar_hourly_mean(_recent_history(spark, tables_dir, start_date))
    means = means.where(F.col("ingest_date") >= F.lit(start_date).cast("date"))
    (
        means.repartition("ingest_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest_date")
        .parquet(out)
    )
    return spark.read.schema(means.schema).parquet(out).select(*means.columns)


def archive_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with rows appended twice by retried writes collapsed."""
    return rollup.archive_dedup(_archive(spark, tables_dir))


def retire_old_readings(
    spark: SparkSession, tables_dir: str, archive: str | None = None, summaries: str | None = None, keep_from: dt.date = KEEP_FROM,
) -> DataFrame:
    """Replace readings older than ``keep_from`` by hourly summaries; return all summaries.

    ``archive`` is a folder of batches, changed in place. Without it, the job works on a copy of the
    table ``reading_archive``.
    """
    out = work_dir(spark, "retention")
    if archive is None:
        archive = f"{out}/archive"
        tables.append_archive(_archive(spark, tables_dir), archive)
    summaries = summaries or f"{archive.rstrip('/')}_summaries"
    retention.retire_readings(spark, archive, summaries, keep_from)
    return retention.read_summaries(spark, archive, summaries)


def full_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means over the archive and every topic message, archived alike."""
    return rollup.hourly_mean(_history(spark, tables_dir, [*HOURLY_GROUP, "availability"]))


def availability_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of free spaces per facility and hour."""
    return stats.availability_percentiles(_archive(spark, tables_dir))


def availability_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast per facility from the archive plus the archived topic messages."""
    checkpoint_root(spark)
    history = _history(spark, tables_dir, ["facility_id", *WRITE_ORDER, "availability", "hour_of_day"])
    return stats.availability_forecast(history)


def five_minute_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each car park's free spaces every five minutes, over the archive and the topic, one day in a row."""
    columns = ["facility_id", *WRITE_ORDER, "availability"]
    topic = _decoded(spark, tables_dir, "facility_id", "availability").select(*columns, F.lit(0).alias("precedence"))
    history = _archive(spark, tables_dir).select(*columns, F.lit(1).alias("precedence")).unionByName(topic)
    return curves.five_minute_curves(_stored(history, "history"))


def forecast_backtest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Forecast the hours that the topic covers from the archive; print the errors, and write those of every facility.

    The forecasts go to ``forecasts`` and the errors to ``errors`` below ``target``, or below a new folder.
    """
    out = target or work_dir(spark, "backtest")
    history = _archive(spark, tables_dir).select("facility_id", "availability", "hour_of_day", "ingest_ts")
    forecasts = stats.forecast_backtest(history, _decoded(spark, tables_dir, "facility_id", "availability"))
    name = batches.write_batch(forecasts, f"{out}/forecasts", batches.new_writer())
    forecasts = batches.read_batches(spark, f"{out}/forecasts", forecasts.schema, [name]).drop(batches.BATCH)
    errors = stats.forecast_errors(forecasts)
    name = batches.write_batch(errors, f"{out}/errors", batches.new_writer())
    overall = batches.read_batches(spark, f"{out}/errors", errors.schema, [name]).orderBy(F.desc("hours")).first()
    if overall:
        print(f"mean absolute error over {overall.hours} hours: forecast {overall.forecast_error:.3f}, usual mean {overall.usual_mean_error:.3f}")
    return forecasts


def refresh_map_data(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Archive new messages, refresh the stored hourly means from the whole archive, and publish map data for every slot.

    ``archive``, ``rollup`` and ``map`` lie below ``target``, or below a new folder, and last between runs;
    the first run starts them from the tables ``reading_archive`` and ``rollup_state``. Without new
    messages, a run appends nothing and publishes the same points.
    """
    out = target or work_dir(spark, "map_data")
    archive = f"{out}/archive"
    if not batches.holds_batches(spark, archive):
        tables.append_archive(_archive(spark, tables_dir), archive)
    feed = _messages(spark, tables_dir)
    appended = None if feed.isEmpty() else tables.append_missing(feed, archive)
    print("new messages archived" if appended else "no new messages")
    if not files.path_exists(spark, f"{out}/rollup/table"):
        sinks.upsert_rollup(_rollup_state(spark, tables_dir), f"{out}/rollup/table")
    serving = refresh_rollup(spark, tables.read_archive(spark, archive), f"{out}/rollup")
    points = reports.map_points_all_slots(serving)
    # Readers of the map take its latest batch, so they see the last run's points until these are complete.
    name = batches.write_batch(points, f"{out}/map", batches.new_writer())
    return batches.read_batches(spark, f"{out}/map", points.schema, [name]).drop(batches.BATCH)


# ---- reports from the serving table ----------------------------------------------


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One facility's means through the hours of one day, ascending by hour."""
    return reports.hourly_profile(_rollup_state(spark, tables_dir), PROFILE_FACILITY, PROFILE_DAY)


def map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located facilities of one slot with rounded means and marker labels."""
    return reports.map_points(_rollup_state(spark, tables_dir), MAP_DAY, MAP_HOUR)


def slot_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored means of one slot, located or not."""
    return reports.slot_means(_rollup_state(spark, tables_dir), MAP_DAY, MAP_HOUR)


def rounded_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored mean with whole-number free spaces, halves to even."""
    return reports.rounded_means(_rollup_state(spark, tables_dir))


def map_points_all_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map points for every slot at once."""
    return reports.map_points_all_slots(_rollup_state(spark, tables_dir))


def hourly_profile_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per facility and day, the 24 hourly means as one array."""
    return reports.hourly_profile_grid(_rollup_state(spark, tables_dir))


# ---- streaming ----------------------------------------------------------------------

DRAIN = {"availableNow": True}


def _message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_message_stream(spark, table(tables_dir, "feed_messages"))


def stream_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the topic as a stream until it is drained; return the archive."""
    out = work_dir(spark, "stream_archive")
    q = streams.start_archive(_message_stream(spark, tables_dir), f"{out}/archive", f"{out}/checkpoint", DRAIN)
    q.awaitTermination()
    return tables.read_archive(spark, f"{out}/archive")


def stream_archive_timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive-only stream on its 600-second schedule, stopped once caught up."""
    out = work_dir(spark, "stream_archive_timed")
    q = streams.start_archive(
        _message_stream(spark, tables_dir), f"{out}/archive", f"{out}/checkpoint", streams.ARCHIVE_TRIGGER
    )
    try:
        streams.await_batches(q, 1)
    finally:
        q.stop()
    return tables.read_archive(spark, f"{out}/archive")


def _seeded_live(spark: SparkSession, tables_dir: str, out: str) -> str:
    path = f"{out}/live"
    tables.upsert_live(_live_state(spark, tables_dir), path)
    return path


def stream_live_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the topic into a copy of the live table as a stream; return the table."""
    out = work_dir(spark, "stream_live")
    path = _seeded_live(spark, tables_dir, out)
    q = streams.start_live_upsert(
        _message_stream(spark, tables_dir), path, f"{out}/checkpoint", f"{out}/rejects", DRAIN
    )
    q.awaitTermination()
    return tables.read_live(spark, path)


def stream_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One topic stream into the archive and the live table; return the archive."""
    out = work_dir(spark, "stream_fanout")
    path = _seeded_live(spark, tables_dir, out)
    queries = streams.start_pipeline(
        _message_stream(spark, tables_dir), f"{out}/archive", path, f"{out}/checkpoints", f"{out}/rejects", DRAIN
    )
    streams.run_until_stopped(queries, poll_s=0.2)
    return tables.read_archive(spark, f"{out}/archive")


def stream_polls_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one message per reading as responses land, as a stream; return the messages."""
    out = work_dir(spark, "stream_polls")
    polls = files.read_poll_stream(spark, table(tables_dir, "feed_polls"))
    q = streams.start_polls_to_messages(polls, f"{out}/messages", f"{out}/checkpoint", DRAIN)
    q.awaitTermination()
    return spark.read.parquet(f"{out}/messages")


def stream_hourly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep hourly means up to date as messages arrive, as a stream; return the current means."""
    out = work_dir(spark, "stream_means")
    q = streams.start_hourly_means(_message_stream(spark, tables_dir), f"{out}/means", f"{out}/checkpoint", DRAIN)
    q.awaitTermination()
    return streams.read_hourly_means(spark, f"{out}/means")


def stream_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain each facility's current live row as a stream; return the current rows."""
    out = work_dir(spark, "stream_status")
    q = streams.start_latest_status(_message_stream(spark, tables_dir), f"{out}/status", f"{out}/checkpoint", DRAIN)
    q.awaitTermination()
    return streams.read_latest_status(spark, f"{out}/status", seed=_live_state(spark, tables_dir))


def stream_full_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the stretches in which each car park was full up to date as a stream; return them."""
    out = work_dir(spark, "full_periods")
    full_periods.start_full_periods(_message_stream(spark, tables_dir), f"{out}/periods", f"{out}/checkpoint", DRAIN).awaitTermination()
    return full_periods.read_full_periods(spark, f"{out}/periods")


def stream_polls_to_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish landed responses to a topic, archive every reading and keep a copy of the live table current, as streams; return the table."""
    out = work_dir(spark, "polls_to_live")
    path = _seeded_live(spark, tables_dir, out)
    polls = files.read_poll_stream(spark, table(tables_dir, "feed_polls"))
    # Draining the source takes two steps: the topic is complete once publishing has ended.
    streams.start_publishing(polls, f"{out}/topic", f"{out}/checkpoints/publish", DRAIN).awaitTermination()
    topic = files.read_topic_folder(spark, f"{out}/topic")
    streams.run_until_stopped(streams.start_pipeline(topic, f"{out}/archive", path, f"{out}/checkpoints", f"{out}/rejects", DRAIN), poll_s=0.2)
    return tables.read_live(spark, path).select(
        "ingest_ts", "ingest_minute", *[c for c in LIVE_COLUMNS if c not in ("ingest_ts", "ingest_partition", "ingest_seq", "ingest_minute")]
    )


def compact_running_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streams that keep the archive, live, hourly-mean and status tables over the topic in several micro-batches, then merge their files in place."""
    out = work_dir(spark, "running_tables")
    landing = f"{out}/landing"
    _messages(spark, tables_dir).repartitionByRange(MICRO_BATCHES, "timestamp").write.parquet(landing)
    paths = {name: f"{out}/{name}" for name in upkeep.TABLES}
    tables.upsert_live(_live_state(spark, tables_dir), paths["live"])
    tables.upsert_live(live.latest_per_facility(_live_state(spark, tables_dir)), paths["status"])
    feed = files.read_message_stream(spark, landing, max_files_per_trigger=1)
    starts = {"archive": streams.start_archive, "live": streams.start_live_upsert, "hourly_means": streams.start_hourly_means, "status": streams.start_latest_status}
    streams.run_until_stopped([start(feed, paths[name], f"{out}/checkpoints/{name}", trigger=DRAIN) for name, start in starts.items()], poll_s=0.2)
    return upkeep.compact_tables(spark, paths)


def stream_unusual_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raise an alert for every reading far from the facility's usual availability at that hour, as a stream; return the alerts."""
    out = work_dir(spark, "unusual_readings")
    usual = _stored(stats.usual_availability(_archive(spark, tables_dir)), "usual_availability")
    streams.start_unusual_readings(_message_stream(spark, tables_dir), usual, f"{out}/alerts", f"{out}/checkpoint", trigger=DRAIN).awaitTermination()
    schema = stats.unusual_readings(_decoded(spark, tables_dir), usual).schema
    return batches.read_batches(spark, f"{out}/alerts", schema).drop(batches.BATCH)
