"""Streaming jobs: archive, live upserts, fan-out, poll fan-out and rollups.

Each query has a checkpoint of its own, so a restart continues from the last
committed micro-batch without loss or duplicates. Tables get each micro-batch as a
batch of its own (see ``freespace.sources.batches``), which counts once however often it
is tried; jobs can add to the same tables, and upkeep can merge their batches meanwhile.

``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``, for
instance ``{"processingTime": "600 seconds"}`` or ``{"availableNow": True}``;
``None`` starts a micro-batch as soon as data arrives.
"""

import json
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freespace.operators.keyed import latest_per_key
from freespace.operators.live import latest_per_facility, live_candidates, live_key_rejects
from freespace.operators.messages import archive_rows, decode_messages
from freespace.operators.rollup import hourly_mean
from freespace.operators.snapshots import poll_messages, topic_messages
from freespace.operators.stats import unusual_readings
from freespace.schemas import (
    HOURLY_GROUP,
    HOURLY_MEAN_COLUMNS,
    HOURLY_MEAN_SCHEMA,
    LIVE_COLUMNS,
    LIVE_SCHEMA,
    LIVE_KEY,
    WRITE_ORDER,
)
from freespace.sources.batches import BATCH, compact, read_batches, write_batch
from freespace.sources.files import ensure_folder, file_time, read_text, read_topic_folder
from freespace.sources.sinks import publishing_target
from freespace.sources.tables import append_archive, upsert_live

ARCHIVE_TRIGGER = {"processingTime": "600 seconds"}


def start(writer, trigger: dict | None) -> StreamingQuery:
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def checkpoint_run(spark: SparkSession, checkpoint: str) -> str:
    """A name for the run of a query that a checkpoint belongs to; later runs sort after earlier ones.

    Spark keeps the query's id in the checkpoint, so a restart has the same name and
    replaces its own unfinished batch, while a query with a new checkpoint, whose batches
    count from 0 again, writes beside what earlier ones stored.
    """
    query = json.loads(read_text(spark, f"{checkpoint}/metadata"))["id"]
    return f"{file_time(spark, f'{checkpoint}/metadata'):015d}-{query}"


def in_batches(checkpoint: str, write: Callable[[DataFrame, str, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that gives ``write`` every micro-batch with rows, the run's name and the batch's number."""
    run = []

    def write_rows(batch: DataFrame, epoch_id: int) -> None:
        if not run:
            run.append(checkpoint_run(batch.sparkSession, checkpoint))
        if not batch.isEmpty():
            write(batch, run[0], epoch_id)

    return write_rows


def start_archive(
    messages: DataFrame,
    archive_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Archive every message as it arrives, in folders by hour, then day.

    Nothing is dropped by time: late or out-of-order messages are archived
    like the others. Empty micro-batches write no files.
    """
    ensure_folder(messages.sparkSession, archive_path)
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        in_batches(checkpoint, lambda batch, run, number: append_archive(archive_rows(batch), archive_path, run, number))
    )
    if name:
        writer = writer.queryName(name)
    return start(writer, trigger)


def live_upsert_batch(live_path: str, checkpoint: str, rejects_path: str | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer upserting a micro-batch of messages into the live table.

    Within the batch the rows are reduced to the latest write per key before
    they are written, so the table grows by at most one row per key and batch.
    Active readings without a facility id go to ``rejects_path``. Batches are named by the
    query's ``checkpoint``, so queries with checkpoints of their own can feed one table.
    """

    def write(batch: DataFrame, run: str, number: int) -> None:
        decoded = decode_messages(batch).persist()
        try:
            rows = latest_per_key(live_candidates(decoded), LIVE_KEY)
            if not rows.isEmpty():
                upsert_live(rows, live_path, run, number)
            if rejects_path is not None:
                rejects = live_key_rejects(decoded)
                if not rejects.isEmpty():
                    write_batch(rejects, rejects_path, run, number)
        finally:
            decoded.unpersist()

    return in_batches(checkpoint, write)


def start_live_upsert(
    messages: DataFrame,
    live_path: str,
    checkpoint: str,
    rejects_path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert active readings into the keyed live table, per micro-batch."""
    ensure_folder(messages.sparkSession, live_path)
    writer = (
        messages.writeStream.foreachBatch(live_upsert_batch(live_path, checkpoint, rejects_path))
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, trigger)


def start_pipeline(
    messages: DataFrame,
    archive_path: str,
    live_path: str,
    checkpoint_root: str,
    rejects_path: str | None = None,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Feed one decoded topic stream to the archive and to the live table.

    Two queries, each with its own checkpoint, run side by side; see
    :func:`run_until_stopped` to stop both when either fails.
    """
    archive = start_archive(messages, archive_path, f"{checkpoint_root}/archive", trigger)
    try:
        live = start_live_upsert(messages, live_path, f"{checkpoint_root}/live", rejects_path, trigger)
    except Exception:
        archive.stop()
        raise
    return [archive, live]


def run_until_stopped(queries: list[StreamingQuery], poll_s: float = 1.0) -> None:
    """Block until all ``queries`` have ended; if one fails, stop the others and re-raise its failure.

    A query that ends because it has drained its source leaves the others running. Only
    these queries are watched, not every query of the session.
    """
    try:
        while any(q.isActive for q in queries) and all(q.isActive or q.exception() is None for q in queries):
            time.sleep(poll_s)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    errors = [q.exception() for q in queries if q.exception() is not None]
    if errors:
        raise errors[0]


def await_batches(query: StreamingQuery, batches: int, poll_s: float = 0.2) -> None:
    """Block until ``query`` has completed ``batches`` micro-batches, or has ended.

    With a long processing-time trigger each micro-batch takes everything
    available at its start, so one completed batch means "caught up" without
    waiting for the next trigger.
    """
    while query.isActive:
        done = [p for p in query.recentProgress if p.get("batchId", -1) >= batches - 1]
        if done:
            return
        time.sleep(poll_s)
    if query.exception() is not None:
        raise query.exception()


def start_polls_to_messages(
    polls: DataFrame,
    messages_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """As responses land, publish one message per reading they carry.

    Unreadable responses yield no messages and do not stop the query.
    """
    writer = (
        poll_messages(polls)
        .writeStream.format("parquet")
        .option("path", messages_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return start(writer, trigger)


def _write_changes(path: str, checkpoint: str) -> Callable[[DataFrame, int], None]:
    return in_batches(checkpoint, lambda batch, run, number: write_batch(batch, path, run, number))


def start_publishing(
    polls: DataFrame, topic_path: str | None, checkpoint: str, trigger: dict | None = None, topic: str = "availability", **kafka_options: str,
) -> StreamingQuery:
    """Publish every reading of landing responses as they arrive, to a message folder or, without one, to a Kafka topic.

    Streams can follow the folder as a topic; it gets every reading once, however often publishing is
    restarted. Kafka may get readings twice after a failure.
    """
    if topic_path is None:
        form, options = publishing_target(topic=topic, **kafka_options)
        writer = poll_messages(polls).select("value").writeStream
    else:
        ensure_folder(polls.sparkSession, topic_path)
        form, options = publishing_target(topic_path)
        writer = topic_messages(polls, topic).writeStream
    return start(writer.format(form).options(**options).option("checkpointLocation", checkpoint), trigger)


def start_polls_to_live(
    polls: DataFrame, topic_path: str, archive_path: str, live_path: str, checkpoint_root: str, rejects_path: str | None = None, trigger: dict | None = None,
) -> list[StreamingQuery]:
    """The whole live path: publish landing responses to a topic, archive every reading, keep the live table current.

    Three queries with checkpoints of their own run side by side; see :func:`run_until_stopped`. With a
    trigger that drains its source, start them again until nothing new is published.
    """
    publishing = start_publishing(polls, topic_path, f"{checkpoint_root}/publish", trigger)
    try:
        topic = read_topic_folder(polls.sparkSession, topic_path)
        return [publishing, *start_pipeline(topic, archive_path, live_path, checkpoint_root, rejects_path, trigger)]
    except Exception:
        publishing.stop()
        raise


def start_hourly_means(
    messages: DataFrame,
    result_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep hourly means per slot and facility up to date as messages arrive.

    The running sums and counts live in the query's state store (in its
    checkpoint); each micro-batch writes only the groups it changed, and
    :func:`read_hourly_means` serves the latest value of every group. Late
    messages update their own slot; no watermark drops them.
    """
    ensure_folder(messages.sparkSession, result_path)
    means = hourly_mean(archive_rows(messages))
    writer = (
        means.writeStream.outputMode("update")
        .foreachBatch(_write_changes(result_path, checkpoint))
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, trigger)


def _current_means(rows: DataFrame) -> DataFrame:
    """The latest value of every group, of the latest run only: means rebuilt with a new checkpoint replace all earlier ones."""
    run = F.split_part(F.col(BATCH), F.lit("~"), F.lit(1))
    return latest_per_key(rows.where(run == rows.select(F.max(run)).scalar()), HOURLY_GROUP, [BATCH])


def read_hourly_means(spark: SparkSession, result_path: str) -> DataFrame:
    """The current hourly means written by :func:`start_hourly_means`."""
    return _current_means(read_batches(spark, result_path, HOURLY_MEAN_SCHEMA)).select(*HOURLY_MEAN_COLUMNS)


def compact_hourly_means(spark: SparkSession, result_path: str) -> None:
    """Merge the small batches of running hourly means in place."""
    compact(spark, result_path, HOURLY_MEAN_SCHEMA, _current_means)


def start_latest_status(
    messages: DataFrame,
    status_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain each facility's current live row as readings arrive.

    A streaming aggregate keeps, per facility, the live row with the greatest
    (ingest_minute, write order); partial aggregation bounds what any task
    holds however many readings one facility sends. Each micro-batch writes
    the facilities it changed.
    """
    ensure_folder(messages.sparkSession, status_path)
    rows = live_candidates(decode_messages(messages))
    order = F.struct("ingest_minute", *WRITE_ORDER)
    latest = rows.groupBy("facility_id").agg(
        F.max_by(F.struct(*[c for c in LIVE_COLUMNS if c != "facility_id"]), order).alias("_best")
    ).select("facility_id", "_best.*")
    writer = (
        latest.writeStream.outputMode("update")
        .foreachBatch(_write_changes(status_path, checkpoint))
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, trigger)


def read_latest_status(spark: SparkSession, status_path: str, seed: DataFrame | None = None) -> DataFrame:
    """Each facility's current live row: the stream's latest, merged with ``seed``.

    ``seed`` is the live table the stream started from.
    """
    rows = read_batches(spark, status_path, LIVE_SCHEMA).select(*LIVE_COLUMNS)
    return latest_per_facility(rows if seed is None else rows.unionByName(seed.select(*LIVE_COLUMNS)))


def compact_latest_status(spark: SparkSession, status_path: str) -> None:
    """Merge the small batches of each facility's current row in place."""
    compact(spark, status_path, LIVE_SCHEMA, latest_per_facility)


def start_unusual_readings(
    messages: DataFrame, usual: DataFrame, alerts_path: str, checkpoint: str, deviations: float = 3.0, trigger: dict | None = None,
) -> StreamingQuery:
    """Write an alert for every reading far from what ``usual`` (see ``stats.usual_availability``) says, after each micro-batch.

    Read the alerts with ``batches.read_batches``: those of a repeated micro-batch count once.
    """
    ensure_folder(messages.sparkSession, alerts_path)

    def write(batch: DataFrame, run: str, number: int) -> None:
        decoded = decode_messages(batch, ["facility_id", "facility_name", "availability"])
        write_batch(unusual_readings(decoded, usual, deviations), alerts_path, run, number)

    return start(messages.writeStream.foreachBatch(in_batches(checkpoint, write)).option("checkpointLocation", checkpoint), trigger)
