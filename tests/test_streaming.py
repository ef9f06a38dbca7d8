"""Streams equal batch results across micro-batch splits and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from freespace.operators import live, messages, rollup
from freespace.schemas import LIVE_COLUMNS
from freespace.sources import files, tables
from freespace.streaming import jobs as streams
from tests.compare import assert_same_frames
from tests.conftest import data_root

DRAIN = {"availableNow": True}


def _tables():
    return os.path.join(data_root(), "sf0.001")


def _land(df, landing, order_col, pieces, start, stop):
    """Append pieces start..stop-1 of ``df`` (ranges of ``order_col``) as one file each."""
    bounds = df.agg(F.min(order_col), F.max(order_col)).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = -(-(hi - lo) // pieces)
    for i in range(start, stop):
        part = df.where((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(landing)


@pytest.fixture()
def feed(spark):
    return files.read_messages(spark, os.path.join(_tables(), "feed_messages.parquet"))


def _run_twice(spark, feed, scratch_dir, start_query):
    """Land half the feed, drain it file by file, stop; land the rest and resume."""
    landing = os.path.join(scratch_dir, "landing")
    _land(feed, landing, "offset", 4, 0, 2)
    stream = files.read_message_stream(spark, landing, max_files_per_trigger=1)
    start_query(stream).awaitTermination()
    _land(feed, landing, "offset", 4, 2, 4)
    stream = files.read_message_stream(spark, landing, max_files_per_trigger=1)
    start_query(stream).awaitTermination()


def test_stream_archive_equals_batch_across_restart(spark, feed, scratch_dir):
    out, ckpt = os.path.join(scratch_dir, "archive"), os.path.join(scratch_dir, "ckpt")
    _run_twice(spark, feed, scratch_dir, lambda s: streams.start_archive(s, out, ckpt, DRAIN))
    assert_same_frames(tables.read_archive(spark, out), messages.archive_rows(feed))


def test_live_upsert_equals_batch_merge(spark, feed, scratch_dir):
    state = tables.read_live_rows(spark, os.path.join(_tables(), "live_state.parquet"))
    path, ckpt = os.path.join(scratch_dir, "live"), os.path.join(scratch_dir, "ckpt")
    tables.upsert_live(state, path, "seed")
    rejects = os.path.join(scratch_dir, "rejects")
    _run_twice(spark, feed, scratch_dir, lambda s: streams.start_live_upsert(s, path, ckpt, rejects, DRAIN))
    expected = live.merge_live(state, live.live_candidates(messages.decode_messages(feed)))
    assert_same_frames(tables.read_live(spark, path).select(*LIVE_COLUMNS), expected.select(*LIVE_COLUMNS))
    got_rejects = spark.read.parquet(rejects).select("ingest_partition", "ingest_seq")
    want_rejects = live.live_key_rejects(messages.decode_messages(feed)).select("ingest_partition", "ingest_seq")
    assert_same_frames(got_rejects, want_rejects)


def test_hourly_means_stream_equals_batch(spark, feed, scratch_dir):
    out, ckpt = os.path.join(scratch_dir, "means"), os.path.join(scratch_dir, "ckpt")
    _run_twice(spark, feed, scratch_dir, lambda s: streams.start_hourly_means(s, out, ckpt, DRAIN))
    assert_same_frames(streams.read_hourly_means(spark, out), rollup.hourly_mean(messages.archive_rows(feed)))


def test_latest_status_stream_equals_batch(spark, feed, scratch_dir):
    state = tables.read_live_rows(spark, os.path.join(_tables(), "live_state.parquet"))
    out, ckpt = os.path.join(scratch_dir, "status"), os.path.join(scratch_dir, "ckpt")
    _run_twice(spark, feed, scratch_dir, lambda s: streams.start_latest_status(s, out, ckpt, DRAIN))
    expected = live.latest_per_facility(live.merge_live(state, live.live_candidates(messages.decode_messages(feed))))
    assert_same_frames(streams.read_latest_status(spark, out, seed=state), expected)


def test_fanout_feeds_both_sinks(spark, feed, scratch_dir):
    archive, live_path = os.path.join(scratch_dir, "archive"), os.path.join(scratch_dir, "live")
    ckpts = os.path.join(scratch_dir, "ckpts")

    def start(stream):
        queries = streams.start_pipeline(stream, archive, live_path, ckpts, None, DRAIN)
        for q in queries[:-1]:
            q.awaitTermination()
        return queries[-1]

    _run_twice(spark, feed, scratch_dir, start)
    assert_same_frames(tables.read_archive(spark, archive), messages.archive_rows(feed))
    assert_same_frames(tables.read_live(spark, live_path), live.live_rows(messages.decode_messages(feed)))


def test_timed_trigger_takes_everything_available(spark, feed, scratch_dir):
    landing, out, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "archive", "ckpt"))
    _land(feed, landing, "offset", 3, 0, 3)
    q = streams.start_archive(files.read_message_stream(spark, landing), out, ckpt, streams.ARCHIVE_TRIGGER)
    try:
        streams.await_batches(q, 1)
    finally:
        q.stop()
    assert len(q.recentProgress) >= 1
    assert_same_frames(tables.read_archive(spark, out), messages.archive_rows(feed))


def test_pipeline_stops_when_a_sink_fails(spark, feed, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _land(feed, landing, "offset", 2, 0, 2)
    stream = files.read_message_stream(spark, landing)
    blocker = os.path.join(scratch_dir, "not_a_folder")
    with open(blocker, "w") as fh:
        fh.write("x")
    # The live sink fails on its first micro-batch, when it writes rejects.
    queries = streams.start_pipeline(
        stream,
        os.path.join(scratch_dir, "archive"),
        os.path.join(scratch_dir, "live"),
        os.path.join(scratch_dir, "ck"),
        rejects_path=os.path.join(blocker, "rejects"),
    )
    with pytest.raises(Exception):
        streams.run_until_stopped(queries, poll_s=0.2)
    assert not any(q.isActive for q in queries)


def test_pipeline_start_failure_leaves_nothing_running(spark, feed, scratch_dir):
    stream = files.read_message_stream(spark, os.path.join(_tables(), "feed_messages.parquet"))
    blocker = os.path.join(scratch_dir, "not_a_folder")
    with open(blocker, "w") as fh:
        fh.write("x")
    before = {q.id for q in spark.streams.active}
    with pytest.raises(Exception):
        streams.start_pipeline(
            stream, os.path.join(scratch_dir, "archive"), os.path.join(blocker, "live"), os.path.join(scratch_dir, "ck")
        )
    assert {q.id for q in spark.streams.active} == before


def test_empty_stream_changes_nothing(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    state = tables.read_live_rows(spark, os.path.join(_tables(), "live_state.parquet"))
    stream = files.read_message_stream(spark, landing)
    out = {n: os.path.join(scratch_dir, n) for n in ("means", "status", "live", "archive")}
    tables.upsert_live(state, out["live"], "seed")
    queries = [
        streams.start_hourly_means(stream, out["means"], os.path.join(scratch_dir, "c1"), DRAIN),
        streams.start_latest_status(stream, out["status"], os.path.join(scratch_dir, "c2"), DRAIN),
        streams.start_live_upsert(stream, out["live"], os.path.join(scratch_dir, "c3"), None, DRAIN),
        streams.start_archive(stream, out["archive"], os.path.join(scratch_dir, "c4"), DRAIN),
    ]
    for q in queries:
        q.awaitTermination()
    assert streams.read_hourly_means(spark, out["means"]).count() == 0
    assert_same_frames(streams.read_latest_status(spark, out["status"], seed=state), live.latest_per_facility(state))
    assert_same_frames(tables.read_live(spark, out["live"]), state.select(*LIVE_COLUMNS))


def test_streams_with_own_checkpoints_share_a_live_table(spark, feed, scratch_dir):
    live_path = os.path.join(scratch_dir, "live")
    for part in range(2):
        landing = os.path.join(scratch_dir, f"landing{part}")
        _land(feed, landing, "offset", 2, part, part + 1)
        streams.start_live_upsert(
            files.read_message_stream(spark, landing), live_path, os.path.join(scratch_dir, f"ckpt{part}"), None, DRAIN
        ).awaitTermination()
    assert_same_frames(tables.read_live(spark, live_path), live.live_rows(messages.decode_messages(feed)))


def test_rebuilt_means_replace_earlier_ones(spark, feed, scratch_dir):
    landing, means = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "means")
    # The first run takes two batches, so its numbers are higher than the rebuild's.
    for run, (start, stop, files_per_batch) in enumerate([(0, 2, 1), (2, 3, None)]):
        _land(feed, landing, "offset", 3, start, stop)
        stream = files.read_message_stream(spark, landing, files_per_batch)
        streams.start_hourly_means(stream, means, os.path.join(scratch_dir, f"ckpt{run}"), DRAIN).awaitTermination()
    assert_same_frames(streams.read_hourly_means(spark, means), rollup.hourly_mean(messages.archive_rows(feed)))


def test_rebuilt_means_drop_groups_that_are_gone(spark, feed, scratch_dir):
    means = os.path.join(scratch_dir, "means")
    for run, part in enumerate([feed, feed.where("offset % 2 = 0")]):
        landing = os.path.join(scratch_dir, f"landing{run}")
        _land(part, landing, "offset", 1, 0, 1)
        streams.start_hourly_means(files.read_message_stream(spark, landing), means, os.path.join(scratch_dir, f"ckpt{run}"), DRAIN).awaitTermination()
    assert_same_frames(streams.read_hourly_means(spark, means), rollup.hourly_mean(messages.archive_rows(feed.where("offset % 2 = 0"))))


def test_drained_pipeline_completes_both_sinks(spark, feed, scratch_dir):
    landing, archive, live_path = (os.path.join(scratch_dir, n) for n in ("landing", "archive", "live"))
    _land(feed, landing, "offset", 2, 0, 2)
    queries = streams.start_pipeline(
        files.read_message_stream(spark, landing, 1), archive, live_path, os.path.join(scratch_dir, "ck"), trigger=DRAIN
    )
    streams.run_until_stopped(queries, poll_s=0.1)
    assert tables.read_archive(spark, archive).count() == feed.count()
    assert_same_frames(tables.read_live(spark, live_path), live.live_rows(messages.decode_messages(feed)))
