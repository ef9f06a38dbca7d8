"""Tables that grow by batches: compaction in place, retried batches, interrupted runs."""

import os

import pytest

from freespace.operators import live, messages, rollup
from freespace.sources import batches, files, sinks, tables
from freespace.streaming import jobs as streams
from tests.compare import assert_same_frames
from tests.conftest import data_root
from tests.test_streaming import DRAIN, _land

SCHEMA = "key int, value int"


def _table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _rows(spark, path):
    schema = _table(spark, []).schema
    return sorted((r.key, r.value) for r in batches.read_batches(spark, path, schema).collect())


def test_a_repeated_batch_counts_once(spark, scratch_dir):
    batches.write_batch(_table(spark, [(1, 1)]), scratch_dir, "w", 0)
    batches.write_batch(_table(spark, [(2, 2)]), scratch_dir, "w", 1)
    batches.write_batch(_table(spark, [(2, 3)]), scratch_dir, "w", 1)
    assert _rows(spark, scratch_dir) == [(1, 1), (2, 3)]
    assert len(batches.superseded_folders(spark, scratch_dir)) == 1


def test_compaction_keeps_rows_for_old_and_new_readers(spark, scratch_dir):
    schema = _table(spark, []).schema
    for n in range(6):
        batches.write_batch(_table(spark, [(n, n)]), scratch_dir, "w", n)
    planned_before = batches.read_batches(spark, scratch_dir, schema)
    batches.compact(spark, scratch_dir, schema)
    assert len(batches.current_batches(spark, scratch_dir)) == 1
    assert planned_before.count() == 6
    # A micro-batch repeated after a restart was merged already.
    batches.write_batch(_table(spark, [(5, 5)]), scratch_dir, "w", 5)
    batches.write_batch(_table(spark, [(6, 6)]), scratch_dir, "w", 6)
    batches.write_batch(_table(spark, [(7, 7)]), scratch_dir, "other", 0)
    assert _rows(spark, scratch_dir) == [(n, n) for n in range(8)]
    batches.compact(spark, scratch_dir, schema)
    assert _rows(spark, scratch_dir) == [(n, n) for n in range(8)]


def test_an_interrupted_compaction_changes_nothing(spark, scratch_dir, monkeypatch):
    for n in range(3):
        batches.write_batch(_table(spark, [(n, n)]), scratch_dir, "w", n)

    def interrupted(*_):
        raise KeyboardInterrupt

    schema = _table(spark, []).schema
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(batches, "write_text", interrupted)
        batches.compact(spark, scratch_dir, schema)
    assert _rows(spark, scratch_dir) == [(0, 0), (1, 1), (2, 2)]
    batches.compact(spark, scratch_dir, schema)
    assert _rows(spark, scratch_dir) == [(0, 0), (1, 1), (2, 2)]


def test_unfinished_batches_and_empty_tables(spark, scratch_dir):
    schema = _table(spark, []).schema
    assert batches.read_batches(spark, scratch_dir, schema).count() == 0
    batches.compact(spark, scratch_dir, schema)
    os.makedirs(f"{scratch_dir}/batch=w~000000000000~x")
    _table(spark, [(1, 1)]).write.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{scratch_dir}/batch=w~000000000000~x")
    assert _rows(spark, scratch_dir) == []


def test_folders_of_one_kind_refuse_the_other(spark, scratch_dir):
    archive = tables.read_archive(spark, os.path.join(data_root(), "odd", "reading_archive.parquet")).limit(5)
    sinks.write_archive(archive, f"{scratch_dir}/plain")
    with pytest.raises(ValueError):
        tables.append_archive(archive, f"{scratch_dir}/plain")
    tables.append_archive(archive, f"{scratch_dir}/batches")
    with pytest.raises(ValueError):
        sinks.write_archive(archive, f"{scratch_dir}/batches")


def test_running_tables_are_compacted_while_their_streams_go_on(spark, scratch_dir):
    feed = files.read_messages(spark, os.path.join(data_root(), "sf0.001", "feed_messages.parquet"))
    landing = os.path.join(scratch_dir, "landing")
    at = {n: os.path.join(scratch_dir, n) for n in ("archive", "live", "means", "status")}

    def drain():
        stream = files.read_message_stream(spark, landing, max_files_per_trigger=1)
        starts = [streams.start_archive, streams.start_live_upsert, streams.start_hourly_means, streams.start_latest_status]
        queries = [start(stream, path, f"{path}_ckpt", trigger=DRAIN) for start, path in zip(starts, at.values())]
        streams.run_until_stopped(queries, 0.1)

    def compact():
        tables.compact_archive(spark, at["archive"])
        tables.compact_live(spark, at["live"])
        streams.compact_hourly_means(spark, at["means"])
        streams.compact_latest_status(spark, at["status"])

    for start, stop in ((0, 3), (3, 5)):
        _land(feed, landing, "offset", 5, start, stop)
        drain()
        compact()
    assert [len(batches.current_batches(spark, path)) for path in at.values()] <= [2] * 4
    assert_same_frames(tables.read_archive(spark, at["archive"]), messages.archive_rows(feed))
    assert_same_frames(tables.read_live(spark, at["live"]), live.live_rows(messages.decode_messages(feed)))
    assert_same_frames(streams.read_hourly_means(spark, at["means"]), rollup.hourly_mean(messages.archive_rows(feed)))
    assert_same_frames(streams.read_latest_status(spark, at["status"]), live.latest_per_facility(live.live_candidates(messages.decode_messages(feed))))
