"""Long-lived results: stretches of full car parks, polls published to the live table, nightly map data."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from freespace.operators.messages import archive_rows
from freespace.plans import jobs
from freespace.plans.reference_sql import STREAM_FULL_PERIODS
from freespace.sources import batches, files, tables
from freespace.streaming import full_periods
from freespace.streaming import jobs as streams
from tests.builders import T0, messages, reading
from tests.compare import assert_same_frames, assert_same_rows
from tests.conftest import data_root
from tests.test_streaming import DRAIN


def _full(minutes, available, **changes):
    return minutes, {"grp_disponible": available, "grp_complet": 5, **changes}


def _drain_periods(spark, landing, out):
    full_periods.start_full_periods(files.read_message_stream(spark, landing, 1), f"{out}/periods", f"{out}/ckpt", DRAIN).awaitTermination()
    rows = full_periods.read_full_periods(spark, f"{out}/periods").orderBy("facility_id", "started_at").collect()
    minutes = [[None if t is None else round((t.timestamp() - T0.timestamp()) / 60) for t in (r.started_at, r.ended_at, r.free_again_at)] for r in rows]
    return [(a, b, r.reading_count, r.least_available, c) for (a, b, c), r in zip(minutes, rows)]


def test_late_messages_split_join_and_extend_stretches(spark, scratch_dir):
    landing, sent = f"{scratch_dir}/landing", iter(range(100))

    def send(*rows):
        messages(spark, [(next(sent), 0, T0 + dt.timedelta(minutes=m), reading(**c)) for m, c in rows]).coalesce(1).write.mode("append").parquet(landing)
        return _drain_periods(spark, landing, scratch_dir)

    assert send(_full(10, 3), _full(70, 4), _full(130, 0)) == [(10, 130, 3, 0, None)]
    assert send(_full(75, 9)) == [(10, 70, 2, 3, 75), (130, 130, 1, 0, None)]
    full_periods.compact_full_periods(spark, f"{scratch_dir}/periods")
    assert send(_full(5, 5), _full(200, 6), _full(74, 1, grp_statut=0), _full(72, None)) == [(5, 70, 3, 3, 75), (130, 130, 1, 0, 200)]
    assert send(_full(80, 2), _full(190, -1)) == [(5, 70, 3, 3, 75), (80, 190, 3, -1, 200)]


def test_any_order_of_messages_gives_the_same_stretches(spark, scratch_dir):
    tables_dir = os.path.join(data_root(), "sf0.001")
    rows = files.read_messages(spark, f"{tables_dir}/feed_messages.parquet").withColumn("_piece", F.pmod(F.xxhash64("offset", "partition"), F.lit(3)))
    landing = f"{scratch_dir}/landing"
    for piece in random.Random(2).sample(range(3), 3):
        rows.where(F.col("_piece") == piece).drop("_piece").coalesce(1).write.mode("append").parquet(landing)
        _drain_periods(spark, landing, scratch_dir)
    assert_same_rows(full_periods.read_full_periods(spark, f"{scratch_dir}/periods"), tables_dir, STREAM_FULL_PERIODS)


def test_one_failing_stream_stops_the_live_path(spark, scratch_dir):
    blocker = f"{scratch_dir}/not_a_folder"
    with open(blocker, "w") as fh:
        fh.write("x")
    polls = files.read_poll_stream(spark, os.path.join(data_root(), "sf0.01", "feed_polls.parquet"))
    queries = streams.start_polls_to_live(polls, f"{scratch_dir}/topic", f"{scratch_dir}/archive", f"{scratch_dir}/live", f"{scratch_dir}/ckpts", f"{blocker}/rejects")
    with pytest.raises(Exception):
        streams.run_until_stopped(queries, 0.1)
    assert not any(q.isActive for q in queries)


def test_map_data_refreshed_again_appends_nothing(spark, scratch_dir):
    tables_dir = os.path.join(data_root(), "sf0.001")
    first = jobs.refresh_map_data(spark, tables_dir, f"{scratch_dir}/map")
    held = batches.current_batches(spark, f"{scratch_dir}/map/archive")
    second = jobs.refresh_map_data(spark, tables_dir, f"{scratch_dir}/map")
    assert batches.current_batches(spark, f"{scratch_dir}/map/archive") == held and len(held) == 2
    assert_same_frames(first, second)


def test_a_repair_interrupted_or_repeated_adds_each_reading_once(spark, scratch_dir, monkeypatch):
    tables_dir, target = os.path.join(data_root(), "sf0.01"), f"{scratch_dir}/repair"
    tables.append_archive(archive_rows(files.read_messages(spark, f"{tables_dir}/feed_messages.parquet")), f"{target}/archive")
    topic = tables.read_archive(spark, f"{target}/archive").count()

    def interrupted(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(tables, "append_archive", interrupted)
        jobs.repair_after_outage(spark, tables_dir, target)
    repaired = jobs.repair_after_outage(spark, tables_dir, target)
    assert 0 < repaired.count() == tables.read_archive(spark, f"{target}/archive").count() - topic
    assert jobs.repair_after_outage(spark, tables_dir, target).count() == 0


def test_repeated_runs_keep_lasting_tables_right(spark, scratch_dir):
    tables_dir = os.path.join(data_root(), "sf0.001")
    for job, path in ((jobs.archive_messages, "archive"), (jobs.quarantine_bad_messages, "quarantine"), (jobs.live_rows, "live"), (jobs.rebuild_live_from_archive, "rebuilt")):
        first = job(spark, tables_dir, target=f"{scratch_dir}/{path}")
        count = first.count()
        assert_same_frames(first, job(spark, tables_dir, target=f"{scratch_dir}/{path}"))
        assert first.count() == count
