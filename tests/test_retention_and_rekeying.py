"""Readings that leave the archive as summaries, the topic published by facility, and overflow to neighbours."""

import datetime as dt
import os
from collections import Counter

import pytest

from freespace.operators import messages as ops
from freespace.operators import overflow, rekey, rollup
from freespace.plans import jobs
from freespace.schemas import CALENDAR_GROUP
from freespace.sources import batches, files, retention, tables
from tests.builders import T0, messages, reading
from tests.compare import assert_same_frames
from tests.conftest import data_root

KEEP_FROM = dt.date(2026, 2, 1)


def _archive_in_batches(spark, path):
    # Two hours of the day make few enough folders for a quick test.
    whole = tables.read_archive(spark, os.path.join(data_root(), "odd", "reading_archive.parquet")).where("hour_of_day in (7, 23)").cache()
    for number in range(3):
        tables.append_archive(whole.where(f"ingest_seq % 3 = {number}"), path, "stream", number)
    return whole


def test_means_stay_when_old_readings_leave(spark, scratch_dir):
    archive, summaries = f"{scratch_dir}/archive", f"{scratch_dir}/summaries"
    whole = _archive_in_batches(spark, archive)
    for keep_from in (dt.date(2026, 1, 15), KEEP_FROM, KEEP_FROM):
        retention.retire_readings(spark, archive, summaries, keep_from)
        left, gone = tables.read_archive(spark, archive), retention.read_summaries(spark, archive, summaries)
        assert_same_frames(left, whole.where(f"ingest_minute >= timestamp'{keep_from} 00:00:00'"))
        assert_same_frames(rollup.means_with_summaries(left, gone), rollup.hourly_mean(whole))
        assert_same_frames(rollup.means_with_summaries(left, gone, CALENDAR_GROUP), rollup.calendar_hourly_mean(whole))
    assert len(batches.notes(spark, archive)) <= 2
    tables.compact_archive(spark, archive)
    assert_same_frames(rollup.means_with_summaries(tables.read_archive(spark, archive), retention.read_summaries(spark, archive, summaries)), rollup.hourly_mean(whole))
    retention.retire_readings(spark, archive, summaries, dt.date(2100, 1, 1))
    assert tables.read_archive(spark, archive).count() == 0


def test_an_interrupted_retirement_changes_nothing(spark, scratch_dir, monkeypatch):
    archive, summaries = f"{scratch_dir}/archive", f"{scratch_dir}/summaries"
    whole = _archive_in_batches(spark, archive)

    def interrupted(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(batches, "write_text", interrupted)
        retention.retire_readings(spark, archive, summaries, KEEP_FROM)
    assert_same_frames(tables.read_archive(spark, archive), whole)
    assert retention.read_summaries(spark, archive, summaries).count() == 0
    retention.retire_readings(spark, archive, summaries, KEEP_FROM)
    old = whole.where(f"ingest_minute < timestamp'{KEEP_FROM} 00:00:00'")
    assert_same_frames(retention.read_summaries(spark, archive, summaries), rollup.summarise_readings(old))


@pytest.mark.parametrize(("dataset", "partition_count"), [("sf0.01", 2), ("odd", 5), ("odd", 1)])
def test_rekeyed_topic_keeps_every_message(spark, scratch_dir, dataset, partition_count):
    tables_dir = os.path.join(data_root(), dataset)
    rows = jobs.rekey_topic(spark, tables_dir, target=f"{scratch_dir}/topic", partition_count=partition_count).collect()
    feed = files.read_messages(spark, os.path.join(tables_dir, "feed_messages.parquet"))
    ids = {(r.ingest_partition, r.ingest_seq): r.facility_id for r in ops.decode_messages(feed, ["facility_id"]).collect()}
    old = {(r.topic, r.partition, r.offset): (r.timestamp, r.value) for r in feed.collect()}
    assert {(r.source_topic, r.source_partition, r.source_offset): (r.timestamp, r.value) for r in rows} == old and len(rows) == len(old)
    assert all((r.key.decode() if r.key is not None else None) == ids[r.source_partition, r.source_offset] for r in rows)
    partitions = {}
    for r in rows:
        assert 0 <= r.partition < partition_count
        assert r.key is None or partitions.setdefault(bytes(r.key), r.partition) == r.partition
    most = Counter(bytes(r.key) for r in rows if r.key is not None).most_common(1)[0][1]
    assert max(Counter(r.partition for r in rows).values()) <= len(rows) / partition_count + most
    for p in range(partition_count):
        own = sorted((r for r in rows if r.partition == p), key=lambda r: (r.timestamp, r.source_topic, r.source_partition, r.source_offset))
        assert [r.offset for r in own] == list(range(len(own)))
    stored = {bytes(r.key): r.partition for r in spark.read.parquet(f"{scratch_dir}/topic/keys").collect()}
    assert stored == partitions
    assert files.read_messages(spark, f"{scratch_dir}/topic/messages").where("topic = 'readings_by_facility'").count() == len(rows)


def test_messages_without_a_key_are_spread(spark):
    feed = messages(spark, [(n, 0, T0, None) for n in range(100)])
    assigned = rekey.assign_partitions(rekey.message_keys(feed), 4)
    assert {r["partition"]: r["count"] for r in assigned.groupBy("partition").count().collect()} == dict.fromkeys(range(4), 25)
    assert rekey.assign_partitions(rekey.message_keys(feed.limit(0)), 4).count() == 0


def test_overflow_carries_a_full_car_park_over_hours(spark):
    # Made up: car park 1 fills up at minute 10, says so twice, and has spaces again at minute 200.
    own = [(0, 30), (10, 0), (12, 0), (200, 5)]
    near = [(-5, 90), (5, 80), (10, 50), (70, 40), (130, 20), (199, 10), (200, 60)]
    rows = [(m, {"grp_identifiant": "1", "grp_disponible": a}) for m, a in own] + [(m, {"grp_identifiant": "2", "grp_disponible": a}) for m, a in near]
    feed = messages(spark, [(n, 0, T0 + dt.timedelta(minutes=m), reading(**changes)) for n, (m, changes) in enumerate(rows)])
    found = overflow.overflow_to_neighbours(overflow.numbered_readings(ops.decode_messages(feed)), 1000.0)
    assert sorted(tuple(r)[2:] for r in found.where("facility_id = 1").collect()) == [
        (10, 1, 1, 50.0, 80.0), (11, 1, 0, 40.0, None), (12, 1, 0, 20.0, None), (13, 1, 1, 10.0, 60.0)]
