"""Round trips: encode/decode, poll fan-out, the archive on disk."""

import datetime as dt
import json
import os

import pytest

from freespace.functions.decode import encode_reading
from freespace.operators.messages import archive_rows, decode_messages
from freespace.plans import jobs
from freespace.schemas import ARCHIVE_SCHEMA, READING_COLUMNS
from freespace.sources import sinks, tables
from tests.builders import T0, messages as make_messages, reading
from tests.compare import assert_same_frames
from tests.conftest import data_root


def _reencode(df):
    encoded = df.select("ingest_partition", "ingest_seq", "ingest_ts", encode_reading().alias("value"))
    return encoded.selectExpr("ingest_seq AS offset", "ingest_partition AS partition", "ingest_ts AS timestamp", "value")


def test_encode_then_decode_gives_back_every_reading(spark):
    # Made-up names with quotes, Unicode and control characters.
    rows = [
        (1, 0, T0, reading(grp_nom='Parc "Nord" – Čelnice 北')),
        (2, 0, T0, "junk"),
        (3, 0, T0, reading(location={"lon": 1.0, "lat": None}, grp_statut=None)),
        (4, 0, T0, reading(grp_nom="tab\tnew\nline", location=None)),
    ]
    original = decode_messages(make_messages(spark, rows))
    back = decode_messages(_reencode(original))
    assert_same_frames(back.select(READING_COLUMNS), original.select(READING_COLUMNS))


def test_encode_roundtrip_over_odd_archive(spark):
    archive = tables.read_archive(spark, os.path.join(data_root(), "odd", "reading_archive.parquet"))
    back = decode_messages(_reencode(archive))
    left = archive.select("ingest_partition", "ingest_seq", *READING_COLUMNS)
    right = back.select("ingest_partition", "ingest_seq", *READING_COLUMNS)
    assert_same_frames(left, right)


def test_archive_roundtrip_and_empty_folder(spark, scratch_dir):
    rows = [(i, 0, T0 + dt.timedelta(hours=i), reading(disponibilite=i)) for i in range(30)] + [(99, 0, T0, "junk")] * 2
    a = archive_rows(make_messages(spark, rows))
    path = os.path.join(scratch_dir, "archive")
    sinks.write_archive(a, path)
    assert any(d.startswith("hour_of_day=") for d in os.listdir(path))
    back = tables.read_archive(spark, path)
    assert_same_frames(back, a)
    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    e = tables.read_archive(spark, empty)
    assert e.count() == 0 and e.schema == ARCHIVE_SCHEMA
    with pytest.raises(Exception):
        tables.read_archive(spark, os.path.join(scratch_dir, "missing")).count()


def test_empty_source_writes_nothing(spark, scratch_dir):
    empty = archive_rows(make_messages(spark, []))
    path = os.path.join(scratch_dir, "archive")
    sinks.write_archive(empty, path)
    assert tables.read_archive(spark, path).count() == 0


def test_rollup_runs_update_one_lasting_table(spark, scratch_dir):
    tables, target = os.path.join(data_root(), "sf0.001"), os.path.join(scratch_dir, "serving")
    once = jobs.build_rollup(spark, tables, target).collect()
    again = jobs.build_rollup(spark, tables, target).collect()
    assert once and sorted(map(str, once)) == sorted(map(str, again))


def test_calendar_refresh_leaves_earlier_dates(spark, scratch_dir):
    tables, target = os.path.join(data_root(), "sf0.001"), os.path.join(scratch_dir, "calendar")
    every = jobs.incremental_calendar_rollup(spark, tables, "2026-01-01", target).count()
    assert jobs.incremental_calendar_rollup(spark, tables, "2026-02-20", target).count() == every
    assert jobs.incremental_calendar_rollup(spark, tables, "2100-01-01").count() == 0
