"""Jobs without reference SQL, checked by their laws over the given tables."""

import json
import os
from collections import Counter

from freespace.plans import jobs
from freespace.sources import files, tables
from tests.compare import assert_same_frames
from tests.conftest import data_root


def _tables(name="sf0.01"):
    return os.path.join(data_root(), name)


def test_publish_poll_readings_law(spark):
    for dataset in ("sf0.01", "odd"):
        t = _tables(dataset)
        published = jobs.publish_poll_readings(spark, t).collect()
        counts = {r.poll_id: r.record_count for r in jobs.poll_record_counts(spark, t).collect()}
        per_poll = Counter(r.poll_id for r in published)
        assert {p: c for p, c in counts.items() if c} == dict(per_poll)
        bodies = {r.poll_id: (r.body, r.fetched_at) for r in files.read_polls(spark, os.path.join(t, "feed_polls.parquet")).collect()}
        for r in published:
            body, fetched = bodies[r.poll_id]
            element = json.loads(body)["results"][r.position]
            assert json.loads(bytes(r.value).decode("utf-8")) == element
            assert r.timestamp == fetched


def test_stream_polls_equal_batch_publication(spark):
    t = _tables()
    assert_same_frames(jobs.stream_polls_to_messages(spark, t), jobs.publish_poll_readings(spark, t))


def test_preview_rows(spark, capsys):
    t = _tables()
    rows = jobs.preview_rows(spark, t)
    archive = tables.read_archive(spark, os.path.join(t, "reading_archive.parquet"))
    got = rows.collect()
    assert len(got) == min(jobs.PREVIEW_ROWS, archive.count())
    assert rows.schema == archive.schema
    assert rows.exceptAll(archive).count() == 0
    printed = capsys.readouterr().out
    assert "root" in printed and "ingest_seq" in printed


def test_encode_readings_decode_back_on_tables(spark):
    from freespace.operators.messages import decode_messages
    from freespace.schemas import READING_COLUMNS

    t = _tables()
    encoded = jobs.encode_readings(spark, t)
    as_messages = encoded.selectExpr("ingest_seq AS offset", "ingest_partition AS partition", "timestamp", "value")
    back = decode_messages(as_messages).select("ingest_partition", "ingest_seq", *READING_COLUMNS)
    archive = tables.read_archive(spark, os.path.join(t, "reading_archive.parquet"))
    assert_same_frames(back, archive.select("ingest_partition", "ingest_seq", *READING_COLUMNS))
    assert encoded.count() == archive.count()
