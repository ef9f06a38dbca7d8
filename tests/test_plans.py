"""The physical plans keep the properties the jobs rely on at scale."""

import os

from pyspark.sql import functions as F

from freespace.operators import live, messages, rollup
from freespace.plans import jobs
from freespace.sources import files, sinks, tables
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _tables():
    return os.path.join(data_root(), "sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_batch_jobs(spark):
    t = _tables()
    for name in [
        "decode_messages", "quarantine_bad_messages", "latest_status_per_facility", "inactive_periods",
        "late_arrivals", "facility_directory", "full_rollup", "availability_percentiles",
        "availability_forecast", "hourly_profile_grid", "map_points_all_slots", "poll_record_counts",
        "encode_readings", "freshness_summary", "source_lag_by_facility", "union_slot_means",
    ]:
        text = plan(getattr(jobs, name)(spark, t))
        assert not any(n in text for n in PYTHON_NODES), name


def test_hourly_mean_one_shuffle_partial_aggregate_pruned_scan(spark):
    archive = tables.read_archive(spark, os.path.join(_tables(), "reading_archive.parquet"))
    text = plan(rollup.hourly_mean(archive))
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_avg" in text
    read_schema = text[text.index("ReadSchema: ") :].split("\n")[0]
    for unused in ("status", "observed_at_text", "object_id", "ingest_seq", "capacity"):
        assert unused not in read_schema


def test_payload_parsed_once_even_under_filters(spark):
    msgs = files.read_messages(spark, os.path.join(_tables(), "feed_messages.parquet"))
    text = plan(live.live_candidates(messages.decode_messages(msgs)))
    assert text.count("from_json(") == 1
    assert "Exchange" not in text  # decoding happens where the payloads are read


def test_quarantine_parses_once(spark):
    msgs = files.read_messages(spark, os.path.join(_tables(), "feed_messages.parquet"))
    assert plan(messages.quarantine_messages(msgs)).count("from_json(") == 1


def test_last_write_wins_trims_before_shuffle(spark):
    msgs = files.read_messages(spark, os.path.join(_tables(), "feed_messages.parquet"))
    text = plan(live.live_rows(messages.decode_messages(msgs)))
    first_limit = text.rindex("WindowGroupLimit")
    last_exchange = text.rindex("Exchange")
    assert first_limit > last_exchange  # a partial limit sits below (before) the shuffle


def test_slot_filters_prune_archive_folders(spark, scratch_dir):
    archive = tables.read_archive(spark, os.path.join(_tables(), "reading_archive.parquet"))
    path = os.path.join(scratch_dir, "archive")
    sinks.write_archive(archive, path)
    text = plan(tables.read_archive(spark, path).where(F.col("hour_of_day") == 3))
    assert "PartitionFilters: [isnotnull(hour_of_day" in text and "(hour_of_day#" in text


def test_recent_refresh_pushes_date_bound_to_both_scans(spark):
    df = jobs._recent_history(spark, _tables(), "2026-04-01")
    text = plan(df)
    assert text.count("PushedFilters: [IsNotNull(") >= 2
    assert "GreaterThanOrEqual(timestamp" in text and "GreaterThanOrEqual(ingest_ts" in text


def test_per_facility_results_combine_map_side(spark):
    """A facility holding a large share of the feed is reduced before any shuffle."""
    t = _tables()
    for name in ["latest_status_per_facility", "facility_directory", "freshness_summary", "source_lag_by_facility"]:
        text = plan(getattr(jobs, name)(spark, t))
        assert "partial_" in text, name
    text = plan(jobs.repeated_payloads(spark, t))
    assert "partial_count" in text
