"""Every job with reference SQL returns exactly the rows the SQL states."""

import os

import pytest

from freespace.plans import jobs
from freespace.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows
from tests.conftest import data_root

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, name, dataset):
    tables_dir = os.path.join(data_root(), dataset)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same_rows(df, tables_dir, REFERENCE_SQL[name])


ZONE_SENSITIVE = [
    "minute_and_slot", "archive_messages", "freshness_flags", "live_rows", "calendar_hourly_mean",
    "incremental_calendar_rollup", "weekday_hour_availability", "archive_polls", "source_lag_by_facility",
]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_results_do_not_depend_on_session_zone(spark, name):
    tables_dir = os.path.join(data_root(), "sf0.01")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = getattr(jobs, name)(spark, tables_dir)
        assert_same_rows(df, tables_dir, REFERENCE_SQL[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


ANSI_SENSITIVE = [
    "percent_available", "freshness_flags", "parse_observed_time", "rollup_key_rejects", "build_rollup",
    "quarantine_bad_messages", "decode_messages", "map_points_all_slots", "poll_record_counts",
]


@pytest.mark.parametrize("name", ANSI_SENSITIVE)
def test_results_do_not_depend_on_ansi_mode(spark, name):
    tables_dir = os.path.join(data_root(), "odd")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false" if previous == "true" else "true")
    try:
        df = getattr(jobs, name)(spark, tables_dir)
        assert_same_rows(df, tables_dir, REFERENCE_SQL[name])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
