"""Hand-written cases for hourly means, the serving table and the reports."""

import datetime as dt

from pyspark.sql import functions as F

from freespace.operators import reports, rollup
from freespace.operators.messages import archive_rows
from freespace.schemas import ROLLUP_SCHEMA
from tests.compare import assert_same_frames
from tests.builders import T0, UTC, messages as make_messages, reading


def archive(spark, rows):
    return archive_rows(make_messages(spark, rows))


def test_mean_skips_nulls(spark):
    rows = [(1, 0, T0, reading(disponibilite=10)), (2, 0, T0, reading(disponibilite=None)), (3, 0, T0, reading(disponibilite=21))]
    means = rollup.hourly_mean(archive(spark, rows)).collect()
    assert [m.avg_availability for m in means] == [15.5]


def test_months_merge_in_slots_but_not_in_calendar(spark):
    feb = dt.datetime(2024, 2, 27, 10, 0, tzinfo=UTC)
    rows = [(1, 0, T0, reading(disponibilite=10)), (2, 0, feb, reading(disponibilite=30))]
    a = archive(spark, rows)
    assert [m.avg_availability for m in rollup.hourly_mean(a).collect()] == [20.0]
    cal = sorted((str(r.ingest_date), r.avg_availability) for r in rollup.calendar_hourly_mean(a).collect())
    assert cal == [("2024-01-27", 10.0), ("2024-02-27", 30.0)]


def test_null_keys_form_groups(spark):
    rows = [(1, 0, T0, "junk"), (2, 0, T0, reading(location=None)), (3, 0, T0, reading())]
    assert rollup.hourly_mean(archive(spark, rows)).count() == 3


def test_renamed_facility_latest_group_served(spark):
    rows = [
        (1, 0, T0, reading(grp_nom="Old name", disponibilite=10)),
        (2, 0, T0 + dt.timedelta(minutes=5), reading(grp_nom="New name", disponibilite=20)),
        (3, 0, T0 + dt.timedelta(minutes=1), reading(grp_nom="Old name", disponibilite=30)),
    ]
    a = archive(spark, rows)
    assert rollup.hourly_mean(a).count() == 2
    served = rollup.build_rollup(a).collect()
    assert [(r.facility_id, r.facility_name, r.avg_availability) for r in served] == [(1, "New name", 20.0)]
    coll = rollup.rollup_key_collisions(rollup.hourly_mean(a)).collect()
    assert [(r.group_count, r.name_count) for r in coll] == [(2, 2)]


def test_key_cast(spark):
    ids = ["007", "7", " +7 ", "x7", None, "99999999999", "-3", "7.0"]
    rows = [(i, 0, T0, reading(grp_identifiant=v, grp_nom=f"n{i}")) for i, v in enumerate(ids)]
    means = rollup.hourly_mean(archive(spark, rows))
    rejected = sorted((r.facility_id or "<null>") for r in rollup.rollup_key_rejects(means).collect())
    assert rejected == ["7.0", "99999999999", "<null>", "x7"]
    keys = sorted(r.facility_id for r in rollup.build_rollup(archive(spark, rows)).collect())
    assert keys == [-3, 7]


def _rollup(spark, rows):
    return spark.createDataFrame(rows, ROLLUP_SCHEMA)


def test_rounding_half_to_even_and_labels(spark):
    rows = [(10, 27, i, f"F{i}", 47.0, -1.5, m) for i, m in enumerate([0.5, 1.5, 2.5, -0.5, None, 41.6])]
    got = {r.facility_name: (r.availability, r.label) for r in reports.map_points(_rollup(spark, rows), 27, 10).collect()}
    assert got["F0"] == (0, "F0 - average free spaces at 10h: 0")
    assert got["F1"][0] == 2 and got["F2"][0] == 2 and got["F3"][0] == 0
    assert got["F3"][1] == "F3 - average free spaces at 10h: 0"
    assert got["F4"] == (None, None)
    assert got["F5"] == (42, "F5 - average free spaces at 10h: 42")
    neg = reports.map_points(_rollup(spark, [(3, 1, 1, "N", 1.0, 1.0, -2.6)]), 1, 3).collect()[0]
    assert neg.label == "N - average free spaces at 3h: -3"


def test_map_points_need_both_coordinates(spark):
    rows = [(10, 27, 1, "A", None, 1.0, 1.0), (10, 27, 2, "B", 1.0, None, 1.0), (10, 27, 3, "C", 1.0, 1.0, 1.0)]
    r = _rollup(spark, rows)
    assert [p.facility_name for p in reports.map_points(r, 27, 10).collect()] == ["C"]
    assert reports.slot_means(r, 27, 10).count() == 3


def test_hourly_profile_sorted_numerically(spark):
    rows = [(h, 27, 1, "A", 1.0, 1.0, float(h)) for h in [10, 2, 23, 0]] + [(5, 28, 1, "A", 1.0, 1.0, 5.0)]
    got = [r.hour_of_day for r in reports.hourly_profile(_rollup(spark, rows), "A", 27).collect()]
    assert got == [0, 2, 10, 23]
    assert reports.hourly_profile(_rollup(spark, rows), "a", 27).count() == 0


def test_profile_grid(spark):
    rows = [(0, 1, 1, "A", 1.0, 1.0, 3.0), (5, 1, 1, "B", 1.0, 1.0, None), (23, 1, 1, "C", 1.0, 1.0, 7.5)]
    g = reports.hourly_profile_grid(_rollup(spark, rows)).collect()[0]
    assert g.hours_present == 3 and g.facility_name == "C"
    assert len(g.hourly_means) == 24
    assert g.hourly_means[0] == 3.0 and g.hourly_means[5] is None and g.hourly_means[23] == 7.5
    assert all(v is None for h, v in enumerate(g.hourly_means) if h not in (0, 23))


def test_union_of_slots_equals_whole(spark):
    rows = [(i, i % 2, T0 + dt.timedelta(hours=i % 5, days=i % 3), reading(disponibilite=i)) for i in range(40)]
    a = archive(spark, rows)
    parts = [rollup.hourly_mean(a.where(F.col("hour_of_day") == h)) for h in range(24)]
    assert_same_frames(rollup.union_slot_means(parts), rollup.hourly_mean(a))


def test_merge_keeps_absent_keys_and_is_idempotent(spark):
    stored = _rollup(spark, [(1, 1, 1, "old", 1.0, 1.0, 1.0), (2, 1, 1, "kept", 1.0, 1.0, 2.0)])
    fresh = _rollup(spark, [(1, 1, 1, "new", 1.0, 1.0, 9.0)])
    once = rollup.merge_rollup(stored, fresh)
    twice = rollup.merge_rollup(once, fresh)
    assert_same_frames(once, twice)
    assert sorted((r.hour_of_day, r.facility_name) for r in once.collect()) == [(1, "new"), (2, "kept")]


def test_dedup_keeps_distinct_messages_with_equal_payloads(spark):
    rows = [(1, 0, T0, reading()), (2, 0, T0, reading())]
    a = archive(spark, rows)
    assert rollup.archive_dedup(a.unionByName(a)).count() == 2


def test_upsert_rollup_on_disk(spark, scratch_dir):
    import os

    from freespace.sources import files, sinks

    path = os.path.join(scratch_dir, "serving")
    stored = _rollup(spark, [(1, 1, 1, "a", 1.0, 1.0, 1.0), (2, 1, 1, "b", 1.0, 1.0, 2.0), (1, 2, 1, "c", 1.0, 1.0, 3.0)])
    sinks.upsert_rollup(stored, path)
    day2 = sorted(os.listdir(os.path.join(path, "day_of_month=2")))
    fresh = _rollup(spark, [(1, 1, 1, "new", 1.0, 1.0, 9.0), (5, 1, 7, "added", None, None, None)])
    sinks.upsert_rollup(fresh, path)
    once = files.read_rollup(spark, path)
    got = sorted((r.hour_of_day, r.day_of_month, r.facility_id, r.facility_name) for r in once.collect())
    assert got == [(1, 1, 1, "new"), (1, 2, 1, "c"), (2, 1, 1, "b"), (5, 1, 7, "added")]
    assert sorted(os.listdir(os.path.join(path, "day_of_month=2"))) == day2
    sinks.upsert_rollup(fresh, path)
    again = sorted((r.hour_of_day, r.day_of_month, r.facility_id, r.facility_name) for r in files.read_rollup(spark, path).collect())
    assert again == got
