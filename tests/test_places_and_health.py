"""Neighbouring car parks, free spaces by the hour, feed health, id spellings and the forecast's backtest."""

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from freespace.operators import feed_health, places, stats
from freespace.operators.messages import decode_messages
from freespace.plans import jobs
from freespace.plans.reference_sql import NEARBY_ALTERNATIVES
from tests.builders import T0, messages, polls, reading
from tests.compare import assert_same_rows
from tests.conftest import data_root


def _feed(spark, rows):
    """Decoded readings made up for the test: (minutes after T0, changed fields)."""
    return decode_messages(messages(spark, [(n, 0, T0 + dt.timedelta(minutes=m), reading(**changes)) for n, (m, changes) in enumerate(rows)]))


def _metres(a, b):
    """The angle between two points on the sphere, from their vectors."""
    va, vb = ([math.cos(math.radians(la)) * math.cos(math.radians(lo)), math.cos(math.radians(la)) * math.sin(math.radians(lo)), math.sin(math.radians(la))] for lo, la in (a, b))
    cross = math.hypot(va[1] * vb[2] - va[2] * vb[1], va[2] * vb[0] - va[0] * vb[2], va[0] * vb[1] - va[1] * vb[0])
    return 6_371_000 * math.atan2(cross, sum(x * y for x, y in zip(va, vb)))


def test_pairs_equal_a_comparison_of_all_points(spark):
    rng = random.Random(5)
    centres = [(179.9995, 10.0), (-179.9995, 10.0), (0.0, 90.0), (120.0, 89.999), (-1.5, 47.2), (0.0, 0.0), (77.0, -89.9995)]
    points = [(lo + rng.uniform(-0.02, 0.02), max(-90.0, min(90.0, la + rng.uniform(-0.01, 0.01)))) for lo, la in centres for _ in range(25)]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "facility_id int, longitude double, latitude double")
    for limit in (300.0, 1000.0):
        found = {(r.facility_id, r.other_id): r.distance_m for r in places.pairs_within(frame, frame, limit).select("facility_id", F.col("other.facility_id").alias("other_id"), "distance_m").collect()}
        expected = {(i, j): _metres(a, b) for i, a in enumerate(points) for j, b in enumerate(points) if i != j and _metres(a, b) <= limit}
        assert found.keys() == expected.keys()
        assert all(abs(found[k] - expected[k]) < 1e-3 for k in found)


def test_alternatives_are_open_and_not_full_now(spark):
    near = {"lon": -1.5536, "lat": 47.2190}
    feed = _feed(spark, [
        (0, {"grp_identifiant": "001", "grp_statut": 0}), (0, {"grp_identifiant": "2", "location": near}), (5, {"grp_identifiant": " 2", "location": near, "grp_disponible": 7}),
        (0, {"grp_identifiant": "3", "location": near, "grp_disponible": 5, "grp_complet": 5}), (0, {"grp_identifiant": "4", "location": near, "grp_disponible": None}),
        (0, {"grp_identifiant": "5", "location": {"lon": 0.0, "lat": 47.2}}), (0, {"grp_identifiant": "P-6", "location": near}), (0, {"grp_identifiant": "7", "location": None}),
        (1, {"grp_identifiant": "8", "location": near}),
    ])
    rows = places.nearby_alternatives(feed, 1000.0).orderBy("facility_id", "place").collect()
    assert [(r.facility_id, r.alternative_id, r.place, r.available) for r in rows] == [
        (1, 2, 1, 7), (1, 8, 2, 25), (2, 8, 1, 25), (3, 2, 1, 7), (3, 8, 2, 25), (4, 2, 1, 7), (4, 8, 2, 25), (8, 2, 1, 7)]


def test_alternatives_match_reference_sql(spark):
    for dataset in ("sf0.01", "odd"):
        tables_dir = os.path.join(data_root(), dataset)
        found = jobs.nearby_alternatives(spark, tables_dir).withColumn("distance_m", F.round("distance_m", 6))
        assert_same_rows(found, tables_dir, f"SELECT * REPLACE (round(distance_m, 6) AS distance_m) FROM ({NEARBY_ALTERNATIVES})")


def test_free_spaces_carry_the_last_state_forward(spark):
    feed = _feed(spark, [
        (0, {"grp_identifiant": "1", "grp_disponible": 10}), (59, {"grp_identifiant": "001", "grp_disponible": 12}), (60, {"grp_identifiant": "1", "grp_disponible": -4}),
        (200, {"grp_identifiant": "2", "grp_disponible": None, "grp_exploitation": None}), (260, {"grp_identifiant": "1", "grp_statut": None}), (261, {"grp_identifiant": "x"}),
    ])
    rows = places.free_spaces_by_hour(feed).orderBy("hour_end").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, 1, 12, 100), (1, 1, 0, 100), (1, 1, 0, 100), (2, 2, 0, 100), (2, 1, 0, 0)]
    assert places.free_spaces_by_hour(feed.limit(0)).count() == 0


def test_daily_report_counts_missing_days_and_slots(spark):
    day = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    landed = polls(spark, [
        (1, day, 200, '{"results": [{"a": 1}, {"b": 1, "b": 2}]}'), (2, day + dt.timedelta(minutes=4, seconds=59), 200, '{"results": []}'),
        (3, day + dt.timedelta(minutes=5), 502, "<html>"), (4, day + dt.timedelta(days=2), None, None),
    ])
    sent = messages(spark, [(0, 0, day + dt.timedelta(days=3), reading()), (1, 0, day + dt.timedelta(days=3), "[]"), (2, 0, day + dt.timedelta(days=3), None)])
    rows = feed_health.daily_feed_report(landed, sent).orderBy("report_date").collect()
    assert [tuple(r)[1:] for r in rows] == [(3, 286, 1, 1, 2, 0, 0, 0), (0, 288, 0, 0, 0, 0, 0, 0), (1, 287, 1, 0, 0, 0, 0, 0), (0, 288, 0, 0, 0, 3, 2, 1)]
    assert feed_health.daily_feed_report(landed.limit(0), sent.limit(0)).count() == 0


def test_spellings_stand_for_numbers(spark):
    ids = {"1": 1, "001": 1, " 1 ": 1, "P-1": 1, "-1": -1, "+2": 2, "A1B2": None, "B": None, "": None, "99999999999": None, "P2x": None, "P 0100": 100}
    rows = feed_health.facility_id_spellings(_feed(spark, [(0, {"grp_identifiant": i}) for i in ids] + [(1, {"grp_identifiant": "B"}), (2, {"grp_identifiant": None})])).collect()
    assert {r.facility_id: r.facility_number for r in rows} == ids
    counts = {r.facility_id: (r.spelling_count, r.message_count) for r in rows}
    assert counts["1"] == counts["P-1"] == (4, 1) and counts["B"] == (None, 2) and counts["+2"] == (1, 1)


def test_backtest_learns_from_the_archive_alone(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    archive, decoded = jobs._archive(spark, tables_dir), jobs._decoded(spark, tables_dir, "facility_id", "availability")
    result = stats.forecast_backtest(archive, decoded).persist()
    overall = stats.forecast_errors(result).where("facility_id is null").first()
    assert overall.forecast_error <= 1.05 * overall.usual_mean_error
    known = archive.where("availability is not null").select("facility_id").distinct()
    assert result.where("forecast is null").join(known, "facility_id").count() == 0
    changed = stats.forecast_backtest(archive, decoded.withColumn("availability", F.col("availability") * 3 + 1)).select("facility_id", "hour_start", "forecast")
    assert changed.exceptAll(result.select("facility_id", "hour_start", "forecast")).count() == 0
