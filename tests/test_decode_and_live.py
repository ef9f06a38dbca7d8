"""Hand-written cases for decoding, percentages, freshness and the live table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freespace.functions.decode import decode_reading
from freespace.operators import live, messages
from tests.builders import T0, UTC, messages as make_messages, reading


def decoded(spark, rows):
    return messages.decode_messages(make_messages(spark, rows))


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_normal_reading(spark):
    r = one(live.live_candidates(decoded(spark, [(1, 0, T0, reading())])))
    assert r.available_pct == 25.0
    assert r.is_fresh is True
    assert r.facility_id == "001"
    a = one(messages.archive_rows(make_messages(spark, [(1, 0, T0, reading())])))
    assert (a.hour_of_day, a.day_of_month) == (10, 27)
    assert a.longitude == -1.5536 and a.latitude == 47.2184


def test_minute_floor(spark):
    ts = dt.datetime(2024, 1, 27, 10, 4, 59, 999000, tzinfo=UTC)
    r = one(decoded(spark, [(1, 0, ts, reading())]).select(F.unix_micros("ingest_minute").alias("m")))
    assert r.m == int(dt.datetime(2024, 1, 27, 10, 4, tzinfo=UTC).timestamp()) * 1_000_000


@pytest.mark.parametrize("status", [0, -1, None])
def test_inactive_is_archived_not_live(spark, status):
    msgs = make_messages(spark, [(1, 0, T0, reading(grp_statut=status))])
    assert messages.archive_rows(msgs).count() == 1
    assert live.live_candidates(messages.decode_messages(msgs)).count() == 0


@pytest.mark.parametrize(
    "available, capacity, expected",
    [(-3, 100, 0.0), (None, 100, 0.0), (150, 100, 150.0), (7, 100, 7.000000000000001), (5, 0, None), (5, None, None)],
)
def test_percentage(spark, available, capacity, expected):
    r = one(live.live_candidates(decoded(spark, [(1, 0, T0, reading(grp_disponible=available, grp_exploitation=capacity))])))
    assert r.available_pct == expected


@pytest.mark.parametrize(
    "observed, expected",
    [
        ("2024-01-27T10:45:00+01:00", True),  # 15 minutes exactly
        ("2024-01-27T09:44:59Z", False),  # 15 minutes and 1 second
        ("2024-01-27T10:01:00Z", True),  # in the future
        ("n/a", None),
        ("2024-01-27T10:00:00", None),  # no offset
        ("2024-01-27T10:00:00.500Z", None),  # fractional seconds
        ("2024-01-27t10:00:00z", None),  # lower case
        ("2024-02-30T10:00:00Z", None),  # no such day
        ("", None),
        (None, None),
    ],
)
def test_freshness(spark, observed, expected):
    rows = live.live_candidates(decoded(spark, [(1, 0, T0, reading(grp_horodatage=observed))]))
    r = one(rows)
    assert r.is_fresh is expected
    assert (r.observed_at is None) == (expected is None)


def test_quoted_fraction_and_overflow_null_alone(spark):
    rows = [
        (1, 0, T0, reading(disponibilite="30")),
        (2, 0, T0, reading(grp_disponible=61.5)),
        (3, 0, T0, reading(grp_exploitation=99999999999)),
        (4, 0, T0, reading(grp_statut=5.0)),
    ]
    got = {r.ingest_seq: r for r in decoded(spark, rows).collect()}
    assert got[1].availability is None and got[1].available == 25
    assert got[2].available is None and got[2].availability == 30
    assert got[3].capacity is None and got[3].status == 5
    assert got[4].status is None and got[4].facility_id == "001"


@pytest.mark.parametrize("value", ["junk", "", None, "[]", "null", '{"grp_identifiant": "001", "grp_statut": 5', "<html>502</html>"])
def test_malformed_payload(spark, value):
    msgs = make_messages(spark, [(1, 0, T0, value)])
    r = one(messages.archive_rows(msgs))
    assert all(getattr(r, c) is None for c in ["facility_id", "facility_name", "status", "availability", "longitude"])
    assert live.live_candidates(messages.decode_messages(msgs)).count() == 0


def test_invalid_utf8_is_unreadable(spark):
    msgs = make_messages(spark, [(1, 0, T0, b'{"grp_nom": "\xff"}')])
    assert one(messages.decode_messages(msgs)).facility_name is None
    assert one(messages.quarantine_messages(msgs)).problem == "unreadable"


def test_same_minute_latest_write_wins_whole(spark):
    rows = [
        (1, 0, T0, reading(grp_disponible=10)),
        (2, 0, T0 + dt.timedelta(seconds=20), reading(grp_disponible=None, grp_nom=None)),
    ]
    assert messages.archive_rows(make_messages(spark, rows)).count() == 2
    r = one(live.live_rows(decoded(spark, rows)))
    assert r.ingest_seq == 2 and r.available is None and r.facility_name is None


def test_later_inactive_reading_keeps_active_row(spark):
    rows = [(1, 0, T0, reading()), (2, 0, T0 + dt.timedelta(seconds=5), reading(grp_statut=0))]
    assert one(live.live_rows(decoded(spark, rows))).ingest_seq == 1


def test_tie_on_time_broken_by_partition_then_offset(spark):
    rows = [(9, 0, T0, reading(grp_nom="a")), (1, 1, T0, reading(grp_nom="b")), (2, 1, T0, reading(grp_nom="c"))]
    assert one(live.live_rows(decoded(spark, rows))).facility_name == "c"


def test_ids_compared_as_exact_text(spark):
    rows = [(1, 0, T0, reading(grp_identifiant="001")), (2, 0, T0, reading(grp_identifiant="1"))]
    assert live.live_rows(decoded(spark, rows)).count() == 2


def test_null_id_rejected_empty_id_kept(spark):
    rows = [(1, 0, T0, reading(grp_identifiant=None)), (2, 0, T0, reading(grp_identifiant=""))]
    d = decoded(spark, rows)
    assert [r.ingest_seq for r in live.live_key_rejects(d).collect()] == [1]
    assert [r.facility_id for r in live.live_rows(d).collect()] == [""]


def test_slots_and_floor_ignore_session_zone(spark):
    ts = dt.datetime(2024, 10, 27, 1, 30, 20, tzinfo=UTC)  # inside the Paris autumn change
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        r = one(
            messages.archive_rows(make_messages(spark, [(1, 0, ts, reading())])).select(
                F.unix_micros("ingest_minute").alias("m"), "hour_of_day", "day_of_month"
            )
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert r.m == int(dt.datetime(2024, 10, 27, 1, 30, tzinfo=UTC).timestamp()) * 1_000_000
    assert (r.hour_of_day, r.day_of_month) == (1, 27)


def test_freshness_across_spring_change(spark):
    as_of = dt.datetime(2024, 3, 31, 1, 5, tzinfo=UTC)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        r = one(live.live_candidates(decoded(spark, [(1, 0, as_of, reading(grp_horodatage="2024-03-31T00:55:00Z"))])))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert r.is_fresh is True


def test_quarantine_names_fields_in_wire_order(spark):
    rows = [
        (1, 0, T0, reading()),
        (2, 0, T0, reading(disponibilite="30", grp_statut=1.5)),
        (3, 0, T0, reading(grp_nom=12, location={"lon": "x", "lat": 1})),
        (4, 0, T0, reading(location=[1, 2], grp_complet=2**40)),
        (5, 0, T0, "[1, 2]"),
        (6, 0, T0, reading(grp_statut=None, zone="extra", location={"lon": 1, "lat": None})),
        (7, 0, T0, None),
    ]
    got = {r.offset: (r.problem, r.fields) for r in messages.quarantine_messages(make_messages(spark, rows)).collect()}
    assert got == {
        2: ("bad_field", "grp_statut,disponibilite"),
        3: ("bad_field", "grp_nom,location"),
        4: ("bad_field", "grp_complet,location"),
        5: ("unreadable", None),
        7: ("unreadable", None),
    }


def test_narrow_decode_equals_projected_full_decode(spark):
    import os

    from freespace.sources import files
    from tests.compare import assert_same_frames
    from tests.conftest import data_root

    msgs = files.read_messages(spark, os.path.join(data_root(), "odd", "feed_messages.parquet"))
    full = messages.decode_messages(msgs)
    for cols in (["facility_id", "status"], ["latitude", "capacity", "observed_at_text"], ["longitude"]):
        narrow = messages.decode_messages(msgs, cols)
        keep = ["ingest_ts", "ingest_partition", "ingest_seq", "ingest_minute", *cols]
        assert narrow.columns == keep
        assert_same_frames(narrow, full.select(*keep))


def test_only_standard_json_decodes(spark):
    # Payloads made up for the test.
    payloads = ["{'grp_nom': 'A'}", '{"grp_disponible": NaN}', '{"grp_nom": "A", "location": {"lon": "NaN", "lat": 1.5}}']
    rows = spark.createDataFrame([(p,) for p in payloads], "p string").select(decode_reading("p").alias("r")).select("r.grp_nom", "r.location.*").collect()
    assert [tuple(r) for r in rows] == [(None, None, None), (None, None, None), ("A", None, 1.5)]


def test_only_one_whole_object_with_typed_fields_decodes(spark):
    # Payloads made up for the test: text after an object, wrong types in text fields, a repeated field.
    payloads = {
        '{"grp_nom": "A"} and more': (None, None, "unreadable", None),
        '{"grp_nom": "A"} {"grp_nom": "B"}': (None, None, "unreadable", None),
        '{"grp_nom": 5, "grp_statut": 1}': ("5", 1, "bad_field", "grp_nom"),
        '{"grp_nom": true, "grp_statut": 1}': ("true", 1, "bad_field", "grp_nom"),
        '{"grp_nom": [1, null], "grp_statut": 1}': ("[1,null]", 1, "bad_field", "grp_nom"),
        '{"grp_nom": {"a": "b"}, "grp_statut": 1}': ('{"a":"b"}', 1, "bad_field", "grp_nom"),
        '{"grp_nom": "A", "grp_nom": "B", "grp_statut": 1}': ("B", 1, None, None),
        ' {"grp_nom": "5", "grp_statut": 1}\n': ("5", 1, None, None),
    }
    msgs = spark.createDataFrame([(p.encode(), n) for n, p in enumerate(payloads)], "value binary, offset long").selectExpr(
        "value", "offset", "0 as partition", "timestamp'2026-03-01 00:00:00Z' as timestamp")
    decoded = {r.ingest_seq: (r.facility_name, r.status) for r in messages.decode_messages(msgs).collect()}
    bad = {r.offset: (r.problem, r.fields) for r in messages.quarantine_messages(msgs).collect()}
    assert [(*decoded[n], *bad.get(n, (None, None))) for n in range(len(payloads))] == list(payloads.values())
