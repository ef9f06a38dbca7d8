"""Chunked ordered operators against brute force; percentiles and forecast."""

import datetime as dt
import math
import random

import pandas as pd
from pyspark.sql import functions as F

from freespace.operators import facilities, messages, stats
from tests.builders import T0, messages as make_messages, reading


def _random_feed(seed=7, n=400):
    """Made-up messages: three facilities, random status, times out of order."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        part = rnd.randint(0, 1)
        ts = T0 + dt.timedelta(minutes=rnd.randint(0, 600), microseconds=rnd.randint(0, 3) * 7)
        status = rnd.choice([5, 5, 0, -1, None])
        fid = rnd.choice(["A", "B", "C", None])
        rows.append((1000 + i, part, ts, reading(grp_identifiant=fid, grp_statut=status)))
    return rows


def test_late_arrivals_matches_brute_force(spark):
    rows = _random_feed()
    got = messages.late_arrivals(make_messages(spark, rows), chunk=16)
    got = {(r.partition, r.offset): r.lateness_us for r in got.collect()}
    expected = {}
    for p in (0, 1):
        best = None
        for o, part, ts, _ in sorted((r for r in rows if r[1] == p), key=lambda r: r[0]):
            if best is not None and ts < best:
                expected[(p, o)] = (best - ts) // dt.timedelta(microseconds=1)
            best = ts if best is None else max(best, ts)
    assert got == expected and expected


def test_inactive_periods_matches_brute_force(spark):
    rows = _random_feed(seed=11)
    decoded = messages.decode_messages(make_messages(spark, rows))
    got = facilities.inactive_periods(decoded, bucket_us=30 * 60 * 1_000_000)
    got = sorted((r.facility_id, r.started_at, r.ended_at, r.reading_count, r.next_active_at) for r in got.collect())
    pdf = decoded.where(F.col("facility_id").isNotNull()).select(
        "facility_id", "ingest_ts", "ingest_partition", "ingest_seq", "status"
    ).toPandas()
    expected = []
    for fid, g in pdf.groupby("facility_id"):
        g = g.sort_values(["ingest_ts", "ingest_partition", "ingest_seq"]).reset_index(drop=True)
        run = None
        for i, r in g.iterrows():
            inactive = not (pd.notna(r.status) and r.status > 0)
            if inactive:
                run = [r.ingest_ts, r.ingest_ts, 1] if run is None else [run[0], r.ingest_ts, run[2] + 1]
            elif run is not None:
                expected.append((fid, run[0], run[1], run[2], r.ingest_ts))
                run = None
        if run is not None:
            expected.append((fid, run[0], run[1], run[2], None))
    norm = lambda t: None if t is None or pd.isna(t) else pd.Timestamp(t).tz_localize(None) if pd.Timestamp(t).tzinfo else pd.Timestamp(t)
    got_n = sorted((a, norm(b), norm(c), d, norm(e)) for a, b, c, d, e in got)
    exp_n = sorted((a, norm(b), norm(c), d, norm(e)) for a, b, c, d, e in expected)
    assert got_n == exp_n and len(exp_n) > 10


def test_percentile_ranks_within_one_percent(spark):
    rnd = random.Random(3)
    values = [rnd.randint(0, 500) for _ in range(3000)] + [None] * 10
    df = spark.createDataFrame(
        [("F", 10, v) for v in values] + [(None, 10, 1)], "facility_id string, hour_of_day int, availability int"
    )
    r = stats.availability_percentiles(df).collect()
    assert len(r) == 1
    row = r[0]
    data = sorted(v for v in values if v is not None)
    n = len(data)
    assert row.reading_count == n
    for q, got in ((0.5, row.p50), (0.9, row.p90)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(data) if v == got]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_forecast_beats_profile_free_baseline_on_held_out_hours(spark):
    """A facility with a daily cycle: the forecast must beat 'repeat the last value'."""
    rows = []
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rnd = random.Random(5)
    for h in range(24 * 20):
        ts = start + dt.timedelta(hours=h, minutes=5)
        level = 200 + 150 * math.sin(2 * math.pi * (h % 24) / 24) + rnd.gauss(0, 5)
        rows.append(("P", ts, 0, h, int(level), ts.hour))
    history, held_out = rows[:-6], rows[-6:]
    df = spark.createDataFrame(
        history, "facility_id string, ingest_ts timestamp, ingest_partition int, ingest_seq long, availability int, hour_of_day int"
    )
    fc = {r.horizon_hours: r.forecast_availability for r in stats.availability_forecast(df, horizon_hours=6).collect()}
    assert sorted(fc) == [1, 2, 3, 4, 5, 6]
    last = history[-1][4]
    fc_err = sum(abs(fc[i + 1] - held_out[i][4]) for i in range(6))
    naive_err = sum(abs(last - held_out[i][4]) for i in range(6))
    assert fc_err < naive_err


def test_percentiles_on_archive_within_one_percent_of_exact_ranks(spark):
    import os

    from freespace.sources import tables
    from tests.conftest import data_root

    for dataset in ("sf0.01", "odd"):
        archive = tables.read_archive(spark, os.path.join(data_root(), dataset, "reading_archive.parquet"))
        got = {(r.facility_id, r.hour_of_day): r for r in stats.availability_percentiles(archive).collect()}
        pdf = archive.where("facility_id IS NOT NULL AND availability IS NOT NULL").select(
            "facility_id", "hour_of_day", "availability"
        ).toPandas()
        groups = pdf.groupby(["facility_id", "hour_of_day"])["availability"]
        assert len(got) == groups.ngroups
        for key, values in groups:
            data = sorted(values.tolist())
            n = len(data)
            row = got[key]
            assert row.reading_count == n
            for q, value in ((0.5, row.p50), (0.9, row.p90)):
                target = math.ceil(q * n)
                ranks = [i + 1 for i, v in enumerate(data) if v == value]
                assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (key, q)


def test_capacity_changes_across_buckets_match_brute_force(spark):
    rnd = random.Random(17)
    rows = []
    for i in range(300):
        ts = T0 + dt.timedelta(minutes=rnd.randint(0, 900))
        cap = rnd.choice([100, 100, 100, 120, None])
        rows.append((i, rnd.randint(0, 1), ts, reading(grp_identifiant=rnd.choice(["A", "B"]), grp_exploitation=cap)))
    decoded = messages.decode_messages(make_messages(spark, rows))
    got = sorted(
        (r.facility_id, r.ingest_partition, r.ingest_seq, r.previous_capacity, r.capacity)
        for r in facilities.capacity_changes(decoded, bucket_us=20 * 60 * 1_000_000).collect()
    )
    expected = []
    for fid in ("A", "B"):
        mine = sorted(
            (ts, p, o, r["grp_exploitation"]) for o, p, ts, r in rows
            if r["grp_identifiant"] == fid and r["grp_exploitation"] is not None
        )
        for prev, cur in zip(mine, mine[1:]):
            if prev[3] != cur[3]:
                expected.append((fid, cur[1], cur[2], prev[3], cur[3]))
    assert got == sorted(expected) and expected
