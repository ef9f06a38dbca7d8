import os

import pyarrow.parquet as pq
import pytest

from freespace import follow
from freespace.__main__ import available_jobs, main
from freespace.sources import sinks
from freespace.streaming import jobs as streams
from tests.conftest import data_root


def test_every_job_is_runnable_by_name():
    jobs = available_jobs()
    assert {"build_rollup", "decode_messages", "stream_archive", "map_points"} <= set(jobs)
    assert "table" not in jobs


def test_cli_writes_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "means")
    assert main(["hourly_mean", os.path.join(data_root(), "sf0.001"), "--output", out]) == 0
    table = pq.read_table(out)
    assert table.num_rows > 0 and "avg_availability" in table.column_names


def test_following_needs_one_source():
    for wrong in ([], ["--messages", "a", "--polls", "b"]):
        with pytest.raises(SystemExit):
            follow.arguments([*wrong, "--store", "s"])


def test_publishing_targets():
    assert sinks.publishing_target(topic="t", **{"kafka.bootstrap.servers": "b:9092"}) == ("kafka", {"topic": "t", "kafka.bootstrap.servers": "b:9092"})
    assert sinks.publishing_target("/landing") == ("parquet", {"path": "/landing"})
    with pytest.raises(ValueError):
        sinks.publishing_target()
