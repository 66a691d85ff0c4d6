"""Readers: log subscribe/assign selection, Kafka option building, line files and stream paths."""

from __future__ import annotations

import tempfile

from tidepool.sources.files import read_lines
from tidepool.sources.logs import kafka_assign_option, read_log
from tidepool.sources.tables import stream_source_path, table_path


def test_kafka_assign_option_lists_sorted_partitions():
    assert kafka_assign_option("json-messages", [4, 0, 2, 2]) == '{"json-messages":[0,2,4]}'


def test_subscribe_and_assign_reach_the_scan(spark, sf001):
    df = read_log(spark, table_path(sf001, "log_records"), ["json-messages"], [0, 2])
    assert {r.topic for r in df.select("topic").distinct().collect()} == {"json-messages"}
    assert {r.partition for r in df.select("partition").distinct().collect()} <= {0, 2}
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(topic,json-messages)" in plan or "In(topic" in plan


def test_stream_paths_are_one_path_globs():
    assert stream_source_path("/data/log_records.parquet") == "/data/log_records.parque[t]"
    assert stream_source_path("/data/landing/*") == "/data/landing/*"


def test_read_lines_keeps_empty_lines(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    with open(f"{folder}/a.txt", "w") as f:
        f.write("x,y\n\n z\n")
    assert [r.value for r in read_lines(spark, folder).collect()] == ["x,y", "", " z"]
