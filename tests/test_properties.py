"""Properties: histogram counts add up, replayed upserts change nothing, salting is invisible."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tidepool.operators import documents as docs
from tidepool.operators.facets import date_histogram, numeric_histogram
from tidepool.plans import changes, ticks
from tidepool.plans.common import table


def test_histogram_counts_sum_to_present_values(spark, odd):
    users = table(spark, odd, "user_docs")
    ages = users.filter(F.col("age").isNotNull()).count()
    for interval, offset in ((10, 0), (10, 5), (7, 3), (None, 0)):
        total = numeric_histogram(users, "age", interval, offset).agg(F.sum("doc_count")).first()[0]
        assert total == ages
    traces = table(spark, odd, "trace_docs")
    starts = traces.filter(F.col("agent_start_time").isNotNull()).count()
    for interval in ("month", "week", "day", "1 hour"):
        assert date_histogram(traces, "agent_start_time", interval).agg(F.sum("doc_count")).first()[0] == starts


def test_replaying_upserts_changes_nothing(spark, odd):
    target = table(spark, odd, "trace_docs").select("_id", *changes.FIELDS)
    patches = changes.feed(spark, odd, "upsert")
    once = docs.upsert(target, patches, "doc_id", changes.PATCH_FIELDS)
    twice = docs.upsert(once, patches, "doc_id", changes.PATCH_FIELDS)
    assert_same_rows(rows_of_spark(twice), rows_of_spark(once))


def test_salted_count_equals_plain_count(spark, odd):
    plain = table(spark, odd, "tick_events").groupBy("key").agg(F.count_distinct("event_id").alias("events"))
    assert_same_rows(rows_of_spark(ticks.salted_key_count(spark, odd)), rows_of_spark(plain))
    assert_same_rows(rows_of_spark(ticks.salted_key_count(spark, odd, salts=3)), rows_of_spark(plain))
