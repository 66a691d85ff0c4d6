"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidepool.functions.text import word_tokens
from tidepool.plans import access, text_topics, ticks
from tidepool.plans.common import table

FOLDERS = ["sf001", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_daily_active_names_estimate(spark, folder):
    exact = {r.day: r.active for r in access.daily_active_names(spark, folder).collect()}
    est = {r.day: r.est_active for r in access.approx_daily_active_names(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for day, true in exact.items():
        assert est[day] >= 1 and abs(est[day] - true) <= 0.05 * true + 1


def test_distinct_keys_per_hour_estimate(spark, folder):
    df = table(spark, folder, "tick_events").filter(F.col("event_time").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600)
    exact = {r.h: r.n for r in df.groupBy(hour.alias("h")).agg(F.count_distinct("key").alias("n")).collect()}
    est = {r.hour_start: r.est_keys for r in ticks.approx_distinct_keys_per_hour(spark, folder).collect()}
    assert est.keys() == exact.keys()
    misses = sum(1 for h, true in exact.items() if abs(est[h] - true) > 0.05 * true + 1)
    assert misses <= 0.05 * len(exact)


def test_heavy_words(spark, folder):
    lines = text_topics.text_lines(spark, folder, ())
    counts = {r.word: r.n for r in lines.select(F.explode(word_tokens("line")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    got = {r.word: r.est_count for r in text_topics.approx_top_words(spark, folder).collect()}
    for word, true in counts.items():
        if true >= 0.001 * n:
            assert word in got
        if true < 0.0005 * n:
            assert word not in got
    for word, est in got.items():
        assert abs(est - counts[word]) <= 0.0005 * n
