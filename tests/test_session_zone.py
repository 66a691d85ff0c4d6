"""Results are instants and dates that do not depend on the session time zone."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, rows_of_spark
from tidepool.plans import access, landing, text_topics, ticks, traces

JOBS = [ticks.hourly_tick_volume, traces.date_histogram_month_utc8, traces.date_histogram_week_utc8,
        traces.parse_agent_start_time, text_topics.micro_batch_word_count, access.daily_active_names,
        ticks.tumbling_window_sums, ticks.event_time_sessions, traces.search_time_range_capped,
        landing.numbers_file_top5]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_another_session_zone(spark, sf001, job):
    expected = rows_of_spark(job(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = rows_of_spark(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(got, expected)
