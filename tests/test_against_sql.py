"""Each job at sf0.01 against the DuckDB statement of its result."""

from __future__ import annotations

import duckdb
import pytest

from tidepool.plans import (access, acks, changes, landing, offsets, streams, text_topics, ticks, traces,
                            users)
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    (access.access_blocklist_filter, access.UNBLOCKED_ACCESS_LINES_SQL),
    (access.access_blocklist_flag, access.ACCESS_LINES_FLAGGED_SQL),
    (access.access_visits_catch_up, access.DAILY_VISITS_SINCE_COMMIT_SQL),
    (access.user_activity_update, access.USERS_WITH_ACTIVITY_SQL),
    (access.daily_active_names, access.DAILY_DISTINCT_UNBLOCKED_NAMES_SQL),
    (text_topics.normalize_message_tokens, text_topics.NORMALIZED_TOKENS_SQL),
    (text_topics.network_word_count, text_topics.SPACE_WORD_COUNTS_SQL),
    (text_topics.log_value_count, text_topics.WHOLE_VALUE_COUNTS_SQL),
    (text_topics.micro_batch_word_count, text_topics.FIVE_SECOND_BATCH_WORD_COUNTS_SQL),
    (text_topics.trailing_window_word_counts, text_topics.TRAILING_30S_EVERY_20S_WORD_COUNTS_SQL),
    (text_topics.word_leaderboard_top5, text_topics.WINDOW_TOP5_WORDS_SQL),
    (text_topics.first_letter_top3, text_topics.WINDOW_TOP3_WORDS_PER_LETTER_SQL),
    (text_topics.window_top_words, text_topics.WINDOW_TOP5_WORDS_SQL),
    (text_topics.window_top_words_by_letter, text_topics.WINDOW_TOP3_WORDS_PER_LETTER_SQL),
    (text_topics.two_level_top_words, text_topics.GLOBAL_TOP20_WORDS_SQL),
    (text_topics.top_keys_per_window, text_topics.WINDOW_TOP5_KEYS_SQL),
    (offsets.next_offsets_per_partition, offsets.PARTITION_PROGRESS_SQL),
    (offsets.current_stored_offsets, offsets.CURRENT_COMMITS_SQL),
    (offsets.resume_from_stored_offsets, offsets.RECORDS_TO_RESUME_SQL),
    (offsets.consumer_lag_per_partition, offsets.GROUP_LAG_SQL),
    (offsets.commit_offsets_after_ingest, offsets.STORE_AFTER_FULL_INGEST_SQL),
    (offsets.ttl_filter_records, offsets.RECENT_RECORDS_SQL),
    (offsets.log_subscribe_decode, offsets.SUBSCRIBED_DECODED_SQL),
    (offsets.log_assign_even_partitions, offsets.EVEN_PARTITIONS_SQL),
    (ticks.tumbling_window_sums, ticks.TEN_SECOND_WINDOW_SUMS_SQL),
    (ticks.sliding_window_sums, ticks.MINUTE_WINDOWS_EVERY_10S_SUMS_SQL),
    (ticks.subsecond_sliding_load, ticks.SUBSECOND_ARRIVAL_WINDOW_SUMS_SQL),
    (ticks.event_time_sessions, ticks.EVENT_TIME_SESSIONS_SQL),
    (ticks.session_stats_per_key, ticks.SESSION_STATS_SQL),
    (ticks.arrival_time_sessions, ticks.ARRIVAL_TIME_SESSIONS_SQL),
    (ticks.category_running_totals, ticks.RUNNING_TOTALS_PER_KEY_SQL),
    (ticks.count_window_sums, ticks.COUNT_BLOCK_SUMS_SQL),
    (ticks.sliding_count_window_sums, ticks.SLIDING_COUNT_SUMS_SQL),
    (ticks.count_trigger_totals, ticks.EVERY_THIRD_RUNNING_TOTAL_SQL),
    (ticks.running_grand_total, ticks.RUNNING_GRAND_TOTAL_SQL),
    (ticks.category_totals_with_grand_total, ticks.TOTALS_WITH_GRAND_TOTAL_SQL),
    (ticks.latest_quantity_per_key, ticks.LATEST_QUANTITY_SQL),
    (ticks.global_top_numbers, ticks.TOP5_QUANTITIES_PER_KEY_SQL),
    (ticks.salted_key_count, ticks.DISTINCT_EVENTS_PER_KEY_SQL),
    (ticks.hourly_tick_volume, ticks.HOURLY_VOLUME_UTC8_SQL),
    (traces.scan_trace_collection, traces.TRACE_SCAN_SQL),
    (traces.project_trace_fields, traces.TRACE_PROJECTION_SQL),
    (traces.get_docs_by_id, traces.DOCS_FOR_DELETE_IDS_SQL),
    (traces.search_time_range_capped, traces.NEWEST_1000_IN_DAY_SQL),
    (traces.count_matching_docs, traces.HIT_COUNTS_SQL),
    (traces.filter_terms_applications, traces.APPLICATION_TERMS_SQL),
    (traces.filter_all_conjunction, traces.CONJUNCTION_SQL),
    (traces.filter_nested_steps, traces.NESTED_STEP_MATCHES_SQL),
    (traces.field_stats_contrast_status, traces.STATUS_STATS_SQL),
    (traces.field_stats_filtered_by_app, traces.LEDGER_STATUS_STATS_SQL),
    (traces.date_histogram_month_utc8, traces.MONTHLY_STARTS_UTC8_SQL),
    (traces.date_histogram_week_utc8, traces.WEEKLY_STARTS_UTC8_SQL),
    (traces.step_latency_stats_per_app, traces.STEP_LATENCY_SQL),
    (users.numeric_histogram_age, users.AGE_HISTOGRAM_SQL),
    (users.numeric_histogram_age_offset, users.AGE_HISTOGRAM_OFFSET_5_SQL),
    (users.filter_buckets_users, users.USER_FILTER_BUCKETS_SQL),
    (users.filter_any_field_value, users.ANY_FIELD_IS_ONE_SQL),
    (users.union_collections_with_index, users.TRACES_AND_USERS_SQL),
    (landing.split_lines_to_tokens, landing.LINE_TOKENS_SQL),
    (landing.publish_landed_lines, landing.MESSAGES_OF_LINES_SQL),
    (landing.numbers_file_top5, landing.TOP5_NUMBERS_SQL),
    (landing.batch_file_word_counts, landing.COMMA_WORD_COUNTS_PER_FILE_SQL),
    (acks.delivery_audit, acks.SENDS_CHECKED_AGAINST_LOG_SQL),
    (acks.delivery_stats, acks.DELIVERY_STATS_SQL),
    (acks.sequence_prefix_values, acks.PREFIXED_PAYLOADS_SQL),
    (changes.put_documents, changes.PUT_RESULT_SQL),
    (changes.update_existing_documents, changes.UPDATE_RESULT_SQL),
    (changes.upsert_documents, changes.UPSERT_RESULT_SQL),
    (changes.delete_documents, changes.DELETE_RESULT_SQL),
    (changes.bulk_upsert_routed, changes.BULK_UPSERT_RESULT_SQL),
    (streams.stateful_word_count, streams.COMMA_WORD_TOTALS_SQL),
    (streams.sql_word_count_per_batch, streams.COMMA_WORD_COUNTS_PER_5S_SQL),
    (streams.exactly_once_log_ingest, streams.DISTINCT_LOG_RECORDS_SQL),
    (streams.hourly_reports_with_corrections, streams.HOURLY_REPORTS_SQL),
    (streams.stream_snapshot_totals, streams.TICK_TOTALS_SQL),
    (streams.keyed_count_windows_stream, ticks.COUNT_BLOCK_SUMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf001)), rows_of_duck(duck_sf001, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    """The copy with nulls, repeated rows and repeated keys."""
    try:
        expected = rows_of_duck(duck_odd, sql)
    except duckdb.InvalidInputException as err:
        pytest.skip(f"DuckDB cannot decode this input: {err}")
    assert_same_rows(rows_of_spark(job(spark, odd)), expected)
