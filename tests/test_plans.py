"""Physical plans: no all-pairs joins, Python only where a job needs it, filters reach the scan."""

from __future__ import annotations

import inspect
import re

import pytest

from tidepool.plans import (access, acks, changes, landing, lateness, messages, offsets, text_topics, ticks, traces,
                            users)

MODULES = [access, acks, changes, landing, lateness, messages, offsets, text_topics, ticks, traces, users]
# Jobs that write while planning (snapshots, quarantines) are covered by their own tests.
WRITING = {"access_blocklist_filter", "decode_json_messages", "republish_clean_messages", "put_documents",
           "update_existing_documents", "upsert_documents", "delete_documents", "versioned_write",
           "apply_change_feed", "bulk_upsert_routed", "commit_offsets_after_ingest", "append_json_documents",
           "run_load_test", "word_leaderboard_top5", "first_letter_top3"}
PYTHON_ALLOWED = {"approx_top_words"}


def _jobs():
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params == ["spark", "folder"] and name not in WRITING:
                yield name, fn


JOBS = sorted(_jobs())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_no_all_pairs_join_and_python_only_where_needed(spark, sf001, name, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        for node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in plan


@pytest.mark.parametrize("job,pushed", [
    (traces.filter_terms_applications, "In(application_name"),
    (traces.filter_all_conjunction, "GreaterThanOrEqual(contrast_status,1)"),
    (traces.search_time_range_capped, "LessThan(agent_start_time"),
    (users.filter_any_field_value, "Or(EqualTo("),
    (traces.field_stats_filtered_by_app, "EqualTo(application_name,ledger-gateway)"),
    (offsets.log_assign_even_partitions, "EqualTo(topic,json-messages)"),
    (text_topics.network_word_count, "EqualTo(topic,text-lines)"),
])
def test_filters_reach_the_scan(spark, sf001, job, pushed):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(job(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert scan and pushed in scan[0].split("PushedFilters:")[1]


def test_projection_prunes_columns(spark, sf001):
    plan = _plan(traces.filter_terms_applications(spark, sf001))
    assert "ReadSchema: struct<_id:string,application_name:string>" in plan


def test_sliding_windows_expand_aggregated_panes(spark, sf001):
    plan = _plan(text_topics.window_top_words(spark, sf001))
    assert "Expand" not in plan
    lines = plan.splitlines()
    generate = [i for i, line in enumerate(lines) if "Generate explode(sequence(" in line]
    assert generate, "pane sums are copied into their windows by one explode"
    # The explode reads pane sums: an aggregate sits right below it in the plan.
    assert "HashAggregate" in lines[generate[0] + 1]


def test_ordered_and_session_windows_split_hot_keys(spark, sf001):
    """Windows over individual rows (ordered by arrival or event time) are partitioned by key and
    time chunk; only windows over the small per-chunk summaries are partitioned by key alone."""
    for job, row_order in ((ticks.category_running_totals, "arrival_time#"), (ticks.event_time_sessions, "_t#")):
        specs = re.findall(r"windowspecdefinition\(([^)]*?) (?:ASC|DESC)", _plan(job(spark, sf001)))
        row_level = [spec for spec in specs if spec.split(", ")[-1].startswith(row_order)]
        assert row_level
        for spec in row_level:
            partition = spec.split(", ")[:-1]
            assert any(col.startswith(("_chunk#", "_c#")) for col in partition), spec


@pytest.mark.parametrize("job", [text_topics.network_word_count, text_topics.window_top_words,
                                 text_topics.two_level_top_words, offsets.log_subscribe_decode,
                                 ticks.tumbling_window_sums, ticks.category_running_totals, ticks.event_time_sessions],
                         ids=lambda j: j.__name__)
def test_deduplication_stays_hash_based(spark, sf001, job):
    """Redelivered rows are removed with a hash aggregate and a map-side step, never by sorting."""
    plan = _plan(job(spark, sf001))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_stored_offsets_reach_the_scan(spark, sf001):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = offsets.resume_from_stored_offsets(spark, sf001)._jdf.queryExecution().explainString(mode)
    pushed = re.findall(r"PushedFilters: \[([^\n]*)", plan)
    assert any("GreaterThanOrEqual(offset," in p for p in pushed)
