"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from tidepool.__main__ import available_jobs, main


def test_lists_every_plan_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    for name in ("word_leaderboard_top5", "event_time_sessions", "apply_change_feed", "stateful_word_count"):
        assert name in listed
    assert len(available_jobs()) >= 80


def test_runs_a_job_into_a_new_folder(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    assert main(["count_matching_docs", sf001, "--out", out]) == 0
    rows = {r.query: r.hits for r in spark.read.parquet(out).collect()}
    assert set(rows) == {"all", "status_ge_2"} and rows["all"] >= rows["status_ge_2"]
