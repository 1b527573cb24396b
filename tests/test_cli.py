"""The command-line runner lists queries and runs one into a folder."""

from __future__ import annotations

import tempfile

from paceline.__main__ import main, named_queries


def test_lists_every_named_query(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "long_run_report:" in out and "weekly_distance_by_athlete:" in out
    assert len(named_queries()) >= 60


def test_runs_a_query_into_a_folder(spark, sf001):
    out = tempfile.mkdtemp(prefix="paceline-cli-") + "/report"
    assert main(["run", "long_run_report", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_unknown_query_is_an_error():
    assert main(["run", "no_such_query", "/nowhere"]) == 2
