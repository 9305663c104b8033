"""The command-line runner finds the jobs and runs one."""

from __future__ import annotations

from seastate.__main__ import jobs, main


def test_run_one_job(spark, small, capsys):
    assert main(["isotherm_candidates", small]) == 0
    assert "isotherm_candidates:" in capsys.readouterr().out


def test_helpers_that_return_no_rows_are_not_jobs():
    assert "profile_store" not in jobs()
