"""The command-line runner lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

import tempfile

from loanbook.__main__ import jobs, main


def test_lists_every_runnable_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert {"overdue_ratio", "month_end_close", "check_columns", "refresh_daily_balance"} <= \
        set(listed)
    assert sorted(listed) == sorted(jobs())


def test_runs_a_job_into_parquet(spark, sf_small):
    out = f"{tempfile.mkdtemp(prefix='loanbook-cli-')}/result"
    assert main(["total_outstanding", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["total_outstanding_principal"]
