"""The command line lists the jobs and runs one into an output folder."""

from __future__ import annotations

import os

from pulsekit import cli
from tests.conftest import tables_root


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "funnel_by_group" in names and "stream_cohort_retention" in names and len(names) > 80


def test_runs_a_job_into_a_folder(spark, scratch):
    out = f"{scratch}/funnel"
    assert cli.main(["funnel_by_group", os.path.join(tables_root(), "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("ab_group").distinct().count()
