"""The command-line runner lists every (spark, folder) job and runs one."""

from __future__ import annotations

import os

from tidewatch import __main__ as cli


def test_every_folder_job_is_available():
    jobs = cli.available()
    for name in ("worst_service", "incident_report", "medallion_batch_build", "gold_backfill", "error_budget_burn"):
        assert name in jobs
    assert "silver_layer" in jobs and "_recent_events" not in jobs


def test_runs_a_job_to_parquet(spark, sf_small, scratch):
    out = os.path.join(scratch, "cli-worst")
    cli.main(["worst_service", sf_small, "--output", out])
    assert spark.read.parquet(out).count() == 1
