"""The command-line runner finds every job and runs one into a Parquet folder."""

import tempfile

import pytest

from tests.conftest import data_dir, rows_of
from topicfolio.__main__ import available_jobs, main
from topicfolio.plans import marts_jobs


def test_jobs_are_discovered():
    jobs = available_jobs()
    for name in ("gap_portfolio", "harvest_works", "taxonomy_ancestors", "latest_marts_stream", "works_upsert"):
        assert name in jobs
    assert all(not n.startswith("_") for n in jobs)


def test_settings_reach_jobs_that_take_them(capsys):
    with pytest.raises(SystemExit):
        main(["roster_ids", "nowhere", "--threshold", "2"])
    assert "doesn't take threshold" in capsys.readouterr().err


def test_runs_a_job_into_parquet(spark, data_root):
    import os
    import subprocess
    import sys

    d = data_dir(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="cli-") + "/extents"
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    subprocess.run([sys.executable, "-m", "topicfolio", "critical_mass", d, "--out", out, "--threshold", "2"], check=True, env=env,
                   timeout=600, capture_output=True)
    assert rows_of(spark.read.parquet(out)) == rows_of(marts_jobs.critical_mass(spark, d, threshold=2))
