"""The command-line runner lists jobs and runs one."""

from __future__ import annotations

import pytest

from listing_analytics import jobs
from listing_analytics.__main__ import available_jobs, main, parameters


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "top_bigrams" in out and "build_summary_tables" in out
    assert "top_bigrams" in available_jobs()


def test_runs_a_job_to_parquet(spark, sf0001, scratch_dir):
    assert main(["top_locations", sf0001, "--out", f"{scratch_dir}/top"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/top").count() == 15


def test_passes_parameters_to_a_job(spark, sf0001, scratch_dir):
    assert parameters(jobs.preview_table, ["table=bigram"]) == {"table": "bigram"}
    with pytest.raises(ValueError, match="min_k, max_k"):
        parameters(jobs.kmeans_cost_curve, ["k=3"])
    assert main(["kmeans_cost_curve", sf0001, "--set", "max_k=4", "--out", f"{scratch_dir}/costs"]) == 0
    assert sorted(r["k"] for r in spark.read.parquet(f"{scratch_dir}/costs").collect()) == [2, 3, 4]
