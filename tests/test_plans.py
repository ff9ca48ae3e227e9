"""Plan shapes the jobs rely on to scale: pruned scans, partial aggregation
before shuffles, top-k without a full sort, no Python or cartesian steps."""

from __future__ import annotations

import inspect

import pytest

from listing_analytics import jobs


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_title_counts_read_only_what_they_need(spark, sf0001, capsys):
    plan = plan_text(jobs.top_bigrams(spark, sf0001), capsys)
    assert "ReadSchema: struct<line:string>" in plan
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan


def _node_numbers(plan: str, kind: str, detail: str) -> list[int]:
    """Numbers of formatted-plan nodes of ``kind`` whose details contain ``detail``."""
    found = []
    for block in plan.split("\n\n"):
        head = block.strip().splitlines()[0] if block.strip() else ""
        if head.startswith("(") and kind in head and detail in block:
            found.append(int(head[1:head.index(")")]))
    return found


def test_hot_locations_aggregate_before_the_shuffle(spark, sf0001, capsys):
    plan = plan_text(jobs.location_counts(spark, sf0001), capsys)
    partial = _node_numbers(plan, "HashAggregate", "partial_count")
    keyed_exchange = _node_numbers(plan, "Exchange", "hashpartitioning(f5")
    assert partial and keyed_exchange
    # Nodes are numbered from the scan upwards: the partial count runs first.
    assert min(partial) < min(keyed_exchange)
    assert "ReadSchema: struct<line:string>" in plan


def test_top_terms_limit_each_group_before_shuffling(spark, sf0001, capsys):
    plan = plan_text(jobs.top_terms_by_neighbourhood(spark, sf0001), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_host_summary_reads_two_columns_and_prunes(spark, sf0001, capsys):
    plan = plan_text(jobs.hosts_joined_by_year(spark, sf0001), capsys)
    read = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "host_id" in read and "host_since" in read and "name" not in read and "price" not in read


LAZY_JOBS = [
    "tokenize_split", "unigram_counts", "bigram_counts_strip", "bigram_mode_differences", "term_counts_by_month",
    "location_counts_normalized", "earliest_since_by_location", "latest_listing_state", "snapshot_row_counts",
    "price_summary_by_neighbourhood", "distinct_hosts_per_location", "dedupe_exact_rows", "ingest_listing_csv",
    "approx_price_quantiles", "price_change_by_listing", "review_growth_by_month",
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_or_cartesian_steps(spark, sf0001, capsys, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001), capsys)
    for step in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert step not in plan, (name, step)


def test_every_job_takes_session_and_folder():
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            assert list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"], name
