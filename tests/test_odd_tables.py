"""Every job runs over tables full of NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import inspect

import pytest

from listing_analytics import jobs

JOBS = [
    (name, fn) for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
]


@pytest.mark.parametrize("name, job", JOBS, ids=[n for n, _ in JOBS])
def test_job_survives_odd_rows(spark, data_root, name, job):
    # The noop format evaluates every column, which a count would skip.
    job(spark, f"{data_root}/odd").write.format("noop").mode("overwrite").save()


def test_preview_rows_come_from_the_table(spark, sf0001):
    preview = jobs.preview_table(spark, sf0001).collect()
    table = spark.table("unigram")
    assert len(preview) == min(10, table.count())
    rows = spark.createDataFrame(preview, table.schema)
    assert rows.exceptAll(table).count() == 0


def test_preview_follows_the_tables_folder(spark, data_root, sf0001):
    for folder in (sf0001, f"{data_root}/odd"):
        preview = jobs.preview_table(spark, folder)
        assert preview.exceptAll(jobs.unigram_counts(spark, folder)).count() == 0


@pytest.mark.parametrize("table", ["localization_cluster", "clusterized_avg_price", "bigram_report", "host_location"])
def test_preview_publishes_the_table_first(spark, sf0001, table):
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    preview = jobs.preview_table(spark, sf0001, table)
    assert preview.count() == min(10, spark.table(table).count()) > 0


def test_registered_cluster_tables(spark, sf0001):
    counts = {r["table_name"]: r["row_count"] for r in jobs.register_cluster_tables(spark, sf0001).collect()}
    assert counts["localization_cluster"] == jobs.assemble_features(spark, sf0001).count()
    assert counts["clusterized_avg_price"] == jobs.select_k(spark, sf0001).first()["elbow_k"]
