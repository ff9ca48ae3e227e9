"""After publishing everything, the standard questions in SQL agree with the jobs."""

from __future__ import annotations

from listing_analytics import jobs


def test_standard_questions_in_sql(spark, sf0001):
    published = {r["table_name"]: r["row_count"] for r in jobs.publish_all(spark, sf0001).collect()}
    assert set(published) == {
        "unigram", "bigram", "host_location", "host_loc_since",
        "localization_cluster", "clusterized_avg_price", "bigram_report",
    }
    ordered = {"top_locations", "top_bigrams", "top_unigrams", "oldest_locations", "cluster_prices_ordered"}
    for name, sql in jobs.STANDARD_QUESTIONS_SQL.items():
        from_sql = [tuple(r) for r in spark.sql(sql).collect()]
        from_job = [tuple(r) for r in getattr(jobs, name)(spark, sf0001).collect()]
        if name not in ordered:
            from_sql, from_job = sorted(from_sql), sorted(from_job)
        assert from_sql == from_job, name
