"""Estimates stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from listing_analytics import jobs
from listing_analytics.functions import text
from listing_analytics.functions.cleaning import parse_price
from listing_analytics.sources import tables


def test_distinct_locations(spark, sf001):
    exact = tables.listings(spark, sf001).where(F.length("host_location") > 0).select("host_location").distinct().count()
    est = jobs.approx_distinct_locations(spark, sf001).first()["estimate"]
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_hosts(spark, sf001):
    exact = {r[0]: (r[1], r[2]) for r in tables.listings(spark, sf001).groupBy("neighbourhood").agg(
        F.count("*"), F.count_distinct("host_id")).collect()}
    for r in jobs.approx_distinct_hosts(spark, sf001).collect():
        rows, hosts = exact[r["neighbourhood"]]
        assert r["rows"] == rows
        assert abs(r["est_hosts"] - hosts) <= (1 if hosts < 20 else 0.05 * hosts)


def test_price_quantiles(spark, sf001):
    src = tables.listings(spark, sf001).select("neighbourhood", parse_price("price").alias("p"))
    groups = {}
    for r in src.where(F.col("p").isNotNull()).collect():
        groups.setdefault(r["neighbourhood"], []).append(r["p"])
    for r in jobs.approx_price_quantiles(spark, sf001).collect():
        values = sorted(groups.get(r["neighbourhood"], []))
        assert r["priced"] == len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * len(values) + 1


def test_top_unigrams(spark, sf001):
    words = tables.listings(spark, sf001).select(F.explode(text.split_tokens("name")).alias("w"))
    exact = {r[0]: r[1] for r in words.groupBy("w").count().collect()}
    n = sum(exact.values())
    got = jobs.approx_top_unigrams(spark, sf001).collect()
    assert len(got) == 15
    for r in got:
        assert abs(r["est_count"] - exact[r["unigram"]]) <= 0.001 * n
    fifteenth = sorted(exact.values(), reverse=True)[14]
    must = {w for w, c in exact.items() if c > fifteenth + 0.002 * n}
    assert must <= {r["unigram"] for r in got}


def test_minimum_nights_quantiles(spark, sf001):
    src = tables.listings(spark, sf001)
    groups = {}
    for r in src.select("neighbourhood", "room_type", "minimum_nights").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    for r in jobs.minimum_nights_by_room_type(spark, sf001).collect():
        values = groups[(r["neighbourhood"], r["room_type"])]
        known = sorted(v for v in values if v is not None)
        assert r["rows"] == len(values) and r["known"] == len(known)
        if not known:
            assert r["p50_nights"] is None and r["long_stay_share"] is None
            continue
        for q, got in ((0.5, r["p50_nights"]), (0.9, r["p90_nights"])):
            target = math.ceil(q * len(known))
            ranks = [i + 1 for i, v in enumerate(known) if v == got]
            assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * len(known) + 1
        assert abs(r["long_stay_share"] - sum(v >= 28 for v in known) / len(known)) < 1e-12


def test_title_terms_by_price_band(spark, sf001):
    out = jobs.title_terms_by_price_band(spark, sf001).collect()
    bands = {}
    for r in out:
        bands.setdefault(r["band"], []).append(r)
    assert set(bands) <= {1, 2, 3, 4} and len(bands) == 4
    for rows in bands.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        assert all(a["count"] >= b["count"] for a, b in zip(rows, rows[1:]))
