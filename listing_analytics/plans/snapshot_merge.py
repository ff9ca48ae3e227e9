"""Merge arriving batches of snapshot rows into a current-state listings table.

The table holds one row per listing: first and last scrape time, the set of
distinct scrape times seen (its size is the number of scrapes; a listing has
one per monthly scrape, so the set stays small) and the winning row, chosen
as in ``latest_rows``.  Every part of a row merges with min, max, set union or
max-of-struct, so merging is associative, order-free and idempotent:
re-applying a batch or applying batches out of order gives the same table.
Each applied batch is committed as a table version named by its batch id,
so a stopped run resumes after the last committed batch.  Of several batches,
only the last one rewrites the table; those before it add their state rows beside
the stored ones, so catching up on many batches costs little more than
reading them once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.streaming.versioned_table import VersionedTable

WINNER_FIELDS = ["scraped_at", "ingested_at", "name", "host_id", "price", "number_of_reviews"]
STATE_SCHEMA = (
    "listing_id bigint, first_scraped_at timestamp, last_scraped_at timestamp, scraped_set array<timestamp>, "
    "w struct<scraped_at:timestamp, ingested_at:timestamp, name:string, host_id:bigint, price:string, "
    "number_of_reviews:int>"
)
#: Batches that stand beside the merged rows before they are merged into them.
MOST_PARTS = 48


def summarize_batch(rows: DataFrame) -> DataFrame:
    """One state row per listing of a batch."""
    return rows.groupBy("listing_id").agg(
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
        F.collect_set("scraped_at").alias("scraped_set"),
        F.max(F.struct(*WINNER_FIELDS)).alias("w"),
    )


def merge_states(states: DataFrame) -> DataFrame:
    """One state row per listing from any number of them."""
    return states.groupBy("listing_id").agg(
        F.min("first_scraped_at").alias("first_scraped_at"),
        F.max("last_scraped_at").alias("last_scraped_at"),
        F.array_distinct(F.flatten(F.collect_list("scraped_set"))).alias("scraped_set"),
        F.max("w").alias("w"),
    )


def current_listings(state: DataFrame) -> DataFrame:
    """The published view: one row per listing."""
    return state.select(
        "listing_id", "first_scraped_at", "last_scraped_at",
        F.size("scraped_set").cast("int").alias("scrapes"),
        F.col("w.name").alias("name"), F.col("w.host_id").alias("host_id"), F.col("w.price").alias("price"),
        F.col("w.number_of_reviews").alias("number_of_reviews"), F.col("w.ingested_at").alias("last_ingested_at"),
    )


def merge_batches(spark: SparkSession, target: str, batches: Iterable[tuple[int, DataFrame]]) -> DataFrame:
    """Upserts each ``(batch_id, rows)`` in turn; batch ids must increase.

    Batches already committed to ``target`` are skipped, which is how a run
    restarted after a stop picks up where it left off.
    """
    table = VersionedTable(spark, target, STATE_SCHEMA)
    waiting = [(batch_id, rows) for batch_id, rows in batches if not table.committed(batch_id)]
    for place, (batch_id, rows) in enumerate(waiting, start=1):
        incoming = summarize_batch(rows)
        if place < len(waiting) and table.folders() < MOST_PARTS:
            table.append(incoming, batch_id)
        else:
            table.replace(merge_states(table.read().unionByName(incoming)), batch_id)
    # A run that stopped between two batches leaves rows that are not merged yet.
    return current_listings(table.read() if table.folders() == 1 else merge_states(table.read()))
