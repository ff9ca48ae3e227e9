"""Ordering helpers: top-k with a deterministic tie-break, and a dense
1-based rank over a fully sorted table without funnelling it into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_analytics.session import ensure_checkpoint_dir


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``.

    Planned as ``TakeOrderedAndProject``: each task keeps its own best ``k``
    and only those reach the final merge, so no full sort happens.
    """
    return df.orderBy(*order).limit(k)


def sort_globally(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort, so partition i holds the i-th slice of the order.

    The order must be total (end on a unique key) for the result to be fixed.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order)


def rank_globally(
    df: DataFrame, order: Sequence[Column], rank_col: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Add a 1-based position in a total order, spread over many tasks.

    Rows are range-partitioned and sorted; ``monotonically_increasing_id``
    then holds (partition, position in partition).  The sorted frame is
    checkpointed to the shared folder so every later read sees the same
    partitioning, even after an executor loss.  Each partition's offset comes
    from its row count (one number per partition reaches the driver), and the
    rank is a plain projection, so the result keeps the sorted partition order:
    writing it gives part files in rank order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = (
        sort_globally(df, order, partitions)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_id"), 33).cast("int")
    local = F.col("_row_id") - F.shiftleft(part.cast("bigint"), 33)
    sizes = {r["p"]: r["n"] for r in ordered.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), part + 1) if offsets else F.lit(0)
    return ordered.select(*df.columns, (offset + local + 1).cast("bigint").alias(rank_col))
