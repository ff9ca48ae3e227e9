"""Corpus order shuffled in two passes and dealt to shards of equal row counts.

A table too large for memory is shuffled as cards would be on many small
tables: the first pass scatters the rows by a seeded hash into buckets that fit
in memory, the second shuffles each bucket (Fisher-Yates, Spark's ``shuffle``)
and writes it.  Laid end to end, the buckets are one random order; dealing that
order round the shards gives counts at most one apart.  Only DataFrame
operations take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.llm.corpus import documents, new_shared_dir, whole_text

#: Bytes of a bucket, which one task holds in memory.
BUCKET_BYTES = 16_000_000


def stored_bytes(records: DataFrame) -> Column:
    """About how many bytes a row takes."""
    sizes = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) + 8 for c in records.columns]
    return sum(sizes, F.lit(0)).cast("long")


def write_shuffled(
    records: DataFrame, key: str | Column, folder: str, shards: int, seed: int = 17, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write ``records`` to ``folder`` in random order, with a shard and a slot each.

    Returns the written table: a struct ``record`` of all columns, ``shard``
    (from 0, a folder each) and ``slot`` (the place in its shard, gapless from
    0).  Every row is kept, repeated rows and null keys too.  ``key`` scatters
    the rows and should tell them apart, as equal keys share a bucket; it must
    not change when ``records`` is read again.  An order holds once it is
    written; another run with the same seed and keys repeats it.
    """
    spark = records.sparkSession
    total = records.agg(F.sum(stored_bytes(records))).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    scattered = records.select(
        F.pmod(F.xxhash64(F.lit(seed), F.col(key) if isinstance(key, str) else key), F.lit(buckets)).alias("bucket"),
        F.struct(*[F.col(f"`{c}`") for c in records.columns]).alias("record"),
    )
    # One row a bucket: where each begins in the whole order.
    starts = scattered.groupBy("bucket").agg(F.count("*").alias("rows")).select(
        "bucket",
        (F.sum("rows").over(Window.orderBy("bucket")) - F.col("rows")).alias("start"),
    )
    shuffled = (
        scattered.groupBy("bucket")
        .agg(F.array_sort(F.collect_list("record")).alias("records"))
        .join(starts, "bucket")
        .sortWithinPartitions("bucket")
        .select("start", F.posexplode(F.shuffle("records", seed)).alias("place", "record"))
    )
    order = F.col("start") + F.col("place")
    dealt = shuffled.select(
        "record",
        F.floor(order / shards).alias("slot"),
        (order % shards).cast("int").alias("shard"),
    )
    dealt.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return spark.read.schema(dealt.schema).parquet(folder).select("record", "shard", "slot")


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Write all documents to shards; the shard and slot of each, with its size and checksum as written.

    The size is that of the text in UTF-8 plus eight bytes for the id; a missing
    text has none.
    """
    # The place in the table's files tells even repeated rows apart.
    row = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    folder = new_shared_dir(spark, "shuffled-shards")
    placed = write_shuffled(documents(spark, tables_dir), row, folder, shards)
    text = whole_text("record.text")
    return placed.select(
        "record.doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
