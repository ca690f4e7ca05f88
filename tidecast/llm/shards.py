"""Assign documents to contiguous shards of nearly equal size in bytes.

Documents are put in one global order, in which copies of a text are neighbours.
Each partition sums its sizes; the running totals of those sums give every
document its place among all bytes, and shards are cut at equal steps. Texts are
never moved, only their sizes and hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.llm.common import read_table, shuffle_partitions, stored

#: Bytes that a document takes besides its text.
OVERHEAD = 16


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, ``size`` in bytes, ``text_crc32``, ``shard``
    (from 0) and ``slot``, its place in the shard (from 0, without gaps).

    Shards differ from the mean by less than one document. A null text counts as
    empty; null keys and repeated rows are ordinary rows; shards may stay empty
    where there are fewer documents than shards.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    slim = docs.select(
        F.col(key).alias("id"), (F.octet_length(body) + OVERHEAD).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), F.xxhash64(body).alias("place"))
    # written once: the order must stay the same wherever it is read again
    parts = shuffle_partitions(docs.sparkSession)
    ordered = stored(slim.repartitionByRange(parts, "place", "id")
                     .withColumn("part", F.spark_partition_id()), "ordered")
    totals = ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(  # one row per partition
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    within = Window.partitionBy("part").orderBy("place", "id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = (
        ordered.withColumn("upto", F.sum("size").over(within))
        .withColumn("nth", F.count("*").over(within))
        .join(F.broadcast(starts), "part")
        # by a document's middle byte, so that cuts fall on the nearer side
        .withColumn("middle", F.col("bytes_before") + F.col("upto") - F.col("size") / 2)
        .withColumn("shard", F.least(F.lit(shards - 1),
                                     F.floor(F.col("middle") * shards / F.col("all_bytes"))).cast("int"))
        .withColumn("row", F.col("rows_before") + F.col("nth") - 1)
        .select("id", "size", "text_crc32", "shard", "row"))
    placed = stored(placed, "placed")
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))  # one row per shard
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(key), "size", "text_crc32", "shard",
        (F.col("row") - F.col("first")).alias("slot"))


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document."""
    found = assign_shards(read_table(spark, tables_dir, "documents"), shards)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        "slot", F.lit(None).cast("int").alias("grown_shard"))
