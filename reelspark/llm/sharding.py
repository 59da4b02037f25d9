"""Weighted shards by rendezvous hashing.

Each record draws a waiting time from every shard, made from the record's key
and the shard's number alone; the shard with the shortest time takes it. A
larger weight shortens all times of its shard. A new shard changes no other
shard's times, so records move to it and nowhere else, and a shard that goes
gives up its own records only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.llm.common import read
from reelspark.session import new_run_dir


def shard_of(keys: Sequence[str], weights: Sequence[float]) -> Column:
    """The shard, from 0, that takes the record with these key columns. Shards of weight 0 take nothing."""
    def wait(shard: int, weight: float) -> Column:
        # 52 random bits lie strictly between 0 and 1, so every time is positive and finite.
        chance = (F.shiftrightunsigned(F.xxhash64(*keys, F.lit(shard)), 12) + 0.5) / float(1 << 52)
        return F.struct(-F.log(chance) / float(weight), F.lit(shard).alias("shard"))

    times = [wait(shard, weight) for shard, weight in enumerate(weights) if weight > 0]
    return (F.least(*times) if len(times) > 1 else times[0])["shard"]


def write_shards(docs: DataFrame, folder: str, weights: Sequence[float], keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Write all rows into the folders shard=0, shard=1, ... below `folder`, and return what was written.

    Rows keep all their columns; a column named shard, from an earlier dealing,
    gives way to the new one. Rows with equal keys share a shard; null is a key
    like any other. Nothing is shuffled: each task writes one file for each
    shard, so larger input splits make larger files.
    """
    rows = docs.withColumn("shard", shard_of(keys, weights))
    rows.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(rows.schema).parquet(folder)


def numbered(shards: DataFrame, **columns: Column) -> DataFrame:
    """The given columns of what write_shards returned, with each row's shard and its slot there, gapless from 0.

    Slots follow the files of a shard and the rows within a file, so no shard is
    sorted or brought into one task.
    """
    rows = shards.select("shard", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"),
                         *[c.alias(name) for name, c in columns.items()])
    files = shards.groupBy("shard", F.col("_metadata.file_path").alias("_file")).agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return rows.join(starts, "_file").select(*columns, "shard", (F.col("_start") + F.col("_row")).alias("slot"))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight equal shards, with the shard that each would have among nine."""
    equal = [1.0] * 8
    shards = write_shards(read(spark, base_dir, "documents"), new_run_dir(spark, "shards"), equal)
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    found = numbered(shards, doc_id=F.col("doc_id"), size=F.octet_length(text).cast("long") + 1, text_crc32=F.crc32(text),
                     grown_shard=shard_of(["doc_id"], [*equal, 1.0]))
    return found.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
