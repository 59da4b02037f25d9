"""What several operators share: word rules, folds, stored intermediate tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.session import new_run_dir, share_package
from reelspark.sources.tables import table_path

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: For str.translate: lower-cases A-Z and nothing else.
ASCII_LOWER = str.maketrans(UPPER, LOWER)


#: Rows that Python tasks get at once. Texts may be long, and several are held in different forms.
BATCH_ROWS = 2000


def prepare(spark: SparkSession) -> None:
    """Let the session's Python workers import this package, and keep their batches small."""
    share_package(spark)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(size)) <= BATCH_ROWS:
        spark.conf.set(size, BATCH_ROWS)


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(base_dir, name))


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """True for the documents of one fold; the fold depends on the id alone. A null id is in none."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def written(df: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Write df to a new folder and read it back: computed once, kept when executors are lost."""
    spark = df.sparkSession
    prepare(spark)
    free = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    known = spark.conf.isModifiable(free)  # get() with a default wouldn't tell an unset one from an unknown one
    before = spark.conf.get(free) if known else ""
    if known:  # what was shuffled for the table isn't needed once it is written
        spark.conf.set(free, "true")
    try:
        df.write.partitionBy(*partitions).parquet(path)
    finally:
        if known:
            spark.conf.set(free, before)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df to a folder of its own among the session's shared ones, and read it back."""
    return written(df, new_run_dir(df.sparkSession, name))


class Scratch:
    """The intermediate tables of one run. Those that have served their purpose can be removed before it ends."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder = spark, new_run_dir(spark, name)

    def put(self, df: DataFrame, name: str, *partitions: str) -> DataFrame:
        return written(df, f"{self.folder}/{name}", *partitions)

    def remove(self, name: str = "") -> None:
        """Delete a table that put() wrote, or all of them. No DataFrame may still have to read them."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def tokenizer_file(path: str | None, name: str) -> str:
    """The given path, or the named file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def offsets(df: DataFrame, keys: list[str], order: list[str], size: str | None, name: str) -> DataFrame:
    """Lay the rows of each key end to end: add where each begins, without bringing a large key into one task.

    Rows are dealt over buckets by a hash of the order columns. Each bucket is
    summed on its own and starts where the buckets before it end. With size
    None every row counts 1, which numbers the rows from 0. Rows that are equal
    in all order columns may swap their places.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    length = F.col(size) if size else F.lit(1)
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*keys, "_bucket").agg(F.sum(length).alias("_n"))
              .select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = dealt.withColumn("_end", F.sum(length).over(inside)).withColumn("_own", length)
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in [*keys, "_bucket"]]
    return (summed.alias("a").join(starts.alias("b"), same)
            .select("a.*", (F.col("_start") + F.col("_end") - F.col("_own")).alias(name)).drop("_bucket", "_end", "_own"))
