"""Tables that jobs keep: each run writes a new version, readers see the last complete one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.session import checkpoint_root, new_run_dir
from reelspark.streaming.state import committed_versions


def replace_table(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Write df as the new version of table ``name`` under ``out_dir`` and return the stored rows.

    Earlier versions stay until whoever runs the jobs removes them, so a reader
    never loses its files. Without a folder, one for this run is made under the
    session's checkpoint folder.
    """
    spark = df.sparkSession
    root = f"{out_dir or new_run_dir(spark, 'tables')}/{name}"
    version = max(committed_versions(spark, root, "v"), default=0) + 1
    df.write.parquet(f"{root}/v={version}")
    return spark.read.schema(df.schema).parquet(f"{root}/v={version}")


def stored_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The last complete version of a stored table, or of each part of a PartedTable."""
    root = f"{out_dir}/{name}"
    versions = committed_versions(spark, root, "v")
    last = spark.read.parquet(f"{root}/v={max(versions)}")
    return last if "is_row" not in last.columns else _latest_parts(spark, root, versions).drop("part")


def _latest_parts(spark: SparkSession, root: str, versions: list[int]) -> DataFrame:
    rows = spark.read.option("basePath", root).parquet(*[f"{root}/v={v}" for v in versions])
    rows = rows.withColumn("part", F.col("part").cast("string"))
    latest = rows.groupBy("part").agg(F.max("v").alias("v"))
    return rows.join(latest, ["part", "v"], "left_semi").where("is_row").drop("v", "is_row")


class PartedTable:
    """A stored table in parts, of which a change writes only those that it alters.

    ``part`` says where a row lies: a column of the table's key, or a hash of it.
    A changed part is written under a new version and the former one stays, so
    readers never lose their files. ``initial`` holds the rows before the first
    change, or none.
    """

    def __init__(self, initial: DataFrame, out_dir: str | None, name: str, part: Column):
        self.spark, self.initial = initial.sparkSession, initial
        self.root = f"{out_dir or new_run_dir(self.spark, 'tables')}/{name}"
        self.part = F.coalesce(part.cast("string"), F.lit("none")).alias("part")

    def _stored(self) -> DataFrame | None:
        versions = committed_versions(self.spark, self.root, "v")
        return _latest_parts(self.spark, self.root, versions).select("part", *self.initial.columns) if versions else None

    def rows(self) -> DataFrame:
        stored = self._stored()
        return self.initial if stored is None else stored.drop("part")

    def change(self, keys: DataFrame | None, new_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Replace the rows of all parts in which ``keys`` lie by ``new_rows`` of them; without keys, of the whole table.

        Returns the rows that are new or altered.
        """
        checkpoint_root(self.spark)
        columns, stored, here = self.initial.columns, self._stored(), F.lit(True)
        if stored is not None and keys is not None:
            # No more than the table has parts.
            here = F.col("part").isin([r["part"] for r in keys.select(self.part).distinct().collect()])
        before = (self.initial.select(self.part, "*") if stored is None else stored).where(here)
        after = new_rows(before.drop("part")).select(self.part, *columns).where(here).checkpoint()
        mark = F.xxhash64(*columns)

        def prints(rows: DataFrame, name: str) -> DataFrame:
            return rows.groupBy("part").agg(F.struct(F.count("*"), F.sum(mark.cast("decimal(38,0)"))).alias(name))

        differ = prints(after, "now") if stored is None else \
            prints(after, "now").join(prints(before, "then"), "part", "full").where(~F.col("now").eqNullSafe(F.col("then")))
        altered = [r["part"] for r in differ.select("part").collect()]
        if altered:
            # A row that marks the part stands for it even when no other is left.
            marks = self.spark.createDataFrame([(x, False) for x in altered], "part string, is_row boolean")
            version = max(committed_versions(self.spark, self.root, "v"), default=0) + 1
            after.where(F.col("part").isin(altered)).withColumn("is_row", F.lit(True)).unionByName(marks, allowMissingColumns=True) \
                .select(*columns, "is_row", "part").write.partitionBy("part").parquet(f"{self.root}/v={version}")
        fresh = after.withColumn("_mark", mark)
        if stored is not None:
            fresh = fresh.join(before.select(mark.alias("_mark")), "_mark", "left_anti")
        return fresh.select(*columns)


#: Parts of the tables that are kept by user.
USER_PARTS = 64


def by_user(column: str = "user_id") -> Column:
    return F.pmod(F.xxhash64(column), F.lit(USER_PARTS))
