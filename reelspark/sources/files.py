"""Readers for the raw files the tables are loaded from.

The catalogue export and the review folder arrive as CSV files. Both are read
with Spark's CSV source (never through the driver); the catalogue with a fixed
schema, review files with every column as text plus the file name and the
line number within the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

CATALOGUE_EXPORT_SCHEMA = T.StructType([
    T.StructField("imdb_title_id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("original_title", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("date_published", T.StringType()), T.StructField("genre", T.StringType()),
    T.StructField("duration", T.IntegerType()), T.StructField("country", T.StringType()),
    T.StructField("language", T.StringType()), T.StructField("director", T.StringType()),
    T.StructField("writer", T.StringType()), T.StructField("production_company", T.StringType()),
    T.StructField("actors", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("avg_vote", T.DoubleType()), T.StructField("votes", T.IntegerType()),
    T.StructField("budget", T.StringType()), T.StructField("usa_gross_income", T.StringType()),
    T.StructField("worlwide_gross_income", T.StringType()), T.StructField("metascore", T.DoubleType()),
    T.StructField("reviews_from_users", T.IntegerType()), T.StructField("reviews_from_critics", T.IntegerType()),
    T.StructField("poster_url", T.StringType()),
])


def read_catalogue_export(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue export (CSV with a header) with its fixed schema.

    Quoted fields may span lines; malformed numbers become null rather than
    failing the load.
    """
    return (spark.read.schema(CATALOGUE_EXPORT_SCHEMA).option("header", True).option("multiLine", True)
            .option("escape", '"').option("mode", "PERMISSIVE").csv(path))


def read_review_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every review CSV of a folder: text columns, file_name and line_no (1-based).

    Multi-line CSV files are not split across tasks, so the generated ids of a
    file's rows follow the file's order; the line number is the rank of that
    id within the file (a window per file, bounded by the file's size).
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .csv(folder).select("*", _file_name().alias("file_name"))
           .withColumn("_id", F.monotonically_increasing_id()))
    w = Window.partitionBy("file_name").orderBy("_id")
    return raw.withColumn("line_no", F.row_number().over(w)).drop("_id")


def _file_name():
    """The file's own name: the metadata column is URI-encoded ('+' stays literal)."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
