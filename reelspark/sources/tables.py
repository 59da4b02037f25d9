"""Reading the stored tables.

Every table is a parquet dataset ``<base_dir>/<name>.parquet``. Readers return
lazy DataFrames; callers select only the columns they need so the scan prunes
columns and receives pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelspark.session import ensure_utc

TABLES = (
    "films", "film_vectors", "viewers", "watch_log", "rating_uploads",
    "movie_events", "film_reviews", "video_comments", "showtimes",
    "listing_pages", "quiz_questions", "quiz_answers", "film_payloads",
    "legacy_stats", "film_uploads", "comment_polls",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    ensure_utc(spark)
    df = spark.read.parquet(table_path(base_dir, name))
    if columns:
        df = df.select(*columns)
    return as_utc_timestamps(df)


def as_utc_timestamps(df: DataFrame) -> DataFrame:
    """Timestamps stored without a zone are UTC instants: expose them as TIMESTAMP."""
    if not any(isinstance(f.dataType, T.TimestampNTZType) for f in df.schema.fields):
        return df
    return df.select(*[F.col(f.name).cast("timestamp").alias(f.name)
                       if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
                       for f in df.schema.fields])
