"""The watch-event message log: batch and streaming readers, JSON decoding.

Messages are rows (msg_id, topic_partition, msg_key, payload, broker_ts).
The payload is decoded with one fixed schema. A message whose payload is not
a JSON object is rejected (quarantined with its msg_id); inside an accepted
payload a field whose JSON value does not fit its type is null (integers must
be JSON integers, so "7" and 4.5 give null).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelspark.functions.dates import iso_instant
from reelspark.session import ensure_utc

MOVIE_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("duration", T.IntegerType()),
    T.StructField("director", T.StringType()),
    T.StructField("actors", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("old_rating", T.IntegerType()),
    T.StructField("new_rating", T.IntegerType()),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("event_type", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("movie", MOVIE_SCHEMA),
    T.StructField("timestamp", T.StringType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("broker_ts", T.TimestampNTZType()),
])

DECODED_COLUMNS = ["msg_id", "event_type", "user_id", "name", "year", "rating", "imdb_id", "genres",
                   "duration", "director", "actors", "date", "old_rating", "new_rating", "event_ts",
                   "broker_ts"]


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log as a stream, from the earliest message.

    ``path`` is a folder of message files, or one file (then its folder is
    watched with a file-name filter).
    """
    ensure_utc(spark)
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        r = r.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return r.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def accepted(messages: DataFrame) -> DataFrame:
    return messages.filter(F.json_object_keys("payload").isNotNull())


def rejected(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not a JSON object (the quarantine)."""
    return (messages.filter(F.json_object_keys("payload").isNull())
            .select("msg_id", "topic_partition", "msg_key", "payload", "broker_ts"))


def decode(messages: DataFrame) -> DataFrame:
    """Accepted messages as flat typed events (one row per message)."""
    e = F.from_json("payload", EVENT_SCHEMA, {"mode": "PERMISSIVE"})
    d = accepted(messages).select("msg_id", "broker_ts", e.alias("e"))
    return d.select(
        "msg_id", F.col("e.event_type").alias("event_type"), F.col("e.user_id").alias("user_id"),
        *[F.col(f"e.movie.{f.name}").alias(f.name) for f in MOVIE_SCHEMA.fields],
        iso_instant(F.col("e.timestamp")).cast("timestamp").alias("event_ts"),
        F.col("broker_ts").cast("timestamp").alias("broker_ts"))


def publish(messages: DataFrame, log_path: str) -> None:
    """Append messages (key, value) to the log in ``log_path``, a folder that read_log_stream can follow."""
    spark = messages.sparkSession
    last = spark.read.schema(MESSAGE_SCHEMA).parquet(log_path).agg(F.max("msg_id")).first()[0] if _is_dir(spark, log_path) else None
    (messages.select((F.monotonically_increasing_id() + (last or 0) + 1).alias("msg_id"), F.lit(0).alias("topic_partition"),
                     F.col("key").alias("msg_key"), F.col("value").alias("payload"),
                     F.current_timestamp().cast("timestamp_ntz").alias("broker_ts"))
     .write.mode("append").parquet(log_path))
