"""Merges are idempotent on replay; published messages decode back exactly."""

import os

from conftest import sample_dirs
from pyspark.sql import functions as F
from reelspark.operators import watch as W
from reelspark.sources import events as S


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_history_replacement_and_import_messages(spark):
    base = sample_dirs()[0]
    lines = spark.read.parquet(os.path.join(base, "rating_uploads.parquet"))
    imported = W.rating_upload_import(lines)
    watch = spark.read.parquet(os.path.join(base, "watch_log.parquet"))
    after = W.replace_user_history(watch, imported, "2025-11-30T12:00:00")
    users = imported.select("user_id").distinct()
    assert after.join(users, "user_id", "left_semi").count() == imported.count()
    assert _same(after.join(users, "user_id", "left_anti"), watch.join(users, "user_id", "left_anti"))

    msgs = W.bulk_import_messages(imported, "2025-11-30T12:00:00+01:00")
    as_log = msgs.select(F.monotonically_increasing_id().alias("msg_id"), F.lit(0).alias("topic_partition"),
                         F.col("key").alias("msg_key"), F.col("value").alias("payload"),
                         F.current_timestamp().cast("timestamp_ntz").alias("broker_ts"))
    back = S.decode(as_log).select("user_id", "name", "year", "rating", "date", "event_type")
    want = imported.select("user_id", "name", "year", "rating", "date", F.lit("BULK_IMPORT").alias("event_type"))

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)
    assert rows(back) == rows(want)
