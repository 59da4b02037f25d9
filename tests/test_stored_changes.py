"""Changes to stored tables keep everything that they don't concern, and a second run changes nothing."""

import os

import pandas as pd
import pytest
from conftest import sample_dirs
from pyspark.sql import functions as F

from reelspark.plans import stream_jobs, user_jobs
from reelspark.sources.events import decode, publish
from reelspark.sources.stored import PartedTable, stored_table

BASES = pytest.mark.parametrize("base", sample_dirs())


def rows(df):
    return sorted(map(str, df.collect()))


@BASES
def test_imports_and_watch_events_keep_other_users_and_all_columns(spark, base, tmp_path):
    out = str(tmp_path)
    affinities = user_jobs.user_affinity_recompute(spark, base, out)
    before = rows(affinities)
    imported = user_jobs.rating_upload_import(spark, base, out)
    users = {r.user_id for r in imported.select("user_id").distinct().collect()}
    others = ~F.col("user_id").isin(users)
    watch, stored = pd.read_parquet(os.path.join(base, "watch_log.parquet")), stored_table(spark, out, "watch_log")
    assert set(stored.columns) == set(watch.columns)
    log = spark.read.parquet(f"{base}/watch_log.parquet").select(*stored.columns)
    assert rows(stored.where(others)) == rows(log.where(others))
    assert stored.where(~others).count() == imported.count()
    assert rows(stored_table(spark, out, "affinities").where(others).select(*affinities.columns)) == rows(affinities.where(others)) and before
    assert {r.user_id for r in stored_table(spark, out, "user_stats").collect()} == users
    viewers = stored_table(spark, out, "viewers")
    assert viewers.count() == spark.read.parquet(f"{base}/viewers.parquet").count()

    first = decode(spark.read.parquet(f"{out}/messages")).count()
    after = rows(user_jobs.watch_changes_apply(spark, base, out))
    stored = stored_table(spark, out, "watch_log")
    assert set(stored.columns) == set(watch.columns) and stored.where("added_at IS NULL").isEmpty()
    touched = decode(spark.read.parquet(f"{base}/movie_events.parquet")).select("user_id").distinct()
    assert rows(stored.join(touched, "user_id", "left_anti").where(others)) == rows(
        log.select(*stored.columns).join(touched, "user_id", "left_anti").where(others))
    messages = spark.read.parquet(f"{out}/messages")
    assert first == imported.count() < messages.count() == messages.select("msg_id").distinct().count()
    versions = os.listdir(f"{out}/watch_log")
    assert rows(user_jobs.watch_changes_apply(spark, base, out)) == after
    assert os.listdir(f"{out}/watch_log") == versions  # nothing changed, so nothing was written


def test_a_merge_writes_only_the_days_that_it_changes(spark, tmp_path):
    items = spark.createDataFrame([(f"2025-11-{d:02}", m, d) for d in range(1, 21) for m in "abc"], "day string, film string, n int")
    table = PartedTable(items.limit(0), str(tmp_path), "items", F.col("day"))
    assert table.change(items, lambda old: items).count() == 60
    assert table.change(items, lambda old: old.unionByName(items).distinct()).count() == 0
    new = spark.createDataFrame([("2025-11-03", "d", 7), (None, "e", 8)], items.schema)
    changed = table.change(new, lambda old: old.where("film <> 'a'").unionByName(new))
    assert rows(changed) == rows(new)
    assert sorted(x for x in os.listdir(tmp_path / "items/v=2") if "=" in x) == ["part=2025-11-03", "part=none"]
    assert table.rows().count() == 61 and rows(stored_table(spark, str(tmp_path), "items")) == rows(table.rows())
    table.change(new, lambda old: old.where("day IS NOT NULL").limit(0))
    assert table.rows().count() == 57  # a part without rows is empty, not as before


def test_published_changes_reach_the_statistics_stream(spark, tmp_path):
    base, log = sample_dirs()[0], str(tmp_path / "messages")

    def event(kind, **movie):
        fields = [F.lit(v).alias(k) for k, v in ({"name": "A film made up for this test", "year": 2001} | movie).items()]
        value = F.to_json(F.struct(F.lit(kind).alias("event_type"), F.lit("u1").alias("user_id"), F.struct(*fields).alias("movie"),
                                   F.lit("2025-11-30T12:00:00+01:00").alias("timestamp")))
        publish(spark.range(1).select(F.lit("u1").alias("key"), value.alias("value")), log)

    def totals():
        row = stream_jobs.user_stats_stream(spark, base, run_dir=str(tmp_path / "run"), log_path=log).first()
        return row["total_watched"], row["sum_ratings"]

    event("ADD", rating=3)
    assert totals() == (1, 3)
    event("UPDATE_RATING", old_rating=3, new_rating=5)
    assert totals() == (1, 5)
    event("ADD", rating=2)
    event("DELETE", rating=5)
    assert totals() == (1, 2)
