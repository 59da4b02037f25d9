"""Changes of the watch history, stored tables and the jobs built on them."""

import json
import os
from collections import Counter

import pandas as pd
import pytest
from conftest import sample_dirs
from plain import films_one_per_id, norm, resolver, split_people
from pyspark.sql import Row
from pyspark.sql import functions as F

from reelspark.operators.matching import contained_titles
from reelspark.operators.watch import history_changes
from reelspark.plans import content_jobs, stream_jobs, user_jobs
from reelspark.sources.events import decode
from reelspark.sources.stored import stored_table

BASES = pytest.mark.parametrize("base", sample_dirs())


def _t(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def rows(df):
    return Counter(map(str, df.collect()))


def test_history_changes(spark):
    ddl = "user_id string, name string, year int, rating int, date string, at string"
    old = spark.createDataFrame([("u", " A ", 2000, 3, "d1", "1"), ("u", "A", 2000, 4, "d2", "2"), ("u", "B", None, None, "d3", "1"),
                                 ("u", "C", 1, 2, "d4", "1"), ("u", "E", 1, 2, "d5", "1"), ("v", "A", 1, 1, "d", "1")], ddl)
    new = spark.createDataFrame([("u", "A", 2000, 5, "n1", "1"), ("u", "B", None, 1, "n2", "2"), ("u", "a", 2000, 1, "n3", "3"),
                                 ("u", "E", 1, 2, "n4", "4"), ("u", " ", 1, 2, "n5", "5")], ddl)
    assert {tuple(r) for r in history_changes(old, new).collect()} == {
        ("u", "A", 2000, "UPDATE_RATING", 5, 4, 5, "d2"), ("u", "B", None, "UPDATE_RATING", 1, None, 1, "d3"),
        ("u", "a", 2000, "ADD", 1, None, None, "n3"), ("u", "C", 1, "DELETE", 2, None, None, "d4")}


@BASES
def test_upload_events_turn_the_old_history_into_the_new_one(spark, base, tmp_path):
    events = user_jobs.upload_change_events(spark, base, str(tmp_path)).toPandas()
    new = user_jobs.rating_upload_import(spark, base).toPandas()
    users = set(new.user_id)

    def keys(df, *order):
        df = df[df.user_id.isin(users) & df.name.fillna("").str.strip().ne("")].sort_values(list(order), na_position="first")
        return {(r.user_id, r.name.strip(), None if pd.isna(r.year) else int(r.year)): None if pd.isna(r.rating) else int(r.rating)
                for r in df.rename(columns={"name": "name"}).itertuples()}
    state, want = keys(_t(base, "watch_log"), "added_at", "rating", "date"), keys(new, "line_no")
    for e in events.itertuples():
        key = (e.user_id, e.name, None if pd.isna(e.year) else int(e.year))
        assert (key in state) == (e.event_type != "ADD")
        if e.event_type == "DELETE":
            del state[key]
        else:
            state[key] = int(e.rating)
    assert state == want and len(events)
    assert decode(spark.read.parquet(str(tmp_path / "messages"))).filter("event_ts IS NOT NULL").count() == len(events)


@BASES
def test_films_by_person(spark, base):
    cat = films_one_per_id(_t(base, "films"), True)
    counts = Counter(d for x in cat.director for d in set(split_people(x)))
    person = min(counts, key=lambda d: (-counts[d], d))
    find, want = resolver(cat), Counter()
    for r in _t(base, "watch_log").itertuples():
        film, _ = find(r.name)
        if film is not None and norm(person) in {norm(d) for d in split_people(film["director"])}:
            want[str(Row(user_id=r.user_id, name=r.name, imdb_id=film["imdb_title_id"]))] += 1
    got = user_jobs.user_films_by_person(spark, base)
    assert rows(got.select("user_id", "name", "imdb_id")) == want and want
    shouted = user_jobs.user_films_by_person(spark, base, person=person.upper())
    assert rows(shouted) == rows(got)
    assert user_jobs.user_films_by_person(spark, base, person="...").count() == 0


@BASES
def test_programme_refresh(spark, base, tmp_path):
    got = content_jobs.programme_refresh(spark, base, out_dir=str(tmp_path))
    key = ["film_id", "province", "show_date", "cinema_name"]
    assert got.count() and got.groupBy(*key).agg(F.count_distinct("updated_at").alias("n")).filter("n > 1").count() == 0
    fetched = content_jobs.listing_extract(spark, base).filter("cinema_name IS NOT NULL AND time IS NOT NULL")
    pages = spark.read.parquet(f"{base}/listing_pages.parquet").select("page_id", F.col("fetched_at").alias("at"))
    newest = fetched.join(pages, "page_id").select("film_id", "province", "cinema_name", F.col("at").cast("timestamp").alias("updated_at"))
    assert got.join(newest, ["film_id", "province", "cinema_name", "updated_at"], "left_semi").count() > 0


@BASES
def test_filmography_match(spark, base):
    cat, want = films_one_per_id(_t(base, "films"), True), {}
    matched = {(r.film_id, r.film_title, r.film_original_title): r.imdb_id for r in content_jobs.programme_catalog_match(spark, base).collect()}
    shows = _t(base, "showtimes")[["film_id", "film_title", "film_original_title", "director"]].drop_duplicates()
    for r in shows.astype(object).where(shows.notna(), None).itertuples(index=False):
        if matched[tuple(r)[:3]] is None and norm(r.director):
            best = None
            for _, f in cat.iterrows():
                if norm(r.director) in {norm(d) for d in split_people(f["director"])}:
                    a, b = ({norm(x) for x in p} - {""} for p in ((r.film_title, r.film_original_title), (f["title"], f["original_title"])))
                    kind = "exact" if a & b else "contained" if any(len(x) > 5 and (x in y or y in x) for x in a for y in b) else None
                    votes = -1 if pd.isna(f["votes"]) else f["votes"]
                    if kind and (best is None or (kind != "exact", -votes, f["imdb_title_id"]) < best):
                        best = (kind != "exact", -votes, f["imdb_title_id"])
            want[tuple(r)] = (best[2], "contained" if best[0] else "exact") if best else (None, None)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in content_jobs.filmography_match(spark, base).collect()} == want


def test_contained_titles(spark):
    short = spark.createDataFrame([(1, "the long road to nowhere"), (2, "short"), (3, "road to nowhere again")], "id int, t string")
    long = spark.createDataFrame([(7, "on the long road to nowhere again"), (8, "a short one")], "id int, t string")
    assert {tuple(r) for r in contained_titles(short, long).collect()} == {(1, 7), (3, 7)}


@BASES
def test_rebuilt_statistics_and_reconciliation(spark, base, tmp_path):
    records = user_jobs.user_stats_rebuild(spark, base, str(tmp_path))
    watch = _t(base, "watch_log")
    got = {r.user_id: r for r in records.collect()}
    assert {u: r.total_watched for u, r in got.items()} == watch.groupby("user_id").size().to_dict()
    top = {u: [(x.name, x.rating) for x in r.top_rated] for u, r in got.items()}
    want = {}
    for r in user_jobs.user_top_rated(spark, base).orderBy("user_id", "rank").collect():
        want.setdefault(r.user_id, []).append((r.name, r.rating))
    assert {u: t for u, t in top.items() if t} == want
    for r in got.values():
        assert len(r.rating_chart) == 5 and sum(r.rating_chart) <= r.total_watched
        assert all(len(m.counts) == 12 for m in r.months) and [m.year for m in r.months] == sorted((m.year for m in r.months), reverse=True)
    viewers = stored_table(spark, str(tmp_path), "viewers")
    assert viewers.count() == len(_t(base, "viewers"))
    gaps = user_jobs.stats_reconciliation(spark, base).toPandas()
    stream = stream_jobs.user_stats_stream(spark, base).filter("user_id IS NOT NULL").toPandas()
    assert gaps.films_gap.sum() == stream.total_watched.sum() - len(watch)
    assert set(gaps.user_id) == set(stream.user_id) | set(watch.user_id) and gaps.user_id.is_unique
