"""Per-user statistics checked against plain-Python recomputation."""

import math
import os
from collections import defaultdict

import pandas as pd
import pytest
from conftest import sample_dirs
from helpers import assert_same_rows, rows_of, spark_records
from plain import films_one_per_id, resolver, split_genres, split_people, unique

from reelspark.plans import user_jobs


def _load(base):
    films = pd.read_parquet(os.path.join(base, "films.parquet"))
    watch = pd.read_parquet(os.path.join(base, "watch_log.parquet"))
    return films, watch


def _val(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


@pytest.mark.parametrize("base", sample_dirs())
def test_title_resolution(spark, base):
    films, watch = _load(base)
    res = resolver(films_one_per_id(films, True))
    want = []
    for name in watch["name"].dropna().unique():
        f, kind = res(name)
        want.append({"name": name, "imdb_id": None if f is None else f["imdb_title_id"], "kind": kind})
    cols = ["name", "imdb_id", "kind"]
    got = spark_records(user_jobs.title_resolution(spark, base), cols)
    assert_same_rows(rows_of(got, cols), rows_of(want, cols), "title_resolution")


@pytest.mark.parametrize("base", sample_dirs())
def test_user_totals(spark, base):
    films, watch = _load(base)
    res = resolver(films_one_per_id(films, False))
    acc = defaultdict(lambda: {"n": 0, "ratings": [], "durs": []})
    for r in watch.itertuples():
        a = acc[r.user_id]
        a["n"] += 1
        if _val(r.rating) is not None:
            a["ratings"].append(int(r.rating))
        f, _ = res(r.name)
        if f is not None and _val(f["duration"]) is not None:
            a["durs"].append(int(f["duration"]))
    want = []
    for u, a in acc.items():
        m = sum(a["durs"])
        want.append({"user_id": u, "total_watched": a["n"], "sum_ratings": sum(a["ratings"]),
                     "avg_rating": sum(a["ratings"]) / len(a["ratings"]) if a["ratings"] else None,
                     "watch_minutes": m, "watch_hours": m // 60,
                     "mean_duration": m / len(a["durs"]) if a["durs"] else None})
    cols = list(want[0])
    got = spark_records(user_jobs.user_totals(spark, base), cols)
    assert_same_rows(rows_of(got, cols), rows_of(want, cols), "user_totals")


@pytest.mark.parametrize("base", sample_dirs())
def test_person_stats_and_rankings(spark, base):
    films, watch = _load(base)
    res = resolver(films_one_per_id(films, False))
    stats = defaultdict(lambda: [0, []])
    for r in watch.itertuples():
        f, _ = res(r.name)
        if f is None:
            continue
        for typ, col in (("director", "director"), ("actor", "actors")):
            for name in unique(split_people(f[col])):
                s = stats[(r.user_id, typ, name)]
                s[0] += 1
                if _val(r.rating) is not None:
                    s[1].append(int(r.rating))
    want = [{"user_id": u, "type": t, "name": n, "films": s[0],
             "avg_rating": sum(s[1]) / len(s[1]) if s[1] else None} for (u, t, n), s in stats.items()]
    cols = ["user_id", "type", "name", "films", "avg_rating"]
    got = spark_records(user_jobs.user_person_stats(spark, base), cols)
    assert_same_rows(rows_of(got, cols), rows_of(want, cols), "user_person_stats")

    best = []
    groups = defaultdict(list)
    for (u, t, n), s in stats.items():
        groups[(u, t)].append((n, s[0], sum(s[1]) / len(s[1]) if s[1] else 0.0))
    for (u, t), people in groups.items():
        for m in (1, 2, 3, 5):
            ok = sorted([p for p in people if p[1] >= m], key=lambda p: (-p[2], -p[1], p[0]))[:10]
            best += [{"user_id": u, "type": t, "min_films": m, "rank": i + 1, "name": p[0], "films": p[1],
                      "avg_rating": p[2]} for i, p in enumerate(ok)]
    cols = ["user_id", "type", "min_films", "rank", "name", "films", "avg_rating"]
    got = spark_records(user_jobs.user_best_rated_people(spark, base), cols)
    assert_same_rows(rows_of(got, cols), rows_of(best, cols), "user_best_rated_people")

    most = []
    for (u, t), people in groups.items():
        ok = sorted(people, key=lambda p: (-p[1], p[0]))[:15]
        most += [{"user_id": u, "type": t, "rank": i + 1, "name": p[0], "films": p[1]} for i, p in enumerate(ok)]
    cols = ["user_id", "type", "rank", "name", "films"]
    got = spark_records(user_jobs.user_most_watched_people(spark, base), cols)
    assert_same_rows(rows_of(got, cols), rows_of(most, cols), "user_most_watched_people")


@pytest.mark.parametrize("base", sample_dirs())
def test_genre_share_and_affinities(spark, base):
    films, watch = _load(base)
    res = resolver(films_one_per_id(films, False))
    hits = defaultdict(lambda: defaultdict(int))
    aff = defaultdict(lambda: [0, 0])
    for r in watch.itertuples():
        f, _ = res(r.name)
        if f is None:
            continue
        for g in unique(split_genres(f["genre"])):
            hits[r.user_id][g] += 1
        rating = 0 if _val(r.rating) is None else int(r.rating)
        for typ, names, v in (("director", split_people(f["director"])[:2], rating),
                              ("actor", split_people(f["actors"])[:15], rating),
                              ("genre", split_genres(f["genre"]), 0)):
            for n in names:
                a = aff[(r.user_id, typ, n)]
                a[0] += 1
                a[1] += v
    want = []
    for u, gs in hits.items():
        total = sum(gs.values())
        top = sorted(gs.items(), key=lambda kv: (-kv[1], kv[0]))[:8]
        want += [{"user_id": u, "rank": i + 1, "genre": g, "hits": h, "share": h / total * 100}
                 for i, (g, h) in enumerate(top)]
    cols = ["user_id", "rank", "genre", "hits", "share"]
    got = spark_records(user_jobs.user_genre_share(spark, base), cols)
    assert_same_rows(rows_of(got, cols), rows_of(want, cols), "user_genre_share")

    want = [{"user_id": u, "type": t, "name": n, "count": c, "sum_voti": s} for (u, t, n), (c, s) in aff.items()]
    cols = ["user_id", "type", "name", "count", "sum_voti"]
    got = spark_records(user_jobs.user_affinity_recompute(spark, base), cols)
    assert_same_rows(rows_of(got, cols), rows_of(want, cols), "user_affinity_recompute")


def test_affinity_genre_share(spark):
    base = sample_dirs()[0]
    aff = user_jobs.user_affinity_recompute(spark, base)
    rows = [r for r in aff.collect() if r.type == "genre" and r["count"] > 0]
    per = defaultdict(list)
    for r in rows:
        per[r.user_id].append((r.name, r["count"]))
    want = []
    for u, gs in per.items():
        top = sorted(gs, key=lambda x: (-x[1], x[0]))
        tot = sum(c for _, c in top)
        want += [{"user_id": u, "rank": i + 1, "genre": g, "count": c, "share": c / tot * 100}
                 for i, (g, c) in enumerate(top[:8])]
    cols = ["user_id", "rank", "genre", "count", "share"]
    got = spark_records(user_jobs.affinity_genre_share(spark, base), cols)
    assert_same_rows(rows_of(got, cols), rows_of(want, cols), "affinity_genre_share")
