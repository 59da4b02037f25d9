"""The community's audience of each film, and how many people of film each user has seen, against plain passes."""

import json
import os
from collections import Counter, defaultdict

import pandas as pd
from conftest import sample_dirs
from helpers import assert_same_rows, rows_of, spark_records
from plain import decode_events, films_one_per_id, is_blank, resolver, split_people

from reelspark.plans import stream_jobs, user_jobs
from reelspark.sources.events import MESSAGE_SCHEMA


def table(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def test_film_audience(spark):
    for base in sample_dirs():
        find = resolver(films_one_per_id(table(base, "films"), True))
        homes = {v.user_id: v.province for v in table(base, "viewers").itertuples() if not is_blank(v.province)}
        rows, public, known = defaultdict(list), {}, {}
        for w in table(base, "watch_log").itertuples():
            if is_blank(w.name):
                continue
            if w.name not in known:
                known[w.name] = find(w.name)[0]
            if (film := known[w.name]) is not None:
                rows[film["imdb_title_id"]].append(w)
                public[film["imdb_title_id"]] = film["avg_vote"]
        want = []
        for film, own in rows.items():
            users = {w.user_id for w in own if not is_blank(w.user_id)}
            stars = [w.rating for w in own if not pd.isna(w.rating)]
            provinces = Counter(homes[u] for u in users if u in homes)
            want.append({"imdb_id": film, "views": len(own), "viewers": len(users), "avg_vote": public[film],
                         "avg_rating": sum(stars) / len(stars) if stars else None,
                         "top_province": min(provinces, key=lambda p: (-provinces[p], p)) if provinces else None})
        columns = ["imdb_id", "views", "viewers", "avg_rating", "avg_vote", "top_province"]
        assert_same_rows(rows_of(spark_records(user_jobs.film_audience(spark, base)), columns), rows_of(want, columns), base)


def plain_reach(events, films):
    find, seen = resolver(films_one_per_id(films, True)), defaultdict(lambda: (set(), set()))
    for e in events:
        if e["event_type"] in ("ADD", "BULK_IMPORT", "RECALCULATE") and e["user_id"] is not None and not is_blank(e["name"]):
            film = find(e["name"])[0]
            for names, kind in zip(seen[e["user_id"]], ("director", "actors")):
                names.update((split_people(film[kind]) if film is not None else []) or split_people(e[kind]))
    return {user: tuple(map(len, both)) for user, both in seen.items()}


def assert_near(found, want):
    found = {r["user_id"]: (r["directors"], r["actors"]) for r in found.collect()}
    assert found.keys() == want.keys()
    errors = [abs(a - b) / b if b else a for user in want for a, b in zip(found[user], want[user])]
    assert max(errors) <= 0.1 and sum(e <= 0.03 for e in errors) >= 0.95 * len(errors)


def test_people_reach_of_the_event_log(spark):
    for base in sample_dirs():
        want = plain_reach(decode_events(table(base, "movie_events")), table(base, "films"))
        assert_near(stream_jobs.user_people_reach_stream(spark, base), want)


def test_people_reach_goes_on_after_a_stop(spark, tmp_path):
    films = pd.DataFrame([("t1", "One", None, None, 90, "A, B", "C|D", 10)], columns=stream_jobs.FILM_COLUMNS)
    spark.createDataFrame(films, "imdb_title_id string, title string, original_title string, genre string, duration int, "
                                 "director string, actors string, votes int").write.parquet(str(tmp_path / "films.parquet"))

    def arrive(*told):
        """Made-up messages in a file of their own, and one run of the stream over it."""
        rows = [(k, 0, u, json.dumps({"event_type": kind, "user_id": u, "movie": {"name": name, **more}}), None)
                for k, (u, kind, name, more) in enumerate(told)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        found = stream_jobs.user_people_reach_stream(spark, str(tmp_path), str(tmp_path / "run"), str(tmp_path / "log"))
        return {r["user_id"]: (r["directors"], r["actors"]) for r in found.collect()}

    other = {"director": "B, E", "actors": " D | F|G,, "}
    assert arrive(("u", "ADD", "One", {}), ("v", "ADD", "unknown", {}), ("w", "DELETE", "One", {})) == {"u": (2, 2), "v": (0, 0)}
    assert arrive(("u", "ADD", "one!", {}), ("u", "BULK_IMPORT", "Two", other)) == {"u": (3, 4), "v": (0, 0)}
    assert arrive(("u", "DELETE", "One", {}), ("v", "ADD", "One", other)) == {"u": (3, 4), "v": (2, 2)}
