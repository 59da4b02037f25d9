"""Plain-Python statements of job semantics, recomputed by brute force for the tests."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd

SPECIAL = {"ł": "l", "Ł": "L", "ø": "o", "Ø": "O", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE",
           "ß": "ss", "đ": "d", "Đ": "D"}


def norm(text):
    if not text:
        return ""
    s = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))
    for k, v in SPECIAL.items():
        s = s.replace(k, v)
    s = re.sub(r"[^a-zA-Z0-9\s]", " ", s)
    return " ".join(s.split()).lower()


def is_blank(x):
    return x is None or (isinstance(x, float) and pd.isna(x)) or str(x).strip() == ""


def films_one_per_id(films: pd.DataFrame, require_title: bool) -> pd.DataFrame:
    f = films
    if require_title:
        f = f[~f["title"].map(is_blank)]
    return f.drop_duplicates("imdb_title_id")


def resolver(cat: pd.DataFrame):
    """name -> (film row, kind) following exact-then-normalised matching."""
    def better(a, b):
        va = -1 if pd.isna(a["votes"]) else a["votes"]
        vb = -1 if pd.isna(b["votes"]) else b["votes"]
        if pd.isna(a["votes"]) != pd.isna(b["votes"]):
            return a if not pd.isna(a["votes"]) else b
        if va != vb:
            return a if va > vb else b
        return a if a["imdb_title_id"] < b["imdb_title_id"] else b

    exact, normd = {}, {}
    for _, r in cat.iterrows():
        for k in {r["title"], r["original_title"]}:
            if k is None or (isinstance(k, float) and pd.isna(k)):
                continue
            exact[k] = r if k not in exact else better(exact[k], r)
        for k in {norm(r["title"] if isinstance(r["title"], str) else None),
                  norm(r["original_title"] if isinstance(r["original_title"], str) else None)}:
            if not k:
                continue
            normd[k] = r if k not in normd else better(normd[k], r)

    def resolve(name):
        if name is None:
            return None, None
        if name in exact:
            return exact[name], "exact"
        k = norm(name)
        if k and k in normd:
            return normd[k], "normalized"
        return None, None
    return resolve


def split_people(s):
    if s is None or (isinstance(s, float) and pd.isna(s)):
        return []
    return [x.strip() for x in re.split(r"[,|]", s) if x.strip() != ""]


def split_genres(s):
    if s is None or (isinstance(s, float) and pd.isna(s)):
        return []
    return [x.strip() for x in s.split(",") if x.strip() != ""]


def unique(xs):
    seen, out = set(), []
    for x in xs:
        if x not in seen:
            seen.add(x)
            out.append(x)
    return out


def decode_events(messages: pd.DataFrame) -> list[dict]:
    """Accepted messages decoded with the fixed schema (plain Python)."""
    import datetime as dt
    import json

    def as_int(v):
        return v if type(v) is int and -2**31 <= v < 2**31 else None

    def as_str(v):
        return v if isinstance(v, str) else None

    iso = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")
    out = []
    for m in messages.itertuples():
        try:
            j = json.loads(m.payload)
        except ValueError:
            continue
        if not isinstance(j, dict):
            continue
        mv = j.get("movie") if isinstance(j.get("movie"), dict) else {}
        ts = j.get("timestamp")
        ev_ts = None
        if isinstance(ts, str) and iso.match(ts):
            ev_ts = dt.datetime.fromisoformat(ts.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
        g = mv.get("genres")
        out.append({"msg_id": m.msg_id, "event_type": as_str(j.get("event_type")), "user_id": as_str(j.get("user_id")),
                    "name": as_str(mv.get("name")), "year": as_int(mv.get("year")), "rating": as_int(mv.get("rating")),
                    "imdb_id": as_str(mv.get("imdb_id")),
                    "genres": g if isinstance(g, list) and all(isinstance(x, str) or x is None for x in g) else None,
                    "duration": as_int(mv.get("duration")), "director": as_str(mv.get("director")),
                    "actors": as_str(mv.get("actors")), "date": as_str(mv.get("date")),
                    "old_rating": as_int(mv.get("old_rating")), "new_rating": as_int(mv.get("new_rating")),
                    "event_ts": ev_ts})
    return out


SIGN = {"ADD": 1, "BULK_IMPORT": 1, "RECALCULATE": 1, "DELETE": -1, "UPDATE_RATING": 0}
