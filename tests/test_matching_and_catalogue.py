"""Catalogue and matching jobs against plain-Python recomputation."""

import json
import os
import re
from collections import Counter

import pandas as pd
import pytest
from conftest import sample_dirs
from helpers import assert_same_rows, rows_of, spark_records
from plain import films_one_per_id, norm, unique

from reelspark.plans import content_jobs, user_jobs


def _t(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def _v(x):
    return None if x is None or (isinstance(x, float) and pd.isna(x)) else x


def _votes_key(r):
    return (pd.isna(r["votes"]), -(0 if pd.isna(r["votes"]) else r["votes"]), r["imdb_title_id"])


@pytest.mark.parametrize("base", sample_dirs())
def test_watch_enrichment_and_year_tolerance(spark, base):
    cat = films_one_per_id(_t(base, "films"), True)
    watch = _t(base, "watch_log")
    rows = [r for _, r in cat.iterrows()]
    by_id = {r["imdb_title_id"]: r for r in rows}
    keys = {(r.name, _v(r.year), _v(r.imdb_id)) for r in watch.itertuples()}
    want = []
    for name, year, wid in keys:
        cands = []
        if wid is not None and wid in by_id:
            cands.append((1, by_id[wid]))
        lname = name.strip().lower()
        for r in rows:
            titles = {str(x).strip().lower() for x in (r["title"], r["original_title"]) if isinstance(x, str)}
            if lname in titles:
                fy = _v(r["year"])
                if year is not None and fy == year:
                    cands.append((2, r))
                elif year is not None and fy == year - 1:
                    cands.append((3, r))
                elif year is not None and fy == year + 1:
                    cands.append((4, r))
                else:
                    cands.append((5, r))
        if cands:
            lvl, best = sorted(cands, key=lambda c: (c[0], not str(c[1]["poster_url"]).startswith("http"),
                                                    *_votes_key(c[1])))[0]
            want.append({"name": name, "year": year, "watch_imdb_id": wid, "imdb_id": best["imdb_title_id"],
                         "level": lvl})
        else:
            want.append({"name": name, "year": year, "watch_imdb_id": wid, "imdb_id": None, "level": None})
    cols = ["name", "year", "watch_imdb_id", "imdb_id", "level"]
    got = spark_records(user_jobs.watch_enrichment(spark, base), cols)
    assert_same_rows(rows_of(got, cols), rows_of(want, cols), "watch_enrichment")

    want = []
    for name, year in {(k[0], k[1]) for k in keys if k[1] is not None}:
        m = [r for r in rows if isinstance(r["title"], str) and r["title"].strip().lower() == name.strip().lower()
             and _v(r["year"]) is not None and abs(r["year"] - year) <= 1]
        status = "missing" if not m else ("present" if any(str(r["poster_url"]).startswith("http") for r in m)
                                          else "stock_poster")
        want.append({"name": name, "year": year, "status": status})
    cols = ["name", "year", "status"]
    got = spark_records(user_jobs.year_tolerant_lookup(spark, base), cols)
    assert_same_rows(rows_of(got, cols), rows_of(want, cols), "year_tolerant_lookup")


@pytest.mark.parametrize("base", sample_dirs())
def test_programme_catalog_match(spark, base):
    cat = [r for _, r in films_one_per_id(_t(base, "films"), True).iterrows()]
    st = _t(base, "showtimes")
    want = []
    for fid, ft, fo in {(r.film_id, r.film_title, _v(r.film_original_title)) for r in st.itertuples()}:
        pdir = st[(st.film_id == fid)]["director"]
        pn = {k for k in (norm(ft), norm(fo)) if len(k) >= 3}
        c1 = [r for r in cat if {k for k in (norm(_v(r["title"])), norm(_v(r["original_title"]))) if len(k) >= 3} & pn]
        pl = {x.strip().lower() for x in (ft, fo) if isinstance(x, str)}
        c2 = [r for r in cat if {str(x).strip().lower() for x in (r["title"], r["original_title"])
                                 if isinstance(x, str)} & pl]
        cands = c1 or c2
        best = sorted(cands, key=_votes_key)[0] if cands else None
        want.append({"film_id": fid, "film_title": ft, "film_original_title": fo,
                     "imdb_id": None if best is None else best["imdb_title_id"]})
    cols = ["film_id", "film_title", "film_original_title", "imdb_id"]
    got = spark_records(content_jobs.programme_catalog_match(spark, base), cols)
    assert_same_rows(rows_of(got, cols), rows_of(want, cols), "programme_catalog_match")
    del pdir


@pytest.mark.parametrize("base", sample_dirs())
def test_catalog_sync_status(spark, base):
    cat = [r for _, r in films_one_per_id(_t(base, "films"), True).iterrows()]
    st = _t(base, "showtimes")
    st = st[st.show_date >= "2025-10-31"]
    last = st.groupby(["film_id", "province", "show_date", "cinema_name"])["updated_at"].transform("max")
    prog = {(r.film_id, r.film_title, _v(r.film_original_title)) for r in st[st.updated_at == last].itertuples()}

    def low(x):
        return x.strip().lower() if isinstance(x, str) else None
    found = {}
    for r in _t(base, "film_payloads").itertuples():
        if isinstance(r.film_id, str):
            try:
                ok = isinstance(json.loads(r.payload or "").get("title"), str)
            except ValueError:
                ok = False
            found[r.film_id] = found.get(r.film_id, False) or ok
    want = []
    for fid, ft, fo in prog:
        pnt, pno = norm(ft), norm(fo)
        hits = []
        for r in cat:
            nt, no = norm(_v(r["title"])), norm(_v(r["original_title"]))
            ckeys = {low(r["title"]), low(r["original_title"])} - {None}
            step = None
            if {low(ft), low(fo)} - {None} & ckeys:
                step = 1
            elif len(pnt) >= 3 and pnt in {nt, no} - {""}:
                step = 2
            elif len(pnt) > 15 and len(nt) > 15 and (pnt in nt or nt in pnt):
                step = 3
            elif pno and pno != pnt and pno in {nt, no} - {""}:
                step = 4
            if step:
                hits.append((step, r))
        best = sorted(hits, key=lambda h: (h[0], *_votes_key(h[1])))[0] if hits else None
        want.append({"film_id": fid, "film_title": ft, "film_original_title": fo,
                     "status": "existing" if best else {True: "added", False: "failed", None: "missing"}[found.get(fid)],
                     "imdb_id": best[1]["imdb_title_id"] if best else None, "step": best[0] if best else None})
    counts = Counter(w["status"] for w in want)
    want = [{**w, "status_films": counts[w["status"]]} for w in want]
    cols = ["film_id", "film_title", "film_original_title", "status", "imdb_id", "step", "status_films"]
    got = spark_records(content_jobs.catalog_sync_status(spark, base), cols)
    assert_same_rows(rows_of(got, cols), rows_of(want, cols), "catalog_sync_status")
