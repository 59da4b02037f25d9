"""Fuzzy search: misspellings, ranking, totals and stored postings."""

import os

from conftest import data_root
from pyspark.sql import functions as F

from reelspark.operators.reviews import edits, fuzzy_search, postings
from reelspark.plans import content_jobs


def damerau(a, b):
    """Plain edit distance in which a swap of neighbours is one edit."""
    d = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1) if not i * j}
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 2:i] == b[j - 2:j][::-1]:
                d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a), len(b)]


def test_edits_count_a_swap_once(spark):
    words = ["king", "kign", "kin", "kings", "knig", "ring", "kgin", "shadow", "sahdow", "shaodw", "shadwo", "sadow", "shadows", "x", ""]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    for term, most in (("king", 1), ("shadow", 1), ("king", 0)):
        got = {r[0]: r[1] for r in df.select("w", edits(F.col("w"), term, most)).collect()}
        assert got == {w: n if (n := damerau(w, term)) <= most else None for w in words}


def test_ranking_and_total(spark):
    docs = spark.createDataFrame([
        ("tt1", "King", None, [], [], [], "a king of kings"), ("tt2", "The King of the Long River", None, [], [], [], None),
        ("tt3", "Moon", None, [], ["Ann King"], [], None), ("tt4", "Star", None, [], [], [], "nothing")],
        "imdb_id string, title string, original_title string, genres array<string>, actors array<string>, directors array<string>, description string")
    out = fuzzy_search(postings(docs), "kign", size=2).orderBy("rank").collect()
    assert [r.imdb_id for r in out][0] == "tt1" and len(out) == 2 and {r.total for r in out} == {3}
    assert fuzzy_search(postings(docs), " ... ").count() == 0


def test_stored_postings_give_the_same_hits(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.001")
    documents = content_jobs.search_documents_build(spark, base, str(tmp_path))
    title = documents.filter(F.length("title") > 8).orderBy("imdb_id").first()
    new, stored = (content_jobs.fuzzy_search(spark, base, title.title, d).collect() for d in (None, str(tmp_path)))
    assert sorted(map(str, new)) == sorted(map(str, stored)) and title.imdb_id in {r.imdb_id for r in new}
