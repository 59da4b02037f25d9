"""Imports, listing pages and comment text on small made-up inputs, and on the sample tables."""

import json
import os

import pandas as pd
import pytest
from conftest import sample_dirs
from pyspark.sql import functions as F

from reelspark.functions.text import clean_comment, html_unescape, mask_for_scoring
from reelspark.operators.imports import LANGUAGES
from reelspark.plans import content_jobs, import_jobs


def test_entities_are_decoded_once(spark):
    texts = ["caff&egrave; &#233; bello", "&amp;#38; &amp;quot;", "a & b", None, "&lt;b&gt;x&lt;/b&gt; y"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(html_unescape("t")).collect()] == ["caffè é bello", "&#38; &quot;", "a & b", None, "<b>x</b> y"]
    assert df.select(clean_comment("t")).first()[0] == "caffè é bello"


def test_masking_keeps_white_space(spark):
    df = spark.createDataFrame([("hi\n@bob  see\thttp://x @ a@b",)], "t string")
    assert df.select(mask_for_scoring("t")).first()[0] == "hi\n@user  see\thttp @ a@b"


@pytest.mark.parametrize("base", sample_dirs())
def test_listing_keys_are_unique(spark, base):
    out = content_jobs.listing_extract(spark, base)
    assert out.groupBy("page_id", "film_id", "cinema_name", "position").count().filter("count > 1").count() == 0


@pytest.mark.parametrize("base", sample_dirs())
def test_film_payload_import(spark, base):
    known = set(pd.read_parquet(os.path.join(base, "films.parquet")).imdb_title_id)
    want = {}
    for r in pd.read_parquet(os.path.join(base, "film_payloads.parquet")).sort_values("payload_id").itertuples():
        try:
            p = json.loads(r.payload or "")
        except ValueError:
            continue
        key = (p.get("external_ids") or {}).get("imdb_id") or f"tmdb_{p['id']}"
        want[key] = (p["title"], ", ".join(c["name"] for c in p["credits"]["cast"][:15])) if (
            p.get("release_date") and p.get("poster_path") and p["original_language"] in LANGUAGES) else None
    got = {r.imdb_id: (r.title, r.actors) for r in import_jobs.film_payload_import(spark, base).collect()}
    assert got == {k: v for k, v in want.items() if v and k not in known} and got


@pytest.mark.parametrize("base", sample_dirs())
def test_catalogue_enrichment(spark, base):
    films = pd.read_parquet(os.path.join(base, "films.parquet")).drop_duplicates("imdb_title_id")
    want = {r.imdb_title_id: [r.director, r.votes] for r in films.itertuples()}
    named = {}
    for r in films.sort_values("imdb_title_id").itertuples():
        named.setdefault((r.title, r.year), r.imdb_title_id)
    lines = pd.read_parquet(os.path.join(base, "film_uploads.parquet")).sort_values(["uploaded_at", "upload_id", "line_no"])
    for r in lines.itertuples():
        year = int(r.year) if isinstance(r.year, str) and r.year.strip().isdigit() else None
        key = r.imdb_title_id if isinstance(r.imdb_title_id, str) else named.get(((r.name if hasattr(r, "name") else "").strip(), year))
        if key is not None:
            own = want.setdefault(key, [None, None])
            own[0] = r.director if isinstance(r.director, str) else own[0]
            own[1] = int(r.votes) if isinstance(r.votes, str) and r.votes.strip().isdigit() else own[1]
    got = {r.imdb_title_id: [r.director, r.votes] for r in import_jobs.catalog_enrich_from_upload(spark, base).collect()}

    def plain(rows):
        return {k: [None if x is None or x != x else x for x in v] for k, v in rows.items()}
    assert plain(got) == plain(want) and len(want) >= len(films) > 0


def test_comment_polls(spark):
    out = import_jobs.comment_payload_flatten(spark, sample_dirs()[0])
    assert out.count() and out.groupBy("poll_id").count().filter("count > 5").count() == 0
    assert out.filter((F.length("clean_text") < 80) | F.col("clean_text").contains("&")).count() == 0
