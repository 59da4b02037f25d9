"""Imports of records that come from outside: (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelspark.operators import catalog as C
from reelspark.operators import imports as I
from reelspark.operators import scoring as SC
from reelspark.session import new_run_dir
from reelspark.sources.stored import PartedTable, replace_table
from reelspark.sources.tables import read_table


def affinity_migration(spark, base_dir, out_dir=None):
    """The flat affinity table from the nested statistics of the old store."""
    return replace_table(I.migrate_affinities(read_table(spark, base_dir, "legacy_stats")), out_dir, "affinities")


def film_payload_import(spark, base_dir):
    """Catalogue rows of films that the film database knows and the catalogue lacks."""
    ids = read_table(spark, base_dir, "films", ["imdb_title_id"]).select(F.col("imdb_title_id").alias("imdb_id"))
    return I.new_films(ids, read_table(spark, base_dir, "film_payloads"))


def catalog_enrich_from_upload(spark, base_dir, out_dir=None):
    """The film table after the film columns of users' ratings files."""
    new = I.enrich_catalogue(read_table(spark, base_dir, "films"), read_table(spark, base_dir, "film_uploads"))
    return replace_table(new, out_dir, "films")


#: Parts of the stored film vectors, by a hash of the film's id.
VECTOR_PARTS = 64


def catalog_nightly_refresh(spark, base_dir, out_dir=None, make_encoder=None):
    """The whole catalogue after the nightly refresh, and what became of each film.

    Loads the film export, adds fetched films, applies the film columns of
    users' ratings files and scores the quality. The new catalogue replaces the
    stored one; films without a vector get one, and stored vectors stay. A
    second run in the same folder finds no vector due.
    """
    out = out_dir or new_run_dir(spark, "catalogue_refresh")
    films = I.refreshed_films(*[read_table(spark, base_dir, t) for t in ("films", "film_payloads", "film_uploads")])
    vectors = PartedTable(read_table(spark, base_dir, "film_vectors"), out, "film_vectors",
                          F.pmod(F.xxhash64("imdb_id"), F.lit(VECTOR_PARTS)))
    have = vectors.rows().select(F.col("imdb_id").alias("imdb_title_id"), F.lit(True).alias("_has")).distinct()
    due = F.col("_has").isNull() & F.col("imdb_title_id").isNotNull()
    # Everything that the catalogue's own columns don't hold already.
    rest = ["genre", "country", "language", "writer", "production_company", "budget", "status", "vector_due"]
    rows = C.catalogue_rows(films.join(have, "imdb_title_id", "left").withColumn("vector_due", due), *rest)
    catalogue = replace_table(C.with_quality_score(rows), out, "catalogue")
    replace_table(catalogue.groupBy("status").agg(F.count("*").alias("films")), out, "refresh_report")
    todo = catalogue.where("vector_due")
    new = replace_table(SC.vector_rows(todo, SC.encode_descriptions(todo, make_encoder or SC.hashing_encoder)), out, "new_vectors")
    vectors.change(new, lambda old: old.unionByName(new.select(*old.columns)))
    return catalogue.select("imdb_id", "title", "year", "avg_vote", "votes", "status", "quality_score", "vector_due")


def comment_payload_flatten(spark, base_dir, wanted: int = 5):
    """The first admitted comments of each poll of the comment interface."""
    return I.flatten_comment_payloads(read_table(spark, base_dir, "comment_polls"), wanted)


def next_month_release(spark, base_dir, today: str = "2025-11-30"):
    """The first listed new release of next month, whose trailer comments are followed from then on."""
    return I.first_release_next_month(read_table(spark, base_dir, "film_payloads"), today)
