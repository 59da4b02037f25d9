"""Presentation data for community trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.functions.text import starts_with_http
from reelspark.operators.matching import resolve


def trend_posters(top: DataFrame, watch: DataFrame, cat: DataFrame) -> DataFrame:
    """A poster for each trending title.

    First choice: the earliest-added real poster (an http URL) users stored
    for a film of that trimmed name; otherwise the poster of the catalogue film
    the title resolves to (exact title, else normalised), when it is real.
    """
    user_posters = (watch.filter(starts_with_http("poster_url"))
                    .groupBy(F.trim("name").alias("title"))
                    .agg(F.min_by("poster_url", F.struct("added_at", "poster_url")).alias("_user_poster")))
    t = resolve(top, "title", cat, ["imdb_id", "poster_url"])
    return (t.join(user_posters, "title", "left")
            .select(*[c for c in top.columns],
                    F.coalesce(F.col("_user_poster"),
                               F.when(starts_with_http(F.col("film.poster_url")), F.col("film.poster_url")))
                    .alias("poster_url"),
                    F.col("film.imdb_id").alias("imdb_id")))
