"""Catalogue operators: load, browse, search, counts and quality score.

The catalogue is the film export reduced to one row per film id. Rows sharing
an id are copies of each other, so ``dropDuplicates`` on the id is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelspark.functions.text import (is_blank, norm_title, split_list,
                                      split_people, starts_with_http)


def one_per_film(films: DataFrame, require_title: bool = True) -> DataFrame:
    """One row per imdb_title_id; with ``require_title`` only non-blank titles."""
    df = films.filter(~is_blank("title")) if require_title else films
    return df.dropDuplicates(["imdb_title_id"])


def catalogue(films: DataFrame, require_title: bool = True) -> DataFrame:
    """Typed catalogue view with the derived columns every operator uses."""
    return film_rows(one_per_film(films, require_title))


def film_rows(films: DataFrame) -> DataFrame:
    """The same columns, with repeated rows.

    Searches filter these first: the files are then read with the filter, and
    only hits are shuffled when the repeated rows go.
    """
    return films.withColumn("imdb_id", F.col("imdb_title_id")).withColumn("genres", split_list("genre"))


def load_catalogue(films: DataFrame) -> DataFrame:
    """The stored catalogue table: typed, normalised keys, real posters only."""
    return catalogue_rows(one_per_film(films))


def catalogue_rows(films: DataFrame, *more: str) -> DataFrame:
    """Films in the columns of the stored catalogue, and ``more`` of their own columns."""
    real = starts_with_http("poster_url")
    return films.select(
        F.col("imdb_title_id").alias("imdb_id"), "title", "original_title",
        norm_title("title").alias("normalized_title"),
        norm_title("original_title").alias("normalized_original_title"),
        "year", "date_published", split_list("genre").alias("genres"),
        "duration", "director", "actors", "description", "avg_vote", "votes",
        F.when(real, F.col("poster_url")).alias("poster_url"),
        real.alias("has_real_poster"), *more)


def load_report(catalogue_table: DataFrame) -> DataFrame:
    """Counts reported after a catalogue load: films, real posters, genres."""
    per_film = catalogue_table.agg(
        F.count(F.lit(1)).alias("films"),
        F.count_if("has_real_poster").alias("real_posters"))
    genres = (catalogue_table.select(F.explode("genres").alias("g"))
              .agg(F.count_distinct("g").alias("genres")))
    return per_film.crossJoin(genres)  # both sides are single-row aggregates


def hits(films: DataFrame, condition: Column) -> DataFrame:
    """The films with a title that meet the condition, each once."""
    return one_per_film(film_rows(films).filter(condition))


def browse(films: DataFrame, genre: str | None = "Drama", year: int | None = None,
           min_rating: float | None = 7.0, q: str | None = "la", page: int = 2,
           size: int = 20) -> DataFrame:
    """One page of the filtered catalogue, newest first, with the match total."""
    size = max(1, min(100, int(size)))
    page = max(1, int(page))
    cond = F.lit(True)
    if genre:
        cond = cond & F.array_contains("genres", genre)
    if year:
        cond = cond & (F.col("year") == year)
    if min_rating:
        cond = cond & (F.col("avg_vote") >= min_rating)
    if q:
        lq = q.lower()
        cond = cond & (
            F.coalesce(F.lower("title").startswith(lq), F.lit(False))
            | F.coalesce(F.lower("original_title").startswith(lq), F.lit(False))
            | F.coalesce(F.lower("director").contains(lq), F.lit(False))
            | F.coalesce(F.lower("actors").contains(lq), F.lit(False)))
    found = hits(films, cond).select("imdb_id", "title", "date_published", "votes")
    order = [F.col("date_published").desc_nulls_last(), F.col("votes").desc_nulls_last(),
             F.col("imdb_id").asc()]
    lo = (page - 1) * size
    # Sorted limit with an offset: each task keeps at most page*size rows, so
    # no task ever holds the whole filtered set.
    page_rows = found.orderBy(*order).limit(lo + size).offset(lo)
    ranked = page_rows.withColumn("position", F.row_number().over(Window.orderBy(*order)) + lo)
    total = found.agg(F.count(F.lit(1)).alias("total"))
    return (ranked.crossJoin(total)  # the total is a one-row aggregate
            .select(F.col("position").cast("int").alias("position"), "imdb_id", "title",
                    "date_published", "votes", "total"))


def title_prefix_search(films: DataFrame, q: str = "the", limit: int = 20) -> DataFrame:
    lq = q.lower()
    cond = F.lit(False)
    for c in (F.lower("title"), F.lower("original_title"), norm_title("title"),
              norm_title("original_title")):
        cond = cond | F.coalesce(c.startswith(lq), F.lit(False))
    order = [F.col("date_published").desc_nulls_last(), F.col("votes").desc_nulls_last(),
             F.col("imdb_id").asc()]
    top = hits(films, cond).orderBy(*order).limit(limit)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "imdb_id", "title", "year",
                    F.when(starts_with_http("poster_url"), F.col("poster_url")).alias("poster")))


def title_contains_search(films: DataFrame, q: str = "night", year: int | None = None) -> DataFrame:
    cond = F.coalesce(F.lower("title").contains(q.lower()), F.lit(False))
    if year is not None:
        cond = cond & (F.col("year") == year)
    return hits(films, cond).select("imdb_id", "title", "year")


def genre_counts(cat: DataFrame) -> DataFrame:
    g = (cat.select("imdb_id", F.explode(F.array_distinct("genres")).alias("genre"))
         .groupBy("genre").agg(F.count(F.lit(1)).alias("n")))
    return (g.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("genre"))))
            .select(F.col("rank").cast("int").alias("rank"), "genre", "n"))


def decade_counts(cat: DataFrame) -> DataFrame:
    return (cat.filter(F.col("year").isNotNull())
            .groupBy((F.col("year") - F.pmod("year", F.lit(10))).cast("int").alias("decade"))
            .agg(F.count(F.lit(1)).alias("n")))


def poster_split(cat: DataFrame) -> DataFrame:
    real = starts_with_http("poster_url")
    return cat.agg(F.count_if(real).alias("real"), F.count_if(~real).alias("stock"),
                   F.count(F.lit(1)).alias("total"))


def films_by_year(cat: DataFrame) -> DataFrame:
    """Per year label plus an overall row (label null) in one rollup pass."""
    label = F.coalesce(F.col("year").cast("string"), F.lit("Sconosciuto")).alias("year_label")
    return (cat.rollup(label)
            .agg(F.count(F.lit(1)).alias("n"), F.avg("avg_vote").alias("mean_vote"))
            .select("year_label", "n", "mean_vote"))


PRIOR_VOTES = 1000
PRIOR_MEAN = 6.0


def quality_score(avg_vote: Column, votes: Column) -> Column:
    """Bayesian average shrunk toward 6.0 with 1000 prior votes, on a 0..1 scale."""
    v = votes.cast("double")
    bayes = ((v / (v + PRIOR_VOTES)) * avg_vote + (PRIOR_VOTES / (v + PRIOR_VOTES)) * PRIOR_MEAN) / 10.0
    return F.when(avg_vote.isNull() | votes.isNull() | (votes <= 0), F.lit(PRIOR_MEAN / 10.0)).otherwise(bayes)


def quality_scores(cat: DataFrame) -> DataFrame:
    return cat.select("imdb_id", quality_score(F.col("avg_vote"), F.col("votes")).alias("quality_score"))


def with_quality_score(catalogue_table: DataFrame) -> DataFrame:
    """The catalogue table with ``quality_score`` stored as a column."""
    return catalogue_table.withColumn("quality_score", quality_score(F.col("avg_vote"), F.col("votes")))


def film_tokens(cat: DataFrame) -> DataFrame:
    """(imdb_id, kind, token): lower-case feature tokens, once per film."""
    def toks(col: Column) -> Column:
        return F.array_distinct(F.transform(col, lambda x: F.lower(x)))
    return cat.select(
        "imdb_id",
        F.inline(F.array(
            F.struct(F.lit("genre").alias("kind"), toks(split_list("genre")).alias("tokens")),
            F.struct(F.lit("actor").alias("kind"), toks(split_people("actors")).alias("tokens")),
            F.struct(F.lit("director").alias("kind"), toks(split_people("director")).alias("tokens")),
        ))).select("imdb_id", "kind", F.explode("tokens").alias("token"))


VOCAB_LIMITS = {"actor": 3000, "director": 1000}


def token_vocabularies(cat: DataFrame, limits: dict[str, int] = VOCAB_LIMITS) -> DataFrame:
    """Every genre token and the most frequent actor / director tokens."""
    counts = film_tokens(cat).groupBy("kind", "token").agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.asc("token")]
    parts = [counts.filter(~F.col("kind").isin(list(limits)))
             .withColumn("rank", F.row_number().over(Window.partitionBy("kind").orderBy(*order)))]
    for kind, k in limits.items():
        # Sorted limit first: tasks keep at most k tokens each before ranking.
        top = counts.filter(F.col("kind") == kind).orderBy(*order).limit(k)
        parts.append(top.withColumn("rank", F.row_number().over(Window.orderBy(*order))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("kind", F.col("rank").cast("int").alias("rank"), "token", "n")


def approx_token_vocabularies(cat: DataFrame, limits: dict[str, int] = VOCAB_LIMITS,
                              max_items_tracked: int = 20000) -> DataFrame:
    """Most frequent people tokens from a mergeable frequency sketch per kind.

    ``approx_top_k`` keeps a bounded sketch per partition and merges the
    sketches, so the memory per task is bounded however many distinct tokens
    there are. Counts are exact while the distinct tokens of a kind stay within
    ``max_items_tracked``; beyond that the sketch's error bound applies.
    """
    toks = film_tokens(cat)
    parts = []
    for kind, k in limits.items():
        m = max(max_items_tracked, 2 * k)
        top = (toks.filter(F.col("kind") == kind)
               .agg(F.expr(f"approx_top_k(token, {int(k)}, {int(m)})").alias("top"))
               .select(F.lit(kind).alias("kind"), F.inline("top")))
        parts.append(top)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.select("kind", F.col("item").alias("token"), F.col("count").cast("bigint").alias("n"))
    w = Window.partitionBy("kind").orderBy(F.desc("n"), F.asc("token"))
    return (out.withColumn("rank", F.row_number().over(w))
            .select("kind", F.col("rank").cast("int").alias("rank"), "token", "n"))


def actor_top_films(cat: DataFrame, k: int = 10) -> DataFrame:
    actors = cat.select("imdb_id", "avg_vote",
                        F.explode(F.array_distinct(F.transform(split_people("actors"), lambda x: F.lower(x))))
                        .alias("actor"))
    w = Window.partitionBy("actor").orderBy(F.col("avg_vote").desc_nulls_last(), F.asc("imdb_id"))
    return (actors.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("actor", "rank", "imdb_id", "avg_vote"))


def films_missing_vectors(cat: DataFrame, vectors: DataFrame) -> DataFrame:
    have = vectors.select(F.col("imdb_id").alias("_vid"))
    return (cat.join(have, cat.imdb_id == have._vid, "left_anti")
            .select("imdb_id", (~is_blank("description")).alias("has_description")))


# Moods and the genres that feed them.
MOOD_GENRES = {
    "felice": ["Comedy"],
    "malinconico": ["Drama"],
    "eccitato": ["Action", "Adventure", "Fantasy"],
    "rilassato": ["Animation", "History"],
    "romantico": ["Romance"],
    "thriller": ["Thriller", "Horror"],
}


def mood_picks(cat: DataFrame, seed: str, per_mood: int = 10, min_vote: float = 6.0,
               min_votes: int = 20000) -> DataFrame:
    """Ten eligible films per mood, drawn by a seeded hash (reproducible per seed)."""
    moods = F.array(*[F.struct(F.lit(m).alias("mood"), F.array(*[F.lit(g) for g in gs]).alias("mg"))
                      for m, gs in MOOD_GENRES.items()])
    elig = (cat.filter((F.col("avg_vote") >= min_vote) & (F.col("votes") >= min_votes))
            .select("imdb_id", "title", "original_title", "genres", F.explode(moods).alias("m"))
            .filter(F.arrays_overlap("genres", F.col("m.mg"))))
    w = Window.partitionBy("mood").orderBy("_draw", "imdb_id")
    return (elig.select(F.col("m.mood").alias("mood"), "imdb_id",
                        F.coalesce("original_title", "title").alias("title"),
                        F.xxhash64("imdb_id", F.lit(seed)).alias("_draw"))
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= per_mood)
            .select("mood", "rank", "imdb_id", "title"))


DEFAULT_YEAR = 2024


def film_cards(cat: DataFrame, ids: DataFrame, default_year: int = DEFAULT_YEAR) -> DataFrame:
    """Details of every distinct non-null id; films that the catalogue lacks get defaults.

    ``cat`` is the loaded catalogue, whose posters are null unless real, so that
    a display can put its stock image there.
    """
    wanted = ids.select("imdb_id").filter(F.col("imdb_id").isNotNull()).distinct()
    films = cat.select("imdb_id", F.lit(True).alias("_found"), "title", "year", "genres", "director", "avg_vote", "poster_url")
    found = F.coalesce("_found", F.lit(False))
    defaults = {"year": F.lit(default_year), "genres": F.array().cast("array<string>"), "director": F.lit(""),
                "avg_vote": F.lit(0.0)}
    return wanted.join(films, "imdb_id", "left").select(
        "imdb_id", found.alias("found"), "title",
        *[F.when(found, F.col(c)).otherwise(d).alias(c) for c, d in defaults.items()], "poster_url")
