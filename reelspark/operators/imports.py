"""Imports of external records into the catalogue and the affinity table.

* film payloads (film-database JSON) to catalogue rows, adding unseen films;
* catalogue enrichment from the optional film columns of an uploaded ratings
  file, where non-null values overwrite;
* the one-off migration of nested per-user maps into the flat affinity table;
* flattening of polled video-comment payloads into comment rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from reelspark.functions.text import clean_comment, is_spam, video_id
from reelspark.operators.catalog import one_per_film

FILM_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("original_title", T.StringType()), T.StructField("original_language", T.StringType()),
    T.StructField("release_date", T.StringType()), T.StructField("runtime", T.IntegerType()),
    T.StructField("overview", T.StringType()), T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.IntegerType()), T.StructField("budget", T.LongType()),
    T.StructField("revenue", T.LongType()), T.StructField("poster_path", T.StringType()),
    T.StructField("origin_country", T.ArrayType(T.StringType())),
    T.StructField("genres", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("production_companies", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("external_ids", T.StructType([T.StructField("imdb_id", T.StringType())])),
    T.StructField("credits", T.StructType([
        T.StructField("crew", T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                                       T.StructField("job", T.StringType()),
                                                       T.StructField("department", T.StringType())]))),
        T.StructField("cast", T.ArrayType(T.StructType([T.StructField("name", T.StringType())])))])),
])

MAX_CAST = 15
POSTER_BASE = "https://image.tmdb.org/t/p/w500"


def _names(arr) -> F.Column:
    return F.array_join(F.transform(arr, lambda x: x["name"]), ", ")


def _money(v) -> F.Column:
    return F.when(v > 0, F.concat(F.lit("$ "), v.cast("string")))


def film_payloads_to_rows(payloads: DataFrame, json_col: str = "payload") -> DataFrame:
    """Catalogue rows from film payloads: directors, writers, first 15 cast, money text."""
    p = payloads.select("payload_id", F.from_json(json_col, FILM_PAYLOAD_SCHEMA).alias("p")).filter(F.col("p").isNotNull())
    crew = F.col("p.credits.crew")
    imdb = F.col("p.external_ids.imdb_id")
    return p.select(
        "payload_id",
        F.when(imdb.isNotNull() & (imdb != ""), imdb).otherwise(F.concat(F.lit("tmdb_"), F.col("p.id").cast("string")))
        .alias("imdb_id"),
        F.col("p.title").alias("title"), F.col("p.original_title").alias("original_title"),
        F.substring("p.release_date", 1, 4).try_cast("int").alias("year"),
        F.col("p.release_date").alias("date_published"),
        F.transform("p.genres", lambda g: g["name"]).alias("genres"),
        F.col("p.runtime").alias("duration"),
        F.array_join(F.coalesce(F.col("p.origin_country"), F.array().cast("array<string>")), ", ").alias("country"),
        F.col("p.original_language").alias("movie_language"),
        _names(F.filter(crew, lambda c: c["job"] == "Director")).alias("director"),
        _names(F.filter(crew, lambda c: c["department"] == "Writing")).alias("writer"),
        _names(F.col("p.production_companies")).alias("production_company"),
        _names(F.slice("p.credits.cast", 1, MAX_CAST)).alias("actors"),
        F.col("p.overview").alias("description"), F.col("p.vote_average").alias("avg_vote"),
        F.col("p.vote_count").alias("votes"), _money(F.col("p.budget")).alias("budget"),
        _money(F.col("p.revenue")).alias("worldwide_gross_income"),
        F.when(F.col("p.poster_path").isNotNull(), F.concat(F.lit(POSTER_BASE), F.col("p.poster_path")))
        .alias("poster_url"))


def lookup_outcomes(payloads: DataFrame) -> DataFrame:
    """film_id and found: whether a lookup of a programme film brought a film."""
    film = F.from_json("payload", FILM_PAYLOAD_SCHEMA)
    return payloads.filter(F.col("film_id").isNotNull()).select("film_id", film["title"].isNotNull().alias("found"))


def new_films(catalogue_ids: DataFrame, payloads: DataFrame) -> DataFrame:
    """Films that the catalogue lacks, from each film's latest payload.

    A film needs a release date, a poster and one of the catalogue's languages.
    """
    rows = film_payloads_to_rows(payloads)
    rest = [c for c in rows.columns if c not in ("imdb_id", "payload_id")]
    latest = rows.filter(F.col("imdb_id").isNotNull()).groupBy("imdb_id") \
        .agg(F.max_by(F.struct(*rest), "payload_id").alias("r")).select("imdb_id", "r.*")
    fit = (F.col("title").isNotNull() & F.to_date(F.try_to_timestamp("date_published")).isNotNull()
           & F.col("poster_url").isNotNull() & F.col("movie_language").isin(LANGUAGES))
    return latest.filter(fit).join(catalogue_ids.select("imdb_id"), "imdb_id", "left_anti")


#: Original languages of the films that the catalogue takes.
LANGUAGES = ["en", "it", "fr", "de", "es", "pt", "nl", "da", "sv", "no", "ja"]

#: Film columns that an uploaded ratings file may carry.
UPLOADED = ["original_title", "genre", "duration", "country", "language", "director", "writer", "production_company",
            "actors", "description", "avg_vote", "votes", "poster_url"]


def enrich_catalogue(films: DataFrame, uploads: DataFrame, touched: str | None = None) -> DataFrame:
    """The catalogue after the film columns of all uploaded lines, in the order of upload.

    A line belongs to the film of its id, else to the film of its title and
    year. The last value of each column counts; nulls and texts that aren't
    numbers where a number belongs change nothing. Lines with an unknown id add
    a film; lines without an id that match nothing are left out. ``touched``
    names a column to add: whether any line belongs to the film.
    """
    cat = films.dropDuplicates(["imdb_title_id"])
    types = {c: cat.schema[c].dataType for c in UPLOADED}
    lines = uploads.select(
        "imdb_title_id", F.trim("name").alias("title"), F.col("year").try_cast("int").alias("year"),
        F.struct("uploaded_at", "upload_id", "line_no").alias("_at"), *[F.col(c).try_cast(types[c]).alias(c) for c in UPLOADED])
    named = cat.groupBy("title", "year").agg(F.min("imdb_title_id").alias("_id"))
    by_name = lines.filter(F.col("imdb_title_id").isNull()).join(named, ["title", "year"]) \
        .filter("_id IS NOT NULL").withColumn("imdb_title_id", F.col("_id")).drop("_id")
    known = lines.filter(F.col("imdb_title_id").isNotNull()).unionByName(by_name)
    last = known.groupBy("imdb_title_id").agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_at"))).alias(f"_{c}") for c in ["title", "year", *UPLOADED]],
        F.lit(True).alias("_touched"))
    both = cat.join(last, "imdb_title_id", "full")
    new = F.col("title").isNull() & F.col("year").isNull()  # only an added film takes title and year from its lines
    values = {c: F.coalesce(f"_{c}", c) for c in UPLOADED} | {c: F.when(new, F.col(f"_{c}")).otherwise(F.col(c)) for c in ("title", "year")}
    mark = [F.coalesce("_touched", F.lit(False)).alias(touched)] if touched else []
    return both.select(*[values.get(c, F.col(c)).alias(c) for c in cat.columns], *mark)


def fetched_as_films(fetched: DataFrame, films: DataFrame) -> DataFrame:
    """Fetched films in the columns of the film table; what they don't tell is null."""
    rows = fetched.withColumn("genre", F.array_join("genres", ", ")).withColumnsRenamed(
        {"imdb_id": "imdb_title_id", "movie_language": "language", "worldwide_gross_income": "worlwide_gross_income"})
    return rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(films.schema[c].dataType).alias(c) for c in films.columns])


def refreshed_films(films: DataFrame, payloads: DataFrame, uploads: DataFrame) -> DataFrame:
    """The film table after a refresh, with each film's ``status``: added, updated or kept.

    Fetched films are added first, so that uploaded lines can change them too.
    """
    loaded = one_per_film(films)
    fetched = new_films(films.select(F.col("imdb_title_id").alias("imdb_id")), payloads)
    old = loaded.select("imdb_title_id", F.lit(True).alias("_old"))
    new = enrich_catalogue(loaded.unionByName(fetched_as_films(fetched, films)), uploads, touched="_touched")
    status = F.when(F.col("_old").isNull() & F.col("imdb_title_id").isNotNull(), "added").when(F.col("_touched"), "updated").otherwise("kept")
    return new.join(old, "imdb_title_id", "left").withColumn("status", status).drop("_old", "_touched")


def migrate_affinities(nested: DataFrame) -> DataFrame:
    """Flat affinity rows from nested per-user statistics, with the number of rows of each type.

    ``nested``: user_id, director_stats / actor_stats array<struct<name_key,
    count, sum_voti>>, genre_counts array<struct<name_key, count>>. Only
    positive counts are kept. The display name is the key with '_' as space.
    """
    def flat(col: str, typ: str, votes: str) -> DataFrame:
        return nested.select("user_id", F.lit(typ).alias("type"), F.explode(col).alias("v")).select(
            "user_id", "type", "v.name_key", F.col("v.count").cast("bigint").alias("count"),
            F.expr(votes).cast("bigint").alias("sum_voti"))

    rows = (flat("director_stats", "director", "v.sum_voti").unionByName(flat("actor_stats", "actor", "v.sum_voti"))
            .unionByName(flat("genre_counts", "genre", "0")).filter("count > 0 AND name_key IS NOT NULL")
            .groupBy("user_id", "type", "name_key")
            .agg(F.sum("count").alias("count"), F.coalesce(F.sum("sum_voti"), F.lit(0)).alias("sum_voti")))
    return rows.join(affinity_type_counts(rows), "type").select(
        "user_id", "type", F.replace("name_key", F.lit("_"), F.lit(" ")).alias("name"), "name_key", "count", "sum_voti",
        "type_rows")


def affinity_type_counts(flat: DataFrame) -> DataFrame:
    return flat.groupBy("type").agg(F.count(F.lit(1)).alias("type_rows"))


COMMENT_PAYLOAD_SCHEMA = T.StructType([T.StructField("items", T.ArrayType(T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("snippet", T.StructType([T.StructField("topLevelComment", T.StructType([
        T.StructField("snippet", T.StructType([
            T.StructField("textDisplay", T.StringType()), T.StructField("authorDisplayName", T.StringType()),
            T.StructField("publishedAt", T.StringType())]))]))]))])))])


def flatten_comment_payloads(polls: DataFrame, wanted: int = 5, min_length: int = 80) -> DataFrame:
    """Comment rows from polled payloads: cleaned, admitted, first ``wanted`` per poll.

    ``polls``: (poll_id, video_url, fetched_at, payload). Items keep their
    payload order; the first ``wanted`` admitted items of a poll are kept.
    """
    p = polls.select("poll_id", "video_url", "fetched_at",
                     F.posexplode(F.from_json("payload", COMMENT_PAYLOAD_SCHEMA)["items"]).alias("pos", "it"))
    s = F.col("it.snippet.topLevelComment.snippet")
    rows = p.select("poll_id", "video_url", "fetched_at", "pos", F.col("it.id").alias("comment_id"),
                    s["authorDisplayName"].alias("author"), s["publishedAt"].alias("published_at"),
                    s["textDisplay"].alias("text"))
    rows = rows.withColumn("clean_text", clean_comment("text"))
    ok = rows.filter((F.length("clean_text") >= min_length) & ~is_spam("text"))
    w = Window.partitionBy("poll_id").orderBy("pos")
    return (ok.withColumn("n", F.row_number().over(w)).filter(F.col("n") <= wanted)
            .select("poll_id", "video_url", "comment_id", "author", "published_at", "clean_text", "fetched_at"))


def is_object(payload: str) -> Column:
    return F.json_object_keys(payload).isNotNull()


def polled_comments(polls: DataFrame) -> DataFrame:
    """Every comment with an id and a text in the polls whose payload is a JSON object."""
    items = F.from_json("payload", COMMENT_PAYLOAD_SCHEMA)["items"]
    s = F.col("it.snippet.topLevelComment.snippet")
    return (polls.filter(is_object("payload"))
            .select("poll_id", "source", "video_url", video_id("video_url").alias("video_id"), "fetched_at", F.explode(items).alias("it"))
            .select("poll_id", "source", "video_url", "video_id", "fetched_at", F.col("it.id").alias("comment_id"),
                    s["authorDisplayName"].alias("author"), s["publishedAt"].alias("published_at"), s["textDisplay"].alias("text"))
            .filter("comment_id IS NOT NULL AND text IS NOT NULL"))


VIDEOS_SCHEMA = T.StructType([T.StructField("results", T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()), T.StructField("site", T.StringType()),
    T.StructField("type", T.StringType())])))])

WATCH_URL = "https://www.youtube.com/watch?v="


def first_release_next_month(payloads: DataFrame, today: str) -> DataFrame:
    """(movie_id, title, release_date): of the listed new releases, the first that comes out in the month after ``today``'s.

    The list is made of the responses that weren't asked for a film (null
    film_id), in order of payload_id. Entries without a valid date are skipped.
    """
    entry = F.from_json("payload", "id long, title string, release_date string")
    date = F.to_date(F.try_to_timestamp("release_date", F.lit("yyyy-MM-dd")))
    nxt = F.add_months(F.trunc(F.lit(today).cast("date"), "MM"), 1)
    listed = payloads.filter("film_id IS NULL AND json_object_keys(payload) IS NOT NULL").select("payload_id", entry.alias("e")) \
        .select("payload_id", F.col("e.id").alias("movie_id"), "e.title", F.col("e.release_date").alias("release_date")) \
        .filter(F.col("release_date").rlike(r"^\d{4}-\d{2}-\d{2}$")).withColumn("release_date", date)
    return (listed.filter(F.trunc("release_date", "MM") == nxt).orderBy("payload_id").limit(1)
            .select("movie_id", "title", "release_date"))


def first_trailer(payloads: DataFrame, json_col: str = "payload") -> DataFrame:
    """Per videos payload, the watch URL of the first trailer hosted on YouTube."""
    items = F.from_json(json_col, VIDEOS_SCHEMA)["results"]
    hit = F.get(F.filter(items, lambda v: (v["site"] == "YouTube") & (v["type"] == "Trailer")), 0)
    rest = [c for c in payloads.columns if c != json_col]
    return payloads.select(*rest, F.when(hit.isNotNull(), F.concat(F.lit(WATCH_URL), hit["key"]))
                           .alias("trailer_url"))
