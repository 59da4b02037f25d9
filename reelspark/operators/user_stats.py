"""Per-user statistics recomputed from the stored watch history.

Every stored watch row counts, repeats included. Aggregations group by user
with map-side partial aggregation, so a viewer holding a large share of the
rows costs one partial row per task before the shuffle. Per-user top-k lists
use ``row_number() <= k``, which Spark turns into a partial window group limit
before the shuffle: a task never ships more than k rows of one user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelspark.functions.dates import watch_date, year_month
from reelspark.functions.text import is_blank, norm_title, split_list, split_people, starts_with_http
from reelspark.operators.matching import resolve

STARS = [1, 2, 3, 4, 5]


def resolved_watch(watch: DataFrame, cat: DataFrame, attrs: list[str]) -> DataFrame:
    """Watch rows with the resolved catalogue film as struct column ``film``."""
    return resolve(watch, "name", cat, attrs)


def user_totals(watch: DataFrame, cat: DataFrame) -> DataFrame:
    w = resolved_watch(watch.select("user_id", "name", "rating"), cat, ["imdb_id", "duration"])
    dur = F.col("film.duration")
    return (w.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_watched"),
        F.coalesce(F.sum("rating"), F.lit(0)).cast("bigint").alias("sum_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.coalesce(F.sum(dur), F.lit(0)).cast("bigint").alias("watch_minutes"),
        F.avg(dur).alias("mean_duration"))
        .select("user_id", "total_watched", "sum_ratings", "avg_rating", "watch_minutes",
                F.floor(F.col("watch_minutes") / 60).cast("bigint").alias("watch_hours"), "mean_duration"))


def user_rating_chart(watch: DataFrame) -> DataFrame:
    """Five rows per user, zero-filled, from one aggregation (no cross join)."""
    agg = watch.groupBy("user_id").agg(*[F.count_if(F.col("rating") == s).alias(f"s{s}") for s in STARS])
    return agg.select("user_id", F.inline(F.array(*[
        F.struct(F.lit(s).alias("stars"), F.col(f"s{s}").alias("n")) for s in STARS])))


def user_top_rated(watch: DataFrame, k: int = 10) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy(F.desc("rating"), F.desc("added_at"), F.asc("name"),
                                              F.asc_nulls_last("year"))
    return (watch.filter(F.col("rating") >= 4).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k).select("user_id", "rank", "name", "year", "rating"))


def user_recent(watch: DataFrame, k: int = 10) -> DataFrame:
    d = watch.withColumn("watched", watch_date("date"))
    w = Window.partitionBy("user_id").orderBy(F.desc_nulls_last("watched"), F.desc("added_at"),
                                              F.asc("name"), F.asc_nulls_last("year"))
    return (d.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("user_id", "rank", "name", "year", "watched"))


def user_year_months(watch: DataFrame) -> DataFrame:
    """12 zero-filled months per (user, watch year) and the year total, in one pass."""
    y, m = year_month("date")
    d = watch.select("user_id", y.alias("y"), m.alias("m")).filter(F.col("y").isNotNull())
    agg = d.groupBy("user_id", F.col("y").alias("year")).agg(
        F.count(F.lit(1)).alias("year_total"),
        *[F.count_if(F.col("m") == i).alias(f"m{i}") for i in range(1, 13)])
    return agg.select("user_id", "year", F.inline(F.array(*[
        F.struct(F.lit(i).alias("month"), F.col(f"m{i}").alias("n")) for i in range(1, 13)])),
        "year_total").select("user_id", "year", "month", "n", "year_total")


def user_top_years(watch: DataFrame, k: int = 5) -> DataFrame:
    c = watch.filter(F.col("year").isNotNull()).groupBy("user_id", "year").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("user_id").orderBy(F.desc("n"), F.desc("year"))
    return (c.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("user_id", "rank", "year", "n"))


def user_genre_share(watch: DataFrame, cat: DataFrame, k: int = 8) -> DataFrame:
    w = resolved_watch(watch.select("user_id", "name"), cat, ["imdb_id", "genre"])
    g = (w.select("user_id", F.explode(F.array_distinct(split_list("film.genre"))).alias("genre"))
         .groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("hits")))
    tot = Window.partitionBy("user_id")
    rk = Window.partitionBy("user_id").orderBy(F.desc("hits"), F.asc("genre"))
    # The per-user total is a window over one row per (user, genre): bounded by
    # the number of distinct genres, not by the user's watch rows.
    return (g.withColumn("total", F.sum("hits").over(tot)).withColumn("rank", F.row_number().over(rk))
            .filter(F.col("rank") <= k)
            .select("user_id", "rank", "genre", "hits", (F.col("hits") / F.col("total") * 100).alias("share")))


def person_rows(watch: DataFrame, cat: DataFrame, max_directors: int | None = None,
                max_actors: int | None = None, distinct_names: bool = True) -> DataFrame:
    """(user_id, rating, type, name): one row per watch row and credited person."""
    w = resolved_watch(watch.select("user_id", "name", "rating"), cat, ["imdb_id", "director", "actors"])

    def names(col: str, cap: int | None):
        arr = split_people(col)
        if distinct_names:
            arr = F.array_distinct(arr)
        return F.slice(arr, 1, cap) if cap else arr

    return w.select("user_id", "rating", F.inline(F.array(
        F.struct(F.lit("director").alias("type"), names("film.director", max_directors).alias("names")),
        F.struct(F.lit("actor").alias("type"), names("film.actors", max_actors).alias("names")),
    ))).select("user_id", "rating", "type", F.explode("names").alias("name"))


def user_person_stats(watch: DataFrame, cat: DataFrame) -> DataFrame:
    return (person_rows(watch, cat).groupBy("user_id", "type", "name")
            .agg(F.count(F.lit(1)).alias("films"), F.avg("rating").alias("avg_rating")))


def user_most_watched_people(watch: DataFrame, cat: DataFrame, k: int = 15) -> DataFrame:
    c = person_rows(watch, cat).groupBy("user_id", "type", "name").agg(F.count(F.lit(1)).alias("films"))
    w = Window.partitionBy("user_id", "type").orderBy(F.desc("films"), F.asc("name"))
    return (c.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("user_id", "type", "rank", "name", "films"))


MIN_FILMS = [1, 2, 3, 5]


def user_best_rated_people(watch: DataFrame, cat: DataFrame, k: int = 10, prefilter: int | None = None) -> DataFrame:
    """Per user, type and minimum film count, the k best-rated people.

    With ``prefilter`` only each user's ``prefilter`` most watched people of a
    type (films desc, name asc) are ranked, as a read-time view over a stored
    affinity table does.
    """
    c = (person_rows(watch, cat).groupBy("user_id", "type", "name")
         .agg(F.count(F.lit(1)).alias("films"), F.coalesce(F.avg("rating"), F.lit(0.0)).alias("avg_rating")))
    if prefilter:
        most = Window.partitionBy("user_id", "type").orderBy(F.desc("films"), F.asc("name"))
        c = c.withColumn("_m", F.row_number().over(most)).filter(F.col("_m") <= prefilter).drop("_m")
    t = c.withColumn("min_films", F.explode(F.filter(F.array(*[F.lit(m) for m in MIN_FILMS]),
                                                     lambda m: m <= F.col("films"))))
    w = Window.partitionBy("user_id", "type", "min_films").orderBy(F.desc("avg_rating"), F.desc("films"),
                                                                     F.asc("name"))
    return (t.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("user_id", "type", "min_films", "rank", "name", "films", "avg_rating"))


def user_affinities(watch: DataFrame, cat: DataFrame, max_directors: int = 2,
                    max_actors: int = 15) -> DataFrame:
    """Flat affinity table (user, type, name) -> count, sum_voti from history."""
    w = resolved_watch(watch.select("user_id", "name", "rating"), cat,
                       ["imdb_id", "director", "actors", "genre"])
    r = F.coalesce(F.col("rating"), F.lit(0)).cast("bigint")
    rows = w.select("user_id", F.inline(F.array(
        F.struct(F.lit("director").alias("type"), F.slice(split_people("film.director"), 1, max_directors)
                 .alias("names"), r.alias("v")),
        F.struct(F.lit("actor").alias("type"), F.slice(split_people("film.actors"), 1, max_actors)
                 .alias("names"), r.alias("v")),
        F.struct(F.lit("genre").alias("type"), split_list("film.genre").alias("names"),
                 F.lit(0).cast("bigint").alias("v")),
    ))).select("user_id", "type", F.explode("names").alias("name"), "v")
    return (rows.groupBy("user_id", "type", "name")
            .agg(F.count(F.lit(1)).alias("count"), F.sum("v").cast("bigint").alias("sum_voti"))
            .filter(F.col("count") != 0))


def user_vs_public_rating(watch: DataFrame, cat: DataFrame, k: int = 15) -> DataFrame:
    w = resolved_watch(watch.select("user_id", "name", "year", "rating", "added_at"), cat,
                       ["imdb_id", "avg_vote"])
    w = w.filter(F.col("rating").isNotNull() & F.col("film.avg_vote").isNotNull())
    win = Window.partitionBy("user_id").orderBy(F.desc("added_at"), F.asc("name"), F.asc_nulls_last("year"))
    return (w.withColumn("rank", F.row_number().over(win)).filter(F.col("rank") <= k)
            .select("user_id", "rank", "name", F.col("film.imdb_id").alias("imdb_id"),
                    (F.col("rating") * 2).cast("int").alias("user_score"), F.col("film.avg_vote").alias("public"),
                    (F.col("rating") * 2 - F.col("film.avg_vote")).alias("diff")))


def global_mean_rating(watch: DataFrame) -> DataFrame:
    per_user = watch.groupBy("user_id").agg(F.avg("rating").alias("m"))
    ok = per_user.filter(F.col("m").isNotNull() & (F.col("m") != 0))
    return ok.agg(F.count(F.lit(1)).alias("users"), F.avg("m").alias("mean_of_means"))


def daily_activity(watch: DataFrame) -> DataFrame:
    return (watch.filter(F.col("date").isNotNull() & (F.col("date") != ""))
            .groupBy(F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("n")))


def user_watch_page(watch: DataFrame, page: int = 1, size: int = 20) -> DataFrame:
    page = max(1, int(page))
    size = max(1, min(100, int(size)))
    lo, hi = (page - 1) * size + 1, page * size
    w = Window.partitionBy("user_id").orderBy(F.desc("added_at"), F.asc("name"), F.asc_nulls_last("year"),
                                              F.desc_nulls_last("rating"))
    ranked = watch.withColumn("position", F.row_number().over(w)).filter(F.col("position").between(lo, hi))
    totals = watch.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    return (ranked.join(totals, "user_id")
            .select("user_id", "position", "name", "year", "rating", "total",
                    F.ceil(F.col("total") / size).cast("int").alias("pages"))
            .withColumn("has_next", F.lit(page) < F.col("pages")))


def affinity_genre_share(affinities: DataFrame, k: int = 8) -> DataFrame:
    """Per user, the ``k`` largest genres of the flat affinity table with their share of all genres, in percent."""
    g = affinities.filter((F.col("type") == "genre") & (F.col("count") > 0)).select("user_id", "name", "count")
    w = Window.partitionBy("user_id").orderBy(F.desc("count"), F.asc("name"))
    totals = g.groupBy("user_id").agg(F.sum("count").alias("_t"))
    return (g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).join(totals, "user_id")
            .select("user_id", "rank", F.col("name").alias("genre"), "count",
                    (F.col("count") / F.col("_t") * 100).alias("share")))


def films_with_person(watch: DataFrame, cat: DataFrame, role: str, person: str | None) -> DataFrame:
    """Watch rows whose film lists the person in that role; case, accents and punctuation don't count."""
    column = {"director": "director", "actor": "actors"}[role]
    if person is None:
        names = cat.select("imdb_id", F.explode(F.array_distinct(split_people(column))).alias("name"))
        wanted = names.groupBy("name").count().orderBy(F.desc("count"), "name").limit(1).select(norm_title("name").alias("_person"))
    else:
        wanted = watch.sparkSession.range(1).select(norm_title(F.lit(person)).alias("_person"))
    people = F.explode(F.array_distinct(F.transform(split_people(f"film.{column}"), norm_title)))
    films = cat.select(F.struct("imdb_id", column).alias("film")).select("film.imdb_id", people.alias("_person")) \
        .join(wanted.filter("_person <> ''"), "_person", "left_semi").select(F.col("imdb_id").alias("_id"))
    rows = resolved_watch(watch.select("user_id", "name", "year", "rating"), cat, ["imdb_id", "year", "poster_url"])
    return rows.join(films, F.col("film.imdb_id") == F.col("_id"), "left_semi").select(
        "user_id", "name", F.coalesce("year", "film.year").alias("year"), "rating", "film.imdb_id",
        F.when(starts_with_http("film.poster_url"), F.col("film.poster_url")).alias("poster_url"))


def counter_gaps(stream: DataFrame, history: DataFrame) -> DataFrame:
    """Counters of the event stream minus those of the history, for users on either side."""
    s = stream.filter(F.col("user_id").isNotNull()).select("user_id", "total_watched", "sum_ratings",
                                                           F.col("watch_time_minutes").alias("watch_minutes"))
    both = s.alias("s").join(history.alias("h"), "user_id", "full")
    gaps = [(F.coalesce(f"s.{c}", F.lit(0)) - F.coalesce(f"h.{c}", F.lit(0))).cast("bigint").alias(gap) for c, gap in
            (("total_watched", "films_gap"), ("sum_ratings", "ratings_gap"), ("watch_minutes", "minutes_gap"))]
    known = [F.col("s.total_watched").isNotNull(), F.col("h.total_watched").isNotNull()]
    out = both.select("user_id", *gaps, *[k.alias(n) for k, n in zip(known, ("_s", "_h"))])
    status = (F.when(~F.col("_h"), "stream_only").when(~F.col("_s"), "history_only")
              .when((F.col("films_gap") == 0) & (F.col("ratings_gap") == 0) & (F.col("minutes_gap") == 0), "equal")
              .otherwise("drifted"))
    return out.select("user_id", "films_gap", "ratings_gap", "minutes_gap", status.alias("status"))


def user_records(watch: DataFrame, cat: DataFrame, titled: DataFrame) -> DataFrame:
    """All statistics of a user in one record; lists are in rank order and empty if there is nothing in them."""
    def ranked(rows: DataFrame, name: str, *columns: str) -> DataFrame:
        entry = F.struct("rank", F.struct(*columns).alias("e"))
        return rows.groupBy("user_id").agg(F.transform(F.array_sort(F.collect_list(entry)), lambda x: x["e"]).alias(name))

    def with_poster(rows: DataFrame) -> DataFrame:
        found = resolve(rows, "name", titled, ["imdb_id", "poster_url"])
        return found.withColumn("poster_url", F.when(starts_with_http("film.poster_url"), F.col("film.poster_url")))

    people = user_person_stats(watch, cat).groupBy("user_id").agg(
        F.count_if(F.col("type") == "director").alias("directors"), F.count_if(F.col("type") == "actor").alias("actors"))
    chart = watch.groupBy("user_id").agg(F.array(*[F.count_if(F.col("rating") == s) for s in STARS]).alias("rating_chart"))
    by_year = user_year_months(watch).groupBy("user_id", "year").agg(F.array_sort(F.collect_list(F.struct("month", "n"))).alias("m"))
    months = by_year.withColumn("rank", -F.col("year")).withColumn("counts", F.transform("m", lambda x: x["n"]))
    parts = [people, chart, ranked(months, "months", "year", "counts"), ranked(user_top_years(watch), "top_years", "year", "n"),
             ranked(user_genre_share(watch, cat), "genres", "genre", "hits"),
             ranked(with_poster(user_top_rated(watch)), "top_rated", "name", "year", "rating", "poster_url"),
             ranked(with_poster(user_recent(watch)), "recent", "name", "year", "watched", "poster_url")]
    out = user_totals(watch, cat).select("user_id", "total_watched", "avg_rating", "watch_hours", "mean_duration")
    for part in parts:
        out = out.join(part, "user_id", "left")
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("directors", "actors")}
    lists = {c: F.coalesce(c, F.array().cast(out.schema[c].dataType)) for c in ("months", "top_years", "genres", "top_rated", "recent")}
    return out.withColumns(counts | lists)


def film_audience(watch: DataFrame, cat: DataFrame, viewers: DataFrame) -> DataFrame:
    """Per watched film its views, viewers, mean rating beside the public one, and the province with most viewers.

    Rows are summed per film and user first, so a blockbuster costs one row for each viewer.
    """
    seen = resolve(watch.select("user_id", "name", "rating"), "name", cat, ["imdb_id", "avg_vote"]).filter("film.imdb_id IS NOT NULL")
    per_user = seen.groupBy("film.imdb_id", "film.avg_vote", "user_id").agg(
        F.count(F.lit(1)).alias("views"), F.sum("rating").alias("stars"), F.count("rating").alias("rated"))
    homes = viewers.groupBy("user_id").agg(F.min(F.when(~is_blank("province"), F.col("province"))).alias("province"))
    per_province = per_user.join(homes, "user_id", "left").groupBy("imdb_id", "avg_vote", "province").agg(
        F.count("user_id").alias("viewers"), *[F.sum(c).alias(c) for c in ("views", "stars", "rated")])
    counted = F.col("province").isNotNull() & (F.col("viewers") > 0)
    return per_province.groupBy("imdb_id", "avg_vote").agg(
        F.sum("views").alias("views"), F.sum("viewers").alias("viewers"),
        F.try_divide(F.sum("stars"), F.sum("rated")).cast("double").alias("avg_rating"),
        F.min_by("province", F.when(counted, F.struct(-F.col("viewers"), "province"))).alias("top_province"),
    ).select("imdb_id", "views", "viewers", "avg_rating", "avg_vote", "top_province")
