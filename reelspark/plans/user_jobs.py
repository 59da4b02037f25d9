"""Per-user statistics jobs over the stored watch history: (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators import catalog as C
from reelspark.operators import matching as M
from reelspark.operators import user_stats as U
from reelspark.operators import watch as W
from reelspark.plans.stream_jobs import user_stats_stream
from reelspark.session import new_run_dir
from reelspark.sources.events import decode, publish
from reelspark.sources.stored import PartedTable, by_user, replace_table
from reelspark.sources.tables import read_table

WATCH_COLUMNS = ["user_id", "name", "year", "rating", "date", "imdb_id", "added_at"]
FILM_COLUMNS = ["imdb_title_id", "title", "original_title", "year", "genre", "duration", "director",
                "actors", "avg_vote", "votes", "poster_url"]


def _watch(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "watch_log", WATCH_COLUMNS)


def _films_any(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per film id, titles not required (original titles still match)."""
    return C.catalogue(read_table(spark, base_dir, "films", FILM_COLUMNS), require_title=False)


def _films_titled(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.catalogue(read_table(spark, base_dir, "films", FILM_COLUMNS), require_title=True)


def user_totals(spark, base_dir):
    return U.user_totals(_watch(spark, base_dir), _films_any(spark, base_dir))


def user_rating_chart(spark, base_dir):
    return U.user_rating_chart(_watch(spark, base_dir))


def user_top_rated(spark, base_dir):
    return U.user_top_rated(_watch(spark, base_dir))


def user_recent(spark, base_dir):
    return U.user_recent(_watch(spark, base_dir))


def user_year_months(spark, base_dir):
    return U.user_year_months(_watch(spark, base_dir))


def user_top_years(spark, base_dir):
    return U.user_top_years(_watch(spark, base_dir))


def user_genre_share(spark, base_dir):
    return U.user_genre_share(_watch(spark, base_dir), _films_any(spark, base_dir))


def user_person_stats(spark, base_dir):
    return U.user_person_stats(_watch(spark, base_dir), _films_any(spark, base_dir))


def user_most_watched_people(spark, base_dir):
    return U.user_most_watched_people(_watch(spark, base_dir), _films_any(spark, base_dir))


def user_best_rated_people(spark, base_dir):
    return U.user_best_rated_people(_watch(spark, base_dir), _films_any(spark, base_dir))


def user_affinity_recompute(spark, base_dir, out_dir: str | None = None):
    """The flat affinity table of all users, which replaces the stored one.

    Also stores the viewers with the time at which their statistics were rebuilt.
    """
    out = out_dir or new_run_dir(spark, "affinities")
    found = _replace_all(U.user_affinities(_watch(spark, base_dir), _films_any(spark, base_dir)), out, "affinities")
    _stamp_statistics(spark, base_dir, found.select("user_id").distinct(), out)
    return found


def user_vs_public_rating(spark, base_dir):
    return U.user_vs_public_rating(_watch(spark, base_dir), _films_titled(spark, base_dir))


def global_mean_rating(spark, base_dir):
    return U.global_mean_rating(_watch(spark, base_dir))


def daily_activity(spark, base_dir):
    return U.daily_activity(_watch(spark, base_dir))


def user_watch_page(spark, base_dir, page: int = 1, size: int = 20):
    return U.user_watch_page(_watch(spark, base_dir), page, size)


def title_resolution(spark, base_dir):
    return M.title_resolution(_watch(spark, base_dir), _films_titled(spark, base_dir))


def watch_enrichment(spark, base_dir):
    return M.watch_enrichment(_watch(spark, base_dir), _films_titled(spark, base_dir))


def year_tolerant_lookup(spark, base_dir):
    return M.year_tolerant_lookup(_watch(spark, base_dir), _films_titled(spark, base_dir))


#: The time zone offset that the service writes into its messages.
MESSAGE_TIME = "2025-11-30T12:00:00+01:00"


def _imported(spark, base_dir):
    return W.rating_upload_import(read_table(spark, base_dir, "rating_uploads"))


def _history(spark, base_dir, out: str) -> PartedTable:
    """The stored watch history: what earlier jobs made of it in ``out``, or else the watch_log table."""
    return PartedTable(read_table(spark, base_dir, "watch_log"), out, "watch_log", by_user())


def _replace_users(rows: DataFrame, users: DataFrame, out: str, name: str) -> None:
    """Put the users' new rows in the place of their old ones in a stored table; other users keep theirs."""
    table = PartedTable(rows.limit(0), out, name, by_user())
    table.change(users, lambda old: old.join(users, "user_id", "left_anti").unionByName(rows))


def _replace_all(rows: DataFrame, out: str, name: str) -> DataFrame:
    """Replace all rows of a table that is stored by user; parts that stay equal aren't written."""
    table = PartedTable(rows.limit(0), out, name, by_user())
    table.change(None, lambda old: rows)
    return table.rows()


def _stamp_statistics(spark, base_dir, users: DataFrame, out: str) -> None:
    """Store the viewers with the time at which the statistics of ``users`` were rebuilt."""
    time = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss")
    new = users.select("user_id", F.lit(True).alias("_new"))
    PartedTable(read_table(spark, base_dir, "viewers"), out, "viewers", by_user()).change(users, lambda old: old.join(
        new, "user_id", "left").withColumn("stats_updated_at", F.when(F.col("_new"), time).otherwise(F.col("stats_updated_at"))).drop("_new"))


def rating_upload_import(spark, base_dir, out_dir: str | None = None, now: str = MESSAGE_TIME):
    """Each user's latest valid ratings file as that user's history.

    Puts the rows in the place of the users' older ones in the stored history,
    rebuilds the users' stored statistics and affinities, and appends one
    BULK_IMPORT message for each imported line to the stored event log. Other
    users' rows stay as they are.
    """
    out = out_dir or new_run_dir(spark, "rating_upload")
    imported = replace_table(_imported(spark, base_dir), out, "imported_ratings")
    users, history = imported.select("user_id").distinct(), _history(spark, base_dir, out)
    history.change(users, lambda old: W.replace_user_history(old, imported, now))
    own = history.rows().join(users, "user_id", "left_semi")
    _replace_users(U.user_affinities(own, _films_any(spark, base_dir)), users, out, "affinities")
    _replace_users(U.user_records(own, _films_any(spark, base_dir), _films_titled(spark, base_dir)), users, out, "user_stats")
    _stamp_statistics(spark, base_dir, users, out)
    publish(W.bulk_import_messages(imported, now), f"{out}/messages")
    return imported


def watch_changes_apply(spark, base_dir, out_dir: str | None = None, now: str = MESSAGE_TIME):
    """The watch history after all add, rating-update and delete events.

    Changes the stored history, and appends messages for deleted rows and for
    ratings that really changed to the stored event log.
    """
    out = out_dir or new_run_dir(spark, "watch_changes")
    history, events = _history(spark, base_dir, out), decode(read_table(spark, base_dir, "movie_events"))
    changes = replace_table(W.applied_changes(history.rows(), events), out, "changes")
    gone = F.col("change") == "DELETE"
    changed = changes.filter("change IS NOT NULL")
    told = changed.filter("change <> 'ADD'").select(
        "user_id", "name", "year", F.col("change").alias("event_type"), F.when(gone, F.col("old_rating")).otherwise(F.col("rating")).alias("rating"),
        F.when(~gone, F.col("old_rating")).alias("old_rating"), F.when(~gone, F.col("rating")).alias("new_rating"), "date")
    publish(W.change_messages(told, now), f"{out}/messages")
    after = W.remaining(changes)
    history.change(changed, lambda old: after)
    return history.rows().select("user_id", "name", "year", "rating")


def upload_change_events(spark, base_dir, out_dir: str | None = None, now: str = MESSAGE_TIME):
    """The events between the stored history and each user's newly uploaded ratings; appends their messages to the stored log."""
    out = out_dir or new_run_dir(spark, "upload_changes")
    new = _imported(spark, base_dir).withColumn("at", F.format_string("%020d", F.col("line_no")))
    old = _history(spark, base_dir, out).rows().withColumn("at", F.col("added_at"))
    events = replace_table(W.history_changes(old, new), out, "history_changes")
    publish(W.change_messages(events, now), f"{out}/messages")
    return events


def film_audience(spark, base_dir):
    """Each film's audience in the community."""
    return U.film_audience(_watch(spark, base_dir), _films_titled(spark, base_dir),
                           read_table(spark, base_dir, "viewers", ["user_id", "province"]))


def user_films_by_person(spark, base_dir, type: str = "director", person: str | None = None):
    """The films that each user has watched with one director or actor.

    Without a person, the one whom most catalogue films list.
    """
    return U.films_with_person(_watch(spark, base_dir), _films_titled(spark, base_dir), type, person)


def stats_reconciliation(spark, base_dir):
    """How far each user's counters of the event stream are from a recount of the stored history."""
    return U.counter_gaps(user_stats_stream(spark, base_dir), user_totals(spark, base_dir))


def user_stats_rebuild(spark, base_dir, out_dir: str | None = None):
    """One record of all statistics for each user with a history; replaces the stored ones.

    Also stores the viewers with the time at which their statistics were rebuilt.
    """
    out = out_dir or new_run_dir(spark, "user_stats")
    records = _replace_all(U.user_records(_watch(spark, base_dir), _films_any(spark, base_dir), _films_titled(spark, base_dir)),
                           out, "user_stats")
    _stamp_statistics(spark, base_dir, records.select("user_id"), out)
    return records


def users_by_province(spark, base_dir):
    from pyspark.sql import functions as F
    from pyspark.sql.window import Window
    v = read_table(spark, base_dir, "viewers", ["user_id", "province"])
    c = (v.groupBy(F.coalesce("province", F.lit("N/A")).alias("province_label"))
         .agg(F.count(F.lit(1)).alias("n")))
    # One row per province: a handful of rows, ranked in one task.
    return (c.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("province_label"))))
            .select("rank", "province_label", "n"))


def community_monthly_counts(spark, base_dir):
    """Films watched by all users per watch year and month, 12 zero-filled months per year."""
    from pyspark.sql import functions as F
    from reelspark.functions.dates import year_month
    y, m = year_month("date")
    d = _watch(spark, base_dir).select(y.alias("year"), m.alias("m")).filter(F.col("year").isNotNull())
    agg = d.groupBy("year").agg(F.count(F.lit(1)).alias("year_total"),
                                *[F.count_if(F.col("m") == i).alias(f"m{i}") for i in range(1, 13)])
    return agg.select("year", F.inline(F.array(*[F.struct(F.lit(i).alias("month"), F.col(f"m{i}").alias("n"))
                                                 for i in range(1, 13)])), "year_total")


# SQL statements (DuckDB dialect, tables as views under their names) of what
# some jobs above return, written independently of the Spark code; the tests
# compare each job with its statement.

USERS_BY_PROVINCE_SQL = r"""
WITH c AS (SELECT coalesce(province, 'N/A') AS province_label, count(*) AS n FROM viewers GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, province_label) AS INTEGER) AS rank, province_label, n FROM c
"""

GLOBAL_MEAN_RATING_SQL = r"""
WITH u AS (SELECT user_id, avg(rating) AS m FROM watch_log GROUP BY user_id)
SELECT count(*) AS users, avg(m) AS mean_of_means FROM u WHERE m IS NOT NULL AND m <> 0
"""

DAILY_ACTIVITY_SQL = r"""
SELECT date AS day, count(*) AS n FROM watch_log WHERE date IS NOT NULL AND date <> '' GROUP BY date
"""

USER_RATING_CHART_SQL = r"""
SELECT u.user_id, CAST(s.stars AS INTEGER) AS stars,
       (SELECT count(*) FROM watch_log w WHERE w.user_id = u.user_id AND w.rating = s.stars) AS n
FROM (SELECT DISTINCT user_id FROM watch_log) u, range(1, 6) s(stars)
"""

USER_TOP_RATED_SQL = r"""
WITH r AS (SELECT user_id, name, year, rating, row_number() OVER (PARTITION BY user_id
  ORDER BY rating DESC, added_at DESC, name ASC, year ASC NULLS LAST) AS rank FROM watch_log WHERE rating >= 4)
SELECT user_id, CAST(rank AS INTEGER) AS rank, name, year, rating FROM r WHERE rank <= 10
"""

USER_TOP_YEARS_SQL = r"""
WITH c AS (SELECT user_id, year, count(*) AS n FROM watch_log WHERE year IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, year DESC) AS rank FROM c)
SELECT user_id, CAST(rank AS INTEGER) AS rank, year, n FROM r WHERE rank <= 5
"""

USER_YEAR_MONTHS_SQL = r"""
WITH d AS (SELECT user_id, CAST(substr(date, 1, 4) AS INTEGER) AS y, CAST(substr(date, 6, 2) AS INTEGER) AS m
           FROM watch_log WHERE regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')),
yrs AS (SELECT user_id, y, count(*) AS year_total FROM d GROUP BY 1, 2)
SELECT yrs.user_id, yrs.y AS year, CAST(mm.m AS INTEGER) AS month,
       (SELECT count(*) FROM d WHERE d.user_id = yrs.user_id AND d.y = yrs.y AND d.m = mm.m) AS n, year_total
FROM yrs, range(1, 13) mm(m)
"""

USER_WATCH_PAGE_SQL = r"""
WITH r AS (SELECT user_id, name, year, rating, row_number() OVER (PARTITION BY user_id
  ORDER BY added_at DESC, name ASC, year ASC NULLS LAST, rating DESC NULLS LAST) AS position,
  count(*) OVER (PARTITION BY user_id) AS total FROM watch_log)
SELECT user_id, CAST(position AS INTEGER) AS position, name, year, rating, total,
       CAST(ceil(total / 20.0) AS INTEGER) AS pages, 1 < ceil(total / 20.0) AS has_next
FROM r WHERE position BETWEEN 1 AND 20
"""


def affinity_genre_share(spark, base_dir):
    """Genre shares as the statistics view reads them from the affinities."""
    return U.affinity_genre_share(U.user_affinities(_watch(spark, base_dir), _films_any(spark, base_dir)))


COMMUNITY_MONTHLY_COUNTS_SQL = r"""
WITH d AS (SELECT CAST(substr(date, 1, 4) AS INTEGER) AS y, CAST(substr(date, 6, 2) AS INTEGER) AS m
           FROM watch_log WHERE regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')),
yrs AS (SELECT y, count(*) AS year_total FROM d GROUP BY y)
SELECT yrs.y AS year, CAST(mm.m AS INTEGER) AS month,
       (SELECT count(*) FROM d WHERE d.y = yrs.y AND d.m = mm.m) AS n, year_total
FROM yrs, range(1, 13) mm(m)
"""
