"""Comments, reviews, cinema programme and quiz jobs: (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.functions.text import starts_with_http, video_id
from reelspark.operators import catalog as C
from reelspark.operators import comments as CM
from reelspark.operators import imports as I
from reelspark.operators import matching as M
from reelspark.operators import quiz as Q
from reelspark.operators import reviews as R
from reelspark.operators import showtimes as SH
from reelspark.session import new_run_dir
from reelspark.sources.stored import PartedTable, replace_table, stored_table
from reelspark.sources.tables import read_table, table_path
from reelspark.streaming.state import UpdateLog, run_available_now

TODAY = "2025-11-30"
#: Parts of the stored comment table.
COMMENT_PARTS = 64


# ---- comments -------------------------------------------------------------

def _comments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "video_comments")


def comment_clean(spark, base_dir):
    return CM.comment_clean(_comments(spark, base_dir))


def comment_admission(spark, base_dir):
    return CM.comment_admission(_comments(spark, base_dir))


def _comment_table(initial: DataFrame, out_dir: str | None) -> PartedTable:
    return PartedTable(initial, out_dir, "comments", F.pmod(F.xxhash64("source", "comment_key"), F.lit(COMMENT_PARTS)))


def comment_upsert(spark, base_dir, out_dir: str | None = None):
    """Merge the fetched comments into the stored comment table, which has one row per comment.

    Scores that are stored stay. Running it again with the same comments changes nothing.
    """
    fetched = CM.stored_comments(_comments(spark, base_dir))
    table = _comment_table(fetched.limit(0), out_dir)
    table.change(fetched, lambda stored: CM.merge_scores(stored, fetched))
    return table.rows()


def pending_sentiment(spark, base_dir):
    return CM.pending_sentiment(CM.stored_comments(_comments(spark, base_dir)))


def sentiment_summary(spark, base_dir):
    return CM.sentiment_summary(CM.stored_comments(_comments(spark, base_dir)))


def comment_stream_latest(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                          log_path: str | None = None) -> DataFrame:
    """The five latest distinct comments of each video, from the comment feed read as a stream.

    The stream removes repeats; each micro-batch logs the comments it changed.
    """
    run = run_dir or new_run_dir(spark, "comment_stream")
    path = log_path or table_path(base_dir, "video_comments")
    from reelspark.sources.events import read_log_stream
    stream = read_log_stream(spark, path)
    log = UpdateLog(spark, f"{run}/admitted", ["video_id", "author", "clean_text"])
    run_available_now(CM.live_comments(stream), lambda b, i: log.write(b, i), f"{run}/checkpoint", "update")
    if not log.batches():
        return spark.createDataFrame([], "video_id string, rank int, author string, clean_text string, "
                                         "published_at string")
    return CM.latest_per_video(log.current())


# ---- reviews and search documents ------------------------------------------

def _reviews(spark, base_dir):
    return R.review_import(read_table(spark, base_dir, "film_reviews"))


def review_import(spark, base_dir, out_dir: str | None = None):
    """The review table, which replaces the stored one."""
    return replace_table(_reviews(spark, base_dir), out_dir, "reviews")


def _films(spark: SparkSession, base_dir: str, require_title: bool = False) -> DataFrame:
    cols = ["imdb_title_id", "title", "original_title", "year", "genre", "director", "actors", "description",
            "avg_vote", "votes", "poster_url", "duration", "date_published"]
    return C.catalogue(read_table(spark, base_dir, "films", cols), require_title=require_title)


def reviews_per_film(spark, base_dir):
    return R.reviews_per_film(_films(spark, base_dir), _reviews(spark, base_dir))


def search_documents_build(spark, base_dir, out_dir: str | None = None):
    """The search documents; stored with the postings of their fields."""
    out = out_dir or new_run_dir(spark, "search")
    cat = _films(spark, base_dir, require_title=True)
    per_film = R.reviews_per_film(cat, _reviews(spark, base_dir))
    documents = R.search_documents(cat, per_film).select(
        "imdb_id", "title", "original_title", "year", "genres", "actors", "directors", "description",
        "avg_vote", "votes", "reviews")
    replace_table(R.postings(R.searchable(cat)), out, "postings")
    return replace_table(documents, out, "documents")


# ---- cinema programme -------------------------------------------------------

def _showtimes(spark, base_dir):
    return read_table(spark, base_dir, "showtimes")


def showtimes_latest(spark, base_dir, today: str = TODAY, out_dir: str | None = None):
    """The current programme, which replaces the stored one."""
    return replace_table(SH.latest_programme(_showtimes(spark, base_dir), today), out_dir, "programme")


def programme_refresh(spark, base_dir, today: str = TODAY, out_dir: str | None = None):
    """The stored programme after merging newly fetched listing pages; a second run changes nothing."""
    fetched = SH.fetched_programme(read_table(spark, base_dir, "listing_pages"))
    merged = SH.merge_programme(_showtimes(spark, base_dir), fetched, today).drop("cinema_url").distinct()
    return replace_table(merged, out_dir, "programme")


def filmography_match(spark, base_dir):
    """Programme films that no title matches, looked for among their director's films."""
    cat, shows = _films(spark, base_dir, require_title=True), _showtimes(spark, base_dir)
    unmatched = M.programme_match(shows, cat).filter("imdb_id IS NULL").select("film_id", "film_title", "film_original_title")
    return M.filmography_match(shows, unmatched, cat)


def listing_extract(spark, base_dir):
    return SH.listing_extract(read_table(spark, base_dir, "listing_pages"))


def programme_catalog_match(spark, base_dir):
    m = M.programme_match(_showtimes(spark, base_dir), _films(spark, base_dir, require_title=True))
    return m.select("film_id", "film_title", "film_original_title", "imdb_id", "director")


def programme_films(spark, base_dir, today: str = TODAY):
    return SH.programme_films(SH.latest_programme(_showtimes(spark, base_dir), today))


def programme_dates_provinces(spark, base_dir, today: str = TODAY):
    return SH.programme_dates_provinces(_showtimes(spark, base_dir), today)


def programme_view(spark, base_dir, date: str = TODAY, province: str | None = None, today: str = TODAY):
    prog = SH.latest_programme(_showtimes(spark, base_dir), today)
    matches = M.programme_match(_showtimes(spark, base_dir), _films(spark, base_dir, require_title=True))
    return SH.programme_view(prog, matches, date, province)


def programme_unwatched(spark, base_dir, today: str = TODAY):
    today_rows = _showtimes(spark, base_dir).filter(F.col("show_date") == today)
    return SH.programme_unwatched(today_rows, read_table(spark, base_dir, "viewers", ["user_id", "province"]),
                                  read_table(spark, base_dir, "watch_log", ["user_id", "name"]))


# ---- quiz -----------------------------------------------------------------

def _quiz_items(spark, base_dir):
    return Q.quiz_upsert(read_table(spark, base_dir, "quiz_questions"))


def quiz_upsert(spark, base_dir, out_dir: str | None = None):
    """Merge generated items into the stored quiz table, which has the latest generation of each item.

    Only days with new or changed items are written. How many there are is stored as quiz_changes.
    """
    out, items = out_dir or new_run_dir(spark, "quiz"), _quiz_items(spark, base_dir)
    table = PartedTable(items.limit(0), out, "quiz_items", F.col("quiz_date"))
    changed = table.change(items, lambda stored: Q.merge_items(stored, items)[0])
    replace_table(changed.agg(F.count("*").alias("changed")), out, "quiz_changes")
    return table.rows()


def quiz_gate(spark, base_dir):
    return Q.quiz_gate(_quiz_items(spark, base_dir))


def quiz_of_day(spark, base_dir, today: str = TODAY, n: int = 5):
    return Q.quiz_of_day(_quiz_items(spark, base_dir), today, n)


def quiz_first_attempts(spark, base_dir):
    return Q.quiz_first_attempts(read_table(spark, base_dir, "quiz_answers"))


def fuzzy_search(spark, base_dir, q: str = "shadow kng river", index_dir: str | None = None):
    """The 20 best films for a query that may be misspelt, with title, poster and the number of all hits.

    ``index_dir`` is the folder in which search_documents_build keeps its
    postings; without one they are built from the catalogue.
    """
    cat = _films(spark, base_dir, require_title=True)
    post = stored_table(spark, index_dir, "postings") if index_dir else R.postings(R.searchable(cat))
    shown = cat.select("imdb_id", "title", F.when(starts_with_http("poster_url"), F.col("poster_url")).alias("poster_url"))
    return R.fuzzy_search(post, q).join(shown, "imdb_id", "left").select(
        "rank", "imdb_id", "title", "poster_url", "score", "best_field", "total")


def comment_sentiment_scoring(spark, base_dir, make_model=None):
    """Scores for the stored comments still waiting for one, written back.

    With ``make_model`` (a factory returning a classifier of texts to
    negative/neutral/positive logits) the model scores the texts inside the
    tasks; without it a word-polarity lexicon learned from the already
    scored comments is used. Returns the stored table with scores filled.
    """
    from reelspark.operators import scoring as SC
    stored = CM.stored_comments(_comments(spark, base_dir))
    return SC.write_back(stored, _scores(CM.pending_sentiment(stored), "masked_text", stored, make_model))


def _scores(pending: DataFrame, text: str, stored: DataFrame, make_model) -> DataFrame:
    """Scores of the pending texts by the given model, or else by the words of comments that have a score."""
    from reelspark.operators import scoring as SC
    if make_model is not None:
        return SC.score_with_model(pending, make_model, text)
    return SC.score_with_lexicon(pending, SC.learn_polarity(stored.filter(F.col("sentiment").isNotNull())), text)


def trailer_reception(spark, base_dir, out_dir: str | None = None, make_model=None):
    """What the audience says of each trailer, from the polled comments.

    Polls that can't be read go to a quarantine table. Comments that count are
    scored and merged into the stored comments; doing so again changes nothing.
    """
    out, polls = out_dir or new_run_dir(spark, "trailer_reception"), read_table(spark, base_dir, "comment_polls")
    readable = F.coalesce(I.is_object("payload"), F.lit(False))
    replace_table(polls.filter(~readable), out, "rejected_polls")
    stored = CM.stored_comments(_comments(spark, base_dir))
    comments = replace_table(CM.latest_texts(I.polled_comments(polls)), out, "polled_comments")
    # One comment may be polled for two videos.
    keyed = comments.withColumn("comment_key", F.to_json(F.struct("video_id", "comment_id")))
    scores = _scores(keyed.filter("admitted"), "clean_text", stored, make_model)
    scored = replace_table(keyed.join(scores, ["source", "comment_key"], "left"), out, "scored_comments")
    count = CM.stored_comments(scored.filter("admitted").drop("comment_key"))
    _comment_table(stored, out).change(count, lambda old: CM.merge_scores(old, count))
    return CM.reception(polls.filter(readable).select("source", video_id("video_url").alias("video_id")).distinct(), scored)


def description_embeddings(spark, base_dir, make_encoder=None, incremental: bool = True):
    """Vector rows for catalogue films, encoded by a pluggable sentence encoder.

    Incremental mode encodes only films without a stored vector row (and
    returns the stored rows plus the new ones); full mode re-encodes all.
    """
    from reelspark.operators import scoring as SC
    cat = _films(spark, base_dir, require_title=True)
    todo = cat
    stored = read_table(spark, base_dir, "film_vectors").dropDuplicates(["imdb_id"])
    if incremental:
        todo = cat.join(stored.select("imdb_id"), "imdb_id", "left_anti")
    emb = SC.encode_descriptions(todo, make_encoder or SC.hashing_encoder)
    new = SC.vector_rows(todo, emb)
    return stored.select(*new.columns).unionByName(new) if incremental else new


def catalog_sync_status(spark, base_dir, today: str = TODAY):
    """Programme films by whether the catalogue has them, with the outcome of lookups for the others."""
    prog = SH.latest_programme(_showtimes(spark, base_dir), today)
    lookups = I.lookup_outcomes(read_table(spark, base_dir, "film_payloads"))
    return M.catalog_sync_status(prog, _films(spark, base_dir, require_title=True), lookups)


# SQL statements (DuckDB dialect, tables as views under their names) of what
# some jobs above return, written independently of the Spark code; the tests
# compare each job with its statement.

QUIZ_FIRST_ATTEMPTS_SQL = r"""
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, quiz_date
  ORDER BY submitted_at, submission_id) AS rn FROM quiz_answers) WHERE rn = 1),
u AS (SELECT user_id, count(*) AS quizzes, sum(correct) AS correct, sum(wrong) AS wrong FROM f GROUP BY user_id)
SELECT user_id, quizzes, CAST(correct AS BIGINT) AS correct, CAST(wrong AS BIGINT) AS wrong,
  CASE WHEN correct + wrong = 0 THEN NULL
       ELSE CAST(floor((200 * correct + (correct + wrong)) / (2 * (correct + wrong))) AS INTEGER) END AS accuracy
FROM u
"""

SHOWTIMES_LATEST_SQL = r"""
WITH s AS (SELECT * REPLACE (CAST(show_date AS DATE) AS show_date) FROM showtimes
           WHERE CAST(show_date AS DATE) >= DATE '2025-10-31'),
l AS (SELECT * FROM s WHERE updated_at = (SELECT max(updated_at) FROM s s2 WHERE s2.film_id = s.film_id
      AND s2.province = s.province AND s2.show_date = s.show_date AND s2.cinema_name = s.cinema_name))
SELECT DISTINCT film_id, province, show_date, cinema_name, sala, replace(time, '.', ':') AS time, price FROM l
"""

PROGRAMME_FILMS_SQL = r"""
WITH s AS (SELECT * REPLACE (CAST(show_date AS DATE) AS show_date) FROM showtimes
           WHERE CAST(show_date AS DATE) >= DATE '2025-10-31'),
l AS (SELECT DISTINCT film_id, film_title, film_original_title, director, province, show_date, cinema_name, sala,
        replace(time, '.', ':') AS time, price FROM s
      WHERE updated_at = (SELECT max(updated_at) FROM s s2 WHERE s2.film_id = s.film_id
      AND s2.province = s.province AND s2.show_date = s.show_date AND s2.cinema_name = s.cinema_name))
SELECT film_title, film_original_title, director, min(film_id) AS film_id, count(*) AS rows FROM l GROUP BY 1, 2, 3
"""

PROGRAMME_DATES_PROVINCES_SQL = r"""
WITH b AS (SELECT min(show_date) AS first, max(show_date) AS last FROM showtimes WHERE show_date <= '2025-11-30'),
v AS (SELECT DISTINCT 'date' AS kind, show_date AS value FROM showtimes WHERE show_date <= '2025-11-30'
      UNION SELECT DISTINCT 'province', province FROM showtimes)
SELECT kind, value, first, last FROM v, b
"""

REVIEW_IMPORT_SQL = r"""
WITH r AS (SELECT *, regexp_replace(file_name, '\.csv$', '') AS stem FROM film_reviews
           WHERE line_no BETWEEN 1 AND 100),
y AS (SELECT *, length(stem) > 5 AND regexp_matches(right(stem, 4), '^[0-9]{4}$') AS has_year FROM r)
SELECT file_name, line_no, CASE WHEN has_year THEN left(stem, length(stem) - 5) ELSE stem END AS title,
  CASE WHEN has_year THEN CAST(right(stem, 4) AS INTEGER) END AS year,
  nullif(title, 'Null') AS title_review, nullif(review, 'Null') AS review, nullif(rating, 'Null') AS rating,
  nullif(author, 'Null') AS author, nullif(date, 'Null') AS date FROM y
"""

SENTIMENT_SUMMARY_SQL = r"""
WITH k AS (SELECT *, coalesce(comment_id, 'yt3_' || author || '_' || md5(text)) AS comment_key FROM video_comments),
s AS (SELECT source, comment_key, arg_max(sentiment, fetched_at) FILTER (WHERE sentiment IS NOT NULL) AS sentiment
      FROM k GROUP BY 1, 2),
a AS (SELECT source, count(*) AS total, count(sentiment) AS scored, avg(sentiment) AS average FROM s GROUP BY 1)
SELECT source, total, scored, average, CASE WHEN scored = 0 THEN 'no_data' WHEN average > 0.2 THEN 'positive'
  WHEN average < -0.2 THEN 'negative' ELSE 'neutral' END AS label FROM a
"""


def quiz_film_selection(spark, base_dir, now: str = "2025-11-30T00:00:00", n: int = 5, seed: str | None = None):
    """Films for the next quiz round, avoiding films quizzed in the last week."""
    cat = _films(spark, base_dir, require_title=True)
    return Q.quiz_film_selection(cat, read_table(spark, base_dir, "quiz_questions", ["movie_id", "created_at"]),
                                 now, n, seed or now[:10])


def programme_director_check(spark, base_dir, today: str = TODAY):
    """Programme films matched to catalogue candidates verified by director."""
    prog = SH.latest_programme(_showtimes(spark, base_dir), today)
    return M.director_verified_match(prog, _films(spark, base_dir, require_title=True))
