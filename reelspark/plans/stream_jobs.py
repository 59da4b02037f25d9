"""Streaming jobs over the watch-event log, and their batch equivalents.

Each streaming job reads the message log as a stream from the earliest
message with a checkpoint, computes per-micro-batch deltas with the same
DataFrame code a batch recompute uses, and folds them into a versioned
counter table (see ``reelspark.streaming.state``). Run with an
``availableNow`` trigger the job processes everything present and stops;
the returned DataFrame reads the committed counters. ``run_dir`` keeps the
checkpoint and the counters; reusing it resumes without double counting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelspark.operators import catalog as C
from reelspark.operators import events as E
from reelspark.operators.matching import TitleKeys, title_keys
from reelspark.session import new_run_dir
from reelspark.sources import events as S
from reelspark.sources.stored import replace_table
from reelspark.sources.tables import read_table, table_path
from reelspark.streaming.state import CounterTable, UpdateLog, committed_versions, run_available_now

FILM_COLUMNS = ["imdb_title_id", "title", "original_title", "genre", "duration", "director", "actors",
                "votes"]


def _catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.catalogue(read_table(spark, base_dir, "films", FILM_COLUMNS))


def _empty_events(spark: SparkSession) -> DataFrame:
    return S.decode(spark.createDataFrame([], S.MESSAGE_SCHEMA))


def stream_counters(spark: SparkSession, log_path: str, run_dir: str, keys: list[str], values: list[str],
                    deltas: Callable[[DataFrame], DataFrame], keep_zero_rows: bool = False,
                    after_merge: Callable[[CounterTable], None] | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Run a counter stream to the end of the available log; return the counters.

    ``deltas`` gives one row per key for the events of a micro-batch.
    """
    table = CounterTable(spark, f"{run_dir}/counters", keys, values, keep_zero_rows)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(deltas(S.decode(batch)), batch_id, summed=True)
        if after_merge:  # also for a batch that comes again: the run may have stopped before this step
            after_merge(table)

    run_available_now(S.read_log_stream(spark, log_path, max_files_per_trigger), on_batch,
                      f"{run_dir}/checkpoint")
    return table.current(deltas(_empty_events(spark)))


def _stored_keys(spark: SparkSession, base_dir: str, run_dir: str) -> TitleKeys:
    """The catalogue's title keys, written once for a run, so that micro-batches only look names up."""
    keys = title_keys(_catalogue(spark, base_dir), ["imdb_id", "genre", "duration", "director", "actors"])
    return TitleKeys(replace_table(keys.exact, run_dir, "exact_titles"),
                     replace_table(keys.normalized, run_dir, "normalized_titles"))


# ---- event decoding -------------------------------------------------------

def event_decode(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                 log_path: str | None = None) -> DataFrame:
    """Decode the log as a stream: good events to one table, rejects to a quarantine."""
    run = run_dir or new_run_dir(spark, "event_decode")
    good = UpdateLog(spark, f"{run}/events", ["msg_id"], compact_every=0)
    bad = UpdateLog(spark, f"{run}/quarantine", ["msg_id"], compact_every=0)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good.write(S.decode(batch), batch_id)
        bad.write(S.rejected(batch), batch_id)
        batch.unpersist()

    run_available_now(S.read_log_stream(spark, log_path or table_path(base_dir, "movie_events")), on_batch,
                      f"{run}/checkpoint")
    if not good.batches():
        return _empty_events(spark)
    return good.all_rows().select(*S.DECODED_COLUMNS)


def decoded_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch decode of the whole log (same rows as the streaming decode)."""
    return S.decode(read_table(spark, base_dir, "movie_events"))


def quarantined_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.rejected(read_table(spark, base_dir, "movie_events"))


# ---- per-user counters ----------------------------------------------------

USER_VALUES = ["total_watched", "sum_ratings", "watch_time_minutes", "rejected_events"]


def user_stats_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                      log_path: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "user_stats")
    keys = _stored_keys(spark, base_dir, run)
    out = stream_counters(spark, log_path or table_path(base_dir, "movie_events"), run, ["user_id"], USER_VALUES,
                          lambda events: E.user_counter_deltas(events, keys), keep_zero_rows=True)
    return out.select("user_id", *USER_VALUES)


def user_stats_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.user_counter_deltas(decoded_events(spark, base_dir), _catalogue(spark, base_dir))


def user_rating_buckets_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                               log_path: str | None = None) -> DataFrame:
    out = stream_counters(spark, log_path or table_path(base_dir, "movie_events"),
                          run_dir or new_run_dir(spark, "rating_buckets"), ["user_id", "stars"], ["n"],
                          E.rating_bucket_deltas)
    return out.select("user_id", F.col("stars").cast("int").alias("stars"), "n")


def user_month_buckets_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                              log_path: str | None = None) -> DataFrame:
    out = stream_counters(spark, log_path or table_path(base_dir, "movie_events"),
                          run_dir or new_run_dir(spark, "month_buckets"), ["user_id", "year", "month"], ["n"],
                          E.month_bucket_deltas)
    return out.select("user_id", "year", "month", "n")


def user_affinity_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                         log_path: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "affinity")
    keys = _stored_keys(spark, base_dir, run)
    out = stream_counters(spark, log_path or table_path(base_dir, "movie_events"), run, ["user_id", "type", "name"],
                          ["count", "sum_voti"], lambda events: E.affinity_deltas(events, keys))
    return out.select("user_id", "type", "name", "count", "sum_voti")


def user_people_reach_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None, log_path: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """How many different directors and actors each user has seen, kept current from the event stream.

    Spark's state store holds the sketches of each user between micro-batches
    and runs; each micro-batch writes the current estimates.
    """
    run, path = run_dir or new_run_dir(spark, "people_reach"), log_path or table_path(base_dir, "movie_events")
    events = S.decode(S.read_log_stream(spark, path, max_files_per_trigger))
    reach = E.people_reach(events, _stored_keys(spark, base_dir, run))
    run_available_now(reach, lambda batch, i: batch.write.mode("overwrite").parquet(f"{run}/reach/v={i}"),
                      f"{run}/checkpoint", "complete")
    last = max(committed_versions(spark, f"{run}/reach"), default=None)
    return spark.createDataFrame([], reach.schema) if last is None else spark.read.schema(reach.schema).parquet(f"{run}/reach/v={last}")


# ---- community trends -----------------------------------------------------

def top_titles(counters: DataFrame, k: int = 10) -> DataFrame:
    """Clamp at zero, drop zero, ten largest (ties: title)."""
    c = counters.select("title", F.greatest(F.col("delta"), F.lit(0)).alias("count")).filter(F.col("count") > 0)
    order = [F.desc("count"), F.asc("title")]
    top = c.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select("rank", "title", "count")


def global_trends_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                         log_path: str | None = None, bootstrap: DataFrame | None = None) -> DataFrame:
    """Top 10 titles from true per-batch deltas; the result is replaced after each batch."""
    run = run_dir or new_run_dir(spark, "trends")

    def publish(table: CounterTable) -> None:
        top_titles(table.current()).write.mode("overwrite").parquet(f"{run}/top10")

    if bootstrap is not None:
        CounterTable(spark, f"{run}/counters", ["title"], ["delta"]).write_base(
            bootstrap.select("title", F.col("count").alias("delta")))
    out = stream_counters(spark, log_path or table_path(base_dir, "movie_events"), run, ["title"], ["delta"],
                          E.title_play_deltas, after_merge=publish)
    return top_titles(out)


def trend_genre_share(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                      log_path: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "genre_trends")
    keys = _stored_keys(spark, base_dir, run)
    out = stream_counters(spark, log_path or table_path(base_dir, "movie_events"), run, ["genre"], ["delta"],
                          lambda events: E.genre_play_deltas(events, keys))
    return genre_shares(out)


def genre_shares(counters: DataFrame) -> DataFrame:
    c = counters.select("genre", F.col("delta").alias("count")).filter(F.col("count") > 0)
    total = c.agg(F.sum("count").alias("_t"))
    # The total is a one-row aggregate; genres are few, so the join is tiny.
    return c.crossJoin(total).select("genre", "count", (F.col("count") / F.col("_t") * 100).alias("share"))


def event_type_counts(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                      log_path: str | None = None) -> DataFrame:
    out = stream_counters(spark, log_path or table_path(base_dir, "movie_events"),
                          run_dir or new_run_dir(spark, "type_counts"), ["name", "event_type"], ["n"],
                          E.type_count_deltas)
    return out.select("name", "event_type", "n")


TREND_TODAY = "2025-11-30"


def trends_bootstrap(spark: SparkSession, base_dir: str, today: str = TREND_TODAY, run_dir: str | None = None) -> DataFrame:
    """Initial trend counters from the last 30 days of stored watch history.

    They are written as the starting state of the trends stream in ``run_dir``.
    """
    watch = read_table(spark, base_dir, "watch_log", ["name", "date", "added_at"])
    table = CounterTable(spark, f"{run_dir or new_run_dir(spark, 'trends')}/counters", ["title"], ["delta"])
    table.write_base(bootstrap_counts(watch, today).withColumnRenamed("count", "delta"))
    return table.current().withColumnRenamed("delta", "count")


def bootstrap_counts(watch: DataFrame, today: str) -> DataFrame:
    import datetime as dt
    since = (dt.date.fromisoformat(today) - dt.timedelta(days=30)).isoformat()
    recent = (F.coalesce(F.col("date") >= since, F.lit(False))
              | F.coalesce(F.col("added_at") >= f"{since}T00:00:00", F.lit(False)))
    return (watch.filter(recent).groupBy(F.trim("name").alias("title"))
            .agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") > 0))


# ---- event-time windows ---------------------------------------------------

def daily_trend_windows(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                        log_path: str | None = None, lateness: str = "4 days") -> DataFrame:
    """Net plays per UTC day of event time and title, late messages tolerated.

    A stateful windowed aggregation with a watermark of ``lateness`` emits
    updated running totals per micro-batch (update mode); they are logged per
    batch and the latest value of each (day, title) is the result.
    """
    run = run_dir or new_run_dir(spark, "daily_trends")
    log = UpdateLog(spark, f"{run}/updates", ["day", "title"])
    ev = S.decode(S.read_log_stream(spark, log_path or table_path(base_dir, "movie_events")))
    agg = (E.named(ev).filter(F.col("event_ts").isNotNull())
           .withWatermark("event_ts", lateness)
           .groupBy(F.window("event_ts", "1 day").alias("w"), F.trim("name").alias("title"))
           .agg(F.sum(E.play_delta()).alias("net")))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.select(F.to_date(F.col("w.start")).alias("day"), "title",
                               F.col("net").cast("bigint").alias("net")), batch_id)

    run_available_now(agg, on_batch, f"{run}/checkpoint", output_mode="update")
    if not log.batches():
        return spark.createDataFrame([], "day date, title string, net bigint")
    return log.current().filter(F.col("net") != 0).select("day", "title", "net")


def daily_trend_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = E.named(decoded_events(spark, base_dir)).filter(F.col("event_ts").isNotNull())
    return (ev.groupBy(F.to_date("event_ts").alias("day"), F.trim("name").alias("title"))
            .agg(F.sum(E.play_delta()).cast("bigint").alias("net")).filter(F.col("net") != 0))


def viewing_sessions(spark: SparkSession, base_dir: str, run_dir: str | None = None, log_path: str | None = None,
                     lateness: str = "4 days 1 hour", max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user's sessions, from the event log read as a stream.

    Spark keeps open sessions as state and writes a session once no message of
    ``lateness`` or less can change it any more; with the same ``run_dir``, a
    later run goes on from there. Sessions that may still grow are worked out
    from the messages after each user's last written session.
    """
    run, path = run_dir or new_run_dir(spark, "viewing_sessions"), log_path or table_path(base_dir, "movie_events")
    actions = E.user_actions(S.decode(S.read_log_stream(spark, path, max_files_per_trigger)))
    sessions = E.viewing_sessions(actions.withWatermark("event_ts", lateness))
    query = (sessions.writeStream.outputMode("append").format("parquet").option("path", f"{run}/sessions")
             .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    closed = spark.read.schema(sessions.schema).parquet(f"{run}/sessions")
    last = closed.groupBy("user_id").agg(F.max("session_end").alias("_last"))
    rest = (E.user_actions(S.decode(S.read_log(spark, path))).join(last, "user_id", "left")
            .filter(F.col("_last").isNull() | (F.col("event_ts") > F.col("_last"))))
    return closed.unionByName(E.viewing_sessions(rest))


# ---- batch views over the decoded log ------------------------------------

def user_history_recent(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    ev = decoded_events(spark, base_dir).filter(F.col("user_id").isNotNull())
    w = Window.partitionBy("user_id").orderBy(F.desc_nulls_last("event_ts"), F.desc("msg_id"))
    return (ev.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("user_id", "rank", "msg_id", "event_type", "name", "event_ts"))


def entity_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    films = C.one_per_film(read_table(spark, base_dir, "films", ["imdb_title_id", "title"]))
    f = films.agg(F.count(F.lit(1)).alias("films"))
    u = read_table(spark, base_dir, "viewers", ["user_id"]).agg(F.count(F.lit(1)).alias("users"))
    w = read_table(spark, base_dir, "watch_log", ["user_id"]).agg(
        F.count(F.lit(1)).alias("watch_rows"), F.count_distinct("user_id").alias("active_users"))
    e = S.accepted(read_table(spark, base_dir, "movie_events", ["msg_id", "payload"])).agg(
        F.count(F.lit(1)).alias("events"))
    # Four one-row aggregates side by side.
    return f.crossJoin(u).crossJoin(w).crossJoin(e).select("films", "users", "watch_rows", "active_users",
                                                           "events")


# SQL statements (DuckDB dialect, tables as views under their names) of what
# some jobs above return, written independently of the Spark code; the tests
# compare each job with its statement.

TRENDS_BOOTSTRAP_SQL = r"""
SELECT trim(name) AS title, count(*) AS count FROM watch_log
WHERE date >= '2025-10-31' OR added_at >= '2025-10-31T00:00:00' GROUP BY 1
"""


def trend_posters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current top titles (whole log, batch) with a poster for each."""
    from reelspark.operators.trends import trend_posters as posters
    top = top_titles(E.title_play_deltas(decoded_events(spark, base_dir)))
    watch = read_table(spark, base_dir, "watch_log", ["name", "poster_url", "added_at"])
    cat = C.catalogue(read_table(spark, base_dir, "films", FILM_COLUMNS + ["poster_url"]))
    return posters(top, watch, cat)
