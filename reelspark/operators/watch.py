"""Changes to the stored watch history: rating uploads and watch events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def rating_upload_import(lines: DataFrame) -> DataFrame:
    """Each user's latest valid upload as watch rows.

    A line is valid when its trimmed rating is a decimal number; an upload is
    valid with at least one valid line; the latest valid upload (uploaded_at,
    then larger upload_id) of each user replaces the user's history.
    """
    t = F.trim("rating")
    ok = F.coalesce(t.rlike(DECIMAL_TEXT), F.lit(False))
    lines = lines.dropDuplicates(["upload_id", "line_no"]).withColumn("_ok", ok)
    uploads = (lines.filter("_ok").groupBy("user_id", "upload_id")
               .agg(F.max("uploaded_at").alias("uploaded_at")))
    latest = uploads.groupBy("user_id").agg(
        F.max_by("upload_id", F.struct("uploaded_at", "upload_id")).alias("upload_id"))
    x = t.cast("double")
    trunc = F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("int")
    y = F.trim("year")
    return (lines.filter("_ok").join(latest, ["user_id", "upload_id"], "left_semi")
            .select("user_id", "upload_id", "line_no", "name",
                    F.when(y.rlike(r"^\d+$"), y.try_cast("int")).alias("year"),
                    F.when(trunc == 0, 1).otherwise(trunc).alias("rating"), "date"))


def replace_user_history(watch: DataFrame, imported: DataFrame, now_iso: str) -> DataFrame:
    """The watch table after an import: the importing users' rows are replaced."""
    users = imported.select("user_id").distinct()
    kept = watch.join(users, "user_id", "left_anti")
    new = imported.select("user_id", "name", "year", "rating", "date", F.lit(now_iso).alias("added_at"))
    for c in kept.columns:
        if c not in new.columns:
            new = new.withColumn(c, F.lit(None).cast(kept.schema[c].dataType))
    return kept.unionByName(new.select(*kept.columns))


def bulk_import_messages(imported: DataFrame, now_iso: str) -> DataFrame:
    """One BULK_IMPORT message (key user_id, JSON value) per imported line."""
    movie = F.struct("name", "year", "rating", F.lit(None).cast("string").alias("imdb_id"), "date")
    value = F.to_json(F.struct(F.lit("BULK_IMPORT").alias("event_type"), "user_id", movie.alias("movie"),
                               F.lit(now_iso).alias("timestamp")))
    return imported.select(F.col("user_id").alias("key"), value.alias("value"))


APPLIED = ["ADD", "UPDATE_RATING", "DELETE"]
HISTORY_KEY = ["user_id", "tname", "year"]


def applied_changes(watch: DataFrame, events: DataFrame) -> DataFrame:
    """Stored watch rows with what the events did to them: user_id, name, year, rating, old_rating, date, change, rest.

    Keys are (user, trimmed name, year). Per key the last ADD or DELETE decides
    whether it exists; a later UPDATE_RATING sets its rating. ``change`` is ADD,
    UPDATE_RATING, DELETE, or null if nothing changed. A touched key is one row;
    untouched rows stay as stored. ``rest`` holds all other columns of the stored
    row, or what an ADD event says about a new one. Both tables are read once.
    """
    ev = (events.filter(F.col("event_type").isin(APPLIED) & F.col("event_ts").isNotNull()
                        & F.col("name").isNotNull() & F.col("user_id").isNotNull())
          .select("user_id", F.trim("name").alias("tname"), "year", "event_type", "rating", "new_rating", "date", "imdb_id",
                  F.struct("event_ts", "msg_id").alias("at")))
    update = F.col("event_type") == "UPDATE_RATING"
    added = F.when(F.coalesce("rating", F.lit(1)) <= 0, 1).otherwise(F.coalesce("rating", F.lit(1)))
    last = ev.groupBy(*HISTORY_KEY).agg(
        F.max_by(F.struct("at", "event_type", added.alias("rating"), "date", "imdb_id"), F.when(~update, F.col("at"))).alias("set"),
        F.max_by(F.struct("at", "new_rating"), F.when(update, F.col("at"))).alias("updated"), F.lit(True).alias("touched"))
    others = [c for c in watch.columns if c not in ("user_id", "name", "year", "rating")]
    stored = watch.select("user_id", F.trim("name").alias("tname"), "year", "name", "rating", F.struct(*others).alias("rest"))
    same = [F.col(f"w.{k}").eqNullSafe(F.col(f"e.{k}")) for k in HISTORY_KEY]
    both = stored.alias("w").join(last.alias("e"), same, "full").select(
        *[F.coalesce(f"w.{k}", f"e.{k}").alias(k) for k in HISTORY_KEY], "name", "rating", "rest",
        F.col("rest").isNotNull().alias("stored"), "set", "updated", F.coalesce("touched", F.lit(False)).alias("touched"))
    newest = Window.partitionBy(*HISTORY_KEY).orderBy(F.desc("rest.added_at"), F.desc("rating"), F.desc("rest.date"), F.desc("rest"))
    one = both.withColumn("_n", F.row_number().over(newest)).filter(~F.col("touched") | (F.col("_n") == 1))
    # Without an ADD or DELETE, the key exists if it is stored.
    exists = F.when(F.col("set").isNotNull(), F.col("set.event_type") == "ADD").otherwise(F.col("stored"))
    later = F.col("updated").isNotNull() & (F.col("set").isNull() | (F.col("updated.at") > F.col("set.at")))
    rating = (F.when(later, F.col("updated.new_rating")).when(F.col("set").isNotNull(), F.col("set.rating"))
              .otherwise(F.col("rating"))).cast("int")
    new = F.when(exists, rating)
    change = (F.when(F.col("stored") & ~exists, "DELETE").when(~F.col("stored") & exists, "ADD")
              .when(F.col("stored") & exists & ~new.eqNullSafe(F.col("rating")), "UPDATE_RATING"))
    told = {"date": F.col("set.date"), "imdb_id": F.col("set.imdb_id"),
            "added_at": F.date_format("set.at.event_ts", "yyyy-MM-dd'T'HH:mm:ss")}
    fresh = F.struct(*[told.get(c, F.lit(None)).cast(watch.schema[c].dataType).alias(c) for c in others])
    return one.filter(F.col("stored") | exists).select(
        "user_id", F.when(F.col("touched"), F.col("tname")).otherwise(F.col("name")).alias("name"), "year",
        F.when(F.col("touched"), new).otherwise(F.col("rating")).alias("rating"),
        F.when(F.col("stored"), F.col("rating")).alias("old_rating"), F.col("rest.date").alias("date"),
        F.when(F.col("touched"), change).alias("change"), F.when(F.col("stored"), F.col("rest")).otherwise(fresh).alias("rest"))


def remaining(changes: DataFrame) -> DataFrame:
    """The watch history after the changes, with all its columns."""
    return changes.filter(~F.col("change").eqNullSafe(F.lit("DELETE"))).select("user_id", "name", "year", "rating", "rest.*")


def history_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The events that turn the old history into the new one, one for each changed (user, trimmed name, year).

    ``old`` and ``new``: user_id, name, year, rating, date and ``at``, which is
    largest for the row that counts when a key repeats. Only users with new
    rows get events.
    """
    def keyed(df: DataFrame) -> DataFrame:
        rows = df.withColumn("tname", F.trim("name")).filter("tname <> ''")
        return rows.groupBy(*HISTORY_KEY).agg(F.max_by(F.struct("rating", "date"), F.struct("at", "rating", "date")).alias("r"))

    same = [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in HISTORY_KEY]
    both = keyed(old.join(new.select("user_id").distinct(), "user_id", "left_semi")).alias("o") \
        .join(keyed(new).alias("n"), same, "full")
    was, now = F.col("o.r"), F.col("n.r")
    kind = F.when(was.isNull(), "ADD").when(now.isNull(), "DELETE") \
        .when(~was["rating"].eqNullSafe(now["rating"]), "UPDATE_RATING")
    changed = both.select(*[F.coalesce(f"o.{k}", f"n.{k}").alias(k) for k in HISTORY_KEY], was.alias("was"), now.alias("now"),
                          kind.alias("event_type")).filter("event_type IS NOT NULL")
    update = F.col("event_type") == "UPDATE_RATING"
    return changed.select(
        "user_id", F.col("tname").alias("name"), "year", "event_type",
        F.when(F.col("now").isNotNull(), F.col("now.rating")).otherwise(F.col("was.rating")).alias("rating"),
        F.when(update, F.col("was.rating")).alias("old_rating"), F.when(update, F.col("now.rating")).alias("new_rating"),
        F.when(F.col("was").isNotNull(), F.col("was.date")).otherwise(F.col("now.date")).alias("date"))


def change_messages(events: DataFrame, now_iso: str) -> DataFrame:
    """One message (key user_id, JSON value) for each event of a changed history row."""
    movie = F.struct("name", "year", "rating", "date", "old_rating", "new_rating")
    value = F.to_json(F.struct("event_type", "user_id", movie.alias("movie"), F.lit(now_iso).alias("timestamp")))
    return events.select(F.col("user_id").alias("key"), value.alias("value"))
