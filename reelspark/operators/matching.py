"""Title matching: resolve typed film names against the catalogue.

Matching is always an equi-join on a key table built once from the
catalogue: every film contributes up to two exact keys (title, original
title) and two normalised keys. Within a key the best film is chosen by an
explicit total order (most votes, nulls lowest, then smallest id), so results
never depend on scan order. Key tables are catalogue-sized and are left to
adaptive execution, which broadcasts them when their measured size is under
the threshold and otherwise shuffles both sides on the key (splitting skewed
keys such as blockbuster titles).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelspark.functions.text import norm_title, split_people, starts_with_http

# Film attributes carried through a resolution.
FILM_ATTRS = ["imdb_id", "title", "original_title", "year", "genre", "duration",
              "director", "actors", "avg_vote", "votes", "poster_url"]


def best_film_order() -> Column:
    """Ordering struct: smaller is better (most votes, nulls last, then id)."""
    return F.struct(F.col("votes").isNull().alias("_nv"),
                    (-F.col("votes").cast("bigint")).alias("_v"),
                    F.col("imdb_id").alias("_id"))


def _key_table(cat: DataFrame, keys: list[Column], attrs: list[str]) -> DataFrame:
    film = F.struct(*[F.col(a) for a in attrs])
    exploded = cat.select(F.explode(F.array_distinct(F.array(*keys))).alias("key"),
                          film.alias("film"), best_film_order().alias("_ord"))
    return (exploded.filter(F.col("key").isNotNull() & (F.col("key") != ""))
            .groupBy("key").agg(F.min_by("film", "_ord").alias("film")))


def exact_keys(cat: DataFrame, attrs: list[str] = FILM_ATTRS) -> DataFrame:
    """(key, film): best film per exact title / original title."""
    return _key_table(cat, [F.col("title"), F.col("original_title")], attrs)


def normalized_keys(cat: DataFrame, attrs: list[str] = FILM_ATTRS) -> DataFrame:
    """(key, film): best film per normalised title / original title (non-empty)."""
    return _key_table(cat, [norm_title("title"), norm_title("original_title")], attrs)


class TitleKeys(NamedTuple):
    """The catalogue's films by exact and by normalised title: where resolve() looks names up."""
    exact: DataFrame
    normalized: DataFrame


def title_keys(cat: DataFrame, attrs: list[str] = FILM_ATTRS) -> TitleKeys:
    return TitleKeys(exact_keys(cat, attrs), normalized_keys(cat, attrs))


def resolve(df: DataFrame, name_col: str, cat: DataFrame | TitleKeys, attrs: list[str] = FILM_ATTRS,
            out: str = "film", kind_col: str | None = None) -> DataFrame:
    """Add struct column ``out`` with the resolved catalogue film (or null).

    Exact title or original title first; otherwise the normalised key, which
    must be non-empty. Optionally add ``kind_col`` = 'exact' / 'normalized'.
    With title keys in the place of the catalogue, the film has their attributes.
    """
    keys = cat if isinstance(cat, TitleKeys) else title_keys(cat, attrs)
    ex = keys.exact.select(F.col("key").alias("_ek"), F.col("film").alias("_fx"))
    nm = keys.normalized.select(F.col("key").alias("_nk"), F.col("film").alias("_fn"))
    d = df.withColumn("_nkey", norm_title(name_col))
    d = d.join(ex, d[name_col] == ex["_ek"], "left")
    d = d.join(nm, d["_nkey"] == nm["_nk"], "left")
    d = d.withColumn(out, F.coalesce("_fx", "_fn"))
    if kind_col:
        d = d.withColumn(kind_col, F.when(F.col("_fx").isNotNull(), "exact")
                         .when(F.col("_fn").isNotNull(), "normalized"))
    return d.drop("_nkey", "_ek", "_fx", "_nk", "_fn")


def title_resolution(watch: DataFrame, cat: DataFrame) -> DataFrame:
    """Every distinct typed name with its resolved film id and match kind."""
    names = watch.select("name").filter(F.col("name").isNotNull()).distinct()
    r = resolve(names, "name", cat, ["imdb_id"], kind_col="kind")
    return r.select("name", F.col("film.imdb_id").alias("imdb_id"), "kind")


def watch_enrichment(watch: DataFrame, cat: DataFrame) -> DataFrame:
    """Attach a film to each distinct (name, year, imdb_id) by a priority cascade.

    Level 1 id; 2 title + same year; 3 year-1; 4 year+1; 5 title only. The
    cascade is one equi-join on (lower title key) plus an id join; every
    candidate gets its level and the best (level, real poster, votes, id)
    wins per watched key.
    """
    keys = (watch.select("name", "year", F.col("imdb_id").alias("watch_imdb_id"))
            .dropDuplicates(["name", "year", "watch_imdb_id"]))
    films = cat.select("imdb_id", "title", "original_title", F.col("year").alias("fyear"),
                       "votes", starts_with_http("poster_url").alias("real_poster"))
    tkeys = (films.select(F.explode(F.array_distinct(F.array(F.lower(F.trim("title")),
                                                             F.lower(F.trim("original_title"))))).alias("tkey"),
                          "imdb_id", "fyear", "votes", "real_poster")
             .filter(F.col("tkey").isNotNull()))
    k = keys.withColumn("_tkey", F.lower(F.trim("name")))
    by_title = (k.join(tkeys, k["_tkey"] == tkeys["tkey"])
                .withColumn("level", F.when(F.col("year").isNotNull() & (F.col("fyear") == F.col("year")), 2)
                            .when(F.col("year").isNotNull() & (F.col("fyear") == F.col("year") - 1), 3)
                            .when(F.col("year").isNotNull() & (F.col("fyear") == F.col("year") + 1), 4)
                            .otherwise(5))
                .select("name", "year", "watch_imdb_id", "imdb_id", "level", "real_poster", "votes"))
    by_id = (keys.join(films, keys["watch_imdb_id"] == films["imdb_id"])
             .select("name", "year", "watch_imdb_id", "imdb_id", F.lit(1).alias("level"),
                     "real_poster", "votes"))
    cands = by_id.unionByName(by_title)
    order = F.struct(F.col("level"), (~F.col("real_poster")).alias("_p"),
                     F.col("votes").isNull().alias("_nv"), (-F.col("votes").cast("bigint")).alias("_v"),
                     F.col("imdb_id").alias("_id"))
    best = (cands.groupBy("name", "year", "watch_imdb_id")
            .agg(F.min_by(F.struct("imdb_id", "level"), order).alias("b")))
    # Keys with a null year or id cannot use plain equality; join null-safely.
    j = keys.alias("k").join(best.alias("b"),
                             F.col("k.name").eqNullSafe(F.col("b.name"))
                             & F.col("k.year").eqNullSafe(F.col("b.year"))
                             & F.col("k.watch_imdb_id").eqNullSafe(F.col("b.watch_imdb_id")), "left")
    return j.select(F.col("k.name").alias("name"), F.col("k.year").alias("year"),
                    F.col("k.watch_imdb_id").alias("watch_imdb_id"),
                    F.col("b.b.imdb_id").alias("imdb_id"), F.col("b.b.level").cast("int").alias("level"))


def year_tolerant_lookup(watch: DataFrame, cat: DataFrame) -> DataFrame:
    """Watched (name, year) that need a catalogue refresh.

    Equi-join on the lower-case trimmed title with a |year difference| <= 1
    residual, so the join keeps an equality key (no nested loop).
    """
    keys = (watch.filter(F.col("year").isNotNull()).select("name", "year").distinct()
            .withColumn("_t", F.lower(F.trim("name"))))
    films = cat.select(F.lower(F.trim("title")).alias("_ft"), F.col("year").alias("_fy"),
                       starts_with_http("poster_url").alias("_real"))
    m = keys.join(films, (keys["_t"] == films["_ft"]) & (F.abs(keys["year"] - films["_fy"]) <= 1), "left")
    agg = m.groupBy("name", "year").agg(F.count("_ft").alias("_n"),
                                        F.max(F.coalesce("_real", F.lit(False))).alias("_any_real"))
    return agg.select("name", "year", F.when(F.col("_n") == 0, "missing")
                      .when(~F.col("_any_real"), "stock_poster").otherwise("present").alias("status"))


def programme_match(programme: DataFrame, cat: DataFrame) -> DataFrame:
    """Match programme films to the catalogue: normalised keys, then lower exact.

    Step 1 uses normalised keys of at least 3 characters from both programme
    titles; step 2 lower(trim) equality of the same fields. Best film: most
    votes, then smallest id.
    """
    films = cat.select("imdb_id", "title", "original_title", "director", "avg_vote", "votes")
    order = best_film_order()
    film = F.struct("imdb_id", F.col("director").alias("cdirector"), "avg_vote")

    def keyed(keys: list[Column], min_len: int) -> DataFrame:
        return (films.select(F.explode(F.array_distinct(F.array(*keys))).alias("key"),
                             film.alias("f"), order.alias("_ord"))
                .filter(F.col("key").isNotNull() & (F.length("key") >= min_len)))

    nk = keyed([norm_title("title"), norm_title("original_title")], 3)
    lk = keyed([F.lower(F.trim("title")), F.lower(F.trim("original_title"))], 1)
    prog = programme.select("film_id", "film_title", "film_original_title", "director").dropDuplicates(
        ["film_id", "film_title", "film_original_title"])
    pid = F.struct("film_id", "film_title", "film_original_title")

    def cands(keys_df: DataFrame, pkeys: list[Column], min_len: int, step: int) -> DataFrame:
        p = (prog.select(pid.alias("pid"), F.explode(F.array_distinct(F.array(*pkeys))).alias("pkey"))
             .filter(F.col("pkey").isNotNull() & (F.length("pkey") >= min_len)))
        return (p.join(keys_df, p["pkey"] == keys_df["key"])
                .select("pid", "f", "_ord", F.lit(step).alias("step")))

    c = cands(nk, [norm_title("film_title"), norm_title("film_original_title")], 3, 1).unionByName(
        cands(lk, [F.lower(F.trim("film_title")), F.lower(F.trim("film_original_title"))], 1, 2))
    best = c.groupBy("pid").agg(F.min_by("f", F.struct("step", "_ord")).alias("f"))
    p2 = prog.withColumn("pid", pid)
    j = p2.join(best, "pid", "left")
    return j.select("film_id", "film_title", "film_original_title", F.col("f.imdb_id").alias("imdb_id"),
                    F.coalesce(F.col("f.cdirector"), F.col("director")).alias("director"),
                    F.col("f.avg_vote").alias("avg_vote"))


#: Titles longer than this may match by containing one another.
CONTAINMENT_OVER = 15


def contained_titles(short: DataFrame, long: DataFrame) -> DataFrame:
    """Pairs whose title in ``short`` is part of the one in ``long``; both have columns id and t.

    A contained title's first letters occur somewhere in the other one, so the
    join is on all runs of that many letters and nothing else has to be compared.
    """
    size = CONTAINMENT_OVER + 1
    first = short.filter(F.length("t") >= size).select(F.col("id").alias("a"), F.col("t").alias("part"),
                                                       F.substring("t", 1, size).alias("run"))
    runs = long.filter(F.length("t") >= size).select(
        F.col("id").alias("b"), "t", F.explode(F.array_distinct(F.transform(
            F.sequence(F.lit(1), F.length("t") - size + 1), lambda k: F.substr("t", k, F.lit(size))))).alias("run"))
    return first.join(runs, "run").filter(F.contains("t", "part")).select("a", "b")


def catalog_sync_status(programme: DataFrame, cat: DataFrame, lookups: DataFrame) -> DataFrame:
    """Whether each programme film is in the catalogue, and how many films share its status.

    Steps: 1 equal titles apart from case; 2 equal normalised titles; 3 one long
    normalised title contains the other; 4 equal normalised original titles. The
    first step with a hit wins (then most votes, smallest id): 'existing'. Others
    are 'added' or 'failed' by what their lookup brought (``lookups``: film_id,
    found), and 'missing' if they were never looked up.
    """
    pid = ["film_id", "film_title", "film_original_title"]
    prog = (programme.select(*pid).dropDuplicates().withColumn("id", F.struct(*pid))
            .withColumn("pnt", norm_title("film_title")).withColumn("pno", norm_title("film_original_title")))
    films = cat.select(F.struct("imdb_id", "votes").alias("film"), "title", "original_title",
                       norm_title("title").alias("nt"), norm_title("original_title").alias("no"))

    def lower_keys(a: str, b: str) -> Column:
        return F.explode(F.array_distinct(F.array_compact(F.array(F.lower(F.trim(a)), F.lower(F.trim(b))))))

    same = prog.select("id", lower_keys("film_title", "film_original_title").alias("k")).join(
        films.select("film", lower_keys("title", "original_title").alias("k")), "k").select("id", "film", F.lit(1).alias("step"))
    keys = films.select("film", F.explode(F.array_distinct(F.array("nt", "no"))).alias("k")).filter("k != ''")
    by_title = prog.filter(F.length("pnt") >= 3).join(keys, F.col("pnt") == F.col("k")).select("id", "film", F.lit(2).alias("step"))
    by_original = prog.filter((F.col("pno") != "") & (F.col("pno") != F.col("pnt"))) \
        .join(keys, F.col("pno") == F.col("k")).select("id", "film", F.lit(4).alias("step"))
    ours, theirs = prog.select("id", F.col("pnt").alias("t")), films.select(F.col("film").alias("id"), F.col("nt").alias("t"))
    inside = contained_titles(ours, theirs).select(F.col("a").alias("id"), F.col("b").alias("film"), F.lit(3).alias("step"))
    around = contained_titles(theirs, ours).select(F.col("b").alias("id"), F.col("a").alias("film"), F.lit(3).alias("step"))
    hits = same.unionByName(by_title).unionByName(by_original).unionByName(inside).unionByName(around)
    order = F.struct("step", F.col("film.votes").isNull(), -F.col("film.votes").cast("bigint"), "film.imdb_id")
    best = hits.groupBy("id").agg(F.min_by(F.struct("film.imdb_id", "step"), order).alias("b"))
    outcome = lookups.groupBy("film_id").agg(F.max("found").alias("_found"))
    status = (F.when(F.col("b").isNotNull(), "existing").when(F.col("_found"), "added")
              .when(~F.col("_found"), "failed").otherwise("missing"))
    out = prog.select("id", "film_id").join(best, "id", "left").join(outcome, "film_id", "left") \
        .select("id.*", status.alias("status"), "b.imdb_id", "b.step")
    return out.join(sync_counts(out), "status").select(*pid, "status", "imdb_id", "step", "status_films")


def sync_counts(status: DataFrame) -> DataFrame:
    return status.groupBy("status").agg(F.count(F.lit(1)).alias("status_films"))


def director_verified_match(programme: DataFrame, cat: DataFrame) -> DataFrame:
    """The catalogue film that agrees best with each programme film's title and director.

    Every film that shares one of its normalised titles competes. A common
    director counts most, then a common word in the directors' names, such as a
    surname, then votes. ``verified_by`` tells how far the directors agree:
    'director', 'name', or 'title' when they don't or one isn't known.
    """
    def names(c: str) -> Column:
        return F.filter(F.transform(split_people(c), norm_title), lambda d: d != "")

    def words(people: str) -> Column:
        return F.filter(F.flatten(F.transform(people, lambda d: F.split(d, " "))), lambda w: F.length(w) > 2)

    def titles(*c: str) -> Column:
        return F.explode(F.filter(F.array_distinct(F.array(*map(norm_title, c))), lambda t: t != ""))

    key = ["film_id", "film_title", "film_original_title", "director"]
    prog = programme.select(*key).distinct()
    films = cat.select("imdb_id", "votes", names("director").alias("theirs"), titles("title", "original_title").alias("t"))
    met = prog.select(F.struct(*key).alias("id"), names("director").alias("ours"),
                      titles("film_title", "film_original_title").alias("t")).join(films, "t")
    agree = F.when(F.arrays_overlap("ours", "theirs"), 2).when(F.arrays_overlap(words("ours"), words("theirs")), 1).otherwise(0)
    order = F.struct(-agree, F.col("votes").isNull(), -F.col("votes").cast("bigint"), "imdb_id")
    best = met.groupBy("id").agg(F.min_by(F.struct("imdb_id", agree.alias("agree")), order).alias("b"))
    how = F.when(F.col("b.agree") == 2, "director").when(F.col("b.agree") == 1, "name").when(F.col("b").isNotNull(), "title")
    return prog.select(F.struct(*key).alias("id")).join(best, "id", "left").select("id.*", "b.imdb_id", how.alias("verified_by"))


def filmography_match(programme: DataFrame, unmatched: DataFrame, cat: DataFrame) -> DataFrame:
    """Match films without a title match to a film of the same director with an equal or containing title."""
    title = ["film_id", "film_title", "film_original_title"]
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"u.{c}")) for c in title]
    films = programme.select(*title, "director").filter(norm_title("director") != "").distinct().alias("p") \
        .join(unmatched.alias("u"), same, "left_semi")

    def keys(*columns: str) -> Column:
        return F.filter(F.array(*map(norm_title, columns)), lambda t: t != "")

    listed = cat.select("imdb_id", "votes", keys("title", "original_title").alias("theirs"),
                        F.explode(F.array_distinct(F.transform(split_people("director"), norm_title))).alias("d")).filter("d <> ''")
    ours = films.select(F.struct(*title, "director").alias("id"), keys("film_title", "film_original_title").alias("ours"),
                        norm_title("director").alias("d"))
    contained = F.exists("ours", lambda a: (F.length(a) > 5) & F.exists("theirs", lambda b: F.contains(a, b) | F.contains(b, a)))
    kind = F.when(F.arrays_overlap("ours", "theirs"), "exact").when(contained, "contained")
    met = ours.join(listed, "d").select("id", "imdb_id", "votes", kind.alias("kind")).filter("kind IS NOT NULL")
    order = F.struct(F.col("kind") != "exact", F.col("votes").isNull(), -F.col("votes").cast("bigint"), "imdb_id")
    best = met.groupBy("id").agg(F.min_by(F.struct("imdb_id", "kind"), order).alias("b"))
    return films.select(F.struct(*title, "director").alias("id")).join(best, "id", "left").select("id.*", "b.imdb_id", "b.kind")
