"""Imported film reviews and the search documents built from the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelspark.functions.text import split_list, split_people

MAX_ROWS_PER_FILE = 100
MAX_REVIEWS_PER_FILM = 100
NULL_TEXT = "Null"


def review_import(raw: DataFrame) -> DataFrame:
    """Title and year from the file name, first 100 lines per file, 'Null' as null."""
    stem = F.regexp_replace("file_name", r"\.csv$", "")
    has_year = (F.length(stem) > 5) & F.substring(stem, -4, 4).rlike(r"^\d{4}$")
    title = F.when(has_year, F.left(stem, F.length(stem) - 5)).otherwise(stem)
    year = F.when(has_year, F.substring(stem, -4, 4).cast("int"))

    def nn(c: str):
        return F.when(F.col(c) != NULL_TEXT, F.col(c))

    return (raw.filter(F.col("line_no").between(1, MAX_ROWS_PER_FILE))
            .select("file_name", "line_no", title.alias("title"), year.alias("year"),
                    nn("title").alias("title_review"), nn("review").alias("review"), nn("rating").alias("rating"),
                    nn("author").alias("author"), nn("date").alias("date")))


def reviews_per_film(cat: DataFrame, reviews: DataFrame, k: int = MAX_REVIEWS_PER_FILM) -> DataFrame:
    """Up to k reviews per film by exact title, else by original title."""
    r = reviews.filter(F.col("review").isNotNull() & F.col("title").isNotNull())
    w = Window.partitionBy("title").orderBy("file_name", "line_no")
    top = (r.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= k)
           .groupBy("title").agg(F.array_sort(F.collect_list(F.struct("file_name", "line_no", "review"))).alias("_r"))
           .select(F.col("title").alias("_key"), F.transform("_r", lambda x: x["review"]).alias("_reviews")))
    films = cat.select("imdb_id", "title", "original_title")
    by_title = films.join(top, films["title"] == top["_key"], "left").select(
        "imdb_id", "original_title", F.col("_reviews").alias("_t"))
    by_orig = by_title.join(top, by_title["original_title"] == top["_key"], "left")
    return by_orig.select("imdb_id", F.coalesce("_t", "_reviews", F.array().cast("array<string>")).alias("reviews"))


def search_documents(cat: DataFrame, film_reviews: DataFrame) -> DataFrame:
    docs = cat.select("imdb_id", "title", "original_title", "year", split_list("genre").alias("genres"),
                      split_people("actors").alias("actors"), split_people("director").alias("directors"),
                      "description", "avg_vote", "votes")
    return docs.join(film_reviews, "imdb_id", "left").withColumn(
        "reviews", F.coalesce("reviews", F.array().cast("array<string>")))


SEARCH_FIELDS = ["title", "original_title", "genres", "actors", "directors", "description"]


def tokens(c) -> F.Column:
    """Lower-case Unicode word tokens."""
    return F.filter(F.split(F.lower(c), r"(?U)[^\p{L}\p{N}]+"), lambda t: t != "")


def searchable(cat: DataFrame) -> DataFrame:
    """The searchable fields of each catalogue film (lists split, order kept)."""
    return cat.select("imdb_id", "title", "original_title", split_list("genre").alias("genres"),
                      split_people("actors").alias("actors"), split_people("director").alias("directors"),
                      "description")


def postings(docs: DataFrame) -> DataFrame:
    """(field, token, imdb_id, doc_len, tf) for every searchable field, in one pass."""
    def text(f: str):
        return F.array_join(F.col(f), " ") if f in ("genres", "actors", "directors") else F.col(f)
    fields = F.array(*[F.struct(F.lit(f).alias("field"), tokens(text(f)).alias("toks")) for f in SEARCH_FIELDS])
    x = (docs.select("imdb_id", F.inline(fields))
         .select("field", "imdb_id", F.size("toks").alias("doc_len"), F.explode("toks").alias("token")))
    return x.groupBy("field", "token", "imdb_id", "doc_len").agg(F.count(F.lit(1)).alias("tf"))


# BM25 parameters.
BM25_K1 = 1.2
BM25_B = 0.75


def swapped(word: str) -> list[str]:
    """The word with two neighbouring letters changed round, in every place."""
    return sorted({word[:k] + word[k + 1] + word[k] + word[k + 2:] for k in range(len(word) - 1)} - {word})


def edits(token: Column, term: str, most: int) -> Column:
    """Edits between the token and a query term, where a swap of neighbours is one edit; null if over ``most``."""
    near = [F.levenshtein(token, F.lit(term), most)]
    near += [F.levenshtein(token, F.lit(s), most - 1) + 1 for s in swapped(term)] if most else []
    found = F.array_min(F.filter(F.array(*[F.when(n > 0, n).when(token == term, 0) for n in near]), lambda n: n.isNotNull()))
    return F.when(found <= most, found)


def fuzzy_search(post: DataFrame, query: str, size: int = 20) -> DataFrame:
    """Ranked multi-field fuzzy search: BM25 per field, the best field counts.

    The few query terms are compared with each vocabulary token in one pass over
    the postings; there is no index of misspellings to keep.
    """
    terms = list(dict.fromkeys(_query_terms(query)))
    if not terms:
        return post.sparkSession.createDataFrame([], "rank int, imdb_id string, score double, best_field string, total bigint")
    allowed = {t: 0 if len(t) <= 2 else 1 if len(t) <= 5 else 2 for t in terms}
    met = F.array(*[F.when(edits(F.col("token"), t, n).isNotNull(), F.lit(t)) for t, n in allowed.items()])
    df_t = post.groupBy("field", "token").agg(F.count(F.lit(1)).alias("_df"))
    expanded = df_t.select("field", "token", "_df", F.explode(F.array_compact(met)).alias("term"))
    stats = post.groupBy("field").agg(F.countDistinct("imdb_id").alias("_N"), F.avg("doc_len").alias("_avgdl"))
    hits = post.join(expanded, ["field", "token"]).join(stats, "field")
    idf = F.log(1 + (F.col("_N") - F.col("_df") + 0.5) / (F.col("_df") + 0.5))
    tfn = (F.col("tf") * (BM25_K1 + 1)) / (F.col("tf") + BM25_K1 * (1 - BM25_B + BM25_B * F.col("doc_len") / F.col("_avgdl")))
    per_term = (hits.withColumn("s", idf * tfn).groupBy("imdb_id", "field", "term").agg(F.max("s").alias("s")))
    per_field = per_term.groupBy("imdb_id", "field").agg(F.sum("s").alias("s"))
    per_doc = per_field.groupBy("imdb_id").agg(F.max_by("field", F.struct("s", "field")).alias("best_field"),
                                               F.max("s").alias("score"))
    total = per_doc.agg(F.count(F.lit(1)).alias("total"))
    order = [F.desc("score"), F.asc("imdb_id")]
    top = per_doc.orderBy(*order).limit(size)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).crossJoin(total)
            .select("rank", "imdb_id", "score", "best_field", "total"))


def _query_terms(query: str) -> list[str]:
    import re
    return [t for t in re.split(r"[^\w]+", query.lower()) if t and not t == "_"]
