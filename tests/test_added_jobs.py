"""CSV readers, quiz film selection, director verification and trend posters."""

import datetime as dt

from pyspark.sql import functions as F

from reelspark.operators import catalog as C
from reelspark.operators.matching import director_verified_match
from reelspark.operators.trends import trend_posters
from reelspark.sources.files import read_catalogue_export, read_review_files

FILM_DDL = ("imdb_title_id string, title string, original_title string, year int, genre string, director string, "
            "actors string, description string, avg_vote double, votes int, poster_url string")


def test_csv_readers(spark, tmp_path):
    cat = tmp_path / "catalogue.csv"
    header = ("imdb_title_id,title,original_title,year,date_published,genre,duration,country,language,director,"
              "writer,production_company,actors,description,avg_vote,votes,budget,usa_gross_income,"
              "worlwide_gross_income,metascore,reviews_from_users,reviews_from_critics,poster_url")
    cat.write_text(header + "\n"
                   'tt1,"Uno, due",Uno,2001,2001-01-01,"Drama, Comedy",90,IT,it,A,B,C,"D, E","line one\n'
                   'line two",7.5,100,,,,,,,http://p/1.jpg\n'
                   "tt2,Tre,,abc,,Drama,,,,,,,,,,,,,,,,,N/A\n", encoding="utf-8")
    rows = {r.imdb_title_id: r for r in read_catalogue_export(spark, str(cat)).collect()}
    assert rows["tt1"].description == "line one\nline two" and rows["tt1"].year == 2001
    assert rows["tt1"].genre == "Drama, Comedy" and rows["tt2"].year is None

    folder = tmp_path / "reviews"
    folder.mkdir()
    (folder / "Film A 2001.csv").write_text("title,review,rating\nGood,Nice film,8\nBad,Null,2\n", encoding="utf-8")
    (folder / "Film B.csv").write_text("title,review,rating\nOk,\"multi\nline\",6\n", encoding="utf-8")
    got = sorted((r.file_name, r.line_no, r.title, r.review) for r in read_review_files(spark, str(folder)).collect())
    assert got == [("Film A 2001.csv", 1, "Good", "Nice film"), ("Film A 2001.csv", 2, "Bad", "Null"),
                   ("Film B.csv", 1, "Ok", "multi\nline")]
    from reelspark.operators.reviews import review_import
    imp = {(r.file_name, r.line_no): (r.title, r.year, r.review)
           for r in review_import(read_review_files(spark, str(folder)).withColumn("author", F.lit(None))
                                  .withColumn("date", F.lit(None))).collect()}
    assert imp[("Film A 2001.csv", 2)] == ("Film A", 2001, None) and imp[("Film B.csv", 1)][1] is None


def _cat(spark, rows):
    return C.catalogue(spark.createDataFrame(rows, FILM_DDL))


def test_director_verified_match(spark):
    cat = _cat(spark, [
        ("tt1", "The River", None, 2000, "Drama", "Ann Smithson", "", "", 7.0, 900, None),
        ("tt2", "River", None, 2001, "Drama", "Bob Lee", "", "", 7.0, 100, None),
        ("tt3", "Moon", None, 2001, "Drama", "Carl Jones", "", "", 7.0, 5, None),
        ("tt4", "Sun", None, 2001, "Drama", "Dan Brown", "", "", 7.0, 5, None)])
    crowd = _cat(spark, [(f"tx{k}", "River", None, 2001, "Drama", "Someone Else", "", "", 7.0, 5000 + k, None) for k in range(9)])
    prog = spark.createDataFrame([("p1", "River", None, "bob lee"), ("p2", "Fiume", "The River!", "Greta Smithson"),
                                  ("p3", "Moon", None, "Nobody Here"), ("p4", "Sun", None, None), ("p5", "Star", None, "X")],
                                 "film_id string, film_title string, film_original_title string, director string")
    got = {r.film_id: (r.imdb_id, r.verified_by) for r in director_verified_match(prog, cat.unionByName(crowd)).collect()}
    # p1: the right film is found although nine others of that title have more votes.
    assert got == {"p1": ("tt2", "director"), "p2": ("tt1", "name"), "p3": ("tt3", "title"),
                   "p4": ("tt4", "title"), "p5": (None, None)}


def test_trend_posters(spark):
    cat = _cat(spark, [("tt1", "Alpha", None, 2000, "Drama", "D", "A", "", 7.0, 10, "http://c/1.jpg"),
                       ("tt2", "Beta", None, 2000, "Drama", "D", "A", "", 7.0, 10, "N/A")])
    top = spark.createDataFrame([(1, "Alpha", 5), (2, "Beta", 3), (3, "Gamma", 1)], "rank int, title string, count long")
    watch = spark.createDataFrame([("Beta ", "http://u/b2.jpg", "2025-10-02"), ("Beta", "http://u/b1.jpg", "2025-10-01"),
                                   ("Gamma", "poster.jpg", "2025-10-01")],
                                  "name string, poster_url string, added_at string")
    got = {r.title: r.poster_url for r in trend_posters(top, watch, cat).collect()}
    assert got == {"Alpha": "http://c/1.jpg", "Beta": "http://u/b1.jpg", "Gamma": None}


def test_film_cards_and_prefilter(spark):
    cat = _cat(spark, [("tt1", "Alpha", None, None, "Drama", "D", "A", "", None, 10, "N/A"),
                       ("tt2", "Beta", None, 1999, "Drama", "D", "A", "", 6.5, 10, "http://p/2.jpg")])
    ids = spark.createDataFrame([("tt1",), ("tt2",), ("tt3",)], "imdb_id string")
    cards = C.film_cards(cat.withColumn("poster_url", F.when(F.col("poster_url") != "N/A", F.col("poster_url"))), ids.unionByName(ids))
    got = {r.imdb_id: (r.year, r.avg_vote, r.poster_url, r.found) for r in cards.collect()}
    assert cards.count() == 3
    assert got == {"tt1": (None, None, None, True), "tt2": (1999, 6.5, "http://p/2.jpg", True),
                   "tt3": (2024, 0.0, None, False)}

    from reelspark.operators.user_stats import user_best_rated_people
    films = _cat(spark, [("tt1", "A", None, 2000, "Drama", "Dir One", "X, Y", "", 7.0, 10, None),
                         ("tt2", "B", None, 2000, "Drama", "Dir One", "Y", "", 7.0, 10, None)])
    watch = spark.createDataFrame([("u", "A", 5), ("u", "B", 1), ("u", "B", 1)], "user_id string, name string, rating int")
    rows = user_best_rated_people(watch, films, prefilter=1).filter("type = 'actor' AND min_films = 1").collect()
    # Only the most watched actor (Y, 3 rows) survives the prefilter, although X rates higher.
    assert [(r.name, r.films) for r in rows] == [("Y", 3)]


def test_release_and_trailer_payloads(spark):
    from reelspark.operators.imports import first_release_next_month, first_trailer
    # Made-up film-database payloads.
    listed = [(4, "Later in the list", "2025-12-01"), (1, "Now", "2025-11-20"), (2, "No date", None), (3, "Next", "2025-12-05"),
              (5, "Bad", "soon"), (6, "Bad day", "2025-12-40")]
    rows = [(9 - k, None, f'{{"id": {k}, "title": "{t}", "release_date": {"null" if d is None else chr(34) + d + chr(34)}}}') for k, t, d in listed]
    rows += [(1, None, '{"id": 7, "rele'), (2, None, None), (0, "f1", '{"id": 8, "title": "Asked for", "release_date": "2025-12-02"}')]
    rel = spark.createDataFrame(rows, "payload_id long, film_id string, payload string")
    assert [(r.movie_id, str(r.release_date)) for r in first_release_next_month(rel, "2025-11-30").collect()] == [(4, "2025-12-01")]
    assert first_release_next_month(rel, "2025-12-31").isEmpty()
    vids = spark.createDataFrame([
        (1, '{"results": [{"key": "a", "site": "Vimeo", "type": "Trailer"},'
            '{"key": "b", "site": "YouTube", "type": "Teaser"}, {"key": "c", "site": "YouTube", "type": "Trailer"}]}'),
        (2, '{"results": []}')], "film int, payload string")
    got = {r.film: r.trailer_url for r in first_trailer(vids).collect()}
    assert got == {1: "https://www.youtube.com/watch?v=c", 2: None}
