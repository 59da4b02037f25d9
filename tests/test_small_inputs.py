"""Jobs on small inputs built by the tests, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F
from reelspark.operators import watch as W


def _item(q, answers, expl, date="2025-11-30", movie="m1", created=0):
    return (date, movie, "T", 2000, q, [{"id": str(i), "text": t, "isCorrect": c} for i, (t, c) in enumerate(answers)],
            expl, "c", "d", dt.datetime(2025, 11, 1, 0, 0, created), 0)


SCHEMA = ("quiz_date string, movie_id string, movie_title string, movie_year int, question string, "
          "answers array<struct<id:string,text:string,isCorrect:boolean>>, explanation string, category string, "
          "difficulty string, created_at timestamp, used_count int")


def test_rating_upload_import(spark):
    t = dt.datetime
    rows = [
        (1, "u1", 1, "A", "2001", "4.5", t(2025, 1, 1)), (1, "u1", 2, "B", "x", "0", t(2025, 1, 1)),
        (2, "u1", 1, "C", " 1999 ", "abc", t(2025, 2, 1)),            # newer but without a valid line
        (3, "u2", 1, "D", None, "-0.5", t(2025, 1, 1)), (3, "u2", 2, None, "", " 3 ", t(2025, 1, 1)),
        (4, "u2", 1, "E", "2010", "2", t(2025, 1, 1)),                 # same time, larger id wins
        (5, "u3", 1, "F", "2010", "", t(2025, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "upload_id long, user_id string, line_no int, name string, year string, "
                                     "rating string, uploaded_at timestamp").withColumn("date", F.lit(None).cast("string"))
    got = sorted((r.user_id, r.upload_id, r.line_no, r.name, r.year, r.rating)
                 for r in W.rating_upload_import(df).collect())
    assert got == [("u1", 1, 1, "A", 2001, 4), ("u1", 1, 2, "B", None, 1), ("u2", 4, 1, "E", 2010, 2)]
