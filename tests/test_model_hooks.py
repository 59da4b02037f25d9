"""Pluggable model hooks: description encoding and comment scoring."""

import math
import os

import numpy as np
from conftest import sample_dirs
from pyspark.sql import functions as F

from reelspark.operators import scoring as SC
from reelspark.plans import content_jobs


def test_description_embeddings_incremental_and_full(spark):
    base = sample_dirs()[0]
    inc = content_jobs.description_embeddings(spark, base)
    full = content_jobs.description_embeddings(spark, base, incremental=False)
    stored = spark.read.parquet(os.path.join(base, "film_vectors.parquet")).dropDuplicates(["imdb_id"])
    films = spark.read.parquet(os.path.join(base, "films.parquet")).filter(
        F.col("title").isNotNull() & (F.trim("title") != "")).select("imdb_title_id").distinct()
    assert full.count() == films.count()
    missing = films.join(stored, films.imdb_title_id == stored.imdb_id, "left_anti").count()
    assert inc.count() == stored.count() + missing
    for r in full.collect():
        n = math.sqrt(sum(x * x for x in r.embedding))
        assert len(r.embedding) == SC.EMBED_DIM and (abs(n - 1) < 1e-5 or n == 0)
        assert all(t == t.lower() for t in r.actors_list)
