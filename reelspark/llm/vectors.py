"""Near-duplicate vectors by sorted projection passes.

Each pass sorts the vectors of a label by a row of random hash bits and compares
each vector with its neighbours in that order. What the pairs of all passes connect
is then compared in full, so that every link inside is counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reelspark.llm.common import prepare, read, stored
from reelspark.llm.components import connected_components

#: Hash bits that vectors are sorted by.
BITS = 62
#: Rows of a label that are sorted together, about. Larger labels are split by their first bits.
SORTED_ROWS = 1 << 16


def usable(vector: str) -> Column:
    """Not null, not zero, and every component a finite number."""
    v = F.col(vector)
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(v, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Rows of length 1 in double precision; shorter vectors are filled up with zeros."""
    sizes = np.array([len(v) for v in vectors], int)
    rows = np.zeros((len(sizes), sizes.max(initial=0)))
    if rows.size:
        rows[np.arange(rows.shape[1]) < sizes[:, None]] = np.concatenate(list(vectors))
    rows /= np.abs(rows).max(1, keepdims=True, initial=0)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spanning(near: np.ndarray) -> list[tuple[int, int]]:
    """As few (row, column) places of the matrix as connect what all its true places connect."""
    rows, columns, out = near.any(1), near.any(0), []  # those that aren't reached yet
    for first in np.flatnonzero(rows):
        todo = [first] if rows[first] else []
        rows[first] = False
        while todo:
            i = todo.pop()
            met = np.flatnonzero(near[i] & columns)
            columns[met] = False
            for j in met:
                more = np.flatnonzero(near[:, j] & rows)
                rows[more] = False
                out += [(i, j), *((k, j) for k in more)]
                todo += more.tolist()
    return out


def label_passes(rows: DataFrame, least: float, window: int, missed: float) -> DataFrame:
    """label, centre, split and passes: how each label of two or more vectors is searched.

    Hash planes go through the label's mean, so they part its vectors also where
    all of them are similar. There a pair is less alike, seen from the mean, than
    its cosine says, and the label gets more passes. There are as many as miss a pair
    with a chance of about `missed`, if the label is evenly dense.
    """
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.concat(F.col("vector").cast("array<double>"), F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    unit = Normalizer(inputCol="filled", outputCol="unit").transform(rows.select("label", array_to_vector(filled).alias("filled")))
    means = unit.groupBy("label").agg(Summarizer.mean(F.col("unit")).alias("mean"), F.count("*").alias("n")).where("n > 1") \
        .select("label", vector_to_array("mean").alias("centre"), "n")
    common = F.aggregate("centre", F.lit(0.0), lambda total, x: total + x * x)  # the mean cosine of two vectors
    cosine = F.greatest((least - common) / F.greatest(1 - common, F.lit(1e-9)), F.lit(0.25))
    halvings = F.log2(F.greatest(F.col("n") / window, F.lit(1.0)))  # bits after which a window covers the rest
    meet = F.pow(1 - F.acos(F.least(cosine, F.lit(1.0))) / math.pi, halvings)
    passes = F.ceil(math.log(missed) / F.log(F.greatest(1 - meet, F.lit(missed))))
    return means.select("label", "centre", F.ceil(F.log2(F.greatest(F.col("n") / SORTED_ROWS, F.lit(1.0)))).cast("int").alias("split"),
                        passes.cast("int").alias("passes"))


@cache
def planes(turn: int, width: int) -> np.ndarray:
    return np.random.default_rng(turn).normal(size=(width, BITS))


@F.pandas_udf(LongType())
def sort_key(vector: pd.Series, centre: pd.Series, turn: pd.Series) -> pd.Series:
    """The sides of random planes through the centre that a vector lies on, as bits."""
    out = np.zeros(len(vector), np.int64)
    if len(out):
        width = len(centre.iat[0])
        unit = unit_rows(vector)
        away = np.pad(unit, ((0, 0), (0, width - unit.shape[1]))) - np.stack(centre)
        for t in turn.unique():
            own = np.flatnonzero(turn == t)
            out[own] = (away[own] @ planes(int(t), width) > 0) @ (1 << np.arange(BITS - 1, -1, -1))
    return pd.Series(out)


def window_pairs(rows: DataFrame, least: float, window: int, missed: float) -> DataFrame:
    """a, b: pairs that connect whatever is linked within `window` places of each other in some pass."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            for _, new in batch.groupby(["label", "turn", "part"], sort=False):
                same = before is not None and (before[["label", "turn", "part"]].iloc[-1] == new[["label", "turn", "part"]].iloc[0]).all()
                both = pd.concat([before, new], ignore_index=True) if same else new
                unit, ids, old = unit_rows(both["vector"]), both["vec_id"].to_numpy(), len(both) - len(new)
                near = unit[old:] @ unit.T >= least
                # Each pair once, and no further apart than the window.
                back = np.arange(old, len(both))[:, None] - np.arange(len(both))
                near &= (back > 0) & (back <= window)
                a, b = np.array(spanning(near), int).reshape(-1, 2).T
                yield pd.DataFrame({"a": ids[old + a], "b": ids[b]})
                before = both.iloc[-window:]

    turns = rows.join(label_passes(rows, least, window, missed), "label") \
        .withColumn("turn", F.explode(F.sequence(F.lit(1), "passes")))
    keys = turns.select("label", "turn", "split", "vec_id", "vector", sort_key("vector", "centre", "turn").alias("key")) \
        .withColumn("part", F.expr(f"shiftright(key, {BITS} - split)")).drop("split")
    order = ["label", "turn", "part"]
    return keys.repartition(*order).sortWithinPartitions(*order, "key", "vec_id").mapInPandas(compare, "a long, b long")


def count_links(rows: DataFrame, least: float, block: int) -> DataFrame:
    """vec_id, n: how many rows each row is linked with, itself included, from all pairs of each component.

    Large components are compared block against block. Equal vectors are one
    row with its number of `copies`.
    """
    sizes = rows.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = rows.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = dealt.select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         "own", "vec_id", "vector", "copies")

    def compare(both: pd.DataFrame) -> pd.DataFrame:
        unit, copies, n = unit_rows(both["vector"]), both["copies"].to_numpy(float), np.zeros(len(both))
        one, two = (np.flatnonzero(both["own"] == both[side]) for side in ("low", "high"))
        for at in range(0, len(one), 256):
            own = one[at:at + 256]
            near = unit[own] @ unit[two].T >= least
            n[own] += near @ copies[two]
            if both["low"].iat[0] != both["high"].iat[0]:
                n[two] += copies[own] @ near
        return pd.DataFrame({"vec_id": both["vec_id"], "n": n.astype(int)})

    return pairs.groupBy("component", "low", "high").applyInPandas(compare, "vec_id long, n long") \
        .groupBy("vec_id").agg(F.sum("n").alias("n"))


def near_vectors(vectors: DataFrame, least: float = 0.98, window: int = 1000, missed: float = 1e-4, block: int = 4096) -> DataFrame:
    """Link vectors of the same label whose cosine is at least `least`.

    Needs vec_id, embedding and label; other columns are ignored. Returns for
    each vec_id: n_links, component_id (the smallest vec_id that links reach)
    and kept, which is true for one vector of each component. Vectors with a
    null label, and those that are null, zero or hold null or non-finite
    components, have no links. Of rows with the same vec_id, the one with the
    smallest label and embedding counts.

    Labels of up to `window` different vectors are compared in full. In larger ones
    a link is missed with a chance of about `missed`, or more often where a part of
    the label is much denser than the rest; what is found is always a link.
    """
    prepare(vectors.sparkSession)
    rows = vectors.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")) \
        .select("vec_id", "row.label", F.col("row.embedding").alias("vector"))
    fit = rows.where(usable("vector") & F.col("label").isNotNull())
    # Equal vectors are compared once.
    single = stored(fit.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    groups = connected_components(window_pairs(single, least, window, missed)).withColumnRenamed("node", "vec_id")
    grouped = single.join(groups, "vec_id", "left").withColumn("component", F.coalesce("component", "vec_id"))
    linked = grouped.join(groups.select("component").distinct(), "component", "left_semi")
    found = grouped.join(count_links(linked, least, block), "vec_id", "left").select(
        "label", "vector", "component", (F.coalesce("n", "copies") - 1).alias("n_links"))
    return rows.join(found, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"))


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return near_vectors(read(spark, base_dir, "embeddings"))
