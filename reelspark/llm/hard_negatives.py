"""Hard negatives: vectors of other labels that score nearly as high with an anchor as vectors of its own.

Every vector keeps its angles to a few reference directions. From the angles of
two vectors to the same direction follows an interval for the angle between
them, and with their lengths one for their inner product. The integer products
themselves are only computed where that interval meets the scores in demand,
first for the large groups around a reference direction, then for windows of
vectors at like angles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.llm.common import read, stored

#: What rounding can move an angle, in radians: stored as 32-bit floats, and from cosines close to 1.
SLACK = 2e-6
#: Vectors of one task, vectors that share their bounds, anchors of one task, and demands compared at once.
BLOCK, WINDOW, ANCHORS, AT_ONCE = 16_384, 1_024, 16_384, 256
#: Any score.
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def padded(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def angles_to(rows: np.ndarray, lengths: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The angle of each row to each reference, which has length 1; a right angle for zero vectors."""
    cosines = rows @ references.T / np.maximum(lengths, 1)[:, None]
    return np.arccos(np.clip(cosines, -1, 1))


def score_bounds(angles: np.ndarray, lengths: np.ndarray, low: np.ndarray, high: np.ndarray,
                 short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Between which values all inner products of each vector with each group lie.

    A group is known by the lowest and highest angle of its members to each
    reference and by its shortest and longest member.
    """
    least, most = np.zeros((len(angles), len(low))), np.full((len(angles), len(low)), np.pi)
    for own, lowest, highest in zip(angles.T[:, :, None], low.T, high.T):
        np.maximum(least, np.maximum(own - highest, lowest - own), out=least)
        np.minimum(most, np.minimum(own + highest, 2 * np.pi - own - lowest), out=most)
    top, bottom = np.cos(np.maximum(least - SLACK, 0)), np.cos(np.minimum(most + SLACK, np.pi))
    upper = lengths[:, None] * top * np.where(top > 0, long, short)
    lower = lengths[:, None] * bottom * np.where(bottom > 0, short, long)
    room = 1 + 1e-9 * lengths[:, None] * long
    return np.floor(lower - room), np.ceil(upper + room)


def first_of_each(demand: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """The places of each demand's `most` highest scores, ties by the smaller id."""
    order = np.lexsort((ids, -score, demand))
    start = np.searchsorted(demand[order], demand[order])
    return order[np.arange(len(order)) - start < most]


class Vectors:
    """All vectors as integers with their angles, grouped around the nearest of the reference directions."""

    def __init__(self, vectors: DataFrame, scale: int, references: int):
        vector = F.col("embedding").cast("array<double>")
        fit = vectors.select("vec_id", F.col("label").cast("long").alias("label"), vector.alias("vector")) \
            .where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL") \
            .where(~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
        # So that every inner product is less than 2^62.
        most = F.lit(2.0**31) / F.sqrt(F.greatest(F.size("vector"), F.lit(1)))
        whole = F.transform("vector", lambda x: F.greatest(-F.floor(most), F.least(F.floor(most), F.floor(x * scale))))
        single = fit.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
        rows = stored(single.withColumn("vector", whole), "integers")
        sample = rows.where(F.exists("vector", lambda x: x != 0)).orderBy(F.xxhash64("vec_id"), "vec_id").limit(references).toPandas()
        self.width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
        found = padded(sample["vector"], self.width) if len(sample) else np.eye(1, self.width)
        directions = found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1)
        width = self.width

        @F.pandas_udf("length double, angles array<float>, cell int")
        def place(vectors: pd.Series) -> pd.DataFrame:
            own = padded(vectors, width)
            lengths = np.linalg.norm(own, axis=1)
            angles = angles_to(own, lengths, directions)
            return pd.DataFrame({"length": lengths, "angles": list(angles.astype(np.float32)), "cell": angles.argmin(1)})

        self.rows = stored(rows.withColumn("at", place("vector")).select("vec_id", "label", "vector", "at.*"), "angles")
        ends = [f(F.col("angles")[k]).alias(f"{name}{k}") for name, f in (("low", F.min), ("high", F.max)) for k in range(len(directions))]
        cells = self.rows.groupBy("cell").agg(F.count("*").alias("n"), F.min("length").alias("short"), F.max("length").alias("long"), *ends) \
            .orderBy("cell").toPandas()  # a row for each reference direction at most
        self.cells = cells["cell"].to_numpy()
        self.limits = [cells.filter(regex=name + r"\d").to_numpy(float) for name in ("low", "high")] + [cells[c].to_numpy() for c in ("short", "long")]
        blocks = dict(zip(self.cells.tolist(), (-(-cells["n"] // BLOCK)).tolist()))
        self.blocks = F.element_at(F.array(*[F.lit(int(blocks.get(k, 1))) for k in range(len(directions))]), F.col("cell") + 1)

    def search(self, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
        """For each demand, the `most` highest scoring vectors of the anchor's label, or of other labels.

        anchors has the columns of rows, and for each demand its number in
        `demand` and the lowest and highest score allowed in `low` and `high`.
        Returns anchor_id, demand, vec_id, score.
        """
        def best(found: DataFrame) -> DataFrame:
            order = Window.partitionBy("anchor_id", "demand").orderBy(F.desc("score"), "vec_id")
            return found.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most).drop("_rank")

        # What an anchor finds in its own cell tells which other cells can hold something better.
        near = stored(best(self.compared(anchors.withColumn("to", F.array("cell")), same_label, most)), "near")
        floors = near.groupBy("anchor_id", "demand").agg(F.count("*").alias("n"), F.min("score").alias("floor")).where(F.col("n") == most) \
            .groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("demand", "floor"))).alias("floors"))
        raised = F.zip_with("demand", "low", lambda d, low: F.greatest(low, F.coalesce(F.col("floors")[d], low)))
        cells, limits = self.cells, self.limits

        @F.pandas_udf("array<int>")
        def others(angles: pd.Series, length: pd.Series, cell: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
            lower, upper = score_bounds(np.array(angles.tolist(), float), length.to_numpy(), *limits)
            meets = (upper >= low.map(min).to_numpy()[:, None]) & (lower <= high.map(max).to_numpy()[:, None])
            return pd.Series([cells[own & (cells != home)] for own, home in zip(meets, cell)])

        rest = anchors.join(floors, F.col("vec_id") == F.col("anchor_id"), "left").drop("anchor_id").withColumn("low", raised) \
            .withColumn("to", others("angles", "length", "cell", "low", "high"))
        return best(near.unionByName(self.compared(rest, same_label, most)))

    def compared(self, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
        """The best of each block of the cells that the anchors want to see (`to`)."""
        parts, keys = -(-anchors.count() // ANCHORS) or 1, ["cell", "block", "part"]
        asked = anchors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn("cell", F.explode("to")) \
            .withColumn("block", F.explode(F.sequence(F.lit(0), self.blocks - 1))) \
            .select(*keys, *self.rows.drop("cell").columns, "demand", "low", "high")
        asked = asked.toDF(*asked.columns)  # columns of its own, as both sides come from the same table
        rows = self.rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), self.blocks).cast("int")) \
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        width = self.width

        def compare(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
            found = block_search(asked, rows, width, same_label, most) if len(asked) and len(rows) else []
            return pd.DataFrame(dict(zip(["anchor_id", "demand", "vec_id", "score"], found or [[]] * 4)))

        return asked.groupBy(*keys).cogroup(rows.groupBy(*keys)) \
            .applyInPandas(compare, "anchor_id long, demand long, vec_id long, score long")


def block_search(asked: pd.DataFrame, rows: pd.DataFrame, width: int, same_label: bool, most: int) -> list[np.ndarray]:
    """anchor_id, demand, vec_id and score of each demand's best rows."""
    rows = rows.iloc[np.argsort(np.array(rows["angles"].tolist())[:, rows["cell"].iat[0]], kind="stable")]
    vectors, ids, labels = padded(rows["vector"], width), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    starts = np.arange(0, len(rows), WINDOW)
    angles, lengths = np.array(rows["angles"].tolist(), float), rows["length"].to_numpy()
    limits = [f.reduceat(x, starts) for x, f in ((angles, np.minimum), (angles, np.maximum), (lengths, np.minimum), (lengths, np.maximum))]
    # One line for each demand of each anchor.
    anchor = np.repeat(np.arange(len(asked)), asked["demand"].map(len))
    demand, low, high = (np.concatenate(asked[c].tolist()) for c in ("demand", "low", "high"))
    anchors, anchor_ids, anchor_labels = padded(asked["vector"], width), asked["vec_id"].to_numpy(), asked["label"].to_numpy()
    anchor_angles, anchor_lengths = np.array(asked["angles"].tolist(), float), asked["length"].to_numpy()
    if anchor_lengths.max() * lengths.max() >= 1 << 53:  # sums of doubles would be rounded
        vectors, anchors = vectors.astype(np.int64), anchors.astype(np.int64)
    out = []
    for at in range(0, len(anchor), AT_ONCE):
        lines = slice(at, at + AT_ONCE)
        own, floor, ceiling = anchor[lines], low[lines].copy(), high[lines]
        first = own[0]
        some = slice(first, own[-1] + 1)
        lower, upper = score_bounds(anchor_angles[some], anchor_lengths[some], *limits)
        best = [np.empty(0, np.int64)] * 3  # line, row, score
        for k, start in enumerate(starts):
            wanted = np.flatnonzero((upper[own - first, k] >= floor) & (lower[own - first, k] <= ceiling))
            if not len(wanted):
                continue
            here = slice(start, start + WINDOW)
            which, line = np.unique(own[wanted], return_inverse=True)
            scores = (anchors[which] @ vectors[here].T).astype(np.int64)
            fits = (anchor_labels[which][:, None] == labels[here]) == same_label
            fits &= anchor_ids[which][:, None] != ids[here]
            scores, fits = scores[line], fits[line]
            line, row = np.nonzero(fits & (scores >= floor[wanted][:, None]) & (scores <= ceiling[wanted][:, None]))
            best = [np.concatenate(x) for x in zip(best, (wanted[line], row + start, scores[line, row]))]
            best = [x[first_of_each(best[0], best[2], ids[best[1]], most)] for x in best]
            full = np.flatnonzero(np.bincount(best[0], minlength=len(own)) == most)
            last = np.searchsorted(best[0], full, side="right") - 1
            floor[full] = np.maximum(floor[full], best[2][last])
        out.append((anchor_ids[own[best[0]]], demand[lines][best[0]], ids[best[1]], best[2]))
    return [np.concatenate(x) for x in zip(*out)]


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   scale: int = 256, references: int = 16) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score `low` to `high` percent as high.

    Needs vec_id, label and embedding; `anchors` is a condition on vec_id. A
    component x counts as floor(x * scale), a score is the inner product of these
    integers. An anchor's positives are the `positives` other rows of its label
    that score highest; ties go to the smaller vec_id. Returns anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null vec_id, label, vector or component, or one that isn't finite,
    take no part. Shorter vectors are filled up with zeros. Of rows with the same
    vec_id, the one with the smallest label and vector counts. Components are cut
    off where scores would pass 62 bits.

    Where angles tell nothing, as among random directions, the work is that of
    comparing all anchors with all rows, in blocks.
    """
    table = Vectors(vectors, scale, references)
    asked = table.rows.where(anchors)
    one = [F.array(F.lit(n).cast("long")).alias(c) for c, n in (("demand", 0), ("low", LOWEST), ("high", HIGHEST))]
    best = stored(table.search(asked.select("*", *one), True, positives).drop("demand"), "positives")
    exact = "cast({0}(cast(score as decimal(38, 0)) * {1} / 100) as long)"
    demands = best.select("anchor_id", F.struct(F.col("vec_id").alias("demand"), F.expr(exact.format("ceil", low)).alias("low"),
                                                F.expr(exact.format("floor", high)).alias("high")).alias("d")) \
        .where("d.low <= d.high").groupBy("anchor_id").agg(F.sort_array(F.collect_list("d")).alias("d"))  # `positives` at most
    asked = asked.join(demands, F.col("vec_id") == F.col("anchor_id")).select(table.rows.columns + ["d.demand", "d.low", "d.high"])
    found = table.search(asked, False, negatives)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.select("anchor_id", F.col("demand").alias("positive_id"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")) \
        .join(best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor_id", "positive_id"]) \
        .select("anchor_id", "positive_id", F.row_number().over(order).alias("rank"), "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh has the next label instead of its own."""
    vectors = read(spark, base_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
