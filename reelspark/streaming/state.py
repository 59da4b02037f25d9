"""Effectively-once state for streaming jobs, without a table format.

``CounterTable`` keeps additive counters as an append-only log of
per-micro-batch deltas, compacted every few batches into a base snapshot. A
micro-batch whose delta is already committed (a replay after a restart) is
skipped, so replays never double count; a crash mid-write leaves no visible
folder because the writer commits files only at job end.

``UpdateLog`` keeps the rows a stateful aggregation emits in update mode,
one folder per micro-batch; the current value of a key is the one from the
latest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, root: str, prefix: str = "v") -> list[int]:
    """Batch ids whose folder ``<root>/<prefix>=<id>`` holds a _SUCCESS marker."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix + "="):
            jvm = spark.sparkContext._jvm
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


class CounterTable:
    """Additive counters keyed by ``keys``, merged one micro-batch at a time.

    Layout under ``root``: ``delta/b=<batch>`` holds the summed deltas of one
    micro-batch (its cost is the batch, not the state); every
    ``compact_every`` batches the deltas are folded into a new base snapshot
    ``base/v=<batch>``. The current counters are the latest base plus the
    deltas committed after it. A batch whose delta folder is committed is
    never applied again, so replays after a restart do not double count; a
    base is only trusted once written completely (its _SUCCESS marker).
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], values: list[str],
                 keep_zero_rows: bool = False, compact_every: int = 20):
        self.spark, self.root, self.keys, self.values = spark, root.rstrip("/"), keys, values
        self.keep_zero_rows, self.compact_every = keep_zero_rows, compact_every

    def _delta(self, batch_id: int) -> str:
        return f"{self.root}/delta/b={batch_id}"

    def _base(self, version: int) -> str:
        return f"{self.root}/base/v={version}"

    def versions(self) -> list[int]:
        """Committed micro-batches."""
        return committed_versions(self.spark, f"{self.root}/delta", "b")

    def bases(self) -> list[int]:
        return committed_versions(self.spark, f"{self.root}/base", "v")

    def _sum(self, df: DataFrame) -> DataFrame:
        return self._kept(df.groupBy(*self.keys).agg(*[F.sum(v).alias(v) for v in self.values]))

    def _kept(self, sums: DataFrame) -> DataFrame:
        """The rows to store, given one row per key."""
        new = sums.select(*self.keys, *[F.col(v).cast("bigint").alias(v) for v in self.values])
        if self.keep_zero_rows:
            return new
        nz = F.lit(False)
        for v in self.values:
            nz = nz | (F.col(v) != 0)
        return new.filter(nz)

    def merge(self, deltas: DataFrame, batch_id: int, summed: bool = False) -> bool:
        """Record one micro-batch's deltas; False when the batch was already committed.

        ``summed`` says that the deltas have one row per key, so that they need not be grouped again.
        """
        if batch_id in self.versions():
            return False
        stored = self._kept(deltas) if summed else self._sum(deltas)
        stored.write.mode("overwrite").parquet(self._delta(batch_id))
        bases = self.bases()
        last = bases[-1] if bases else None
        pending = [b for b in self.versions() if last is None or b > last]
        if len(pending) >= self.compact_every:
            self.compact(pending[-1])
        return True

    def _state(self, upto: int | None = None) -> DataFrame | None:
        cols = self.keys + self.values
        bases = [v for v in self.bases() if upto is None or v <= upto]
        parts = []
        if bases:
            parts.append(self.spark.read.parquet(self._base(bases[-1])).select(*cols))
        deltas = [b for b in self.versions() if (not bases or b > bases[-1]) and (upto is None or b <= upto)]
        parts += [self.spark.read.parquet(self._delta(b)).select(*cols) for b in deltas]
        if not parts:
            return None
        if len(parts) == 1 and deltas:  # summed when it was written
            return parts[0]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return self._sum(out)

    def compact(self, upto: int) -> None:
        """Fold the base and the deltas up to ``upto`` into base ``v=upto``."""
        state = self._state(upto)
        if state is not None:
            state.write.mode("overwrite").parquet(self._base(upto))

    def write_base(self, counters: DataFrame) -> None:
        """Write the starting counters (version -1) before the stream's first batch."""
        counters.select(*(self.keys + self.values)).write.mode("overwrite").parquet(self._base(-1))

    def current(self, schema_like: DataFrame | None = None) -> DataFrame:
        state = self._state()
        if state is None:
            if schema_like is None:
                raise ValueError(f"no committed counters under {self.root}")
            return schema_like.select(*(self.keys + self.values)).limit(0)
        return state


class UpdateLog:
    """Rows emitted per micro-batch; the latest batch's row wins per key.

    Each micro-batch's rows go to ``batch=<id>``; every ``compact_every``
    batches the latest row per key is written as a snapshot ``snap/v=<id>``,
    so reading the current rows touches one snapshot and the batches after it.
    Append-only logs pass ``compact_every=0`` and read ``all_rows``.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], compact_every: int = 20):
        self.spark, self.root, self.keys, self.compact_every = spark, root.rstrip("/"), keys, compact_every

    def batches(self) -> list[int]:
        return committed_versions(self.spark, self.root, "batch")

    def snapshots(self) -> list[int]:
        return committed_versions(self.spark, f"{self.root}/snap", "v")

    def write(self, rows: DataFrame, batch_id: int) -> bool:
        if batch_id in self.batches():
            return False
        rows.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")
        snaps = self.snapshots()
        pending = [b for b in self.batches() if not snaps or b > snaps[-1]]
        if self.compact_every and len(pending) >= self.compact_every:
            self._latest(pending[-1]).write.mode("overwrite").parquet(f"{self.root}/snap/v={pending[-1]}")
        return True

    def _latest(self, upto: int | None = None) -> DataFrame:
        snaps = [v for v in self.snapshots() if upto is None or v <= upto]
        batches = [b for b in self.batches() if (not snaps or b > snaps[-1]) and (upto is None or b <= upto)]
        parts = []
        if snaps:
            parts.append(self.spark.read.parquet(f"{self.root}/snap/v={snaps[-1]}"))
        parts += [self.spark.read.parquet(f"{self.root}/batch={b}").withColumn("batch", F.lit(b))
                  for b in batches]
        if not parts:
            raise ValueError(f"no committed rows under {self.root}")
        df = parts[0]
        for p in parts[1:]:
            df = df.unionByName(p)
        vals = [c for c in df.columns if c not in self.keys and c != "batch"]
        latest = df.groupBy(*self.keys).agg(F.max_by(F.struct(*vals), "batch").alias("_r"),
                                            F.max("batch").alias("batch"))
        return latest.select(*self.keys, *[F.col(f"_r.{c}").alias(c) for c in vals], "batch")

    def current(self) -> DataFrame:
        return self._latest().drop("batch")

    def all_rows(self) -> DataFrame:
        """Every row written, across all micro-batches (for append-only logs)."""
        return self.spark.read.parquet(f"{self.root}/batch=*")


def run_available_now(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
                      output_mode: str = "append") -> StreamingQuery:
    """Process everything available now in micro-batches, then stop."""
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q
