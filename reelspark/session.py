"""Session construction and shared folders.

Jobs never pick a machine-local folder on their own: intermediate tables,
stream checkpoints and lineage cuts go under ``spark.checkpoint.dir`` as the
cluster names it. Only when the session has none (a laptop or a test run) is a
scratch folder made and registered as the checkpoint folder.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Joins are re-planned on measured sizes: a side under this size is
    # broadcast at runtime, larger sides keep the sort-merge join.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Python workers are reused across tasks; Arrow batches for pandas UDFs.
    "spark.python.worker.reuse": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def get_session(master: str | None = None, app: str = "reelspark",
                shuffle_partitions: int | None = None,
                extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a run on a single machine gets a scratch folder; on a
    cluster, whose machines don't share one, this is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if not root:
        root = tempfile.mkdtemp(prefix="reelspark-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        # DataFrame.checkpoint() needs the context to know the folder too.
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/reelspark/{job}-{uuid.uuid4().hex}"


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` under the session's checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ensure_utc(spark: SparkSession) -> None:
    """Stored times are UTC instants; jobs compute days and cut-offs in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


#: Applications whose workers have this package.
_shared_with: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, so that their tasks can import it."""
    context = spark.sparkContext
    if context.applicationId not in _shared_with:
        _shared_with.add(context.applicationId)
        package = Path(__file__).parent
        target = f"{tempfile.mkdtemp(prefix='reelspark-')}/package"
        context.addPyFile(shutil.make_archive(target, "zip", package.parent, package.name))
