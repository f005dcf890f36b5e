"""Session helpers: time zone, the shared work folder, and lineage cuts.

Everything the library writes on its own account (job outputs when the
caller gives no path, model registries, metric tables, stream checkpoints,
lineage cuts) goes below the cluster's shared checkpoint folder,
``spark.checkpoint.dir``. That folder is read from the session; only when a
session has none (a laptop or a unit test) is a private one created.
"""

from __future__ import annotations

import atexit
import hashlib
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Make the session read and print timestamps in UTC.

    Every calendar column in the library is computed from epoch seconds and
    does not depend on the session zone; this only fixes how timestamps are
    shown and how zone-less text is read by Spark's own parsers.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and library-owned tables.

    Executors on other machines cannot see a local folder, so a cluster
    session must name a shared one; only a local master gets a private one.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(_CHECKPOINT_CONF, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_CONF} to a folder that the driver and all executors share")
    private = tempfile.mkdtemp(prefix="txguard-")
    sc.setCheckpointDir(private)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable path below the shared folder, e.g. for a job's output table."""
    return "/".join([shared_dir(spark), "txguard", *parts])


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A stable path for an output computed from the tables of ``data_dir``."""
    return work_path(spark, *parts, hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared folder (one per call)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


#: Stored stages of this process: the folder, and what deletes it.
_stages: dict[str, Callable[[], object]] = {}


def _remover(spark: SparkSession, path: str) -> Callable[[], object]:
    """A call that deletes ``path``, also once the session has stopped."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return lambda: folder.getFileSystem(conf).delete(folder, True)


def drop_stage(df: DataFrame) -> None:
    """Delete the stored stage behind a DataFrame of ``materialize``, once
    nothing reads it any more. Other DataFrames are left alone."""
    remove = _stages.pop(getattr(df, "_stage_path", ""), None)
    if remove:
        remove()


@atexit.register
def _drop_all_stages() -> None:
    while _stages:
        _stages.popitem()[1]()


def materialize(df: DataFrame, name: str = "stage", compression: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Cuts the lineage where a result is read several times (model fitting,
    size checks, metrics over one scored table): a lost executor re-reads
    the table instead of recomputing the shuffles behind it. The result is
    computed once, stored columnar and compressed, and later reads get
    column pruning, filter pushdown and exact size statistics. The table is
    deleted by ``drop_stage`` or when the Python process ends. Without a
    ``compression`` the session's one is used.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "stages", name)
    _stages[path] = _remover(spark, path)
    df.write.parquet(path, compression=compression)
    stored = spark.read.schema(df.schema).parquet(path)
    stored._stage_path = path
    return stored
