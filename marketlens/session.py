"""Session helpers: checkpoint folder lookup and lineage cuts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Removes an execution's shuffle files when it ends, not when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders written by ``intermediate``, by the frame that reads them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
#: For each session in which threads write with ``FREE_SHUFFLES``: how many, and the session's own setting.
_writers: WeakKeyDictionary[SparkSession, tuple[int, str]] = WeakKeyDictionary()
_lock = Lock()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    The folder comes from ``spark.checkpoint.dir`` (or a directory already
    set on the SparkContext). It must be a path every executor can reach;
    the library never invents one.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir to a shared folder "
        "before running jobs that cut lineage"
    )


def shared_root(spark: SparkSession) -> str:
    """The configured shared folder itself (``spark.checkpoint.dir``), stable across
    applications, for artefacts later jobs reuse (saved models, written tables).
    Falls back to the SparkContext's checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return (configured or checkpoint_dir(spark)).rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used where a plan must not be recomputed (range bounds drawn from a
    sample, iterative loops whose plans grow with each step).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Set ``FREE_SHUFFLES`` while any thread writes a stage; the last one puts the session's own setting back."""
    with _lock:
        n, own = _writers.get(spark) or (0, spark.conf.get(FREE_SHUFFLES, "false"))
        _writers[spark] = n + 1, own
        spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        with _lock:
            n, own = _writers.pop(spark)
            if n > 1:
                _writers[spark] = n - 1, own
            else:
                spark.conf.set(FREE_SHUFFLES, own)


def _write_stage(df: DataFrame, label: str) -> str:
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/marketlens-stages/{label}-{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return path


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Unlike ``checkpoint()``, the result carries no memory of the plan that
    produced it (statistics or constraints), so loops that feed each
    step's output into the next keep a constant-size plan.
    """
    return df.sparkSession.read.parquet(_write_stage(df, label))


def intermediate(df: DataFrame, label: str = "stage") -> DataFrame:
    """Like ``materialize``, for large steps on the way to a result: the shuffle files of the write go at once, and ``discard`` deletes the output."""
    spark = df.sparkSession
    with _shuffles_freed(spark):
        path = _write_stage(df, label)
    out = spark.read.parquet(path)
    _folders[out] = path
    return out


def discard(*stages: DataFrame) -> None:
    """Delete the files of frames that ``intermediate`` returned, once nothing will read them again. Other frames are left alone."""
    for stage in stages:
        path = _folders.pop(stage, None)
        if path:
            context = stage.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
