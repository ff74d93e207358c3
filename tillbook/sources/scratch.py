"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_CONF} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/tillbook-{purpose}-{uuid.uuid4().hex}"
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and truncate its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a Parquet table and read it back.

    This has more fixed overhead than ``checkpoint``, but enables column pruning and predicate pushdown, and gives
    Spark accurate size statistics for choosing broadcast joins.
    """
    return _stage_to_parquet(frame, new_scratch_path(frame.sparkSession, "stage"))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def _stage_to_parquet(frame: DataFrame, location: str) -> DataFrame:
    # Shuffle files are not reused once the result is written, so clean them up without waiting for garbage collection.
    spark = frame.sparkSession
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        frame.write.parquet(location)
    return spark.read.schema(frame.schema).parquet(location)


class Workspace:
    """A temporary directory for one job's intermediate tables, deleted when the ``with`` block exits.

    The job's result must not depend on those tables, so materialize it with the module-level ``stage``.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._location = new_scratch_path(spark, "work")
        self._numbers = count()

    def stage(self, frame: DataFrame) -> DataFrame:
        return _stage_to_parquet(frame, f"{self._location}/{next(self._numbers)}")

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        workspace_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._location)
        workspace_path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(workspace_path, True)


def is_cached(frame: DataFrame) -> bool:
    """Return whether ``frame``, or another DataFrame with the same plan, is cached."""
    return frame.storageLevel != StorageLevel.NONE


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block. Lineage is preserved, so lost partitions are recomputed.

    This suits the batches of a long-running job, which would otherwise each leave files behind. A DataFrame that is
    already cached is reused and not unpersisted, so an enclosing block can share it between several jobs.
    """
    if is_cached(frame):
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
