"""Intermediate tables stored in the cluster's shared checkpoint directory.

Each application creates its own subdirectory under ``spark.checkpoint.dir``. Results are read from it lazily, so
it is retained until the application exits. Jobs that write their results elsewhere use ``scratch_scope`` to clean
up intermediate data earlier.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clickloom.folders import join_path, resolve_hadoop_path

_RUN_ID = uuid.uuid4().hex[:12]
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    file_system, hadoop_path = resolve_hadoop_path(
        spark, Path(tempfile.mkdtemp(prefix="clickloom-")).as_uri()
    )
    file_system.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(hadoop_path.toString())
    return sc.getCheckpointDir()


def get_application_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory, creating it if needed. It is deleted on exit."""
    app_dir = join_path(
        _get_checkpoint_dir(spark),
        f"clickloom-{spark.sparkContext.applicationId}-{_RUN_ID}",
    )
    file_system, hadoop_path = resolve_hadoop_path(spark, app_dir)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
    return app_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory and register it with the active scope, if any."""
    path = join_path(get_application_dir(spark), f"{label}-{uuid.uuid4().hex}")
    if (scoped_paths := _scoped_folders.get()) is not None:
        scoped_paths.append(path)
    return path


def _delete_dir(spark: SparkSession, own_folder: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, own_folder)
    file_system.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the paths allocated by ``new_scratch_path`` within the block."""
    scoped_paths: list[str] = []
    token = _scoped_folders.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scoped_paths:
            _delete_dir(spark, path)


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and return a DataFrame that reads them back.

    This truncates lineage in a way that survives executor loss. It also gives Spark accurate size statistics, so
    a downstream join broadcasts the table only if it is small and can split skewed keys otherwise.
    """
    return _store(rows, new_scratch_path(rows.sparkSession, label))


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, retaining only the latest iteration."""

    def __init__(self, label: str):
        self._label = label
        self._folder: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous checkpoint, which must not be read again."""
        path = new_scratch_path(rows.sparkSession, self._label)
        checkpointed_df = _store(rows, path)
        if self._folder is not None:
            _delete_dir(rows.sparkSession, self._folder)
        self._folder = path
        return checkpointed_df
