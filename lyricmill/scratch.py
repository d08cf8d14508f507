"""Intermediate tables, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import threading
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from lyricmill.locations import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside this run's subfolder of the shared folder.

    The subfolder is deleted on process exit.
    """
    shared_dir = get_shared_folder(spark)
    with _lock:
        if shared_dir not in _run_folders:
            path = f"{shared_dir.rstrip('/')}/lyricmill-{uuid.uuid4().hex}"
            atexit.register(_try_remove_folder, OwnedFolder(spark, path))
            _run_folders[shared_dir] = path
    return f"{_run_folders[shared_dir]}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Unlike a cache or an RDD checkpoint, a Parquet table allows column pruning downstream
    and gives the optimizer accurate size statistics.
    """
    return _stored(rows, new_scratch_path(rows.sparkSession, label))


class ScratchSpace(contextlib.AbstractContextManager):
    """Manages one step's intermediate tables, which are deleted together once superseded."""

    def __init__(self, spark: SparkSession, label: str):
        self._path = new_scratch_path(spark, label)
        self._folder = OwnedFolder(spark, self._path)

    def path(self) -> str:
        """Return a unique path that is valid until `release` is called."""
        return f"{self._path}/{uuid.uuid4().hex[:12]}"

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Like the module-level `materialize`, but the table is deleted on `release`."""
        return _stored(rows, self.path())

    def release(self) -> None:
        """Delete the intermediate tables."""
        _try_remove_folder(self._folder)

    def __exit__(self, *_) -> None:
        self.release()


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _try_remove_folder(folder: OwnedFolder) -> None:
    with contextlib.suppress(Py4JError, OSError):
        folder.remove()
