"""Working space that outlives any executor: the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pingtally.sinks.files import Folder, OwnedFolder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = _create_local_temp_folder()
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty subfolder of the shared folder that is deleted on application exit."""
    return _create_owned_folder(spark).path


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so a plan can reuse them without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in a scratch folder.

    Compared with ``checkpointed``, the data is smaller, has size statistics and supports column
    pruning.
    """
    return _written(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``stored`` whose tables are deleted when the block exits."""
    folder = _create_owned_folder(spark)
    try:
        yield lambda rows: _written(rows, folder.path)
    finally:
        folder.remove()


def _create_local_temp_folder() -> str:
    """Create a local temporary folder that is deleted on process exit."""
    temp_folder = tempfile.mkdtemp(prefix="pingtally-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    return temp_folder


def _create_owned_folder(spark: SparkSession) -> OwnedFolder:
    folder = Folder(spark, get_shared_folder(spark)).make(
        f"pingtally-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    return folder


def _written(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
