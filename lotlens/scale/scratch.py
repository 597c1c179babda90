"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A staged table is computed once however many steps read it, outlives lost executors, and tells the
planner its true size. Staged tables are removed when the process ends.
"""

import atexit
import contextlib
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from lotlens.filesystem import OwnedDirectory

# Some staged rows hold many pages of text. Small row groups keep read batches small too.
_ROW_GROUP_BYTES = 16 << 20

_staging_folders: dict[str, OwnedDirectory] = {}
_scoped_folder: ContextVar[OwnedDirectory | None] = ContextVar(
    "scoped_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _local_folder()


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique output path for a job that has none configured. It is deleted when the process exits."""
    return f"{_staging_folder(spark).path}/output-{uuid.uuid4().hex}"


def stage(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to the shared directory and read it back in ``read_session`` (by default, its own session)."""
    return _write_and_read_back(
        df, new_table_path(df.sparkSession), read_session or df.sparkSession
    )


def stage_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of a large ``step``, then clean up its intermediate tables and shuffle files."""
    path = new_table_path(spark)
    with temporary_staging(spark):
        result = _write_and_read_back(step(), path, spark)
    # Spark deletes shuffle files once their plans are garbage-collected, which can take 30 minutes unless forced.
    # Its listeners keep a reference to the latest plan, so run a trivial query first.
    result.select().isEmpty()
    spark._jvm.System.gc()
    return result


@contextlib.contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged inside the block when it exits, as long-running streams require."""
    folder = OwnedDirectory(spark, f"{_staging_folder(spark).path}/{uuid.uuid4().hex}")
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def new_table_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table, which is cleaned up along with the staged tables."""
    return f"{(_scoped_folder.get() or _staging_folder(spark)).path}/{uuid.uuid4().hex}"


def _write_and_read_back(
    df: DataFrame, path: str, read_session: SparkSession
) -> DataFrame:
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return read_session.read.schema(df.schema).parquet(path)


@functools.cache
def _local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="lotlens-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def _staging_folder(spark: SparkSession) -> OwnedDirectory:
    parent = shared_folder(spark)
    if parent not in _staging_folders:
        folder = OwnedDirectory(spark, f"{parent}/lotlens-{uuid.uuid4().hex}")
        atexit.register(_remove_if_reachable, folder)
        _staging_folders[parent] = folder
    return _staging_folders[parent]


def _remove_if_reachable(folder: OwnedDirectory) -> None:
    with contextlib.suppress(Py4JError, OSError):
        folder.remove()
