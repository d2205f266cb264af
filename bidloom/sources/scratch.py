"""Scratch tables for intermediate results, kept on shared storage so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from bidloom.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Python exception types raised by a failed Spark action.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

_PREFIX = "bidloom-"
_UNREADABLE_SCRATCH_FILE = re.compile(
    rf"FAILED_READ_FILE.*/{_PREFIX}[\w-]+-[0-9a-f]{{32}}/rows/"
)

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_scratch_folder_by_df: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


class ScratchError(OSError):
    """Raised when a failure is caused by shared storage or the cluster rather than the input data."""


def is_scratch_error(error: Exception) -> bool:
    """Return whether the error came from writing a scratch table or reading one of its files back."""
    return isinstance(error, ScratchError) or bool(
        _UNREADABLE_SCRATCH_FILE.search(str(error))
    )


def is_computable(rows: DataFrame) -> bool:
    """Return whether a no-op write of ``rows`` succeeds, to distinguish input errors from sink errors."""
    try:
        rows.write.format("noop").mode("append").save()
    except SPARK_ERRORS:
        return False
    return True


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder accessible to all executors and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is none. The library
    only ever deletes these folders and the staged data of conflicting commits.
    """
    folder = (
        Folder(spark, get_shared_root(spark)) / f"{_PREFIX}{purpose}-{uuid.uuid4().hex}"
    )
    try:
        folder.create()
    except (OSError, *SPARK_ERRORS) as error:
        raise ScratchError(f"cannot make the scratch folder {folder.path}") from error
    file_system, path = folder.in_hadoop()
    if scope := _current_scope.get():
        scope.callback(file_system.delete, path, True)
    else:
        file_system.deleteOnExit(path)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in long-running applications."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialise(
    rows: DataFrame,
    purpose: str,
    read_by: SparkSession | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``read_by`` session if given.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, it allows column pruning in each
    downstream branch and gives the planner accurate size statistics for choosing join strategies.
    """
    spark = read_by or rows.sparkSession
    folder = Folder(spark, create_scratch_folder(spark, purpose))
    try:
        rows.write.parquet((folder / "rows").path, partitionBy=partition_by)
    except SPARK_ERRORS as error:
        # If the query succeeds without the write, the failure came from storage or the cluster.
        if is_computable(rows):
            raise ScratchError(
                f"cannot write the scratch table {folder.path}"
            ) from error
        raise
    table = spark.read.schema(rows.schema).parquet((folder / "rows").path)
    _scratch_folder_by_df[table] = folder
    return table


def drop_scratch_table(table: DataFrame) -> None:
    """Delete a table returned by ``materialise``, such as the output of a previous iteration."""
    file_system, path = _scratch_folder_by_df.pop(table).in_hadoop()
    file_system.delete(path, True)


def get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
