"""Scratch storage in the shared folder configured by `spark.checkpoint.dir`."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.files import OwnedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors, defaulting to a warehouse subfolder."""
    configured = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        configured or f"{spark.conf.get('spark.sql.warehouse.dir')}/shoptrail-scratch"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder, deleted when its `scratch_scope` (or the application) exits."""
    return _create_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch folders on exit. Write any dependent output before exiting."""
    folders: list[OwnedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def staged(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize `df` as Parquet in shared storage and read it back.

    This truncates the lineage and survives executor loss. Parquet also gives downstream steps
    column pruning and accurate size statistics for join planning. Pass `spark` to read the result
    in a session other than that of `df`.
    """
    spark = spark or df.sparkSession
    return _write_and_reload(df, spark, create_scratch_folder(spark))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch data."""
    path = create_scratch_folder(spark)
    with scratch_scope():
        return _write_and_reload(compute(), spark, path)


class IterationCheckpointer:
    """Checkpoints iteration state, deleting each checkpoint once the next one is written."""

    def __init__(self) -> None:
        self._latest: OwnedFolder | None = None

    def staged(self, state: DataFrame) -> DataFrame:
        previous_folder, self._latest = self._latest, _create_folder(state.sparkSession)
        checkpointed_df = _write_and_reload(
            state, state.sparkSession, self._latest.path
        )
        if previous_folder:
            previous_folder.remove()
        return checkpointed_df


def _create_folder(spark: SparkSession) -> OwnedFolder:
    folder = OwnedFolder(spark, get_shared_folder(spark), "shoptrail-")
    scope_folders = _scope.get()
    if scope_folders is None:
        folder.remove_at_exit()
    else:
        scope_folders.append(folder)
    return folder


def _write_and_reload(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
