"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from txnrisk.session import is_local
from txnrisk.sources.storage import TemporaryFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="txnrisk-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path for a job. Data written there is kept after the application exits."""
    return f"{_get_shared_folder(spark)}/txnrisk/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a folder for intermediate results, deleted when the ``scratch_scope`` or the application exits."""
    folder = TemporaryFolder(spark, f"{_get_shared_folder(spark)}/txnrisk")
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables created in the block, so long-running applications do not accumulate them."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a scratch table so that it is computed only once.

    Unlike a cache, the table survives executor loss and truncates the lineage. Reads benefit from
    column pruning, and row counts come from the Parquet footers.
    """
    return write_and_reload(df, f"{create_scratch_folder(df.sparkSession).path}/rows")


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step job to run eagerly and materialize its result. Its first argument must be a DataFrame.

    Shuffle files are cleaned up after each step and scratch tables after the job, so peak disk usage
    is that of the largest step rather than the sum of all steps.
    """

    @wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        result_folder = create_scratch_folder(spark)
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            with scratch_scope():
                return write_and_reload(
                    job(df, *args, **kwargs), f"{result_folder.path}/rows"
                )
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)

    return wrapper
