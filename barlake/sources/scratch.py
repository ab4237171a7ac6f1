"""Temporary storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from barlake.sources.filesystem import Location, TemporaryFolder

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory accessible to all executors and return its URI.

    It is deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is no active scope.
    """
    folder = TemporaryFolder(Location(spark, _shared_root(spark)), f"barlake-{purpose}")
    if scope := _active_scope.get():
        scope.callback(folder.remove)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this context's scratch directories on exit, so they don't accumulate in long-running streams."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, lets multiple consumers reuse one
    computation, and gives the optimiser accurate size statistics.
    """
    path = f"{scratch_folder(df.sparkSession, 'rows')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barlake-"))
    return sc.getCheckpointDir()
