"""Scratch space on shared storage, and helpers for checkpointing, caching and running concurrent actions."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickwarden.sinks.folder import Folder

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_temp_folder()


@functools.cache
def _get_temp_folder() -> str:
    path = tempfile.mkdtemp(prefix="tickwarden-")
    atexit.register(shutil.rmtree, path, ignore_errors=True)
    return path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active `scratch_space`, or under the shared folder if there is none."""
    return f"{_scratch_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store the intermediate results of a `with` block in a new folder, and delete that folder on exit."""
    shared_folder = Folder(spark, get_shared_folder(spark))
    name = f"scratch-{uuid.uuid4().hex[:12]}"
    token = _scratch_folder.set(shared_folder.child(name))
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        shared_folder.discard(name)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This truncates lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints the state of each iteration, retaining only the last two checkpoints."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._folder = Folder(spark, new_scratch_path(spark, prefix))
        self._saved = 0

    def save(self, state_df: DataFrame) -> DataFrame:
        state_df = materialize(state_df, self._folder.child(str(self._saved)))
        if self._saved >= 2:
            self._folder.discard(str(self._saved - 2))
        self._saved += 1
        return state_df

    def save_and_count(
        self, state_df: DataFrame, condition: Column
    ) -> tuple[DataFrame, int]:
        """Checkpoint the state and count the rows matching `condition` in the same pass."""
        observation = Observation()
        state_df = self.save(
            state_df.observe(observation, F.count_if(condition).alias("rows"))
        )
        return state_df, observation.get["rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block. Lost partitions are recomputed from lineage."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
