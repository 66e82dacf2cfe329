"""Helpers for materializing intermediate tables in shared scratch space and running Spark actions concurrently."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from callsieve.sources.files import join_path, literal, resolve_hadoop_path

_RELEASE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def _local_root() -> str:
    root = tempfile.mkdtemp(prefix="callsieve-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return f"file://{root}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new folder name below ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs on one machine may leave that setting unset. It gets a temporary
    folder, which is removed when the process ends.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_root()
    return join_path(root, f"{purpose}-{uuid.uuid4().hex}")


def materialize(frame: DataFrame, **options: str) -> DataFrame:
    """Write ``frame`` to the shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a later join broadcasts the table only if it is small. ``options`` are passed
    to the Parquet writer.
    """
    return _store(frame, new_scratch_path(frame.sparkSession, "table"), **options)


class Scratch:
    """Context manager for intermediate tables that are deleted on exit. Use ``materialize`` for longer-lived ones."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "steps")

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` in this context's scratch directory."""
        return _store(frame, join_path(self._folder, uuid.uuid4().hex))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        file_system, folder = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(folder, True)


def _store(frame: DataFrame, folder: str, **options: str) -> DataFrame:
    spark = frame.sparkSession
    with _shuffle_cleanup(spark):
        frame.write.options(**options).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(folder)
    return spark.read.schema(frame.schema).parquet(literal(folder))


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup. The files are unused after a write and need not wait for GC."""
    was_enabled = spark.conf.get(_RELEASE_SHUFFLE_FILES) == "true"
    if not was_enabled:
        spark.conf.set(_RELEASE_SHUFFLE_FILES, True)
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_RELEASE_SHUFFLE_FILES, False)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in order.

    Waits for all actions to finish, even if one raises.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
