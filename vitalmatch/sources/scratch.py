"""Materialize intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from vitalmatch.sources.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_locations: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)


def application_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder; a cluster must name one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitalmatch-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/vitalmatch-{sc.applicationId}"


def new_location(spark: SparkSession, name: str) -> str:
    """Return a unique path in shared storage, for output with no caller-specified location."""
    return f"{application_folder(spark)}/{uuid4().hex[:12]}-{name}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it is computed only once.

    This truncates the lineage and gives Spark accurate size statistics. The files are deleted when
    the enclosing :func:`scratch_scope` exits, or otherwise when the application ends. They are
    read with ``spark``, which defaults to the DataFrame's own session.
    """
    spark = spark or rows.sparkSession
    path = new_location(spark, "scratch")
    location = Location(spark, path)
    if (tracked_locations := _scope_locations.get()) is not None:
        tracked_locations.append(location)
    rows.write.parquet(path)
    location.remove_on_exit()
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all files written by :func:`materialize` within the block."""
    tracked_locations: list[Location] = []
    token = _scope_locations.set(tracked_locations)
    try:
        yield
    finally:
        _scope_locations.reset(token)
        for location in tracked_locations:
            location.remove()


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate files it created."""
    outer_context = copy_context()
    with scratch_scope(), short_lived_shuffles(spark):
        return outer_context.run(materialize, build_df())


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each action instead of waiting for garbage collection.

    A multi-step job then needs disk space only for its largest step, not for all steps combined.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
