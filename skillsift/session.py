"""Spark session settings, scratch space and concurrent actions."""

from __future__ import annotations

import functools
import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from skillsift.sources.filesystem import FileSystem

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this, AQE won't split a skewed join partition if doing so adds a shuffle.
SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Defaults for any session that opens an input. Existing values take precedence.
INPUT_SETTINGS = {**SKEW_SETTINGS, "spark.sql.variant.allowDuplicateKeys": "true"}

SESSION_SETTINGS = {
    **INPUT_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has the statistics that let time filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_MAX_CONCURRENT_ACTIONS = 8

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def build_session(
    app_name: str = "skillsift",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings; `settings` override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting that is not already configured on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Must be set unless in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skillsift-"))
    return spark.sparkContext.getCheckpointDir()


@functools.cache
def _application_folder_name(application_id: str, parent: str) -> str:
    return f"{parent.rstrip('/')}/skillsift-{application_id}-{uuid.uuid4().hex[:8]}"


def _application_folder(spark: SparkSession) -> str:
    folder = _application_folder_name(
        spark.sparkContext.applicationId, shared_folder(spark)
    )
    FileSystem(spark, folder).make_temporary_folder(folder)
    return folder


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in the shared folder.

    It is cleaned up when the enclosing `scratch_scope` exits, or otherwise on application exit.
    """
    return f"{_scope_folder.get() or _application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{_application_folder(spark)}/skillsift-{uuid.uuid4().hex}.zip"
    FileSystem(spark, path).create_bytes(path, archive.getvalue())
    spark.sparkContext.addPyFile(FileSystem(spark, path).qualified(path))
    _contexts_with_package.add(spark.sparkContext)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a temporary folder that is deleted on exit."""
    folder = scratch_path(spark, "scope")
    with FileSystem(spark, folder).temporary_folder(folder):
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def run_in_parallel(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently so stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
