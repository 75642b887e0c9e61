"""Spark session setup and the shared checkpoint folder for intermediate results."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from dimledger.sources.files import Folder

_CHECKPOINT_DIR = "spark.checkpoint.dir"
_OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Streams checkpoint intermediate rows for every micro-batch; let Spark clean up unused ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A merge writes two partitions in one pass; concurrent writers avoid a sort.
    _OPEN_WRITERS: "8",
    # Spark renders the plan as text on every AQE update, and the verbose format is slow to build.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_apps_with_library: set[str] = set()


def build_session(
    app_name: str = "dimledger", conf: dict[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for dimension loads. The library also works with any other session."""
    settings = _SESSION_DEFAULTS | (conf or {})
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent writers, if off, so writing a few partitions needs no sort."""
    original_max_writers = spark.conf.get(_OPEN_WRITERS)
    if int(original_max_writers) > 0:
        yield
        return
    spark.conf.set(_OPEN_WRITERS, _SESSION_DEFAULTS[_OPEN_WRITERS])
    try:
        yield
    finally:
        spark.conf.set(_OPEN_WRITERS, original_max_writers)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: the session's ``spark.checkpoint.dir``.

    A temporary folder stands in only on a local master, where all tasks share one machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {_CHECKPOINT_DIR} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="dimledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_shared_path(spark: SparkSession) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/dimledger/{uuid.uuid4().hex}"


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors so they can import it without having it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # If the package is not a directory, it was imported from an archive Spark already distributes.
    if sc.applicationId in _apps_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    folder = Folder(spark, new_shared_path(spark))
    zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.write_bytes(zip_name, zip_buffer.getvalue())
    sc.addPyFile(f"{folder.uri}/{zip_name}")
    _apps_with_library.add(sc.applicationId)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, so they compute once and survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_measure(
    rows: DataFrame, keep: Column | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows``, optionally filtered by ``keep``, and compute ``metrics`` in one pass.

    Metrics are aggregated over all rows, before the filter. Null metrics are returned as zero.
    """
    observation = Observation()
    rows = rows.observe(
        observation, *[expr.alias(name) for name, expr in metrics.items()]
    )
    materialized_df = materialize(rows if keep is None else rows.where(keep))
    return materialized_df, {
        name: 0 if value is None else value for name, value in observation.get.items()
    }
