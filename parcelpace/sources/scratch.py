"""Scratch tables in the cluster's shared checkpoint directory.

Reused intermediate results and the output of each loop iteration are materialized here as Parquet.
Unlike a cache, a materialized table survives executor loss, supports column pruning, and gives
the optimizer the accurate size statistics it needs to choose broadcast joins.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from parcelpace.errors import ParcelpaceError
from parcelpace.session import is_local
from parcelpace.sources.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_dirs: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise ParcelpaceError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelpace-"))
    return sc.getCheckpointDir()


def get_application_dir(spark: SparkSession) -> str:
    """Return the application's scratch directory, created on first use and deleted on exit."""
    with _lock:
        root = get_checkpoint_root(spark)
        key = (spark.sparkContext.applicationId, root)
        if key not in _application_dirs:
            app_dir = Location(spark, root) / f"parcelpace-{uuid.uuid4().hex}"
            app_dir.create_until_exit()
            _application_dirs[key] = app_dir.path
        return _application_dirs[key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch directory."""
    return f"{get_application_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that scans it."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[Location]:
    """Yield a new scratch subdirectory and delete it when the block exits."""
    scratch_dir = Location(spark, new_scratch_path(spark, label))
    with scratch_dir.created_for_a_while():
        yield scratch_dir


@contextmanager
def materialized(rows: DataFrame, label: str, **options: str) -> Iterator[DataFrame]:
    """Materialize a large intermediate result and delete it when the block exits."""
    with scratch_folder(rows.sparkSession, label) as scratch_dir:
        yield _write_and_read_back(rows, str(scratch_dir / "rows"), **options)


@contextmanager
def successive_tables(label: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes loop iterations, each of which may read the previous one.

    Each table is deleted once the next is written, and the last one when the block exits, so at
    most two exist at a time.
    """
    with ExitStack() as stack:

        def materialize_iteration(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(materialized(rows, label))

        yield materialize_iteration


def _write_and_read_back(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
