"""Scratch storage that survives executor loss.

All data is stored under the shared folder set by ``spark.checkpoint.dir``. The setting is optional
only in local mode, which falls back to a temporary folder that is deleted on exit.
"""

import atexit
import posixpath
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_init_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder on shared storage, initializing it if needed."""
    sc = spark.sparkContext
    with _init_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            sc.setCheckpointDir(configured_dir or _temporary_folder(sc.master))
        return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint so it can be reused without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def disposable_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch folder within the context and delete it on exit.

    DataFrames created in the context may read from that folder, so save or display results before
    exiting.
    """
    previous_dir = get_shared_folder(spark)
    scratch_dir = new_scratch_folder(spark, "run")
    spark.sparkContext.setCheckpointDir(scratch_dir)
    try:
        yield
    finally:
        # Spark appends its own subfolder to the checkpoint path, so restore the parent path.
        spark.sparkContext.setCheckpointDir(posixpath.dirname(previous_dir))
        file_system, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


def _temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillroll-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
