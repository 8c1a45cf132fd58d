"""Checkpoints and scratch storage for intermediate results that survive executor loss.

Data is stored in the shared directory set by ``spark.checkpoint.dir``. This setting is
optional only in local mode.
"""

import atexit
import posixpath
import shutil
import tempfile
import threading
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, shared by all executors, setting it if needed."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _shared_folder_lock:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and posixpath.normpath(urlparse(configured_dir).path or "/")
            not in current_dir
        ):
            sc.setCheckpointDir(configured_dir or create_local_temp_folder(sc.master))
    return sc.getCheckpointDir()


def create_local_temp_folder(master: str) -> str:
    """Create a temporary directory that is deleted at process exit. Raise ``RuntimeError`` outside local mode."""
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors of {master} share."
        )
    temp_dir = tempfile.mkdtemp(prefix="areastat-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint.

    This avoids recomputation in plans that read it several times. It also helps when an aggregate is joined back on
    a skewed key: left in the plan, the aggregate would pin the partitioning and prevent skew join optimisation.
    """
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()
