"""Where jobs keep what they write: tables, models, stream checkpoints.

Everything goes under the folder the cluster names in ``spark.checkpoint.dir``, which
must be visible to the driver and every executor.  A local session without that
setting (a notebook, a test) gets a private temporary folder; a cluster session
without it is refused, because a machine-local folder would lose data when an
executor goes away.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_LOCK = threading.Lock()
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "paysentry needs spark.checkpoint.dir set to a folder shared by all executors"
        )
    with _LOCK:
        app = sc.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="paysentry-")
        return _LOCAL_ROOTS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write into the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def nothing_there(error: AnalysisException) -> bool:
    """Whether a read failed because its path does not exist (yet)."""
    return error.getCondition() == "PATH_NOT_FOUND"


def dataset_tag(data_dir: str) -> str:
    """A short, stable folder name for one input data folder."""
    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(norm.rstrip("/")) or "data"
    return f"{base}-{digest}"


def job_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for one job's outputs over one input data folder."""
    return "/".join([shared_root(spark), "paysentry", dataset_tag(data_dir), *parts])


def application_id(spark: SparkSession) -> str:
    """Identifier of the running application (from the session's settings)."""
    return spark.conf.get("spark.app.id", None) or "app"


def parallelism(spark: SparkSession, default: int = 8) -> int:
    """Task slots to size partitions by: ``spark.default.parallelism`` when set, else the
    context's default parallelism, else ``default``."""
    value = spark.conf.get("spark.default.parallelism", None)
    if value:
        return int(value)
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return default
