"""Session construction and the shared working folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile
from types import ModuleType

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, ANSI arithmetic, adaptive
# execution (runtime broadcast choice, partition coalescing, skew splitting).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "kirana",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect.

    On a cluster leave ``master`` unset so spark-submit decides; tests pass
    ``local[*]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables, shared by all executors.

    Read from ``spark.checkpoint.dir``. Where that is unset, a session running
    in one process (``local[...]``) gets a fresh temporary folder; on a cluster
    a temporary folder would exist on one machine only, so the setting is
    required there and its absence is an error.
    """
    context = spark.sparkContext
    path = context.getConf().get("spark.checkpoint.dir") or _LOCAL_DIRS.get(context.applicationId)
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        path = _LOCAL_DIRS[context.applicationId] = tempfile.mkdtemp(prefix="kirana-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package: ModuleType) -> None:
    """Make ``package`` importable in Python workers.

    Functions that run in Python workers are sent by reference to their
    module, and a cluster's executors do not see the driver's source tree;
    the package is zipped once per application and handed to ``addPyFile``,
    which copies it to every executor.
    """
    key = (spark.sparkContext.applicationId, package.__name__)
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(package.__file__))
    base = os.path.dirname(root)
    target = os.path.join(tempfile.mkdtemp(prefix="kirana-"), package.__name__ + ".zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, dirs, files in os.walk(root):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, base))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
