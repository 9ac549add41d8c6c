"""Where jobs keep the files they write: tables, staging areas and stream checkpoints.

Everything goes below the shared folder that the cluster names in
``spark.checkpoint.dir`` so that every executor, and a restarted job, sees the
same files. A caller may pass an explicit folder instead. A machine-local
temporary folder is used only when the session runs in local mode and no
folder is configured.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The session's shared working folder, from ``spark.checkpoint.dir``.

    A checkpoint folder set on the running context (``setCheckpointDir``) is
    used too. Only in local mode with neither, a temporary folder is chosen and
    set as the context's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakehold-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a folder that all executors share"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused, never shared between runs."""
    return f"{shared_root(spark)}/lakehold-runs/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query that ends inside the block, then restore the setting.

    Otherwise they stay until the driver next collects garbage, so a run of many commits keeps those
    of most of them on disk at once.
    """
    previous = spark.conf.get(_CLEANUP_CONF, None)
    spark.conf.set(_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_CLEANUP_CONF)
        else:
            spark.conf.set(_CLEANUP_CONF, previous)
