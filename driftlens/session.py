"""Where jobs keep the files they write.

Jobs that persist results (backfills, streaming checkpoints, file round
trips) keep them below the shared folder the cluster names in
``spark.checkpoint.dir``.  A local session without that setting gets a
fresh folder under the system temporary directory, which is only suitable
for single-machine use.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="driftlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str, scope: str | None = None) -> str:
    """A stable folder for the named job's output, below the shared root.

    ``scope`` (typically the input folder) separates the output of the same
    job run over different inputs, so a restart only ever resumes its own
    work.
    """
    folder = f"{shared_root(spark)}/driftlens/{name}"
    if scope is not None:
        folder += "/" + hashlib.sha1(scope.encode()).hexdigest()[:16]
    return folder


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/driftlens/{name}/run-{uuid.uuid4().hex}"
