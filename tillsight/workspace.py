"""Where jobs keep what they write between steps: the cluster's shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written results: the cluster's ``spark.checkpoint.dir``.

    DataFrames can be checkpointed after this call.

    Only a local session without that setting gets a private folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tillsight-")
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for streaming state and results")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers (once per application).

    Steps that run Python on executors refer to functions of this package; the package is zipped into the work
    folder and added with ``addPyFile``, as job code is shipped to a cluster.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import shutil

    package = os.path.dirname(os.path.abspath(__file__))
    # The archive is built on the driver and Spark itself serves it to the executors.
    staging = tempfile.mkdtemp(prefix="tillsight-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "tillsight"), "zip", os.path.dirname(package), "tillsight")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the work folder for one run of job ``name``."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
