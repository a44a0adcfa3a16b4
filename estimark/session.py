"""Where jobs put intermediate and output folders.

Jobs that cut lineage or write outputs without an explicit path use the
shared folder the cluster names in ``spark.checkpoint.dir``. On a cluster it
must be set (to a folder every executor can reach). Only a local-mode session
without the setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; see module docstring."""
    path = spark.conf.get(_CONF, None)
    if path:
        return path
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="estimark-")
    spark.conf.set(_CONF, path)
    spark.sparkContext.setCheckpointDir(os.path.join(path, "checkpoints"))
    return path


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "outputs", f"{job}-{uuid.uuid4().hex[:12]}")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, lineage cut.

    Used before a result is read several times, so a lost executor costs a
    re-read of the checkpoint rather than a recomputation of the plan.
    """
    spark = df.sparkSession
    shared_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(spark.conf.get(_CONF), "checkpoints"))
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files``
    would), for jobs whose Python functions refer to it. Done once per
    session."""
    import zipfile

    import estimark

    sc = spark.sparkContext
    flag = "spark.estimark.shipped"
    if sc.getLocalProperty(flag) == "1" or spark.conf.get(flag, "0") == "1":
        return
    root = os.path.dirname(os.path.abspath(estimark.__file__))
    # Spark sends the file on to the executors, so the driver's own disk will do.
    target = os.path.join(tempfile.mkdtemp(prefix="estimark-"), "estimark.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(target)
    spark.conf.set(flag, "1")
