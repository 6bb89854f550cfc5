"""Session settings the jobs rely on, and where they keep their own files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep checkpoints and written tables under it, so that every executor
    and a restarted driver see the same files.  The setting is read from the
    session; a job never invents a machine-local folder of its own.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tickforge/{job}-{uuid.uuid4().hex[:12]}"


def ship_by_value(module_name: str) -> None:
    """Pickle ``module_name``'s functions by value for Python workers.

    Pandas UDFs run on executors; with this, their code travels inside the
    task, so executors need no installed copy of this package.
    """
    import sys

    from pyspark import cloudpickle

    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
