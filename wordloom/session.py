"""Session-level helpers: reading the input tables and choosing where jobs write.

Every job reads its inputs as Parquet tables named ``<tables_dir>/<name>.parquet``
and writes side tables (quarantine, checkpoints, histories) under a work folder.
The work folder is the shared folder the cluster names in ``spark.checkpoint.dir``
unless the caller passes one explicitly; it is never a machine-local temp folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Spark keeps it in ``spark.checkpoint.dir`` (or as the SparkContext's checkpoint
    dir once ``setCheckpointDir`` was called). Jobs refuse to run without one, since
    lineage cuts and side tables must land on storage every executor can reach.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs"
        )
    return root


def work_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``: ``out_dir`` when given, else under the checkpoint root."""
    if out_dir:
        return out_dir.rstrip("/")
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/wordloom/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so driver-side Python can open a local-filesystem path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_workers_can_import(spark: SparkSession) -> None:
    """Ship this package to Python workers once per SparkContext.

    Model scoring and training run NumPy code inside ``mapInPandas`` /
    ``applyInPandas`` tasks; those functions live in this package, so executors
    must be able to import it. On a cluster the package is normally installed on
    every node; when it is not, ``addPyFile`` distributes a zip of it.
    """
    sc = spark.sparkContext
    if getattr(sc, "_wordloom_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    py_path = os.environ.get("PYTHONPATH", "")
    if parent not in py_path.split(os.pathsep):
        import shutil
        import tempfile

        staging = tempfile.mkdtemp(prefix="wordloom-pkg-")
        archive = shutil.make_archive(
            os.path.join(staging, "wordloom"), "zip", root_dir=parent, base_dir="wordloom"
        )
        sc.addPyFile(archive)
    sc._wordloom_shipped = True
