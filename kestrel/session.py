"""Session helpers: shared checkpoint folder and table paths.

The library never invents a machine-local folder.  Anything that must be
written between stages (ALS lineage cuts, streaming checkpoints made for a
caller) goes under the shared folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
from contextlib import contextmanager
from functools import lru_cache

from pyspark import StorageLevel
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Point the SparkContext at ``spark.checkpoint.dir`` when it is configured.

    Returns the checkpoint folder in use, or None when the session names none
    (iterative jobs then run without lineage cuts).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir()
    return None


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def ship_package(spark: SparkSession, zip_path: str) -> str:
    """Zip this package to ``zip_path`` and add it to every Python worker.

    Stateful streaming callbacks run in Python workers, which must import
    ``kestrel``.  On a cluster, ``--py-files`` at submit time does the same.
    """
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql", ".txt")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(zip_path)
    return zip_path


@lru_cache(maxsize=None)
def _share(application: str, spark: SparkSession) -> None:
    # The driver serves this file to the executors, which keep copies of their own.
    ship_package(spark, os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="kestrel-")), "kestrel.zip"))


def share_package(spark: SparkSession) -> None:
    """Let this session's Python workers import the package, wherever the session was started."""
    _share(spark.sparkContext.applicationId, spark)


@contextmanager
def persisted(df):
    """Keep ``df`` in memory (spilling to disk) while a job reuses it, then release it.

    Lost blocks are recomputed from the lineage, so an executor loss costs
    time, not results.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()
