"""Intermediate results in storage that all executors share.

Results that several later steps read are written once below the folder in
``spark.checkpoint.dir``, so losing an executor never loses them.  A session
without that setting (as in tests) gets a folder in its warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared folder for checkpoints, set first where it is unset."""
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def written(df: DataFrame, name: str, **options: str | int) -> DataFrame:
    """``df`` written once as Parquet below the shared folder, and read back.

    The files stay after the run, as lazy results may still read them; they
    lie in a folder of their own that begins with ``name``.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
