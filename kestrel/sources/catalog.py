"""Ratings held as a catalog table.

Recommendation jobs read their input by table name from the caller's
session catalog (Hive, Unity, a temporary view...), so the same job runs
against a warehouse table or a registered file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS_COLUMNS = ("user_id", "item_id", "rating", "ts")


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Expose a parquet location as a temporary view called ``name``."""
    spark.read.parquet(path).createOrReplaceTempView(name)


def read_ratings_table(spark: SparkSession, name: str) -> DataFrame:
    """Columns ``user_id, item_id, rating, ts`` of catalog table ``name``."""
    return spark.table(name).select(*RATINGS_COLUMNS)


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as catalog table ``name``, replacing the previous run."""
    df.write.mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)
