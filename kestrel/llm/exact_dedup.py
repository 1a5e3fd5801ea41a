"""Exact duplicates of whole texts, found without a hot task.

Texts are equal when they are identical after deleting all white space
(``[\\x20\\x09-\\x0D]``).  They are combined in three stages, each of which
groups by the full content beside its digest: every task combines its own
rows, the results of a few tasks each meet under a salted digest, and the
winners of the salts meet last.  So a text that fills a third of the table
reaches the last stage as one row for each salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import others_apart

SALTS = 16
_SPAN = "36893488147419103232"  # 2^65: above every encoded doc_id


def without_space(text: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[\\x20\\x09-\\x0D]+", "")


def _preference(n_chars: Column, doc_id: Column) -> Column:
    """One number that is higher for more characters, then for a smaller id, and lowest for a NULL id."""
    by_id = F.coalesce(F.lit("9223372036854775808").cast("decimal(38,0)") - doc_id.cast("decimal(20,0)"), F.lit(0))
    return (n_chars.cast("decimal(12,0)") * F.lit(_SPAN).cast("decimal(20,0)") + by_id).cast("decimal(38,0)")


def _preferred_id(best: Column) -> Column:
    by_id = best % F.lit(_SPAN).cast("decimal(38,0)")
    return F.when(by_id > 0, (F.lit("9223372036854775808").cast("decimal(38,0)") - by_id).cast("bigint"))


def _digested(docs: DataFrame) -> DataFrame:
    """All columns, the text without white space, and its digest."""
    bare = docs.withColumn("_content", without_space("text"))
    return bare.withColumn("_digest", F.unhex(F.sha2(F.col("_content").cast("binary"), 256)))


def copy_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row for each different text: ``_digest, _check, keep_id, group_size``."""
    rows = _digested(docs.select("doc_id", "text")).select(
        "_digest",
        "_content",
        F.pmod(F.spark_partition_id(), F.lit(salts)).alias("_salt"),
        _preference(F.char_length(F.coalesce("text", F.lit(""))), F.col("doc_id")).alias("_best"),
    )
    salted = rows.groupBy("_digest", "_salt", "_content").agg(F.count(F.lit(1)).alias("_n"), F.max("_best").alias("_best"))
    final = salted.groupBy("_digest", "_content").agg(F.sum("_n").alias("group_size"), F.max("_best").alias("_best"))
    return final.select("_digest", F.xxhash64("_content").alias("_check"), _preferred_id(F.col("_best")).alias("keep_id"), "group_size")


def mark_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """For every row: which document of its text stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Of equal
    texts the one with the most characters stays, then the smallest
    ``doc_id``; a NULL text is empty, and a row without a ``doc_id`` stays only
    where no other has its text and length.  Rows that share both text and ``doc_id`` are
    one document: they are counted one by one and all marked alike.
    """
    rows = _digested(docs.select("doc_id", "text")).select("doc_id", "_digest", F.xxhash64("_content").alias("_check"))
    return rows.join(copy_groups(docs, salts), ["_digest", "_check"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """``docs`` with one row for each different text, all columns as they were, whatever their names.

    Also rows that repeat both text and ``doc_id`` leave one row.
    """
    return others_apart(docs, ("doc_id", "text"), lambda rows: _first_copies(rows, salts))


def _first_copies(docs: DataFrame, salts: int) -> DataFrame:
    groups = copy_groups(docs, salts).select("_digest", F.col("keep_id").alias("_keep_id"))
    matched = _digested(docs).join(
        groups.withColumnRenamed("_digest", "_kept_digest"),
        F.col("doc_id").eqNullSafe(F.col("_keep_id")) & (F.col("_digest") == F.col("_kept_digest")),
        "left_semi",
    )
    return matched.dropDuplicates(["doc_id", "_digest"]).select(*[F.col(f"`{c}`") for c in docs.columns])
