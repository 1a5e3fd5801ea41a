"""The corpus operations over a folder of ``<table>.parquet`` tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
Tokenizer files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (
    exact_dedup,
    lexical_search,
    licenses,
    mixing,
    near_dedup,
    packing,
    quality,
    secrets,
    token_counts,
    token_files,
    top_vectors,
    toxicity,
)
from kestrel.llm.storage import shared_folder, written
from kestrel.session import read_table, share_package


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret-like string of ``documents`` with the forest's score that it is a credential.

    The forest learns from the findings whose format settles their label, and from made-up examples.
    """
    share_package(spark)
    dictionary = tokenizer_path("word_bpe_49k.json")
    found = written(secrets.described(secrets.candidates(read_table(spark, data_dir, "documents"), dictionary)), "secret-findings")
    examples = spark.createDataFrame(list(enumerate(secrets.examples())), "doc_id long, text string")
    examples = secrets.described(secrets.candidates(examples, dictionary))
    examples = examples.withColumn("doc_id", F.col("doc_id").cast(found.schema["doc_id"].dataType))
    return secrets.judged(found, secrets.fit(found.unionByName(examples).where("label is not null")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    share_package(spark)
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of each document."""
    share_package(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", token_counts.lines("text").alias("lines"))
    return token_counts.count_section_tokens(docs, "lines", tokenizer_path("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    share_package(spark)
    vectors = written(top_vectors.integer_vectors(read_table(spark, data_dir, "embeddings")), "integer-vectors")
    return top_vectors.top_vectors(vectors, vectors.where("vec_id % 50 = 0"), 5)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of every text stays, for all documents."""
    return exact_dedup.mark_copies(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    share_package(spark)
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), 1, 4096)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(written(digests, "token-pieces"), 4096)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix by source weights takes of every document."""
    return mixing.taken_words(read_table(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, size and checksum of every document's ids, read back from token files."""
    share_package(spark)
    path = f"{shared_folder(spark)}/token-files-{os.urandom(8).hex()}"
    token_files.write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    return token_files.with_checksums(token_files.read_tokens(spark, path))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names."""
    return licenses.license_notices(read_table(spark, data_dir, "documents"), licenses.notices(spark))


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels no model may learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    share_package(spark)
    return toxicity.fit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").where(~held_out()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was held out."""
    scored = toxicity.scores(read_table(spark, data_dir, "documents").select("doc_id", "text"), toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def ranked_passage_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each passage of ``benchmark`` best."""
    share_package(spark)
    return lexical_search.ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), 50)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether its label was held out."""
    share_package(spark)
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return quality.scores(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )
