"""Mix the sources of a corpus to target weights by a low-discrepancy schedule.

Each source's documents are shuffled, laid end to end and cut into blocks of
equally many words, which are smaller for a source with a small target.  The mix is a sequence of slots; golden-ratio points,
mapped through the cumulative targets, say which source fills each slot, so
every stretch of the mix holds the sources in proportion.  A source's slots
are ranked and take its blocks in turn, from the first again after the last.

All running sums and ranks are taken in bounded shares and put together from
the shares' totals, so a source may hold any part of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.columns import others_apart
from kestrel.llm.storage import written

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 128
#: The schedule can miss a source's share by a slot or two, so each source has at least so many.
LEAST_SLOTS = 32
#: Documents and slots that one task orders or ranks at a time.
DOCS_PER_SHARE = 4096
SLOTS_PER_SHARE = 1 << 15
_GOLDEN = 0.6180339887498949
_CELLS = 4096


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(
    sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most: int = MOST_REPEATS
) -> DataFrame:
    """``source, source_size, n_docs, target`` from rows of ``source, size``.

    Sources in the order of their code points, NULL last, take the weights in
    turn.  Together they get ``total_share`` of all words by weight; no target
    exceeds ``most`` times its source, and what that cuts off is shared by
    weight among the others.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # a row for each source
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    rows = sources.withColumn("_weight", weight.cast("double")).withColumn("_most", F.lit(float(most)) * F.col("source_size"))
    # With sources ordered by the level at which they are full, each one's level if all before it are full.
    order = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    all_, before = Window.partitionBy(), order.rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    weighed = F.sum("_weight").over(all_) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    total = F.sum("source_size").over(all_) * F.lit(total_share)
    levels = rows.withColumn("_level", (total - full) / weighed)
    open_ = F.when(F.col("_level") * F.col("_weight") < F.col("_most"), F.struct(F.col("_most") / F.col("_weight"), F.col("_level").alias("level")))
    return levels.withColumn("_level", F.min(open_).over(all_)["level"]).select(
        "source",
        "source_size",
        "n_docs",
        F.least(F.col("_most"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_most"))).alias("target"),
    )


def _block_size(block_words: int) -> Column:
    """The words in a block of a source with ``target``, ``block_words`` at most."""
    return F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.col("target") / LEAST_SLOTS))).cast("bigint")


def block_takes(targets: DataFrame, block_words: int = BLOCK_WORDS, most: int = MOST_REPEATS) -> DataFrame:
    """The schedule's use of each block: ``source, block, takes, first_slot``."""
    spark = targets.sparkSession
    names = Window.orderBy(F.col("source").asc_nulls_last())
    size = _block_size(block_words)
    # Where even blocks of one word are too few, several slots together take one.
    per_take = F.greatest(F.lit(1), F.ceil(LEAST_SLOTS * size / F.col("target")))
    targets = targets.where("target > 0")
    slots = F.col("target") / size * per_take
    ends = targets.withColumn("_slots", slots).withColumn("_hi", F.sum("_slots").over(names))
    shares = ends.select(
        "source",
        F.ceil(F.col("source_size") / size).alias("_blocks"),
        per_take.alias("_per_take"),
        ((F.col("_hi") - F.col("_slots")) / F.sum("_slots").over(Window.partitionBy())).alias("_lo"),
        F.lead((F.col("_hi")) / F.sum("_slots").over(Window.partitionBy()), 0).over(names).alias("_hi"),
    )
    cells = F.sequence(F.floor(F.col("_lo") * _CELLS), F.floor(F.col("_hi") * _CELLS))
    shares = shares.select("*", F.explode(cells).alias("_cell"))
    n_slots = int(targets.agg(F.round(F.coalesce(F.sum(slots), F.lit(0.0)))).first()[0])
    # A slot's point is the sum of its share's and its own place, which keeps it exact for any number of slots.
    slot = spark.range(n_slots).select(F.col("id").alias("slot"), F.floor(F.col("id") / SLOTS_PER_SHARE).alias("_share"))
    point = F.pmod(
        F.pmod(F.col("_share") * F.lit(SLOTS_PER_SHARE * _GOLDEN % 1), F.lit(1.0)) + F.col("slot") % SLOTS_PER_SHARE * F.lit(_GOLDEN),
        F.lit(1.0),
    )
    points = slot.withColumn("_point", point).withColumn("_cell", F.floor(F.col("_point") * _CELLS))
    filled = points.join(shares, "_cell").where("_point >= _lo and _point < _hi").select("slot", "_share", "source", "_blocks", "_per_take")
    before = filled.groupBy("source", "_share").agg(F.count(F.lit(1)).alias("_n"))
    before = before.withColumn("_before", F.sum("_n").over(Window.partitionBy("source").orderBy("_share")) - F.col("_n")).drop("_n")
    in_share = F.row_number().over(Window.partitionBy("source", "_share").orderBy("slot")) - 1
    ranked = filled.withColumn("_rank", in_share).join(
        before.select(F.col("source").alias("_source"), F.col("_share").alias("_of"), "_before"),
        F.col("source").eqNullSafe(F.col("_source")) & (F.col("_share") == F.col("_of")),
    )
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before")).where(F.col("_rank") % F.col("_per_take") == F.floor(F.col("_per_take") / 2))
    rank = F.floor(F.col("_rank") / F.col("_per_take"))
    # The schedule can give a full source a slot or two beyond its last permitted repeat.
    return (
        ranked.where(rank < F.col("_blocks") * most)
        .groupBy("source", (rank % F.col("_blocks")).alias("block"))
        .agg(F.count(F.lit(1)).alias("takes"), F.min("slot").alias("first_slot"))
    )


def shuffled_places(sized: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """``sized`` with ``place``, the words before each document in its source's shuffled order."""
    shares = F.ceil(F.col("n_docs") / DOCS_PER_SHARE)
    key = F.xxhash64(F.lit(seed), "doc_id", "size")
    known = targets.select(F.col("source").alias("_source"), "source_size", "target", shares.alias("_shares"))
    dealt = (
        sized.join(known, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("_key", key)
        .withColumn("_share", F.pmod("_key", "_shares"))
        .drop("_shares")
    )
    before = dealt.groupBy("source", "_share").agg(F.sum("size").alias("_n"))
    before = before.select(
        F.col("source").alias("_source"),
        F.col("_share").alias("_of"),
        (F.sum("_n").over(Window.partitionBy("source").orderBy("_share")) - F.col("_n")).alias("_before"),
    )
    upto = Window.partitionBy("source", "_share").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        dealt.withColumn("place", F.sum("size").over(upto) - F.col("size"))
        .join(before, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_share") == F.col("_of")))
        .withColumn("place", F.col("place") + F.col("_before"))
        .drop("_source", "_of", "_before", "_share", "_key")
    )


def _joined(rows: DataFrame, takes: DataFrame) -> DataFrame:
    blocks = takes.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "takes")
    return rows.join(blocks, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")), "left")


def sized_documents(docs: DataFrame) -> DataFrame:
    return written(docs.select("doc_id", "source", word_count("text").alias("size")), "sized-documents")


def taken_words(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The words that the mix takes of each document, repeats counted.

    Returns ``doc_id, size, source_size, target, taken``.  Where a block ends
    inside a document, the mix may take part of it.  A document without words
    gives none.  Rows that repeat a ``doc_id`` count one by one.
    """
    sized = sized_documents(docs)
    targets = written(source_targets(sized), "source-targets")
    placed = shuffled_places(sized, targets)
    words = _block_size(block_words)
    first, last = F.floor(F.col("place") / words), F.floor((F.col("place") + F.greatest("size", F.lit(1)) - 1) / words)
    parts = placed.withColumn("block", F.explode(F.sequence(first, last)))
    held = F.least(F.col("place") + F.col("size"), (F.col("block") + 1) * words) - F.greatest("place", F.col("block") * words)
    return (
        _joined(parts, block_takes(targets, block_words))
        .groupBy("source", "doc_id", "place", "size", "source_size", "target")
        .agg(F.sum(held * F.coalesce("takes", F.lit(0))).alias("taken"), F.count(F.when(F.col("block") == first, 1)).alias("_rows"))
        .select("doc_id", "size", "source_size", "target", (F.col("taken") / F.col("_rows")).cast("bigint").alias("taken"), "_rows")
        .select("doc_id", "size", "source_size", "target", "taken", F.explode(F.sequence(F.lit(1), F.col("_rows"))).alias("_row"))
        .drop("_row")
    )


def mix_documents(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with each document as often as the mix takes it, from never to twice.

    Documents stay whole: each goes where the block with its first word goes.
    As blocks are taken in turn, a source then misses its target by less than
    one document and a few blocks.  Rows that repeat a ``doc_id`` share one
    decision.  A source without words stays as it is.  All columns stay as they were, whatever their names.
    """
    return others_apart(docs, ("doc_id", "text", "source"), lambda rows: _taken_documents(rows, block_words))


def _taken_documents(docs: DataFrame, block_words: int) -> DataFrame:
    sized = sized_documents(docs)
    targets = written(source_targets(sized), "source-targets")
    words = _block_size(block_words)
    blocks = F.ceil(F.col("source_size") / words)
    first = F.greatest(F.lit(0), F.least(F.floor(F.col("place") / words), blocks - 1))
    placed = shuffled_places(sized, targets).withColumn("block", first)
    times = F.when(F.col("source_size") > 0, F.coalesce("takes", F.lit(0))).otherwise(1)
    copies = _joined(placed, block_takes(targets, block_words)).groupBy(F.col("doc_id").alias("_id")).agg(F.max(times).cast("int").alias("_copies"))
    return (
        docs.join(copies.where("_copies > 0"), F.col("doc_id").eqNullSafe(F.col("_id")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
