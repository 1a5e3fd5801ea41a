"""Near duplicates by word shingles: fast similarity sketches, banding, exact links.

A sketch has ``COORDINATES`` bins.  Round by round, every shingle of a text is
thrown into a bin with a hashed value, and each bin keeps the smallest value
of the first round that reached it.  Most texts fill all bins in few rounds;
after ``COORDINATES`` rounds each further round fills one bin for certain.
Two sketches agree in about as many coordinates as the texts' similarity
says, with the spread of independent samples.

Texts that agree in all ``ROWS`` coordinates of any band are candidates; a
pair at similarity 0.75 is missed with a chance of 5 in a million.  Candidates
are gathered in groups, and every pair in a group that the links found so far
don't connect is compared on its full shingle sets, unless the sketches
rule it out (a chance of 1 in 10^9 to lose a link).

A group of more than a block of texts is first compared along its bands: each text
with the one that leads most of them.  This links the texts of a large family in work
that grows with its size.  Then only blocks of texts that are still apart meet, two
in a task, so a million near copies of one page are never compared with each other.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.columns import others_apart
from kestrel.llm.components import components
from kestrel.llm.shingles import U64, mix, shingle_sets, text_slices
from kestrel.llm.storage import written

COORDINATES = 128
ROWS = 4
#: Least percentage of shared shingles of a link, and least number of equal coordinates of a pair to compare.
PERCENT = 75
LEAST_EQUAL = 67
#: Different texts that a task compares with each other or with as many others.
BLOCK = 1024
_OPEN = U64(2**64 - 1)


def similarity_sketches(sets: list[np.ndarray], coordinates: int = COORDINATES) -> np.ndarray:
    """A row of ``coordinates`` values for each set; those of an empty set stay open.

    ``coordinates`` is a power of two up to 128, so that a round's number fits the value's top byte.
    """
    sketch = np.full(len(sets) * coordinates, _OPEN)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets) if sets else np.empty(0, dtype=U64)
    for turn in range(2 * coordinates):
        if not len(values):
            break
        thrown = mix(values ^ mix(np.array([turn + 1], dtype=U64)))
        bins = (thrown % U64(coordinates)).astype(np.int64) if turn < coordinates else turn - coordinates
        np.minimum.at(sketch, owner * coordinates + bins, (thrown >> U64(8)) | (U64(turn) << U64(56)))
        open_ = (sketch.reshape(-1, coordinates) == _OPEN).any(axis=1)[owner]
        values, owner = values[open_], owner[open_]
    return sketch.reshape(-1, coordinates)


def band_keys(sketches: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One key for each band of ``rows`` coordinates, different for different bands."""
    bands = sketches.reshape(len(sketches), -1, rows)
    key = np.arange(bands.shape[1], dtype=U64)[None, :].repeat(len(sketches), axis=0)
    for k in range(rows):
        key = mix(key ^ bands[:, :, k]) + U64(k)
    return key


SKETCHED = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_a", T.LongType()),
        T.StructField("set_b", T.LongType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ]
)


def sketched_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, the size of its shingle set, a 128-bit name of the set, and its band keys."""
    schema = T.StructType([docs.select("doc_id").schema[0], *SKETCHED.fields])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2 << 20):
            sets = shingle_sets(batch.column("text"))
            keys = band_keys(similarity_sketches(sets)).view(np.int64)
            names = [np.array([mix(s + U64(k)).sum(dtype=U64) for s in sets], dtype=U64).view(np.int64) for k in (1, 2)]
            borders = pa.array(np.arange(len(sets) + 1) * keys.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, names), pa.ListArray.from_arrays(borders, pa.array(keys.ravel()))],
                names=schema.names,
            )

    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted sets share."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())


def linked_pairs(sets: list[np.ndarray], groups: np.ndarray, across: np.ndarray | None = None, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all sets of a group that are connected by links at all.

    Only sets with the same number in ``groups`` are compared; with
    ``across``, only those that differ in it.  A pair that earlier links connect is skipped.
    """
    order = np.argsort(groups, kind="stable")
    sizes = np.array([len(s) for s in sets])
    coordinates = similarity_sketches(sets).astype(np.uint16)
    label = np.arange(len(sets))
    links = []
    for members in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
        for k, i in enumerate(members[:-1]):
            rest = members[k + 1 :]
            rest = rest[(label[rest] != label[i]) & (np.minimum(sizes[rest], sizes[i]) * 100 >= percent * np.maximum(sizes[rest], sizes[i]))]
            if across is not None:
                rest = rest[across[rest] != across[i]]
            if len(rest):
                rest = rest[(coordinates[rest] == coordinates[i]).sum(axis=1) >= LEAST_EQUAL]
            for j in rest.tolist():
                if label[j] != label[i]:
                    shared = _shared(sets[i], sets[j])
                    if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                        links.append((int(i), j))
                        label[members[label[members] == label[j]]] = label[i]
    return links


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """``node, component`` of texts connected by equal bands."""
    keys = classes.select("class_id", F.explode("bands").alias("band"))
    buckets = keys.groupBy(F.col("band").alias("_band")).agg(F.min("class_id").alias("a"), F.max("class_id").alias("_z")).where("a <> _z")
    return components(keys.join(buckets, F.col("band") == F.col("_band")).select("a", F.col("class_id").alias("b")))


def _members(groups: DataFrame) -> DataFrame:
    """``groups`` with ``blocks``, the number of blocks that each group's texts fill."""
    sizes = groups.groupBy(F.col("component").alias("_group")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    return written(groups.join(sizes, F.col("component") == F.col("_group")).drop("_group"), "candidate-groups")


def _beside_their_hubs(member: DataFrame, bands: DataFrame) -> DataFrame:
    """``node, group``: the texts of large groups in shares, each with the texts that these share most bands with.

    A text's hub is the smallest text of most of its bands, so the texts of a large family meet in few hubs.
    """
    large = member.where("blocks > 1")
    keys = bands.join(large.select("node", "blocks"), F.col("class_id") == F.col("node")).select("node", "blocks", F.explode("bands").alias("band"))
    hubs = keys.groupBy(F.col("band").alias("_band")).agg(F.min("node").alias("hub"))
    share = F.pmod(F.xxhash64("node"), "blocks")
    follows = keys.join(hubs, (F.col("band") == F.col("_band")) & (F.col("node") != F.col("hub"))).groupBy("node", share.alias("share")).agg(F.mode("hub", True).alias("hub"))
    group = F.xxhash64("hub", "share")
    return follows.select(F.explode(F.array("node", "hub")).alias("node"), group.alias("group")).distinct()


def _families(links: DataFrame) -> DataFrame:
    """``_node, _family``: every linked text with the text that its links lead to.

    Links lead from a text to a smaller one.  Eight are followed at most; a family that
    a longer chain holds together counts as several, which then meet.
    """
    leads = links.groupBy(F.greatest("a", "b").alias("_node")).agg(F.min(F.least("a", "b")).alias("_lead"))
    heads = leads.select(F.col("_lead").alias("_head")).distinct()
    heads = written(heads.join(leads, F.col("_head") == F.col("_node"), "left").select("_head", F.coalesce("_lead", "_head").alias("_next")), "family-heads")
    for _ in range(3):
        further = heads.select(F.col("_head").alias("_h"), F.col("_next").alias("_n"))
        heads = heads.join(further, F.col("_next") == F.col("_h"), "left").select("_head", F.coalesce("_n", "_next").alias("_next"))
    found = leads.join(heads, F.col("_lead") == F.col("_head")).select("_node", F.col("_next").alias("_family"))
    return found.unionByName(heads.where("_head = _next").select(F.col("_head").alias("_node"), F.col("_next").alias("_family")))


def _across_families(member: DataFrame, links: DataFrame) -> DataFrame:
    """The meetings of all texts of large groups that ``links`` leave apart: ``node, group, block, two, task``.

    A family that fills a block or more gets blocks of its own, which never meet each other; the
    other texts of the group share blocks that meet all blocks.
    """
    known = _families(links)
    families = known.groupBy("_family").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= BLOCK).drop("_n")
    settled = known.join(families, "_family")
    part = F.when(F.col("_family").isNull(), F.xxhash64("component")).otherwise(F.xxhash64("component", "_family"))
    placed = member.where("blocks > 1").join(settled, F.col("node") == F.col("_node"), "left")
    placed = written(placed.select("node", "component", part.alias("part"), F.col("_family").isNull().alias("loose")), "families")
    parts = placed.groupBy("component", "part", "loose").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    others = parts.select("component", F.col("part").alias("other"), F.col("blocks").alias("other_blocks"))
    meets = parts.join(others, "component").where("part <> other or loose").select(F.col("part").alias("_part"), "blocks", "other", "other_blocks")
    own = F.xxhash64("part", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = placed.join(meets, F.col("part") == F.col("_part")).select(
        "node", F.col("component").alias("group"), own.alias("block"), "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("other_blocks") - 1)).alias("_place")
    )
    other = F.xxhash64("other", "_place")
    return dealt.select("node", "group", "block", (F.col("block") != other).alias("two"), F.xxhash64(F.least("block", other), F.greatest("block", other)).alias("task"))


def _full_sets(docs: DataFrame, member: DataFrame) -> DataFrame:
    """``doc_id, component, blocks, shingles`` of the texts in candidate groups, made once for all comparisons."""
    # A merge join at every size: the groups grow with the corpus, so they are never sent to all tasks.
    texts = docs.select("doc_id", "text").join(member.hint("merge"), F.col("doc_id") == F.col("node")).drop("node")

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2 << 20):
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("doc_id", "component", "blocks")), sets], names=["doc_id", "component", "blocks", "shingles"])

    return written(texts.mapInArrow(shingled, "doc_id bigint, component bigint, blocks bigint, shingles binary"), "shingle-sets")


def _links(dealt: DataFrame) -> DataFrame:
    """Links ``a, b`` that hold between texts that meet in a task: ``doc_id, shingles, group, block, two, task``."""

    def compare(table: pa.Table) -> pa.Table:
        node, group, block = (table.column(name).to_numpy() for name in ("doc_id", "group", "block"))
        order = np.argsort(node, kind="stable")  # so that links lead to the smallest text
        node, shingles = node[order], table.column("shingles").to_pylist()
        sets = [np.frombuffer(shingles[i], dtype=U64) for i in order]
        links = linked_pairs(sets, group[order], block[order] if table.column("two")[0].as_py() else None)
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(node[a], pa.int64()), "b": pa.array(node[b], pa.int64())})

    return dealt.groupBy("task").applyInArrow(compare, "a bigint, b bigint")


def _bundled(sets: DataFrame, group: str, n_texts: int) -> DataFrame:
    """Groups of a block at most, several to a task."""
    task = F.pmod(F.xxhash64(group), F.lit(max(1, -(-n_texts // BLOCK))))
    return sets.select("doc_id", "shingles", F.col(group).alias("group"), F.lit(0).cast("bigint").alias("block"), F.lit(False).alias("two"), task.alias("task"))


def _confirmed_links(docs: DataFrame, groups: DataFrame, bands: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all texts in candidate groups that are connected by links at all."""
    member = _members(groups)
    n_texts, n_large = member.agg(F.count(F.lit(1)), F.count(F.when(F.col("blocks") > 1, 1))).first()
    sets = _full_sets(docs, member)
    small = _bundled(sets.where("blocks = 1"), "component", n_texts)
    if not n_large:
        return _links(small)
    large = sets.where("blocks > 1").select("doc_id", "shingles")
    of_text = F.col("doc_id") == F.col("node")
    near = written(_links(_bundled(large.join(_beside_their_hubs(member, bands), of_text), "group", 2 * n_large)), "family-links")
    apart = large.join(_across_families(member, near), of_text).drop("node")
    return _links(small.unionByName(apart)).unionByName(near)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near duplicates of every document.

    Returns ``doc_id, n_shingles, component_id, kept``.  Documents are linked
    when their sets of five-word shingles share at least 75 % of their union;
    the component is the smallest ``doc_id`` that links reach, and that
    document is kept.  Documents without words (NULL, empty or blank texts) are
    linked with nothing.  Rows without a ``doc_id`` have no component and are kept.  Rows that
    share a ``doc_id`` are one document with all their links.
    """
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    sketches = written(sketched_documents(docs), "sketches")
    name = ["n_shingles", "set_a", "set_b"]
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = written(named.groupBy(*name).agg(F.min("doc_id").alias("class_id")), "shingle-classes")
    first = named.join(classes.select("class_id"), F.col("doc_id") == F.col("class_id"), "left_semi")
    bands = first.select(F.col("doc_id").alias("class_id"), "bands")
    found = components(_confirmed_links(docs, _candidate_groups(bands), bands))
    found = classes.join(found, F.col("class_id") == F.col("node"), "left").select(*name, F.coalesce("component", "class_id").alias("_component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id"))
    return (
        sketches.drop("bands")
        .join(found, name, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every group of near duplicates, all columns as they were, whatever their names."""

    def choose(rows: DataFrame) -> DataFrame:
        gone = near_duplicates(rows).where("not kept").select(F.col("doc_id").alias("_gone"))
        return rows.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")

    return others_apart(docs, ("doc_id", "text"), choose)
