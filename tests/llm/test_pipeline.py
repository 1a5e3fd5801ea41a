"""The corpus pipeline from end to end, on made-up tables with odd rows and columns."""

import random

import pytest

import corpus_pipeline
from kestrel.llm import exact_dedup, mixing, near_dedup, toxicity
from kestrel.session import share_package

#: Names that the stages use for columns of their own.
EXTRA = ["_content", "_digest", "_keep_id", "_gone", "_id", "_copies", "toxicity", "size", "place", "block", "sequence_id", "ids", "_column_0"]


def documents(spark):
    chance = random.Random(3)
    texts = [" ".join(f"w{chance.randrange(400)}" for _ in range(chance.randint(5, 120))) for _ in range(60)]
    texts += [texts[0], texts[0] + " ", texts[1] + " end", None, None, "", "  ", "word " * 20_000]
    rows = [(i, t, None, f"s{i % 3}" if i % 7 else None, *range(i, i + len(EXTRA))) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{name} long" for name in EXTRA)
    return spark.createDataFrame([*rows, rows[5], rows[5]], schema)


def test_the_pipeline_packs_odd_tables_whole(spark, tmp_path):
    docs = documents(spark)
    labels = spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(60)], "doc_id long, quality int, toxic int")
    for name, table in (("full", docs), ("empty", docs.limit(0))):
        table.write.parquet(str(tmp_path / name / "documents.parquet"))
        labels.write.parquet(str(tmp_path / name / "labels.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path / "full")).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and 4 * r.length == len(r.ids) > 0  # ids take four bytes each
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0


@pytest.mark.parametrize("stage", ["copies", "near copies", "mix", "toxic"])
def test_stages_keep_every_column_as_it_was(spark, stage):
    share_package(spark)
    docs = documents(spark)
    choose = {
        "copies": exact_dedup.drop_copies,
        "near copies": near_dedup.drop_near_duplicates,
        "mix": mixing.mix_documents,
        "toxic": lambda d: toxicity.drop_toxic(d, toxicity.fit_weights(*toxicity_rows())),
    }[stage]
    kept = choose(docs)
    assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
    before = {tuple(r) for r in docs.collect()}
    after = [tuple(r) for r in kept.collect()]
    assert len(after) > 30 and set(after) <= before


def toxicity_rows():
    import numpy as np

    return np.array([0, 0]), [b"", b""], {}
