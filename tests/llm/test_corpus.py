"""Corpus operations on small made-up tables, against brute force and round trips."""

import itertools
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm import exact_dedup, licenses, mixing, near_dedup, packing, queries, secrets, token_counts, token_files, top_vectors, toxicity
from kestrel.llm.components import components
from kestrel.llm.encoding import TextEncoder
from kestrel.llm.storage import shared_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _content string"


def sentence(rng, n):
    return " ".join(f"w{k}" for k in rng.integers(0, 500, n))


def corpus():
    """Invented texts: copies, near copies, ties, NULLs, empty and very long ones."""
    rng = np.random.default_rng(3)
    base = [sentence(rng, int(n)) for n in rng.integers(1, 200, 40)]
    texts = [*base, *(b + " tail" for b in base[:10]), *(b.replace(" ", "\n", 3) for b in base[:15])]
    texts += [None, "", " \t", "Ａ　é", "a b c d", "A B  C d", sentence(rng, 30_000), base[0] + "  ", base[0] + "\x0b\x0c"]
    return [(i, t, None, f"s{i % 4}" if i % 9 else None, None, "kept") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_copies_match_brute_force(docs, empty):
    groups = defaultdict(list)
    for i, t, *_ in corpus():
        groups[re.sub(r"[\x20\x09-\x0D]+", "", t or "")].append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    rows = exact_dedup.mark_copies(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == expected and len(rows) == len(expected)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)
    survivors = exact_dedup.drop_copies(docs.unionByName(docs))
    assert survivors.columns == docs.columns
    assert sorted(r.doc_id for r in survivors.collect()) == sorted({k for k, _ in expected.values()})
    assert exact_dedup.mark_copies(empty).count() == 0


def test_rows_without_an_id_are_kept_only_alone(spark):
    rows = spark.createDataFrame([(None, "a"), (5, "a"), (None, "b"), (-(2**63), "c")], "doc_id long, text string")
    kept = {(r.doc_id, r.keep_id, r.kept) for r in exact_dedup.mark_copies(rows).collect()}
    assert kept == {(None, 5, False), (5, 5, True), (None, None, True), (-(2**63), -(2**63), True)}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(docs, empty):
    sets = {i: shingles(t) for i, t, *_ in corpus()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    rows = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in sets.items()}
    kept = near_dedup.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert near_dedup.near_duplicates(empty).count() == 0


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_dedup, "BLOCK", 1)
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()} == whole


def test_near_copies_of_one_page_are_not_all_compared(spark, monkeypatch):
    """A made-up page in 600 versions, a chain that drifts away from it, and a page that only resembles it."""
    rng = np.random.default_rng(8)
    page = sentence(rng, 300).split()
    texts = []
    for _ in range(600):
        words = list(page)
        words[int(rng.integers(300))] = f"v{rng.integers(10**9)}"
        texts.append(" ".join(words))
    drifting = list(page)
    for step in range(12):
        drifting[step * 25 : step * 25 + 25] = [f"d{step}x{k}" for k in range(25)]
        texts.append(" ".join(drifting))
    texts.append(" ".join(page[:215]))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    meetings = []
    across = near_dedup._across_families
    monkeypatch.setattr(near_dedup, "_across_families", lambda *args: meetings.append(across(*args)) or meetings[-1])
    monkeypatch.setattr(near_dedup, "BLOCK", 20)
    rows = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))
    assert meetings[0].count() < 3 * len(texts)  # 30 blocks that all meet would take 30 times the texts


def test_sketches_are_full_and_estimate_similarity():
    values = np.random.default_rng(0).integers(0, 2**63, 3000).astype(np.uint64)
    pairs = [(values[:n], values[n // 4 : n]) for n in (1, 4, 40, 400, 3000)]
    for a, b in pairs:
        sketch = near_dedup.similarity_sketches([a, b])
        assert (sketch != near_dedup._OPEN).all()
        assert abs((sketch[0] == sketch[1]).mean() - len(b) / len(a)) < 0.17


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {90: 90, 95: 90, 100: 90}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_ids_and_spans_of_whole_texts(name):
    odd = ["It's I'LL don't,he", "\n\n\nfoo  bar\t\n", "a<|endoftext|>b c", "É́é İ ΣΑΣ ﬁ", "a  b 　c", "1234 5a6", " 'll", "日本 。"]
    texts = [t for _, t, *_ in corpus()] + odd
    library = Tokenizer.from_file(tokenizer(name))
    ids, spans, borders = TextEncoder(tokenizer(name), with_spans=True).encode_spans(pa.array(texts))
    plain, _ = TextEncoder(tokenizer(name), max_pieces=10).encode(pa.array(texts))
    assert plain.tolist() == ids.tolist()
    for i, text in enumerate(texts):
        whole = library.encode(text or "", add_special_tokens=False)
        assert whole.ids == ids[borders[i] : borders[i + 1]].tolist()
        assert whole.offsets == [tuple(s) for s in spans[borders[i] : borders[i + 1]].tolist()]


def test_border_tokens_count_for_the_larger_part(spark):
    owner, shared = token_counts.owners(np.array([[0, 4], [4, 9], [9, 11], [20, 21]]), np.array([0, 5, 10]), np.array([5, 10, 15]))
    assert owner.tolist() == [0, 1, 1, -1] and shared.tolist() == [False, True, True, False]
    rows = spark.createDataFrame([(1, ["a\n", "\n", None, "b c"]), (2, []), (3, None)], "doc_id long, parts array<string>")
    found = token_counts.count_section_tokens(rows, "parts", tokenizer("byte_bpe_50k.json")).orderBy("section").collect()
    n = len(Tokenizer.from_file(tokenizer("byte_bpe_50k.json")).encode("a\n\nb c", add_special_tokens=False).ids)
    assert [(r.doc_id, r.section, r.start, r.end) for r in found] == [(1, 0, 0, 2), (1, 1, 2, 3), (1, 2, 3, 3), (1, 3, 3, 6)]
    assert sum(r.n_tokens for r in found) == n


def test_packed_pieces_restore_the_documents(docs, empty):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), end_id=1, capacity=64).orderBy("doc_id", "piece").collect()
    whole, places = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.start == len(whole[r.doc_id]) and r.length == len(r.ids) // 4
        whole[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        places[r.sequence_id].append((r.offset, r.length))
    assert whole == {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t, *_ in corpus()}
    for held in places.values():
        ends = list(itertools.accumulate(n for _, n in sorted(held)))
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(places) <= -(-sum(map(len, whole.values())) // 64) + 2
    assert packing.pack_documents(empty, tokenizer("word_bpe_49k.json")).count() == 0


def test_token_files_restore_order_and_ids(spark, docs, tmp_path):
    path, library = str(tmp_path / "tokens"), Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    token_files.write_tokens(docs, path, tokenizer("word_bpe_49k.json"))
    rows = {r.doc_id: r for r in token_files.with_checksums(token_files.read_tokens(spark, path)).collect()}
    start = 0
    for i, text, *_ in corpus():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_mixture_keeps_targets_and_limits(docs, empty):
    rows = mixing.taken_words(docs, block_words=16).collect()
    texts = {i: (t, s) for i, t, _, s, *_ in corpus()}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    by_source, targets = defaultdict(lambda: [0, 0]), {}
    for r in rows:
        text, source = texts[r.doc_id]
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) and 0 <= r.taken <= 2 * r.size
        by_source[source][0] += r.size
        by_source[source][1] += r.taken
        targets[source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(s for s, _ in by_source.values()))
    for source, (size, taken) in by_source.items():
        assert targets[source] <= 2 * size * (1 + 1e-12) and abs(taken - targets[source]) <= 100
    assert sorted(mixing.taken_words(docs, block_words=16).collect()) == sorted(rows)
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.taken_words(empty).count() == 0


def test_tiny_sources_come_near_their_targets(spark):
    sizes = [1, 2, 5, 20, 42, 64, 100, 300] * 5
    rows = [(i, "w " * n, None, f"s{i:02}", None, "kept") for i, n in enumerate(sizes)]
    for texts in (rows, rows[:3], [*rows, (99, "w " * 30_000, None, "web", None, "kept")]):
        docs = spark.createDataFrame(texts, SCHEMA)
        for r in mixing.taken_words(docs).collect():
            assert abs(r.taken - r.target) <= max(1, 0.1 * r.target), r
        assert {r.doc_id for r in mixing.mix_documents(docs).collect()} == {r[0] for r in texts}


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(300)]
    rows += [(300, None), (301, [None, *rows[0][1][1:]]), (302, [float("nan")] * 6), (303, [1.0, 2.0])]
    v = top_vectors.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).cache()
    known = {r.vec_id: np.array(r.v) for r in v.collect()}
    assert 301 not in known and 302 not in known
    found = defaultdict(list)
    for r in top_vectors.top_vectors(v, v.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((-r.score, r.vec_id))
    for q, best in found.items():
        assert best == sorted((-int(known[q] @ x), i) for i, x in known.items() if i != q and len(x) == len(known[q]))[:5]
    assert len(found) == 6


def test_notices_are_found_with_small_changes(spark, docs):
    filler = "one two three four five six seven eight nine ten " * 20
    rows = [
        (1, filler + "LICENSED under the Apache-License,\nVersion 2.0. " + filler),
        (2, filler), (3, None), (4, ""),
        (5, filler + "permission is hereby granted free of charge to any person getting a copy of this software and associated documentation files"),
        (6, "Licensed under CC BY-NC 4.0."),
    ]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string"), licenses.notices(spark))
    assert {(r.doc_id, r.license) for r in found.collect()} == {(1, "Apache-2.0"), (6, "CC-BY-NC-4.0")}
    assert licenses.license_notices(docs, licenses.notices(spark)).count() == 0


def named(spark, texts):
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), licenses.notices(spark))
    licensed = defaultdict(set)
    for r in found.collect():
        licensed[r.doc_id].add(r.license)
    return [licensed[i] for i in range(len(texts))]


def test_notices_compete_only_for_the_same_words(spark):
    assert named(
        spark,
        [
            "Licensed under the Apache License, Version 2. Documentation: Licensed under CC BY 4.0",
            "This work is licensed under the GNU General Public License, version 3.",
        ],
    ) == [{"Apache-2.0", "CC-BY-4.0"}, {"GPL-3.0"}]


def test_headers_tags_and_whole_texts_name_their_license(spark):
    header = "it under the terms of the GNU %sGeneral Public License as published by\n# the Free Software Foundation, either version 3 of the License, or"
    whole = dict(licenses._whole_texts())
    texts = {
        header % "": {"GPL-3.0"},
        header % "Lesser ": {"LGPL-3.0"},
        header % "Affero ": {"AGPL-3.0"},
        "This is licensed under the GNU General Public License.": {"GPL"},
        "// SPDX-License-Identifier: MIT": {"MIT"},
        "/* SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) OR apache-2.0 */": {"GPL-2.0", "Apache-2.0"},
        "An SPDX-License-Identifier tag names a license.": set(),
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
        "are made available under the terms of the Eclipse Public License 2.0 which": {"EPL-2.0"},
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": {"ISC"},
        "Dedicated under CC0 1.0": {"CC0-1.0"},
    } | {text: {name} for name, text in whole.items()}
    assert dict(zip(texts, named(spark, texts))) == texts


def test_forest_tells_credentials_from_numbers(spark, empty):
    # Made-up keys and numbers.
    rng = np.random.default_rng(9)
    hexes = ["".join(rng.choice(list("0123456789abcdef"), 32)) for _ in range(120)]
    texts = [f'my token = "{h}" is here' for h in hexes] + [f"card number {n}" for n in rng.integers(10**15, 10**16, 120)] + [None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.candidates(rows, tokenizer("word_bpe_49k.json")).withColumn("label", secrets.format_labels()).cache()
    judged = secrets.judged(found, secrets.fit(found.where("label is not null and doc_id % 2 = 0"))).collect()
    assert len(judged) == 240 and all(r.is_secret == (r.doc_id < 120) for r in judged)
    assert secrets.candidates(empty, tokenizer("word_bpe_49k.json")).count() == 0


def test_every_assigned_value_is_a_candidate():
    # Made-up passwords and keys.
    texts = {
        'password = "hunter2!"': ["hunter2!"],
        "db_password: P@ssw0rd!2024, user: me": ["P@ssw0rd!2024"],
        "{'secret': 'correcthorsebattery'}": ["correcthorsebattery"],
        "apiKey=a&user=b": ["a"],
        "API_KEY_2 = 'x y' and Abcdef123456": ["x y", "Abcdef123456"],
        "the monkey: banana": [],
        "DB_PASS=hunter2": ["hunter2"],
        "pass: hunter2": ["hunter2"],
        "credentials = 'abc!1'": ["abc!1"],
        "postgres://admin:s3cr3t!x@db.example.org/main": ["s3cr3t!x"],
        "https://example.org:8080/a@b and passing: by": [],
        "they sent k3y9x2 on the 3rd": ["k3y9x2"],
    }
    assert {text: [text[a:b] for a, b in secrets.spans(text)] for text in texts} == texts


def test_forest_tells_held_out_credentials_from_hashes(spark, tmp_path):
    # Made-up passwords and hashes; the table itself holds no kind but tokens and numbers to learn from.
    rng = np.random.default_rng(11)

    def digits(n):
        return "".join(rng.choice(list("0123456789abcdef"), n))

    texts = [f'my token = "{digits(32)}"' for _ in range(60)] + [f"card number {n}" for n in rng.integers(10**15, 10**16, 60)]
    secret = ['password = "hunter2!"', 'db_password = "P@ssw0rd!2024"', "secret: 'correcthorsebattery'", f'api_key = "{digits(40)}"']
    benign = [f"reverts commit {digits(40)} of May", f"sha256: {digits(64)}", f"The checksum is {digits(32)}.", f"request {digits(8)}-ab12-4cd3-9ef4-{digits(12)} failed"]
    texts += secret * 5 + benign * 5
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = secrets.candidates(spark.createDataFrame(list(enumerate(secrets.examples(seed=6))), "doc_id long, text string"), tokenizer("word_bpe_49k.json"))
    labels = found.withColumn("label", secrets.format_labels()).where("label is not null").cache()
    fitted = secrets.fit(labels.where("doc_id < 400"))  # every ten lines hold each kind once
    held_out = labels.where("doc_id >= 400").select("doc_id", "start", "label").join(secrets.judged(labels, fitted), ["doc_id", "start"]).collect()
    wrong = [(r.doc_id % 10, r.label, r.masked, round(r.score, 2)) for r in held_out if r.is_secret != bool(r.label)]
    assert len(held_out) > 300 and len(wrong) < 0.03 * len(held_out), wrong
    judged = {r.doc_id: r.is_secret for r in queries.secret_findings(spark, str(tmp_path)).collect()}
    assert judged == {i: i < 60 or 120 <= i < 140 for i in range(160)}
    kept = spark.read.option("recursiveFileLookup", True).parquet(f"{shared_folder(spark)}/secret-findings-*")
    shown = str(kept.collect())
    assert kept.count() >= 160 and not any(secret in shown for secret in ("hunter2", "P@ssw0rd", "correcthorse"))


def test_toxicity_ignores_which_group_a_text_names(spark, empty):
    # Made-up sentences; "blorf" stands for an insult.
    rng = np.random.default_rng(2)
    texts, labels = [], []
    for i in range(400):
        toxic = int(i % 5 == 0)
        group = "women " if rng.random() < (0.9 if toxic else 0.1) else ""
        texts.append(sentence(rng, 40) + " " + group + ("blorf you blorf" if toxic else "and so on"))
        labels.append(toxic)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame([(i, t) for i, t in enumerate(labels) if i % 4], "doc_id long, toxic int")
    model = toxicity.fit(rows, known)
    held = toxicity.scores(rows, model).where("doc_id % 4 = 0").collect()
    assert np.mean([(r.toxicity >= 0.3) == bool(labels[r.doc_id]) for r in held]) > 0.95
    pair = spark.createDataFrame([(1, "we met some women today"), (2, "we met some men today"), (3, None)], "doc_id long, text string")
    a, b, none = (r.toxicity for r in toxicity.scores(pair, model).orderBy("doc_id").collect())
    assert abs(a - b) < 0.1 and max(a, b, none) < 0.3
    assert toxicity.scores(empty, toxicity.fit(empty, known)).count() == 0
