"""Find credentials in texts, with a random forest that removes false positives.

Candidates are runs of letters, digits and ``+/_-`` that mix letters and digits or
cases, all values assigned to a password, secret, token, key or credentials,
whatever they look like, and passwords inside addresses.  The forest judges a candidate by its length, how
its characters follow one another, how much of it dictionary words
cover, whether it is part of a path or address, and the words beside it.  It
learns from labelled findings, and from made-up ones of the kinds that a corpus may lack.
"""

from __future__ import annotations

import json
import math
import random
import re
import string
from collections import Counter
from functools import lru_cache
from typing import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.shingles import text_slices

#: Shorter runs that nothing assigns must mix letters and digits more than once, unlike ``B2B`` or ``mp3``.
LEAST_CHARS = 12
LEAST_MIXED_CHARS = 6
#: Labelled findings that a fit reads at most.
MAX_TRAINING_ROWS = 20_000
_RUN = re.compile(r"[A-Za-z0-9+/_\-]{%d,}" % LEAST_MIXED_CHARS)
_MIXED = re.compile(r"[0-9]|[a-z][A-Z]|[A-Z][a-z]+[A-Z]")
_CODE = re.compile(r"[A-Za-z]*[0-9]+[A-Za-z]+[0-9][A-Za-z0-9]*|[0-9]*[A-Za-z]+[0-9]+[A-Za-z][A-Za-z0-9]*")
_NAMES = ("pass", "pwd", "secret", "token", "key", "credential", "://")
_ASSIGNED = re.compile(
    r"""(?:://[^\s:/@"']{0,64}:(?P<address>[^\s/"']+)(?=@)|(?:(?i:passw(?:or)?d|passphrase|pass(?![a-z])|pwd|secret|token|credentials?|(?:api|access|private|auth)key|(?<![a-z])key)|(?<=[a-z])Key)[\w\-]{0,40}["']?\]?[ \t]{0,9}(?::=|=>|==?|:)[ \t]{0,9}"""
    r"""(?:"(?P<double>(?:[^"\\\n]|\\.)+)"|'(?P<single>(?:[^'\\\n]|\\.)+)'|(?P<bare>(?:(?!&\w+=)[^\s"'])+)))"""
)
_CREDENTIAL = re.compile(r"(?i)pass|pwd|secret|token|api.?key|auth|credential|bearer|private|://")
_BENIGN = re.compile(r"(?i)\b(?:sha\d*|md5|commit|checksum|hash|uuid|guid|digest|revision|etag|integrity|version|isbn|phone|card|order)\b")
_DIGEST_WORDS = r"\b(commit|sha-?\d*|md5|checksum|hash|digest|revision|etag)"
FEATURES = {
    "n_chars": "length",
    "entropy": "bits for each character",
    "kind_changes": "share of neighbouring characters of different kinds (lower, upper, digit, other)",
    "digit_share": "share of digits",
    "upper_share": "share of capitals",
    "hex_only": "1 if all characters are hexadecimal",
    "dictionary": "share of characters in words of the dictionary",
    "in_path": "1 beside a slash, dot, at sign or backslash, or with two slashes inside",
    "assigned": "1 after an equals sign, colon or quote",
    "credential_words": "words for credentials in the 40 characters before",
    "benign_words": "words for digests and numbers in the 40 characters before",
}
FINDING = T.StructType(
    [
        T.StructField("start", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("before", T.StringType()),
        T.StructField("masked", T.StringType()),
        *[T.StructField(name, T.DoubleType()) for name in FEATURES],
    ]
)


def spans(text: str) -> list[tuple[int, int]]:
    """Where each candidate of ``text`` begins and ends; runs inside an assigned value count as part of it."""
    lower = text.lower()
    assigned = []
    if any(name in lower for name in _NAMES):
        for m in _ASSIGNED.finditer(text):
            start, end = m.span(m.lastgroup)
            if m.lastgroup == "bare":
                end = start + len(m["bare"].rstrip(".,;)]}")) or end
            assigned.append((start, end))
    found, k = list(assigned), 0
    for m in _RUN.finditer(text):
        while k < len(assigned) and assigned[k][1] <= m.start():
            k += 1
        likely = _MIXED.search(m[0]) if len(m[0]) >= LEAST_CHARS else _CODE.fullmatch(m[0])
        if likely and not (k < len(assigned) and assigned[k][0] < m.end()):
            found.append(m.span())
    return sorted(found)


@lru_cache(maxsize=2)
def _dictionary(path: str) -> frozenset[str]:
    """Words of 4 to 12 letters from a tokenizer file's vocabulary."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    plain = (word.removesuffix("</w>").removeprefix("Ġ").lower() for word in vocabulary)
    return frozenset(word for word in plain if 4 <= len(word) <= 12 and word.isascii() and word.isalpha())


def _covered(value: str, dictionary: frozenset[str]) -> float:
    """Share of characters in dictionary words, taking the longest word at each place."""
    value, at, held = value.lower(), 0, 0
    while at < len(value):
        n = next((n for n in range(min(12, len(value) - at), 3, -1) if value[at : at + n] in dictionary), 0)
        held, at = held + n, at + max(n, 1)
    return held / len(value)


def describe(value: str, before: str, after: str, dictionary: frozenset[str]) -> list[float]:
    """The values of ``FEATURES`` for one candidate."""
    n = len(value)
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "o" for c in value]
    return [
        float(n),
        -sum(k / n * math.log2(k / n) for k in Counter(value).values()),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        kinds.count("d") / n,
        kinds.count("u") / n,
        float(all(c in "0123456789abcdefABCDEF" for c in value)),
        _covered(value, dictionary),
        float(before[-1:] in tuple("./@\\") or after[:1] in tuple("/@\\") or value.count("/") > 1),
        float(before.rstrip(" ")[-1:] in tuple("=:\"'")),
        float(len(_CREDENTIAL.findall(before))),
        float(len(_BENIGN.findall(before))),
    ]


def candidates(docs: DataFrame, dictionary: str) -> DataFrame:
    """Every candidate of every whole text: ``doc_id`` and the columns of ``FINDING``.

    ``dictionary`` is the path of a tokenizer file.  NULL and empty texts have none;
    repeated rows each have theirs.  Other columns aren't read.  The values are
    secrets in plain text: pass them on to ``described`` before anything is written.
    """
    schema = T.StructType([docs.schema["doc_id"], *FINDING.fields])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _dictionary(dictionary)
        for batch in text_slices(batches, "text"):
            rows = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                for start, end in spans(text or ""):
                    value, before = text[start:end], text[max(0, start - 40) : start]
                    masked = value[: min(4, len(value) // 3)] + "..."
                    rows.append((i, start, value, before, masked, *describe(value, before, text[end : end + 1], known)))
            at, *columns = zip(*rows) if rows else [()] * (len(FINDING) + 1)
            arrays = [pa.array(c, t) for c, t in zip(columns, [pa.int64(), *[pa.string()] * 3, *[pa.float64()] * len(FEATURES)])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(at, pa.int64())), *arrays], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(find, schema)


def format_labels() -> Column:
    """A label for findings whose format alone settles it, else NULL.

    1 for keys with a provider's fixed prefix and for values assigned to a password
    or token; 0 for placeholders, for UUIDs and for hashes after a word such as commit or checksum, for card, phone and other plain numbers, for words with capitals inside, and for short codes that nothing assigns.
    Bare words after a colon or equals sign may be prose or code, and are left open.
    """
    value, before = F.col("value"), F.col("before")
    assigned = before.rlike("(?i)(passw(or)?d|passphrase|pass|pwd|secret|token|key|credentials?)[\\w-]*[\"']?\\]?\\s*(:=|=>|==?|:)\\s*[\"']?$")
    bare_word = value.rlike("^[\\p{L}_.()\\[\\]-]+$") & ~before.rlike("[\"']$")
    placeholder = value.rlike("(?i)^([*x.]+|none|null|true|false|str|string|changeme|<.*>|\\$?\\{.*\\}|\\$\\w+|your[_-].*)$")
    return (
        F.when(value.rlike("^(AKIA|ASIA)[0-9A-Z]{16}$|^(ghp|gho|ghs)_[A-Za-z0-9]{36}$|^xox[abp]-"), 1)
        .when(assigned & placeholder, 0)
        .when(assigned & bare_word, None)
        .when(before.rlike("://[^\\s/@]*:$"), 1)
        .when(before.rlike("(?i)(passw(or)?d|pass|pwd|secret|token|credentials?|api[_-]?key)[\"']?\\s*[=:]\\s*[\"']?$"), 1)
        .when(assigned, None)
        .when(value.rlike("(?i)^[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}$"), 0)
        .when(value.rlike("(?i)^(sha\\d+-)?[0-9a-f]{12,128}$") & before.rlike(f"(?i){_DIGEST_WORDS}\\W[^\\n]{{0,16}}$"), 0)
        .when(value.rlike("^[0-9/_+-]+$|^[A-Za-z/_+-]+$|^.{1,11}$"), 0)
    )


def examples(n: int = 100, seed: int = 5) -> list[str]:
    """Made-up lines with ``n`` findings of each kind, so that a forest also knows kinds that a corpus lacks."""
    rng = random.Random(seed)

    def drawn(alphabet: str, least: int, most: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(least, most)))

    hexadecimal, letters = "0123456789abcdef", string.ascii_letters + string.digits
    lines = []
    for _ in range(n):
        name = rng.choice(["password", "passwd", "db_password", "DB_PASS", "credentials", "secret", "client_secret", "token", "auth_token", "api_key"])
        sign, quote = rng.choice([" = ", "=", ": "]), rng.choice("\"'")
        lines.append(f"{rng.choice(['postgres', 'https', 'amqp'])}://{drawn(string.ascii_lowercase, 3, 8)}:{drawn(letters + '!$%', 6, 16)}@db.example.org/x")
        for value in (
            drawn(hexadecimal, 32, 64),
            drawn(letters, 16, 48),
            drawn(letters + "!@#$%&*", 6, 16),
            drawn(string.ascii_lowercase, 6, 20),
        ):
            lines.append(f"{name}{sign}{quote}{value}{quote}")
        digest = drawn(hexadecimal, 1, 1) + drawn(hexadecimal, *rng.choice([(31, 31), (39, 39), (63, 63)]))
        lines.append(rng.choice(["commit ", "fixed in commit ", "sha256: ", "sha256:", "md5 = ", "checksum: ", 'hash = "', "revision "]) + digest)
        uuid = "-".join(drawn(hexadecimal, k, k) for k in (8, 4, 4, 4, 12))
        lines.append(rng.choice(["id: ", "uuid ", 'request_id = "', "see ", "/items/"]) + uuid)
        lines.append(rng.choice(["model ", "flight ", "room ", "see ", "in "]) + drawn(string.ascii_letters, 2, 6) + drawn(string.digits, 2, 5))
        lines.append(rng.choice(["card number ", "order ", "phone: ", "isbn "]) + drawn(string.digits, 12, 18))
        lines.append(name + sign + rng.choice(["None", "null", "str", "changeme", "<password>", "${PASSWORD}", "********"]))
    return lines


def described(findings: DataFrame) -> DataFrame:
    """``doc_id, start, masked``, the features and the ``label`` by format: all but the secrets themselves.

    ``masked`` shows a third of a value and four characters at most.
    """
    return findings.select("doc_id", "start", "masked", *FEATURES, format_labels().alias("label"))


def _vectors(findings: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(findings)


def fit(findings: DataFrame, max_rows: int = MAX_TRAINING_ROWS, trees: int = 40, depth: int = 8) -> RandomForestClassificationModel:
    """Fit a forest on findings with a ``label`` of 0 or 1; at most ``max_rows`` of each label, drawn by hash."""
    order = F.xxhash64("doc_id", "start", *FEATURES)
    sides = [findings.where(F.col("label") == k).orderBy(order).limit(max_rows) for k in (0, 1)]
    rows = _vectors(sides[0].unionByName(sides[1])).select("_features", F.col("label").cast("double").alias("label"))
    return RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=trees, maxDepth=depth, seed=7).fit(rows)


def judged(findings: DataFrame, model: RandomForestClassificationModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id, start, n_chars, masked, score, is_secret`` of every finding."""
    chance = vector_to_array("probability")
    score = F.get(chance, F.lit(1)) if model.numClasses > 1 else F.lit(0.0)
    return model.transform(_vectors(findings)).select(
        "doc_id",
        "start",
        F.col("n_chars").cast("int").alias("n_chars"),
        "masked",
        score.alias("score"),
        (score >= threshold).alias("is_secret"),
    )
