"""Importance resampling against a plain statement of its rules."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from access_audit.llm import resampling
from access_audit.llm.resampling import resample


def _features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _bucket(feature):
    return zlib.crc32(feature.encode()) % 10000


def _expected(documents, target, percent):
    corpus = Counter(_bucket(f) for _, text in documents for f in _features(text)[1])
    wanted = Counter(_bucket(f) for (text,) in target for f in _features(text)[1])
    total, total_wanted = sum(corpus.values()), sum(wanted.values())

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (total + 10000) / ((corpus[b] + 1) * (total_wanted + 10000))))

    rows = []
    for doc, text in documents:
        n_words, features = _features(text)
        weight, score = sum(gain(_bucket(f)) for f in features), None
        if doc is not None:
            h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc, n_words, len(features), weight, score, None])
    candidates = sorted((r for r in rows if r[1] >= 20 and r[4] is not None), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("piece", [1 << 20, 7])
def test_draws_match_a_plain_statement(spark, monkeypatch, piece):
    monkeypatch.setattr(resampling, "_PIECE", piece)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(50)] + ["Émile", "naïve", "漢字", "A1", "x_y", "don't", "@[`{\x7f"]
    documents = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(60)))) for i in range(200)]
    # Made-up odd rows: no text, no id, a repeated row, only separators.
    documents += [(900, None), (901, ""), (902, "... --- ..."), (None, "w1 " * 30), (5, "w2 " * 30), (5, "w2 " * 30), (903, "one"), (904, "ONE two")]
    target = [(" ".join(rng.choice(words[:10]) for _ in range(40)),) for _ in range(10)] + [(None,)]
    if piece == 7:  # the workers are other processes, so pieces are compared here
        for _, text in documents:
            found = [(n, b) for n, buckets in resampling.feature_buckets((text or "").encode()) for b in [buckets.tolist()]]
            n_words, features = _features(text)
            assert sum(n for n, _ in found) == n_words
            assert Counter(b for _, own in found for b in own) == Counter(map(_bucket, features))
        return
    got = resample(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(target, "text string"), percent=30)
    assert sorted(map(tuple, got.collect()), key=str) == _expected(documents, target, 30)


def test_empty_tables_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample(empty, empty).count() == 0
    clashing = spark.createDataFrame([(1, "a b " * 20, "x", "y", "z")], "doc_id long, text string, score string, place string, part string")
    row = resample(clashing, empty, percent=100).first()
    assert (row.n_words, row.n_features, row["rank"]) == (40, 117, 1)
