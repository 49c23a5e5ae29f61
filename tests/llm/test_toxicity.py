"""The string kernel and its machine, against a plain search for runs of letters."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from access_audit.llm import toxicity
from access_audit.llm.toxicity import Landmarks, score_toxicity, train


def _runs(text):
    """Runs of four letters (or a beginning of a word and three) that skip at most two characters, and their prices."""
    padded = " " * 5 + text + " " * 5
    found = {}
    for places in combinations(range(len(padded)), 4):
        skipped = places[3] - places[0] - 3
        letters = "".join(padded[p] for p in places)
        if skipped <= 2 and letters[1:].isalpha():
            found[letters] = found.get(letters, 0) + toxicity.DECAY**skipped
    return found


def test_kernel_matches_a_plain_search():
    landmarks, words = ["grumbel", "snorp", "baba"], ["grumbel", "gru-mbel", "snoorp", "babababa", "other", "xx"]
    got = Landmarks(landmarks).kernel(words)
    for i, word in enumerate(words):
        for j, landmark in enumerate(landmarks):
            a, b = _runs(word), _runs(landmark)
            length = sum(v * v for v in b.values()) ** 0.5
            assert got[i, j] == pytest.approx(sum(a[k] * b.get(k, 0) for k in a) / length, rel=1e-5)


def test_scores_add_up_the_weights_in_the_worst_window():
    weights = np.random.default_rng(4).normal(size=1 << 20).astype(np.float32)
    everything = np.arange(1 << 20)
    weights[toxicity._is_void(everything)] = 0
    code = {" ": 0, **{chr(97 + i): i + 1 for i in range(26)}}

    def weight_at(padded, place):
        total = 0.0
        for rest in combinations(range(place + 1, place + 6), 3):
            if rest[2] - place - 3 <= 2:
                run = sum(code[padded[p]] << shift for p, shift in zip((place, *rest), (15, 10, 5, 0)))
                total += weights[run] * toxicity.DECAY ** (rest[2] - place - 3)
        return total

    texts = ["some harmless words", "a", "", "more words with  gaps in them"]
    got = toxicity.ToxicityModel(weights).worst_windows(pa.array(texts))
    for text, worst in zip(texts, got):
        padded = " " * 5 + text + " " * 30
        at = [weight_at(padded, p) for p in range(len(text) + 13)]
        sums = [sum(at[max(0, p + 1 - toxicity.WINDOW) : p + 1]) for p in range(len(at))]
        assert worst == pytest.approx(max(0, *sums), abs=1e-3)


def test_odd_labels_and_texts(spark):
    # Made-up texts and labels: repeated rows, contradicting labels, nulls, no text.
    names = [3 * chr(97 + i % 26) + 2 * chr(97 + i // 26) for i in range(90)]
    rows = [(i, f"plain words about {name} here. " + (f"{name} grumbelsnort." if i % 3 == 0 else "")) for i, name in enumerate(names)]
    rows += [(3, rows[3][1]), (200, None), (201, ""), (None, "grumbelsnort"), (202, "x" * 300_000)]
    labels = [(i, int(i % 3 == 0)) for i in range(60)] + [(0, 0), (1, None), (None, 1), (200, 1), (999, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    model = train(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = [(r.doc_id, r.score) for r in score_toxicity(documents, model).collect()]
    assert len(scores) == len(rows)
    assert all((score > 0.5) == (doc is None or (doc < 90 and doc % 3 == 0)) for doc, score in scores)
    only_clean = train(documents, spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int"))
    assert {r.score for r in score_toxicity(documents, only_clean).collect()} == {0.25}
