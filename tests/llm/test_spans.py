"""Removal of repeated runs of words, against a plain-Python version."""

import random
import re
from collections import Counter

from access_audit.llm.spans import remove_repeated_spans


def _expected(texts, width):
    split = [re.findall("[^\x20\x09-\x0d]+", text or "") for text in texts]
    runs = Counter(tuple(w[i : i + width]) for w in split for i in range(len(w) - width + 1))
    for w in split:
        covered = [False] * len(w)
        for i in range(len(w) - width + 1):
            if runs[tuple(w[i : i + width])] > 1:
                covered[i : i + width] = [True] * width
        yield len(w), " ".join(x for x, c in zip(w, covered) if not c)


def _check(spark, rows, schema="doc_id long, text string", width=20):
    frame = spark.createDataFrame(rows, schema)
    got = sorted((r.doc_id is not None, r.doc_id or 0, r.n_words, r.kept) for r in remove_repeated_spans(frame, width).collect())
    texts = [row[1] for row in rows]
    expected = sorted((row[0] is not None, row[0] or 0, n, kept) for row, (n, kept) in zip(rows, _expected(texts, width)))
    assert got == expected
    return got


def test_random_texts_with_shared_passages_match_a_plain_search(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["É", "Éa", "W1", "漢字"]
    passages = [[rng.choice(words) for _ in range(rng.randrange(15, 80))] for _ in range(6)]
    rows = []
    for doc in range(150):
        text = []
        for _ in range(rng.randrange(4)):
            text += [rng.choice(words) for _ in range(rng.randrange(30))]
            passage = rng.choice(passages)
            begin = rng.randrange(len(passage))
            text += passage[begin : begin + rng.randrange(10, 90)]
            if rng.random() < 0.3:
                text[rng.randrange(len(text))] = "edited"
        rows.append((doc, rng.choice([" ", "\n", " \t "]).join(text)))
    got = _check(spark, rows)
    assert sum(n for _, _, n, _ in got) > sum(len(kept.split()) for *_, kept in got) > 0


def test_odd_rows(spark):
    long = " ".join(str(i * i) for i in range(60))
    rows = [
        (1, None), (2, ""), (3, " \n "), (4, "one word"),
        (5, long), (5, long), (5, long + " more"),  # one id, both copies and another text
        (None, long + " again"), (None, "short"),
        (6, "la " * 100), (7, "a b " * 50), (8, "Upper case " + "x y z " * 4), (9, long.upper().replace("1", "I")),
    ]
    _check(spark, rows)


def test_a_repeat_within_one_very_long_text(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    text = f"{passage} " + " ".join(f"n{i}" for i in range(300_000)) + f" {passage}\x00"
    rows = remove_repeated_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(s.start, s.end) for s in rows[0].removed] == [(0, 39), (300_040, 300_079)]


def test_empty_table_and_clashing_columns(spark):
    assert remove_repeated_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = " ".join(map(str, range(40)))
    names = "doc_id long, text string, mark string, first string, size string, anchor string, path string, repeated string, _doc string"
    rows = remove_repeated_spans(spark.createDataFrame([(1, text, *"abcdefg"), (2, text, *"abcdefg")], names)).collect()
    assert [(r.n_words, r.kept) for r in rows] == [(40, ""), (40, "")]
