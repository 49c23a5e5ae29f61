"""The document operators against brute-force statements of the same rules, on small made-up texts with odd rows."""

import contextlib
import hashlib
import io
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from access_audit.llm import contamination, fingerprints, language, lines, near_duplicates, repeats, toxicity


def _made_up_texts():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeghilnoprst", k=rng.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(30)]
    for source in list(texts[:12]):
        for _ in range(3):
            words = source.split(" ")
            for _ in range(len(words) // 40 + 1):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    passage = " ".join(rng.choices(vocabulary, k=30))
    texts += [f"{t}\n{passage}\n  Shared LINE\t" for t in texts[5:16]]
    texts += [None, "", " \n\t", "one", "ONE", "two words\n\n", "été 東京 " * 40, "x" * 3000, texts[0], texts[0].upper(), " ".join(rng.choices(vocabulary, k=20_000))]
    return texts


TEXTS = _made_up_texts()


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_shingles long, rep string").repartition(3)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _shingles(text):
    words = _words(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected_groups(texts):
    sets = [_shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return [(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)]


def test_near_duplicate_groups_equal_all_pairs(documents):
    rows = near_duplicates.near_duplicate_groups(documents).collect()
    assert sorted(tuple(r) for r in rows) == _expected_groups(TEXTS)


def test_near_duplicate_groups_of_a_family_around_the_threshold(spark, monkeypatch):
    """Copies with one to twelve changed words, so that many are almost but not quite linked, in buckets of several blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_NUMBERS", 600)
    rng = random.Random(8)
    base = [f"word{rng.randrange(10**6)}" for _ in range(150)]
    texts = []
    for _ in range(150):
        words = list(base)
        for place in rng.sample(range(150), rng.randint(1, 12)):
            words[place] = f"other{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    expected = _expected_groups(texts)
    assert 5 < sum(kept for *_, kept in expected) < 145
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicates.near_duplicate_groups(documents).collect()) == expected


def test_repeated_lines_are_dropped(documents):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    counts = Counter(k for t in TEXTS for k in {key(line) for line in (t or "").split("\n")})
    expected = {}
    for i, t in enumerate(TEXTS):
        whole = (t or "").split("\n")
        kept = [line for line in whole if not key(line) or counts[key(line)] < 10]
        expected[i] = ("\n".join(kept), len(whole), len(whole) - len(kept))
    rows = lines.drop_repeated_lines(documents).select("doc_id", "text", "lines.*").collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows} == expected
    assert sum(e[2] for e in expected.values()) > 10


def test_repeated_passages_are_cut(documents):
    seen, expected = set(), {}
    for i, t in enumerate(TEXTS):
        data = (t or "").encode()
        own = [data[s : s + 50] for s in range(len(data) - 49)]
        gone = {b for s, string in enumerate(own) if string in seen for b in range(s, s + 50)}
        seen |= set(own)
        expected[i] = (len(data), bytes(c for b, c in enumerate(data) if b not in gone), sum(b - 1 not in gone for b in gone))
    rows = repeats.remove_repeats(documents).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.removed)) for r in rows} == expected


def test_texts_stay_in_place_while_passages_are_looked_for(spark, documents, monkeypatch):
    joined, with_found = [], repeats._with_found
    monkeypatch.setattr(repeats, "_with_found", lambda *how: joined.append(with_found(*how)) or joined[-1])
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        repeats.remove_repeats(documents)
        plans = io.StringIO()
        with contextlib.redirect_stdout(plans):
            for df in joined:
                df.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plans.getvalue())
    assert len(joined) == len(moved) == 3
    assert not any("offsets#" in columns for columns in moved)


def test_copies_move_only_the_bytes_on_which_they_can_part(spark):
    rng = random.Random(6)
    base = rng.choices("abcdefghijklmnopqrstuvwxyz", k=20_000)
    # Made-up copies of one text, each with a changed letter of its own.
    texts = ["".join([*base[:at], "-", *base[at + 1 :]]) for at in rng.sample(range(20_000), 20)]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        blocks = repeats._stored_blocks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1))
        suffixes = repeats._suffixes(blocks, repeats.MIN_BYTES)
        packed = [F.length(name) for name, kind in suffixes.dtypes if kind == "binary"]
        moved = suffixes.agg(F.sum(sum(packed[1:], packed[0]))).first()[0]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert 0 < moved < 0.1 * sum(map(len, texts))


def test_passages_of_rows_that_share_an_id(spark):
    passage, other = "".join(map(str, range(40))), "".join(map(chr, range(200, 260)))
    # Made-up rows: one id with a copy and with another text, a row without id, a null.
    rows = [(3, passage), (3, passage), (3, "new " + other), (3, other), (7, "x" + passage + "y"), (9, other), (None, passage), (1, None)]
    documents = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, block long")
    found = sorted((r.doc_id, bytes(r.kept).decode(), [tuple(s) for s in r.removed]) for r in repeats.remove_repeats(documents).collect())
    assert found == [
        (1, "", []), (3, passage, []), (3, passage, []), (3, "new " + other, []), (3, other, []),
        (7, "xy", [(1, 1 + len(passage))]), (9, "", [(0, len(other.encode()))]),
    ]


def test_maximal_repeats_have_all_their_occurrences(spark):
    rng = random.Random(4)
    base = "".join(rng.choices("abcdefgh ", k=400))
    texts = [base, "x" + base[:200] + "y" + base[200:], base[100:] + base[:150], base, "é" * 40 + base[50:300], "z" * 70, "z" * 64, None, "short"]
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d, text in enumerate(data):
        for start in range(len(text)):
            for end in range(start + 50, len(text) + 1):
                seen.setdefault(text[start:end], []).append((d, start))

    def differ(string, places, step):
        sides = [data[d][s - 1 : s] if step < 0 and s else data[d][s + len(string) : s + len(string) + 1] if step > 0 else b"" for d, s in places]
        return b"" in sides or len(set(sides)) > 1

    expected = sorted(
        (len(string), places) for string, places in seen.items()
        if len({d for d, _ in places}) > 1 and differ(string, places, -1) and differ(string, places, 1)
    )
    found = {}
    for r in repeats.maximal_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found.setdefault((r.repeat_id, r.n_bytes), []).append((r.doc_id, r.start))
    assert sorted((n, sorted(places)) for (_, n), places in found.items()) == expected
    assert len(expected) > 10


def test_contained_items_equal_a_full_comparison(spark, documents):
    items = [" ".join(TEXTS[k].split()[2:22]) for k in (0, 3, 7)] + [None, "", "too short", TEXTS[-1], "Unseen words only here and nowhere else"]
    benchmark = spark.createDataFrame([(i, t, "k") for i, t in enumerate(items)], "item_id long, text string, shingles string")

    def long_runs(text):
        return _shingles(text) if len(_words(text)) >= 5 else set()

    expected = set()
    for d, text in enumerate(TEXTS):
        for q, item in enumerate(items):
            wanted = long_runs(item)
            if wanted and len(wanted & long_runs(text)) >= 0.75 * len(wanted):
                expected.add((d, q, len(wanted), len(wanted & long_runs(text))))
    assert {tuple(r)[:4] for r in contamination.contained_items(documents, benchmark).collect()} == expected
    assert expected


def test_edited_texts_and_fingerprints(documents):
    rows = {r.doc_id: r for r in fingerprints.edit_sensitivity(documents).collect()}
    assert sorted(rows) == list(range(len(TEXTS)))
    for i, text in enumerate(TEXTS):
        text, following = text or "", TEXTS[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        true = len(_shingles(text) & _shingles(edited)) / max(len(_shingles(text) | _shingles(edited)), 1)
        assert abs(rows[i].near_edited - true) < 0.2 or text == edited or not _words(text)
    assert rows[0].fingerprint == rows[TEXTS.index(TEXTS[0], 1)].fingerprint


def test_empty_tables(documents):
    none = documents.limit(0)
    for result in (
        near_duplicates.near_duplicate_groups(none), lines.drop_repeated_lines(none), repeats.remove_repeats(none),
        fingerprints.edit_sensitivity(none), language.with_language(none, language.train(none)),
        toxicity.score_toxicity(none, toxicity.train(none, none.withColumn("toxic", F.lit(1)))),
    ):
        assert result.count() == 0


def test_held_out_language_and_toxicity(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ka", "to", "mi", "ru", "se"], "bb": ["ström", "und", "keit", "ach"], "cc": ["tion", "ment", "ou", "eux"]}
    rows = []
    for i in range(300):
        lang = rng.choice(sorted(syllables))
        words = ["".join(rng.choices(syllables[lang], k=3)) for _ in range(60)]
        toxic = i % 4 == 0
        if toxic:  # made-up insults, the held-out ones with inserted characters
            words[10] = words[30] = "blorgface" if i < 200 else "blo-rgf.ace"
        rows.append((i, " ".join(words), lang, int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    seen, unseen = table.where("doc_id < 200"), table.where("doc_id >= 200")
    found = language.with_language(unseen, language.train(seen)).where("language.lang_pred = lang").count()
    assert found == 100
    scored = toxicity.score_toxicity(unseen, toxicity.train(seen, seen)).join(unseen, "doc_id").collect()
    assert min(r.score for r in scored if r.toxic) > max(r.score for r in scored if not r.toxic)
