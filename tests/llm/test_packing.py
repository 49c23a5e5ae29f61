import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from access_audit.llm import packing

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@given(st.lists(st.integers(1, 50), max_size=80))
@settings(deadline=None, max_examples=200)
def test_best_fit_decreasing_equals_a_linear_search(sizes):
    rooms: list[int] = []
    for size in sorted(sizes, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= size]
        if fits:
            rooms[min(fits, key=lambda i: rooms[i])] -= size
        else:
            rooms.append(50 - size)
    sequences = packing.best_fit_decreasing(np.array(sizes, np.int64), 50)
    assert sorted(i for s in sequences for i in s) == list(range(len(sizes)))
    assert sorted(50 - sum(sizes[i] for i in s) for s in sequences) == sorted(rooms)


@given(st.text(st.sampled_from("ab'sé1 \n\t\x1c .!　东"), max_size=30))
@settings(deadline=None, max_examples=300)
def test_ids_equal_encoding_the_whole_text(text):
    assert bpe().encode(text).tolist() == [*plain().encode_ordinary(text), 50256]


_made = {}


def bpe():
    if "bpe" not in _made:
        with open(RANKS, "rb") as file:
            _made["bpe"] = packing.ByteBpe(file.read())
    return _made["bpe"]


def plain():
    if "plain" not in _made:
        import base64

        with open(RANKS, "rb") as file:
            ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}
        _made["plain"] = tiktoken.Encoding("plain", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _made["plain"]


def test_packed_sequences_give_back_every_text(spark):
    texts = [None, "", "short", "long text " * 200, "x y z\n" * 50, "short"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = packing.pack_documents(docs, RANKS, length=64).collect()
    parts: dict[int, list] = {}
    for row in rows:
        ids, positions = np.frombuffer(row.ids, "<u2"), np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == len(positions) == 64
        for doc, at, a, b in zip(row.doc_ids, row.doc_offsets, row.cumulative_lengths, row.cumulative_lengths[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            parts.setdefault(doc, []).append((at, ids[a:b].tolist()))
    for i, text in enumerate(texts):
        ids = [x for _, part in sorted(parts[i]) for x in part]
        assert ids[-1] == 50256 and bpe().decode(ids[:-1]) == (text or "")


def test_no_documents_give_no_sequences(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0


def test_a_sequence_of_one_id_is_refused(spark):
    with pytest.raises(ValueError):
        packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), RANKS, length=1)


def test_very_long_white_space_survives_encoding():
    text = "a" + " " * 3_000_000 + "b\n" + "\n" * 200_000
    assert bpe().decode(bpe().encode(text)[:-1].tolist()) == text
