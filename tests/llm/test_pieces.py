import hashlib
import os
import tracemalloc
from collections import Counter

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from access_audit.llm import pieces
from access_audit.llm.pieces import Normalizer, PieceEncoder, encoding_digests

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    "", " ", "  ", "a", " a", "a ", "a  b   c ", "one two\nthree\n\n four", "\n", "tab\there", "naïve café ß 東京 😀 \U0001f9ff",
    "mark ▁ inside ▁▁x", "</s> <s> <unk> <0x0A>", "x" * 500, "word " * 300, "é     ﻿\u0000 end",
]


@pytest.fixture(scope="module")
def encoder():
    with open(MODEL, "rb") as file:
        return PieceEncoder(file.read())


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.mark.parametrize("text", TEXTS)
def test_ids_and_decoded_text_equal_the_library(encoder, library, text):
    [ids] = encoder.encode([text])
    assert ids == library.encode(text, add_eos=True)
    assert encoder.decode(ids) == library.decode(ids)


def test_known_chunks_take_little_memory():
    with open(MODEL, "rb") as file:
        encoder = PieceEncoder(file.read())
    text = " ".join(f"{i * 7919:08d}" for i in range(20_000))  # made-up words, all different
    tracemalloc.start()
    try:
        encoder.encode([text])
        kept, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(encoder._known) > 20_000
    assert kept / len(encoder._known) < 250


def test_words_in_use_are_encoded_once(monkeypatch):
    with open(MODEL, "rb") as file:
        encoder = PieceEncoder(file.read())
    library, encoded = encoder.processor, Counter()

    class Counting:
        def encode(self, texts, **options):
            encoded.update(texts)
            return library.encode(texts, **options)

    encoder.processor = Counting()
    monkeypatch.setattr(pieces, "_MAX_CHUNKS", 100)
    for i in range(40):  # made-up words, all different but for one
        text = " ".join(["common", *(f"{i}x{k}" for k in range(30))])
        assert encoder.encode([text]) == [library.encode(text, add_eos=True)]
    assert encoded["common"] == 1
    assert len(encoder._known) < 200


def test_digests_equal_those_of_the_library(spark, library):
    rows = [*enumerate(TEXTS), (100, None), (None, "no id"), (0, "same id")]
    found = encoding_digests(spark.createDataFrame(rows, "doc_id long, text string"), MODEL).collect()
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_eos=True)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids))]
        expected.append((doc_id, len(ids), *digests, len((text or "").encode())))
    assert Counter(map(tuple, found)) == Counter(expected)


@pytest.mark.parametrize("text", TEXTS)
def test_spans_tile_the_source_bytes(encoder, text):
    [ids] = encoder.encode([text])
    spans = encoder.spans(text, ids)
    assert len(spans) == len(ids) + 1
    assert spans[0] == 0 and spans[-1] == len(text.encode())
    assert (spans[1:] >= spans[:-1]).all()


@pytest.mark.parametrize("text", ["a b", "  ﬁne  ＡＢＣ １２３ ", "カﾞ é x y", "", "   ", "½ ㌔ \t tab\nline", "ひらがな　全角"])
def test_character_map_rewrites_as_the_library(text):
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(library.serialized_model_proto())
    rewritten, origins = Normalizer(proto.normalizer_spec)(text.encode())
    assert rewritten.decode() == library.normalize(text)
    assert len(origins) == len(rewritten) + 1
