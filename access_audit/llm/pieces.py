"""SentencePiece encoding that keeps the source span of every piece, and decoding.

A SentencePiece model first rewrites the text: at each place the longest entry
of its compiled character map that fits is replaced, an initial space may be
added and spaces become ``▁``. ``Normalizer`` does this rewriting and records
for every byte of the result the byte of the source it comes from. The pieces
of a text follow one another without gaps in the rewritten text, so their
lengths alone project each piece to a span of bytes of the original text.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from access_audit.llm.text import slices

_SPACE = "▁"
_MARK = _SPACE.encode()
_FIRST_SPACE = re.compile(r"(?<! ) ")
_MAX_CHUNKS = 100_000
_CHUNKS_AT_ONCE = 4096
_SLICE_BYTES = 1 << 17  # the lists of chunks and ids of a slice take many times its size


def _chunks(text: str) -> list[str]:
    """Cut ``text`` at every run of spaces. The first space of a run is left out, the others begin the next chunk."""
    if "  " in text or text.startswith(" "):
        return _FIRST_SPACE.split(" " + text)[1:]
    return text.split(" ") if text else []


def _packed(ids: list[int]) -> bytes:
    """Ids as the bytes of an array, which take a fraction of a list's memory."""
    return struct.pack(f"{len(ids)}i", *ids)


class CharacterMap:
    """The compiled character map of a model: a double-array trie of byte strings, then their replacements.

    The first four bytes hold the size of the trie. A unit of the trie holds a
    label (low byte), a leaf flag (bit 8) and the offset to its children; the
    value of an entry is where its replacement starts.
    """

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self._units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if size else []
        self._replacements = blob[4 + size :]

    def __bool__(self) -> bool:
        return bool(self._units)

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 512) >> 6)

    def longest(self, source: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that fits ``source`` at ``start``."""
        units, found = self._units, None
        node = self._offset(units[0])
        for at in range(start, len(source)):
            node ^= source[at]
            unit = units[node]
            if unit & 0x800000FF != source[at]:
                break
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                begin = units[node] & 0x7FFFFFFF
                found = at + 1 - start, self._replacements[begin : self._replacements.index(0, begin)]
        return found


class Normalizer:
    """A model's rewriting of its input, with the source byte of every rewritten byte."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix = spec.add_dummy_prefix
        self.squeeze = spec.remove_extra_whitespaces
        self.escape = spec.escape_whitespaces
        self.plain = not self.map and not self.squeeze and self.escape

    def __call__(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """The rewritten text, and for each of its bytes (and its end) the offset in ``source``."""
        if self.plain:
            return self._spaces_only(source)
        parts: list[tuple[bytes, int]] = []
        at = 0
        while at < len(source):
            found = self.map.longest(source, at) if self.map else None
            if found is None:
                size = 1
                while at + size < len(source) and source[at + size] & 0xC0 == 0x80:
                    size += 1
                found = size, source[at : at + size]
            parts.append((found[1], at))
            at += found[0]
        mark = _MARK if self.escape else b" "
        out, origins = bytearray(), []
        end = len(source)
        if self.squeeze:
            while parts and not parts[0][0].strip(b" "):
                parts.pop(0)
            while parts and not parts[-1][0].strip(b" "):
                end = parts.pop()[1]
        if self.prefix and parts:
            out += mark
            origins += [parts[0][1]] * len(mark)
        spaced = self.squeeze
        for text, origin in parts:
            for byte in text.lstrip(b" ") if spaced else text:
                unit = mark if byte == 32 else bytes([byte])
                if self.squeeze and byte == 32 and out.endswith(mark):
                    continue
                out += unit
                origins += [origin] * len(unit)
            spaced = self.squeeze and out.endswith(mark)
        if self.squeeze:
            while out.endswith(mark) and len(out) > len(mark) * self.prefix:
                del out[-len(mark) :]
                end = origins[-len(mark)]
                del origins[-len(mark) :]
        return bytes(out), np.array([*origins, end], np.int64)

    def _spaces_only(self, source: bytes) -> tuple[bytes, np.ndarray]:
        if not source:
            return b"", np.zeros(1, np.int64)
        widths = np.where(np.frombuffer(source, np.uint8) == 32, len(_MARK), 1)
        origins = np.repeat(np.arange(len(source)), widths)
        lead = [0] * len(_MARK) if self.prefix else []
        return (_MARK if self.prefix else b"") + source.replace(b" ", _MARK), np.concatenate([lead, origins, [len(source)]]).astype(np.int64)


class PieceEncoder:
    """Encodes texts with a SentencePiece model, without sampling; an end id closes every text."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalizer = Normalizer(proto.normalizer_spec)
        self.end_id = self.processor.eos_id()
        byte, unknown = 6, 2
        # Length of each piece in the rewritten text; 0 for pieces whose length depends on the text.
        self._lengths = np.array([1 if p.type == byte else 0 if p.type in (unknown, 3) else len(p.piece.encode()) for p in proto.pieces], np.int64)
        # Bytes of the source under each piece where rewriting only turns spaces into marks.
        self._plain_lengths = self._lengths - [(len(_MARK) - 1) * p.piece.count(_SPACE) for p in proto.pieces]
        inner = any(_SPACE in p.piece.lstrip(_SPACE) for p in proto.pieces)
        self._by_chunk = self.normalizer.plain and self.normalizer.prefix and not inner and proto.trainer_spec.model_type == 2
        self._lone_space = {"": _packed([self.processor.piece_to_id(_SPACE)])}
        self._end = _packed([self.end_id])
        self._known = dict(self._lone_space)
        self._older: dict[str, bytes] = {}
        self._decimals = np.array([f"{i} " for i in range(len(proto.pieces))], "S")

    def encode(self, texts: list[str]) -> list[list[int]]:
        """For each text its ids and the end id."""
        return [ids.tolist() for ids in self.encode_arrays(texts)]

    def encode_arrays(self, texts: list[str]) -> list[np.ndarray]:
        """For each text an array of its ids and the end id.

        Where no piece of the model reaches across the start of a run of
        spaces, texts are cut there, each distinct chunk is encoded once and
        later texts reuse its ids.
        """
        if not self._by_chunk:
            return [np.array(ids, np.int32) for ids in self.processor.encode(texts, add_eos=True, num_threads=1)]
        cut = [None if _SPACE in t else _chunks(t) for t in texts]
        self._learn(set(chain.from_iterable(filter(None, cut))))
        ids_of = self._known.__getitem__
        return [
            np.array(self.processor.encode(text, add_eos=True), np.int32)
            if chunks is None
            else np.frombuffer(b"".join(map(ids_of, chunks)) + self._end, np.int32)
            for text, chunks in zip(texts, cut)
        ]

    def _learn(self, chunks: set[str]) -> None:
        """Make the ids of all ``chunks`` known. When there are many, those not met for longest are forgotten."""
        if len(self._known) > _MAX_CHUNKS:
            self._older, self._known = self._known, dict(self._lone_space)
        known, older = self._known, self._older
        new = []
        for chunk in chunks.difference(known):
            if chunk in older:
                known[chunk] = older[chunk]
            else:
                new.append(chunk)
        # The library puts a space before each text it encodes, which here is the one left out of the chunk.
        for start in range(0, len(new), _CHUNKS_AT_ONCE):
            part = new[start : start + _CHUNKS_AT_ONCE]
            known.update(zip(part, map(_packed, self.processor.encode(part, num_threads=1))))

    def written(self, ids: np.ndarray) -> bytes:
        """Decimal ids, joined by one space."""
        padded = self._decimals[ids].view(np.uint8)
        return padded[padded != 0].tobytes()[:-1]

    def spans(self, text: str, ids: list[int] | np.ndarray) -> np.ndarray:
        """Byte offsets of ``text`` between which its pieces lie: piece i covers [spans[i], spans[i + 1]).

        The end id covers nothing. Pieces made of one replaced character share its span's start.
        """
        if self.normalizer.plain and self.normalizer.prefix and _SPACE not in text:
            ends = np.cumsum(self._plain_lengths[ids]) - 1
            if len(ids) > 1 and ends[-2] == len(text.encode()):
                ends[-1] = ends[-2]
                return np.concatenate([[0], ends])
        rewritten, origins = self.normalizer(text.encode())
        lengths = self._lengths[ids[:-1]]
        if not lengths.all():
            surfaces = self.processor.encode(text, out_type="immutable_proto").pieces
            lengths = np.array([len(p.surface.encode()) if not n else n for p, n in zip(surfaces, lengths)], np.int64)
        ends = np.concatenate([[0], np.cumsum(lengths), [len(rewritten)]]).astype(np.int64)
        return origins[np.minimum(ends, len(rewritten))]

    def decode(self, ids: list[int] | np.ndarray) -> str:
        return self.processor.decode(ids)


def _broadcast(documents: DataFrame, model_file: str):
    with open(model_file, "rb") as file:
        return documents.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``offsets`` of every whole text of ``documents``.

    ``offsets`` has one entry more than ``ids``: piece i covers the bytes from
    ``offsets[i]`` to ``offsets[i + 1]`` of the text in UTF-8. A null counts as an
    empty text, whose only id is the end id.
    """
    model = _broadcast(documents, model_file)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model.value)
        for batch in slices(batches, max_bytes=_SLICE_BYTES):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = encoder.encode_arrays(texts)
            offsets = [encoder.spans(t, i) for t, i in zip(texts, ids)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(offsets, pa.list_(pa.int64()))],
                names=["doc_id", "ids", "offsets"],
            )

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>, offsets array<bigint>")


def encoding_digests(documents: DataFrame, model_file: str) -> DataFrame:
    """Per document the number of ids, digests of the ids and of the text decoded from them, and the bytes its pieces cover.

    Made in the tasks that encode, so the ids themselves need not be stored to compare two corpora or two versions of a model.
    """
    model = _broadcast(documents, model_file)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model.value)
        for batch in slices(batches, max_bytes=_SLICE_BYTES):
            counts, id_digests, text_digests, covered = [], [], [], []
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for text, ids in zip(texts, encoder.encode_arrays(texts)):
                offsets = encoder.spans(text, ids)
                counts.append(len(ids))
                id_digests.append(hashlib.sha256(encoder.written(ids)).hexdigest())
                text_digests.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
                covered.append(int(offsets[-1] - offsets[0]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(id_digests), pa.array(text_digests), pa.array(covered, pa.int64())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "n_bytes_covered"],
            )

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, n_bytes_covered bigint"
    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(digest, schema)
