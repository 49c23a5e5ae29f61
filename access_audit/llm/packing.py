"""Packing tokenized documents into fixed-length training sequences.

Texts are tokenized with a byte-level BPE vocabulary, an end-of-text id is
added to each, and documents longer than a sequence are split into full
sequences and a rest, so no id is lost. Segments are placed by best-fit
decreasing: the longest first, each into the open sequence with the least room
that still holds it. A segment tree over the amounts of free room finds that
sequence in logarithmic time.

Each output row is one sequence: its ids as a little-endian 16-bit array
(padded with the end id), the cumulative lengths of its segments, the document
and offset each segment comes from, and position ids that start again at 0 in
each segment. Packing works on blocks of documents inside a task, so it needs
no shuffle and a lost task is simply repeated; each block leaves at most a few
part-filled sequences.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from access_audit.llm.text import slices

SEQUENCE_LENGTH = 2048
BLOCK_IDS = 1 << 22

# How the vocabulary's authors cut text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer stretches of white space overflow the stack of the pattern's matcher.
_LONG_GAP = 100_000

PACKED_SCHEMA = (
    "n_ids int, ids binary, position_ids binary, cumulative_lengths array<int>, doc_ids array<bigint>, doc_offsets array<bigint>"
)


class ByteBpe:
    """Encoder for a file of base64 tokens and ranks (fewer than 65,536, so that an id takes two bytes)."""

    def __init__(self, rank_file: bytes):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.end_id = max(ranks.values()) + 1
        if self.end_id > 65_535:
            raise ValueError("the vocabulary needs ids of more than 16 bits")
        self._encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` and the end id. White space of over 100,000 characters is encoded in portions of that length."""
        cuts = [match.end() for match in re.finditer(rf"\s{{{_LONG_GAP}}}", text)] if len(text) > _LONG_GAP else []
        ids = [i for begin, end in zip([0, *cuts], [*cuts, len(text)]) for i in self._encoding.encode_ordinary(text[begin:end])]
        ids.append(self.end_id)
        return np.array(ids, "<u2")

    def decode(self, ids: list[int]) -> str:
        return self._encoding.decode(ids)


class RoomTree:
    """A segment tree that counts open sequences by free room and finds the least room of at least a given size."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        self._open[room].append(sequence)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (sequence, room) of the tightest fit, or None if no open sequence has the room."""
        count, node = self._count, size + self._leaves
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._change(room, -1)
        return self._open[room].pop(), room


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Assign segments of the given sizes (each at most ``capacity``) to sequences; returns their indexes."""
    sequences: list[list[int]] = []
    rooms = RoomTree(capacity)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = rooms.take(size)
        if found is None:
            found = len(sequences), capacity
            sequences.append([])
        sequence, room = found
        sequences[sequence].append(i)
        if room > size:
            rooms.add(sequence, room - size)
    return sequences


def _pack(encoded: list[tuple[int | None, np.ndarray]], length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    segments = [(doc, at, ids[at : at + length]) for doc, ids in encoded for at in range(0, len(ids), length)]
    sequences = best_fit_decreasing(np.array([len(s[2]) for s in segments], np.int64), length)
    for first in range(0, len(sequences), 1024):
        rows = []
        for members in sequences[first : first + 1024]:
            own = [segments[i] for i in members]
            ids = np.full(length, end_id, "<u2")
            ends = np.cumsum([len(s[2]) for s in own])
            ids[: ends[-1]] = np.concatenate([s[2] for s in own])
            bounds = np.concatenate([[0], ends, [length]])
            positions = np.arange(length) - np.repeat(bounds[:-1], np.diff(bounds))
            rows.append((int(ends[-1]), ids.tobytes(), positions.astype("<u2").tobytes(), [0, *ends.tolist()], [s[0] for s in own], [s[1] for s in own]))
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
        names = [column.split()[0] for column in PACKED_SCHEMA.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def pack_documents(documents: DataFrame, rank_file: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack the ids of all whole texts of ``documents`` (doc_id, text) into sequences of ``length`` ids.

    A null or empty text is a segment that holds only the end id. ``rank_file``
    is the path of the vocabulary on the machine that plans the job; its
    contents travel to the tasks.
    """
    if not 1 < length <= 65_536:
        raise ValueError("length must be from 2 to 65536")
    with open(rank_file, "rb") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteBpe(vocabulary.value)
        block, held = [], 0
        for batch in slices(batches):
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = tokenizer.encode(text or "")
                block.append((doc, ids))
                held += len(ids)
                if held >= BLOCK_IDS:
                    yield from _pack(block, length, tokenizer.end_id)
                    block, held = [], 0
        if block:
            yield from _pack(block, length, tokenizer.end_id)

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(pack, PACKED_SCHEMA)
