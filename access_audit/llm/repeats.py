"""Passages that several documents share, found with enhanced suffix arrays, and their removal.

A corpus is too large for one suffix array, so suffixes are first dealt out so
that equal ones meet. Every string of ``length`` bytes contains a few-byte anchor
chosen by its content alone (the least hash among the places it could start at),
hence all copies of the string choose the same anchor. Neighbouring strings with
the same anchor are handled together, as a path.

1. Texts are packed into blocks of about a megabyte and stored once, dealt out by
   block. What later steps find in a block moves to its text, never the text to it.
2. Anchors are dealt out by hash; those found only once are dropped. That leaves
   the parts of the texts that can repeat at all.
3. For each remaining path, its bytes are dealt out by the anchor's hash. Where all
   paths of an anchor are equal, they repeat as a whole and go on as part of a longer
   repeat. Where they differ, one path of each kind is compared string by string. This
   tells the places that repeat, and those where a maximal repeat can begin or end: its
   occurrences follow on different bytes, or are followed by them.
4. The suffixes that begin there are dealt out by the anchor of their first ``length``
   bytes, as far as the text goes on repeating. Of their text only the bytes after possible
   ends are sent, as copies agree on all others. Each bucket sorts them into a suffix array
   with the common prefixes of neighbours. A scan with a stack yields the
   intervals of suffixes that share a prefix; those with different left
   neighbours are the maximal repeats, with all their occurrences.
5. Every occurrence of a repeat outside its least document is cut from the texts.

Numbers move between the steps as compressed arrays, one row for a bucket and
block, since a row for each of billions of anchors would cost more than the work
itself. There are as many buckets as shuffle partitions, so that setting bounds the
memory of a task. Repeats stay intervals of their suffix array until their occurrences
are asked for one by one, as nested repeats share them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_audit.llm.storage import store, store_dealt
from access_audit.llm.text import mix, slices, utf8

MIN_BYTES = 50
ANCHOR_BYTES = 24

_END = np.uint8(255)  # never part of UTF-8
_STEP = 32
_FACTORS = np.random.default_rng(4243).integers(1, 2**62, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Block(NamedTuple):
    """Some documents: their bytes end to end, where each begins (and the last ends), and their ids."""

    number: int
    data: np.ndarray
    offsets: np.ndarray
    docs: np.ndarray
    found: list[dict[str, bytes]]


def _pack(values: np.ndarray | bytes) -> bytes:
    return zstandard.compress(values if isinstance(values, bytes) else values.tobytes())


def _unpack(packed: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), kind)


def _packed_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(slices(batches)):
        data, offsets = utf8(batch.column("text"))
        docs = batch.column("doc_id").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_pylist([{"block": first + number, "data": _pack(data), "offsets": _pack(offsets), "docs": _pack(docs)}])


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield Block(row["block"], _unpack(row["data"], "u1"), _unpack(row["offsets"], "i8"), _unpack(row["docs"], "i8"), row.get("found") or [])


def _eights(data: np.ndarray) -> np.ndarray:
    """A mixed number for the eight bytes at each place, along the last axis."""
    return mix(np.lib.stride_tricks.sliding_window_view(data, 8, axis=-1).copy().view("<u8")[..., 0])


def _string_hashes(eights: np.ndarray, length: int) -> np.ndarray:
    """64-bit hashes of all strings of ``length`` bytes, along the last axis."""
    n = eights.shape[-1] - length + 8
    total = np.zeros((*eights.shape[:-1], max(n, 0)), np.uint64)
    for k, at in enumerate([*range(0, length - 8, 8), length - 8]):
        total += eights[..., at : at + n] * _FACTORS[k]
    return total


def _row_hashes(rows: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes of each row, some thousand rows at a time, as they take many times their size."""
    return np.concatenate([_string_hashes(_eights(part), length) for part in np.array_split(rows, len(rows) // 8192 + 1)])


def _paths(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place of the anchor, first and last string, and hash of the anchor of each path."""
    data, none = block.data, np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, np.zeros(0, np.uint64)
    hashes = _string_hashes(_eights(data), ANCHOR_BYTES)
    bits = np.uint64(max(22, len(data).bit_length()))
    least = mix(hashes) >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    width, span = length - ANCHOR_BYTES + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    anchor = (least & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    inside = np.ones(len(anchor) + length, bool)
    for end in block.offsets[1:].tolist():
        inside[max(end - length + 1, 0) : end] = False
    starts = np.flatnonzero(inside[: len(anchor)])
    anchor = anchor[starts]
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(anchor))[: len(first)] - 1
    place = anchor[first]
    return place, starts[first], starts[last], mix(hashes[place])


def _by_bucket(bucket: np.ndarray, block: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket, with its part of every column."""
    order = np.argsort(bucket, kind="stable")
    numbers, first = np.unique(bucket[order], return_index=True)
    parts = {name: np.split(values[order], first[1:]) if len(numbers) else [] for name, values in columns.items()}
    return pa.RecordBatch.from_arrays(
        [pa.array(numbers, pa.int64()), pa.array(np.full(len(numbers), block)), *(pa.array(map(_pack, part), pa.binary()) for part in parts.values())],
        names=["bucket", "block", *columns],
    )


def _joined(table: pa.Table, name: str, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The arrays of all rows end to end, and where each begins (and the last ends)."""
    parts = [_unpack(part, kind) for part in table.column(name).to_pylist()]
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def _steps(values: np.ndarray) -> np.ndarray:
    """The steps between values, all their low bytes first, which packs better than the values."""
    return np.diff(values, prepend=0).astype("<i4").view("u1").reshape(-1, 4).T.copy()


def _summed(table: pa.Table, name: str) -> np.ndarray:
    """The values of all rows end to end, from their ``_steps``."""
    parts = (_unpack(part, "u1").reshape(4, -1).T.copy().view("<i4")[:, 0] for part in table.column(name).to_pylist())
    return np.concatenate([np.cumsum(part, dtype=np.int32) for part in parts])


def _find_anchors(length: int, buckets: int) -> Callable:
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            key = _paths(block, length)[3]
            yield _by_bucket((key % np.uint64(buckets)).astype(np.int64), block.number, {"keys": (key >> np.uint64(32)).astype(np.uint32)})

    return find


def _repeated_anchors(table: pa.Table) -> pa.Table:
    """For each block a bit for every anchor it has in the bucket, in the order of the text."""
    keys, bounds = _joined(table, "keys", "u4")
    ranked = np.sort(keys.astype(np.uint64) << np.uint64(32) | np.arange(len(keys), dtype=np.uint64))
    same = np.diff(ranked >> np.uint64(32)) == 0
    repeated = np.zeros(len(keys), bool)
    repeated[ranked[np.append(same, False) | np.append(False, same)] & np.uint64(2**32 - 1)] = True
    parts = [_pack(np.packbits(repeated[a:b])) for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "repeated": pa.array(parts, pa.binary())})


def _cut_paths(length: int, buckets: int) -> Callable:
    """For every path with a repeated anchor its bytes and those next to them, and which strings around the anchor it stands for."""
    before = length - ANCHOR_BYTES

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            place, first, last, key = _paths(block, length)
            bucket = (key % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
            wanted = np.zeros(len(place), bool)
            for part in block.found:
                own = order[bounds[part["bucket"]] : bounds[part["bucket"] + 1]]
                wanted[own] = np.unpackbits(_unpack(part["repeated"], "u1"), count=len(own))
            place, first, last, bucket = place[wanted], first[wanted], last[wanted], bucket[wanted]
            padded = np.concatenate([np.zeros(before + 1, np.uint8), block.data, np.zeros(length, np.uint8)])
            around = np.lib.stride_tricks.sliding_window_view(padded, 1 + before + length + 1)[place]
            begins_text, ends_text = np.isin(first, block.offsets), np.isin(last + length, block.offsets)
            spans = np.column_stack([first - place + before, last - place + before, begins_text, ends_text]).astype(np.uint16)
            # What the path does not cover must not tell it from its copies.
            at = np.arange(around.shape[1], dtype=np.uint16)
            around = around * ((at >= spans[:, :1] + spans[:, 2:3]) & (at <= spans[:, 1:2] + length + 1 - spans[:, 3:]))
            yield _by_bucket(bucket, block.number, {"around": around, "spans": spans, "places": place.astype(np.uint32)})

    return cut


def _starts_of_groups(*ranked: np.ndarray) -> np.ndarray:
    differ = np.zeros(max(len(ranked[0]) - 1, 0), bool)
    for values in ranked:
        differ |= values[1:] != values[:-1]
    return np.flatnonzero(np.append(True, differ)) if len(ranked[0]) else np.zeros(0, np.int64)


def _repeated_strings(length: int) -> Callable:
    """For each path, as bits, the strings that occur more than once, and those of them that a maximal repeat can begin or end with."""
    before = length - ANCHOR_BYTES

    def compare(around: np.ndarray, spans: np.ndarray, copies: np.ndarray) -> np.ndarray:
        shifts = np.arange(before + 1)
        valid = (spans[:, :1] <= shifts) & (shifts <= spans[:, 1:2])
        hashes = _row_hashes(around[:, 1:-1], length)[valid]
        order = np.argsort(hashes)
        group = _starts_of_groups(hashes[order])
        sizes = np.diff(np.append(group, len(order)))
        several = np.add.reduceat(np.broadcast_to(copies[:, None], valid.shape)[valid][order], group) > 1

        def differ(beside: np.ndarray, edge: np.ndarray) -> np.ndarray:
            """Whether the bytes beside equal strings differ, or one is at the edge of its text."""
            beside = np.where(edge, np.int16(-1), beside)[valid][order]
            least = np.minimum.reduceat(beside, group)
            return several & ((least < 0) | (least != np.maximum.reduceat(beside, group)))

        begins = differ(around[:, : before + 1], (spans[:, 2:3] > 0) & (spans[:, :1] == shifts))
        ends = differ(around[:, length + 1 :], (spans[:, 3:] > 0) & (spans[:, 1:2] == shifts))
        results = []
        for chosen in (several, begins, ends):
            flags = np.zeros(len(order), np.uint64)
            flags[order] = np.repeat(chosen, sizes)
            bits = np.zeros(valid.shape, np.uint64)
            bits[valid] = flags
            results.append((bits << shifts.astype(np.uint64)).sum(axis=1, dtype=np.uint64))
        return np.column_stack(results)

    def find(table: pa.Table) -> pa.Table:
        (places, bounds), (spans, _), (around, _) = _joined(table, "places", "u4"), _joined(table, "spans", "u2"), _joined(table, "around", "u1")
        n = len(places)
        spans, around = spans.reshape(n, 4), around.reshape(n, -1)
        anchor = _row_hashes(around[:, before + 1 : before + 1 + ANCHOR_BYTES], ANCHOR_BYTES)[:, 0]
        path = _row_hashes(around, around.shape[1])[:, 0] + mix(spans.astype(np.uint64) @ _FACTORS[100:104])
        order = np.lexsort((path, anchor))
        kind_at = _starts_of_groups(anchor[order], path[order])
        copies = np.diff(np.append(kind_at, n))
        one = order[kind_at]
        anchor_at = _starts_of_groups(anchor[one])
        branches = np.repeat(np.diff(np.append(anchor_at, len(one))) > 1, np.diff(np.append(anchor_at, len(one))))
        low, high, head, tail = spans[one].astype(np.uint64).T
        found = np.column_stack([(np.uint64(2) << high) - (np.uint64(1) << low), head << low, tail << high])
        found[copies == 1] = 0
        # Anchors in parts, as the strings of a path take many times its size.
        chosen = np.flatnonzero(branches)
        cuts = anchor_at[np.searchsorted(anchor_at, chosen[50_000::50_000], "right") - 1] if len(chosen) else []
        for part in np.split(chosen, np.searchsorted(chosen, cuts)):
            if len(part):
                found[part] = compare(around[one[part]], spans[one[part]], copies[part])
        marks = np.zeros((n, 3), np.uint64)
        marks[order] = np.repeat(found, copies, axis=0)
        rows = []
        for number, a, b in zip(table.column("block").to_pylist(), bounds[:-1], bounds[1:]):
            kept = np.flatnonzero(marks[a:b, 0]) + a
            rows.append({"block": number, "places": _pack(places[kept]), "marks": _pack(marks[kept].T.copy())})
        return pa.Table.from_pylist(rows, pa.schema([("block", pa.int64()), ("places", pa.binary()), ("marks", pa.binary())]))

    return find


def _cut_suffixes(length: int, buckets: int) -> Callable:
    """The suffixes that maximal repeats can start with, each up to where its text stops repeating.

    Equal strings of ``length`` bytes go on alike except where a maximal repeat can end. So a
    suffix is told by a hash of its first string and by the bytes that follow on such ends.
    """
    before = length - ANCHOR_BYTES

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            data = block.data
            repeated, begins, ends = np.zeros((3, len(data) + before + 1), bool)
            anchor = np.zeros(len(begins), np.int32)
            for part in block.found:
                places, marks = _unpack(part["places"], "u4").astype(np.int64), _unpack(part["marks"], "u8").reshape(3, -1)
                for shift in range(before + 1):
                    own, first, last = (places[bits >> np.uint64(shift) & np.uint64(1) > 0] for bits in marks)
                    repeated[own + shift] = begins[first + shift] = ends[last + shift] = True
                    anchor[first + shift] = first
            # Shifts count from the first place whose string can hold the anchor.
            repeated, begins, ends, anchor = repeated[before:], begins[before:], ends[before:], anchor[before:]
            place = np.flatnonzero(begins)
            if not len(place):
                continue
            gaps = np.flatnonzero(~repeated)
            last = gaps[np.searchsorted(gaps, place)] - 1
            ends[last] = True
            turns = np.flatnonzero(ends)
            follows = np.append(data, _END)[turns + length]
            follows[np.searchsorted(turns, last)] = _END
            anchors = np.lib.stride_tricks.sliding_window_view(data, ANCHOR_BYTES)
            bucket = (mix(_row_hashes(anchors[anchor[place]], ANCHOR_BYTES)[:, 0]) % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((place, last, bucket))
            place, last, bucket = place[order], last[order], bucket[order]
            row = np.searchsorted(block.offsets, place, "right") - 1
            docs, heads = block.docs[row], block.offsets[row].astype(np.int32)
            left = np.where(heads == place, -1, data[place - 1].astype(np.int16)).astype(np.int16)
            strings = _row_hashes(np.lib.stride_tricks.sliding_window_view(data, length)[place], length)[:, 0]
            # Suffixes of one bucket that stop at the same place share their text.
            first = _starts_of_groups(bucket, last)
            turn = np.searchsorted(turns, place)
            sizes = np.searchsorted(turns, last[first]) - turn[first] + 1
            text_at = np.cumsum(sizes) - sizes
            at = np.repeat(text_at - turn[first], np.diff(np.append(first, len(place)))) + turn
            shared = np.repeat(turn[first] - text_at, sizes) + np.arange(sizes.sum())
            bounds, text_at = np.append(_starts_of_groups(bucket), len(bucket)), np.append(text_at, len(shared))
            for begin, end in zip(bounds[:-1], bounds[1:]):
                own, texts = slice(begin, end), shared[slice(*text_at[np.searchsorted(first, [begin, end])])]
                columns = {
                    "text": follows[texts], "turns": _steps(turns[texts]), "strings": strings[own], "docs": docs[own],
                    "heads": heads[own], "places": _steps(place[own]), "left": left[own], "at": _steps(at[own] - at[begin]),
                }
                yield pa.RecordBatch.from_pylist([{"bucket": int(bucket[begin]), "block": block.number} | {name: _pack(values) for name, values in columns.items()}])

    return cut


def suffix_array(text: np.ndarray, starts: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes of ``text`` at ``starts``, and the common prefix of each with the one before it.

    Suffixes of one kind stand together; the first of a kind has no common prefix (-1).
    A suffix ends at the next byte 255, with which ``text`` must end. Suffixes are
    sorted by a few bytes at a time; only those still equal to a neighbour go on.
    """
    ends = np.flatnonzero(text == _END)
    sizes = ends[np.searchsorted(ends, starts)] - starts
    windows = np.lib.stride_tricks.sliding_window_view(np.concatenate([text, np.zeros(_STEP, np.uint8)]), _STEP)
    order, common = np.argsort(kinds), np.full(len(starts), -1)
    slots, group, depth = np.arange(len(starts)), kinds[order], 0
    while len(slots):
        strings = windows[starts[order[slots]] + depth]
        by = np.lexsort((*strings.view(">u8").astype(np.uint64).T[::-1], group))
        order[slots], strings = order[slots[by]], strings[by]
        differ = strings[1:] != strings[:-1]
        together, equal = group[1:] == group[:-1], ~differ.any(axis=1)
        common[slots[1:][together]] = depth + np.where(equal, _STEP, differ.argmax(axis=1))[together]
        depth += _STEP
        tied = np.concatenate([[False], together & equal, [False]])
        going_on = (tied[1:] | tied[:-1]) & (sizes[order[slots]] >= depth)
        group = np.cumsum(~tied[:-1])[going_on]
        slots = slots[going_on]
    common[1:] = np.minimum(common[1:], np.minimum(sizes[order[1:]], sizes[order[:-1]]))
    return order, common


def maximal_intervals(common: np.ndarray, docs: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """First and last suffix and shared bytes of each maximal repeat of several documents, inner intervals before outer ones.

    ``left`` holds the byte before each suffix, -1 at the start of a document.
    """
    found = []
    docs, left = docs.tolist(), left.tolist()
    # Shared bytes, first suffix, least and greatest document, and the left byte (-1 once they differ).
    stack: list[list[int]] = []
    for i, shared in enumerate([*common.tolist()[1:], 0] if len(docs) else []):
        node = [0, i, docs[i], docs[i], left[i]]
        while stack and stack[-1][0] > shared:
            top = stack.pop()
            _join(top, node)
            if top[2] != top[3] and top[4] < 0:
                found.append((top[1], i, top[0]))
            node = top
        if shared < length:
            continue
        if stack and stack[-1][0] == shared:
            _join(stack[-1], node)
        else:
            stack.append([shared, *node[1:]])
    return np.array(found, np.int64).reshape(-1, 3)


def _join(node: list[int], other: list[int]) -> None:
    node[2], node[3] = min(node[2], other[2]), max(node[3], other[3])
    if node[4] != other[4]:
        node[4] = -1


def _scan_suffixes(length: int) -> Callable:
    def scan(table: pa.Table) -> pa.Table:
        columns = {name: _joined(table, name, kind)[0] for name, kind in (("docs", "i8"), ("heads", "i4"), ("left", "i2"))}
        (text, text_at), (strings, bounds) = _joined(table, "text", "u1"), _joined(table, "strings", "u8")
        sizes = np.diff(bounds)
        turns, columns["places"], at = (_summed(table, name) for name in ("turns", "places", "at"))
        at = at + np.repeat(text_at[:-1], sizes)
        order, common = suffix_array(text, at, strings)
        # From bytes on which suffixes can differ to all bytes that they share.
        common = np.where(common < 0, 0, turns[at[order] + common] + length - columns["places"][order])
        columns = {name: values[order] for name, values in columns.items()}
        intervals = maximal_intervals(common, columns["docs"], columns.pop("left"), length)
        columns |= {"owners": np.repeat(table.column("block").to_numpy(), sizes)[order], "intervals": intervals}
        return pa.table({"bucket": table.column("bucket")[:1], **{name: pa.array([_pack(values)], pa.binary()) for name, values in columns.items()}})

    return scan


def _scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            owners, docs, heads, places, intervals = (
                _unpack(row[name], kind) for name, kind in (("owners", "i8"), ("docs", "i8"), ("heads", "i4"), ("places", "i4"), ("intervals", "i8"))
            )
            yield row["bucket"], owners, docs, heads, places.astype(np.int64), intervals.reshape(-1, 3)


def _occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket, _, docs, heads, places, intervals in _scanned(batches):
        for number, (first, last, shared) in enumerate(intervals.tolist()):
            size, own = last + 1 - first, slice(first, last + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, bucket << 40 | number)), pa.array(np.full(size, shared)), pa.array(docs[own]), pa.array(places[own] - heads[own])],
                names=["repeat_id", "n_bytes", "doc_id", "start"],
            )


def _later_occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the occurrences outside the least document of their repeat cover, for each block."""
    for _, owners, docs, _, places, intervals in _scanned(batches):
        covered = np.zeros(len(docs), np.int64)
        for first, last, shared in intervals[::-1].tolist():  # outer intervals first, so the longest repeat stays
            own = docs[first : last + 1]
            covered[first : last + 1][own > own.min()] = shared
        cut = np.flatnonzero(covered)
        cut = cut[np.argsort(owners[cut], kind="stable")]
        bounds = np.append(_starts_of_groups(owners[cut]), len(cut))
        for begin, end in zip(bounds[:-1], bounds[1:]):
            own = cut[begin:end]
            runs = np.column_stack([places[own], places[own] + covered[own]])
            yield pa.RecordBatch.from_pylist([{"block": int(owners[own[0]]), "runs": _pack(runs)}])


def _cut_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        steps = np.zeros(len(block.data) + 1, np.int64)
        for part in block.found:
            runs = _unpack(part["runs"], "i8").reshape(-1, 2)
            np.add.at(steps, runs[:, 0], 1)
            np.add.at(steps, runs[:, 1], -1)
        gone = np.cumsum(steps)[:-1] > 0
        kept, spans = [], []
        for begin, end in zip(block.offsets[:-1], block.offsets[1:]):
            own = gone[begin:end]
            kept.append(block.data[begin:end][~own].tobytes())
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2).tolist()
            spans.append([{"start": first, "end": last} for first, last in edges])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(block.docs),
                pa.array(np.diff(block.offsets)),
                pa.array(kept, pa.binary()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ],
            names=["doc_id", "n_bytes", "kept", "removed"],
        )


def _stored_blocks(documents: DataFrame) -> DataFrame:
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    return store_dealt(docs.mapInArrow(_packed_blocks, "block bigint, data binary, offsets binary, docs binary"), "text-blocks", "block")


def _with_found(blocks: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """Each block with all that was found in it."""
    columns = [name for name in found.columns if name != "block"]
    return blocks.join(found.groupBy("block").agg(F.collect_list(F.struct(*columns)).alias("found")), "block", how)


def _suffixes(blocks: DataFrame, length: int) -> DataFrame:
    """The suffixes that maximal repeats can start with, in a row for each bucket and block."""
    if length <= ANCHOR_BYTES or length - ANCHOR_BYTES > 62:
        raise ValueError(f"length must be more than {ANCHOR_BYTES} and at most {ANCHOR_BYTES + 62}")
    buckets = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    anchors = blocks.mapInArrow(_find_anchors(length, buckets), "bucket bigint, block bigint, keys binary")
    repeated = store(anchors.groupBy("bucket").applyInArrow(_repeated_anchors, "block bigint, bucket bigint, repeated binary"), "repeated-anchors")
    paths = _with_found(blocks, repeated).mapInArrow(
        _cut_paths(length, buckets), "bucket bigint, block bigint, around binary, spans binary, places binary"
    )
    strings = store(paths.groupBy("bucket").applyInArrow(_repeated_strings(length), "block bigint, places binary, marks binary"), "repeated-strings")
    return _with_found(blocks, strings).mapInArrow(
        _cut_suffixes(length, buckets),
        "bucket bigint, block bigint, text binary, turns binary, strings binary, docs binary, heads binary, places binary, left binary, at binary",
    )


def _repeat_intervals(blocks: DataFrame, length: int) -> DataFrame:
    """For each bucket its suffix array (docs, places) and the intervals of it that are maximal repeats."""
    scanned = _suffixes(blocks, length).groupBy("bucket").applyInArrow(
        _scan_suffixes(length), "bucket bigint, docs binary, heads binary, places binary, owners binary, intervals binary"
    )
    return store(scanned, "repeats")


def maximal_repeats(documents: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """All occurrences of every maximal repeat of at least ``length`` bytes that several documents share.

    A repeat is maximal if its occurrences do not all go on with the same byte, on
    either side. Returns a row for each occurrence: ``repeat_id``, ``n_bytes``,
    ``doc_id`` and ``start`` (in bytes of the text in UTF-8). Repeats may
    overlap and hold each other. Rows without ``doc_id`` are left out; rows that share
    a ``doc_id`` count as parts of one document.
    """
    intervals = _repeat_intervals(_stored_blocks(documents), length)
    return intervals.mapInArrow(_occurrences, "repeat_id bigint, n_bytes bigint, doc_id bigint, start bigint")


def remove_repeats(documents: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """Cut every occurrence of a maximal repeat (see ``maximal_repeats``) outside the document with its least ``doc_id``.

    These are the bytes of all strings of ``length`` bytes that also start in a
    document with a smaller ``doc_id``. Returns ``doc_id``, ``n_bytes`` (of the text in
    UTF-8), ``kept`` (the bytes left, end to end; a cut may fall inside a character)
    and ``removed`` (the start and end of each maximal run cut out). Strings are
    compared as they stand in the input and never reach across documents. Null texts
    count as empty, and rows without ``doc_id`` are left out. Rows that share a
    ``doc_id`` each keep their row, and lose nothing for each other's sake.
    """
    blocks = _stored_blocks(documents)
    later = _repeat_intervals(blocks, length).mapInArrow(_later_occurrences, "block bigint, runs binary")
    return _with_found(blocks, later, "left").mapInArrow(
        _cut_repeats, "doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start: bigint, end: bigint>>"
    )
