"""Long runs of words that occur more than once, found in a de Bruijn graph, and their removal.

Every window of ``width`` consecutive words is an edge of the graph, from its
first ``width - 1`` words to its last. A row for each of billions of edges would
cost far more than the texts, so the graph is compacted before it is built:

1. Each window has an anchor, the ``ANCHOR_WORDS`` words with the least hash in it.
   Neighbouring windows with the same anchor form a path, so equal windows always
   lie on paths with equal anchors. A path is one row.
2. Anchors are counted. One that occurs once has no repeated window. Where all paths
   of an anchor are equal, the graph does not branch, and they repeat as a whole.
3. Where paths of an anchor differ, equal ones still repeat as a whole. One of each
   kind is unfolded: its source coordinates lead back to the text, and its windows
   are compared one by one with those of the other kinds.

Paths join their anchors by key, so that Spark can split the rows of a passage that
very many documents share; nothing is ever gathered for a passage, only for a document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_audit.llm.storage import store
from access_audit.llm.text import CASED_CODES, mix, prefix_hashes, slices, span_hashes, utf8, words

WIDTH = 35
ANCHOR_WORDS = 16

_STEPS = np.random.default_rng(60013).integers(1, 2**62, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _runs_of_words(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` neighbours."""
    sums = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for k in range(width):
        sums += hashes[k : k + len(sums)] * _STEPS[k]
    return mix(sums)


def _windows(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every window: row, first word in its text, hash, place of its anchor among all words, and hash of the anchor."""
    data, offsets = utf8(column)
    starts, ends, counts = words(data, offsets)
    hashes = span_hashes(prefix_hashes(data, CASED_CODES), starts, ends)
    row = np.repeat(np.arange(len(counts)), np.maximum(counts - width + 1, 0))
    before = np.cumsum(counts) - counts
    n_windows = np.maximum(counts - width + 1, 0)
    own = np.arange(len(row)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    place = before[row] + own
    if not len(place):
        return row, own, np.zeros(0, np.uint64), place, np.zeros(0, np.uint64)
    anchors = _runs_of_words(hashes, ANCHOR_WORDS)
    # The leftmost of equal anchors, so that the choice depends on the window alone.
    chosen = np.lib.stride_tricks.sliding_window_view(anchors, width - ANCHOR_WORDS + 1)[place].argmin(axis=1) + place
    return row, own, _runs_of_words(hashes, width)[place], chosen, anchors[chosen]


def _find_paths(width: int) -> Callable:
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, own, window, chosen, anchor = _windows(batch.column("text"), width)
            first = np.flatnonzero(np.concatenate([[True], (np.diff(chosen) != 0) | (np.diff(row) != 0)])) if len(row) else row
            last = np.append(first[1:], len(row)) - 1 if len(row) else row
            size = last - first + 1
            # The first and the last window overlap, so they tell all words of the path.
            path = mix(window[first] * _STEPS[0] + window[last] * _STEPS[1] + size.astype(np.uint64))
            at = pa.array(row[first])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor[first].view(np.int64)), pa.array(path.view(np.int64)), batch.column("doc_id").take(at),
                    batch.column("mark").take(at), pa.array(own[first], pa.int32()), pa.array(size, pa.int32()),
                ],
                names=["anchor", "path", "doc_id", "mark", "first", "size"],
            )

    return find


def _unfold(width: int) -> Callable:
    """The windows of the chosen ``paths`` of each text."""

    def unfold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, own, window, _, anchor = _windows(batch.column("text"), width)
            begins = np.searchsorted(row, np.arange(batch.num_rows))
            wanted = np.zeros(len(row), bool)
            for begin, paths in zip(begins, batch.column("paths").to_pylist()):
                for path in paths:
                    wanted[begin + path["first"] : begin + path["first"] + path["size"]] = True
            at = pa.array(row[wanted])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor[wanted].view(np.int64)), pa.array(window[wanted].view(np.int64)), batch.column("doc_id").take(at),
                    batch.column("mark").take(at), pa.array(own[wanted], pa.int32()),
                ],
                names=["anchor", "window", "doc_id", "mark", "first"],
            )

    return unfold


def _cut(width: int) -> Callable:
    def spans(repeated: list[dict[str, int]] | None) -> list[dict[str, int]]:
        merged: list[dict[str, int]] = []
        for run in sorted(repeated or [], key=lambda run: run["first"]):
            start, end = run["first"], run["first"] + run["size"] + width - 1
            if merged and start <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], end)
            else:
                merged.append({"start": start, "end": end})
        return merged

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, kept, removed = [], [], []
            for text, repeated in zip(batch.column("text").to_pylist(), batch.column("repeated").to_pylist()):
                own = (text or "").encode().split()
                removed.append(spans(repeated))
                sizes.append(len(own))
                for span in reversed(removed[-1]):
                    del own[span["start"] : span["end"]]
                kept.append(b" ".join(own).decode())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(kept, pa.string()),
                    pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ],
                names=["doc_id", "n_words", "kept", "removed"],
            )

    return cut


def _repeated_paths(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``mark``, ``first`` and ``size`` of all runs of windows that occur more than once."""
    source = ["doc_id", "mark", "first", "size"]
    paths = store(
        docs.mapInArrow(_find_paths(width), "anchor bigint, path bigint, doc_id bigint, mark bigint, first int, size int"), "graph-paths"
    )
    anchors = paths.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("path").alias("least"), F.max("path").alias("greatest"))
    # Keys are stored before a join, as Spark splits a hot key only if neither side is grouped in the same step.
    anchors = store(anchors.where("n > 1").selectExpr("anchor", "least != greatest as branches"), "shared-anchors")
    shared = store(paths.join(anchors, "anchor"), "shared-paths")
    branching = shared.where("branches")
    kinds = store(branching.groupBy("anchor", "path").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*source)).alias("at")), "path-kinds")
    whole = branching.join(kinds.where("n > 1").select("anchor", "path"), ["anchor", "path"])

    chosen = kinds.groupBy("at.doc_id", "at.mark").agg(F.collect_list(F.struct("at.first", "at.size")).alias("paths"))
    windows = store(
        _with(docs, chosen, "inner").mapInArrow(_unfold(width), "anchor bigint, window bigint, doc_id bigint, mark bigint, first int"),
        "unfolded-windows",
    )
    several = store(windows.groupBy("anchor", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated-windows")
    single = windows.join(several, ["anchor", "window"]).withColumn("size", F.lit(1))
    return shared.where("not branches").select(*source).unionByName(whole.select(*source)).unionByName(single.select(*source))


def _with(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    found = found.withColumnsRenamed({"doc_id": "_doc", "mark": "_mark"})
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("mark") == F.col("_mark")), how).drop("_doc", "_mark")


def remove_repeated_spans(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Cut every word that lies in a run of ``width`` words which also starts anywhere else, in the same document or another.

    Words are runs of characters other than ASCII white space, compared as they are.
    Runs are judged on the input, not on what is left, so no copy of a repeated run
    stays. Returns a row for each document: ``doc_id``, ``n_words``, ``kept`` (the words
    left, joined by one space) and ``removed`` (first word and end of each stretch cut
    out). A null text counts as empty. Repeated rows count as copies of each other, and
    rows that share a ``doc_id``, or have none, are told apart by their texts. Other
    columns are ignored.
    """
    if width <= ANCHOR_WORDS:
        raise ValueError(f"width must be more than {ANCHOR_WORDS}")
    # The mark tells rows of one doc_id apart.
    docs = documents.selectExpr("cast(doc_id as bigint) doc_id", "text", "crc32(cast(coalesce(text, '') as binary)) mark")
    repeated = _repeated_paths(docs, width).groupBy("doc_id", "mark").agg(F.collect_list(F.struct("first", "size")).alias("repeated"))
    return _with(docs, repeated, "left").mapInArrow(
        _cut(width), "doc_id bigint, n_words bigint, kept string, removed array<struct<start: bigint, end: bigint>>"
    )
