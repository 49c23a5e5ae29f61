"""Benchmark items that occur inside documents.

An item is short and a document long, so their shingle sets are never alike as
wholes; what matters is how much of the item the document contains. Items are
partitioned by the size of their sets of five-word shingles. Each keeps its
least shingle hashes as a MinHash sketch, in a number that depends on its
partition: enough that a document that contains the wanted share of the item
has to hit the sketch. Documents look up all their shingles in the sketches,
the share of a sketch that is hit estimates the containment, and the pairs that
could reach the threshold are confirmed on the full sets.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from access_audit.llm.storage import store

SHINGLE_WORDS = 5
CONTAINED = 0.75
MAX_SKETCH = 32
# Sketch entries sent to all tasks at once; a larger benchmark is looked up in several blocks.
BLOCK_ENTRIES = 200_000


def _with_shingles(table: DataFrame, key: str) -> DataFrame:
    """``key`` and ``shingles``: the hashes of all runs of five words of ``text``, repeats included."""
    spoken = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[ \t-\r]+"), lambda word: word != "")
    # Exploding an array of one keeps Spark from working the words out anew for each use in the next step.
    hashed = table.select(key, F.explode(F.array(F.transform(spoken, lambda word: F.xxhash64(word)))).alias("words"))
    following = [lambda i, k=k: F.get("words", i + k) for k in range(1, SHINGLE_WORDS)]
    runs = F.transform("words", lambda word, i: F.xxhash64(word, *(after(i) for after in following)))
    return hashed.select(key, F.slice(runs, 1, F.greatest(F.size("words") - (SHINGLE_WORDS - 1), F.lit(0))).alias("shingles"))


def _sketch_size(n: Column, contained: float) -> Column:
    """Sketch entries of an item with ``n`` shingles: by the upper bound of its size partition, a power of two."""
    bound = F.pow(F.lit(2), F.floor(F.log2(n)) + 1)
    return F.least(n, F.lit(MAX_SKETCH), F.floor(bound * (1 - contained)) + 1).cast("int")


def contained_items(documents: DataFrame, benchmark: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least the share ``contained``.

    Returns ``doc_id``, ``item_id``, ``n_shingles`` (distinct, of the item), ``n_found``
    (of these, in the document) and ``containment``. Texts are compared in lower
    case by runs of five words between ASCII white space. Null texts and texts of
    fewer than five words have no such run and are in no pair, nor are rows
    without an id. Equal items are each paired.
    """
    docs = documents.where("doc_id is not null").select("doc_id", "text")
    items = _with_shingles(benchmark.where("item_id is not null").select("item_id", "text"), "item_id")
    items = items.select("item_id", F.array_sort(F.array_distinct("shingles")).alias("item_shingles")).where(F.size("item_shingles") > 0)
    items = store(items.withColumn("sketch_size", _sketch_size(F.size("item_shingles"), contained)), "benchmark-shingles")
    sketches = store(items.select("item_id", "sketch_size", F.explode(F.slice("item_shingles", 1, F.col("sketch_size"))).alias("shingle")), "benchmark-sketches")

    blocks = max(1, math.ceil(sketches.count() / BLOCK_ENTRIES))
    found = None
    for block in range(blocks):
        part = sketches.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        hits = (
            _with_shingles(docs, "doc_id").select("doc_id", F.explode("shingles").alias("shingle"))
            .join(F.broadcast(part), "shingle")
            .groupBy("doc_id", "item_id", "sketch_size").agg(F.count_distinct("shingle").alias("hits"))
            .where(F.col("hits") * 4 >= F.col("sketch_size")).select("doc_id", "item_id")
        )
        found = hits if found is None else found.unionByName(hits)
    candidates = store(found, "contamination-candidates")

    suspects = _with_shingles(docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi"), "doc_id")
    pairs = suspects.select("doc_id", F.array_distinct("shingles").alias("shingles")).join(candidates, "doc_id").join(items, "item_id")
    return (
        pairs.select(
            "doc_id", "item_id", F.size("item_shingles").alias("n_shingles"), F.size(F.array_intersect("item_shingles", "shingles")).alias("n_found")
        )
        .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
        .where(F.col("containment") >= contained)
    )
