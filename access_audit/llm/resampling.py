"""Importance resampling of a corpus towards the word use of a target collection.

Every run of one to three words of a text is a feature, hashed into one of
``BUCKETS`` buckets. A bucket that is more common in the target than in the corpus
raises the weight of the documents that use it. A fixed share of the documents is
then drawn without replacement: each weight gets Gumbel noise made from the
document's id, and the highest sums win.

Texts are read as UTF-8 bytes: one 256-byte table lower-cases A-Z and blanks the
separators, ``split`` yields the words, and the checksum of a run of words goes on
from that of the run without its last word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_audit.llm.storage import store
from access_audit.llm.text import slices

BUCKETS = 10_000
MIN_WORDS = 20

# Digits, letters and all bytes of other characters than ASCII stay; capitals become small letters, the rest spaces.
TABLE = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_PIECE = 1 << 20


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, about a megabyte at a time."""
    text, start = text.translate(TABLE), 0
    while start < len(text):
        end = text.find(b" ", start + _PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def feature_buckets(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text, its number of words and the buckets of all runs of one to three words that end in it."""
    one: list[int] = []  # checksum of the word before the piece, if there is one
    two: list[int] = []  # checksum of the two words before it
    for own in _pieces(text):
        if not own:
            continue
        spaced = [b" " + word for word in own]
        singles = list(map(crc32, own))
        one += singles[:-1]
        pairs = list(map(crc32, spaced[len(own) - len(one) :], one))
        two += pairs[:-1]
        triples = list(map(crc32, spaced[len(own) - len(two) :], two))
        yield len(own), np.array(singles + pairs + triples) % BUCKETS
        one, two = singles[-1:], pairs[-1:]


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: Counter[int] = Counter()
    for batch in slices(batches):
        for text in batch.column("text").to_pylist():
            for _, buckets in feature_buckets((text or "").encode()):
                total.update(buckets.tolist())
    yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array(total.values(), pa.int64())], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features of all texts in each of the ``BUCKETS`` buckets."""
    counts = np.zeros(BUCKETS)
    for row in texts.select("text").mapInArrow(_count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which each bucket's feature raises a weight, from the smoothed odds of target to corpus."""
    ratio = ((target + 1) * (corpus.sum() + BUCKETS)) / ((corpus + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(gain: np.ndarray):
    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                n_words = n_features = weight = 0
                for n, buckets in feature_buckets((text or "").encode()):
                    n_words, n_features, weight = n_words + n, n_features + len(buckets), weight + int(gain[buckets].sum())
                rows.append((n_words, n_features, weight))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(values, pa.int64()) for values in zip(*rows))],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    return weigh


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = MIN_WORDS, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, likelier the more they read like ``target``.

    Both tables need a column ``text``; a null counts as empty. Returns a row for each
    document: ``doc_id``, ``n_words``, ``n_features`` (runs of one to three words),
    ``weight`` (sum of their gains in thousandths), ``score`` (weight and noise) and
    ``rank`` (from 1 by falling score, ties to the smaller ``doc_id``; null if not drawn).
    The same ``seed`` draws the same documents. A row without ``doc_id`` has no score and is
    never drawn; repeated rows are drawn one by one. An empty target is one without features.
    """
    docs = documents.selectExpr("cast(doc_id as bigint) doc_id", "text")
    gain = gains(bucket_counts(docs), bucket_counts(target))
    weighed = docs.mapInArrow(_weigh(gain), "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    score = F.col("weight") + F.floor(-1000 * F.ln(-F.ln(uniform))).cast("long")
    candidate = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    scored = store(weighed.withColumn("score", score).withColumn("candidate", candidate), "scored-documents")

    # The place of a row in the sorted table is that of its partition plus its own within it.
    ordered = scored.orderBy(F.desc("candidate"), F.desc("score"), "doc_id").withColumn("place", F.monotonically_increasing_id())
    ordered = store(ordered, "ordered-documents").withColumn("part", F.shiftright("place", 33))
    sizes = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.count_if("candidate").alias("candidates")).orderBy("part").collect()
    drawn = percent * sum(row.candidates for row in sizes) // 100
    before = np.cumsum([0, *(row.n for row in sizes)]).tolist()
    starts = documents.sparkSession.createDataFrame([(row.part, n) for row, n in zip(sizes, before)], "part bigint, before bigint")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return ordered.join(starts, "part").select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("candidate") & (rank <= drawn), rank).alias("rank")
    )
