"""Short fingerprints of documents whose likeness estimates the overlap of the texts.

One-permutation MinHash: every five-word shingle is hashed once; the top bits
of the hash choose one of ``BINS`` bins and each bin keeps its least value. An
empty bin copies the first full one in a fixed random order that is the same for
all documents (optimal densification), so equal bins of two fingerprints stay
an unbiased sign of overlap even for short texts. Only the low ``BITS`` bits
of each bin are stored, packed into a hexadecimal string; ``likeness`` takes
out the agreement that chance gives to such short values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from access_audit.llm.text import shingle_sets, slices

BINS = 256
BITS = 4
SHINGLE_WORDS = 5

_BIN_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
# Row b holds the place of every other bin in the random order in which an empty bin b tries them.
_ORDER = np.random.default_rng(104729).permuted(np.tile(np.arange(BINS, dtype=np.int16), (BINS, 1)), axis=1)


def pack(shingles: np.ndarray) -> str:
    """The fingerprint of a document from its ascending distinct shingle hashes; without any, an empty string."""
    if len(shingles) == 0:
        return ""
    bins = (shingles >> _BIN_SHIFT).astype(np.int64)
    first = np.concatenate([[True], bins[1:] != bins[:-1]])
    values = np.zeros(BINS, np.uint8)
    full = np.zeros(BINS, bool)
    values[bins[first]] = (shingles[first] & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    full[bins[first]] = True
    empty, donors = np.flatnonzero(~full), np.flatnonzero(full)
    if len(empty):
        values[empty] = values[donors[_ORDER[np.ix_(empty, donors)].argmin(axis=1)]]
    return (values[0::2] << 4 | values[1::2]).astype(np.uint8).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Estimated share of common shingles of two fingerprinted documents, 0 to 1.

    Two documents without words are alike (1); one without words is unlike all others (0).
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    differ = np.frombuffer(bytes.fromhex(a), np.uint8) ^ np.frombuffer(bytes.fromhex(b), np.uint8)
    same = int((differ & 15 == 0).sum() + (differ >> 4 == 0).sum()) / BINS
    chance = 2.0**-BITS
    return max(0.0, (same - chance) / (1 - chance))


def _packed(texts: list[str]) -> list[str]:
    column = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"])
    return [pack(own) for part in slices([column]) for own in shingle_sets(part.column("text"), SHINGLE_WORDS)]


def fingerprints(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with a column ``fingerprint``; a null text counts as an empty one."""

    @F.pandas_udf("string")
    def packed(texts):
        import pandas as pd

        return pd.Series(_packed(texts.fillna("").tolist()))

    return documents.withColumn("fingerprint", packed(F.col(text)))


def _spliced(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk the documents of each block in order; each is compared once the next one is seen."""
    last: tuple | None = None
    for batch in slices(batches, max_bytes=1 << 20):
        docs = list(zip(*(batch.column(c).to_pylist() for c in ("block", "ahead", "doc_id", "text"))))
        docs = [(block, ahead, doc_id, text or "") for block, ahead, doc_id, text in docs]
        prints = _packed([d[3] for d in docs])
        chain = ([last] if last else []) + [(*d, p) for d, p in zip(docs, prints)]
        pairs = [(a, b) for a, b in zip(chain, chain[1:]) if a[0] == b[0] and not a[1]]
        last = chain[-1]
        edited = [_spliced(a[3], b[3]) for a, b in pairs]
        edited_prints = _packed(edited)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([a[2] for a, _ in pairs], pa.int64()),
                pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
                pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
                pa.array([a[4] for a, _ in pairs], pa.string()),
                pa.array(edited_prints, pa.string()),
                pa.array([likeness(a[4], p) for (a, _), p in zip(pairs, edited_prints)], pa.float64()),
                pa.array([likeness(a[4], b[4]) for a, b in pairs], pa.float64()),
            ],
            names=[f.name for f in _COMPARED.fields],
        )


_COMPARED = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_chars", T.LongType()),
        T.StructField("edited_sha256", T.StringType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("edited_fingerprint", T.StringType()),
        T.StructField("near_edited", T.DoubleType()),
        T.StructField("near_next", T.DoubleType()),
    ]
)


def edit_sensitivity(documents: DataFrame) -> DataFrame:
    """How far a fingerprint moves when half of its document is exchanged.

    Documents are taken in descending order of ``doc_id``. The last half of
    each text is replaced by the start of the next document's text (after the
    last document: the first's), and the fingerprint is compared with that of
    the edited text and with that of the next document. Null texts count as
    empty, rows without ``doc_id`` are left out, and an only document is
    followed by itself. Documents with one ``doc_id`` are all returned, in any order.

    The documents are cut into blocks of consecutive ids. The first document of
    a block is also sent to the block before it, as the one that follows there;
    only the least and greatest ids of the blocks pass through the driver.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select("doc_id").approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)
    cuts = np.unique(np.array(cuts, np.int64)) if cuts else np.zeros(0, np.int64)

    @F.pandas_udf("long")
    def block_of(ids):
        import pandas as pd

        return pd.Series(-np.searchsorted(cuts, ids.to_numpy(np.int64), "right"))

    # Blocks are numbered so that they ascend as ids descend.
    placed = docs.withColumn("block", block_of("doc_id"))
    heads = placed.groupBy("block").agg(F.max("doc_id").alias("head")).orderBy("block").collect()
    if not heads:
        return spark.createDataFrame([], _COMPARED)
    sent_back = [(row.head, heads[i - 1].block) for i, row in enumerate(heads)]
    earlier = spark.createDataFrame(sent_back, "doc_id long, block long")
    copies = docs.join(F.broadcast(earlier), "doc_id").dropDuplicates(["doc_id"]).select("block", F.lit(True).alias("ahead"), "doc_id", "text")
    ordered = (
        placed.select("block", F.lit(False).alias("ahead"), "doc_id", "text")
        .unionByName(copies)
        .repartition(parts, "block")
        .sortWithinPartitions("block", "ahead", F.desc("doc_id"))
    )
    return ordered.mapInArrow(_compare, _COMPARED)
