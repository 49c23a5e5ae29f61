"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

A document is the set of its distinct five-word shingles. Two documents are
linked when they share at least three quarters of their joint shingles, and
linked documents form groups.

1. One pass over the texts sketches each document: its set size, a 128-bit
   digest of the set, band keys for candidate search and a signature that keeps
   four low bits of each of 256 minima.
2. Documents with the same set form a class; only its least ``doc_id`` goes on,
   so thousands of exact copies cost one row.
3. Documents with a common band key are candidates. Every bucket has a random
   member as its pivot, and each document is compared with the pivots of its
   buckets. By the signatures' bit counts, corrected for chance agreement, a few
   likely ones are chosen at random, and the full sets confirm them. A few random
   links for each member suffice to hold a large group together.
4. In buckets that still hold several groups, the documents outside the pivot's
   group are compared with all members of other groups. A bucket is cut into
   blocks of bounded size, and each task compares two blocks at once: first the
   signatures, to see which documents have a likely partner at all, then the full
   sets of those. Only links leave the task, one for a document and other group.

So a large group costs a few comparisons for each member, no pair of candidates
from different groups is left undecided, and no table of pairs is written.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from access_audit.llm.storage import store
from access_audit.llm.text import mix, shingle_sets, slices
from access_audit.operators.graph import connected_users

SHINGLE_WORDS = 5
PERCENT_ALIKE = 75
MINIMA = 256
BAND_SIZE = 3  # minima in a band key; 24 bands miss a link at the threshold about twice in a million
BANDS = 24
# Candidates whose estimated likeness is this far below the threshold (over three standard errors) are not confirmed.
ESTIMATE_MARGIN = 0.10
# Links tried for each document before groups are compared, and the estimate from which one is likely to hold.
FIRST_LINKS = 3
LIKELY = 0.80
# Most 64-bit numbers (of signatures or shingle sets) in a block of a bucket, on average.
BLOCK_NUMBERS = 1 << 20

_random = np.random.default_rng(15485863)
_FACTORS = _random.integers(0, 2**31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, MINIMA, dtype=np.uint32)
_BAND_FACTORS = _random.integers(0, 2**63, BAND_SIZE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature array<bigint>, bands array<bigint>"


def minima(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The least value of each set (rows) under each of ``MINIMA`` random orders (columns)."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), MINIMA), np.uint32)
    value = np.empty_like(short)
    for i in range(MINIMA):
        np.multiply(short, _FACTORS[i], out=value)
        value += _SHIFTS[i]
        out[:, i] = np.minimum.reduceat(value, starts)
    return out


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, max_bytes=1 << 19):
        sets = list(shingle_sets(batch.column("text"), SHINGLE_WORDS))
        sizes = np.array([len(s) for s in sets], np.int64)
        full = np.flatnonzero(sizes)
        digests = np.zeros((2, len(sets)), np.uint64)
        signature = np.zeros((len(sets), MINIMA // 16), np.int64)
        bands = np.zeros((len(sets), BANDS), np.int64)
        if len(full):
            hashes = np.concatenate([sets[i] for i in full])
            starts = np.cumsum(sizes[full]) - sizes[full]
            digests[0, full] = np.add.reduceat(mix(hashes ^ np.uint64(0x51ED270B7F4A7C15)), starts)
            digests[1, full] = np.add.reduceat(mix(hashes ^ np.uint64(0x2545F4914F6CDD1D)), starts)
            least = minima(hashes, starts)
            low = (least * np.uint32(0x9E3779B1) >> np.uint32(28)).astype(np.uint8)
            signature[full] = (low[:, 0::2] << 4 | low[:, 1::2]).view(np.int64)
            grouped = least[:, : BANDS * BAND_SIZE].reshape(-1, BANDS, BAND_SIZE).astype(np.uint64)
            keys = (grouped * _BAND_FACTORS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
            bands[full] = mix(keys).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes),
                pa.array(digests[0].view(np.int64)),
                pa.array(digests[1].view(np.int64)),
                pa.array(list(signature), pa.list_(pa.int64())),
                pa.array(list(bands), pa.list_(pa.int64())),
            ],
            names=[column.split()[0] for column in _SKETCH.split(", ")],
        )


def estimated_likeness(a: Column, b: Column) -> Column:
    """Likeness of two signatures: the share of equal minima, less what four bits agree in by chance."""

    def differing(i: int) -> Column:
        bits = a[i].bitwiseXOR(b[i])
        folded = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        folded = folded.bitwiseOR(F.shiftrightunsigned(folded, 2))
        return F.bit_count(folded.bitwiseAND(F.lit(0x1111111111111111)))

    unequal = reduce(lambda x, y: x + y, (differing(i) for i in range(MINIMA // 16)))
    return 1 - unequal / MINIMA * (16 / 15)


def _full_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rep`` and ``numbers``, the distinct shingle hashes, of the documents whose ids ``wanted`` lists as ``rep``."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own = [s.view(np.int64) for s in shingle_sets(batch.column("text"), SHINGLE_WORDS)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own, pa.list_(pa.int64()))], names=["rep", "numbers"])

    chosen = documents.join(wanted.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi")
    return store(chosen.mapInArrow(sets, "rep bigint, numbers array<bigint>"), "shingle-sets")


def _confirmed(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are alike enough."""
    full = _full_sets(documents, pairs.select(F.explode(F.array("a", "b")).alias("rep")))
    both = pairs.join(full.select(F.col("rep").alias("a"), F.col("numbers").alias("of_a")), "a").join(
        full.select(F.col("rep").alias("b"), F.col("numbers").alias("of_b")), "b"
    )
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * common >= PERCENT_ALIKE * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def _in_blocks(members: DataFrame, numbers: DataFrame) -> GroupedData:
    """Members of buckets dealt out so that any two of a bucket meet, in groups of two blocks of bounded size.

    ``members`` has ``bucket``, ``rep``, ``label``, ``outside`` and ``size``, the
    length of the document's array in ``numbers`` (``rep``, ``numbers``). The
    arrays join last, so that they move once.
    """
    blocks = members.groupBy("bucket").agg(F.ceil(F.sum("size") / BLOCK_NUMBERS).cast("int").alias("blocks"))
    own = members.drop("size").join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
    met = own.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    return met.join(numbers, "rep").groupBy("bucket", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"))


def _comparisons(group: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each row outside the pivot's group, with the rows it is to be compared with: other groups, and the other block if there are two."""
    label, block = group["label"].to_numpy(), group["block"].to_numpy()
    two = block.min() != block.max() or group["met"][0].as_py() != block[0]
    for i in np.flatnonzero(group["outside"].to_numpy()):
        others = label != label[i]
        yield i, np.flatnonzero(others & (block != block[i]) if two else others)


def _with_likely_partner(group: pa.Table) -> pa.Table:
    """Rows whose signature is close to that of a row of another group.

    ``numbers`` holds a row's signature and then its band keys. Two rows that meet
    in several buckets count only in the first, so that later steps move each
    document to few buckets.
    """
    numbers = group["numbers"].combine_chunks().flatten().to_numpy().reshape(group.num_rows, -1)
    signatures, bands = numbers[:, : MINIMA // 16].view(np.uint64), numbers[:, MINIMA // 16 :]
    earlier = bands[:, : np.argmax(bands[0] == group["bucket"][0].as_py())]
    most_unequal = (1 - PERCENT_ALIKE / 100 + ESTIMATE_MARGIN) * MINIMA * 15 / 16
    likely = np.zeros(group.num_rows, bool)
    for i, others in _comparisons(group):
        bits = signatures[others] ^ signatures[i]
        bits |= bits >> np.uint64(1)
        bits |= bits >> np.uint64(2)
        near = others[np.bitwise_count(bits & np.uint64(0x1111111111111111)).sum(axis=1) <= most_unequal]
        near = near[~(earlier[near] == earlier[i]).any(axis=1)]
        likely[near] = True
        likely[i] |= len(near) > 0
    return group.select(["bucket", "rep", "label", "outside"]).filter(pa.array(likely))


def _links_between_groups(group: pa.Table) -> pa.Table:
    """Links (a, b) by full sets: for each row and other group, one if there is any."""
    rep, label = group["rep"].to_numpy(), group["label"].to_numpy()
    sets = group["numbers"].combine_chunks()
    sizes = sets.value_lengths().to_numpy()
    ends = np.cumsum(sizes)
    known, shingle = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    owner = np.repeat(np.arange(len(rep)), sizes)
    own = np.zeros(len(known), bool)
    found = [np.zeros((0, 2), np.int64)]
    for i, others in _comparisons(group):
        mine = shingle[ends[i] - sizes[i] : ends[i]]
        own[mine] = True
        common = np.bincount(owner[own[shingle]], minlength=len(rep))[others]
        own[mine] = False
        linked = others[100 * common >= PERCENT_ALIKE * (sizes[i] + sizes[others] - common)]
        linked = linked[np.unique(label[linked], return_index=True)[1]]
        found.append(np.stack([np.minimum(rep[i], rep[linked]), np.maximum(rep[i], rep[linked])], axis=1))
    pairs = np.unique(np.concatenate(found), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _groups(links: DataFrame) -> DataFrame:
    """``rep`` and ``label`` (least id of its group) of every linked document."""
    hubs = links.select(F.col("b").alias("user_id"), F.col("a").alias("client_id")).unionByName(
        links.select(F.col("a").alias("user_id"), F.col("a").alias("client_id"))
    )
    return connected_users(hubs.distinct()).withColumnRenamed("user_id", "rep")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    ``component_id`` is the least ``doc_id`` of the document's group and
    ``kept`` marks the one document that has it. Words are runs of characters
    other than ASCII white space, with A-Z in lower case. A text of fewer than
    five words has one shingle, its whole sequence of words. A null text or one
    without words has none and is alone in its group. Rows without ``doc_id``
    are left out; of rows that repeat a ``doc_id``, each gets a result.
    """
    floor = PERCENT_ALIKE / 100 - ESTIMATE_MARGIN
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    sketched = store(docs.mapInArrow(_sketch, _SKETCH), "sketches")
    classes = sketched.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"))
    members = sketched.select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
    members = store(members.select("doc_id", "n_shingles", F.coalesce("rep", "doc_id").alias("rep")), "classes")

    firsts = members.where("doc_id = rep and n_shingles > 0").select("rep").distinct()
    reps = store(
        sketched.select(F.col("doc_id").alias("rep"), "signature", "bands").join(firsts, "rep").dropDuplicates(["rep"]),
        "representatives",
    )
    banded = reps.select("rep", F.explode("bands").alias("bucket"))
    pivots = (
        banded.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("bucket", "rep"), "rep"))["rep"].alias("pivot"), F.count(F.lit(1)).alias("size"))
        .where("size > 1")
    )
    shared = store(banded.join(pivots.select("bucket", "pivot"), "bucket"), "buckets")

    signatures = reps.select("rep", "signature")
    of_pivot = signatures.select(F.col("rep").alias("pivot"), F.col("signature").alias("pivot_signature"))
    nearest = (
        shared.where("rep <> pivot").select("rep", "pivot").distinct()
        .join(signatures, "rep").join(of_pivot, "pivot")
        .withColumn("alike", estimated_likeness(F.col("signature"), F.col("pivot_signature")))
        .where(F.col("alike") >= floor)
        .withColumn("place", F.when(F.col("alike") < LIKELY, 2 - F.col("alike")).otherwise(F.abs(F.xxhash64("rep", "pivot")) / 2.0**63))
        .groupBy("rep").agg(F.slice(F.array_sort(F.collect_list(F.struct("place", "pivot"))), 1, FIRST_LINKS)["pivot"].alias("pivots"))
        .select("rep", F.explode("pivots").alias("pivot"))
    )
    tried = store(nearest.select(F.least("rep", "pivot").alias("a"), F.greatest("rep", "pivot").alias("b")).distinct(), "first-pairs")
    links = store(_confirmed(tried, docs), "first-links")
    labels = _groups(links)

    grouped = shared.join(labels, "rep", "left").select("bucket", "pivot", "rep", F.coalesce("label", "rep").alias("label"))
    of_pivots = labels.select(F.col("rep").alias("pivot"), F.col("label").alias("pivot_label"))
    grouped = grouped.join(of_pivots, "pivot", "left").withColumn("pivot_label", F.coalesce("pivot_label", "pivot"))
    grouped = grouped.withColumn("outside", F.col("label") != F.col("pivot_label"))
    mixed = grouped.where("outside").select("bucket").distinct()
    in_mixed = grouped.join(mixed, "bucket", "left_semi").select("bucket", "rep", "label", "outside", F.lit(MINIMA // 16 + BANDS).alias("size"))
    likely = _in_blocks(store(in_mixed, "mixed-buckets"), reps.select("rep", F.concat("signature", "bands").alias("numbers"))).applyInArrow(
        _with_likely_partner, "bucket bigint, rep bigint, label bigint, outside boolean"
    )
    likely = store(likely.distinct(), "likely-members")
    full = _full_sets(docs, likely)
    sized = likely.join(full.select("rep", F.size("numbers").alias("size")), "rep")
    more = _in_blocks(sized, full).applyInArrow(_links_between_groups, "a bigint, b bigint")
    labels = _groups(store(links.unionByName(more), "links"))

    return members.join(labels, "rep", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("label", "rep").alias("component_id"),
        (F.coalesce("label", "rep") == F.col("doc_id")).alias("kept"),
    )
