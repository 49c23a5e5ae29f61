"""Removal of lines that many documents share.

The keys of all lines seen so far live in levelled sorted runs, as in a
log-structured merge tree. Documents arrive in batches. The keys of a batch are
counted, merge-anti-joined with the keys already known to be frequent (they
need no more counting) and written as a new run, hashed into buckets and sorted
within them. When a level has gathered a few runs, they are merged into one run
of the next level, and keys that have reached the threshold move to the
frequent ones. Runs share one bucketing, so merging them needs no shuffle, and
each key is rewritten about once for each level.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_audit.llm.storage import store
from access_audit.llm.text import slices
from access_audit.runtime import new_work_path

MIN_DOCUMENTS = 10
BATCHES = 4
RUNS_PER_LEVEL = 2

_SPACES = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes:
    """128-bit digest of a line without white space at its ends, A-Z in lower case; empty for a blank line."""
    bare = line.strip(_SPACES).lower()
    return xxhash.xxh3_128_digest(bare) if bare else b""


class LineRuns:
    """Document counts of line keys in levelled sorted runs."""

    def __init__(self, spark: SparkSession, min_documents: int, buckets: int | None = None):
        self.spark = spark
        self.min_documents = min_documents
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []
        self.frequent: list[DataFrame] = []
        self._names: list[str] = []

    def __enter__(self) -> LineRuns:
        return self

    def __exit__(self, *_: object) -> None:
        """Take the runs out of the catalog, where bucketed tables must be while they are in use."""
        for name in self._names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write_run(self, counts: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        self._names.append(name)
        (
            counts.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key")
            .option("path", new_work_path(self.spark, "line-run")).saveAsTable(name)
        )
        return self.spark.table(name)

    def _new_only(self, counts: DataFrame) -> DataFrame:
        for run in self.frequent:
            counts = counts.join(run.select("key"), "key", "left_anti")
        return counts

    def _merge(self, runs: list[DataFrame]) -> DataFrame:
        """Add up the counts of ``runs``; keys that reach the threshold go to the frequent ones, the rest is returned."""
        merged = runs[0]
        for run in runs[1:]:
            merged = merged.unionByName(run)
        merged = self._write_run(self._new_only(merged).groupBy("key").agg(F.sum("documents").alias("documents")))
        self.frequent.append(self._write_run(merged.where(F.col("documents") >= self.min_documents)))
        return merged.where(F.col("documents") < self.min_documents)

    def add(self, keys: DataFrame) -> None:
        """Count a batch: one row for each document and distinct ``key``."""
        counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("documents"))
        run, level = self._write_run(self._new_only(counts)), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < RUNS_PER_LEVEL:
                return
            run, self.levels[level] = self._merge(self.levels[level]), []
            level += 1

    def frequent_keys(self) -> DataFrame:
        """Keys of at least ``min_documents`` documents of all batches so far."""
        open_runs = [run for level in self.levels for run in level]
        if open_runs:
            self.levels = [[] for _ in self.levels] + [[self._merge(open_runs)]]
        keys = self.frequent[0].select("key")
        for run in self.frequent[1:]:
            keys = keys.unionByName(run.select("key"))
        return keys


def _keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        documents, parts, keys = [], [], []
        for doc, part, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "part", "text"))):
            own = {line_key(line) for line in (text or "").encode().split(b"\n")} - {b""}
            documents += [doc] * len(own)
            parts += [part] * len(own)
            keys += own
        yield pa.RecordBatch.from_arrays(
            [pa.array(documents, pa.int64()), pa.array(parts, pa.int32()), pa.array(keys, pa.binary())], names=["doc_id", "part", "key"]
        )


def _without(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
    rows = []
    for text, keys in zip(texts, repeated):
        lines = (text or "").split("\n")
        kept = lines
        if keys is not None and len(keys):
            drop = set(keys)
            kept = [line for line in lines if line_key(line.encode()) not in drop]
        rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_repeated_lines(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES, keep_first: bool = False
) -> DataFrame:
    """``documents`` without the lines that at least ``min_documents`` documents have.

    Lines end at ``\\n``. They are compared without ASCII white space at their
    ends and without regard to the case of A-Z; blank lines always stay. The
    other lines stay in order. A null text counts as one empty line and comes
    back empty, as does a text that loses all its lines. With ``keep_first``, each
    repeated line stays in the document with the least ``doc_id`` of those that have
    it, so no line vanishes from the corpus. Rows without ``doc_id`` are left out. A new column ``lines`` (n_lines, n_dropped) tells the number of
    lines before and of those dropped; it replaces a column of that name.
    """
    spark = documents.sparkSession
    docs = documents.where("doc_id is not null")
    numbered = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int").alias("part"), "text"
    )
    keys = store(numbered.mapInArrow(_keys, "doc_id bigint, part int, key binary"), "line-keys", "part")
    with LineRuns(spark, min_documents) as runs:
        for part in range(batches):
            runs.add(keys.where(F.col("part") == part))
        found = store(keys.join(runs.frequent_keys(), "key").select("doc_id", "key"), "repeated-lines")
    if keep_first:
        # Matched on both columns, so that a line of very many documents is spread over all tasks.
        found = found.join(found.groupBy("key").agg(F.min("doc_id").alias("doc_id")), ["doc_id", "key"], "left_anti")
    repeated = found.groupBy("doc_id").agg(F.collect_set("key").alias("_repeated")).withColumnRenamed("doc_id", "_doc")
    # The columns of the documents stay in a struct of their own, whatever they are called.
    joined = docs.select(F.struct("*").alias("_row")).join(repeated, F.col("_row.doc_id") == F.col("_doc"), "left")
    without = F.pandas_udf(_without, "struct<text: string, n_lines: bigint, n_dropped: bigint>")
    cleaned = joined.withColumn("_clean", without("_row.text", "_repeated"))
    kept = [F.col("_clean.text") if c == "text" else F.col("_row").getField(c).alias(c) for c in docs.columns if c != "lines"]
    return cleaned.select(*kept, F.struct("_clean.n_lines", "_clean.n_dropped").alias("lines"))
