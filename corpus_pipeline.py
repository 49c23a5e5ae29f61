"""A text corpus made ready for training, in five stages.

Each stage takes (spark, documents, tables_dir) and works on all documents that
the stage before it kept; its decisions take effect on what it returns. All but
the last return the columns of ``documents``, whatever else these are called.
Rows that repeat a ``doc_id`` count as one document: they stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_audit.llm import contamination, jobs, language, lines, near_duplicates, pieces
from access_audit.llm.storage import store


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the other columns in a struct, where no column of an operator can clash with them."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct("doc_id", *others).alias("document"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*(F.col(c) if c in ("doc_id", "text") else F.col("document").getField(c).alias(c) for c in columns))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language stays ambiguous.

    When no document has a ``lang`` to learn from, only those without a letter go.
    """
    found = language.with_language(_packed(docs), language.train(docs))
    return _unpacked(found.where(F.col("text").rlike(r"\p{L}") & ~F.col("language.ambiguous")), docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep lines that ten or more documents share only in the first of them; every document stays, with its other lines.

    So one whole text is left of a group of copies, however large. Documents
    without ``doc_id`` cannot be told apart and stay as they are.
    """
    cleaned = _unpacked(lines.drop_repeated_lines(_packed(docs), keep_first=True), docs.columns)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.unionByName(docs.where("doc_id is null"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    leaks = contamination.contained_items(docs, jobs.read(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document, with the bytes of the text that each piece stands for."""
    return pieces.encode_documents(docs, jobs.tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("line deduplication", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``tables_dir``."""
    docs = jobs.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
