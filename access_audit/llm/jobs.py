"""Text-corpus jobs over stored tables: each takes (spark, tables_dir) and returns its full result.

``tables_dir`` holds ``documents`` (doc_id, text, lang, source, n_chars),
``pages`` (page_id, url, html), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id, text), each a
Parquet file or folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from access_audit.llm import (
    contamination,
    fingerprints,
    language,
    lines,
    near_duplicates,
    packing,
    pieces,
    repeats,
    resampling,
    spans,
    toxicity,
    url_rules,
    whitening,
)
from access_audit.sources.tables import table_path


# Which pages a crawl keeps: host, start of the path, verdict.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fold(doc_id: str, folds: int) -> Column:
    """A stable number from 0 to ``folds`` - 1 for each document, to hold rows out of training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's url."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read(spark, tables_dir, "pages"), rules)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near duplicates of each document, and whether the document stays."""
    return near_duplicates.near_duplicate_groups(read(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document before and after dropping those that ten documents share, and a digest of the rest."""
    cleaned = lines.drop_repeated_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document that also stand in an earlier document, in runs of 50 or more, and a digest of the rest."""
    cut = repeats.remove_repeats(read(spark, tables_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cut.select(
        "doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 ids that hold every document."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of SentencePiece ids of each document, and digests of the ids and of the text decoded from them."""
    return pieces.encoding_digests(read(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least three quarters of a benchmark item."""
    return contamination.contained_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document, and how it answers to exchanging half of the text."""
    return fingerprints.edit_sensitivity(read(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document; fold 0 of 5 is held out of training."""
    documents = read(spark, tables_dir, "documents")
    model = toxicity.train(documents, read(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0))
    scored = toxicity.score_toxicity(documents, model)
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document; fold 1 of 3 is held out of training."""
    documents = read(spark, tables_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = language.train(documents.where(~held_out))
    return language.with_language(documents, model).select("doc_id", held_out.alias("held_out"), "language.*")


def documents_without_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in no repeated run of 35 words, as a digest, and the number of the others."""
    cut = spans.remove_repeated_spans(read(spark, tables_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of each document by its likeness to the benchmark texts, and the 5 % drawn by it."""
    drawn = resampling.resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 8) -> DataFrame:
    """The first whitened coordinates of each embedding, one row each, with the quality of the fit.

    Embeddings are first rounded down to whole multiples of 1/1024, so that sums are exact.
    ``deviation`` is a vector's squared distance from the mean, times the squared number of
    vectors; null if that is too large for a long.
    """
    usable = whitening.usable_vectors(read(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    vectors = usable.select("vec_id", F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000).alias("x"))
    model = whitening.fit_whitening(vectors, "x", components)
    if model is None:
        return spark.createDataFrame(
            [], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        )
    sums = F.array(*(F.lit(int(total)) for total in model.sums))
    distance = F.zip_with("x", sums, lambda x, total: (x * model.n - total).cast("decimal(38,0)"))
    deviation = F.aggregate(distance, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    explained = F.array(*(F.lit(float(v / model.total_variance if model.total_variance else 0)) for v in model.variances))
    rows = whitening.whiten(vectors, "x", model).select(
        "vec_id", deviation.try_cast("bigint").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")
    )
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(whitening.identity_error(vectors, "x", model)).alias("identity_error"),
    )
