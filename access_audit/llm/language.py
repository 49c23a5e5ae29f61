"""Language prediction with error-correcting output codes.

Every language gets a codeword of bits, chosen so that any two differ in many
places. For each bit a binary n-gram classifier tells the languages whose bit
is 1 from those whose bit is 0: a naive Bayes model over hashed byte n-grams,
learned from counts over all labelled documents. A text's language is the one
whose codeword has the least total logistic loss against the classifiers'
answers, so a few wrong bits do not change it. When another codeword is
nearly as close, the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_audit.llm.text import slices, utf8

FEATURES = 4096
NGRAMS = (2, 3)
SHARPNESS = 8.0
AMBIGUOUS_BELOW = 0.5
UNKNOWN = "und"
_SLICE_ROWS = 1024

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[:65] = 32  # white space, digits and most punctuation
_FOLD[91:97] = 32


def ngram_counts(column: pa.Array) -> np.ndarray:
    """For each text, how often each hashed n-gram of its bytes occurs (texts x FEATURES)."""
    data, offsets = utf8(column)
    counts = np.zeros((len(offsets) - 1, FEATURES), np.float32)
    codes = _FOLD[data]
    for size in NGRAMS:
        length = max(len(codes) - size + 1, 0)
        key = np.full(length, size, np.uint32)
        for k in range(size):
            key *= np.uint32(0x01000193)
            key ^= codes[k : k + length]
        key *= np.uint32(0x9E3779B1)
        key >>= np.uint32(32 - FEATURES.bit_length() + 1)
        bins = key.astype(np.intp)
        for row, begin, end in zip(counts, offsets[:-1], offsets[1:] - size + 1):
            if end > begin:
                row += np.bincount(bins[begin:end], minlength=FEATURES)
    return counts


def codewords(n: int) -> np.ndarray:
    """A matrix of -1 and 1 with one row for each of ``n`` languages.

    Up to seven languages get every way to split them in two; more get the
    best of many random codes of 63 bits.
    """
    if n <= 1:
        return np.ones((n, 1))
    if n <= 7:
        splits = np.arange(1, 2 ** (n - 1))
        return np.where(splits >> np.arange(n)[:, None] & 1, 1.0, -1.0)
    random = np.random.default_rng(n)

    def distance(code: np.ndarray) -> float:
        return (code @ code.T - 1e9 * np.eye(n)).max()

    return min((random.choice([-1.0, 1.0], (n, 63)) for _ in range(200)), key=distance)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text; a text without letters is ``und`` with score 0."""
        if not self.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column))
        counts = ngram_counts(column)
        margins = SHARPNESS * (counts @ self.weights) / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        losses = np.logaddexp(0, -margins[:, None, :] * self.code[None]).sum(axis=2)
        best = losses.argmin(axis=1)
        share = np.exp(losses.min(axis=1, keepdims=True) - losses)
        score = 1 / share.sum(axis=1)
        lettered = np.array([any(map(str.isalpha, t or "")) for t in column.to_pylist()], bool)
        return [self.languages[b] if known else UNKNOWN for b, known in zip(best, lettered)], np.where(lettered, score, 0.0)


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled`` (text, lang); rows with a null in either are passed over.

    Each text weighs the same, whatever its length. What reaches the driver is
    one number for each language and n-gram bin.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches, max_rows=_SLICE_ROWS):
            counts = ngram_counts(batch.column("text"))
            counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + counts[langs == lang].sum(axis=0, dtype=np.float64)
        for lang, total in sums.items():
            bins = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(bins), pa.string()), pa.array(bins, pa.int32()), pa.array(total[bins])],
                names=["lang", "bin", "total"],
            )

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    table = (
        rows.mapInArrow(count, "lang string, bin int, total double").groupBy("lang", "bin").agg(F.sum("total").alias("total"))
    ).toPandas()
    languages = sorted(table["lang"].unique())
    code = codewords(len(languages))
    totals = np.zeros((len(languages), FEATURES))
    totals[np.searchsorted(languages, table["lang"]) if languages else [], table["bin"]] = table["total"]
    shares = totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-12) + 0.1 / FEATURES
    weights = np.zeros((FEATURES, code.shape[1]), np.float32)
    for bit, column in enumerate(code.T):
        if len(set(column)) == 2:
            weights[:, bit] = np.log(shares[column > 0].mean(axis=0) / shares[column < 0].mean(axis=0))
    return LanguageModel([str(x) for x in languages], code, weights)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with a column ``language`` (lang_pred, score, ambiguous), from each whole text alone.

    ``lang_pred`` is ``und`` and ``score`` 0 for null texts and texts without a
    letter. ``ambiguous`` marks texts for which the other languages together are more
    likely than the chosen one. A column ``language`` that is there already is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        whole = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string(), from_pandas=True)], ["text"])
        parts = [shared.value.predict(part.column("text")) for part in slices([whole], max_rows=_SLICE_ROWS)]
        langs = [lang for part, _ in parts for lang in part]
        scores = np.concatenate([score for _, score in parts]) if parts else np.zeros(0)
        unsure = (scores < AMBIGUOUS_BELOW) & np.array([lang != UNKNOWN for lang in langs], bool)
        return pd.DataFrame({"lang_pred": langs, "score": scores, "ambiguous": unsure})

    udf = F.pandas_udf(predict, "struct<lang_pred: string, score: double, ambiguous: boolean>")
    return documents.withColumn("language", udf("text"))
