"""Toxicity scores from a support vector machine with a subsequence string kernel.

The kernel counts the runs of four letters that two strings have in common, in order
but not necessarily side by side: letters may be skipped, at a price for each. So an
insult still matches its dictionary form when characters are inserted, left out or
set apart. A few landmarks, beginnings of words chosen from labelled sentences, span
the kernel's feature space (Nyström approximation), and a linear support vector
machine is trained in it.

Labels are those of whole documents, and most sentences of a toxic document are
harmless. A sentence is therefore judged by its worst word, and a toxic document by its
worst sentence; both are chosen anew by each machine for training the next one.

The trained machine is a weight for each run of letters. Scoring slides a window over
the whole text and adds up the weights in it; the text's score is that of its worst
window, turned into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_audit.llm.text import slices, utf8

# Training reads at most this many clean and toxic labelled documents, none longer than MAX_TRAINING_CHARS.
MAX_TRAINING_DOCUMENTS = (3000, 1000)
MAX_TRAINING_CHARS = 20_000
LANDMARKS = 128
MAX_SKIPPED = 2  # characters between the letters of a run, in all
DECAY = 0.6  # price of each of them
WINDOW = 8
ROUNDS = 6
# Weight of all clean sentences in training, and of a toxic document in turning scores into probabilities.
_CLEAN_WEIGHT = 4.0
_TOXIC_WEIGHT = 2.0

# Letters a-z count as 1 to 26, bytes of other letters as 27 to 31, everything else as a gap (0).
_SYMBOLS = np.zeros(256, np.int32)
_SYMBOLS[97:123] = _SYMBOLS[65:91] = np.arange(1, 27)
_SYMBOLS[128:] = 27 + np.arange(128) % 5
_RUNS = 1 << 20
_REACH = 3 + MAX_SKIPPED
_SKIPS = [s for s in product(range(MAX_SKIPPED + 1), repeat=3) if sum(s) <= MAX_SKIPPED]
_SENTENCE = re.compile(r"[.!?\n]+")
_LETTERS = re.compile(r"[^\W\d_]{3,}")


def _padded(column: pa.Array, gap: int = WINDOW + _REACH) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts with ``gap`` gaps between them, and the place of the last few gaps before each."""
    data, offsets = utf8(column)
    starts = offsets[:-1] + gap * np.arange(len(offsets) - 1)
    symbols = np.zeros(len(data) + gap * (len(offsets) - 1) + 2 * _REACH, np.int32)
    symbols[_REACH + np.arange(len(data)) + np.repeat(starts - offsets[:-1], np.diff(offsets))] = _SYMBOLS[data]
    return symbols, starts


def _letter_runs(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each way to skip characters, the run that starts at every place, and its price.

    A gap may only come first, where it marks the beginning of a word; see ``_is_void``.
    """
    n = len(symbols) - _REACH
    for a, b, c in _SKIPS:
        second, third, last = (symbols[k : k + n] for k in (1 + a, 2 + a + b, 3 + a + b + c))
        yield symbols[:n] << 15 | second << 10 | third << 5 | last, DECAY ** (a + b + c)


def _is_void(run: np.ndarray) -> np.ndarray:
    return (run & 31 == 0) | (run >> 5 & 31 == 0) | (run >> 10 & 31 == 0)


class Landmarks:
    """Runs of letters of each landmark, as the columns of a matrix with a row for every run that any has."""

    def __init__(self, words: list[str]):
        found = []
        for word in words:
            values: Counter[int] = Counter()
            for runs, price in _letter_runs(_padded(pa.array([word]))[0]):
                for run in runs[~_is_void(runs)].tolist():
                    values[run] += price
            found.append(values)
        self.runs = np.array(sorted(set().union(*found)), np.int64)
        self.row = np.full(_RUNS, -1, np.int32)
        self.row[self.runs] = np.arange(len(self.runs))
        self.matrix = np.zeros((len(self.runs), len(words)), np.float32)
        for column, values in enumerate(found):
            length = sum(v * v for v in values.values()) ** 0.5
            for run, value in values.items():
                self.matrix[self.row[run], column] = value / length

    def kernel(self, words: list[str]) -> np.ndarray:
        """Kernel of each word with each landmark."""
        out = np.zeros((len(words), self.matrix.shape[1]), np.float32)
        for begin in range(0, len(words), 4096):
            symbols, starts = _padded(pa.array(words[begin : begin + 4096]), gap=2 * _REACH)
            for runs, price in _letter_runs(symbols):
                rows = self.row[runs]
                place = np.flatnonzero(rows >= 0)
                word = begin + np.searchsorted(starts, place, "right") - 1
                first = np.flatnonzero(np.diff(word, prepend=-1))
                if len(first):
                    out[word[first]] += np.add.reduceat(self.matrix[rows[place]] * np.float32(price), first, axis=0)
        return out


@dataclass
class ToxicityModel:
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def worst_windows(self, column: pa.Array) -> np.ndarray:
        symbols, starts = _padded(column)
        if not len(starts):
            return np.zeros(0)
        at_place = np.zeros(len(symbols) - _REACH, np.float32)
        for runs, price in _letter_runs(symbols):
            at_place += self.weights[runs] * np.float32(price)
        # Windows end at each place, so that those of a text begin in the gap before it and never reach the next text.
        sums = np.concatenate([np.zeros(WINDOW), np.cumsum(at_place, dtype=np.float64)])
        return np.maximum.reduceat(sums[WINDOW:] - sums[:-WINDOW], starts)

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst_windows(column) + self.shift, -30, 30)))


def _train_svm(x: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss and a constant, by Newton steps; the constant is left out."""
    w = np.zeros(x.shape[1] + 1)
    for _ in range(40):
        left, right = penalty * np.eye(len(w)), np.zeros(len(w))
        for i in range(0, len(x), 1 << 13):
            block, label = np.pad(x[i : i + (1 << 13)].astype(float), ((0, 0), (0, 1)), constant_values=1), labels[i : i + (1 << 13)]
            active = label * (block @ w) < 1
            weighted = block[active] * weights[i : i + (1 << 13)][active, None]
            left += weighted.T @ block[active]
            right += weighted.T @ label[active]
        new = np.linalg.solve(left, right)
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w[:-1]


def _beginnings(word: str) -> list[str]:
    return [word[:n] for n in range(4, min(len(word), 9) + 1)]


def _choose_landmarks(sentences: list[np.ndarray], toxic: np.ndarray, vocabulary: list[str]) -> list[str]:
    """Beginnings of words that are typical of toxic sentences, at most half of all, then common words of clean ones.

    A beginning counts as typical if five or more toxic sentences hold it, and a far smaller share of the clean ones.
    """
    in_toxic: Counter[str] = Counter()
    for k in np.flatnonzero(toxic):
        in_toxic.update({start for word in sentences[k] for start in _beginnings(vocabulary[word])})
    in_toxic = Counter({start: n for start, n in in_toxic.items() if n >= 5})
    known = [[start for start in _beginnings(word) if start in in_toxic] for word in vocabulary]
    in_clean: Counter[str] = Counter()
    common = np.zeros(len(vocabulary), np.int64)
    for k in np.flatnonzero(~toxic):
        in_clean.update({start for word in sentences[k] for start in known[word]})
        common[sentences[k]] += 1
    evidence = {}
    for start, n in in_toxic.items():
        ratio = (n + 0.5) / toxic.sum() / ((in_clean[start] + 0.5) / (~toxic).sum())
        if ratio > 8:
            evidence[start] = n * float(np.log(ratio))
    chosen: list[str] = []
    for start in sorted(evidence, key=lambda s: (-evidence[s], -len(s), s)):
        if not any(start.startswith(c) or c.startswith(start) for c in chosen):
            chosen.append(start)
        if len(chosen) == LANDMARKS // 2:
            break
    frequent = [vocabulary[k] for k in np.argsort(-common, kind="stable")[: 2 * LANDMARKS] if common[k]]
    return chosen + [word for word in frequent if word not in chosen][: LANDMARKS - len(chosen)]


def _greatest(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Place of the greatest value of each group; ``groups`` ascend."""
    order = np.lexsort((values, groups))
    return order[np.flatnonzero(np.diff(groups, append=-1))]


def train_on_texts(clean: list[str], toxic: list[str]) -> ToxicityModel:
    """Learn from the texts of both labels. Without one of them, every text gets the share of toxic ones seen (0.5 if none)."""
    sentences: list[np.ndarray] = []
    documents: list[int] = []
    number_of: dict[str, int] = {}
    known = set()
    for number, text in enumerate([*clean, *toxic]):
        for sentence in _SENTENCE.split(text.lower()):
            found = np.unique([number_of.setdefault(word, len(number_of)) for word in _LETTERS.findall(sentence)]).astype(np.int32)
            # A sentence counts once for a label, however many copies of it there are.
            key = (found.tobytes(), number < len(clean))
            if len(found) and key not in known:
                known.add(key)
                sentences.append(found)
                documents.append(number)
    document = np.array(documents, np.int64)
    is_toxic = document >= len(clean)
    if not is_toxic.any() or is_toxic.all():
        share = (len(toxic) + 1) / (len(toxic) + len(clean) + 2)
        return ToxicityModel(np.zeros(_RUNS, np.float32), 0.0, float(np.log(share / (1 - share))))

    vocabulary = list(number_of)
    landmarks = Landmarks(_choose_landmarks(sentences, is_toxic, vocabulary))
    values, vectors = np.linalg.eigh(landmarks.matrix.T @ landmarks.matrix)
    whiten = vectors / np.sqrt(np.maximum(values, 1e-2))
    features = landmarks.kernel(vocabulary) @ whiten.astype(np.float32)
    words = np.concatenate(sentences)
    sentence_of = np.repeat(np.arange(len(sentences)), [len(sentence) for sentence in sentences])

    # The first machine learns from all words of all sentences, the others from the worst ones.
    x = np.zeros((len(sentences), features.shape[1]), np.float32)
    for i in range(0, len(words), 1 << 16):
        np.add.at(x, sentence_of[i : i + (1 << 16)], features[words[i : i + (1 << 16)]])
    chosen = np.ones(len(sentences), bool)
    for _ in range(ROUNDS):
        label = np.where(is_toxic[chosen], 1.0, -1.0)
        weight = np.where(label > 0, 1 / (label > 0).sum(), _CLEAN_WEIGHT / (label < 0).sum())
        w = _train_svm(x[chosen], label, weight)
        badness = features @ w
        worst = words[_greatest(badness[words], sentence_of)]
        x = features[worst]
        chosen = ~is_toxic
        chosen[_greatest(badness[worst], document)] = True
    run_weights = np.zeros(_RUNS, np.float32)
    run_weights[landmarks.runs] = landmarks.matrix @ (whiten @ w)
    model = ToxicityModel(run_weights)

    # Turn the worst window into a probability by logistic regression over the documents.
    scored = np.concatenate([model.worst_windows(pa.array(texts[i : i + 100])) for texts in (clean, toxic) for i in range(0, len(texts), 100)])
    label = np.repeat([0.0, 1.0], [len(clean), len(toxic)])
    weight = np.where(label == 1, _TOXIC_WEIGHT, 1.0)
    middle, spread = scored.mean(), scored.std() or 1.0
    x = np.column_stack([(scored - middle) / spread, np.ones(len(scored))])
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ fit))
        fit += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (weight * (label - p)) - 0.1 * fit)
    model.slope, model.shift = float(fit[0] / spread), float(fit[1] - fit[0] * middle / spread)
    return model


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic).

    A bounded sample is taken, the same on every run: the documents are chosen from the
    labels alone, so that only their texts leave the scan. Rows with a null are passed over.
    A document with both labels counts as toxic; of texts with one ``doc_id`` the least counts.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = [
        row
        for label, most in enumerate(MAX_TRAINING_DOCUMENTS)
        for row in known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id")).limit(most).collect()
    ]
    sample = documents.sparkSession.createDataFrame(picked, known.schema).withColumnRenamed("doc_id", "_picked")
    texts = (
        documents.select("doc_id", "text")
        .where(F.length("text") <= MAX_TRAINING_CHARS)
        .join(F.broadcast(sample), F.col("doc_id") == F.col("_picked"))
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .orderBy("doc_id")
        .collect()
    )
    return train_on_texts(*([row.text for row in texts if row.toxic == label] for label in (0, 1)))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, from its whole text alone; a null counts as an empty text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1 << 19):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.scores(batch.column("text")), pa.float64())], names=["doc_id", "score"]
            )

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(score, "doc_id bigint, score double")
