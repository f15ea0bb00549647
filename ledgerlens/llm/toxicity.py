"""Toxicity scores from a classifier that treats groups of people alike.

The classifier is a logistic regression over the words of a text and their beginnings.
Training swaps the identity terms in labelled texts ("women" for "men") and penalises every
change of score that a swap makes, so that a neutral mention of a group is not taken for
an insult.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import arrow_text
from ledgerlens.llm.held_out import is_held_out

#: Most labelled texts per class that the classifier is fitted on.
MOST_EXAMPLES = 3000
FEATURE_BITS = 20
PREFIX_BYTES = (4, 5, 6)
LEAST_TEXTS = 4  # examples that a feature must occur in to have a weight
RIDGE = 1e-4
LEAST_STRENGTH = 0.01  # of the strongest feature's; bounds how dear a weight can be
NEWTON_STEPS = 12
SOLVER_STEPS = 40  # of conjugate gradients, within each Newton step
SWAP_PENALTY = 1.0

#: Terms for groups of people; a term is swapped for the next one of its row.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("wife", "husband"),
    ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "lesbian", "straight", "transgender"),
    ("immigrants", "natives", "refugees"), ("disabled", "elderly", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)


class Classifier(NamedTuple):
    """Weights by feature bucket (0 for rare features) and the constant."""

    weights: np.ndarray
    constant: float


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(text, feature)`` for each word and word beginning, repeats included."""
    data, at = arrow_text.utf8(pc.utf8_lower(column))
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts, ends = arrow_text.word_ranges(data, at)
    sums = arrow_text.running_hash(data)
    owner = np.searchsorted(at, starts, "right") - 1
    texts, features = [owner], [arrow_text.range_hash(sums, starts, ends)]
    for n in PREFIX_BYTES:
        longer = ends - starts > n
        texts.append(owner[longer])
        features.append(arrow_text.range_hash(sums, starts[longer], starts[longer] + n) + np.uint64(n))
    return (np.concatenate(texts),
            (arrow_text.mixed(np.concatenate(features)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))


def swapped(text: str, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str:
    """``text`` in lower case with each identity term replaced by the next of its group."""
    after = {t: g[(i + 1) % len(g)] for g in groups for i, t in enumerate(g)}
    return re.sub(r"[^\W\d_]+", lambda m: after.get(m[0], m[0]), text.lower())


def _feature_lists(column: pa.Array) -> pa.Array:
    text, feature = text_features(column)
    pairs = np.unique(text << FEATURE_BITS | feature)
    cuts = np.searchsorted(pairs, np.arange(len(column) + 1) << FEATURE_BITS)
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()),
                                    pa.array(pairs & ((1 << FEATURE_BITS) - 1), pa.int32()))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in arrow_text.slices(batches):
        texts = [(t or "").lower() for t in part.column("text").to_pylist()]
        other = pa.array([s if (s := swapped(t)) != t else None for t in texts], pa.string())
        yield pa.RecordBatch.from_arrays(
            [part.column("toxic"), _feature_lists(part.column("text")), _feature_lists(other)],
            ["toxic", "features", "after_swap"])


class _Rows:
    """A sparse 0/1 matrix with a row per example, given by the columns each row has."""

    def __init__(self, rows: Sequence[np.ndarray], column: np.ndarray, width: int):
        at = column[np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64)]
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.row, self.at, self.shape = row[at >= 0], at[at >= 0], (len(rows), width)

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, w[self.at], minlength=self.shape[0])

    def transposed_times(self, v: np.ndarray) -> np.ndarray:
        return np.bincount(self.at, v[self.row], minlength=self.shape[1])


def _solve(matrix: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """The x for which ``matrix(x)`` is about ``wanted``, by conjugate gradients scaled by the
    matrix's diagonal."""
    x, left = np.zeros_like(wanted), wanted.copy()
    step = left / diagonal
    size = first = left @ step
    for _ in range(SOLVER_STEPS):
        if size <= 1e-8 * first or size == 0:
            break
        moved = matrix(step)
        length = size / (step @ moved)
        x += length * step
        left -= length * moved
        scaled = left / diagonal
        size, before = left @ scaled, size
        step = scaled + size / before * step
    return x


def fit(toxic: np.ndarray, features: Sequence[np.ndarray],
        after_swap: Sequence[np.ndarray]) -> Classifier:
    """Fit the classifier to examples given by the features they have, before and after
    the swap of identity terms (no features: nothing to swap). Every feature that occurs in
    ``LEAST_TEXTS`` examples has a weight. Both classes weigh alike. Examples of one class only
    teach nothing: every score is then that class."""
    y = np.asarray(toxic, float)
    size = 1 << FEATURE_BITS
    if not 0 < y.sum() < len(y):
        return Classifier(np.zeros(size, np.float32), 20.0 if y.sum() else -20.0)
    count = lambda side: np.bincount(
        np.concatenate([f for f, t in zip(features, y) if t == side]).astype(int), minlength=size)
    bad, good = count(1), count(0)
    kept = np.flatnonzero(bad + good >= LEAST_TEXTS)
    p, q, n = bad[kept] / y.sum(), good[kept] / (len(y) - y.sum()), (bad + good)[kept] / len(y)
    strength = np.abs(p - q) / np.sqrt(n * (1 - n) + 1 / len(y))
    # The less a feature tells the classes apart by itself, the dearer is its weight.
    ridge = RIDGE / np.maximum(strength / max(strength.max(initial=0), 1e-9), LEAST_STRENGTH) ** 2
    column = np.full(size, -1)
    column[kept] = np.arange(len(kept))
    x = _Rows(features, column, len(kept))
    moved = [i for i, (a, b) in enumerate(zip(features, after_swap)) if len(b) and not np.array_equal(a, b)]
    plain, other = (_Rows([rows[i] for i in moved], column, len(kept)) for rows in (features, after_swap))
    penalty = SWAP_PENALTY / max(len(moved), 1)

    def fixed(w: np.ndarray) -> np.ndarray:
        """The slope of the ridge and of the penalty on changes of score, constant last."""
        change = plain.times(w) - other.times(w)
        by_swap = penalty * (plain.transposed_times(change) - other.transposed_times(change))
        return np.append(ridge * w[:-1] + by_swap, 1e-6 * w[-1])

    in_all = lambda v: np.append(x.transposed_times(v), v.sum())
    sides = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    w = np.zeros(len(kept) + 1)
    for _ in range(NEWTON_STEPS):
        score = 1 / (1 + np.exp(-np.clip(x.times(w) + w[-1], -30, 30)))
        slope = in_all(sides * (score - y)) + fixed(w)
        bend = sides * score * (1 - score)
        change = _solve(lambda v: in_all(bend * (x.times(v) + v[-1])) + fixed(v), slope,
                        in_all(bend) + np.append(ridge, 1e-6))
        w -= change
        if np.abs(change).max() < 1e-4:
            break
    weights = np.zeros(size, np.float32)
    weights[kept] = w[:-1]
    return Classifier(weights, float(w[-1]))


def learn_toxicity(documents: DataFrame, labels: DataFrame, seed: int = 11) -> Classifier:
    """Fit to ``labels`` (doc_id, toxic) of ``documents`` (doc_id, text), on at most
    ``MOST_EXAMPLES`` texts per class, drawn by a hash of the id. An id that is labelled
    both ways counts as toxic; NULL labels and ids are left out."""
    known = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    drawn = [known.where(side).orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(MOST_EXAMPLES)
             for side in ("toxic = 1", "toxic <> 1")]
    chosen = F.broadcast(drawn[0].unionAll(drawn[1]))
    rows = (documents.select("doc_id", "text").join(chosen, "doc_id")
            .select("text", F.col("toxic").cast("int").alias("toxic"))
            .mapInArrow(_examples, "toxic int, features array<int>, after_swap array<int>")
            .toPandas())
    return fit(rows.toxic.to_numpy(), list(rows.features), list(rows.after_swap))


def score_toxicity(documents: DataFrame, model: Classifier) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``documents`` (doc_id, text), from
    its whole text. NULL and empty texts have the score of a text without any known
    feature."""
    used = np.flatnonzero(model.weights)
    values, constant = model.weights[used], model.constant

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[used] = values
        for part in arrow_text.slices(batches):
            text, feature = text_features(part.column("text"))
            found = np.flatnonzero(weights[feature])
            pairs = np.unique(text[found] << FEATURE_BITS | feature[found])
            total = np.bincount(pairs >> FEATURE_BITS, weights[pairs & ((1 << FEATURE_BITS) - 1)],
                                minlength=part.num_rows)
            result = 1 / (1 + np.exp(-np.clip(total + constant, -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(result), pa.array(result >= 0.5).cast(pa.int32())],
                ["doc_id", "score", "predicted"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, score double, predicted int")


def score_corpus(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labels that are not held out, then score every row; adds ``held_out``."""
    model = learn_toxicity(documents, labels.where(~is_held_out(F.col("doc_id"))))
    return score_toxicity(documents, model).withColumn("held_out", is_held_out(F.col("doc_id")))
