"""Language identification for texts that mix languages.

Each language has a distribution of character trigrams, learned from labelled texts. A
text's words are taken as drawn from a mixture of these languages. Expectation
maximisation estimates the mixture's proportions, and the set of languages in the text is
the one with the best likelihood after a penalty for each further language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import arrow_text
from ledgerlens.llm.held_out import is_held_out

GRAM_BITS = 16
SMOOTHING = 0.5
RUN_WORDS = 6  # consecutive words taken as one draw from the mixture
EM_STEPS = 12
PENALTY = 1.0  # of half the logarithm of the number of draws, for each further language
UNKNOWN = "und"
#: What precedes a text's first letter, and characters outside ASCII that are no part of a word,
#: with their marks. Without these, every byte outside ASCII belongs to a word.
NO_LETTERS = r"^\P{L}+|(?:[^\p{L}\p{M}\x00-\x7F]\p{M}*)+"
_LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])


def _word_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the trigrams that end in each byte of each word with a letter (the word
    is padded with a blank at both ends), where each word's grams start, and the range of
    each text's words."""
    data, at = arrow_text.utf8(pc.utf8_lower(pc.replace_substring_regex(column, NO_LETTERS, " ")))
    inside = _LETTER[data]
    code = np.where(inside, data, 32).astype(np.uint32)
    before = np.concatenate([[32], code[:-1]]).astype(np.uint32)
    starts_text = at[:-1][np.diff(at) > 0]
    before[starts_text] = 32
    earlier = np.concatenate([[32], before[:-1]]).astype(np.uint32)
    earlier[starts_text] = 32
    first = inside & (before == 32)
    # A gram for each letter, and one for the blank after a word.
    takes = inside | (before != 32)
    grams = ((earlier << 16) | (before << 8) | code)[takes] * np.uint32(2654435761) >> np.uint32(32 - GRAM_BITS)
    place = np.cumsum(takes) - 1
    starts = np.flatnonzero(first)
    return grams, place[starts], np.searchsorted(starts, at)


def gram_counts(documents: DataFrame) -> DataFrame:
    """``(lang, gram, n)`` over every labelled row of ``documents`` (text, lang)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in arrow_text.slices(batches):
            langs = part.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                texts = part.column("text").filter(pc.equal(langs.indices, code))
                n = np.bincount(_word_grams(texts)[0], minlength=1 << GRAM_BITS)
                totals[lang] = totals.get(lang, 0) + n
        for lang, n in totals.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()),
                 pa.array(n[used], pa.int64())], ["lang", "gram", "n"])

    return (documents.where("lang IS NOT NULL").select("text", "lang")
            .mapInArrow(count, "lang string, gram int, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def learn_languages(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages that label ``documents``, and their smoothed log probabilities per
    gram bucket. The model has a fixed size per language, whatever the corpus's size."""
    counts = gram_counts(documents).toPandas()
    languages = sorted(counts.lang.unique())
    table = np.full((1 << GRAM_BITS, len(languages)), SMOOTHING)
    column = counts.lang.map({lang: i for i, lang in enumerate(languages)}).to_numpy(int)
    table[counts.gram.to_numpy(int), column] += counts.n.to_numpy()
    return languages, np.log(table / table.sum(axis=0)).astype(np.float32)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, bounds[:-1], axis=-1)


def _mixtures(like: np.ndarray, bounds: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the ``allowed`` languages in every text, and the log likelihood, by
    expectation maximisation. ``like``: the likelihood of each run of words, by language."""
    runs = np.diff(bounds)
    share = (allowed / allowed.sum(axis=0)).astype(np.float32)
    for _ in range(EM_STEPS):
        joint = like * np.repeat(share, runs, axis=1)
        joint /= joint.sum(axis=0)
        share = _sums(joint, bounds) / runs.astype(np.float32)
    return share, _sums(np.log((like * np.repeat(share, runs, axis=1)).sum(axis=0)), bounds)


def language_sets(column: pa.Array, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the proportions of its languages (0 outside the chosen set), and
    whether it has a letter at all."""
    grams, starts, bounds = _word_grams(column)
    n_langs = logs.shape[1]
    words = np.diff(bounds)
    shares, known = np.zeros((len(column), n_langs)), words > 0
    if not known.any():
        return shares, known
    words = words[known]
    runs = -(-words // RUN_WORDS)
    bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(np.cumsum(words) - words - bounds[:-1] * RUN_WORDS, runs) + np.arange(bounds[-1]) * RUN_WORDS
    like = np.stack([np.add.reduceat(logs[:, i][grams], starts[first]) for i in range(n_langs)])
    top = like.max(axis=0)
    like -= top
    single, like = _sums(like, bounds), np.exp(np.maximum(like, -60))

    full, most = _mixtures(like, bounds, np.ones((n_langs, len(words))))
    order = np.argsort(-full, axis=0, kind="stable")
    docs = np.arange(len(words))
    first_lang = single.argmax(axis=0)
    best, score = np.zeros((n_langs, len(words))), single.max(axis=0)
    best[first_lang, docs] = 1
    # No set can be likelier than all languages together, so most texts are settled here.
    price = np.log(runs + 1) / 2 * PENALTY
    for size in range(2, n_langs + 1):
        left = docs[most - (size - 1) * price > score]
        if not len(left):
            break
        allowed = np.zeros((n_langs, len(left)))
        for i in range(size):
            allowed[order[i, left], np.arange(len(left))] = 1
        ends = np.cumsum(runs[left])
        take = np.repeat(bounds[left] - ends + runs[left], runs[left]) + np.arange(ends[-1])
        share, total = _mixtures(like[:, take], np.concatenate([[0], ends]), allowed)
        total -= (size - 1) * price[left]
        better = total > score[left]
        best[:, left[better]], score[left[better]] = share[:, better], total[better]
    shares[known] = best.T
    return shares, known


def identify_languages(documents: DataFrame, languages: list[str], logs: np.ndarray) -> DataFrame:
    """``(doc_id, lang_pred, score, languages)`` for every row of ``documents`` (doc_id, text).

    ``languages`` holds the chosen set with its proportions; ``lang_pred`` is the largest
    and ``score`` its proportion. A NULL text, and one without a letter, is ``und`` with
    score 0 and an empty set; so is every text where no language was learned.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages, UNKNOWN], object)
        for part in arrow_text.slices(batches):
            shares, known = language_sets(part.column("text"), logs)
            top = np.where(known, shares.argmax(axis=1), len(languages))
            row, lang = np.nonzero(shares)
            sets = pa.MapArray.from_arrays(
                pa.array(np.searchsorted(row, np.arange(len(known) + 1)), pa.int32()),
                pa.array(names[lang], pa.string()), pa.array(shares[row, lang], pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names[top], pa.string()),
                 pa.array(np.minimum(shares.max(axis=1), 1.0)), sets],
                ["doc_id", "lang_pred", "score", "languages"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    if not languages:
        empty = F.create_map().cast("map<string,double>")
        return documents.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                                empty.alias("languages"))
    return documents.select("doc_id", "text").mapInArrow(
        identify, f"doc_id {kind}, lang_pred string, score double, languages map<string,double>")


def identify_corpus(documents: DataFrame) -> DataFrame:
    """Learn from the labelled rows that are not held out, then identify every row; adds
    ``held_out``."""
    languages, logs = learn_languages(documents.where(~is_held_out(F.col("doc_id"))))
    return identify_languages(documents, languages, logs).withColumn(
        "held_out", is_held_out(F.col("doc_id")))


def in_known_language(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text has letters, with all columns: every other text
    is in no language. Where nothing is labelled, no language is known and no row stays."""
    languages, logs = learn_languages(documents.where(~is_held_out(F.col("doc_id"))))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrow_text.slices(batches):
            shares, known = language_sets(part.column("text"), logs)
            yield part.filter(pa.array(known & (shares.max(axis=1) > 0)))

    return documents.mapInArrow(keep, documents.schema) if languages else documents.limit(0)
