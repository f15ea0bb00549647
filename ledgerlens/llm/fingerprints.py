"""Compact document fingerprints by one-permutation MinHash.

Each shingle of a text is hashed once. The hash's first bits choose one of 512 bins, which
keep their least hash. Empty bins take over the value of a bin chosen by hashing (optimal
densification), and of every bin only four bits are stored: 256 bytes per document. Two
fingerprints agree in a bin with the texts' similarity, or by chance; the estimate corrects
for chance.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import arrow_text

BIN_BITS, KEPT_BITS = 9, 4
BINS = 1 << BIN_BITS
HASHED_TRIES = 32
_EMPTY = np.uint64(2**64 - 1)
_ORDERS = np.uint64(1 << 40)  # sets the hashes of orders apart from those of single tries
_PART = 1 << 16


def first_filled(filled: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """For each bin (row, column) the filled bin of its row that comes first in the column's
    own order of all bins. It is what further tries in that order would find, without
    trying the empty ones."""
    count = filled.sum(axis=1)
    ends, bins = np.cumsum(count), np.nonzero(filled)[1]
    n = count[row]
    starts = np.cumsum(n) - n
    donors = bins[np.repeat(ends[row] - n - starts, n) + np.arange(n.sum())]
    order = arrow_text.mixed((np.repeat(column, n) * BINS + donors).astype(np.uint64) + _ORDERS)
    first = order == np.repeat(np.minimum.reduceat(order, starts), n)
    return donors[first]


def bin_values(texts: pa.Array) -> np.ndarray:
    """The stored bits of every bin, a row per text. Equal texts have equal rows. A text
    without words counts as one shingle of all its characters."""
    shingles, at = arrow_text.shingles(*arrow_text.words(texts))
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    bare = np.flatnonzero(np.diff(at) == 0)
    if len(bare):
        data, ends = arrow_text.utf8(texts.take(pa.array(bare)))
        owner = np.concatenate([owner, bare])
        shingles = np.concatenate([shingles, arrow_text.range_hash(
            arrow_text.running_hash(data), ends[:-1], ends[1:])])
    least = np.full(len(texts) * BINS, _EMPTY)
    np.minimum.at(least, owner * BINS + (shingles >> np.uint64(64 - BIN_BITS)).astype(np.int64), shingles)
    least = least.reshape(-1, BINS)

    filled = least != _EMPTY
    row, column = np.nonzero(~filled)
    for attempt in range(HASHED_TRIES):
        if not len(row):
            break
        donor = (arrow_text.mixed((column * HASHED_TRIES + attempt + 1).astype(np.uint64))
                 & np.uint64(BINS - 1)).astype(np.int64)
        found = filled[row, donor]
        least[row[found], column[found]] = least[row[found], donor[found]]
        row, column = row[~found], column[~found]
    for start in range(0, len(row), _PART):  # mostly of short texts, which fill few bins
        part = slice(start, start + _PART)
        least[row[part], column[part]] = least[row[part], first_filled(filled, row[part], column[part])]
    return (arrow_text.mixed(least) & np.uint64((1 << KEPT_BITS) - 1)).astype(np.uint8)


def packed(values: np.ndarray) -> list[str]:
    """Fingerprints as text, two bins to a byte."""
    return [base64.b64encode(row.tobytes()).decode() for row in values[:, ::2] << KEPT_BITS | values[:, 1::2]]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of the texts behind two sets of bin values, 0 to 1."""
    chance = 2.0**-KEPT_BITS
    return np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)


def fingerprint(documents: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``documents`` (doc_id, text); NULL
    counts as an empty text."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrow_text.slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(packed(bin_values(part.column("text"))), pa.string())],
                ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(take, f"doc_id {kind}, fingerprint string")


def spliced(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of
    ``following``, or all of it where it is shorter."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def with_next(documents: DataFrame, ranges: int) -> DataFrame:
    """``documents`` (doc_id, text) in order of ``doc_id`` within each of ``ranges`` ranges
    of ids. The first row of a range also closes the range before (``ahead``), and the very
    first closes the last one, so that every row has its successor in its own task. Each
    text is shuffled once. A NULL id comes first; rows of equal ids are ordered by text.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    steps = F.array(*[F.lit(i / ranges) for i in range(1, ranges)] or [F.lit(0.5)])
    found = documents.select(key.alias("key")).agg(
        F.min("key").alias("least"), F.percentile_approx("key", steps, 20 * ranges).alias("cuts")).first()
    least = found.least
    cuts = np.array(sorted({c for c in found.cuts or [] if c > least}) if least is not None else [], np.int64)

    @F.pandas_udf("array<int>")
    def places(keys: pd.Series) -> pd.Series:
        ids = keys.to_numpy(np.int64)
        place = np.searchsorted(cuts, ids, "right")
        opens = (ids == least) | ((place > 0) & (ids == np.append(cuts, 0)[place - 1]))
        before = np.where(place > 0, place - 1, len(cuts))
        return pd.Series([[p, -b - 1] if o else [p] for p, b, o in
                          zip(place.tolist(), before.tolist(), opens.tolist())])

    place = F.col("place")
    return (documents.select("doc_id", "text", key.alias("key"))
            .select("*", F.explode(places("key")).alias("place"))
            .select("doc_id", "text", "key", F.when(place < 0, -place - 1).otherwise(place).alias("range"),
                    (place < 0).alias("ahead"))
            .repartition("range").sortWithinPartitions("range", "ahead", "key", "text"))


def splice_report(documents: DataFrame, ranges: int) -> DataFrame:
    """How fingerprints see a half-replaced text, for every row of ``documents``
    (doc_id, text): ``(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next)``. The edited text is the row's ``spliced`` with the next
    document's; the last document is followed by the first, a single one by itself."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row of the slice before, which still lacks its successor
        for part in arrow_text.slices(batches):
            rows = pa.Table.from_batches([part] if held is None else [held, part]).combine_chunks()
            held = pa.RecordBatch.from_pylist(rows.slice(len(rows) - 1).to_pylist(), schema=part.schema)
            texts = [t or "" for t in rows["text"].to_pylist()]
            own = np.flatnonzero(~rows["ahead"].to_numpy()[:-1])
            if not len(own):
                continue
            edited = [spliced(texts[i], texts[i + 1]) for i in own]
            values = bin_values(pa.array(texts, pa.string()))
            after = bin_values(pa.array(edited, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"].combine_chunks().take(pa.array(own)),
                 pa.array([len(texts[i]) for i in own], pa.int64()),
                 pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                 pa.array(packed(values[own]), pa.string()), pa.array(packed(after), pa.string()),
                 pa.array(likeness(values[own], after)), pa.array(likeness(values[own], values[own + 1]))],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                 "near_edited", "near_next"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (with_next(documents, ranges).select("doc_id", "text", "ahead").mapInArrow(
        report, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                "edited_fingerprint string, near_edited double, near_next double"))
