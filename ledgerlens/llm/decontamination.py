"""Find benchmark items in documents, exact or nearly so.

Every window of a document that is as long as a benchmark item can be a copy of it. Windows
and items are compared in three steps, each on what the one before leaves:

1. a window must hold enough of the five-word shingles of items of its size, without which
   it cannot be similar;
2. its SimHash must lie within a Hamming radius of an item's. An index over blocks of the
   fingerprint finds all items within the radius: where two fingerprints differ in few
   bits, some block differs in very few;
3. the weighted shingles of both (each weighs its number of occurrences) must have a
   similarity, the sum of lesser over the sum of greater weights, of at least 0.8.

Items are broadcast in blocks of limited size, with one pass over the documents for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import arrow_text

SIMILARITY = 0.8
RADIUS = 24  # of 64 bits; unrelated windows differ in 32, similar ones in about 10
BLOCKS = 8
ITEMS_PER_PASS = 5000
_FILTER_BITS = 22
_NEAR_BYTES = np.array([[(a ^ b).bit_count() <= RADIUS // BLOCKS for b in range(256)] for a in range(256)])


class ItemGroup(NamedTuple):
    """Items of one length, given by their number of shingles."""

    width: int  # words per shingle
    size: int
    items: np.ndarray  # their positions in the list of ids
    shingles: np.ndarray  # all their shingles, sorted
    counts: np.ndarray  # occurrences, a row per item and a column per shingle
    prints: np.ndarray
    near: np.ndarray  # [block, byte, item]: whether the item can be within the radius


def fingerprints(shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """SimHash of the shingles in each range [start, end), repeats weighing more."""
    sizes = ends - starts
    cuts = np.cumsum(sizes) - sizes
    take = np.repeat(starts - cuts, sizes) + np.arange(sizes.sum())
    bits = np.unpackbits(shingles[take].view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.add.reduceat(bits, cuts, axis=0, dtype=np.int32)
    return np.packbits(2 * ones > sizes[:, None], axis=1).view(np.uint64).ravel()


def index_items(texts: pa.Array) -> list[ItemGroup]:
    """``texts`` grouped by length. Texts without words are in no group."""
    hashes, bounds = arrow_text.words(texts)
    n_words = np.diff(bounds)
    groups = []
    for width in range(1, arrow_text.SHINGLE_WORDS + 1):
        fits = n_words == width if width < arrow_text.SHINGLE_WORDS else n_words >= width
        shingles, at = arrow_text.shingles(hashes, bounds, width)
        for size in np.unique(np.diff(at)[fits]):
            items = np.flatnonzero(fits & (np.diff(at) == size))
            own = shingles[at[items][:, None] + np.arange(size)]
            distinct, column = np.unique(own, return_inverse=True)
            counts = np.zeros((len(items), len(distinct)), np.int32)
            np.add.at(counts, (np.arange(len(items))[:, None], column.reshape(own.shape)), 1)
            prints = fingerprints(shingles, at[items], at[items] + size)
            near = np.stack([_NEAR_BYTES[:, b] for b in prints.view(np.uint8).reshape(-1, 8).T])
            groups.append(ItemGroup(width, int(size), items, distinct, counts, prints, near))
    return groups


def _windows(hits: np.ndarray, size: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of ``size`` shingles within one text that hold enough of the positions
    ``hits``; where a text is shorter, all of it."""
    need = int(np.ceil(SIMILARITY * size - 1e-9))
    if len(hits) < need:
        return hits[:0], hits[:0]
    first, last = hits[:len(hits) - need + 1], hits[need - 1:]
    text = np.searchsorted(at, first, "right") - 1
    fits = (last - first < size) & (last < at[text + 1])
    first, last, text = first[fits], last[fits], text[fits]
    low = np.maximum(last - size + 1, at[text])
    many = first - low + 1
    starts = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())
    text = np.repeat(text, many)
    starts = np.maximum(np.minimum(starts, at[text + 1] - size), at[text])
    starts, one = np.unique(starts, return_index=True)
    return starts, np.minimum(starts + size, at[text[one] + 1])


class Leaks(NamedTuple):
    """Per leak: the text's and the item's position, similarity, first word and words."""

    text: np.ndarray
    item: np.ndarray
    similarity: np.ndarray
    first_word: np.ndarray
    n_words: np.ndarray


def _in_group(group: ItemGroup, shingles: np.ndarray, at: np.ndarray,
              hits: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    place = np.minimum(np.searchsorted(group.shingles, shingles[hits]), len(group.shingles) - 1)
    starts, ends = _windows(hits[group.shingles[place] == shingles[hits]], group.size, at)
    for k in range(0, len(starts), 4096):
        a, b = starts[k:k + 4096], ends[k:k + 4096]
        prints = fingerprints(shingles, a, b)
        possible = np.zeros((len(a), len(group.items)), bool)
        for block, value in enumerate(prints.view(np.uint8).reshape(-1, 8).T):
            possible |= group.near[block][value]
        possible &= np.bitwise_count(prints[:, None] ^ group.prints) <= RADIUS
        for item in np.flatnonzero(possible.any(axis=0)):
            rows = np.flatnonzero(possible[:, item])
            sizes = (b - a)[rows]
            take = np.repeat(a[rows] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            own = np.flatnonzero(group.counts[item])
            column = np.minimum(np.searchsorted(group.shingles[own], shingles[take]), len(own) - 1)
            same = group.shingles[own][column] == shingles[take]
            held = np.bincount((np.repeat(np.arange(len(rows)), sizes) * len(own) + column)[same],
                               minlength=len(rows) * len(own)).reshape(len(rows), -1)
            shared = np.minimum(held, group.counts[item, own]).sum(axis=1)
            like = shared / (sizes + group.size - shared)
            good = like >= SIMILARITY
            yield (a[rows][good], np.full(good.sum(), group.items[item]), like[good], sizes[good])


def find_leaks(texts: pa.Array, groups: list[ItemGroup], known: np.ndarray) -> Leaks:
    """The best window per text and item. ``known``: see ``shingle_filter``."""
    hashes, bounds = arrow_text.words(texts)
    found = []
    for width in sorted({g.width for g in groups}):
        shingles, at = arrow_text.shingles(hashes, bounds, width)
        hits = np.flatnonzero(known[shingles >> np.uint64(64 - _FILTER_BITS)])
        if not len(hits):
            continue
        for group in groups:
            if group.width == width:
                for start, item, like, size in _in_group(group, shingles, at, hits):
                    text = np.searchsorted(at, start, "right") - 1
                    found.append((text, item, like, start - at[text], size + width - 1))
    if not found:
        return Leaks(*[np.zeros(0, t) for t in (int, int, float, int, int)])
    text, item, like, first, size = map(np.concatenate, zip(*found))
    order = np.lexsort((first, -like, item, text))
    best = order[np.r_[True, (np.diff(text[order]) != 0) | (np.diff(item[order]) != 0)]]
    return Leaks(text[best], item[best], like[best], first[best], size[best])


def shingle_filter(groups: list[ItemGroup]) -> np.ndarray:
    """By the first bits of a shingle, whether an item can have it."""
    known = np.zeros(1 << _FILTER_BITS, bool)
    for group in groups:
        known[group.shingles >> np.uint64(64 - _FILTER_BITS)] = True
    return known


def _passes(benchmark: DataFrame) -> Iterator[tuple[pa.Array, list[ItemGroup]]]:
    """The ids and the index of each block of items; equal items count once."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    blocks = -(-items.count() // ITEMS_PER_PASS)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        part = part.combine_chunks()
        yield part["item_id"].combine_chunks(), index_items(part["text"].combine_chunks())


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, similarity, first_word, n_words)`` for each item of ``benchmark``
    (item_id, text) found in a row of ``documents`` (doc_id, text), with the most similar
    passage. NULL, empty and wordless texts on either side match nothing; an item shorter
    than a shingle must occur with all its words. Repeated document rows are reported each.
    """
    kinds = [t.schema[c].dataType.simpleString()
             for t, c in ((documents, "doc_id"), (benchmark, "item_id"))]
    schema = (f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, "
              "first_word long, n_words long")
    documents, found = documents.select("doc_id", "text"), None
    for ids, groups in _passes(benchmark):

        def search(batches: Iterator[pa.RecordBatch], ids=ids, groups=groups) -> Iterator[pa.RecordBatch]:
            known = shingle_filter(groups)
            for part in arrow_text.slices(batches):
                leaks = find_leaks(part.column("text"), groups, known)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(leaks.text)), ids.take(pa.array(leaks.item)),
                     *map(pa.array, leaks[2:])],
                    ["doc_id", "item_id", "similarity", "first_word", "n_words"])

        leaks = documents.mapInArrow(search, schema)
        found = leaks if found is None else found.unionAll(leaks)
    return found if found is not None else documents.sparkSession.createDataFrame([], schema)


def decontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no item of ``benchmark``, with all columns."""
    for _, groups in _passes(benchmark):

        def keep(batches: Iterator[pa.RecordBatch], groups=groups) -> Iterator[pa.RecordBatch]:
            known = shingle_filter(groups)
            for part in arrow_text.slices(batches):
                clean = np.ones(part.num_rows, bool)
                clean[find_leaks(part.column("text"), groups, known).text] = False
                yield part.filter(pa.array(clean))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents
