"""Which tokens of two tokenizers stand for the same bytes of a text.

A text is cut wherever a token of A and a token of B end at the same byte; between two cuts
lie a few tokens of each, a group. Common ends are found by merging the two lists of ends.
The merge is divided along its path: on evenly spaced diagonals a binary search finds how
many ends of A and of B come before, so that every piece has the same number of ends and is
merged without knowledge of the others. All pieces take each step together.

Two tokens that end together are linked. How often each pair of ids is linked in the whole
corpus shows which tokens of A and B correspond.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm import arrow_text
from ledgerlens.session import scratch_path

#: How byte-level vocabularies split a text before merging: endings, words, numbers, signs, space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_STEPS = 64
#: Pair counts of up to this many rows (about 50 MB) are sent to every executor; more are joined
#: by a shuffle.
BROADCAST_PAIRS = 1_000_000
_LAST = np.iinfo(np.int64).max


@functools.cache
def byte_level(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The byte-level tokenizer of a vocabulary file, and the bytes of every id. The file
    writes bytes that are printable as themselves and the others, in order, from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["content"] for token in stored["added_tokens"]}
    ids = {bytes(byte_of[c] for c in entry): i
           for entry, i in stored["model"]["vocab"].items() if entry not in special}
    spelled = [b""] * (max(ids.values()) + 1)
    for entry, i in ids.items():
        spelled[i] = entry
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ids, special_tokens={}), spelled


@functools.cache
def pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """The piece tokenizer of a model file, and the bytes of every id."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return model, [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
                   else model.id_to_piece(i).replace("▁", " ").encode() for i in ids]


def common_ends(a: np.ndarray, b: np.ndarray,
                steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Places of the values that two strictly ascending arrays share, in ascending order."""
    n = len(a) + len(b)
    a_ends, b_ends = np.append(a, _LAST), np.append(b, _LAST)
    diagonal = np.arange(0, n, steps)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = open_ & (a_ends[middle] <= b_ends[np.maximum(diagonal - 1 - middle, 0)])
        low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)
    i, j = low, diagonal - low
    met = np.zeros((len(diagonal), steps), bool)
    places = np.zeros((2, len(diagonal), steps), np.int64)
    for step in range(min(steps, n)):
        left, right = a_ends[i], b_ends[j]
        met[:, step] = (left == right) & (left != _LAST)
        places[:, :, step] = i, j
        first = left <= right
        i, j = np.minimum(i + first, len(a)), np.minimum(j + ~first, len(b))
    beyond = diagonal[:, None] + np.arange(steps) >= n
    met &= ~beyond
    return places[0][met], places[1][met]


def _written(ids: tuple[np.ndarray, np.ndarray], cuts: tuple[np.ndarray, np.ndarray],
             names: dict[str, np.ndarray]) -> np.ndarray:
    """Both id lists as texts in the order of groups: A's ids of a group, then B's, each
    with the sign that follows it."""
    out = np.empty(len(ids[0]) + len(ids[1]), object)
    for own, other, sign in ((0, 1, "|"), (1, 0, ";")):
        group = np.searchsorted(cuts[own], np.arange(len(ids[own])))
        others = np.append(0, cuts[other] + 1)[group + own]
        at = np.arange(len(ids[own])) + others
        out[at] = names[","][ids[own]]
        out[at[cuts[own]]] = names[sign][ids[own][cuts[own]]]
    return out


def align_tokens(documents: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, groups, pairs, times)`` for every row of ``documents``
    (doc_id, text; further columns are ignored).

    A encodes a space and the text, B the text, before which it puts the space itself;
    special tokens are plain text. ``groups`` lists the ids, as in ``a1,a2|b1;a3|b2,b3``.
    ``pairs`` holds the distinct pairs of linked ids, as A's id times B's vocabulary size
    plus B's id, and ``times`` how often each is linked. A text that is NULL or empty, or
    that a tokenizer does not give back byte by byte, has no tokens.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, a_bytes = byte_level(byte_level_path)
        model, b_bytes = pieces(piece_path)
        a_sizes, b_sizes = (np.array([len(x) for x in spelled]) for spelled in (a_bytes, b_bytes))
        names = {sign: np.array([f"{i}{sign}" for i in range(max(len(a_bytes), len(b_bytes)))], object)
                 for sign in ",|;"}
        for part in arrow_text.slices(batches, most_bytes=1 << 20):
            texts = [t or "" for t in part.column("text").to_pylist()]
            tokens = []
            for text, b in zip(texts, model.encode(texts, num_threads=1)):
                whole = f" {text}"
                a = encoder.encode_ordinary(whole) if text else []
                same = text and b"".join(map(a_bytes.__getitem__, a)) == whole.encode() == b"".join(
                    map(b_bytes.__getitem__, b))
                tokens.append((a, b) if same else ([], []))
            n_a, n_b = (np.array([len(t[side]) for t in tokens]) for side in (0, 1))
            ids = tuple(np.fromiter((i for t in tokens for i in t[side]), np.int64, n.sum())
                        for side, n in ((0, n_a), (1, n_b)))
            cuts = common_ends(np.cumsum(a_sizes[ids[0]]), np.cumsum(b_sizes[ids[1]]))
            text_of = np.searchsorted(np.cumsum(n_a), cuts[0], "right")
            written = _written(ids, cuts, names)
            ends = np.cumsum(n_a + n_b)
            groups = ["".join(written[e - n:e])[:-1] for e, n in zip(ends.tolist(), (n_a + n_b).tolist())]
            pair = ids[0][cuts[0]] * len(b_bytes) + ids[1][cuts[1]]
            order = np.lexsort((pair, text_of))
            pair, owner = pair[order], text_of[order]
            new = np.flatnonzero(np.diff(pair, prepend=-1).astype(bool) | np.diff(owner, prepend=-1).astype(bool))
            at = pa.array(np.searchsorted(owner[new], np.arange(len(texts) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_a), pa.array(n_b),
                 pa.array(np.bincount(text_of, minlength=len(texts))), pa.array(groups, pa.string()),
                 pa.ListArray.from_arrays(at, pa.array(pair[new])),
                 pa.ListArray.from_arrays(at, pa.array(np.diff(new, append=len(pair))))],
                ["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, "
               "pairs array<long>, times array<long>")


def with_link_counts(aligned: DataFrame, piece_path: str) -> DataFrame:
    """``aligned`` with the columns ``(n_links, n_best, count_sum)`` in place of ``pairs``
    and ``times``.

    The count of a pair of ids is how many links of the whole corpus hold it. ``count_sum``
    adds up the counts of a text's links, and ``n_best`` says how many of them link an id of
    B to the id of A it is linked with most often, ties included.
    """
    spark = aligned.sparkSession
    where = scratch_path(spark, "token-links")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(where)
    aligned = spark.read.parquet(where)
    links = aligned.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "_row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = links.groupBy("pair").agg(F.sum("times").alias("count"))
    counts.write.parquet(f"{where}-counts")
    counts = spark.read.parquet(f"{where}-counts")
    same_b = Window.partitionBy(F.col("pair") % len(pieces(piece_path)[1]))
    judged = counts.withColumn("best", F.col("count") == F.max("count").over(same_b))
    if counts.count() <= BROADCAST_PAIRS:
        judged = F.broadcast(judged)
    totals = links.join(judged, "pair").groupBy("_row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return aligned.drop("pairs", "times").join(totals, "_row", "left").drop("_row").fillna(
        0, ["n_links", "n_best", "count_sum"])
