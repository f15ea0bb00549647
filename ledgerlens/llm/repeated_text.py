"""Remove passages of 200 bytes or more that occur more than once in a corpus.

Every 200-byte window of a text is assigned to an anchor, the 40 bytes with the least hash
in it, so that equal windows have equal anchors wherever they stand. Neighbouring windows
with one anchor form a segment. What can repeat is then found by counting:

1. anchors that occur once in the corpus belong to unique text and are dropped;
2. segments with an equal one elsewhere are repeated as a whole, however many copies there
   are, and need no further look;
3. only the other segments of repeated anchors, which hold the edges of shared passages, are
   fetched and compared window by window, together with one example of each segment of 2.
   An anchor's segments are compared in one task as long as they are few. Where a passage
   stands in very many texts, its edges are counted by hashes over the cluster instead, so
   that no task holds them all: first in blocks of neighbouring windows, then in ever
   smaller ones where an edge falls.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import arrow_text
from ledgerlens.llm.packing import packed, unpacked
from ledgerlens.session import scratch_path

PASSAGE_BYTES = 200
ANCHOR_BYTES = 40
COMPARED_BYTES = 1 << 20
MOST_TOGETHER = 1000  # different segments of one anchor that one task compares
BLOCK_WINDOWS = (16, 4, 1)  # neighbouring windows that are counted as one, step by step
SALTS = 16  # parts into which the places of one repeated string are dealt
_PLACE_BITS = np.uint64(22)
_PLACES = np.uint64((1 << 22) - 1)
_SPREAD = 0x2545F5
_CHUNK = 1 << 20


def _least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, 2**64 - 1, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def segments(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(text, start, windows, anchor, content, repeats)`` of the segments of concatenated
    texts. ``start`` counts from the text's first byte; ``content`` is a hash of all the
    bytes that the segment's windows cover; ``repeats`` tells whether a window has its
    anchor twice, so that the segment can repeat itself."""
    found = [(np.zeros(0, int),) * 3 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, bool),)]
    for base in range(0, len(data) - PASSAGE_BYTES + 1, _CHUNK):
        piece = data[base:base + _CHUNK + PASSAGE_BYTES - 1]
        sums = arrow_text.running_hash(piece)
        place = np.arange(len(piece) - ANCHOR_BYTES + 1)
        grams = arrow_text.range_hash(sums, place, place + ANCHOR_BYTES)
        # Equal grams within a window are told apart at random by place, so that runs of
        # one character do not make every place an anchor.
        order = place.astype(np.uint64) * np.uint64(_SPREAD) & _PLACES
        width = PASSAGE_BYTES - ANCHOR_BYTES + 1
        least = _least_of_each(grams & ~_PLACES | order, width)
        twice = least != _least_of_each(grams & ~_PLACES | (_PLACES - order), width) ^ _PLACES
        texts = slice(*(np.searchsorted(at, [base, base + len(least) - 1], "right") + [-1, 0]))
        bounds = np.append(at[texts], at[texts.stop]) - base
        ends = np.repeat(bounds[1:], np.diff(np.clip(bounds, 0, len(least))))
        inside = np.arange(len(least)) + PASSAGE_BYTES <= ends
        first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])])
        repeats = np.logical_or.reduceat(twice, first)[inside[first]]
        size = np.diff(np.append(first, len(least)))[inside[first]]
        first = first[inside[first]]
        text = np.searchsorted(at, base + first, "right") - 1
        found.append((text, base + first - at[text], size, least[first] >> _PLACE_BITS,
                      arrow_text.range_hash(sums, first, first + size + PASSAGE_BYTES - 1), repeats))
    return tuple(map(np.concatenate, zip(*found)))


def _identified(documents: DataFrame) -> DataFrame:
    """``documents`` with a hash of the text: rows are told apart by id and text, and rows
    equal in both are treated alike, as each repeats the other."""
    return documents.withColumn("text_hash", F.xxhash64("text"))


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return a.text_hash.eqNullSafe(b.text_hash) & a.doc_id.eqNullSafe(b.doc_id)


def _all_segments(documents: DataFrame, kind: str) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrow_text.slices(batches):
            text, start, windows, anchor, content, repeats = segments(*arrow_text.utf8(part.column("text")))
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(rows), part.column("text_hash").take(rows),
                 pa.array(start, pa.int32()), pa.array(windows, pa.int32()),
                 pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                 pa.array(repeats)],
                ["doc_id", "text_hash", "start", "windows", "anchor", "content", "repeats"])

    return documents.mapInArrow(
        cut, f"doc_id {kind}, text_hash long, start int, windows int, anchor long, content long, "
             "repeats boolean")


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each segment in ``places`` of a text."""
    for part in arrow_text.slices(batches):
        rows = []
        for row in part.to_pylist():
            data = row["text"].encode()
            rows += [{"doc_id": row["doc_id"], "text_hash": row["text_hash"], "start": p["start"],
                      "anchor": p["anchor"], "copies": p["copies"], "crowded": p["crowded"],
                      "bytes": data[p["start"]:p["start"] + p["windows"] + PASSAGE_BYTES - 1]}
                     for p in row["places"]]
        if rows:
            names = ["doc_id", "text_hash", "start", "anchor", "copies", "crowded", "bytes"]
            kinds = [part.schema.field("doc_id").type, pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.bool_(),
                     pa.binary()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, kinds))))


def _windows(sums: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(owner, place, hash)`` of every window in the segments that start and end ``at``."""
    sizes = np.diff(at) - PASSAGE_BYTES + 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = at[owner] + place
    return owner, place, arrow_text.range_hash(sums, first, first + PASSAGE_BYTES)


def _repeated_windows(rows: pa.Table) -> pa.RecordBatch:
    """Ranges of the windows in ``rows`` that occur twice or more among them."""
    data, at = arrow_text.utf8(rows["bytes"].combine_chunks())
    owner, place, windows = _windows(arrow_text.running_hash(data), at)
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    again = np.zeros(len(windows), bool)
    again[order] = np.r_[False, same] | np.r_[same, False]
    again &= rows["copies"].to_numpy()[owner] == 1
    edge = np.flatnonzero(again & np.r_[True, ~again[:-1] | (owner[1:] != owner[:-1])])
    last = np.flatnonzero(again & np.r_[~again[1:] | (owner[1:] != owner[:-1]), True])
    of = pa.array(owner[edge])
    start = rows["start"].to_numpy()[owner[edge]] + place[edge]
    return pa.RecordBatch.from_arrays(
        [rows["doc_id"].combine_chunks().take(of), rows["text_hash"].combine_chunks().take(of),
         pa.array(start, pa.int32()), pa.array(last - edge + 1, pa.int32())],
        ["doc_id", "text_hash", "start", "windows"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the segments of each anchor; the rows come ordered by anchor."""
    held, size = [], 0
    for batch in arrow_text.slices(batches, "bytes", COMPARED_BYTES):
        anchors = batch.column("anchor").to_numpy()
        if held and size > COMPARED_BYTES:
            cut = int(np.argmax(anchors != last)) if (anchors != last).any() else len(anchors)
            held.append(batch.slice(0, cut))
            if cut < len(anchors):
                yield _repeated_windows(pa.Table.from_batches(held))
                held, size = [], 0
            batch = batch.slice(cut)
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        last = anchors[-1]
    if held:
        yield _repeated_windows(pa.Table.from_batches(held))


def _blocks(segments: DataFrame, most: int) -> DataFrame:
    """The windows of each segment in blocks of up to ``most`` neighbours.

    Blocks are laid out from the first place of the anchor in a window, so that equal windows
    fall into equal places of their blocks. ``cover`` is a hash of all bytes of a block's
    windows: if it repeats, they all do. ``core`` is a hash of the bytes that every window of
    such a block has: unless it repeats, none of them does.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrow_text.slices(batches, "bytes", COMPARED_BYTES):
            data, at = arrow_text.utf8(part.column("bytes"))
            sums = arrow_text.running_hash(data)
            owner, place, _ = _windows(sums, at)
            gram = np.arange(len(data) - ANCHOR_BYTES + 1)
            anchors = np.repeat(part.column("anchor").to_numpy().view(np.uint64), np.diff(at))[:len(gram)]
            anchored = np.flatnonzero(
                arrow_text.range_hash(sums, gram, gram + ANCHOR_BYTES) >> _PLACE_BITS == anchors)
            first = at[owner] + place
            anchor = anchored[np.searchsorted(anchored, first)]
            last = anchor - (anchor - first) // most * most  # where a full block's last window starts
            edge = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (anchor[1:] != anchor[:-1])
                                        | (last[1:] != last[:-1])])
            size = np.diff(np.append(edge, len(owner)))
            start, end = first[edge], first[edge] + size - 1 + PASSAGE_BYTES
            cover = arrow_text.range_hash(sums, start, end)
            core = arrow_text.range_hash(sums, last[edge], last[edge] - most + 1 + PASSAGE_BYTES)
            of = pa.array(owner[edge])
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c).take(of) for c in ("doc_id", "text_hash", "anchor", "open")),
                 pa.array(part.column("start").to_numpy()[owner[edge]] + place[edge], pa.int32()),
                 pa.array(size, pa.int32()), pa.array(cover.view(np.int64)), pa.array(core.view(np.int64)),
                 pa.array([data[a:b].tobytes() for a, b in zip(start, end)], pa.binary())],
                ["doc_id", "text_hash", "anchor", "open", "start", "windows", "cover", "core", "bytes"])

    kind = segments.schema["doc_id"].dataType.simpleString()
    salt = F.pmod(F.xxhash64("doc_id", "text_hash", "start"), F.lit(SALTS)).cast("int")
    return segments.mapInArrow(
        cut, f"doc_id {kind}, text_hash long, anchor long, open boolean, start int, windows int, cover long, "
             "core long, bytes binary").withColumn("salt", salt)


def _in_salts(keys: DataFrame) -> DataFrame:
    """``keys`` once for each salt: one key can stand in a third of all texts, so that joins
    deal its rows into ``SALTS`` parts."""
    return keys.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))


def _repeated(blocks: DataFrame, key: str) -> DataFrame:
    return _in_salts(blocks.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key))


def _counted_edges(segments: DataFrame, where: str) -> DataFrame:
    """The same windows as ``_compare`` finds, by counting over the cluster. Blocks that
    repeat, or cannot, are settled as a whole; those left open are taken apart, together with
    the blocks that may hold the same windows."""
    spark = segments.sparkSession
    left = segments.withColumn("open", F.col("copies") == 1)
    found = []
    for most in BLOCK_WINDOWS:
        blocks = _blocks(left, most)
        blocks.join(_repeated(blocks, "core"), ["core", "salt"], "left_semi").write.parquet(f"{where}/blocks-{most}")
        blocks = spark.read.parquet(f"{where}/blocks-{most}")
        blocks = blocks.join(_repeated(blocks, "cover").withColumn("again", F.lit(True)), ["cover", "salt"], "left")
        found.append(blocks.where("open AND again").select("doc_id", "text_hash", "start", "windows"))
        blocks = blocks.withColumn("open", F.expr("open AND again IS NULL"))
        sought = _in_salts(blocks.where("open").select("core").distinct())
        left = blocks.join(sought, ["core", "salt"], "left_semi")
    return reduce(DataFrame.unionAll, found)


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, ranges)`` for the rows of ``documents`` (doc_id, text,
    text_hash) that hold repeated passages: where repeated windows start, and how many."""
    spark = documents.sparkSession
    where = scratch_path(spark, "repeated-text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    found = _all_segments(documents, kind)
    often = found.groupBy("anchor").agg(
        F.count("*").alias("n"), F.max("repeats").alias("repeats")).where("n > 1 OR repeats").select("anchor")
    found.drop("repeats").join(often, "anchor").write.parquet(f"{where}/shared")
    shared = spark.read.parquet(f"{where}/shared")

    place = F.struct("doc_id", "text_hash", "start", "windows")
    contents = shared.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(place).alias("place"))
    copied = contents.where("copies > 1").select("anchor", "content")
    whole = shared.join(copied, ["anchor", "content"], "left_semi")
    unsettled = (contents.groupBy("anchor").agg(F.count("*").alias("n"), F.min("copies").alias("least"))
                 .where("least = 1").select("anchor", (F.col("n") > MOST_TOGETHER).alias("crowded")))
    places = (contents.join(unsettled, "anchor")
              .select("place.doc_id", "place.text_hash",
                      F.struct("place.start", "place.windows", "anchor", "copies", "crowded").alias("p"))
              .groupBy("doc_id", "text_hash").agg(F.collect_list("p").alias("places")))
    (documents.join(places, _same_row(documents, places))
     .select(documents.doc_id, documents.text_hash, "text", "places")
     .mapInArrow(_fetch, f"doc_id {kind}, text_hash long, start int, anchor long, copies long, crowded boolean, "
                         "bytes binary")
     .write.partitionBy("crowded").parquet(f"{where}/edges"))
    fetched = spark.read.schema(f"doc_id {kind}, text_hash long, start int, anchor long, copies long, bytes binary, "
                                "crowded boolean").parquet(f"{where}/edges")
    edges = (fetched.where("NOT crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_compare, f"doc_id {kind}, text_hash long, start int, windows int"))
    (whole.select("doc_id", "text_hash", "start", "windows").unionAll(edges)
     .unionAll(_counted_edges(fetched.where("crowded"), where))
     .groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "windows")).alias("ranges"))
     .write.parquet(f"{where}/ranges"))
    return spark.read.parquet(f"{where}/ranges")


def spans(ranges: list[dict]) -> list[tuple[int, int]]:
    """The maximal byte runs [start, end) that the windows of ``ranges`` cover."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["start"] + r["windows"] + PASSAGE_BYTES - 1) for r in ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _kept(data: bytes, cut: list[tuple[int, int]]) -> bytes:
    edges = [0, *[x for span in cut for x in span], len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _with_ranges(documents: DataFrame) -> DataFrame:
    rows = _identified(documents)
    ranges = repeated_ranges(rows.select("doc_id", "text", "text_hash"))
    return rows.join(ranges, _same_row(rows, ranges), "left").select(
        *[rows[c] for c in documents.columns], ranges.ranges.alias("_repeated"))


def removal_report(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` for every row of ``documents``
    (doc_id, text).

    A byte is removed if it lies in a 200-byte string that starts anywhere else as well, in
    the same text or another; strings never cross texts. NULL counts as empty. Repeated rows
    repeat each other, so that texts of 200 bytes or more lose everything.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrow_text.slices(batches):
            rows = []
            for text, ranges in zip(part.column("text").to_pylist(), part.column("_repeated").to_pylist()):
                data, cut = (text or "").encode(), spans(ranges or [])
                rows.append((len(data), sum(b - a for a, b in cut), len(cut),
                             hashlib.sha256(_kept(data, cut)).hexdigest()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, zip(*rows))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return _with_ranges(documents.select("doc_id", "text")).mapInArrow(
        report, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``, all columns kept. A
    character that a cut splits goes too; a text of which nothing is left drops out."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrow_text.slices(batches):
            texts = [text if not ranges else _kept(text.encode(), spans(ranges)).decode(errors="ignore")
                     for text, ranges in zip(part.column("text").to_pylist(), part.column("_repeated").to_pylist())]
            left = [not ranges or bool(text) for text, ranges in zip(texts, part.column("_repeated").to_pylist())]
            at = part.schema.get_field_index("text")
            part = part.set_column(at, part.schema.field("text"), pa.array(texts, part.schema.field("text").type))
            yield part.drop_columns(["_repeated"]).filter(pa.array(left))

    rows = packed(documents)
    return unpacked(_with_ranges(rows).mapInArrow(cut, rows.schema), documents.columns)
