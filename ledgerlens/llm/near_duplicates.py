"""Classes of near-duplicate documents by ProbMinHash.

A document is a set of five-word shingles, each weighing as much as it occurs often. Every
shingle sends out arrivals at random times, the more densely the more it weighs, each to one of
the sketch's registers, and the first arrival keeps the register. A shingle stops as soon as its
next arrival is later than what all registers hold. Two documents then agree in a register with a
probability that is their probability Jaccard similarity: that of the distributions from which
shingles would be drawn at random. Where no shingle repeats, it is the Jaccard similarity of the
sets.

Registers are joined into bands. Documents that share a band are candidates, and an exact
computation of the same similarity decides. A band can be shared by a third of all documents, so
its members are first compared with only one of them, which settles most bands: all members
are then in one class. Only members outside that class are compared with the others, in
blocks of limited size, so that no link between classes is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import arrow_text
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.packing import packed, unpacked
from ledgerlens.session import scratch_path

SIMILARITY = 0.8
BANDS, ROWS = 30, 4
REGISTERS = BANDS * ROWS
FEW_MEMBERS = 16  # a band of so many is compared pair by pair
BLOCK_MEMBERS = 256
PAIRED_SHINGLES = 1 << 20  # of so many, pairs are compared at once
ROUNDING = 1e-9  # a pair exactly at the limit is similar
_UNIT = 2.0**-53


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of every text, the texts they belong to, and how often they occur
    there."""
    shingles, at = arrow_text.shingles(*arrow_text.words(texts))
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(at))
    # 12 bits hold the text's place in the slice, which has at most 4096 rows.
    pairs = np.sort(owner << np.uint64(52) | shingles >> np.uint64(12))
    first = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]]) if len(pairs) else np.zeros(0, int)
    weights = np.diff(np.append(first, len(pairs)))
    pairs = pairs[first]
    return pairs & np.uint64(2**52 - 1), (pairs >> np.uint64(52)).astype(np.int64), weights


def sketches(shingles: np.ndarray, owner: np.ndarray, weights: np.ndarray, n_texts: int) -> np.ndarray:
    """The shingle in each register of every text, a row per text."""
    times = np.full(n_texts * REGISTERS, np.inf)
    kept = np.zeros(n_texts * REGISTERS, np.uint64)
    clock, last = np.zeros(len(shingles)), np.full(n_texts, np.inf)
    going, arrival = np.arange(len(shingles)), np.uint64(0)
    while len(going):
        arrival += np.uint64(1)
        draw = arrow_text.mixed(shingles[going] + (arrival << np.uint64(52)))
        clock[going] -= np.log(((draw >> np.uint64(11)).astype(float) + 1) * _UNIT) / weights[going]
        going_in = clock[going] < last[owner[going]]
        going, draw = going[going_in], draw[going_in]
        place = owner[going] * REGISTERS + (arrow_text.mixed(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(times, place, clock[going])
        won = times[place] == clock[going]
        kept[place[won]] = shingles[going[won]]
        texts = np.unique(owner[going])
        last[texts] = times.reshape(-1, REGISTERS)[texts].max(axis=1)
    return kept.reshape(-1, REGISTERS)


def text_key() -> Column:
    """A hash of ``text``. Ids can be missing or shared by different texts, so a row is known
    by its id and this key together."""
    return F.xxhash64("text")


def rows_with(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose id and text key are in ``wanted`` (doc_id, text_key),
    with the column ``_text_key`` added."""
    wanted = wanted.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    return documents.withColumn("_text_key", text_key()).join(
        wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left_semi")


def sketch_documents(documents: DataFrame) -> DataFrame:
    """``(doc_id, text_key, content, bands)`` per row of ``documents`` (doc_id, text).
    ``text_key`` identifies the text and ``content`` its weighted shingles; ``content`` is NULL
    for a text without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrow_text.slices(batches):
            shingles, owner, weights = weighted_shingles(part.column("text"))
            kept = sketches(shingles, owner, weights, part.num_rows)
            bands = np.zeros((part.num_rows, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(ROWS):
                bands = arrow_text.mixed(bands * np.uint64(31) + kept[:, row::ROWS])
            content, some = content_keys(shingles, owner, weights, part.num_rows)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(content, mask=~some),
                 lists.cast(pa.list_(pa.int64()))],
                ["doc_id", "text_key", "content", "bands"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", text_key().alias("text_key")).mapInArrow(
        sketch, f"doc_id {kind}, text_key long, content long, bands array<long>")


def content_keys(shingles: np.ndarray, owner: np.ndarray, weights: np.ndarray,
                 n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every text's weighted shingles, and whether it has any."""
    at = np.searchsorted(owner, np.arange(n_texts + 1))
    each = arrow_text.mixed(shingles + np.uint64(1)) * weights.astype(np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(each, dtype=np.uint64)])
    return arrow_text.mixed(sums[at[1:]] - sums[at[:-1]]).view(np.int64), np.diff(at) > 0


def shingle_sets(documents: DataFrame) -> DataFrame:
    """``(content, shingles, weights)`` per row of ``documents`` (text): 31 bits of each shingle,
    ascending, and how often it occurs."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrow_text.slices(batches):
            shingles, owner, weights = weighted_shingles(part.column("text"))
            content, some = content_keys(shingles, owner, weights, part.num_rows)
            at = np.searchsorted(owner, np.arange(part.num_rows + 1))
            short = arrow_text.mixed(shingles) >> np.uint64(33)
            order = np.argsort(owner.astype(np.uint64) << np.uint64(32) | short, kind="stable")
            lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values[order].astype(np.int32)))
                     for values in (short, weights)]
            yield pa.RecordBatch.from_arrays([pa.array(content, mask=~some), *lists], ["content", "shingles", "weights"])

    return documents.select("text").mapInArrow(take, "content long, shingles array<int>, weights array<int>")


def probability_jaccard(x: np.ndarray, y: np.ndarray, starts: np.ndarray, total_x: np.ndarray) -> np.ndarray:
    """Probability Jaccard similarity of pairs of texts.

    ``y`` holds the weights of all shingles of the second text of each pair, whose first one is at
    ``starts``, and ``x`` those of the same shingles in the first text (0 where it lacks them), the
    weights of which add up to ``total_x``.
    """
    x, y, ratio = x.astype(float), y.astype(float), np.where(x > 0, y / np.maximum(x, 1), np.inf)
    shared, only_y = np.add.reduceat(x, starts), np.add.reduceat(np.where(x > 0, 0, y), starts)
    low = np.minimum.reduceat(ratio, starts)
    high = np.maximum.reduceat(np.where(x > 0, ratio, 0), starts)
    with np.errstate(invalid="ignore"):  # one ratio for all shared shingles, as where none repeats
        result = np.where(shared > 0, shared / (total_x + only_y / low), 0.0)
    sizes = np.diff(np.append(starts, len(x)))
    mixed = np.flatnonzero((shared > 0) & (low < high))
    if not len(mixed):
        return result
    # A shared shingle i adds 1 / sum over j of max(x_j / x_i, y_j / y_i). In the order of y / x,
    # the greater one is that of x up to i and that of y from there on.
    sizes = sizes[mixed]
    cuts = np.cumsum(sizes) - sizes
    take = np.repeat(starts[mixed] - cuts, sizes) + np.arange(sizes.sum())
    pair = np.repeat(np.arange(len(mixed)), sizes)
    take = take[np.lexsort((ratio[take], pair))]
    x, y, ratio = x[take], y[take], ratio[take]
    up_to_x, up_to_y = np.cumsum(x), np.cumsum(y)
    before_x, after_y = (up_to_x - x)[cuts], up_to_y[cuts + sizes - 1]
    seen_x = up_to_x - before_x[pair] + (total_x[mixed] - np.add.reduceat(x, cuts))[pair]
    of_i = np.where(x > 0, 1 / (seen_x / np.maximum(x, 1) + (after_y[pair] - up_to_y) / y), 0.0)
    result[mixed] = np.add.reduceat(of_i, cuts)
    return result


def are_similar(x: np.ndarray, y: np.ndarray, starts: np.ndarray, total_x: np.ndarray) -> np.ndarray:
    """Whether the similarity of each pair reaches ``SIMILARITY``; see ``probability_jaccard``. It
    is at most the share of the first text's weight that is shared, which rules out most pairs."""
    possible = np.add.reduceat(x, starts) >= (SIMILARITY - ROUNDING) * total_x
    rows = np.flatnonzero(possible)
    if len(rows):
        sizes = np.diff(np.append(starts, len(x)))[rows]
        cuts = np.cumsum(sizes) - sizes
        take = np.repeat(starts[rows] - cuts, sizes) + np.arange(sizes.sum())
        possible[rows] = probability_jaccard(x[take], y[take], cuts, total_x[rows]) >= SIMILARITY - ROUNDING
    return possible


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of an array of lists, none empty, and where each list starts."""
    sizes = lists.value_lengths().to_numpy()
    return lists.flatten().to_numpy(), np.cumsum(sizes) - sizes


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of contents with a similarity of at least ``SIMILARITY``."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (batch["shingles"].value_lengths().to_numpy() + batch["other"].value_lengths().to_numpy())
            part = np.cumsum(sizes, dtype=np.int64) // PAIRED_SHINGLES
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                rows = batch.slice(start, end - start)
                (a, at_a), (b, at_b) = _flat(rows["shingles"]), _flat(rows["other"])
                of_a, of_b = rows["weights"].flatten().to_numpy(), rows["other_weights"].flatten().to_numpy()
                keys = lambda values, at: values.astype(np.int64) + (np.repeat(
                    np.arange(len(at)), np.diff(np.append(at, len(values)))) << 32)
                a, b = keys(a, at_a), keys(b, at_b)
                place = np.minimum(np.searchsorted(a, b), len(a) - 1)
                like = are_similar(np.where(a[place] == b, of_a[place], 0), of_b, at_b,
                                   np.add.reduceat(of_a, at_a).astype(float))
                yield rows.select(["a", "b"]).filter(pa.array(like))

    a = sets.select(F.col("content").alias("a"), "shingles", "weights")
    b = sets.select(F.col("content").alias("b"), F.col("shingles").alias("other"),
                    F.col("weights").alias("other_weights"))
    return pairs.join(a, "a").join(b, "b").mapInArrow(similar, "a long, b long")


def _links_in_block(block: pa.Table) -> pa.Table:
    """Links (a, b) from asking rows to similar rows of other classes. Classes that a link joins
    are one from then on, so a block has fewer links than classes."""
    content, label, asks = (block[c].to_numpy() for c in ("content", "label", "asks"))
    shingles, starts = _flat(block["shingles"].combine_chunks())
    weights = block["weights"].combine_chunks().flatten().to_numpy()
    ends = np.append(starts[1:], len(shingles))
    distinct, codes = np.unique(shingles, return_inverse=True)
    answers = np.flatnonzero(~asks)
    from_ = starts[answers[0]] if len(answers) else 0  # rows are ordered: those that ask come first
    links = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    own = np.zeros(len(distinct), np.int64)
    label = np.unique(label, return_inverse=True)[1]
    for row in np.flatnonzero(asks) if len(answers) else []:
        apart = label[answers] != label[row]
        if not apart.any():
            continue
        mine, held = codes[starts[row]:ends[row]], weights[starts[row]:ends[row]]
        own[mine] = held
        like = are_similar(own[codes[from_:]], weights[from_:], starts[answers] - from_,
                           np.full(len(answers), float(held.sum())))
        own[mine] = 0
        found = answers[like & apart]
        found = found[np.unique(label[found], return_index=True)[1]]
        links.append((np.full(len(found), content[row]), content[found]))
        label[np.isin(label, label[found])] = label[row]
    a, b = map(np.concatenate, zip(*links))
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_in_large_bands(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that members outside their band's main class have, for ``members`` (band,
    content, label, outside, n_outside, n)."""
    blocks = lambda n: F.ceil(F.col(n) / BLOCK_MEMBERS).cast("int")
    at = lambda n: F.pmod(F.xxhash64("content"), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    rows = members.join(sets, "content")
    kept = ["band", "content", "label", "shingles", "weights"]
    asking = rows.where("outside").select(*kept, F.lit(True).alias("asks"), at("n_outside").alias("of"),
                                          every("n").alias("among"))
    answering = rows.select(*kept, F.lit(False).alias("asks"), every("n_outside").alias("of"),
                            at("n").alias("among"))
    return asking.unionAll(answering).groupBy("band", "of", "among").applyInArrow(
        lambda block: _links_in_block(block.sort_by([("asks", "descending")])), "a long, b long")


def _near_links(members: DataFrame, sets: DataFrame, where: str) -> DataFrame:
    """Enough links (a, b) between the contents of ``members`` (band, content) to connect
    all that similar pairs within a band connect."""
    spark = members.sparkSession
    order = F.struct(F.xxhash64("content"), "content")
    centres = members.groupBy("band").agg(F.min(order).alias("first")).select(
        "band", F.col("first.content").alias("centre"))
    pairs = (members.join(centres, "band").where("content <> centre")
             .select(F.least("content", "centre").alias("a"), F.greatest("content", "centre").alias("b")))
    similar_pairs(pairs.distinct(), sets).write.parquet(f"{where}/links/part=0")
    labels = connected_components(spark.read.parquet(f"{where}/links/part=0"))

    labelled = lambda rows, of, name: (
        rows.join(labels.select(F.col("node").alias(of), F.col("label").alias("_label")), of, "left")
        .withColumn(name, F.coalesce("_label", of)).drop("_label"))
    left = (labelled(members, "content", "label").join(labelled(centres, "centre", "main"), "band")
            .where("content <> centre").withColumn("outside", F.col("label") != F.col("main")))
    counts = left.groupBy("band").agg(F.count("*").alias("n"), F.count_if("outside").alias("n_outside"),
                                      F.min("label").alias("x"), F.max("label").alias("y"))
    (left.join(counts.where("x < y").drop("x", "y"), "band")
     .select("band", "content", "label", "outside", "n", "n_outside").write.parquet(f"{where}/open"))
    left = spark.read.parquet(f"{where}/open")

    few = left.where(F.col("n") <= FEW_MEMBERS)
    other = few.select("band", F.col("content").alias("b"), F.col("label").alias("label_b"))
    pairs = (few.select("band", F.col("content").alias("a"), "label").join(other, "band")
             .where("a < b AND label <> label_b").select("a", "b").distinct())
    similar_pairs(pairs, sets).write.parquet(f"{where}/links/part=1")
    _links_in_large_bands(left.where(F.col("n") > FEW_MEMBERS), sets).distinct().write.parquet(
        f"{where}/links/part=2")
    return spark.read.parquet(f"{where}/links").select("a", "b")


def _classes(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(doc_id, text_key, content)`` for every row of ``documents``, and ``(content, label,
    first)`` for every content: contents of one class have one label, and ``first`` is the
    content's row (no_id, doc_id, text_key) with the least id, rows without an id last."""
    spark = documents.sparkSession
    where = scratch_path(spark, "near-duplicates")
    sketch_documents(documents).write.parquet(f"{where}/sketches")
    rows = spark.read.parquet(f"{where}/sketches")
    worded = rows.where("content IS NOT NULL")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    # Copies count once from here on.
    texts = worded.groupBy("content").agg(F.min(F.struct("doc_id", "bands")).alias("one"))
    members = texts.select("content", F.explode("one.bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members.join(shared, "band").write.parquet(f"{where}/candidates")
    members = spark.read.parquet(f"{where}/candidates")

    firsts = worded.groupBy("content").agg(F.min(row).alias("first"))
    wanted = members.select("content").distinct().join(firsts, "content").select("first.doc_id", "first.text_key")
    (shingle_sets(rows_with(documents.select("doc_id", "text"), wanted))
     .where("content IS NOT NULL").dropDuplicates(["content"]).write.parquet(f"{where}/sets"))

    labels = connected_components(_near_links(members, spark.read.parquet(f"{where}/sets"), where))
    return rows.select("doc_id", "text_key", "content"), firsts.join(
        labels, firsts.content == labels.node, "left").select(
        "content", F.coalesce("label", "content").alias("label"), "first")


def duplicate_classes(documents: DataFrame) -> DataFrame:
    """``(doc_id, class_id)`` for every row of ``documents`` (doc_id, text).

    ``class_id`` is the least doc_id among the documents that a chain of near duplicates
    connects with the row. Copies, repeated rows included, are in one class. A text without
    words (NULL, empty, or punctuation only) is like no other and stands alone.
    """
    rows, placed = _classes(documents)
    heads = placed.groupBy("label").agg(F.min("first.doc_id").alias("class_id"))
    classes = placed.join(heads, "label").select("content", "class_id")
    return rows.join(classes, "content", "left").select("doc_id", F.when(
        F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"))


def first_of_each_class(documents: DataFrame) -> DataFrame:
    """One row of ``documents`` for each class of near duplicates, with all columns: the one
    with the least doc_id, or any where none has an id. Different texts without an id, or with
    the same one, are different documents. Texts without words all stay, one row for each id
    and text."""
    rows, placed = _classes(documents)
    heads = placed.groupBy("label").agg(F.min("first").alias("first")).select("first.doc_id", "first.text_key")
    wordless = rows.where("content IS NULL").select("doc_id", "text_key")
    kept = rows_with(packed(documents), heads.unionAll(wordless)).dropDuplicates(["doc_id", "_text_key"])
    return unpacked(kept, documents.columns)
