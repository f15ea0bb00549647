"""Mending conversations whose turns were lost, repeated, cut off or given the wrong role.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and
an assistant's turn. Four edits lead there: a turn is kept (free), given the role that is
due (3) or deleted (4), or an empty turn is inserted (3). Blank and repeated turns must be
deleted; a turn that breaks off costs 3 more unless it is deleted. Of the cheapest sequences
of edits the one whose initials (K, R, D, I) come first in the alphabet is taken: the audit.

The edits form a lattice of (turns read, last role). It is searched from both ends at once,
each with a heap of its own, until no path as cheap as the best can be left; every edge on
which the two searches meet at the least cost then gives one audit, and the least wins.

Spark puts the turns in order by ranges, so that a conversation of any length is spread over
many tasks. Only a turn's role, fault and hash travel there. Stretches of ``STRETCH`` turns
are each solved in one task, from every role to every other, and joined afterwards. The texts
are shuffled once, when the edits are applied to them.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import arrow_text
from ledgerlens.session import scratch_path

STRETCH = 256
RETOLD, DELETED, INSERTED, BROKEN_OFF = 3, 4, 3, 3
#: The roles that may follow each role, by initial; "" is the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
NAMES = {"u": "user", "a": "assistant"}
GONE = "-"  # stands for a turn that must be deleted

Route = tuple[int, str]  # cost and audit
Routes = dict[tuple[str, str], Route]

_FIRST = -(1 << 63)  # the place of turns without a number
_ORDER = ["conv_id", "place", "role", "hash"]
_BATCH = 512


def _edits(turns: str) -> tuple[dict, dict]:
    """The lattice of ``turns``: edges ``(node, cost, letter)`` by node, onwards and back.
    A turn is written as its role's initial, in upper case where it breaks off."""
    onwards: dict = {(i, role): [] for i in range(len(turns) + 1) for role in NEXT}
    for i, role in onwards:
        edges = onwards[i, role]
        due = NEXT[role]
        edges += [((i, new), INSERTED, "I") for new in due if new in NAMES]
        if i == len(turns):
            continue
        edges.append(((i + 1, role), DELETED, "D"))
        if turns[i] != GONE:
            own, more = turns[i].lower(), BROKEN_OFF * turns[i].isupper()
            edges += [((i + 1, new), more if new == own else RETOLD + more, "K" if new == own else "R")
                      for new in due if new == own or new in NAMES]
    back: dict = {node: [] for node in onwards}
    for node, edges in onwards.items():
        for other, cost, letter in edges:
            back[other].append((node, cost, letter))
    return onwards, back


@functools.lru_cache(maxsize=1 << 16)
def cheapest(turns: str, start: str = "", ends: tuple[str, ...] = ENDS) -> Route | None:
    """The least cost, and its least audit, of edits that lead from ``start`` to one of
    ``ends``; None if none do."""
    edges = _edits(turns)
    labels: tuple[dict, dict] = ({(0, start): (0, "")}, {(len(turns), end): (0, "") for end in ends})
    # A free edit reads a turn, so among nodes of equal cost those with fewer turns read come first.
    heaps = tuple([(0, 0, node) for node in side] for side in labels)
    settled: tuple[dict, dict] = ({}, {})
    least = float("inf")
    while any(heaps) and sum(heap[0][0] for heap in heaps if heap) <= least:
        side = 0 if not heaps[1] or heaps[0] and heaps[0][0] < heaps[1][0] else 1
        _, _, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        cost, audit = settled[side][node] = labels[side][node]
        if node in labels[1 - side]:
            least = min(least, cost + labels[1 - side][node][0])
        for other, price, letter in edges[side][node]:
            new = (cost + price, letter + audit if side else audit + letter)
            if new < labels[side].get(other, (float("inf"),)):
                labels[side][other] = new
                read = len(turns) - other[0] if side else other[0]
                heapq.heappush(heaps[side], (new[0], read, other))
    meetings = [(cost + rest[0], audit + rest[1]) for node, (cost, audit) in settled[0].items()
                if (rest := settled[1].get(node))]
    meetings += [(cost + price + rest[0], audit + letter + rest[1]) for node, (cost, audit) in settled[0].items()
                 for other, price, letter in edges[0][node] if (rest := settled[1].get(other))]
    return min(meetings, default=None)


def routes(turns: str) -> Routes:
    """The cheapest edits of a stretch from every role to every other."""
    found = {(a, b): cheapest(turns, a, (b,)) for a in NEXT for b in NEXT}
    return {ends: route for ends, route in found.items() if route}


def joined(first: Routes, second: Routes) -> Routes:
    """The cheapest edits of two neighbouring stretches. Two audits of equal cost between
    the same roles never begin with each other, so the least parts make the least whole."""
    out: Routes = {}
    for (a, b), (cost, audit) in first.items():
        for c in NEXT:
            if rest := second.get((b, c)):
                out[a, c] = min(out.get((a, c), (float("inf"), "")), (cost + rest[0], audit + rest[1]))
    return out


def whole(stretches: list[str], solved: list[Routes | None]) -> Route:
    """Cost and audit of a conversation from its stretches."""
    if len(stretches) == 1:
        return cheapest(stretches[0])
    parts = [known or routes(turns) for turns, known in zip(stretches, solved)]
    while len(parts) > 1:
        parts = [joined(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return min(parts[0]["", end] for end in ENDS if ("", end) in parts[0])


def replayed(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The mended conversation: ``audit`` applied to its turns (role, text) in order."""
    turns, last = iter(turns), ""
    for letter in audit:
        role, text = next(turns) if letter != "I" else ("", "")
        if letter == "D":
            continue
        if letter != "K":
            role = NAMES["a" if last == "u" else "u"]
        last = role[:1]
        yield role, text


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with what their order and faults depend on. NULL roles and texts are one space."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(_FIRST)).alias("place"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.md5(text.cast("binary")).alias("hash"),
                        text.alias("text"))


def _rows(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[batch.column(name).to_pylist() for name in names])


def _task(rows_of: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], fields: Iterable[pa.Field]) -> Callable:
    """A function for ``mapInArrow`` that gives the rows of ``rows_of``: a conversation's id,
    then ``fields``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field("conv_id"), *fields])
        rows = rows_of(chain([first], batches))
        while held := list(islice(rows, _BATCH)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)

    return run


_STRETCHES = pa.schema([("turns", pa.string()), ("routes", pa.string()), ("blank", pa.int64()),
                        ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64()),
                        ("initials", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                        ("numbers", pa.int64())])


def _stretch(rows: list[tuple], full: int) -> tuple:
    """One row for up to ``full`` turns (place, initial, fault) of a conversation."""
    turns = "".join(GONE if fault in ("blank", "duplicate") else
                    initial.upper() if fault else initial for _, initial, fault in rows)
    faults = [fault for *_, fault in rows]
    initials = "".join(initial for _, initial, _ in rows)
    numbers = {place for place, *_ in rows if place != _FIRST}
    solved = None
    if len(rows) == full:  # of a long conversation: solved here, not where all of it meets
        solved = ";".join(f"{a},{b},{cost},{audit}" for (a, b), (cost, audit) in routes(turns).items())
    return (turns, solved, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], _illegal(initials),
            initials[0] + initials[-1], min(numbers, default=None), max(numbers, default=None), len(numbers))


def _illegal(initials: str) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def find_repairs(turns: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` for every
    conversation in ``turns`` (conv_id, turn, role, text; further columns are ignored).

    ``gaps`` counts missing turn numbers between the least and the greatest; the next three
    count turns by their first fault, and ``illegal`` counts neighbours whose roles do not
    follow each other. Turns are taken by number, those without one first; turns of equal
    number by role and a hash of the text. A repeated turn is one whose role and text stood
    earlier in the conversation. The result is stored in the session's shared folder, as
    applying the repairs reads it again.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    text = F.col("text")
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", "blank").when(~last.rlike("[.!?]"), "truncated")
    initial = F.substring("role", 1, 1)
    # Copies of a turn become one row with a count before anything is shuffled.
    distinct = (_in_order(turns).select(*_ORDER, F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
                                        .alias("initial"), fault.alias("fault"))
                .groupBy(*_ORDER, "initial", "fault").agg(F.count(F.lit(1)).alias("copies")))
    first = distinct.groupBy("conv_id", "role", "hash").agg(F.min("place").alias("first"))
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ("conv_id", "role", "hash")]
    ordered = (distinct.alias("d").join(first.alias("f"), same)
               .select("d.*", (F.col("place") > F.col("first")).alias("again"))
               .repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER))

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = _rows(batches, "conv_id", "place", "initial", "fault", "copies", "again")
        for conv_id, own in groupby(rows, itemgetter(0)):
            each = ((place, initial, fault if fault == "blank" or not (again or copy) else "duplicate")
                    for _, place, initial, fault, copies, again in own for copy in range(copies))
            while held := list(islice(each, stretch)):
                yield conv_id, *_stretch(held, stretch)

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, own in groupby(_rows(batches, "conv_id", *_STRETCHES.names), itemgetter(0)):
            _, turns, solved, blank, duplicate, truncated, illegal, ends, least, most, numbers = zip(*own)
            seams = "".join(ends)[1:-1]  # the initials on both sides of every seam
            illegal = sum(illegal) + sum(_illegal(seams[i:i + 2]) for i in range(0, len(seams), 2))
            places = [p for p in zip(least, most, numbers) if p[2]]
            known = sum(p[2] for p in places) - sum(a[1] == b[0] for a, b in zip(places, places[1:]))
            gaps = places[-1][1] - places[0][0] + 1 - known if places else 0
            yield (conv_id, gaps, sum(blank), sum(duplicate), sum(truncated), illegal,
                   *whole(turns, [_read(s) for s in solved]))

    columns = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in _STRETCHES)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    repairs = (
        ordered.mapInArrow(_task(cut_up, _STRETCHES), f"conv_id {kind}, {columns}")
        # These ids ascend with the ranges, and with the order within them.
        .withColumn("at", F.monotonically_increasing_id())
        .repartition("conv_id").sortWithinPartitions("conv_id", "at")
        .mapInArrow(_task(put_together, [*[pa.field(c, pa.int64()) for c in counts], pa.field("audit", pa.string())]),
                    f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string"))
    where = scratch_path(turns.sparkSession, "conversation-repairs")
    repairs.write.parquet(where)
    return turns.sparkSession.read.parquet(where)


def _read(solved: str | None) -> Routes | None:
    if solved is None:
        return None
    parts = (route.split(",") for route in solved.split(";"))
    return {(a, b): (int(cost), audit) for a, b, cost, audit in parts}


def _mended(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """All turns in order behind the audit of their conversation, in the same task."""
    none = F.lit(None)
    audits = repairs.select("conv_id", none.cast("long").alias("place"), none.cast("string").alias("role"),
                            none.cast("string").alias("hash"), F.col("audit").alias("text"))
    return (_in_order(turns).unionByName(audits).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("place").asc_nulls_first(), "role", "hash"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple[str, str]]]]:
    rows = _rows(arrow_text.slices(batches), "conv_id", "role", "text")
    for conv_id, own in groupby(rows, itemgetter(0)):
        _, _, audit = next(own)
        yield conv_id, replayed(audit, ((role, text) for _, role, text in own))


def mended_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)`` of the mended conversations, numbered from 0:
    ``repairs`` (as ``find_repairs`` gives them) applied to ``turns``."""

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, mended in _conversations(batches):
            yield from ((conv_id, n, *turn) for n, turn in enumerate(mended))

    kind = turns.schema["conv_id"].dataType.simpleString()
    fields = [pa.field("turn", pa.int64()), pa.field("role", pa.string()), pa.field("text", pa.string())]
    return _mended(turns, repairs).mapInArrow(
        _task(mend, fields), f"conv_id {kind}, turn long, role string, text string")


def mended_digests(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of the mended conversations, written as ``role:text`` lines. A
    conversation is hashed turn by turn and never held as a whole."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, mended in _conversations(batches):
            sha = hashlib.sha256()
            for n, (role, text) in enumerate(mended):
                sha.update(f"{chr(10) * (n > 0)}{role}:{text}".encode())
            yield conv_id, sha.hexdigest()

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _mended(turns, repairs).mapInArrow(
        _task(digest, [pa.field("sha256", pa.string())]), f"conv_id {kind}, sha256 string")
