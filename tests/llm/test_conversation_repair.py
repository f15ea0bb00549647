"""Conversation repair against all possible edits, and on odd and very long conversations.

All turns are made up for the test.
"""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import conversation_repair as repair

RNG = random.Random(11)
SCHEMA = "conv_id int, turn int, role string, text string, hash string, audit int"


def every_audit(turns: str) -> tuple[int, str]:
    """The best of all edits that insert at most two turns before each turn and at the end,
    tried one after another."""
    best = [(10**9, "")]

    def go(i, roles, cost, audit, inserted):
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best[0] = min(best[0], (cost, audit))
        if inserted < 2:
            for role in "ua":
                go(i, roles + role, cost + 3, audit + "I", inserted + 1)
        if i < len(turns):
            go(i + 1, roles, cost + 4, audit + "D", 0)
            if turns[i] != "-":
                more = 3 * turns[i].isupper()
                go(i + 1, roles + turns[i].lower(), cost + more, audit + "K", 0)
                for role in "ua":
                    go(i + 1, roles + role, cost + more + 3, audit + "R", 0)

    go(0, "", 0, "", 0)
    return best[0]


@given(st.text("uasoUA-", max_size=3))
@settings(max_examples=40, deadline=None)
def test_the_search_finds_the_cheapest_least_audit(turns):
    assert repair.cheapest(turns) == every_audit(turns)


@given(st.text("uasoUASO-", min_size=1, max_size=40), st.lists(st.integers(1, 40), max_size=4))
@settings(max_examples=200, deadline=None)
def test_stretches_solved_apart_give_the_same_audit(turns, cuts):
    at = sorted({0, len(turns), *[c for c in cuts if c < len(turns)]})
    parts = [turns[a:b] for a, b in zip(at, at[1:])]
    assert repair.whole(parts, [None] * len(parts)) == repair.cheapest(turns)


def plain(rows):
    """The documented rules, read one turn after another."""
    codes, seen, counts = "", set(), dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]+", "", text)
        fault = ("blank" if not visible else "duplicate" if (role, text) in seen
                 else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
        counts[fault] = counts.get(fault, 0) + 1
        code = role[:1] if role[:1] in ("s", "u", "a") else "o"
        codes += {"truncated": code.upper(), None: code}.get(fault, "-")
    numbers = {turn for turn, *_ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, *repair.cheapest(codes)


def test_conversations_of_every_kind(spark):
    talks = {0: [(0, "user", "Hi."), (1, "assistant", "Yes?")], 1: [(None, " ", " ")], 2: [(5, "system", "Be kind.")],
             3: [(1, "user", "Again.")] * 50, 4: [(None, "assistant", "a.\u00a0"), (None, "user", "é"), (3, "tool", "x.")]}
    for n in range(5, 30):
        talks[n] = [(t, RNG.choice(["user", "assistant", "assistant", "system", ""]),
                     RNG.choice(["", "\t", "One.", "Two!", "cut", f"text {t}."]))
                    for t in range(RNG.choice([1, 4, 9, 300])) if RNG.random() < 0.9]
    rows = [(n, *turn, "kept", 1) for n, own in talks.items() for turn in own]
    RNG.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = repair.find_repairs(turns, stretch=16)  # some conversations are longer
    got = {r[0]: tuple(r[1:]) for r in found.collect()}
    assert got == {n: plain(own) for n, own in talks.items() if own}

    mended: dict = {n: [] for n in got}
    for r in repair.mended_turns(turns, found).orderBy("conv_id", "turn").collect():
        mended[r.conv_id].append((r.role, r.text))
    assert mended == {n: list(repair.replayed(got[n][-1], [t[1:] for t in own])) for n, own in talks.items() if own}
    for own in mended.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in own))
    assert repair.mended_digests(turns, found).count() == len(got)


def test_no_conversations_and_missing_values(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair.find_repairs(none).count() == 0
    odd = spark.createDataFrame([(None, None, None, None, None, None)] * 2, SCHEMA)
    assert tuple(repair.find_repairs(odd).first()) == (None, 0, 2, 0, 0, 1, 8, "DD")
