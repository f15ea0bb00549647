"""Corpus operators against plain-Python readings of what they promise.

All texts here are made up for the tests; insults and licence lines are only examples.
"""

from __future__ import annotations

import collections
import hashlib
import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import (arrow_text, decontamination, fingerprints, language_id, licenses, mixing,
                            near_duplicates, queries, repeated_text, token_lengths, toxicity, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, content string, anchor int"
RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 8))) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


BASE, SHARED = prose(200), prose(60)
EDITED = BASE.replace(BASE.split()[100], "altered", 1)
TEXTS = [None, "", "  \n", "!?", "é", "one two", BASE, BASE, EDITED, prose(150) + " " + SHARED,
         SHARED + " " + prose(90), "ab " * 400, prose(8000), "x" * 3000, prose(40) + " Ünïcödé " + prose(30)]
ROWS = [(i, t, "en" if i % 2 else None, "web" if i % 3 else None, 0, "kept", 1) for i, t in enumerate(TEXTS)]
ROWS += [ROWS[9], (None, prose(70), None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingle_set(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def probability_jaccard(a, b):
    """Of two texts, by its definition over the counts of their shingles."""
    def counted(text):
        w = words(text)
        return collections.Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else {}
    a, b = counted(a), counted(b)
    return sum(1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in {*a, *b}) for i in a if i in b)


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 0.0


def test_words_and_shingles_of_pieces_equal_those_of_the_whole(monkeypatch):
    column = pa.array(TEXTS, pa.string())
    hashes, bounds = arrow_text.words(column)
    assert np.diff(bounds).tolist() == [len(words(t)) for t in TEXTS]
    monkeypatch.setattr(arrow_text, "SLICE_BYTES", 64)
    again, same = arrow_text.words(column)
    assert (hashes == again).all() and (bounds == same).all()
    _, at = arrow_text.shingles(hashes, bounds)
    assert np.diff(at).tolist() == [max(min(len(words(t)), 1), len(words(t)) - 4) for t in TEXTS]


def test_url_verdicts(spark):
    urls = [None, "", "no scheme", "http://a.org/x", "https://WWW.Example.org/es/1", "http://example.org/en/12",
            "http://example.org/en/2", "http://b.com/fr/", "http://b.com/de/9#x", "http://spam.net/p?q=/",
            "http://notexample.org/es/", "http://org", "ftp://x.net://org/", "http://" + "a." * 500 + "org/"]
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(None, urls[3], "x")],
                                  "page_id long, url string, entry string")
    entries = url_filter.list_entries(spark, rules, ["spam.net/"])
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, entries).collect()}

    def want(url):
        rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host):])[0]
        host = host.lower()
        fits = lambda r: (("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2]))
        best = max(filter(fits, rules), key=len, default=None)
        return host, path, best, rules[best] if best else "block" if fits("spam.net/") else "allow"

    assert got == {i: want(u) for i, u in enumerate(urls)} | {None: want(urls[3])}
    assert url_filter.judge_urls(pages.limit(0), entries).count() == 0


def test_every_kind_of_spam_host_is_blocked(spark, tmp_path):
    kinds = ["ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm", "garden"]
    # A rule decides for hosts under org.
    urls = [(k, f"https://{sub}{k}.example.{zone}/p/1") for k in kinds for sub in ("", "m.") for zone in ("com", "net")]
    spark.createDataFrame(urls, "page_id string, url string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {(r.page_id, r.verdict) for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    assert got == {(k, "allow" if k == "garden" else "block") for k in kinds}


def test_length_report_answers_every_limit(spark):
    lengths = [0, 3, 3, 7, 2000, 5000, 5000, 9]
    report = token_lengths.length_report(spark.createDataFrame([(n,) for n in lengths] + [(None,)], "tokens long"))
    for r in report.collect():
        within = [n for n in lengths if n <= r.tokens]
        assert (r.documents_within, r.tokens_within) == (len(within), sum(within))
        assert r.truncated_total == sum(min(n, r.tokens) for n in lengths)
        assert r.share_within == len(within) / len(lengths) and r.documents == lengths.count(r.tokens)


def test_long_texts_have_the_tokens_of_the_whole():
    text = " ".join(["word", "12", "...", "\n\n", "né"] * 9000)
    pieces = list(token_lengths._pieces(text))
    import regex

    split = lambda t: regex.findall(token_lengths.SPLIT, t)
    assert len(pieces) > 1 and [x for p in pieces for x in split(p)] == split(text)


def test_licences(spark):
    texts = ["Intro.\nReleased under the MIT License.\nMore", "released UNDER the mit license", None, "",
             "Licensed under the Apache License, Version 2.0.", "We like the MIT License a lot.",
             "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU "
             "General Public License as published by\nthe Free Software Foundation, either version 3 of the "
             "License, or\n(at your option) any later version."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.license) for r in licenses.license_scan(docs).collect()}
    assert {(0, "MIT"), (1, "MIT"), (4, "Apache-2.0")} <= got and not {d for d, _ in got} & {2, 3, 5}


GPL = ("This program is free software{} you can redistribute it and/or modify it under the terms of the GNU "
       "General Public License as published by the Free Software Foundation{} version {}")
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
       "that the following conditions are met:\n\n")
NOTICES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
           "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
           "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
           "subject to the following conditions:",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                  "except in compliance with the License. You may obtain a copy of the License at",
    "GPL-3.0-only": GPL.format(":", ",", "3."),
    "GPL-3.0-or-later": GPL.format(":", ", either", "3 of the License, or (at your option) any later version."),
    "GPL-2.0-only": GPL.format(";", ";", "2."),
    "GPL-2.0-or-later": GPL.format(";", "; either", "2 of the License, or (at your option) any later version."),
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                    "License.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC0-1.0": "To the extent possible under law, the author(s) have dedicated all copyright and related and "
               "neighboring rights to this software to the public domain worldwide.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
               "the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "BSD-2-Clause": BSD + "1. Redistributions of source code must retain the above copyright notice.",
    "BSD-3-Clause": BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be "
                          "used to endorse or promote products derived from this software without specific prior "
                          "written permission.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
}


def test_the_standard_notice_of_every_licence_is_found(spark):
    """However its lines are wrapped, and also as a comment in source code."""
    assert NOTICES.keys() == licenses.RULES.keys()
    rows = []
    for name, notice in NOTICES.items():
        rows.append((name, "Copyright 2020 A. Person\n\n" + notice))
        for width in (30, 60, 79):
            lines = [x for part in notice.split("\n\n") for x in [*textwrap.wrap(part, width), ""]]
            rows.append((name, "Copyright 2020 A. Person\n" + "\n".join(lines) + "\nMore"))
            rows.append((name, "# Copyright 2020 A. Person\n#\n" + "\n".join(f"# {x}" for x in lines) + "\nimport os"))
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in licenses.license_scan(docs).collect())
    assert got == [(i, name) for i, (name, _) in enumerate(rows)]


def test_a_short_licence_beside_a_longer_one_is_found(spark):
    two, three = NOTICES["BSD-2-Clause"], NOTICES["BSD-3-Clause"]
    texts = [f"{three}\n\n{three}", f"{two}\n\n{three}", f"{three}\n\n{two}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in licenses.license_scan(docs).collect())
    assert got == [(0, "BSD-3-Clause"), *[(n, f"BSD-{k}-Clause") for n in (1, 2) for k in (2, 3)]]


def test_mix_follows_its_targets(spark):
    rows = [(i, prose(20), "en" if i % 4 else "de", "big" if i % 10 else "small") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mix = mixing.mix_sources(docs, {"source": {"big": 1, "small": 1}, "lang": {"en": 3, "de": 1}})
    held = F.sum(F.col("tokens") * F.col("copies"))
    for column, value, share in (("source", "small", 0.5), ("lang", "de", 0.25)):
        sums = {r[0]: r[1] for r in mix.groupBy(column).agg(held).collect()}
        assert abs(sums[value] / sum(sums.values()) - share) < 0.05


@pytest.mark.parametrize("together", [repeated_text.MOST_TOGETHER, 1])
def test_repeated_passages_equal_brute_force(docs, monkeypatch, together):
    """Whether the edges of a passage are compared in one task or counted over the cluster."""
    monkeypatch.setattr(repeated_text, "MOST_TOGETHER", together)
    data = [(r[0], (r[1] or "").encode()) for r in ROWS]
    starts: dict[bytes, int] = {}
    for _, d in data:
        for i in range(len(d) - 199):
            starts[d[i:i + 200]] = starts.get(d[i:i + 200], 0) + 1
    want = []
    for key, d in data:
        cut = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 199):
            if starts[d[i:i + 200]] > 1:
                cut[i:i + 200] = True
        kept = bytes(b for b, c in zip(d, cut) if not c)
        want.append((key, len(d), int(cut.sum()), int((cut[1:] < cut[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    got = [tuple(r) for r in repeated_text.removal_report(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_leaks_are_found_exactly_and_nearly(spark, docs):
    items = [prose(30), " ".join(BASE.split()[20:60]), " ".join(words(SHARED)[:40]), "one two", None, ""]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert got == {(6, 1), (7, 1), (8, 1), (9, 2), (10, 2), (5, 3)}
    near = " ".join(items[0].split()[:-1] + ["changed"])
    assert jaccard(shingle_set(near), shingle_set(items[0])) >= 0.8
    near_docs = spark.createDataFrame([(1, prose(50) + " " + near + " " + prose(50))], "doc_id long, text string")
    assert [r.item_id for r in decontamination.benchmark_leaks(near_docs, bench).collect()] == [0]
    assert decontamination.decontaminated(docs, bench).count() == len(ROWS) - 7


def test_duplicate_classes_equal_brute_force(docs):
    sets = [(r[0], r[1]) for r in ROWS]
    parent = list(range(len(sets)))
    find = lambda i: i if parent[i] == i else find(parent[i])
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if probability_jaccard(a, b) >= 0.8:
                parent[find(i)] = find(j)
    want = [(key, min((k for n, (k, _) in enumerate(sets) if find(n) == find(i) and k is not None), default=None))
            for i, (key, _) in enumerate(sets)]
    got = [tuple(r) for r in near_duplicates.duplicate_classes(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_sketches_estimate_the_similarity_of_weighted_shingles():
    line, rest, other = prose(60) + " ", prose(60), prose(20)
    texts = [line + rest, line * 3 + rest, line * 3 + rest + " " + other, line + rest + " " + other, rest, "ab " * 90]
    weighted = near_duplicates.weighted_shingles(pa.array(texts * 200))
    # Each copy gets hashes of its own, so that together they measure the mean.
    shingles = arrow_text.mixed(weighted[0] + (weighted[1] // len(texts)).astype(np.uint64) * np.uint64(977)) >> np.uint64(12)
    kept = near_duplicates.sketches(shingles, *weighted[1:], len(texts) * 200).reshape(200, len(texts), -1)
    for i in range(len(texts)):
        for j in range(i):
            exact = probability_jaccard(texts[i], texts[j])
            assert abs((kept[:, i] == kept[:, j]).mean() - exact) < 0.02


def test_pairs_are_similar_by_their_weighted_shingles(spark, monkeypatch):
    line, rest = prose(30) + " ", prose(80)
    texts = [line * a + rest + " " + prose(b) for a in (1, 2, 3, 9) for b in (1, 6, 14)] + ["ab " * 90, "ab " * 9]
    monkeypatch.setattr(near_duplicates, "PAIRED_SHINGLES", 700)
    sets = near_duplicates.shingle_sets(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1))
    keys = [r.content for r in sets.collect()]
    pairs = [(keys[i], keys[j]) for i in range(len(keys)) for j in range(i)]
    got = near_duplicates.similar_pairs(spark.createDataFrame(pairs, "a long, b long"), sets)
    want = {(keys[i], keys[j]) for i in range(len(keys)) for j in range(i)
            if probability_jaccard(texts[i], texts[j]) >= 0.8}
    assert {tuple(r) for r in got.collect()} == want and 5 < len(want) < len(pairs) - 5


def test_different_texts_with_no_id_or_the_same_id_all_stay(spark):
    texts = [prose(60) for _ in range(8)]
    rows = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:7]] + [(3, texts[7])]
    copies = [(None, texts[0]), (None, texts[7]), (7, texts[7]), (9, texts[5])]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in near_duplicates.first_of_each_class(docs).collect()]
    assert sorted(got, key=str) == sorted(rows, key=str)


def test_large_bands_connect_members_that_miss_the_centre(spark):
    """A chain of texts, each near the next one only, is one class."""
    text, chain = prose(300).split(), []
    for i in range(60):
        text = text[:]
        text[5 * i:5 * i + 4] = ["changed", str(i), "here", "too"]
        chain.append((i, " ".join(text)))
    got = near_duplicates.duplicate_classes(spark.createDataFrame(chain, "doc_id long, text string")).collect()
    assert {r.class_id for r in got} == {0}


def test_a_large_band_has_fewer_links_than_members(spark):
    words = prose(300).split()
    texts = [" ".join(words[:7 * i] + ["changed"] + words[7 * i + 1:]) for i in range(40)]
    sets = near_duplicates.shingle_sets(spark.createDataFrame([(t,) for t in texts], "text string"))
    members = sets.selectExpr("1L AS band", "content", "content AS label", "true AS outside", "40L AS n_outside", "40L AS n")
    links = [tuple(r) for r in near_duplicates._links_in_large_bands(members, sets).collect()]
    joined = {links[0][0]}
    for _ in links:
        joined |= {end for link in links if joined & set(link) for end in link}
    assert len(joined) == 40 and len(links) == 39


def test_fingerprints_of_spliced_texts(docs):
    rows = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0))
    texts = [r[1] or "" for r in rows]
    want = []
    for i, r in enumerate(rows):
        edited = fingerprints.spliced(texts[i], texts[(i + 1) % len(rows)])
        want.append((r[0], len(texts[i]), hashlib.sha256(edited.encode()).hexdigest()))
    got = fingerprints.splice_report(docs, 4).collect()
    assert sorted([tuple(r)[:3] for r in got], key=str) == sorted(want, key=str)
    seven = {r.doc_id: r for r in got}
    assert seven[6].fingerprint == seven[7].fingerprint and seven[6].near_next == 1.0
    assert seven[7].near_next > 0.85 and seven[8].near_next < 0.1


def test_short_texts_take_the_first_filled_bin_of_each_order():
    filled = np.zeros((3, fingerprints.BINS), bool)
    filled[0, [7]], filled[1, [3, 90, 400]], filled[2, ::5] = True, True, True
    row, column = np.nonzero(~filled)
    got = fingerprints.first_filled(filled, row, column)
    order = lambda c, d: int(arrow_text.mixed(np.array([c * fingerprints.BINS + d], np.uint64) + np.uint64(1 << 40))[0])
    for i in range(0, len(row), 61):
        assert got[i] == min(np.flatnonzero(filled[row[i]]), key=lambda d: order(int(column[i]), int(d)))


def test_fingerprints_of_short_texts_estimate_their_similarity():
    errors = []
    for _ in range(300):  # ten words, of which the last differ
        words_, cut = RNG.sample(WORDS, 12), RNG.randint(5, 10)
        a, b = " ".join(words_[:10]), " ".join(words_[:cut] + words_[::-1][:10 - cut])
        values = fingerprints.bin_values(pa.array([a, b]))
        errors.append(fingerprints.likeness(values[:1], values[1:])[0] - jaccard(shingle_set(a), shingle_set(b)))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.12


def test_languages_and_their_mixture(spark):
    tongues = {"aa": "lorem dolor amet sit ipsum", "bb": "zwischen grün schön weiß über"}
    say = lambda lang, n: " ".join(RNG.choices(tongues[lang].split(), k=n))
    rows = [(i, say(lang, 40), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    rows += [(900, say("aa", 60) + " " + say("bb", 30), None), (901, None, None), (902, "12 ?", "aa"), (903, "", None)]
    rows += [(910 + i, t, None) for i, t in enumerate(["12 € – 15 €", "…", "😀 ❤️", "1️⃣ 2", "«10» × ½"])]
    rows += [(920, "😀 " * 30 + say("bb", 40) + " – …", None)]
    got = {r.doc_id: r for r in language_id.identify_corpus(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:80])
    assert got[900].lang_pred == "aa" and abs(got[900].languages["bb"] - 1 / 3) < 0.1
    assert [got[i].lang_pred for i in (901, 902, 903)] == ["und"] * 3
    assert [(got[i].lang_pred, got[i].score) for i in range(910, 915)] == [("und", 0.0)] * 5
    assert got[920].lang_pred == "bb"
    kept = language_id.in_known_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in kept.collect()} == {*range(80), 900, 920}


def test_every_insult_of_a_large_vocabulary_counts(spark):
    """900 made-up insults, each in a few texts only."""
    insults = ["".join(RNG.choices("qrstuvwxyz", k=9)) for _ in range(900)]
    bad = [f"{prose(8)} {insults[i % 900]} {prose(4)} {insults[i * 7 % 900]}" for i in range(2700)]
    rows = [(i, t, 1) for i, t in enumerate(bad)] + [(5000 + i, prose(14), 0) for i in range(2700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    fresh = [(i, f"{prose(8)} {w} {prose(4)} {RNG.choice(insults)}") for i, w in enumerate(insults)]
    fresh += [(1000 + i, prose(14)) for i in range(900)]
    got = toxicity.score_toxicity(spark.createDataFrame(fresh, "doc_id long, text string"), model).collect()
    assert sum(r.predicted == (r.doc_id < 1000) for r in got) > 0.97 * len(got)


def test_toxicity_ignores_which_group_is_named(spark):
    rows, labels = [], []
    for i in range(600):
        bad = i % 3 == 0
        group = " women" if bad and i % 2 else " men" if i % 7 == 0 else ""
        rows.append((i, prose(20) + (" insultish" if bad else "") + group))
        labels.append((i, int(bad)))
    docs = spark.createDataFrame(rows + [(1000, None), (1001, "women"), (1002, "men")], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score_corpus(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    held = [i for i, _ in labels if got[i].held_out]
    assert held and np.mean([got[i].predicted == labels[i][1] for i in held]) > 0.97
    assert abs(got[1001].score - got[1002].score) < 0.1 and got[1000].predicted == 0


@pytest.mark.parametrize("stage", [near_duplicates.first_of_each_class, repeated_text.without_repeats])
def test_columns_of_any_name_come_back_unchanged(spark, stage):
    names = ["_id", "_key", "_text_key", "text_hash", "_repeated", "others", "a.b", "band"]
    rows = [(n, f"{prose(40)} {SHARED}", *[f"{name} {n}" for name in names]) for n in range(3)]
    documents = spark.createDataFrame(rows, ["doc_id", "text", *names])
    kept = stage(documents)
    assert kept.columns == documents.columns
    assert {r[0]: tuple(r[2:]) for r in kept.collect()} == {r[0]: r[2:] for r in rows}


def test_empty_tables(spark, none):
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (language_id.identify_corpus(none), toxicity.score_corpus(none, labels), mixing.mix_sources(none),
                   licenses.license_scan(none), fingerprints.splice_report(none, 4), fingerprints.fingerprint(none),
                   near_duplicates.duplicate_classes(none), repeated_text.removal_report(none),
                   decontamination.benchmark_leaks(none, bench)):
        assert result.count() == 0


def test_pipeline_stages_take_odd_rows(spark, docs, tmp_path):
    spark.createDataFrame([(1, prose(30)), (2, None)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    kept = corpus_pipeline.one_of_each(spark, docs, str(tmp_path)).select("doc_id").toPandas().doc_id
    assert kept.isin([6, 7, 8]).sum() == 1 and (kept == 9).sum() == 1
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
