"""Token alignment against a plain reading with the tokenizers' own libraries."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlens.llm import token_alignment

# Texts made up for the test, among them ones that a tokenizer changes or takes for a sign.
TEXTS = [None, "", " ", "one two", "one two", "  deux\n\nÉtés ça ", "<|endoftext|> and <s>", "a▁b", "日本 🎉", "x" * 300,
         "It's 12,345.67 — naïve\tcode();\r\n" * 30, "the cat sat on the mat " * 400]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@given(st.sets(st.integers(1, 300)), st.sets(st.integers(1, 300)), st.integers(1, 9))
@settings(max_examples=200, deadline=None)
def test_pieces_of_the_merge_find_every_common_end(a, b, steps):
    a, b = np.array(sorted(a), np.int64), np.array(sorted(b), np.int64)
    i, j = token_alignment.common_ends(a, b, steps)
    both = np.intersect1d(a, b)
    assert a[i].tolist() == b[j].tolist() == both.tolist()


def expected():
    encoder = Tokenizer.from_file(path("byte_bpe_50k.json"))
    encoder.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    rows, links = {}, {}
    for n, text in enumerate(TEXTS):
        a = encoder.encode(f" {text}", add_special_tokens=False) if text else None
        b = model.encode(text or "")
        if not text or "▁" in text:
            rows[n], links[n] = (0, 0, 0, ""), []
            continue
        # An entry of A has a character for each byte.
        a_ends = np.cumsum([len(t) for t in a.tokens]).tolist()
        b_ends, size = [], 0
        for i in b:
            size += 1 if model.is_byte(i) else len(model.id_to_piece(i).replace("▁", " ").encode())
            b_ends.append(size)
        groups, i, j = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            i2, j2 = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append((a.ids[i:i2], b[j:j2]))
            i, j = i2, j2
        rows[n] = (len(a_ends), len(b_ends), len(groups), ";".join(
            ",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups))
        links[n] = [(x[-1], y[-1]) for x, y in groups]
    count = Counter(pair for found in links.values() for pair in found)
    most = defaultdict(int)
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    return {n: (*row, len(links[n]), sum(count[p] == most[p[1]] for p in links[n]), sum(count[p] for p in links[n]))
            for n, row in rows.items()}


@pytest.mark.parametrize("broadcast", [10**6, 0])
def test_groups_and_counts_equal_a_plain_reading(spark, monkeypatch, broadcast):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", broadcast)
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(TEXTS)], "doc_id int, text string, pair int")
    model = path("piece_bpe_32k.model")
    out = token_alignment.with_link_counts(
        token_alignment.align_tokens(docs, path("byte_bpe_50k.json"), model), model).collect()
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum)
            for r in out} == expected()


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = path("piece_bpe_32k.model")
    assert token_alignment.with_link_counts(
        token_alignment.align_tokens(none, path("byte_bpe_50k.json"), model), model).count() == 0
