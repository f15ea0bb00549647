"""Secret scan against Python's own regular expressions, and its tests of randomness.

All credentials here are made up for the test.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re

from pyspark.sql import functions as F

from ledgerlens.llm import queries, secret_scan

RNG = random.Random(3)
HEX = "".join(RNG.choices("0123456789abcdef", k=40))
KEY = "AKIA" + "".join(RNG.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=16))
TEXTS = [None, "", "nothing", f"é🎉 token = \"{HEX}\" and {KEY}", "Password: short then API_KEY='longenough1'",
         "token: secret: longsecretvalue", "secret==abcdefg apikey=abcdefg", f"{HEX}g{HEX[:31]}",
         "AKIA AKIAAKIAAKIAAKIA AKIA123", "toKen=ſecret99 passwd\n=x12345678", f"token={HEX}." * 300,
         "ab " * 30000 + KEY]


def known(text):
    found = []
    for rank, (pattern, least) in enumerate((
            (r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
            (r"AKIA[A-Z0-9]+", 16), (r"[0-9a-f]+", 32))):
        for m in re.finditer(pattern, text):
            if len(m.group(2 if rank == 0 else 0)) >= least:
                found.append((m.start(), rank, m.end()))
    return sorted(found)


def test_known_forms_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(n, t, 0) for n, t in enumerate(TEXTS)], "doc_id int, text string, known int")
    for row in secret_scan.find_secrets(docs).collect():
        base = [tuple(s) for s in row.secrets if s.rank < len(secret_scan.KNOWN)]
        assert base == known(TEXTS[row.doc_id] or ""), row.doc_id


def test_random_strings_are_told_from_names(spark):
    rows = []
    for n in range(400):  # made-up keys, and names as they stand in code and addresses
        key = base64.b64encode(RNG.randbytes(30)).decode()
        name = "/".join(RNG.choices(["usr", "share", "python3", "site-packages", "report2024", "index_v2"], k=6))
        rows.append((n, f"see {key} or {name}.html", key))
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id int, text string, key string")).collect()
    texts = {n: (text, key) for n, text, key in rows}
    right = wrong = 0
    for row in found:
        text, key = texts[row.doc_id]
        for s in row.secrets:
            right += text[s.start:s.end] == key
            wrong += text[s.start:s.end] != key
    # The number of random strings is estimated from 400 of them, to about 5 %.
    assert right >= 360 and wrong <= 2 * secret_scan.FALSE_SHARE * right


def test_evenness_of_random_strings_is_spread_evenly(spark):
    rows = [("".join(RNG.choices(alphabet, k=n)), alphabet) for alphabet in secret_scan.ALPHABETS
            for n in (20, 40, 200) for _ in range(150)]
    even = [r[0] for r in spark.createDataFrame(rows, "s string, a string").select(
        secret_scan.evenness(F.col("s"), F.col("a"))).collect()]
    for share in (0.1, 0.5, 0.9):
        assert abs(sum(e < share for e in even) / len(even) - share) < 0.06
    ordered = spark.createDataFrame([(secret_scan.ALPHABETS[0] * 2, secret_scan.ALPHABETS[0])], "s string, a string")
    assert ordered.select(secret_scan.evenness(F.col("s"), F.col("a"))).first()[0] < 0.001


def test_no_documents(spark):
    assert secret_scan.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_the_findings_of_a_folder(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for row in queries.secret_findings(spark, str(tmp_path)).collect():
        found = known(TEXTS[row.doc_id] or "")
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(f[1] == rank for f in found) for rank in range(3)]
        text = ",".join(f"{secret_scan.KINDS[rank]}:{start}:{end}" for start, rank, end in found)
        assert row.spans == text and row.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
