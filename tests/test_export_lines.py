"""Export-line conformance against a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import duckdb
import pytest

from ledgerlens.sources import export_lines as X
from ledgerlens.sources.tables import EXPORT_LINES, read_table

_INT = re.compile(r"^[+-]?[0-9]+$")
_LONG = range(-2 ** 63, 2 ** 63)


def _amount_ok(x):
    return (x is None or (type(x) is int and x in _LONG)
            or (isinstance(x, str) and bool(_INT.fullmatch(x)) and int(x) in _LONG))


def _str_ok(x):
    return x is None or isinstance(x, str)


def _int_ok(x):
    return x is None or (type(x) is int and x in _LONG)


def _bool_ok(x):
    return x is None or isinstance(x, bool)


def classify(body):
    """(reason, object) of one line by the documented rules; reason None when usable."""
    if body is None:
        return "null_body", None
    if body.strip() == "":
        return "blank", None
    try:
        v = json.loads(body)
    except ValueError:
        return "unparseable", None
    if not isinstance(v, dict):
        return "unparseable", None
    obj = v.get("object")
    if obj not in ("charge", "balance_transaction"):
        return "unknown_object", None
    if not isinstance(v.get("id"), str) or v["id"] == "":
        return "missing_id", obj
    if obj == "charge":
        pmd = v.get("payment_method_details")
        card = pmd.get("card") if isinstance(pmd, dict) else None
        ok = (_str_ok(v.get("customer")) and _amount_ok(v.get("amount"))
              and _str_ok(v.get("currency")) and _str_ok(v.get("status"))
              and _bool_ok(v.get("paid")) and _bool_ok(v.get("refunded"))
              and _int_ok(v.get("created"))
              and (pmd is None or (isinstance(pmd, dict) and _str_ok(pmd.get("type"))
                                   and (card is None or (isinstance(card, dict) and all(
                                       _str_ok(card.get(k))
                                       for k in ("brand", "funding", "country")))))))
    else:
        fd = v.get("fee_details")
        ok = (_str_ok(v.get("type")) and all(_amount_ok(v.get(k)) for k in ("amount", "fee", "net"))
              and _str_ok(v.get("currency")) and _str_ok(v.get("source"))
              and _int_ok(v.get("created"))
              and (fd is None or (isinstance(fd, list) and all(
                  e is None or (isinstance(e, dict) and _amount_ok(e.get("amount")) and all(
                      _str_ok(e.get(k)) for k in ("currency", "description", "type")))
                  for e in fd))))
    return (None if ok else "bad_value"), obj


# Lines made up for the test: each one is an edge case of the rules.
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
MADE_UP = [
    (1, "charge", T0, None),
    (2, "charge", T0, "   \t "),
    (3, "charge", T0, '{"id": "ch_a", "object": "charge"'),
    (4, "charge", T0, '{"id": "ch_a", "object": "charge"} {"id": "ch_b"}'),
    (5, "charge", T0, '[{"id": "ch_a", "object": "charge"}]'),
    (6, None, T0, '{"id": "re_1", "object": "refund", "amount": 5}'),
    (7, "charge", T0, '{"object": "charge", "amount": 5}'),
    (8, "charge", T0, '{"id": "", "object": "charge"}'),
    (9, "charge", T0, '{"id": 17, "object": "charge"}'),
    (10, "charge", T0, '{"id": "ch_f", "object": "charge", "amount": 2.5}'),
    (11, "charge", T0, '{"id": "ch_q", "object": "charge", "amount": "-42", "paid": true}'),
    (12, "charge", T0, '{"id": "ch_s", "object": "charge", "amount": "4 2"}'),
    (13, "charge", T0, '{"id": "ch_n", "object": "charge", "amount": null, "extra": {"x": [1]}}'),
    (14, "charge", T0, '{"id": "ch_c", "object": "charge", "payment_method_details": '
                       '{"type": "card", "card": {"brand": 5}}}'),
    (15, "balance_transaction", T0, '{"id": "txn_1", "object": "balance_transaction", '
                                    '"fee": "7", "fee_details": [{"amount": "7"}, null]}'),
    (16, "balance_transaction", T0, '{"id": "txn_2", "object": "balance_transaction", '
                                    '"fee_details": [{"amount": 2.5}]}'),
    (17, "balance_transaction", T0, '{"id": "txn_3", "object": "balance_transaction", '
                                    '"fee_details": {"amount": 1}}'),
    (18, "charge", T0 + dt.timedelta(days=1), '{"id": "ch_q", "object": "charge", "amount": 1}'),
    (19, "charge", T0 + dt.timedelta(days=1), '{"id": "ch_q", "object": "charge", "amount": 2}'),
    (20, "charge", T0, '{"id": "ch_u", "object": "charge", "description": "Zahlung für Café ☕"}'),
    (21, "charge", T0, '{"id": "ch_big", "object": "charge", "amount": 99999999999999999999}'),
    (22, "charge", T0, '{"id": "ch_e", "object": "charge", "created": 1e9}'),
]


@pytest.fixture(scope="module")
def made_up(spark):
    return spark.createDataFrame(MADE_UP, EXPORT_LINES)


def test_made_up_reasons(made_up):
    got = {r.line_no: r.reason for r in X.quarantine_export_lines(made_up).collect()}
    expected = {ln: classify(body)[0] for ln, _, _, body in MADE_UP if classify(body)[0]}
    assert got == expected
    assert got[4] == "unparseable" and got[10] == "bad_value" and got[17] == "bad_value"


def test_made_up_typed_rows(made_up):
    rows = {r.id: r for r in X.conform_export_charges(made_up).collect()}
    assert rows["ch_q"].amount == 2          # later exported_at, then larger line_no wins
    assert rows["ch_n"].amount is None       # JSON null gives NULL
    assert rows["ch_u"].raw == MADE_UP[19][3]
    ledger = {r.id: r for r in X.conform_export_ledger(made_up).collect()}
    assert ledger["txn_1"].fee == 7
    assert [e.amount if e else None for e in ledger["txn_1"].fee_details] == [7, None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reasons_match_python_reading(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"{root} is not available")
    lines = duckdb.connect().execute(
        f"SELECT line_no, body FROM read_parquet('{root}/export_lines.parquet')").fetchall()
    expected = {ln: classify(b)[0] for ln, b in lines if classify(b)[0]}
    got = {r.line_no: r.reason
           for r in X.quarantine_export_lines(read_table(spark, root, "export_lines")).collect()}
    assert got == expected


def test_one_row_per_usable_id(spark, sf001):
    lines = read_table(spark, sf001, "export_lines")
    rows = duckdb.connect().execute(
        f"SELECT line_no, exported_at, body FROM read_parquet('{sf001}/export_lines.parquet')"
    ).fetchall()
    best = {}
    for ln, ts, body in rows:
        reason, obj = classify(body)
        if reason is None and obj == "charge":
            key = json.loads(body)["id"]
            if key not in best or (ts, ln) > best[key][0]:
                best[key] = ((ts, ln), body)
    got = {r.id: r.raw for r in X.conform_export_charges(lines).collect()}
    assert got == {k: v[1] for k, v in best.items()}


def test_lines_of_one_file_part_are_parsed_by_many_tasks(spark):
    lines = spark.createDataFrame([(i, "charge", None, "{}") for i in range(200)], EXPORT_LINES).coalesce(1)
    assert X.classified(lines).rdd.getNumPartitions() > 1
