"""Conforming raw JSON export lines into typed charges and ledger rows.

An export line is (line_no, object, exported_at, body), the body one JSON object. The
``object`` column is not trusted; the body's own ``object`` key decides whether a line
is a charge or a balance transaction.

Each body is parsed once into a VARIANT (on the JVM, no Python). Every modelled key is
checked against its JSON type with ``schema_of_variant``: a key may be missing or JSON
null (giving NULL), otherwise it must have the modelled type. Money amounts may also be
strings holding only an optionally signed integer; a fraction is not an integer.
Unknown keys are ignored and the body is kept verbatim in ``raw``.

A line that cannot be used gets the first reason that applies, in this order:
``null_body``, ``blank``, ``unparseable`` (not exactly one complete JSON object),
``unknown_object``, ``missing_id`` (missing, null, not a string, or empty) and
``bad_value``.

When an id appears on several usable lines, the line with the latest ``exported_at``
wins, ties going to the larger ``line_no``. The winner is chosen with ``max_by`` in an
aggregation with a map-side partial step, so repeated ids never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.json_fields import with_json_object

CHARGE = "charge"
LEDGER = "balance_transaction"
KNOWN_OBJECTS = (CHARGE, LEDGER)
REASONS = ("null_body", "blank", "unparseable", "unknown_object", "missing_id", "bad_value")
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _kind(v: Column) -> Column:
    """JSON type name of a VARIANT: STRING, BIGINT, BOOLEAN, VOID (JSON null),
    OBJECT<...>, ARRAY<...>, DECIMAL(p,s), DOUBLE; NULL when the key is missing."""
    return F.schema_of_variant(v)


def _absent_or(kind: Column, *allowed: str) -> Column:
    return kind.isNull() | kind.isin("VOID", *allowed)


def _string_ok(v: Column) -> Column:
    return _absent_or(_kind(v), "STRING")


def _integer_ok(v: Column) -> Column:
    return _absent_or(_kind(v), "BIGINT")


def _boolean_ok(v: Column) -> Column:
    return _absent_or(_kind(v), "BOOLEAN")


def _container_ok(v: Column, prefix: str) -> Column:
    kind = _kind(v)
    return kind.isNull() | (kind == "VOID") | F.startswith(kind, F.lit(prefix))


def _integer_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _amount_ok(v: Column) -> Column:
    """An integer, or a string holding only an optionally signed integer that fits."""
    text = _integer_text(v)
    as_text = (_kind(v) == "STRING") & text.rlike(_INTEGER_TEXT) & _to_long(text).isNotNull()
    return _integer_ok(v) | F.coalesce(as_text, F.lit(False))


def _to_long(text: Column) -> Column:
    return text.try_cast("bigint")


def _amount(v: Column) -> Column:
    kind = _kind(v)
    return (F.when(kind == "BIGINT", F.try_variant_get(v, "$", "bigint"))
            .when(kind == "STRING", _to_long(_integer_text(v))))


def _string(v: Column) -> Column:
    return F.when(_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _parsed(lines: DataFrame) -> DataFrame:
    """Lines with the parsed body ``_v``, its ``object`` key ``_obj``, and ``_pre``, the
    reason that applies before any per-type check (NULL when there is none).

    Parsing happens in its own projection, so each body is parsed once; the checks
    below read the parsed value as a column. Lines compress well, so one part of a file can
    hold very many of them; they are spread over the cluster before the parse.
    """
    spark = lines.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    base = lines.select("line_no", "object", "exported_at", "body").repartition(parts, "line_no")
    parsed = with_json_object(base, "body", "_v")
    v = F.col("_v")
    obj = _at(v, "$.object")
    ident = _at(v, "$.id")
    keyed = parsed.withColumns({
        "_obj": F.when(_kind(obj) == "STRING", F.try_variant_get(obj, "$", "string")),
        "_id_ok": F.coalesce((_kind(ident) == "STRING")
                             & (F.length(F.try_variant_get(ident, "$", "string")) > 0),
                             F.lit(False)),
    })
    body = F.col("body")
    pre = (F.when(body.isNull(), "null_body")
           .when(body.rlike(r"(?U)^\s*$"), "blank")
           .when(F.col("_v").isNull(), "unparseable")
           .when(~F.coalesce(F.col("_obj").isin(*KNOWN_OBJECTS), F.lit(False)), "unknown_object")
           .when(~F.col("_id_ok"), "missing_id"))
    return keyed.withColumn("_pre", pre).drop("_id_ok")


def _charge_checks(v: Column) -> Column:
    pmd = _at(v, "$.payment_method_details")
    card = _at(pmd, "$.card")
    return (_string_ok(_at(v, "$.customer")) & _amount_ok(_at(v, "$.amount"))
            & _string_ok(_at(v, "$.currency")) & _string_ok(_at(v, "$.status"))
            & _boolean_ok(_at(v, "$.paid")) & _boolean_ok(_at(v, "$.refunded"))
            & _integer_ok(_at(v, "$.created"))
            & _container_ok(pmd, "OBJECT") & _string_ok(_at(pmd, "$.type"))
            & _container_ok(card, "OBJECT")
            & _string_ok(_at(card, "$.brand")) & _string_ok(_at(card, "$.funding"))
            & _string_ok(_at(card, "$.country")))


def _fee_details(v: Column) -> Column:
    return F.try_variant_get(v, "$.fee_details", "array<variant>")


def _element_ok(e: Column) -> Column:
    return (F.is_variant_null(e)
            | (F.startswith(_kind(e), F.lit("OBJECT"))
               & _amount_ok(_at(e, "$.amount")) & _string_ok(_at(e, "$.currency"))
               & _string_ok(_at(e, "$.description")) & _string_ok(_at(e, "$.type"))))


def _ledger_checks(v: Column) -> Column:
    details = _at(v, "$.fee_details")
    return (_string_ok(_at(v, "$.type")) & _amount_ok(_at(v, "$.amount"))
            & _amount_ok(_at(v, "$.fee")) & _amount_ok(_at(v, "$.net"))
            & _string_ok(_at(v, "$.currency")) & _string_ok(_at(v, "$.source"))
            & _integer_ok(_at(v, "$.created"))
            & _container_ok(details, "ARRAY")
            & F.coalesce(F.forall(_fee_details(v), _element_ok), F.lit(True)))


def classified(lines: DataFrame) -> DataFrame:
    """Every line with ``reason`` (NULL for a usable line), parsed body ``_v`` and body
    object ``_obj``."""
    p = _parsed(lines)
    v = F.col("_v")
    type_ok = (F.when(F.col("_obj") == CHARGE, _charge_checks(v))
               .when(F.col("_obj") == LEDGER, _ledger_checks(v)))
    reason = F.coalesce(F.col("_pre"), F.when(~F.coalesce(type_ok, F.lit(False)), "bad_value"))
    return p.withColumn("reason", reason).drop("_pre")


def _rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``df`` where ``condition`` holds, selected by a generator.

    Each row emits an array of zero or one copies of itself. A plain ``where`` on the
    classification columns would be pushed below the projections that parse the body,
    inlining the whole classification (parse included) into the filter many times over;
    the generator keeps the parse at one evaluation per line.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    picked = F.when(condition, F.array(row))
    return df.select(F.explode(picked).alias("_row")).select("_row.*")


def _latest_per_id(rows: DataFrame, with_time: bool) -> DataFrame:
    cols = [c for c in rows.columns if c != "line_no" and (with_time or c != "exported_at")]
    order = F.struct("exported_at", "line_no")
    return (rows.groupBy("id").agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order)
                                   .alias("_row"))
            .select("_row.*"))


def charges_of(usable: DataFrame) -> DataFrame:
    """Typed charge rows from usable charge lines (before choosing one line per id)."""
    v = F.col("_v")
    pmd = _at(v, "$.payment_method_details")
    card = _at(pmd, "$.card")
    card_struct = F.when(F.startswith(_kind(card), F.lit("OBJECT")), F.struct(
        _string(_at(card, "$.brand")).alias("brand"),
        _string(_at(card, "$.funding")).alias("funding"),
        _string(_at(card, "$.country")).alias("country")))
    pmd_struct = F.when(F.startswith(_kind(pmd), F.lit("OBJECT")), F.struct(
        _string(_at(pmd, "$.type")).alias("type"), card_struct.alias("card")))
    return usable.select(
        _string(_at(v, "$.id")).alias("id"),
        _string(_at(v, "$.customer")).alias("customer"),
        _amount(_at(v, "$.amount")).alias("amount"),
        _string(_at(v, "$.currency")).alias("currency"),
        _string(_at(v, "$.status")).alias("status"),
        F.try_variant_get(v, "$.paid", "boolean").alias("paid"),
        F.try_variant_get(v, "$.refunded", "boolean").alias("refunded"),
        F.try_variant_get(v, "$.created", "bigint").alias("created"),
        pmd_struct.alias("payment_method_details"),
        F.col("body").alias("raw"),
        "exported_at", "line_no")


def ledger_of(usable: DataFrame) -> DataFrame:
    """Typed ledger rows from usable ledger lines (before choosing one line per id)."""
    v = F.col("_v")

    def element(e: Column) -> Column:
        return F.when(~F.is_variant_null(e), F.struct(
            _amount(_at(e, "$.amount")).alias("amount"),
            _string(_at(e, "$.currency")).alias("currency"),
            _string(_at(e, "$.description")).alias("description"),
            _string(_at(e, "$.type")).alias("type")))

    return usable.select(
        _string(_at(v, "$.id")).alias("id"),
        _string(_at(v, "$.type")).alias("type"),
        _amount(_at(v, "$.amount")).alias("amount"),
        _amount(_at(v, "$.fee")).alias("fee"),
        _amount(_at(v, "$.net")).alias("net"),
        _string(_at(v, "$.currency")).alias("currency"),
        _string(_at(v, "$.source")).alias("source"),
        F.try_variant_get(v, "$.created", "bigint").alias("created"),
        F.transform(_fee_details(v), element).alias("fee_details"),
        F.col("body").alias("raw"),
        "exported_at", "line_no")


def conform_export_charges(lines: DataFrame, with_time: bool = False) -> DataFrame:
    """One typed charge per id among usable charge lines, the latest line winning;
    ``with_time`` adds that line's ``exported_at``."""
    return latest_charges(classified(lines), with_time)


def latest_charges(c: DataFrame, with_time: bool = False) -> DataFrame:
    """:func:`conform_export_charges` for lines that are classified already."""
    usable = _rows_where(c, F.col("reason").isNull() & (F.col("_obj") == CHARGE))
    return _latest_per_id(charges_of(usable), with_time)


def conform_export_ledger(lines: DataFrame, with_time: bool = False) -> DataFrame:
    """One typed ledger row per id among usable ledger lines, the latest line winning;
    ``with_time`` adds that line's ``exported_at``."""
    return latest_ledger(classified(lines), with_time)


def latest_ledger(c: DataFrame, with_time: bool = False) -> DataFrame:
    """:func:`conform_export_ledger` for lines that are classified already."""
    usable = _rows_where(c, F.col("reason").isNull() & (F.col("_obj") == LEDGER))
    return _latest_per_id(ledger_of(usable), with_time)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every line that neither conformance can use: line_no, object, reason, body, and
    the body's own object key (``body_object``, NULL when unknown)."""
    return rejected(classified(lines))


def rejected(c: DataFrame) -> DataFrame:
    """:func:`rejected_lines` for lines that are classified already."""
    c = c.select("line_no", "object", "reason", "body", F.col("_obj").alias("body_object"))
    return _rows_where(c, F.col("reason").isNotNull())


def quarantine_export_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, with the first reason each fails."""
    return rejected_lines(lines).select("line_no", "object", "reason")
