"""Reading fields out of JSON text columns, strictly.

``try_parse_json`` turns text into a VARIANT and returns NULL for malformed JSON, but
like most JSON readers it stops after the first complete value, so ``{"a":1} junk``
would parse. The text is therefore parsed as the first element of a list whose second
element is the text's own hash. Only if the text is exactly one value does that hash come
second; no text can hold it in that place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _listed(text: Column) -> Column:
    """VARIANT of the list of ``text`` and its hash."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text.cast("binary")), F.lit('"]')))


def _only_object(listed: Column, text: Column) -> Column:
    first = F.try_variant_get(listed, "$[0]", "variant")
    alone = F.try_variant_get(listed, "$[1]", "string") == F.md5(text.cast("binary"))
    return F.when(alone & F.startswith(F.schema_of_variant(first), F.lit("OBJECT")), first)


def is_single_json_object(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON object and it parses."""
    return _only_object(_listed(text), text).isNotNull()


def with_json_object(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` plus ``out``: the VARIANT of column ``text`` when it is exactly one JSON
    object, else NULL. The text is parsed in a projection of its own, so once per row
    (Catalyst does not merge projections that would repeat a costly expression)."""
    listed = f"_{out}_listed"
    return df.withColumn(listed, _listed(F.col(text))).withColumn(
        out, _only_object(F.col(listed), F.col(text))).drop(listed)


def json_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object, else NULL."""
    return _only_object(_listed(text), text)


def text_field(obj: Column, key: str) -> Column:
    """The text of ``key`` in a VARIANT object (numbers as their text); NULL when the
    key is missing or JSON null."""
    return F.try_variant_get(obj, f"$.{key}", "string")


def integer_field(obj: Column, key: str) -> Column:
    return F.try_variant_get(obj, f"$.{key}", "bigint")
