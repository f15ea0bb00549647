"""What the loaded export documents hold beyond the columns that the tables model."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number",
          type(None): "null"}
_FIELDS = "object string, path string, json_type string, documents bigint, " \
          "first_exported timestamp, last_exported timestamp"


def paths_of(document: dict) -> set[tuple[str, str]]:
    """Every path of keys in ``document``, joined by dots, with the type of its value. Nested
    objects are entered at any depth, lists are not."""
    found, open_ = set(), [("", document)]
    while open_:
        prefix, node = open_.pop()
        for key, value in node.items():
            found.add((prefix + key, _TYPES[type(value)]))
            if isinstance(value, dict):
                open_.append((f"{prefix}{key}.", value))
    return found


def document_keys(documents: DataFrame) -> DataFrame:
    """Census of the JSON keys in ``documents`` (object, raw, exported_at): one row per object,
    path and type of value, with how many documents have it and when the first and the last
    of them were exported. Rows without a document are left out.

    The depth of documents is not known beforehand, so they are walked in Python; each batch
    is counted there, and only counts are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict = {}
            for row in zip(*[batch.column(c).to_pylist() for c in ("object", "raw", "exported_at")]):
                kind, raw, time = row
                for path in paths_of(json.loads(raw)):
                    seen = counts.get((kind, *path))
                    counts[kind, *path] = (
                        (seen[0] + 1, min(seen[1], time), max(seen[2], time)) if seen else (1, time, time))
            columns = list(zip(*[(*key, *value) for key, value in counts.items()])) or [()] * 6
            times = batch.schema.field("exported_at").type
            types = [pa.string()] * 3 + [pa.int64(), times, times]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             [f.split()[0] for f in _FIELDS.split(", ")])

    rows = documents.where(F.col("raw").isNotNull()).select("object", "raw", "exported_at")
    return rows.mapInArrow(count, _FIELDS).groupBy("object", "path", "json_type").agg(
        F.sum("documents").alias("documents"), F.min("first_exported").alias("first_exported"),
        F.max("last_exported").alias("last_exported"))
