"""Helpers over Spark's VARIANT type for JSON whose shape varies per record.

A key may hold a scalar, an array, nested arrays or null; VARIANT lets us tell
them apart without a Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_type(v: Column, path: str) -> Column:
    """Variant type name of ``path`` (e.g. ``STRING``, ``BIGINT``), null if absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_json_integer(v: Column, path: str) -> Column:
    return json_type(v, path).isin("TINYINT", "SMALLINT", "INT", "BIGINT")


def string_at(v: Column, path: str) -> Column:
    """Scalar at ``path`` as text (numbers and booleans stringified), else null."""
    return F.try_variant_get(v, path, "string")


def flattened_strings(v: Column, path: str) -> Column:
    """Values at ``path`` as ``array<string>``.

    A scalar gives one entry, an array one entry per item with nested arrays
    flattened at any depth (objects as JSON text), JSON null a null entry,
    absence an empty array.
    """
    arr, whole = F.try_variant_get(v, path, "array<variant>"), F.try_variant_get(v, path, "variant")

    def flatten_once(items: Column) -> Column:
        return F.flatten(F.transform(
            items, lambda e: F.coalesce(F.try_variant_get(e, "$", "array<variant>"), F.array(e))))

    # arrays are nested no deeper than there are brackets in their text
    nested = F.exists(arr, lambda e: F.schema_of_variant(e).startswith("ARRAY"))
    steps = F.array_repeat(F.lit(0), F.regexp_count(F.to_json(whole), F.lit(r"\[")) - 1)
    flat = F.when(nested, F.aggregate(steps, arr, lambda items, _: flatten_once(items))).otherwise(arr)
    as_text = F.transform(flat, lambda e: F.when(F.schema_of_variant(e).startswith("OBJECT"), F.to_json(e))
                          .otherwise(F.try_variant_get(e, "$", "string")))
    return (F.when(arr.isNotNull(), as_text)
            .when(whole.isNotNull(), F.array(string_at(v, path)))
            .otherwise(F.array().cast("array<string>")))
