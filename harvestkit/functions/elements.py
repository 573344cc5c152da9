"""Expressions that build and tidy element and image arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from harvestkit.schemas import ELEMENTS_DDL, IMAGES_DDL


def element(name, value: Column) -> Column:
    """One ``(name, value)`` element; ``name`` is a literal or a column."""
    n = F.lit(name) if isinstance(name, str) else name
    return F.struct(n.cast("string").alias("name"), value.cast("string").alias("value"))


def optional_element(name, value: Column, keep: Column | None = None) -> Column:
    """An array of zero or one element: one when ``keep`` (default: value not null)."""
    cond = value.isNotNull() if keep is None else keep
    return F.when(cond, F.array(element(name, value))).otherwise(empty_elements())


def empty_elements() -> Column:
    return F.array().cast(ELEMENTS_DDL)


def empty_images() -> Column:
    return F.array().cast(IMAGES_DDL)


def distinct_sorted(elements: Column) -> Column:
    """Distinct elements sorted by name then value in binary order.

    Pairs are compared as pairs, never as joined text; null entries and
    entries with a null value are dropped.
    """
    kept = F.filter(F.coalesce(elements, empty_elements()),
                    lambda e: e.isNotNull() & e["name"].isNotNull() & e["value"].isNotNull())
    return F.array_sort(F.array_distinct(kept))


def master_image(uri: Column) -> Column:
    """One full-size master image with ``uri``."""
    return F.struct(uri.cast("string").alias("uri"), F.lit("FULL").alias("crop"),
                    F.lit(0).cast("int").alias("size"), F.lit(True).alias("master"))
