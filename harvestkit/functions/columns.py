"""Columns that later filters depend on and that cost much to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` with ``value``, which is computed once per row.

    Spark moves a filter below the columns it depends on and writes their
    expressions into it, once per mention, so a validity rule over parsed JSON
    would parse each text many times. A filter can't move below an explode,
    here one of a single value, and reads the value that is already there.
    """
    return df.select(*[c for c in df.columns if c != name], F.explode(F.array(value)).alias(name))
