"""Run Arrow code over documents in slices that hold a bounded amount of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from harvestkit.llm.words import slices
from harvestkit.session import ship_package


def map_slices(docs: DataFrame, schema: str, work: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Columns of ``schema`` ("name type, ...") that ``work`` makes from each slice of ``docs``, cut by its text column."""
    ship_package(docs.sparkSession)
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            yield pa.record_batch(work(part), names=names)
    return docs.mapInArrow(run, schema)
