"""Count hashed keys over a whole corpus and bring the totals back to the documents.

Documents are dealt into blocks. Each block counts its own keys first and
sends every distinct one once, packed with others of the same range of
hashes. The ranges add up the totals and answer with plain counts, in the
order in which the keys came. So the commonest key costs one number a block,
and no row is made for a single key.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestkit.llm.words import number_distinct
from harvestkit.session import materialize_table, ship_package

#: Bytes of text (or of stored keys) in a block, about; bounds a task's memory. A longer text is a block's only large one.
BLOCK = 4 << 20
#: What a document weighs besides its text, so that very many short ones don't share a block.
LEAST = 256

Counted = list[tuple[np.ndarray, np.ndarray]]  # for each kind of key: sorted distinct keys and their counts


def in_blocks(docs: DataFrame, column: str = "text", size: int = BLOCK) -> tuple[DataFrame, int]:
    """Deal documents (doc_id, ``column`` and others) into blocks of about ``size`` bytes.

    Returns them with ``_block``, and the number of blocks. Documents without
    a doc_id, or with the same one, are spread like all others.
    """
    weight = docs.agg(F.sum(F.coalesce(F.octet_length(column), F.lit(0)) + LEAST)).first()[0] or 0
    blocks = max(1, -(-weight // size))
    return docs.withColumn("_block", F.pmod(F.xxhash64("doc_id", column), F.lit(blocks)).cast("int")), blocks


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, all first bytes before all second ones, which compresses well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def corpus_counts(docs: DataFrame, blocks: int, count: Callable[[pa.Table], Counted]) -> DataFrame:
    """Total counts of the keys that ``count`` finds in each block of ``docs``.

    The result is a written table with a row for each block, kind of key and
    range of hashes: ``total`` holds the counts of the block's own keys in
    sorted order (see :func:`totals_of`); ``distinct`` and ``occurrences`` add
    up over all rows to the number of different keys counted and their total.
    """
    ship_package(docs.sparkSession)
    bits = (blocks // 4).bit_length()  # ranges grow in number with the blocks, so each stays as large
    borders = (np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else np.zeros(1, np.uint64)

    def send(table: pa.Table) -> pa.Table:
        rows = []
        for kind, (keys, counts) in enumerate(count(table)):
            cut = np.append(np.searchsorted(keys, borders), len(keys)).tolist()
            rows += [(kind, part, table["_block"][0].as_py(), _pack(keys[a:b]), counts[a:b].astype("<u4").tobytes())
                     for part, (a, b) in enumerate(zip(cut[:-1], cut[1:])) if b > a]
        names = ["kind", "part", "block", "keys", "counts"]
        types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)], names)

    def add_up(table: pa.Table) -> pa.Table:
        keys = [_unpack(k) for k in table["keys"].to_pylist()]
        _, which = number_distinct(np.concatenate(keys))
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), "<u4")
        total = np.bincount(which, counts).astype(np.int64)
        ends = np.cumsum([len(k) for k in keys]).tolist()
        answers = [total[which[a:b]].astype("<i8").tobytes() for a, b in zip([0, *ends], ends)]
        rest = [0] * (len(keys) - 1)
        return (table.select(["kind", "part", "block"]).append_column("total", pa.array(answers, pa.binary()))
                .append_column("distinct", pa.array([int((total > 0).sum()), *rest]))
                .append_column("occurrences", pa.array([int(total.sum()), *rest])))
    sent = docs.groupBy("_block").applyInArrow(send, "kind int, part int, block int, keys binary, counts binary")
    return materialize_table(sent.groupBy("kind", "part").applyInArrow(
        add_up, "kind int, part int, block int, total binary, distinct long, occurrences long"), "counts")


def totals_of(answers: pa.Table, kind: int) -> np.ndarray:
    """Totals of one block's keys of a kind, in sorted order of the keys."""
    rows = sorted((r["part"], r["total"]) for r in answers.to_pylist() if r["kind"] == kind)
    return np.frombuffer(b"".join(total for _, total in rows), "<i8")


def with_counts(docs: DataFrame, counts: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``work`` (documents, answers) on each block of ``docs`` with its rows of ``counts``."""
    return docs.groupBy("_block").cogroup(counts.groupBy("block")).applyInArrow(work, schema)
