"""Pack whole documents into as few sequences as possible, in rounds over residual sequences.

Every round deals items into groups of bounded size and packs each group by
best fit. Sequences that are nearly full are done. The others, with all they
hold, are the items of the next round, in fewer groups, until one group is
left or a round brings nothing more. So no task sees all documents, and the
half-empty sequences of different groups still get together.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.llm.bpe import encoder, tokenizer_spec
from harvestkit.llm.packing import best_fit
from harvestkit.llm.slicing import map_slices
from harvestkit.session import materialize_table, ship_package

WINDOW = 2048
GROUP = 50_000        # items packed together
SPARE_PERCENT = 1     # a sequence with no more room than this is nearly full
LEAST_GAIN = 1e-4     # share of its sequences that a round must save for another one to follow
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long, filled long"


def whole_pieces(docs: DataFrame, spec: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Tokenise documents (doc_id, text) and end each with ``end_id``; only those longer than ``window`` are cut.

    The first piece of a cut document holds what is left over by the full ones
    after it. A null or empty text is its end token alone. ``ids_crc32`` is the
    checksum of a piece's ids as little-endian 32-bit numbers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    end = np.array([end_id], "<u4").tobytes()

    def cut(part: pa.RecordBatch) -> list[pa.Array]:
        ids, begins = encoder(shared.value).encode(part["text"])
        packed, bounds, rows = ids.astype("<u4").tobytes(), begins.tolist(), []
        for doc, a, b in zip(part["doc_id"].to_pylist(), bounds[:-1], bounds[1:]):
            own, total = packed[4 * a:4 * b] + end, b - a + 1
            edges = [0, *range(total % window or window, total, window), total]
            rows += [(doc, i, x, y - x, zlib.crc32(own[4 * x:4 * y])) for i, (x, y) in enumerate(zip(edges[:-1], edges[1:]))]
        return [pa.array(c, pa.int32() if i == 1 else pa.int64()) for i, c in enumerate(zip(*rows))]
    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), PIECES, cut)


def _pack(table: pa.Table, window: int) -> pa.Table:
    """Put the items of a group together; an item is all rows of one sequence, and a new sequence is named after its first item."""
    names, first, item = np.unique(table["sequence_id"].to_numpy(), return_index=True, return_inverse=True)
    sizes = table["filled"].to_numpy()[first]
    sequence, offset = best_fit(sizes, window)
    leader = np.zeros(len(names), np.int64)
    leader[sequence[offset == 0]] = names[offset == 0]
    filled = np.bincount(sequence, sizes).astype(np.int64)
    new = {"sequence_id": leader[sequence][item], "offset": offset[item] + table["offset"].to_numpy(), "filled": filled[sequence][item]}
    for name, values in new.items():
        table = table.set_column(table.column_names.index(name), name, pa.array(values, pa.int64()))
    return table


def pack_in_rounds(pieces: DataFrame, window: int = WINDOW, group: int = GROUP) -> DataFrame:
    """Place pieces (columns ``PIECES``, none longer than ``window``) in sequences; adds ``sequence_id`` and ``offset``."""
    ship_package(pieces.sparkSession)
    placed = materialize_table(pieces.select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        F.col("length").alias("filled")), "pieces")
    full = F.col("filled") >= window - window * SPARE_PERCENT // 100
    done, rounds = [], 0
    while True:
        done.append(placed.where(full))
        left = placed.where(~full)
        items = left.where("offset = 0").count()
        if not items:
            break
        groups = -(-items // group)
        dealt = left.withColumn("_group", F.pmod(F.xxhash64("sequence_id", F.lit(rounds)), F.lit(groups)))
        placed = materialize_table(dealt.groupBy("_group").applyInArrow(
            lambda table: _pack(table.drop_columns("_group"), window), PACKED), "packed")
        rounds += 1
        if groups == 1 or items - placed.where("offset = 0").count() < LEAST_GAIN * items:
            done.append(placed)
            break
    return reduce(DataFrame.unionByName, done).drop("filled")


def packed_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return pack_in_rounds(whole_pieces(docs, tokenizer_spec("byte_bpe_50k.json", folder), end_id=0))
