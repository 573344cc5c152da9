"""Pack tokenised documents into sequences of a fixed length.

Documents longer than a sequence are first cut into full windows. The rest
goes in by best-fit decreasing: the longest piece first, each into the open
sequence that it fills most tightly. Pieces are dealt into groups of bounded
size, which are packed on their own, so no task sees them all.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.llm.bpe import encoder, tokenizer_spec
from harvestkit.llm.words import slices
from harvestkit.session import materialize_table, ship_package

WINDOW = 4096
#: Pieces that are packed together; more leave a little less padding.
GROUP = 50_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class OpenWindows:
    """Open sequences by remaining capacity, in a segment tree over capacities."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, window: int) -> None:
        self.at[room].append(window)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) of the tightest window with room for ``need``, if there is one."""
        node, count = need + self.leaves, self.count
        while not count[node]:
            while node & 1:  # up, until there is something to the right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.at[room].pop()


def best_fit(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; no piece is longer than ``window``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, n = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = opened.take(need)
        if not found:
            found, n = (window, n), n + 1
        room, sequence[i] = found
        offset[i] = window - room
        if room > need:
            opened.add(room - need, found[1])
    return sequence, offset


def cut_documents(docs: DataFrame, spec: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Tokenise whole documents (doc_id, text), end each with ``end_id`` and cut them into pieces.

    A null or empty text is its end token alone. Gives ``PIECES``: where each
    piece begins in its document's ids, its length, and a checksum of its ids
    (as little-endian 32-bit numbers).
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(spec)
    schema = pa.schema([(c.split()[0], pa.int64()) for c in PIECES.split(", ")])
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(shared.value)
        for part in (p for batch in batches for p in slices(batch)):
            ids, begins = enc.encode(part["text"])
            packed, ends, rows = ids.astype("<u4").tobytes(), begins.tolist(), []
            for doc, a, b in zip(part["doc_id"].to_pylist(), ends[:-1], ends[1:]):
                own, total = packed[4 * a:4 * b] + end, b - a + 1
                rows += [(doc, at, min(window, total - at), zlib.crc32(own[4 * at:4 * (at + window)]), total)
                         for at in range(0, total, window)]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)
    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_pieces(pieces: DataFrame, window: int = WINDOW, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, start, length and any other columns).

    ``pieces`` is read twice, so it should be a written table.
    """
    groups = max(1, -(-pieces.count() // group))
    ship_package(pieces.sparkSession)

    def pack(table: pa.Table) -> pa.Table:
        sequence, offset = best_fit(table["length"].to_numpy(), window)
        own = table["_group"][0].as_py() << 32 if len(table) else 0
        return (table.drop_columns("_group").append_column("sequence_id", pa.array(sequence + own))
                .append_column("offset", pa.array(offset)))
    columns = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(pack, f"{columns}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens."""
    return pack_documents(spark, spark.read.parquet(f"{root}/documents.parquet"), root, folder)


def pack_documents(spark: SparkSession, docs: DataFrame, root: str, folder: str | None = None) -> DataFrame:
    """Cut and pack ``docs``; see :func:`cut_documents` and :func:`pack_pieces`."""
    spec = tokenizer_spec("word_bpe_49k.json", folder)
    return pack_pieces(materialize_table(cut_documents(docs, spec, end_id=2), "pieces"))
