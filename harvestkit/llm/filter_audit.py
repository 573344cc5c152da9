"""How quality filters overlap: what each one removes, depending on the order in which they are applied.

Four filters look at a document alone, the fifth removes texts that a smaller
doc_id holds too. Only texts that may occur twice are shuffled for that: each
part of the corpus notes its texts in a counting Bloom filter, the filters are
added up, and a text with a place that was hit once only is certainly unique.
Documents then shrink to counts for each set of filters that they fail, and
those few numbers answer every order of the filters.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.llm.slicing import map_slices
from harvestkit.llm.words import distinct_per_text, words_of
from harvestkit.session import materialize_table, ship_package

FILTERS = "ABCDE"                       # too short, too repetitive, shouting, symbols, copies; bit i of a mask is filter i
MIN_WORDS, DISTINCT_PERCENT, CAPITAL_PERCENT, SYMBOLS = 50, 65, 5, b"#$%&*|"
COPY = 1 << FILTERS.index("E")

SLOTS = 1 << 16                         # counters in a segment of the Bloom filter
DOCS_A_SEGMENT = SLOTS // 16
MOST_SEGMENTS = 4096                    # 8 KB each; beyond 17 million documents more texts than need be are compared in full
FLUSH = 1 << 20                         # texts that a task notes before it sends its counters


def failed_alone(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text, source): ``part``, the ``mask`` of filters failed on its own, and hashes of its whole text.

    ``part`` is the source, or an empty text for none. A null text counts as empty.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> list[pa.Array]:
        words = words_of(batch["text"])
        data, offsets, n = words.data, words.offsets, words.counts
        per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
        _, distinct = distinct_per_text(words.hash, words.text_of, len(n))
        fails = [n < MIN_WORDS, 100 * distinct < DISTINCT_PERCENT * n,
                 100 * per_text(data - np.uint8(65) < 26) > CAPITAL_PERCENT * per_text((data & 0xC0) != 0x80),
                 per_text(np.isin(data, list(SYMBOLS))) > 0]
        raw, at = data.tobytes(), offsets.tolist()
        digests = [hashlib.sha256(raw[a:b]).digest() for a, b in zip(at[:-1], at[1:])]
        keys = np.frombuffer(b"".join(digests), "<i8")[::4]
        return [batch["doc_id"], batch["part"], pa.array(sum(f.astype(np.int32) << i for i, f in enumerate(fails)), pa.int32()),
                pa.array(keys, pa.int64()), pa.array(digests, pa.binary())]
    return map_slices(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text"),
                      f"doc_id {kind}, part string, mask int, key long, digest binary", work)


def _segment(segments: int):
    return F.pmod(F.shiftrightunsigned("key", 32), F.lit(segments)).cast("int")


def repeated_slots(keys: DataFrame, segments: int) -> DataFrame:
    """The counting Bloom filter of all ``keys``, as a bit for each counter of a ``segment`` that was hit more than once.

    Each key counts in two places of one segment. The result has at most
    ``MOST_SEGMENTS`` rows of 8 KB, whatever the number of keys.
    """
    ship_package(keys.sparkSession)

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append((batch["segment"].to_numpy().astype(np.int64) << 32) | (batch["key"].to_numpy() & 0xFFFFFFFF))
            n += len(batch)
            if n >= FLUSH:
                yield send(np.concatenate(held))
                held, n = [], 0
        if n:
            yield send(np.concatenate(held))

    def send(keys: np.ndarray) -> pa.RecordBatch:
        segment, one, two = keys >> 32 << 16, keys & 0xFFFF, keys >> 16 & 0xFFFF
        places, hits = np.unique(np.concatenate([segment | one, (segment | two)[one != two]]), return_counts=True)
        places = np.repeat(places, np.minimum(hits, 2))  # nobody asks for more than "twice"
        names, first = np.unique(places >> 16, return_index=True)
        slots = np.split((places & 0xFFFF).astype("<u2"), first[1:])
        return pa.record_batch([pa.array(names, pa.int32()), pa.array([s.tobytes() for s in slots], pa.binary())], ["segment", "slots"])

    def merge(table: pa.Table) -> pa.Table:
        hits = np.bincount(np.frombuffer(b"".join(table["slots"].to_pylist()), "<u2"), minlength=SLOTS)
        bits = np.packbits(hits > 1, bitorder="little").view("<i8")
        return pa.table({"segment": table["segment"][:1], "repeated": pa.array([bits], pa.list_(pa.int64()))})
    noted = keys.select(_segment(segments).alias("segment"), "key").mapInArrow(note, "segment int, slots binary")
    return noted.groupBy("segment").applyInArrow(merge, "segment int, repeated array<long>")


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Number of documents per ``part`` and ``mask`` of failed filters: ``n``, and of them ``good`` and ``toxic`` ones.

    A document is a copy if a smaller doc_id has the same text; rows with the
    same doc_id are no copies of each other, and those without one never are.
    Of repeated labels, one that says 1 counts.
    """
    alone = materialize_table(failed_alone(docs), "masks")
    segments = min(MOST_SEGMENTS, 1 + alone.count() // DOCS_A_SEGMENT)
    sketch = F.broadcast(repeated_slots(alone, segments))
    hit = lambda slot: f"(shiftright(repeated[int(shiftright({slot}, 6))], int({slot} & 63)) & 1) = 1"
    maybe = F.expr(f"doc_id is not null and {hit('(key & 65535)')} and {hit('(shiftright(key, 16) & 65535)')}")
    marked = alone.withColumn("segment", _segment(segments)).join(sketch, "segment").select(
        "doc_id", "part", "mask", F.when(maybe, F.col("digest")).alias("digest"))
    told = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")])
    kinds = ["part", "mask", "good", "toxic"]
    rows = materialize_table(marked.join(told, "doc_id", "left").select(
        "doc_id", "part", "mask", F.coalesce("quality", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"), "digest"), "marked")

    # possible copies meet by text and doc_id first, so that one text with very many copies is spread
    alike = (rows.where("digest is not null").groupBy("digest", "doc_id", *kinds).agg(F.count("*").alias("n"))
             .groupBy("digest", *kinds).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("least")))
    alike = materialize_table(alike, "alike")
    firsts = alike.groupBy("digest").agg(F.min("least.doc_id").alias("first"))
    original = F.expr("if(least.doc_id = first, least.n, 0)")
    split = alike.join(firsts, "digest").select("part", "good", "toxic", F.explode(F.array(
        F.struct("mask", original.alias("n")), F.struct(F.col("mask").bitwiseOR(COPY).alias("mask"), (F.col("n") - original).alias("n")))).alias("m"))
    single = rows.where("digest is null").groupBy(*kinds).agg(F.count("*").alias("n"))
    return single.unionByName(split.select("part", "good", "toxic", "m.mask", "m.n")).groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def filter_orders(counts: DataFrame) -> DataFrame:
    """What every filter does at each step of every order, per part, from ``counts`` as :func:`mask_counts` gives them."""
    steps = [{"filter_order": "".join(order), "step": i + 1, "own": 1 << FILTERS.index(f),
              "before": sum(1 << FILTERS.index(x) for x in order[:i])}
             for order in permutations(FILTERS) for i, f in enumerate(order)]
    each = F.explode(F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,before:int>>"))
    masks = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))  # 32 at most

    def total(which: str, what: str = "m.n"):
        return F.expr(f"aggregate(filter(masks, m -> {which}), 0L, (sum, m) -> sum + {what})")
    fails, gone = "m.mask & s.own <> 0", "m.mask & s.before <> 0"
    removed = f"{fails} and not {gone}"
    # a document that fails k filters is removed by each of them in 120 / k orders
    return masks.select("part", "masks", each.alias("s")).select(
        "part", "s.filter_order", "s.step", total("m.mask & (s.own | s.before) = 0").alias("kept"), total(removed).alias("removed"),
        total(f"{fails} and {gone}").alias("redundant"), total("m.mask = s.own").alias("unique_fails"),
        total(removed, "m.good").alias("good_lost"), total(removed, "m.toxic").alias("toxic_lost"),
        total(fails, "m.n * (120 div bit_count(m.mask))").alias("shapley"))


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """The interaction of all filters over the documents table, per source."""
    return filter_orders(mask_counts(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")))
