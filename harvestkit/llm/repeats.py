"""Remove long passages that an earlier document holds too.

Documents are joined on winnowed anchors: of the short word groups in any
window of the full length, the one with the smallest hash. Equal windows
choose equal anchors, so a window can only repeat where its anchor does. From
each repeated anchor the match is extended over all windows to both sides that
chose it, and every such window goes to the first document that holds it.
Neighbouring repeated windows join up to maximal repeats, which are cut out of
the later documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.llm.words import Words, slices, words_of
from harvestkit.session import materialize_table, ship_package

LENGTH = 50       # words of the shortest repeat
ANCHOR = 8        # words of an anchor


def _over(values: np.ndarray, k: int, choose) -> np.ndarray:
    """``choose`` (np.minimum or np.maximum) over every k neighbouring values."""
    have = 1
    while 2 * have <= k:
        values, have = choose(values[:len(values) - have], values[have:]), 2 * have
    return choose(values[:len(values) - (k - have)], values[k - have:]) if k > have else values


def anchored(words: Words, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each window of ``length`` words inside one text, and the window's anchor."""
    groups, at = words.windows(anchor)
    span = length - anchor + 1
    if len(groups) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = at[span - 1:] - at[:len(at) - span + 1] == span - 1
    return at[:len(inside)][inside], _over(groups, span, np.minimum)[inside]


def _map(df: DataFrame, schema: str, rows) -> DataFrame:
    """Apply ``rows`` (batch to columns) to slices of ``df`` that hold a bounded amount of text."""
    ship_package(df.sparkSession)
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            yield pa.record_batch(rows(part), names=names)
    return df.mapInArrow(run, schema)


def _ids(part: pa.RecordBatch) -> np.ndarray:
    return part["doc_id"].to_numpy(zero_copy_only=False)


def find_repeats(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Passages of ``length`` words or more that also begin in a document with a smaller doc_id.

    ``docs`` has doc_id and text. Gives doc_id and ``windows``: the first word
    (from 0) of every repeated window of ``length`` words. Rows with the same
    doc_id count as one document's texts and don't repeat each other. Rows
    without a doc_id have no place in the order, so they neither repeat others
    nor are repeated.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null")

    def choose(part: pa.RecordBatch) -> list[pa.Array]:
        words = words_of(part["text"])
        at, anchors = anchored(words, length, anchor)
        text = words.text_of[at]
        new = np.ones(len(at), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
        return [pa.array(_ids(part)[text[new]], pa.int64()), pa.array(anchors[new].view(np.int64))]

    # the anchors of all documents are few numbers for each, so they are written once and read twice
    anchors = materialize_table(_map(texts, "doc_id long, anchor long", choose), "anchors")
    shared = (anchors.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select("anchor"))
    seeds = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("seeds"))
    # hashing the seeds spares Spark from sorting the texts
    seeds = seeds.hint("shuffle_hash")

    def extend(part: pa.RecordBatch) -> list[pa.Array]:
        words = words_of(part["text"])
        at, anchors = anchored(words, length, anchor)
        windows, where = words.windows(length)
        text, lists = words.text_of[at], part["seeds"]
        seeds, bounds = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
        cut = np.searchsorted(text, np.arange(len(part) + 1))
        found = np.zeros(len(at), bool)
        for i in range(len(part)):
            found[cut[i]:cut[i + 1]] = np.isin(anchors[cut[i]:cut[i + 1]], seeds[bounds[i]:bounds[i + 1]])
        return [pa.array(_ids(part)[text[found]], pa.int64()), pa.array(windows[found].view(np.int64)),
                pa.array((where - words.first[text])[found].astype(np.int32))]

    windows = materialize_table(_map(texts.join(seeds, "doc_id"), "doc_id long, window long, at int", extend), "windows")
    owners = (windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select("window", "first"))
    return (windows.join(owners, "window").where("first < doc_id")
            .groupBy("doc_id").agg(F.collect_set("at").alias("windows")))


def cut_repeats(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """``docs`` with the words of repeated passages removed.

    Adds ``kept_text`` (the words that stay, joined by one space; null where
    nothing was removed), ``n_words`` and ``n_removed``. A null text has no words.
    """
    marked = docs.join(find_repeats(docs, length, anchor).toDF("_id", "_windows").hint("shuffle_hash"),
                       F.col("doc_id") == F.col("_id"), "left").drop("_id")
    ship_package(docs.sparkSession)

    @F.arrow_udf("struct<n_words: long, n_removed: long, kept_text: string>")
    def cut(texts: pa.Array, windows: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        for part in slices(pa.record_batch([texts, windows], ["text", "windows"])):
            words = words_of(part["text"])
            raw, first = words.data.tobytes(), words.first.tolist()
            for i, repeats in enumerate(part["windows"]):
                n = first[i + 1] - first[i]
                counts.append(n)
                if not repeats.is_valid:
                    removed.append(0)
                    kept.append(None)
                    continue
                edge = np.zeros(n + 1, np.int64)
                at = repeats.values.to_numpy()
                edge[at] += 1
                np.subtract.at(edge, at + length, 1)
                stay = np.flatnonzero(np.cumsum(edge[:-1]) <= 0) + first[i]
                removed.append(n - len(stay))
                kept.append(b" ".join(raw[a:b] for a, b in zip(words.start[stay].tolist(), words.end[stay].tolist())).decode())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                           pa.array(kept, pa.string())], ["n_words", "n_removed", "kept_text"])
    cut = cut.asNondeterministic()  # or Spark cuts texts once for a filter and again for what it lets through
    return marked.withColumn("_cut", cut("text", "_windows")).select(*docs.columns, "_cut.*")


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a digest of the rest."""
    cut = cut_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    space = "[ \\t\\n\\x0B\\f\\r]+"
    whole = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), space, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("kept_text", whole), 256).alias("kept_sha256"))


def drop_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without their repeated passages; those with nothing left are dropped.

    Texts without repeats stay as they are; n_chars follows the text, all other columns stay.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    cut = cut_repeats(docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_row")))
    text = F.coalesce("kept_text", "text")
    new = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return cut.where("n_removed = 0 or n_removed < n_words").select(
        *[new.get(c, F.col("_row").getField(c)).alias(c) for c in docs.columns])
