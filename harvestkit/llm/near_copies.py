"""Find near copies: documents whose sets of word shingles overlap by three quarters or more.

Exact for all documents, in steps that each leave fewer of them:

1. Equal sets are one class; one document stands for it.
2. A partner holds at least 75 % of a document's shingles. Documents of which
   too few shingles occur elsewhere have none. A part of the shingles rules most
   of them out, all shingles of the others rule out the rest.
3. Any partner shares one of a document's rarest shingles, so those bring
   candidates together. Each is first compared with leaders of its shingle,
   which already joins large sets of copies. One leader is the most typical
   document: the one with the fewest words of its own is closest to all others.
4. What has joined is cut into groups, and each group keeps the union of its
   members' shingles. A document is compared with the members of another group
   only if their sizes and its overlap with that union allow a link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.llm.components import components
from harvestkit.llm.counting import Counted, corpus_counts, in_blocks, totals_of, with_counts
from harvestkit.llm.words import distinct_per_text, mix, number_distinct, words_of
from harvestkit.session import materialize_table, ship_package

SHINGLE = 5          # words
PERCENT = 75         # least intersection, of the union
LEADERS = 8          # documents that the others of a large set of copies are first compared with
GROUP = 64           # documents whose shingles are joined to one union


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, one text after the other, and their numbers.

    A text with fewer than five words has its whole word sequence as its only
    shingle, one without words has none.
    """
    words = words_of(texts, lower=True)
    keys, at = words.windows(SHINGLE)
    text = words.text_of[at]
    for k in range(1, SHINGLE):
        few = np.flatnonzero(words.counts == k)
        if len(few):
            h, where = words.windows(k)
            whole = h[np.searchsorted(where, words.first[few])]
            keys, text = np.concatenate([keys, mix(whole, np.uint64(k))]), np.concatenate([text, few])
    order = np.argsort(text, kind="stable")
    return distinct_per_text(keys[order], text[order], len(words.counts))


def _counted(keys: np.ndarray) -> np.ndarray:
    """Three eighths of all shingles, by hash, are counted: enough to rule documents out."""
    return (keys & np.uint64(7)) < 3


def _needed(n: np.ndarray) -> np.ndarray:
    """Shingles that a partner of a set of ``n`` shares with it at least."""
    return -(-PERCENT * n // 100)


def _count(table: pa.Table) -> Counted:
    keys, _ = shingle_sets(table["text"].combine_chunks())
    keys = keys[_counted(keys)]
    first, kind = number_distinct(keys)
    return [(keys[first], np.bincount(kind, minlength=len(first)))]


def _possible(sizes: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Whether each set may have a partner, given which of all shingles no other set holds."""
    before, ends = np.concatenate([[0], np.cumsum(alone)]), np.cumsum(sizes)
    return (before[ends] - before[ends - sizes] <= sizes - _needed(sizes)) & (sizes > 0)


def _sets(table: pa.Table, answers: pa.Table) -> pa.Table:
    """Size and hash of each document's set of shingles, and the set itself if near copies are possible."""
    keys, sizes = shingle_sets(table["text"].combine_chunks()) if len(table) else (np.zeros(0, np.uint64), np.zeros(0, int))
    ends, counted = np.cumsum(sizes), _counted(keys)
    alone = np.zeros(len(keys), bool)
    alone[counted] = (totals_of(answers, 0) == 1)[number_distinct(keys[counted])[1]]
    whole = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys, np.uint64(1)), dtype=np.uint64)])
    stored = [keys[end - n:end].tobytes() if possible else None
              for n, end, possible in zip(sizes.tolist(), ends.tolist(), _possible(sizes, alone).tolist())]
    return pa.table({"doc_id": table["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
                     "set_hash": (whole[ends] - whole[ends - sizes]).view(np.int64), "shingles": pa.array(stored, pa.binary())})


def _stored(table: pa.Table) -> np.ndarray:
    """Stored sets one after the other."""
    return np.frombuffer(b"".join(table["shingles"].to_pylist()), np.uint64)


def _count_stored(table: pa.Table) -> Counted:
    keys = _stored(table)
    first, kind = number_distinct(keys)
    return [(keys[first], np.bincount(kind, minlength=len(first)))]


def _rarest(table: pa.Table, answers: pa.Table) -> pa.Table:
    """Sets that still may have partners, each with its rarest shingles that others hold too.

    A partner misses at most ``spare`` shingles, so it has one of the
    ``spare + 1`` rarest. ``largest`` is the size up to which a set can be a
    partner, as only the shingles that others hold can be common ones;
    ``typical`` is how many sets hold a shingle of this one on average.
    """
    keys, sizes = _stored(table), table["n_shingles"].to_numpy()
    holders = totals_of(answers, 0)[number_distinct(keys)[1]]
    ends, spare, possible = np.cumsum(sizes), sizes - _needed(sizes), _possible(sizes, holders == 1)
    rare = []
    for i in np.flatnonzero(possible).tolist():
        own = slice(ends[i] - sizes[i], ends[i])
        order = np.lexsort((keys[own], holders[own]))[:spare[i] + 1]
        rare.append(keys[own][order][holders[own][order] > 1].view(np.int64))
    shared, held = (np.diff(np.append(0, np.cumsum(x)[ends - 1])) if len(x) else ends for x in (holders > 1, holders))
    table = (table.select(["doc_id", "n_shingles", "shingles"])
             .append_column("largest", pa.array((100 + PERCENT) * shared // PERCENT - sizes, pa.int64()))
             .append_column("typical", pa.array(held / np.maximum(sizes, 1), pa.float64())))
    return table.filter(pa.array(possible)).append_column("rare", pa.array(rare, pa.list_(pa.int64())))


def _overlaps(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Common shingles of the stored sets in each row."""
    read = lambda x: np.frombuffer(x.as_buffer(), np.uint64)
    return np.array([np.intersect1d(read(x), read(y), assume_unique=True).size for x, y in zip(a, b)], np.int64)


def _linked(pairs: DataFrame) -> DataFrame:
    """The rows of ``pairs`` whose two sets (a_set of a_size, b_set of b_size) are near copies."""
    @F.arrow_udf("long")
    def common(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(_overlaps(a, b))
    both = pairs.withColumn("common", common("a_set", "b_set"))
    return both.where(100 * F.col("common") >= PERCENT * (F.col("a_size") + F.col("b_size") - F.col("common")))


def _side(sets: DataFrame, name: str) -> DataFrame:
    return sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"), F.col("n_shingles").alias(f"{name}_size"))


def _across(sets: DataFrame, rare: DataFrame, joined: DataFrame) -> DataFrame:
    """Links between documents that ``joined`` (node, component) doesn't hold together yet."""
    placed = sets.select("doc_id", "n_shingles", "largest").join(joined, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", "largest", F.coalesce("component", "doc_id").alias("component"))
    many = placed.groupBy("component").agg(F.ceil(F.count("*") / GROUP).alias("groups"))
    placed = materialize_table(placed.join(many, "component").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.col("groups"))).drop("groups"), "placed")

    # rare shingles that documents of different components hold, and those of their holders whose sizes fit any other's
    held = rare.select("doc_id", "shingle").join(placed, "doc_id")
    mixed = held.groupBy("shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.min("n_shingles").alias("smallest"), F.max("largest").alias("widest")).where("low < high")
    held = materialize_table(held.join(mixed, "shingle").where("smallest <= largest and n_shingles <= widest").select(
        "shingle", "doc_id", "component", "n_shingles", "largest"), "held")

    def sizes(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.withColumnRenamed("component", "other").withColumnRenamed("part", "other_part").groupBy(*keys).agg(
            F.min("n_shingles").alias("from_size"), F.max("largest").alias("to_size"))
    fits = "from_size <= largest and n_shingles <= to_size"
    # whole components first, and only then their groups
    asked = (held.join(sizes(held, "shingle", "other"), "shingle").where(f"component > other and {fits}")
             .select("doc_id", "n_shingles", "largest", "other").distinct())
    asked = asked.join(sizes(placed, "other", "other_part"), "other").where(fits).select("doc_id", "other", "other_part")
    asked = materialize_table(asked, "asked")

    members = placed.join(asked.select(F.col("other").alias("component"), F.col("other_part").alias("part")).distinct(),
                          ["component", "part"]).join(sets.select("doc_id", "shingles"), "doc_id")

    def unite(table: pa.Table) -> pa.Table:
        union = np.unique(np.frombuffer(b"".join(table["shingles"].to_pylist()), np.uint64))
        return pa.table({"other": table["component"][:1], "other_part": table["part"][:1], "union": pa.array([union.tobytes()], pa.binary()),
                         "least": pa.array([min(table["n_shingles"].to_pylist())], pa.int64())})
    unions = members.groupBy("component", "part").applyInArrow(unite, "other long, other_part long, union binary, least long")

    @F.arrow_udf("long")
    def common(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(_overlaps(a, b))
    # no member has more in common with the document than their union, or fewer shingles than the smallest member
    opened = (asked.join(_side(sets, "a"), F.col("doc_id") == F.col("a")).join(unions, ["other", "other_part"])
              .where((100 + PERCENT) * common("a_set", "union") >= PERCENT * (F.col("a_size") + F.col("least")))
              .select("a", "other", "other_part"))
    pairs = (opened.join(placed, (F.col("other") == F.col("component")) & (F.col("other_part") == F.col("part")))
             .select("a", F.col("doc_id").alias("b"))
             .join(_side(sets, "a"), "a").join(_side(sets, "b"), "b"))
    return _linked(pairs).select("a", "b")


def near_copies(docs: DataFrame) -> DataFrame:
    """Class of each document among its near copies.

    ``docs`` has doc_id and text; the result has ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id that can be reached over links
    (itself, if there are none). Texts without words, null ones too, have no links.
    """
    ship_package(docs.sparkSession)
    blocks, n_blocks = in_blocks(docs.select("doc_id", "text"))
    counts = corpus_counts(blocks, n_blocks, _count)
    every = materialize_table(with_counts(
        blocks, counts, _sets, "doc_id long, n_shingles long, set_hash long, shingles binary"), "sets")

    full = every.where("n_shingles > 0")
    classes = full.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("speaker"))
    speakers = classes.select(F.col("speaker").alias("doc_id"))
    likely = full.where("shingles is not null").join(speakers, "doc_id").dropDuplicates(["doc_id"])
    blocks, n_blocks = in_blocks(materialize_table(likely, "speakers"), "shingles")
    counts = corpus_counts(blocks, n_blocks, _count_stored)
    sets = materialize_table(with_counts(
        blocks, counts, _rarest, "doc_id long, n_shingles long, shingles binary, largest long, typical double, rare array<long>"), "speakers")
    rare = sets.select("doc_id", "typical", F.explode("rare").alias("shingle"))

    leaders = rare.groupBy("shingle").agg(F.array(
        F.max_by("doc_id", F.struct("typical", "doc_id")),
        F.min_by("doc_id", F.xxhash64("doc_id", F.pmod(F.xxhash64("shingle"), F.lit(LEADERS))))).alias("leaders"))
    pairs = (rare.join(leaders, "shingle").select(F.col("doc_id").alias("a"), F.explode("leaders").alias("b"))
             .where("a <> b").distinct())
    links = materialize_table(_linked(pairs.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b")).select("a", "b"), "near")
    more = materialize_table(_across(sets, rare, components(links)), "near")
    joined = components(links.union(more))

    named = classes.join(joined, F.col("speaker") == F.col("node"), "left").select(
        "set_hash", "n_shingles", F.coalesce("component", "speaker").alias("found"))
    return every.select("doc_id", "n_shingles", "set_hash").join(named, ["set_hash", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy class of every document."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-copy class, that with the smallest doc_id, with its columns unchanged.

    Rows with the same doc_id are one document and stay or go together. Rows
    without a doc_id can't be told apart, so they all stay.
    """
    named = docs.where("doc_id is not null")
    first = near_copies(named).where("doc_id = component_id").select("doc_id").distinct()
    return named.join(first, "doc_id", "left_semi").select(*docs.columns).union(docs.where("doc_id is null"))
