"""Line-first quality rules for documents.

Each line is judged on its own: is it punctuated like prose, does it look like a
navigation bar, is it mostly common boilerplate or a repeat of an earlier line?
Failing lines are removed, and a document that loses too much of its text
that way is rejected. Documents that are too short or repeat themselves
too much are rejected whatever their lines look like.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.llm.words import Words, hash_ranges, mix, slices, words_of
from harvestkit.session import ship_package

SYMBOLS = b"#*$%&|<>"
SEPARATORS = b"|>/"
#: Last characters of words before a pause or an end in prose. A line without any is a heading, a menu or a list.
PROSE_ENDS = ".!?:;,\"')]…”’»。！？"
BOILERPLATE = (b"all rights reserved", b"terms of use", b"terms of service", b"privacy policy", b"cookie policy",
               b"uses cookies", b"enable javascript", b"sign up for our newsletter", b"lorem ipsum",
               b"click here", b"back to top", b"skip to content")


@dataclass(frozen=True)
class QualityRules:
    """Limits of the line rules and of the document rules."""

    min_words: int = 20                # shorter documents are rejected
    max_repeat_percent: int = 30       # share of words in repeated 8-word windows
    navigation_percent: int = 30       # separators per 100 words of a line
    symbol_percent: int = 30           # symbols per 100 words of a line
    boilerplate_percent: int = 20      # share of a line's words in boilerplate phrases; one mention in an article is less
    max_lost_percent: int = 50         # share of a document's word characters in failing lines


def _ends_prose(data: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether the last whole character before each ``end`` is one of ``PROSE_ENDS``."""
    last = data[end - 1]
    found, wide = np.isin(last, [ord(c) for c in PROSE_ENDS if c.isascii()]), np.flatnonzero(last >= 0x80)
    for mark in (c.encode() for c in PROSE_ENDS if not c.isascii()):
        at = wide[last[wide] == mark[-1]]
        for back, byte in enumerate(mark[-2::-1], 2):
            at = at[data[end[at] - back] == byte]
        found[at] = True
    return found


def _sums(before: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return before[end] - before[start]


def _running(flags: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them are not the first of their kind."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    later[order[1:][same]] = True
    return again, later


def _repeat_words(words: Words, k: int) -> np.ndarray:
    """Per text, words covered by k-word windows that occur twice or more in it."""
    h, at = words.windows(k)
    again, _ = _repeated(mix(h, words.text_of[at].astype(np.uint64)))
    edge = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(edge, at[again], 1)
    np.add.at(edge, at[again] + k, -1)
    return np.diff(_running(np.cumsum(edge[:-1]) > 0)[words.first])


def _without(raw: bytes, offsets: list[int], text: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[bytes | None]:
    """Each text without its lines from ``start`` to ``end`` (and their newlines); None for texts that lose nothing."""
    cleaned = [None] * (len(offsets) - 1)
    for i in np.unique(text).tolist():
        at, kept = offsets[i], []
        for a, b in zip(start[text == i].tolist(), end[text == i].tolist()):
            kept.append(raw[at:a])
            at = min(b + 1, offsets[i + 1])
        cleaned[i] = b"".join(kept) + raw[at:offsets[i + 1]]
    return cleaned


def judge(texts: pa.Array, rules: QualityRules) -> dict[str, np.ndarray]:
    """Counts and verdicts of each text, and its ``cleaned`` text if it has failing lines."""
    words = words_of(texts)
    data, offsets, n_texts = words.data, words.offsets, len(words.counts)
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, words.start, 1)
    np.add.at(inside, words.end, -1)
    letters = _running((np.cumsum(inside[:-1]) > 0) & ((data & 0xC0) != 0x80))
    symbols = np.zeros(len(data), bool)
    for s in SYMBOLS:
        symbols |= data == s
    separators = np.zeros(len(data), bool)
    for s in SEPARATORS:
        separators |= data == s
    symbols, separators = _running(symbols), _running(separators)

    # lines that hold a word
    cuts = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    start, end = cuts[:-1], cuts[1:]
    first, last = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    full = last > first
    start, end, first, last = start[full], end[full], first[full], last[full]
    end = end - (data[end - 1] == 10)
    text = np.searchsorted(offsets, start, "right") - 1
    _, later = _repeated(mix(hash_ranges(data, start, end), text.astype(np.uint64)))

    n = last - first
    stops = _running(_ends_prose(data, words.end))
    fails = (_sums(stops, first, last) == 0) | later
    fails |= 100 * _sums(separators, start, end) > rules.navigation_percent * n
    fails |= 100 * _sums(symbols, start, end) > rules.symbol_percent * n
    lowered, common = data.tobytes().lower(), np.zeros(len(words.start), bool)
    for phrase in BOILERPLATE:
        at = lowered.find(phrase)
        while at >= 0:
            if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + len(phrase) - 1, "right"):  # in one text
                common[np.searchsorted(words.end, at, "right"):np.searchsorted(words.start, at + len(phrase))] = True
            at = lowered.find(phrase, at + 1)
    fails |= 100 * _sums(_running(common), first, last) > rules.boilerplate_percent * n
    lost = np.bincount(text, _sums(letters, start, end) * fails, n_texts).astype(np.int64)

    cleaned = np.array(_without(data.tobytes(), offsets.tolist(), text[fails], start[fails], end[fails]) + [None], object)[:-1]

    n_words, chars = words.counts, _sums(letters, offsets[:-1], offsets[1:])
    repeats = _repeat_words(words, 8)
    failed = (n_words < rules.min_words) | (100 * repeats > rules.max_repeat_percent * n_words)
    return {"n_words": n_words, "word_chars": chars, "n_symbols": _sums(symbols, offsets[:-1], offsets[1:]),
            "n_dup_lines": np.bincount(text, later, n_texts).astype(np.int64), "n_repeat_words": repeats,
            "lost_chars": lost, "base_failed": failed,
            "kept": ~failed & (100 * lost <= rules.max_lost_percent * chars), "cleaned": cleaned}


def quality_with(spark: SparkSession, rules: QualityRules = QualityRules()) -> Callable[[Column], Column]:
    """A column function from text to a struct of counts, the verdict ``kept`` and the text without its failing lines.

    ``cleaned`` is null where no line fails. The counts are those of the whole
    text. A null text counts as empty, which is too short to keep. Words are counted
    over the whole text, whatever its length.
    """
    ship_package(spark)
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, lost_chars long"

    @F.arrow_udf(f"struct<{counts.replace(' long', ': long')}, base_failed: boolean, kept: boolean, cleaned: string>")
    def quality(texts: pa.Array) -> pa.Array:
        parts = [judge(p["text"], rules) for p in slices(pa.record_batch([texts], ["text"]))]
        parts = parts or [judge(texts, rules)]
        columns = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}
        return pa.StructArray.from_arrays([pa.array(c, pa.binary()).cast(pa.string()) if k == "cleaned" else pa.array(c)
                                           for k, c in columns.items()], list(columns))
    return quality.asNondeterministic()  # or Spark judges texts once for a filter and again for what it lets through


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document, with a digest of what its failing lines leave."""
    quality = quality_with(spark)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    left = F.sha2(F.coalesce("q.cleaned", "text", F.lit("")), 256).alias("cleaned_sha256")
    return docs.select("doc_id", "text", quality(F.col("text")).alias("q")).select("doc_id", "q.*", left).drop("cleaned")


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that pass the quality rules, without the lines that fail them; other columns stay, n_chars follows the text."""
    verdict = quality_with(spark)(F.col("text"))
    kept = docs.select("*", verdict.alias("_quality")).where("_quality.kept").withColumn("text", F.coalesce("_quality.cleaned", "text"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*docs.columns)
