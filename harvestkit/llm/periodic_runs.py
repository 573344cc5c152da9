"""Find passages that repeat themselves over and over, such as looping model output or broken page templates.

A run is a stretch of words with a smallest period q (words q apart are equal)
that holds at least four periods and six words and can't be extended. Periods
below ``SHORT`` are found by comparing the words with those q places on. For
longer ones there is a scale for each doubling: of the word groups in every
window, the one with the smallest hash is kept. Within a run the window's
minimum comes back exactly one period later, because a group as long as the
period can't occur twice in less. So two equal minima that follow each other
at a distance of the scale are a seed, which is extended both ways.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestkit.llm.slicing import map_slices
from harvestkit.llm.words import Words, mix, words_of

SHORT = 8         # periods below this are looked for directly
SPREAD = 8        # word groups in a window
PERIODS = 4       # a run holds at least so many
WORDS = 6         # and at least so many words


def _extreme(values: np.ndarray, choose) -> np.ndarray:
    """``choose`` (np.minimum or np.maximum) over every ``SPREAD`` neighbours, a power of two."""
    step = 1
    while step < SPREAD:
        values = choose(values[:-step], values[step:])
        step *= 2
    return values


def _minimizers(groups: np.ndarray) -> np.ndarray:
    """Places of groups that have the smallest hash of a window around them."""
    edge = np.zeros(SPREAD - 1, np.uint64)
    return np.flatnonzero(_extreme(np.concatenate([edge, _extreme(groups, np.minimum), edge]), np.maximum) == groups)


def _equal_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many values ``a`` and ``b`` have in common from their beginnings on."""
    at, size, n = 0, 64, min(len(a), len(b))
    while at < n:
        upto = min(n, at + size)
        same = a[at:upto] == b[at:upto]
        if not same.all():
            return at + int(same.argmin())
        at, size = upto, 2 * size
    return n


def _chains(words: np.ndarray, size_at: np.ndarray):
    """Per scale, stretches of words that equal those q places on: arrays of begin, end and q."""
    scale, groups, place = 1, words, np.arange(len(words))
    while True:
        groups = mix(groups[:-scale], groups[scale:]) if len(groups) > scale else groups[:0]
        place, scale = place[:len(groups)], 2 * scale      # groups are now ``scale`` words long
        if scale < 2 * SHORT:
            continue
        longer = size_at[place] > PERIODS * scale // 2     # shorter texts hold no run with a period of this scale
        groups, place = groups[longer], place[longer]
        if len(groups) < SPREAD:
            return
        kept = _minimizers(groups)
        order = kept[np.argsort(groups[kept], kind="stable")]
        again = groups[order[1:]] == groups[order[:-1]]
        begin = place[order[:-1][again]]
        q = place[order[1:][again]] - begin
        fits = (q >= scale // 2) & (q < scale)
        begin, q = begin[fits], q[fits]
        order = np.lexsort((begin, q))
        begin, q = begin[order], q[order]
        new = np.ones(len(q), bool)
        new[1:] = (q[1:] != q[:-1]) | (begin[1:] > begin[:-1] + scale)
        last = np.append(np.flatnonzero(new)[1:], len(q)) - 1 if len(q) else np.zeros(0, int)
        yield begin[new], begin[last] + scale, q[new]


def _smallest(words: np.ndarray, start: int, q: int) -> bool:
    """Whether no part of ``q`` is a period too, given that ``words`` repeat after ``q`` from ``start`` on."""
    rest, factor = q, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            p = q // factor
            if (words[start:start + q] == words[start + p:start + p + q]).all():
                return False
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return True


def runs_of(words: Words) -> list[list[tuple[int, int, int]]]:
    """Runs of each text as (start, length, period), by start and period; words count from 0."""
    n_texts, text_of = len(words.counts), words.text_of
    begins = words.first[:-1] + np.arange(n_texts)
    h = np.empty(len(words.hash) + n_texts, np.uint64)
    h[np.arange(len(text_of)) + text_of] = words.hash
    h[begins + words.counts] = mix(np.arange(n_texts, dtype=np.uint64), np.uint64(0x656E64))  # no text runs on into the next

    found = set()
    for q in range(1, SHORT):
        same = np.flatnonzero(h[q:] == h[:-q])
        gap = np.flatnonzero(np.diff(same) > 1)
        start, end = same[np.append(0, gap + 1)[:len(same)]], same[np.append(gap, -1)[:len(same)]] + 1
        long = end - start >= max(WORDS - q, (PERIODS - 1) * q)
        found.update((a, b, q) for a, b in zip(start[long].tolist(), end[long].tolist()))
    for chains in _chains(h, np.repeat(words.counts + 1, words.counts + 1)):
        for a, b, q in zip(*(x.tolist() for x in chains)):
            a -= _equal_length(h[:a][::-1], h[:a + q][::-1])
            b += _equal_length(h[b:], h[b + q:])
            if b - a >= (PERIODS - 1) * q:
                found.add((a, b, q))
    runs = [[] for _ in range(n_texts)]
    for a, b, q in sorted(found, key=lambda run: (run[0], run[2])):
        if _smallest(h, a, q):
            text = int(np.searchsorted(begins, a, "right")) - 1
            runs[text].append((a - int(begins[text]), b - a + q, q))
    return runs


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Runs of each document (doc_id, text), and its words with every run cut down to its first period.

    Gives ``doc_id``, ``n_words``, ``runs`` (start, length and period, in words)
    and ``collapsed``: the words that stay, joined by one space. Null and empty
    texts have no runs and an empty ``collapsed``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def work(part: pa.RecordBatch) -> list[pa.Array]:
        words = words_of(part["text"])
        raw, offsets, runs, texts = words.data.tobytes(), words.offsets.tolist(), runs_of(words), []
        for i, own in enumerate(runs):
            kept = raw[offsets[i]:offsets[i + 1]].split()
            if own:
                stay = np.ones(len(kept), bool)
                for start, length, period in own:
                    stay[start + period:start + length] = False
                kept = [kept[k] for k in np.flatnonzero(stay).tolist()]
            texts.append(b" ".join(kept).decode())
        rows = [[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs]
        return [part["doc_id"], pa.array(words.counts, pa.int64()), pa.array(rows, pa.list_(run)), pa.array(texts, pa.string())]
    return map_slices(docs.select("doc_id", "text"), f"doc_id {kind}, n_words long, "
                      "runs array<struct<start:long,length:long,period:long>>, collapsed string", work)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the one with most periods (the first of equals), and digests of all runs and of the collapsed text."""
    # lengths and periods are compared crosswise, which is exact; runs come by start and period, so the first of equals stays
    most = F.expr("aggregate(runs, runs[0], (a, b) -> if(b.length * a.period > a.length * b.period, b, a))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    best = collapse_runs(docs).withColumn("_best", F.when(F.size("runs") > 0, most))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.start", "_best.length", "_best.period",
        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
