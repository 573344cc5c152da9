"""Periodic runs, packing in rounds and the filter audit against plain versions, on rows made up for the tests."""

import hashlib
import random
import re
import zlib
from fractions import Fraction
from itertools import permutations

import pytest

from harvestkit.llm import bpe, filter_audit, periodic_runs, residual_packing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(w):
    """All runs, by trying every period."""
    found = []
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q) and not any(w[i:j + q - p] == w[i + p:j + q] for p in range(1, q)):
                found.append((i, j - i + q, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_texts():
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a " * 5, "a " * 6, "a b " * 4, "a b " * 3 + "a", "x y z " * 40, "a a b " * 30 + "a a a a a a a b"]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 4)):
            block = [rng.choice("abc") if rng.random() < .5 else f"w{rng.randint(0, 60)}" for _ in range(rng.choice([1, 2, 5, 7, 8, 9, 15, 16, 17, 31, 40, 64, 90]))]
            words += (block * rng.randint(1, 7))[:rng.randint(1, 500)]
        texts.append(" ".join(words))
    return texts + [" ".join(f"l{i % 700}" for i in range(3100))]


def test_runs_equal_those_of_all_periods(spark):
    texts = looping_texts()
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    got = {r.doc_id or 0: r for r in periodic_runs.run_digests(docs).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        w, r = WORD.findall(t or ""), got[i]
        runs = plain_runs(w)
        gone = {k for a, n, q in runs for k in range(a + q, a + n)}
        best = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=(None,) * 3)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{n},{q}\n" for a, n, q in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(" ".join(x for k, x in enumerate(w) if k not in gone).encode()).hexdigest()
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0


def test_documents_are_packed_in_rounds(spark):
    import numpy as np
    from tokenizers import Tokenizer
    rng = random.Random(4)
    texts = [None, "", "one"] + [" ".join(f"w{rng.randint(0, 99)}" for _ in range(rng.choice([3, 40, 300, 900, 3000]))) for _ in range(120)]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string").repartition(4)
    spec = bpe.tokenizer_spec("byte_bpe_50k.json")
    rows = residual_packing.pack_in_rounds(residual_packing.whole_pieces(docs, spec, 0), group=25).collect()
    whole, pieces, sequences = Tokenizer.from_str(spec), {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id or 0, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert len(pieces) == len(texts)
    total = 0
    for i, t in enumerate(texts):
        ids, at = np.array(whole.encode(t or "", add_special_tokens=False).ids + [0], "<u4"), 0
        total += len(ids)
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == 2048 for r in own[1:])
        for r in own:
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    together = residual_packing.best_fit(np.array([r.length for r in rows]), 2048)[0].max() + 1
    assert -(-total // 2048) <= len(sequences) <= together + 2
    assert residual_packing.pack_in_rounds(residual_packing.whole_pieces(docs.limit(0), spec, 0)).count() == 0


def plain_audit(docs, labels):
    first = {}
    for i, t, _ in docs:
        if i is not None:
            first[t or ""] = min(first.get(t or "", i), i)
    rows = []
    for i, t, source in docs:
        t = t or ""
        w = WORD.findall(t)
        fails = {f for f, bad in zip("ABCDE", (
            len(w) < 50, 100 * len(set(w)) < 65 * len(w), 100 * sum("A" <= c <= "Z" for c in t) > 5 * len(t),
            any(c in "#$%&*|" for c in t), i is not None and first[t] < i)) if bad}
        rows.append((source or "", fails, *labels.get(i, (0, 0))))
    orders, out = ["".join(p) for p in permutations("ABCDE")], {}
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        removes = {(o, f): [r for r in own if f in r[1] and not r[1] & set(o[:o.index(f)])] for o in orders for f in o}
        for o in orders:
            for k, f in enumerate(o):
                gone = removes[o, f]
                out[part, o, k + 1] = (
                    sum(not r[1] & set(o[:k + 1]) for r in own), len(gone), sum(f in r[1] for r in own) - len(gone),
                    sum(r[1] == {f} for r in own), sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone),
                    sum(len(removes[other, f]) for other in orders))
    return out


@pytest.mark.parametrize("segments", [None, 1])
def test_filter_orders(spark, monkeypatch, segments):
    if segments:  # a Bloom filter so small that all its places are taken
        monkeypatch.setattr(filter_audit, "SLOTS", 1 << 16)
        monkeypatch.setattr(filter_audit, "MOST_SEGMENTS", 1)
    rng = random.Random(6)
    fine = [" ".join(f"word{rng.randint(0, 999)}{'é' if k % 9 else ' #'[rng.random() < .02]}" for k in range(rng.randint(30, 90))) for _ in range(40)]
    texts = fine + [None, "", "SHOUTING " * 60, "a\n" * 70, fine[0].upper()]
    docs = [(i, rng.choice(texts), rng.choice(["web", "books", None, ""])) for i in range(400)]
    docs += [(None, fine[0], "web"), (None, fine[0], "web"), docs[7], docs[7], (-5, fine[3], "rare")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 400, 2)}
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, source string, mask int, toxic int").repartition(5)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.filter_orders(filter_audit.mask_counts(table, marks)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == plain_audit(docs, labels) and len(got) % 600 == 0
    assert filter_audit.filter_orders(filter_audit.mask_counts(table.limit(0), marks)).count() == 0
