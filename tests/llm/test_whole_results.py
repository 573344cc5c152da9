"""Whole results of corpus operators against plain versions, and the pipeline from end to end, on rows made up for the tests."""

import base64
import hashlib
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from harvestkit.llm import bpe, chat, fingerprints, packing, quality, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_fingerprints_are_sums_of_paragraph_hashes(spark):
    texts = [None, "", "\n\n", "One. Two.\n\nThree.\n", "é\n" * 300, "same\nsame\nother"]
    low = 2 ** 32 - 1

    def sums(text):
        parts = [p.encode() for p in re.split(fingerprints.PARAGRAPH_END, text or "") if p]
        hashes = [[xxhash.xxh64_intdigest(p, xxhash.xxh64_intdigest(struct.pack("<i", i), 42)) for p in parts]
                  for i in range(fingerprints.EXACT_HASHES + 1)]
        exact = [sum(h >> half & low for h in own) & low for own in hashes[:-1] for half in (0, 32)]
        return [len(parts), *exact, *[sum(h >> bit + half & 1 for h in hashes[-1]) for bit in range(32) for half in (0, 32)]]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    assert {r.k: r.sums for r in fingerprints.fingerprints(rows, ["k"]).collect()} == {i: sums(t) for i, t in enumerate(texts)}


def test_pieces_hold_the_ids_of_their_documents(spark):
    from tokenizers import Tokenizer
    texts = [None, "", "a few words", " ".join(f"word{i}" for i in range(4000)), "same", "same"]
    whole = Tokenizer.from_str(bpe.tokenizer_spec("word_bpe_49k.json"))
    ids = [[*whole.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    seen = Counter()
    for p in packing.pack_documents(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "").collect():
        own = ids[p.doc_id][p.start:p.start + p.length]
        assert (len(own), len(ids[p.doc_id])) == (p.length, p.doc_tokens)
        assert zlib.crc32(np.array(own, "<u4").tobytes()) == p.ids_crc32
        seen.update((p.doc_id, at) for at in range(p.start, p.start + p.length))
    assert seen == Counter((i, at) for i, own in enumerate(ids) for at in range(len(own)))


def test_archived_pages_name_their_originals(spark, tmp_path):
    pages = [(1, None), (2, ""), (3, "<p>é</p>"), (4, "<p>é</p>"), (5, "<p>other</p>"), (9, "<p>é</p>")]
    spark.createDataFrame([(i, f"http://site.example/{i}", t) for i, t in pages], "page_id long, url string, html string"
                          ).write.parquet(f"{tmp_path}/pages.parquet")
    last = {t or "": i for i, t in pages}
    want = {(i, len((t or "").encode()), base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode(),
             "response" if last[t or ""] == i else "revisit", None if last[t or ""] == i else last[t or ""]) for i, t in pages}
    assert set(map(tuple, warc.archived_pages(spark, str(tmp_path)).collect())) == want


def test_symbols_and_repeated_lines(spark):
    texts = [None, "", "a\n\n \na\na b|c\n", "# * $ % & | < >\n# * $ % & | < >", "x\r\nx\r\nx", "é é\né é\né  é"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    for r in rows.withColumn("q", quality.quality_with(spark)("text")).collect():
        lines = [line for line in (r.text or "").split("\n") if WORD.search(line)]
        assert r.q.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text or ""))
        assert r.q.n_dup_lines == len(lines) - len(set(lines))


def test_more_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprints.fingerprints(none, ["doc_id"]).count() == bpe.encode_documents(none, bpe.tokenizer_spec("byte_bpe_50k.json")).count() == 0
    assert chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archived_pages(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("rows", [0, 200])
def test_pipeline(spark, tmp_path, rows):
    from tokenizers import Tokenizer
    # made up: "grumble" stands for an insult
    texts = {i: "\n".join(f"Thing{i}a{k} meets thing{i}b{k}, and then they talk." for k in range(12)) + ("\nYou grumble." if i % 5 == 0 else "")
             for i in range(rows)}
    if rows:
        texts[500] = texts[1] + " Again."                       # a near copy
        texts[501] = texts[2] + "\n" + texts[7].replace("7", "x")  # repeats the whole of another text
        texts[502] = "Home / About us / Search"                 # no prose
    docs = [(i, t, "en", "web", len(t)) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 5 == 0 and i < rows), 1) for i in texts]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    found = {r.doc_id: r.doc_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    kept = {i: t for i, t in texts.items() if i < rows and i % 5}
    if rows:
        kept[501] = " ".join(WORD.findall(texts[7].replace("7", "x")))
    whole = Tokenizer.from_str(bpe.tokenizer_spec("word_bpe_49k.json"))
    assert found == {i: len(whole.encode(t, add_special_tokens=False).ids) + 1 for i, t in kept.items()}
