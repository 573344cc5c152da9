"""Corpus operators against plain versions of the same rules, on small rows made up for the tests."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from harvestkit.llm import bpe, chat, counting, fingerprints, language_model, near_copies, packing, quality, repeats, toxicity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = " ".join(f"word{i} goes{i % 7} on{i % 11}." for i in range(60))
ODD = [None, "", " \n\t", "one", "a b c d", PROSE, PROSE, PROSE + " and more", "x " * 70, "é ß 漢字   ý",
       "start of another text " + PROSE, "<|endoftext|> it's 'll\r\n\r\n  a  ", "w" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3).cache()


def test_chats_are_read_back(spark):
    # made up: texts that hold the template's own markers and escapes
    texts = [(1, 0, "user", "<|<|end|>\\"), (1, 1, "assistant", "\\\\<|turn|"), (1, 2, None, None), (2, 0, "assistant", "a"), (2, 0, "assistant", "a")]
    got = {r.conv_id: r for r in chat.conversation_digests(
        spark.createDataFrame(texts, "conv_id long, turn long, role string, text string")).collect()}
    listed = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in texts if c == 1)
    assert got[1].turns_sha256 == hashlib.sha256(listed.encode()).hexdigest() and got[1].bad_turn == 2
    assert got[1].loss_sha256 == hashlib.sha256(b"\\\\<|turn|").hexdigest()
    assert got[2].n_turns == 2 and got[2].loss_chars == 2 and not got[2].valid


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_tokenizer(spark, docs, name):
    from tokenizers import Tokenizer
    spec = bpe.tokenizer_spec(name)
    whole, encode, decode = Tokenizer.from_str(spec), bpe.encode_with(spark, spec), bpe.decode_with(spark, spec)
    for r in docs.withColumn("ids", encode("text")).withColumn("back", decode("ids")).collect():
        assert r.ids == whole.encode(r.text or "", add_special_tokens=False).ids
        assert name.startswith("word") or r.back == (r.text or "")


def test_near_copies(docs):
    sets = {}
    for i, t in enumerate(ODD):
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}


def test_near_copies_close_to_the_limit(spark):
    import random
    rng, texts = random.Random(5), []
    for i in range(300):  # made up: copies of three texts with some words changed, so that only some of them link
        words = [f"t{i % 3}w{k}" for k in range(150)]
        for k in rng.sample(range(150), rng.randint(2, 7)):
            words[k] = f"new{rng.randint(0, 50)}"
        texts.append(words[:rng.randint(110, 150)])
    sets = [{tuple(w[j:j + 5]) for j in range(len(w) - 4)} for w in texts]
    near = {i: [j for j in range(300) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])] for i in range(300)}
    label = {}
    for i in range(300):
        todo = [] if i in label else [i]
        while todo:
            at = todo.pop()
            if at not in label:
                label[at] = i
                todo += near[at]
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert len(set(label.values())) > 3
    assert {r.doc_id: r.component_id for r in near_copies.near_copies(rows).collect()} == label


def test_repeated_passages_are_cut(docs):
    words, first = [WORD.findall(t or "") for t in ODD], {}
    for i, w in enumerate(words):
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j:j + 50]), i)
    for r in repeats.cut_repeats(docs).collect():
        w = words[r.doc_id]
        gone = {k for j in range(len(w) - 49) if first[tuple(w[j:j + 50])] < r.doc_id for k in range(j, j + 50)}
        assert (r.n_words, r.n_removed, r.kept) == (len(w), len(gone), "extra")
        assert not gone or r.kept_text == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_quality_counts(spark, docs):
    for r in docs.withColumn("q", quality.quality_with(spark)("text")).collect():
        w = WORD.findall(r.text or "")
        seen = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        again = {k for i in range(len(w) - 7) if seen[tuple(w[i:i + 8])] > 1 for k in range(i, i + 8)}
        assert (r.q.n_words, r.q.word_chars, r.q.n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert r.q.base_failed == (len(w) < 20 or 100 * len(again) > 30 * len(w))


def test_boilerplate_fails_lines_that_are_mostly_that():
    import pyarrow as pa
    footer = "Example Press, 2020. All rights reserved. Terms of use, privacy policy."
    texts = [PROSE + " They changed the privacy policy. " + PROSE.replace("word", "term"), PROSE + "\n" + footer, PROSE + " Click", "here " + PROSE]
    got = quality.judge(pa.array(texts), quality.QualityRules())
    assert got["kept"].all() and got["lost_chars"].tolist() == [0, len(footer.replace(" ", "")), 0, 0]


def test_only_whole_marks_end_prose():
    import pyarrow as pa
    menus = ["с", "Адрес Ответ Поиск", "Новост с т", "æ ù"]
    prose = [f"Слово{mark} ещё" for mark in quality.PROSE_ENDS]
    got = quality.judge(pa.array(menus + prose), quality.QualityRules())
    assert (got["lost_chars"] > 0).tolist() == [True] * len(menus) + [False] * len(prose)


def test_pieces_fill_sequences(docs):
    pieces = packing.pack_documents(docs.sparkSession, docs, "").collect()
    by_doc, by_sequence = Counter(), {}
    for p in pieces:
        by_doc[p.doc_id, p.doc_tokens] += p.length
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert len(by_doc) == len(ODD) and all(total == n for (_, total), n in by_doc.items())
    for parts in by_sequence.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_archives_round_trip(spark, tmp_path):
    # made up: a payload that looks like the start of another record
    pages = [(1, None, None), (2, "u v\n", ""), (3, "x", "WARC/1.1\r\n\r\n\r\n"), (4, "y", "WARC/1.1\r\n\r\n\r\n"), (5, "z", "é")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/w")
    got = {r.page_id: (r.record_type, r.payload) for r in warc.read_archives(spark, f"{tmp_path}/w").collect()}
    assert got == {1: ("revisit", None), 2: ("response", ""), 3: ("revisit", None), 4: ("response", pages[3][2]), 5: ("response", "é")}


def test_language_model_prefers_known_texts(docs):
    scored = {r.doc_id: r for r in language_model.score_texts(docs.selectExpr("doc_id", "text", "doc_id = 6 as held_out")).collect()}
    assert len(scored) == len(ODD) and scored[0].n_tokens == 1
    assert scored[6].n_known == scored[6].n_tokens and scored[6].score > scored[6].base_score


def test_mixture_weights_are_learnt_from_all_texts(docs, monkeypatch):
    seen, learn = [], language_model.learn_weights
    monkeypatch.setattr(language_model, "in_blocks", lambda d: counting.in_blocks(d, size=500))
    monkeypatch.setattr(language_model, "learn_weights", lambda cells, floor: seen.append(cells[:, 3].sum()) or learn(cells, floor))
    many = docs.union(docs.selectExpr("doc_id + 100", "text", "kept")).selectExpr("doc_id", "text", "false as held_out")
    scored = language_model.score_texts(many).collect()
    assert len(scored) == 2 * len(ODD) and seen == [sum(r.n_tokens for r in scored)]


def test_fingerprints_ignore_order_and_add_up(spark):
    rows = [("ab", "One. Two.\nThree.\n"), ("ba", "Three.\nOne. Two.\n"), ("a", "One. "), ("b", "Two.\nThree.\n"), ("none", None)]
    made = {r.k: r.sums for r in fingerprints.fingerprints(spark.createDataFrame(rows, "k string, text string"), ["k"]).collect()}
    assert made["ab"] == made["ba"] != made["a"] and not any(made["none"])
    assert [(x + y) % 2**32 for x, y in zip(made["a"], made["b"])] == made["ab"]


def labelled(spark, texts, toxic):
    return spark.createDataFrame([(t, int(bad)) for t, bad in zip(texts, toxic)], "text string, toxic int")


def test_toxic_sentences_are_found(spark):
    import pyarrow as pa
    # made up: "grumble" stands for an insult
    texts = [f"Fine words {i}. {'You grumble. ' if i % 4 == 0 else ''}More words here." for i in range(200)]
    weights = toxicity.learn(labelled(spark, texts, [i % 4 == 0 for i in range(200)]))
    s = toxicity.sentences_of(pa.array(["All is well. You grumble. Good day.", "All is well.", None]))
    p = toxicity.sentence_scores(s, weights)
    whole = toxicity.noisy_or(p, s.text, 3)
    assert p.argmax() == 1 and whole[0] > 0.5 > whole[1] and whole[2] == 0


def test_long_clean_texts_are_not_toxic(spark):
    # made up: "grumble" stands for an insult, "weather" is a harmless word that toxic texts hold more often
    texts = [f"Fine words {i}. {'You grumble. ' if i % 9 == 0 else ''}{'Nice weather. ' if i % 9 == 0 and i % 2 or i % 40 == 1 else ''}More here."
             for i in range(900)]
    score = toxicity.toxicity_with(spark, toxicity.learn(labelled(spark, texts, [i % 9 == 0 for i in range(900)])))
    plain, mixed = "Fine words are here. " * 20_000, ("Fine words are here. " * 100 + "Nice weather. ") * 60
    rows = spark.createDataFrame([(0, plain), (1, mixed), (2, plain + "You grumble.")], "k int, text string")
    got = {r.k: r.t for r in rows.select("k", score("text").alias("t")).collect()}
    assert got[0].score < 0.5 and got[1].score < 0.5 < got[2].score and got[2].offending == ["you grumble."]


@pytest.mark.parametrize("percent", [5, 50, 80])
def test_toxic_words_are_learnt_at_any_share(spark, percent):
    import pyarrow as pa
    # made up: "grumble" stands for an insult
    toxic = [i * 37 % 100 < percent for i in range(400)]
    weights = toxicity.learn(labelled(spark, [f"Fine words {i}. {'You grumble. ' if t else ''}More here." for i, t in enumerate(toxic)], toxic))
    s = toxicity.sentences_of(pa.array(["All is well. You grumble.", "Fine words. More here. " * 3000]))
    scores = toxicity.noisy_or(toxicity.sentence_scores(s, weights), s.text, 2)
    assert scores[0] > 0.5 > scores[1]


def test_toxicity_of_odd_tables(spark, docs, tmp_path):
    """Without labelled or toxic documents nothing is toxic; a table without rows gives none; other columns stay."""
    spark.createDataFrame([(i, 0) for i in range(9)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/clean/labels.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/none/labels.parquet")
    rows = docs.withColumn("toxic", F.lit("theirs"))
    for root in (f"{tmp_path}/clean", f"{tmp_path}/none"):
        kept = toxicity.drop_toxic(spark, rows, root)
        assert kept.columns == rows.columns and sorted(kept.collect(), key=lambda r: r.doc_id) == sorted(rows.collect(), key=lambda r: r.doc_id)
        assert toxicity.drop_toxic(spark, rows.limit(0), root).count() == 0


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    assert near_copies.near_copies(none).count() == repeats.cut_repeats(none).count() == 0
    assert packing.pack_documents(spark, none, "").count() == 0
    assert language_model.score_texts(none.selectExpr("doc_id", "text", "false as held_out")).count() == 0


def test_scores_equal_those_of_plain_counts(spark, docs, monkeypatch):
    """Known tokens and base scores by the definition, and a model score that is a mixture of plain shares."""
    import math
    monkeypatch.setattr(language_model, "in_blocks", lambda d: counting.in_blocks(d, size=900))
    weights, learn = [], language_model.learn_weights
    monkeypatch.setattr(language_model, "learn_weights", lambda cells, floor: weights.append(learn(cells, floor)) or weights[0])
    tokens = {i: [*(w.lower() for w in WORD.findall(t or "")), None] for i, t in enumerate(ODD)}
    learnt = [t for i, t in tokens.items() if i % 4]
    word = Counter(w for t in learnt for w in t)
    pair = Counter(p for t in learnt for p in zip([None, *t], t))
    total, known = sum(word.values()), len(word)
    scored = {r.doc_id: r for r in language_model.score_texts(docs.selectExpr("doc_id", "text", "doc_id % 4 = 0 as held_out")).collect()}
    for i, t in tokens.items():
        r, mixed = scored[i], 0.0
        for before, w in zip([None, *t], t):
            a, b, c = weights[0][:, word[before].bit_length()]
            mixed += math.log10(a * pair[before, w] / max(word[before], 1) + b * word[w] / total + c / (known + 1))
        base = sum(math.log10((word[w] + .1) / (total + .1 * (known + 1))) for w in t)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 4 == 0, len(t), sum(word[w] > 0 for w in t), total)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(mixed)


def test_failing_lines_are_removed(spark):
    menu, article = "Home / About us / Search", PROSE + "\n\n" + PROSE.replace("word", "term") + "\n"
    rows = [(1, f"{menu}\n{article}", 9), (2, article, 9), (3, f"{article}{menu}", 9), (4, menu, 9), (5, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    assert {r.doc_id: r.text for r in quality.keep_good(spark, docs, "").collect()} == {1: article, 2: article, 3: article}
    assert quality.keep_good(spark, docs.limit(0), "").count() == 0


def test_rows_without_a_doc_id(spark):
    long = " ".join(f"w{i}" for i in range(70))
    rows = [(None, long, "a", 1), (None, long, "b", 2), (3, long, "c", 3), (4, long, "d", 4), (4, long, "e", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, windows string, n_words int")
    assert sorted(r.windows for r in near_copies.keep_one_of_each(spark, docs, "").collect()) == ["a", "b", "c"]
    left = {r.windows: (r.text, r.n_words) for r in repeats.drop_repeats(spark, docs, "").collect()}
    assert left == {w: (long, n) for _, _, w, n in rows[:3]}
