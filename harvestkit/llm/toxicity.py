"""Find toxic documents, and the sentences that make them so.

Labels say only which documents are toxic. Every sentence gets a probability
from its words, and a document is toxic if any sentence is (noisy-or), so the
word weights can be learnt from document labels alone. Sentences without any
telling word add nothing, and from the others the little that harmless texts of
the same length hold too is taken off, so a text doesn't become toxic by its length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.llm.slicing import map_slices
from harvestkit.llm.words import hash_ranges, mix, slices, words_of
from harvestkit.session import materialize_table, ship_package

BITS = 20                        # words and their beginnings are hashed to 2**BITS weights
BEGINNINGS = (4, 5, 6, 7)        # lengths in bytes, so that inflected and compound words share weights
SAMPLE = 12_000                  # labelled documents that the weights are learnt from, at most
LEAST, RATIO = 4, 4              # a feature counts if so many toxic documents hold it, and so many times the share of others,
CHANCE = 1e-3                    # and if as many documents drawn at random would all be toxic this seldom
CONSTANT, USUAL = -2, -1         # places of the constant and of harmless sentences' evidence, after the weights
PUNCTUATION = b".,;:!?\"')("


@dataclass
class Sentences:
    """Sentences of many texts: the features of their words, and which text each belongs to."""

    feature: np.ndarray   # of each word and of its beginnings
    sentence: np.ndarray  # number of each feature's sentence
    text: np.ndarray      # number of each sentence's text
    start: np.ndarray     # first byte of each sentence
    end: np.ndarray
    data: np.ndarray


def sentences_of(texts: pa.Array) -> Sentences:
    """Split texts after full stops, exclamation and question marks and at newlines."""
    words = words_of(texts, lower=True)
    data, last = words.data, words.data[words.end - 1]
    end = words.end - (np.isin(last, list(PUNCTUATION)) & (words.end - words.start > 1))
    stops = np.isin(last, list(b".!?"))
    lines = np.concatenate([[0], np.cumsum(data == 10)])[words.start]
    new = np.ones(len(end), bool)
    new[1:] = stops[:-1] | (np.diff(lines) > 0) | (np.diff(words.text_of) > 0)
    first = np.flatnonzero(new)
    final = np.append(first[1:], len(end)) - 1 if len(first) else first
    sentence = np.cumsum(new) - 1
    hashes, sentences = [hash_ranges(data, words.start, end)], [sentence]
    for n in BEGINNINGS:
        longer = np.flatnonzero(end - words.start > n)
        hashes.append(mix(hash_ranges(data, words.start[longer], words.start[longer] + n), np.uint64(n)))
        sentences.append(sentence[longer])
    feature = (np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int64)
    return Sentences(feature, np.concatenate(sentences), words.text_of[first],
                     words.start[first], words.end[final], data)


def sentence_scores(s: Sentences, weights: np.ndarray) -> np.ndarray:
    """Probability that each sentence is toxic: 0 without a feature that has a weight. ``weights`` is as in :func:`learn`."""
    weight = weights[s.feature]
    telling = np.flatnonzero(weight)
    sentence, p = s.sentence[telling], np.zeros(len(s.text))
    z = weights[CONSTANT] + np.bincount(sentence, weight[telling], len(s.text))
    p[sentence] = 1 / (1 + np.exp(-np.clip(z[sentence], -30, 30)))
    return p


def noisy_or(p: np.ndarray, text: np.ndarray, n_texts: int, usual: float = 0.0) -> np.ndarray:
    """Probability that at least one sentence of each text is toxic; 0 without sentences.

    ``usual`` is the evidence, as -log(1 - p), that a sentence of a harmless text
    holds on average. It is taken off, but never hides a text's worst sentence.
    """
    whole = 1 - np.exp(np.bincount(text, usual + np.log1p(-np.minimum(p, 1 - 1e-12)), n_texts))
    if usual:
        worst, telling = np.zeros(n_texts), np.flatnonzero(p)
        np.maximum.at(worst, text[telling], p[telling])
        whole = np.maximum(whole, worst)
    return whole


def fit(feature: np.ndarray, sentence: np.ndarray, text: np.ndarray, toxic: np.ndarray,
        rounds: int = 200, step: float = 0.5, decay: float = 2e-4) -> np.ndarray:
    """Weights of numbered features and the constant, by gradient descent on the noisy-or likelihood.

    ``feature`` and ``sentence`` are the numbers of each feature found and of its
    sentence, ``text`` is the number of each sentence's text.
    """
    n = int(feature.max(initial=-1)) + 1
    weights, squares = np.append(np.zeros(n), -6.0), np.full(n + 1, 1e-6)
    for _ in range(rounds):
        z = weights[-1] + np.bincount(sentence, weights[feature], len(text))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        whole = np.clip(noisy_or(p, text, len(toxic)), 1e-9, 1 - 1e-9)
        pull = np.where(toxic > 0, -(1 - whole) / whole, 1.0)[text] * p
        slope = np.append(np.bincount(feature, pull[sentence], n), pull.sum()) / max(1, len(toxic))
        slope[:-1] += decay * weights[:-1]
        squares += slope ** 2
        weights -= step * slope / np.sqrt(squares)
    return weights


def telling_features(sample: DataFrame) -> np.ndarray:
    """Features that toxic documents of ``sample`` (text, toxic) hold far more often than others, as a mask over all features."""
    n, n_bad = sample.agg(F.count("*"), F.count_if(F.col("toxic") > 0)).first()

    def count(part: pa.RecordBatch) -> list[pa.Array]:
        s = sentences_of(part["text"])
        pairs = np.unique((s.text[s.sentence] << BITS) | s.feature)
        features, number = np.unique(pairs & ((1 << BITS) - 1), return_inverse=True)
        toxic = part["toxic"].to_numpy(zero_copy_only=False)[pairs >> BITS] > 0
        return [pa.array(features, pa.int64()), pa.array(np.bincount(number, minlength=len(features)), pa.int64()),
                pa.array(np.bincount(number[toxic], minlength=len(features)), pa.int64())]
    held, bad = F.col("held"), F.col("bad")
    counts = map_slices(sample, "feature long, held long, bad long", count).groupBy("feature").agg(
        F.sum("held").alias("held"), F.sum("bad").alias("bad"))
    chosen = counts.where((bad >= LEAST) & (bad * (n - n_bad) >= (held - bad) * (RATIO * n_bad))
                          & (F.pow(F.lit(n_bad / max(1, n)), bad) <= CHANCE)).select("feature").toArrow()
    mask = np.zeros(1 << BITS, bool)
    mask[chosen["feature"].to_numpy()] = True
    return mask


def learn(sample: DataFrame) -> np.ndarray:
    """Fit the word weights to document labels; after them come the constant and harmless sentences' usual evidence.

    ``sample`` has text and toxic, and is read three times. Texts are split where
    they lie: only the numbers of telling features and of their sentences are
    collected, never a text. Only features that toxic documents hold far more
    often than others can get a weight. Those that the fit finds harmless beside
    the others are left out, and the rest are fitted again, so that harmless
    sentences don't add up in long texts. Without toxic documents no feature
    gets a weight, and all scores are 0.
    """
    telling = sample.sparkSession.sparkContext.broadcast(telling_features(sample))

    def find(part: pa.RecordBatch) -> list[pa.Array]:
        s = sentences_of(part["text"])
        chosen = np.flatnonzero(telling.value[s.feature])
        chosen = chosen[np.argsort(s.sentence[chosen], kind="stable")]
        sentence, first = s.sentence[chosen], np.searchsorted(s.text, np.arange(len(part) + 1))
        cut = pa.array(np.searchsorted(sentence, first), pa.int32())
        lists = [pa.ListArray.from_arrays(cut, pa.array(numbers, pa.int32()))
                 for numbers in (sentence - first[s.text[sentence]], s.feature[chosen])]
        return [part["toxic"].cast(pa.int32()), pa.array(np.diff(first), pa.int64()), *lists]
    found = map_slices(sample, "toxic int, sentences long, sentence array<int>, feature array<int>", find).toArrow()
    toxic, sentences = found["toxic"].to_numpy(), found["sentences"].to_numpy()
    text = np.repeat(np.arange(len(toxic)), pc.list_value_length(found["feature"]).to_numpy())
    sentence, feature = (pc.list_flatten(found[c]).to_numpy().astype(np.int64) for c in ("sentence", "feature"))
    sentence += (np.cumsum(sentences) - sentences)[text]
    while True:
        names, number = np.unique(feature, return_inverse=True)
        holders, first, holder = np.unique(sentence, return_index=True, return_inverse=True)  # other sentences add nothing
        fitted = fit(number, holder, text[first], toxic)
        speaks = fitted[:-1] > 0
        if speaks.all():
            break
        feature, sentence, text = (a[speaks[number]] for a in (feature, sentence, text))
    z = fitted[-1] + np.bincount(holder, fitted[number], len(holders))
    evidence = np.logaddexp(0, z)[toxic[text[first]] <= 0].sum()  # -log(1 - p)
    weights = np.zeros((1 << BITS) + 2)
    weights[names], weights[CONSTANT] = fitted[:-1], fitted[-1]
    weights[USUAL] = evidence / max(1, sentences[toxic <= 0].sum())
    return weights


def training_sample(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> DataFrame:
    """Up to ``limit`` labelled documents (text, toxic), the same ones each time.

    Rows are taken in order of a hash of doc_id. Documents for which
    crc32(doc_id) is divisible by 5 are held out.
    """
    learnt = labels.where("toxic is not null and crc32(cast(doc_id as string)) % 5 <> 0")
    chosen = learnt.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def toxicity_with(spark: SparkSession, weights: np.ndarray, flagged: float = 0.5) -> Callable[[Column], Column]:
    """A column function from text to its score and its offending sentences (those scored ``flagged`` or more).

    Null and empty texts score 0.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(weights.astype(np.float32))

    @F.arrow_udf("struct<score: double, offending: array<string>>")
    def score(texts: pa.Array) -> pa.Array:
        w, scores, found = shared.value.astype(float), [], []
        for part in slices(pa.record_batch([texts], ["text"])):
            s = sentences_of(part["text"])
            p = sentence_scores(s, w)
            scores.append(noisy_or(p, s.text, len(part), w[USUAL]))
            bad, raw = [[] for _ in range(len(part))], s.data.tobytes()
            for i in np.flatnonzero(p >= flagged).tolist():
                bad[s.text[i]].append(raw[s.start[i]:s.end[i]].decode())
            found += bad
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores) if scores else np.zeros(0)),
                                           pa.array(found, pa.list_(pa.string()))], ["score", "offending"])
    return score


def trained_scorer(spark: SparkSession, docs: DataFrame, root: str) -> Callable[[Column], Column]:
    """Learn from the labelled ones among ``docs`` and return the scoring function."""
    sample = training_sample(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return toxicity_with(spark, learn(materialize_table(sample, "labelled")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with the sentences that caused it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scored = docs.select("doc_id", trained_scorer(spark, docs, root)(F.col("text")).alias("t"))
    return scored.select("doc_id", F.expr("crc32(cast(doc_id as string)) % 5 = 0").alias("held_out"), "t.score",
                         F.when(F.col("t.score") >= 0.5, 1).otherwise(0).alias("predicted"), "t.offending")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that don't score as toxic, with their columns unchanged."""
    scored = docs.select("*", trained_scorer(spark, docs, root)(F.col("text")).alias("_toxicity"))
    return scored.where("_toxicity.score < 0.5").select(*docs.columns)
