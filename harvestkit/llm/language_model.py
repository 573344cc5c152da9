"""Score texts with a word-pair language model smoothed by deleted interpolation.

The probability of a word is a mixture of its share after the word before it,
its share in the whole corpus and a uniform floor. The mixture depends on how
often the word before was seen. Its weights are learnt by
expectation-maximisation on deleted counts: each learning token is held out of
the counts that predict it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.llm.counting import Counted, corpus_counts, in_blocks, totals_of, with_counts
from harvestkit.llm.words import mix, number_distinct, slices, words_of
from harvestkit.session import materialize_table

END = np.uint64(0x656E64)   # the end token, which also stands before a text's first word
STEPS = 4                   # probabilities are told apart by so many steps an octave while weights are learnt
NEVER = 250                 # marks a probability of 0 there
WIDTH = 6                   # bytes of a stored count


@dataclass
class Tokens:
    """Tokens of a block of texts: distinct words and word pairs, and which of them each token is."""

    first_of: np.ndarray    # number of tokens before each text, and their total
    words: np.ndarray       # sorted distinct hashes
    word: np.ndarray        # of each token
    before: np.ndarray      # the word before each token
    pairs: np.ndarray
    pair: np.ndarray
    learnt: np.ndarray      # whether each token is in a text that is learnt from


def tokens_of(table: pa.Table) -> Tokens:
    texts = table["text"].combine_chunks()
    words = words_of(texts, lower=True)
    n = len(words.counts)
    first_of = words.first + np.arange(n + 1)
    tokens = np.full(first_of[-1], END)
    tokens[np.arange(len(words.hash)) + words.text_of] = words.hash
    before = np.append(END, tokens[:-1])  # each text follows an end token
    first, word = number_distinct(tokens)
    pairs = mix(before, tokens)
    first_pair, pair = number_distinct(pairs)
    end = word[first_of[1] - 1]
    learnt = np.repeat(~table["held_out"].to_numpy(), np.diff(first_of))
    return Tokens(first_of, tokens[first], word, np.append(end, word[:-1]), pairs[first_pair], pair, learnt)


def _count(table: pa.Table) -> Counted:
    t = tokens_of(table)
    return [(t.words, np.bincount(t.word, t.learnt, len(t.words))), (t.pairs, np.bincount(t.pair, t.learnt, len(t.pairs)))]


def _octave(counts: np.ndarray) -> np.ndarray:
    """Number of binary digits of each count: the bucket of a context seen so often."""
    return np.frexp(counts.astype(float))[1]


def _stored(counts: np.ndarray) -> bytes:
    """Counts by bytes, all lowest ones first: the high ones are mostly 0 and take no room once compressed."""
    return np.ascontiguousarray(counts.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WIDTH].T).tobytes()


def _read(stored: bytes) -> np.ndarray:
    whole = np.zeros((len(stored) // WIDTH, 8), np.uint8)
    whole[:, :WIDTH] = np.frombuffer(stored, np.uint8).reshape(WIDTH, -1).T
    return whole.view("<i8").ravel()


def learn_weights(cells: np.ndarray, floor: float, rounds: int = 60) -> np.ndarray:
    """Mixture weights (pair, word, floor) of each bucket, by expectation-maximisation.

    ``cells`` has rows of bucket, pair step, word step and number of tokens.
    Buckets without tokens share the weights of all tokens together.
    """
    bucket, tokens = cells[:, 0].astype(int), cells[:, 3].astype(float)
    value = lambda step: np.where(step == NEVER, 0.0, 2.0 ** (-step / STEPS))
    p = np.stack([value(cells[:, 1]), value(cells[:, 2]), np.full(len(cells), floor)])
    weights = np.full((3, 65), 1 / 3)
    for _ in range(rounds):
        share = weights[:, bucket] * p
        share *= tokens / share.sum(0)
        sums = np.stack([np.bincount(bucket, s, 65) for s in share]) + 1e-3
        weights = sums / sums.sum(0)
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text, held_out) with a model of those not held out.

    Gives the number of tokens (words and the end), how many are known from
    learning, the number of tokens learnt from, a base score from smoothed word
    counts alone, and the model's score; both are log10 probabilities of the
    whole text. Null texts count as empty: they are an end token.
    """
    blocks, n_blocks = in_blocks(docs.select("doc_id", "text", "held_out"))
    counts = corpus_counts(blocks, n_blocks, _count)
    seen = counts.where("kind = 0").agg(F.sum("occurrences"), F.sum("distinct")).first()
    total, distinct = seen[0] or 0, seen[1] or 0
    floor = 1 / (distinct + 1)

    def steps(p: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return np.where(p > 0, np.minimum(np.round(-np.log2(p) * STEPS), NEVER - 1), NEVER).astype(np.int64)

    def look_up(table: pa.Table, answers: pa.Table) -> pa.Table:
        """The counts behind each document's tokens; the first row also has the block's learning tokens by cell."""
        types = [table.schema.field("doc_id").type, pa.bool_(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        columns = [[]] * 6
        if len(table):
            t = tokens_of(table)
            word, pairs = totals_of(answers, 0), totals_of(answers, 1)[t.pair]
            pair, context, own = pairs[t.learnt], word[t.before][t.learnt], word[t.word][t.learnt]
            codes = (_octave(context - 1) << 16 | steps((pair - 1) / np.maximum(context - 1, 1)) << 8
                     | steps((own - 1) / max(total - 1, 1)))
            cell, n = np.unique(codes, return_counts=True)
            at, rest = t.first_of.tolist(), [None] * (len(table) - 1)
            cut = lambda counts: [_stored(counts[a:b]) for a, b in zip(at[:-1], at[1:])]
            columns = [table["doc_id"].combine_chunks(), table["held_out"].combine_chunks(), cut(word[t.word]), cut(pairs), [cell, *rest], [n, *rest]]
        return pa.table([pa.array(c, k) for c, k in zip(columns, types)], ["doc_id", "held_out", "own", "pair", "cell", "tokens"])

    # the texts are not needed any more: all that follows comes from these counts
    looked = materialize_table(with_counts(
        blocks, counts, look_up, "doc_id long, held_out boolean, own binary, pair binary, cell array<long>, tokens array<long>"), "tokens")
    cells = looked.where("cell is not null").select(F.explode(F.arrays_zip("cell", "tokens")).alias("c"))
    found = np.array(cells.groupBy("c.cell").agg(F.sum("c.tokens")).collect(), np.int64).reshape(-1, 2)  # a few thousand cells
    weights = learn_weights(np.stack([found[:, 0] >> 16, found[:, 0] >> 8 & 255, found[:, 0] & 255, found[:, 1]], 1), floor)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "own")):
            each = [_read(own) for own in part["own"].to_pylist()]
            n = np.array([len(x) for x in each])
            own, pair = np.concatenate(each), np.concatenate([_read(p) for p in part["pair"].to_pylist()])
            first = np.cumsum(n) - n
            context = np.append(0, own[:-1])
            context[first] = own[first + n - 1]  # a text's last token is the end, which also stands before its first
            w = weights[:, _octave(context)]
            p = w[0] * pair / np.maximum(context, 1) + w[1] * own / max(total, 1) + w[2] * floor
            base = np.log10((own + 0.1) / (total + 0.1 * (distinct + 1)))
            per_text = lambda x: pa.array(np.add.reduceat(x, first))
            yield pa.record_batch([part["doc_id"], part["held_out"], pa.array(n), per_text((own > 0).astype(np.int64)),
                                   pa.array(np.full(len(part), total, np.int64)), per_text(base), per_text(np.log10(p))],
                                  ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return looked.select("doc_id", "held_out", "own", "pair").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; those with crc32(doc_id) divisible by 10 are held out of learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_texts(docs.withColumn("held_out", F.expr("crc32(cast(doc_id as string)) % 10 = 0")))
