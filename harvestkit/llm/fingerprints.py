"""Order-independent fingerprints of texts that can be added and subtracted.

A text is taken as a multiset of paragraphs, each ending at a newline or at
the end of a sentence. Every paragraph is hashed to a wide vector, and the
fingerprint is the sum of the vectors modulo powers of two. Adding or removing
a paragraph adds or subtracts its vector, in any order. Half of the vector
makes equality safe; the other half consists of single bits, so that the
difference of two fingerprints also tells how many paragraphs differ. Built on
SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Where a paragraph ends: after a newline, or after a sentence end and white space.
PARAGRAPH_END = r"(?<=\n)|(?<=[.!?]\s)"
EXACT_HASHES = 4                 # each gives two sums modulo 2**32
LOW = 0xFFFFFFFF
TWO_BITS = 0x0000000100000001    # a bit from either half of a hash, counted side by side


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Fingerprint of each text: the ``keys`` of its row and ``sums``, an array of numbers below 2**32.

    First the number of paragraphs, then 8 sums of 32-bit hashes, then 64
    counts of single hash bits. Null and empty texts have all sums 0. Texts
    with the same paragraphs in another order have the same fingerprint, and
    rows with equal keys count as one text.
    """
    pieces = F.filter(F.split(F.col(text), PARAGRAPH_END), lambda p: p != "")
    rows = texts.select(*keys, F.explode_outer(pieces).alias("_p"))
    # the number comes first, so that each hash reads the paragraph from a start of its own
    hashed = rows.select(*keys, "_p", *[F.when(F.col("_p").isNotNull(), F.xxhash64(F.lit(i), "_p")).alias(f"_h{i}")
                                        for i in range(EXACT_HASHES + 1)])
    halves = (lambda h: h.bitwiseAND(LOW), lambda h: F.shiftrightunsigned(h, 32))
    exact = [F.sum(half(F.col(f"_h{i}"))) for i in range(EXACT_HASHES) for half in halves]
    pairs = [F.sum(F.shiftright(f"_h{EXACT_HASHES}", i).bitwiseAND(TWO_BITS)) for i in range(32)]
    summed = hashed.groupBy(*keys).agg(F.count("_p").alias("_n"), *[x.alias(f"_s{i}") for i, x in enumerate(exact + pairs)])
    sums = [F.coalesce(f"_s{i}", F.lit(0)) for i in range(len(exact) + 32)]
    counts = [half(x) for x in sums[len(exact):] for half in halves]
    return summed.select(*keys, F.array("_n", *[x.bitwiseAND(LOW) for x in sums[:len(exact)]], *counts).alias("sums"))


def combined(a: Column, b: Column, remove: bool = False) -> Column:
    """Fingerprint of a text with the paragraphs of another added, or removed."""
    return F.zip_with(a, b, lambda x, y: (x - y if remove else x + y).bitwiseAND(LOW))


def as_text(sums: Column) -> Column:
    """A fingerprint as hexadecimal text, eight digits a sum."""
    return F.array_join(F.transform(sums, lambda s: F.lpad(F.hex(s), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are: 1 for equal ones, about 0 without common paragraphs.

    A bit that is 1 counts +1 and one that is 0 counts -1, so the mean square
    of a vector estimates its number of paragraphs, and that of a difference
    the number of paragraphs that only one text has.
    """
    size = F.size(a)
    signed = lambda v: F.transform(F.slice(v, 2 + 2 * EXACT_HASHES, size), lambda c: 2 * c - v[0])
    square = lambda v: F.aggregate(v, F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    apart = square(F.zip_with(signed(a), signed(b), lambda x, y: x - y))
    both = square(signed(a)) + square(signed(b))
    near = F.when(both > 0, 1 - apart / both).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), near)))


def compare_edits(rows: DataFrame) -> DataFrame:
    """Fingerprint texts and tell how alike each is to its edited version and to its neighbour.

    ``rows`` has doc_id, text, edited and next_text; null texts count as empty.
    """
    edited = F.coalesce("edited", F.lit(""))
    versions = F.array(*[F.struct(F.lit(i).alias("version"), digest.alias("digest"), F.coalesce(text, F.lit("")).alias("text"))
                         for i, (text, digest) in enumerate([("text", F.length("text").cast("string")),
                                                             ("edited", F.sha2(edited, 256)), ("next_text", F.lit(None))])])
    made = fingerprints(rows.select("doc_id", F.inline(versions)), ["doc_id", "version", "digest"])
    pick = lambda i, column: F.max_by(column, F.when(F.col("version") == i, 1))
    together = made.groupBy("doc_id").agg(
        pick(0, "digest").alias("n_chars"), pick(1, "digest").alias("edited_sha256"),
        pick(0, "sums").alias("own"), pick(1, "sums").alias("changed"), pick(2, "sums").alias("next"))
    own, changed = F.col("own"), F.col("changed")
    return together.select("doc_id", F.coalesce(F.col("n_chars").cast("long"), F.lit(0)).alias("n_chars"), "edited_sha256",
                           as_text(own).alias("fingerprint"), as_text(changed).alias("edited_fingerprint"),
                           likeness(own, changed).alias("near_edited"), likeness(own, F.col("next")).alias("near_next"))
