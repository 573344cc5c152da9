"""Byte-pair encoding and decoding of whole texts.

Two neighbouring bytes that no vocabulary token holds side by side can never
end up in one token. Where the second of them is white space, or punctuation
after a letter, the tokenizer's own word splitting is the same on both sides
too, so the text can be cut there, the fragments encoded on their own and their
ids joined up. Each different fragment of a slice of texts is encoded once:
plain words all together, the others one by one.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.llm.words import hash_ranges, is_space, number_distinct, slices, text_bytes
from harvestkit.session import ship_package

#: Bytes of fragments, and of their ids, that a worker remembers before it forgets those not asked for since.
REMEMBERED = 12 << 20
#: What an entry of a dictionary of bytes takes besides its contents, about.
ENTRY = 180


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """Text of the tokenizer file ``name`` in ``folder`` (default: the folder in TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from U+0100 on, in order.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


#: Bytes of plain words in lower case; the last one of a word is written as a byte that none of them uses.
PLAIN_BYTES = frozenset(b"abcdefghijklmnopqrstuvwxyz,.\xc3" + bytes(range(0x80, 0xC0)))
LAST = bytes.maketrans(b"abcdefghijklmnopqrstuvwxyz,." + bytes(range(0x80, 0xC0)),
                       b"ABCDEFGHIJKLMNOPQRSTUVWXYZ[]" + bytes(range(0x40)).replace(b",", b"^").replace(b".", b"_"))
#: Punctuation that begins a new word after a letter; an apostrophe may not.
STOPS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _table(members: bytes) -> np.ndarray:
    """For each byte, whether it is one of ``members``."""
    return np.isin(np.arange(256), list(members))


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Remembered(dict):
    """Values by key, made when first asked for; those no longer asked for are forgotten, which bounds the memory."""

    def __init__(self, make: Callable[[bytes], bytes], limit: int = REMEMBERED):
        super().__init__()
        self.make, self.limit, self.used, self.older = make, limit, 0, {}

    def __missing__(self, key: bytes) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if self.used > self.limit:
            self.older, self.used = dict(self), 0
            self.clear()
        self.used += len(key) + len(value) + ENTRY
        self[key] = value
        return value


class FragmentEncoder:
    """Encodes texts by cutting them into fragments where no token can lie across."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        told = json.loads(spec)
        added = told.get("added_tokens", [])
        if any(t["lstrip"] or t["rstrip"] or any(c.isspace() for c in t["content"]) for t in added):
            raise ValueError("added tokens that take in white space can't be kept apart from it")
        self.added = [t["content"] for t in added]
        letters, suffix = byte_letters(), told["model"].get("end_of_word_suffix") or ""
        self.bytes_of = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            word = token if token in self.added else token.removesuffix(suffix)
            known = all(c in letters for c in word)
            self.bytes_of[i] = bytes(letters[c] for c in word) if known else word.encode()
        self.suffixed = bool(suffix)
        self.cuts = self._certain_cuts()
        self.words = self._word_encoding(suffix)
        self.others = Remembered(self._encode_other)
        # how the tokenizer itself splits and folds a plain word shows what it does with all of them
        self.spaced = len(self._pieces(" Zz")[0]) > 2      # a space before a word belongs to it
        self.lower = self._pieces("Zz")[0] == "zz"
        self.numbers = len(self._pieces("12")) == 1 and not suffix
        small, high = b"abcdefghijklmnopqrstuvwxyz", bytes(b for b in range(0x80, 0xC0) if b not in b"\x97\xb7")
        self.letter = _table(small + b"\xc3" + (b"" if self.lower else small.upper()))
        self.stop = _table(STOPS)
        self.after_c3 = _table(bytes(b for b in high if b >= 0x9F) if self.lower else high)

    def _certain_cuts(self) -> np.ndarray:
        """For each pair of bytes (first * 256 + second), whether a text is always cut between them."""
        inside = np.zeros(65536, bool)
        for word in self.bytes_of:
            b = np.frombuffer(word, np.uint8).astype(np.uint16)
            inside[(b[:-1] << 8) | b[1:]] = True
        second = np.tile(is_space(np.arange(256, dtype=np.uint8)), (256, 1))
        # where a word's last letter is marked, only an end after a plain letter is sure to be the word's own
        before = bytes(range(65, 91)) + bytes(range(97, 123)) if self.suffixed else bytes(range(0x21, 0x7F))
        second[np.ix_(list(before), list(STOPS))] = True
        return ~inside & second.ravel()

    def _bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the fragments of the texts begin, and the end of the last one."""
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = self.cuts[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        accented = np.flatnonzero(self.stop[data[2:]] & self.after_c3[data[1:-1]]) + 1
        cut[accented[data[accented - 1] == 0xC3] + 1] = True
        line = np.flatnonzero(data[1:-1] == 10) + 1  # a single newline is a word of its own
        cut[line[(data[line - 1] - np.uint8(0x21) < 0x5E) & (data[line + 1] < 0x80) & self.letter[data[line + 1]]] + 1] = True
        cut[offsets] = True
        return np.flatnonzero(cut)

    def _pieces(self, text: str) -> list[str]:
        """The words that the tokenizer splits ``text`` into before it merges pairs."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _word_encoding(self, suffix: str):
        """A fast encoding of lines that each hold a plain word.

        Ids of pair-merge vocabularies grow in the order of the merges. Where
        last letters are marked by a suffix, they are written as other bytes,
        see LAST.
        """
        from tiktoken import Encoding

        ranks, self.width = {}, np.zeros(len(self.bytes_of), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            word = self.bytes_of[i]
            if token in self.added or (suffix and not PLAIN_BYTES.issuperset(word)):
                continue
            if suffix and token.endswith(suffix):
                if word.endswith(b"\xc3"):  # never the last byte of a character
                    continue
                word = word[:-1] + word[-1:].translate(LAST)
            ranks[word] = i
            self.width[i] = len(word)
        return Encoding("words", pat_str="[^\n]+", mergeable_ranks=ranks, special_tokens={})

    def _encode_other(self, fragment: bytes) -> bytes:
        """Packed ids of a fragment that isn't a plain word."""
        text = fragment.decode("utf-8", "replace")
        word = (text.lower() if self.lower else text).strip().encode()
        if self.suffixed and text.strip().isalpha() and PLAIN_BYTES.issuperset(word):  # ends in an accented letter
            return packed(self.words._encode_single_piece(word[:-1] + word[-1:].translate(LAST)))
        if any(a in text for a in self.added):
            return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return packed([t.id for word in self._pieces(text) for t in self.tokenizer.model.tokenize(word)])

    def _folded(self, data: np.ndarray) -> np.ndarray:
        """``data`` with plain capitals in lower case, if the tokenizer folds them anyway."""
        if not self.lower:
            return data
        small = data + ((data - np.uint8(65) < 26).view(np.uint8) << np.uint8(5))
        small[1:] += ((data[:-1] == 0xC3) & (data[1:] - np.uint8(0x80) < 0x1F) & (data[1:] != 0x97)).view(np.uint8) << np.uint8(5)
        raw = small.tobytes()
        return data if any(a.lower().encode() in raw for a in self.added) else small  # added tokens are told apart by case

    def _encode_ranges(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the fragments between each start and end, where each one's begin among them, and their numbers."""
        high = np.zeros(len(data), bool)
        high[1:] = (data[:-1] == 0xC3) & self.after_c3[data[1:]]
        running = lambda x: np.concatenate([[0], np.cumsum(x)])
        strange, strange_number = running(~(self.letter[data] | high)), running(data - np.uint8(48) > 9)
        word = start + (data[start] == 0x20 if self.spaced else is_space(data[start]))
        plain = strange[end] == strange[word]
        if self.numbers:
            plain |= strange_number[end] == strange_number[word]
        plain &= word < end
        if self.suffixed:
            plain &= data[end - 1] < 0x80
        quick, slow = np.flatnonzero(plain), np.flatnonzero(~plain)

        # one line for each plain word
        first = (start if self.spaced else word)[quick]
        length = end[quick] - first
        after = np.cumsum(length + 1)
        lines = np.append(data, np.uint8(10))[np.repeat(first - after + length + 1, length + 1) + np.arange(after[-1] if len(after) else 0)]
        lines[after - 1] = 10
        if self.suffixed:
            lines[after - 2] = np.frombuffer(LAST, np.uint8)[lines[after - 2]]
        ids = self.words.encode_to_numpy(lines.tobytes().decode(), disallowed_special=())
        ends = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum(length)) + 1

        raw = data.tobytes()
        found = [self.others[raw[a:b]] for a, b in zip(start[slow].tolist(), end[slow].tolist())]
        size = np.empty(len(start), np.int64)
        size[quick], size[slow] = np.diff(ends, prepend=0), np.fromiter(map(len, found), np.int64, len(found)) // 4
        begin = np.empty(len(start), np.int64)
        begin[quick], begin[slow] = ends - size[quick], len(ids) + np.cumsum(size[slow]) - size[slow]
        return np.concatenate([ids, np.frombuffer(b"".join(found), "<u4")]), begin, size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's ids begin (and the end)."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, "<u4"), offsets
        data = self._folded(data)
        bounds = self._bounds(data, offsets)
        start, end = bounds[:-1], bounds[1:]
        first, which = number_distinct(hash_ranges(data, start, end))
        pool, begin, size = self._encode_ranges(data, start[first], end[first])
        sizes = size[which]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = pool[np.repeat(begin[which] - before[:-1], sizes) + np.arange(before[-1])]
        return ids, before[np.searchsorted(bounds, offsets)]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(spec: str) -> FragmentEncoder:
    """This process's encoder for a tokenizer file's text."""
    return FragmentEncoder(spec)


def encode_with(spark: SparkSession, spec: str) -> Callable[[Column], Column]:
    """A column function from text to token ids (array of int).

    Special tokens are recognised in texts but not added. A null or empty text
    has no ids. The vocabulary file is sent to the workers once.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(spec)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        enc, ids, offsets, total = encoder(shared.value), [], [np.zeros(1, np.int64)], 0
        for part in slices(pa.record_batch([texts], ["text"])):
            got, begin = enc.encode(part["text"])
            ids.append(got.view("<i4"))
            offsets.append(begin[1:] + total)
            total += len(got)
        values = np.concatenate(ids) if ids else np.zeros(0, "<i4")
        return pa.ListArray.from_arrays(pa.array(np.concatenate(offsets).astype(np.int32)), pa.array(values))
    return encode


def decode_with(spark: SparkSession, spec: str) -> Callable[[Column], Column]:
    """A column function from token ids back to text, special tokens included; null ids give an empty text."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(spec)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        enc = encoder(shared.value)
        ids, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
        return pa.array([enc.decode(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.string())
    # the coalesce also keeps Spark from encoding again inside this function
    return lambda ids: decode(F.coalesce(ids, F.array().cast("array<int>")))


def encode_documents(docs: DataFrame, spec: str) -> DataFrame:
    """Encode the text of each document (doc_id, text) and decode the ids again, in one pass.

    Gives ``doc_id``, ``ids`` and ``decoded``. A null text counts as empty;
    special tokens in texts are recognised, none are added.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(shared.value)
        for part in (p for batch in batches for p in slices(batch)):
            ids, begins = enc.encode(part["text"])
            texts = [enc.decode(ids[a:b]) for a, b in zip(begins[:-1].tolist(), begins[1:].tolist())]
            lists = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids.view("<i4")))
            yield pa.record_batch([part["doc_id"], lists, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")


def encoding_digests(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Encode every document's text, decode the ids again, and return counts and digests of both."""
    docs = encode_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_spec("byte_bpe_50k.json", folder))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
