"""Words of many texts at once, as numpy arrays over an Arrow column's bytes.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return. Those six are single bytes in UTF-8, so words
are found on bytes without decoding. Words and word sequences are compared by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)

#: Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 19


def mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """Hash of the pair (a, b), element by element."""
    h = (a ^ (a >> _SHIFT)) * _ODD
    h ^= h >> np.uint64(32)
    h += b
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(31)
    return h


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes separate words."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row and the offset of each text; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words of consecutive texts: byte range, hash and text number of each word."""

    data: np.ndarray      # bytes of the texts
    offsets: np.ndarray   # start of each text in data, and the end
    start: np.ndarray     # first byte of each word
    end: np.ndarray       # byte after each word
    hash: np.ndarray      # 64-bit hash of each word
    first: np.ndarray     # number of words before each text, and their total

    @property
    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """Number of the text that holds each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every k consecutive words of one text, and the number of each one's first word."""
        h, have, done = self.hash, 1, 0
        out = None
        # windows of 1, 2, 4, ... words are joined up as k's binary digits ask
        while have <= k:
            if k & have:
                part = h[done:]
                out = part.copy() if out is None else mix(out[:len(part)], part)
                done += have
            if 2 * have <= k:
                h = mix(h[:max(0, len(h) - have)], h[have:])
            have *= 2
        fits = np.repeat(self.first[1:] - k, self.counts)[:len(out)] >= np.arange(len(out))
        where = np.flatnonzero(fits)
        return out[where], where


def _eight(eights: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    word, bits = at >> 3, ((at & 7) << 3).astype(np.uint64)
    high = eights[word + 1] << (np.uint64(63) - bits) << np.uint64(1)
    return (eights[word] >> bits) | high


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes from each start to each end."""
    eights = np.concatenate([data, np.zeros(16 - len(data) % 8, np.uint8)]).view("<u8")
    length = end - start
    h = mix(_eight(eights, start) & _MASKS[np.minimum(length, 8)], length.astype(np.uint64))
    rest, at = np.flatnonzero(length > 8), 8
    while len(rest):
        left = length[rest] - at
        h[rest] = mix(h[rest], _eight(eights, start[rest] + at) & _MASKS[np.minimum(left, 8)])
        rest, at = rest[left > 8], at + 8
    return h


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of ``texts``; ``lower`` folds A-Z to a-z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = data + ((data - np.uint8(65) < 26).view(np.uint8) << np.uint8(5))
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~is_space(data)
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    borders = offsets[1:-1]
    touching = borders[inside[borders] & inside[borders + 1]]  # a word ends where the next text begins with one
    begins[touching] = ends[touching] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    h = hash_ranges(data, start, end)
    return Words(data, offsets, start, end, h, np.searchsorted(start, offsets))


def number_distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different key stands first in sorted order, and the number of each key's kind.

    ``keys[first]`` are the sorted distinct keys, and ``keys[first][kind]`` are the keys again.
    """
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    kind = np.empty(len(keys), np.int64)
    kind[order] = np.cumsum(new) - 1
    return order[new], kind


def distinct_per_text(keys: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of each text, one text after the other, and each text's number of them.

    ``text`` holds the text number of each key, in ascending order.
    """
    keys, cut = keys.copy(), np.searchsorted(text, np.arange(n_texts + 1))
    for a, b in zip(cut[:-1].tolist(), cut[1:].tolist()):
        keys[a:b].sort()
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return keys[new], np.bincount(text[new], minlength=n_texts)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``SLICE_BYTES`` of text each."""
    size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).cumsum()
    at = 0
    while at < len(batch):
        upto = (size[at - 1] if at else 0) + SLICE_BYTES
        to = max(at + 1, int(np.searchsorted(size, upto, "right")))
        yield batch.slice(at, to - at)
        at = to
