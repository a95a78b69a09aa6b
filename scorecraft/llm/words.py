"""Words, word hashes and shingles of whole Arrow batches of texts, computed with numpy on the UTF-8 bytes.

A *word* is a longest run of bytes that an :class:`Alphabet` admits. Letters A-Z are lower-cased
first; bytes above 0x7F always belong to the code point they encode, so an alphabet treats all
non-ASCII code points alike. Hashes are 64-bit, depend on the word's bytes only and are the same
in every process, so they can be joined, stored and compared across machines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PIECE = 1 << 17                       # bytes hashed at a time: the working arrays stay in the CPU cache
_BASE = 0x9E3779B97F4A7C15             # odd, so it has an inverse modulo 2**64
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POW = _powers(_BASE, _PIECE)
_INV = _powers(pow(_BASE, -1, 1 << 64), _PIECE)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _U(0xA24BAED4963EE407))
_PLACE = mix(np.arange(1, 65, dtype=np.uint64) * _U(0x9FB21C651E98DF25)) | _U(1)


@dataclass(frozen=True)
class Alphabet:
    """Which bytes form words. ``admits[b]`` is True for bytes inside a word."""

    admits: np.ndarray
    codes: np.ndarray                  # hash code of each byte, lower-cased; 0 outside words

    @staticmethod
    def without(separators: bytes) -> Alphabet:
        admits = np.ones(256, dtype=bool)
        admits[np.frombuffer(separators, np.uint8)] = False
        codes = _BYTE.copy()
        codes[65:91] = _BYTE[97:123]
        codes[~admits] = 0
        return Alphabet(admits, codes)


#: Everything but blanks: ``[^\x20\x09-\x0D]+``.
SPACED = Alphabet.without(bytes([32, *range(9, 14)]))
#: Digits, letters and all non-ASCII code points: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`` on lower-cased text.
PLAIN = Alphabet.without(bytes([*range(0, 48), *range(58, 65), *range(91, 97), *range(123, 128)]))


@dataclass
class Words:
    """Words of a batch of texts. Words of text i are ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray                 # first byte of each word in ``data``
    data: np.ndarray                   # UTF-8 bytes of all texts
    offsets: np.ndarray                # bytes of text i are data[offsets[i]:offsets[i + 1]]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.bounds[i]:self.bounds[i + 1]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array, and where each text starts and ends. Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _hash_words(data: np.ndarray, starts: np.ndarray, alphabet: Alphabet) -> np.ndarray:
    """Polynomial hash of each word modulo 2**64, scrambled. Separators add nothing to the sums."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        first = int(starts[i])
        j = int(np.searchsorted(starts, first + _PIECE, "left"))
        end = int(starts[j]) if j < len(starts) else len(data)
        if end - first > _PIECE:       # the last word (with what follows it) does not fit: take it by itself
            j -= 1
            if j == i:
                stop = first + int(np.argmin(alphabet.admits[data[first:end]])) if not alphabet.admits[
                    data[first:end]].all() else end
                if stop - first <= _PIECE:
                    codes = alphabet.codes[data[first:stop]]
                    out[i] = (codes * _POW[:stop - first]).sum(dtype=np.uint64)
                else:
                    word = data[first:stop].tobytes().lower()
                    out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
                i += 1
                continue
            end = int(starts[j])
        at = starts[i:j] - first
        sums = np.add.reduceat(alphabet.codes[data[first:end]] * _POW[:end - first], at)
        out[i:j] = sums * _INV[at]
        i = j
    return mix(out)


def split_words(texts: pa.Array, alphabet: Alphabet = SPACED) -> Words:
    data, offsets = text_bytes(texts)
    inside = alphabet.admits[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]      # a word never runs on into the next text
    starts = np.flatnonzero(begins)
    return Words(_hash_words(data, starts, alphabet), np.searchsorted(starts, offsets), starts, data, offsets)


def hash_phrase(phrase: str, alphabet: Alphabet = SPACED) -> np.ndarray:
    """Hashes of the words of one text."""
    return split_words(pa.array([phrase]), alphabet).hashes


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, in order, and their bounds per text.

    A text with fewer words (but at least one) has a single run: all its words.
    """
    n, counts = len(hashes), np.diff(bounds)
    runs = np.zeros(n, dtype=np.uint64)
    for j in range(min(size, n)):
        runs[:n - j] += hashes[j:] * _PLACE[j]
    keep = np.ones(n, dtype=bool)
    for j in range(1, size):
        keep[bounds[1:][counts >= j] - j] = False
    short = (counts > 0) & (counts < size)
    at = bounds[:-1][short]
    if len(at):
        whole = np.full(len(at), size, dtype=np.uint64)
        for j in range(size - 1):
            more = counts[short] > j
            whole[more] += hashes[at[more] + j] * _PLACE[j]
        runs[at], keep[at] = whole, True
    sizes = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    return mix(runs[keep]), np.concatenate([[0], np.cumsum(sizes)])


def slices(texts: pa.Array, max_bytes: int = 2 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut a batch into runs of texts of at most ``max_bytes`` (or one text): bounds what numpy needs at once."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    i = 0
    while i < len(texts):
        base = ends[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(ends, base + max_bytes, "right")))
        yield i, texts.slice(i, j - i)
        i = j
