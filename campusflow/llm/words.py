"""Word tables of Arrow text columns: word positions and fingerprints computed with numpy.

A batch of texts is one byte buffer, so words are found and fingerprinted for all of its texts
at once. UTF-8 keeps every byte of a non-ASCII character above 0x7F, so classes of ASCII
characters can be tested byte by byte.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are scanned in slices of about this many bytes, which bounds the memory of a task;
# a longer text is a slice of its own.
SLICE_BYTES = 2 << 20

# Places of a word that have values of their own for each byte.
PLACES = 16
_LETTER_VALUE = np.random.default_rng(20240607).integers(0, 2**64, PLACES * 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def byte_class(members: bytes) -> np.ndarray:
    """A 256-entry truth table of the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return table


# ASCII white space; everything else belongs to a word.
PLAIN_WORD = ~byte_class(b" \t\n\x0b\x0c\r")
# Digits, lower-case letters and non-ASCII characters, after A-Z have been lower-cased.
FOLDED_WORD = byte_class(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scatter 64-bit values; different seeds give independent fingerprints."""
    x = values + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class WordTable:
    """The words of a slice of texts.

    ``bounds[i]:bounds[i + 1]`` are the words of text i; ``starts`` and ``ends`` are byte
    positions in ``data``; text i lies at ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit fingerprint of each word's bytes.

        Each letter has a random value for each of the first places, and further ones have it times
        a random factor, so no pattern of letters cancels out in the sum, however long the word.
        """
        place = np.arange(len(self.data), dtype=np.int32)
        if len(self):
            lengths = np.diff(self.starts, append=len(self.data))
            place[self.starts[0]:] -= np.repeat(self.starts.astype(np.int32), lengths)
        far = np.flatnonzero(place >= PLACES)
        factors = mix(place[far].astype(np.uint64) // np.uint64(PLACES)) | np.uint64(1)
        place &= PLACES - 1
        place <<= 8
        place |= self.data
        values = _LETTER_VALUE[place]
        values[far] *= factors
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(values, out=sums[1:])
        return mix(sums[self.ends] - sums[self.starts])

    def windows(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The first words and fingerprints of all runs of ``n`` words within one text."""
        count = len(self) - n + 1
        if count <= 0:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        owner = self.owner()
        first = np.flatnonzero(owner[:count] == owner[n - 1:])
        total = np.zeros(count, dtype=np.uint64)
        for k in range(n):
            total *= _STEP
            total += hashes[k:k + count]
        return first, mix(total[first])

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its offsets; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut texts into runs of about ``limit`` bytes, each of at least one text."""
    start = 0
    while start < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = max(end, start + 1)
        yield start, end
        start = end


def word_table(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> WordTable:
    """Find the words of the texts that ``data`` holds end to end."""
    inside = is_word[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    before[offsets] = False
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return WordTable(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def release_memory() -> None:
    """Return freed memory to the system. Python workers serve one stage after another and would
    keep what the largest batch of any of them took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def word_tables(texts: pa.Array, is_word: np.ndarray = PLAIN_WORD, fold: bool = False,
                limit: int = SLICE_BYTES) -> Iterator[WordTable]:
    """Word tables of a text column, slice by slice; ``fold`` lower-cases A-Z first."""
    data, offsets = text_bytes(texts)
    for start, end in slices(offsets, limit):
        part = data[offsets[start]:offsets[end]]
        yield word_table(LOWER[part] if fold else part,
                         offsets[start:end + 1] - offsets[start], is_word)


def list_array(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """A list column whose rows take the next ``counts`` values."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)
