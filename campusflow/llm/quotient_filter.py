"""Counting quotient filters: compact, lossless counters of word runs that merge like sorted lists.

A run of words is a row of 64-bit word ids. Its first id is permuted by the others, which spreads
runs that begin with a common word evenly and can be undone. The permuted value is then cut in
two: the quotient says in which range and slot the run lies and is not stored with it, and the
remainder is stored whole. A filter is one row of packed arrays; its runs are sorted, so filters
of the same range merge in order, and a merged filter can be cut into finer ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from campusflow.llm.words import mix

FILTER = ("words int, range long, share long, slots binary, remainders binary, counts binary, "
          "large_counts binary")
_ODD = np.uint64(0x9E3779B97F4A7C15)
# Counts from here on are stored apart, as eight bytes.
LARGE = 255


def _spread(ids: np.ndarray) -> np.ndarray:
    """What the first id of each run is permuted by: a digest of its other ids."""
    total = np.zeros(ids.shape[1], dtype=np.uint64)
    for column in ids[1:]:
        total = mix(total * _ODD + column)
    return total


def permute(ids: np.ndarray) -> np.ndarray:
    """Permute runs, one column per run; permuting twice gives the runs again."""
    return np.concatenate([ids[:1] ^ _spread(ids), ids[1:]])


def combine(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct permuted runs in order, with their counts added up."""
    if not len(counts):
        return keys, counts
    order = np.argsort(keys[0])
    ordered = keys[:, order]
    same = ordered[:, 1:] == ordered[:, :-1]
    if (same[0] & ~same.all(axis=0)).any():
        # Different runs share a first value, so equal ones may not lie side by side yet.
        order = np.lexsort(keys[::-1])
        ordered = keys[:, order]
        same = ordered[:, 1:] == ordered[:, :-1]
    starts = np.flatnonzero(np.append(True, ~same.all(axis=0)))
    return ordered[:, starts], np.add.reduceat(counts[order], starts)


def pack(keys: np.ndarray, counts: np.ndarray, bits: int) -> tuple[bytes, ...]:
    """Pack sorted runs whose first ``bits`` bits are known from their range."""
    # Slots take the bits up to a whole byte, and further bytes while runs outnumber slots.
    slot_bits = -bits % 8
    while slot_bits + bits < 56 and (1 << slot_bits + 8) <= len(counts):
        slot_bits += 8
    rest = 64 - bits - slot_bits
    slot = keys[0] >> np.uint64(rest) if rest < 64 else np.zeros(len(counts), dtype=np.uint64)
    slot &= np.uint64((1 << slot_bits) - 1)
    first = np.ascontiguousarray(keys[0]).view(np.uint8).reshape(-1, 8)[:, :rest // 8]
    return (np.bincount(slot.astype(np.int64), minlength=1 << slot_bits).astype("<u4").tobytes(),
            first.tobytes() + keys[1:].tobytes(),
            np.minimum(counts, LARGE).astype(np.uint8).tobytes(),
            counts[counts >= LARGE].astype("<i8").tobytes())


def unpack(words: int, number: int, bits: int, slots: bytes, remainders: bytes, counts: bytes,
           large_counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The permuted runs and counts of the filter of range ``number``."""
    count = np.frombuffer(counts, dtype=np.uint8).astype(np.int64)
    count[count == LARGE] = np.frombuffer(large_counts, dtype="<i8")
    in_slot = np.frombuffer(slots, dtype="<u4")
    slot_bits = len(in_slot).bit_length() - 1
    rest = 64 - bits - slot_bits
    first = np.zeros((len(count), 8), dtype=np.uint8)
    first[:, :rest // 8] = np.frombuffer(remainders, np.uint8, len(count) * rest // 8) \
        .reshape(len(count), -1)
    keys = np.empty((words, len(count)), dtype=np.uint64)
    keys[0] = first.view(np.uint64).ravel()
    if rest < 64:
        slot = np.repeat(np.arange(len(in_slot), dtype=np.uint64), in_slot)
        keys[0] |= (np.uint64(number << slot_bits) | slot) << np.uint64(rest)
    keys[1:] = np.frombuffer(remainders, np.uint64, offset=len(count) * rest // 8) \
        .reshape(words - 1, -1) if words > 1 else 0
    return keys, count


def cut(keys: np.ndarray, counts: np.ndarray, number: int, bits: int, more_bits: int, share: int
        ) -> pa.RecordBatch:
    """The filters of the ``2 ** more_bits`` parts of range ``number``, but for empty ones."""
    parts = 1 << more_bits
    first = [(number * parts + i) << 64 - bits - more_bits for i in range(parts)]
    at = np.append(np.searchsorted(keys[0], np.array(first, dtype=np.uint64)),
                   len(counts)).tolist()
    rows = [(len(keys), number * parts + i, share,
             *pack(keys[:, at[i]:at[i + 1]], counts[at[i]:at[i + 1]], bits + more_bits))
            for i in range(parts) if at[i] < at[i + 1]]
    types = [pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)],
        [column.split()[0] for column in FILTER.split(", ")])


class Plan:
    """How filters of ``blocks`` blocks of text are merged, a block's worth of runs at a time.

    Every merge takes at most ``fan`` filters' worth of parts: in each round ranges become
    ``2 ** bits`` times finer and filters that many times fewer, until one filter is left of each
    range. So the number of filters grows with the text, not with its square.
    """

    def __init__(self, blocks: int, fan: int = 1024):
        self.rounds = 1
        while fan ** self.rounds < blocks:
            self.rounds += 1
        self.bits = 0
        while 1 << self.bits * self.rounds < blocks:
            self.bits += 1

    def filters(self, ids: np.ndarray, number: int) -> pa.RecordBatch:
        """The filters of one block's runs, given as one column of word ids per run. ``number``
        is the block's number within its task."""
        share = (TaskContext.get().partitionId() + number) % (1 << self.bits * (self.rounds - 1))
        keys, counts = combine(permute(ids), np.ones(ids.shape[1], dtype=np.int64))
        return cut(keys, counts, 0, 0, self.bits, share)

    def merge(self, filters: DataFrame, least: int) -> DataFrame:
        """(ids, n) of all runs that are found ``least`` times or more."""
        for done in range(1, self.rounds + 1):
            filters = self._round(filters, done, least)
        return filters

    def _round(self, filters: DataFrame, done: int, least: int) -> DataFrame:
        bits, known, last = self.bits, self.bits * done, done == self.rounds

        def run(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = []
            for batch in group:
                for row in batch.to_pylist():
                    words, number, share = row["words"], row["range"], row["share"]
                    parts.append(unpack(words, number, known, row["slots"], row["remainders"],
                                        row["counts"], row["large_counts"]))
            keys, counts = combine(np.concatenate([k for k, _ in parts], axis=1),
                                   np.concatenate([c for _, c in parts]))
            if not last:
                yield cut(keys, counts, number, known, bits, share >> bits)
                return
            often = counts >= least
            ids = np.ascontiguousarray(permute(keys[:, often]).T).view(np.int64)
            ends = np.arange(len(ids) + 1, dtype=np.int32) * words
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(ends, ids.ravel()), pa.array(counts[often])],
                ["ids", "n"])

        return filters.groupBy("words", "range", "share").applyInArrow(
            run, "ids array<long>, n long" if last else FILTER)
