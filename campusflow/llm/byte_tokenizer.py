"""Byte-level BPE encoding and decoding with a segment tree over byte positions.

A text is cut by the vocabulary's split pattern and every piece is encoded on its own, so each
distinct piece is encoded once by a task. Within a piece, the tree's leaf ``i`` holds the rank
of the pair of neighbours whose left part starts at byte ``i``, together with ``i`` itself: the
root is the leftmost pair of the lowest rank. A merge changes three leaves, each in logarithmic
time, so a piece of any length takes n log n steps. The trees of short pieces lie side by side
in one array and take their merges together.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.piece_tokenizer import gather
from campusflow.llm.words import list_array, release_memory, slices, text_bytes

# The split pattern that belongs to the rank files.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Letters and digits newer than the Unicode version of that pattern, which takes them for symbols.
NEWER = ("[\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4"
         "\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959"
         "\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB"
         "\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
         "\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF"
         "\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191"
         "\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24"
         "\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE"
         "\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
         "\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
         "\U000323B0-\U00033479\U0003D000-\U0003FC3F]")
LATE = re.compile("[\u0558-\U0010FFFF]")
SYMBOL = "\u2588"
NO_PAIR = 2**62
POSITION_BITS = 32
# Pieces of at most this many bytes are merged side by side.
SHORT_BYTES = 64
# Characters of the pieces that a task remembers; its memory is cleared when it is full.
REMEMBERED_LENGTH = 1 << 20
# Text encoded at once, characters of a text that are cut into pieces by one call, pieces of a
# longer text encoded at once, and ids decoded at once.
SLICE_BYTES = 1 << 20
WHOLE_LENGTH = 1 << 20
RUN_PIECES = 200_000
SLICE_IDS = 1 << 18


def read_ranks(table: bytes) -> dict[bytes, int]:
    """The rank of each token's bytes from the lines ``base64 rank`` of a rank file."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in table.splitlines() if line.strip())}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece: the leftmost pair of the lowest rank merges until none is left."""
    n = len(piece)
    size = 1 << max(n - 1, 1).bit_length()
    tree = array("q", [NO_PAIR]) * (2 * size)
    # A part starts at each live position; these are the starts of the parts beside it.
    after = array("q", range(1, n + 2))
    before = array("q", range(-1, n))

    def pair(i: int) -> int:
        """The leaf of the pair whose left part starts at ``i``."""
        middle = after[i]
        if middle >= n:
            return NO_PAIR
        rank = ranks.get(piece[i:after[middle]])
        return NO_PAIR if rank is None else rank << POSITION_BITS | i

    def put(i: int, value: int) -> None:
        node = i + size
        tree[node] = value
        while node > 1:
            value = min(value, tree[node ^ 1])
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value

    for i in range(n - 1):
        tree[size + i] = pair(i)
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] != NO_PAIR:
        left = tree[1] & (1 << POSITION_BITS) - 1
        gone = after[left]
        after[left] = after[gone]
        if after[gone] < n:
            before[after[gone]] = left
        put(gone, NO_PAIR)
        put(left, pair(left))
        if left:
            put(before[left], pair(before[left]))
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:after[start]]])
        start = after[start]
    return ids


class Vocabulary:
    """The ranks of a vocabulary, which are its token ids, and the pairs that merge."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        # Every way to cut a token into two tokens is a pair that merges into it.
        pairs = {left << POSITION_BITS | right: rank for token, rank in ranks.items()
                 for k in range(1, len(token))
                 if (left := ranks.get(token[:k])) is not None
                 and (right := ranks.get(token[k:])) is not None}
        # An open hash table: a pair lies at its slot or, where that is taken, further on.
        self.bits = (4 * len(pairs) + 4).bit_length()
        self.keys = np.full((1 << self.bits) + 1, -1, dtype=np.int64)
        self.merged = np.zeros((1 << self.bits) + 1, dtype=np.int64)
        keys = np.fromiter(pairs, np.int64, len(pairs))
        merged = np.fromiter(pairs.values(), np.int64, len(pairs))
        slot, self.tries = self._slot(keys), 0
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.merged[slot[placed]] = merged[placed]
            keys, merged = keys[~placed], merged[~placed]
            slot = (slot[~placed] + 1) & (1 << self.bits) - 1
            self.tries += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                >> np.uint64(64 - self.bits)).astype(np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair of ids merges into, -1 where it doesn't."""
        keys = left << POSITION_BITS | right
        slot = self._slot(keys)
        found = np.where(self.keys[slot] == keys, self.merged[slot], -1)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != -1))
        for _ in range(self.tries):
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) & (1 << self.bits) - 1
            at = self.keys[slot[open_]]
            hit = at == keys[open_]
            found[open_[hit]] = self.merged[slot[open_[hit]]]
            open_ = open_[~hit & (at != -1)]
        return found


def merge_short(pieces: list[bytes], vocab: Vocabulary, size: int) -> list[bytes]:
    """The packed ids of pieces of 2 to ``size`` bytes, a power of two, whose trees merge
    together."""
    count = len(pieces)
    lengths = np.fromiter(map(len, pieces), np.int64, count)
    # One row of ``size + 1`` positions for each piece; its last one is never live.
    width = size + 1
    live = np.arange(width) < lengths[:, None]
    ids = np.full((count, width), -1, dtype=np.int64)
    ids[live] = vocab.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
    after = np.minimum(np.arange(width) + 1, lengths[:, None]).ravel()
    before = np.tile(np.arange(width) - 1, count)
    merged = np.full((count, size), -1, dtype=np.int64)
    pairs = live[:, 1:]
    merged[pairs] = vocab.merge(ids[:, :-1][pairs], ids[:, 1:][pairs])
    tree = np.full((count, 2 * size), NO_PAIR, dtype=np.int64)
    tree[:, size:] = np.where(merged < 0, NO_PAIR, merged << POSITION_BITS | np.arange(size))
    level = size
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2],
                                               tree[:, level + 1:2 * level:2])
        level //= 2
    tree, ids = tree.ravel(), ids.ravel()
    row = np.arange(count)
    while True:
        best = tree[row * 2 * size + 1]
        row, best = row[best != NO_PAIR], best[best != NO_PAIR]
        if not len(row):
            break
        base, end = row * width, lengths[row]
        left, new = best & (1 << POSITION_BITS) - 1, best >> POSITION_BITS
        gone = after[base + left]
        right = after[base + gone]
        previous = before[base + left]
        after[base + left] = right
        before[base + right] = left
        ids[base + left], ids[base + gone] = new, -1
        # The pairs to the left and right of the new part; the one that started at ``gone`` ends.
        some, other = right < end, previous >= 0
        to_right = np.full(len(row), -1, dtype=np.int64)
        to_right[some] = vocab.merge(new[some], ids[(base + right)[some]])
        from_left = vocab.merge(ids[(base + previous)[other]], new[other])
        leaf = np.concatenate([gone, left, previous[other]])
        value = np.concatenate([np.full(len(row), -1), to_right, from_left])
        node = leaf + size
        root = np.concatenate([row, row, row[other]]) * 2 * size
        tree[root + node] = np.where(value < 0, NO_PAIR, value << POSITION_BITS | leaf)
        for _ in range(size.bit_length() - 1):
            low = np.minimum(tree[root + node], tree[root + (node ^ 1)])
            node >>= 1
            tree[root + node] = low
    ids = ids.reshape(count, width)
    ends = np.cumsum(4 * (ids >= 0).sum(axis=1)).tolist()
    flat = ids[ids >= 0].astype("<u4").tobytes()
    return [flat[start:end] for start, end in zip([0, *ends], ends, strict=False)]


class Encoder:
    """Encodes texts by a vocabulary and a split pattern; pieces seen before are looked up."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import regex

        self.vocab = Vocabulary(ranks)
        self.pattern = regex.compile(pattern)
        self.newer = re.compile(NEWER)
        # The ids of each piece, packed as they are joined: four bytes each.
        self.known: dict[str, bytes] = {}
        self.known_length = 0

    def _runs(self, text: str) -> Iterator[list[str]]:
        """The pieces of a text, those of a long one in several lists."""
        if not text.isascii() and LATE.search(text) and self.newer.search(text):
            spans = (m.span() for m in self.pattern.finditer(self.newer.sub(SYMBOL, text)))
            found = (text[start:end] for start, end in spans)
        elif len(text) > WHOLE_LENGTH:
            found = (m[0] for m in self.pattern.finditer(text))
        else:
            yield self.pattern.findall(text)
            return
        while pieces := list(islice(found, RUN_PIECES)):
            yield pieces

    def _learn(self, pieces: set[str]) -> None:
        """Encode the pieces that are not known yet."""
        if self.known_length > REMEMBERED_LENGTH:
            self.known, self.known_length = {}, 0
        by_size: dict[int, tuple[list[str], list[bytes]]] = {}
        for piece in pieces - self.known.keys():
            data = piece.encode()
            self.known_length += len(piece)
            rank = self.vocab.ranks.get(data)
            if rank is not None:
                self.known[piece] = rank.to_bytes(4, "little")
            elif len(data) > SHORT_BYTES:
                self.known[piece] = np.array(merge_bytes(data, self.vocab.ranks), "<u4").tobytes()
            else:
                names, some = by_size.setdefault(1 << (len(data) - 1).bit_length(), ([], []))
                names.append(piece)
                some.append(data)
        for size, (names, some) in by_size.items():
            self.known.update(zip(names, merge_short(some, self.vocab, size), strict=True))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each has."""
        done, counts = [], np.zeros(len(texts), dtype=np.int64)
        waiting, owners = [], []

        def finish() -> None:
            self._learn(set(chain.from_iterable(waiting)))
            for owner, pieces in zip(owners, waiting, strict=True):
                ids = b"".join(map(self.known.__getitem__, pieces))
                counts[owner] += len(ids) // 4
                done.append(ids)
            waiting.clear()
            owners.clear()

        for i, text in enumerate(texts):
            for pieces in self._runs(text):
                waiting.append(pieces)
                owners.append(i)
                if len(pieces) == RUN_PIECES:
                    finish()
        finish()
        return np.frombuffer(b"".join(done), dtype="<i4"), counts


def encode(docs: DataFrame, rank_table: bytes, text: str = "text", out: str = "ids",
           pattern: str = PATTERN) -> DataFrame:
    """Add the column ``out`` with the ids of each text, without special tokens.

    ``rank_table`` is the rank file's content, which is sent to the tasks: executors need not
    see its path. A null or empty text has no ids. A column of that name is replaced.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(read_ranks(rank_table), pattern)
        release_memory()
        for texts in batches:
            parts = []
            for start, end in slices(text_bytes(texts)[1], SLICE_BYTES):
                ids, counts = encoder.encode(texts[start:end].fill_null("").to_pylist())
                parts.append(list_array(pa.array(ids), counts))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
            del parts
            release_memory()

    return docs.withColumn(out, F.arrow_udf(run, "array<int>")(F.col(text)))


def _id_slices(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids of rows end to end and each row's count, about ``SLICE_IDS`` ids at a time."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    for start, end in slices(np.append(0, np.cumsum(sizes)), SLICE_IDS):
        yield (lists[start:end].flatten().to_numpy(zero_copy_only=False).astype(np.int64),
               sizes[start:end])


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A column whose rows take the next ``sizes`` bytes."""
    ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes),
                                 [None, pa.py_buffer(ends), pa.py_buffer(data)])


@lru_cache(maxsize=1)
def _token_bytes(rank_table: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens end to end, and where each token starts and how long it is."""
    tokens = {rank: token for token, rank in read_ranks(rank_table).items()}
    tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    lengths = np.array([len(t) for t in tokens], dtype=np.int64)
    return np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths


# ``decode`` and ``pack`` take one batch at a time, so that Spark runs both in the same Python worker.
def decode(docs: DataFrame, rank_table: bytes, ids: str = "ids", out: str = "decoded"
           ) -> DataFrame:
    """Add the column ``out`` with the bytes that each list of ids stands for.

    They are the UTF-8 bytes of the text if the list is whole; a part of it may begin or end
    within a character. A null list gives no bytes. A column of that name is replaced.
    """

    def run(lists: pa.Array) -> pa.Array:
        data, starts, lengths = _token_bytes(rank_table)
        release_memory()
        parts = []
        for some, counts in _id_slices(lists):
            ends = np.append(0, np.cumsum(lengths[some]))[np.append(0, np.cumsum(counts))]
            parts.append(_binary(data[gather(starts[some], lengths[some])], np.diff(ends)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return docs.withColumn(out, F.arrow_udf(run, "binary")(F.col(ids)))


def pack(docs: DataFrame, ids: str = "ids", out: str = "packed") -> DataFrame:
    """Add the column ``out`` with each list of ids as little-endian unsigned 32-bit integers,
    the form that training jobs map into memory. A null list gives no bytes."""

    def run(lists: pa.Array) -> pa.Array:
        parts = [_binary(some.astype("<u4").view(np.uint8), 4 * counts)
                 for some, counts in _id_slices(lists)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return docs.withColumn(out, F.arrow_udf(run, "binary")(F.col(ids)))
