"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

The vocabulary comes from a SentencePiece model file; texts are encoded here. No piece of such
a model holds a blank after another character, and no piece but the single character holds a
line feed, so no merge crosses those places: a text is cut there into words, each distinct word
is encoded once, and a text's ids are those of its words. All new words are encoded together.
Their symbols lie in one flat array. Each round finds, for every word, the best-ranked pair of
neighbours, merges its occurrences from the left, and compacts the array, until no pair is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.words import SLICE_BYTES, list_array, release_memory, slices, text_bytes

BLANK = "▁"
NO_PAIR = np.int64(2**62)
# Words remembered by a task; the memory is cleared when it is full.
REMEMBERED_WORDS = 100_000

_PARTS = re.compile(f"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n")


class Vocabulary:
    """The pieces of a BPE model with byte fallback, and the ranks of the pairs that merge."""

    def __init__(self, model: bytes):
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        self.end_id = source.eos_id()
        self.pieces = [source.id_to_piece(i) for i in ids]
        special = [source.is_control(i) or source.is_unknown(i) or source.is_byte(i) for i in ids]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(self.pieces)
                         if source.is_byte(i)}
        ranks = np.array([-source.get_score(i) for i in ids])
        # Runs of blanks share the last rank. They are cut at the end, longest piece first:
        # of up to k blanks, the first ``blank_fit[k]`` are one piece.
        blanks = [len(p) for p in self.ids if set(p) == {BLANK}]
        self.blank_fit = np.array([0] + [max(b for b in blanks if b <= k)
                                         for k in range(1, max(blanks) + 1)])
        if (any(re.search(f"[^{BLANK}]{BLANK}|\n.|.\n", p) for p in self.ids)
                or any(k - fit not in [0, *blanks] for k, fit in enumerate(self.blank_fit))
                or ranks[[self.ids[BLANK * k] for k in blanks]].min() < ranks.max()):
            raise ValueError("the model's pieces cross word boundaries")
        # Every way to cut a piece into two pieces is a pair that merges into it.
        pairs = {}
        for piece, i in self.ids.items():
            if set(piece) != {BLANK}:
                for k in range(1, len(piece)):
                    left, right = self.ids.get(piece[:k]), self.ids.get(piece[k:])
                    if left is not None and right is not None:
                        pairs[left << 32 | right] = i
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ids = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int64)
        self.pair_ranks = ranks[self.pair_ids].astype(np.int64)
        # The id of each character by its code point, -1 where the vocabulary lacks it.
        self.char_ids = np.full(0x110000, -1, dtype=np.int64)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
        # The bytes each id stands for when decoded.
        text = [b"" if special[i] else p.replace(BLANK, " ").encode()
                for i, p in enumerate(self.pieces)]
        for value, i in self.byte_ids.items():
            text[i] = bytes([value])
        self.text_lengths = np.array([len(t) for t in text], dtype=np.int64)
        self.text_starts = np.cumsum(self.text_lengths) - self.text_lengths
        self.text_data = np.frombuffer(b"".join(text), dtype=np.uint8)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank and the merged id of each pair; NO_PAIR where the two don't merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = (self.pair_keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.pair_ranks[at], NO_PAIR), self.pair_ids[at]


def _first_symbols(words: list[str], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """One symbol per character with the number of its word; unknown ones are their bytes.

    The id of a fallback byte is stored as ``-1 - id``, which never merges.
    """
    text = "".join(words)
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    symbols = vocab.char_ids[codes]
    unknown = np.flatnonzero(symbols < 0)
    if not len(unknown):
        return symbols, word
    spelled = [[-1 - vocab.byte_ids[b] for b in chr(c).encode()] for c in codes[unknown].tolist()]
    lengths = np.ones(len(symbols), dtype=np.int64)
    lengths[unknown] = [len(x) for x in spelled]
    symbols = np.repeat(symbols, lengths)
    symbols[symbols < 0] = [b for x in spelled for b in x]
    return symbols, np.repeat(word, lengths)


def _pairs(symbols: np.ndarray, word: np.ndarray, left: np.ndarray, vocab: Vocabulary
           ) -> tuple[np.ndarray, np.ndarray]:
    """Ranks and merged ids of the pairs that start at ``left``."""
    right = np.minimum(left + 1, len(symbols) - 1)
    rank, merged = vocab.ranks(symbols[left], symbols[right])
    rank[(right == left) | (word[right] != word[left])] = NO_PAIR
    return rank, merged


def _merge_round(symbols: np.ndarray, word: np.ndarray, rank: np.ndarray, merged: np.ndarray,
                 vocab: Vocabulary) -> tuple[np.ndarray, ...]:
    """Merge the best pair of every word. ``rank`` and ``merged`` describe the pair that starts
    at each symbol; every word has at least one pair that merges."""
    new_word = np.append(True, word[1:] != word[:-1])
    start = np.flatnonzero(new_word)
    best = np.repeat(np.minimum.reduceat(rank, start), np.diff(np.append(start, len(word))))
    at = np.flatnonzero(rank == best)
    # Overlapping occurrences ("aaa") merge from the left: every other one of a run.
    index = np.arange(len(at))
    run_start = np.append(True, np.diff(at) != 1)
    at = at[(index - np.maximum.accumulate(np.where(run_start, index, 0))) % 2 == 0]
    # Where a merge makes a pair that comes before the remaining occurrences, only the
    # leftmost merge of that word is done in this round. A word's only merge needs no check.
    first = np.append(True, word[at[1:]] != word[at[:-1]])
    several = ~(first & np.append(first[1:], True))
    if several.any():
        some = at[several]
        new = merged[some]
        previous = np.where(new_word[some], -1, symbols[some - 1])
        follows = np.append(False, some[1:] - some[:-1] == 2) & ~new_word[some]
        previous[follows] = new[np.flatnonzero(follows) - 1]
        after = np.minimum(some + 2, len(symbols) - 1)
        follower = np.where((after == some + 2) & (word[after] == word[some]), symbols[after], -1)
        urgent = np.minimum(vocab.ranks(previous, new)[0],
                            vocab.ranks(new, follower)[0]) <= best[some]
        if urgent.any():
            at = at[first | ~np.isin(word[at], word[some[urgent]])]
    symbols[at] = merged[at]
    keep = np.ones(len(symbols), dtype=bool)
    keep[at + 1] = False
    symbols, word, rank, merged = symbols[keep], word[keep], rank[keep], merged[keep]
    at = at - np.arange(len(at))
    for changed in (at, at[at > 0] - 1):
        rank[changed], merged[changed] = _pairs(symbols, word, changed, vocab)
    return symbols, word, rank, merged


def encode_words(words: list[str], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words end to end, and how many each word has."""
    symbols, word = _first_symbols(words, vocab)
    if not len(symbols):
        return symbols, np.zeros(len(words), dtype=np.int64)
    rank, merged = _pairs(symbols, word, np.arange(len(symbols)), vocab)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        start = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        active = np.repeat(np.minimum.reduceat(rank, start) != NO_PAIR,
                           np.diff(np.append(start, len(word))))
        if not active.all():
            done.append((symbols[~active], word[~active]))
            symbols, word, rank, merged = (x[active] for x in (symbols, word, rank, merged))
        if len(symbols):
            symbols, word, rank, merged = _merge_round(symbols, word, rank, merged, vocab)
    symbols, word = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(word, kind="stable")
    symbols, word = symbols[order], word[order]
    symbols, word = _join_blanks(np.where(symbols < 0, -1 - symbols, symbols), word, vocab)
    return symbols, np.bincount(word, minlength=len(words))


def _join_blanks(symbols: np.ndarray, word: np.ndarray, vocab: Vocabulary
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Cut each run of single blanks into the longest pieces, from the left."""
    blank = symbols == vocab.ids[BLANK]
    start = blank & ~np.append(False, blank[:-1] & (word[1:] == word[:-1]))
    if start.sum() == blank.sum():
        return symbols, word
    index = np.arange(len(symbols))
    place = index - np.maximum.accumulate(np.where(start, index, 0))
    run = np.cumsum(start) - 1
    length = np.bincount(run[blank], minlength=start.sum())
    most = len(vocab.blank_fit) - 1
    offset = place % most
    block = np.where(blank, np.minimum(length[run] - place + offset, most), 0)
    fit = vocab.blank_fit[block]
    lead = blank & ((offset == 0) | (offset == fit))
    size = np.where(offset == 0, fit, block - fit)[lead]
    symbols = symbols.copy()
    symbols[lead] = [vocab.ids[BLANK * k] for k in size.tolist()]
    return symbols[lead | ~blank], word[lead | ~blank]


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length - 1`` of all ranges, end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Encoder:
    """Encodes texts; words already seen by the task are looked up."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.empty(0, dtype=np.int32)
        self.lengths = np.empty(0, dtype=np.int64)
        self.starts = np.empty(0, dtype=np.int64)

    def _learn(self, words: list[str]) -> None:
        # A word without a mark of its own follows a blank; see _separate.
        plain = [w[1:] if w[:1] == "\r" else w if w[:1] == "\n" else BLANK + w for w in words]
        ids, lengths = encode_words(plain, self.vocab)
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words)),
                               strict=True))
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.starts = np.cumsum(self.lengths) - self.lengths

    @staticmethod
    def _separate(texts: pa.Array) -> pa.Array:
        """Texts whose blanks separate words that no merge leaves; an empty text is null.

        Usually each blank starts a word and is left out of it, and a line feed starts one
        too. In texts with blanks side by side or carriage returns, each word is marked with a
        leading carriage return and holds its blanks as the pieces write them.
        """
        marked = pc.match_substring_regex(texts, f"^ |  |{BLANK}|\r").to_numpy(
            zero_copy_only=False)
        plain = pc.replace_substring(texts, "\n", " \n")
        if marked.any():
            rows = np.flatnonzero(marked)
            words = [" ".join("\r" + p for p in _PARTS.findall(BLANK + t.replace(" ", BLANK)))
                     for t in texts.take(pa.array(rows)).to_pylist()]
            plain = pc.replace_with_mask(plain, pa.array(marked), pa.array(words, plain.type))
        return pc.if_else(pc.equal(texts, ""), pa.scalar(None, plain.type), plain)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, an end id after each, and their counts."""
        if len(self.number) > REMEMBERED_WORDS:
            self._forget()
        words = pc.split_pattern(self._separate(texts), " ")
        counts = pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.number]
        if new:
            self._learn(new)
        number = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))
        number = number[coded.indices.to_numpy(zero_copy_only=False)]
        lengths = self.lengths[number]
        ids = self.ids[gather(self.starts[number], lengths)]
        ends = np.append(0, np.cumsum(lengths))[np.cumsum(counts)]
        return np.insert(ids, ends, self.vocab.end_id), np.diff(np.append(0, ends)) + 1


def decode_ids(ids: np.ndarray, counts: np.ndarray, vocab: Vocabulary) -> list[str]:
    """The texts of ids that lie end to end; the blank put before each text is taken off."""
    lengths = vocab.text_lengths[ids]
    data = vocab.text_data[gather(vocab.text_starts[ids], lengths)].tobytes()
    ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))]
    return [data[s:e].decode(errors="replace").removeprefix(" ")
            for s, e in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


def read_model(path: str) -> bytes:
    """The model file's bytes, which are sent to the tasks: executors need not see the path."""
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, text: str = "text", out: str = "ids") -> DataFrame:
    """Add the column ``out`` with each text's ids and a final end id.

    A null or empty text has the end id alone. A column of that name is replaced.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        encoder = Encoder(Vocabulary(model))
        for texts in batches:
            parts = []
            for start, end in slices(text_bytes(texts)[1], SLICE_BYTES // 4):
                ids, counts = encoder.encode(texts[start:end].fill_null(""))
                parts.append(list_array(pa.array(ids, type=pa.int32()), counts))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
            del parts
            release_memory()

    return docs.withColumn(out, F.arrow_udf(run, "array<int>")(F.col(text)))


def decode(docs: DataFrame, model: bytes, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the column ``out`` with the text of each list of ids.

    Control ids have no text; bytes that are not UTF-8 become replacement characters; a null
    list gives an empty text. A column of that name is replaced.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = Vocabulary(model)
        for lists in batches:
            texts: list[str] = []
            # Rows are decoded in runs of about 250,000 ids.
            sizes = np.array([0 if n is None else n for n in
                              lists.value_lengths().to_pylist()], dtype=np.int64)
            for start, end in slices(np.append(0, np.cumsum(sizes)), 1 << 18):
                part = lists[start:end].flatten().to_numpy(zero_copy_only=False)
                texts += decode_ids(part.astype(np.int64), sizes[start:end], vocab)
            yield pa.array(texts, pa.string())
            del texts
            release_memory()

    return docs.withColumn(out, F.arrow_udf(run, "string")(F.col(ids)))
