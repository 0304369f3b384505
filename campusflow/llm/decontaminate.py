"""Benchmark decontamination: find where corpus texts repeat passages of evaluation items."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.words import (FOLDED_WORD, WordTable, release_memory, text_bytes,
                                   word_tables)

# Words of a window. A shorter item is one window.
WINDOW = 10
# Benchmark text sent to every task at once. A larger benchmark is taken in blocks of about
# this size, one pass over the corpus each.
BLOCK_BYTES = 32 << 20

RESULT = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"
_KIND = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.string()))])
# A window is looked up by its upper bits first; most windows of the corpus end there.
_FILTER_BITS = 20


@dataclass
class Windows:
    """The distinct windows of one length: sorted fingerprints, their words and their items."""

    hashes: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.uint64))
    found: dict[int, list[tuple[bytes, set[str]]]] = field(default_factory=dict)
    filter: np.ndarray = field(default_factory=lambda: np.zeros(1 << _FILTER_BITS, dtype=bool))


def _phrase(words: WordTable, first: int, n: int) -> bytes:
    return b" ".join(words.word(i) for i in range(first, first + n))


def index_windows(items: list[tuple[str | None, str | None]], window: int = WINDOW
                  ) -> dict[int, Windows]:
    """The windows of benchmark items (id, text), by their number of words."""
    index: dict[int, Windows] = {}
    texts = pa.array([text for _, text in items], pa.string())
    row = 0
    for words in word_tables(texts, FOLDED_WORD, fold=True):
        hashes = words.hashes()
        for i, count in enumerate(words.counts.tolist()):
            n = min(count, window)
            if n:
                begin = int(words.bounds[i])
                own = WordTable(words.data, words.offsets, words.starts[begin:begin + count],
                                words.ends[begin:begin + count], np.array([0, count]))
                first, keys = own.windows(hashes[begin:begin + count], n)
                at = index.setdefault(n, Windows()).found
                for f, key in zip(first.tolist(), keys.tolist(), strict=True):
                    phrase = _phrase(own, f, n)
                    same = next((ids for p, ids in at.get(key, []) if p == phrase), None)
                    if same is None:
                        same = set()
                        at.setdefault(key, []).append((phrase, same))
                    if items[row + i][0] is not None:
                        same.add(items[row + i][0])
        row += len(words.counts)
    for part in index.values():
        part.hashes = np.array(sorted(part.found), dtype=np.uint64)
        part.filter[part.hashes >> np.uint64(64 - _FILTER_BITS)] = True
    return index


def find_windows(words: WordTable, index: dict[int, Windows]
                 ) -> Iterator[tuple[int, int, set[str]]]:
    """(first word, words, items) of each benchmark window in the texts, verified word by word."""
    hashes = words.hashes()
    for n, part in index.items():
        first, keys = words.windows(hashes, n)
        maybe = np.flatnonzero(part.filter[keys >> np.uint64(64 - _FILTER_BITS)])
        at = np.minimum(np.searchsorted(part.hashes, keys[maybe]), len(part.hashes) - 1)
        for i in maybe[part.hashes[at] == keys[maybe]].tolist():
            phrase = _phrase(words, int(first[i]), n)
            for known, items in part.found[int(keys[i])]:
                if known == phrase:
                    yield int(first[i]), n, items


def _scan_slice(words: WordTable, index: dict[int, Windows]) -> Iterator[dict]:
    # Each text has one place more than it has words, for windows that end with the text.
    edge = np.zeros(len(words) + len(words.counts), dtype=np.int64)
    items: dict[int, set[str]] = {}
    for first, n, ids in find_windows(words, index):
        text = int(np.searchsorted(words.bounds, first, side="right")) - 1
        edge[first + text] += 1
        edge[first + text + n] -= 1
        items.setdefault(text, set()).update(ids)
    for i, count in enumerate(words.counts.tolist()):
        spans = []
        if i in items:
            hit = np.cumsum(edge[words.bounds[i] + i:words.bounds[i + 1] + i]) > 0
            change = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
            spans = [{"start": s, "end": e} for s, e in change.reshape(-1, 2).tolist()]
        yield {"n_words": count, "spans": spans, "items": sorted(items.get(i, ()))}


def _scanner(index: dict[int, Windows]):
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for texts in batches:
            yield pa.array([row for words in word_tables(texts, FOLDED_WORD, fold=True)
                            for row in _scan_slice(words, index)], type=_KIND)
            release_memory()

    return F.arrow_udf(scan, RESULT)


def scan_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                   out: str = "benchmark_hits", item_id: str = "item_id",
                   item_text: str = "text", window: int = WINDOW,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add the struct ``out`` with the places where a text repeats benchmark items.

    Words are compared with A-Z lower-cased and without punctuation. A window is ``window``
    consecutive words of an item; an item with fewer words is one window, one without words
    is none. ``spans`` are the runs of words (end exclusive) inside any occurrence of a window,
    ``items`` the ids with occurring windows, sorted as strings. A null text has no words; a
    benchmark item without an id still hits. A column named ``out`` is replaced.

    The benchmark's windows go to every task. Their size is checked: a benchmark of more than
    ``block_bytes`` is taken in blocks, and the corpus is stored between them.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"),
                             F.col(item_text).alias("text")).where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    result = docs
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        index = index_windows([tuple(r) for r in part.collect()], window)
        scanned = _scanner(index)(F.col(text))
        result = result.withColumn(out, scanned if block == 0 else _merge(F.col(out), scanned))
        if blocks > 1:
            result = result.checkpoint()
    return result


def _merge(a: Column, b: Column) -> Column:
    """The result of two blocks as one: spans joined where they touch, ids united."""
    spans = F.array_sort(F.concat(a["spans"], b["spans"]))
    joined = F.aggregate(
        spans, F.array().cast("array<struct<start: long, end: long>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"),
                F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))
    return F.struct(a["n_words"].alias("n_words"), joined.alias("spans"),
                    F.array_sort(F.array_union(a["items"], b["items"])).alias("items"))


def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the given runs of words."""
    raw, _ = text_bytes(texts)
    clean, at = [], 0
    for words in word_tables(texts, FOLDED_WORD, fold=True):
        for first, begin, end in zip(words.bounds.tolist(), words.offsets[:-1].tolist(),
                                     words.offsets[1:].tolist(), strict=False):
            kept, place = [], begin
            for span in spans[len(clean)].as_py() or []:
                kept.append(raw[at + place:at + words.starts[first + span["start"]]].tobytes())
                place = int(words.ends[first + span["end"] - 1])
            kept.append(raw[at + place:at + end].tobytes())
            clean.append(b"".join(kept).decode())
        at += len(words.data)
    return pa.array(clean, pa.string())


def n_hit(hits: Column) -> Column:
    """The number of words inside the spans of a ``scan_benchmark`` result."""
    return F.aggregate(hits["spans"], F.lit(0).cast("long"),
                       lambda total, s: total + s["end"] - s["start"])


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                     drop_share: float = 0.5, **options) -> DataFrame:
    """Take benchmark passages out of a corpus; all columns stay as they are but ``text``.

    A document of which at least ``drop_share`` of the words are hit is dropped; from others
    the hit spans are cut. Untouched documents keep their text exactly.
    """
    out = "_benchmark_hits"
    scanned = scan_benchmark(docs, benchmark, text, out, **options)
    hit = n_hit(F.col(out))
    clean = F.arrow_udf(cut_spans, "string")(F.when(hit > 0, F.col(text)), F.col(f"{out}.spans"))
    return (scanned.where((hit == 0) | (hit < drop_share * F.col(f"{out}.n_words")))
            .withColumn(text, F.when(hit > 0, clean).otherwise(F.col(text)))
            .drop(out))
