"""Removal of passages that repeat earlier documents, on a de Bruijn graph of word windows.

Every run of ``WINDOW`` words is an edge of the graph (from its first to its last words), and a
passage that several documents share is a path of edges that all of them walk. Few edges repeat,
so the edges of unique text are sorted out first by their seeds: the seed of a window is the
smallest fingerprint among its inner runs of ``SEED`` words. Equal windows have equal seeds,
neighbouring windows mostly share theirs, and only windows with a seed that another document
has too become edges. Joins of the texts with tables of all seeds and edges give each edge the
first document that holds it, and runs of repeated edges with one source compact into the spans
that are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.blocks import (BLOCK_BYTES, PIECES, answer, ask, deal, gather_equal,
                                   read_answers, send)
from campusflow.llm.words import WordTable, word_tables

WINDOW = 13
SEED = 5
LAST_ID = 2**63 - 1

REMOVAL = ("doc_id long, text string, n_words long, n_removed long, kept string, "
           "spans array<struct<start: long, end: long, source: long>>")
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                             ("source", pa.int64())]))


def window_seeds(words: WordTable, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the seed of every window."""
    first, _ = words.windows(hashes, WINDOW)
    runs = np.zeros(len(words), dtype=np.uint64)
    at, keys = words.windows(hashes, SEED)
    runs[at] = keys
    span = WINDOW - SEED + 1
    # Minima of 2, 4, 8 ... runs; two overlapping ones cover the window.
    width = 1
    while 2 * width <= span:
        runs[:-width] = np.minimum(runs[:-width], runs[width:])
        width *= 2
    return first, np.minimum(runs[first], runs[first + span - width])


def _tables(block: pa.Table) -> Iterator[tuple[WordTable, np.ndarray]]:
    """The word tables of a block and the ids of their texts; a null id is the largest."""
    for batch in block.select(["doc_id", "text"]).to_batches():
        ids = batch["doc_id"].fill_null(LAST_ID).to_numpy(zero_copy_only=False)
        row = 0
        for words in word_tables(batch["text"]):
            yield words, ids[row:row + len(words.counts)]
            row += len(words.counts)


def _block_seeds(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct seeds of a block and in how many texts, or places of them, each occurs."""
    found = [np.empty(0, dtype=np.uint64)]
    for words, _ in _tables(block):
        first, seeds = window_seeds(words, words.hashes())
        owner = words.owner()[first]
        new = np.ones(len(seeds), dtype=bool)
        new[1:] = (seeds[1:] != seeds[:-1]) | (owner[1:] != owner[:-1])
        found.append(seeds[new])
    return np.unique(np.concatenate(found), return_counts=True)


def _shared_windows(block: pa.Table, seeds: np.ndarray, shared: np.ndarray
                    ) -> Iterator[tuple[WordTable, np.ndarray, np.ndarray, np.ndarray]]:
    """Word tables and text ids with the places and edges of windows whose seed is shared."""
    for words, ids in _tables(block):
        hashes = words.hashes()
        first, own = window_seeds(words, hashes)
        _, edges = words.windows(hashes, WINDOW)
        chosen = shared[np.searchsorted(seeds, own)]
        yield words, ids, first[chosen], edges[chosen]


def _block_edges(block: pa.Table, seeds: np.ndarray, shared: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """The distinct edges of a block and the least id that has each."""
    keys, ids = [np.empty(0, dtype=np.uint64)], [np.empty(0, dtype=np.int64)]
    for words, own, first, edges in _shared_windows(block, seeds, shared):
        keys.append(edges)
        ids.append(own[np.searchsorted(words.bounds, first, side="right") - 1])
    return gather_equal(np.concatenate(keys), np.concatenate(ids), np.minimum)[:2]


def _edge_sender(tables: int):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        seeds, _ = _block_seeds(block)
        return send(block["block"][0].as_py() if len(block) else 0,
                    *_block_edges(block, seeds, read_answers(answers) > 1), tables)

    return run


def _cut_text(words: WordTable, i: int, places: np.ndarray, sources: np.ndarray) -> dict:
    """What is left of text i without the windows that start at ``places``."""
    begin, count = int(words.bounds[i]), int(words.counts[i])
    if not len(places):
        data = words.data[words.offsets[i]:words.offsets[i + 1]].tobytes()
        return {"removed": 0, "kept": b" ".join(data.split()).decode(), "spans": []}
    # Neighbouring edges of one source compact into a path.
    head = np.flatnonzero(np.append(True, (np.diff(places) > 1) | (np.diff(sources) != 0)))
    tail = np.append(head[1:], len(places)) - 1
    starts, ends = places[head] - begin, places[tail] - begin + WINDOW
    covered = np.zeros(count, dtype=bool)
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        covered[start:end] = True
    kept = b" ".join(words.word(begin + k) for k in np.flatnonzero(~covered).tolist())
    return {"removed": int(covered.sum()), "kept": kept.decode(),
            "spans": [{"start": s, "end": e, "source": x} for s, e, x in
                      zip(starts.tolist(), ends.tolist(), sources[head].tolist(), strict=True)]}


def _remove(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Cut the words that edges of smaller ids cover."""
    seeds, _ = _block_seeds(block)
    shared = read_answers(answers.filter(pc.field("step") == 1)) > 1
    edges, _ = _block_edges(block, seeds, shared)
    least = read_answers(answers.filter(pc.field("step") == 2))
    rows, sizes = [], []
    for words, ids, first, own in _shared_windows(block, seeds, shared):
        source = least[np.searchsorted(edges, own)]
        owner = np.searchsorted(words.bounds, first, side="right") - 1
        repeated = source < ids[owner]
        first, source, owner = first[repeated], source[repeated], owner[repeated]
        cut = np.searchsorted(owner, np.arange(len(ids) + 1))
        rows += [_cut_text(words, i, first[cut[i]:cut[i + 1]], source[cut[i]:cut[i + 1]])
                 for i in range(len(ids))]
        sizes.append(words.counts)
    return pa.table({
        "doc_id": block["doc_id"], "text": block["text"],
        "n_words": pa.array(np.concatenate(sizes) if sizes else [], pa.int64()),
        "n_removed": pa.array([r["removed"] for r in rows], pa.int64()),
        "kept": pa.array([r["kept"] for r in rows], pa.string()),
        "spans": pa.array([r["spans"] for r in rows], _SPANS)})


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: (doc_id, text, n_words, n_removed, kept, spans).

    ``kept`` holds, joined by blanks, the words that are left once passages of ``WINDOW`` words
    or more that a smaller id has too are removed. ``spans`` are the removed paths (words, end
    exclusive) with the smallest id that has their edges. All windows are judged on the input,
    so removal never depends on other removals. Within one text nothing is a repeat, nor
    between rows of one id. A null id counts as the largest; a null text is empty.
    """
    dealt, blocks = deal(docs, doc_id, text, block_bytes)
    seeds = answer(ask(dealt, _block_seeds, blocks), np.add, most=2)
    edges = answer(dealt.groupBy("block").cogroup(seeds.groupBy("block")).applyInArrow(
        _edge_sender(blocks), PIECES), np.minimum)
    answers = seeds.withColumn("step", F.lit(1)).unionByName(edges.withColumn("step", F.lit(2)))
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _remove, REMOVAL)
