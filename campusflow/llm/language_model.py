"""Stupid-backoff language-model scores of all documents against the corpus they belong to.

Each block of texts counts its one- and two-word runs. Tables partitioned by the runs'
fingerprints add up the counts of the whole corpus, and the totals are joined back to the runs
of every document, whose scores are then summed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.blocks import BLOCK_BYTES, answer, ask, deal, read_answers
from campusflow.llm.storage import store
from campusflow.llm.words import FOLDED_WORD, WordTable, mix, word_tables

BACKOFF = 0.4


def _runs(words: WordTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all words, and the places and fingerprints of all pairs of words."""
    hashes = words.hashes()
    first, pairs = words.windows(hashes, 2)
    return mix(hashes, 1), first, pairs


def _distinct_runs(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of a block in order, and how often each occurs."""
    found = [np.empty(0, dtype=np.uint64)]
    for chunk in block["text"].chunks:
        for words in word_tables(chunk, FOLDED_WORD, fold=True):
            single, _, pairs = _runs(words)
            found += [single, pairs]
    return np.unique(np.concatenate(found), return_counts=True)


def _score_block(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Sum the scores of each text's words from the corpus totals of the block's runs.

    Each occurrence is scored as if it were not in the corpus: it takes one off the counts.
    """
    runs, _ = _distinct_runs(block)
    totals = read_answers(answers)
    sizes, sums, unseen = [], [], []
    for chunk in block["text"].chunks:
        for words in word_tables(chunk, FOLDED_WORD, fold=True):
            single, first, pairs = _runs(words)
            alone = totals[np.searchsorted(runs, single)] - 1
            together = totals[np.searchsorted(runs, pairs)] - 1
            # By default a word is scored alone: its share of all words is completed later.
            score = math.log(BACKOFF) + np.log(np.maximum(alone, 1))
            backed_off = np.ones(len(words), dtype=np.int64)
            known = together > 0
            then = first[known] + 1
            score[then] = np.log(together[known] / alone[first[known]])
            backed_off[then] = 0
            sizes.append(words.counts)
            for marks, out in ((score, sums), (backed_off, unseen)):
                total = np.append(0, np.cumsum(marks))[words.bounds]
                out.append(np.diff(total))
    return pa.table({"doc_id": block["doc_id"], "n_words": np.concatenate(sizes),
                     "log_sum": np.concatenate(sums).astype(float),
                     "backed_off": np.concatenate(unseen)})


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: (doc_id, n_words, n_backed_off, score).

    ``score`` is the mean natural logarithm of the words' scores. After the word before it, a
    word scores the share of that word's occurrences that it follows; where the corpus has the
    pair nowhere else, ``BACKOFF`` times the word's share of all words (as if seen once, if it
    is nowhere else). Words are compared with A-Z lower-cased and without punctuation. A null,
    empty or wordless text has no score. ``doc_id`` is returned as a long.
    """
    dealt, blocks = deal(docs, doc_id, text, block_bytes)
    totals = answer(ask(dealt, _distinct_runs, blocks), np.add)
    scored = store(dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        _score_block, "doc_id long, n_words long, log_sum double, backed_off long"))
    words = scored.agg(F.sum("n_words")).first()[0] or 1
    return scored.select(
        "doc_id", "n_words", F.col("backed_off").alias("n_backed_off"),
        ((F.col("log_sum") - F.col("backed_off") * math.log(max(words, 1)))
         / F.nullif("n_words", F.lit(0))).alias("score"))
