"""Quality rules combined by weak supervision.

Each rule votes for or against a text, or abstains. Expectation-maximisation over all documents
estimates how far each rule's votes can be trusted, and a document is kept by its posterior
probability of being good, not by passing every rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.words import (PLAIN_WORD, SLICE_BYTES, WordTable, byte_class, mix,
                                   release_memory, word_tables)

MIN_WORDS = 50
# Words that make the window in which repetition is counted.
REPEAT_WINDOW = 3
# Per cent of the words that may lie in repeated windows.
MAX_REPEATED = 50

GOOD, BAD = 1, 0
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
           "n_upper", "n_lower", "n_bare", "n_closing"]
RESULT = ", ".join(f"{name} long" for name in _COUNTS)

_SYMBOL = byte_class(b"#*$%&|<>")
_UPPER = byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWER = byte_class(b"abcdefghijklmnopqrstuvwxyz")
_CLOSING = byte_class(b".!?")
_SPEAKING = _UPPER | _LOWER | byte_class(b"0123456789" + bytes(range(128, 256)))
# All bytes but those that continue a UTF-8 character.
_CHARACTER = ~byte_class(bytes(range(0x80, 0xC0)))


def _repeated_words(words: WordTable) -> np.ndarray:
    """Which words lie in a window that occurs twice or more in its text."""
    first, keys = words.windows(words.hashes(), REPEAT_WINDOW)
    text = words.owner()[first]
    keys = keys ^ mix(text.astype(np.uint64))
    order = np.argsort(keys)
    same = (keys[order[1:]] == keys[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    repeated = np.zeros(len(words) + REPEAT_WINDOW, dtype=bool)
    again = first[order[np.append(same, False) | np.append(False, same)]]
    for k in range(REPEAT_WINDOW):
        repeated[again + k] = True
    return repeated[:len(words)]


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(marks) + 1, dtype=np.int64)
    np.cumsum(marks, out=total[1:])
    return np.diff(total[bounds])


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """The counts that the rules look at, for each text; a null text has none of anything."""
    columns: dict[str, list[np.ndarray]] = {name: [] for name in _COUNTS}
    for words in word_tables(texts, limit=SLICE_BYTES // 4):
        data = words.data
        at = words.offsets
        speaking = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum(_SPEAKING[data], out=speaking[1:])
        closing = _CLOSING[data[words.ends - 1]] if len(words) else np.zeros(0, dtype=bool)
        for name, values in {
            "n_words": words.counts,
            "word_chars": _per_text(PLAIN_WORD[data] & _CHARACTER[data], at),
            "n_symbols": _per_text(_SYMBOL[data], at),
            "n_repeat_words": _per_text(_repeated_words(words), words.bounds),
            "n_upper": _per_text(_UPPER[data], at),
            "n_lower": _per_text(_LOWER[data], at),
            "n_bare": _per_text(speaking[words.ends] == speaking[words.starts], words.bounds),
            "n_closing": _per_text(closing, words.bounds),
        }.items():
            columns[name].append(values)
    lines = np.zeros((2, len(texts)), dtype=np.int64)
    for i, text in enumerate(texts):
        found = [x for x in (text.as_py() or "").split("\n") if x.strip(" \t\x0b\x0c\r")]
        lines[:, i] = len(found), len(found) - len(set(found))
    columns["n_lines"], columns["n_dup_lines"] = [lines[0]], [lines[1]]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(columns[n]) if columns[n] else [], pa.int64())
         for n in _COUNTS], names=_COUNTS)


def measure(docs: DataFrame, text: str = "text", out: str = "quality") -> DataFrame:
    """Add the struct ``out`` with the counts of each text that the rules look at."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for texts in batches:
            yield measure_texts(texts)
            release_memory()

    # Left as it is, a filter on the counts would be moved below them and count a second time, in
    # Python workers of its own.
    return docs.withColumn(out, F.arrow_udf(run, RESULT).asNondeterministic()(F.col(text)))


def base_failed(stats: Column) -> Column:
    """Too short, or mostly repetition: such a text is rejected whatever the rules say."""
    return ((stats["n_words"] < MIN_WORDS)
            | (100 * stats["n_repeat_words"] > MAX_REPEATED * stats["n_words"]))


def _vote(value: Column, good: float, bad: float) -> Column:
    """A vote on a share: good up to ``good``, bad from ``bad``, else (or null) none."""
    return F.when(value <= good, GOOD).when(value >= bad, BAD)


def rules(stats: Column) -> dict[str, Column]:
    """The vote of each rule: 1 for, 0 against, null if it abstains."""
    words = F.nullif(stats["n_words"], F.lit(0))
    letters = F.nullif(stats["n_upper"] + stats["n_lower"], F.lit(0))
    length = stats["word_chars"] / words
    return {
        "symbols": _vote(stats["n_symbols"] / words, 0.02, 0.15),
        "bare_words": _vote(stats["n_bare"] / words, 0.01, 0.1),
        "capitals": _vote(stats["n_upper"] / letters, 0.12, 0.4),
        "repeats": _vote(stats["n_repeat_words"] / words, 0.1, 0.3),
        "lines": _vote(stats["n_dup_lines"] / F.nullif(stats["n_lines"], F.lit(0)), 0.1, 0.3),
        "word_length": F.when((length >= 3) & (length <= 9), GOOD)
                        .when((length < 2) | (length > 12), BAD),
        "sentences": F.when(stats["n_closing"] / words > 0.5, BAD)
                      .when((stats["n_closing"] == 0) & (stats["n_words"] >= 100), BAD)
                      .when(stats["n_closing"] / words >= 0.02, GOOD),
    }


@dataclass
class VoteModel:
    """Log-odds for good: of any document, and added by each vote of each rule."""

    prior: float
    weights: dict[str, dict[int, float]]

    def posterior(self, votes: dict[str, Column]) -> Column:
        """The probability that a document with these votes is good."""
        odds = F.lit(self.prior)
        for name, by_vote in self.weights.items():
            odds = odds + (F.when(votes[name] == GOOD, by_vote[GOOD])
                           .when(votes[name] == BAD, by_vote[BAD]).otherwise(0.0))
        return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: list[tuple[tuple[int | None, ...], int]], names: list[str],
              rounds: int = 100) -> VoteModel:
    """Estimate the rules' accuracies from how often each pattern of votes occurs.

    No document is labelled. Starting from the majority of votes, the rounds alternate between
    each pattern's probability of being good and each rule's rates of right votes. An
    abstention says nothing. One observation of each kind is added to every rate, which keeps
    rules that never err from becoming certain.
    """
    votes = np.array([[-1 if v is None else v for v in p] for p, _ in patterns])
    count = np.array([n for _, n in patterns], dtype=float)
    if not len(votes):
        return VoteModel(0.0, {n: {GOOD: 0.0, BAD: 0.0} for n in names})
    is_good, is_bad = votes == GOOD, votes == BAD
    good = np.where(is_bad.sum(1) == 0, 0.9, np.where(is_good.sum(1) > 2 * is_bad.sum(1),
                                                      0.5, 0.1))
    for _ in range(rounds):
        right = count * good, count * (1 - good)
        # Rows: a good vote's rate among good and among bad documents, with one added of each.
        rate = np.array([(w @ is_good + g) / (w @ (is_good | is_bad) + 2)
                         for w, g in zip(right, (1.5, 0.5), strict=True)])
        prior = np.log((right[0].sum() + 1) / (right[1].sum() + 1))
        for_good, for_bad = np.log(rate[0] / rate[1]), np.log((1 - rate[0]) / (1 - rate[1]))
        odds = prior + is_good @ for_good + is_bad @ for_bad
        good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return VoteModel(float(prior), {n: {GOOD: float(for_good[i]), BAD: float(for_bad[i])}
                                    for i, n in enumerate(names)})


def judge(docs: DataFrame, text: str = "text", out: str = "quality",
          threshold: float = 0.5) -> DataFrame:
    """Add the struct ``out``: the counts, ``base_failed``, ``good`` (probability) and ``kept``.

    The votes of all documents are counted by pattern (three outcomes per rule, so a bounded
    table), and the model is fitted on these counts. ``kept`` is false where ``base_failed``
    holds, else ``good`` must reach ``threshold``. Null and empty texts are not kept. A column
    named ``out`` is replaced.
    """
    measured = measure(docs, text, out)
    stats = F.col(out)
    names = list(rules(stats))
    # Texts that fail anyway would teach the rules what short texts look like.
    votes = measured.where(~base_failed(stats)).select(
        *[vote.alias(f"v{i}") for i, vote in enumerate(rules(stats).values())])
    table = votes.groupBy(*votes.columns).count().collect()
    model = fit_votes([(tuple(r)[:-1], r[-1]) for r in table], names)
    failed, good = base_failed(stats), model.posterior(rules(stats))
    return measured.withColumn(out, F.struct(
        *[stats[n].alias(n) for n in _COUNTS], failed.alias("base_failed"), good.alias("good"),
        (~failed & (good >= threshold)).alias("kept")))
