"""Phrase counts and collocations against plain Python on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from campusflow.llm import phrases, quotient_filter

SCHEMA = "doc_id long, text string, lang string, score string, n string"


def made_rows():
    draw = random.Random(3)
    words = ["New", "York", "city", "the", "of", "a", "être", "中文", "x-ray", "#1", "'s"]
    rows = []
    for i in range(300):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", ".\n", " "])
                       for _ in range(draw.randint(0, 60)))
        if i % 3 == 0:
            text += " the New York Times says; new york times"
        rows.append((i, text, draw.choice(["en", "fr", None, "und"]), "clash", "clash"))
    return rows + [(None, None, "en", None, None), (1, "", "xx", None, None), rows[0], rows[0]]


def plain_collocations(rows, longest, least, covered, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        often = [p for p in f if len(p) > 1 and f[p] >= least]
        dropped = {p[i:i + n] for p in often for n in range(2, len(p))
                   for i in range(len(p) - n + 1) if 100 * f[p] >= covered * f[p[i:i + n]]}
        scored = []
        for p in set(often) - dropped:
            score, _, left, right = min(
                (10**6 * f[p]**2 // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("longest, top, block_bytes, fan", [
    (3, 2000, phrases.BLOCK_BYTES, 1024), (3, 5, 400, 4), (4, 2000, 100, 2)])
def test_collocations(spark, longest, top, block_bytes, fan):
    docs = spark.createDataFrame(made_rows(), SCHEMA).repartition(5)
    found = phrases.collocations(docs, longest, top=top, block_bytes=block_bytes, fan=fan)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = plain_collocations(made_rows(), longest, 10, 50, top)
    assert len(expected) > 12
    assert sorted(map(tuple, found.collect())) == expected


def test_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    few = spark.createDataFrame([(1, None, None, None, None), (2, "one", None, None, None)], SCHEMA)
    assert phrases.collocations(few).count() == 0


def test_words_that_share_an_id_take_another_seed(spark, monkeypatch):
    def weak_counts(docs, seed):
        return spark.createDataFrame([("en", "ab", 1 if seed < 4 else 2, 1), ("en", "cd", 1, 1)],
                                     "lang string, word string, id long, n long")

    monkeypatch.setattr(phrases, "count_words", weak_counts)
    words, seed = phrases.vocabulary(None)
    assert seed == 4 and words.count() == 2


@pytest.mark.parametrize("bits", [0, 3, 8, 13])
def test_filters_are_lossless(bits):
    draw = np.random.default_rng(bits)
    ids = draw.integers(0, 2**64, (3, 2000), dtype=np.uint64)
    ids[0, :50] = ids[0, 0]
    ids = np.concatenate([ids, ids[:, ::3], ids[:, :1].repeat(400, axis=1)], axis=1)
    expected = Counter(map(tuple, ids.T.tolist()))
    keys, counts = quotient_filter.combine(quotient_filter.permute(ids),
                                           np.ones(ids.shape[1], dtype=np.int64))
    found = {}
    for row in quotient_filter.cut(keys, counts, 0, 0, bits, 0).to_pylist():
        part, n = quotient_filter.unpack(row["words"], row["range"], bits, row["slots"],
                                         row["remainders"], row["counts"], row["large_counts"])
        found |= dict(zip(map(tuple, quotient_filter.permute(part).T.tolist()), n.tolist(),
                          strict=True))
    assert found == expected


def test_runs_with_equal_first_values_are_told_apart():
    keys = np.array([[7, 7, 7, 7, 1], [1, 2, 1, 2, 9]], dtype=np.uint64)
    combined, counts = quotient_filter.combine(keys, np.ones(5, dtype=np.int64))
    assert combined.T.tolist() == [[1, 9], [7, 1], [7, 2]] and counts.tolist() == [1, 2, 2]
