"""Byte-level tokens against the tiktoken library, and target sampling against plain Python, on
small made-up rows."""

import base64
import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from test_corpus_operators import SCHEMA, folded, made_texts

from campusflow.llm import byte_tokenizer, target_sampling


@pytest.fixture(scope="module")
def rows():
    texts = made_texts() + ["w" * 3000 + " " + "é" * 200, "՘x 12 ࢏", "it's  12\r\n\tok"]
    return [(i, t) for i, t in enumerate(texts)] + [(None, texts[2]), (4, texts[4])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The columns ``license`` and ``source`` are not those of the operators.
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA).repartition(3)


def test_byte_tokens_equal_the_library(spark, docs, rows):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        table = f.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, table.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_tokenizer.PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    coded = byte_tokenizer.decode(byte_tokenizer.encode(docs, table), table)
    found = byte_tokenizer.pack(coded).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.ids == library.encode_ordinary(r.text or "")
        assert r.decoded == (r.text or "").encode()
        assert r.packed == np.array(r.ids, dtype="<u4").tobytes()
    encoder = byte_tokenizer.Encoder(ranks)
    draw = random.Random(1)
    parts = ["a", "th", "in", " ", "  ", "\n", "\r", "'s", "é", "中", "1", "ing", " " * 70, "aaaa",
             "\x1c", "՘", "😀"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(3000)]
    ids, counts = encoder.encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == \
        library.encode_ordinary_batch(texts)
    assert byte_tokenizer.encode(spark.createDataFrame([], SCHEMA), table).count() == 0


def test_decoding_and_packing_share_a_python_worker(spark):
    ids = spark.createDataFrame([(1, [97, 98])], "doc_id long, ids array<int>")
    table = b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256))
    coded = byte_tokenizer.pack(byte_tokenizer.decode(ids, table))
    plan = coded._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    row = coded.first()
    assert (row.decoded, row.packed) == (b"ab", b"a\0\0\0b\0\0\0")


def test_long_texts_are_cut_into_runs(monkeypatch):
    monkeypatch.setattr(byte_tokenizer, "WHOLE_LENGTH", 10)
    monkeypatch.setattr(byte_tokenizer, "RUN_PIECES", 3)
    monkeypatch.setattr(byte_tokenizer, "REMEMBERED_LENGTH", 5)
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b" a": 257, b"abab": 258}
    text = "abab ab abba aba, ababab a"
    ids, counts = byte_tokenizer.Encoder(ranks).encode([text, "", "ab", text])
    assert counts.tolist() == [(len(ids) - 1) // 2, 0, 1, (len(ids) - 1) // 2]
    token = {i: t for t, i in ranks.items()}
    assert b"".join(token[i] for i in ids.tolist()) == (text + "ab" + text).encode()


def plain_sample(rows, target, percent, least_words):
    """The same draw, one document at a time."""
    def counts(text):
        words = folded(text)
        return Counter(" ".join(words[i:i + n]) for n in (1, 2, 3)
                       for i in range(len(words) - n + 1))

    def buckets(texts):
        total = Counter()
        for text in texts:
            for run, n in counts(text).items():
                total[zlib.crc32(run.encode()) % 10000] += n
        return total

    s, t = buckets(r[1] for r in rows), buckets(target)
    everything, wanted = sum(s.values()), sum(t.values())
    found = []
    for i, text in rows:
        runs = counts(text)
        weight = sum(n * math.floor(1000 * math.log(
            (t[b] + 1) * (everything + 10000) / ((s[b] + 1) * (wanted + 10000))))
            for run, n in runs.items() for b in [zlib.crc32(run.encode()) % 10000])
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        found.append([i, sum(runs.values()), weight, score, len(folded(text))])
    able = sorted((r for r in found if r[4] >= least_words),
                  key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    ranks = {id(r): k + 1 for k, r in enumerate(able[:percent * len(able) // 100])}
    return [(*r[:4], ranks.get(id(r))) for r in found]


@pytest.mark.parametrize("range_rows", [target_sampling.RANGE_ROWS, 7])
def test_target_sample(spark, docs, rows, range_rows, monkeypatch):
    monkeypatch.setattr(target_sampling, "RANGE_ROWS", range_rows)
    target = [made_texts()[3], None, "two words", made_texts()[7]]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    found = target_sampling.resample(docs, table, percent=40)

    def order(row):
        return tuple((x is not None, x or 0) for x in row)

    assert sorted(map(tuple, found.collect()), key=order) == \
        sorted(plain_sample(rows, target, 40, 20), key=order)


def test_target_sample_of_odd_tables(spark, docs):
    none = spark.createDataFrame([], SCHEMA)
    assert target_sampling.resample(none, docs).count() == 0
    found = target_sampling.resample(docs, none, percent=0)
    assert found.count() == docs.count() and found.where("rank is not null").count() == 0
    blank = spark.createDataFrame([(1, None, None, None), (None, "", None, None)], SCHEMA)
    assert [r["rank"] for r in target_sampling.resample(blank, blank, least_words=0,
                                                        percent=100).collect()] != [None, None]
