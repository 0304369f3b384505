"""Importance resampling: draw the documents that look most like a target collection.

Features are runs of one to three words, hashed into buckets. A bucket's gain says how much more
common it is in the target than in the corpus, and a document's weight is the sum of gains over
its features. The sum is taken bit by bit: the bucket counts of a document are cut into planes,
one bit of each count in a plane, and so are the signed gains. Two planes are combined by AND and
a population count, which is worth the power of two that their places stand for, so weights are
exact integers. Random noise on the weights turns the highest scores into a weighted sample
without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.storage import store
from campusflow.llm.words import FOLDED_WORD, WordTable, word_tables
from campusflow.operators.merge import range_bounds, range_of

BUCKETS = 10_000
LONGEST_RUN = 3
# A plane of one bit per bucket, in whole 64-bit words.
PLANE_BYTES = -(-BUCKETS // 64) * 8
# Documents whose planes are built at once.
PLANE_DOCS = 64
# Words up to this length have their checksums computed together, byte by byte.
SHORT_WORD = 32
# Scores worth a range of their own when documents are ranked.
RANGE_ROWS = 2_000
WEIGHED = "n_words long, n_features long, weight long"


def _checksum_tables() -> tuple[np.ndarray, np.ndarray]:
    """The CRC-32 step of each byte value, and how a checksum changes when 2**k zero bytes
    follow it, by the value of each of its four bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)
    values = np.arange(256, dtype=np.uint32)
    one = np.stack([values << np.uint32(8 * b) for b in range(4)])
    one = step[one & 255] ^ (one >> 8)
    follow = [one]
    for _ in range(31):
        follow.append(_follow(follow[-1], follow[-1]))
    return step, np.stack(follow)


def _follow(sums: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (table[0][sums & 255] ^ table[1][sums >> 8 & 255] ^ table[2][sums >> 16 & 255]
            ^ table[3][sums >> 24])


_STEP, _FOLLOW = _checksum_tables()
_BLANK = np.uint32(zlib.crc32(b" "))


def word_checksums(table: WordTable) -> np.ndarray:
    """The CRC-32 of each word's bytes."""
    lengths = table.ends - table.starts
    sums = np.full(len(table), 0xFFFFFFFF, dtype=np.uint32)
    some = np.flatnonzero(lengths <= SHORT_WORD)
    for k in range(SHORT_WORD):
        some = some[lengths[some] > k]
        if not len(some):
            break
        old = sums[some]
        sums[some] = _STEP[(old ^ table.data[table.starts[some] + k]) & 255] ^ (old >> 8)
    sums ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(lengths > SHORT_WORD).tolist():
        sums[i] = zlib.crc32(table.word(i))
    return sums


def join_checksums(left: np.ndarray, right: np.ndarray, right_lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each left part, a blank and its right part."""
    sums = _follow(left, _FOLLOW[0]) ^ _BLANK
    for k in range(int(right_lengths.max(initial=0)).bit_length()):
        some = np.flatnonzero(right_lengths >> k & 1)
        sums[some] = _follow(sums[some], _FOLLOW[k])
    return sums ^ right


def features(table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bucket of every run of one to three words."""
    words, lengths, owner = word_checksums(table), table.ends - table.starts, table.owner()
    texts, buckets, runs = [owner], [words % BUCKETS], words
    first = np.arange(len(table))
    for n in range(2, LONGEST_RUN + 1):
        # Runs that end before their text does are continued by a word.
        whole = first + n - 1 < len(table)
        whole[whole] = owner[first[whole] + n - 1] == owner[first[whole]]
        first = first[whole]
        last = first + n - 1
        runs = join_checksums(runs[whole], words[last], lengths[last])
        texts.append(owner[first])
        buckets.append(runs % BUCKETS)
    return np.concatenate(texts), np.concatenate(buckets).astype(np.int64)


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket; one row per bucket is collected."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for table in word_tables(batch.column(0), FOLDED_WORD, fold=True):
                total += np.bincount(features(table)[1], minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counted = docs.select(text).mapInArrow(run, "bucket long, n long")
    total = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which a bucket is more common in the target, rounded
    down, with one feature added to every bucket of both."""
    corpus_all, target_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * corpus_all / ((s + 1) * target_all)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Planes of the lowest ``bits`` bits of each row's values: (bits, rows, 64-bit words)."""
    planes = np.zeros((bits, len(values), PLANE_BYTES), dtype=np.uint8)
    for k in range(bits):
        planes[k, :, :-(-values.shape[1] // 8)] = np.packbits(values >> k & 1 != 0, axis=1)
    return planes.view(np.uint64)


def weigh(counts: np.ndarray, gain_planes: np.ndarray) -> np.ndarray:
    """The sum of count times gain over the buckets of each row. The gains' last plane is their
    sign, worth minus its power of two."""
    total = np.zeros(len(counts), dtype=np.int64)
    for j, plane in enumerate(bit_planes(counts, int(counts.max(initial=0)).bit_length())):
        for k, gains in enumerate(gain_planes):
            both = np.bitwise_count(plane & gains).sum(axis=1, dtype=np.int64) << (j + k)
            total += -both if k == len(gain_planes) - 1 else both
    return total


def weigh_documents(docs: DataFrame, gains: np.ndarray, text: str = "text",
                    out: str = "weighed") -> DataFrame:
    """Add the struct ``out`` with each text's words, features and weight; a null text has
    none. A column of that name is replaced."""
    bits = int(np.abs(gains).max(initial=0)).bit_length() + 1

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        planes = bit_planes(gains[None, :], bits)
        for texts in batches:
            parts = [[np.empty(0, dtype=np.int64)] * 3]
            for table in word_tables(texts, FOLDED_WORD, fold=True):
                rows = len(table.counts)
                owner, bucket = features(table)
                order = np.argsort(owner, kind="stable")
                owner, bucket = owner[order], bucket[order]
                weights = np.zeros(rows, dtype=np.int64)
                for start in range(0, rows, PLANE_DOCS):
                    end = min(start + PLANE_DOCS, rows)
                    low, high = np.searchsorted(owner, [start, end])
                    counts = np.bincount((owner[low:high] - start) * BUCKETS + bucket[low:high],
                                         minlength=(end - start) * BUCKETS)
                    weights[start:end] = weigh(counts.reshape(end - start, BUCKETS), planes)
                parts.append([table.counts, np.bincount(owner, minlength=rows), weights])
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)],
                ["n_words", "n_features", "weight"])

    return docs.withColumn(out, F.arrow_udf(run, WEIGHED)(F.col(text)))


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a digest of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(share))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
             seed: int = 42, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words, weighted by their
    likeness to the texts of ``target``.

    Returns (doc_id, n_features, weight, score, rank) for every document; ``rank`` counts the
    drawn ones from 1 by falling score, then by id, and is null for the rest. A null text has no
    features, a null id is an empty one in the noise and comes first among equals. Repeated rows
    are documents of their own. Only the bucket counts and the cuts between score ranges reach
    the driver, and each range is ranked by itself.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    found = weigh_documents(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                            gains)
    weight = F.col("weighed.weight")
    scored = store(found.select("doc_id", "weighed.n_features", weight.alias("weight"),
                                (weight + noise(F.col("doc_id"), seed)).alias("score"),
                                (F.col("weighed.n_words") >= least_words).alias("eligible")))
    # Only eligible documents have a place in the order.
    scored = scored.withColumn("order", F.when(F.col("eligible"), -F.col("score")))
    bounds = range_bounds(scored, "order", range_rows=RANGE_ROWS) or []
    ranged = scored.withColumn("range", F.when(F.col("eligible"), range_of(F.col("order"), bounds)))
    sizes = dict(ranged.where("eligible").groupBy("range").count().collect())
    drawn = percent * sum(sizes.values()) // 100
    before, offsets = 0, {}
    for number in sorted(sizes):
        if before < drawn:
            offsets[number] = before
        before += sizes[number]
    columns = ["doc_id", "n_features", "weight", "score"]
    if not offsets:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    near = F.coalesce(F.col("range") <= max(offsets), F.lit(False))
    offset = F.create_map(*[F.lit(x) for pair in offsets.items() for x in pair])[F.col("range")]
    place = offset + F.row_number().over(
        Window.partitionBy("range").orderBy("order", "doc_id", "n_features"))
    ranked = ranged.where(near).withColumn("place", place.cast("long"))
    return ranked.select(*columns, F.when(F.col("place") <= drawn, F.col("place")).alias("rank")) \
        .unionByName(ranged.where(~near).select(*columns, F.lit(None).cast("long").alias("rank")))
