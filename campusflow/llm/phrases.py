"""Collocations: phrases whose words stand together far more often than their parts would.

Words are counted first, per language. Runs of words are then counted in quotient filters, block
by block, and the filters are merged across the corpus (see ``quotient_filter``). What is frequent
goes on as ordinary rows: parts of phrases are looked up by joins and phrases ranked by windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.quotient_filter import FILTER, Plan
from campusflow.llm.storage import store
from campusflow.llm.words import WordTable, byte_class, word_tables

# Marks that end a piece of text; no phrase crosses them.
ENDS = byte_class(b".,;:!?\n\x0b\x0c\r")
PHRASE_WORD = ~(ENDS | byte_class(b" \t"))
# Text whose runs of words are counted in one filter, and the most ranges a filter is cut into at
# once.
BLOCK_BYTES = 6 << 20
FAN = 8192
# Frequent words are marked in this many bits, whatever their number.
MARK_BITS = 27
MARKS_PER_ROW = 1 << 19
NO_LANGUAGE = "und"


def _distinct_words(table: WordTable) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of a word table, and the number of each of its words among them."""
    lengths = table.ends - table.starts
    offsets = np.append(0, np.cumsum(lengths))
    data = table.data[PHRASE_WORD[table.data]]
    words = pa.Array.from_buffers(pa.large_string(), len(lengths), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
    return words.dictionary, words.indices.to_numpy(zero_copy_only=False).astype(np.int64)


def word_ids(words: list[str], seed: int) -> np.ndarray:
    """A 64-bit id of each word."""
    import xxhash

    return np.array([xxhash.xxh3_64_intdigest(w, seed) for w in words], dtype=np.uint64)


def _texts(batches: Iterator[pa.RecordBatch], seed: int
           ) -> Iterator[tuple[WordTable, pa.Array, np.ndarray, np.ndarray, list[str], np.ndarray]]:
    """Word tables of (text, lang) rows with their distinct words, the number and id of each
    word, the languages, and the language number of each word. Ids of one word in two languages
    differ."""
    for batch in batches:
        at = 0
        for table in word_tables(batch.column(0), PHRASE_WORD, fold=True):
            langs = batch.column(1)[at:at + len(table.counts)].dictionary_encode()
            at += len(table.counts)
            names = langs.dictionary.to_pylist()
            lang = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            lang = np.repeat(lang, table.counts)
            words, number = _distinct_words(table)
            ids = word_ids(words.to_pylist(), seed)[number] ^ word_ids(names, seed + 1)[lang]
            yield table, words, number, ids, names, lang


def count_words(docs: DataFrame, seed: int) -> DataFrame:
    """(lang, word, id, n) of every word of the (text, lang) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, number, ids, names, lang in _texts(batches, seed):
            _, first, n = np.unique(lang * len(words) + number, return_index=True,
                                    return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()).take(pa.array(lang[first])),
                 words.take(pa.array(number[first])).cast(pa.string()),
                 pa.array(ids[first].view(np.int64)), pa.array(n)], ["lang", "word", "id", "n"])

    return docs.mapInArrow(run, "lang string, word string, id long, n long") \
        .groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


def vocabulary(docs: DataFrame) -> tuple[DataFrame, int]:
    """The word counts and a seed under which no two words of the corpus share an id."""
    seed = 0
    while True:
        words = store(count_words(docs, seed))
        if words.groupBy("id").count().where("count > 1").isEmpty():
            return words, seed
        seed += 2


def _place(ids: np.ndarray) -> np.ndarray:
    return (ids.view(np.uint64) >> np.uint64(64 - MARK_BITS)).astype(np.int64)


def mark_words(words: DataFrame) -> np.ndarray:
    """A bit map of 16 MB in which the place of every word's id is marked."""

    def run(group: pa.Table) -> pa.Table:
        marks = np.zeros(MARKS_PER_ROW, dtype=bool)
        marks[_place(group["id"].to_numpy()) % MARKS_PER_ROW] = True
        return pa.table({"row": group["row"][:1], "marks": [np.packbits(marks).tobytes()]})

    row = F.shiftrightunsigned("id", 64 - MARK_BITS + MARKS_PER_ROW.bit_length() - 1)
    marks = np.zeros((1 << MARK_BITS) // 8, dtype=np.uint8).reshape(-1, MARKS_PER_ROW // 8)
    for number, some in words.select("id", row.alias("row")).groupBy("row") \
            .applyInArrow(run, "row long, marks binary").collect():
        marks[number] = np.frombuffer(some, dtype=np.uint8)
    return marks.ravel()


def count_runs(docs: DataFrame, frequent: DataFrame, seed: int, longest: int, least: int,
               block_bytes: int = BLOCK_BYTES, fan: int = FAN) -> DataFrame:
    """(ids, n) of all runs of 2 to ``longest`` words found ``least`` times or more.

    Runs with a word that is not among the ``frequent`` ones can't be, so most of them are left
    out from the start; a rare word that shares its mark with a frequent one only costs work.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    plan = Plan(1 + size // block_bytes, fan)
    marks = docs.sparkSession.sparkContext.broadcast(mark_words(frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        held = number = 0

        def filters() -> Iterator[pa.RecordBatch]:
            for n in range(2, longest + 1):
                runs = []
                for ids, piece, rare in waiting:
                    ends = max(len(ids) - n + 1, 0)
                    first = np.flatnonzero((piece[:ends] == piece[n - 1:])
                                           & (rare[:ends] == rare[n:]))
                    runs.append(np.stack([ids[first + k] for k in range(n)]))
                yield plan.filters(np.concatenate(runs, axis=1), number)

        for table, _, _, ids, _, _ in _texts(batches, seed):
            ended = np.append(0, np.cumsum(ENDS[table.data], dtype=np.int64))
            # Two words lie in one piece if neither a text nor a mark ends between them.
            place = _place(ids)
            marked = marks.value[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1
            waiting.append((ids, ended[table.starts] + table.owner(),
                            np.append(0, np.cumsum(marked == 0))))
            held += len(table.data)
            if held >= block_bytes:
                yield from filters()
                waiting, held, number = [], 0, number + 1
        if waiting:
            yield from filters()

    return plan.merge(docs.mapInArrow(run, FILTER), least)


def _scored(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """The runs with the counts of their parts and the score of the cut that scores lowest."""
    cuts = runs.select("ids", F.col("n").alias("a"),
                       F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.slice("ids", F.lit(1), F.col("k"))) \
        .withColumn("right", F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k")))
    cuts = cuts.join(counts.select(F.col("ids").alias("left"), F.col("n").alias("l")), "left") \
        .join(counts.select(F.col("ids").alias("right"), F.col("n").alias("r")), "right")
    # Products of three counts need up to 128 bits.
    exact = {c: F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r")}
    cuts = cuts.select("ids", "a", "k", "l", "r", (exact["a"] * exact["a"]).alias("aa"),
                       (exact["l"] * exact["r"]).alias("lr")) \
        .withColumn("score", F.expr("cast(1000000 as decimal(7,0)) * aa div lr"))
    return cuts.groupBy("ids").agg(
        F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut")) \
        .select("ids", "a", "cut.l", "cut.r", "cut.score")


def _covered(runs: DataFrame) -> DataFrame:
    """(ids, longer) of the runs inside longer runs, with the count of the most frequent one."""
    inside = F.expr("""flatten(transform(sequence(2, size(ids) - 1), n ->
                         transform(sequence(1, size(ids) - n + 1), i -> slice(ids, i, n))))""")
    return runs.where(F.size("ids") > 2).select(F.explode(inside).alias("ids"), "n") \
        .groupBy("ids").agg(F.max("n").alias("longer"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50,
                 top: int = 2000, text: str = "text", lang: str = "lang",
                 block_bytes: int = BLOCK_BYTES, fan: int = FAN) -> DataFrame:
    """The ``top`` phrases of each language by how strongly their words belong together.

    Returns (lang, rank, phrase, a, l, r, n, score): ``a`` counts the phrase, ``l`` and ``r`` its
    two parts at the cut that scores lowest, and ``n`` all words of the language; the score is
    a * a / (l * r) in millionths, rounded down. Phrases have 2 to ``longest`` words and are found
    ``least`` times or more; one that lies in a longer phrase found at least ``covered_percent``
    as often is left out. Equal scores are ordered by falling count, then by phrase. A null text
    has no words and a null language is ``und``; repeated rows count as often as they occur.
    """
    docs = docs.select(F.col(text).alias("text"),
                       F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"))
    words, seed = vocabulary(docs)
    frequent = words.where(F.col("n") >= least)
    runs = store(count_runs(docs, frequent, seed, longest, least, block_bytes, fan))
    counts = frequent.select(F.array("id").alias("ids"), "n").unionByName(runs)
    kept = _scored(runs, counts).join(_covered(runs), "ids", "left") \
        .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
    spelled = kept.select("ids", "a", "l", "r", "score", F.posexplode("ids").alias("place", "id")) \
        .join(frequent.select("id", "lang", "word"), "id") \
        .groupBy("ids", "a", "l", "r", "score", "lang") \
        .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
    found = store(spelled.select("lang", F.array_join("words.word", " ").alias("phrase"),
                                 "a", "l", "r", "score"))
    # The best of each share of a language's phrases first, then the best of those.
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    shares = math.isqrt(found.count() // top) + 1
    share = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(shares))).orderBy(*best)
    first = found.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
