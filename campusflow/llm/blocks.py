"""Joins between the fingerprints in texts and tables of them over the whole corpus.

Texts are dealt to blocks of bounded size. A block sends each of its distinct keys once, with a
value, to the table that covers the key's range; the table combines the values of equal keys
and answers every block in the order in which it asked. Keys and values travel as packed
arrays, so a key costs its eight bytes, and a very common one is a single entry per block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text in a block, and in the share of the corpus whose keys one table holds.
BLOCK_BYTES = 4 << 20

PIECES = "table long, block long, keys binary, values binary"
ANSWERS = "block long, table long, answers binary"


def deal(docs: DataFrame, doc_id: str, text: str, block_bytes: int = BLOCK_BYTES
         ) -> tuple[DataFrame, int]:
    """(block, doc_id, text) with null texts empty, and the number of blocks."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = 1 + size // block_bytes
    return docs.select(F.pmod(F.xxhash64(doc_id, text), F.lit(blocks)).alias("block"),
                       F.col(doc_id).cast("long").alias("doc_id"),
                       F.coalesce(text, F.lit("")).alias("text")), blocks


def gather_equal(keys: np.ndarray, values: np.ndarray, combine: np.ufunc
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, their combined values, and each entry's distinct key."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    number = np.empty(len(keys), dtype=np.int64)
    number[order] = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    combined = combine.reduceat(values[order], starts) if len(keys) else values
    return keys[order[starts]], combined, number


def send(block: int, keys: np.ndarray, values: np.ndarray, tables: int) -> pa.Table:
    """Cut the sorted distinct keys of a block, with their values, into one piece per table."""
    least = np.array([-(-(t << 64) // tables) for t in range(tables)], dtype=np.uint64)
    cut = np.append(np.searchsorted(keys, least), len(keys)).tolist()
    some = [t for t in range(tables) if cut[t] < cut[t + 1]]
    return pa.table({
        "table": pa.array(some, pa.int64()), "block": pa.array([block] * len(some), pa.int64()),
        "keys": pa.array([keys[cut[t]:cut[t + 1]].tobytes() for t in some], pa.binary()),
        "values": pa.array([values[cut[t]:cut[t + 1]].astype(np.int64).tobytes() for t in some],
                           pa.binary())})


def answer(pieces: DataFrame, combine: np.ufunc, most: int | None = None) -> DataFrame:
    """Combine the values of equal keys over all blocks and return them to each block.

    With ``most``, larger values are returned as that.
    """

    def run(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), dtype=np.uint64)
        values = np.frombuffer(b"".join(table["values"].to_pylist()), dtype=np.int64)
        _, combined, number = gather_equal(keys, values, combine)
        back = combined[number] if most is None else np.minimum(combined, most)[number]
        ends = np.cumsum([len(k.as_py()) // 8 for k in table["keys"]])
        return pa.table({"block": table["block"], "table": table["table"],
                         "answers": pa.array([a.tobytes() for a in np.split(back, ends[:-1])],
                                             pa.binary())})

    return pieces.groupBy("table").applyInArrow(run, ANSWERS)


def read_answers(answers: pa.Table) -> np.ndarray:
    """The combined values in the order of the keys that the block sent."""
    return np.frombuffer(b"".join(answers.sort_by("table")["answers"].to_pylist()),
                         dtype=np.int64)


def ask(dealt: DataFrame, keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        tables: int) -> DataFrame:
    """The pieces that every block sends, from its sorted distinct keys and their values."""

    def run(block: pa.Table) -> pa.Table:
        return send(block["block"][0].as_py(), *keys(block), tables)

    return dealt.groupBy("block").applyInArrow(run, PIECES)
