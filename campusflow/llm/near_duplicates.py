"""Near-duplicate texts by a chosen-path join on sets of word runs, with exact verification.

A text is the set of its runs of five words. Its signature holds the least of each of many
hashes of the set, so two signatures agree in a place as often as the sets are similar. Each run
of the join splits the texts on the value in one or two randomly chosen places, and the parts again
in places of their own; two similar texts stay together with a known probability. Small buckets are
compared pair by pair. In a large one every text is compared with one member of it. If a few are unlike
that member, they are compared with all others that can be like them, in blocks of bounded size; if
many are, the bucket is split again first, up to the last split. The texts so linked form loose groups.

Most texts are alone in all their buckets and are left out at once. Among the others a few runs find
most groups. Many more runs follow, so many that no similar pair is parted in all of them, but they
only look at buckets in which different groups meet: the copies of one text, however many, are not
compared again. Within each group all similarities are then computed exactly, in blocks too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.components import connected_components
from campusflow.llm.storage import store
from campusflow.llm.words import (SLICE_BYTES, WordTable, list_array, mix, release_memory,
                                   word_tables)
from campusflow.operators.joins import BROADCAST_ROW_LIMIT

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.99
# Places of a signature, and how far below the threshold signatures may agree: four standard
# deviations of the agreement of two sets at the threshold.
PLACES = 96
SLACK = 4 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / PLACES)
# The same where no pair may be lost: eight deviations, which one pair in 10^12 exceeds.
WIDE_SLACK = 2 * SLACK
# Texts in a bucket that is compared pair by pair; how often texts are split before they first meet,
# and how often at most.
BUCKET = 64
START = 2
DEPTH = 4
# Runs after which two similar texts have met: all but one pair in 10^12 at the threshold, and one in
# 5 * 10^7 of those that stay in large buckets up to the last split.
SURE_RUNS = range(32)
# Texts in a block of the exact comparison.
BLOCK = 512
# Tasks that share the copies of one text when their class is looked up.
SHARES = 64
LAST_ID = 2**63 - 1


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL, depth: int = DEPTH
                ) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``.

    A node splits on one place, or on two with the probability that keeps the expected number
    of shared children of a pair at the threshold at one.
    """
    two = 1 / similarity - 1
    meet = 1.0
    for _ in range(depth):
        child = similarity * meet
        meet = (1 - two) * child + two * (1 - (1 - child) ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def shingles(words: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of each text's runs of words, text by text, and their counts.

    A text of fewer words is one run.
    """
    hashes, counts = words.hashes(), words.counts
    first, keys = words.windows(hashes, SHINGLE)
    owner = np.searchsorted(words.bounds, first, side="right") - 1
    for n in range(1, SHINGLE):
        if (counts == n).any():
            at, short = words.windows(hashes, n)
            of = np.searchsorted(words.bounds, at, side="right") - 1
            keys = np.concatenate([keys, short[counts[of] == n]])
            owner = np.concatenate([owner, of[counts[of] == n]])
    order = np.argsort(owner, kind="stable")
    return keys[order], np.bincount(owner, minlength=len(counts))


def _signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """PLACES 16-bit values of each text; null if it has no words."""
    factors = mix(np.arange(PLACES, dtype=np.uint64), 7) | np.uint64(1)
    release_memory()
    for texts in batches:
        parts = [np.empty((0, PLACES), dtype=np.uint16)]
        empty = [np.empty(0, dtype=bool)]
        for words in word_tables(texts, limit=SLICE_BYTES // 4):
            keys, counts = shingles(words)
            rows = np.zeros((len(counts), PLACES), dtype=np.uint16)
            some = np.flatnonzero(counts)
            if len(some):
                starts = (np.cumsum(counts) - counts)[some]
                for i, factor in enumerate(factors):
                    least = np.minimum.reduceat(keys * factor, starts)
                    rows[some, i] = mix(least) >> np.uint64(48)
            parts.append(rows)
            empty.append(counts == 0)
        none = np.concatenate(empty)
        yield pa.array([None if e else r.tobytes() for e, r in
                        zip(none.tolist(), np.concatenate(parts), strict=True)], pa.binary())
        release_memory()


def _signature_table(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), dtype=np.uint16).reshape(-1, PLACES)


def _children(node: np.ndarray, row: np.ndarray, values: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Children of nodes for the texts in the given rows of ``values``, and their rows.

    The node's own places decide which texts stay together.
    """
    place = mix(node, 11) % np.uint64(PLACES)
    second = (place + np.uint64(1) + mix(node, 12) % np.uint64(PLACES - 1)) % np.uint64(PLACES)
    made = [mix(node ^ mix(values[row, at.astype(np.int64)].astype(np.uint64)
                           + (at << np.uint64(16)), 13)) for at in (place, second)]
    share = (mix(node, 17) >> np.uint64(11)).astype(float) / 2**53
    both = share < 1 / SIMILARITY - 1
    kept = np.stack([np.ones(len(row), dtype=bool), both], axis=1)
    return np.stack(made, axis=1)[kept], np.repeat(row, 1 + both)


def _starter(runs: range, depth: int):
    """The nodes that a text is in after the first splits of the given runs."""
    roots = mix(np.array(runs, dtype=np.uint64), 19)

    def nodes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for signatures in batches:
            values = _signature_table(signatures)
            row, node = np.repeat(np.arange(len(values)), len(roots)), np.tile(roots, len(values))
            for _ in range(depth):
                node, row = _children(node, row, values)
            yield list_array(pa.array(node.view(np.int64)), np.bincount(row, minlength=len(values)))

    return F.arrow_udf(nodes, "array<long>")


def _splitter():
    """Children of the node that a text is in."""

    def children(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        release_memory()
        for nodes, signatures in batches:
            node = nodes.to_numpy(zero_copy_only=False).view(np.uint64)
            made, row = _children(node, np.arange(len(node)), _signature_table(signatures))
            yield list_array(pa.array(made.view(np.int64)), np.bincount(row, minlength=len(node)))

    return F.arrow_udf(children, "array<long>")


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a == b).mean(axis=-1)


def _labels(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The least id that each id is connected with, given a matrix of links."""
    label = ids.copy()
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], LAST_ID).min(axis=1))
        if (least == label).all():
            return label
        label = least


def _connect(ids: np.ndarray, signatures: list[bytes], least: float) -> np.ndarray:
    """The least id that each id is connected with by signatures that agree well enough."""
    sign = np.frombuffer(b"".join(signatures), dtype=np.uint16).reshape(-1, PLACES)
    return _labels(ids, _agreement(sign[:, None], sign[None, :]) >= least)


def _linker(least: float):
    """Links that connect the texts of each small bucket whose signatures agree well enough."""
    kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))

    def links(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for buckets in batches:
            rows = []
            for members in buckets:
                ids = members.values.field("id").to_numpy(zero_copy_only=False)
                label = _connect(ids, members.values.field("signature").to_pylist(), least)
                rows.append([{"a": a, "b": b} for a, b in zip(label.tolist(), ids.tolist(),
                                                              strict=True) if a != b])
            yield pa.array(rows, type=kind)

    return F.arrow_udf(links, "array<struct<a: long, b: long>>")


def _agree(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for a, b in batches:
        yield pa.array(_agreement(_signature_table(a), _signature_table(b)))


def _links_of_rest(buckets: DataFrame, least: float) -> DataFrame:
    """Links of the texts that are not connected with the first of their bucket with the groups of all
    others in it; ``rest`` is their number in the bucket."""
    half = BLOCK // 2

    def link_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("id")
        group, signature = block["component"].to_numpy(), _signature_table(
            pa.array(block["signature"], pa.binary()))
        asking = np.flatnonzero(group != block["leader"].to_numpy())
        row, other = np.nonzero(_agreement(signature[asking][:, None], signature[None, :]) >= least)
        ends = np.sort(np.stack([block["id"].to_numpy()[asking[row]], group[other]], axis=1), axis=1)
        links = pd.DataFrame(ends, columns=["a", "b"]).drop_duplicates()
        return links[links["a"] != links["b"]]

    bucket = Window.partitionBy("node")
    sized = buckets.withColumns({
        "parts": F.ceil(F.col("rest") / half), "sides": F.ceil(F.count("*").over(bucket) / half)})
    columns = ["node", "x", "y", "id", "component", "leader", "signature"]
    # Every block of the rest meets every block of the bucket.
    asking = sized.where("component <> leader").withColumn("x", F.pmod(F.xxhash64("id"), "parts")) \
        .withColumn("y", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1)))
    asked = sized.withColumn("y", F.pmod(F.xxhash64("id"), "sides")) \
        .withColumn("x", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return asking.select(columns).unionByName(asked.select(columns)) \
        .groupBy("node", "x", "y").applyInPandas(link_block, "a long, b long")


def _meetings(nodes: DataFrame, group: str) -> DataFrame:
    """The texts of all buckets where different groups meet, with the number of texts in their bucket
    and the first of them."""
    bucket = Window.partitionBy("node")
    return nodes.withColumns({
        "n": F.count("*").over(bucket), "first": F.min("id").over(bucket),
        "low": F.min(group).over(bucket), "high": F.max(group).over(bucket)}) \
        .where("low < high").drop("low", "high")


def _join_few(many: DataFrame, few: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join wide rows with a stored table of keys, which goes to them if it is small enough."""
    return many.join(F.broadcast(few) if few.count() <= BROADCAST_ROW_LIMIT else few, on, how)


def texts_that_meet(texts: DataFrame) -> DataFrame:
    """The rows (id, signature) of texts that share a bucket with another text after the first splits of
    any run. No other text can be linked."""
    runs = range(max(runs_needed(), len(SURE_RUNS)))
    nodes = texts.select("id", F.explode(
        _starter(runs, min(START, DEPTH))("signature")).alias("node"))
    return store(_join_few(texts, store(_meetings(nodes, "id").select("id").distinct()), ["id"],
                           "left_semi"))


def loose_links(texts: DataFrame, groups: DataFrame | None = None, runs: range | None = None
                ) -> DataFrame:
    """Links (a, b) that connect probably similar texts, from (id, signature) with unique ids.

    Given ``groups`` (id, component) of texts that are connected already, only links between
    different groups are sought, in the given runs, and no similar pair that meets is left out. A
    text without a group is one by itself.
    """
    if groups is None:
        runs, least = range(runs_needed()), SIMILARITY - SLACK
        known = texts.withColumn("component", F.col("id"))
    else:
        least = SIMILARITY - WIDE_SLACK
        known = texts.join(groups, "id", "left").withColumn(
            "component", F.coalesce("component", "id"))
    start = min(START, DEPTH)
    split = _splitter()
    nodes = known.select("id", "component", F.explode(
        _starter(runs, start)("signature")).alias("node"))
    found = []
    for depth in range(start, DEPTH + 1):
        level = store(_meetings(nodes, "component"))
        # Similar texts meet in many buckets, mostly the same ones in each.
        small = level.where(F.col("n") <= BUCKET).groupBy("node").agg(
            F.sort_array(F.collect_list("id")).alias("ids")).select("ids").distinct()
        signed = small.select(F.xxhash64("ids").alias("bucket"), F.explode("ids").alias("id")) \
            .join(texts, "id").groupBy("bucket").agg(
                F.collect_list(F.struct("id", "signature")).alias("members"))
        found.append(signed.select(F.inline(_linker(least)("members"))))
        large = level.where(F.col("n") > BUCKET)
        if large.isEmpty():
            break
        # A large bucket mostly holds copies of one text: each is compared with one of them.
        large = large.join(texts, "id")
        first = large.where("id = first").select(
            "node", F.col("signature").alias("other"), F.col("component").alias("leader"))
        compared = large.join(first, "node").withColumn(
            "agreement", F.arrow_udf(_agree, "double")("signature", "other")).drop("other")
        near = F.col("agreement") >= least
        apart = F.col("component") != F.col("leader")
        bucket = Window.partitionBy("node")
        # The share of places where signatures differ is a metric: a text that agrees with the first
        # one more than this cannot be like any of those that are not connected with the first.
        most = F.max(F.when(~near & apart, F.col("agreement"))).over(bucket) + (1 - least) + 1e-9
        compared = store(compared.withColumns(
            {"most": most, "rest": F.count_if(~near & apart).over(bucket)}))
        found.append(compared.where(near & apart).select(
            F.col("first").alias("a"), F.col("id").alias("b")))
        left = compared.where("agreement <= most").withColumn(
            "component", F.when(near, F.col("leader")).otherwise(F.col("component")))
        many = F.col("rest") > (BLOCK // 2 if depth < DEPTH else LAST_ID)
        found.append(_links_of_rest(left.where(~many), least))
        if compared.where(many).isEmpty():
            break
        nodes = left.where(many).select("id", "component", F.explode(
            split("node", "signature")).alias("node"))
    return reduce(DataFrame.unionByName, found)


def _sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        parts = [pa.array([], pa.list_(pa.int64()))]
        for words in word_tables(texts, limit=SLICE_BYTES // 4):
            keys, counts = shingles(words)
            parts.append(list_array(pa.array(keys.view(np.int64)), counts))
        yield pa.concat_arrays(parts)
        del parts
        release_memory()


def overlaps(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """The sizes of all intersections of sets of integers, as a square matrix."""
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, count = np.unique(flat, return_inverse=True, return_counts=True)
    # Only values that two sets have count off the diagonal.
    shared = count[value] > 1
    number = np.cumsum(count > 1) - 1
    value, owner = number[value[shared]], owner[shared]
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = max(1, min(columns, int(value[-1]) + 1 if len(value) else 1))
    for start in range(0, int(value[-1]) + 1 if len(value) else 0, width):
        low, high = np.searchsorted(value, [start, start + width])
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[owner[low:high], value[low:high] - start] = 1
        total += part @ part.T
    return total


def _compare_block(block: pd.DataFrame) -> pd.DataFrame:
    """Exact links between two blocks of a group (or within one).

    Returns each text's number of links and the least id it is connected with here.
    """
    ids = block["id"].to_numpy()
    sets = [np.unique(s) for s in block["shingles"]]
    size = np.array([len(s) for s in sets], dtype=np.float32)
    common = overlaps(sets)
    linked = common >= SIMILARITY * (size[:, None] + size[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    side = block["side"].to_numpy()
    if (block["x"] != block["y"]).any():
        linked &= side[:, None] != side[None, :]
    return pd.DataFrame({"id": ids, "label": _labels(ids, linked), "links": linked.sum(axis=1)})


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Documents with their identity: the id (null counts as the largest) and the text's
    fingerprint."""
    return docs.withColumns({"_own": F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)),
                             "_h": F.xxhash64(text)})


def classify(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(own, h, first, links) for each row: its identity, that of its class, and its links."""
    keyed = _keyed(docs, doc_id, text).select(
        F.col("_own").alias("own"), F.col("_h").alias("h"), F.col(text).alias("text"))
    signed = store(keyed.select(
        "own", "h", F.pmod(F.monotonically_increasing_id(), F.lit(SHARES)).alias("share"),
        F.arrow_udf(_signatures, "binary")("text").alias("signature")))
    # Exact copies are one text, known by its fingerprint from here on.
    texts = store(signed.where("signature is not null").groupBy("h").agg(
        F.min("own").alias("own"), F.first("signature").alias("signature"),
        F.collect_set("share").alias("shares")))
    signatures = texts_that_meet(texts.select(F.col("h").alias("id"), "signature"))
    groups = connected_components(loose_links(signatures))
    missed = loose_links(signatures, groups, SURE_RUNS)
    groups = connected_components(groups.where("id <> component").select(
        F.col("id").alias("a"), F.col("component").alias("b")).unionByName(missed))
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = store(groups.join(sizes, "component").withColumnRenamed("id", "h").join(
        texts.select("h", "own"), "h").withColumn("side", F.pmod(F.hash("h"), "blocks")))
    sets = _join_few(keyed, members, ["h", "own"]).dropDuplicates(["h", "own"]).select(
        F.col("h").alias("id"), "component", "side", "blocks",
        F.arrow_udf(_sets, "array<long>")("text").alias("shingles"))
    # Every block meets every other block of its group once.
    meetings = sets.withColumn("z", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "component", "shingles", "side", F.least("side", "z").alias("x"),
        F.greatest("side", "z").alias("y"))
    compared = store(meetings.groupBy("component", "x", "y").applyInPandas(
        _compare_block, "id long, label long, links long"))
    counts = compared.groupBy(F.col("id").alias("h")).agg(F.sum("links").alias("links"))
    classes = connected_components(compared.where("id <> label").select(
        F.col("id").alias("a"), F.col("label").alias("b"))).withColumnRenamed("id", "h")
    # A class is named by the first document of its texts.
    own = F.struct("own", "h")
    names = texts.join(classes, "h").groupBy("component").agg(F.min(own).alias("name"))
    linked = counts.join(classes.join(names, "component"), "h", "left")
    # A text with many copies answers each share of them, so that no task gets them all.
    by_text = texts.select("h", "shares", own.alias("alone")).join(
        linked.select("h", "name", "links"), "h", "left").select(
        "h", F.explode("shares").alias("share"), F.coalesce("name", "alone").alias("first"),
        "links")
    return signed.join(by_text, ["h", "share"], "left").select(
        "own", "h", F.coalesce("first", own).alias("first"),
        F.coalesce("links", F.lit(0)).alias("links"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: (doc_id, class_id, n_links).

    Two texts are linked if their sets of five-word runs have a Jaccard similarity of at least
    ``SIMILARITY``; classes are the connected groups of links, named by their least id, and
    ``n_links`` counts the different texts that a text is linked with. Exact copies share all of
    that. A text without words is alone in its class. Null ids count as the largest, so a class
    has a null name only if all its ids are null. Rows of one id are told apart by their text.
    """
    def known(value):
        return F.nullif(value, F.lit(LAST_ID))

    return classify(docs, doc_id, text).select(
        known(F.col("own")).alias("doc_id"), known(F.col("first.own")).alias("class_id"),
        F.col("links").alias("n_links"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
                         ) -> DataFrame:
    """Keep one document of each class: the one with the least id. All columns stay as they are;
    repeated rows count as one document."""
    first = classify(docs, doc_id, text).where("first = struct(own, h)").select(
        F.col("own").alias("_own"), F.col("h").alias("_h")).distinct()
    return _keyed(docs, doc_id, text).join(first, ["_own", "_h"], "left_semi") \
        .dropDuplicates(["_own", "_h"]).drop("_own", "_h")
