"""Near-duplicate documents by consistent weighted sampling of word shingles.

A document is a weighted set of five-word shingles: how often each occurs, times a
weight that falls the more documents share it. Improved consistent weighted
sampling draws shingles so that two documents agree on a draw as often as their
weighted Jaccard similarity says. Documents that agree on all draws of a band
are compared in full. Equal texts are one node from the start. In each band's
bucket every text is first compared with the bucket's first and last one and with
the one that meets most others, mostly the original of edited copies. Where this
leaves a bucket in several groups, the texts outside its main group are compared
with all others, in blocks of bounded size.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.common import by_size, byte_values, mixed, read, saved, word_hashes
from riskline.llm.components import connected_groups

WORDS = 5
SIMILARITY = 0.8
BANDS, DRAWS = 12, 3
#: Counters of the document-frequency sketch; its size is fixed, and its noise falls against the number of documents as that grows.
COUNTERS = 1 << 20
#: How much more a shingle of one document weighs than one that all documents share.
RARITY = 0.25
#: Bytes of text in one part of a crowded bucket; two parts are compared at a time.
PART_BYTES = 1 << 20
_PLACE = ["band", "bucket"]
_ROW_BITS = 20
_HASH_BITS = 64 - _ROW_BITS


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: its row, the shingle's hash and number of uses; and a hash of each whole text's words.

    A text of fewer than five words is one shingle; a text without words has none and hash 0.
    """
    words, counts = word_hashes(texts)
    rows = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - place
    sums = words.copy()
    for ahead in range(1, WORDS):
        sums[:-ahead] = sums[:-ahead] + np.where(left[:-ahead] > ahead, mixed(words[ahead:] + np.uint64(ahead)), np.uint64(0))
    starts = (left >= WORDS) | (place == 0)
    keys, uses = np.unique((rows[starts].astype(np.uint64) << np.uint64(_HASH_BITS)) | (mixed(sums[starts]) >> np.uint64(_ROW_BITS)), return_counts=True)
    whole = np.zeros(len(texts), np.uint64)
    np.add.at(whole, rows, mixed(words ^ mixed(place.astype(np.uint64) + np.uint64(1))))
    return (keys >> np.uint64(_HASH_BITS)).astype(np.int64), keys & np.uint64((1 << _HASH_BITS) - 1), uses, mixed(whole)


def shingle_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """In how many texts the shingles of each counter occur, over all texts; the last entry is the number of texts."""
    parts = 16

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS + parts, np.int64)
        for batch in by_size(batches, text):
            total[:COUNTERS] += np.bincount(mixed(shingles(byte_values(batch.column(text)))[1]) % np.uint64(COUNTERS), minlength=COUNTERS)
            total[-1] += batch.num_rows
        cut = [*np.split(total[:COUNTERS], parts), total[-1:]]
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(parts + 1), pa.int32()), "counts": [x.astype(np.uint32).tobytes() for x in cut]})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.uint32).astype(np.int64) for x in part["counts"])
        return pd.DataFrame({"part": [part["part"].iloc[0]], "counts": [total.tobytes()]})

    found = docs.select(text).mapInArrow(count, "part int, counts binary").groupBy("part").applyInPandas(add, "part int, counts binary").collect()
    return np.concatenate([np.frombuffer(row["counts"], np.int64) for row in sorted(found, key=lambda r: r["part"])] or [np.zeros(COUNTERS + 1, np.int64)])


def rarity(counts: np.ndarray) -> np.ndarray:
    """The weight of each counter's shingles, from 1 (in every text) to 1 + RARITY; what a counter holds on average is noise."""
    texts = max(int(counts[-1]), 2)
    shared = np.clip(counts[:-1] - counts[:-1].mean(), 1, texts)
    return (1 + RARITY * (1 - np.log(shared) / np.log(texts))).astype(np.float32)


def weights(hashes: np.ndarray, uses: np.ndarray, rare: np.ndarray) -> np.ndarray:
    return uses * rare[mixed(hashes) % np.uint64(COUNTERS)]


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    random = np.random.default_rng(7)
    return (random.gamma(2, 1, 1 << 16).astype(np.float32), np.log(random.gamma(2, 1, 1 << 16)).astype(np.float32), random.random(1 << 16, np.float32))


def band_keys(rows: np.ndarray, hashes: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """For each text with shingles, ``BANDS`` keys, each made of ``DRAWS`` consistent weighted draws."""
    step, cost, shift = _tables()
    logs = np.log(weight).astype(np.float32)
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    sizes = np.diff(np.append(starts, len(rows)))
    keys = np.zeros((texts, BANDS), np.uint64)
    for draw in range(BANDS * DRAWS):
        random = mixed(hashes * np.uint64(2 * draw + 0x9E3779B1) + np.uint64(draw))
        r, c, b = (table[(random >> np.uint64(bits)).astype(np.uint16)] for table, bits in ((step, 0), (cost, 16), (shift, 32)))
        level = np.floor(logs / r + b)
        value = c - r * (level - b + 1)
        least = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, starts), sizes))
        least = least[np.diff(rows[least], prepend=-1) > 0]
        own = rows[least]
        keys[own, draw // DRAWS] = mixed(keys[own, draw // DRAWS] + mixed(hashes[least] + level[least].astype(np.int64).view(np.uint64)) + np.uint64(draw))
    return keys


def similarity(pairs: list[tuple[bytes, bytes]], rare: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts."""
    n = len(pairs)
    rows, hashes, uses, _ = shingles([x for pair in zip(*pairs, strict=True) for x in pair])
    weight = weights(hashes, uses, rare)
    both = ((rows % n).astype(np.uint64) << np.uint64(_HASH_BITS)) | hashes
    keys, place = np.unique(both, return_inverse=True)
    left, right = (np.bincount(place[side], weight[side], len(keys)) for side in (rows < n, rows >= n))
    owner = (keys >> np.uint64(_HASH_BITS)).astype(np.int64)
    return np.bincount(owner, np.minimum(left, right), n) / np.maximum(np.bincount(owner, np.maximum(left, right), n), 1e-12)


def joining_links(texts: list[bytes], roots: np.ndarray, rare: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs of similar texts, by place, that join all groups which any similar pair would join.

    Texts with equal ``roots`` are in one group from the start. Each text is compared
    with all those in other groups, found by the shingles they share; small groups come
    first, and after each link the text most like the last one, as it may link many more.
    """
    n = len(texts)
    rows, hashes, uses, _ = shingles(texts)
    weight = weights(hashes, uses, rare)
    total = np.bincount(rows, weight, n)
    own = np.searchsorted(rows, np.arange(n + 1))
    column, sizes = np.unique(hashes, return_inverse=True, return_counts=True)[1:]
    starts = np.cumsum(sizes) - sizes
    order = np.argsort(column, kind="stable")
    holders, held = rows[order], weight[order]
    group = np.unique(roots, return_inverse=True)[1]
    waiting = np.argsort(-np.bincount(group)[group], kind="stable").tolist()
    left = np.ones(n, bool)
    links = []
    while waiting:
        one = waiting.pop()
        others = left & (group != group[one])
        if not left[one] or not others.any():
            continue
        left[one] = False
        mine = slice(own[one], own[one + 1])
        uses = sizes[column[mine]]
        at = np.arange(uses.sum()) + np.repeat(starts[column[mine]] - np.cumsum(uses) + uses, uses)
        both = np.bincount(holders[at], np.minimum(held[at], np.repeat(weight[mine], uses)), n)
        alike = np.where(others, both / np.maximum(total + total[one] - both, 1e-12), 0)
        near = np.flatnonzero(alike >= least)
        if len(near):
            joined, first = np.unique(group[near], return_index=True)
            links += [(one, int(other)) for other in near[first]]
            group[np.isin(group, joined)] = group[one]
            waiting.append(int(np.argmax(alike)))
    return links


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """Group texts that are equal or near copies, directly or through others.

    Returns one row for each row of ``docs``: the key, class_id (the smallest key of
    its group) and group (a number for the group, the same for null keys too). Texts
    that differ in case, punctuation or white space alone are equal. Null texts and
    texts without words are copies of nothing; they have class_id = key and a null group.
    """
    spark = docs.sparkSession
    rare = spark.sparkContext.broadcast(rarity(shingle_counts(docs, text)))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text):
            rows, hashes, uses, whole = shingles(byte_values(batch.column(text)))
            keys = band_keys(rows, hashes, weights(hashes, uses, rare.value), batch.num_rows) if len(rows) else np.zeros((batch.num_rows, BANDS), np.uint64)
            used = np.bincount(rows, minlength=batch.num_rows) > 0
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(whole.view(np.int64), mask=~used), pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))],
                                             ["key", "node", "bands"])

    kind = docs.schema[key].dataType.simpleString()
    signed = saved(docs.select(key, text).mapInArrow(sign, f"key {kind}, node long, bands array<long>"))
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("key").alias("first"), F.first("bands").alias("bands"))
    members = saved(nodes.select("node", F.posexplode("bands").alias("band", "bucket")))
    ends = saved(members.groupBy(_PLACE).agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("texts")).where("low != high"))
    crowds = members.join(ends.where("texts > 3").select(*_PLACE, "texts"), _PLACE)
    crowds = saved(crowds.join(crowds.groupBy("node").agg(F.sum("texts").alias("met")), "node").select(*_PLACE, "node", "met"))
    hubs = crowds.groupBy(_PLACE).agg(F.max(F.struct("met", "node"))["node"].alias("other"))
    pairs = members.join(ends, _PLACE).select("node", F.explode(F.array("low", "high")).alias("other")).unionByName(crowds.join(hubs, _PLACE).select("node", "other")) \
        .where("node != other").select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct()
    groups = connected_groups(_verified(saved(pairs), docs, signed, key, text, rare, least))
    more = _joined(crowds, groups, docs, signed, key, text, rare, least)
    groups = connected_groups(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))
    firsts = signed.where("node is not null").groupBy("node").agg(F.min("key").alias("first"))
    rooted = saved(firsts.join(groups, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root")))
    classes = saved(rooted.groupBy("root").agg(F.min("first").alias("class_id")))
    named = saved(rooted.join(classes, "root").select("node", "class_id", F.col("root").alias("group")))
    return signed.select("key", "node").join(named, "node", "left").select(
        F.col("key").alias(key), F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("class_id")).alias("class_id"), "group")


def _texts(wanted: DataFrame, docs: DataFrame, signed: DataFrame, key: str, text: str) -> DataFrame:
    """The text of each node in ``wanted``, read from one of its documents."""

    def numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text):
            values = byte_values(batch.column(text))
            yield pa.RecordBatch.from_arrays([pa.array(shingles(values)[3].view(np.int64)), pa.array(values, pa.binary())], ["node", "text"])

    chosen = saved(signed.join(wanted, "node").groupBy("node").agg(F.min("key").alias("key")))
    return saved(docs.select(F.col(key).alias("key"), text).join(chosen.select("key").distinct(), "key", "left_semi").select(text)
                 .mapInArrow(numbered, "node long, text binary").dropDuplicates(["node"]))


def _verified(pairs: DataFrame, docs: DataFrame, signed: DataFrame, key: str, text: str, rare: Broadcast, least: float) -> DataFrame:
    """Pairs of nodes whose texts are similar enough, compared in full."""
    texts = _texts(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), docs, signed, key, text)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "left"):
            alike = similarity(list(zip(byte_values(batch.column("left")), byte_values(batch.column("right")), strict=True)), rare.value)
            yield batch.select(["a", "b"]).filter(pa.array(alike >= least))

    return pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a") \
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("right")), "b") \
        .select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _joined(crowds: DataFrame, groups: DataFrame, docs: DataFrame, signed: DataFrame, key: str, text: str, rare: Broadcast, least: float) -> DataFrame:
    """Links between the groups that are left in each bucket, from comparing all texts of different groups.

    The group of the text that meets most others is the bucket's main one. The other texts
    and the main group are cut into parts of bounded size, and each part of the others
    meets every part. Buckets of the same texts count once.
    """
    crowds = saved(crowds.join(groups, "node", "left").select(*_PLACE, "node", "met", F.coalesce("root", "node").alias("root")))
    split = crowds.groupBy(_PLACE).agg(F.max(F.struct("met", "node", "root"))["root"].alias("main"), F.min("root").alias("low"), F.max("root").alias("high"),
                                       F.bit_xor(F.xxhash64("node")).alias("who"), F.count("*").alias("texts"))
    split = saved(split.where("low != high").dropDuplicates(["who", "texts"]).select(*_PLACE, "main"))
    inside = saved(crowds.join(split, _PLACE).select(*_PLACE, "node", "root", (F.col("root") != F.col("main")).alias("stray")))
    texts = _texts(inside.select("node").distinct(), docs, signed, key, text)
    parts = inside.join(texts.select("node", F.length("text").alias("size")), "node") \
        .groupBy(_PLACE).agg(*(F.ceil(F.sum(F.when(F.col("stray") == side, F.col("size"))) / PART_BYTES).alias(name) for side, name in ((True, "stray_parts"), (False, "main_parts"))))
    dealt = inside.join(parts, _PLACE).withColumn("part", F.expr("if(stray, pmod(node, stray_parts), stray_parts + pmod(node, main_parts))")) \
        .withColumn("other", F.expr("explode(if(stray, filter(sequence(0L, stray_parts + main_parts - 1), x -> x != part), sequence(0L, stray_parts - 1)))")) \
        .select(*_PLACE, F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"), "node", "root")

    def link(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        nodes = block.column("node").to_numpy()
        found = np.array(joining_links(block.column("text").to_pylist(), block.column("root").to_numpy(), rare.value, least), np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[found[:, 0]], "b": nodes[found[:, 1]]})

    return dealt.join(texts, "node").groupBy(*_PLACE, "left", "right").applyInArrow(link, "a long, b long")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every document the class of its near copies: doc_id, class_id (the smallest doc_id among them) and group."""
    return near_groups(read(spark, data_dir, "documents"))
