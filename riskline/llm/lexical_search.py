"""Ranked search of texts by shared terms, with trees over both items and documents.

Items (the queries) form a tree whose nodes hold, for each term, the greatest weight
that any of their items gives it. Each task cuts its documents into blocks and builds
a tree over each, whose nodes hold the greatest share that any of their documents
can add for a term. The product of two nodes bounds the score of every pair below
them. If it is less than the weakest k-th best score of the node's items, the
whole pair is left out; otherwise both nodes are opened. No pair that could be among
the best is lost.

All sums are whole numbers far below 2**53, so double precision holds them exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.llm.common import by_size, byte_values, read, word_hashes, written

#: Bytes of item texts searched for at a time; larger tables of items take more than one pass.
ITEM_BYTES = 8 << 20
#: Items in a leaf, and nodes below an inner node of the items' tree.
LEAF_ITEMS, BRANCHES = 16, 4
#: Documents in a block and in each node below it, and the most terms a block may hold in all.
BLOCK_DOCS, NODE_DOCS, BLOCK_TERMS = 256, 32, 1 << 16


@dataclass
class ItemNode:
    """Some items in a row, from ``first`` to ``last``, their terms and each term's greatest weight."""

    first: int
    last: int
    terms: np.ndarray
    most: np.ndarray
    weights: np.ndarray | None = None
    below: list[ItemNode] = field(default_factory=list)


def item_tree(terms: list[np.ndarray], weights: list[np.ndarray]) -> ItemNode:
    """A tree over items, each given by its distinct terms and their weights."""
    level = []
    for first in range(0, len(terms), LEAF_ITEMS):
        some = range(first, min(first + LEAF_ITEMS, len(terms)))
        own = np.unique(np.concatenate([terms[i] for i in some]))
        table = np.zeros((len(some), len(own)))
        for row, i in enumerate(some):
            table[row, np.searchsorted(own, terms[i])] = weights[i]
        level.append(ItemNode(first, some.stop, own, table.max(axis=0, initial=0), table))
    while len(level) > 1:
        above = []
        for first in range(0, len(level), BRANCHES):
            nodes = level[first:first + BRANCHES]
            own, place = np.unique(np.concatenate([x.terms for x in nodes]), return_inverse=True)
            most = np.zeros(len(own))
            np.maximum.at(most, place, np.concatenate([x.most for x in nodes]))
            above.append(ItemNode(nodes[0].first, nodes[-1].last, own, most, below=nodes))
        level = above
    return level[0]


class Best:
    """The best ``k`` documents of each item so far: highest score first, ties to the smaller key."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.scores = np.zeros((items, k))
        self.keys = np.full((items, k), np.iinfo(np.int64).max)

    def weakest(self, node: ItemNode) -> float:
        return self.scores[node.first:node.last, -1].min()

    def add(self, item: int, scores: np.ndarray, keys: np.ndarray) -> None:
        near = np.flatnonzero((scores >= self.scores[item, -1]) & (scores > 0))
        if len(near):
            scores, keys = np.append(self.scores[item], scores[near]), np.append(self.keys[item], keys[near])
            order = np.lexsort((keys, -scores))[:self.k]
            self.scores[item], self.keys[item] = scores[order], keys[order]


def search_block(tree: ItemNode, best: Best, place: np.ndarray, keys: np.ndarray, sizes: np.ndarray, terms: np.ndarray, shares: np.ndarray) -> None:
    """Bring the documents of one block into ``best``.

    ``terms`` and ``shares`` hold the documents' terms and what each adds, one document
    after another; ``place`` is room for one number a term, all 0 before and after.
    """
    own = np.unique(terms)
    place[own] = np.arange(1, len(own) + 1)
    table = np.zeros((len(own) + 1, len(keys)))
    table[place[terms], np.repeat(np.arange(len(keys)), sizes)] = shares
    nodes = np.maximum.reduceat(table, np.arange(0, len(keys), NODE_DOCS), axis=1)
    levels = [nodes.max(axis=1, keepdims=True), nodes, table]

    def visit(node: ItemNode, level: int, some: np.ndarray) -> None:
        rows = place[node.terms]
        used = np.flatnonzero(rows)
        if level < 2:
            bounds = node.most[used] @ levels[level][np.ix_(rows[used], some)]
            some = some[bounds >= max(best.weakest(node), 1)]
            if not len(some):
                return
            some = np.arange(nodes.shape[1]) if level == 0 else (some[:, None] * NODE_DOCS + np.arange(NODE_DOCS)).ravel()
            some = some[some < levels[level + 1].shape[1]]
        if node.below:
            for below in node.below:
                visit(below, min(level + 1, 1), some if level == 0 else np.unique(some // NODE_DOCS))
        elif level == 0:
            visit(node, 1, some)
        else:
            scores = node.weights[:, used] @ table[np.ix_(rows[used], some)]
            for item in np.flatnonzero((scores >= np.maximum(best.scores[node.first:node.last, -1:], 1)).any(axis=1)).tolist():
                best.add(node.first + item, scores[item], keys[some])

    visit(tree, 0, np.zeros(1, np.int64))
    place[own] = 0


def counted_terms(docs: DataFrame, known: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's number of terms and its uses of the ``known`` ones (sorted hashes), for texts with any term.

    Returns key, n, terms (places in ``known``) and uses.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values, pa.int32()))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in by_size(batches, text):
            hashes, counts = word_hashes(byte_values(batch.column(text)))
            found = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            rows = np.repeat(np.arange(len(counts)), counts)
            held = known[found] == hashes
            both, uses = np.unique(rows[held] * len(known) + found[held], return_counts=True)
            sizes = np.bincount(both // len(known), minlength=len(counts))
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(counts, pa.int64()), lists(both % len(known), sizes), lists(uses, sizes)],
                                             ["key", "n", "terms", "uses"]).filter(pa.array(counts > 0))

    return docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(count, "key long, n long, terms array<int>, uses array<int>")


def in_order(sizes: np.ndarray, terms: np.ndarray, values: np.ndarray) -> np.ndarray:
    """An order of documents that puts those next to each other whose terms of the highest value are the same."""
    starts = np.cumsum(sizes) - sizes
    top = np.repeat(np.maximum.reduceat(values, starts), sizes) == values
    first = np.flatnonzero(top)
    rows = np.repeat(np.arange(len(sizes)), sizes)[first]
    return np.argsort(terms[first[np.diff(rows, prepend=-1) > 0]], kind="stable")


def _search(items: list[tuple], counts: DataFrame, known: np.ndarray, item_terms: list[np.ndarray], k: int) -> DataFrame:
    """Rank the counted documents for a bounded number of items."""
    spark = counts.sparkSession
    texts, length = (int(x or 0) for x in counts.agg(F.count("*"), F.sum("n")).first())
    held = np.zeros(len(known), np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held[row["term"]] = row["count"]
    worth = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * int(x) + 1))) for x in held])
    distinct = [np.unique(x, return_counts=True) for x in item_terms]
    order = sorted(range(len(items)), key=lambda i: distinct[i][0][np.argsort(held[distinct[i][0]])[::-1]][:3].tolist())
    tree = spark.sparkContext.broadcast(item_tree([distinct[i][0] for i in order], [distinct[i][1] * worth[distinct[i][0]] for i in order]))
    size, value = len(items), spark.sparkContext.broadcast(worth)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, place = Best(size, k), np.zeros(len(value.value), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, n = (batch.column(name).to_numpy() for name in ("key", "n"))
            lists = [batch.column(name) for name in ("terms", "uses")]
            sizes = np.diff(lists[0].offsets.to_numpy())
            terms, uses = (x.flatten().to_numpy().astype(np.int64) for x in lists)
            middle = 75 + 25 * n * texts // length
            shares = 1_000_000_000 * uses // (1000 * uses + 12 * np.repeat(middle, sizes))
            order = in_order(sizes, terms, shares * value.value[terms])
            starts = np.cumsum(sizes) - sizes
            blocks = np.maximum.accumulate(np.cumsum(sizes[order]) // BLOCK_TERMS * len(order) + np.arange(len(order)) // BLOCK_DOCS)
            for docs in np.split(order, np.flatnonzero(np.diff(blocks)) + 1):
                own = np.repeat(starts[docs] - np.cumsum(sizes[docs]) + sizes[docs], sizes[docs]) + np.arange(sizes[docs].sum())
                search_block(tree.value, best, place, keys[docs], sizes[docs], terms[own], shares[own])
        row, at = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(best.keys[row, at]), pa.array(best.scores[row, at].astype(np.int64))], ["item", "doc_id", "score"])

    near = counts.where("key is not null and size(terms) > 0").mapInArrow(search, "item long, doc_id long, score long")
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
    names = spark.createDataFrame([(place, items[i][0]) for place, i in enumerate(order)], "item long, item_id long")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search_texts(items: DataFrame, docs: DataFrame, k: int = 20, item: str = "item_id", key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``k`` texts of the highest score for each item: item_id, rank (from 1), doc_id and score.

    Terms are runs of ASCII letters and digits and of all other characters beyond
    ASCII; A-Z count as a-z. Rare terms weigh more, repeats of a term in a text add less
    and less, and long texts get less for each. Ties go to the smaller key. Only scores
    above 0 count, so null and empty items and texts have no rows. Texts without a key
    enter the statistics, but no ranking. Rows with repeated keys stand on their own.

    The items are read in parts of about 8 MB, as their texts go to every task.
    """
    items = items.select(F.col(item).cast("long"), text)
    size = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts, found = 1 + size // ITEM_BYTES, []
    for part in range(parts):
        some = [tuple(x) for x in (items if parts == 1 else items.where(F.pmod(F.xxhash64(*items.columns), F.lit(parts)) == part)).collect()]
        hashes, sizes = word_hashes([(x[1] or "").encode() for x in some])
        if not len(hashes):
            continue
        known, terms = np.unique(hashes, return_inverse=True)
        counts = written(counted_terms(docs, known, key, text), "term-counts")
        found.append(_search(some, counts, known, np.split(terms, np.cumsum(sizes)[:-1]), k))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_texts(read(spark, data_dir, "benchmark"), read(spark, data_dir, "documents"))
