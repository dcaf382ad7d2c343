"""Packing token sequences into training windows by multiway differencing.

Documents longer than a window fill whole windows first; what is left of each
document is spread over the fewest windows that can hold a group of leftovers.
Karmarkar-Karp differencing balances them: it merges the two partial partitions
with the largest imbalances, laying the fullest windows of one on the emptiest
of the other. Tokens above a window's capacity are cut off and moved to windows
with room, so padding stays below one window a group.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline.llm.common import by_size, byte_values, read, tokenizer_file
from riskline.llm.tokenization import encode_texts

#: Leftovers balanced together; bounds a task's memory and the cost of differencing.
GROUP = 1024


def balance(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each item, by Karmarkar-Karp differencing over ``windows`` near-equal sums."""
    heap = []
    for item, size in enumerate(sizes.tolist()):
        sums = np.zeros(windows, np.int64)
        sums[-1] = size
        heap.append((-size, item, sums, np.array([item]), np.array([windows - 1])))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, first, sums, items, at = heapq.heappop(heap)
        _, _, other, more, there = heapq.heappop(heap)
        merged = sums + other[::-1]
        order = np.argsort(merged, kind="stable")
        rank = np.empty(windows, np.int64)
        rank[order] = np.arange(windows)
        merged = merged[order]
        heapq.heappush(heap, (int(merged[0] - merged[-1]), first, merged, np.concatenate([items, more]),
                              np.concatenate([rank[at], rank[windows - 1 - there]])))
    _, _, _, items, at = heap[0]
    found = np.empty(len(sizes), np.int64)
    found[items] = at
    return found


def fill_windows(sizes: np.ndarray, capacity: int) -> list[list[tuple[int, int, int]]]:
    """Deal items out to windows as (item, first token, number of tokens); no window exceeds ``capacity``."""
    windows = 1
    while windows * capacity < sizes.sum():  # the count rises until everything fits
        windows = max(windows + 1, -(-int(sizes.sum()) // capacity))
    dealt: list[list[tuple[int, int, int]]] = [[] for _ in range(windows)]
    for item, window in enumerate(balance(sizes, windows).tolist()):
        dealt[window].append((item, 0, int(sizes[item])))
    room = [capacity - sum(x[2] for x in window) for window in dealt]
    free = [i for i, left in enumerate(room) if left > 0]
    for i, window in enumerate(dealt):
        while room[i] < 0:
            item, start, size = window.pop()
            to = free[-1]
            moved = min(-room[i], size, room[to])
            if moved < size:
                window.append((item, start, size - moved))
            dealt[to].append((item, start + size - moved, moved))
            room[i] += moved
            room[to] -= moved
            if not room[to]:
                free.pop()
    return dealt


def pack_tokens(df: DataFrame, capacity: int = 2048, key: str = "doc_id", ids: str = "token_ids") -> DataFrame:
    """Pack each row's token ids (binary, little-endian 32-bit) into windows of ``capacity`` tokens.

    Returns one row for each piece: the key, start (tokens of the row before it),
    length, token_ids of the piece, doc_tokens (of the whole row), sequence_id and
    offset (the piece's place in its sequence). Every token lies in exactly one
    piece. Rows without tokens give no piece; null and repeated keys are kept as
    they are. Windows never mix rows of different input partitions, so the job
    needs no shuffle, and a retried task gives the same windows.
    """
    key_type = df.schema[key].dataType
    fields = [(key, key_type), ("start", T.LongType()), ("length", T.LongType()), (ids, T.BinaryType()),
              ("doc_tokens", T.LongType()), ("sequence_id", T.LongType()), ("offset", T.LongType())]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        types = None
        rows: list[tuple] = []
        left: list[tuple] = []

        def flush() -> None:
            nonlocal sequence
            if left:
                for window in fill_windows(np.array([len(x[1]) // 4 for x in left]), capacity):
                    offset = 0
                    for item, start, size in window:
                        name, tokens, before, total = left[item]
                        rows.append((name, before + start, size, tokens[4 * start:4 * (start + size)], total, sequence, offset))
                        offset += size
                    sequence += 1
                left.clear()

        def made() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [f[0] for f in fields])
            rows.clear()
            return batch

        for batch in by_size(batches, ids):
            types = [batch.schema.field(key).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for name, tokens in zip(batch.column(key).to_pylist(), byte_values(batch.column(ids)), strict=True):
                total = len(tokens) // 4
                whole = total - total % capacity
                for start in range(0, whole, capacity):
                    rows.append((name, start, capacity, tokens[4 * start:4 * (start + capacity)], total, sequence, 0))
                    sequence += 1
                if whole < total:
                    left.append((name, tokens[4 * whole:], whole, total))
                if len(left) >= GROUP:
                    flush()
            yield made()
        flush()
        if rows:
            yield made()

    return df.select(key, ids).mapInArrow(run, T.StructType([T.StructField(*f) for f in fields]))


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Encode documents, close each with ``end_id`` and pack them; a null text gives the closing token alone."""
    ended = encode_texts(docs.select("doc_id", "text"), definition).select(
        "doc_id", F.concat("token_ids", F.lit(bytearray(int(end_id).to_bytes(4, "little")))).alias("token_ids"))
    return pack_tokens(ended, capacity)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens and describe each piece by a checksum.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.
    """
    pieces = pack_documents(read(spark, data_dir, "documents"), tokenizer_file(tokenizer))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
