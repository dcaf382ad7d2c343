"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.session import checkpoint_root, work_dir
from riskline.sources.tables import table_path

#: Text handled at a time inside a task, in bytes; bounds a Python worker's memory.
CHUNK_BYTES = 4 << 20
#: Text whose words are hashed at a time, in bytes, about.
HASHED_BYTES = 1 << 19


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query as it ends, rather than some time later.

    A job of many steps, each written before the next one, then needs disk for one step's shuffle only.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy."""
    checkpoint_root(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """Like ``saved``, as Parquet: for large tables, which take less room by columns."""
    path = work_dir(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: Column | str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its key as text, modulo the number of folds; null keys count as empty."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def by_size(batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of ``column`` in each part stay near ``limit`` bytes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def text_values(column: pa.Array) -> list[str]:
    """Texts of an Arrow column, null as the empty text and bad bytes replaced."""
    return [x.decode("utf-8", "replace") for x in byte_values(column)]


def byte_values(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def tokenizer_file(path: str | None = None) -> str:
    """The tokenizer definition at ``path``, by default the byte-level one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


_FOLD = np.zeros(256, np.uint64)
for _code in [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]:
    _FOLD[_code] = _code
_FOLD[65:91] = _FOLD[97:123]
_ODD = np.uint64(0x9E3779B97F4A7C15)
_POWERS: dict[str, np.ndarray] = {}


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, one after another, and each text's number of words.

    Words are runs of letters, digits and non-ASCII bytes; ASCII case is ignored.
    """
    # A byte takes some fifty while it is hashed, so the texts go in parts.
    parts = np.cumsum([len(x) for x in texts]) // HASHED_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(texts)]
    hashes, counts = zip(*(_word_hashes(texts[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)), strict=True)
    return np.concatenate(hashes), np.concatenate(counts)


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = b"\n".join([b"", *texts, b""])
    codes = _FOLD[np.frombuffer(data, np.uint8)]
    if len(_POWERS.get("up", ())) < len(codes):
        up = np.full(len(codes) + 1, _ODD)
        down = np.full(len(codes) + 1, np.uint64(pow(int(_ODD), -1, 1 << 64)))
        up[0] = down[0] = 1
        _POWERS.update(up=np.cumprod(up), down=np.cumprod(down))
    edges = np.flatnonzero(np.diff(codes > 0)) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum(codes * _POWERS["up"][:len(codes)])
    hashes = mixed((sums[ends - 1] - sums[starts - 1]) * _POWERS["down"][starts])
    stops = np.cumsum([len(x) + 1 for x in texts])
    return hashes, np.diff(np.searchsorted(starts, stops, side="right"), prepend=0)
