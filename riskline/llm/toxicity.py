"""Toxicity scores from hashed word n-grams, fitted by FTRL-proximal logistic regression.

A text's features are its words, its pairs of neighbouring words and its pairs
with one word skipped, hashed into a fixed number of slots. FTRL-proximal keeps
a learning rate for every slot, and its L1 term leaves most weights at zero, so
the fitted model is small enough to send to every task whatever the corpus size.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline.llm.common import CHUNK_BYTES, by_size, byte_values, fold, mixed, read, word_hashes

SLOT_BITS = 20
#: Labelled documents that a model is fitted on at most, about; chosen by a hash of their key.
FIT_ROWS = 20_000
#: Updates that a fit makes, about; small sets are passed over more often.
UPDATES = 60_000


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by slot; slot 0 is the intercept."""

    slots: np.ndarray
    weights: np.ndarray

    @functools.cached_property
    def dense(self) -> np.ndarray:
        dense = np.zeros(1 << SLOT_BITS)
        dense[self.slots] = self.weights
        return dense

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is toxic; an empty text gets the intercept's."""
        slots, rows = features(texts)
        seen = self.dense[slots] != 0
        used = np.unique((rows[seen] << SLOT_BITS) | slots[seen])
        sums = np.bincount(used >> SLOT_BITS, self.dense[used & ((1 << SLOT_BITS) - 1)], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(sums + self.dense[0], -35, 35)))


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all words, word pairs and skip pairs, and the number of the text each belongs to."""
    words, counts = word_hashes(texts)
    rows = np.repeat(np.arange(len(texts)), counts)
    hashes, owners = [words], [rows]
    for gap in (1, 2):
        same = rows[gap:] == rows[:-gap]
        hashes.append(mixed(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[same])
        owners.append(rows[gap:][same])
    slots = (np.concatenate(hashes) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    return np.maximum(slots, 1), np.concatenate(owners)


def distinct_features(texts: list[bytes]) -> list[np.ndarray]:
    """Each text's distinct slots, with the intercept."""
    slots, rows = features(texts)
    both = np.unique((np.concatenate([rows, np.arange(len(texts))]) << SLOT_BITS) | np.concatenate([slots, np.zeros(len(texts), np.int64)]))
    return np.split((both & ((1 << SLOT_BITS) - 1)).astype(np.int32), np.searchsorted(both >> SLOT_BITS, np.arange(1, len(texts))))


def ftrl(examples: list[np.ndarray], toxic: list[int], alpha: float = 1.0, beta: float = 1.0, l1: float = 4.0, l2: float = 1.0,
         updates: int = UPDATES) -> np.ndarray:
    """Weights after one update for each example, passing over all of them until about ``updates`` are made."""
    z, n = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        return -np.sign(zs) * np.maximum(np.abs(zs) - l1, 0) / ((beta + np.sqrt(ns)) / alpha + l2)

    for _ in range(min(max(round(updates / max(len(examples), 1)), 1), 12)):
        for slots, label in zip(examples, toxic, strict=True):
            zs, ns = z[slots], n[slots]
            w = weights(zs, ns)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[slots] = zs + error - (np.sqrt(ns + error * error) - np.sqrt(ns)) / alpha * w
            n[slots] = ns + error * error
    return weights(z, n)


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic of 0 or 1).

    About ``fit_rows`` labelled keys take part, so what the learner holds is
    bounded; their features are made on the executors. A key with several labels
    counts as toxic if one of them says so; null keys, other labels and keys
    without a document are left out. Without any row every text scores 0.5.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, fit_rows / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.first("text").alias("text"), F.first("toxic").alias("toxic"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", CHUNK_BYTES // 4):
            slots = distinct_features(byte_values(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array([x.tobytes() for x in slots], pa.binary())],
                                             ["doc_id", "toxic", "slots"])

    schema = T.StructType([rows.schema["doc_id"], rows.schema["toxic"], T.StructField("slots", T.BinaryType())])
    fitted = rows.mapInArrow(run, schema).toArrow().sort_by("doc_id")
    order = np.random.default_rng(0).permutation(fitted.num_rows)
    found = ftrl([np.frombuffer(x.as_py(), np.int32) for x in fitted["slots"].take(order)], fitted["toxic"].take(order).to_pylist())
    return ToxicityModel(np.flatnonzero(found), found[found != 0])


def _scorer(model: ToxicityModel, text: str, out: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text, CHUNK_BYTES // 4):
            scores = pa.array(model.score(byte_values(batch.column(text))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, out])

    return run


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add each text's probability of being toxic; null counts as empty, and a column called ``out`` is replaced."""
    df = df.drop(out)
    return df.mapInArrow(_scorer(model, text, out), T.StructType([*df.schema.fields, T.StructField(out, T.DoubleType())]))


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels outside the held-out quarter of the keys."""
    return labels.where(fold("doc_id", 4) != 2)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the keys is never learnt from.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.3).
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, training_labels(read(spark, data_dir, "labels")))
    return score_toxicity(docs, model, out="score").select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
