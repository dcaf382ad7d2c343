"""Byte-level BPE encoding and decoding by forced boundaries.

A byte pair that occurs inside no vocabulary token can never be merged, so the
text may be cut there and its fragments encoded one by one. Of these pairs, the
cuts used are those that the tokenizer's split pattern respects too: from any
other byte to white space, and between two ASCII letters. Fragments repeat a
lot, so each distinct one goes through the tokenizer once per worker.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline.llm.common import by_size, byte_values, read, tokenizer_file

#: Bytes of fragments that a worker remembers before it sets them aside; what it then
#: doesn't meet again until the next time is forgotten, so twice as much is held at most.
REMEMBERED = 32 << 20
#: Bytes that remembering a fragment takes besides its text and ids.
ENTRY_BYTES = 200

SPACE = np.zeros(256, bool)
SPACE[list(b" \t\n\r\x0b\x0c")] = True
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encodes and decodes texts with one byte-level BPE definition."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec, alphabet = json.loads(definition), byte_alphabet()
        special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self.special = {text: np.uint32(i).tobytes() for text, i in special.items()}
        self.special_pattern = re.compile(b"(" + b"|".join(map(re.escape, sorted(special, key=len, reverse=True))) + b")")
        self.pieces = [b""] * (1 + max([*spec["model"]["vocab"].values(), *special.values()]))
        joined = np.zeros((256, 256), bool)
        for token, i in spec["model"]["vocab"].items():
            if all(c in alphabet for c in token):
                self.pieces[i] = piece = bytes(alphabet[c] for c in token)
                joined[list(piece[:-1]), list(piece[1:])] = True
            else:
                self.pieces[i] = token.encode()
        for text, i in special.items():
            self.pieces[i] = text
        self.cuts = ~joined & ((~SPACE[:, None] & SPACE[None, :]) | (LETTER[:, None] & LETTER[None, :]))
        self.lengths = np.array([len(x) for x in self.pieces])
        self.known: dict[bytes, bytes] = dict(self.special)
        self.aside: dict[bytes, bytes] = {}
        self.held = 0

    def _boundaries(self, data: bytes, ends: np.ndarray) -> np.ndarray:
        """End offsets of the fragments of texts that lie end to end in ``data``, each text ending at one of ``ends``."""
        codes = np.frombuffer(data, np.uint8)
        cut = np.zeros(len(codes) + 1, bool)
        cut[1:-1] = self.cuts[codes[:-1], codes[1:]]
        if self.special and self.special_pattern.search(data):
            for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                for found in self.special_pattern.finditer(data, start, end):
                    cut[found.start():found.end()] = False
                    cut[[found.start(), found.end()]] = True
        cut[ends] = True
        cut[0] = False
        return np.flatnonzero(cut)

    def _learn(self, fragments: list[bytes]) -> None:
        """Encode fragments that the worker hasn't met yet.

        Those from one space to the next keep their certain cuts when joined, so they
        go through the tokenizer as one text and are told apart by their tokens' lengths.
        """
        joinable = [x for x in fragments if x[0] == 32 and not SPACE[x[-1]] and x.isascii()]
        alone = [x for x in fragments if x[0] != 32 or SPACE[x[-1]] or not x.isascii()]
        encode = functools.partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        for fragment, found in zip(alone, encode([x.decode("utf-8", "replace") for x in alone]), strict=True):
            self.known[fragment] = np.array(found.ids, "<u4").tobytes()
        if joinable:
            ids = np.array(encode([b"".join(joinable).decode()])[0].ids, "<u4")
            stops = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(x) for x in joinable])) + 1
            flat, stops = ids.tobytes(), (4 * stops).tolist()
            self.known.update(zip(joinable, (flat[a:b] for a, b in zip([0, *stops[:-1]], stops, strict=True)), strict=True))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's token ids as little-endian 32-bit integers."""
        data = b"".join(texts)
        if not data:
            return [b""] * len(texts)
        ends = np.cumsum([len(x) for x in texts])
        stops = self._boundaries(data, ends)
        offsets = np.concatenate([[0], stops]).astype(np.int32)
        coded = pa.Array.from_buffers(pa.binary(), len(stops), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        distinct, which = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        if self.held > REMEMBERED:
            self.aside, self.known, self.held = self.known, dict(self.special), 0
        missing = [x for x in distinct if x not in self.known]
        self.held += sum(map(len, missing)) * 2 + len(missing) * ENTRY_BYTES
        self.known.update((x, self.aside[x]) for x in missing if x in self.aside)
        self._learn([x for x in missing if x not in self.known])
        found = [self.known[x] for x in distinct]
        sizes = np.array([len(x) for x in found]) // 4
        counts = sizes[which]
        after = np.cumsum(counts)
        take = np.repeat((np.cumsum(sizes) - sizes)[which] - (after - counts), counts) + np.arange(after[-1])
        ids = np.frombuffer(b"".join(found), "<u4")[take].tobytes()
        last = 4 * np.concatenate([[0], after])[np.searchsorted(stops, ends, side="right")]
        return [ids[a:b] for a, b in zip([0, *last[:-1].tolist()], last.tolist(), strict=True)]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.pieces.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    """The worker's codec, kept between tasks."""
    return Codec(definition)


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def encode_texts(df: DataFrame, definition: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add each text's token ids to ``df``, as a binary column of little-endian 32-bit integers.

    Null texts count as empty and give no ids; other columns pass unchanged. A
    column that is already called ``ids`` is replaced.
    """
    df = df.drop(ids)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text):
            yield _with_column(batch, ids, pa.array(codec(definition).encode(byte_values(batch.column(text))), pa.binary()))

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(ids, T.BinaryType())]))


def decode_ids(df: DataFrame, definition: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that each row's token ids stand for; null ids give the empty text."""
    df = df.drop(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, ids):
            yield _with_column(batch, text, pa.array(map(codec(definition).decode, byte_values(batch.column(ids))), pa.string()))

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(text, T.StringType())]))


def document_token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document and give digests of both directions.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit
    integers) and decoded_sha256 (of the decoded text in UTF-8), one row per document.
    """
    definition = tokenizer_file(tokenizer)
    ids = encode_texts(read(spark, data_dir, "documents").select("doc_id", "text"), definition).drop("text")
    return decode_ids(ids, definition).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
