"""Secret scans: token patterns, and credential values judged by the guesses they would take.

Three patterns find tokens by their shape. Beyond them, a value that stands in a
credential context ("passphrase is ...", "pwd: ...") counts as a secret when it is
hard to guess. Dynamic programming finds the cheapest way to spell the value out of
common words, dates, repeated characters, keyboard walks and brute-force spans;
"common" is learnt from the corpus itself.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline.llm.common import by_size, read, text_values

#: Span kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Words that announce a credential, alone or at the end of a name like db_password, and the value after them up to white space or a closing quote.
CONTEXT = re.compile(
    r"""(?<![^\W_])(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private|secret)[_ -]?key|bearer)\b"""
    r"""["']?(?:\x20*(?:=>|[:=])\x20*|\x20is\x20)["']?([^\s"'<>]+)""", re.I | re.A)
DATE = re.compile(r"(?:19|20)\d\d[-./]?(?:0[1-9]|1[0-2])[-./]?(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])[-./]?(?:0[1-9]|1[0-2])[-./]?(?:19|20)\d\d|(?:19|20)\d\d")
REPEAT = re.compile(r"(.)\1{2,}", re.S)
#: Rows of a keyboard; a walk runs along one of them in either direction.
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")

COMMON_WORDS = 20_000
#: Decimal digits of the number of guesses from which a value counts as a secret.
GUESS_DIGITS = 8.0
LONGEST_WORD = 24


def _walks(value: str) -> Iterator[tuple[int, int]]:
    """Stretches of three keys or more that lie side by side."""
    place = {key: (row, i) for row, keys in enumerate(KEY_ROWS) for i, key in enumerate(keys)}
    start, step = 0, 0
    for i in range(1, len(value) + 1):
        now, was = (place.get(value[j]) if j < len(value) else None for j in (i, i - 1))
        here = now[1] - was[1] if now and was and now[0] == was[0] and abs(now[1] - was[1]) == 1 else 0
        if not here or here != step:
            if i - start >= 3 and step:
                yield start, i
            start = i - 1 if here else i
            step = here


def guess_digits(value: str, ranks: Mapping[str, int]) -> float:
    """Decimal digits of the guesses that the cheapest spelling of ``value`` takes.

    ``ranks`` gives common words (lower case) their rank from 1. The time grows
    with the length of the value alone.
    """
    lower = value.lower()
    if len(lower) != len(value):
        lower = value
    ends: dict[int, list[tuple[int, float]]] = {}
    for found in DATE.finditer(value):
        ends.setdefault(found.end(), []).append((found.start(), 2.1 if len(found[0]) == 4 else 4.6))
    for found in REPEAT.finditer(value):
        ends.setdefault(found.end(), []).append((found.start(), 2.0 + math.log10(len(found[0]))))
    for start, end in _walks(lower):
        ends.setdefault(end, []).append((start, 1.9 + math.log10(end - start)))
    best = [0.0]
    for i, char in enumerate(value):
        alphabet = 10 if char.isdigit() else 26 if char.isalpha() else 33
        cost = best[i] + math.log10(alphabet)
        for start in range(max(0, i + 1 - LONGEST_WORD), i - 1):
            rank = ranks.get(lower[start:i + 1])
            if rank:
                cost = min(cost, best[start] + math.log10(rank + 1) + 0.3 * (lower[start:i + 1] != value[start:i + 1]))
        for start, digits in ends.get(i + 1, ()):
            cost = min(cost, best[start] + digits)
        best.append(cost)
    return best[-1]


def find_secrets(text: str, ranks: Mapping[str, int], least: float = GUESS_DIGITS) -> list[tuple[str, int, int]]:
    """Every secret of a text as (kind, start, end), in characters, ordered by start and kind.

    Of each kind, spans are leftmost and don't overlap. An "assign" span runs from
    the name to the last character that its pattern knows; a "guess" span holds the
    whole value alone, also where a pattern has found a part of it or all.
    """
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    for m in CONTEXT.finditer(text):
        value = m[1].rstrip(".,;:!?)]}")
        if len(value) >= 6 and guess_digits(value, ranks) >= least:
            found.append(("guess", m.start(1), m.start(1) + len(value)))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def common_words(docs: DataFrame, text: str = "text", words: int = COMMON_WORDS) -> dict[str, int]:
    """Ranks of the ``words`` most frequent words of three letters or more; their number bounds what the driver gets."""
    word = F.explode(F.split(F.lower(text), "[^a-z]+")).alias("word")
    top = docs.select(word).where(F.length("word").between(3, LONGEST_WORD)).groupBy("word").count().orderBy(F.desc("count"), "word").limit(words)
    return {row["word"]: i for i, row in enumerate(top.collect(), 1)}


def scan_secrets(df: DataFrame, ranks: Mapping[str, int], text: str = "text", out: str = "secrets") -> DataFrame:
    """Add the secrets of each text as an array of (kind, start, end); null and empty texts have none.

    Positions count code points, ends are exclusive. A column called ``out`` is replaced.
    """
    df = df.drop(out)
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text):
            found = [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in find_secrets(t, ranks)] for t in text_values(batch.column(text))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, arrow)], [*batch.schema.names, out])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(out, T.ArrayType(span))]))


def mask_secrets(df: DataFrame, ranks: Mapping[str, int], text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; overlapping spans are masked as one and null texts stay null."""

    def masked(value: str) -> str:
        parts, at = [], 0
        for _, start, end in find_secrets(value, ranks):
            if start >= at:
                parts += [value[at:start], mask]
            at = max(at, end)
        return "".join([*parts, value[at:]])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text):
            column = batch.column(text)
            clean = [masked(t) if known else None for t, known in zip(text_values(column), column.is_valid().to_pylist(), strict=True)]
            yield batch.set_column(batch.schema.get_field_index(text), text, pa.array(clean, column.type))

    return df.mapInArrow(run, df.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets of every document.

    Returns doc_id, the number of spans of each pattern, base_sha256 (a digest of the
    patterns' spans) and spans (all of them, as kind:start:end joined by commas).
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")

    def joined(only: str) -> Column:
        return F.expr(f"array_join(transform({only}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')")

    found = scan_secrets(docs, common_words(docs))
    return found.select("doc_id", *(F.expr(f"cast(size(filter(secrets, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS[:3]),
                        F.sha2(joined("filter(secrets, x -> x.kind != 'guess')").cast("binary"), 256).alias("base_sha256"), joined("secrets").alias("spans"))
