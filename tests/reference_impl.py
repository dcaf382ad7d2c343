"""Plain-Python readings of the export files and messages, used as brute-force references."""

import csv
import io
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from riskline.schema import FEATURES, LABEL

DECIMAL = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def files(data_dir):
    t = pq.read_table(f"{data_dir}/survey_csv_lines.parquet").to_pylist()
    out = {}
    for r in sorted(t, key=lambda r: (r["file_name"], r["line_no"])):
        out.setdefault(r["file_name"], []).append((r["line_no"], r["line_text"]))
    return out


def split_line(text):
    return next(csv.reader(io.StringIO(text)), [""])


def file_records(lines):
    """(header cells, header line, [(line_no, raw line, text, cells)]) with blank lines skipped."""
    (h_no, h_text), rest = lines[0], lines[1:]
    header = split_line(h_text[:-1] if h_text.endswith("\r") else h_text)
    recs = []
    for no, raw in rest:
        text = raw[:-1] if raw.endswith("\r") else raw
        if text == "":
            continue
        recs.append((no, raw, text, split_line(text)))
    return header, (h_no, h_text), recs


def clean(cell):
    c = cell
    if len(c) >= 2 and c[0] == '"' and c[-1] == '"':
        c = c[1:-1].replace('""', '"')
    c = c.strip(" ")
    if len(c) >= 2 and c[0] == '"' and c[-1] == '"':
        c = c[1:-1].replace('""', '"')
    return c


def number(cell):
    return float(cell) if DECIMAL.match(cell) else None


def finite_number(cell):
    x = number(cell)
    return x if x is not None and math.isfinite(x) else None


def decode(value, keys):
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"))
    except Exception:
        return None
    if not isinstance(obj, dict):
        return None
    return obj


def number_at(obj, key):
    if obj is None or key not in obj:
        return None
    v = obj[key]
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def round4(x):
    return float(Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


COLUMNS = [LABEL] + FEATURES
