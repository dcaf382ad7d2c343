import json

import pyarrow.parquet as pq
import pytest

from riskline.plans import messages
from riskline.schema import FEATURES, LABEL
from tests import reference_impl as ref


@pytest.fixture(scope="module", params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _topic(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _same_double(a, b):
    if a is None or b is None:
        return a is None and b is None
    if a != a:
        return b != b
    return a == b


def test_decode_health_messages(spark, folder):
    got = sorted(messages.decode_health_messages(spark, folder).collect(),
                 key=lambda r: (r["kafka_partition"], r["kafka_offset"], str(list(r))))
    rows = _topic(folder, "health_messages")
    want = []
    for r in rows:
        obj = ref.decode(r["message_value"], None)
        want.append((r["kafka_partition"], r["kafka_offset"],
                     [ref.number_at(obj, k) for k in FEATURES + [LABEL]]))
    want.sort(key=lambda w: (w[0], w[1], str(w[2])))
    assert len(got) == len(want)
    # Compare as multisets keyed by message position (repeats share a key).
    from collections import Counter
    g = Counter((r["kafka_partition"], r["kafka_offset"], tuple(str(r[k]) for k in FEATURES + [LABEL])) for r in got)
    w = Counter((p, o, tuple(str(x) for x in vals)) for p, o, vals in want)
    assert g == w


def test_impute_has_no_missing_values(spark, folder):
    out = messages.impute_missing_features(spark, folder)
    assert out.columns == ["kafka_partition", "kafka_offset"] + FEATURES
    import math
    for r in out.collect():
        assert all(r[f] is not None and math.isfinite(r[f]) for f in FEATURES)


def test_message_parse_report(spark, folder):
    got = {r["outcome"]: (r["messages"], r["with_label"]) for r in messages.message_parse_report(spark, folder).collect()}
    want = {}
    import math
    for r in _topic(folder, "health_messages"):
        v = r["message_value"]
        obj = ref.decode(v, None)
        if v is None:
            o = "null_value"
        elif obj is None:
            o = "not_object"
        elif all((x := ref.number_at(obj, k)) is not None and math.isfinite(x) for k in FEATURES):
            o = "complete"
        else:
            o = "partial"
        lab = ref.number_at(obj, LABEL)
        m, wl = want.get(o, (0, 0))
        want[o] = (m + 1, wl + (lab in (0.0, 1.0)))
    assert got == want


def _decode_prediction(v):
    if v is None:
        return "raw", None, None, None
    text = v.decode("utf-8", errors="replace")
    obj = ref.decode(v, None)
    if obj is None:
        return "raw", None, None, text
    key = "predicted_diabetes" if "predicted_diabetes" in obj else "prediction"
    d = ref.number_at(obj, key)
    if d is None:
        return "passthrough", None, None, text
    return "prediction", d, ref.number_at(obj, "prob_diabetes"), text


def test_decode_and_format_predictions(spark, folder):
    dec = messages.decode_prediction_messages(spark, folder).collect()
    lines = messages.format_prediction_lines(spark, folder).collect()
    from collections import Counter
    want_dec, want_lines = Counter(), Counter()
    for r in _topic(folder, "prediction_messages"):
        kind, pred, prob, raw = _decode_prediction(r["message_value"])
        key = (r["kafka_partition"], r["kafka_offset"])
        want_dec[key + (kind, pred, prob)] += 1
        if kind == "prediction":
            p = int(pred)
            line = f"prediction={p} ({'DIABETES' if p == 1 else 'NO_DIABETES'})"
            if prob is not None:
                line += f" | prob={ref.round4(prob):.4f}"
        else:
            line = raw
        want_lines[key + (line,)] += 1
    got_dec = Counter((r["kafka_partition"], r["kafka_offset"], r["kind"], r["pred"], r["prob"]) for r in dec)
    assert got_dec == want_dec
    got_lines = Counter((r["kafka_partition"], r["kafka_offset"], r["line"]) for r in lines)
    # Raw text of bytes that are not UTF-8 may decode differently; only its presence is fixed.
    bad = {k for k in want_lines if k[2] is not None and "�" in k[2]}
    assert Counter({k: v for k, v in got_lines.items() if k[:2] not in {b[:2] for b in bad}}) == \
        Counter({k: v for k, v in want_lines.items() if k not in bad})


def test_scored_messages_match_row_by_row(spark, sf_dir):
    import math
    b = messages.scoring_bundle(spark, sf_dir)
    enc = messages.encode_scored_records(spark, sf_dir).collect()
    disp = {(r["kafka_partition"], r["kafka_offset"]): r for r in messages.display_predictions(spark, sf_dir).collect()}
    rows = {(r["kafka_partition"], r["kafka_offset"]): r for r in _topic(sf_dir, "health_messages")}
    assert len(enc) == len(_topic(sf_dir, "health_messages"))
    for r in enc:
        key = (r["kafka_partition"], r["kafka_offset"])
        obj = ref.decode(rows[key]["message_value"], None)
        x = {f: ref.number_at(obj, f) for f in FEATURES}
        x = {f: (v if v is not None and math.isfinite(v) else 0.0) for f, v in x.items()}
        z = b.intercept + sum(b.coefficients[f] * (x[f] - b.means[f]) / b.scales[f] for f in b.features)
        p = 1 / (1 + math.exp(-z))
        out = json.loads(r["value"])
        assert out["prob_diabetes"] == pytest.approx(p, rel=1e-12)
        assert out["predicted_diabetes"] == (1.0 if p >= b.threshold else 0.0)
        assert all(out[f] == x[f] for f in FEATURES)
        d = disp[key]
        assert d["pred"] == int(out["predicted_diabetes"]) and d["prob"] == pytest.approx(ref.round4(p))



@pytest.mark.parametrize(("text", "kind", "line"), [
    ('{"predicted_diabetes": "NaN"}', "passthrough", '{"predicted_diabetes": "NaN"}'),
    ('{"prediction": "Infinity"}', "passthrough", '{"prediction": "Infinity"}'),
    ('{"predicted_diabetes": NaN}', "prediction", '{"predicted_diabetes": NaN}'),
    ('{"predicted_diabetes": 1, "prob_diabetes": "NaN", "prediction": "x"}', "prediction", None),
])
def test_decisions_that_are_no_numbers(spark, text, kind, line):
    # The messages are made up for the test.
    row = messages.monitor_lines(spark.createDataFrame([(1, text)], "id int, message_value string"), ["id"]).first()
    assert row["kind"] == kind
    assert row["line"] == line if line else row["line"].startswith("prediction=1 (")


def test_bad_bytes_and_trailing_text_are_no_objects(spark):
    values = [b'{"a": 1}', b'{"a": "\xff"}', b'{"a": 1} more', b'{"a": 1} \n', b'{"Diabetes_binary": 1} x']
    got = messages.parse_outcome(spark.createDataFrame([(bytearray(v),) for v in values], "message_value binary")).collect()
    assert [tuple(r) for r in got] == [("partial", False), ("not_object", False), ("not_object", False), ("partial", False), ("not_object", False)]
