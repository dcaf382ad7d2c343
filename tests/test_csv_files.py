import pytest

from riskline.sources import csv_files


def _write(tmp_path, text):
    p = tmp_path / "in.csv"
    p.write_text(text)
    return str(p)


def test_strict_load_reads_labels_and_features(spark, tmp_path):
    path = _write(tmp_path, 'y,a,b\n1.0,2,3\n1.9, 2 ,"3"\n0,4.5,-1e2\n')
    good, bad = csv_files.read_labeled_csv(spark, path)
    rows = sorted(tuple(r) for r in good.collect())
    assert rows == [(0, 4.5, -100.0), (1, 2.0, 3.0), (1, 2.0, 3.0)]
    assert bad.count() == 0


@pytest.mark.parametrize("line", ["0,x,1", "0,,1", "1,6", "1,7,8,9", "2,1,1", "0,NaN,1"])
def test_strict_load_rejects_bad_rows(spark, tmp_path, line):
    path = _write(tmp_path, f"y,a,b\n1,2,3\n{line}\n")
    with pytest.raises(ValueError):
        csv_files.read_labeled_csv(spark, path)
    good, bad = csv_files.read_labeled_csv(spark, path, strict=False)
    assert good.count() == 1 and bad.count() == 1


def test_header_needs_two_columns(spark, tmp_path):
    with pytest.raises(ValueError):
        csv_files.read_labeled_csv(spark, _write(tmp_path, "y\n1\n"))


def test_text_round_trip(spark, tmp_path):
    # Made-up cells with commas, quotes and padding.
    path = _write(tmp_path, 'y,a,b\n1,"x, y"," q ""z"" "\n0, 2 ,\n')
    rows = csv_files.read_text_csv(spark, path)
    out = str(tmp_path / "out")
    csv_files.write_csv(rows, out)
    back = csv_files.read_text_csv(spark, out)
    assert sorted(map(tuple, back.fillna("").collect())) == sorted(map(tuple, rows.fillna("").collect()))
