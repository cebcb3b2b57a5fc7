import pytest
from tidewater.plans import purchases as P


def test_csv_export_reader(spark, tmp_path):
    # Made-up export lines: a | quoted field, \N nulls and # note lines.
    text = "\n".join(["# exported purchase rows", "1,42,100,2026-05-04 00:00:01.250",
                      "|2|,7,\\N,2026-05-04 10:11:12.000", "# another note",
                      "3,\\N,5,\\N"])
    path = tmp_path / "export.csv"
    path.write_text(text + "\n", encoding="utf-8")
    rows = sorted(map(tuple, P.read_csv_export(spark, str(path)).collect()), key=lambda r: r[0])
    assert [r[:3] for r in rows] == [(1, 42, 100), (2, 7, None), (3, None, 5)]
    assert rows[0][3].isoformat() == "2026-05-04T00:00:01.250000" and rows[2][3] is None
