"""Raw batch-file line parsing: kinds, typed values, rejects and the per-file report."""

from __future__ import annotations

from tabkit.sources import lines as L
from tabkit.sources.schemas import RAW_FIELDS

GOOD = ",".join(str(i) for i in range(1, 56))


def _lines(spark, texts, source="f1.csv"):
    return spark.createDataFrame([(source, i + 1, t) for i, t in enumerate(texts)],
                                 "source_file string, line_no bigint, line string")


def test_kinds_of_made_up_lines(spark):
    # All lines below are made up for the test.
    texts = [
        "\ufeff" + "Elevation,Aspect," + ",".join(["x"] * 53),   # header behind a byte-order mark
        "",                                                     # blank
        "   ",                                                  # only spaces
        GOOD,                                                   # good
        GOOD + "\r",                                            # trailing carriage return
        " " + GOOD.replace(",", " , ") + " ",                   # spaces around fields
        ",".join(str(i) for i in range(1, 55)),                 # 54 fields
        GOOD + ",56",                                           # 56 fields
        GOOD.replace("3", "NA", 1),                             # non-integer token
        GOOD.replace("5", "12.5", 1),                           # decimal
        GOOD.replace("7", "1e3", 1),                            # exponent
        GOOD.replace("1,", "2147483648,", 1),                   # beyond 32-bit
        GOOD.replace(",", ";"),                                 # wrong separator
        "-5," + ",".join(str(i) for i in range(2, 56)),         # negative value
        GOOD.replace("2,", ",", 1),                             # empty field
        "\ufeff" + GOOD,                                        # good behind a byte-order mark
        GOOD + "\r\r",                                          # two carriage returns: only one dropped
    ]
    classified = L.classify_lines(_lines(spark, texts))
    kinds = [r.kind for r in classified.orderBy("line_no").collect()]
    assert kinds == ["header", "blank", "blank", "good", "good", "good", "bad", "bad", "bad", "bad",
                     "bad", "bad", "bad", "good", "bad", "good", "bad"]


def test_typed_rows_bind_by_position(spark):
    typed = L.typed_rows(L.classify_lines(_lines(spark, [" " + GOOD + " \r"])))
    row = typed.first().asDict()
    assert [row[c] for c in RAW_FIELDS] == list(range(1, 56))
    assert typed.schema["elevation"].dataType.simpleString() == "int"


def test_file_report_statuses(spark):
    lines = _lines(spark, ["elevation," + GOOD, GOOD, "", "bad line"], "a.csv").unionByName(
        _lines(spark, [GOOD], "b.csv")).unionByName(_lines(spark, [GOOD, GOOD], "c.csv"))
    manifests = spark.createDataFrame([("a.csv", 2), ("b.csv", None), ("c.csv", 3)],
                                      "source_file string, declared_rows int")
    rep = {r.source_file: r for r in L.file_report(L.classify_lines(lines), manifests).collect()}
    a = rep["a.csv"]
    assert (a.lines, a.header_lines, a.blank_lines, a.good_lines, a.bad_lines) == (4, 1, 1, 1, 1)
    assert a.status == "match"
    assert rep["b.csv"].status == "not_declared"
    assert rep["c.csv"].status == "mismatch"
