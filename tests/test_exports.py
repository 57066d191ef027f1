"""Exported files have the bytes that their manifest gives."""

import hashlib
import json
import os
import tempfile

from panelkit.plans import exports, reports
from panelkit.sources import text_files

RECORDS = [
    # Made-up rows with every kind of cell.
    ("b", "two.txt", 2, "plain"),
    ("b", "two.txt", 1, ""),
    ("b", "two.txt", 10, 'a|b "c"'),
    ("b", "two.txt", 3, "line\nend\r"),
    ("b", "two.txt", 4, " é "),
    ("b", "two.txt", 4, " é "),
    ("a", "one.txt", None, None),
]
TWO = 'n|text\n10|"a|b ""c"""\n1|""\n2|plain\n3|"line\nend\r"\n4| é \n4| é \n'


def _files(out):
    found = {}
    for folder, _, names in os.walk(out):
        for name in names:
            if not name.startswith("."):
                with open(os.path.join(folder, name), "rb") as file:
                    found[os.path.relpath(os.path.join(folder, name), out)] = file.read()
    return found


def _same(out, listed):
    files = _files(out)
    noted = [json.loads(line) for line in files.pop("manifest.json").splitlines()]
    assert {(r["folder"], r["md5"]) for r in noted} == {(r.folder, r.md5) for r in listed}
    assert {f"{r.folder}/{r.file_name}": (r.size_bytes, r.md5) for r in listed} == {
        name: (len(data), hashlib.md5(data).hexdigest()) for name, data in files.items()
    }
    return files


def test_files_are_written_byte_for_byte_and_replaced(spark):
    rows = spark.createDataFrame(RECORDS, "folder string, file_name string, n int, text string")
    records = rows.selectExpr("*", "'n|text' AS header").withColumn("record", text_files.record(["n", "text"]))
    out = tempfile.mkdtemp(prefix="panelkit-export-")
    for _ in range(2):
        listed = text_files.write(records, out, ["n", "text"]).collect()
        assert _same(out, listed) == {"b/two.txt": TWO.encode(), "a/one.txt": b"n|text\n|\n"}
    assert all(r.header_ok and not r.long_names for r in listed)


def test_response_files_equal_the_manifest(spark, sf001):
    out = tempfile.mkdtemp(prefix="panelkit-export-")
    exports.write_response_files(spark, sf001, out)
    _same(out, exports.export_manifest(spark, sf001).collect())


def test_coded_export_is_one_file_with_all_visits(spark, sf001):
    out = tempfile.mkdtemp(prefix="panelkit-export-")
    listed = reports.write_coded_export(spark, sf001, out).collect()
    (data,) = _same(out, listed).values()
    assert data.count(b"\n") == reports.export_coded(spark, sf001).count() + 1
    assert listed[0].header_ok
