"""Lab-file reading against a direct, line-by-line reading with Python's csv module."""

import csv
import datetime as dt
import os

from panelkit.sources import labfiles

ALIASES = {"sampleid": "Sample", "overallresult": "Result", "testdate": "Date Tested", "lab": "Lab ID",
           "orf1abcq": "CH1-Cq", "ngenecq": "CH2-Cq", "sgenecq": "CH3-Cq"}
CANON = ["Sample", "Result", "Date Tested", "Lab ID", "CH1-Cq", "CH2-Cq", "CH3-Cq", "Void Reason"]


def _reduce(x):
    return x.lower().replace(" ", "").replace("-", "").replace("_", "")


def _fields(line):
    return [f if f != "" else None for f in next(csv.reader([line]))]


def _brute_force(lines):
    by_file = {}
    for path, no, line in lines:
        by_file.setdefault(path, []).append((no, line))
    out = set()
    for path, rows in by_file.items():
        rows.sort()
        header = next(
            ((no, line) for no, line in rows
             if no <= 100 and sum(1 for c in line.split(",") if c.strip() != "") >= 6),
            None,
        )
        if header is None:
            continue
        cells = [_reduce(c or "") for c in _fields(header[1])]
        pos = {}
        for name in CANON:
            keys = {_reduce(name)} | {a for a, n in ALIASES.items() if n == name}
            hit = [i for i, c in enumerate(cells) if c in keys]
            if hit:
                pos[name] = hit[0]
        if len(pos) < len(CANON):
            continue
        for no, line in rows:
            if no <= header[0] or line.strip() == "":
                continue
            f = _fields(line)
            if len(f) != len(cells):
                continue
            v = {n: f[i] for n, i in pos.items()}

            def num(x):
                try:
                    return float(x)
                except (TypeError, ValueError):
                    return None

            try:
                d = dt.datetime.strptime(v["Date Tested"], "%Y-%m-%d %H:%M:%S")
            except (TypeError, ValueError):
                d = None
            out.add((path, no, v["Sample"], v["Result"], d, v["Lab ID"], num(v["CH1-Cq"]), num(v["CH2-Cq"]),
                     num(v["CH3-Cq"]), v["Void Reason"]))
    return out


def _check(spark, lines):
    df = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    rows, _ = labfiles.read_drifting(df)
    got = {tuple(r) for r in rows.collect()}
    assert got == _brute_force(lines)


def test_drifting_files_on_delivered_lines(spark, data_root):
    lines = [tuple(r) for r in spark.read.parquet(os.path.join(data_root, "sf0.1", "lab_file_lines.parquet")).collect()]
    _check(spark, lines)


def test_drifting_files_on_made_up_lines(spark):
    # Made-up lab files: a preamble, renamed and reordered headers, quoted commas, a short line, an empty line,
    # and a file that lacks a canonical column.
    a = [
        "Lab report,,,",
        "Generated,2021-01-01,,",
        "sample_id,Overall Result,Test Date,Lab,ORF1ab-Cq,N gene Cq,S gene Cq,void reason",
        'SWB00000001,Positive,2021-01-02 10:00:00,"LAB, A",20.1,21.5,22.0,',
        "SWB00000002,Negative,2021-01-02 11:00:00,LAB-B,,,",
        "",
        "SWB00000003,Void,not a date,LAB-C,x,,,Inhibited",
    ]
    b = ["Sample,Result,Date Tested,Lab ID,CH1-Cq,CH2-Cq", "SWB1,Negative,2021-01-01 00:00:00,L,1,2"]
    lines = [("/in/a.csv", i + 1, x) for i, x in enumerate(a)] + [("/in/b.csv", i + 1, x) for i, x in enumerate(b)]
    _check(spark, lines)


def test_long_lines_of_quoted_fields(spark):
    # Made-up lines; the last quote of the second one is never closed.
    lines = [(",".join(f'"a,{i}"' for i in range(50_000)),), ('x,"a,b",,"c,d',)]
    rows = spark.createDataFrame(lines, "line string").select(labfiles.split_fields("line").alias("f"), labfiles.field_count("line").alias("n"))
    long, short = rows.collect()
    assert len(long.f) == long.n == 50_000 and long.f[-1] == "a,49999"
    assert short.f == ["x", "a,b", None, "c", "d"] and short.n == 5
