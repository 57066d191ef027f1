"""Raw delimited lab files held as (file_path, line_no, line) rows.

Files are audited and parsed with DataFrame operations over all files at
once: nothing is read file by file on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.dates import parse_timestamp

# Expected header of an incoming PCR lab file, in order.
LAB_FILE_HEADER = ("Sample", "Result", "Date Tested", "Lab ID", "CH1-Cq", "CH2-Cq", "CH3-Cq", "Void Reason")

# Header spellings seen in drifting files, reduced (lower case without spaces,
# hyphens or underscores), and the canonical name each stands for.
HEADER_ALIASES = {
    "sampleid": "Sample",
    "overallresult": "Result",
    "testdate": "Date Tested",
    "lab": "Lab ID",
    "orf1abcq": "CH1-Cq",
    "ngenecq": "CH2-Cq",
    "sgenecq": "CH3-Cq",
}

# Output column for each canonical name and how its text is parsed.
LAB_FIELDS = {
    "Sample": ("sample", "string"),
    "Result": ("result", "string"),
    "Date Tested": ("date_tested", "timestamp"),
    "Lab ID": ("lab_id", "string"),
    "CH1-Cq": ("ch1_cq", "double"),
    "CH2-Cq": ("ch2_cq", "double"),
    "CH3-Cq": ("ch3_cq", "double"),
    "Void Reason": ("void_reason", "string"),
}
DATE_TESTED_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A field after its comma: quoted spans are taken whole, and a quote that is never closed is an ordinary character.
# Possessive repetition keeps no way back, so long lines take neither much time nor a deep stack.
_FIELD = r',((?:[^",]++|"[^"]*+"|")*+)'


def field_count(line) -> Column:
    """Fields in a line, counting commas outside double-quoted spans."""
    bare = F.regexp_replace(F.col(line) if isinstance(line, str) else line, r'"[^"]*"', "")
    return F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + 1


def split_fields(line) -> Column:
    """Fields split on commas outside quotes, quotes removed, empty fields NULL."""
    line = F.col(line) if isinstance(line, str) else line
    parts = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    return F.transform(parts, lambda p: F.nullif(F.regexp_replace(p, '"', ""), F.lit("")))


def audit_files(lines: DataFrame, expected: Sequence[str]) -> DataFrame:
    """One row per file: header check, field-count check, missing and extra names.

    The header is line 1 split on commas, compared exactly.  Every line longer
    than 2 characters must have as many fields as line 1.  All checks are one
    grouped aggregation over the lines.
    """
    exp = F.array(*[F.lit(x) for x in expected])
    fc = field_count("line")
    long_line = F.length("line") > 2
    per_file = lines.groupBy("file_path").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("__h"),
        F.min(F.when(long_line, fc)).alias("__min"),
        F.max(F.when(long_line, fc)).alias("__max"),
    )
    header = F.split(F.col("__h"), ",", -1)
    hfc = field_count("__h")
    count_ok = F.col("__min").isNull() | ((F.col("__min") == hfc) & (F.col("__max") == hfc))
    out = per_file.select(
        "file_path",
        F.coalesce(header == exp, F.lit(False)).alias("header_ok"),
        F.coalesce(count_ok, F.lit(False)).alias("field_count_ok"),
        F.filter(exp, lambda x: ~F.coalesce(F.array_contains(header, x), F.lit(False))).alias("missing_columns"),
        F.coalesce(F.filter(header, lambda x: ~F.array_contains(exp, x)), F.array().cast("array<string>")).alias(
            "extra_columns"
        ),
    )
    return out.withColumn("accepted", F.col("header_ok") & F.col("field_count_ok"))


def rejection_reasons(audit: DataFrame) -> DataFrame:
    """(file_path, reason) for each rejected file, for the ingestion ledger."""
    reason = F.concat_ws(
        "; ",
        F.when(~F.col("header_ok"), F.lit("header differs")),
        F.when(F.size("missing_columns") > 0, F.concat(F.lit("missing: "), F.array_join("missing_columns", ", "))),
        F.when(F.size("extra_columns") > 0, F.concat(F.lit("extra: "), F.array_join("extra_columns", ", "))),
        F.when(~F.col("field_count_ok"), F.lit("inconsistent field counts")),
    )
    return audit.where(~F.col("accepted")).select("file_path", reason.alias("reason"))


def _reduce_name(c: Column) -> Column:
    return F.regexp_replace(F.lower(c), r"[\s_-]", "")


def read_drifting(
    lines: DataFrame,
    canonical: Sequence[str] = LAB_FILE_HEADER,
    aliases: Mapping[str, str] = HEADER_ALIASES,
    fields: Mapping[str, tuple[str, str]] = LAB_FIELDS,
    *,
    min_cells: int = 6,
    search_lines: int = 100,
):
    """Parse files whose header wanders; returns (rows, rejected files with reasons).

    The header is the first of the first ``search_lines`` lines with at least
    ``min_cells`` non-empty cells.  Each header cell maps to a canonical name
    when its reduced form equals the canonical name's or an alias; other cells
    are dropped.  Files without a header or missing a canonical name yield no
    rows.  Data lines after the header are parsed; empty lines and lines with
    another field count are skipped.
    """
    cells = F.split(F.col("line"), ",", -1)
    nonempty = F.size(F.filter(cells, lambda c: F.trim(c) != ""))
    headers = (
        lines.where((F.col("line_no") <= search_lines) & (nonempty >= min_cells))
        .groupBy("file_path")
        .agg(F.min(F.struct("line_no", "line")).alias("__h"))
        .select("file_path", F.col("__h.line_no").alias("__hno"), F.col("__h.line").alias("__hline"))
    )
    reduced = F.transform(split_fields(F.col("__hline")), lambda c: _reduce_name(F.coalesce(c, F.lit(""))))
    lookup = {}
    for name in canonical:
        keys = [_reduce_name(F.lit(name))] + [F.lit(a) for a, n in aliases.items() if n == name]
        lookup[name] = F.array(*keys)
    def first_position(keys: Column) -> Column:
        return F.array_position(F.transform(reduced, lambda r: F.array_contains(keys, r)), F.lit(True))

    positions = {name: first_position(keys) for name, keys in lookup.items()}
    headers = headers.withColumns({f"__pos_{i}": p for i, p in enumerate(positions.values())}).withColumn(
        "__hfc", F.size(split_fields(F.col("__hline")))
    )
    pos_cols = [f"__pos_{i}" for i in range(len(canonical))]
    complete = F.lit(True)
    for c in pos_cols:
        complete = complete & (F.col(c) > 0)
    headers = headers.withColumn("__ok", complete)
    all_files = lines.select("file_path").distinct()
    rejected = all_files.join(headers, "file_path", "left").where(~F.coalesce(F.col("__ok"), F.lit(False))).select(
        "file_path",
        F.when(F.col("__hno").isNull(), "no header found").otherwise("missing canonical column").alias("reason"),
    )
    good = headers.where(F.col("__ok"))
    data = lines.join(good, "file_path").where(
        (F.col("line_no") > F.col("__hno")) & (F.trim("line") != "")
    ).withColumn("__f", split_fields("line"))
    data = data.where(F.size("__f") == F.col("__hfc"))
    out_cols = []
    for i, name in enumerate(canonical):
        out, kind = fields[name]
        v = F.element_at(F.col("__f"), F.col(pos_cols[i]).cast("int"))
        if kind == "timestamp":
            v = parse_timestamp(v, DATE_TESTED_FORMAT)
        elif kind == "double":
            v = v.try_cast("double")
        out_cols.append(v.alias(out))
    rows = data.select("file_path", "line_no", *out_cols)
    return rows, rejected
