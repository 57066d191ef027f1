"""Delimited text files whose bytes are fixed: records in byte order under a header, and a manifest of the files.

Records are a table of (folder, file_name, header, record). All records of a file go to one task, which has them sorted and
sees one after the other, so a file may be larger than memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.sources.storage import materialize

SEPARATOR = "|"
LONGEST_NAME = 32
_FILE = ["folder", "file_name"]


def record(columns: Sequence[str | Column], separator: str = SEPARATOR) -> Column:
    """The columns as one line of text. NULL is nothing; empty text and text with special characters is quoted."""
    cells = []
    for c in columns:
        cell = (F.col(c) if isinstance(c, str) else c).cast("string")
        special = (cell == "") | F.contains(cell, F.lit(separator)) | cell.rlike('["\r\n]')
        quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
        cells.append(F.coalesce(F.when(special, quoted).otherwise(cell), F.lit("")))
    return F.array_join(F.array(*cells), separator)


def manifest(records: DataFrame, expected: Sequence[str], separator: str = SEPARATOR, longest: int = LONGEST_NAME) -> DataFrame:
    """Bytes, MD5 and header of each file that ``write`` makes of the records, without writing it.

    ``header_ok`` compares with the ``expected`` names; ``long_names`` lists names of more than ``longest`` characters.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_file, size, md5 = None, 0, None

        def closed() -> pa.RecordBatch:
            columns = [pa.array([v]) for v in (*open_file, size, md5.hexdigest())]
            return pa.RecordBatch.from_arrays(columns, ["folder", "file_name", "header", "size_bytes", "md5"])

        for batch in batches:
            for *file, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file != open_file:
                    if open_file:
                        yield closed()
                    open_file, size, md5 = file, 0, hashlib.md5(usedforsecurity=False)
                    line = f"{file[2]}\n{line}"
                data = f"{line}\n".encode()
                size += len(data)
                md5.update(data)
        if open_file:
            yield closed()

    rows = records.select(*_FILE, "header", "record").repartition(*_FILE).sortWithinPartitions(*_FILE, "record")
    files = rows.mapInArrow(digest, "folder string, file_name string, header string, size_bytes bigint, md5 string")
    names = F.split("header", "\\" + separator, -1)
    return files.select(
        *_FILE,
        "size_bytes",
        "md5",
        "header",
        (F.col("header") == separator.join(expected)).alias("header_ok"),
        F.filter(names, lambda name: F.length(name) > longest).alias("long_names"),
    )


def write(records: DataFrame, out: str, expected: Sequence[str], separator: str = SEPARATOR) -> DataFrame:
    """Write each file as ``{out}/{folder}/{file_name}`` and the manifest as ``{out}/manifest.json``; returns the manifest.

    Files of the same name are replaced whole, one after the other.
    """
    spark = records.sparkSession
    records = materialize(records)
    lines = records.select(*_FILE, F.lit(1).alias("place"), F.col("record").alias("value"))
    lines = lines.union(records.select(*_FILE, F.lit(0), "header").distinct())
    lines = lines.repartition(*_FILE).sortWithinPartitions(*_FILE, "place", "value").drop("place")
    listed = manifest(records, expected, separator)

    hadoop = spark._jvm.org.apache.hadoop.fs
    staging = hadoop.Path(out, f"_staging-{uuid4().hex}")
    lines.write.partitionBy(*_FILE).text(str(staging))
    listed.coalesce(1).write.json(f"{staging}/manifest")
    context = hadoop.FileContext.getFileContext(staging.toUri(), spark._jsc.hadoopConfiguration())
    rename = getattr(hadoop, "Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(rename, 1)
    overwrite[0] = rename.OVERWRITE
    places = {(r.folder, r.file_name): hadoop.Path(f"{out}/{r.folder}/{r.file_name}") for r in listed.select(*_FILE).collect()}
    parts = {hadoop.Path(staging, f"folder={folder}/file_name={name}"): to for (folder, name), to in places.items()}
    for source, to in (parts | {hadoop.Path(staging, "manifest"): hadoop.Path(out, "manifest.json")}).items():
        part = context.util().globStatus(hadoop.Path(source, "part-*"))[0].getPath()
        context.mkdir(to.getParent(), None, True)
        context.rename(part, to, overwrite)
    context.delete(staging, True)
    return listed
