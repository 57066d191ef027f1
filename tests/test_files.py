"""Reading delimited files written by the test from the survey tables."""

import os
import tempfile

from pyspark.sql import functions as F

from panelkit.sources import files


def test_delimited_round_trip_with_tags_and_patches(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="panelkit-f-"), "responses_v2_20210421")
    v = spark.read.parquet(f"{sf001}/visits.parquet").select("visit_id", "work_status", "vaccine_doses")
    v.write.option("header", True).option("sep", "|").csv(folder)
    raw, out = files.ingest_source(
        spark, folder, sep="|", id_column="visit_id", dataset_name="survey_responses",
        patches=spark.read.parquet(f"{sf001}/cell_patches.parquet"), casts={"vaccine_doses": "int"},
        date_from_path=True,
    )
    assert raw.count() == v.count() and out.count() == v.count()
    assert dict(out.dtypes)["vaccine_doses"] == "int"
    assert out.where(F.col("file_date").isNull()).count() == 0
    assert out.select(F.min("source_file")).first()[0].startswith("/")
    cond = [out[c].eqNullSafe(v[c]) for c in ("visit_id", "work_status", "vaccine_doses")]
    changed = out.join(v, cond[0] & cond[1] & cond[2], "left_anti").count()
    assert changed <= spark.read.parquet(f"{sf001}/cell_patches.parquet").count()
