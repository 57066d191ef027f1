"""The streamed result table must not depend on how the input is split into batches."""

import os
import tempfile

from panelkit.plans import sql as refsql
from panelkit.streaming import swab_results

from oracle import assert_same, duck, rows_of_spark


def test_stream_matches_reference_sql(spark, sf001):
    df = swab_results.stream_swab_results(spark, sf001)
    assert_same(df, duck(sf001), refsql.reference_sql("stream_swab_results"))


def test_split_and_restart_do_not_change_the_result(spark, sf001):
    landing = tempfile.mkdtemp(prefix="panelkit-landing-")
    state = tempfile.mkdtemp(prefix="panelkit-state-")
    src = spark.read.parquet(os.path.join(sf001, "swab_results.parquet"))
    parts = src.randomSplit([0.3, 0.3, 0.4], seed=7)
    # First two files arrive, the stream runs and stops, then the last file arrives late.
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
    swab_results.run_stream(spark, landing, state, max_files_per_trigger=1)
    parts[2].coalesce(1).write.parquet(os.path.join(landing, "part2"))
    swab_results.run_stream(spark, landing, state, max_files_per_trigger=1)
    swab_results.run_stream(spark, landing, state, max_files_per_trigger=1)
    got = swab_results.result_table(spark, state)
    whole = tempfile.mkdtemp(prefix="panelkit-state-")
    swab_results.run_stream(spark, os.path.join(sf001, "swab_results.parquet"), whole)
    assert rows_of_spark(got) == rows_of_spark(swab_results.result_table(spark, whole))
