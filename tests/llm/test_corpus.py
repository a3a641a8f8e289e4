"""Tests for staging intermediate results."""

from fleetgauge.llm.corpus import compact_small_output, stage
from fleetgauge.session import session_settings


def test_output_is_compacted_only_for_small_inputs(spark, many_partitions):
    n_cores = spark.sparkContext.defaultParallelism
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(3 * n_cores)}):
        staged_df = stage(spark.range(1000).selectExpr("id % 500 AS key").distinct())
        large_df = spark.range(10**12)
        assert len(staged_df.inputFiles()) <= n_cores and staged_df.count() == 500
        assert compact_small_output(large_df) is large_df
