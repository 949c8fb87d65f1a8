"""Materialized intermediates hold the same rows and no longer depend on their inputs' plan."""

from __future__ import annotations

from pyspark.sql import functions as F

from parley.session import materialize


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id")).groupBy("k").agg(F.count("id").alias("n"))
    done = materialize(df)
    assert sorted(map(tuple, done.collect())) == sorted(map(tuple, df.collect()))
    plan = done._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan
