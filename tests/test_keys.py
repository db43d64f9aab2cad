"""Surrogate keys are dense, unique, repeatable and independent of partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F
from starloom.operators.keys import assign_keys


def _frame(spark, n, parts):
    return spark.range(n).repartition(parts).select((F.col("id") * 7 % 1000003).alias("k"), F.lit("x").alias("v"))


def test_ordered_keys_follow_the_order_key(spark):
    for parts in (1, 3, 11):
        keyed = assign_keys(_frame(spark, 5000, parts), ["k"], start=1).collect()
        ids = sorted(r.id for r in keyed)
        assert ids == list(range(1, 5001))
        by_key = [r.id for r in sorted(keyed, key=lambda r: r.k)]
        assert by_key == list(range(1, 5001))


def test_keys_start_where_told_and_do_not_depend_on_the_input_partitions(spark):
    results = []
    for parts in (2, 7):
        keyed = assign_keys(_frame(spark, 3000, parts), ["k"], start=10)
        got = {r.k: r.id for r in keyed.collect()}
        assert sorted(got.values()) == list(range(10, 3010))
        results.append(got)
    assert results[0] == results[1]


def test_star_ids_do_not_depend_on_partition_count(spark):
    from starloom.plans import dimensional
    from tests.support import data_dir

    folder = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(tuple(r) for r in dimensional.fact_synthetic_key(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
