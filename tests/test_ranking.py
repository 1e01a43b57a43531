"""Exact positions within groups, with one group holding most rows."""

from pyspark.sql import functions as F

from forumlens.operators.ranking import positions_within


def test_positions_when_one_group_dominates(spark):
    rows = [("hot", i % 37, i) for i in range(3000)] + [("cold", i % 5, i) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, score long, id long")
    got = positions_within(df, ["g"], ["score", "id"], num_partitions=8).collect()
    want = {}
    for g in ("hot", "cold"):
        ordered = sorted((s, i) for gg, s, i in rows if gg == g)
        for p, (s, i) in enumerate(ordered, start=1):
            want[(g, i)] = (p, len(ordered))
    assert {(r.g, r.id): (r.position, r.group_size) for r in got} == want


def test_hot_group_spans_partitions(spark):
    df = spark.createDataFrame([("hot", i, i) for i in range(2000)], "g string, score long, id long")
    ranged = df.repartitionByRange(8, "g", "score", "id").select(F.spark_partition_id().alias("p")).distinct()
    assert ranged.count() > 1


def test_every_position_once_beside_another_column(spark):
    """A column that sorting does not use must not shift the boundaries between partitions."""
    df = spark.range(400_000).select(F.lit("g").alias("g"), F.xxhash64("id").alias("score"), "id", F.repeat(F.lit("x"), 20).alias("note"))
    got = positions_within(df, ["g"], ["score", "id"], num_partitions=8)
    row = got.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(row) == (400_000, 1, 400_000)
