"""Exact positions within groups without putting a whole group in one task.

A window partitioned only by the group key sends every row of a group to one
task, which fails when one group holds a large share of the rows. Here rows
are range-partitioned by (group, order) so a large group spans many
partitions, numbered locally, and shifted by the sizes of the group's earlier
partitions, which come from a small table of per-partition counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.sources.shared import kept


def positions_within(df: DataFrame, group: Sequence[str], order: Sequence[str],
                     num_partitions: int | None = None) -> DataFrame:
    """Adds ``position`` (1-based, by ``order`` ascending) and ``group_size`` within ``group``.

    ``order`` must make rows unique within a group, so positions are exact.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once: computed again, range boundaries could differ and positions with them.
    ranged = kept(df.repartitionByRange(n, *group, *order).withColumn("_part", F.spark_partition_id()), "ranged")
    local_w = Window.partitionBy("_part", *group).orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(local_w))
    counts = local.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_cnt"))
    # At most (partitions + groups) rows: one per partition a group touches.
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *group,
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(*group)).alias("group_size"),
    )
    return (
        local.join(offsets, ["_part", *group])
        .withColumn("position", F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )
