"""Positions within ordered groups, computed so that a hot group is split.

``row_number()`` over a window puts each whole group into one task. Here the
rows of a group are first numbered inside short sub-ranges of their time
column, and every sub-range is then offset by the sizes of the sub-ranges before
it. The sizes are one row per (group, sub-range), so the second window is small
even when one group holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ONE_SECOND = 1_000_000


def positions(df: DataFrame, partition: list[str], order: list[str], name: str, split_micros: int = ONE_SECOND) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within ``partition``.

    Equal to ``row_number()`` over the same window. The first order column must
    be a timestamp; rows are split into sub-ranges of ``split_micros`` of it.
    Partition columns must not be null.
    """
    keys = [*partition, "_sub"]
    split = df.withColumn("_sub", F.floor(F.unix_micros(F.col(order[0])) / F.lit(split_micros)).cast("bigint"))
    numbered = split.withColumn("_local", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    sizes = split.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*partition).orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    joined = numbered.join(offsets, keys, "inner")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop("_sub", "_local", "_offset")
