"""Positions of rows in an order, without sorting a large group in one task.

Rows are ordered by a key spread evenly over [0, 1), such as a hash. The key's range is cut into
equal slices; each slice is sorted on its own, and a small table of slice totals says what stands
before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices of a group's key range. A slice of a group of 30 billion rows has 8 million.
SLICES = 4096


def seeded_fraction(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the values only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0**-53)


def sum_before(
    df: DataFrame, group: list[str], key: str, ties: list[str], amount: Column, out: str, slices: int = SLICES
) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the rows that come before a row in its group.

    group: columns without nulls (none: all rows are one group). key: a column in [0, 1) that
    orders the rows. ties: columns that order rows with equal keys. ``df`` is read twice, so it
    should be a stored table.
    """
    sliced = df.withColumn("_slice", F.floor(F.col(key) * slices).cast("int")).withColumn("_amount", amount)
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        sliced.groupBy(*group, "_slice")
        .agg(F.sum("_amount").alias("_total"))
        .select(*group, "_slice", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    )
    inside = Window.partitionBy(*group, "_slice").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_offset") + F.coalesce(F.sum("_amount").over(inside), F.lit(0))
    return sliced.join(totals, [*group, "_slice"]).withColumn(out, before).drop("_slice", "_amount", "_offset")
