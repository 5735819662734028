"""Exact medians of groups too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsync.session import cut_lineage

HOUR, SECOND = 3_600_000_000, 1_000_000


def exact_medians(rows: DataFrame, group: str, value: str, widths: tuple[int, ...] = (HOUR, SECOND, 1)) -> DataFrame:
    """``group`` and ``median`` of the non-negative integers in ``value``; NULLs don't count.

    The middle value is closed in on by cells of falling width: their counts tell in which it
    lies, and only that cell is looked into further. So a task sees counts per cell, never all
    values of a group. The default widths suit microseconds. Groups must be few, such as
    calendar months, as two rows for each are sent to all tasks.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("g"), F.col(value).alias("v"))
    counted = cut_lineage(counted.agg(F.count("*").alias("n")))
    # The two middle ranks, which are the same for an odd number of values.
    totals = counted.groupBy("g").agg(F.sum("n").alias("total"))
    wanted = totals.select("g", F.posexplode(F.expr("array((total + 1) div 2, total div 2 + 1)")).alias("half", "rank"))
    cells = counted.join(F.broadcast(wanted), "g")
    for wider, width in zip((None, *widths), widths):
        if wider:
            cells = counted.withColumn("cell", F.expr(f"v div {wider}")).join(F.broadcast(wanted), ["g", "cell"])
        sizes = cells.groupBy("g", "half", "rank", F.expr(f"v div {width}").alias("cell")).agg(F.sum("n").alias("n"))
        before = F.sum("n").over(Window.partitionBy("g", "half").orderBy("cell")) - F.col("n")
        wanted = sizes.withColumn("before", before).where("before < rank AND rank <= before + n")
        wanted = wanted.select("g", "half", (F.col("rank") - F.col("before")).alias("rank"), "cell")
    return wanted.groupBy(F.col("g").alias(group)).agg(F.avg("cell").alias("median"))
