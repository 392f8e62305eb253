"""Places of rows in the order of their group, however large a group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.common import bounded_broadcast
from .store import materialize


def numbered(rows: DataFrame, group: Column, order: list[Column]) -> DataFrame:
    """(row, place, held) per row: its place in its group, from 0, and the group's row count.

    ``group`` and ``order`` are expressions over ``row``, the only column of the
    input.  NULLs come first, and equal rows follow each other as they are read.
    Rows are sorted in ranges, so that a group may span many tasks; only one
    number per range and group is added up to find where each range begins."""
    keys = [group, *order, F.col("_tie")]
    ranges = (rows.select("row", F.monotonically_increasing_id().alias("_tie"))
              .repartitionByRange(*keys).sortWithinPartitions(*keys))
    # The id holds the number of the range in its upper bits and counts rows below.
    stored = materialize(ranges.select("row", group.alias("_group"), F.monotonically_increasing_id().alias("_at")),
                         "numbered")
    span = F.shiftright("_at", 33)
    spans = stored.groupBy("_group", span.alias("_span")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("_group")
    before = whole.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    starts = spans.select(
        F.col("_group").alias("_g"), "_span", F.sum("_n").over(whole).alias("held"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return stored.join(bounded_broadcast(starts), (span == F.col("_span")) & F.col("_group").eqNullSafe(F.col("_g"))
                       ).select("row", (F.col("_at") + F.col("_shift")).alias("place"), "held")
