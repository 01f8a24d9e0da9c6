"""Global row numbers without a single sorting task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import cut_lineage

#: ``monotonically_increasing_id`` keeps the row's place in its partition in these low bits.
_PLACE_BITS = 33


def number_rows(rows: DataFrame, *order: Column | str, name: str = "row_number") -> DataFrame:
    """Add ``name``: the place of each row, from 0 and without gaps, in ``order``.

    The rows are sorted by ranges and stored once, so that a lost executor
    cannot renumber them; then each range is shifted by the rows before it.
    The table of shifts has one row per partition, whatever the input's size.
    Rows that are equal in ``order`` are numbered in any order, so give columns
    that tell all different rows apart.  An empty table stays empty.
    """
    placed = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn(name, F.monotonically_increasing_id()))
    partition = F.shiftright(F.col(name), _PLACE_BITS)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (placed.groupBy(partition.alias("_range")).agg(F.count(F.lit(1)).alias("_rows"))
              .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift")))
    place = F.col(name).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return (placed.withColumn("_range", partition)
            .join(F.broadcast(shifts), "_range")
            .withColumn(name, place + F.col("_shift"))
            .select(*rows.columns, name))
