"""Version numbering and latest-row selection.

History tables number every delivery of a record 1..n in delivery order.
Identical deliveries (same record, same batch, same file, same text) are
first collapsed into one row with a count, so exact repeats never pile up
in one task.  The repeats come back by expanding the count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import cut_lineage

COPIES = "__copies"
VERSION_END = "__version_end"


def collapse_copies(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per distinct ``cols`` tuple with its number of copies.

    A partial aggregate: repeats are counted map-side before the shuffle.
    """
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(COPIES))


def number_collapsed(groups: DataFrame, key: str, batch: str, batch_order: list[Column],
                     order: list[Column]) -> DataFrame:
    """Assign each collapsed delivery its last version number.

    A delivery with ``c`` copies covers versions ``end - c + 1 .. end``.  Numbers come in
    two steps: the copies of every key are counted per ``batch`` (a file, say) and added up
    over earlier batches, then deliveries are numbered inside each batch.  So the
    deliveries of one key, which may be a third of all, are sorted batch by batch and
    never in one task.  ``batch_order`` orders the batches of a key, ``order`` the
    deliveries in a batch.
    """
    groups = cut_lineage(groups)
    counts = groups.groupBy(F.col(key).alias("__key"), F.col(batch).alias("__batch")).agg(
        F.sum(COPIES).alias("__in_batch"), *[F.first(c).alias(f"__order_{i}") for i, c in enumerate(batch_order)])
    earlier = (Window.partitionBy("__key").orderBy(*[F.col(f"__order_{i}").asc_nulls_last() for i in range(len(batch_order))])
               .rowsBetween(Window.unboundedPreceding, -1))
    before = counts.select("__key", "__batch", F.coalesce(F.sum("__in_batch").over(earlier), F.lit(0)).alias("__before"))
    running = Window.partitionBy(key, batch).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = groups.withColumn("__end", F.sum(COPIES).over(running))
    same = F.col(key).eqNullSafe(F.col("__key")) & F.col(batch).eqNullSafe(F.col("__batch"))
    return (numbered.join(before, same).withColumn(VERSION_END, F.col("__before") + F.col("__end"))
            .select(*groups.columns, VERSION_END))


def expand_versions(numbered: DataFrame, version_col: str) -> DataFrame:
    """One row per version: a delivery with ``c`` copies yields ``c`` rows."""
    first = (F.col(VERSION_END) - F.col(COPIES) + 1).cast("bigint")
    last = F.col(VERSION_END).cast("bigint")
    return (numbered
            .withColumn(version_col, F.explode(F.sequence(first, last)))
            .drop(COPIES, VERSION_END))


def newest_of_each(groups: DataFrame, key: str, order: Column, copies: str = COPIES) -> DataFrame:
    """The delivery of every key that is greatest by ``order``, with all copies of the key.

    The number of copies is the version that the delivery has.  Both are partial
    aggregates, so a key with very many deliveries is reduced before the shuffle.
    """
    row = F.struct(*[c for c in groups.columns if c != copies])
    newest = groups.groupBy(F.col(key).alias("__key")).agg(
        F.sum(copies).cast("bigint").alias(copies), F.max_by(row, order).alias("__row"))
    return newest.select("__row.*", copies)


def latest_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """Top row per key by ``order`` (first = best) with a one-row window limit.

    Catalyst plans this as a window group limit, which drops losing rows
    before the window sort.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).filter("__rank = 1").drop("__rank")
