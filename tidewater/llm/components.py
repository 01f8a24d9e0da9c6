"""Connected components of links that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import cut_lineage


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with ``least``: the smallest of ``a`` and all its ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").withColumn("least", F.least("a", "least"))


def _settled(links: DataFrame) -> bool:
    """Whether every id of ``links`` (a, b) either has one link, to a centre, or is a centre itself."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("own")),
                                          F.struct(F.col("b").alias("id"), F.lit(0).alias("own")))).alias("end"))
    ids = ends.select("end.*").groupBy("id").agg(F.sum("own").alias("n"), F.min("own").alias("least"))
    return ids.filter("n > 1 OR n = 1 AND least = 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (a, b); a component is named by its smallest id.

    Every step ties the larger neighbours of each id to its smallest one, then the
    smaller ones too (large-star and small-star).  The number of steps grows with
    the logarithm of the longest chain, and the links never grow in number.  Links that
    already tie every id to the smallest of its component take no step.
    """
    now = cut_lineage(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _settled(now):
        ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
        both = now.select(ways.alias("way")).select("way.*")
        large = _with_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = (_with_least(large).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                 .filter("a <> b").distinct())
        now = cut_lineage(small)
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
