"""Reproducible shuffle of a table into shards of equal row counts.

A Feistel network permutes the global row numbers ``0 .. n-1``.  The network
works on a power of two; a number that leaves the range is sent through again
until it comes back into it (cycle walking), which keeps the map one-to-one.
Shard and slot follow from the permuted number, so the place of any row can be
computed without looking at the others, and no row order has to be stored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.numbering import number_rows
from tidewater.sources.tables import read_table

#: Even, so that halves of unequal width end where they began.
FEISTEL_ROUNDS = 8


def _mixed(values: np.ndarray, key: int) -> np.ndarray:
    """64-bit finaliser (the constants are those of SplitMix64)."""
    x = values + np.uint64((key * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, total: int, seed: int) -> np.ndarray:
    """A permutation of ``0 .. total-1``, chosen by ``seed``, at ``numbers``."""
    bits = max(2, (total - 1).bit_length())
    out = np.asarray(numbers).astype(np.uint64)
    walking = np.ones(len(out), dtype=bool)
    while walking.any():
        high_bits, low_bits = bits // 2, bits - bits // 2
        high = out[walking] >> np.uint64(low_bits)
        low = out[walking] & np.uint64((1 << low_bits) - 1)
        for turn in range(FEISTEL_ROUNDS):
            mask = np.uint64((1 << high_bits) - 1)
            high, low = low, high ^ (_mixed(low, seed * FEISTEL_ROUNDS + turn) & mask)
            high_bits, low_bits = low_bits, high_bits
        out[walking] = (high << np.uint64(low_bits)) | low
        walking = out >= total
    return out.astype(np.int64)


def assign_shards(rows: DataFrame, *order: Column | str, shards: int = 16,
                  seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0, without gaps).

    Shards differ by one row at most.  The result depends on ``order``, the
    rows and ``seed`` alone.  Columns of these two names are replaced.  Rows
    with nulls and repeated rows are placed like all others; an empty table
    gives an empty one.
    """
    numbered = number_rows(rows.drop("shard", "slot"), *order, name="_number")
    total = numbered.count()

    @F.pandas_udf("long")
    def shuffled(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), total, seed))

    return (numbered.withColumn("_number", shuffled("_number"))
            .withColumn("shard", (F.col("_number") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_number") / shards).cast("long"))
            .drop("_number"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write rows of :func:`assign_shards` with one folder per shard, each file in slot order."""
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"))
    placed = assign_shards(documents, "doc_id", "text_crc32", "size")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
