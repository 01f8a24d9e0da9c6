"""Chat transcripts for training, from logs that hold a conversation many times.

Chat services log a conversation anew after each turn, so short logs are
prefixes of longer ones.  Every prefix of every log gets a hash that is rolled
over its turns.  A log whose whole hash is a proper prefix of another one is
dropped, and of equal logs the one with the smallest id stays.  Only the logs
that remain are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

#: Turns that one task rolls at once; longer logs are rolled in parts that are then joined up.
SEGMENT_TURNS = 512


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, turns, hash_a, hash_b, whole``: one row per prefix of every log."""
    # Hashing skips nulls, so their places are hashed as well.
    nulls = [F.col(c).isNull() for c in ("turn", "role", "text")]
    hashes = [F.xxhash64("turn", "role", "text", *nulls, F.lit(seed)) for seed in (1, 2)]
    hashed = turns.select("conv_id", "turn", hashes[0].alias("a"), hashes[1].alias("b")).distinct()
    parts = hashed.withColumn(
        "part", F.floor(F.coalesce(F.col("turn"), F.lit(-1)) / SEGMENT_TURNS))

    within = Window.partitionBy("conv_id", "part").orderBy("turn", "a", "b")
    rolled = parts.select(
        "conv_id", "part",
        F.row_number().over(within).alias("n"),
        F.bit_xor("a").over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("a"),
        F.bit_xor("b").over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("b"),
        F.lead("part").over(within).isNull().alias("ends_part"))

    over_parts = Window.partitionBy("conv_id").orderBy("part")
    before = over_parts.rowsBetween(Window.unboundedPreceding, -1)
    part_starts = (parts.groupBy("conv_id", "part")
                   .agg(F.count(F.lit(1)).alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
                   .select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"),
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n0"),
                           F.coalesce(F.bit_xor("a").over(before), F.lit(0)).alias("a0"),
                           F.coalesce(F.bit_xor("b").over(before), F.lit(0)).alias("b0"),
                           F.lead("part").over(over_parts).isNull().alias("last_part")))
    same_part = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part"))
    return rolled.join(part_starts, same_part).select(
        "conv_id", (F.col("n") + F.col("n0")).alias("turns"),
        F.col("a").bitwiseXOR(F.col("a0")).alias("hash_a"),
        F.col("b").bitwiseXOR(F.col("b0")).alias("hash_b"),
        (F.col("ends_part") & F.col("last_part")).alias("whole"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, turns, copies`` of the logs that no longer log begins with.

    ``copies`` counts equal logs, of which the smallest id is returned.  Turn
    numbers, roles and texts must agree for two turns to be the same.  A row
    that is there twice counts once; rows without an id form one log.
    """
    prefixes = _prefixes(turns)
    key = ["turns", "hash_a", "hash_b"]
    logs = (prefixes.filter("whole").groupBy(*key)
            .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies")))
    continued = prefixes.filter("NOT whole").select(*key).distinct()
    return logs.join(continued, key, "left_anti").select("conv_id", "turns", "copies")


def rendered(turns: Column) -> Column:
    """One text of an array of ``(turn, role, text)``, in the ChatML format.

    A null role reads ``user``; a null text is empty.
    """
    def block(turn: Column) -> Column:
        return F.concat(F.lit("<|im_start|>"), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"),
                        F.coalesce(turn["text"], F.lit("")), F.lit("<|im_end|>\n"))
    return F.array_join(F.transform(F.array_sort(turns), block), "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_copies, text``: the maximal conversations, rendered.

    An empty table gives an empty one.  Other columns are not carried.
    """
    kept = maximal_conversations(turns).select(
        F.col("conv_id").alias("_conv"), F.col("turns").alias("n_turns"), F.col("copies").alias("n_copies"))
    texts = (turns.select("conv_id", "turn", "role", "text")
             .join(kept.select("_conv"), F.col("conv_id").eqNullSafe(F.col("_conv")), "left_semi")
             .groupBy("conv_id").agg(F.collect_set(F.struct("turn", "role", "text")).alias("turns")))
    return (texts.join(kept, F.col("conv_id").eqNullSafe(F.col("_conv")))
            .select("conv_id", "n_turns", "n_copies", rendered(F.col("turns")).alias("text")))


def format_conversations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation of the log as one training text."""
    return format_conversations(read_table(spark, data_dir, "conversations"))
