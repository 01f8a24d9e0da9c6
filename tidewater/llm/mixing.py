"""Mixing sources to target weights by repeating or thinning their documents.

The words of each source are summed, and its target is its share of all words
by weight.  No source is repeated more than ``MAX_REPEATS`` times; what its
target loses by that goes to the other sources by weight.  Target over size is
the source's repetition rate: each document is taken ``floor(rate)`` times, and
once more when a hash of its id, read as a number in [0, 1), is below the
fraction that is left.  Reruns so take the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.batches import small_batches
from tidewater.llm.numbering import number_rows
from tidewater.session import cut_lineage, new_run_dir
from tidewater.sources.tables import read_table

#: A run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in name order, repeating.
SOURCE_WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3


def word_count(text: Column | str) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` for rows of ``source, size``.

    A null source counts as one more source, after all others.  Targets add up
    to all words.  Without any words all targets are 0.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = number_rows(sources, F.col("source").asc_nulls_last(), name="_place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_place") % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(max_repeats)
    weighed = cut_lineage(numbered.select("source", "source_size", weight.alias("_weight")))

    # The level is what one unit of weight gets.  Each step lifts it by what the
    # limited sources leave, which limits more of them, until none is added.
    level, limited = 0.0, -1
    while True:
        at_limit = limit <= F.lit(level) * F.col("_weight")
        state = weighed.agg(
            F.count_if(at_limit).alias("limited"),
            F.coalesce(F.sum("source_size"), F.lit(0)).alias("all"),
            F.coalesce(F.sum(F.when(at_limit, limit)), F.lit(0.0)).alias("given"),
            F.coalesce(F.sum(F.when(~at_limit, F.col("_weight"))), F.lit(0)).alias("free")).first()
        if state["limited"] == limited or not state["free"]:
            break
        limited, level = state["limited"], (state["all"] - state["given"]) / state["free"]
    return weighed.select("source", "source_size",
                          F.least(limit, F.lit(level) * F.col("_weight")).alias("target"))


def copies(doc_id: Column, rate: Column, seed: int = 11) -> Column:
    """How often a document is taken at a repetition rate."""
    whole = F.floor(rate)
    unit = F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (whole + F.when(unit < rate - whole, 1).otherwise(0)).cast("int")


def with_copies(sized: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``source_size, target, copies`` to ``documents``, by the sizes in ``sized``.

    The table of sources is stored first, so that Spark knows its size when it
    chooses between a broadcast and a shuffled join.
    """
    spark = documents.sparkSession
    path = new_run_dir(spark, "source-targets")
    source_targets(sized).write.parquet(path)
    targets = spark.read.parquet(path).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (documents.drop("source_size", "target", "copies")
            .join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", copies(F.col("doc_id"), rate))
            .drop("_source"))


def mix_sources(documents: DataFrame) -> DataFrame:
    """``documents`` with each row repeated as its source's rate asks; the columns stay.

    Documents of a source without any words are not taken.  Other columns may have any name.
    """
    small_batches(documents.sparkSession)
    sized = documents.select("source", word_count("text").alias("size"))
    rows = documents.select("doc_id", "source", F.struct(*documents.columns).alias("row"))
    taken = with_copies(sized, rows).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, beside its source's size and target."""
    small_batches(spark)
    documents = read_table(spark, data_dir, "documents")
    sized = cut_lineage(documents.select("doc_id", "source", word_count("text").alias("size")))
    return with_copies(sized, sized).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
