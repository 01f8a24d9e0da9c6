"""What each quality filter removes, alone and behind every other one.

A corpus passes through several filters, and what one of them removes depends on
those before it.  Each document gets a mask of the filters that it fails.  Documents
of one part and mask are alike to every order of filters, so they are counted once
as a cell; a part has at most ``2 ** filters`` cells, however many rows it holds.

The counts of all subsets of filters come from one walk in Gray-code order: every
step switches one filter on or off, raises or lowers the number of active filters
that each failing cell meets, and moves the cells that reach or leave zero in or out
of the running survivors.  Any order of filters is a path through these subsets, and
what a step removes is the difference of two of them.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.mixing import WORD
from tidewater.session import cut_lineage
from tidewater.sources.tables import read_table

#: Filters A to D look at one text; E fails copies of a text with a smaller id.
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
JUNK_SIGNS = r"[#$%&*|]"
COPY_FILTER = "E"

#: Counts that every cell carries: all documents, good ones, toxic ones.
COUNTS = ["documents", "good", "toxic"]
AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """Whether a text fails filters A to D; ``words`` are its words.  Neither may be null."""
    n = F.size(words)
    return {
        "A": n < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * n,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.length(text),
        "D": text.rlike(JUNK_SIGNS),
    }


def mask(failures: Mapping[str, Column]) -> Column:
    """One bit per filter, the first filter lowest."""
    bits = [F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(failures.values())]
    return sum(bits[1:], bits[0])


def document_masks(documents: DataFrame) -> DataFrame:
    """``doc_id, part, mask`` for every row of ``documents``.

    ``part`` is the language, empty for null.  A null text counts as an empty one.  A
    row without an id comes after all ids; rows that repeat an id don't fail each other.
    The least id of every text is found by partial counts, and looked up by text and id,
    so a text that a third of all rows share is never gathered.
    """
    text = F.coalesce("text", F.lit(""))
    read = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
                            F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    own = cut_lineage(read.select(
        "doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("place"), "part",
        F.sha2("text", 256).alias("digest"), mask(text_failures(F.col("text"), F.col("words"))).alias("mask")))
    first = own.groupBy("digest").agg(F.min("place").alias("place")).withColumn("first", F.lit(True))
    copy_bit = F.when(F.col("first").isNull(), F.lit(1 << 4)).otherwise(F.lit(0))
    return (own.join(first, ["digest", "place"], "left")
            .select("doc_id", "part", (F.col("mask") + copy_bit).alias("mask")))


def cells(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask`` with the number of documents, of good and of toxic ones.

    Documents without a label are neither good nor toxic; of several labels one is enough.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    return masks.join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("documents"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")])


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Row ``s`` sums the ``counts`` of the cells that no filter of subset ``s`` fails."""
    states = np.zeros((1 << filters, counts.shape[1]), dtype=np.int64)
    active = np.zeros(len(masks), dtype=np.int64)
    subset, running = 0, counts.sum(axis=0)
    states[0] = running
    for step in range(1, 1 << filters):
        toggled = step & -step
        subset ^= toggled
        alive = active == 0
        active += np.where(masks & toggled, 1 if subset & toggled else -1, 0)
        running = running + counts[~alive & (active == 0)].sum(axis=0) - counts[alive & (active > 0)].sum(axis=0)
        states[subset] = running
    return states


def audit_part(part: str, masks: np.ndarray, counts: np.ndarray, filters: str) -> pd.DataFrame:
    """One row per order of ``filters`` and step, for the cells of one part."""
    states = survivors(masks, counts, len(filters))
    failing = {f: counts[masks & (1 << i) > 0, 0].sum() for i, f in enumerate(filters)}
    alone = {f: counts[masks == 1 << i, 0].sum() for i, f in enumerate(filters)}
    removed_ever = dict.fromkeys(filters, 0)
    rows = []
    for order in permutations(filters):
        subset = 0
        for step, name in enumerate(order, 1):
            before, subset = states[subset], subset | 1 << filters.index(name)
            removed, good, toxic = before - states[subset]
            removed_ever[name] += removed
            rows.append((part, "".join(order), step, states[subset][0], removed, failing[name] - removed,
                         alone[name], good, toxic, name))
    table = pd.DataFrame(rows, columns=[c.split()[0] for c in AUDIT.split(", ")])
    table["shapley"] = table["shapley"].map(removed_ever)
    return table


def audit_filters(cells: DataFrame, filters: str) -> DataFrame:
    """What every filter removes at every step of every order, per part.

    ``filters`` has one letter per bit of the masks, the lowest first.  ``removed`` fall
    to the step's filter, ``redundant`` fail it but were gone before, ``unique_fails``
    fail it alone, and ``shapley`` is what it removes over all orders.  Without cells
    there are no rows.
    """
    def audit(group: pd.DataFrame) -> pd.DataFrame:
        return audit_part(group["part"].iloc[0], group["mask"].to_numpy(), group[COUNTS].to_numpy(), filters)
    return cells.groupBy("part").applyInPandas(audit, AUDIT)


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the five filters act on the documents of every language, in all 120 orders."""
    masks = document_masks(read_table(spark, data_dir, "documents"))
    return audit_filters(cells(masks, read_table(spark, data_dir, "labels")), "ABCD" + COPY_FILTER)
