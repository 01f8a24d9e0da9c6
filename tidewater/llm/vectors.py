"""Groups of nearly equal vectors, found by binary codes.

Vectors of length one are turned by random rotations, and the signs of their
coordinates make a binary code.  One number stored with each code, how far the
vector leans towards its code, makes the inner product of code and vector an
unbiased estimate of the cosine of two vectors, with a known spread.  Only pairs
whose estimate may reach the threshold are worked out exactly.

Vectors meet in cells: groups of code bits that both share.  Cells get finer
with the number of vectors, and there are as many tables of cells as it takes to
miss no more than one pair in ten thousand.  Crowded cells are split into blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.session import cut_lineage
from tidewater.sources.tables import read_table

#: Least cosine of linked vectors.
THRESHOLD = 0.98
#: Chance to miss a pair that just reaches the threshold.
MISSED = 1e-4
#: Vectors that share a cell, about, when they are spread evenly.
CELL_SIZE = 256
#: Most vectors of a cell that are compared in one block; pairs of blocks follow for the others.
BLOCK_SIZE = 2048
#: Spreads by which an estimate may lie below the true cosine.
CONFIDENCE = 5.0


def rotation(size: int, number: int) -> np.ndarray:
    """A fixed random rotation of ``size`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng([size, number]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def cell_plan(vectors: int, threshold: float = THRESHOLD) -> tuple[int, int]:
    """Bits per cell and number of tables for so many vectors."""
    bits = max(1, math.ceil(math.log2(max(2, vectors / CELL_SIZE))))
    same_bit = 1 - math.acos(threshold) / math.pi
    return bits, math.ceil(math.log(MISSED) / math.log(1 - same_bit ** bits))


def cells(unit: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The cell of each vector in each table, from the signs after as many rotations as that takes."""
    size = unit.shape[1]
    signs = np.hstack([unit @ rotation(size, n).T > 0 for n in range(-(-bits * tables // size))])
    return signs[:, :bits * tables].reshape(len(unit), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))


def maybe_linked(left: np.ndarray, right: np.ndarray, threshold: float = THRESHOLD) -> np.ndarray:
    """Whether each pair of unit vectors may reach the threshold, by the codes of ``left``."""
    size = left.shape[1]
    turned = left @ rotation(size, 0).T
    code = np.where(turned > 0, 1.0, -1.0) / math.sqrt(size)
    lean = (code * turned).sum(axis=1, keepdims=True)
    spread = np.sqrt(np.maximum(1 - lean ** 2, 0)) / lean / math.sqrt(max(size - 1, 1))
    # What is not along the left vector is what makes the estimate uncertain.
    estimate = (code @ (right @ rotation(size, 0).T).T) / lean
    across = math.sqrt(max(0.0, 1 - threshold ** 2))
    return estimate + CONFIDENCE * spread * across + 1e-9 >= threshold


def _links(block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of the vectors in one cell: per vector their number, and a vector it hangs together with."""
    table, first, second = (int(block[c].iloc[0]) for c in ("table", "block", "other"))
    part = block["part"].to_numpy()
    ids, unit = block["vec_id"].to_numpy(), np.stack(block["unit"].to_numpy())
    cell = np.stack(block["cells"].to_numpy())
    rows, columns = np.flatnonzero(part == first), np.flatnonzero(part == second)
    i, j = np.nonzero(maybe_linked(unit[rows], unit[columns], threshold)) if len(rows) and len(columns) else ([], [])
    i, j = rows[i], columns[j]
    if first == second:
        i, j = i[i < j], j[i < j]
    exact = np.einsum("ij,ij->i", unit[i], unit[j]) >= threshold
    i, j = i[exact], j[exact]
    # A pair that has met in an earlier table was counted there.
    new = ~(cell[i, :table] == cell[j, :table]).any(axis=1)
    n = np.bincount(i[new], minlength=len(ids)) + np.bincount(j[new], minlength=len(ids))
    root = np.arange(len(ids))
    while True:
        least = root.copy()
        np.minimum.at(least, i, root[j])
        np.minimum.at(least, j, root[i])
        least = least[least]
        if (least == root).all():
            break
        root = least
    linked = np.union1d(i, j).astype(np.int64)
    return pd.DataFrame({"vec_id": ids[linked], "n": n[linked], "root": ids[root[linked]]})


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (vec_id, embedding, label).

    Vectors are compared if their labels are equal and not null, and their lengths
    are equal.  Null and zero vectors and those with null, infinite or NaN parts
    have no links.  Of rows with one ``vec_id`` one stands for all.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(numbers, F.lit(0.0), lambda total, x: total + x * x))
    sound = (vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL").select("vec_id", "label", numbers.alias("v"), norm.alias("norm"))
             .filter("norm > 0 AND norm < double('infinity') AND NOT isnan(norm)")
             .groupBy("vec_id").agg(F.min(F.struct("label", "v", "norm")).alias("own"))
             .select("vec_id", "own.label", F.transform("own.v", lambda x: x / F.col("own.norm")).alias("unit"))
             .withColumn("size", F.size("unit")))
    sizes = sound.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    bits, tables = cell_plan(sizes, threshold)

    @F.pandas_udf("array<long>")
    def all_cells(units: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(units), dtype=object)
        for _, own in units.groupby(units.map(len)):
            found = cells(np.stack(own.to_numpy()), bits, tables)
            for at, row in zip(own.index, found):
                out[at] = row
        return out

    coded = cut_lineage(sound.withColumn("cells", all_cells("unit")))
    placed = coded.select("vec_id", "label", "size", F.posexplode("cells").alias("table", "cell"))
    cell_key = ["label", "size", "table", "cell"]
    crowds = (placed.groupBy(*cell_key).count().filter("count > 1")
              .withColumn("blocks", F.ceil(F.col("count") / BLOCK_SIZE).cast("int")).drop("count"))
    # Each vector goes to its own block and to every pair of blocks that has it.
    part = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    meeting = (coded.select("*", F.posexplode("cells").alias("table", "cell")).join(crowds, cell_key)
               .withColumn("part", part).withColumn("_with", F.explode(others))
               .withColumn("block", F.least("part", "_with")).withColumn("other", F.greatest("part", "_with"))
               .select(*cell_key, "block", "other", "part", "vec_id", "unit", "cells"))
    found = cut_lineage(meeting.groupBy(*cell_key, "block", "other").applyInPandas(
        lambda block: _links(block, threshold), "vec_id long, n long, root long"))

    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "vec_id")
    return (vectors.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def similar_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicates of every stored vector within its label."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
