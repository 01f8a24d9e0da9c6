"""Near-duplicate documents by weighted MinHash over passages of five words.

Equal texts are put together first.  Each other text is a set of shingles, five
words in a row, weighted by how often the text has them (TF) and how few texts do
(IDF).  Improved consistent weighted sampling turns the set into a signature whose
places agree with the chance of the weighted Jaccard similarity.  Texts meet in
bands of the signature; whoever meets is compared by the similarity itself.

IDF must not take the wording of a large family of near copies for a common phrase.
So texts are grouped with equal weights first, and one text of each group is counted.

In a band the text with the least wording of its own is the hub, and the others
are compared with it, so that a crowd costs no more than its size.  After
``HUB_ROUNDS`` rounds of linking and merging, texts of a band that still are in
different groups are compared in pairs, so that no link between groups is lost.
Shingles that no other text has, and a small bitmap of a text's shingles, bound the
similarity of a pair from above; pairs whose bound is too low are never made.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.batches import frees_memory, small_batches
from tidewater.llm.components import components
from tidewater.llm.lookup import IntegerIndex
from tidewater.llm.scratch import Scratch
from tidewater.llm.words import word_hashes
from tidewater.session import cut_lineage
from tidewater.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair of similarity 0.8 shares no band with a chance of 3 in 100,000.
BANDS, BAND_ROWS = 20, 4
#: Shingles in a smaller share of texts than this weigh 1; more frequent ones weigh less.
FREQUENT = 1e-3
HUB_ROUNDS = 2
#: 64-bit words of the bitmap that tells unlike texts apart without their shingles.
BITMAP_WORDS = 8
#: Shingles whose texts are counted at once in a task.
BLOCK_SHINGLES = 4_000_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str) -> np.ndarray:
    """32-bit hashes of every five words in a row, sorted, repeats included.

    Case and white space do not count.  A shorter text is one shingle.
    """
    codes = word_hashes(text)
    width = min(SHINGLE_WORDS, len(codes))
    out = np.zeros(max(0, len(codes) - width + 1) if width else 0, dtype=np.uint64)
    for i in range(width):
        out = (out ^ codes[i:len(codes) - width + 1 + i]) * _GOLDEN
        out ^= out >> np.uint64(29)
    return np.sort((out >> np.uint64(32)).astype(np.uint32))


def _mixed(values: np.ndarray, salt: int) -> np.ndarray:
    x = (values.astype(np.uint64) + np.uint64((salt + 1) * 0xD1B54A32D192ED03 % (1 << 64))) * _GOLDEN
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _uniform(values: np.ndarray, salt: int) -> np.ndarray:
    return ((_mixed(values, salt) >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


class Weights:
    """IDF weights: 1, but less for the frequent shingles ``keys`` that ``shares`` of the texts have."""

    def __init__(self, keys: np.ndarray, shares: np.ndarray):
        self.index = IntegerIndex(keys)
        self.weights = np.append(np.log(1 / np.minimum(shares, 0.5)) / math.log(1 / FREQUENT), 1.0)

    def of(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF of shingles that a text has ``counts`` times."""
        return counts * np.minimum(self.weights[self.index.find(found.astype(np.int64))], 1.0)


def similarity(left: np.ndarray, right: np.ndarray, weights: Weights) -> float:
    """Weighted Jaccard similarity of two texts' shingles."""
    (a, n), (b, m) = np.unique(left, return_counts=True), np.unique(right, return_counts=True)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    total = weights.of(a, n).sum() + weights.of(b, m).sum()
    shared = weights.of(a[i], np.minimum(n[i], m[j])).sum()
    return shared / (total - shared)


def bitmap(found: np.ndarray) -> np.ndarray:
    """``BITMAP_WORDS`` integers with one bit set for each shingle; some share a bit.

    A bit that only one of two texts has set stands for a shingle that only it has.
    """
    place = _mixed(found, 8) % np.uint64(64 * BITMAP_WORDS)
    bits = np.zeros(64 * BITMAP_WORDS, dtype=np.uint8)
    bits[place.astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").view(np.int64)


class Sampler:
    """Signatures by improved consistent weighted sampling.

    Each shingle falls into one place of the signature, and each place keeps the
    shingle that the sampling picks among its own.  Only places without shingles
    take what another place has, in an order of their own.
    """

    def __init__(self) -> None:
        self.places = BANDS * BAND_ROWS
        random = np.random.default_rng(7)
        orders = [random.permutation(self.places) for _ in range(self.places)]
        self.order = np.array([[place, *order[order != place]] for place, order in enumerate(orders)])

    def bands(self, found: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One hash per band of the signature of a weighted set."""
        r = -np.log(_uniform(found, 0) * _uniform(found, 1))
        c = -np.log(_uniform(found, 2) * _uniform(found, 3))
        beta = _uniform(found, 4)
        t = np.floor(np.log(weights) / r + beta)
        rank = np.log(c) - r * (t - beta) - r
        place = (_mixed(found, 5) % np.uint64(self.places)).astype(np.int64)
        least = np.full(self.places, np.inf)
        np.minimum.at(least, place, rank)
        picked = rank == least[place]
        signature = np.zeros(self.places, dtype=np.uint64)
        signature[place[picked]] = _mixed(found[picked].astype(np.uint64) + (t[picked].astype(np.int64).astype(np.uint64) << np.uint64(32)), 6)
        filled = np.isfinite(least)
        signature = signature[self.order[np.arange(self.places), filled[self.order].argmax(axis=1)]]
        bands = np.arange(BANDS, dtype=np.uint64)
        for row in signature.reshape(BANDS, BAND_ROWS).T:
            bands = _mixed(bands ^ row, 7)
        return bands.view(np.int64)


def _shingled(documents: DataFrame) -> DataFrame:
    """``doc_id, shingles``: packed hashes of every text that has words."""
    @F.pandas_udf("binary")
    @frees_memory
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shingles(text).tobytes() for text in batch], dtype=object)

    # A filter on the result would let Spark pack every text twice, in a second Python process.
    texts = documents.select("doc_id", "text").dropna().filter(F.col("text").rlike(r"\S"))
    return texts.select("doc_id", pack("text").alias("shingles"))


def frequent_shingles(texts: list[np.ndarray]) -> np.ndarray:
    """The shingles that two texts and half the share ``FREQUENT`` of ``texts`` have; a text names each once."""
    least = max(2, math.ceil(FREQUENT / 2 * len(texts)))
    found = np.concatenate(texts)
    found.sort()
    # In order, a shingle that many texts have stands again that many places on, less one.
    return np.unique(found[least - 1:][found[least - 1:] == found[:max(0, len(found) - least + 1)]])


def learn_weights(shingled: DataFrame) -> Weights:
    """Weights by how many of the texts ``shingled`` come with a shingle; near copies should be left out.

    A shingle that a share of all texts has is about as frequent in at least one
    block of them.  So blocks name the shingles that half that share of their texts
    have, and only those are counted in all texts.  Their number depends on the
    length of texts, not on how many there are.
    """
    spark = shingled.sparkSession
    total = shingled.count()
    texts = shingled.select("shingles")

    @frees_memory
    def frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block: list[np.ndarray] = []
        size = 0
        for batch in chain(batches, [None]):
            if batch is not None:
                found = [np.unique(np.frombuffer(own, dtype=np.uint32)) for own in batch["shingles"]]
                block += found
                size += sum(map(len, found))
            if block and (batch is None or size >= BLOCK_SHINGLES):
                yield pd.DataFrame({"shingle": frequent_shingles(block).astype(np.int64)})
                block, size = [], 0

    named = texts.mapInPandas(frequent, "shingle long").distinct().toArrow().to_pandas()["shingle"].to_numpy()
    index = spark.sparkContext.broadcast(IntegerIndex(named))

    @frees_memory
    def having(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = [index.value.find(np.unique(np.frombuffer(own, dtype=np.uint32)).astype(np.int64))
                      for own in batch["shingles"]]
            found, counts = np.unique(np.concatenate([*places, [-1]]).astype(np.int64), return_counts=True)
            yield pd.DataFrame({"place": found[1:], "n": counts[1:]})

    counts = (texts.mapInPandas(having, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
              .filter(F.col("n") > FREQUENT * total).toArrow().to_pandas())
    return Weights(named[counts["place"]], counts["n"].to_numpy() / max(total, 1))


def _linked(pairs: DataFrame, shingled: DataFrame, weights) -> DataFrame:
    """The pairs (a, b) that reach the similarity."""
    @F.pandas_udf("boolean")
    @frees_memory
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            yield pd.Series([similarity(np.frombuffer(a, dtype=np.uint32), np.frombuffer(b, dtype=np.uint32), weights.value)
                             >= SIMILARITY for a, b in zip(left, right)], dtype=bool)

    return (pairs.join(shingled.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(shingled.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .filter(similar("of_a", "of_b")).select("a", "b"))


def _own_wording(candidates: DataFrame, weights) -> DataFrame:
    """``doc_id, weight, bits, own``: a text's whole weight, bitmap, and number of shingles no other text has.

    ``bits`` and ``own`` leave out the frequent shingles, so that each one weighs 1 or more.
    """
    @F.pandas_udf("weight double, found array<int>, bits array<long>")
    @frees_memory
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [np.unique(np.frombuffer(own, dtype=np.uint32), return_counts=True) for own in batch]
            rare = [found[weights.value.of(found, 1) == 1] for found, _ in sets]
            yield pd.DataFrame({"weight": [weights.value.of(*own).sum() for own in sets],
                                "found": [found.view(np.int32) for found in rare],
                                "bits": [bitmap(found) for found in rare]})

    # Else Spark looks for empty arrays before it explodes them, and weighs every text twice for that.
    weigh = weigh.asNondeterministic()
    weighed = candidates.select("doc_id", weigh("shingles").alias("of")).select("doc_id", "of.*")
    lonely = (weighed.select("doc_id", F.explode("found").alias("shingle"))
              .groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id"))
              .filter("n = 1").groupBy("doc_id").agg(F.count(F.lit(1)).alias("own")))
    return weighed.select("doc_id", "weight", "bits").join(lonely, "doc_id", "left").select(
        "doc_id", "weight", "bits", F.coalesce("own", F.lit(0)).cast("double").alias("own"))


def _most_similar() -> Column:
    """The highest similarity that texts ``x`` and ``y`` may have, given their own wording and bitmaps."""
    both = F.col("x.weight") + F.col("y.weight")
    unlike = sum(F.bit_count(F.col("x.bits")[i].bitwiseXOR(F.col("y.bits")[i])) for i in range(BITMAP_WORDS))
    shared = F.least(F.col("x.weight") - F.col("x.own"), F.col("y.weight") - F.col("y.own"), (both - unlike) / 2)
    return shared / (both - shared) + 1e-9


def _pairs(rows: DataFrame) -> DataFrame:
    return rows.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _meeting(shingled: DataFrame, weights, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """The texts that share a band with others: one row for each such band, and their shingles.

    They are the tables ``meeting`` and ``candidates`` of ``scratch``.
    """
    @F.pandas_udf("array<long>")
    @frees_memory
    def bands(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sampler = Sampler()
        for batch in batches:
            sets = [np.unique(np.frombuffer(own, dtype=np.uint32), return_counts=True) for own in batch]
            yield pd.Series([sampler.bands(found, weights.value.of(found, counts)) for found, counts in sets], dtype=object)

    signed = shingled.select("doc_id", bands("shingles").alias("bands")).dropDuplicates(["doc_id"])
    placed = scratch.store(signed.select("doc_id", F.explode("bands").alias("band")), "bands")
    shared = placed.groupBy("band").count().filter("count > 1").select("band")
    meeting = scratch.store(placed.join(shared, "band"), "shared-bands")
    scratch.drop("bands")
    # Stored ids have a known size; if it allows, the shingles need no shuffle.
    ids = scratch.store(meeting.select("doc_id").distinct(), "ids")
    candidates = scratch.store(shingled.join(ids, "doc_id", "left_semi"), "candidates")
    worded = scratch.store(meeting.join(_own_wording(candidates, weights), "doc_id"), "meeting")
    scratch.drop("shared-bands", "ids")
    return worded, candidates


def _more_links(meeting: DataFrame, candidates: DataFrame, weights, links: DataFrame | None, turns: int,
                scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """``links`` and those found in ``turns`` rounds, and the components (id, component) they make.

    The round after ``HUB_ROUNDS`` finds all that join groups.
    """
    groups = None if links is None else components(links)
    for turn in range(turns):
        if groups is None:
            grouped = meeting.withColumn("group", F.col("doc_id"))
        else:
            grouped = (meeting.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                       .select(*meeting.columns, F.coalesce("component", "doc_id").alias("group")))
        if turn < HUB_ROUNDS:
            order = F.col("own") / F.col("weight") if turn == 0 else F.xxhash64("doc_id", "band", F.lit(turn))
            others = grouped.groupBy("band").agg(F.min(F.struct(order, *grouped.columns)).alias("hub")).select("band", "hub.*")
        else:
            others = grouped
        apart = (grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                 .filter("low < high").select("band"))
        found = (grouped.join(apart, "band").alias("x").join(others.alias("y"), "band")
                 .filter("x.group < y.group" if turn == HUB_ROUNDS else "x.group <> y.group")
                 .filter(_most_similar() >= SIMILARITY)
                 .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")))
        new = cut_lineage(_linked(_pairs(found), candidates, weights))
        links = new if links is None else links.union(new)
        # The components so far stand for the links that made them.
        groups = components(new if groups is None else new.union(groups))
        del grouped, others, apart, found
        scratch.drop()
    return links, groups


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, class_id, kept`` for every row of ``documents`` (doc_id, text).

    ``class_id`` is the smallest id of the texts that hang together by links of a
    similarity of ``SIMILARITY`` or more; that document is ``kept``.  Null texts
    and texts without a word are in no group.  Rows with a null id are returned
    with a null class and kept.  An empty table gives an empty one.
    """
    spark = documents.sparkSession
    small_batches(spark)
    same = [F.xxhash64("text"), F.xxhash64("text", F.lit(1)), F.length("text")]
    rows = cut_lineage(documents.select("doc_id", *(c.alias(f"_same{i}") for i, c in enumerate(same)),
                                        F.coalesce(F.col("text").rlike(r"\S"), F.lit(False)).alias("_words")))
    key = ["_same0", "_same1", "_same2"]
    texts = rows.filter("_words AND doc_id IS NOT NULL").groupBy(*key).agg(F.min("doc_id").alias("text_id"))
    scratch = Scratch(spark)
    texts = scratch.store(texts, "distinct-texts")
    copies = scratch.store(rows.select("doc_id").join(texts, F.col("doc_id") == F.col("text_id"), "left_anti"), "copies")
    shingled = scratch.store(_shingled(documents).join(copies, "doc_id", "left_anti"), "shingles")

    equal = spark.sparkContext.broadcast(Weights(np.zeros(0, dtype=np.int64), np.zeros(0)))
    meeting, candidates = _meeting(shingled, equal, scratch)
    links, groups = _more_links(meeting, candidates, equal, None, HUB_ROUNDS, scratch)
    scratch.drop("meeting")
    others = cut_lineage(groups.filter("id <> component").select(F.col("id").alias("doc_id")))
    weights = spark.sparkContext.broadcast(learn_weights(shingled.join(others, "doc_id", "left_anti")))

    links = cut_lineage(_linked(_pairs(links), candidates, weights))
    scratch.drop("candidates")
    _, groups = _more_links(*_meeting(shingled, weights, scratch), weights, links, HUB_ROUNDS + 1, scratch)
    scratch.drop("meeting", "candidates", "shingles")
    of_text = (texts.join(groups.withColumnRenamed("id", "text_id"), "text_id", "left")
               .select(*key, F.coalesce("component", "text_id").alias("_class")))
    return (rows.join(of_text, key, "left")
            .withColumn("class_id", F.when(F.col("_words"), F.coalesce("_class", "doc_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "class_id", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)).alias("kept")))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates; the columns stay."""
    kept = near_duplicates(documents).filter("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")
