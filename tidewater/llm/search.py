"""Exact top-k search by BM25 in an inverted index with block maxima.

Documents are indexed in shards.  In a shard similar documents stand together,
and for each common word and block of documents a search knows the best score that
the word gives there.  Few documents have the other words, whose scores are added up
from their postings.  Both together bound the documents of a block, and a query passes
over all blocks that cannot beat its k-th best document so far (block-max WAND).

Many queries are answered at once, so that the maxima, and the common words in the
blocks that are left, are added up by matrix products of single precision.  They only
choose documents: those that may be among the best get their sum in double precision.
Scores use statistics of all documents, so the best of all shards are the best of all.

Queries are answered in blocks of bounded size, each against the whole index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.batches import small_batches
from tidewater.llm.lookup import IntegerIndex
from tidewater.llm.words import SIGNS, word_hashes
from tidewater.session import cut_lineage, new_run_dir
from tidewater.sources.tables import read_table

K1, B = 1.2, 0.75
#: Documents or words after which a task begins a new shard.
SHARD_DOCUMENTS, SHARD_WORDS = 4096, 4_000_000
BLOCK_DOCUMENTS = 16
#: Queries that are answered together.
QUERY_BLOCK = 4096
#: Queries whose sums a task holds at once, and words of a shard that it sums by matrix products.
QUERIES_AT_ONCE, COMMON_WORDS = 256, 1024


def words(text: str | None) -> np.ndarray:
    """Hashes of the words of a text: letters and digits in a row, in lower case."""
    return (word_hashes(text or "", SIGNS) >> np.uint64(1)).astype(np.int64)


def _shard(ids: list[int], texts: list[np.ndarray]) -> dict[str, bytes]:
    """One shard: its documents, and per word those that have it with their counts."""
    counted = [np.unique(text, return_counts=True) for text in texts]
    common = [int(terms[n.argmax()]) if len(terms) else 0 for terms, n in counted]
    order = sorted(range(len(ids)), key=lambda i: (common[i], len(texts[i]), ids[i]))
    term = np.concatenate([counted[i][0] for i in order])
    count = np.concatenate([counted[i][1] for i in order]).astype(np.int32)
    document = np.repeat(np.arange(len(order), dtype=np.int32), [len(counted[i][0]) for i in order])
    by_term = np.argsort(term, kind="stable")
    terms, starts = np.unique(term[by_term], return_index=True)
    arrays = {"ids": np.array(ids, dtype=np.int64)[order],
              "lengths": np.array([len(texts[i]) for i in order], dtype=np.int32),
              "terms": terms, "starts": np.append(starts, len(term)).astype(np.int32),
              "documents": document[by_term], "counts": count[by_term]}
    return {name: values.tobytes() for name, values in arrays.items()}


_TYPES = {"ids": np.int64, "lengths": np.int32, "terms": np.int64, "starts": np.int32,
          "documents": np.int32, "counts": np.int32}


def build_index(documents: DataFrame) -> DataFrame:
    """The shards of ``documents`` (doc_id, text), stored in the shared folder, one row each."""
    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id)
                texts.append(words(text))
                size += len(texts[-1])
                if len(ids) >= SHARD_DOCUMENTS or size >= SHARD_WORDS:
                    yield pd.DataFrame([_shard(ids, texts)])
                    ids, texts, size = [], [], 0
        if ids:
            yield pd.DataFrame([_shard(ids, texts)])

    small_batches(documents.sparkSession)
    path = new_run_dir(documents.sparkSession, "search-index")
    schema = ", ".join(f"{name} binary" for name in _TYPES)
    documents.select("doc_id", "text").filter("doc_id IS NOT NULL").mapInPandas(shards, schema).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


class _Best:
    """The best documents of each query so far."""

    def __init__(self, queries: int, k: int, least: np.ndarray | None = None):
        self.k = k
        #: Scores that the k-th best documents are known to reach.
        self.least = np.zeros(queries) if least is None else least
        self.ids: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * queries
        self.scores: list[np.ndarray] = [np.zeros(0)] * queries

    def threshold(self, query: int) -> float:
        own = self.scores[query][-1] if len(self.scores[query]) == self.k else 0.0
        return max(own, self.least[query])

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = (scores >= self.threshold(query)) & (scores > 0)
        ids, scores = np.append(self.ids[query], ids[good]), np.append(self.scores[query], scores[good])
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids[query], self.scores[query] = ids[order], scores[order]


class QueryBlock:
    """Queries as the places of their words in ``terms``, whose weights are known."""

    def __init__(self, ids: list[int], queries: list[np.ndarray]):
        self.ids = ids
        self.terms = np.unique(np.concatenate(queries)) if queries else np.zeros(0, dtype=np.int64)
        self.index = IntegerIndex(self.terms)
        self.queries = [self.index.find(query) for query in queries]
        #: How many queries have each word.
        self.asked = np.bincount(np.concatenate([np.zeros(0, dtype=np.int64), *self.queries]), minlength=len(self.terms))
        self.idf = np.zeros(len(self.terms))
        self.mean_length = 1.0

    def search(self, shard: dict[str, np.ndarray], best: _Best) -> None:
        """Add the best documents of a shard to ``best``."""
        term = np.repeat(self.index.find(shard["terms"]), np.diff(shard["starts"]))
        known = term >= 0
        if not known.any():
            return
        term, document, count = term[known], shard["documents"][known], shard["counts"][known]
        length = K1 * (1 - B + B * shard["lengths"][document] / self.mean_length)
        score = self.idf[term] * count * (K1 + 1) / (count + length)
        having = np.bincount(term, minlength=len(self.terms))
        starts = np.cumsum(having) - having
        blocks = -(-len(shard["ids"]) // BLOCK_DOCUMENTS)
        places = blocks * BLOCK_DOCUMENTS

        # Words that many queries ask for and many documents have get a row in a table of scores.
        common = np.argsort(-having * self.asked, kind="stable")[:COMMON_WORDS]
        row = np.full(len(self.terms), -1)
        row[common] = np.arange(len(common))
        tabled = row[term] >= 0
        table = np.zeros((blocks, len(common), BLOCK_DOCUMENTS), dtype=np.float32)
        table[document[tabled] // BLOCK_DOCUMENTS, row[term[tabled]], document[tabled] % BLOCK_DOCUMENTS] = score[tabled]
        most = np.ascontiguousarray(table.max(axis=2).T)
        # Sums of single precision are off by less than this share.
        slack = (len(common) + 8) * float(np.finfo(np.float32).eps)

        by_document = np.argsort(document, kind="stable")
        words_in_order, scores_in_order = term[by_document].astype(np.int32), score[by_document]
        words_of = np.bincount(document, minlength=places)
        first_of = np.cumsum(words_of) - words_of
        asked = np.zeros(len(self.terms), dtype=bool)
        for begin in range(0, len(self.queries), QUERIES_AT_ONCE):
            queries = self.queries[begin:begin + QUERIES_AT_ONCE]
            number = np.repeat(np.arange(len(queries)), [len(query) for query in queries])
            wanted = np.concatenate(queries)
            in_table = row[wanted] >= 0
            has = np.zeros((len(queries), len(common)), dtype=np.float32)
            has[number[in_table], row[wanted[in_table]]] = 1
            number, wanted = number[~in_table], wanted[~in_table]
            posting = _ranges(starts[wanted], having[wanted])
            total = np.bincount(np.repeat(number * places, having[wanted]) + document[posting], weights=score[posting],
                                minlength=len(queries) * places).astype(np.float32).reshape(len(queries), blocks, BLOCK_DOCUMENTS)

            least = np.array([best.threshold(begin + i) for i in range(len(queries))]) * (1 - slack)
            left = (total.max(axis=2) + has @ most) * (1 + slack) >= least[:, None]
            # Only the documents of these blocks get a whole sum.
            for block in np.flatnonzero(left.any(axis=0)):
                some = np.flatnonzero(left[:, block])
                total[some, block] += has[some] @ table[block]
            total = np.where(left[:, :, None], total, 0).reshape(len(queries), places)
            if places > best.k:
                kth = np.partition(total, places - best.k, axis=1)[:, places - best.k]
                least = np.maximum(least, kth * (1 - 2 * slack))
            good = (total >= least[:, None]) & (total > 0)
            for i in np.flatnonzero(good.any(axis=1)):
                found = np.flatnonzero(good[i])
                posting = _ranges(first_of[found], words_of[found])
                asked[queries[i]] = True
                hit = asked[words_in_order[posting]]
                asked[queries[i]] = False
                exact = np.bincount(np.repeat(np.arange(len(found)), words_of[found])[hit],
                                    weights=scores_in_order[posting[hit]], minlength=len(found))
                best.add(begin + i, shard["ids"][found], exact)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges of ``lengths`` that begin at ``starts``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def _arrays(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for row in batch.to_dict("records"):
            yield {name: np.frombuffer(row[name], dtype=_TYPES[name]) for name in row}


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, doc_id, score`` of the ``k`` best documents of each query.

    ``queries`` has ``query_id, text``; a word counts once in a query.  Equal
    scores rank by ``doc_id``.  Documents without a word of the query are no
    results, so null and empty queries have none.
    """
    spark = index.sparkSession

    @F.pandas_udf("array<long>")
    def distinct_words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.unique(words(text)) for text in texts], dtype=object)

    asked = cut_lineage(queries.filter("query_id IS NOT NULL").groupBy("query_id").agg(F.min("text").alias("text"))
                        .select("query_id", distinct_words("text").alias("words")).filter(F.size("words") > 0))

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in _arrays(batches):
            yield pd.DataFrame({"documents": [len(shard["lengths"])], "words": [int(shard["lengths"].sum())]})

    total = index.select("lengths").mapInPandas(sizes, "documents long, words long").agg(
        F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"), F.coalesce(F.sum("words"), F.lit(0)).alias("words")).first()
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    answers = []
    for number in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == number).toArrow().to_pandas()
        block = QueryBlock(rows["query_id"].tolist(), rows["words"].tolist())
        block.mean_length = max(total["words"], 1) / max(total["documents"], 1)
        answers.append(_answer(spark, index, block, total["documents"], k))
    out = answers[0]
    for more in answers[1:]:
        out = out.union(more)
    return out


def _answer(spark: SparkSession, index: DataFrame, block: QueryBlock, documents: int, k: int) -> DataFrame:
    terms = spark.sparkContext.broadcast(block.index)

    def having(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(len(terms.value.keys), dtype=np.int64)
        for shard in _arrays(batches):
            place = terms.value.find(shard["terms"])
            n[place[place >= 0]] += np.diff(shard["starts"])[place >= 0]
        found = np.flatnonzero(n)
        yield pd.DataFrame({"place": found, "n": n[found]})

    counts = (index.select("terms", "starts").mapInPandas(having, "place long, n long")
              .groupBy("place").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    having_term = np.zeros(len(block.terms))
    having_term[counts["place"]] = counts["n"]
    block.idf = np.log(1 + (documents - having_term + 0.5) / (having_term + 0.5))
    shared = spark.sparkContext.broadcast(block)

    def kth_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in _arrays(batches):
            best = _Best(len(shared.value.ids), k)
            shared.value.search(shard, best)
            yield pd.DataFrame({"least": [[best.threshold(query) for query in range(len(best.ids))]]})

    # The k-th best score in one shard is a bound that the other shards start from.  It is
    # lowered a little, as sums of the same scores may be rounded differently.
    first = index.limit(1).mapInPandas(kth_scores, "least array<double>").first()
    least = np.array(first["least"]) * (1 - 1e-9) if first else None

    def best_of_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = _Best(len(shared.value.ids), k, least)
        for shard in _arrays(batches):
            shared.value.search(shard, best)
        yield pd.DataFrame({"query_id": np.repeat(np.array(shared.value.ids, dtype=np.int64), [len(own) for own in best.ids]),
                            "doc_id": np.concatenate([np.zeros(0, dtype=np.int64), *best.ids]),
                            "score": np.concatenate([np.zeros(0), *best.scores])})

    found = index.mapInPandas(best_of_shards, "query_id long, doc_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score")


def search_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each document whose id ends in 00."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    queries = documents.filter("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id")
    return search(build_index(documents), queries)
