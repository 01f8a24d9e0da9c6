"""Language identification by compression: prediction by partial matching.

For each language the bytes that follow each context of up to ``ORDER`` bytes are
counted.  A byte that its context has seen costs ``-log2(count / (total + kinds))``
bits, ``kinds`` being the number of different bytes seen there; another byte
costs an escape of ``-log2(kinds / (total + kinds))`` bits and is then coded by
the next shorter context, at last by 8 bits.  The statistics stay as learned, so
the code length of a text is a sum over its bytes, and sums over known byte
groups are worked out once for all languages.  The shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.batches import frees_memory, small_batches
from tidewater.llm.lookup import IntegerIndex
from tidewater.sources.tables import read_table

#: Longest context in bytes.
ORDER = 4
#: Most documents of each language to learn from.
SAMPLE_PER_LANGUAGE = 400
UNDETERMINED = "und"
#: Text that the best model codes in more than this is in none of its languages: its
#: bytes are mostly escaped from all contexts.  Plain bytes take 8 bits.
MOST_BITS_PER_BYTE = 10.0
#: Texts of this many bytes together are coded at once.
SLICE_BYTES = 1_000_000


def _letters(text: str) -> bytes:
    """The bytes that are modelled: lower case, with an empty context before the text."""
    return b"\n" * ORDER + text.lower().encode()


def _groups(letters: np.ndarray, size: int) -> np.ndarray:
    """Every ``size`` bytes up to each byte from ``ORDER`` on, as one integer each."""
    out = np.zeros(len(letters) - ORDER, dtype=np.int64)
    for back in range(size - 1, -1, -1):
        out = (out << 8) | letters[ORDER - back:len(letters) - back]
    return out


class LanguageModels:
    """The frozen statistics of all languages.

    ``counts`` has one row per language, group size and group of bytes: how often
    the last byte of the group followed the others.
    """

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        if not self.languages:
            return
        number = counts["lang"].map({name: i for i, name in enumerate(self.languages)})
        self.groups, self.costs = [], []
        self.contexts, self.escapes = [], []
        for size in range(1, ORDER + 2):
            rows = (counts["size"] == size).to_numpy()
            keys, at = np.unique(counts["bytes"].to_numpy()[rows], return_inverse=True)
            count = np.zeros((len(keys), len(self.languages)))
            np.add.at(count, (at, number.to_numpy()[rows]), counts["n"].to_numpy()[rows])
            contexts, of = np.unique(keys >> 8, return_inverse=True)
            total, kinds = (np.zeros((len(contexts), len(self.languages))) for _ in range(2))
            np.add.at(total, of, count)
            np.add.at(kinds, of, count > 0)
            seen = np.maximum(total + kinds, 1)
            escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / seen), 0.0)
            shorter = (self.costs[-1][self.groups[-1].find(keys & ((1 << 8 * (size - 1)) - 1))]
                       if size > 1 else np.full((1, 1), 8.0))
            cost = np.where(count > 0, -np.log2(np.maximum(count, 1) / seen[of]), escape[of] + shorter)
            self.groups.append(IntegerIndex(keys))
            self.costs.append(cost.astype(np.float32))
            self.contexts.append(IntegerIndex(contexts))
            self.escapes.append(escape.astype(np.float32))

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each language needs for each text."""
        coded = [_letters(text) for text in texts]
        letters = np.frombuffer(b"".join(coded), dtype=np.uint8).astype(np.int64)
        sizes = np.array([len(code) for code in coded])
        ends = np.cumsum(sizes)
        bits = np.zeros((len(letters) - ORDER, len(self.languages)), dtype=np.float32)
        left = np.arange(len(bits))
        for size in range(ORDER + 1, 0, -1):
            keys = _groups(letters, size)[left]
            place = self.groups[size - 1].find(keys)
            known = place >= 0
            bits[left[known]] += self.costs[size - 1][place[known]]
            left, keys = left[~known], keys[~known]
            context = self.contexts[size - 1].find(keys >> 8)
            bits[left[context >= 0]] += self.escapes[size - 1][context[context >= 0]]
        bits[left] += 8.0
        # The bytes put before a text are not part of it; ``bits`` starts after the first ones.
        firsts = ends - sizes
        sums = np.add.reduceat(np.append(bits, np.zeros((1, bits.shape[1]), np.float32), axis=0),
                               np.column_stack([firsts, ends - ORDER]).ravel(), axis=0, dtype=np.float64)[::2]
        return np.where((sizes > ORDER)[:, None], sums, 0.0)

    def identify(self, texts: pd.Series) -> pd.DataFrame:
        """``lang_pred, score, bits_per_byte`` of each text."""
        out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "bits_per_byte": np.nan}, index=range(len(texts)))
        if not self.languages:
            return out
        some: list[int] = []
        size = 0
        texts = texts.tolist()
        for i, text in enumerate(texts):
            if text and any(map(str.isalpha, text)):
                some.append(i)
                size += len(text)
            if some and (size >= SLICE_BYTES or i == len(texts) - 1):
                own = [texts[j] for j in some]
                bits = self.code_lengths(own)
                best = bits.argmin(axis=1)
                least = bits.min(axis=1)
                out.loc[some, "lang_pred"] = np.array(self.languages, dtype=object)[best]
                out.loc[some, "score"] = 1.0 / np.exp2(np.maximum(least[:, None] - bits, -1000.0)).sum(axis=1)
                out.loc[some, "bits_per_byte"] = least / [len(text.lower().encode()) for text in own]
                some, size = [], 0
        return out


def _count_groups(key: tuple, texts: pd.DataFrame) -> pd.DataFrame:
    found = []
    for text in texts["text"]:
        letters = np.frombuffer(_letters(text), dtype=np.uint8).astype(np.int64)
        found += [(size, *np.unique(_groups(letters, size), return_counts=True)) for size in range(1, ORDER + 2)]
    rows = pd.concat([pd.DataFrame({"size": size, "bytes": keys, "n": n}) for size, keys, n in found])
    rows = rows.groupby(["size", "bytes"], as_index=False)["n"].sum()
    return rows.assign(lang=key[0])[["lang", "size", "bytes", "n"]]


def learn_languages(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModels:
    """Models of every value of ``lang``, from a fixed choice of documents of each.

    Rows without a text or language are left out.  ``per_language`` bounds what is
    learned from, and so the size of the models.  Without any labelled text there are no
    languages, and every text is undetermined.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (documents.select("doc_id", "lang").filter("lang IS NOT NULL")
              .withColumn("_place", F.row_number().over(order))
              .filter(F.col("_place") <= per_language).select("doc_id", "lang"))
    counts = (documents.select("doc_id", "lang", "text").filter("text <> ''")
              .join(chosen, ["doc_id", "lang"], "left_semi")
              .groupBy("lang").applyInPandas(_count_groups, "lang string, size int, bytes long, n long"))
    return LanguageModels(counts.toArrow().to_pandas())


def identified(text: Column | str, models: LanguageModels, spark: SparkSession) -> Column:
    """``struct<lang_pred, score, bits_per_byte>`` of a text column.

    ``lang_pred`` is ``und``, with score 0, for null texts and texts without a letter.
    """
    small_batches(spark)
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf("lang_pred string, score double, bits_per_byte double")
    @frees_memory
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield shared.value.identify(texts)

    return identify(text)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from learning, to test on."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def identify_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    models = learn_languages(documents.filter(~held_out("doc_id")))
    return (documents.select("doc_id", held_out("doc_id").alias("held_out"),
                             identified("text", models, spark).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def keep_identified(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """The documents in one of the languages.

    A text without a letter, and one that no model can foretell, is in none.
    """
    found = documents.withColumn("_found", identified("text", models, documents.sparkSession))
    known = (F.col("_found.lang_pred") != UNDETERMINED) & (F.col("_found.bits_per_byte") <= MOST_BITS_PER_BYTE)
    return found.filter(known).select(*documents.columns)
