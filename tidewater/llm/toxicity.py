"""Toxicity scores that see through disguised spelling.

Words such as ``1d10t``, ``i d i o t`` or ``idiooot`` went through a noisy
channel: letters were replaced by signs that look like them, spaced out or
repeated.  Each written character stands for some letters, or for none, at a
cost; the Viterbi search finds the cheapest reading under a character model of
all documents.  The restored words are then scored by what labelled documents
say about them and their beginnings, so that new endings of a known stem count.
"""

from __future__ import annotations

import math
import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.batches import frees_memory, small_batches
from tidewater.session import cut_lineage
from tidewater.sources.tables import read_table

#: Most labelled documents to learn from.
LABELLED_SAMPLE = 20_000
#: A word's beginnings of these lengths are scored like words.
STEM_LENGTHS = (4, 5, 6, 7)
#: Share of all words and beginnings that are thought toxic before any text is seen,
#: and share of the texts with a toxic word that are labelled toxic.
TOXIC_WORDS, TOXIC_TEXTS = 1e-4, 0.98
#: Letters that signs and digits may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "tl", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i",
}
#: Bits for reading a sign as a letter, for leaving out a sign with or without such a
#: letter, and for reading a repeated letter as one.
LOOKALIKE_BITS, LOST_LETTER_BITS, DROPPED_BITS, REPEAT_BITS = 1.0, 14.0, 4.0, 0.5
#: Bits that reading a known toxic word among spaced letters may cost more than the best
#: reading, and letters beside it that are read with it.
KNOWN_WORD_BITS, LETTERS_BESIDE = 5.0, 12
#: Words that a task remembers; beyond that it starts anew.
MOST_WORDS = 300_000

_LETTERS = 28  # border of a word, a-z, any other letter
#: Three or more single letters or signs with gaps between them.
_SPACED = re.compile(r"(?<![^\W_])(?<![^\W_]['’])(?:[^\W_]|[@$!|+(€£¡])(?:[\s.*_-]{1,3}(?:[^\W_]|[@$!|+(€£¡])(?![^\W_])){2,}")
_GAPS = re.compile(r"([\s.*_-]+)")
_LEADING_SIGNS = re.compile(r"[^\w@$!|+€£¡]+")
#: Signs that end a word when it goes on without a gap.
_JOINTS = re.compile(r"[^\w@$!|+(€£¡'’]+")
#: A character written so often in a row says no more than this many do.
MOST_REPEATS = 8
_LONG_RUN = re.compile(rf"(\S)\1{{{MOST_REPEATS},}}")
_REPEATED = re.compile(r"(.)\1\1")
_DOUBLED = re.compile(r"(.)\1")


def _letter_classes() -> np.ndarray:
    """Letter number of each character: accents are left out, 0 is all but letters."""
    out = np.zeros(0x250, dtype=np.int64)
    for code in range(len(out)):
        if (char := chr(code)).isalpha():
            base = unicodedata.normalize("NFD", char.lower())[0]
            out[code] = ord(base) - 96 if "a" <= base <= "z" else _LETTERS - 1
    return out


_CLASSES = _letter_classes()


def letter_numbers(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    return np.where(codes < len(_CLASSES), _CLASSES[np.minimum(codes, len(_CLASSES) - 1)], _LETTERS - 1)


def count_letters(documents: DataFrame) -> np.ndarray:
    """How often each three letters follow each other in all texts.

    Every task sends one row per triple at most, of which there are ``28 ** 3``.
    """
    def triples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(_LETTERS ** 3, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                n = np.append(letter_numbers(text), [0, 0])
                counts += np.bincount((n[:-2] * _LETTERS + n[1:-1]) * _LETTERS + n[2:], minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"triple": found, "n": counts[found]})

    rows = (documents.select("text").filter("text <> ''").mapInPandas(triples, "triple long, n long")
            .groupBy("triple").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    counts = np.zeros(_LETTERS ** 3)
    counts[rows["triple"]] = rows["n"]
    return counts.reshape(_LETTERS, _LETTERS, _LETTERS)


class Speller:
    """Restores disguised words under the letter triples ``counts``."""

    def __init__(self, counts: np.ndarray):
        pairs = counts.sum(axis=0)
        after_one = (pairs + 0.1) / (pairs + 0.1).sum(axis=1, keepdims=True)
        chance = (counts + 4 * after_one[None]) / (counts.sum(axis=2, keepdims=True) + 4)
        self.bits = (-np.log2(chance)).tolist()

    def decode(self, word: str, borders: bool = False) -> str:
        """The likeliest letters behind ``word``; with ``borders``, it may be several words, parted by blanks."""
        return self.read(word, borders)[1]

    def read(self, word: str, borders: bool = False) -> tuple[float, str]:
        """The bits that :meth:`decode` spends on ``word``, and what it reads."""
        # For each last two letters read so far: the bits spent and the letters.
        paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        before = ""
        for char in word:
            readings = [(c, LOOKALIKE_BITS) for c in LOOKALIKES.get(char, "")]
            if char.isalpha():
                readings.append((char, 0.0))
            if char == before:
                skipped = REPEAT_BITS
            elif char.isalpha():
                skipped = None
            else:
                skipped = LOST_LETTER_BITS if readings else DROPPED_BITS
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (spent, read) in paths.items():
                steps = [((b, n := int(letter_numbers(c)[0])), spent + cost + self.bits[a][b][n], read + c)
                         for c, cost in readings]
                if skipped is not None:
                    steps.append(((a, b), spent + skipped, read))
                for state, bits, letters in steps:
                    if state not in after or bits < after[state][0]:
                        after[state] = bits, letters
            if borders:
                bits, letters = min((spent + self.bits[a][b][0], read) for (a, b), (spent, read) in after.items())
                if (0, 0) not in after or bits < after[0, 0][0]:
                    after[0, 0] = bits, letters + " "
            paths, before = after, char
        return min((spent + self.bits[a][b][0] * bool(a or b), read) for (a, b), (spent, read) in paths.items())

    def restored(self, word: str) -> str:
        """``word`` without the signs around it; decoded if it mixes letters and signs or repeats them."""
        whole = _bare(word)
        if whole.isalpha() and not _REPEATED.search(whole):
            return whole
        return self.decode(whole) if any(map(str.isalpha, whole)) else ""


def _features(word: str) -> set[str]:
    """A word with its end marked, and its beginnings."""
    return {word + "$", *(word[:n] for n in STEM_LENGTHS if n <= len(word))} if word else set()


def _passage_key(text: str) -> int:
    """The least hash of any five words in a row: most near copies share it, other texts don't."""
    words = text.split()
    return min(zlib.crc32(" ".join(words[i:i + 5]).encode()) for i in range(max(1, len(words) - 4)))


def _spaced_words(text: str) -> list[str]:
    """Runs of spaced letters without their gaps, and their parts between gaps wider than the narrowest."""
    runs = []
    for found in _SPACED.findall(text):
        letters, gaps = _GAPS.split(found)[::2], _GAPS.split(found)[1::2]
        narrow = min(map(len, gaps))
        parts = "".join(letter + " " * (len(gap) > narrow) for letter, gap in zip(letters, [*gaps, ""])).split()
        runs += dict.fromkeys(["".join(letters), *parts])
    return [run for run in runs if len(run) > 2 and any(map(str.isalpha, run))]


def _stretched(feature: str) -> str:
    """A pattern of the word or beginning ``feature`` with any of its letters written more often."""
    return "".join(re.escape(run[0][0]) + f"{{{len(run[0])},}}" for run in re.finditer(r"([^$])\1*", feature)) + "$" * feature.endswith("$")


def _bare(word: str) -> str:
    """``word`` without signs around it.

    Signs that may be letters stay at its ends, but not doubled ones at its end.
    """
    leading = _LEADING_SIGNS.match(word)
    start, end = leading.end() if leading else 0, len(word)
    while end > start and (word[end - 1] in "@$" and (word[end - 2:end - 1] in ("@", "$") or word[end:end + 1] in ("@", "$"))
                           or word[end - 1] not in "@$_" and not word[end - 1].isalnum()):
        end -= 1
    return word[start:end]


class ToxicityModel:
    """Scores texts by ``chances``: how surely a word or beginning makes a text toxic.

    ``alone`` has lower chances for words that are the only toxic one of a text,
    since clean texts contain some of them by accident; under "" is that of all
    other words.
    """

    def __init__(self, speller: Speller, chances: dict[str, float], alone: dict[str, float] | None = None):
        self.speller, self.chances, self.alone = speller, chances, alone or {}
        self.harmless: set[str] = set()
        self.stretched = [(re.compile(_stretched(feature)), chance, feature.rstrip("$")) for feature, chance in self.chances.items()]
        self.longest = max(map(len, self.chances), default=0)
        self.any_stretched = re.compile("|".join(pattern.pattern for pattern, *_ in self.stretched) or r"(?!)")

    def _chance(self, word: str) -> float:
        return max((self.chances.get(f, 0.0) for f in _features(word)), default=0.0)

    def _unstretched(self, word: str) -> tuple[float, str]:
        """The toxic word or beginning that ``word`` is with some letters written too often, after its chance."""
        if not _DOUBLED.search(word) or not self.any_stretched.match(word):
            return 0.0, word
        return max((chance, known) for pattern, chance, known in self.stretched if pattern.match(word))

    def _spaced(self, run: str) -> dict[str, float]:
        """Toxic words in letters that were spaced out, with their chances.

        Where words end is part of the reading.  A known word counts too if
        reading it costs little more than the best reading of the letters around it.
        """
        run = _bare(run)
        found = {word: chance for word in self.speller.decode(run, borders=True).split() if (chance := self._chance(word))}
        letters = run if run.isalpha() else self.speller.decode(run)
        for start in range(len(letters)):
            for end in range(min(start + self.longest, len(letters)), start + 2, -1):
                word = letters[start:end]
                whole = word + "$" in self.chances
                if not whole and word not in self.chances or any(word in other for other in found):
                    continue
                before, after = letters[max(0, start - LETTERS_BESIDE):start], letters[end:end + LETTERS_BESIDE]
                parts = (before, word, after) if whole else (before, word + after)
                if (sum(self.speller.read(part, borders=True)[0] for part in parts)
                        <= self.speller.read(before + word + after, borders=True)[0] + KNOWN_WORD_BITS):
                    found[word] = self._chance(word)
        return found

    def _read(self, written: str) -> tuple[float, str]:
        """The chance of a written word, and the word as restored."""
        word = self.speller.restored(written)
        chance = self._chance(word)
        return (chance, word) if chance else self._unstretched(_bare(written))

    def toxic_words(self, text: str | None) -> dict[str, float]:
        """The restored words of ``text`` that may make it toxic, with their chances.

        A word is looked up whole, and then by its parts between signs.
        """
        lowered = _LONG_RUN.sub(lambda run: run[1] * MOST_REPEATS, (text or "").lower())
        words = {}
        for written in set(lowered.split()).difference(self.harmless):
            chance, word = self._read(written)
            if not chance and len(parts := _JOINTS.split(written)) > 1:
                chance, word = max((self._read(part) for part in parts if len(part) > 2), default=(0.0, ""))
            if chance:
                words[word] = chance
            else:
                self.harmless.add(written)
        for written in _spaced_words(lowered):
            words |= self._spaced(written)
        if len(self.harmless) > MOST_WORDS:
            self.harmless = set()
        return words

    def score(self, text: str | None) -> float:
        """Chance that ``text`` is toxic, which is that one of its words makes it so."""
        words = self.toxic_words(text)
        if len(words) == 1:
            (word, chance), = words.items()
            return min(chance, self.alone.get(word, self.alone.get("", 1.0)))
        return 1.0 - math.prod(1.0 - chance for chance in words.values())


def learn_toxicity(documents: DataFrame, labels: DataFrame, letters: DataFrame | None = None,
                   most: int = LABELLED_SAMPLE) -> ToxicityModel:
    """A model of the labelled texts in ``documents``; the letters are counted in all of ``letters``.

    ``labels`` has ``doc_id, toxic``; null labels are left out, and copies of a
    text count once.  ``most`` bounds the texts learned from.
    Without labelled texts every score is 0.
    """
    small_batches(documents.sparkSession)
    speller = Speller(count_letters(documents if letters is None else letters))
    shared = documents.sparkSession.sparkContext.broadcast(speller)
    chosen = (labels.filter("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .join(documents.select("doc_id"), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    passage_key = F.pandas_udf(lambda texts: texts.map(_passage_key).astype("int64"), "long")
    sample = cut_lineage(
        documents.select("doc_id", "text").filter("text <> ''").join(chosen, "doc_id")
        .groupBy(passage_key("text").alias("passage"))
        .agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restored = shared.value.restored
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found = {f for word in set(text.lower().split()) for f in _features(restored(word))}
                yield pd.DataFrame({"feature": ["", *found], "toxic": int(toxic > 0)})

    counted = (sample.mapInPandas(features, "feature string, toxic int")
               .groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")))
    rows = counted.filter("feature = '' OR (toxic > 2 AND toxic > 0.7 * n)").toArrow().to_pandas().set_index("feature")
    if "" not in rows.index:
        return ToxicityModel(speller, {})
    texts = rows.loc[""]
    share = min(max(texts["toxic"] / texts["n"], 0.001), 0.5)
    harmless = rows["n"] - rows["toxic"]
    odds = (math.log(TOXIC_WORDS) + rows["toxic"] * math.log(TOXIC_TEXTS / share)
            + harmless * math.log((1 - TOXIC_TEXTS) / (1 - share)))
    chances = TOXIC_TEXTS / (1 + np.exp(-odds.clip(-50, 50)))
    chances = chances[(chances > 0.01) & (chances.index != "")]

    # A beginning tells nothing of its own if most texts with it have one and the same word.
    most_of_word: dict[str, int] = {}
    for word in chances.index[chances.index.str.endswith("$")]:
        for n in STEM_LENGTHS:
            most_of_word[word[:n]] = max(most_of_word.get(word[:n], 0), rows["n"][word])
    own = [f.endswith("$") or rows["n"][f] >= 1.5 * most_of_word.get(f, 0) for f in chances.index]
    model = ToxicityModel(speller, chances[own].to_dict())
    model.alone = _chances_alone(sample, model)
    return model


def _chances_alone(sample: DataFrame, model: ToxicityModel) -> dict[str, float]:
    """Share of toxic texts among those whose only toxic word is a given one, and over all ("")."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def only_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch["text"].map(lambda text: [*shared.value.toxic_words(text)])
            alone = found.map(len) == 1
            yield pd.DataFrame({"word": found[alone].str[0].astype(object), "toxic": (batch["toxic"][alone] > 0).astype("int32")})

    rows = (sample.mapInPandas(only_words, "word string, toxic int").groupBy("word")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).toArrow().to_pandas().set_index("word"))
    usual = (rows["toxic"].sum() + 1) / (rows["n"].sum() + 2)
    return ((rows["toxic"] + usual) / (rows["n"] + 1)).to_dict() | {"": usual}


def toxicity(text: Column | str, model: ToxicityModel, spark: SparkSession) -> Column:
    """Score of a text column from 0 to 1; null and empty texts score 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    @frees_memory
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(text) for text in texts], dtype="float64")

    return scores(text)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from learning, to test on."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def score_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = learn_toxicity(documents.filter(~held_out("doc_id")), labels, letters=documents)
    return (documents.select("doc_id", held_out("doc_id").alias("held_out"), toxicity("text", model, spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def keep_harmless(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below a half."""
    return documents.filter(toxicity("text", model, documents.sparkSession) < 0.5)
