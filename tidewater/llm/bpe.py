"""Byte-pair encoding that guesses first and merges only where the guess fails.

For every new word the longest known tokens are taken from the left.  A token
sequence is what merging gives exactly if every adjacent pair is, so all pairs
of all new words are tested together in array operations.  Words with a pair
that fails are merged step by step.  Words repeat, so a task keeps what it has
encoded.

The vocabulary is a byte-level BPE file of the ``tokenizers`` library.
"""

from __future__ import annotations

import functools
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.batches import frees_memory, small_batches
from tidewater.sources.tables import read_table

#: Texts of this many characters together are cut into words and encoded at once.
SLICE_CHARS = 2_000_000
#: Words that a task remembers; beyond that it starts anew.
MOST_WORDS = 300_000
#: The rank of pairs that never merge.
NEVER = np.iinfo(np.int64).max
#: Longer words are not remembered.
LONGEST_KEPT = 64


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes for
    themselves, the others in order from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@functools.cache
def word_pattern(last: int = sys.maxunicode) -> re.Pattern:
    """How byte-level tokenizers cut text into words before merging, for characters up to ``last``.

    The classes are written out, because ``re`` counts some numbers as letters
    and some control characters as white space.
    """
    kinds = groupby(range(last + 1), lambda c: unicodedata.category(chr(c))[0])
    classes = {"L": "", "N": ""}
    for kind, run in kinds:
        if kind in classes:
            run = [*run]
            classes[kind] += f"{re.escape(chr(run[0]))}-{re.escape(chr(run[-1]))}"
    letter, number = classes["L"], classes["N"]
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
                      f"|[{space}]+(?![^{space}])|[{space}]+")


def split_words(text: str) -> list[str]:
    """The words of ``text``; small character classes make Latin text several times faster."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return word_pattern().findall(text)
    return word_pattern(0xFF).findall(text)


class BytePairEncoder:
    """Encodes and decodes texts with the vocabulary in the file at ``path``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        vocabulary = stored["model"]["vocab"]
        self.ids = {as_bytes(token): i for token, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        in_bytes = {i: token for token, i in self.ids.items()}
        in_bytes |= {i: text.encode() for text, i in self.special.items()}
        size = max(in_bytes) + 1
        self.lengths = np.array([len(in_bytes.get(i, b"")) for i in range(size)])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(in_bytes.get(i, b"") for i in range(size)), dtype=np.uint8)
        self.split_special = (re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
                              if self.special else None)

        # Merges by rank; a token's rank is that of the first merge that makes it, -1 for bytes.
        self.rank, self.left, self.right = (np.full(size, -1, dtype=np.int64) for _ in range(3))
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(stored["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            a, b, made = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.merges[a, b] = rank, made
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = rank, a, b
        keys = np.array([a * size + b for a, b in self.merges], dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([rank for rank, _ in self.merges.values()], dtype=np.int64)[order]
        self.made = np.array([made for _, made in self.merges.values()], dtype=np.int64)
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int64)
        #: Words met so far, with their ids as the bytes of an int32 array.
        self.known: dict[str, bytes] = {}

        # A tree of the tokens' beginnings: the first 256 nodes are the bytes, and a
        # node and a byte lead to the next node.  ``node_ids`` has -1 where no token ends.
        nodes = {bytes([b]): b for b in range(256)}
        steps = {}
        for token in self.ids:
            for n in range(2, len(token) + 1):
                if token[:n] not in nodes:
                    nodes[token[:n]] = len(nodes)
                    steps[nodes[token[:n - 1]] * 256 + token[n - 1]] = nodes[token[:n]]
        self.step_keys = np.array(sorted(steps), dtype=np.int64)
        self.step_nodes = np.array([steps[key] for key in self.step_keys.tolist()], dtype=np.int64)
        self.node_ids = np.array([self.ids.get(node, -1) for node in nodes], dtype=np.int64)

    def longest_tokens(self, letters: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest known tokens from the left of each word, and where they start.

        ``letters`` holds the bytes of all words, ``ends`` the end of its word for each byte.
        """
        best, after = self.byte_ids[letters], np.arange(1, len(letters) + 1)
        at, node, length = np.arange(len(letters)), letters.astype(np.int64), 1
        while len(at):
            inside = at + length < ends[at]
            at, node = at[inside], node[inside]
            keys = node * 256 + letters[at + length]
            place = np.minimum(np.searchsorted(self.step_keys, keys), len(self.step_keys) - 1)
            found = self.step_keys[place] == keys
            at, node, length = at[found], self.step_nodes[place[found]], length + 1
            token = self.node_ids[node]
            whole = token >= 0
            best[at[whole]], after[at[whole]] = token[whole], at[whole] + length
        taken = np.zeros(len(letters), dtype=bool)
        at = np.flatnonzero(np.append(True, ends[1:] != ends[:-1])) if len(letters) else at
        while len(at):
            taken[at] = True
            end, at = ends[at], after[at]
            at = at[at < end]
        return best[taken], np.flatnonzero(taken)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of tokens as it is.

        Both tokens are taken apart at the border, latest merge first.  The pair
        fails if at some time the two tokens at the border could merge before one
        of them goes into the next larger token.  Of merges of equal rank those
        further left come first: times are 3 x rank, plus 0 left of the border, 1
        on it and 2 right of it.
        """
        left, right = left.copy(), right.copy()
        good = np.ones(len(left), dtype=bool)
        limit = np.full(len(left), np.iinfo(np.int64).max)
        active = np.arange(len(left))
        while len(active):
            a, b = left[active], right[active]
            keys = a * len(self.rank) + b
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            fails = (self.pair_keys[at] == keys) & (3 * self.pair_ranks[at] + 1 < limit[active])
            good[active[fails]] = False
            made_a, made_b = self.rank[a], self.rank[b]
            undo_left = made_a > made_b
            limit[active] = np.where(undo_left, 3 * made_a, 3 * made_b + 2)
            left[active] = np.where(undo_left, self.right[a], a)
            right[active] = np.where(undo_left, b, self.left[b])
            active = active[~fails & (np.maximum(made_a, made_b) >= 0)]
        return good

    def _pair_ranks(self, tokens: np.ndarray) -> np.ndarray:
        """The rank of the merge of each token with the next one; ``NEVER`` if there is none."""
        keys = tokens[:-1] * len(self.rank) + tokens[1:]
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def merged(self, tokens: np.ndarray, word_of: np.ndarray) -> dict[int, bytes]:
        """The ids of each word by merging its pairs of lowest rank, from the left, again and again.

        ``tokens`` are the single bytes of the words, ``word_of`` tells the word of each.
        """
        out: dict[int, bytes] = {}
        while len(tokens):
            ranks = np.append(self._pair_ranks(tokens), NEVER)
            ranks[:-1][word_of[1:] != word_of[:-1]] = NEVER
            starts = np.flatnonzero(np.append(True, word_of[1:] != word_of[:-1]))
            lengths = np.diff(np.append(starts, len(tokens)))
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NEVER
            out.update(_by_word(tokens, word_of, starts[done], lengths[done]))
            merge = (ranks == np.repeat(lowest, lengths)) & (ranks != NEVER)
            # In a run such as a-a-a every second pair shares a token with the one before it.
            at = np.flatnonzero(merge)
            first = np.append(True, np.diff(at) > 1)
            in_run = np.arange(len(at)) - np.flatnonzero(first)[np.cumsum(first) - 1] if len(at) else at
            at = at[in_run % 2 == 0]
            tokens[at] = self.made[ranks[at]]
            stays = np.repeat(~done, lengths)
            stays[at + 1] = False
            tokens, word_of = tokens[stays], word_of[stays]
        return out

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        raw = [word.encode() for word in words]
        letters = np.frombuffer(b"".join(raw), dtype=np.uint8)
        sizes = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        word_of_letter = np.repeat(np.arange(len(raw)), sizes)
        tokens, at = self.longest_tokens(letters, np.repeat(np.cumsum(sizes), sizes))
        word_of = word_of_letter[at]
        inside = np.flatnonzero(word_of[1:] == word_of[:-1])
        failing = np.zeros(len(raw), dtype=bool)
        failing[word_of[inside[~self.compatible(tokens[inside], tokens[inside + 1])]]] = True

        starts = np.flatnonzero(np.append(True, word_of[1:] != word_of[:-1])) if len(raw) else at
        ids = _by_word(tokens, word_of, starts, np.diff(np.append(starts, len(tokens))))
        again = failing[word_of_letter]
        ids |= self.merged(self.byte_ids[letters[again]], word_of_letter[again])
        return {words[i]: own for i, own in ids.items()}

    def _encode_slice(self, texts: list[str]) -> Iterator[np.ndarray]:
        cut = split_words
        special = {text: np.int32(i).tobytes() for text, i in self.special.items()}
        documents = []
        for text in texts:
            parts = self.split_special.split(text) if self.split_special else [text]
            documents.append(cut(text) if len(parts) == 1 else
                             [w for i, part in enumerate(parts) for w in ([part] if i % 2 else cut(part))])
        if len(self.known) > MOST_WORDS:
            self.known = {}
        known = self.known
        known.update(special)
        new = set().union(*documents).difference(known)
        known.update(self._encode_words(list(new)))
        for words in documents:
            yield np.frombuffer(b"".join(map(known.__getitem__, words)), dtype=np.int32)
        for word in new:
            if len(word) > LONGEST_KEPT:
                del known[word]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The token ids of each text; none for null and empty texts."""
        some: list[str] = []
        size = 0
        for text in texts:
            some.append(text or "")
            size += len(some[-1])
            if size >= SLICE_CHARS:
                yield from self._encode_slice(some)
                some, size = [], 0
        yield from self._encode_slice(some)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become U+FFFD."""
        lengths = self.lengths[ids]
        shifts = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.letters[np.repeat(shifts, lengths) + np.arange(lengths.sum())].tobytes().decode("utf-8", "replace")


def _by_word(tokens: np.ndarray, word_of: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> dict[int, bytes]:
    """The tokens of the words that begin at ``starts``, as bytes of int32 arrays."""
    packed = tokens.astype(np.int32).tobytes()
    return {word: packed[4 * at:4 * (at + n)]
            for word, at, n in zip(word_of[starts].tolist(), starts.tolist(), lengths.tolist())}


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> BytePairEncoder:
    return BytePairEncoder(path)


def _shared(spark: SparkSession, vocabulary: str) -> str:
    """Send the vocabulary file to all executors; its name there."""
    spark.sparkContext.addFile(vocabulary)
    return os.path.basename(vocabulary)


def tokenized(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``documents`` with ``token_ids`` and ``decoded``, the text that the ids decode to.

    They replace columns of these names.  Null and empty texts have no ids.
    """
    spark = documents.sparkSession
    small_batches(spark)
    name = _shared(spark, vocabulary)

    @F.pandas_udf("token_ids array<int>, decoded string")
    @frees_memory
    def encode_and_decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(SparkFiles.get(name))
        for texts in batches:
            ids = [*encoder.encode(texts)]
            yield pd.DataFrame({"token_ids": ids, "decoded": [encoder.decode(own) for own in ids]})

    return (documents.drop("token_ids", "decoded").withColumn("_tokens", encode_and_decode("text"))
            .select("*", "_tokens.*").drop("_tokens"))


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digest_job(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokens = tokenized(documents, vocabulary or default_vocabulary())
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
