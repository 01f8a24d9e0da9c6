"""Bringing damaged conversations back to an order of turns that chat models accept.

A conversation should open with a system turn or none, and go on in pairs of user and
assistant.  Logs lose, repeat and cut turns.  The repair keeps, deletes, inserts or
gives another role to turns, at the least total cost; among equally cheap repairs the
one whose edit letters come first in ASCII is taken.

Every turn is written as one letter for its role and faults, so a search sees short
strings and no texts.  It is an iterative-deepening A*: a depth-first search that tries
edits in ASCII order under a cost bound, which rises until a path is accepted.  A table
of states that failed with some budget keeps it from trying them again with less.

Long conversations are searched in parts of ``PART`` turns, for every state that a part
can be entered and left in.  Parts are then joined, ``PART`` at a time, into the cheapest
whole.  No task so holds more than that, even if one conversation has most of all turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.numbering import number_rows
from tidewater.session import cut_lineage

#: Turns that are searched at once, and parts that are joined at once.
PART = 64
SPACES = " \t\n\x0b\f\r"
ENDS = (".", "!", "?")

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

#: What may follow: states are nothing yet, after system, after user, after assistant.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: A conversation may end where nothing has been said, or after an assistant.
ENDINGS = frozenset((0, 3))
#: Letters of inserting and of changing the role, by the role given.  They sort like I and R.
INSERTED, REROLED = {"u": "I", "a": "J"}, {"u": "R", "a": "S"}
ROLES = {"I": "user", "J": "assistant", "R": "user", "S": "assistant"}

PATHS = "array<struct<entry: int, exit: int, cost: long, edits: string>>"


def cheapest_edits(turns: str, entry: int, exits: frozenset[int], last: bool) -> tuple[int, str]:
    """Cost and letters of the best edits of ``turns`` from state ``entry`` to one of ``exits``.

    ``turns`` has ``x`` for turns that must go, else the initial of the role, in upper
    case where the text is truncated.  Only the last part may insert after its last turn,
    so the same edits can't be split between two parts in several ways.
    """
    faults = [DELETE if t == "x" else TRUNCATED if t.isupper() else 0 for t in turns]
    at_least = [sum(min(f, DELETE) for f in faults[i:]) for i in range(len(turns) + 1)]
    failed: dict[tuple[int, int], int] = {}

    def search(place: int, state: int, budget: int) -> str | None:
        if at_least[place] > budget or failed.get((place, state), -1) >= budget:
            return None
        if place == len(turns) and state in exits:
            return ""
        needed = "a" if state == 2 else "u"
        moves = []
        if place < len(turns):
            moves.append(("D", DELETE, 1, state))
        if place < len(turns) or last:
            moves.append((INSERTED[needed], INSERT, 0, NEXT[state][needed]))
        if place < len(turns) and turns[place] != "x":
            kept = NEXT[state].get(turns[place].lower())
            if kept is not None:
                moves.append(("K", faults[place], 1, kept))
            moves.append((REROLED[needed], REROLE + faults[place], 1, NEXT[state][needed]))
        for letter, cost, taken, then in moves:
            if cost <= budget:
                rest = search(place + taken, then, budget - cost)
                if rest is not None:
                    return letter + rest
        failed[place, state] = budget
        return None

    bound = at_least[0]
    while (found := search(0, entry, bound)) is None:
        bound += 1
    return bound, found


@lru_cache(maxsize=20_000)
def part_paths(turns: str, first: bool, last: bool) -> list[tuple[int, int, int, str]]:
    """``entry, exit, cost, edits`` of one part for all states that its neighbours may need."""
    paths = []
    for entry in (0,) if first else range(4):
        reachable = {2, 3} | {entry} | ({1} if entry == 0 and "s" in turns.lower() else set())
        for leave in ({3: ENDINGS} if last else {state: frozenset((state,)) for state in sorted(reachable)}).items():
            paths.append((entry, leave[0], *cheapest_edits(turns, entry, leave[1], last)))
    return paths


def joined_paths(left: list, right: list) -> list[tuple[int, int, int, str]]:
    """The best paths through two neighbouring parts; a space parts their letters."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for entry, middle, cost, edits in left:
        for start, leave, more, rest in right:
            if start == middle:
                path = (cost + more, f"{edits} {rest}")
                best[entry, leave] = min(best.get((entry, leave), path), path)
    return [(*ends, *path) for ends, path in best.items()]


def _searched(turns: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series([part_paths(*part) for part in zip(turns, first, last)])


def _joined(parts: pd.Series) -> pd.Series:
    def whole(row) -> list:
        return reduce(joined_paths, [[tuple(p.values()) for p in part["paths"]] for part in row])
    return parts.map(whole)


def inspected_turns(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns in order, and what is wrong with each.

    First ``n, role, text``, then ``conversation, n, place, size, conv_id, turn, role,
    fault``, without texts.  ``n`` numbers all turns of the table, ``conversation`` is the
    number of its first turn.  Faults are ``blank``, ``duplicate`` (an earlier turn has the
    same role and text) and ``truncated`` (no ``.!?`` at the end), or null.
    """
    read = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    # Turns of one number are ordered by role and text, of which the sort sees a beginning and a hash.
    texts = number_rows(read.withColumn("digest", F.md5("text")), F.col("conv_id"), F.col("turn").asc_nulls_first(),
                        F.col("role"), F.substring("text", 1, 40), F.col("digest"), name="n")
    trimmed = F.rtrim(F.col("text"), F.lit(SPACES))
    slim = texts.select("conv_id", "turn", "n", "role", "digest", (trimmed == "").alias("blank"),
                        (~F.substring(trimmed, -1, 1).isin(*ENDS)).alias("cut"))
    starts = slim.groupBy(F.col("conv_id").alias("_conv")).agg(F.min("n").alias("conversation"), F.count(F.lit(1)).alias("size"))
    placed = slim.join(starts, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
    said = placed.groupBy("conversation", "role", "digest").agg(F.min("n").alias("said"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("said") < F.col("n"), "duplicate").when(F.col("cut"), "truncated"))
    faults = cut_lineage(placed.join(said, ["conversation", "role", "digest"]).select(
        "conversation", "n", (F.col("n") - F.col("conversation")).alias("place"), "size", "conv_id", "turn", "role",
        fault.alias("fault")))
    return texts.select("n", "role", "text"), faults


def _initial(role: Column) -> Column:
    first = F.substring(role, 1, 1)
    return F.when(first.isin("s", "u", "a"), first).otherwise("o")


def cheapest_repairs(faults: DataFrame) -> DataFrame:
    """``conversation, cost, edits`` for every conversation; a space parts the letters of its parts."""
    searched, joined = F.pandas_udf(_searched, PATHS), F.pandas_udf(_joined, PATHS)
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), "x")
              .when(F.col("fault") == "truncated", F.upper(_initial(F.col("role")))).otherwise(_initial(F.col("role"))))
    part = F.floor(F.col("place") / PART)
    strings = (faults.groupBy("conversation", part.alias("part"), "size")
               .agg(F.array_sort(F.collect_list(F.struct("n", letter.alias("letter")))).alias("turns"))
               .withColumn("turns", F.array_join("turns.letter", "")))
    last = F.col("part") == F.floor((F.col("size") - 1) / PART)
    paths = cut_lineage(strings.select("conversation", "part", searched("turns", F.col("part") == 0, last).alias("paths")))
    parts = (paths.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        neighbours = F.array_sort(F.collect_list(F.struct("part", F.col("paths").alias("paths"))))
        paths = cut_lineage(paths.groupBy("conversation", F.floor(F.col("part") / PART).alias("part"))
                            .agg(neighbours.alias("parts")).select("conversation", "part", joined("parts").alias("paths")))
        parts = -(-parts // PART)
    return paths.select("conversation", F.col("paths")[0]["cost"].alias("cost"), F.col("paths")[0]["edits"].alias("edits"))


def repaired_turns(texts: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conversation, place, step, role, text, edit`` of the turns that the edits leave, in that order.

    Inserted turns have an empty text.
    """
    parts = repairs.select("conversation", F.posexplode(F.split("edits", " ")).alias("part", "letters"))
    # Each piece is one turn's edit with the insertions before it, or the insertions at the end.
    pieces = parts.select("conversation", "part", F.posexplode(
        F.regexp_extract_all("letters", F.lit("[IJ]*[DKRS]|[IJ]+$"), F.lit(0))).alias("place", "piece"))
    placed = pieces.select("conversation", (F.col("part") * PART + F.col("place")).alias("place"), "piece")
    own = F.when(F.col("piece").rlike("[DKRS]$"), F.col("conversation") + F.col("place"))
    joined = placed.withColumn("n", own).join(texts, "n", "left")
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    steps = joined.select("conversation", "place", "role", "text", F.posexplode(F.split("piece", "")).alias("step", "letter"))
    given = F.coalesce(names[F.col("letter")], F.col("role"))
    return steps.filter("letter NOT IN ('D', '')").select(
        "conversation", "place", "step", given.alias("role"),
        F.when(F.col("letter").isin("I", "J"), "").otherwise(F.col("text")).alias("text"),
        F.translate("letter", "JS", "IR").alias("edit"))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each conversation, fed turn by turn, so that long ones are never held whole."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conversation, role, text in zip(batch["conversation"], batch["role"], batch["text"]):
            if conversation == current:
                digest.update(b"\n")
            else:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conversation, hashlib.sha256()
            digest.update(f"{role}:{text}".encode())
        yield pd.DataFrame(done, columns=["conversation", "repaired_sha256"])
    if current is not None:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["conversation", "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): faults, cost, edits and a digest.

    ``gaps`` are numbers missing between the least and greatest turn; ``illegal`` counts
    neighbours that may not follow each other; ``audit`` has one letter per edit (D, I, K,
    R); ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.  Null roles
    and texts count as empty, turns without a number come first, and turns without a
    conversation form one.  Rows that repeat are duplicate turns.  An empty table gives an
    empty one; other columns are not carried.
    """
    texts, faults = inspected_turns(turns)
    repairs = cut_lineage(cheapest_repairs(faults))
    pairs = faults.select("conversation", (F.col("n") + 1).alias("n"), _initial(F.col("role")).alias("before"))
    pair = F.concat("before", _initial(F.col("role")))
    illegal = F.count_if(~pair.isin("su", "ua", "au"))
    span = F.max("turn") - F.min("turn") + 1
    report = faults.join(pairs, ["conversation", "n"], "left").groupBy("conversation").agg(
        F.first("conv_id").alias("conv_id"), F.coalesce(span - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        illegal.alias("illegal"))
    digests = (repaired_turns(texts, repairs).repartition("conversation").sortWithinPartitions("conversation", "place", "step")
               .select("conversation", "role", "text").mapInPandas(_digests, "conversation long, repaired_sha256 string"))
    return report.join(repairs, "conversation").join(digests, "conversation", "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
        F.translate("edits", "JS ", "IR").alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
