"""Conversation repair against a search over all edits, on chat turns made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from tidewater.llm import conversation_repair as repair

GOOD = re.compile("(s?(ua)+)?")
TURN = "conv_id long, turn long, role string, text string, n int, conversation string"


def best_edits(turns: list[tuple[str, str]], doomed: list[bool], cut: list[bool]):
    """Cheapest edits by Dijkstra over whole prefixes: ``cost, letters, repaired turns``."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, place, roles, kept = heapq.heappop(queue)
        if place == len(turns) and GOOD.fullmatch(roles):
            return cost, letters, list(kept)
        if (place, roles[-2:], len(roles) == 0) in done:
            continue
        done.add((place, roles[-2:], len(roles) == 0))
        grown = []
        for role in ("user", "assistant"):
            grown.append((2, "I", 0, role, ""))
            if place < len(turns) and not doomed[place]:
                grown.append((2 + cut[place], "R", 1, role, turns[place][1]))
        if place < len(turns):
            heapq.heappush(queue, (cost + 3, letters + "D", place + 1, roles, kept))
            if not doomed[place]:
                grown.append((cut[place], "K", 1, *turns[place]))
        for price, letter, taken, role, text in grown:
            so_far = roles + (role[:1] or "-")
            if re.fullmatch("s?(ua)*u?", so_far):
                heapq.heappush(queue, (cost + price, letters + letter, place + taken, so_far, (*kept, (role, text))))


def report_by_hand(turns: list[tuple]):
    """The report of one conversation, read plainly from ``turn, role, text`` rows."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    said = [(role or "", text or "") for _, role, text in turns]
    faults = []
    for i, (role, text) in enumerate(said):
        text = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not text else "duplicate" if said[i] in said[:i] else "truncated" if text[-1] not in ".!?" else "")
    numbers = [t[0] for t in turns if t[0] is not None]
    cost, letters, kept = best_edits(said, [f in ("blank", "duplicate") for f in faults], [f == "truncated" for f in faults])
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, letters,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest())


def made_up(random_numbers: random.Random, size: int) -> list[tuple]:
    choice = random_numbers.choice
    return [(choice([i, i, i + 2, None]), choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]),
             choice([f"Text {i}.", f"Text {i}!", "Again?", "cut off", " \t", None, ""])) for i in range(size)]


def reports(spark, conversations: dict) -> dict:
    rows = [(c, *t, 1, "old") for c, turns in conversations.items() for t in turns]
    random.Random(2).shuffle(rows)
    return {r["conv_id"]: tuple(r)[1:] for r in repair.repair_report(spark.createDataFrame(rows, TURN)).collect()}


def test_repairs_equal_a_search_over_all_edits(spark):
    numbers = random.Random(1)
    conversations = {i: made_up(numbers, numbers.randint(1, 9)) for i in range(150)} | {None: made_up(numbers, 5)}
    assert reports(spark, conversations) == {c: report_by_hand(turns) for c, turns in conversations.items()}


def test_long_conversations_are_joined_from_parts(spark, monkeypatch):
    monkeypatch.setattr(repair, "PART", 3)
    numbers = random.Random(3)
    conversations = {i: made_up(numbers, numbers.choice([3, 4, 7, 31])) for i in range(40)}
    assert reports(spark, conversations) == {c: report_by_hand(turns) for c, turns in conversations.items()}


def test_hardly_any_turn_fits(spark):
    conversations = {1: [(i, "user", f"{i}.") for i in range(1000)], 2: [(i, "assistant", "Same.") for i in range(300)]}
    found = reports(spark, conversations)
    assert found[1][5] == 1000 and found[2][1:6] == (0, 299, 0, 299, 897 + 2)
    assert found[2][6] == "I" + "K" + "D" * 299


def test_empty_table(spark):
    assert repair.repair_report(spark.createDataFrame([], TURN)).count() == 0
