"""The audit of filters against a count by hand of every order, on rows made up for the test."""

from __future__ import annotations

from itertools import permutations

from tidewater.llm import filter_audit

DOCUMENT = "doc_id long, text string, lang string, part int, mask string"


def fails(text: str, earlier: list[str]) -> str:
    """Letters of the filters that ``text`` fails, read plainly."""
    words = text.split()
    return "".join(letter for letter, failed in [
        ("A", len(words) < 100), ("B", 100 * len(set(words)) < 80 * len(words)),
        ("C", 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text)),
        ("D", any(c in "#$%&*|" for c in text)), ("E", text in earlier)] if failed)


def test_audit_equals_filtering_in_every_order(spark):
    many = " ".join(f"word{i}" for i in range(120))
    texts = [many, many, many + " #", "ABC " * 120, "", None, "x", many.upper(), "word " * 200, "é" * 50 + " |", "x", None]
    langs = ["en", "de", None, "", "en", "en", "de", "en", "en", "en", "en", None]
    rows = [(i, text, lang, 7, "old") for i, (text, lang) in enumerate(zip(texts, langs))]
    documents = spark.createDataFrame(rows[::-1], DOCUMENT)
    labels = spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(0, 12, 1) if i != 4] + [(None, 1, 1), (1, None, None)],
                                   "doc_id long, quality int, toxic int")
    masks = filter_audit.document_masks(documents)
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in
           filter_audit.audit_filters(filter_audit.cells(masks, labels), "ABCDE").collect()}

    failed = {i: fails(t or "", [u or "" for u in texts[:i]]) for i, t in enumerate(texts)}
    want, removed_ever = {}, {}
    for part in ("", "de", "en"):
        for order in permutations("ABCDE"):
            left = [i for i, lang in enumerate(langs) if (lang or "") == part]
            for step, letter in enumerate(order, 1):
                everyone = [i for i, lang in enumerate(langs) if (lang or "") == part and letter in failed[i]]
                removed = [i for i in left if letter in failed[i]]
                left = [i for i in left if letter not in failed[i]]
                removed_ever[part, letter] = removed_ever.get((part, letter), 0) + len(removed)
                want[part, "".join(order), step] = (
                    len(left), len(removed), len(everyone) - len(removed), sum(failed[i] == letter for i in everyone),
                    sum(i % 2 for i in removed if i != 4), sum(i % 3 == 0 for i in removed if i != 4))
    assert got == {key: (*counts, removed_ever[key[0], key[1][key[2] - 1]]) for key, counts in want.items()}


def test_repeated_and_missing_ids(spark):
    documents = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (2, "a", "en"), (None, "a", "en"), (None, "b", "en")],
                                      "doc_id long, text string, lang string")
    found = sorted((r["doc_id"] or 9, r["mask"] >> 4) for r in filter_audit.document_masks(documents).collect())
    assert found == [(1, 0), (1, 0), (2, 1), (9, 0), (9, 1)]


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.cells(filter_audit.document_masks(documents), labels), "ABCDE").count() == 0
