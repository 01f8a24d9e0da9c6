"""Content of creatives and the performance of texts, on made-up posts."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from recorded import PAGES, RUN1, RUN2, creative, body, page

from tidewater.plans import content as C
from tidewater.plans import social as S


def shows(number: int, urn: str | None) -> dict:
    return creative(number) | ({"content": {"reference": urn}} if urn else {})


def answer(fid, urn, run, content, minute=0):
    """A content lookup: ``content`` is the text of the post, or a whole body."""
    text = content if isinstance(content, str) else json.dumps(content)
    row = list(page(fid, "posts", None, text, run=run, minute=minute))
    row[10] = "https://api.test/rest/posts/" + urn.replace(":", "%3A")
    return tuple(row)


@pytest.fixture
def creatives(spark):
    records = [shows(1, "urn:li:share:77"), shows(2, "urn:li:share:77"), shows(3, "urn:li:share:78"), shows(4, None),
               shows(5, "urn:li:adInMailContent:88"), shows(6, "urn:li:share:79")]
    return spark.createDataFrame([page(1, "creatives", None, body(records), run=RUN1),
                                  page(2, "creatives", None, body(records), run=RUN2)], PAGES)


@pytest.fixture
def answers(spark):
    rows = [answer(10, "urn:li:share:77", RUN1, {"commentary": " Buy now!\n"}), answer(11, "urn:li:share:77", RUN2, {"commentary": "Buy NOW!"}),
            answer(12, "urn:li:share:77", RUN2, {"commentary": "late copy"}, minute=1),
            answer(13, "urn:li:share:78", RUN1, {"commentary": "Buy NOW!\t"}), answer(14, "urn:li:share:78", RUN2, {"code": "GONE"}),
            answer(15, "urn:li:share:79", RUN2, {"id": "no text"})]
    return C.content_answers(spark.createDataFrame(rows, PAGES))


def test_creatives_show_the_newest_good_answer_up_to_their_run(creatives, answers):
    rows = S.creative_envelopes(S.reached_pages(creatives, "creatives"))
    found = C.lookup_content(rows, answers).collect()
    texts = {(r.run_at, r.creative_id): json.loads(r.content).get("commentary") for r in found if r.fetched}
    assert len(found) == 12 and texts == {
        (RUN1, "1"): " Buy now!\n", (RUN1, "2"): " Buy now!\n", (RUN1, "3"): "Buy NOW!\t",
        (RUN2, "1"): "Buy NOW!", (RUN2, "2"): "Buy NOW!", (RUN2, "3"): "Buy NOW!\t", (RUN2, "6"): None}


def test_lookups_without_an_answer_are_fetched(creatives, answers):
    rows = S.creative_envelopes(S.reached_pages(creatives, "creatives"))
    # A stand-in transport that echoes the URL it was asked for.
    found = {(r.run_at, r.creative_id): r for r in C.lookup_content(rows, answers, lambda url: f"content of {url}").collect()}
    assert found[RUN1, "5"].content.endswith("/adInMailContents/88") and found[RUN1, "5"].content_kind == "message"
    assert found[RUN1, "6"].content.endswith("/posts/urn%3Ali%3Ashare%3A79") and found[RUN2, "6"].content.startswith("{")
    assert found[RUN1, "4"].content_kind is None and not found[RUN1, "4"].fetched


def test_copy_performance(spark, creatives, answers):
    daily = spark.createDataFrame(
        [("500", str(c), dt.date(2026, 10, day), 10 * c, c, 0.5, None if c == 3 else 1) for c in (1, 2, 3, 4, 6, 9) for day in (1, 2)],
        "account_id string, creative_id string, report_date date, impressions long, clicks long, cost_in_usd double, "
        "external_website_conversions long")
    found = {r.copy: tuple(r)[2:] for r in C.copy_performance(daily, S.newest_elements(creatives), answers).collect()}
    assert found == {"Buy NOW!": (3, 120, 12, 3.0, 4), None: (3, 380, 38, 3.0, 6)}
