"""Social-ads extraction on hand-built recorded responses."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from recorded import PAGES, RUN1, RUN2, body, page, recorded_run

from tidewater.plans import social as S


@pytest.fixture
def pages(spark):
    return spark.createDataFrame(recorded_run(), PAGES)


def test_classify(spark, pages):
    got = {r.fetch_id: (r["class"], r.n_elements, r.has_next)
           for r in S.classify_responses(pages).collect()}
    assert got[1] == ("data", 1, True)
    assert got[2] == ("marker", None, False)
    assert got[41] == ("empty", 0, False)
    assert got[43] == ("error", None, None) and got[44][0] == "error" and got[45][0] == "error"


def test_chains_and_failures(spark, pages):
    src = S.paged_source(pages).collect()
    creatives = sorted((r.page_num, r.element_index, json.loads(r.element)["id"])
                       for r in src if r.endpoint == "creatives")
    # The earlier answer to page 0 is used; the later duplicate is ignored.
    assert [c[2].rsplit(":", 1)[1] for c in creatives] == ["1", "2", "3", "4"]
    assert [c[0] for c in creatives] == [0, 0, 1, 2]
    assert sorted(json.loads(r.element)["id"] for r in src if r.endpoint == "adCampaigns") == [30, 31]
    errors = {(r.fetch_id, r.reason, r.detail) for r in S.extract_errors(pages).collect()}
    assert errors == {(21, "repeated_token", "c1"), (30, "missing_page", "g9"),
                      (43, "code", "TOO_MANY_REQUESTS"), (44, "no_response", None),
                      (45, "not_json", None)}


def test_envelopes_and_markers(spark, pages):
    accounts = S.entity_envelopes(S.reached_pages(pages, "adAccounts")).collect()
    assert sorted((r.account_id, r.entity_id, r.json_payload == S.MARKER_PAYLOAD)
                  for r in accounts) == [("", "", True), ("500", "", False)]
    assert accounts[0].user_hash == hashlib.md5(b"usr-1").hexdigest()
    cr = S.creative_envelopes(S.reached_pages(pages, "creatives")).collect()
    assert sorted(r.creative_id for r in cr) == ["1", "2", "3", "4"]
    assert all(r.entity_id.startswith("urn:li:sponsoredCreative:") for r in cr)


def test_restatement_replaces_and_clears_slices(spark, pages):
    rows = S.report_restatement(pages).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.report_date, []).append(r)
    # 10-01: the newer run answered with an empty list, which clears the slice.
    assert dt.date(2026, 10, 1) not in by_day
    # 10-02: the newer run failed, so the older successful answer stays.
    assert [json.loads(r.json_payload)["impressions"] for r in by_day[dt.date(2026, 10, 2)]] == [7]
    fact = S.creative_daily_fact(S.report_restatement(pages)).collect()
    assert [(r.creative_id, r.impressions) for r in fact] == [("2", 7)]


def test_entity_current(spark, pages):
    ents = {(r.entity_type, r.entity_id): r for r in S.entity_current(pages).collect()}
    assert ents[("creative", "3")].parent_id == "30"
    assert ents[("campaign", "30")].parent_id == "7"
    assert ents[("account", "500")].account_id == "500"


def report(fid, run, day, conversions, minute=0, impressions=1):
    elements = [{"pivotValue": f"urn:li:sponsoredCreative:{i}", "impressions": impressions,
                 "externalWebsiteConversions": n} for i, n in enumerate(conversions)]
    return page(fid, "adAnalytics", None, body(elements), run=run, minute=minute, day=day)


def test_restated_slices(spark):
    day = lambda n: dt.date(2026, 10, n)
    run3 = RUN2 + dt.timedelta(days=1)
    rows = [report(1, RUN1, day(1), [1, 2]), report(2, RUN2, day(1), [9]), report(3, run3, day(1), [2, 4, 1], impressions=2),
            report(4, RUN1, day(2), [1]), report(5, run3, day(2), [1]),
            # The earlier of two answers counts, and an error says nothing about a slice.
            report(6, RUN1, day(3), [5]), report(7, RUN2, day(3), [5]), report(8, RUN2, day(3), [7], minute=1),
            page(9, "adAnalytics", None, body(code=1), run=run3, day=day(3)),
            # Equal records count as equal in any order, of records and of keys.
            page(10, "adAnalytics", None, '{"elements": [{"a": 1, "b": 2}, {"c": 3}]}', run=RUN1, day=day(4)),
            page(11, "adAnalytics", None, '{"elements": [{"c": 3}, {"b": 2, "a": 1}]}', run=RUN2, day=day(4)),
            page(12, "adAnalytics", None, body(), run=RUN1, day=day(5)), report(13, RUN2, day(5), [3])]
    got = sorted(map(tuple, S.restated_slices(spark.createDataFrame(rows, PAGES)).collect()))
    assert got == [("500", day(1), 3, 2, 3, 4, 4), ("500", day(5), 2, 0, 1, 1, 3)]


def test_conversion_maturity(spark):
    run3 = RUN2 + dt.timedelta(days=1)
    old, new = dt.date(2026, 10, 1), dt.date(2026, 10, 2)
    rows = [report(1, RUN1, old, [2]), report(2, RUN2, old, [1, 2]), report(3, run3, old, [3]),
            report(4, RUN2, new, [0]), report(5, run3, new, [4]), report(6, RUN1, dt.date(2026, 9, 1), [8])]
    got = sorted(map(tuple, S.conversion_maturity(spark.createDataFrame(rows, PAGES)).collect()))
    assert got == [(12, 2, 2, 2, 7, 2.5), (13, 1, 0, 3, 3, 0.0)]


def test_campaign_performance(spark, pages):
    daily = spark.createDataFrame([("500", "1", dt.date(2026, 10, 1), 5, 1, 1.5, 2), ("500", "3", dt.date(2026, 10, 1), 7, None, 0.5, 1),
                                   ("500", "99", dt.date(2026, 10, 1), 1, 1, None, None)],
                                  "account_id string, creative_id string, report_date date, impressions long, clicks long, "
                                  "cost_in_usd double, external_website_conversions long")
    got = {r.campaign_id: tuple(r)[3:] for r in S.campaign_performance(daily, S.entity_current(pages)).collect()}
    assert got == {"30": (2, 12, 1, 2.0, 3), None: (1, 1, 1, None, None)}
