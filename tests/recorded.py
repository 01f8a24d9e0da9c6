"""Made-up API responses for the tests of the social-ads jobs."""

from __future__ import annotations

import datetime as dt
import json

PAGES = ("fetch_id bigint, run_at timestamp_ntz, fetched_at timestamp_ntz, user_id string, "
         "person_id string, account_id string, endpoint string, report_date date, page_num int, "
         "page_token string, url string, body string")
RUN1 = dt.datetime(2026, 10, 13, 2)
RUN2 = dt.datetime(2026, 10, 14, 2)


def body(elements=None, token=None, **extra):
    out = dict(extra)
    if elements is not None:
        out["elements"] = elements
    if token is not None:
        out["metadata"] = {"nextPageToken": token}
    return json.dumps(out)


def creative(n):
    return {"id": f"urn:li:sponsoredCreative:{n}", "campaign": "urn:li:sponsoredCampaign:30",
            "intendedStatus": "ACTIVE"}


def page(fid, endpoint, token, content, account="500", run=RUN2, minute=0, day=None):
    return (fid, run, run + dt.timedelta(minutes=minute), "usr-1", "per-1", account, endpoint, day,
            None, token, f"https://api.test/rest/{endpoint}?p={token}", content)


def recorded_run() -> list[tuple]:
    """Answers of one run and some of the run before, with every kind of fault."""
    return [
        # Account discovery: one data page, one page with no elements key.
        page(1, "adAccounts", None, body([{"id": 500, "name": "A"}], token="a1"), account=None),
        page(2, "adAccounts", "a1", body(paging={}), account=None),
        # A three-page chain of creatives; page 0 was answered twice.
        page(10, "creatives", None, body([creative(1), creative(2)], token="t1")),
        page(11, "creatives", None, body([creative(9)], token="zz"), minute=5),
        page(12, "creatives", "t1", body([creative(3)], token="t2")),
        page(13, "creatives", "t2", body([creative(4)])),
        # Campaigns: the second page points back at its own token.
        page(20, "adCampaigns", None, body([{"id": 30, "campaignGroup": "urn:li:g:7"}], token="c1")),
        page(21, "adCampaigns", "c1", body([{"id": 31}], token="c1")),
        # Campaign groups: the next page never arrived.
        page(30, "adCampaignGroups", None, body([{"id": 7}], token="g9")),
        # Reports: a success, an empty restatement, an error and no answer.
        page(40, "adAnalytics", None, body([{"pivotValue": "urn:li:sponsoredCreative:1",
                                              "impressions": 5, "costInUsd": "1.5"}]),
             run=RUN1, day=dt.date(2026, 10, 1)),
        page(41, "adAnalytics", None, body([]), day=dt.date(2026, 10, 1)),
        page(42, "adAnalytics", None, body([{"pivotValue": "urn:li:sponsoredCreative:2",
                                              "impressions": 7}]), run=RUN1, day=dt.date(2026, 10, 2)),
        page(43, "adAnalytics", None, body(code="TOO_MANY_REQUESTS"), day=dt.date(2026, 10, 2)),
        page(44, "adAnalytics", None, None, day=dt.date(2026, 10, 3)),
        page(45, "adAnalytics", None, "<html>busy</html>", day=dt.date(2026, 10, 4)),
    ]
