"""Fetching pages through a transport, against the jobs over recorded answers."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tidewater.plans import social
from tidewater.sources.api import REQUEST_COLUMNS, Request, fetch_pages, follow
from tidewater.sources.tables import read_table

RUN = dt.datetime(2026, 10, 14, 2)


def request(url: str, day: dt.date | None = None) -> Request:
    return Request(RUN, "usr-1", "per-1", "500", "creatives", day, url)


def test_pages_are_followed_until_a_token_ends_or_repeats():
    # Made-up answers by URL.
    answers = {"u": '{"elements": [1], "metadata": {"nextPageToken": "a"}}',
               "u&pageToken=a": '{"elements": [2], "metadata": {"nextPageToken": "b"}}',
               "u&pageToken=b": '{"elements": [3], "metadata": {"nextPageToken": "a"}}',
               "bad": '{"code": 1, "metadata": {"nextPageToken": "a"}}', "html": "<html>", "list": "[]", "none": None,
               "odd": '{"metadata": {"nextPageToken": 5}}', "flat": '{"metadata": "x"}'}
    pages = lambda url, day=None: [(row[6], row[7], row[8]) for row in follow(request(url, day), lambda r: answers[r.url])]
    assert pages("u") == [("u", 0, None), ("u&pageToken=a", 1, "a"), ("u&pageToken=b", 2, "b")]
    for url in ("bad", "html", "list", "none", "odd", "flat"):
        assert pages(url) == [(url, 0, None)]
    assert pages("none", dt.date(2026, 10, 1)) == [("none", None, None)]


def test_replayed_answers_give_the_recorded_records(spark, small_dir):
    recorded = read_table(spark, small_dir, "api_pages")
    answers = {}
    for row in recorded.orderBy(F.desc("fetched_at"), F.desc("fetch_id")).collect():
        answers[row["run_at"], row["user_id"], row["url"]] = row["body"]
    requests = recorded.filter("page_token IS NULL").select(*REQUEST_COLUMNS).distinct()
    pages = fetch_pages(requests, lambda r: answers.get((r.run_at, r.user_id, r.url)))
    assert set(recorded.columns) == set(pages.columns)
    rows = lambda df: sorted((*r[:-1], json.dumps(json.loads(r[-1]))) for r in df.na.fill("").collect())
    assert rows(social.paged_source(pages)) == rows(social.paged_source(recorded))
    payloads = lambda df: sorted(map(str, social.creative_report(df).drop("fetched_at").collect()))
    assert payloads(pages) == payloads(recorded)


def test_no_requests(spark):
    empty = spark.createDataFrame([], "run_at timestamp_ntz, user_id string, person_id string, account_id string, "
                                      "endpoint string, report_date date, url string")
    assert fetch_pages(empty, lambda r: None).count() == 0
