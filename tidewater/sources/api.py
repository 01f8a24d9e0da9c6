"""A Spark source that pages through an ad platform's API.

The caller lists the first request of every chain of pages and supplies the transport,
a function that sends one request and returns the answer's text.  It owns tokens,
retries and pauses.  Each account and endpoint is one partition: its requests are sent
one after another by one task, while other accounts are read by other tasks.

    pages = fetch_pages(requests, transport)

Answers have the columns of the recorded responses (``api_pages``), so that every job
over those runs on fresh ones as well.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tidewater.session import cut_lineage

REQUEST_COLUMNS = ["run_at", "user_id", "person_id", "account_id", "endpoint", "report_date", "url"]
ANSWER = ("run_at timestamp_ntz, user_id string, person_id string, account_id string, endpoint string, "
          "report_date date, url string, page_num int, page_token string, fetched_at timestamp_ntz, body string")
CHAIN = ["run_at", "user_id", "account_id", "endpoint"]


@dataclass(frozen=True)
class Request:
    """One request; ``page_token`` is null for the first page of a chain."""
    run_at: dt.datetime
    user_id: str
    person_id: str | None
    account_id: str | None
    endpoint: str
    report_date: dt.date | None
    url: str
    page_num: int | None = None
    page_token: str | None = None


#: Sends a request and returns the answer's text, or None if there was no answer.
Transport = Callable[[Request], str | None]


@dataclass
class Chains(InputPartition):
    """First requests of one account and endpoint."""
    requests: list[Request]


def next_page_token(body: str | None) -> str | None:
    """The token of the following page; None for the last page and for anything but a good answer."""
    try:
        answer = json.loads(body or "")
    except ValueError:
        return None
    if not isinstance(answer, dict) or "code" in answer or "errorDetailType" in answer:
        return None
    token = (answer.get("metadata") or {}).get("nextPageToken") if isinstance(answer.get("metadata"), dict) else None
    return token if isinstance(token, str) else None


def follow(first: Request, transport: Transport) -> Iterator[tuple]:
    """The answer to ``first`` and to all pages after it, until a token is missing or comes again."""
    paged = first.report_date is None
    number, token, used = 0, None, set()
    while True:
        url = first.url if token is None else f"{first.url}&pageToken={token}"
        request = Request(**asdict(first) | {"url": url, "page_num": number if paged else None, "page_token": token})
        body = transport(request)
        yield (first.run_at, first.user_id, first.person_id, first.account_id, first.endpoint, first.report_date,
               url, request.page_num, token, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), body)
        token = next_page_token(body)
        if token is None or token in used:
            return
        used.add(token)
        number += 1


class ApiReader(DataSourceReader):
    def __init__(self, chains: list[Chains], transport: Transport):
        self.chains = chains
        self.transport = transport

    def partitions(self) -> list[Chains]:
        return self.chains

    def read(self, partition: Chains) -> Iterator[tuple]:
        for first in partition.requests:
            yield from follow(first, self.transport)


def _chains(requests: DataFrame) -> list[Chains]:
    """The requests by account and endpoint.

    They come to the driver.  Each costs a call to the platform, whose limits bound the
    calls of a run far below what a driver can list.
    """
    rows = [Request(**row.asDict()) for row in requests.select(*REQUEST_COLUMNS).collect()]
    key = lambda request: tuple(str(getattr(request, name)) for name in CHAIN)
    return [Chains(list(group)) for _, group in groupby(sorted(rows, key=lambda r: (key(r), str(r.report_date))), key)]


def fetch_pages(requests: DataFrame, transport: Transport) -> DataFrame:
    """Every answer to ``requests`` (``REQUEST_COLUMNS``) and to the pages that follow them.

    The answers are stored before they are returned, since reading them twice would send
    all requests again.  ``fetch_id`` numbers them.  Without requests there are no rows.
    """
    spark = requests.sparkSession
    chains = _chains(requests)

    class ApiSource(DataSource):
        """Made anew for each fetch, since options of a source can only be texts."""

        @classmethod
        def name(cls) -> str:
            return "paged_api"

        def schema(self) -> str:
            return ANSWER

        def reader(self, schema) -> ApiReader:
            return ApiReader(chains, transport)

    if not chains:
        return spark.createDataFrame([], "fetch_id bigint, " + ANSWER)
    spark.dataSource.register(ApiSource)
    answers = spark.read.format("paged_api").load().withColumn("fetch_id", F.monotonically_increasing_id())
    return cut_lineage(answers.select("fetch_id", *[c.split()[0] for c in ANSWER.split(", ")]))
