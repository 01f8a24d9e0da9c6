"""Landing answers as named objects, on made-up responses."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from recorded import PAGES, RUN1, RUN2, body, creative, page, recorded_run

from tidewater.plans import landing as L
from tidewater.plans import social as S
from tidewater.sources.envelopes import FIELDS, read_envelopes

CATALOGUE = ("endpoint_key string, platform string, endpoint string, entity string, kind string, "
             "paged boolean, page_size int, filter_values array<string>, wired boolean")


@pytest.fixture
def pages(spark):
    return spark.createDataFrame(recorded_run(), PAGES)


def zone(spark, root: str) -> dict[str, tuple]:
    """Folder, run and lines of each landed object by its name without user and person."""
    found = L.landed_objects(spark, root).collect()
    start = hashlib.md5(b"usr-1").hexdigest() + ":per-1:"
    assert all(r.object_name.startswith(start) for r in found)
    return {r.object_name.removeprefix(start): (r.folder, r.run_at, r.lines) for r in found}


def test_one_object_per_page_and_report_day(spark, pages, workdir):
    L.land(L.objects(L.landed_answers(pages)), workdir)
    run = "2026-10-14:2026-10-14:100"
    assert zone(spark, workdir) == {
        f"dims-accounts:{run}:0": ("dims/accounts", RUN2, 1), f"dims-accounts:{run}:1": ("dims/accounts", RUN2, 1),
        f"500:dims-creatives:{run}:0": ("dims/creatives", RUN2, 2), f"500:dims-creatives:{run}:1": ("dims/creatives", RUN2, 1),
        f"500:dims-creatives:{run}:2": ("dims/creatives", RUN2, 1), f"500:dims-campaigns:{run}:0": ("dims/campaigns", RUN2, 1),
        f"500:dims-campaigns:{run}:1": ("dims/campaigns", RUN2, 1),
        f"500:dims-campaigngroups:{run}:0": ("dims/campaign-groups", RUN2, 1),
        # The first run discovered no account, so its reports were not asked for.
        "500:facts-creatives:2026-10-01:2026-10-01": ("facts/creatives", RUN2, 0)}


def two_runs() -> list[tuple]:
    """The second run finds nothing for the first day, fails on the second and lacks an account."""
    found = [{"pivotValue": "urn:li:sponsoredCreative:1", "impressions": 5}]
    rows = [page(1, "adAccounts", None, body([{"id": 500}, {"id": 501}]), account=None, run=RUN1),
            page(2, "adAccounts", None, body([{"id": 500}]), account=None, run=RUN2)]
    for fid, account, run, day, answer in [
            (3, "500", RUN1, 1, body(found)), (4, "500", RUN2, 1, body([])), (5, "500", RUN1, 2, body(found)),
            (6, "500", RUN2, 2, body(code="BUSY")), (7, "501", RUN1, 1, body(found * 2)), (8, "501", RUN2, 1, body([])),
            (9, "500", RUN1, 3, body())]:
        rows.append(page(fid, "adAnalytics", None, answer, account=account, run=run, day=dt.date(2026, 10, day)))
    return [*rows, page(10, "creatives", None, body([creative(1)]), run=RUN1)]


def test_later_runs_replace_only_what_they_answer(spark, workdir):
    pages = spark.createDataFrame(two_runs(), PAGES)
    runs = [L.objects(L.landed_answers(pages.filter(pages.run_at == run))) for run in (RUN1, RUN2)]
    for number, order in enumerate([[0, 1], [0, 1, 0, 1, 1], [1, 0], None]):
        root = f"{workdir}/{number}"
        for run in [L.objects(L.landed_answers(pages))] if order is None else [runs[i] for i in order]:
            L.land(run, root)
        reports = {name: rest for name, rest in zone(spark, root).items() if "facts" in name}
        slice_name = "{}:facts-creatives:2026-10-0{}:2026-10-0{}".format
        assert reports == {slice_name("500", 1, 1): ("facts/creatives", RUN2, 0), slice_name("500", 2, 2): ("facts/creatives", RUN1, 1),
                           slice_name("501", 1, 1): ("facts/creatives", RUN1, 2), slice_name("500", 3, 3): ("facts/creatives", RUN1, 1)}
        assert read_envelopes(spark, root).filter("folder = 'facts/creatives'").count() == 4


def test_envelopes_read_back_as_returned(spark, pages, workdir):
    wired = spark.createDataFrame([("a", "linkedin", endpoint, "x", "dims", True, 100, None, endpoint != "adCampaigns")
                                   for endpoint in L.FOLDERS], CATALOGUE)
    answers = L.extract_run(pages, wired)
    L.land(L.objects(answers), workdir)
    rows = L.run_envelopes(answers)
    assert {r.folder for r in rows.select("folder").distinct().collect()} == {"dims/accounts", "dims/campaign-groups", "dims/creatives"}
    columns = ["folder", *FIELDS]
    back, written = read_envelopes(spark, workdir).select(*columns), rows.select(*columns).fillna("")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, written.collect()))
    assert any(r.json_payload == S.MARKER_PAYLOAD for r in back.collect())
