"""Ads models on small hand-built landed rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidewater.plans import ads, ads_reports

SCHEMA = "sourcefile string, personid string, accountid string, adid string, json_payload string"


def report(day, device="DESKTOP", network="SEARCH", **metrics):
    return json.dumps({"campaign": {"id": "7"},
                       "adGroup": {"baseAdGroup": "customers/1/adGroups/8"},
                       "segments": {"date": day, "device": device, "adNetworkType": network},
                       "metrics": {"interactionEventTypes": ["CLICK"], **metrics}})


def obj(status, ad_type, urls, text="Great shoes", approval="APPROVED"):
    ad = {"addedByGoogleAds": False, "finalUrls": urls}
    if ad_type is not None:
        ad["type"] = ad_type
    if ad_type == "EXPANDED_TEXT_AD":
        ad["expandedTextAd"] = {"headline": text}
    else:
        ad["responsiveSearchAd"] = {"headlines": [text]}
    return json.dumps({"adGroupAd": {"status": status, "adGroup": "customers/1/adGroups/8",
                                     "policySummary": {"approvalStatus": approval}, "ad": ad}})


@pytest.fixture
def reports(spark):
    f1 = "s3://l/facts/ads/u:p1:100:facts-ads:2026-10-01:2026-10-01"
    f2 = "s3://l/backfill/2026-10-03/facts/ads/u:p1:100:facts-ads:2026-10-01:2026-10-01"
    rows = [
        (f1, "p1", "100", "8-1", report("2026-10-01", impressions="10", clicks="1",
                                        costMicros="1500000", conversions=0.5)),
        (f1, "p1", "100", "8-1", report("2026-10-01", impressions="5", costMicros="500000")),
        (f2, "p1", "100", "8-1", report("2026-10-01", impressions="10", clicks="1",
                                        costMicros="1500000", conversions=0.5)),
        (f1, "p1", "100", "8-2", report("2026-10-01", "MOBILE", impressions="3")),
        (f1, "p1", "100", "", '{"msg": "no data"}'),
        (f1, "p1", "100", "8-3", None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def objects(spark):
    snap = "s3://l/objects/dims/ads/u:p1:100:dims-ads:{d}:{d}:100:0"
    rows = [
        (snap.format(d="2026-09-01"), "p1", "100", "8-1", obj("ENABLED", "EXPANDED_TEXT_AD", ["https://a"])),
        (snap.format(d="2026-09-01"), "p1", "100", "8-1", obj("ENABLED", "EXPANDED_TEXT_AD", ["https://a"])),
        (snap.format(d="2026-10-01"), "p1", "100", "8-1", obj("PAUSED", "EXPANDED_TEXT_AD", ["https://a"])),
        (snap.format(d="2026-10-01"), "p1", "100", "8-9", obj("ENABLED", None, ["https://z"])),
        # An ad whose own text mentions the marker words: dropped by the
        # dimension's substring filter, kept by the latest-snapshot model.
        (snap.format(d="2026-10-01"), "p1", "100", "8-7",
         obj("ENABLED", "RESPONSIVE_SEARCH_AD", ["https://n"], text="no data needed")),
        (snap.format(d="2026-10-01"), "p1", "100", "", '{"msg": "no data"}'),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_fact_groups_per_file_and_sums(spark, reports):
    fact = ads.fact(reports)
    assert fact.columns == ads.FACT_COLUMNS
    rows = {(r.sourcefile.split("/")[3], r.adid): r for r in fact.collect()}
    assert len(rows) == 3
    main = rows[("facts", "8-1")]
    assert (main.impressions, main.clicks, main.cost, main.conversions) == (15, 1, 2.0, 0.5)
    assert main.videoviews is None and main.topimpressionpercentage is None
    assert main.interactioneventtypes == '["CLICK"]'
    assert main.adgroupid == "8" and main.campaignid == "7"
    backfill = rows[("backfill", "8-1")]
    assert backfill.pkey == main.pkey  # one key landed in two files gives two rows
    types = {f.name: f.dataType.simpleString() for f in fact.schema.fields}
    assert (types["impressions"], types["cost"], types["topimpressionpercentage"]) == \
        ("bigint", "double", "float")


def test_fact_fails_on_non_numeric_metric(spark):
    df = spark.createDataFrame([("f", "p", "1", "a", report("2026-10-01", impressions="ten"))],
                               SCHEMA)
    with pytest.raises(Exception):
        ads.fact(df).collect()


def test_dim_rules(spark, objects):
    dim = ads.dim(objects)
    assert dim.columns == ads.DIM_COLUMNS
    rows = dim.collect()
    assert len(rows) == 3  # duplicates collapse; marker and "no data" text dropped
    by_status = {(r.adid, r.status): r for r in rows}
    enabled = by_status[("8-1", "ENABLED")]
    assert json.loads(enabled.details) == {"headline": "Great shoes"}
    assert json.loads(enabled.finalurls) == ["https://a"]
    assert enabled.addedbygoogleads == "false" and enabled.adgroupid == "8"
    untyped = by_status[("8-9", "ENABLED")]
    assert untyped.type is None and untyped.details == "unknown"
    expected_key = spark.sql("select md5('p11008-1ENABLED')").first()[0]
    assert enabled.pkey == expected_key


def test_dim_latest_keeps_text_mentions_and_latest_snapshot(spark, objects):
    latest = {r.adid: r for r in ads.dim_latest(objects).collect()}
    assert set(latest) == {"8-1", "8-9", "8-7"}
    assert latest["8-1"].status == "PAUSED"
    assert latest["8-1"].snapshot_day == dt.date(2026, 10, 1)


def brute_force_sums(mart_rows, fact_rows):
    a_terms, b_terms = [], []
    for m in mart_rows:
        matches = [f for f in fact_rows if m.adid is not None and f.adid == m.adid]
        if not matches:
            a_terms.append(m.impressions)
        for f in matches:
            a_terms.append(m.impressions)
            b_terms.append(f.impressions)
    a = sum(x for x in a_terms if x is not None) if any(x is not None for x in a_terms) else None
    b = sum(x for x in b_terms if x is not None) if any(x is not None for x in b_terms) else None
    return None if a is None or b is None else a - b


def test_mart_multiplies_changed_ads_and_cross_model_tests(spark, reports, objects):
    fact = ads.fact(reports)
    dim = ads.dim(objects)
    mart = ads.mart(fact, dim)
    assert mart.columns == ads.MART_COLUMNS
    rows = mart.collect()
    # 8-1 has two status tuples, so each of its two fact rows appears twice.
    assert sum(1 for r in rows if r.adid == "8-1") == 4
    unmatched = [r for r in rows if r.adid == "8-2"]
    assert len(unmatched) == 1 and unmatched[0].status is None
    diff = brute_force_sums(rows, fact.collect())
    got = ads.sums_match_test(mart, fact).collect()
    assert (got[0].diff if got else 0) == (diff or 0)
    totals = ads.totals_match_test(mart, fact).collect()
    assert len(totals) == 1 and totals[0].diff == totals[0].mart_total - totals[0].fact_total


def test_checks_report_failures(spark, reports, objects):
    fact, dim = ads.fact(reports), ads.dim(objects)
    got = {(r.model, r.column_name, r.check): r.failures
           for r in ads.checks(spark, dim, fact, ads.mart(fact, dim)).collect()}
    assert got[("ads_fact", "pkey", "unique")] == 1
    assert got[("ads_dim", "pkey", "unique")] == 0
    assert got[("ads_mart", "impressions", "numeric_type")] == 0
    assert len(got) == 6


def test_reports_count_relanded_rows_once(spark, reports):
    # The re-landed copy under the backfill folder has the smaller path, so
    # it is the one counted (10 impressions), plus 3 on the mobile row.
    daily = ads_reports.campaign_daily(ads.fact(reports)).collect()
    assert len(daily) == 1
    d = daily[0]
    assert (d.impressions, d.clicks) == (13, 1)
    assert d.ctr == pytest.approx(1 / 13) and d.cpc == pytest.approx(1.5)
    mix = {r.device: r for r in ads_reports.device_network_mix(ads.fact(reports)).collect()}
    assert mix["DESKTOP"].impression_share == pytest.approx(10 / 13)
    assert mix["MOBILE"].cost_share is None  # no cost at all on that row


def test_missing_report_days(spark, reports):
    missing = ads_reports.missing_report_days(reports, as_of="2026-10-03", lookback_days=3)
    assert sorted((r.accountid, r.day) for r in missing.collect()) == [
        ("100", dt.date(2026, 9, 30)), ("100", dt.date(2026, 10, 2))]
    assert ads_reports.missing_report_days(reports, as_of="2026-10-03", lookback_days=0).count() == 0


def test_unmatched_and_conflicts(spark, reports, objects):
    fact, dim = ads.fact(reports), ads.dim(objects)
    un = ads_reports.unmatched_facts(fact, dim).collect()
    assert [(r.accountid, r.unmatched_rows, r.unmatched_impressions, r.total_rows) for r in un] == \
        [("100", 1, 3, 3)]
    conflicts = ads_reports.status_conflicts(dim).collect()
    assert [(r.adid, r.n_variants, r.statuses) for r in conflicts] == \
        [("8-1", 2, ["ENABLED", "PAUSED"])]


def test_fact_plan_prunes_and_pushes_down(spark, small_dir):
    reports = spark.read.parquet(f"{small_dir}/ad_reports.parquet")
    plan = ads.fact(reports)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(json_payload), Not(StringContains(json_payload,no data))]" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<sourcefile:string,personid:string,accountid:string,adid:string," \
        "json_payload:string>" in plan
    assert F.col("x") is not None
