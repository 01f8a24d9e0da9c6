"""Streaming jobs equal their batch forms in any arrival order, with restarts."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from tidewater.plans import ads, claims as C, social as S
from tidewater.streaming import ads as ads_stream
from tidewater.streaming import claims as claims_stream
from tidewater.streaming import reports as report_stream

ROOT = "s3://inbound/claims/json"


def claim(item, amount):
    return json.dumps({"CLAIMANT_ID": 1, "CLAIM_ITEM_ID": item, "CHARGE_AMT": amount,
                       "SERVICE_PROVIDER": "Acme"})


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_claims_stream_equals_batch_with_late_batch_and_restart(spark, workdir):
    batches = {
        1: [(f"{ROOT}/2026-08-01 10:00:00/a.json", claim(1, "1"), dt.datetime(2026, 8, 1)),
            (f"{ROOT}/2026-08-01 10:00:00/a.json", claim(2, "2"), dt.datetime(2026, 8, 1))],
        2: [(f"{ROOT}/2026-08-02 10:00:00/b.json", claim(1, "5"), dt.datetime(2026, 8, 9))],
        3: [(f"{ROOT}/2026-08-03 10:00:00/c.json", claim(1, "7"), dt.datetime(2026, 8, 3)),
            (f"{ROOT}/2026-08-03 10:00:00/c.json", claim(1, "7"), dt.datetime(2026, 8, 3))],
    }
    landing, tables, checkpoint = f"{workdir}/landing", f"{workdir}/tables", f"{workdir}/cp"
    for order in ([1, 3], [2]):  # batch 2 arrives last although converted second
        for b in order:
            spark.createDataFrame(batches[b], claims_stream.LANDED_LINE_SCHEMA) \
                .coalesce(1).write.mode("append").parquet(landing)
        claims_stream.maintain_current(claims_stream.landed_line_stream(spark, landing, 1),
                                       tables, checkpoint)
    claims_stream.maintain_current(claims_stream.landed_line_stream(spark, landing), tables,
                                   checkpoint)
    all_lines = spark.createDataFrame([r for b in batches.values() for r in b],
                                      claims_stream.LANDED_LINE_SCHEMA)
    assert sorted_rows(claims_stream.read_current(spark, tables)) == \
        sorted_rows(C.current(C.bronze(all_lines)))
    assert sorted_rows(claims_stream.read_history(spark, tables)) == \
        sorted_rows(C.versions(C.bronze(all_lines)))


def test_claims_ingest_processes_each_file_once(spark, workdir):
    rows = [(f"{ROOT}/2026-08-0{i} 10:00:00/f{i}.json", claim(i, "1"), dt.datetime(2026, 8, i))
            for i in range(1, 4)]
    landing = f"{workdir}/landing"
    for r in rows:
        spark.createDataFrame([r], claims_stream.LANDED_LINE_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(landing)
        claims_stream.ingest_bronze(claims_stream.landed_line_stream(spark, landing),
                                    f"{workdir}/bronze", f"{workdir}/cp")
    got = claims_stream.read_bronze(spark, f"{workdir}/bronze")
    expected = C.bronze(spark.createDataFrame(rows, claims_stream.LANDED_LINE_SCHEMA))
    assert sorted_rows(got) == sorted_rows(expected)


def report_row(fid, day, run_day, payload, account="500"):
    run = dt.datetime(2026, 10, run_day, 2)
    return (fid, run, run + dt.timedelta(seconds=fid), "usr-1", "per-1", account, "adAnalytics",
            dt.date(2026, 10, day), None, None, f"https://api.test/a?d={day}", payload)


def test_report_stream_keeps_newest_run_whatever_the_order(spark, workdir):
    schema = ("fetch_id bigint, run_at timestamp_ntz, fetched_at timestamp_ntz, user_id string, "
              "person_id string, account_id string, endpoint string, report_date date, "
              "page_num int, page_token string, url string, body string")
    newer = [report_row(1, 1, 12, json.dumps({"elements": [{"impressions": 9}]})),
             report_row(2, 2, 12, json.dumps({"elements": []})),
             report_row(3, 3, 12, json.dumps({"code": "X"}))]
    older = [report_row(4, 1, 11, json.dumps({"elements": [{"impressions": 1}]})),
             report_row(5, 2, 11, json.dumps({"elements": [{"impressions": 2}]})),
             report_row(6, 3, 11, json.dumps({"elements": [{"impressions": 3}]}))]
    landing, tables, checkpoint = f"{workdir}/landing", f"{workdir}/tables", f"{workdir}/cp"
    for part in (newer, older):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(landing)
        report_stream.land_report_stream(report_stream.response_stream(spark, landing, schema),
                                         tables, checkpoint)
    everything = spark.createDataFrame(newer + older, schema)
    assert sorted_rows(report_stream.read_slices(spark, tables)) == \
        sorted_rows(S.report_restatement(everything))


def test_ads_stream_quarantines_keys_repeated_later(spark, workdir):
    schema = "sourcefile string, personid string, accountid string, adid string, json_payload string"

    def rep(day):
        return json.dumps({"segments": {"date": day, "device": "DESKTOP", "adNetworkType": "SEARCH"},
                           "metrics": {"impressions": "4"}})
    first = [("s3://l/a:100:facts-ads:2026-10-01:2026-10-01", "p", "100", "1-1", rep("2026-10-01")),
             ("s3://l/a:100:facts-ads:2026-10-02:2026-10-02", "p", "100", "1-1", rep("2026-10-02"))]
    later = [("s3://l/backfill/a:100:facts-ads:2026-10-01:2026-10-01", "p", "100", "1-1",
              rep("2026-10-01"))]
    objects = spark.createDataFrame([], schema)
    landing, tables, checkpoint = f"{workdir}/landing", f"{workdir}/tables", f"{workdir}/cp"
    for part in (first, later):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(landing)
        ads_stream.maintain_mart(ads_stream.report_file_stream(spark, landing), objects, tables,
                                 checkpoint)
    mart = ads_stream.read_mart(spark, tables).collect()
    assert [r.date for r in mart] == ["2026-10-02"]
    quarantine = ads_stream.read_quarantine(spark, tables)
    assert quarantine.count() == 2
    batch = ads.mart(ads.fact(spark.createDataFrame(first + later, schema)), ads.dim(objects))
    assert quarantine.filter(F.col("date") == "2026-10-01").count() == \
        batch.filter(F.col("date") == "2026-10-01").count()


def test_marking_ads_rows_also_puts_their_days_together(spark):
    rows = spark.createDataFrame([("2026-10-01", "a"), ("2026-10-01", "a"), ("2026-10-01", "b"), ("2026-10-02", None)],
                                 "date string, pkey string")
    marked = ads_stream.mark_states(rows)
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == plan.count("Exchange rangepartitioning(date") == 1
    assert sorted_rows(marked) == [("2026-10-01", "a", "quarantine"), ("2026-10-01", "a", "quarantine"),
                                   ("2026-10-01", "b", "mart"), ("2026-10-02", None, "quarantine")]


def test_an_ads_report_file_that_comes_again_replaces_itself(spark, workdir):
    schema = ads_stream.REPORT_ROW_SCHEMA

    def report(file, impressions):
        return (f"s3://l/{file}:100:facts-ads:2026-10-01:2026-10-01", "p", "100", f"1-{file}", json.dumps(
            {"segments": {"date": "2026-10-01", "device": "DESKTOP", "adNetworkType": "SEARCH"},
             "metrics": {"impressions": impressions}}))

    dims = ads.dim_tuples(ads.dim(spark.createDataFrame([], schema)))
    for epoch, rows in enumerate([[report("1", "4"), report("2", "5")], [report("3", "6")], [report("1", "7")]]):
        ads_stream.apply_batch(spark.createDataFrame(rows, schema), dims, workdir, epoch)
    assert sorted(r["impressions"] for r in ads_stream.read_mart(spark, workdir).collect()) == [5, 6, 7]
