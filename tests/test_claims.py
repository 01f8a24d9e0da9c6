"""Claims models on small hand-built batches, with odd lines."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tidewater.plans import claims as C
from tidewater.plans import claims_reports as Q

LINE_SCHEMA = "path string, json_payload string, landed_at timestamp_ntz"
ROOT = "s3://inbound/clients/t0/claims/json"


def line(claimant=1, item=1, provider="Acme", amount="12.50", units=2, date="1/5/26", **extra):
    row = {"CLAIMANT_ID": claimant, "CLAIM_ITEM_ID": item, "TYPE": "MEDICAL",
           "RECEIVED_DATE": date, "CHARGE_AMT": amount, "ALLOWED_AMT": "10",
           "DIAG_CODE_1": "A1", "DIAG_CODE_2": None, "DIAG_CODE_3": None, "DIAG_CODE_4": None,
           "DIAG_CODE_5": None, "CLAIM_CODE": "0450", "RevCode/PROCEDURE_DESCRIPTION": "Visit",
           "CLAIM_CODE_MODIFIER": None, "CLAIM_CODE_MODIFIER_2": None, "units": units,
           "OI_IN_NETWORK": "Y", "SERVICE_PROVIDER": provider, "SERVICE_ADDRESSS_3": "Town",
           "SERVICE_ADDRESSS_2": "1 Main St"}
    row.update(extra)
    return json.dumps(row).replace("/", "\\/")


def at(day, hour=12):
    return dt.datetime(2026, 8, day, hour)


@pytest.fixture
def lines(spark):
    b1 = f"{ROOT}/2026-08-03 10:00:00.123456/claims_1.json"
    b2 = f"{ROOT}/20260810T100000.000000/claims_2.json"
    b3 = f"{ROOT}/2026-08-06 10:00:00/claims_3.json"  # converted before b2, landed after it
    rows = [
        (b1, line(1, 1), at(3)),
        (b1, line(1, 2), at(3)),
        (b1, line(1, 2), at(3)),  # the same item twice in one batch
        (b1, "", at(3)),  # blank line
        (b1, line(2, 1, amount="$1,234.50", units=3.0, date="2/30/26"), at(3)),
        (b2, line(1, 1, amount="99.5"), at(10)),
        (b3, line(1, 1), at(12)),  # late, identical redelivery of item 1
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_bronze_batch_times(spark, lines):
    times = {r._path.split("/")[-1]: r.converted_at for r in C.bronze(lines).collect()}
    assert times == {"claims_1.json": dt.datetime(2026, 8, 3, 10, 0, 0, 123456),
                     "claims_2.json": dt.datetime(2026, 8, 10, 10),
                     "claims_3.json": dt.datetime(2026, 8, 6, 10)}


def test_versions_number_in_batch_time_order(spark, lines):
    hist = C.versions(C.bronze(lines))
    assert hist.columns == C.VERSION_COLUMNS
    assert hist.count() == 7
    item1 = sorted((r.item_key_version, r._path.split("/")[-1], r.charge_amount)
                   for r in hist.filter((F.col("claimant_id") == 1) & (F.col("claim_item_id") == 1))
                   .collect())
    # The late batch converted on 08-06 sits between 08-03 and 08-10.
    assert item1 == [(1, "claims_1.json", Decimal(13)), (2, "claims_3.json", Decimal(13)),
                     (3, "claims_2.json", Decimal(100))]
    twice = hist.filter((F.col("claimant_id") == 1) & (F.col("claim_item_id") == 2)).collect()
    assert sorted(r.item_key_version for r in twice) == [1, 2]
    assert twice[0].primary_key == twice[1].primary_key


def test_typed_parsing_rules(spark, lines):
    rows = C.versions(C.bronze(lines)).filter(F.col("claimant_id") == 2).collect()
    r = rows[0]
    assert r.charge_amount is None and r.units is None and r.received_date is None
    assert r.claim_code == "0450" and r.revenue_code_procedure_description == "Visit"
    ok = C.versions(C.bronze(lines)).filter(F.col("claimant_id") == 1).first()
    assert ok.received_date == dt.date(2026, 1, 5) and ok.units == 2


def test_current_and_gold(spark, lines):
    cur = C.current(C.bronze(lines))
    rows = {(r.claimant_id, r.claim_item_id): r for r in cur.collect()}
    assert rows[(1, 1)].item_key_version == 3 and rows[(1, 1)].charge_amount == Decimal(100)
    assert cur.count() == cur.select("item_key").distinct().count() == 4
    fact = C.fact_items(cur)
    assert fact.columns == C.FACT_ITEM_COLUMNS
    f11 = fact.filter((F.col("claimant_id") == 1) & (F.col("claim_item_id") == 1)).first()
    assert (f11.received_year, f11.received_month) == (2026, 1)
    codes = C.dim_codes(cur).collect()
    assert {(r.claim_code, r.revenue_code_procedure_description) for r in codes} >= {("0450", "Visit")}


def test_checks_flag_duplicate_primary_key(spark, lines):
    bronze = C.bronze(lines)
    hist = C.versions(bronze)
    cur = C.current(bronze)
    tables = {"claims_bronze": bronze, "claims_versions": hist, "claims_current": cur,
              "claims_fact_items": C.fact_items(cur), "claims_dim_codes": C.dim_codes(cur),
              "claims_dim_providers": C.dim_providers(cur)}
    got = {(r.model, r.column_name, r.check): r.failures for r in C.checks(spark, tables).collect()}
    assert len(got) == 21
    assert got[("claims_versions", "primary_key", "unique")] == 1
    assert got[("claims_current", "item_key", "unique")] == 0


def test_reports(spark, lines):
    bronze = C.bronze(lines)
    changes = {(r.item_key_version, tuple(r.changed_fields), r.unchanged)
               for r in Q.redelivery_changes(C.versions(bronze))
               .filter(F.col("item_key_version") >= 2).collect()}
    assert (2, (), True) in changes and (3, ("charge_amount",), False) in changes
    dup = Q.duplicate_in_batch(bronze).collect()
    assert [(r.copies, r.identical) for r in dup if r.copies == 2] == [(2, True)]
    failures = {(r.field, r.raw_value) for r in Q.parse_failures(bronze).collect()}
    assert failures == {("charge_amount", "$1,234.50"), ("units", "3.0"),
                        ("received_date", "2/30/26")}
    late = Q.late_batches(lines).collect()
    assert [(r.converted_at, r.overtaken_by) for r in late] == [(dt.datetime(2026, 8, 6, 10), 1)]
    summary = {r.converted_at: r for r in Q.batch_summary(lines).collect()}
    first = summary[dt.datetime(2026, 8, 3, 10, 0, 0, 123456)]
    assert (first.files, first.lines, first.new_items) == (1, 5, first.items)
    keys = {r.json_key for r in Q.discover_json_keys(lines, "json_payload").collect()}
    assert "RevCode/PROCEDURE_DESCRIPTION" in keys and len(keys) == 20


def test_schema_drift(spark):
    rows = [("f1", line(extra_key=1)), ("f2", json.dumps({"CLAIMANT_ID": 1})), ("f3", line())]
    df = spark.createDataFrame(rows, "path string, json_payload string")
    drift = {r.path: (r.missing_keys, r.extra_keys) for r in Q.schema_drift(df).collect()}
    assert drift["f1"] == ([], ["extra_key"])
    assert len(drift["f2"][0]) == 19 and "f3" not in drift


def test_column_profile_against_brute_force(spark, lines):
    hist = C.versions(C.bronze(lines))
    data = [r.asDict() for r in hist.collect()]
    prof = {r.column_name: r for r in Q.column_profile(hist).collect()}
    assert set(prof) == set(C.TYPED_COLUMNS)
    for col in C.TYPED_COLUMNS:
        values = [d[col] for d in data]
        assert prof[col].rows == len(values)
        assert prof[col].nulls == sum(v is None for v in values)
        assert prof[col].approx_distinct == len({v for v in values if v is not None})
