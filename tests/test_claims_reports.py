"""Reports over current claim items, and the hourly run, on made-up deliveries."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F
from tidewater.plans import claims_reports as Q

BATCHES = "s3://inbound/claims/json"


def test_provider_monthly(spark):
    day = dt.date
    rows = [("Acme", 1, 10, None, day(2026, 1, 5)), ("Acme", 1, 5, None, day(2026, 1, 9)), ("Acme", None, None, None, day(2026, 1, 9)),
            ("acme", 2, 1, 1, day(2026, 1, 9)), ("Acme", 3, 1, 2, day(2025, 1, 9)), (None, 4, 1, 2, None)]
    amounts = ["charge_amount", "allowed_amount"]
    current = spark.createDataFrame(rows, "service_provider string, claimant_id int, charge_amount int, allowed_amount int, "
                                          "received_date date").withColumns({c: F.col(c).cast("decimal(38,0)") for c in amounts})
    assert {tuple(r) for r in Q.provider_monthly(current).collect()} == {
        ("Acme", 2026, 1, 3, 1, Decimal(15), None), ("acme", 2026, 1, 1, 1, Decimal(1), Decimal(1)),
        ("Acme", 2025, 1, 1, 1, Decimal(1), Decimal(2)), (None, None, None, 1, 1, Decimal(1), Decimal(2))}


def test_diagnosis_frequency(spark):
    rows = [("i1", "A", "B", "A", None, None), ("i2", "B", None, None, None, "a "), ("i3", None, "A", None, None, None)]
    current = spark.createDataFrame(rows, "item_key string, " + ", ".join(f"diagnostic_code_{i} string" for i in range(1, 6)))
    assert {tuple(r) for r in Q.diagnosis_frequency(current).collect()} == {("A", 2, 1), ("B", 2, 1), ("a ", 1, 0)}


def test_conflicting_descriptions_and_addresses(spark):
    codes = [("k", "1", "Visit", None, None), ("k", "1", "visit", None, None), ("k", "2", "X", "m", None), ("k", "2", "X", None, None),
             ("k", "3", None, None, None), ("k", "3", "Y", None, None)]
    dim = spark.createDataFrame(codes, "primary_key string, claim_code string, revenue_code_procedure_description string, "
                                       "claim_code_modifier string, claim_code_modifier_2 string")
    assert {(r.claim_code, r.n_descriptions, tuple(r.descriptions)) for r in Q.code_description_conflicts(dim).collect()} == {
        ("1", 2, ("Visit", "visit")), ("3", 2, ("Y",))}
    providers = [("i1", "P", "T", "1"), ("i2", "P", "T", "1"), ("i3", "P", "T", None), ("i4", "Q", None, None), ("i5", "Q", None, None),
                 ("i6", None, "A", "1"), ("i7", None, "B", "1")]
    dim = spark.createDataFrame(providers, "item_key string, service_provider string, service_address_3 string, service_address_2 string")
    assert {tuple(r) for r in Q.provider_address_variants(dim).collect()} == {("P", 2, 3), (None, 2, 2)}


def claim(item: int, amount: str) -> str:
    return json.dumps({"CLAIMANT_ID": 1, "CLAIM_ITEM_ID": item, "CHARGE_AMT": amount, "SERVICE_PROVIDER": "Acme"})


def test_snapshot_of_a_moment_leaves_later_batches_out(spark):
    rows = [(f"{BATCHES}/2026-08-01 10:00:00/a.json", claim(1, "1"), dt.datetime(2026, 8, 1)),
            (f"{BATCHES}/2026-08-02 10:00:00/b.json", claim(1, "2"), dt.datetime(2026, 8, 9)),
            (f"{BATCHES}/2026-08-03 10:00:00/c.json", claim(1, "3"), dt.datetime(2026, 8, 3))]
    lines = spark.createDataFrame(rows, "path string, json_payload string, landed_at timestamp_ntz")
    found = {moment: [(r.item_key_version, r.charge_amount) for r in Q.as_of_snapshot(lines, moment).collect()]
             for moment in ("2026-07-31 00:00:00", "2026-08-03 00:00:00", "2026-08-09 00:00:00")}
    assert list(found.values()) == [[], [(2, Decimal(3))], [(3, Decimal(3))]]
