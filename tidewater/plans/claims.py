"""Claims models: bronze lines, typed version history, current items, gold.

Flow of one run::

    landed JSON lines ─► bronze (path, batch time, raw line)
                      ─► versions  (typed, keyed, numbered per item)
                      ─► current   (highest version per item, stored once)
                      ─► fact items, code dimension, provider dimension

Parsing is done once per *distinct* delivered line: identical lines of one
file are collapsed with a count before parsing and numbering, and expanded
back afterwards, so repeated lines cost one parse and never gather in one
window task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions import (batch_time, key_timestamp_text, lenient_amount, lenient_int,
                                 parent_folder, parse_object, short_us_date, surrogate_key)
from tidewater.functions.json import text_scalar_as_written, text_struct
from tidewater.operators import ledger as L
from tidewater.operators import versioning as V
from tidewater.operators.quality import ModelChecks, run_checks
from tidewater.operators.sinks import publish_view, store_and_reload
from tidewater.session import new_run_dir
from tidewater.sources.files import register_raw_table
from tidewater.sources.tables import read_table

# Delivered keys and the typed column each one feeds, in model order.
# Kinds: int (whole number text), amount (decimal text), date (M/d/yy), text.
CLAIM_FIELDS = [
    ("CLAIMANT_ID", "claimant_id", "int"),
    ("CLAIM_ITEM_ID", "claim_item_id", "int"),
    ("TYPE", "type", "text"),
    ("RECEIVED_DATE", "received_date", "date"),
    ("CHARGE_AMT", "charge_amount", "amount"),
    ("ALLOWED_AMT", "allowed_amount", "amount"),
    ("DIAG_CODE_1", "diagnostic_code_1", "text"),
    ("DIAG_CODE_2", "diagnostic_code_2", "text"),
    ("DIAG_CODE_3", "diagnostic_code_3", "text"),
    ("DIAG_CODE_4", "diagnostic_code_4", "text"),
    ("DIAG_CODE_5", "diagnostic_code_5", "text"),
    ("CLAIM_CODE", "claim_code", "text"),
    ("RevCode/PROCEDURE_DESCRIPTION", "revenue_code_procedure_description", "text"),
    ("CLAIM_CODE_MODIFIER", "claim_code_modifier", "text"),
    ("CLAIM_CODE_MODIFIER_2", "claim_code_modifier_2", "text"),
    ("units", "units", "int"),
    ("OI_IN_NETWORK", "oi_in_network", "text"),
    ("SERVICE_PROVIDER", "service_provider", "text"),
    ("SERVICE_ADDRESSS_3", "service_address_3", "text"),
    ("SERVICE_ADDRESSS_2", "service_address_2", "text"),
]
TYPED_COLUMNS = [c for _, c, _ in CLAIM_FIELDS]
EXPECTED_KEYS = [k for k, _, _ in CLAIM_FIELDS]
LINE_SCHEMA = text_struct({k: None for k in EXPECTED_KEYS})

BRONZE_COLUMNS = ["_path", "converted_at", "json_payload"]
VERSION_COLUMNS = ["primary_key", "item_key", "item_key_version", "_path", "converted_at",
                   *TYPED_COLUMNS]
FACT_ITEM_COLUMNS = ["item_key", "claimant_id", "claim_item_id", "received_date",
                     "received_year", "received_month", "charge_amount", "allowed_amount",
                     "diagnostic_code_1", "diagnostic_code_2", "diagnostic_code_3",
                     "diagnostic_code_4", "diagnostic_code_5", "claim_code", "units",
                     "oi_in_network"]
CODE_DIM_COLUMNS = ["primary_key", "claim_code", "revenue_code_procedure_description",
                    "claim_code_modifier", "claim_code_modifier_2"]
PROVIDER_DIM_COLUMNS = ["item_key", "service_provider", "service_address_3", "service_address_2"]


def delivery_order() -> Column:
    """What orders the deliveries of one item: batch time (unknown last), file, line text."""
    return F.struct(F.col("converted_at").isNull(), "converted_at", "_path", "json_payload")


# ------------------------------------------------------------------------- bronze

def batch_folder(path: Column) -> Column:
    """The batch folder of a landed file.

    Normally the file's parent folder.  A batch written by Spark has a folder
    named ``<file>.json`` above its part files; its batch folder holds that one.
    """
    above_json = F.when(path.contains(".json/"), F.regexp_extract(path, r"([^/]+)/[^/]+\.json/", 1))
    return F.coalesce(F.nullif(above_json, F.lit("")), parent_folder(path))


def bronze(lines: DataFrame) -> DataFrame:
    """Every landed line with its file path and the batch time of its folder."""
    return lines.select(F.col("path").alias("_path"),
                        batch_time(batch_folder(F.col("path"))).alias("converted_at"),
                        "json_payload")


# ----------------------------------------------------------------------- parsing

def raw_values(parsed: Column, line: Column) -> list[Column]:
    """Scalar text of every delivered key (numbers exactly as written).

    ``parsed`` must be a column holding the line parsed with ``LINE_SCHEMA``
    (not the parsing expression itself), so the line is parsed once.
    """
    return [text_scalar_as_written(parsed[key], line, key).alias(f"raw_{col}")
            for key, col, _ in CLAIM_FIELDS]


def typed_value(raw: Column, kind: str, amount_scale: int = 0) -> Column:
    if kind == "int":
        return lenient_int(raw)
    if kind == "amount":
        return lenient_amount(raw, amount_scale)
    if kind == "date":
        return short_us_date(raw)
    return raw


def with_typed_fields(df: DataFrame, amount_scale: int = 0, keep_raw: bool = False) -> DataFrame:
    """Add the twenty typed columns parsed from ``json_payload``."""
    with_struct = df.select("*", parse_object(F.col("json_payload"), LINE_SCHEMA).alias("__line"))
    parsed = with_struct.select("*", *raw_values(F.col("__line"), F.col("json_payload")))
    typed = [typed_value(F.col(f"raw_{col}"), kind, amount_scale).alias(col)
             for _, col, kind in CLAIM_FIELDS]
    raw_cols = [f"raw_{c}" for c in TYPED_COLUMNS] if keep_raw else []
    return parsed.select(*df.columns, *typed, *raw_cols)


def item_key() -> Column:
    """Surrogate key of a claim item: provider, claimant and item number."""
    return surrogate_key(F.col("service_provider"), F.col("claimant_id"), F.col("claim_item_id"))


def primary_key() -> Column:
    """Surrogate key of one delivery: the item key parts plus the batch time."""
    return surrogate_key(F.col("service_provider"), F.col("claimant_id"), F.col("claim_item_id"),
                         key_timestamp_text(F.col("converted_at")))


# ---------------------------------------------------------------------- versions

def deliveries(bronze_rows: DataFrame, amount_scale: int = 0) -> DataFrame:
    """Distinct deliveries, typed and keyed, with the number of their copies."""
    groups = V.collapse_copies(bronze_rows, BRONZE_COLUMNS)
    return with_typed_fields(groups, amount_scale).withColumn("item_key", item_key())


def versions_of(distinct_deliveries: DataFrame) -> DataFrame:
    """The history of :func:`deliveries`.  A file lies in one batch, so files order them."""
    numbered = V.number_collapsed(distinct_deliveries, "item_key", "_path",
                                  [F.col("converted_at"), F.col("_path")], [F.col("json_payload")])
    return V.expand_versions(numbered, "item_key_version").withColumn(
        "primary_key", primary_key()).select(*VERSION_COLUMNS)


def versions(bronze_rows: DataFrame, amount_scale: int = 0) -> DataFrame:
    """Typed, keyed history: one row per bronze row, numbered 1..n per item."""
    return versions_of(deliveries(bronze_rows, amount_scale))


def current_of(newest: DataFrame) -> DataFrame:
    """Current rows of the newest delivery of every item, whose number of copies is its version."""
    return newest.withColumnRenamed(V.COPIES, "item_key_version").withColumn(
        "primary_key", primary_key()).select(*VERSION_COLUMNS)


def current(bronze_rows: DataFrame, amount_scale: int = 0) -> DataFrame:
    """The highest version of every item (one row per ``item_key``)."""
    return current_of(V.newest_of_each(deliveries(bronze_rows, amount_scale), "item_key", delivery_order()))


def current_from_versions(version_rows: DataFrame) -> DataFrame:
    """Current rows of a stored history: the row at each item's top version."""
    tops = version_rows.groupBy("item_key").agg(F.max("item_key_version").alias("__top"))
    return (version_rows.join(tops, "item_key")
            .filter(F.col("item_key_version") == F.col("__top")).select(*VERSION_COLUMNS))


# ------------------------------------------------------------------------- ledger

def _delivery_schema(spark: SparkSession) -> StructType:
    empty = spark.createDataFrame([], "_path string, converted_at timestamp_ntz, json_payload string")
    return deliveries(empty).schema


def add_to_ledger(lines: DataFrame, root: str, batch: int) -> None:
    """Add landed lines to the ledger of deliveries at ``root``; files must come whole."""
    L.add_batch(deliveries(bronze(lines)), root, batch, BRONZE_COLUMNS, F.to_date("converted_at"), "item_key",
                delivery_order())


def ledger_current(spark: SparkSession, root: str) -> DataFrame:
    """Current items of the ledger, equal to :func:`current` over all its lines."""
    return current_of(L.newest(spark, root, _delivery_schema(spark), "item_key", delivery_order()))


def ledger_versions(spark: SparkSession, root: str) -> DataFrame:
    """The history of the ledger, equal to :func:`versions` over all its lines."""
    return versions_of(L.deliveries(spark, root, _delivery_schema(spark)))


def compact_ledger(spark: SparkSession, root: str) -> None:
    L.compact(spark, root, _delivery_schema(spark), "item_key", delivery_order())


# -------------------------------------------------------------------------- gold

def fact_items(current_rows: DataFrame) -> DataFrame:
    """Current items with amounts, codes and received year and month."""
    return current_rows.select(
        *[F.year("received_date").cast("bigint").alias(c) if c == "received_year"
          else F.month("received_date").cast("bigint").alias(c) if c == "received_month"
          else F.col(c) for c in FACT_ITEM_COLUMNS])


def dim_codes(current_rows: DataFrame) -> DataFrame:
    """Distinct code, description and modifiers; the key leaves out the description."""
    distinct = current_rows.select(*CODE_DIM_COLUMNS[1:]).distinct()
    key = surrogate_key(F.col("claim_code"), F.col("claim_code_modifier"),
                        F.col("claim_code_modifier_2"))
    return distinct.select(key.alias("primary_key"), *CODE_DIM_COLUMNS[1:])


def dim_providers(current_rows: DataFrame) -> DataFrame:
    """Provider name and address lines per current item."""
    return current_rows.select(*PROVIDER_DIM_COLUMNS).distinct()


def checks(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """The 21 declared not-NULL and uniqueness checks of the claims models."""
    five = ["primary_key", "_path", "converted_at", "item_key", "item_key_version"]
    return run_checks(spark, [
        ModelChecks("claims_bronze", tables["claims_bronze"], not_null=["_path", "converted_at"]),
        ModelChecks("claims_versions", tables["claims_versions"], not_null=five,
                    unique=["primary_key"]),
        ModelChecks("claims_current", tables["claims_current"], not_null=five,
                    unique=["primary_key", "item_key"]),
        ModelChecks("claims_fact_items", tables["claims_fact_items"], not_null=["item_key"],
                    unique=["item_key"]),
        ModelChecks("claims_dim_codes", tables["claims_dim_codes"], not_null=["primary_key"],
                    unique=["primary_key"]),
        ModelChecks("claims_dim_providers", tables["claims_dim_providers"],
                    not_null=["item_key"], unique=["item_key"]),
    ])


# ------------------------------------------------------------------------ builds

def build_all(spark: SparkSession, bronze_rows: DataFrame, out: str,
              fact_partition: str = "received_year", amount_scale: int = 0) -> dict[str, DataFrame]:
    """Store history, current and gold tables under ``out`` and return them.

    Current is stored once and every gold table and check reads the stored
    copy.  ``fact_partition`` may be ``claimant_id`` (one folder per person)
    where that layout is wanted; the default keeps folder counts small.
    """
    hist = store_and_reload(versions(bronze_rows, amount_scale), f"{out}/versions",
                            ["service_provider"])
    cur = store_and_reload(current_from_versions(hist), f"{out}/current", ["service_provider"])
    tables = {
        "claims_bronze": bronze_rows,
        "claims_versions": hist,
        "claims_current": cur,
        "claims_fact_items": store_and_reload(fact_items(cur), f"{out}/fact_items",
                                              [fact_partition]),
        "claims_dim_codes": store_and_reload(dim_codes(cur), f"{out}/dim_codes", ["claim_code"]),
        "claims_dim_providers": store_and_reload(dim_providers(cur), f"{out}/dim_providers",
                                                 ["service_provider"]),
    }
    return tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claim_json_lines")


def publish_bronze(raw_lines: DataFrame, name: str = "claims_bronze") -> DataFrame:
    """Publish bronze over the lines of a registered raw table as a view; nothing is stored.

    :func:`tidewater.operators.sinks.read_view` shows batches that land later.
    """
    return publish_view(bronze(raw_lines), name)


def bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed lines registered as the table ``claims_raw``, and bronze as a view over it."""
    raw = register_raw_table(spark, "claims_raw", f"{data_dir.rstrip('/')}/claim_json_lines.parquet", "parquet")
    return publish_bronze(raw)


def versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild of the history, stored partitioned by provider."""
    return store_and_reload(versions(bronze(_lines(spark, data_dir))),
                            new_run_dir(spark, "claims-versions"), ["service_provider"])


def current_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current items, stored partitioned by provider."""
    return store_and_reload(current(bronze(_lines(spark, data_dir))),
                            new_run_dir(spark, "claims-current"), ["service_provider"])


def _gold_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    out = new_run_dir(spark, "claims-gold")
    cur = store_and_reload(current(bronze(_lines(spark, data_dir))), f"{out}/current",
                           ["service_provider"])
    if name == "fact_items":
        return store_and_reload(fact_items(cur), f"{out}/fact_items", ["received_year"])
    if name == "dim_codes":
        return store_and_reload(dim_codes(cur), f"{out}/dim_codes", ["claim_code"])
    return store_and_reload(dim_providers(cur), f"{out}/dim_providers", ["service_provider"])


def fact_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold_job(spark, data_dir, "fact_items")


def dim_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold_job(spark, data_dir, "dim_codes")


def dim_providers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold_job(spark, data_dir, "dim_providers")


def checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All claims models built and stored, then their 21 declared checks."""
    out = new_run_dir(spark, "claims-checks")
    tables = build_all(spark, bronze(_lines(spark, data_dir)), out)
    return checks(spark, tables)
