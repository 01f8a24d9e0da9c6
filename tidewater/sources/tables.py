"""Readers for the landed tables of a data folder.

A data folder holds one Parquet dataset per landed table, named
``<table>.parquet``.  Readers only declare the scan; Catalyst prunes the
columns each job uses and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "ad_reports", "ad_objects", "ad_matches", "api_pages", "api_content_pages", "api_endpoints", "social_accounts",
    "claim_json_lines", "claim_csv_lines",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The landed table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
