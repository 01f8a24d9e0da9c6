"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<name>.sql`` reads the landed tables as views under their own names.
Tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The reference SQL named ``name`` (without the ``.sql`` suffix)."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


NAMES = ("ads_campaign_daily", "ads_device_network_mix", "ads_fact", "ads_missing_report_days", "ads_unmatched_facts",
         "claims_versions")
