"""Search-ads reports built on the fact and dimension models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import last_segment
from tidewater.operators.versioning import latest_per_key
from tidewater.plans import ads
from tidewater.sources.tables import read_table

# Days of report history that every extraction run re-requests.
LOOKBACK_DAYS = 90


def _ratio(num, den):
    """num / den as double; NULL when the divisor is 0 or NULL."""
    return F.when(den.isNotNull() & (den != 0), num.cast("double") / den.cast("double"))


def fact_once_per_key(fact_rows: DataFrame) -> DataFrame:
    """Fact rows with re-landed copies counted once.

    Rows sharing a non-NULL ``pkey`` (the same day, ad, device and network
    landed in several files) keep only the row of the smallest source file;
    rows with a NULL ``pkey`` all stay: each forms its own group through its
    grouping columns, which are unique per fact row.  Expressing this as one
    top-1 window, rather than a filter on ``pkey``, keeps the optimizer from
    copying the payload parsing into a pushed-down filter.
    """
    group = F.when(F.col("pkey").isNull(), F.struct(*ads.FACT_KEYS))
    order = [F.col("sourcefile").asc()] + [F.col(c).asc_nulls_first() for c in ads.FACT_KEYS
                                           if c != "sourcefile"]
    return latest_per_key(fact_rows.withColumn("__null_key_row", group),
                          ["pkey", "__null_key_row"], order).drop("__null_key_row")


def campaign_daily(fact_rows: DataFrame) -> DataFrame:
    """Daily performance per account and campaign with CTR and CPC."""
    daily = fact_once_per_key(fact_rows).groupBy("accountid", "campaignid", "date").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("cost").alias("cost"), F.sum("conversions").alias("conversions"))
    return daily.select("accountid", "campaignid", "date", "impressions", "clicks", "cost",
                        "conversions",
                        _ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
                        _ratio(F.col("cost"), F.col("clicks")).alias("cpc"))


def device_network_mix(fact_rows: DataFrame) -> DataFrame:
    """Each account's impression and cost shares by device and ad network."""
    mix = fact_once_per_key(fact_rows).groupBy("accountid", "device", "adnetworktype").agg(
        F.sum("impressions").alias("impressions"), F.sum("cost").alias("cost"))
    account = Window.partitionBy("accountid")
    total_imp = F.sum("impressions").over(account)
    total_cost = F.sum("cost").over(account)
    return mix.select("accountid", "device", "adnetworktype", "impressions", "cost",
                      F.when(F.col("impressions").isNotNull(),
                             _ratio(F.col("impressions"), total_imp)).alias("impression_share"),
                      F.when(F.col("cost").isNotNull(),
                             _ratio(F.col("cost"), total_cost)).alias("cost_share"))


def unmatched_facts(fact_rows: DataFrame, dim_rows: DataFrame) -> DataFrame:
    """Per account, fact rows whose ad has no attribute row (NULL ad ids included)."""
    known = dim_rows.select("adid").filter(F.col("adid").isNotNull()).distinct() \
        .withColumn("__known", F.lit(True))
    tagged = fact_rows.select("accountid", "adid", "impressions").join(known, "adid", "left")
    unmatched = F.col("__known").isNull()
    per_account = tagged.groupBy("accountid").agg(
        F.count_if(unmatched).alias("unmatched_rows"),
        F.sum(F.when(unmatched, F.col("impressions"))).alias("unmatched_impressions"),
        F.count(F.lit(1)).alias("total_rows"))
    return per_account.filter(F.col("unmatched_rows") > 0)


def status_conflicts(dim_rows: DataFrame) -> DataFrame:
    """Ads with more than one (type, status, URL list) tuple."""
    per_ad = dim_rows.groupBy("adid").agg(
        F.count_distinct(F.struct("type", "status", "finalurls")).alias("n_variants"),
        F.array_sort(F.collect_set("status")).alias("statuses"))
    return per_ad.filter(F.col("n_variants") > 1).select(
        "adid", F.col("n_variants").cast("bigint"), "statuses")


def report_file_day(sourcefile) -> F.Column:
    """Report day of a landed report file: the last ``:``-field of its name."""
    return F.try_to_date(last_segment(sourcefile, ":"), "yyyy-MM-dd")


def missing_report_days(reports: DataFrame, as_of: dt.date | str | None = None,
                        lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Account days of the lookback window with no landed report file at all.

    ``as_of`` is the run day; the window is the ``lookback_days`` days before
    it.  By default the run day is the day after the newest landed report
    day.  Files landed again under backfill folders count as landed.
    """
    landed = reports.select("accountid", report_file_day(F.col("sourcefile")).alias("day"))
    if as_of is None:
        run_day = landed.agg((F.max("day") + F.lit(1)).alias("run_day"))
    else:
        run_day = reports.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("run_day"))
    accounts = reports.select("accountid").distinct()
    # One row per account and window day: each account expands into its own
    # lookback days, joined to the single run-day row by a constant key.
    grid = (accounts.withColumn("__k", F.lit(1))
            .join(run_day.withColumn("__k", F.lit(1)), "__k")
            .select("accountid", F.explode(F.when(
                F.lit(lookback_days) > 0,
                F.sequence(F.date_sub("run_day", lookback_days), F.date_sub("run_day", 1))))
                .alias("day")))
    return grid.join(landed.distinct(), ["accountid", "day"], "left_anti")


# --------------------------------------------------------------------------- jobs

def campaign_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_daily(ads.fact(read_table(spark, data_dir, "ad_reports")))


def device_network_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_network_mix(ads.fact(read_table(spark, data_dir, "ad_reports")))


def unmatched_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_facts(ads.fact(read_table(spark, data_dir, "ad_reports")),
                           ads.dim(read_table(spark, data_dir, "ad_objects")))


def status_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_conflicts(ads.dim(read_table(spark, data_dir, "ad_objects")))


def missing_report_days_job(spark: SparkSession, data_dir: str, as_of: str = "2026-10-15") -> DataFrame:
    """Missing days before the run day ``as_of``, even if the last ones are missing everywhere."""
    return missing_report_days(read_table(spark, data_dir, "ad_reports"), as_of)
