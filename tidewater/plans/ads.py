"""Search-ads models: staging, ad dimension, daily fact and the mart.

Raw report and object rows are landed as ``(sourcefile, personid,
accountid, adid, json_payload)``.  Each model parses its payload once with
``from_json`` and then works on typed columns:

* fact  - metrics summed per landed file, day, ad, device and network;
* dim   - distinct ad attributes per landed object row;
* mart  - facts left-joined to the distinct (type, status, URL list) of
  their ad, merged into the stored mart by ``pkey``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import (json_text, last_segment, md5_concat, parse_object, scalar_text,
                                 strict_cast, variant_struct)
from tidewater.functions.json import number_scalar, text_scalar, text_struct
from tidewater.operators.merge import merge_into
from tidewater.operators.quality import ModelChecks, constant_check, numeric_type_failures, run_checks
from tidewater.operators.sinks import read_stored, store_and_reload
from tidewater.operators.versioning import latest_per_key
from tidewater.session import cut_lineage, new_run_dir
from tidewater.sources.tables import read_table

# Text that marks a landed "nothing for this day" payload; any payload
# containing it is dropped by the fact and dimension models.
NO_DATA_TEXT = "no data"

# Summed report metrics in output order: (column, key under $.metrics, type).
# Keys are spelt as the report model reads them, misspellings included.
REPORT_METRICS = [
    ("impressions", "impressions", "bigint"),
    ("clicks", "clicks", "bigint"),
    ("cost", "costMicros", "double"),
    ("topimpressionpercentage", "topImpressionPercentage", "float"),
    ("videoviews", "videoviews", "double"),
    ("viewthroughconversion", "viewThroughConversions", "double"),
    ("conversionsvalue", "conversionsValue", "double"),
    ("conversions", "conversions", "double"),
    ("currentmodelattributedconversions", "currentModelAttributedConversion", "double"),
    ("currentmodelattributedconversionsvalue", "currentModelAttributedConversionValue", "double"),
    ("engagements", "engagements", "double"),
    ("absolutetopimpressionpercentage", "absoluteTopImpressionPercentage", "double"),
    ("activeviewimpressions", "activeViewImpressions", "double"),
    ("activeviewmeasurability", "activeViewMeasurability", "double"),
    ("activeviewmeasurablecostmicros", "activeViewMeasurableCostMicros", "double"),
    ("activeviewmeasurableimpressions", "activeViewMeasurabieImpressions", "double"),
    ("allconversionsvalue", "allConversionsValue", "double"),
    ("allconversions", "allConversions", "double"),
    ("gmailforwards", "gmailForwards", "double"),
    ("gmailsaves", "gmailSaves", "double"),
    ("gmailseconfaryclicks", "gmailSecondaryClicks", "double"),
    ("interactions", "interactions", "double"),
]

# Micros per currency unit (cost is summed in micros, then divided).
MICROS = 1000000

FACT_KEYS = ["sourcefile", "personid", "accountid", "campaignid", "adgroupid",
             "interactioneventtypes", "date", "device", "adnetworktype", "adid"]
FACT_COLUMNS = ["pkey"] + FACT_KEYS + [m[0] for m in REPORT_METRICS]
DIM_COLUMNS = ["pkey", "sourcefile", "personid", "accountid", "adid", "status", "type",
               "details", "finalurls", "addedbygoogleads", "approvalstatus", "adgroupid"]
MART_COLUMNS = FACT_COLUMNS + ["type", "status", "finalurls"]

REPORT_SCHEMA = text_struct({
    "campaign": {"id": None},
    "adGroup": {"baseAdGroup": None},
    "segments": {"date": None, "device": None, "adNetworkType": None},
    "metrics": {**{key: None for _, key, _ in REPORT_METRICS}, "interactionEventTypes": None},
})

OBJECT_SCHEMA = variant_struct({
    "msg": None,
    "adGroupAd": {
        "status": None, "adGroup": None,
        "policySummary": {"approvalStatus": None},
        "ad": {"type": None, "addedByGoogleAds": None, "finalUrls": None, "expandedTextAd": None},
    },
})


def without_no_data(raw: DataFrame) -> DataFrame:
    """Drop NULL payloads and payloads containing the no-data text anywhere.

    This is a substring test on the raw text, applied before parsing; ads
    whose own text contains those words are dropped as well.
    """
    return raw.filter(F.col("json_payload").isNotNull()
                      & ~F.col("json_payload").contains(NO_DATA_TEXT))


# --------------------------------------------------------------------------- fact

def fact(reports: DataFrame) -> DataFrame:
    """Daily metrics per landed file, day, ad, device and network.

    The payload is parsed once into text leaves.  Identifiers, segments and
    metrics are scalars; a value that is an object or an array reads as NULL.
    ``interactioneventtypes`` is the compact JSON text of its list.
    """
    p = parse_object(F.col("json_payload"), REPORT_SCHEMA)
    rows = without_no_data(reports).select(
        "sourcefile", "personid", "accountid", "adid", "json_payload", p.alias("p"))
    raw = F.col("json_payload")
    grouped = rows.select(
        "sourcefile", "personid", "accountid",
        text_scalar(F.col("p.campaign.id"), raw, "campaign", "id").alias("campaignid"),
        last_segment(text_scalar(F.col("p.adGroup.baseAdGroup"), raw, "adGroup", "baseAdGroup"), "/")
        .alias("adgroupid"),
        F.col("p.metrics.interactionEventTypes").alias("interactioneventtypes"),
        text_scalar(F.col("p.segments.date"), raw, "segments", "date").alias("date"),
        text_scalar(F.col("p.segments.device"), raw, "segments", "device").alias("device"),
        text_scalar(F.col("p.segments.adNetworkType"), raw, "segments", "adNetworkType").alias("adnetworktype"),
        "adid",
        *[strict_cast(number_scalar(F.col("p.metrics")[key]), t, key).alias(col)
          for col, key, t in REPORT_METRICS],
    )
    aggs = []
    for col, _, t in REPORT_METRICS:
        total = F.sum(col)
        if col == "cost":
            total = total / MICROS
        elif t == "float":
            total = total.cast("float")
        aggs.append(total.alias(col))
    out = grouped.groupBy(*FACT_KEYS).agg(*aggs)
    pkey = md5_concat(F.col("date"), F.col("personid"), F.col("accountid"), F.col("adid"),
                      F.col("device"), F.col("adnetworktype"))
    return out.select(pkey.alias("pkey"), *FACT_KEYS, *[m[0] for m in REPORT_METRICS])


# ---------------------------------------------------------------------------- dim

def object_attributes(objects: DataFrame) -> DataFrame:
    """Parsed attribute columns of landed object rows (no filtering)."""
    p = parse_object(F.col("json_payload"), OBJECT_SCHEMA)
    a = F.col("p.adGroupAd")
    ad_type = scalar_text(a["ad"]["type"])
    return objects.select(
        "sourcefile", "personid", "accountid", "adid", "json_payload", p.alias("p")).select(
        "sourcefile", "personid", "accountid", "adid", "json_payload",
        scalar_text(F.col("p.msg")).alias("msg"),
        F.col("p").isNotNull().alias("is_object"),
        scalar_text(a["status"]).alias("status"),
        ad_type.alias("type"),
        F.when(ad_type == "EXPANDED_TEXT_AD", json_text(a["ad"]["expandedTextAd"]))
         .otherwise(F.lit("unknown")).alias("details"),
        json_text(a["ad"]["finalUrls"]).alias("finalurls"),
        scalar_text(a["ad"]["addedByGoogleAds"]).alias("addedbygoogleads"),
        scalar_text(a["policySummary"]["approvalStatus"]).alias("approvalstatus"),
        last_segment(scalar_text(a["adGroup"]), "/").alias("adgroupid"),
    )


def dim(objects: DataFrame) -> DataFrame:
    """Distinct ad attributes per landed object row."""
    attrs = object_attributes(without_no_data(objects))
    pkey = md5_concat(F.col("personid"), F.col("accountid"), F.col("adid"), F.col("status"))
    return attrs.select(pkey.alias("pkey"), *DIM_COLUMNS[1:]).distinct()


def dim_latest(objects: DataFrame) -> DataFrame:
    """One attribute row per ad, taken from its latest object snapshot.

    Markers are recognised by an exact ``msg`` member, so ads whose text
    mentions "no data" are kept.  The snapshot day is the fourth
    ``:``-field from the end of the landed file name.
    """
    attrs = object_attributes(objects)
    usable = (F.col("is_object") & (F.col("adid") != "")
              & (F.col("msg").isNull() | (F.col("msg") != NO_DATA_TEXT)))
    day = F.try_to_date(F.element_at(F.split(last_segment(F.col("sourcefile"), "/"), ":"), -4),
                        "yyyy-MM-dd")
    ranked = attrs.withColumn("snapshot_day", day).withColumn("__usable", F.coalesce(usable, F.lit(False)))
    # Usable rows rank first and the filter runs after the window, so it is
    # not pushed below the parse (which would parse every payload twice).
    latest = latest_per_key(ranked, ["adid"], [F.col("__usable").desc(),
                                              F.col("snapshot_day").desc_nulls_last(),
                                              F.col("sourcefile").desc(),
                                              F.col("json_payload").desc()]).filter("__usable")
    return latest.select("adid", "accountid", "snapshot_day", "status", "type", "finalurls",
                         "approvalstatus")


# --------------------------------------------------------------------------- mart

def dim_tuples(dim_rows: DataFrame) -> DataFrame:
    """Distinct (adid, type, status, finalurls) of the dimension, aggregated
    before the join so each fact meets one row per distinct tuple."""
    return dim_rows.select("adid", "type", "status", "finalurls").distinct()


def mart(fact_rows: DataFrame, dim_rows: DataFrame) -> DataFrame:
    """Facts with their ad's type, status and URL list.

    A left join on ``adid``: an unmatched fact keeps NULL attributes, and an
    ad with k distinct tuples gives k rows per fact (repeating ``pkey``).
    The dimension side is small after the distinct; adaptive execution
    turns the join into a broadcast when its measured size allows.
    """
    return (fact_rows.join(dim_tuples(dim_rows), "adid", "left")
            .select(*MART_COLUMNS))


def mart_latest_status(fact_rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Facts with the attributes of their ad's latest snapshot (one row per fact)."""
    cols = ["sourcefile", "personid", "accountid", "campaignid", "adgroupid", "date", "device",
            "adnetworktype", "adid", "pkey", "impressions", "clicks", "cost", "conversions"]
    return (fact_rows.select(*cols)
            .join(latest.select("adid", "type", "status", "finalurls"), "adid", "left")
            .select(*cols, "type", "status", "finalurls"))


# ----------------------------------------------------------------- cross-model tests

def _sum_stats(df: DataFrame, id_col: str, measure: str) -> DataFrame:
    return df.groupBy(id_col).agg(F.sum(measure).alias("s"), F.count(F.lit(1)).alias("n"),
                                  F.count(measure).alias("nn"))


def sums_match_test(model: DataFrame, other: DataFrame, measure: str = "impressions",
                    id_left: str = "adid", id_right: str = "adid") -> DataFrame:
    """Totals of ``measure`` compared through a many-to-many left join on ids.

    Equivalent to summing over the joined rows, without building them: each
    side is first reduced to (id, sum, rows), then a left-side sum is
    weighted by the matching rows on the right (1 when unmatched) and a
    right-side sum by the rows on the left.  Returns one ``diff`` row when
    the difference is non-NULL and not zero.
    """
    left = _sum_stats(model, id_left, measure).alias("l")
    right = _sum_stats(other.withColumnRenamed(id_right, "__rid"), "__rid", measure).alias("r")
    joined = left.join(right, F.col("l." + id_left) == F.col("r.__rid"), "left")
    matched = F.col("r.__rid").isNotNull()
    a_term = F.when(matched, F.col("l.s") * F.col("r.n")).otherwise(F.col("l.s"))
    a_nonnull = F.when(matched, F.col("l.nn") * F.col("r.n")).otherwise(F.col("l.nn"))
    b_term = F.when(matched, F.col("r.s") * F.col("l.n"))
    b_nonnull = F.when(matched, F.col("r.nn") * F.col("l.n")).otherwise(F.lit(0))
    totals = joined.agg(F.sum(a_term).alias("a"), F.sum(a_nonnull).alias("an"),
                        F.sum(b_term).alias("b"), F.sum(b_nonnull).alias("bn"))
    a = F.when(F.col("an") > 0, F.col("a"))
    b = F.when(F.col("bn") > 0, F.col("b"))
    return totals.select((a - b).cast("bigint").alias("diff")).filter(
        F.col("diff").isNotNull() & (F.col("diff") != 0))


def totals_match_test(model: DataFrame, other: DataFrame,
                      measure: str = "impressions") -> DataFrame:
    """Whole-table totals of ``measure`` compared directly (NULL sums count 0)."""
    both = (model.select(F.col(measure).alias("v"), F.lit(True).alias("is_model"))
            .unionByName(other.select(F.col(measure).alias("v"), F.lit(False).alias("is_model"))))
    totals = both.agg(
        F.coalesce(F.sum(F.when(F.col("is_model"), F.col("v"))), F.lit(0)).cast("bigint")
        .alias("mart_total"),
        F.coalesce(F.sum(F.when(~F.col("is_model"), F.col("v"))), F.lit(0)).cast("bigint")
        .alias("fact_total"))
    return (totals.withColumn("diff", F.col("mart_total") - F.col("fact_total"))
            .filter(F.col("diff") != 0))


def checks(spark: SparkSession, dim_rows: DataFrame, fact_rows: DataFrame,
           mart_rows: DataFrame) -> DataFrame:
    """The declared checks of dimension, fact and mart, failures per check."""
    declared = run_checks(spark, [
        ModelChecks("ads_dim", dim_rows, not_null=["pkey"], unique=["pkey"]),
        ModelChecks("ads_fact", fact_rows, not_null=["pkey"], unique=["pkey"]),
    ])
    numeric = constant_check(spark, "ads_mart", "impressions", "numeric_type",
                             numeric_type_failures(mart_rows, "impressions"))
    sums = constant_check(spark, "ads_mart", "impressions", "sums_match",
                          sums_match_test(mart_rows, fact_rows).agg(
                              F.least(F.count(F.lit(1)), F.lit(1)).alias("failures")))
    return declared.unionByName(numeric).unionByName(sums)


# --------------------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ad_reports"), read_table(spark, data_dir, "ad_objects")


def staging_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the landed sources unchanged and return the staged reports.

    Objects, reports and the match table are copied as they are; the basic
    performance report has no landed data and is staged as an empty table.
    """
    out = out_dir or new_run_dir(spark, "ads-staging")
    reports = read_table(spark, data_dir, "ad_reports")
    for name in ("ad_reports", "ad_objects", "ad_matches"):
        read_table(spark, data_dir, name).write.mode("overwrite").parquet(f"{out}/{name}")
    spark.createDataFrame([], reports.schema).write.mode("overwrite").parquet(
        f"{out}/ad_performance_report")
    return read_stored(spark, f"{out}/ad_reports", reports.schema)


def dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ad dimension and store it partitioned by account."""
    _, objects = _inputs(spark, data_dir)
    return store_and_reload(dim(objects), new_run_dir(spark, "ads-dim"), ["accountid"])


def fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily fact and store it partitioned by day."""
    reports, _ = _inputs(spark, data_dir)
    return store_and_reload(fact(reports), new_run_dir(spark, "ads-fact"), ["date"])


def mart_job(spark: SparkSession, data_dir: str, mart_path: str | None = None) -> DataFrame:
    """Build the mart and merge it into the stored mart by ``pkey``.

    Returns the whole mart result of this run: the rows offered to the
    merge plus the quarantined rows (NULL or repeated ``pkey``).
    """
    reports, objects = _inputs(spark, data_dir)
    run = new_run_dir(spark, "ads-mart")
    result = mart(fact(reports), dim(objects))
    merged = merge_into(result, mart_path or f"{run}/mart", "pkey", ["date"],
                        quarantine_path=f"{run}/quarantine", stage_root=run)
    return merged.merged.unionByName(merged.quarantined)


def dim_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, objects = _inputs(spark, data_dir)
    return dim_latest(objects)


def mart_latest_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    reports, objects = _inputs(spark, data_dir)
    return mart_latest_status(fact(reports), dim_latest(objects))


def sums_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-model test; the fact is materialised once and read twice."""
    reports, objects = _inputs(spark, data_dir)
    f = cut_lineage(fact(reports))
    return sums_match_test(mart(f, dim(objects)), f)


def totals_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    reports, objects = _inputs(spark, data_dir)
    f = cut_lineage(fact(reports))
    return totals_match_test(mart(f, dim(objects)), f)


def checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All declared ads checks; dimension and fact are materialised once and
    shared by the checks, the mart and the cross-model test."""
    reports, objects = _inputs(spark, data_dir)
    d, f = cut_lineage(dim(objects)), cut_lineage(fact(reports))
    return checks(spark, d, f, mart(f, d))


def project_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole ads project, started by hand.

    Stages the sources, stores the dimension (by account) and the fact (by
    day), merges the mart by ``pkey`` (quarantining NULL or repeated keys),
    runs the declared tests into ``checks`` and returns the stored mart.
    """
    out = out_dir or new_run_dir(spark, "ads-project")
    staged = staging_job(spark, data_dir, f"{out}/staging")
    objects = read_stored(spark, f"{out}/staging/ad_objects",
                          read_table(spark, data_dir, "ad_objects").schema)
    d = store_and_reload(dim(objects), f"{out}/dim", ["accountid"])
    f = store_and_reload(fact(staged), f"{out}/fact", ["date"])
    result = mart(f, d)
    merge_into(result, f"{out}/mart", "pkey", ["date"],
               quarantine_path=f"{out}/mart_quarantine", stage_root=f"{out}/merge")
    stored_mart = read_stored(spark, f"{out}/mart", result.schema, ["date"])
    checks(spark, d, f, stored_mart).write.mode("overwrite").parquet(f"{out}/checks")
    return stored_mart
