"""The landing zone: one object per answered page or report day.

An object is named after its request::

    <user hash>:<person>:<account>:<kind>:<from>:<to>[:<page size>:<page>]

so a repeated request replaces its own answer and nothing else.  It holds one
tab-separated envelope line per element, the no-data marker, or a blank line for an empty
list (Spark skips empty files).  A failed request writes no object and leaves the older one.  The log of the zone
says which run wrote each object, so an older run never replaces what a newer one wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import hash_identifier
from tidewater.operators.sinks import read_stored_if_exists
from tidewater.operators.versioning import latest_per_key
from tidewater.plans import requests as R
from tidewater.plans import social as S
from tidewater.session import cut_lineage, new_run_dir
from tidewater.sources.envelopes import envelope_line, read_envelopes
from tidewater.sources.files import raw_json_lines
from tidewater.sources.objects import object_name, object_path, store_objects
from tidewater.sources.tables import read_table

FOLDERS = {endpoint: folder for endpoint, (_, folder) in S.PAGED_ENDPOINTS.items()} | {
    S.REPORT_ENDPOINT: S.REPORT_FOLDER}
PAGE_SIZE = 100
LOG = "_landed"
LOG_SCHEMA = "object_name string, folder string, run_at timestamp_ntz"
ENVELOPE_COLUMNS = ["run_at", "user_hash", "person_id", "account_id", "entity_id", "url", "json_payload"]


def _by_endpoint(values: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("endpoint")]


def landed_answers(pages: DataFrame) -> DataFrame:
    """Good answers of every run, but for accounts that the run didn't discover.

    Page chains are walked once for all endpoints.  The answers are stored, as envelopes,
    objects and accounts are all made from them.
    """
    paged = S.reached_pages(pages)
    reports = S.report_responses(pages).filter(~F.col("is_error"))
    answers = cut_lineage(paged.unionByName(reports))
    discovery = F.col("endpoint") == S.ACCOUNT_ENDPOINT
    accounts = R.accounts_of(answers.filter(discovery)).select("run_at", "account_id").distinct()
    return answers.filter(discovery).unionByName(
        answers.filter(~discovery).join(accounts, ["run_at", "account_id"], "left_semi").select(*answers.columns))


def objects(answers: DataFrame) -> DataFrame:
    """``folder, object_name, run_at, content`` of the object that each answer is landed as.

    Of several answers for one object the newest run's counts, and in a run the earliest.
    """
    kinds = {e: "{}-{}".format(*folder.replace("-", "").split("/")) for e, folder in FOLDERS.items()}
    is_report, discovers = F.col("endpoint") == S.REPORT_ENDPOINT, F.col("endpoint") == S.ACCOUNT_ENDPOINT
    day = F.date_format(F.when(is_report, F.col("report_date")).otherwise(F.to_date("run_at")), "yyyy-MM-dd")
    text = lambda column: F.coalesce(column.cast("string"), F.lit(""))
    name = F.concat_ws(
        ":", hash_identifier(F.col("user_id")), text(F.col("person_id")), F.when(~discovers, text(F.col("account_id"))),
        _by_endpoint(kinds), text(day), text(day), F.when(~is_report, F.concat_ws(":", F.lit(PAGE_SIZE), "page_num")))
    elements = F.when(F.col("is_marker"), F.array(F.lit(None).cast("string"))).otherwise(F.col("elements"))
    lines = F.transform(elements, lambda element: envelope_line(S.envelope(element)))
    made = answers.select("run_at", "fetched_at", "fetch_id", _by_endpoint(FOLDERS).alias("folder"),
                          name.alias("object_name"), F.concat(F.array_join(lines, "\n"), F.lit("\n")).alias("content"))
    newest = latest_per_key(made, ["object_name"], [F.col("run_at").desc(), F.col("fetched_at"), F.col("fetch_id")])
    return newest.select("folder", "object_name", "run_at", "content")


def land(new: DataFrame, root: str) -> None:
    """Store ``objects`` under ``root``, unless a newer run has written them already.

    Landing several runs at once leaves what landing them one by one does, and landing
    them again changes nothing.  The log is written last: after a failure the same
    objects are simply stored again.
    """
    spark = new.sparkSession
    log = read_stored_if_exists(spark, f"{root}/{LOG}", spark.createDataFrame([], LOG_SCHEMA).schema)
    if log is not None:
        written = log.groupBy("object_name").agg(F.max("run_at").alias("written"))
        new = new.join(written, "object_name", "left").filter("written IS NULL OR written <= run_at").drop("written")
    new = cut_lineage(new)
    store_objects(new.select(object_path(F.col("folder"), F.col("object_name")).alias("path"), "content"), root)
    new.select("object_name", "folder", "run_at").write.mode("append").parquet(f"{root}/{LOG}")


def landed_objects(spark: SparkSession, root: str) -> DataFrame:
    """``folder, object_name, run_at, lines`` of every object in the landing zone.

    Names and lines come from the stored objects, the run from the log.
    """
    stored = raw_json_lines(spark, root).groupBy(object_name(F.col("path")).alias("object_name")).agg(
        F.count_if(F.col("json_payload") != "").alias("lines"))
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/{LOG}").groupBy("object_name", "folder").agg(
        F.max("run_at").alias("run_at"))
    return stored.join(log, "object_name").select("folder", "object_name", "run_at", "lines")


def run_envelopes(answers: DataFrame) -> DataFrame:
    """All envelope rows of ``answers`` with their landing folder and report day."""
    return S.page_items(answers).select(_by_endpoint(FOLDERS).alias("folder"), "report_date", "run_at",
                                        *S.envelope(F.col("__element")))


def extract_run(pages: DataFrame, endpoints: DataFrame, run_at: dt.datetime | None = None) -> DataFrame:
    """Landed answers of one run, the newest by default, of the endpoints that are wired."""
    run = F.lit(run_at) if run_at is not None else F.lit(pages.agg(F.max("run_at")).first()[0])
    return landed_answers(pages.filter(F.col("run_at") == run)).join(
        R.wired(endpoints, S.PLATFORM).select("endpoint"), "endpoint", "left_semi")


# -------------------------------------------------------------------------- jobs

def landing_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all recorded runs and list the objects that the landing zone then holds."""
    root = new_run_dir(spark, "li-landing-zone")
    land(objects(landed_answers(S.recorded_pages(spark, data_dir))), root)
    return landed_objects(spark, root)


def _entity_job(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    """The reached pages of an endpoint, landed under its folder."""
    reached = cut_lineage(S.reached_pages(S.recorded_pages(spark, data_dir), endpoint))
    land(objects(reached), new_run_dir(spark, "li-envelopes"))
    return reached


def extract_accounts_job(spark, data_dir):
    return S.entity_envelopes(_entity_job(spark, data_dir, "adAccounts"))


def extract_campaign_groups_job(spark, data_dir):
    return S.entity_envelopes(_entity_job(spark, data_dir, "adCampaignGroups"))


def extract_campaigns_job(spark, data_dir):
    return S.entity_envelopes(_entity_job(spark, data_dir, "adCampaigns"))


def extract_creatives_job(spark, data_dir):
    return S.creative_envelopes(_entity_job(spark, data_dir, "creatives"))


def extract_creative_report_job(spark, data_dir):
    """All runs' report rows.  Each day's object holds the newest good answer; errors are quarantined."""
    responses = cut_lineage(S.report_responses(S.recorded_pages(spark, data_dir)))
    root = new_run_dir(spark, "li-report")
    land(objects(responses.filter(~F.col("is_error"))), root)
    (responses.filter("is_error")
     .select("fetch_id", "run_at", "account_id", "report_date", "url",
             F.col("error_reason").alias("reason"), F.col("error_detail").alias("detail"))
     .write.mode("overwrite").parquet(f"{root}/_quarantine"))
    return S.report_envelopes(responses)


def extract_run_job(spark, data_dir):
    """The newest run: its answers landed, failures quarantined, envelopes returned."""
    pages = S.recorded_pages(spark, data_dir)
    newest = pages.filter(F.col("run_at") == F.lit(pages.agg(F.max("run_at")).first()[0]))
    answers = extract_run(newest, read_table(spark, data_dir, "api_endpoints"))
    root = new_run_dir(spark, "li-run")
    land(objects(answers), root)
    S.extract_errors(newest).write.mode("overwrite").parquet(f"{root}/_quarantine")
    return run_envelopes(answers)


def read_envelopes_job(spark, data_dir):
    """Land the newest run's envelopes, then read every folder back."""
    root = new_run_dir(spark, "li-landing")
    land(objects(extract_run(S.recorded_pages(spark, data_dir), read_table(spark, data_dir, "api_endpoints"))), root)
    return read_envelopes(spark, root)
