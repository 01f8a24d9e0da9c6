"""Social-ads extraction: API responses to envelopes, entities and daily facts.

Requests and responses are tables here.  Every response row
is classified once (error, data, empty, no-data marker), duplicate answers
to one request are reduced to the earliest, page chains are followed with
:func:`tidewater.operators.paging.follow_chains`, and each reached page is
exploded into one envelope row per element::

    user_hash, person_id, account_id, entity_id, url, json_payload

:mod:`tidewater.plans.requests` builds the requests, :mod:`tidewater.plans.landing`
stores the answers, and :mod:`tidewater.plans.content` looks up what creatives show.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, VariantType

from tidewater.functions import (hash_identifier, json_text, last_segment, parse_object, scalar_text,
                                 variant_struct)
from tidewater.operators.paging import follow_chains
from tidewater.operators.versioning import latest_per_key
from tidewater.session import new_run_dir
from tidewater.sources.tables import read_table

# Paged entity endpoints, their entity type and landing folder.
PAGED_ENDPOINTS = {
    "adAccounts": ("account", "dims/accounts"),
    "adCampaignGroups": ("campaign_group", "dims/campaign-groups"),
    "adCampaigns": ("campaign", "dims/campaigns"),
    "creatives": ("creative", "dims/creatives"),
}
REPORT_ENDPOINT = "adAnalytics"
REPORT_FOLDER = "facts/creatives"
ACCOUNT_ENDPOINT = "adAccounts"
PLATFORM = "linkedin"
# Payload landed for a page or day that returned no ``elements`` key.
MARKER_PAYLOAD = '{"msg": "no data"}'

REQUEST_KEY = ["run_at", "user_id", "endpoint", "account_id", "report_date", "page_token"]
CHAIN_KEY = ["run_at", "user_id", "endpoint", "account_id"]

# Report element metrics: (output column, element key, integer or decimal).
REPORT_METRICS = [
    ("impressions", "impressions", "int"),
    ("clicks", "clicks", "int"),
    ("landing_page_clicks", "landingPageClicks", "int"),
    ("company_page_clicks", "companyPageClicks", "int"),
    ("total_engagements", "totalEngagements", "int"),
    ("cost_in_usd", "costInUsd", "decimal"),
    ("external_website_conversions", "externalWebsiteConversions", "int"),
    ("post_click_conversions", "externalWebsitePostClickConversions", "int"),
    ("post_view_conversions", "externalWebsitePostViewConversions", "int"),
    ("one_click_leads", "oneClickLeads", "int"),
]

BODY_SCHEMA = StructType([
    StructField("elements", ArrayType(StringType()), True),
    StructField("metadata", StructType([StructField("nextPageToken", VariantType(), True)]), True),
    StructField("code", VariantType(), True),
    StructField("errorDetailType", VariantType(), True),
])
ELEMENT_SCHEMA = variant_struct({
    "id": None, "name": None, "status": None, "intendedStatus": None, "campaignGroup": None,
    "campaign": None, "pivotValue": None, "content": {"reference": None},
    **{key: None for _, key, _ in REPORT_METRICS},
})


# ------------------------------------------------------------------ responses

def classify(pages: DataFrame) -> DataFrame:
    """Add the response class and parsed parts of every body.

    ``cls`` is ``error`` (no body, not a JSON object, or a top-level
    ``code`` / ``errorDetailType``), ``data`` (non-empty ``elements``),
    ``empty`` (empty ``elements``) or ``marker`` (no ``elements`` key).
    """
    df = pages.withColumn("__p", parse_object(F.col("body"), BODY_SCHEMA)).withColumn(
        "__keys", F.when(F.col("__p").isNotNull(), F.json_object_keys("body")))
    has_code = F.array_contains("__keys", "code")
    has_detail = F.array_contains("__keys", "errorDetailType")
    is_error = F.col("__keys").isNull() | has_code | has_detail
    has_elements = F.array_contains("__keys", "elements")
    n = F.size(F.col("__p.elements"))
    token = F.col("__p.metadata.nextPageToken")
    token_is_text = token.isNotNull() & (F.schema_of_variant(token) == "STRING")
    cls = (F.when(is_error, "error")
           .when(has_elements & F.col("__p.elements").isNotNull() & (n > 0), "data")
           .when(has_elements & F.col("__p.elements").isNotNull(), "empty")
           .otherwise("marker"))
    reason = (F.when(F.col("body").isNull(), "no_response")
              .when(F.col("__keys").isNull(), "not_json")
              .when(has_code, "code").when(has_detail, "error_detail"))
    detail = (F.when(has_code, F.coalesce(scalar_text(F.col("__p.code")), json_text(F.col("__p.code"))))
              .when(has_detail, F.coalesce(scalar_text(F.col("__p.errorDetailType")),
                                           json_text(F.col("__p.errorDetailType")))))
    return df.select(
        *pages.columns,
        cls.alias("cls"),
        is_error.alias("is_error"),
        F.when(~is_error & has_elements, F.col("__p.elements")).alias("elements"),
        (~is_error & ~has_elements).alias("is_marker"),
        F.when(~is_error & token_is_text, token.cast("string")).alias("next_token"),
        F.when(~is_error, token_is_text).alias("has_next"),
        F.when(cls.isin("data", "empty"), n).cast("int").alias("n_elements"),
        reason.alias("error_reason"), detail.alias("error_detail"),
    )


def classify_responses(pages: DataFrame) -> DataFrame:
    """Class, record count and next-page flag of every recorded response."""
    return classify(pages).select("fetch_id", F.col("cls").alias("class"), "n_elements", "has_next")


def dedupe_requests(responses: DataFrame) -> DataFrame:
    """One response per request: the earliest answer (then the smallest id)."""
    return latest_per_key(responses, REQUEST_KEY, [F.col("fetched_at").asc(),
                                                  F.col("fetch_id").asc()])


# ---------------------------------------------------------------------- chains

def walk(pages: DataFrame):
    """Classified, de-duplicated paged responses and the result of walking them."""
    responses = dedupe_requests(classify(pages.filter(
        F.col("endpoint").isin(list(PAGED_ENDPOINTS)))))
    chains = follow_chains(responses, CHAIN_KEY)
    return responses, chains


def reached_pages(pages: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Every non-error page reached by a chain, with its position in the chain.

    With an ``endpoint``, only its chains are walked.
    """
    responses, chains = walk(pages if endpoint is None else pages.filter(F.col("endpoint") == endpoint))
    reached = chains.pages.filter(~F.col("is_error")).select("fetch_id", "page_num")
    return responses.drop("page_num").join(reached, "fetch_id")


def paged_source(pages: DataFrame) -> DataFrame:
    """Every element of every reached page, per run, endpoint and account."""
    reached = reached_pages(pages)
    return reached.select(*["run_at", "user_id", "endpoint", "account_id", "page_num"],
                          F.posexplode("elements").alias("element_index", "element")).select(
        "run_at", "user_id", "endpoint", "account_id", F.col("page_num").cast("int"),
        F.col("element_index").cast("int"), "element")


def page_items(page_rows: DataFrame) -> DataFrame:
    """Elements of pages, or one marker item for a page without ``elements``."""
    items = F.when(F.col("is_marker"), F.array(F.lit(None).cast("string"))).otherwise(
        F.col("elements"))
    return page_rows.select("*", F.explode(items).alias("__element"))


def _element_id(element: Column) -> Column:
    return scalar_text(F.from_json(element, variant_struct({"id": None}))["id"])


def envelope(element: Column) -> list[Column]:
    """The fields landed for one element of an answer; a null element is the no-data marker.

    Discovered accounts name themselves; other records belong to the account asked for.
    Report rows have no id of their own.
    """
    own_id = F.coalesce(_element_id(element), F.lit(""))
    discovers = F.col("endpoint") == ACCOUNT_ENDPOINT
    has_id = ~F.col("endpoint").isin(ACCOUNT_ENDPOINT, REPORT_ENDPOINT)
    return [hash_identifier(F.col("user_id")).alias("user_hash"), F.col("person_id").alias("person_id"),
            F.when(discovers, own_id).otherwise(F.col("account_id")).alias("account_id"),
            F.when(has_id, own_id).otherwise("").alias("entity_id"), F.col("url").alias("url"),
            F.coalesce(element, F.lit(MARKER_PAYLOAD)).alias("json_payload")]


def entity_envelopes(reached: DataFrame) -> DataFrame:
    """Envelope rows of reached pages, per run."""
    return page_items(reached).select("run_at", *envelope(F.col("__element")))


def creative_envelopes(reached: DataFrame) -> DataFrame:
    """Envelope rows of reached creative pages with the number that ends each creative's URN."""
    number = F.when(F.col("entity_id") != "", last_segment(F.col("entity_id"), ":"))
    return entity_envelopes(reached).select("*", number.alias("creative_id"))


# ---------------------------------------------------------------------- reports

def report_responses(pages: DataFrame) -> DataFrame:
    """Classified, de-duplicated daily report responses."""
    return dedupe_requests(classify(pages.filter(F.col("endpoint") == REPORT_ENDPOINT)))


def report_envelopes(responses: DataFrame) -> DataFrame:
    """Report rows of non-error responses: one per element, or a marker row."""
    items = page_items(responses.filter(~F.col("is_error")))
    return items.select("run_at", "report_date", *envelope(F.col("__element")))


def creative_report(pages: DataFrame) -> DataFrame:
    """All runs' daily creative report rows."""
    return report_envelopes(report_responses(pages))


def restated_responses_of(responses: DataFrame) -> DataFrame:
    """The response holding each account-day slice: latest run, then earliest
    answer, among non-error ``responses``.  An error never replaces a slice."""
    return latest_per_key(responses.filter(~F.col("is_error")), ["account_id", "report_date"],
                          [F.col("run_at").desc(), F.col("fetched_at").asc(),
                           F.col("fetch_id").asc()])


def restated_responses(pages: DataFrame) -> DataFrame:
    """:func:`restated_responses_of` over the recorded report responses."""
    return restated_responses_of(classify(pages.filter(F.col("endpoint") == REPORT_ENDPOINT)))


def report_restatement(pages: DataFrame) -> DataFrame:
    """Landed report slices after absorbing late corrections.

    Each (account, day) slice holds the rows of its latest successful
    response over all runs; a latest response with an empty list leaves the
    slice empty.  No watermark: corrections of any age are kept.
    """
    return report_envelopes(restated_responses(pages))


def _int_text(v: Column) -> Column:
    t = scalar_text(v)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def _decimal_double(v: Column) -> Column:
    t = scalar_text(v)
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("double"))


def creative_daily_fact(restated: DataFrame) -> DataFrame:
    """Typed daily creative metrics from the restated report slices."""
    rows = restated.filter(F.col("json_payload") != MARKER_PAYLOAD)
    e = F.from_json("json_payload", ELEMENT_SCHEMA)
    parsed = rows.select("account_id", "report_date", e.alias("e"))
    typed = parsed.select(
        "account_id", "report_date",
        last_segment(scalar_text(F.col("e.pivotValue")), ":").alias("creative_id"),
        *[(_int_text(F.col("e")[key]) if kind == "int" else _decimal_double(F.col("e")[key]))
          .alias(col) for col, key, kind in REPORT_METRICS])
    return typed.groupBy("account_id", "creative_id", "report_date").agg(
        *[F.sum(col).alias(col) for col, _, _ in REPORT_METRICS]).select(
        "account_id", "creative_id", "report_date", *[c for c, _, _ in REPORT_METRICS])


# ------------------------------------------------------------------- entities

def newest_elements(pages: DataFrame) -> DataFrame:
    """The newest record of every account, group, campaign and creative.

    ``entity_type, entity_id``, the request's ``account_id``, the parsed record ``e`` and
    the run that returned it last.
    """
    kinds = F.create_map(*[F.lit(x) for endpoint, (kind, _) in PAGED_ENDPOINTS.items() for x in (endpoint, kind)])
    parsed = paged_source(pages).select("*", kinds[F.col("endpoint")].alias("entity_type"),
                                        F.from_json("element", ELEMENT_SCHEMA).alias("e"))
    raw_id = scalar_text(F.col("e.id"))
    rows = parsed.select(
        "entity_type", F.when(F.col("entity_type") == "creative", last_segment(raw_id, ":")).otherwise(raw_id).alias("entity_id"),
        "account_id", "e", F.col("run_at").alias("last_seen_run"), "page_num", "element_index")
    return latest_per_key(rows, ["entity_type", "entity_id"],
                          [F.col("last_seen_run").desc(), F.col("page_num").asc(), F.col("element_index").asc()])


def entity_current(pages: DataFrame) -> DataFrame:
    """Latest attributes of every account, group, campaign and creative."""
    kind = F.col("entity_type")
    is_creative = kind == "creative"
    return newest_elements(pages).select(
        "entity_type", "entity_id",
        F.when(kind == "account", F.col("entity_id")).otherwise(F.col("account_id")).alias("account_id"),
        F.when(kind == "campaign", last_segment(scalar_text(F.col("e.campaignGroup")), ":"))
        .when(is_creative, last_segment(scalar_text(F.col("e.campaign")), ":")).alias("parent_id"),
        scalar_text(F.col("e.name")).alias("name"),
        F.when(is_creative, scalar_text(F.col("e.intendedStatus")))
        .otherwise(scalar_text(F.col("e.status"))).alias("status"),
        "last_seen_run")


def campaign_performance(daily: DataFrame, entities: DataFrame) -> DataFrame:
    """Daily performance per campaign via the current creative-to-campaign map."""
    creatives = entities.filter(F.col("entity_type") == "creative").select(
        F.col("entity_id").alias("creative_id"), F.col("parent_id").alias("campaign_id"))
    joined = daily.join(creatives, "creative_id", "left")
    return joined.groupBy("account_id", "campaign_id", "report_date").agg(
        F.count_distinct("creative_id").alias("creatives"),
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("cost_in_usd").alias("cost_in_usd"),
        F.sum("external_website_conversions").alias("conversions"))


# --------------------------------------------------------------------- audits

def extract_errors(pages: DataFrame) -> DataFrame:
    """Failed requests and broken page chains, with the reason."""
    responses = dedupe_requests(classify(pages))
    failed = responses.filter(F.col("is_error")).select(
        "fetch_id", "run_at", "endpoint", "account_id", "report_date", "page_num",
        F.col("error_reason").alias("reason"), F.col("error_detail").alias("detail"))
    _, chains = walk(pages)
    info = responses.select("fetch_id", "run_at", "endpoint", "account_id", "report_date",
                            "page_num")
    broken = chains.failures.select("fetch_id", "reason", "detail").join(info, "fetch_id").select(
        "fetch_id", "run_at", "endpoint", "account_id", "report_date", "page_num", "reason",
        "detail")
    return failed.unionByName(broken)


def _total(elements: Column, key: str) -> Column:
    """Sum of an integer metric over all elements; missing values count 0."""
    parsed = F.transform(F.coalesce(elements, F.array().cast("array<string>")),
                         lambda x: F.coalesce(_int_text(F.from_json(x, ELEMENT_SCHEMA)[key]), F.lit(0)))
    return F.aggregate(parsed, F.lit(0).cast("bigint"), lambda total, x: total + x)


def slice_answers(pages: DataFrame, *parts: Column) -> DataFrame:
    """``account_id, report_date, run_at`` and ``parts`` of the answer that each run got for a slice.

    Of several good answers in a run the earliest counts, then the smallest id.
    """
    ok = classify(pages.filter(F.col("endpoint") == REPORT_ENDPOINT)).filter(~F.col("is_error"))
    named = [part.alias(f"part_{i}") for i, part in enumerate(parts)]
    answer = F.struct("fetched_at", "fetch_id", *named)
    return ok.groupBy("account_id", "report_date", "run_at").agg(F.min(answer).alias("answer"))


def restated_slices(pages: DataFrame) -> DataFrame:
    """Report slices whose content changed between first and latest successful fetch."""
    # Objects of equal content give equal texts, as parsing them sorts their keys.
    content = F.when(F.col("is_marker"), F.array(F.lit(MARKER_PAYLOAD))).otherwise(F.array_sort(F.transform(
        F.coalesce("elements", F.array().cast("array<string>")), lambda x: F.to_json(F.parse_json(x)))))
    count = F.coalesce(F.size("elements"), F.lit(0)).cast("bigint")
    answers = slice_answers(pages, content, F.when(F.col("is_marker"), 0).otherwise(count),
                            _total(F.col("elements"), "impressions"),
                            _total(F.col("elements"), "externalWebsiteConversions"))
    slices = answers.groupBy("account_id", "report_date").agg(
        F.min_by("answer", "run_at").alias("first"), F.max_by("answer", "run_at").alias("last"),
        F.count(F.lit(1)).alias("runs"))
    first, last = F.col("first"), F.col("last")
    return slices.filter(first["part_0"] != last["part_0"]).select(
        "account_id", "report_date", "runs", first["part_1"].alias("first_elements"),
        last["part_1"].alias("last_elements"),
        (last["part_2"] - first["part_2"]).alias("impressions_change"),
        (last["part_3"] - first["part_3"]).alias("conversions_change"))


def conversion_maturity(pages: DataFrame) -> DataFrame:
    """How conversions grow from one run's answer to the next, by the report's age in days.

    Reports are fetched again for weeks because conversions arrive late.  Where growth
    ends, so may the lookback window.  A slice has one answer per run of that window.
    """
    dated = pages.filter(F.col("report_date").isNotNull() & F.col("account_id").isNotNull())
    answers = slice_answers(dated, _total(F.col("elements"), "externalWebsiteConversions")).select(
        "account_id", "report_date", "run_at", F.col("answer.part_0").alias("before"))
    runs = Window.partitionBy("account_id", "report_date").orderBy("run_at")
    pairs = answers.withColumn("after", F.lead("before").over(runs)).filter("after IS NOT NULL")
    age = F.datediff(F.to_date("run_at"), F.col("report_date"))
    grown = pairs.groupBy(age.alias("age_days")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("before") != F.col("after")).alias("changed"),
        F.sum("before").alias("conversions_before"), F.sum("after").alias("conversions_after"))
    growth = F.try_divide("conversions_after", "conversions_before") - 1
    return grown.select("*", growth.alias("growth"))


# ------------------------------------------------------------------------ jobs

def recorded_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_pages")


def paged_source_job(spark, data_dir):
    return paged_source(recorded_pages(spark, data_dir))


def classify_responses_job(spark, data_dir):
    return classify_responses(recorded_pages(spark, data_dir))


def report_restatement_job(spark, data_dir):
    return report_restatement(recorded_pages(spark, data_dir))


def creative_daily_fact_job(spark, data_dir):
    return creative_daily_fact(report_restatement(recorded_pages(spark, data_dir)))


def entity_current_job(spark, data_dir):
    return entity_current(recorded_pages(spark, data_dir))


def campaign_performance_job(spark, data_dir):
    pages = recorded_pages(spark, data_dir)
    return campaign_performance(creative_daily_fact(report_restatement(pages)),
                                entity_current(pages))


def extract_errors_job(spark, data_dir):
    """Failures, written to the quarantine and returned from it."""
    errors = extract_errors(recorded_pages(spark, data_dir))
    out = new_run_dir(spark, "li-errors")
    errors.write.mode("overwrite").parquet(out)
    return spark.read.schema(errors.schema).parquet(out)


def restated_slices_job(spark, data_dir):
    return restated_slices(recorded_pages(spark, data_dir))


def conversion_maturity_job(spark, data_dir):
    return conversion_maturity(recorded_pages(spark, data_dir))
