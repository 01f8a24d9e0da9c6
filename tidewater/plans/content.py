"""What creatives show: posts and messages, and how their texts perform.

A creative names its post or message by URN.  The platform is asked for each of them
again after every run, as texts are edited and posts deleted.  A lookup therefore has
several answers, and the newest good one up to a run is what the creative showed then.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import last_segment, parse_object, scalar_text, variant_struct
from tidewater.operators.versioning import latest_per_key
from tidewater.plans import social as S
from tidewater.plans.requests import API_ROOT, url_encoded
from tidewater.sources.tables import read_table

POST_ENDPOINT = "posts"
MESSAGE_ENDPOINT = "adInMailContents"
REFERENCE = variant_struct({"content": {"reference": None}})
POST = variant_struct({"commentary": None})


def content_requests(creatives: DataFrame, api_root: str = API_ROOT) -> DataFrame:
    """Creative envelope rows with the lookup of their content.

    A post is fetched by its percent-encoded URN; a sponsored message by the
    last segment of its URN.  Markers carry no content reference.
    """
    urn = scalar_text(F.from_json("json_payload", REFERENCE)["content"]["reference"])
    named = creatives.select("run_at", "account_id", "creative_id", "entity_id", urn.alias("content_urn"))
    is_message = F.col("content_urn").contains("adInMailContent")
    key = F.when(is_message, last_segment(F.col("content_urn"), ":")).otherwise(F.col("content_urn"))
    endpoint = F.when(is_message, MESSAGE_ENDPOINT).when(F.col("content_urn").isNotNull(), POST_ENDPOINT)
    return named.select(
        "*", F.when(is_message, "message").when(F.col("content_urn").isNotNull(), "post").alias("content_kind"),
        F.concat(F.lit(f"{api_root}/"), endpoint, F.lit("/"), url_encoded(key)).alias("lookup_url"))


def looked_up(url: Column) -> Column:
    """The URN or number that a lookup URL ends in, percent-decoded."""
    return F.try_url_decode(F.replace(last_segment(url, "/"), F.lit("+"), F.lit("%2B")))


def content_answers(pages: DataFrame) -> DataFrame:
    """``endpoint, key, run_at, content``: the good answer of each run to each lookup.

    Of several answers in a run the earliest counts, then the smallest id.
    """
    answers = S.classify(pages.filter(F.col("endpoint").isin(POST_ENDPOINT, MESSAGE_ENDPOINT))).filter(~F.col("is_error"))
    keyed = answers.withColumn("key", looked_up(F.col("url")))
    return latest_per_key(keyed, ["endpoint", "key", "run_at"], [F.col("fetched_at"), F.col("fetch_id")]).select(
        "endpoint", "key", "run_at", F.col("body").alias("content"))


def fetch_content(requests: DataFrame, transport: Callable[[str], str]) -> DataFrame:
    """Fetch every distinct lookup URL once with ``transport(url) -> text``.

    Requests are de-duplicated first, so each URL is fetched once however
    many creatives share it; fetching runs on executors in Arrow batches.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"lookup_url": pdf["lookup_url"],
                                "fetched_content": [transport(u) for u in pdf["lookup_url"]]})

    urls = requests.select("lookup_url").filter(F.col("lookup_url").isNotNull()).distinct()
    return urls.mapInPandas(fetch, "lookup_url string, fetched_content string")


def lookup_content(creatives: DataFrame, answers: DataFrame,
                   transport: Callable[[str], str] | None = None) -> DataFrame:
    """Creative rows with the content that they showed in their run.

    ``answers`` are those of :func:`content_answers`; each holds from its run until the
    next answer to the same lookup.  With a ``transport``, lookups without an answer are
    fetched.
    """
    runs = Window.partitionBy("endpoint", "key").orderBy("run_at")
    valid = answers.select("endpoint", "key", "content", F.col("run_at").alias("since"),
                           F.lead("run_at").over(runs).alias("until"))
    requests = content_requests(creatives).withColumn("key", looked_up(F.col("lookup_url"))).withColumn(
        "endpoint", F.when(F.col("content_kind") == "message", MESSAGE_ENDPOINT).otherwise(POST_ENDPOINT))
    in_time = (F.col("run_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("run_at") < F.col("until")))
    same = (requests["key"] == valid["key"]) & (requests["endpoint"] == valid["endpoint"]) & in_time
    found = requests.join(valid, same, "left").select(
        "run_at", "account_id", "creative_id", "entity_id", "content_urn", "content_kind", "lookup_url", "content")
    if transport is not None:
        fetched = fetch_content(found.filter("content IS NULL"), transport)
        found = found.join(fetched, "lookup_url", "left").select(
            *[F.coalesce("content", "fetched_content").alias("content") if c == "content" else c for c in found.columns])
    return found.select("*", F.col("content").isNotNull().alias("fetched"))


def copy_of(content: Column) -> Column:
    """The text of a post without white space at its ends."""
    return F.trim(scalar_text(parse_object(content, POST)["commentary"]), F.lit(" \t\r\n"))


def copy_performance(daily: DataFrame, newest: DataFrame, answers: DataFrame) -> DataFrame:
    """Performance per account and post text, over all creatives that carry the text.

    ``daily`` are creative facts, ``newest`` the newest entity records.  A post that was
    deleted keeps its last text.  Facts whose text isn't known form one row per account.
    """
    creatives = newest.filter("entity_type = 'creative'").select(
        F.col("entity_id").alias("creative_id"), scalar_text(F.col("e.content.reference")).alias("key"))
    last = latest_per_key(answers.filter(F.col("endpoint") == POST_ENDPOINT), ["key"], [F.col("run_at").desc()])
    texts = creatives.join(last.select("key", copy_of(F.col("content")).alias("copy")), "key")
    return daily.join(texts, "creative_id", "left").groupBy("account_id", "copy").agg(
        F.count_distinct("creative_id").alias("creatives"), F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"), F.sum("cost_in_usd").alias("cost_in_usd"),
        F.sum("external_website_conversions").alias("conversions"))


# -------------------------------------------------------------------------- jobs

def _answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return content_answers(read_table(spark, data_dir, "api_content_pages"))


def lookup_content_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's creatives with the post that they showed."""
    reached = S.reached_pages(S.recorded_pages(spark, data_dir), "creatives")
    creatives = S.creative_envelopes(reached).filter(F.col("creative_id").isNotNull())
    return lookup_content(creatives, _answers(spark, data_dir))


def copy_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = S.recorded_pages(spark, data_dir)
    return copy_performance(S.creative_daily_fact(S.report_restatement(pages)), S.newest_elements(pages),
                            _answers(spark, data_dir))
