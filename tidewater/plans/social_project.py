"""The whole run for the social-ads platform: answers in, daily creative mart out.

Each run's answers are landed, its reports replace the slices that they answer, and the
entities that it returned become current.  The mart joins the two, so old days show the
newest names and statuses too.  All stores lie under one root:

    landing/    objects of every page and report day
    reports/    the newest good answer of every account and day
    entities/   attributes of accounts, groups, campaigns and creatives, by run
    mart/       daily creative metrics with those attributes
    quarantine/ failed requests and broken page chains, by run

Runs may come one by one or several at once, and again, with the same mart in the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.sinks import store_and_reload, write_partitioned
from tidewater.operators.versioning import latest_per_key
from tidewater.plans import landing
from tidewater.plans import social as S
from tidewater.session import new_run_dir
from tidewater.streaming import reports

ENTITY_SCHEMA = ("entity_type string, entity_id string, account_id string, parent_id string, name string, "
                 "status string, last_seen_run timestamp_ntz")
MART_COLUMNS = ["account_id", "creative_id", "report_date", "account_name", "campaign_group_id", "campaign_group_name",
                "campaign_id", "campaign_name", "campaign_status", "creative_status", *[c for c, _, _ in S.REPORT_METRICS]]


def _by_run(rows: DataFrame, run_at: str, path: str) -> None:
    """Store rows under the runs they come from, replacing what those runs stored before."""
    write_partitioned(rows.withColumn("run", F.date_format(run_at, "yyyyMMdd'T'HHmmss.SSSSSS")), path, ["run"], dynamic=True)


def stored_entities(spark: SparkSession, root: str) -> DataFrame:
    """The newest attributes of every entity over all stored runs."""
    stored = spark.read.schema(ENTITY_SCHEMA).parquet(f"{root}/entities")
    return latest_per_key(stored.select(*[c.split()[0] for c in ENTITY_SCHEMA.split(", ")]),
                          ["entity_type", "entity_id"], [F.col("last_seen_run").desc()])


def creative_mart(daily: DataFrame, entities: DataFrame) -> DataFrame:
    """Daily facts with the attributes of their creative, campaign, group and account.

    An entity that isn't known gives nulls; the fact and the id that points to it stay.
    """
    def named(kind: str, key: str, **columns: str) -> DataFrame:
        return entities.filter(F.col("entity_type") == kind).select(
            F.col("entity_id").alias(key), *[F.col(c).alias(alias) for alias, c in columns.items()])
    parts = [("creative_id", named("creative", "creative_id", creative_status="status", campaign_id="parent_id")),
             ("campaign_id", named("campaign", "campaign_id", campaign_name="name", campaign_status="status",
                                   campaign_group_id="parent_id")),
             ("campaign_group_id", named("campaign_group", "campaign_group_id", campaign_group_name="name")),
             ("account_id", named("account", "account_id", account_name="name"))]
    return reduce(lambda mart, part: mart.join(part[1], part[0], "left"), parts, daily).select(*MART_COLUMNS)


def process_runs(pages: DataFrame, root: str) -> DataFrame:
    """Process the runs in ``pages`` into the stores at ``root``; returns the stored mart."""
    spark = pages.sparkSession
    landing.land(landing.objects(landing.landed_answers(pages)), f"{root}/landing")
    _by_run(S.extract_errors(pages), "run_at", f"{root}/quarantine")

    # Responses are known by their ids, so processing them again replaces their own rows.
    reports.apply_batch(pages, f"{root}/reports", new_run_dir(spark, "reports").rpartition("/")[2])
    _by_run(S.entity_current(pages), "last_seen_run", f"{root}/entities")

    daily = S.creative_daily_fact(reports.read_slices(spark, f"{root}/reports"))
    return store_and_reload(creative_mart(daily, stored_entities(spark, root)), f"{root}/mart", [])


def project_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All recorded runs processed into empty stores."""
    return process_runs(S.recorded_pages(spark, data_dir), new_run_dir(spark, "li-project"))
