"""Land daily report slices from a stream of API responses.

Each (account, day) slice must hold the rows of its newest successful
response (latest run, then earliest answer, then smallest id), whatever
order responses arrive in.  No watermark is used: a correction for any day
is accepted.

The landed table is partitioned by report day.  Every row carries the
identity of the response it came from; an empty answer is kept as a single
tombstone row so that it can clear an older slice.  Per micro-batch, for the
days touched: rows of the batch's responses replace any earlier copy (a
replay is harmless), then each slice keeps only the rows of its best
response, and the touched days are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions import hash_identifier
from tidewater.operators.merge import in_partitions_of
from tidewater.operators.sinks import read_stored, read_stored_if_exists, write_partitioned
from tidewater.operators.versioning import latest_per_key
from tidewater.plans import social as S

RESPONSE_ID = ["run_at", "fetched_at", "fetch_id"]
SLICE = ["account_id", "report_date"]
TOMBSTONE = "__tombstone"
RESTATED_COLUMNS = ["run_at", "report_date", "user_hash", "person_id", "account_id", "entity_id",
                    "url", "json_payload"]


def response_stream(spark: SparkSession, folder: str, schema,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def slice_rows(responses: DataFrame) -> DataFrame:
    """Landed rows of successful report responses, tagged with their response.

    An empty answer yields one tombstone row."""
    ok = S.classify(responses.filter(F.col("endpoint") == S.REPORT_ENDPOINT)).filter(
        ~F.col("is_error"))
    rows = S.page_items(ok)
    marker = F.col("__element").isNull()
    envelope = rows.select(
        *RESPONSE_ID, "report_date", hash_identifier(F.col("user_id")).alias("user_hash"),
        "person_id", "account_id", F.lit("").alias("entity_id"), "url",
        F.when(marker, F.lit(S.MARKER_PAYLOAD)).otherwise(F.col("__element")).alias("json_payload"),
        F.lit(False).alias(TOMBSTONE))
    empty = ok.filter(F.col("cls") == "empty").select(
        *RESPONSE_ID, "report_date", hash_identifier(F.col("user_id")).alias("user_hash"),
        "person_id", "account_id", F.lit("").alias("entity_id"), "url",
        F.lit(None).cast("string").alias("json_payload"), F.lit(True).alias(TOMBSTONE))
    return envelope.unionByName(empty)


def apply_batch(batch: DataFrame, root: str, epoch: int | str) -> None:
    """Fold responses into the stored slices; ``epoch`` names the staging folder."""
    spark = batch.sparkSession
    stage = f"{root}/_stage/epoch={epoch}"
    new_rows = slice_rows(batch)
    write_partitioned(new_rows, f"{stage}/rows", ["report_date"])
    staged = read_stored(spark, f"{stage}/rows", new_rows.schema)
    landed = read_stored_if_exists(spark, f"{root}/slices", new_rows.schema)
    if landed is None:
        pool = staged
    else:
        replayed = staged.select("fetch_id").distinct()
        pool = (in_partitions_of(landed, staged, ["report_date"])
                .join(replayed, "fetch_id", "left_anti").unionByName(staged))
    responses = pool.select(*SLICE, *RESPONSE_ID).distinct()
    best = latest_per_key(responses, SLICE, [F.col("run_at").desc(), F.col("fetched_at").asc(),
                                             F.col("fetch_id").asc()])
    content = pool.join(best.select("fetch_id"), "fetch_id", "left_semi")
    write_partitioned(content, f"{stage}/content", ["report_date"])
    out = read_stored(spark, f"{stage}/content", new_rows.schema)
    write_partitioned(out, f"{root}/slices", ["report_date"], dynamic=landed is not None)


def land_report_stream(responses: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Run slice landing over all available responses, then stop."""
    def on_batch(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                apply_batch(batch, root, epoch)
        finally:
            batch.unpersist()

    query = (responses.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


SLICE_SCHEMA = ("run_at timestamp_ntz, fetched_at timestamp_ntz, fetch_id bigint, "
                "report_date date, user_hash string, person_id string, account_id string, "
                "entity_id string, url string, json_payload string, __tombstone boolean")


def read_slices(spark: SparkSession, root: str) -> DataFrame:
    schema = spark.createDataFrame([], SLICE_SCHEMA).schema
    return (read_stored(spark, f"{root}/slices", schema).filter(~F.col(TOMBSTONE))
            .select(*RESTATED_COLUMNS))
