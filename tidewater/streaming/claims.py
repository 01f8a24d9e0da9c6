"""Incremental claims ingestion with Structured Streaming.

Landed files are picked up once each (the file source's checkpoint records
which files were processed), in any arrival order and trigger grouping.

* :func:`ingest_bronze` appends new lines to a bronze table through the
  exactly-once Parquet file sink.
* :func:`maintain_current` keeps history and current tables equal to a full
  rebuild without rewriting them: each micro-batch appends its distinct deliveries
  and the newest one of every item it touches to a ledger
  (:mod:`tidewater.operators.ledger`).  A late batch
  shifts the version numbers of later deliveries, as the rebuild does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions import decode_file_path
from tidewater.operators.ledger import COMPACT_EVERY
from tidewater.plans import claims as C

LANDED_LINE_SCHEMA = "path string, json_payload string, landed_at timestamp_ntz"


def landed_line_stream(spark: SparkSession, folder: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed claims lines kept as rows (path, line, landing time)."""
    reader = spark.readStream.schema(LANDED_LINE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def raw_text_stream(spark: SparkSession, pattern: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw JSON lines from landed text files matching ``pattern``
    (for example ``<root>/json/*/*``), with each line's file path."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(pattern).select(
        decode_file_path(F.col("_metadata.file_path")).alias("path"),
        F.col("value").alias("json_payload"))


def ingest_bronze(lines: DataFrame, bronze_path: str, checkpoint: str) -> StreamingQuery:
    """Append the bronze form of newly landed lines; stops when all available
    files are processed.  Restarting with the same checkpoint resumes
    without loss or duplicates."""
    query = (C.bronze(lines).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(bronze_path))
    query.awaitTermination()
    return query


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    return spark.read.schema("_path string, converted_at timestamp_ntz, json_payload string") \
        .parquet(bronze_path)


def maintain_current(lines: DataFrame, root: str, checkpoint: str,
                     compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Add all available files to the ledger at ``root``, then stop.

    Every ``compact_every`` batches the current table is stored anew.
    """
    def on_batch(batch: DataFrame, epoch: int) -> None:
        if not batch.isEmpty():
            C.add_to_ledger(batch, root, epoch)
            if (epoch + 1) % compact_every == 0:
                C.compact_ledger(batch.sparkSession, root)

    query = (lines.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


read_current = C.ledger_current
read_history = C.ledger_versions
