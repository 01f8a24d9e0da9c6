"""Keep the ads mart up to date as report files land.

Every landed report file contributes a fixed set of mart rows (its facts
joined to the ad attributes).  The stream keeps one ledger of all mart rows
seen so far, partitioned by day; the ``pkey`` of a mart row contains its
day, so whether a key is unique can be decided inside one day partition.

Per micro-batch, for each day the batch touches: drop the ledger rows of
the batch's files (a replayed file replaces itself), add the new rows, and
mark every row ``mart`` (non-NULL key seen once) or ``quarantine``.  A key
that was unique and becomes repeated by a later file moves to the
quarantine.  Only touched day partitions are rewritten, and their rows are
shuffled once: by ranges of day and key, which serve the marking and the
writing by day alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewater.operators.merge import in_partitions_of
from tidewater.operators.sinks import read_stored, read_stored_if_exists, write_partitioned
from tidewater.plans import ads

STATE = "__state"
REPORT_ROW_SCHEMA = "sourcefile string, personid string, accountid string, adid string, " \
                    "json_payload string"


def report_file_stream(spark: SparkSession, folder: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed report rows; each file holds whole report files."""
    reader = spark.readStream.schema(REPORT_ROW_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def mark_states(rows: DataFrame) -> DataFrame:
    """``mart`` for rows whose non-NULL key occurs once, else ``quarantine``.

    The rows come out in ranges of ``date`` and ``pkey``, so that a task holds few dates.
    """
    per_key = Window.partitionBy("date", "pkey")
    n = F.count(F.lit(1)).over(per_key)
    return rows.repartitionByRange("date", "pkey").withColumn(STATE, F.when(F.col("pkey").isNotNull() & (n == 1), "mart")
                           .otherwise("quarantine"))


def apply_batch(batch: DataFrame, dims: DataFrame, root: str, epoch: int) -> None:
    spark = batch.sparkSession
    stage = f"{root}/_stage/epoch={epoch}"
    new_rows = ads.mart(ads.fact(batch), dims)
    write_partitioned(new_rows, f"{stage}/rows", ["date"])
    staged = read_stored(spark, f"{stage}/rows", new_rows.schema, ["date"])
    ledger_schema = staged.withColumn(STATE, F.lit("")).schema
    ledger = read_stored_if_exists(spark, f"{root}/ledger", ledger_schema, ["date"])
    files = batch.select("sourcefile").distinct()
    if ledger is None:
        content = staged
    else:
        kept = in_partitions_of(ledger, staged, ["date"]).drop(STATE)
        # Looked up by name alone, so that the rows are shuffled only if a file comes again.
        if not kept.select("sourcefile").distinct().join(files, "sourcefile", "left_semi").isEmpty():
            kept = kept.join(files, "sourcefile", "left_anti")
        content = kept.unionByName(staged)
    write_partitioned(mark_states(content), f"{stage}/content", ["date"], clustered=True)
    marked = read_stored(spark, f"{stage}/content", ledger_schema, ["date"])
    write_partitioned(marked, f"{root}/ledger", ["date"], dynamic=ledger is not None, clustered=True)


def maintain_mart(reports: DataFrame, objects: DataFrame, root: str,
                  checkpoint: str) -> StreamingQuery:
    """Run the mart maintenance over all available report files, then stop."""
    spark = objects.sparkSession
    write_partitioned(ads.dim_tuples(ads.dim(objects)), f"{root}/_dims", [])
    dims = spark.read.parquet(f"{root}/_dims")

    def on_batch(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                apply_batch(batch, dims, root, epoch)
        finally:
            batch.unpersist()

    query = (reports.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def ledger_schema(spark: SparkSession) -> StructType:
    """Declared schema of the ledger (the mart columns plus the row state)."""
    empty = spark.createDataFrame([], REPORT_ROW_SCHEMA)
    return ads.mart(ads.fact(empty), ads.dim(empty)).withColumn(STATE, F.lit("")).schema


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_stored(spark, f"{root}/ledger", ledger_schema(spark), ["date"])


def read_mart(spark: SparkSession, root: str) -> DataFrame:
    return read_ledger(spark, root).filter(F.col(STATE) == "mart").select(*ads.MART_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return (read_ledger(spark, root).filter(F.col(STATE) == "quarantine")
            .select(*ads.MART_COLUMNS))
