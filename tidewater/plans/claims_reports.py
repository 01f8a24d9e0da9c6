"""Claims reports: delivery audits, profiling and analysis over the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import top_level_keys
from tidewater.operators.sinks import write_partitioned
from tidewater.plans import claims as C
from tidewater.session import new_run_dir
from tidewater.sources.tables import read_table

# Typed columns whose loss in parsing is reported, with their kinds.
PARSED_FIELDS = ["claimant_id", "claim_item_id", "received_date", "charge_amount",
                 "allowed_amount", "units"]

def provider_monthly(current_rows: DataFrame) -> DataFrame:
    """Monthly charged and allowed totals per provider over current items."""
    monthly = current_rows.select(
        "service_provider", "claimant_id", "charge_amount", "allowed_amount",
        F.year("received_date").cast("bigint").alias("received_year"),
        F.month("received_date").cast("bigint").alias("received_month"))
    return monthly.groupBy("service_provider", "received_year", "received_month").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("claimant_id").alias("claimants"),
        F.sum("charge_amount").cast("decimal(38,0)").alias("charge_total"),
        F.sum("allowed_amount").cast("decimal(38,0)").alias("allowed_total"))


def redelivery_changes(version_rows: DataFrame) -> DataFrame:
    """Which typed fields changed between each version (2+) and the one before."""
    later = version_rows.filter(F.col("item_key_version") >= 2).alias("n")
    earlier = version_rows.select("item_key", (F.col("item_key_version") + 1).alias("item_key_version"),
                                  *C.TYPED_COLUMNS).alias("o")
    joined = later.join(earlier, ["item_key", "item_key_version"], "inner")
    flags = [F.when(~F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")), F.lit(c)) for c in C.TYPED_COLUMNS]
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return joined.select("item_key", F.col("item_key_version"), F.col("n.converted_at"),
                         changed.alias("changed_fields")).withColumn(
        "unchanged", F.size("changed_fields") == 0)


def parse_failures(bronze_rows: DataFrame) -> DataFrame:
    """Values present in the raw line but lost by typed parsing, per line and field."""
    typed = C.with_typed_fields(bronze_rows, keep_raw=True)
    entries = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"raw_{c}").alias("raw_value"),
                                 F.col(c).isNull().alias("lost")) for c in PARSED_FIELDS])
    exploded = typed.select("_path", "json_payload", F.explode(entries).alias("e"))
    return exploded.filter(F.col("e.raw_value").isNotNull() & (F.col("e.raw_value") != "")
                           & F.col("e.lost")).select("_path", "json_payload", "e.field",
                                                     "e.raw_value")


def as_of_snapshot(lines: DataFrame, as_of: str) -> DataFrame:
    """Current items as a run at ``as_of`` would have built them."""
    landed = lines.filter(F.col("landed_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return C.current(C.bronze(landed)).select(
        "item_key", "item_key_version", "converted_at", "_path", "charge_amount",
        "allowed_amount", "units")


def batch_summary(lines: DataFrame) -> DataFrame:
    """Per batch: files, lines, items, new versus redelivered items, landing times."""
    with_landed = lines.select(F.col("path").alias("_path"),
                               C.batch_time(C.batch_folder(F.col("path"))).alias("converted_at"),
                               "json_payload", "landed_at")
    per_batch = with_landed.groupBy("converted_at").agg(
        F.count_distinct("_path").alias("files"), F.count(F.lit(1)).alias("lines"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
    hist = C.versions(with_landed.select(*C.BRONZE_COLUMNS))
    per_items = hist.groupBy("converted_at").agg(
        F.count_distinct("item_key").alias("items"),
        F.count_distinct(F.when(F.col("item_key_version") == 1, F.col("item_key"))).alias("new_items"))
    joined = per_batch.alias("b").join(
        per_items.alias("i"), F.col("b.converted_at").eqNullSafe(F.col("i.converted_at")), "left")
    items = F.coalesce(F.col("i.items"), F.lit(0))
    new_items = F.coalesce(F.col("i.new_items"), F.lit(0))
    return joined.select(F.col("b.converted_at").alias("converted_at"), "files", "lines",
                         items.alias("items"), new_items.alias("new_items"),
                         (items - new_items).alias("redelivered_items"),
                         "first_landed_at", "last_landed_at")


def code_description_conflicts(code_dim: DataFrame) -> DataFrame:
    """Codes whose current items carry more than one description."""
    keys = ["claim_code", "claim_code_modifier", "claim_code_modifier_2"]
    desc = F.col("revenue_code_procedure_description")
    per_code = code_dim.groupBy(*keys).agg(
        (F.count_distinct(desc) + F.max(F.when(desc.isNull(), 1).otherwise(0))).alias("n"),
        F.array_sort(F.collect_set(desc)).alias("descriptions"))
    return per_code.filter(F.col("n") > 1).select(
        *keys, F.col("n").cast("bigint").alias("n_descriptions"), "descriptions")


def duplicate_in_batch(bronze_rows: DataFrame) -> DataFrame:
    """Items delivered more than once within one batch (they share a primary key)."""
    groups = C.deliveries(bronze_rows)
    per = groups.groupBy("item_key", "converted_at").agg(
        F.sum(F.col("__copies")).alias("copies"),
        F.count_distinct("json_payload").alias("payloads"))
    return per.filter(F.col("copies") >= 2).select(
        "item_key", "converted_at", F.col("copies").cast("bigint"),
        (F.col("payloads") == 1).alias("identical"))


def diagnosis_frequency(current_rows: DataFrame) -> DataFrame:
    """Current items per diagnosis code, in any position and as the primary code."""
    codes = F.array(*[F.struct(F.lit(i).alias("pos"), F.col(f"diagnostic_code_{i}").alias("code"))
                      for i in range(1, 6)])
    exploded = current_rows.select("item_key", F.explode(codes).alias("d")).filter(
        F.col("d.code").isNotNull())
    return exploded.groupBy(F.col("d.code").alias("diagnosis_code")).agg(
        F.count_distinct("item_key").alias("items"),
        F.count_distinct(F.when(F.col("d.pos") == 1, F.col("item_key"))).alias("primary_items"))


def late_batches(lines: DataFrame) -> DataFrame:
    """Batches that landed after a batch converted later than them.

    Batches are first reduced to one row each.  A window over conversion
    order finds the batches that can be overtaken at all (some later batch
    landed earlier); only those few are compared with the batch list.
    """
    batches = lines.select(C.batch_time(C.batch_folder(F.col("path"))).alias("converted_at"),
                           "landed_at")
    per_batch = (batches.filter(F.col("converted_at").isNotNull())
                 .groupBy("converted_at").agg(F.min("landed_at").alias("landed_at")))
    later = Window.orderBy("converted_at").rowsBetween(1, Window.unboundedFollowing)
    candidates = per_batch.withColumn("__min_later", F.min("landed_at").over(later)).filter(
        F.col("__min_later") < F.col("landed_at")).select("converted_at", "landed_at")
    c, o = candidates.alias("c"), per_batch.alias("o")
    pairs = c.join(o, (F.col("o.converted_at") > F.col("c.converted_at"))
                   & (F.col("o.landed_at") < F.col("c.landed_at")), "inner")
    return pairs.groupBy(F.col("c.converted_at").alias("converted_at"),
                         F.col("c.landed_at").alias("landed_at")).agg(
        F.count(F.lit(1)).alias("overtaken_by"))


def column_profile(version_rows: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct values of every typed column.

    Row and NULL counts come from one aggregate.  Distinct values are
    counted over stacked ``(column, value)`` pairs: duplicates are removed
    map-side before the shuffle, so the shuffle carries at most the distinct
    values of each partition, and the count is exact (a sketch would be off
    by one on small columns, a large relative error there).
    """
    counts = version_rows.agg(F.count(F.lit(1)).alias("rows"), *[
        F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in C.TYPED_COLUMNS])
    stack = ", ".join(f"'{c}', `n_{c}`" for c in C.TYPED_COLUMNS)
    nulls = counts.selectExpr("rows", f"stack({len(C.TYPED_COLUMNS)}, {stack}) as (column_name, nulls)")
    pairs = version_rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in C.TYPED_COLUMNS])).alias("p")).select("p.*").filter(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("approx_distinct"))
    return nulls.join(distinct, "column_name", "left").select(
        "column_name", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"),
        F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("bigint").alias("approx_distinct"))


def schema_drift(lines: DataFrame) -> DataFrame:
    """Files whose JSON keys differ from the expected delivery header."""
    expected = F.array(*[F.lit(k) for k in C.EXPECTED_KEYS])
    keys = (lines.select("path", F.explode(top_level_keys(F.col("json_payload"))).alias("k"))
            .distinct().groupBy("path").agg(F.collect_set("k").alias("keys")))
    files = lines.select("path").distinct().join(keys, "path", "left").select(
        "path", F.coalesce(F.col("keys"), F.array().cast("array<string>")).alias("keys"))
    drift = files.select(
        "path",
        F.array_sort(F.array_except(expected, F.col("keys"))).alias("missing_keys"),
        F.array_sort(F.array_except(F.col("keys"), expected)).alias("extra_keys"))
    return drift.filter((F.size("missing_keys") > 0) | (F.size("extra_keys") > 0))


def provider_address_variants(provider_dim: DataFrame) -> DataFrame:
    """Providers seen with more than one address across current items."""
    per = provider_dim.groupBy("service_provider").agg(
        F.count_distinct(F.struct("service_address_3", "service_address_2")).alias("n_addresses"),
        F.count(F.lit(1)).alias("items"))
    return per.filter(F.col("n_addresses") > 1).select(
        "service_provider", F.col("n_addresses").cast("bigint"), F.col("items").cast("bigint"))


def discover_json_keys(df: DataFrame, column: str) -> DataFrame:
    """Distinct top-level keys (unescaped, case-sensitive) of a JSON column."""
    return (df.select(F.explode(top_level_keys(F.col(column))).alias("json_key"))
            .distinct())


# --------------------------------------------------------------------------- jobs

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claim_json_lines")


def provider_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_monthly(C.current(C.bronze(_lines(spark, data_dir))))


def redelivery_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return redelivery_changes(C.versions(C.bronze(_lines(spark, data_dir))))


def parse_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected values, written to a quarantine table and returned from it."""
    failures = parse_failures(C.bronze(_lines(spark, data_dir)))
    out = new_run_dir(spark, "claims-parse-failures")
    write_partitioned(failures, out, [])
    return spark.read.schema(failures.schema).parquet(out)


def as_of_snapshot_job(spark: SparkSession, data_dir: str,
                       as_of: str = "2026-09-20 00:00:00") -> DataFrame:
    return as_of_snapshot(_lines(spark, data_dir), as_of)


def batch_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_summary(_lines(spark, data_dir))


def code_description_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return code_description_conflicts(C.dim_codes(C.current(C.bronze(_lines(spark, data_dir)))))


def duplicate_in_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_in_batch(C.bronze(_lines(spark, data_dir)))


def diagnosis_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnosis_frequency(C.current(C.bronze(_lines(spark, data_dir))))


def late_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_batches(_lines(spark, data_dir))


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(C.versions(C.bronze(_lines(spark, data_dir))))


def schema_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema_drift(_lines(spark, data_dir))


def provider_address_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_address_variants(C.dim_providers(C.current(C.bronze(_lines(spark, data_dir)))))


def discover_json_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return discover_json_keys(_lines(spark, data_dir), "json_payload")
