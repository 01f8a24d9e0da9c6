"""Tab-separated landing envelopes: one line per record, and reading them back.

An envelope line is ``user_hash, person_id, account_id, entity_id, url,
json_payload`` joined by tabs, NULL written as empty.  JSON text never holds
a raw tab (it is escaped inside strings), so the first five tabs always
separate the six fields.  Lines lie under ``dims/<entity>`` and ``facts/<entity>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIELDS = ["user_hash", "person_id", "account_id", "entity_id", "url", "json_payload"]
# File path pattern: entity folder, then optional partition folders, then the file.
FOLDER_PATTERN = r"((?:dims|facts)/[^/=]+)(?:/[^/]*=[^/]*)*/[^/]+$"


def envelope_line(fields: list[Column]) -> Column:
    """The line of an envelope with the values of ``FIELDS``."""
    return F.concat_ws("\t", *[F.coalesce(c.cast("string"), F.lit("")) for c in fields])


def read_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Read every landed envelope line under ``root`` with its entity folder."""
    raw = (spark.read.option("recursiveFileLookup", "true").text(root)
           .select("value", F.col("_metadata.file_path").alias("path"))
           .filter(F.col("value") != ""))
    parts = F.split(F.col("value"), "\t", 6)
    fields = [F.coalesce(F.try_element_at(parts, F.lit(i + 1)), F.lit("")).alias(name)
              for i, name in enumerate(FIELDS[:-1])]
    payload = F.nullif(F.try_element_at(parts, F.lit(6)), F.lit("")).alias("json_payload")
    return raw.select(F.regexp_extract("path", FOLDER_PATTERN, 1).alias("folder"), *fields, payload)
