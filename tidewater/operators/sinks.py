"""Sinks: partitioned Parquet tables, views, and reading stored tables back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

#: Marks a folder name that stands for a text which Spark would read back as NULL.
_MARK = "\x01"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def _folder_text(text: Column) -> Column:
    """``text`` as a partition value: empty text, which shares its folder with NULL, gets a mark."""
    unsafe = text.isin("", _NULL_FOLDER) | text.startswith(_MARK)
    return F.when(unsafe, F.concat(F.lit(_MARK), text)).otherwise(text)


def _text_of_folder(value: Column) -> Column:
    return F.when(value.startswith(_MARK), F.substring(value, 2, 1 << 30)).otherwise(value)


def _on_texts(df: DataFrame, partition_cols: Sequence[str], convert) -> DataFrame:
    """``df`` with ``convert`` applied to its partition columns that hold text."""
    texts = [c for c in partition_cols if isinstance(df.schema[c].dataType, StringType)]
    return df.withColumns({c: convert(F.col(c)) for c in texts}) if texts else df


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str],
                      mode: str = "overwrite", dynamic: bool = False, clustered: bool = False) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_cols``.

    The ``rebalance`` hint lets adaptive execution split a hot partition
    value (one account or provider holding a large share of rows) over
    several tasks and merge tiny ones, instead of one task per value.
    ``clustered`` leaves out that shuffle, for rows whose tasks hold few partition values each.
    ``dynamic`` replaces only the partitions present in ``df``.  Empty text and NULL get
    folders of their own; :func:`read_stored` gives them back.
    """
    df = _on_texts(df, partition_cols, _folder_text)
    writer = (df.hint("rebalance", *partition_cols) if partition_cols and not clustered else df).write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType,
                partition_cols: Sequence[str] = ()) -> DataFrame:
    """Read a stored table with its declared schema and column order.

    Giving the schema keeps partition values as text (``'007'`` stays
    ``'007'``) and skips partition-type inference.  ``partition_cols`` are those that the
    table was written with; filters on them still choose folders.
    """
    stored = (spark.read.schema(schema).option("basePath", path).parquet(path)
              .select(*[f.name for f in schema.fields]))
    return _on_texts(stored, partition_cols, _text_of_folder)


def store_and_reload(df: DataFrame, path: str, partition_cols: list[str]) -> DataFrame:
    """Write ``df`` partitioned, then return the stored table.

    Downstream models read the stored copy, so the plan that built it runs
    once and its lineage ends at the write.
    """
    write_partitioned(df, path, partition_cols)
    return read_stored(df.sparkSession, path, df.schema, partition_cols)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a view: nothing is stored, readers re-run the plan."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """A published view over its files as they are now, newly landed ones included."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def read_stored_if_exists(spark: SparkSession, path: str, schema: StructType,
                          partition_cols: Sequence[str] = ()) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing was stored there yet."""
    try:
        df = read_stored(spark, path, schema, partition_cols)
        df.schema  # resolves the relation, failing fast on a missing path
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
