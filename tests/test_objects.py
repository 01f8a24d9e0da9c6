"""The sink that stores rows as named objects."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidewater.sources.objects import object_name, object_path, store_objects


def stored(root: str) -> dict[str, str]:
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            with open(os.path.join(folder, name), encoding="utf-8") as file:
                found[os.path.relpath(os.path.join(folder, name), root)] = file.read()
    return found


def test_objects_replace_their_namesakes_only(spark, workdir):
    first = spark.createDataFrame([("a/x", "1"), ("a/y", "é\n2"), ("b/z", None)], "path string, content string")
    store_objects(first.repartition(3), workdir)
    assert stored(workdir) == {"a/x": "1", "a/y": "é\n2", "b/z": ""}
    store_objects(spark.createDataFrame([("a/y", "3")], "path string, content string"), "file:" + workdir)
    assert stored(workdir) == {"a/x": "1", "a/y": "3", "b/z": ""}


def test_a_failed_write_changes_nothing(spark, workdir):
    store_objects(spark.createDataFrame([("x", "old")], "path string, content string"), workdir)
    broken = spark.range(8, numPartitions=4).select(
        F.lit("x").alias("path"), F.when(F.col("id") < 7, "new").otherwise(F.raise_error(F.lit("no"))).alias("content"))
    with pytest.raises(Exception):
        store_objects(broken, workdir)
    assert stored(workdir) == {"x": "old"}


def test_names_survive_their_paths(spark, workdir):
    name = "hash:person:5 0/%:dims-campaigns:2026-10-11"
    rows = spark.createDataFrame([(name,)], "name string").select(object_path(F.lit("dims/x"), F.col("name")).alias("path"), F.lit("a\nb").alias("content"))
    store_objects(rows, workdir)
    read = spark.read.option("recursiveFileLookup", "true").text(workdir).select(F.url_decode("_metadata.file_path").alias("path"))
    assert [r[0] for r in read.select(object_name(F.col("path"))).collect()] == [name, name]
