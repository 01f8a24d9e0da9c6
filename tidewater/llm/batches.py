"""How many texts tasks hold at once, and what Python processes keep of them."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession


def small_batches(spark: SparkSession) -> None:
    """Let the session read 512 texts at once, not 4,096, and send them to Python in batches of about 8 MB.

    Texts vary in length a thousandfold, and results come on top of them.  A reader keeps
    all texts of a batch in one array, which it copies each time it has to grow.
    """
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", "512")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def free_memory() -> None:
    """Give the system back what this process has freed; Arrow and the C library keep it otherwise."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def frees_memory(step: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``step``, a function from batches to batches, with ``free_memory`` at the end of each task.

    Spark keeps Python processes for later tasks.  They would hold the most that they ever
    took, also beside steps that run without Python and need the memory themselves.
    """
    @functools.wraps(step)
    def whole(batches: Iterator) -> Iterator:
        yield from step(batches)
        free_memory()

    return whole
