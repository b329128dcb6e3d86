"""How many rows Spark hands to Python at once.

The default of 10,000 rows suits short ones.  Whole texts and groups of shingle sets
take tens of megabytes then, in the JVM and again in every Python worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows at once that hold whole texts, and that hold the members of two groups.
TEXTS = 1000
GROUPS = 16


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """For the actions inside, hand over at most so many rows at once; the session's setting comes back after."""
    before = spark.conf.get(SETTING)
    spark.conf.set(SETTING, str(rows))
    try:
        yield
    finally:
        spark.conf.set(SETTING, before)


def hand_over_few_texts(spark: SparkSession) -> None:
    """For the rest of the session, hand over at most ``TEXTS`` rows at once, also to functions that run later."""
    spark.conf.set(SETTING, str(min(TEXTS, int(spark.conf.get(SETTING)))))


def give_memory_back() -> None:
    """Return what Arrow keeps of a finished task's batches to the system; Spark's workers live on."""
    pa.default_memory_pool().release_unused()
