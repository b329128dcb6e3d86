"""Checkpoint small tables in as many files as their rows fill.

A checkpoint writes one file for each task, also where a few thousand rows come out of
hundreds of tasks, and later steps open all of them again.  Here all tasks do the work,
executors hold its rows, and fewer tasks write them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

#: Rows of one file.  Rows of a few numbers take some 20 MB then.
FILE_ROWS = 1 << 20


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """The checkpointed ``rows``, each of which should hold only a few numbers.

    If an executor is lost before the files are written, Spark makes its part again.
    """
    held = rows.persist()
    try:
        files = max(1, math.ceil(held.count() / FILE_ROWS))
        return held.coalesce(files).checkpoint()
    finally:
        held.unpersist()
