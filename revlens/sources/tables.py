"""Source tables with their declared schemas.

Tables are read with an explicit schema, never inferred, so a file that lacks
a named column fails at read time instead of producing nulls downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.text import NULL_SENTINELS, null_sentinels
from revlens.sources.csv_records import read_csv

HOTEL_REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("Hotel_Address", T.StringType()),
        T.StructField("Additional_Number_of_Scoring", T.LongType()),
        T.StructField("Review_Date", T.StringType()),
        T.StructField("Average_Score", T.DoubleType()),
        T.StructField("Hotel_Name", T.StringType()),
        T.StructField("Reviewer_Nationality", T.StringType()),
        T.StructField("Negative_Review", T.StringType()),
        T.StructField("Review_Total_Negative_Word_Counts", T.LongType()),
        T.StructField("Total_Number_of_Reviews", T.LongType()),
        T.StructField("Positive_Review", T.StringType()),
        T.StructField("Review_Total_Positive_Word_Counts", T.LongType()),
        T.StructField("Total_Number_of_Reviews_Reviewer_Has_Given", T.LongType()),
        T.StructField("Reviewer_Score", T.DoubleType()),
        T.StructField("Tags", T.StringType()),
        T.StructField("days_since_review", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
    ]
)

REVIEW_DOCS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("Review", T.StringType()),
        T.StructField("Sentiment", T.IntegerType()),
    ]
)

EXPERIMENT_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("pipeline", T.StringType()),
        T.StructField("auc", T.IntegerType()),
        T.StructField("timing", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

LABELS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("quality", T.IntegerType()),
        T.StructField("toxic", T.IntegerType()),
    ]
)

# Tasks for each core over which ``spread`` deals rows.
TASKS_PER_CORE = 3

SCHEMAS = {
    "hotel_reviews": HOTEL_REVIEWS,
    "review_docs": REVIEW_DOCS,
    "experiment_runs": EXPERIMENT_RUNS,
    "documents": DOCUMENTS,
    "labels": LABELS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, schema: T.StructType) -> None:
    """Fail, naming every column of ``schema`` that ``df`` lacks."""
    have = {c.lower() for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in have]
    if missing:
        raise ValueError(f"missing required source columns: {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema.

    The file's own schema is checked first, so a missing column is an error
    rather than a column of nulls.
    """
    path = table_path(data_dir, name)
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    require_columns(spark.read.parquet(path), schema)
    return spark.read.schema(schema).parquet(path)


def read_review_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the wide review export from headed CSV, with the columns and types of ``HOTEL_REVIEWS``.

    Columns are found by name, in any order.  Quoted texts keep their line
    breaks, doubled quotes and outer spaces; empty texts become null, quoted or
    not.  A missing-value sentinel in a number column becomes null; any other
    text there is an error, and so are files with different headers and records
    with more or fewer fields than their header.  Large files are read by many tasks.
    """
    rows = read_csv(spark, path)
    require_columns(rows, HOTEL_REVIEWS)
    columns = []
    for field in HOTEL_REVIEWS.fields:
        value = F.col(field.name)
        if not isinstance(field.dataType, T.StringType):
            value = null_sentinels(value, NULL_SENTINELS).cast(field.dataType)
        columns.append(value.alias(field.name))
    return rows.select(*columns)


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan evenly to all cores, unless it has many partitions for each.

    Spark cuts a scan into about one split per core.  With a few splits more than
    cores, or with row groups that do not fit the splits, most cores would wait for
    the last tasks of every costly step, such as tokenising.
    """
    tasks = TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < tasks:
        return df.repartition(tasks)
    return df
