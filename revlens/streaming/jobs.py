"""Continuous jobs: files arriving in a folder are processed once each, across restarts.

Every job reads a folder of Parquet files as a stream with a fixed schema and
keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off.  Exactly-once results come from the sink:

* appends of derived rows use the file sink, which commits each batch's
  files in its own log, so a replayed batch is never written twice;
* loads that must skip stored keys and the run-record state use
  ``foreachBatch`` with idempotent steps (an anti join on the key, a
  maximum over records), so a replayed batch changes nothing.

Each call processes everything available and stops (``availableNow``);
scheduled again, it continues from the checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators import prepare
from revlens.operators.runs import STATE_COLUMNS, current_records
from revlens.plans import experiments
from revlens.sources import storage
from revlens.sources.tables import EXPERIMENT_RUNS, HOTEL_REVIEWS, REVIEW_DOCS

# Files per micro-batch: bounds the work of one batch however much is waiting.
MAX_FILES_PER_BATCH = 64
# First hexadecimal digits of an _id that name its key range.
KEY_DIGITS = 3
STORED_DOCS = T.StructType([*REVIEW_DOCS.fields, T.StructField("key_range", T.StringType())])


def file_stream(
    spark: SparkSession, folder: str, schema: T.StructType, pattern: str = "*.parquet"
) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``pattern``.

    ``folder`` may also be a single file: written as a pattern that only it
    matches, a path need not be a folder.
    """
    folder = f"{folder[:-1]}[{folder[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
        .parquet(folder)
    )


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------ collection load


def key_range() -> Column:
    """The range of keys that an _id belongs to.  Ids begin with their load time, so this is a span of 12 days."""
    return F.substring("_id", 1, KEY_DIGITS)


def stored_ids(spark: SparkSession, target: str, ranges: list[str]) -> DataFrame:
    """The stored ids in some key ranges; files of other ranges are not opened."""
    stored = spark.read.schema(STORED_DOCS).parquet(target)
    return stored.filter(F.col("key_range").isin(ranges)).select("_id")


def _append_new_documents(batch: DataFrame, batch_id: int, target: str) -> None:
    spark = batch.sparkSession
    batch = batch.dropDuplicates(["_id"]).withColumn("key_range", key_range()).persist()
    # A range per 12 days of load time, so this list stays short.
    ranges = [row[0] for row in batch.select("key_range").distinct().collect()]
    fresh = batch
    try:
        fresh = batch.join(stored_ids(spark, target, ranges), "_id", "left_anti")
    except AnalysisException as err:
        if not storage.is_absent(err):
            raise
    fresh.repartitionByRange("_id").write.mode("append").partitionBy("key_range").parquet(target)
    batch.unpersist()


def collection_stream_load(
    spark: SparkSession, source: str, target: str, checkpoint: str, pattern: str = "*.parquet"
) -> DataFrame:
    """Append each arriving document to the collection unless its _id is stored already.

    The collection is laid out by key range, so a batch reads the ids of its own
    ranges only, late ones included, however large the collection has grown.
    """
    stream = file_stream(spark, source, REVIEW_DOCS, pattern).select("_id", "Review", "Sentiment")
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, i: _append_new_documents(df, i, target)
    )
    _run(writer)
    return spark.read.schema(STORED_DOCS).parquet(target).select(*REVIEW_DOCS.names)


# ------------------------------------------------------------------ prepare


def prepare_reviews_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, pattern: str = "*.parquet"
) -> DataFrame:
    """Append the long rows (sentinels nulled) of each arriving export file to ``target``."""
    stream = file_stream(spark, source, HOTEL_REVIEWS, pattern)
    long = prepare.wide_to_long(prepare.nullify_sentinels(stream))
    _run(long.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .option("path", target).outputMode("append"))
    return spark.read.parquet(target)


# ------------------------------------------------------------------ scoring


def store_hashed_model(model: PipelineModel, path: str) -> None:
    """Save the fitted feature stages and model as one pipeline."""
    model.write().save(path)


def is_stored_model(spark: SparkSession, path: str) -> bool:
    """Whether a complete model is stored at ``path``; its stages are written after its metadata."""
    try:
        return bool(spark.read.text(f"{path}/metadata").take(1)) and PipelineModel.load(path) is not None
    except AnalysisException as err:
        if storage.is_absent(err):
            return False
        raise


def score_reviews_stream(
    spark: SparkSession,
    source: str,
    model_path: str,
    target: str,
    checkpoint: str,
    pattern: str = "*.parquet",
) -> DataFrame:
    """Score each arriving text with the stored hashed classifier and append the scores."""
    model = PipelineModel.load(model_path)
    stream = file_stream(spark, source, HOTEL_REVIEWS, pattern)
    long = prepare.wide_to_long(prepare.nullify_sentinels(stream))
    texts = long.select("review_id", "Sentiment", "Review").filter(F.col("Review").isNotNull())
    scored = experiments.apply_hashed(model, texts).select(
        "review_id",
        "Sentiment",
        "probability",
        (F.col("probability") > 0.5).cast("int").alias("prediction"),
    )
    _run(scored.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .option("path", target).outputMode("append"))
    return spark.read.parquet(target)


# ---------------------------------------------------------------- run records


def _merge_records(batch: DataFrame, batch_id: int, store: str) -> None:
    storage.record_runs(batch, store)


def run_metrics_stream(
    spark: SparkSession, source: str, store: str, checkpoint: str, pattern: str = "*.parquet"
) -> DataFrame:
    """Keep the run store's current record per pipeline up to date from arriving records."""
    stream = file_stream(spark, source, EXPERIMENT_RUNS, pattern)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, i: _merge_records(df, i, store)
    )
    _run(writer)
    state = storage.read_run_state(spark, store)
    if state is None:
        return current_records(spark.createDataFrame([], EXPERIMENT_RUNS)).select(*STATE_COLUMNS)
    return state
