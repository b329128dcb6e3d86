"""The continuous jobs over the source tables.

Each reads its table by its own path, one file or a folder of files.  A call
without ``root`` begins anew in a fresh folder; calls that name the same ``root``
continue where the last one stopped, with the stored results and model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.splits import seeded_split
from revlens.plans import experiments, reviews
from revlens.session import fresh_dir
from revlens.sources import storage
from revlens.sources.tables import table_path
from revlens.streaming import jobs


def collection_stream_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the stored collection's files into a new collection, each _id once."""
    root = root or fresh_dir(spark, "collection-stream")
    return jobs.collection_stream_load(
        spark, table_path(data_dir, "review_docs"), f"{root}/collection", f"{root}/checkpoint"
    )


def prepare_reviews_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the review export's files into the stored long table."""
    root = root or fresh_dir(spark, "prepare-stream")
    return jobs.prepare_reviews_stream(
        spark, table_path(data_dir, "hotel_reviews"), f"{root}/long", f"{root}/checkpoint"
    )


def train_and_store_hashed_model(spark: SparkSession, data_dir: str, path: str) -> str:
    """Fit the hashed classifier as the hashed experiment does and save it at ``path``."""
    rows, _ = storage.read_or_build_class_tables(
        spark, f"{path}-class-tables", lambda: reviews.split_rows(spark, data_dir)
    )
    parts = seeded_split(rows.dropna(how="any"), "review_id")
    model = experiments.fit_hashed(parts.filter(F.col("part") == "train"), "review", "label")
    jobs.store_hashed_model(model, path)
    return path


def score_reviews_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Train and store a hashed classifier once, then score the export's texts as a stream."""
    root = root or fresh_dir(spark, "score-stream")
    model_path = f"{root}/model"
    if not jobs.is_stored_model(spark, model_path):
        train_and_store_hashed_model(spark, data_dir, model_path)
    return jobs.score_reviews_stream(
        spark, table_path(data_dir, "hotel_reviews"), model_path, f"{root}/scores", f"{root}/checkpoint"
    )


def run_metrics_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the run records into a run store of one current record per pipeline."""
    root = root or fresh_dir(spark, "runs-stream")
    return jobs.run_metrics_stream(
        spark, table_path(data_dir, "experiment_runs"), f"{root}/store", f"{root}/checkpoint"
    )
