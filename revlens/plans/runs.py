"""Jobs over run-metrics records: the current record per pipeline, checks and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import runs
from revlens.sources import storage
from revlens.sources.tables import read_table
from revlens.session import fresh_dir

_NORMALISED_SQL = (
    "SELECT run_id, lower(trim(pipeline)) AS pipeline, auc, timing, recorded_at "
    "FROM experiment_runs WHERE pipeline IS NOT NULL"
)
RECORD_RUN_METRICS_SQL = f"""
SELECT pipeline, arg_max(run_id, (recorded_at, run_id)) AS run_id,
       arg_max(auc, (recorded_at, run_id)) AS auc,
       arg_max(timing, (recorded_at, run_id)) AS timing, max(recorded_at) AS recorded_at
FROM ({_NORMALISED_SQL}) GROUP BY pipeline
"""
REQUIRE_BOTH_RUNS_SQL = f"""
SELECT r.pipeline, coalesce(count(DISTINCT n.run_id), 0) AS runs,
       coalesce(count(DISTINCT n.run_id), 0) > 0 AS present
FROM (VALUES ('hashed'), ('vocabulary')) r(pipeline)
LEFT JOIN ({_NORMALISED_SQL}) n USING (pipeline)
GROUP BY r.pipeline
"""
RUN_COMPARISON_SQL = f"""
WITH c AS ({RECORD_RUN_METRICS_SQL})
SELECT CAST(CASE pipeline WHEN 'vocabulary' THEN 1 ELSE 2 END AS INTEGER) AS position,
       pipeline, 'auc' AS metric, auc / 1000.0 AS value
FROM c WHERE pipeline IN ('hashed', 'vocabulary')
UNION ALL
SELECT CAST(CASE pipeline WHEN 'vocabulary' THEN 1 ELSE 2 END AS INTEGER), pipeline, 'seconds',
       timing / 1000.0
FROM c WHERE pipeline IN ('hashed', 'vocabulary')
"""
RUN_HISTORY_BY_METHOD_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM ({_NORMALISED_SQL}))
SELECT pipeline, count(*) AS runs, count(*) FILTER (WHERE auc IS NULL) AS failed,
       avg(auc) / 1000.0 AS auc_mean, min(auc) / 1000.0 AS auc_min, max(auc) / 1000.0 AS auc_max,
       quantile_cont(timing, 0.5) FILTER (WHERE timing >= 0) / 1000.0 AS seconds_median,
       min(recorded_at) AS first_at, max(recorded_at) AS last_at
FROM u GROUP BY pipeline
"""


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run-metrics records as stored."""
    return read_table(spark, data_dir, "experiment_runs")


def record_run_metrics(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge all records into the run store and return its state, one row per pipeline."""
    store = store or fresh_dir(spark, "run-store")
    return storage.record_runs(records(spark, data_dir), store)


def require_both_runs(
    spark: SparkSession, data_dir: str, required: Sequence[str] = runs.REQUIRED_PIPELINES
) -> DataFrame:
    """(pipeline, runs, present) per required pipeline; fails naming each absent one."""
    return runs.require_runs(records(spark, data_dir), required)


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC as a fraction and time in seconds of each pipeline's current record, chart order."""
    return runs.comparison(runs.current_records(records(spark, data_dir)))


def run_history_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pipeline: runs, failures, AUC spread, median seconds, first and last record."""
    return runs.run_history(records(spark, data_dir))
