"""Classifier experiments: feature fitting, model fits, scoring and the timed runs.

The hashed experiment tokenises on whitespace, hashes into 65,536 buckets
and weights by IDF with a document-frequency floor, then fits Spark's
unregularised logistic regression for at most 50 iterations.  The
vocabulary experiment uses word tokens, a 2,500-term vocabulary, IDF plus
one and unit-length rows, and fits a ridge logistic regression to its
optimum.  Splits are seeded hashes of row keys, so every run sees the same
parts whatever the partitioning.

Feature rows are persisted once per fit and released afterwards; the only
state that reaches the driver is bounded by the feature width (IDF weights,
vocabulary, coefficients) or is a handful of metric values.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import metrics, models
from revlens.operators.features import (
    MIN_DOC_FREQ,
    NUM_BUCKETS,
    VOCABULARY_SIZE,
    VocabularyVectorizer,
    hashed_feature_pipeline,
    top_k_per_group,
)
from revlens.operators.runs import metrics_record
from revlens.operators.splits import (
    HOLDOUT_FRACTION,
    SPLIT_SEED,
    exact_holdout,
    seeded_split,
)
from revlens.plans import collection, reviews
from revlens.sources import storage
from revlens.sources.tables import read_table, spread
from revlens.session import fresh_dir

HASHED = "hashed"
VOCABULARY = "vocabulary"
TOP_TERMS = 20


# ------------------------------------------------------------ hashed model


def fit_hashed(
    train: DataFrame,
    text: str,
    label: str,
    num_buckets: int = NUM_BUCKETS,
    min_doc_freq: int = MIN_DOC_FREQ,
    max_iter: int = models.HASHED_MAX_ITER,
) -> PipelineModel:
    """Fit the hashed feature stages and the capped logistic regression on ``train``.

    Returns one ``PipelineModel`` (tokeniser, hashing, IDF, model) that can be
    stored and applied to any rows with the text column.
    """
    feats = hashed_feature_pipeline(text, num_buckets, min_doc_freq, "_features").fit(train)
    rows = feats.transform(train.select(text, label)).select(
        "_features", F.col(label).cast("double").alias("_label")
    )
    model = models.fit_unregularised(rows, "_features", "_label", max_iter)
    return PipelineModel(stages=[*feats.stages, model])


def apply_hashed(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add margin, probability and prediction (1 when margin > 0) to each row."""
    *feature_stages, lr = model.stages
    feats = PipelineModel(stages=feature_stages).transform(df)
    out = models.score(lr, feats, lr.getFeaturesCol())
    return out.drop("_words", "_tf", lr.getFeaturesCol())


def hashed_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long rows with text and their seeded part (98/1/1 by review_id)."""
    return seeded_split(reviews.long_texts(spark, data_dir), "review_id")


def hashed_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The hashed classifier fitted on the train part of the long rows (label = Sentiment)."""
    rows = hashed_training_rows(spark, data_dir)
    return fit_hashed(rows.filter(F.col("part") == "train"), "Review", "Sentiment")


def hashed_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """(bucket, coefficient) of every nonzero coefficient, plus the intercept with null bucket."""
    lr = hashed_model(spark, data_dir).stages[-1]
    pairs = [(int(i), float(c)) for i, c in models.coefficient_pairs(lr)]
    pairs.append((None, float(lr.intercept)))
    return spark.createDataFrame(pairs, "bucket int, coefficient double")


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, probability and class of every long row with text, train and held-out alike."""
    rows = hashed_training_rows(spark, data_dir)
    model = fit_hashed(rows.filter(F.col("part") == "train"), "Review", "Sentiment")
    scored = apply_hashed(model, rows)
    return scored.select(*reviews.LONG_KEYS, "part", "margin", "probability", "prediction")


# --------------------------------------------------------- hashed experiment


@dataclass
class RunResult:
    """Metrics of one experiment run; ``frame`` is its one-row result."""

    frame: DataFrame
    auc: int | None
    timing_ms: int


def _one_row(spark: SparkSession, row: dict, schema: str) -> DataFrame:
    return spark.createDataFrame([tuple(row.values())], schema)


def run_hashed(
    spark: SparkSession,
    rows: DataFrame,
    key: str = "review_id",
    text: str = "review",
    label: str = "label",
    seed: int = SPLIT_SEED,
) -> RunResult:
    """Split, fit, score validation rows and compute accuracy and score AUC.

    ``rows`` are class-table rows; rows with a null are dropped first.  The
    timed span covers fitting and evaluation.
    """
    clean = spread(rows.dropna(how="any"))
    parts = seeded_split(clean, key, seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        start = time.monotonic()
        model = fit_hashed(parts.filter(F.col("part") == "train"), text, label)
        scored = apply_hashed(model, parts.filter(F.col("part") == "validation")).withColumn(
            "prediction", (F.col("probability") > 0.5).cast("int")
        )
        m = metrics.classification_metrics(scored, label, "probability", "prediction").first()
        counts = parts.groupBy("part").count().collect()
        timing = int((time.monotonic() - start) * 1000)
    finally:
        parts.unpersist()
    by_part = {r["part"]: r["count"] for r in counts}
    auc = m["auc_stored"]
    frame = _one_row(
        spark,
        {
            "pipeline": HASHED,
            "train_rows": by_part.get("train", 0),
            "validation_rows": by_part.get("validation", 0),
            "accuracy": m["accuracy"],
            "score_auc": m["score_auc"],
            "auc": auc,
            "timing_ms": timing,
        },
        "pipeline string, train_rows bigint, validation_rows bigint, accuracy double, "
        "score_auc double, auc int, timing_ms bigint",
    )
    return RunResult(frame, auc, timing)


def record(spark: SparkSession, store: str, pipeline: str, result: RunResult) -> DataFrame:
    """Merge the run's metrics into the run store as the pipeline's newest record."""
    now = datetime.now()
    rec = metrics_record(
        spark, int(now.timestamp() * 1000), pipeline, result.auc, result.timing_ms, now
    )
    return storage.record_runs(rec, store)


def hashed_experiment(
    spark: SparkSession,
    data_dir: str,
    class_root: str | None = None,
    run_store: str | None = None,
) -> DataFrame:
    """Read or build the class tables, run the hashed experiment and record its metrics."""
    class_root = class_root or fresh_dir(spark, "class-tables")
    run_store = run_store or fresh_dir(spark, "run-store")
    rows, _ = storage.read_or_build_class_tables(
        spark, class_root, lambda: reviews.split_rows(spark, data_dir)
    )
    result = run_hashed(spark, rows)
    record(spark, run_store, HASHED, result)
    return result.frame


# ------------------------------------------------------ vocabulary experiment


def run_vocabulary(
    spark: SparkSession,
    docs: DataFrame,
    key: str = "_id",
    text: str = "Review",
    label: str = "Sentiment",
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SPLIT_SEED,
    k: int = VOCABULARY_SIZE,
) -> RunResult:
    """Exact holdout, vectorise, fit the ridge model, predict and evaluate on test rows."""
    parts = exact_holdout(spread(docs.select(key, text, label)), key, fraction, seed)
    parts = parts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        start = time.monotonic()
        train = parts.filter(F.col("part") == "train")
        vec = VocabularyVectorizer(text, k).fit(train, key)
        fit = models.fit_ridge(vec.transform(train), "features", label)
        test = vec.transform(parts.filter(F.col("part") == "test"))
        scored = models.score(fit.model, test, "features")
        m = metrics.classification_metrics(scored, label, "margin", "prediction").first()
        timing = int((time.monotonic() - start) * 1000)
        counts = {r["part"]: r["count"] for r in parts.groupBy("part").count().collect()}
    finally:
        parts.unpersist()
    hard = m["hard_label_auc"]
    auc = None if hard is None else int(hard * 1000 // 1)
    frame = _one_row(
        spark,
        {
            "pipeline": VOCABULARY,
            "train_rows": counts.get("train", 0),
            "test_rows": counts.get("test", 0),
            "hard_label_auc": hard,
            "score_auc": m["score_auc"],
            "auc": auc,
            "timing_ms": timing,
        },
        "pipeline string, train_rows bigint, test_rows bigint, hard_label_auc double, "
        "score_auc double, auc int, timing_ms bigint",
    )
    return RunResult(frame, auc, timing)


def vocabulary_experiment(
    spark: SparkSession, data_dir: str, run_store: str | None = None
) -> DataFrame:
    """Run the vocabulary experiment on the whole stored collection and record its metrics."""
    run_store = run_store or fresh_dir(spark, "run-store")
    docs = storage.scan_collection(spark, collection_path(data_dir))
    result = run_vocabulary(spark, docs)
    record(spark, run_store, VOCABULARY, result)
    return result.frame


def collection_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/review_docs.parquet"


# ----------------------------------------------------------------- ridge model


@dataclass
class RidgeResult:
    terms: list[str]
    fit: models.RidgeFit
    objective: float


def fit_vocabulary_model(
    spark: SparkSession, data_dir: str, max_iter: int | None = None,
    tol: float = models.RIDGE_TOL,
) -> tuple[VocabularyVectorizer, DataFrame, RidgeResult]:
    """Vectoriser and ridge model fitted on the train part of the collection's holdout."""
    parts = spread(collection.holdout_rows(spark, data_dir))
    train = parts.filter(F.col("part") == "train")
    vec = VocabularyVectorizer("Review", VOCABULARY_SIZE).fit(train, "_id")
    feats = vec.transform(train).select("features", "Sentiment").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        fit = models.fit_ridge(feats, "features", "Sentiment", max_iter=max_iter, tol=tol)
        loss = models.log_loss_sum(models.score(fit.model, feats), "Sentiment").first()["loss"]
    finally:
        feats.unpersist()
    return vec, parts, RidgeResult(vec.terms, fit, models.ridge_objective(loss or 0.0, fit.model))


def _ridge_frame(spark: SparkSession, res: RidgeResult) -> DataFrame:
    coef = res.fit.model.coefficients.toArray()
    rows = [(t, float(c), res.objective, res.fit.iterations) for t, c in zip(res.terms, coef)]
    rows.append((None, float(res.fit.model.intercept), res.objective, res.fit.iterations))
    return spark.createDataFrame(
        rows, "term string, coefficient double, objective double, iterations int"
    )


def ridge_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient per vocabulary term (and the intercept) of the ridge optimum."""
    _, _, res = fit_vocabulary_model(spark, data_dir)
    return _ridge_frame(spark, res)


def iteration_capped_ridge_fit(
    spark: SparkSession, data_dir: str, max_iter: int = 50
) -> DataFrame:
    """The ridge model stopped after ``max_iter`` solver iterations, as configured."""
    _, _, res = fit_vocabulary_model(spark, data_dir, max_iter=max_iter, tol=1e-6)
    return _ridge_frame(spark, res)


def model_top_terms(spark: SparkSession, data_dir: str, k: int = TOP_TERMS) -> DataFrame:
    """The ``k`` terms with the largest positive and the ``k`` with the most negative weights."""
    coefs = ridge_model_fit(spark, data_dir).filter(F.col("term").isNotNull())
    signed = coefs.select(
        F.when(F.col("coefficient") > 0, F.lit("positive"))
        .when(F.col("coefficient") < 0, F.lit("negative"))
        .alias("direction"),
        "term",
        "coefficient",
        F.abs("coefficient").alias("_strength"),
    ).filter(F.col("direction").isNotNull())
    top = top_k_per_group(
        signed, ["direction"], [F.desc("_strength"), F.asc("term")], k, "rank"
    )
    return top.select("direction", "rank", "term", "coefficient")


def vocabulary_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin and predicted class of every held-out document under the ridge model."""
    vec, parts, res = fit_vocabulary_model(spark, data_dir)
    test = vec.transform(parts.filter(F.col("part") == "test"))
    scored = models.score(res.fit.model, test, "features")
    return scored.select("_id", "Sentiment", "margin", "prediction")


# ------------------------------------------------------ comparisons and slices


def hashed_vs_vocabulary_same_split(
    spark: SparkSession, data_dir: str, fraction: float = HOLDOUT_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Both classifiers fitted on the same train rows and evaluated on the same holdout.

    The holdout is about ``fraction`` of the reviews, by a seeded hash of
    review_id, so both texts of a review fall on the same side.
    """
    rows = seeded_split(
        reviews.long_texts(spark, data_dir), "review_id", seed,
        (1.0 - fraction, fraction), ("train", "holdout"),
    )
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = rows.filter(F.col("part") == "train")
        holdout = rows.filter(F.col("part") == "holdout")
        hashed = apply_hashed(fit_hashed(train, "Review", "Sentiment"), holdout)
        vec = VocabularyVectorizer("Review", VOCABULARY_SIZE).fit(train)
        ridge = models.fit_ridge(vec.transform(train), "features", "Sentiment")
        vocab = models.score(ridge.model, vec.transform(holdout), "features")
        results = []
        for name, scored in ((HASHED, hashed), (VOCABULARY, vocab)):
            m = metrics.classification_metrics(scored, "Sentiment", "margin", "prediction").first()
            results.append((name, m["accuracy"], m["score_auc"], m["hard_label_auc"]))
        counts = {r["part"]: r["count"] for r in rows.groupBy("part").count().collect()}
    finally:
        rows.unpersist()
    out = [
        (name, counts.get("train", 0), counts.get("holdout", 0), acc, sauc, hauc)
        for name, acc, sauc, hauc in results
    ]
    return spark.createDataFrame(
        out,
        "pipeline string, train_rows bigint, holdout_rows bigint, accuracy double, "
        "score_auc double, hard_label_auc double",
    )


def document_quality_slice(
    spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = SPLIT_SEED
) -> DataFrame:
    """How well a document's text predicts its quality label, with the hashed classifier."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    rows = docs.join(labels, "doc_id", "inner").dropna(subset=["text", "quality"])
    parts = seeded_split(
        spread(rows), "doc_id", seed, (1.0 - fraction, fraction), ("train", "holdout")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_hashed(parts.filter(F.col("part") == "train"), "text", "quality")
        scored = apply_hashed(model, parts.filter(F.col("part") == "holdout")).withColumn(
            "prediction", (F.col("probability") > 0.5).cast("int")
        )
        m = metrics.classification_metrics(scored, "quality", "probability", "prediction").first()
        counts = {r["part"]: r["count"] for r in parts.groupBy("part").count().collect()}
    finally:
        parts.unpersist()
    return spark.createDataFrame(
        [(counts.get("train", 0), counts.get("holdout", 0), m["accuracy"], m["score_auc"],
          m["hard_label_auc"])],
        "train_rows bigint, holdout_rows bigint, accuracy double, score_auc double, "
        "hard_label_auc double",
    )
