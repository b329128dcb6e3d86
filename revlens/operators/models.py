"""Logistic-regression models of the two pipelines.

* The hashed model is Spark ML's binary logistic regression with intercept,
  no penalty and at most 50 L-BFGS iterations; each iteration is one
  distributed tree aggregate of a gradient as wide as the feature space.
* The ridge model minimises ``½‖w‖² + C·Σ logloss`` with an unpenalised
  intercept, to its exact optimum.  A first-order solver needs hundreds of
  passes for that, so it is solved by Newton's method with preconditioned
  conjugate gradients (``revlens.operators.newton``).

Training reads a persisted copy of its rows (released afterwards).
Only coefficients and sums as wide as the feature space reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.vectors import vector_entries
from revlens.operators import newton

HASHED_MAX_ITER = 50
RIDGE_C = 1.0
# Newton steps allowed and the relative step size that ends the solve.
RIDGE_MAX_ITER = 100
RIDGE_TOL = 1e-10
# Training rows per task: enough that a task's share of each solver pass
# outweighs its scheduling, small enough to stay well inside task memory.
TRAIN_ROWS_PER_TASK = 100_000
# Newton passes are many and short, so their tasks take more rows.
NEWTON_ROWS_PER_TASK = 250_000


def fit_unregularised(
    train: DataFrame, features: str = "features", label: str = "label", max_iter: int = HASHED_MAX_ITER
) -> LogisticRegressionModel:
    """Binary logistic regression with intercept and no penalty, capped at ``max_iter``."""
    lr = LogisticRegression(
        featuresCol=features, labelCol=label, maxIter=max_iter, regParam=0.0, family="binomial"
    )
    return _fit_persisted(lr, train, features, label)


@dataclass
class LinearModel:
    """Weights and intercept of a linear classifier fitted outside Spark ML."""

    coefficients: DenseVector
    intercept: float


@dataclass
class RidgeFit:
    model: LinearModel
    rows: int
    iterations: int


def fit_ridge(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    c: float = RIDGE_C,
    max_iter: int | None = None,
    tol: float = RIDGE_TOL,
) -> RidgeFit:
    """Ridge logistic regression with an unpenalised intercept, solved by Newton's method.

    ``max_iter`` caps the Newton steps; the solve stops earlier once the
    largest step falls below ``tol`` relative to the largest weight.
    """
    return fit_ridges(train, [c], features, label, max_iter, tol)[0]


def fit_ridges(
    train: DataFrame,
    cs: Sequence[float],
    features: str = "features",
    label: str = "label",
    max_iter: int | None = None,
    tol: float = RIDGE_TOL,
) -> list[RidgeFit]:
    """One ridge fit per C, as ``fit_ridge`` makes them, from the same passes over the rows."""
    # The solver reads the packed rows only, so the features themselves are not stored.
    blocks = newton.packed_rows(train, features, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = blocks.map(newton.rows_in).sum()
        if n == 0:
            raise ValueError("no training rows")
        width = int(train.select(features).first()[0].size)
        parts = task_count(n, NEWTON_ROWS_PER_TASK, train.sparkSession.sparkContext.defaultParallelism)
        # Partitions are joined whole, so fewer than two for each task would leave the tasks uneven.
        if 2 * parts <= blocks.getNumPartitions():
            packed, blocks = blocks, blocks.coalesce(parts).persist(StorageLevel.MEMORY_AND_DISK)
            blocks.count()
            packed.unpersist()
        results = newton.fit(blocks, width, cs, max_iter or RIDGE_MAX_ITER, tol)
    finally:
        blocks.unpersist()
    if max_iter is None and not all(res.converged for res in results):
        raise ArithmeticError(f"the ridge fit did not converge in {RIDGE_MAX_ITER} steps")
    return [
        RidgeFit(LinearModel(Vectors.dense(res.coefficients.tolist()), res.intercept), n, res.iterations) for res in results
    ]


def task_count(rows: int, rows_per_task: int, cores: int) -> int:
    """Tasks of about ``rows_per_task`` rows; if more than the cores, a multiple of them, so that no core waits."""
    tasks = math.ceil(rows / rows_per_task)
    return tasks if tasks <= cores else math.ceil(tasks / cores) * cores


def training_rows(
    train: DataFrame,
    features: str,
    label: str,
    rows_per_task: int = TRAIN_ROWS_PER_TASK,
    min_tasks: int = 1,
) -> tuple[DataFrame, int]:
    """Persisted (features, label) rows in partitions of about ``rows_per_task`` rows.

    Every solver iteration is one job over these partitions, so a small
    training set is gathered into few tasks (less scheduling per iteration)
    while a large one keeps one task per block of rows.  The features are
    computed once at full parallelism before any gathering.  At least
    ``min_tasks`` tasks (at most one per core) are kept.
    """
    data = train.select(F.col(features), F.col(label).cast("double").alias(label))
    staged = data.persist(StorageLevel.MEMORY_AND_DISK)
    n = staged.count()
    current = staged.rdd.getNumPartitions()
    cores = staged.sparkSession.sparkContext.defaultParallelism
    parts = max(task_count(n, rows_per_task, cores), min(current, min_tasks or 1, cores))
    if parts >= current:
        return staged, n
    gathered = staged.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
    gathered.count()
    staged.unpersist()
    return gathered, n


def _fit_persisted(lr: LogisticRegression, train: DataFrame, features: str, label: str):
    data, _ = training_rows(train, features, label)
    try:
        return lr.fit(data)
    finally:
        data.unpersist()


def score(model, df: DataFrame, features: str = "features") -> DataFrame:
    """Add ``margin``, ``probability`` (of label 1) and ``prediction`` (1 when margin > 0).

    A Spark ML model scores with its own narrow ``transform``; a
    ``LinearModel`` takes the dot product of the row's stored vector entries
    with its weights, JVM-side.  Vector columns added on the way are dropped.
    """
    if isinstance(model, LinearModel):
        weights = F.lit([float(v) for v in model.coefficients.toArray()])
        # The weights are a column, so each lambda call reads them in O(1).
        dot = F.aggregate(
            vector_entries(F.col(features)),
            F.lit(float(model.intercept)),
            lambda acc, e: acc + F.element_at(F.col("_weights"), e["index"] + 1) * e["value"],
        )
        out = df.withColumn("_weights", weights).withColumn("margin", dot).drop("_weights")
        return out.withColumns(
            {
                "probability": 1.0 / (1.0 + F.exp(-F.col("margin"))),
                "prediction": (F.col("margin") > 0).cast("int"),
            }
        )
    m = model.copy()
    m.setFeaturesCol(features)
    m.setRawPredictionCol("_raw").setProbabilityCol("_prob").setPredictionCol("_pred")
    out = m.transform(df)
    return out.withColumns(
        {
            "margin": vector_to_array(F.col("_raw"))[1],
            "probability": vector_to_array(F.col("_prob"))[1],
        }
    ).withColumn("prediction", (F.col("margin") > 0).cast("int")).drop("_raw", "_prob", "_pred")


def log_loss(label: str = "label", margin: str = "margin") -> Column:
    """The log-loss of a scored row, stable for large margins."""
    m = F.col(margin)
    y = F.col(label).cast("double")
    # log(1 + e^-|m|) + max(m, 0) - y·m  is  -[y·log p + (1-y)·log(1-p)].
    return F.log1p(F.exp(-F.abs(m))) + F.greatest(m, F.lit(0.0)) - y * m


def log_loss_sum(scored: DataFrame, label: str = "label") -> DataFrame:
    """One row ``loss``: the summed log-loss of scored rows."""
    return scored.agg(F.sum(log_loss(label)).alias("loss"))


def coefficient_pairs(model) -> list[tuple[int, float]]:
    """Non-zero (index, coefficient) pairs of a fitted model."""
    v = model.coefficients
    if hasattr(v, "indices"):
        return [(int(i), float(x)) for i, x in zip(v.indices, v.values) if x != 0.0]
    return [(i, float(x)) for i, x in enumerate(v.toArray()) if x != 0.0]


def ridge_objective(loss: float, model: LinearModel, c: float = RIDGE_C) -> float:
    """``½‖w‖² + C·loss`` for the given summed log-loss."""
    w = model.coefficients.toArray()
    return 0.5 * float((w * w).sum()) + c * loss
