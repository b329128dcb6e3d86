"""The ridge model against an exact Newton solve of the same objective."""

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from revlens.operators.features import VocabularyVectorizer, token_totals
from revlens.operators.models import fit_ridge, fit_ridges, score, task_count
from revlens.sources.tables import spread


def newton_ridge(x, y, c=1.0, steps=30):
    """Minimise ½‖w‖² + c·Σ logloss(y, b + x·w) with the intercept b unpenalised."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-xa @ theta))
        grad = reg @ theta + c * xa.T @ (p - y)
        hess = reg + c * (xa.T * (p * (1 - p))) @ xa
        theta -= np.linalg.solve(hess, grad)
    return theta[:d], theta[d]


def test_ridge_fit_reaches_the_optimum(spark):
    rng = np.random.default_rng(11)
    n, d = 400, 30
    x = rng.random((n, d)) * (rng.random((n, d)) < 0.2)
    norms = np.linalg.norm(x, axis=1)
    x = np.where(norms[:, None] > 0, x / np.where(norms > 0, norms, 1)[:, None], 0.0)
    true_w = rng.normal(size=d) * 3
    y = (rng.random(n) < 1 / (1 + np.exp(-(x @ true_w)))).astype(float)
    rows = [(Vectors.dense(x[i].tolist()), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, ["features", "label"])
    fit = fit_ridge(df, "features", "label")
    w, b = newton_ridge(x, y)
    got = fit.model.coefficients.toArray()
    tol = np.maximum(1e-3 * np.abs(w), 1e-4)
    assert np.all(np.abs(got - w) <= tol)
    assert abs(fit.model.intercept - b) <= max(1e-3 * abs(b), 1e-4)
    scored = score(fit.model, df).collect()
    margins = np.array([r["margin"] for r in scored])
    assert np.allclose(margins, x @ got + fit.model.intercept, atol=1e-9)
    assert all(r["prediction"] == int(r["margin"] > 0) for r in scored)


def test_ridge_fit_on_sparse_rows_with_empty_rows(spark):
    rng = np.random.default_rng(2)
    n, d = 300, 12
    x = np.zeros((n, d))
    for i in range(n):
        if i % 10 == 0:
            continue  # an all-zero row, as a text with no vocabulary term gives
        cols = rng.choice(d, size=rng.integers(1, 5), replace=False)
        x[i, cols] = rng.random(cols.size)
        x[i] /= np.linalg.norm(x[i])
    y = (rng.random(n) < 0.4).astype(float)
    rows = []
    for i in range(n):
        nz = np.nonzero(x[i])[0]
        rows.append((Vectors.sparse(d, nz.tolist(), x[i, nz].tolist()), float(y[i])))
    df = spark.createDataFrame(rows, ["features", "label"]).repartition(4)
    fit = fit_ridge(df, "features", "label")
    w, b = newton_ridge(x, y)
    assert np.allclose(fit.model.coefficients.toArray(), w, atol=1e-8)
    assert abs(fit.model.intercept - b) < 1e-8
    assert fit.rows == n


def test_penalties_solved_together_equal_separate_fits(spark):
    rng = np.random.default_rng(4)
    x = rng.random((200, 6)) * (rng.random((200, 6)) < 0.5)
    y = (rng.random(200) < 1 / (1 + np.exp(3 - 5 * x[:, 0]))).astype(float)
    df = spark.createDataFrame([(Vectors.dense(row.tolist()), float(v)) for row, v in zip(x, y)], ["features", "label"])
    penalties = [0.01, 0.1, 1.0, 10.0, 1000.0]
    for c, fit in zip(penalties, fit_ridges(df, penalties)):
        w, b = newton_ridge(x, y, c)
        assert np.allclose(fit.model.coefficients.toArray(), w, atol=1e-7) and abs(fit.model.intercept - b) < 1e-7


def test_ridge_fit_needs_no_matrix_of_the_squared_width(spark):
    width = 100_000
    rows = [(Vectors.sparse(width, {i % 7: 1.0, width - 1 - i % 11: 0.5}), float(i % 3 == 0)) for i in range(60)]
    fits = fit_ridges(spark.createDataFrame(rows, ["features", "label"]), [0.1, 10.0])
    used = [*range(7), *range(width - 11, width)]
    x = np.array([v.toArray()[used] for v, _ in rows])
    for c, fit in zip([0.1, 10.0], fits):
        w, b = newton_ridge(x, np.array([y for _, y in rows]), c)
        assert np.allclose(fit.model.coefficients.toArray()[used], w, atol=1e-6)
        assert abs(fit.model.intercept - b) < 1e-6


def test_vectorizer_reads_the_training_texts_once_to_fit(spark):
    texts = ["red apple", "red red pear", None, "apple"]
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(text):
        read.add(1)
        return text

    docs = spark.createDataFrame(list(enumerate(texts)), "id int, raw string").withColumn("text", seen.asNondeterministic()("raw"))
    vec = VocabularyVectorizer("text", 10).fit(docs, "id")
    assert read.value == len(texts)
    assert vec.terms == ["apple", "nan", "pear", "red"]
    assert np.allclose(vec.idf, np.log(5 / np.array([3, 2, 2, 3])) + 1)


def test_vocabulary_terms_are_counted_without_a_row_key(spark):
    lists = [["red", "apple", "red"], ["red"], [], None, ["pear", "apple"]]
    totals = token_totals(spark.createDataFrame([(t,) for t in lists], "tokens array<string>"))
    assert {tuple(r) for r in totals.collect()} == {("red", 3, 2), ("apple", 2, 2), ("pear", 1, 1)}
    docs = spark.createDataFrame([("red apple red",), ("red",), ("pear apple",)], "text string")
    assert VocabularyVectorizer("text", 2).fit(docs).terms == ["apple", "red"]


def test_rows_are_dealt_evenly_also_from_more_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    # Half of the partitions have no rows, as with a file of few row groups.
    rows = spark.range(0, 1200 * cores, 1, cores + 1).filter(f"id < {1000 * cores // 2}")
    sizes = [n for n in spread(rows).rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect() if n]
    assert sum(sizes) == 1000 * cores // 2
    assert len(sizes) >= 2 * cores and max(sizes) < 2 * sum(sizes) / len(sizes)


def test_tasks_fill_every_round_of_the_cores():
    assert [task_count(rows, 100, cores=4) for rows in (0, 1, 350, 400, 401, 801)] == [0, 1, 4, 4, 8, 12]
