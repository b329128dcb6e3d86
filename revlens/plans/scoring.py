"""Metric jobs over scored review rows.

The scores here are a transparent stand-in that needs no fitted model: a
text's exported word count mapped into (0, 1) as ``words / (words + 20)``,
with the label taken from the side the text came from.  They exercise the
evaluation operators (confusion counts, exact and approximate score AUC, ROC
points, per-hotel metrics) on every long row, so those operators are
measured at full data size independently of any model fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import metrics
from revlens.plans.reviews import PREPARED_LONG_SQL, long_reviews

# Offset in the stand-in score: a text of this many words scores exactly 0.5.
WORD_COUNT_OFFSET = 20

_SCORED_SQL = f"""
SELECT review_id, Hotel_Name, Sentiment AS label,
       Review_Word_Counts / (Review_Word_Counts + {WORD_COUNT_OFFSET}.0) AS score,
       CASE WHEN Review_Word_Counts / (Review_Word_Counts + {WORD_COUNT_OFFSET}.0) > 0.5
            THEN 1 ELSE 0 END AS prediction
FROM ({PREPARED_LONG_SQL})
WHERE Review IS NOT NULL AND Review_Word_Counts IS NOT NULL
"""
CORRECT_PREDICTIONS_SQL = (
    f"SELECT review_id, label, score, prediction FROM ({_SCORED_SQL}) WHERE label = prediction"
)
_CONFUSION_SQL = """
count(*) AS rows,
count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS fp,
count(*) FILTER (WHERE label <> 1 AND prediction <> 1) AS tn,
count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn
"""
# Score AUC from a score histogram: each positive counts the negatives below
# its score, plus half of those tied with it.
_AUC_SQL = """
WITH h AS (
  SELECT {g} score, count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label <> 1) AS neg
  FROM ({src}) GROUP BY {g} score
), c AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY {p} ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM h
)
SELECT {g} CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS score_auc
FROM c GROUP BY {g2}
"""
CLASSIFICATION_METRICS_SQL = f"""
WITH c AS (SELECT {_CONFUSION_SQL} FROM ({_SCORED_SQL})),
     a AS ({_AUC_SQL.format(g='', p='1', g2='()', src=_SCORED_SQL)})
SELECT rows, tp, fp, tn, fn,
       CASE WHEN rows > 0 THEN (tp + tn) / rows END AS accuracy,
       score_auc,
       (CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END
        + CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END) / 2 AS hard_label_auc,
       CAST(floor(score_auc * 1000) AS INTEGER) AS auc_stored,
       printf('%.3f', score_auc) AS auc_shown
FROM c, a
"""
METRICS_BY_HOTEL_SQL = f"""
WITH c AS (SELECT Hotel_Name, {_CONFUSION_SQL} FROM ({_SCORED_SQL}) GROUP BY Hotel_Name),
     a AS ({_AUC_SQL.format(g='Hotel_Name,', p='Hotel_Name', g2='Hotel_Name', src=_SCORED_SQL)})
SELECT c.Hotel_Name, rows, (tp + tn) / rows AS accuracy, score_auc,
       (CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END
        + CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END) / 2 AS hard_label_auc
FROM c LEFT JOIN a ON c.Hotel_Name IS NOT DISTINCT FROM a.Hotel_Name
"""
ROC_CURVE_POINTS_SQL = f"""
WITH h AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM ({_SCORED_SQL}) GROUP BY score
), t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM h)
SELECT CAST(score AS DOUBLE) AS threshold,
       sum(pos) OVER (ORDER BY score DESC) / P AS tpr,
       sum(neg) OVER (ORDER BY score DESC) / N AS fpr
FROM h, t WHERE P > 0 AND N > 0
"""


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, Hotel_Name, label, score, prediction) of long rows with text and count."""
    long = long_reviews(spark, data_dir).filter(
        F.col("Review").isNotNull() & F.col("Review_Word_Counts").isNotNull()
    )
    words = F.col("Review_Word_Counts").cast("double")
    score = words / (words + F.lit(float(WORD_COUNT_OFFSET)))
    return long.select(
        "review_id",
        "Hotel_Name",
        F.col("Sentiment").alias("label"),
        score.alias("score"),
        (score > 0.5).cast("int").alias("prediction"),
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of counts, accuracy, exact score AUC and hard-label AUC."""
    return metrics.classification_metrics(scored_rows(spark, data_dir))


def correct_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored rows whose predicted class equals the label."""
    scored = scored_rows(spark, data_dir)
    return scored.filter(F.col("label") == F.col("prediction")).select(
        "review_id", "label", "score", "prediction"
    )


def metrics_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, accuracy, score AUC and hard-label AUC per hotel (null name is a group)."""
    return metrics.metrics_by_group(scored_rows(spark, data_dir), ["Hotel_Name"])


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ROC point (threshold, tpr, fpr) per distinct score."""
    return metrics.roc_points(scored_rows(spark, data_dir))


def approx_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count and a histogram estimate of the score AUC."""
    return metrics.approx_score_auc(scored_rows(spark, data_dir))
