"""revlens: review analytics and text classification on Spark.

The package turns a wide hotel-review export into labelled text, builds hashed
and vocabulary TF-IDF features, trains logistic-regression classifiers with
Spark ML, evaluates them, and keeps a store of run metrics.  Every function
takes and returns Spark DataFrames (or fitted Spark ML models); importing the
package does no work.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
