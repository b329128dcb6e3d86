"""Jobs: each function reads the source tables from a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters whose defaults
are the values the review-classification workflow is configured with.  Jobs
that store tables between steps take the storage folder as a parameter and
otherwise use a fresh folder under the session's ``spark.checkpoint.dir``.
"""
