"""The wide review export gives the same rows from CSV as from Parquet."""

import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from revlens.operators.prepare import nullify_sentinels, wide_to_long
from revlens.session import fresh_dir
from revlens.sources.tables import HOTEL_REVIEWS, read_review_csv, read_table

KEPT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def test_csv_copy_gives_the_same_long_table(spark, data_root):
    wide = read_table(spark, f"{data_root}/sf0.001", "hotel_reviews")
    path = fresh_dir(spark, "export")
    wide.select(*reversed(wide.columns)).write.options(**KEPT).csv(path)
    back = read_review_csv(spark, path)
    assert back.schema == HOTEL_REVIEWS
    assertDataFrameEqual(wide_to_long(nullify_sentinels(back)), wide_to_long(nullify_sentinels(wide)))


def test_odd_texts_sentinels_and_missing_columns(spark):
    # Made-up reviews with everything that CSV has to quote.
    texts = [' said "fine", twice ', "two\nlines", "a\r\nb", "back\\slash", "007", "NA", "", None]
    blank = dict.fromkeys(HOTEL_REVIEWS.names)
    rows = [tuple({**blank, "review_id": i, "Positive_Review": t}.values()) for i, t in enumerate(texts)]
    path = fresh_dir(spark, "export")
    wide = spark.createDataFrame(rows, HOTEL_REVIEWS).withColumn("lat", F.lit("NA"))
    wide.write.options(**KEPT).csv(path)
    back = read_review_csv(spark, path).orderBy("review_id").collect()
    assert [r.Positive_Review for r in back] == [t or None for t in texts]
    assert {r.lat for r in back} == {None}

    narrow = fresh_dir(spark, "export")
    wide.drop("Tags").write.options(**KEPT).csv(narrow)
    with pytest.raises(ValueError, match="Tags"):
        read_review_csv(spark, narrow)
