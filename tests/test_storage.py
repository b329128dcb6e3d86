"""Stored tables keep their texts, and streams read tables of one or many files alike."""

import pytest

from revlens.plans import streams
from revlens.session import fresh_dir
from revlens.sources.tables import REVIEW_DOCS
from revlens.streaming import jobs

RUNS = "run_id bigint, pipeline string, auc int, timing bigint, recorded_at timestamp"


def test_a_load_reads_stored_ids_of_its_own_ranges_only(spark):
    source, target, checkpoint = (fresh_dir(spark, name) for name in ("arriving", "collection", "progress"))
    doc = lambda day, i: (f"{0x5E000000 + day * 86400:08x}{i:016x}", f"text {i}", i % 2)

    def load(docs):
        spark.createDataFrame(docs, REVIEW_DOCS).coalesce(1).write.mode("append").parquet(source)
        return sorted(map(tuple, jobs.collection_stream_load(spark, source, target, checkpoint).collect()))

    first = [doc(day, i) for day in (0, 40, 80) for i in range(20)]
    assert load(first) == sorted(first)
    # A late document, one that is stored already, and one that comes twice.
    assert load([doc(40, 99), first[0], doc(81, 1), doc(81, 1)]) == sorted([*first, doc(40, 99), doc(81, 1)])
    assert jobs.stored_ids(spark, target, [doc(40, 0)[0][: jobs.KEY_DIGITS]]).count() == 21


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.run_metrics_stream, "experiment_runs"),
        (streams.collection_stream_load, "review_docs"),
        (streams.prepare_reviews_stream, "hotel_reviews"),
    ],
)
def test_streams_read_a_folder_of_files_like_one_file_and_resume(spark, data_root, job, table):
    one = f"{data_root}/sf0.001"
    many = fresh_dir(spark, "many-files")
    spark.read.parquet(f"{one}/{table}.parquet").repartition(3).write.parquet(f"{many}/{table}.parquet")
    rows = lambda df: sorted(map(repr, df.collect()))
    want = rows(job(spark, one))
    root = fresh_dir(spark, "resumed")
    assert want and rows(job(spark, many, root)) == want
    assert rows(job(spark, many, root)) == want
