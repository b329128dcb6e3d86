"""The streaming collection load keeps each document once across restarts."""

import os
import tempfile

from revlens.streaming.jobs import collection_stream_load


def test_collection_load_resumes_and_keeps_each_id_once(spark):
    root = tempfile.mkdtemp(prefix="revlens-stream-")
    source, target, checkpoint = (os.path.join(root, p) for p in ("in", "docs", "ck"))
    schema = "_id string, Review string, Sentiment int"
    # Made-up documents; the second file repeats one id of the first.
    first = [("a1", "clean room", 1), ("a2", None, 0), ("a3", "noisy", 0)]
    second = [("a3", "noisy", 0), ("b1", "great view", 1), ("b1", "great view", 1)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(source, "f1"))
    os.rename(
        next(os.path.join(source, "f1", f) for f in os.listdir(os.path.join(source, "f1"))
             if f.endswith(".parquet")),
        os.path.join(source, "part-1.parquet"),
    )
    out = collection_stream_load(spark, source, target, checkpoint)
    assert sorted(r["_id"] for r in out.collect()) == ["a1", "a2", "a3"]
    # A rerun with nothing new changes nothing.
    out = collection_stream_load(spark, source, target, checkpoint)
    assert out.count() == 3
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(os.path.join(source, "f2"))
    os.rename(
        next(os.path.join(source, "f2", f) for f in os.listdir(os.path.join(source, "f2"))
             if f.endswith(".parquet")),
        os.path.join(source, "part-2.parquet"),
    )
    out = collection_stream_load(spark, source, target, checkpoint)
    assert sorted(r["_id"] for r in out.collect()) == ["a1", "a2", "a3", "b1"]
