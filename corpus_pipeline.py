"""Prepare a training corpus: from raw documents to token ids, in five stages.

Stages hand whole texts to Python in small batches, which they set for the session, so that
they fit beside each other into executors of a few gigabytes.

Every stage takes (spark, docs, folder of source tables), works on all that the
stage before it kept, and returns a DataFrame; all but the last return the
columns of the documents.  ``run`` stores each stage's result before the next
one reads it, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import batches, bpe, credentials, language, mixing, near_duplicates
from revlens.session import fresh_dir
from revlens.sources.tables import read_table

#: Pieces of texts whose token ids a worker keeps.
REMEMBERED_PIECES = 40_000


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those with no word in a script of a known language.

    Texts that mix known languages stay.  If no document says its language, none
    is known, and all documents with letters stay.
    """
    batches.hand_over_few_texts(spark)
    model = language.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    rows = docs.withColumn("language label", language.labeller(spark, model)("text"))
    return rows.filter(F.col("language label.score") > 0).select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by 80% equal five-word shingles, keep the one with the smallest id."""
    return near_duplicates.keep_first_of_each_group(docs, width=5, percent=80)


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return credentials.mask_credentials(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights: documents go, stay, or appear several times."""
    return mixing.take_mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to exactly that text."""
    batches.hand_over_few_texts(spark)
    encode = bpe.encoder(spark, remembered=REMEMBERED_PIECES)
    rows = docs.select("doc_id", "source", "text", encode("text").alias("ids"))
    return rows.select(
        "doc_id", "source", "ids", F.size("ids").cast("bigint").alias("n_tokens"),
        (bpe.decoder(spark)("ids") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("credentials", mask_credentials),
    ("source mix", mix_by_weight),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the token ids."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
