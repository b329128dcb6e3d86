"""The training-data jobs over a folder of source tables: one function per job.

Each takes (spark, folder) and returns one row per document, page or found
neighbour, made by the operators of this package.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (
    bpe, circulant_minhash, compression, credentials, language, lexical_search, mixing, near_duplicates, pseudonyms,
    quality_rules, vantage, warc,
)
from revlens.session import fresh_dir
from revlens.sources.tables import read_table, table_path

#: Equal values get equal pseudonyms under one key; give your own to real data.
PSEUDONYM_KEY = "revlens"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by a checksum of their id, from which no model learns."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def text_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    ids = documents(spark, data_dir).select("doc_id", bpe.encoder(spark)("text").alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        bpe.ids_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2(bpe.decoder(spark)("ids"), 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector")
    )
    return vantage.nearest_vectors(vectors, vectors.filter(F.col("id") % 50 == 0))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report what reading them back finds."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select(
        F.col("page_id").alias("key"), "url", F.col("html").cast("binary").alias("payload")
    )
    folder = fresh_dir(spark, "warc")
    records = warc.read_archives(warc.write_archives(pages, folder), folder)
    return records.select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    mixed = mixing.mix_sources(documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by 85% equal four-word shingles, each with its group's smallest id."""
    return near_duplicates.similar_documents(documents(spark, data_dir), width=4, percent=85)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from the documents that are not held out."""
    docs = documents(spark, data_dir)
    model = language.fit(docs.filter(~held_out()))
    labelled = docs.select("doc_id", held_out().alias("held_out"), language.labeller(spark, model)("text").alias("l"))
    return labelled.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.score").alias("score"))


def find_document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of strong parts, and all spans."""
    found = credentials.find_credentials(documents(spark, data_dir))
    base = len(credentials.BASE)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    strong = F.filter("spans", lambda s: s["kind"] < base)
    return found.select(
        "doc_id",
        *[count(place).alias(f"n_{kind.name}") for place, kind in enumerate(credentials.BASE)],
        text_digest(credentials.span_list(strong)).alias("base_sha256"),
        credentials.span_list(F.col("spans")).alias("spans"),
    )


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality policies keep it."""
    entries = quality_rules.ledger(documents(spark, data_dir))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return entries.select(
        "doc_id",
        *[F.col(f"measures.{name}").alias(name) for name in measures],
        (~quality_rules.passes(F.col("failures"), "base")).alias("base_failed"),
        quality_rules.passes(F.col("failures"), "v1").alias("kept"),
        "failures",
    )


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with personal values replaced, and whether any was."""
    docs = documents(spark, data_dir).select(
        "doc_id", "text", pseudonyms.pseudonymise(F.col("text"), PSEUDONYM_KEY).alias("replaced")
    )
    return docs.select("doc_id", F.col("replaced").alias("text"), (~F.col("text").eqNullSafe(F.col("replaced"))).alias("changed"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance to be labelled good, learned from the labels that are not held out."""
    docs = documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = compression.fit(docs.filter(~held_out()), labels.filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), compression.scorer(spark, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_first_of_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by 80% equal word pairs, each with its group's smallest id, and whether it is the one to keep."""
    return circulant_minhash.near_duplicate_groups(documents(spark, data_dir), width=2, percent=80)


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that best match the words of each benchmark item."""
    items = spark.read.parquet(table_path(data_dir, "benchmark")).select(F.col("item_id").alias("query_id"), "text")
    return lexical_search.search(documents(spark, data_dir), items).withColumnRenamed("query_id", "item_id")
