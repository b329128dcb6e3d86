"""Jobs over the wide review export: cleaning, reshaping, tokens and text reports.

All of them start from one scan of ``hotel_reviews``.  Row-wise steps
(sentinels, unpivot, tokenising) are narrow projections inside whole-stage
codegen; reports aggregate with map-side partial aggregation, so a hot hotel
or a very common word is combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.split import cumulative_bounds
from revlens.functions.text import STOP_WORDS, vocabulary_tokens, word_tokens
from revlens.operators import prepare
from revlens.operators.features import (
    MIN_DOC_FREQ,
    NUM_BUCKETS,
    hashed_idf,
    hashed_term_counts,
    label_index,
    term_count_rows,
    term_totals,
    token_buckets,
    top_k_per_group,
    whitespace_tokens,
)
from revlens.operators.splits import HASHED_PARTS, HASHED_WEIGHTS, SPLIT_SEED, seeded_split
from revlens.sources.tables import read_table, spread

LONG_KEYS = ("review_id", "Sentiment")

# Reference SQL (DuckDB, tables registered as views under their names) for the
# reshaping jobs whose results are fixed by the source rows.
SENTINEL_LIST_SQL = (
    "'No Positive', 'No Negative', '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', "
    "'-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null'"
)


def _nulled(col: str) -> str:
    return f"CASE WHEN {col} IN ({SENTINEL_LIST_SQL}) THEN NULL ELSE {col} END"


CLEANED_REVIEWS_SQL = f"""
SELECT review_id, {_nulled('Hotel_Address')} AS Hotel_Address, Additional_Number_of_Scoring,
       {_nulled('Review_Date')} AS Review_Date, Average_Score, {_nulled('Hotel_Name')} AS Hotel_Name,
       {_nulled('Reviewer_Nationality')} AS Reviewer_Nationality,
       {_nulled('Negative_Review')} AS Negative_Review, Review_Total_Negative_Word_Counts,
       Total_Number_of_Reviews, {_nulled('Positive_Review')} AS Positive_Review,
       Review_Total_Positive_Word_Counts, Total_Number_of_Reviews_Reviewer_Has_Given,
       Reviewer_Score, {_nulled('Tags')} AS Tags, {_nulled('days_since_review')} AS days_since_review,
       lat, lng
FROM hotel_reviews
"""


def _long_sql(source: str) -> str:
    shared = (
        "review_id, {s} AS Sentiment, Hotel_Address, Hotel_Name, lat AS Lat, lng AS Lng, "
        "Average_Score, Total_Number_of_Reviews, Additional_Number_of_Scoring, "
        "Reviewer_Nationality, Review_Date, Total_Number_of_Reviews_Reviewer_Has_Given, "
        "Reviewer_Score, Tags"
    )
    return (
        f"SELECT {shared.format(s=1)}, Positive_Review AS Review, "
        f"Review_Total_Positive_Word_Counts AS Review_Word_Counts FROM ({source}) "
        f"UNION ALL SELECT {shared.format(s=0)}, Negative_Review AS Review, "
        f"Review_Total_Negative_Word_Counts AS Review_Word_Counts FROM ({source})"
    )


WIDE_TO_LONG_SQL = _long_sql("SELECT * FROM hotel_reviews")
PREPARED_LONG_SQL = _long_sql(CLEANED_REVIEWS_SQL)
SHORT_TRAINING_SQL = f"SELECT review_id, Sentiment, Review FROM ({PREPARED_LONG_SQL})"
POLARITY_SPLIT_SQL = f"""
SELECT review_id, 1 AS label, Positive_Review AS review FROM ({CLEANED_REVIEWS_SQL})
UNION ALL
SELECT review_id, 0 AS label, Negative_Review AS review FROM ({CLEANED_REVIEWS_SQL})
"""
DROP_INCOMPLETE_SQL = f"""
SELECT * FROM ({POLARITY_SPLIT_SQL})
WHERE review_id IS NOT NULL AND label IS NOT NULL AND review IS NOT NULL
"""
REVIEW_PREVIEW_SQL = "SELECT * FROM hotel_reviews ORDER BY review_id LIMIT 5"
DEDUPE_RESCRAPED_SQL = """
SELECT min(review_id) AS review_id, count(*) - 1 AS copies_dropped,
       Hotel_Address, Additional_Number_of_Scoring, Review_Date, Average_Score, Hotel_Name,
       Reviewer_Nationality, Negative_Review, Review_Total_Negative_Word_Counts,
       Total_Number_of_Reviews, Positive_Review, Review_Total_Positive_Word_Counts,
       Total_Number_of_Reviews_Reviewer_Has_Given, Reviewer_Score, Tags, days_since_review,
       lat, lng
FROM hotel_reviews
GROUP BY ALL
"""
WORD_COUNT_AUDIT_SQL = f"""
WITH w AS (
  SELECT Sentiment, Review, Review_Word_Counts,
         CASE WHEN Review IN ('No Positive', 'No Negative') THEN 0
              ELSE len(regexp_extract_all(Review, '[^ \\t\\n\\r\\f\\x0B]+')) END AS words
  FROM ({WIDE_TO_LONG_SQL})
)
SELECT Sentiment, count(*) AS rows,
       count(*) FILTER (WHERE Review_Word_Counts IS NULL) AS null_counts,
       count(*) FILTER (WHERE Review IS NOT NULL AND Review_Word_Counts IS NOT NULL) AS compared,
       count(*) FILTER (WHERE Review IS NOT NULL AND Review_Word_Counts IS NOT NULL
                        AND Review_Word_Counts <> words) AS mismatches
FROM w GROUP BY Sentiment
"""
_TRAIN_BOUND, _VALIDATION_BOUND, _ = cumulative_bounds(list(HASHED_WEIGHTS))
SEEDED_SPLIT_SQL = f"""
WITH h AS (
  SELECT review_id, label,
         ('0x' || substr(md5('2000:' || CAST(review_id AS VARCHAR)), 1, 8))::BIGINT AS h
  FROM ({POLARITY_SPLIT_SQL}) WHERE review IS NOT NULL
)
SELECT review_id, label,
       CASE WHEN h < {_TRAIN_BOUND} THEN 'train' WHEN h < {_VALIDATION_BOUND} THEN 'validation'
            ELSE 'test' END AS part
FROM h
"""
SPLIT_LEAKAGE_SQL = f"""
WITH s AS (
  SELECT p.review_id, p.label, p.review, s.part
  FROM ({POLARITY_SPLIT_SQL}) p JOIN ({SEEDED_SPLIT_SQL}) s USING (review_id, label)
)
SELECT review, count(*) FILTER (WHERE part = 'train') AS train_rows,
       count(*) FILTER (WHERE part <> 'train') AS holdout_rows,
       CAST(count(DISTINCT label) AS INTEGER) AS labels
FROM s GROUP BY review
HAVING count(*) FILTER (WHERE part = 'train') > 0 AND count(*) FILTER (WHERE part <> 'train') > 0
"""
LABEL_INDEX_SQL = f"""
WITH c AS (
  SELECT label, count(*) AS rows FROM ({POLARITY_SPLIT_SQL}) WHERE review IS NOT NULL
  GROUP BY label
)
SELECT label, rows,
       CAST(row_number() OVER (ORDER BY rows DESC, CAST(label AS VARCHAR)) - 1 AS DOUBLE)
         AS label_index
FROM c
"""
# Word tokens: lower-cased runs of two or more Unicode letters, digits or
# underscores; the stop word 'english' removed.
_WORDS_SQL = (
    "list_filter(regexp_extract_all(lower({c}), '[\\p{{L}}\\p{{N}}_]{{2,}}'), lambda t: t <> 'english')"
)
VOCABULARY_BY_CLASS_SQL = f"""
WITH t AS (
  SELECT review_id, Sentiment, unnest({_WORDS_SQL.format(c='Review')}) AS term
  FROM ({PREPARED_LONG_SQL}) WHERE Review IS NOT NULL
), c AS (
  SELECT Sentiment, term, count(*) AS total_count, count(DISTINCT review_id) AS doc_freq
  FROM t GROUP BY Sentiment, term
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Sentiment ORDER BY total_count DESC, term) AS INTEGER)
              AS rank
  FROM c
)
SELECT Sentiment, rank, term, total_count, doc_freq FROM r WHERE rank <= 20
"""
TOP_TERMS_BY_HOTEL_SQL = f"""
WITH t AS (
  SELECT Hotel_Name, unnest({_WORDS_SQL.format(c='Review')}) AS term
  FROM ({PREPARED_LONG_SQL})
  WHERE Sentiment = 0 AND Review IS NOT NULL AND Hotel_Name IS NOT NULL
), c AS (
  SELECT Hotel_Name, term, count(*) AS total_count FROM t GROUP BY Hotel_Name, term
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Hotel_Name ORDER BY total_count DESC, term)
                 AS INTEGER) AS rank
  FROM c
)
SELECT Hotel_Name, rank, term, total_count FROM r WHERE rank <= 10
"""


# ------------------------------------------------------------------ reading


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review export as stored, read with its declared schema."""
    return read_table(spark, data_dir, "hotel_reviews")


def cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review export with the missing-value sentinels nulled in every string column."""
    return prepare.nullify_sentinels(raw_reviews(spark, data_dir))


def long_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long labelled table: two rows per review, sentinels nulled."""
    return prepare.wide_to_long(cleaned_reviews(spark, data_dir))


def long_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, Sentiment, Review) of long rows with a text, spread over the cluster."""
    long = long_reviews(spark, data_dir).select(*LONG_KEYS, "Review")
    return spread(long.filter(F.col("Review").isNotNull()))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity-split rows of the cleaned export: (review_id, label, review)."""
    return prepare.polarity_split(cleaned_reviews(spark, data_dir))


# ------------------------------------------------------------------- jobs


def null_sentinel_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review row with the sentinels nulled; names and types unchanged."""
    return cleaned_reviews(spark, data_dir)


def polarity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A positive row (label 1) and a negative row (label 0) per review, missing texts kept."""
    return split_rows(spark, data_dir)


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per review of the export as stored (no sentinel handling)."""
    return prepare.wide_to_long(raw_reviews(spark, data_dir))


def short_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, Sentiment, Review): the long table reduced to text and label."""
    return prepare.short_table(long_reviews(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both class tables together, rows with any null removed."""
    return prepare.drop_incomplete(split_rows(spark, data_dir)).select("review_id", "label", "review")


def review_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` rows of the export with the smallest review_id, unchanged."""
    return prepare.preview(raw_reviews(spark, data_dir), n)


def dedupe_rescraped_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of rows equal in every column but review_id."""
    return prepare.dedupe_copies(raw_reviews(spark, data_dir))


def word_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported word counts checked against the texts, per Sentiment."""
    return prepare.word_count_audit(prepare.wide_to_long(raw_reviews(spark, data_dir)))


def seeded_split_rows(
    spark: SparkSession,
    data_dir: str,
    seed: int = SPLIT_SEED,
    weights=HASHED_WEIGHTS,
    names=HASHED_PARTS,
) -> DataFrame:
    """Non-null polarity rows with their part: (review_id, label, review, part)."""
    rows = split_rows(spark, data_dir).filter(F.col("review").isNotNull())
    return seeded_split(rows, "review_id", seed, weights, names)


def seeded_split_job(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """(review_id, label, part): about 98/1/1 by a seeded hash of review_id."""
    return seeded_split_rows(spark, data_dir, seed).select("review_id", "label", "part")


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts found in train and in held-out rows, with their row and label counts."""
    parts = seeded_split_rows(spark, data_dir)
    is_train = F.col("part") == "train"
    per_text = parts.groupBy("review").agg(
        F.count_if(is_train).alias("train_rows"),
        F.count_if(~is_train).alias("holdout_rows"),
        F.count_distinct("label").cast("int").alias("labels"),
    )
    return per_text.filter((F.col("train_rows") > 0) & (F.col("holdout_rows") > 0))


def label_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, rows, label_index) over non-null polarity rows, most frequent label 0."""
    rows = split_rows(spark, data_dir).filter(F.col("review").isNotNull())
    return label_index(rows, "label")


def whitespace_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, Sentiment, words): each text lower-cased and split at every whitespace."""
    return whitespace_tokens(long_texts(spark, data_dir), "Review", "words").select(
        *LONG_KEYS, "words"
    )


def hashed_term_counts_job(
    spark: SparkSession, data_dir: str, num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """(review_id, Sentiment, bucket, count) of each text's whitespace tokens."""
    return hashed_term_counts(long_texts(spark, data_dir), LONG_KEYS, "Review", num_buckets)


def idf_min_doc_freq(
    spark: SparkSession,
    data_dir: str,
    num_buckets: int = NUM_BUCKETS,
    min_doc_freq: int = MIN_DOC_FREQ,
) -> DataFrame:
    """(bucket, doc_freq, idf) over all texts; idf 0 for buckets in fewer than 5 texts."""
    return hashed_idf(long_texts(spark, data_dir), "Review", num_buckets, min_doc_freq)


def hashed_features(
    spark: SparkSession,
    data_dir: str,
    num_buckets: int = NUM_BUCKETS,
    min_doc_freq: int = MIN_DOC_FREQ,
) -> DataFrame:
    """(review_id, Sentiment, bucket, weight = count · idf), idf fitted on all texts.

    The IDF table has at most ``num_buckets`` rows whatever the data size, so
    it is broadcast to the count rows.
    """
    texts = long_texts(spark, data_dir)
    counts = hashed_term_counts(texts, LONG_KEYS, "Review", num_buckets)
    idf = hashed_idf(texts, "Review", num_buckets, min_doc_freq)
    joined = counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket", "inner")
    return joined.select(*LONG_KEYS, "bucket", (F.col("count") * F.col("idf")).alias("weight"))


def hash_collision_report(
    spark: SparkSession, data_dir: str, num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Buckets holding two or more distinct whitespace tokens, with those tokens.

    Tokens are de-duplicated first (partial aggregation), then hashed once
    each; only the distinct-token table is grouped by bucket.
    """
    words = whitespace_tokens(long_texts(spark, data_dir), "Review", "_w")
    distinct = words.select(F.explode("_w").alias("token")).distinct()
    placed = token_buckets(distinct, "token", num_buckets)
    grouped = placed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("distinct_tokens"),
        F.array_sort(F.collect_list("token")).alias("tokens"),
    )
    return grouped.filter(F.col("distinct_tokens") >= 2).select(
        F.col("bucket").cast("int"), "distinct_tokens", "tokens"
    )


def _class_term_rows(spark: SparkSession, data_dir: str, stop_words=STOP_WORDS) -> DataFrame:
    long = long_reviews(spark, data_dir).filter(F.col("Review").isNotNull())
    tok = spread(long).withColumn("tokens", vocabulary_tokens(F.col("Review"), stop_words))
    return tok


def vocabulary_by_class(
    spark: SparkSession, data_dir: str, k: int = 20, stop_words=STOP_WORDS
) -> DataFrame:
    """Per Sentiment, the ``k`` most frequent word tokens with their document counts."""
    tok = _class_term_rows(spark, data_dir, stop_words)
    rows = term_count_rows(tok.select(*LONG_KEYS, "tokens"), LONG_KEYS, "tokens")
    totals = term_totals(rows, ["Sentiment"])
    top = top_k_per_group(
        totals, ["Sentiment"], [F.desc("total_count"), F.asc("term")], k, "rank"
    )
    return top.select("Sentiment", "rank", "term", "total_count", "doc_freq")


def top_terms_by_hotel(
    spark: SparkSession, data_dir: str, k: int = 10, stop_words=STOP_WORDS
) -> DataFrame:
    """Per hotel, the ``k`` most frequent word tokens of its negative texts."""
    long = long_reviews(spark, data_dir).filter(
        (F.col("Sentiment") == 0) & F.col("Review").isNotNull() & F.col("Hotel_Name").isNotNull()
    )
    tok = spread(long.select("review_id", "Hotel_Name", "Review")).withColumn(
        "tokens", vocabulary_tokens(F.col("Review"), stop_words)
    )
    rows = term_count_rows(tok, ["review_id", "Hotel_Name"], "tokens")
    totals = rows.groupBy("Hotel_Name", "term").agg(F.sum("count").alias("total_count"))
    top = top_k_per_group(
        totals, ["Hotel_Name"], [F.desc("total_count"), F.asc("term")], k, "rank"
    )
    return top.select("Hotel_Name", "rank", "term", "total_count")


def approx_vocabulary_size(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct whitespace tokens and word tokens of all texts, in one pass.

    Both token kinds go into one HyperLogLog++ aggregate (partial per task),
    each tagged by kind, so the texts are scanned and tokenised once.
    """
    texts = long_texts(spark, data_dir)
    tagged = whitespace_tokens(texts, "Review", "_ws").select(
        F.concat(
            F.transform("_ws", lambda t: F.concat(F.lit("w"), t)),
            F.transform(word_tokens(F.col("Review")), lambda t: F.concat(F.lit("v"), t)),
        ).alias("_t")
    )
    tokens = tagged.select(F.explode("_t").alias("t"))
    is_ws = F.substring("t", 1, 1) == "w"
    return tokens.agg(
        F.approx_count_distinct(F.when(is_ws, F.col("t")), rsd).cast("bigint").alias(
            "whitespace_terms"
        ),
        F.approx_count_distinct(F.when(~is_ws, F.col("t")), rsd).cast("bigint").alias(
            "word_terms"
        ),
    )
