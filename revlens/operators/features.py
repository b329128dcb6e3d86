"""Text features for the two classifiers, with relational views of them.

The hashed features are Spark ML stages (``Tokenizer``, ``HashingTF``,
``IDF``); the vocabulary features are the word tokeniser of
``revlens.functions.text`` with a vocabulary chosen by a distributed top-k, a
``CountVectorizerModel`` built from it, IDF plus one and unit-length rows.
Per-row stages are narrow maps; the only shuffles are the document-frequency
and vocabulary aggregations, which combine partially on the map side, so a
hot term or a repeated text never lands whole on one task.

Relational views (``(key, bucket, count)``, ``(key, term, weight)``) unpack
the vectors inside the JVM and are what reports and tests read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    IDF,
    CountVectorizerModel,
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    StringIndexer,
    Tokenizer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import (
    STOP_WORDS,
    missing_as_token,
    run_counts,
    run_starts,
    vocabulary_tokens,
)
from revlens.functions.vectors import vector_entries

NUM_BUCKETS = 65536
MIN_DOC_FREQ = 5
VOCABULARY_SIZE = 2500
# Sub-groups per group for top-k ranking, so one hot group is ranked by many tasks.
TOP_K_SALT = 64
# Parts in which the document frequencies of all tasks are summed first.
IDF_PARTS = 64


# ---------------------------------------------------------------- hashed side


def whitespace_tokens(df: DataFrame, text: str, out: str = "words") -> DataFrame:
    """Lower-case and split at each whitespace character (Spark ML ``Tokenizer``).

    Leading or repeated whitespace gives empty tokens, trailing whitespace
    none; ``''`` gives ``['']``.  Callers drop null texts first; the
    tokeniser still sees ``''`` for a null, because filters that Spark
    infers after an ``explode`` may run it before the null check.
    """
    safe = df.withColumn("_ws_text", F.coalesce(F.col(text), F.lit("")))
    return Tokenizer(inputCol="_ws_text", outputCol=out).transform(safe).drop("_ws_text")


def hashed_counts(
    df: DataFrame, words: str = "words", out: str = "tf", num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Raw token counts in ``num_buckets`` MurmurHash3 buckets; colliding tokens add."""
    return HashingTF(numFeatures=num_buckets, inputCol=words, outputCol=out).transform(df)


def bucket_rows(df: DataFrame, keys: Sequence[str], vec: str, value: str) -> DataFrame:
    """One row per stored vector entry: keys, ``bucket`` and the entry as ``value``."""
    return df.select(*keys, F.explode(vector_entries(F.col(vec))).alias("_e")).select(
        *keys, F.col("_e.index").alias("bucket"), F.col("_e.value").alias(value)
    )


def hashed_term_counts(
    df: DataFrame, keys: Sequence[str], text: str, num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """(keys, bucket, count) for every bucket a row's whitespace tokens fall in."""
    tf = hashed_counts(whitespace_tokens(df, text, "_w"), "_w", "_tf", num_buckets)
    rows = bucket_rows(tf, keys, "_tf", "_c")
    return rows.select(*keys, "bucket", F.col("_c").cast("bigint").alias("count"))


def token_buckets(tokens: DataFrame, token: str, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Add the ``bucket`` each token hashes to, with the same hash as ``HashingTF``."""
    one = tokens.withColumn("_one", F.array(F.col(token)))
    tf = HashingTF(numFeatures=num_buckets, inputCol="_one", outputCol="_tf").transform(one)
    return tf.withColumn("bucket", vector_entries(F.col("_tf"))[0]["index"]).drop("_one", "_tf")


def idf_from_doc_freq(
    doc_freq: DataFrame, n: DataFrame, min_doc_freq: int = 0, plus_one: bool = False
) -> DataFrame:
    """Add ``idf = ln((n+1)/(doc_freq+1))`` (plus one if asked), 0 below the floor.

    ``n`` is a one-row frame with column ``n``; it is joined as a broadcast
    scalar.
    """
    base = F.log((F.col("n") + 1.0) / (F.col("doc_freq") + 1.0))
    idf = base + 1.0 if plus_one else base
    if min_doc_freq > 0:
        idf = F.when(F.col("doc_freq") >= min_doc_freq, idf).otherwise(F.lit(0.0))
    return doc_freq.crossJoin(F.broadcast(n)).withColumn("idf", idf).drop("n")


def hashed_idf(
    df: DataFrame, text: str, num_buckets: int = NUM_BUCKETS, min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """(bucket, doc_freq, idf) of the whitespace tokens of all texts, from one scan.

    Each task keeps one vector as wide as the buckets, in which it counts the rows with
    each bucket, and the number of its rows.  Tasks are summed in ``IDF_PARTS`` parts first.
    """
    tf = hashed_counts(whitespace_tokens(df, text, "_w"), "_w", "_tf", num_buckets).select("_tf")
    part = F.pmod(F.spark_partition_id(), F.lit(IDF_PARTS))
    summed = tf.groupBy(part.alias("_p")).agg(Summarizer.metrics("count", "numNonZeros").summary(F.col("_tf")).alias("_s"))
    held = summed.select(F.col("_s.count").alias("_n"), F.posexplode(vector_to_array("_s.numNonZeros")).alias("bucket", "_d"))
    # Every part has a row for every bucket, so each bucket's rows add up to all rows.
    counts = held.groupBy("bucket").agg(F.sum("_n").alias("_n"), F.sum("_d").cast("bigint").alias("doc_freq")).filter("doc_freq > 0")
    idf = F.log((F.col("_n") + 1.0) / (F.col("doc_freq") + 1.0))
    return counts.select("bucket", "doc_freq", F.when(F.col("doc_freq") >= min_doc_freq, idf).otherwise(F.lit(0.0)).alias("idf"))


def hashed_feature_pipeline(
    text: str,
    num_buckets: int = NUM_BUCKETS,
    min_doc_freq: int = MIN_DOC_FREQ,
    features: str = "features",
) -> Pipeline:
    """Tokenizer, HashingTF and IDF with a document-frequency floor, as one pipeline."""
    return Pipeline(
        stages=[
            Tokenizer(inputCol=text, outputCol="_words"),
            HashingTF(numFeatures=num_buckets, inputCol="_words", outputCol="_tf"),
            IDF(minDocFreq=min_doc_freq, inputCol="_tf", outputCol=features),
        ]
    )


def label_index(df: DataFrame, label: str = "label") -> DataFrame:
    """(label, rows, label_index): most frequent label 0, ties by the label's text.

    The index comes from a fitted ``StringIndexer``; the counts from one
    aggregate of at most a handful of rows per task.
    """
    as_text = df.select(F.col(label), F.col(label).cast("string").alias("_ls"))
    model = StringIndexer(
        inputCol="_ls", outputCol="_li", stringOrderType="frequencyDesc"
    ).fit(as_text)
    order = list(model.labelsArray[0])
    index = F.array_position(F.array(*[F.lit(v) for v in order]), F.col("_ls")) - 1
    counts = as_text.groupBy(label, "_ls").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(label, "rows", index.cast("double").alias("label_index"))


# ------------------------------------------------------------ vocabulary side


def with_vocabulary_tokens(
    df: DataFrame, text: str, out: str = "tokens", stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Word tokens without stop words; a missing text reads as the word 'nan'."""
    return df.withColumn(out, vocabulary_tokens(missing_as_token(F.col(text)), stop_words))


def term_count_rows(df: DataFrame, keys: Sequence[str], tokens: str = "tokens") -> DataFrame:
    """(keys, term, count): each row's distinct tokens with their counts.

    Counted inside the row (sort, then run lengths), so no shuffle.  The
    sorted array and its run starts are separate projections so that every
    step is linear in the row's token count.
    """
    ks = [F.col(k) for k in keys]
    srt = df.select(*ks, F.array_sort(F.col(tokens)).alias("_sorted"))
    runs = srt.select(*ks, "_sorted", run_starts(F.col("_sorted")).alias("_starts"))
    return runs.select(*ks, F.inline(run_counts(F.col("_sorted"), F.col("_starts")))).select(
        *keys, "term", "count"
    )


def term_totals(rows: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """(groups, term, total_count, doc_freq) from (key, term, count) rows."""
    return rows.groupBy(*groups, "term").agg(
        F.sum("count").alias("total_count"), F.count(F.lit(1)).alias("doc_freq")
    )


def token_totals(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """(term, total_count, doc_freq) over all rows' token arrays, with no counts per row.

    Each row gives its tokens and once more its distinct tokens; both are summed by
    term in one partial aggregate.
    """
    every = F.struct(F.col(tokens).alias("terms"), F.lit(1).alias("total"), F.lit(0).alias("docs"))
    distinct = F.struct(F.array_distinct(tokens).alias("terms"), F.lit(0).alias("total"), F.lit(1).alias("docs"))
    lists = df.select(F.explode(F.array(every, distinct)).alias("_l"))
    return lists.select(F.explode("_l.terms").alias("term"), "_l.total", "_l.docs").groupBy("term").agg(
        F.sum("total").alias("total_count"), F.sum("docs").alias("doc_freq")
    )


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence,
    k: int,
    rank: str = "rank",
    tie_key: str = "term",
    salt: int = TOP_K_SALT,
) -> DataFrame:
    """The first ``k`` rows per group by ``order``, with ``rank`` from 1.

    Ranked in two steps: first inside ``salt`` sub-groups (by a hash of
    ``tie_key``), keeping at most ``k`` rows each, then over those
    candidates.  A group with millions of rows is ranked by ``salt`` tasks,
    and the final window sees at most ``salt·k`` rows per group.
    """
    g = list(groups)
    sub = F.pmod(F.xxhash64(F.col(tie_key)), F.lit(salt))
    w1 = Window.partitionBy(*g, "_salt").orderBy(*order)
    cand = (
        df.withColumn("_salt", sub)
        .withColumn("_r1", F.row_number().over(w1))
        .filter(F.col("_r1") <= k)
        .drop("_salt", "_r1")
    )
    w2 = Window.partitionBy(*g).orderBy(*order) if g else Window.orderBy(*order)
    return cand.withColumn(rank, F.row_number().over(w2).cast("int")).filter(F.col(rank) <= k)


def top_k_vocabulary(rows: DataFrame, k: int = VOCABULARY_SIZE) -> DataFrame:
    """(term, term_index, total_count, doc_freq) of the ``k`` most frequent terms of (key, term, count) rows."""
    return most_frequent(term_totals(rows), k)


def most_frequent(totals: DataFrame, k: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``k`` terms with the highest ``total_count``, with their ``term_index``.

    Ties go to the smaller term (code-point order, which is Spark's binary
    string order); ``term_index`` numbers the kept terms alphabetically.  The
    cut is a top-k (per-partition heaps merged once), never a global sort;
    the ``k`` kept rows are then indexed in one small window.
    """
    kept = totals.orderBy(F.desc("total_count"), F.asc("term")).limit(k)
    w = Window.orderBy("term")
    return kept.select(
        "term",
        (F.row_number().over(w) - 1).cast("int").alias("term_index"),
        "total_count",
        "doc_freq",
    )


def vocabulary_list(vocab: DataFrame) -> list[str]:
    """The vocabulary terms in index order (at most ``k`` strings reach the driver)."""
    return [r["term"] for r in vocab.orderBy("term_index").select("term").collect()]


def count_vectorizer(terms: list[str], tokens: str, out: str) -> CountVectorizerModel:
    """Raw counts of the given terms, in their order; other tokens are ignored."""
    return CountVectorizerModel.from_vocabulary(terms, inputCol=tokens, outputCol=out)


def vocabulary_term_rows(
    df: DataFrame, keys: Sequence[str], terms: list[str], vec: str, value: str
) -> DataFrame:
    """(keys, term, term_index, value) per stored vector entry over a vocabulary."""
    lookup = F.array(*[F.lit(t) for t in terms]) if terms else F.array().cast("array<string>")
    rows = df.select(*keys, F.explode(vector_entries(F.col(vec))).alias("_e"))
    return rows.select(
        *keys,
        F.element_at(lookup, F.col("_e.index") + 1).alias("term"),
        F.col("_e.index").cast("int").alias("term_index"),
        F.col("_e.value").alias(value),
    )


class VocabularyVectorizer:
    """The vocabulary TF-IDF vectoriser: fit on training rows, apply frozen to any rows.

    Fitting reads the training texts once: the top-k vocabulary comes with the
    document frequencies that its IDF weights need.  The fitted state (terms and
    IDF weights, both bounded by ``k``) is all that reaches the driver.
    ``transform`` is a chain of narrow per-row stages.
    """

    def __init__(self, text: str, k: int = VOCABULARY_SIZE, stop_words: Sequence[str] = STOP_WORDS):
        self.text = text
        self.k = k
        self.stop_words = list(stop_words)
        self.terms: list[str] = []
        self.idf: list[float] = []
        self._model: PipelineModel | None = None

    def fit(self, train: DataFrame, key: str | None = None) -> VocabularyVectorizer:
        """Choose the terms and their weights; terms are counted without the rows' ``key``."""
        tok = with_vocabulary_tokens(train, self.text, "_tokens", self.stop_words)
        vocab = most_frequent(token_totals(tok, "_tokens"), self.k)
        weighted = idf_from_doc_freq(vocab, train.agg(F.count(F.lit(1)).alias("n")), plus_one=True)
        rows = weighted.orderBy("term_index").select("term", "idf").collect()
        self.terms, self.idf = [r["term"] for r in rows], [r["idf"] for r in rows]
        counts = count_vectorizer(self.terms, "_tokens", "_counts")
        scale = ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf), inputCol="_counts", outputCol="_weighted"
        )
        unit = Normalizer(p=2.0, inputCol="_weighted", outputCol="features")
        self._model = PipelineModel(stages=[counts, scale, unit])
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features``: unit-length TF-IDF-plus-one vectors over the vocabulary."""
        if self._model is None:
            raise RuntimeError("fit the vectorizer first")
        tok = with_vocabulary_tokens(df, self.text, "_tokens", self.stop_words)
        return self._model.transform(tok).drop("_tokens", "_counts", "_weighted")


def unit_length(df: DataFrame, vec: str, out: str) -> DataFrame:
    """Divide each vector by its Euclidean norm; a zero vector stays zero."""
    return Normalizer(p=2.0, inputCol=vec, outputCol=out).transform(df)
