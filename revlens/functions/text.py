"""Text column expressions, all built from Spark SQL functions (JVM-side)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that the review export uses for a missing field: the two review
# placeholders followed by the CSV reader's default missing-value tokens.
NULL_SENTINELS = (
    "No Positive",
    "No Negative",
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# The stop-word list the vocabulary pipeline is configured with: the single
# literal word below (not a built-in English list).
STOP_WORDS = ("english",)

# Word tokens: runs of two or more Unicode letters, digits or underscores.
WORD_PATTERN = "[\\p{L}\\p{N}_]{2,}"

MISSING_TEXT_TOKEN = "nan"


def null_sentinels(col: Column, sentinels: Sequence[str] = NULL_SENTINELS) -> Column:
    """Null a string value that equals a sentinel exactly (no trim, case-sensitive)."""
    return F.when(~col.isin(list(sentinels)), col)


def word_tokens(col: Column) -> Column:
    """Lower-cased runs of two or more letters, digits or underscores, in order."""
    return F.regexp_extract_all(F.lower(col), F.lit(WORD_PATTERN), 0)


def remove_stop_words(tokens: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Drop tokens equal to a stop word; order and duplicates of the rest stay."""
    words = list(stop_words)
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def vocabulary_tokens(col: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Word tokens without stop words, the vocabulary pipeline's analyser."""
    return remove_stop_words(word_tokens(col), stop_words)


def missing_as_token(col: Column, token: str = MISSING_TEXT_TOKEN) -> Column:
    """Cast to string, turning a missing text into a word of its own."""
    return F.coalesce(col.cast("string"), F.lit(token))


def non_space_runs(col: Column) -> Column:
    """Number of maximal runs of non-whitespace characters."""
    return F.size(F.regexp_extract_all(col, F.lit("[^ \\t\\n\\r\\f\\u000B]+"), 0))


def strip_and_fold(col: Column) -> Column:
    """Trim leading and trailing Unicode white space and lower-case."""
    ws = "[\\p{IsWhite_Space}\\x1C-\\x1F]"
    return F.lower(F.regexp_replace(col, f"^{ws}+|{ws}+$", ""))


def run_starts(sorted_tokens: Column) -> Column:
    """1-based positions where a new value starts in a sorted token array."""
    n = F.size(sorted_tokens)
    return F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i <= n)
        & ((i == 1) | (F.element_at(sorted_tokens, i) != F.element_at(sorted_tokens, i - 1))),
    )


def run_counts(sorted_tokens: Column, starts: Column) -> Column:
    """``array<struct<term, count>>`` from a sorted array and its run starts.

    Both arguments must be plain column references: Spark evaluates an
    expression that a lambda refers to once per element, so passing
    ``array_sort(...)`` here would sort the array again for every term.
    """
    n = F.size(sorted_tokens)
    d = F.size(starts)
    return F.transform(
        starts,
        lambda p, k: F.struct(
            F.element_at(sorted_tokens, p).alias("term"),
            (F.when(k + 1 < d, F.element_at(starts, k + 2)).otherwise(n + 1) - p)
            .cast("bigint")
            .alias("count"),
        ),
    )
