"""Reshaping the wide review export into labelled text.

The export holds one row per review with a positive and a negative text side
by side.  These operators clean it (missing-value sentinels become nulls),
split it by polarity, unpivot it into a long labelled table and reduce that to
the short training table.  All of them are narrow projections of one scan: no
shuffle, so they stream through whole-stage codegen at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.text import NULL_SENTINELS, non_space_runs, null_sentinels

# Columns carried unchanged from the wide export to every long row, with the
# name they take there (the coordinates are capitalised).
SHARED_COLUMNS = (
    ("Hotel_Address", "Hotel_Address"),
    ("Hotel_Name", "Hotel_Name"),
    ("lat", "Lat"),
    ("lng", "Lng"),
    ("Average_Score", "Average_Score"),
    ("Total_Number_of_Reviews", "Total_Number_of_Reviews"),
    ("Additional_Number_of_Scoring", "Additional_Number_of_Scoring"),
    ("Reviewer_Nationality", "Reviewer_Nationality"),
    ("Review_Date", "Review_Date"),
    ("Total_Number_of_Reviews_Reviewer_Has_Given", "Total_Number_of_Reviews_Reviewer_Has_Given"),
    ("Reviewer_Score", "Reviewer_Score"),
    ("Tags", "Tags"),
)

# (text column, word-count column, label, placeholder) for each polarity,
# positive first.
POLARITIES = (
    ("Positive_Review", "Review_Total_Positive_Word_Counts", 1, "No Positive"),
    ("Negative_Review", "Review_Total_Negative_Word_Counts", 0, "No Negative"),
)

KEY = "review_id"


def nullify_sentinels(df: DataFrame, sentinels: Sequence[str] = NULL_SENTINELS) -> DataFrame:
    """Turn every string value equal to a sentinel into null; other columns pass through.

    Matching is on the whole value, case-sensitive and untrimmed.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = null_sentinels(c, sentinels).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def polarity_split(wide: DataFrame, key: str = KEY) -> DataFrame:
    """One (key, label, review) row per review and polarity, missing texts kept.

    The placeholder filter compares null-safely, so a text that is already
    null stays; only the exact placeholder string is removed.  Both rows come
    out of one scan through ``inline``.
    """
    sides = [
        F.struct(F.lit(label).alias("label"), F.col(text).alias("review"))
        for text, _, label, _ in POLARITIES
    ]
    out = wide.select(F.col(key), F.inline(F.array(*sides)))
    placeholder_ok = F.lit(True)
    for _, _, label, placeholder in POLARITIES:
        placeholder_ok = placeholder_ok & ~(
            (F.col("label") == label) & F.col("review").eqNullSafe(placeholder)
        )
    return out.filter(placeholder_ok).select(key, "label", "review")


def wide_to_long(wide: DataFrame, key: str = KEY) -> DataFrame:
    """Two rows per review: text and word count move together, hotel columns repeat."""
    sides = [
        F.struct(
            F.lit(label).alias("Sentiment"),
            F.col(text).alias("Review"),
            F.col(count).alias("Review_Word_Counts"),
        )
        for text, count, label, _ in POLARITIES
    ]
    exploded = wide.select(
        F.col(key),
        *[F.col(src).alias(dst) for src, dst in SHARED_COLUMNS],
        F.inline(F.array(*sides)),
    )
    return exploded.select(
        key,
        "Sentiment",
        *[dst for _, dst in SHARED_COLUMNS],
        "Review",
        "Review_Word_Counts",
    )


def short_table(long: DataFrame, key: str = KEY) -> DataFrame:
    """Text and label only, nulls and repeats kept."""
    return long.select(key, "Sentiment", "Review")


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop every row holding a null in any column; empty and blank texts stay."""
    return df.dropna(how="any")


def preview(df: DataFrame, n: int = 5, key: str = KEY) -> DataFrame:
    """The n rows with the smallest key (a per-partition top-n, then a merge)."""
    return df.orderBy(key).limit(n)


def dedupe_copies(wide: DataFrame, key: str = KEY) -> DataFrame:
    """Collapse rows equal in every column but the key; keep the smallest key.

    Null equals null in the grouping.  The aggregate is partial on the map
    side, so a hot group of copies is merged before the shuffle.
    """
    others = [c for c in wide.columns if c != key]
    grouped = wide.groupBy(*others).agg(
        F.min(key).alias(key), (F.count(F.lit(1)) - 1).alias("copies_dropped")
    )
    return grouped.select(key, "copies_dropped", *others)


def word_count_audit(long_raw: DataFrame) -> DataFrame:
    """Per polarity: rows, null counts, compared rows and disagreeing counts.

    A text's word count is its number of maximal runs of non-whitespace
    characters; a placeholder text counts zero words.
    """
    placeholders = [p for _, _, _, p in POLARITIES]
    words = F.when(F.col("Review").isin(placeholders), F.lit(0)).otherwise(
        non_space_runs(F.col("Review"))
    )
    compared = F.col("Review").isNotNull() & F.col("Review_Word_Counts").isNotNull()
    return (
        long_raw.select("Sentiment", "Review", "Review_Word_Counts", words.alias("words"))
        .groupBy("Sentiment")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("Review_Word_Counts").isNull()).alias("null_counts"),
            F.count_if(compared).alias("compared"),
            F.count_if(compared & (F.col("Review_Word_Counts") != F.col("words"))).alias(
                "mismatches"
            ),
        )
    )
