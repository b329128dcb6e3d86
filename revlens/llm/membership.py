"""Find the rows of a large table whose ids are in a list, before the rows are shuffled.

A join by id shuffles every row with all its columns, also when few ids match.
A bitmap of fixed size tells most of the others apart where they are read.  It
never misses an id; the few rows that it lets through wrongly are left to the
exact join behind it.  Beyond some ten million ids the bitmap fills up, and the
join does the whole work again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words of the bitmap: 2 MB, whatever the number of ids.
BITMAP_WORDS = 1 << 18


def _word(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(BITMAP_WORDS)).cast("int")


def _bit(value: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 58).cast("int")


def may_be_in(ids: DataFrame, column: str) -> Column:
    """True for every ``column`` value that is among ``ids`` (one column), and for few others; false for null."""
    value = F.col(ids.columns[0])
    marks = ids.filter(value.isNotNull()).select(_word(value).alias("word"), _bit(value).alias("bit"))
    marks = marks.select("word", F.expr("shiftleft(1L, bit)").alias("bits"))
    blank = ids.sparkSession.range(BITMAP_WORDS).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("bigint").alias("bits"))
    words = marks.unionByName(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bitmap = words.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words")).select("words.bits").checkpoint()
    bits = F.get(bitmap.scalar(), _word(F.col(column)))
    return F.col(column).isNotNull() & (F.getbit(bits, _bit(F.col(column))) == 1)
