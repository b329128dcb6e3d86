"""Quality rules as a ledger: measure once, store failure bits, decide later.

``measure`` reads every text once and returns its counts.  ``with_failures``
turns the counts into one bit per failed rule.  A policy is a versioned choice
of rules, so changing it, or asking what each rule costs, only reads the stored
bits and never the texts.

Null texts count as empty: they hold no words and fail ``few_words``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
)


@dataclass(frozen=True)
class Rule:
    """A named condition, in SQL over the measures, under which a text fails."""

    name: str
    fails: str


#: A rule's bit is its place in this list: append new rules, never reorder.
RULES = (
    Rule("few_words", "n_words < 20"),
    Rule("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    Rule("duplicate_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule("symbols", "n_symbols > n_words"),
    Rule("long_words", "word_chars > 25 * n_words"),
)

#: Versioned policies: the rules that drop a text.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "duplicate_lines", "symbols", "long_words"),
}


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of consecutive words that occurs twice or more."""
    starts = len(words) - window + 1
    if starts < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(starts, np.uint64)
    for i in range(window):
        mixed = (mixed ^ codes[i : i + starts]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(starts, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:starts] += twice
    edges[window : window + starts] -= twice
    return int((np.cumsum(edges) > 0).sum())


def measure_text(text: str) -> tuple[int, ...]:
    """The measures of one text; words are separated by ASCII white space."""
    words = text.encode().split()
    seen: set[str] = set()
    lines = repeats = 0
    for line in text.split("\n"):
        if line and line.encode().split():
            lines += 1
            repeats += line in seen
            seen.add(line)
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(map(text.count, SYMBOLS)),
        lines,
        repeats,
        repeated_words(words),
    )


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The measures of a text column, as one struct."""
    for batch in batches:
        rows = np.array([measure_text(text.as_py() or "") for text in batch], np.int64)
        columns = rows.reshape(-1, len(MEASURES)).T
        yield pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(MEASURES))


def failure_bits(measures: str) -> Column:
    """One bit per rule of ``RULES``, set when the measures in this struct column fail it."""
    bits = F.lit(0).cast("bigint")
    for place, rule in enumerate(RULES):
        condition = rule.fails
        for name in MEASURES:
            condition = _qualified(condition, name, measures)
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << place)).otherwise(0).cast("bigint"))
    return bits


def _qualified(condition: str, name: str, struct: str) -> str:
    return " ".join(f"{struct}.{word}" if word == name else word for word in condition.split(" "))


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    places = {rule.name: place for place, rule in enumerate(RULES)}
    return sum(1 << places[name] for name in POLICIES[policy])


def passes(failures: Column, policy: str) -> Column:
    """True for texts that fail no rule of the policy."""
    return failures.bitwiseAND(F.lit(policy_mask(policy)).cast("bigint")) == 0


def ledger(docs: DataFrame) -> DataFrame:
    """(doc_id, measures, failures) of every document: one row each, texts read once."""
    measured = docs.select("doc_id", measure("text").alias("measures"))
    return measured.withColumn("failures", failure_bits("measures"))


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: texts it fails, and texts kept only if it were left out.

    The ledger is first reduced to a count per combination of bits, which are
    at most 2 to the number of rules.
    """
    mask = policy_mask(policy)
    combinations = entries.groupBy("failures").agg(F.count(F.lit(1)).alias("texts"))
    rules = F.array(
        *[
            F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << place).cast("bigint").alias("bit"))
            for place, rule in enumerate(RULES)
            if mask >> place & 1
        ]
    )
    each = combinations.select("failures", "texts", F.explode(rules).alias("r"))
    failed = each["failures"].bitwiseAND(each["r.bit"]) != 0
    alone = each["failures"].bitwiseAND(F.lit(mask).cast("bigint")) == each["r.bit"]
    return each.groupBy(each["r.rule"].alias("rule")).agg(
        F.sum(F.when(failed, each["texts"]).otherwise(0)).alias("failed"),
        F.sum(F.when(alone, each["texts"]).otherwise(0)).alias("failed_alone"),
    )
