"""Score text quality by compression: good text packs better with a dictionary of good text.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad.  A text is compressed with each; the difference of the two
sizes per byte, calibrated by a logistic curve, is the probability of label 1.
A dictionary saves most at the beginning of what is compressed, so a text is
compressed in blocks of ``BLOCK_BYTES``, each on its own: every part of a text
counts the same, however long the text is.

The dictionaries and the curve come from at most about ``TRAINING_TEXTS`` texts
per label and purpose, chosen by a hash of their id among texts of at most
``TRAINING_CHARS`` characters.  Scoring reads every text whole.  Null and empty
texts have a difference of 0 and get the curve's value there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRAINING_TEXTS = 1500
TRAINING_CHARS = 20_000
DICTIONARY_BYTES = 112 << 10
BLOCK_BYTES = 2048
LEVEL = 3
CHOICES = 1 << 30


@dataclass
class Model:
    """Dictionary contents for label 0 and 1, and the curve's intercept and slope."""

    dictionaries: tuple[bytes, bytes]
    intercept: float
    slope: float


def build_dictionary(texts: list[bytes]) -> bytes:
    """A dictionary of passages that many of the texts share; the texts themselves if they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(texts)[:DICTIONARY_BYTES]


class Comparer:
    """Compresses texts with both dictionaries."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        self.compressors = []
        for content in dictionaries:
            options = {}
            if content:
                options["dict_data"] = zstandard.ZstdCompressionDict(content)
                options["dict_data"].precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(level=LEVEL, write_dict_id=False, **options))

    def difference(self, text: bytes) -> float:
        """Bytes saved per byte of text by the dictionary of good text."""
        if not text:
            return 0.0
        blocks = [text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)]
        bad, good = (sum(len(compressor.compress(block)) for block in blocks) for compressor in self.compressors)
        return (bad - good) / len(text)


def fit_curve(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a weighted logistic regression, slightly drawn to zero slope."""
    spread = values.std() or 1.0
    columns = np.column_stack([np.ones(len(values)), values / spread])
    beta, shrink = np.zeros(2), np.diag([1e-6, 1e-2])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(columns @ beta, -30, 30)))
        slope = columns.T @ (weights * (labels - chance)) - shrink @ beta
        bend = (columns * (weights * chance * (1 - chance) + 1e-9)[:, None]).T @ columns + shrink
        step = np.linalg.solve(bend, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]), float(beta[1] / spread)


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from (doc_id, text) and (doc_id, label), label 0 or 1; other labels are left out.

    Without any label the score is one half; with one label only, it is near
    that label for every text.
    """
    known = labels.filter(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int").alias("label"))
    rows_of = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    if not rows_of:
        return Model((b"", b""), 0.0, 0.0)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(CHOICES))
    chosen = F.lit(False)
    for label, count in rows_of.items():
        share = min(1.0, 2 * TRAINING_TEXTS / count)
        chosen = chosen | ((F.col("label") == label) & (place < int(share * CHOICES)))
    # The hash keeps about 2 * TRAINING_TEXTS rows per label, so this side is bounded.
    sample = (
        docs.filter(F.char_length("text").between(1, TRAINING_CHARS))
        .join(F.broadcast(known.filter(chosen)), "doc_id")
        .select("doc_id", "text", "label")
        .collect()
    )
    sample.sort(key=lambda row: (row["doc_id"], row["text"]))
    texts = {label: [row["text"].encode() for row in sample if row["label"] == label] for label in (0, 1)}
    dictionaries = tuple(build_dictionary(texts[label][::2]) for label in (0, 1))
    comparer = Comparer(dictionaries)
    held = [(comparer.difference(text), label) for label in (0, 1) for text in texts[label][1::2]]
    if not held:
        return Model(dictionaries, 0.0, 0.0)
    values, truth = np.array(held).T
    weights = np.where(truth == 1, *(rows_of.get(label, 0) / max(1, (truth == label).sum()) for label in (1, 0)))
    return Model(dictionaries, *fit_curve(values, truth, weights * len(held) / weights.sum()))


def scorer(spark: SparkSession, model: Model):
    """A function from a text column to the probability of label 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        comparer = Comparer(shared.value.dictionaries)
        for batch in batches:
            values = np.array([comparer.difference((text.as_py() or "").encode()) for text in batch])
            line = shared.value.intercept + shared.value.slope * values
            yield pa.array(1 / (1 + np.exp(-np.clip(line, -30, 30))), pa.float64())

    return score
