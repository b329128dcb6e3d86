"""Language identification of whole texts, with spans for texts that mix languages.

Every word gets a score per language from its letter trigrams.  The script of
its first letter first narrows the languages it can belong to.  Viterbi decoding
with a penalty for each switch then labels all words of a text, so a short
foreign name does not break a span but a foreign sentence does.

The predicted language is the one that holds most of the letters; its share is
the score.  Null texts and texts without a letter are ``und`` with score 0, and
so is every text if no language was learned.  A text whose words tell no
languages apart, as when only one was learned, gets the most common language;
its score is the share of the letters in scripts which that language uses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
TRIGRAMS = 1 << 16
#: First code points of script ranges, in order; each range ends where the next begins.
SCRIPT_STARTS = (
    0x0000,  # Latin
    0x0370,  # Greek
    0x0400,  # Cyrillic
    0x0530,  # Armenian
    0x0590,  # Hebrew
    0x0600,  # Arabic and its neighbours
    0x0900,  # Indic scripts
    0x0E00,  # Thai, Lao, Tibetan, Burmese
    0x10A0,  # Georgian
    0x1100,  # Hangul letters
    0x1200,  # Ethiopic and others
    0x1E00,  # Latin additions
    0x1F00,  # Greek additions
    0x3040,  # Kana
    0x3100,  # Bopomofo
    0x3400,  # Han
    0xAC00,  # Hangul syllables
    0xF900,  # Compatibility forms and all beyond
)
#: A language uses a script when at least this share of its words begin in it.
SCRIPT_SHARE = 0.01
#: Log-likelihood that a switch of language must gain.
SWITCH_PENALTY = 12.0
RULED_OUT = -30.0
BLOCK_WORDS = 128
SLICE_BYTES = 1 << 20

not_letters = regex.compile(r"\P{L}+")

SPAN = T.StructType(
    [T.StructField("start_word", T.IntegerType()), T.StructField("end_word", T.IntegerType()), T.StructField("lang", T.StringType())]
)
LABELLED = T.StructType(
    [T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("spans", T.ArrayType(SPAN))]
)


def letters_only(text: str) -> str:
    """The words of a text in lower case, separated by single spaces."""
    return not_letters.sub(" ", text).strip(" ").lower()


def word_features(words: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(trigram of each letter byte, where each word begins, script of each word).

    ``words`` begins and ends with a space; space positions get the code
    ``TRIGRAMS``, which stands for no trigram.
    """
    raw = np.frombuffer(words, np.uint8)
    wide = raw.astype(np.uint32)
    codes = np.full(len(raw), TRIGRAMS, np.int32)
    mixed = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1) >> np.uint32(16)
    inner = raw[1:-1] != 32
    codes[1:-1][inner] = mixed[inner]
    starts = np.flatnonzero(raw[:-1] == 32)
    lead = wide[starts + 1]
    second = wide[np.minimum(starts + 2, len(raw) - 1)] & 63
    third = wide[np.minimum(starts + 3, len(raw) - 1)] & 63
    point = np.where(lead < 0x80, lead, np.where(lead < 0xE0, (lead & 31) << 6 | second, (lead & 15) << 12 | second << 6 | third))
    point = np.where(lead >= 0xF0, 0xFFFF, point)
    return codes, starts, np.searchsorted(SCRIPT_STARTS, point, side="right") - 1


@dataclass
class Model:
    """Trigram scores and script use per language; languages are in name order."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray
    most_common: int


def fit(docs: DataFrame) -> Model:
    """Learn from all rows of (text, lang) that have both.

    Tasks count trigrams and scripts per language; what reaches the driver is
    one number per language and feature, however many texts there are.
    """
    size = TRIGRAMS + 1 + len(SCRIPT_STARTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                words = letters_only(text.as_py())
                if words:
                    codes, _, scripts = word_features(f" {words} ".encode())
                    counts = totals.setdefault(lang, np.zeros(size, np.int64))
                    np.add.at(counts, codes, 1)
                    counts[TRIGRAMS + 1 :] += np.bincount(scripts, minlength=len(SCRIPT_STARTS))
        for lang, counts in totals.items():
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found)), pa.array(found.astype(np.int32)), pa.array(counts[found])], ["lang", "feature", "n"]
            )

    rows = docs.filter("text is not null and lang is not null").select("text", "lang")
    table = rows.mapInArrow(count, "lang string, feature int, n bigint").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    counts = np.zeros((size, len(languages)))
    places = np.searchsorted(languages, table.column("lang").to_numpy()) if languages else []
    counts[table.column("feature").to_numpy(), places] = table.column("n").to_numpy()
    grams = counts[:TRIGRAMS] + 0.5
    weights = np.log(grams / np.maximum(grams.sum(axis=0), 1))
    weights -= weights.mean(axis=1, keepdims=True) if languages else 0
    scripts = counts[TRIGRAMS + 1 :]
    words = scripts.sum(axis=0)
    return Model(
        languages,
        np.vstack([weights, np.zeros(len(languages))]).astype(np.float32),
        scripts >= SCRIPT_SHARE * np.maximum(words, 1),
        int(np.argmax(words)) if languages else -1,
    )


def score_words(model: Model, words: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(score per word and language, bytes per word, whether the most common language uses its script).

    A bounded slice is scored at a time.
    """
    scores, widths, usual, start = [], [], [], 0
    while start < len(words) - 1:
        stop = min(start + SLICE_BYTES, len(words))
        if stop < len(words):
            stop = max(words.rfind(b" ", start + 1, stop), words.find(b" ", start + 1)) + 1
        part = words[start:stop]
        codes, begins, scripts = word_features(part)
        sums = np.add.reduceat(model.weights[codes], begins, axis=0)
        possible = model.scripts[scripts]
        known = possible.any(axis=1, keepdims=True)
        scores.append(np.where(known, np.where(possible, sums, RULED_OUT), 0).astype(np.float32))
        widths.append(np.diff(np.append(begins, len(part) - 1)) - 1)
        usual.append(possible[:, model.most_common])
        start = stop - 1
    return np.concatenate(scores), np.concatenate(widths), np.concatenate(usual)


def label_words(scores: np.ndarray, lengths: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of every word, for texts of these lengths that stand one after another.

    Texts are cut into blocks that are decoded side by side for every language
    in which a block may be entered; the blocks of a text are then chained.
    """
    languages = scores.shape[1]
    blocks = -(-lengths // BLOCK_WORDS)
    first = np.concatenate([[0], np.cumsum(blocks)])
    count = int(first[-1])
    shift = first[:-1] * BLOCK_WORDS - np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(len(scores)) + np.repeat(shift, lengths)
    padded = np.zeros((count * BLOCK_WORDS, languages), np.float32)
    padded[place] = scores
    padded = padded.reshape(count, BLOCK_WORDS, languages)

    best = np.full((count, languages, languages), -1e9, np.float32)
    best[:, np.arange(languages), np.arange(languages)] = 0
    switched = np.empty((BLOCK_WORDS, count, languages, languages), bool)
    source = np.empty((BLOCK_WORDS, count, languages), np.int16)
    for t in range(BLOCK_WORDS):
        source[t] = best.argmax(axis=2)
        jump = best.max(axis=2, keepdims=True) - penalty
        switched[t] = best < jump
        best = np.maximum(best, jump) + padded[:, t, None, :]

    entry, leave = np.zeros(count, np.int64), np.zeros(count, np.int64)
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        value, back = np.zeros(languages, np.float64), []
        for b in range(begin, end):
            paths = value[:, None] + best[b]
            back.append(paths.argmax(axis=0))
            value = paths.max(axis=0)
        label = int(value.argmax())
        for b in range(end - 1, begin - 1, -1):
            leave[b] = label
            label = entry[b] = int(back[b - begin][label])

    labels, every, label = np.empty((count, BLOCK_WORDS), np.int64), np.arange(count), leave
    for t in range(BLOCK_WORDS - 1, -1, -1):
        labels[:, t] = label
        label = np.where(switched[t, every, entry, label], source[t, every, entry], label)
    return labels.reshape(-1)[place]


def _runs(labels: np.ndarray, languages: list[str]) -> list[dict]:
    edges = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
    return [{"start_word": a, "end_word": b, "lang": languages[labels[a]]} for a, b in zip(edges, edges[1:])]


def label_texts(model: Model, texts: list[str]) -> list[tuple[str, float, list[dict]]]:
    """(language, score, spans) of each text; spans count words of letters, end exclusive."""
    out: list = [(UNDETERMINED, 0.0, [])] * len(texts)
    if not model.languages:
        return out
    held = [(i, text) for i, text in enumerate(texts) if text]
    if not held:
        return out
    lengths = np.array([text.count(" ") + 1 for _, text in held])
    scores, widths, usual = score_words(model, f" {' '.join(text for _, text in held)} ".encode())
    labels = label_words(scores, lengths)
    telling = widths * (np.ptp(scores, axis=1) > 0)
    ends = np.cumsum(lengths)
    for (i, _), begin, end in zip(held, (ends - lengths).tolist(), ends.tolist()):
        share = np.bincount(labels[begin:end], telling[begin:end], len(model.languages))
        total = share.sum()
        if total:
            top, score = int(share.argmax()), float(share.max() / total)
        else:
            top, score = model.most_common, float(np.average(usual[begin:end], weights=widths[begin:end]))
        out[i] = (model.languages[top], score, _runs(labels[begin:end], model.languages))
    return out


def labeller(spark: SparkSession, model: Model):
    """A function from a text column to a struct of language, score and spans."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(LABELLED)
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out, group, held = [], [], 0
            for text in batch:
                group.append(letters_only(text.as_py() or ""))
                held += len(group[-1])
                if held > SLICE_BYTES:
                    out += label_texts(shared.value, group)
                    group, held = [], 0
            out += label_texts(shared.value, group)
            columns = list(zip(*out)) or [[], [], []]
            spans = pa.list_(pa.struct([("start_word", pa.int32()), ("end_word", pa.int32()), ("lang", pa.string())]))
            yield pa.StructArray.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()), pa.array(columns[2], spans)],
                names=["lang", "score", "spans"],
            )

    return label
