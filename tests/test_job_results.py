"""Features, estimates, models and stored loads against results worked out in plain Python."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from revlens.plans import collection, experiments, reviews, scoring, streams
from revlens.session import fresh_dir

BUCKETS = 65536
MASK = 0xFFFFFFFF


def bucket(token):
    """32-bit x86 MurmurHash3 of the token's UTF-8 bytes with seed 42, as a bucket."""
    data = token.encode()

    def mixed(k):
        k = k * 0xCC9E2D51 & MASK
        return (k << 15 | k >> 17) * 0x1B873593 & MASK

    h = 42
    whole = len(data) // 4 * 4
    for i in range(0, whole, 4):
        h ^= mixed(int.from_bytes(data[i:i + 4], "little"))
        h = ((h << 13 | h >> 19) & MASK) * 5 + 0xE6546B64 & MASK
    h ^= mixed(int.from_bytes(data[whole:], "little")) ^ len(data)
    h = (h ^ h >> 16) * 0x85EBCA6B & MASK
    h = (h ^ h >> 13) * 0xC2B2AE35 & MASK
    return (h ^ h >> 16) % BUCKETS


def space_tokens(text):
    tokens = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    while len(tokens) > 1 and not tokens[-1]:
        tokens.pop()
    return tokens if tokens != [""] or not text else []


def words(text):
    return [w for w in re.findall(r"\w{2,}", ("nan" if text is None else text).lower()) if w != "english"]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    """Text of each (review_id, Sentiment) that has one."""
    rows = reviews.short_training_table(spark, folder).filter(F.col("Review").isNotNull()).collect()
    return {(r.review_id, r.Sentiment): r.Review for r in rows}


@pytest.fixture(scope="module")
def bucket_counts(texts):
    return {key: Counter(map(bucket, space_tokens(text))) for key, text in texts.items()}


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r._id: r for r in collection.exact_holdout_job(spark, folder).join(
        collection.collection_scan(spark, folder).select("_id", "Review"), "_id").collect()}


@pytest.fixture(scope="module")
def ridge(spark, folder):
    return {r.term: r.coefficient for r in experiments.ridge_model_fit(spark, folder).collect()}


@pytest.fixture(scope="module")
def weights(spark, folder):
    found = defaultdict(dict)
    for r in collection.tfidf_vectorize(spark, folder).collect():
        found[r._id][r.term] = r.weight
    return found


def inverse_frequencies(counts):
    seen = Counter(b for c in counts for b in c)
    return {b: math.log((len(counts) + 1) / (df + 1)) if df >= 5 else 0.0 for b, df in seen.items()}, seen


def auc(pairs):
    """Share of positive-negative pairs in the right order; ties count half."""
    positive = [s for s, y in pairs if y == 1]
    negative = [s for s, y in pairs if y == 0]
    return sum((p > n) + (p == n) / 2 for p in positive for n in negative) / (len(positive) * len(negative))


def test_buckets_of_known_tokens():
    known = {"": 52572, "room": 33614, "great": 65262, "café": 48589, "a": 41571}
    assert {t: bucket(t) for t in known} == known


def test_hashed_counts_and_weights(spark, folder, bucket_counts):
    got = {(r.review_id, r.Sentiment, r.bucket): r["count"] for r in reviews.hashed_term_counts_job(spark, folder).collect()}
    assert got == {(*key, b): n for key, c in bucket_counts.items() for b, n in c.items()}
    idf, seen = inverse_frequencies(list(bucket_counts.values()))
    rows = reviews.idf_min_doc_freq(spark, folder).collect()
    assert {r.bucket: r.doc_freq for r in rows} == seen
    assert {r.bucket: r.idf for r in rows} == pytest.approx(idf)
    rows = reviews.hashed_features(spark, folder).filter("weight <> 0").collect()
    want = {(*key, b): n * idf[b] for key, c in bucket_counts.items() for b, n in c.items() if idf[b]}
    assert {(r.review_id, r.Sentiment, r.bucket): r.weight for r in rows} == pytest.approx(want)


def test_colliding_words(spark, folder, texts):
    shared = defaultdict(set)
    for text in texts.values():
        for token in space_tokens(text):
            shared[bucket(token)].add(token)
    want = {b: sorted(tokens) for b, tokens in shared.items() if len(tokens) > 1}
    assert {r.bucket: r.tokens for r in reviews.hash_collision_report(spark, folder).collect()} == want


def test_estimates_stay_within_their_error(spark, folder, texts, documents):
    sizes = reviews.approx_vocabulary_size(spark, folder).first()
    assert sizes.whitespace_terms == pytest.approx(len({t for x in texts.values() for t in space_tokens(x)}), rel=0.04)
    assert sizes.word_terms == pytest.approx(len({t for x in texts.values() for t in re.findall(r"\w{2,}", x.lower())}), rel=0.04)

    counts = Counter(w for d in documents.values() for w in words(d.Review))
    total = sum(counts.values())
    heavy = {r.term: r.estimated_count for r in collection.approx_top_terms(spark, folder).collect()}
    assert {t for t, n in counts.items() if n >= 0.001 * total} <= set(heavy)
    assert all(counts[t] >= 0.0009 * total and 0 <= counts[t] - n <= 0.0001 * total for t, n in heavy.items())

    scored = [(r.score, r.label) for r in scoring.scored_rows(spark, folder).collect()]
    estimate = scoring.approx_score_auc(spark, folder).first()
    assert estimate.rows == len(scored)
    assert estimate.score_auc_approx == pytest.approx(auc(scored), abs=0.005)


def test_vocabulary_weights_come_from_training_rows(documents, weights):
    counts = {key: Counter(words(d.Review)) for key, d in documents.items()}
    train = [counts[key] for key, d in documents.items() if d.part == "train"]
    totals = sum(train, Counter())
    terms = sorted(totals, key=lambda t: (-totals[t], t))[:2500]
    idf = {t: math.log((len(train) + 1) / (sum(t in c for c in train) + 1)) + 1 for t in terms}
    for key, c in counts.items():
        raw = {t: n * idf[t] for t, n in c.items() if t in idf}
        norm = math.hypot(*raw.values())
        assert weights.get(key, {}) == pytest.approx({t: v / norm for t, v in raw.items()})


def test_hashed_model_scores_and_laws(spark, folder, bucket_counts):
    scores = {(r.review_id, r.Sentiment): r for r in experiments.batch_scoring(spark, folder).collect()}
    assert scores.keys() == bucket_counts.keys()
    model = {r.bucket: r.coefficient for r in experiments.hashed_model_fit(spark, folder).collect()}
    assert all(map(math.isfinite, model.values()))
    idf, _ = inverse_frequencies([bucket_counts[k] for k, r in scores.items() if r.part == "train"])
    loss = 0.0
    for (key, r) in scores.items():
        margin = model[None] + sum(n * idf.get(b, 0.0) * model.get(b, 0.0) for b, n in bucket_counts[key].items())
        assert r.margin == pytest.approx(margin, rel=1e-3, abs=1e-3)
        assert r.probability == pytest.approx(1 / (1 + math.exp(min(-r.margin, 700))))
        assert r.prediction == (r.margin > 0)
        if r.part == "train":
            loss -= math.log(max(r.probability if r.Sentiment else 1 - r.probability, 1e-300))
    labels = [s for (_, s), r in scores.items() if r.part == "train"]
    share = sum(labels) / len(labels)
    assert loss / len(labels) < -(share * math.log(share) + (1 - share) * math.log(1 - share))


def test_ridge_model_is_the_optimum_and_scores_the_holdout(spark, folder, documents, weights, ridge):
    def margin(key):
        return ridge[None] + sum(v * ridge[t] for t, v in weights.get(key, {}).items())

    # At the optimum, every weight equals the errors that its term leaves over.
    left = Counter()
    for key, d in documents.items():
        if d.part == "train":
            error = d.Sentiment - 1 / (1 + math.exp(-margin(key)))
            left[None] += error
            for t, v in weights.get(key, {}).items():
                left[t] += error * v
    assert left[None] == pytest.approx(0, abs=1e-6)
    assert all(left[t] == pytest.approx(w, abs=1e-6) for t, w in ridge.items() if t is not None)

    capped = {r.term: r.coefficient for r in experiments.iteration_capped_ridge_fit(spark, folder).collect()}
    assert capped == pytest.approx(ridge, rel=1e-3, abs=1e-4)
    held = experiments.vocabulary_scoring(spark, folder).collect()
    assert {r._id for r in held} == {key for key, d in documents.items() if d.part == "test"}
    assert all(r.margin == pytest.approx(margin(r._id)) and r.prediction == (r.margin > 0) for r in held)
    result = experiments.vocabulary_experiment(spark, folder).first()
    assert (result.train_rows, result.test_rows) == (len(documents) - len(held), len(held))
    assert result.score_auc == pytest.approx(auc([(r.margin, r.Sentiment) for r in held]))


def test_strongest_terms(spark, folder, ridge):
    top = experiments.model_top_terms(spark, folder).collect()
    for direction, sign in (("positive", 1), ("negative", -1)):
        strength = {t: sign * w for t, w in ridge.items() if t is not None and sign * w > 0}
        got = {r.rank: abs(r.coefficient) for r in top if r.direction == direction}
        best = sorted(strength.values(), reverse=True)[:20]
        assert [got[i + 1] for i in range(len(best))] == pytest.approx(best)


def test_experiments_use_all_their_rows(spark, folder, texts):
    parts = Counter(r.part for r in reviews.seeded_split_job(spark, folder).collect())
    hashed = experiments.hashed_experiment(spark, folder).first()
    assert (hashed.train_rows, hashed.validation_rows) == (parts["train"], parts["validation"])
    both = experiments.hashed_vs_vocabulary_same_split(spark, folder).collect()
    assert {r.pipeline for r in both} == {"hashed", "vocabulary"}
    assert {r.train_rows + r.holdout_rows for r in both} == {len(texts)}
    assert all(r.score_auc > 0.7 and 0.5 < r.accuracy <= 1 for r in both)
    labelled = spark.read.parquet(f"{folder}/documents.parquet").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").dropna(subset=["text", "quality"]).count()
    quality = experiments.document_quality_slice(spark, folder).first()
    assert quality.train_rows + quality.holdout_rows == labelled


def test_scoring_stream_scores_each_text_once(spark, folder, texts):
    root = fresh_dir(spark, "scores")
    first = sorted(map(repr, streams.score_reviews_stream(spark, folder, root).collect()))
    assert len(first) == len(texts)
    assert sorted(map(repr, streams.score_reviews_stream(spark, folder, root).collect())) == first
